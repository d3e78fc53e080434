"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes.  Two fingerprints that differ in at most ``d``
bits differ in at most ``d`` bytes, so they agree in at least ``8 - d`` byte
positions.  The inverted index lists each distinct fingerprint under every
combination of ``8 - d`` positional bytes: a pair's tally of shared positional
bytes reaches the guaranteed minimum exactly when the two meet in a list.  Each
meeting pair is then verified bit by bit.  Whole combinations keep the lists
short at any corpus size, which single bytes with their 256 values cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.components import connected_components
from feira.session import freeze

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Signed 64-bit SimHash of the word shingles of a text, 0 if it has no words.

    A-Z count as a-z, words are separated by ASCII white space, and a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        rows = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.frombuffer(b"".join([digest(b" ".join(row), seed) for row in rows]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, fingerprint) per row; null texts have fingerprint 0."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t) for t in texts], dtype="int64")

    return docs.select(
        F.col(id_col).alias("id"), F.pandas_udf(each, "long")(F.col(text_col)).alias("fingerprint")
    )


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Return pairs (a, b) of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    The index has many entries per fingerprint, which Spark's size estimates
    leave out.  A merge join keeps it from being broadcast through the driver.
    """
    keep = [sum(0xFF << (8 * p) for p in chosen) for chosen in combinations(range(8), 8 - max_bits)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in keep])
    index = values.select("fingerprint", F.explode(masks).alias("positions")).select(
        "fingerprint", "positions", F.col("fingerprint").bitwiseAND(F.col("positions")).alias("shared")
    )
    a, b = index.alias("a"), index.hint("merge").alias("b")
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return a.join(
        b,
        (F.col("a.positions") == F.col("b.positions"))
        & (F.col("a.shared") == F.col("b.shared"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (differing <= max_bits),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS
) -> DataFrame:
    """Return (id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``max_bits`` differing bits.  Texts without words share
    fingerprint 0 and link like any other.  Repeated rows get the same result,
    other columns of ``docs`` are not looked at, and an empty table gives an
    empty result.  Copies collapse into one fingerprint before anything is
    compared, so a group of copies costs one entry however large it is.
    """
    prints = freeze(fingerprints(docs, id_col, text_col))
    values = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(values, max_bits), "a", "b")
    labelled = values.join(groups, values.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: (doc_id, fingerprint, component_id)."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
