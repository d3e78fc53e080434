"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector belongs to it when their cosine exceeds a
threshold, so near vectors tend to share filters.  The threshold lies a margin
below the vector's best direction, so that no vector is left without.  Random
cosines shrink with the root of the dimension, and the margin with them: a vector
has about 20 filters at 64 dimensions as at 1,536.  The directions are a random
product code: a vector is rotated at random and cut into blocks, each block has
its own small code, and every choice of one code word per block is a direction.
All directions that exceed the threshold for a vector are listed from the block
scores, without visiting the others.  Ids are joined on their filters first, and
vectors are fetched only for those that meet.  Every meeting pair is verified by
its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.components import connected_components
from feira.session import freeze

MIN_COSINE = 0.95
BLOCKS = 4
#: Code words of a block; small dimensions have half a word per component.
CODE_WORDS = 16
#: Times the root of the dimension.
MARGIN = 0.32
TILE = 512
SEED = 7


class ProductCode:
    """Random product code over the unit sphere of one dimension."""

    def __init__(self, size: int, margin: float = MARGIN, seed: int = SEED):
        words = max(2, min(CODE_WORDS, size // 2))
        random = np.random.default_rng([seed, size])
        self.turn = np.linalg.qr(random.standard_normal((size, size)))[0]
        self.parts = np.array_split(np.arange(size), min(BLOCKS, size))
        self.codes = []
        for part in self.parts:
            code = random.standard_normal((words, len(part)))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(len(self.parts)))
        self.words, self.margin, self.size = words, margin / np.sqrt(size), size

    def filters(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of every direction within the margin of a row's best one."""
        turned = units @ self.turn
        scores = [turned[:, part] @ code.T for part, code in zip(self.parts, self.codes)]
        rest = np.cumsum([s.max(1) for s in scores[::-1]], axis=0)[::-1]
        need = rest[0] - self.margin
        row, name, total = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for k, score in enumerate(scores):
            later = rest[k + 1] if k + 1 < len(scores) else np.zeros(len(units))
            sums = total[:, None] + score[row]
            at, word = np.nonzero(sums >= (need - later)[row][:, None])
            row, name, total = row[at], name[at] * self.words + word, sums[at, word]
        return row, (name << 20) + self.size


_code = lru_cache(8)(ProductCode)


def distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (vector, first_id, copies, mark) for each distinct usable vector; ``mark`` is its hash.

    Null, zero and empty vectors and those with null or non-finite components
    are left out.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    clean = vectors.where(usable).select(F.col(id_col).alias("id"), v.alias("vector"))
    grouped = clean.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    return grouped.withColumn("mark", F.xxhash64("vector"))


def _units(vectors: np.ndarray) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each vector and filter."""
    for batch in batches:
        for size, same in batch.groupby(batch["vector"].map(len)):
            for start in range(0, len(same), 256):
                some = same.iloc[start : start + 256]
                row, name = _code(size).filters(_units(some["vector"].to_numpy()))
                yield pd.DataFrame({"mark": some["mark"].to_numpy()[row], "filter": name})


def _links(name: int, sides: np.ndarray, vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray, least: float):
    """Links among the vectors of one filter, or between its two sides.

    A pair counts only in the first filter that both share.  Instead of the
    pairs, each linked row gives (id, smallest id it reaches here, links): few
    rows, which connect whatever the links connect.
    """
    units = _units(vectors)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if not sides.all():
        linked &= sides[:, None] != sides[None, :]
    busy = np.flatnonzero(linked.any(1))
    if not len(busy):
        return None
    linked, ids, copies = linked[np.ix_(busy, busy)], ids[busy], copies[busy]
    row, filters = _code(units.shape[1]).filters(units[busy])
    row, filters = row[filters < name], filters[filters < name]
    known, place = np.unique(filters, return_inverse=True)
    held = np.zeros((len(busy), len(known)), np.float32)
    held[row, place] = 1
    links = (linked & (held @ held.T == 0)) @ copies
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], root.max()).min(1))
        if (lower == root).all():
            return ids, root, links
        root = lower


def _verifier(least: float):
    """Compares the groups of rows that share (filter, low, high); rows come sorted by these."""

    def groups(rows: pd.DataFrame, cuts: list[int]) -> Iterator[pd.DataFrame]:
        columns = [rows[c].to_numpy() for c in ("filter", "low", "high", "tile", "vector", "first_id", "copies")]
        names, lows, highs, tiles, *rest = columns
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                sides = tiles[a:b] == lows[a]
                if lows[a] == highs[a] or not sides.all():
                    found.append(_links(names[a], sides, *(c[a:b] for c in rest), least))
        found = [f for f in found if f]
        if found:
            yield pd.DataFrame(dict(zip(("first_id", "root", "links"), map(np.concatenate, zip(*found)))))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            key = batch[["filter", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist()]
            yield from groups(batch, cuts)
            kept = batch.iloc[cuts[-1] :]  # the last group may go on in the next batch
        if kept is not None and len(kept):
            yield from groups(kept, [0, len(kept)])

    return each


def embedding_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return (id, n_links, component_id) per row of ``vectors``.

    ``n_links`` counts the other rows found with a cosine of ``min_cosine`` or
    more, copies included.  Unusable vectors (see ``distinct_vectors``) have no
    links and are their own component.  Copies are compared once.  Filters with
    many vectors are compared in tiles of about ``TILE`` rows, each its own unit
    of work, so no task holds a whole filter.
    """
    distinct = freeze(distinct_vectors(vectors, id_col, vector_col))
    listed = freeze(distinct.mapInPandas(_listed, "mark long, filter long"))
    sizes = listed.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    tiled = listed.join(sizes, "filter").withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int"))
    tiled = tiled.withColumn("tile", F.expr("cast(pmod(xxhash64(mark), tiles) AS int)"))
    meeting = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "mark", "filter", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    pairs = meeting.join(distinct, "mark").drop("mark")
    compared = pairs.repartition("filter", "low", "high").sortWithinPartitions("filter", "low", "high")
    found = freeze(compared.mapInPandas(_verifier(min_cosine), "first_id long, root long, links long"))
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("first_id", "root"), "first_id", "root")
    known = (
        distinct.join(counts, "first_id", "left")
        .join(groups, distinct.first_id == groups.node, "left")
        .select(
            F.col("vector").alias("known"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return rows.join(known, F.col("vector") == F.col("known"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def run_embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding: (vec_id, n_links, component_id, kept)."""
    found = embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
