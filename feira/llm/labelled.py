"""Training and held-out rows of the label table.

Every fifth document, by the CRC-32 of its id, is held out: its label is never
learned from, so accuracy can be measured on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.session import freeze

FOLDS = 5
MAX_TRAINING_ROWS = 20_000


def held_out(id_col: str = "doc_id") -> Column:
    """True for the rows that training never sees; a null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return (text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hashes of their ids: the same on every
    run, and spread over the whole table.  Null labels are left out.
    """
    chosen = (
        labels.where(~held_out() & F.col(label).isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), (F.col(label) > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most max_rows pairs of two numbers, so the broadcast is bounded.
    joined = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return freeze(joined.select("text", "label"))
