"""Deduplication: exact copies, and first row per key in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.sources.raw import POSITION_FILE, POSITION_ROW


def data_columns(df: DataFrame) -> list[str]:
    """Columns that carry data, i.e. all but the source-position columns."""
    return [c for c in df.columns if c not in (POSITION_FILE, POSITION_ROW)]


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every data column (null equals null).

    Source-position columns are ignored and dropped.  This is one hash
    aggregation on all columns, combined map-side before the shuffle, so a
    row repeated many times costs one row per map task after partial
    aggregation.
    """
    return df.select(*data_columns(df)).dropDuplicates()


def first_by_position(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, for each key, the row that comes first in file order.

    File order is (file path, row index) as captured when the table was read.
    Implemented as a ``min_by`` aggregation, which combines partially on the
    map side, rather than a window that would sort every key's rows in one
    task: a key repeated millions of times still costs one row per map task.
    """
    values = [c for c in data_columns(df) if c not in keys]
    pos = F.struct(F.col(POSITION_FILE), F.col(POSITION_ROW))
    first = F.min_by(F.struct(*[F.col(c) for c in values]), pos).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])
