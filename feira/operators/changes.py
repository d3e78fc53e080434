"""Differences between two loads of a table, as a feed that downstream systems can apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per key whose row is new, gone or different.

    ``change`` is 'added', 'removed' or 'changed', and ``changed_columns`` names
    the columns that differ, in column order (null equals null; none for added
    and removed rows).  The other columns hold the row as it is in ``after``, or
    as it was for removed ones.  Both tables have the same columns and at most
    one row per key; comparing a table with itself gives no rows.
    """
    columns = before.columns
    rest = [c for c in columns if c != key]
    old = before.select(F.col(key), F.struct(*rest).alias("old"))
    new = after.select(F.col(key), F.struct(*rest).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in rest]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(
        key,
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.coalesce("new", "old")[c].alias(c) for c in rest],
    )


def apply_changes(before: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The later load, made from the earlier one and the feed between them."""
    kept = before.join(feed.select(key), key, "left_anti").select(*before.columns)
    return kept.unionByName(feed.where("change <> 'removed'").select(*before.columns))
