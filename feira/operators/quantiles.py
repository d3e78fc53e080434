"""Exact quantiles without sorting the whole column in one place.

``exact_quantiles`` returns linearly interpolated quantiles (the value at
position q * (n - 1) of the sorted values), the same way at every size:

1. Rows are counted per distinct value, which collapses repeated values before
   anything moves, and the values are range-partitioned.
2. Only the number of rows per partition reaches the driver.  It tells which
   partitions hold the wanted ranks.
3. Running counts inside those partitions give the values at the ranks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.session import freeze

_V = "_qv"


def _ranks(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """For each quantile the two neighbouring ranks and the weight of the upper one."""
    positions = [q * (n - 1) for q in probs]
    return [(math.floor(p), min(math.floor(p) + 1, n - 1), p - math.floor(p)) for p in positions]


def _values_at(counts: DataFrame, sizes: list[tuple[int, int]], ranks: set[int]) -> dict[int, float]:
    """The value at each rank; ``sizes`` lists (partition, rows) in value order."""
    hit = F.lit(False)
    start, starts = 0, {}
    for part, size in sizes:
        starts[part] = start
        for rank in ranks:
            if start <= rank < start + size:
                inside = (F.col("upto") > rank - start) & (F.col("upto") - F.col("c") <= rank - start)
                hit = hit | ((F.col("part") == part) & inside)
        start += size
    needed = [p for p, size in sizes if any(starts[p] <= r < starts[p] + size for r in ranks)]
    upto = F.sum("c").over(Window.partitionBy("part").orderBy(_V))
    rows = counts.where(F.col("part").isin(needed)).withColumn("upto", upto).where(hit).collect()
    return {
        rank: row[_V]
        for row in rows
        for rank in ranks
        if row["upto"] - row["c"] <= rank - starts[row["part"]] < row["upto"]
    }


def _value_counts(df: DataFrame, column: str | Column) -> tuple[DataFrame, list[tuple[int, int]], int]:
    """Range-partitioned value counts, (partition, rows) in value order, and the number of rows.

    Nulls and NaN are left out.
    """
    c = F.col(column) if isinstance(column, str) else column
    values = df.select(c.cast("double").alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V))
    ranged = values.groupBy(_V).agg(F.count("*").alias("c")).repartitionByRange(_V)
    # Frozen, because range bounds come from a sample and must not change between the passes.
    counts = freeze(ranged.withColumn("part", F.spark_partition_id()))
    sizes = [tuple(r) for r in counts.groupBy("part").agg(F.sum("c")).orderBy("part").collect()]
    return counts, sizes, sum(size for _, size in sizes)


def exact_quantiles(df: DataFrame, column: str | Column, probs: list[float]) -> tuple[int, list[float | None]]:
    """Count of non-null values and their exact interpolated quantiles.

    NaN counts as missing.  Returns ``(n, [quantile per prob])``; quantiles are
    None when there is no value.
    """
    counts, sizes, n = _value_counts(df, column)
    if n == 0:
        return 0, [None for _ in probs]
    targets = _ranks(n, probs)
    found = _values_at(counts, sizes, {r for low, high, _ in targets for r in (low, high)})
    return n, [found[low] + (found[high] - found[low]) * weight for low, high, weight in targets]


def values_at_shares(df: DataFrame, column: str | Column, shares: list[float]) -> list[float | None]:
    """For each share above 0, the smallest value that at least this share of the values doesn't exceed.

    These are values of the column itself, never means of two; None when there is none.
    """
    counts, sizes, n = _value_counts(df, column)
    if n == 0:
        return [None for _ in shares]
    ranks = [math.ceil(Fraction(share).limit_denominator(10**6) * n) - 1 for share in shares]
    found = _values_at(counts, sizes, set(ranks))
    return [found[rank] for rank in ranks]


def exact_median(df: DataFrame, column: str | Column) -> float | None:
    """Exact median (mean of the two middle values when the count is even)."""
    return exact_quantiles(df, column, [0.5])[1][0]


def fill_with_median(df: DataFrame, column: str, over: DataFrame | None = None) -> DataFrame:
    """Fill nulls of ``column`` with the exact median of its non-null values.

    The median is taken over ``over`` (default: ``df`` itself) and enters the
    plan as a literal; an all-null column stays null.
    """
    median = exact_median(over if over is not None else df, column)
    if median is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(median))))
