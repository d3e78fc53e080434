"""Profiling: table census, duplicates, cardinalities, value counts, summaries, samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.dedupe import data_columns
from feira.operators.quantiles import exact_quantiles


def type_name(dt) -> str:
    """A column type written as SQL names it ('string', 'bigint', 'decimal(18,2)', ...)."""
    return dt.simpleString()


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, column_names, column_types), one row per named table.

    Each count is a separate aggregation, so tables are counted in parallel
    stages; schemas come from the plans without touching data.
    """
    parts = []
    for name, df in tables.items():
        cols = data_columns(df)
        types = [type_name(df.schema[c].dataType) for c in cols]
        parts.append(
            df.agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.array(*[F.lit(c) for c in cols]).alias("column_names"),
                F.array(*[F.lit(t) for t in types]).alias("column_types"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and copies beyond the first, per table.

    Rows are grouped by every column (combined map-side); the copies of a
    row are ``count - 1`` of its group.
    """
    parts = []
    for name, df in tables.items():
        cols = data_columns(df)
        groups = df.groupBy(*cols).agg(F.count("*").alias("c"))
        parts.append(
            groups.agg(F.sum("c").alias("rows"), F.count("*").alias("distinct_rows")).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing values, distinct texts and longest text of every column of the named tables.

    Equal values of a column are counted map-side first, so a common value is
    never gathered in one task.  An empty table still has a row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = data_columns(df)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        stats = values.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
        )
        every = df.sparkSession.createDataFrame([(name, c) for c in cols], "table_name string, column_name string")
        parts.append(every.join(stats, "column_name", "left").select("table_name", "column_name", "rows", "missing", "distinct_values", "max_length"))
    return reduce(DataFrame.unionByName, parts).fillna(0, ["rows", "missing", "distinct_values"])


def key_cardinality(customers_raw: DataFrame, products_raw: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Distinct accounts and people; distinct category spellings before and after cleaning."""
    accounts = customers_raw.agg(F.count_distinct("customer_id").alias("accounts"))
    people = customers_raw.agg(F.count_distinct("customer_unique_id").alias("people"))
    raw_cats = products_raw.agg(F.count_distinct("product_category_name").alias("raw_categories"))
    clean_cats = products_clean.agg(F.count_distinct("product_category_name").alias("clean_categories"))
    return accounts.crossJoin(people).crossJoin(raw_cats).crossJoin(clean_cats)


def value_counts(df: DataFrame, column: str, n: int = 8, name: str | None = None, count_name: str = "count") -> DataFrame:
    """The ``n`` most frequent non-null values of ``column``; ties by value (code point order)."""
    out = name or column
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(out))
        .agg(F.count("*").alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(out).asc())
        .limit(n)
    )


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Moments come from one distributed aggregation; quartiles from
    ``exact_quantiles``, which never sorts a column in one place.
    """
    spark = df.sparkSession
    rows = []
    for c in columns:
        v = F.col(c).cast("double")
        stats = df.agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ).first()
        _, (p25, p50, p75) = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        rows.append((c, stats["n"], stats["mean"], stats["stddev"], stats["min"], p25, p50, p75, stats["max"]))
    schema = (
        "column_name string, n bigint, mean double, stddev double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Count and approximate quartiles per column (Greenwald-Khanna sketches, one pass).

    Rank error is at most ``1 / accuracy`` of the count; the sketches merge
    map-side, so the column is never sorted.
    """
    def figures(c: str):
        v = F.col(c).cast("double")
        return F.struct(F.count(v).alias("n"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q")).alias(c)

    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.n").alias("n"), *[F.col(f"{c}.q")[k].alias(p) for k, p in enumerate(("p25", "p50", "p75"))])
            for c in columns
        ]
    )
    return df.agg(*[figures(c) for c in columns]).select(F.inline(rows))


def sample_values(df: DataFrame, column: str, n: int = 8, seed: int = 42, label: str | None = None) -> DataFrame:
    """``n`` distinct rows drawn without replacement by a seeded hash order; value text unchanged.

    Ordering by a hash of the whole row and the seed is a top-n selection
    (each task keeps its n smallest), so drawing never sorts the table.
    Copies of a row hash alike and are told apart by nothing, so whichever
    copy is drawn gives the same output.
    """
    cols = data_columns(df)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (
        df.select(*cols).withColumn("_h", key)
        .orderBy("_h", *cols)
        .limit(n)
        .select(F.lit(label or column).alias("column_name"), F.col(column).cast("string").alias("value"))
    )
