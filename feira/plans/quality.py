"""Data-quality queries over one folder of raw extracts: keys, audit, profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators import integrity, profiling
from feira.operators.cleaning import CleanTables, clean_all
from feira.plans.load import load_raw
from feira.session import freeze, output_root
from feira.sources.sinks import write_table


def _shared(t: CleanTables) -> CleanTables:
    """Compute the clean orders and lines once, for checks that read them several times."""
    t.orders = freeze(t.orders)
    t.lines = freeze(t.lines)
    return t


def run_item_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.item_surrogate_ids(clean_all(load_raw(spark, source_dir)).order_items)


def run_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = clean_all(load_raw(spark, source_dir))
    return integrity.primary_key_violations(t, integrity.item_surrogate_ids(t.order_items))


def run_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(_shared(clean_all(load_raw(spark, source_dir))))


def run_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    t = clean_all(raw)
    t.orders = freeze(t.orders)
    return integrity.cleaning_audit(raw, t)


def run_item_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    t = clean_all(raw)
    path = output_root(spark, "rejected_order_items")
    write_table(integrity.item_rejections(raw.order_items, t.product_categories, t.orders), path)
    return spark.read.parquet(path)


def run_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.parse_failures(load_raw(spark, source_dir))


def run_table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    t = clean_all(raw)
    # Filling gaps and numbering lines change no count, so unfilled, unnumbered tables stand in.
    tables = dict(raw.by_name())
    tables.update(
        {
            "customers": t.customers,
            "sellers": t.sellers,
            "products": t.product_categories,
            "orders": t.orders,
            "order_items": t.lines.select(F.lit(None).cast("bigint").alias("id"), "*"),
        }
    )
    return profiling.table_census(tables)


def run_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_rows(load_raw(spark, source_dir).by_name())


def run_key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    return profiling.key_cardinality(raw.customers, raw.products, clean_all(raw).product_categories)


def run_category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    products = clean_all(load_raw(spark, source_dir)).product_categories
    return profiling.value_counts(products, "product_category_name", 8, name="category", count_name="products")


def run_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    items = clean_all(load_raw(spark, source_dir)).order_items
    return profiling.numeric_summary(freeze(items.select("price", "freight_value")), ["price", "freight_value"])


def run_approx_numeric_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    items = clean_all(load_raw(spark, source_dir)).order_items
    return profiling.approx_quartiles(items, ["price", "freight_value"])


def raw_value_samples(raw, seed: int = 42, n: int = 8) -> DataFrame:
    """Seeded samples: raw prices, raw purchase times and non-null raw category spellings."""
    parts = [
        profiling.sample_values(raw.order_items, "price", n, seed),
        profiling.sample_values(raw.orders, "order_purchase_timestamp", n, seed),
        profiling.sample_values(
            raw.products.where(F.col("product_category_name").isNotNull()), "product_category_name", n, seed
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_raw_value_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_value_samples(load_raw(spark, source_dir))


def run_clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_all(load_raw(spark, source_dir)).customers


def run_clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_all(load_raw(spark, source_dir)).sellers


def run_clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_all(load_raw(spark, source_dir)).products


def run_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_all(load_raw(spark, source_dir)).orders


def run_clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_all(load_raw(spark, source_dir)).order_items
