"""Stress-test inputs: defect injection shown on the clean tables of a folder.

Each runner applies one injector with a fixed seed; any keyed table works
the same way through ``feira.operators.noise``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import noise
from feira.operators.cleaning import clean_all
from feira.operators.integrity import item_surrogate_ids
from feira.plans.load import load_raw

SEED = "feira"


def _clean(spark: SparkSession, source_dir: str):
    return clean_all(load_raw(spark, source_dir))


def run_inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return noise.inject_duplicates(_clean(spark, source_dir).orders, "order_id", SEED, 0.01)


def run_inject_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    items = item_surrogate_ids(_clean(spark, source_dir).order_items)
    return noise.inject_nulls(items, "freight_value", "id", SEED, 0.03)


def run_inject_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return noise.inject_date_formats(_clean(spark, source_dir).orders, "order_purchase_timestamp", "order_id", SEED, 0.12)


def run_inject_price_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    items = item_surrogate_ids(_clean(spark, source_dir).order_items)
    return noise.inject_price_formats(items, "price", "id", SEED)


def run_inject_text_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return noise.inject_text_variants(_clean(spark, source_dir).customers, "customer_city", "customer_id", SEED)


def run_inject_category_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return noise.inject_category_variants(
        _clean(spark, source_dir).products, "product_category_name", "product_id", SEED
    )


def run_inject_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    items = item_surrogate_ids(_clean(spark, source_dir).order_items)
    return noise.inject_orphans(items, "product_id", "id", SEED, 0.005)


def run_inject_invalid_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    items = item_surrogate_ids(_clean(spark, source_dir).order_items)
    return noise.inject_invalid_prices(items, "price", "id", SEED, 0.002)
