"""Key checks, audit counts, rejected lines and unreadable values.

The checks are queries, not constraints: a publishing job runs them and
refuses to write when any returns a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.parse import parse_number, to_nullable_int
from feira.operators.cleaning import ITEM_COLUMNS, CleanTables, flag_items, parse_items, parse_order_times
from feira.operators.dedupe import dedupe_exact
from feira.operators.surrogate import with_dense_ids
from feira.schemas import TIME_COLUMNS
from feira.sources.raw import RawTables

ITEM_ORDER = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]


def item_surrogate_ids(items: DataFrame) -> DataFrame:
    """Clean lines numbered 1..N in ascending order of all their columns."""
    return with_dense_ids(items, ITEM_ORDER, "id").select("id", *ITEM_COLUMNS)


def key_violations(df: DataFrame, key: str, label: str) -> DataFrame:
    """(key_column, key_value, rows) for key values that are null or held by several rows."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(F.lit(label).alias("key_column"), F.col(key).cast("string").alias("key_value"), "rows")
    )


def primary_key_violations(t: CleanTables, items_with_ids: DataFrame) -> DataFrame:
    """Null or repeated primary keys over the five clean tables."""
    checks = [
        key_violations(t.customers, "customer_id", "customers.customer_id"),
        key_violations(t.sellers, "seller_id", "sellers.seller_id"),
        key_violations(t.products, "product_id", "products.product_id"),
        key_violations(t.orders, "order_id", "orders.order_id"),
        key_violations(items_with_ids, "id", "order_items.id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str, label: str) -> DataFrame:
    """(relation, key_value, rows) for non-null child values with no parent row.

    Child values are counted first (combined map-side), so the anti join sees
    one row per distinct value; a value held by a third of the rows is one row.
    """
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    parents = parent.select(F.col(key).alias(column))
    return counted.join(parents, column, "left_anti").select(
        F.lit(label).alias("relation"), F.col(column).cast("string").alias("key_value"), "rows"
    )


def foreign_key_violations(t: CleanTables) -> DataFrame:
    """Child keys without a parent: orders -> customers; lines -> orders, products, sellers."""
    items = t.lines
    checks = [
        orphans(t.orders, "customer_id", t.customers, "customer_id", "orders.customer_id"),
        orphans(items, "order_id", t.orders, "order_id", "order_items.order_id"),
        orphans(items, "product_id", t.product_categories, "product_id", "order_items.product_id"),
        orphans(items, "seller_id", t.sellers, "seller_id", "order_items.seller_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def cleaning_audit(raw: RawTables, t: CleanTables) -> DataFrame:
    """Rows before and after cleaning per table, plus line drops by reason (13 rows).

    The lines that stay and those dropped for each reason come from one aggregation.
    """

    def rows(table: str, step: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), F.lit(step).alias("step"), "rows")

    clean = {"customers": t.customers, "sellers": t.sellers, "products": t.product_categories, "orders": t.orders}
    parts = [rows(name, "clean", df) for name, df in clean.items()]
    parts += [rows(name.removesuffix("_raw"), "raw", df) for name, df in raw.by_name().items()]
    flagged = flag_items(raw.order_items, t.product_categories, t.orders)
    valid = ~F.col("invalid_price")
    drops = flagged.agg(
        F.count_if(valid & ~F.col("unknown_product") & ~F.col("unknown_order")).alias("clean"),
        F.count_if("invalid_price").alias("invalid_price"),
        F.count_if(valid & F.col("unknown_product")).alias("unknown_product"),
        F.count_if(valid & F.col("unknown_order")).alias("unknown_order"),
    ).select(
        F.lit("order_items").alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("step"), F.col(s).alias("rows"))
                    for s in ("clean", "invalid_price", "unknown_product", "unknown_order")
                ]
            )
        ),
    )
    parts.append(drops)
    return reduce(DataFrame.unionByName, parts)


def item_rejections(raw_items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicated raw lines that cleaning drops, raw texts kept, with every failed reason."""
    flagged = flag_items(raw_items, products, orders, keep_raw=True)
    return flagged.where(F.col("invalid_price") | F.col("unknown_product") | F.col("unknown_order")).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("raw_price").alias("price"),
        F.col("raw_freight_value").alias("freight_value"),
        "invalid_price",
        "unknown_product",
        "unknown_order",
    )


def _with_raw(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicated rows with a copy of each column's text as ``raw_<column>``."""
    return dedupe_exact(df).withColumns({f"raw_{c}": F.col(c) for c in columns})


def _failures(parsed: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, raw_value, rows) for texts that were read as null."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNull(), F.col(f"raw_{c}")).alias("raw_value")) for c in columns
    ]
    return (
        parsed.select(F.inline(F.array(*cells)))
        .where(F.col("raw_value").isNotNull())
        .groupBy(F.lit(table).alias("table_name"), "column_name", "raw_value")
        .agg(F.count("*").alias("rows"))
    )


def parse_failures(raw: RawTables) -> DataFrame:
    """Raw texts whose reading gives null, counted per (table, column, text) after exact dedupe."""
    zip_code, weight, amounts = "customer_zip_code_prefix", "product_weight_g", ["price", "freight_value"]
    parts = [
        _failures(_with_raw(raw.customers, [zip_code]).withColumn(zip_code, to_nullable_int(zip_code)), "customers_raw", [zip_code]),
        _failures(_with_raw(raw.products, [weight]).withColumn(weight, parse_number(weight)), "products_raw", [weight]),
        _failures(parse_order_times(_with_raw(raw.orders, TIME_COLUMNS)), "orders_raw", TIME_COLUMNS),
        _failures(parse_items(_with_raw(raw.order_items, amounts)), "order_items_raw", amounts),
    ]
    return reduce(DataFrame.unionByName, parts)
