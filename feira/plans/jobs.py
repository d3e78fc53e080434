"""Whole jobs: the validated load, clustered layouts, KPI export and refresh, ingestion.

Each job takes its input folder and an output folder.  The ``run_*``
helpers pick the output folder from the session: ``feira.output.dir`` when
set, else a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formats import iso_time
from feira.operators.cleaning import CleanTables, clean_all
from feira.operators.dedupe import data_columns
from feira.operators.integrity import cleaning_audit, foreign_key_violations, item_surrogate_ids, primary_key_violations
from feira.operators import noise
from feira.plans.kpis import KpiSet, recent_trend
from feira.plans.load import load_raw
from feira.plans.publishing import FrozenTables, load_published, publish_tables
from feira.plans.questions import month_of
from feira.plans.reports import bundle_json, report_bundle
from feira.schemas import RAW_OF_CLEAN
from feira.session import freeze, output_root
from feira.sources.raw import POSITION_FILE, POSITION_ROW, RawTables, read_raw_csv
from feira.sources.sinks import export_csv, write_clustered, write_json_document, write_table

log = logging.getLogger("feira.jobs")


class PublishBlocked(RuntimeError):
    """Raised when key checks fail; nothing has been written."""


# Load ----------------------------------------------------------------------------------


def _frozen(t: CleanTables) -> FrozenTables:
    """The five clean tables, each computed once and frozen (reliable checkpoint)."""
    return FrozenTables(
        customers=freeze(t.customers),
        sellers=freeze(t.sellers),
        products=freeze(t.products),
        orders=freeze(t.orders),
        lines=freeze(t.order_items),
    )


def clean_and_load(spark: SparkSession, raw: RawTables, target: str) -> DataFrame:
    """Clean the five extracts, validate keys, then replace the five clean tables in one switch.

    Keys are checked before any of the five is written; every violation is
    listed beside the target, in ``<target>_key_violations``, and one is enough
    to raise ``PublishBlocked`` and leave the previous tables untouched.
    ``cleaning_audit`` under the target records the rows dropped per reason.
    The lines get dense ids (frozen by a checkpoint), so a rerun writes the same
    rows.  Read the tables with ``load_published``.
    Returns (table_name, raw_rows, clean_rows).
    """
    # The key checks and the writes read the same materialized rows.
    frozen = _frozen(clean_all(raw))
    items = item_surrogate_ids(frozen.order_items)
    base = target.rstrip("/")
    bad = {"primary": primary_key_violations(frozen, items), "foreign": foreign_key_violations(frozen)}
    for name, rows in bad.items():
        write_table(rows, f"{base}_key_violations/{name}")
    found = {name: spark.read.parquet(f"{base}_key_violations/{name}").count() for name in bad}
    if any(found.values()):
        raise PublishBlocked(f"key violations {found}, no table published; they are listed in {base}_key_violations")
    clean = {
        "customers": frozen.customers,
        "sellers": frozen.sellers,
        "products": frozen.products,
        "orders": frozen.orders,
        "order_items": items,
    }
    write_table(cleaning_audit(raw, frozen), f"{base}/cleaning_audit")
    publish_tables(clean, base)
    written = load_published(spark, base).by_name()
    raw_by_name = raw.by_name()
    counts = [(name, raw_by_name[RAW_OF_CLEAN[name]].count(), written[name].count()) for name in clean]
    return spark.createDataFrame(counts, "table_name string, raw_rows bigint, clean_rows bigint")


def run_clean_and_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_and_load(spark, load_raw(spark, source_dir), output_root(spark, "clean_tables"))


# Sales mart ----------------------------------------------------------------------------


def _one_row_each(df: DataFrame, key: str) -> DataFrame:
    """One row per key (the smallest), so that a lookup never multiplies rows."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*rest)).alias("row")).select(key, "row.*")


def sales_mart(published: FrozenTables, target: str) -> DataFrame:
    """Write one wide table with a row per published order line and all its attributes; read it back.

    Lines of unknown sellers stay, with null seller columns.  Lines get their
    order last, with its account already joined, so that they are shuffled while
    they are still narrow.
    """
    orders = published.orders.join(_one_row_each(published.customers, "customer_id"), "customer_id", "left")
    wide = (
        published.order_items.join(_one_row_each(published.products, "product_id"), "product_id", "left")
        .join(_one_row_each(published.sellers, "seller_id"), "seller_id", "left")
        .join(_one_row_each(orders, "order_id"), "order_id", "left")
    )
    columns = [c for df in (published.order_items, published.orders, published.customers, published.products, published.sellers) for c in df.columns]
    write_table(wide.select(*dict.fromkeys(columns)), target)
    return wide.sparkSession.read.parquet(target)


# Layouts -------------------------------------------------------------------------------


def clustered_orders_layout(orders: DataFrame, target: str) -> DataFrame:
    """Write clean orders partitioned by purchase month, sorted by account and purchase time.

    Returns the written table read back (same rows as the input, plus
    ``purchase_month``).
    """
    with_month = orders.withColumn("purchase_month", month_of("order_purchase_timestamp"))
    write_clustered(
        with_month,
        target,
        cluster_by=["customer_id"],
        sort_by=["customer_id", "order_purchase_timestamp"],
        partition_by=["purchase_month"],
    )
    spark = orders.sparkSession
    back = spark.read.parquet(target)
    return back.select(*orders.columns, F.col("purchase_month").cast("date").alias("purchase_month"))


def clustered_items_layout(items_with_ids: DataFrame, target: str) -> DataFrame:
    """Write lines with ids clustered by order and sorted by order, product and seller; read back."""
    write_clustered(items_with_ids, target, ["order_id"], ["order_id", "product_id", "seller_id"])
    return items_with_ids.sparkSession.read.parquet(target).select(*items_with_ids.columns)


def run_clustered_orders_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    t = clean_all(load_raw(spark, source_dir))
    return clustered_orders_layout(t.orders, output_root(spark, "orders_by_month"))


def run_clustered_items_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    t = clean_all(load_raw(spark, source_dir))
    return clustered_items_layout(item_surrogate_ids(t.order_items), output_root(spark, "order_items_by_order"))


# KPI export and refresh ----------------------------------------------------------------


def export_kpis(k: KpiSet, target: str) -> DataFrame:
    """Write the four KPI reports as header CSV files under ``target``; return the summary.

    The fact is persisted while the reports are written, so it is computed
    once for all of them.
    """
    spark = k.fact.sparkSession
    k.persist()
    try:
        monthly = k.monthly.persist()
        summary = k.summary.persist()
        export_csv(monthly, f"{target}/monthly_trend", ["month"])
        export_csv(k.category, f"{target}/category_breakdown", [F.col("revenue").desc(), "category"])
        export_csv(k.region, f"{target}/region_breakdown", [F.col("revenue").desc(), "customer_state"])
        export_csv(summary.orderBy("position").drop("position"), f"{target}/kpi_summary")
        for row in recent_trend(monthly).collect():
            log.info("recent month %s revenue %s growth %s", row["month"], row["revenue"], row["mom_growth_pct"])
        metrics = spark.createDataFrame(summary.orderBy("position").collect(), summary.schema)
        for report in (monthly, summary):
            report.unpersist()
        return metrics
    finally:
        k.unpersist()


def run_kpi_export(spark: SparkSession, source_dir: str) -> DataFrame:
    k = KpiSet(clean_all(load_raw(spark, source_dir)))
    return export_kpis(k, output_root(spark, "exports"))


def kpi_refresh(k: KpiSet, target: str) -> DataFrame:
    """Recompute every KPI report and the dashboard bundle; return the latest month row.

    Nothing is carried between runs: a rerun recomputes and overwrites the
    same files.  Any failure propagates, so a scheduler sees the run fail.
    """
    started = time.time()
    spark = k.fact.sparkSession
    k.persist()
    try:
        monthly = k.monthly.persist()
        export_csv(monthly, f"{target}/monthly_trend", ["month"])
        summary = k.summary.persist()
        category = k.category.persist()
        region = k.region.persist()
        export_csv(category, f"{target}/category_breakdown", [F.col("revenue").desc(), "category"])
        export_csv(region, f"{target}/region_breakdown", [F.col("revenue").desc(), "customer_state"])
        export_csv(summary.orderBy("position").drop("position"), f"{target}/kpi_summary")
        write_json_document(bundle_json(report_bundle(monthly, summary, category, region)), f"{target}/dashboard_data")
        result = monthly.agg(
            F.max_by(F.struct("month", "revenue"), "month").alias("latest"), F.count("*").alias("months")
        ).select(
            F.col("latest.month").alias("latest_month"),
            F.col("latest.revenue").alias("latest_month_revenue"),
            "months",
        )
        row = result.first()
        for report in (monthly, summary, category, region):
            report.unpersist()
        log.info(
            "KPI refresh done in %.1fs; latest month %s, revenue %s",
            time.time() - started,
            row["latest_month"],
            row["latest_month_revenue"],
        )
        return spark.createDataFrame(
            [tuple(row)], "latest_month date, latest_month_revenue decimal(38,2), months bigint"
        )
    finally:
        k.unpersist()


def run_kpi_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    k = KpiSet(clean_all(load_raw(spark, source_dir)))
    return kpi_refresh(k, output_root(spark, "exports"))


# Ingestion -----------------------------------------------------------------------------


#: Rows in a CSV file at most: fields may hold line breaks, so one task has to read a whole file.
CSV_ROWS = 250_000


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a raw table as header CSV: every field quoted, quotes doubled, null as empty."""
    (
        df.select(*data_columns(df))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_ROWS)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_raw_extracts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV extracts of a raw table with its declared all-text schema."""
    return read_raw_csv(spark, path, table)


# Round trip ----------------------------------------------------------------------------


def _as_raw_text(df: DataFrame, keep: tuple[str, ...] = ("order_item_id",)) -> DataFrame:
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def dirty_copy(t: CleanTables | FrozenTables, items_with_ids: DataFrame, seed: str = "rt") -> RawTables:
    """Raw extracts made from clean tables with every defect injected."""
    customers = noise.inject_text_variants(t.customers, "customer_city", "customer_id", f"{seed}-city")
    customers = noise.inject_duplicates(customers, "customer_id", f"{seed}-cdup")
    customers = customers.withColumn(
        "customer_zip_code_prefix", F.lpad(F.col("customer_zip_code_prefix").cast("string"), 5, "0")
    )
    sellers = noise.inject_text_variants(t.sellers, "seller_city", "seller_id", f"{seed}-scity")
    sellers = noise.inject_duplicates(sellers, "seller_id", f"{seed}-sdup")
    products = noise.inject_category_variants(t.products, "product_category_name", "product_id", f"{seed}-cat")
    products = products.withColumn("product_weight_g", F.col("product_weight_g").cast("bigint").cast("string"))
    orders = t.orders
    for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        orders = noise.inject_date_formats(orders, c, "order_id", f"{seed}-{c}")
    orders = orders.withColumn(
        "order_estimated_delivery_date", iso_time("order_estimated_delivery_date")
    )
    orders = noise.inject_duplicates(orders, "order_id", f"{seed}-odup")
    items = noise.inject_invalid_prices(items_with_ids, "price", "id", f"{seed}-bad")
    items = noise.inject_orphans(items, "product_id", "id", f"{seed}-orph")
    items = noise.inject_nulls(items, "freight_value", "id", f"{seed}-frt", 0.03)
    items = noise.inject_price_formats(items, "price", "id", f"{seed}-fmt")
    items = noise.inject_duplicates(items, "id", f"{seed}-idup").drop("id")
    products = products.withColumns({POSITION_FILE: F.lit(""), POSITION_ROW: F.col("product_id")})
    return RawTables(
        customers=_as_raw_text(customers),
        sellers=_as_raw_text(sellers),
        products=products.select(*[F.col(c).cast("string").alias(c) for c in products.columns]),
        orders=_as_raw_text(orders),
        order_items=_as_raw_text(items),
    )


def compare_tables(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(table_name, unchanged, lost, appeared) as multiset comparisons of whole rows."""
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count("*").alias("nb"))
    a = after.select(*cols).groupBy(*cols).agg(F.count("*").alias("na"))
    joined = b.join(a, [b[c].eqNullSafe(a[c]) for c in cols], "full")
    nb = F.coalesce(F.col("nb"), F.lit(0))
    na = F.coalesce(F.col("na"), F.lit(0))
    return joined.agg(
        F.sum(F.least(nb, na)).alias("unchanged"),
        F.sum(F.greatest(nb - na, F.lit(0))).alias("lost"),
        F.sum(F.greatest(na - nb, F.lit(0))).alias("appeared"),
    ).select(F.lit(name).alias("table_name"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("unchanged", "lost", "appeared")])


def cleaning_round_trip(raw: RawTables, seed: str = "rt") -> DataFrame:
    """Inject every defect into the clean tables, clean again, and compare with the originals.

    Per table: rows that came back unchanged, rows lost (dropped or altered)
    and rows that appeared (altered values).  Lines are compared without ids.
    The clean tables are frozen, since both the dirty copy and the comparison read them.
    """
    t = _frozen(clean_all(raw))
    items = item_surrogate_ids(t.order_items)
    dirty = dirty_copy(t, items, seed)
    again = clean_all(dirty)
    parts = [
        compare_tables("customers", t.customers, again.customers),
        compare_tables("sellers", t.sellers, again.sellers),
        compare_tables("products", t.products, again.products),
        compare_tables("orders", t.orders, again.orders),
        compare_tables("order_items", items.drop("id"), again.order_items),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_cleaning_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning_round_trip(load_raw(spark, source_dir))
