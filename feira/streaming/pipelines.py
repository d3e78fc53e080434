"""Streaming pipelines over raw order and line streams.

Sources are streaming DataFrames of raw rows (for example
``spark.readStream.schema(RAW_SCHEMAS['orders_raw']).parquet(folder)``);
static inputs (accounts, products) are read whole.  No watermark is set:
late rows of any age must still count, so join and dedupe state is kept for
the life of the stream, in RocksDB unless the session names another state
store.  Each ``start_*`` function returns the running ``StreamingQuery``;
``state_partitions`` sets how many state-store partitions a new stream gets
(by default the session's ``spark.sql.shuffle.partitions``).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.operators.cleaning import ITEM_COLUMNS, freight_of_lines, parse_items, parse_order_times
from feira.operators.quantiles import fill_with_median
from feira.plans.questions import month_of
from feira.schemas import RAW_SCHEMAS, TIME_COLUMNS, VALID_STATUSES
from feira.sources.versions import folder_names, remove_own


#: State outgrows the executors' heaps on large tables, so it is kept in RocksDB, within a fixed amount of memory.
#: Rows are not counted, since that costs another lookup for every row written.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None):
    """Start streams with RocksDB state, unless the session names a store, in ``partitions`` partitions.

    A stream copies the session's settings when it starts, so they are only
    changed while ``start()`` runs and restored right after.  A restarted stream
    keeps the store and the partitions in its checkpoint.
    """
    wanted = {key: value for key, value in STATE_STORE.items() if spark.conf.get(key, None) is None}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    old = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(writer, spark: SparkSession, state_partitions: int | None):
    with _state_settings(spark, state_partitions):
        return writer.start()


def read_raw_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw rows of ``table`` arriving as Parquet files in ``folder``, oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def clean_orders_stream(orders: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Streaming clean orders: exact duplicates dropped across batches, times parsed,
    valid statuses, accounts known (stream-static left-semi join)."""
    accounts = customers_raw.select("customer_id")
    deduped = orders.dropDuplicates()
    cleaned = parse_order_times(deduped).where(F.col("order_status").isin(*VALID_STATUSES))
    return cleaned.join(accounts, "customer_id", "left_semi").select(
        "order_id", "customer_id", "order_status", *TIME_COLUMNS
    )


def order_keys_stream(orders: DataFrame, customers_raw: DataFrame, columns: list[str]) -> DataFrame:
    """``order_id`` and the given columns of the streaming clean orders, for lines to join.

    Copies of an order are equal in these columns too, so they are dropped while
    the rows are narrow and whole orders are not kept in state.
    """
    valid = orders.where(F.col("order_status").isin(*VALID_STATUSES))
    known = valid.join(customers_raw.select("customer_id"), "customer_id", "left_semi")
    return parse_order_times(known).select("order_id", *columns).dropDuplicates()


def valid_lines_stream(items: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming deduplicated lines with a positive price and a known product; freight parsed."""
    deduped = items.dropDuplicates()
    return parse_items(deduped).where(F.col("price") > 0).join(products.select("product_id"), "product_id", "left_semi")


def _lines_with_orders(items: DataFrame, orders: DataFrame, products: DataFrame, customers_raw: DataFrame,
                       order_cols: list) -> DataFrame:
    """Valid lines joined to their clean order: a line waits in state until its order arrives."""
    lines = valid_lines_stream(items, products).withColumnRenamed("order_id", "line_order_id")
    clean = order_keys_stream(orders, customers_raw, order_cols)
    joined = lines.join(clean, F.col("line_order_id") == F.col("order_id"), "inner")
    return joined.drop("line_order_id")


def start_clean_orders(
    orders: DataFrame,
    customers_raw: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append cleaned orders to the Parquet table at ``target`` (exactly-once file sink)."""
    writer = (
        clean_orders_stream(orders, customers_raw)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, orders.sparkSession, state_partitions)


def start_clean_order_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers_raw: DataFrame,
    target: str,
    freight_target: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the two streams behind the clean lines table.

    One writes every valid line once its order has arrived (freight still
    unfilled) to ``target``; the other records all lines as they arrive to
    ``freight_target``.  When the streams end, ``finalize_order_items`` drops
    the copies among them and takes the fill value, so this stream needs no state.
    """
    lines = _lines_with_orders(items, orders, products, customers_raw, []).select(*ITEM_COLUMNS)
    queries = []
    for df, path, name in ((lines, target, "lines"), (items, freight_target, "freight")):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(_start(writer, items.sparkSession, state_partitions))
    return queries


def finalize_order_items(spark: SparkSession, lines_path: str, freight_path: str, target: str) -> DataFrame:
    """Fill freight gaps of the streamed lines with the median over all deduplicated lines."""
    lines = spark.read.parquet(lines_path)
    freight = freight_of_lines(spark.read.schema(RAW_SCHEMAS["order_items_raw"]).parquet(freight_path))
    filled = fill_with_median(lines, "freight_value", over=freight).select(*ITEM_COLUMNS)
    filled.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _period(kind: str) -> F.Column:
    ts = F.col("order_purchase_timestamp")
    return month_of(ts) if kind == "month" else ts.cast("date")


def start_revenue(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers_raw: DataFrame,
    target: str,
    checkpoint: str,
    period: str = "month",
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep delivered revenue and orders per purchase ``period`` ('month' or 'day') current.

    Matched delivered lines of each micro-batch are reduced to one row per
    (period, order) and written as that batch's delta folder, replaced
    wholesale if the batch is replayed.  The periods touched by the batch are
    then recomputed from all deltas of those periods (folders are
    partitioned by period, so only they are read) and merged into the small
    result table.  Late rows update their own, older period.  A running stream
    removes old versions of the result that it wrote itself.
    """
    delivered = orders.where(F.col("order_status") == "delivered")
    joined = _lines_with_orders(items, delivered, products, customers_raw, ["order_purchase_timestamp"])
    if period == "day":
        joined = joined.where(F.col("order_purchase_timestamp").isNotNull())
    lines = joined.select("order_id", _period(period).alias("period"), "price")
    deltas_path = f"{target}/_deltas"
    result_path = f"{target}/result"
    written: list[int] = []  # result versions of this run that are still there

    def merge(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        per_order = batch.groupBy("period", "order_id").agg(F.sum("price").alias("revenue")).persist()
        # Delta folders are split by the month of the period (and the batch),
        # so a touched day or month reads only its month's folders.
        (
            per_order.withColumns({"bucket": F.trunc("period", "month"), "epoch": F.lit(epoch_id)})
            .repartitionByRange("bucket", "order_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "epoch")
            .parquet(deltas_path)
        )
        touched = [r["period"] for r in per_order.select("period").distinct().collect()]
        per_order.unpersist()
        if not touched:
            return
        buckets = sorted({t.replace(day=1) for t in touched if t is not None})
        in_buckets = F.col("bucket").isin(*buckets) if buckets else F.lit(False)
        cond = F.col("period").isin(*[t for t in touched if t is not None])
        if None in touched:
            in_buckets = in_buckets | F.col("bucket").isNull()
            cond = cond | F.col("period").isNull()
        fresh = (
            s.read.parquet(deltas_path)
            .where(in_buckets)
            .where(cond)
            .groupBy("period", "order_id")
            .agg(F.sum("revenue").alias("revenue"))
            .groupBy("period")
            .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
        )
        previous = _latest_result(s, result_path, before=epoch_id)
        if previous is not None:
            kept = previous.join(fresh.select("period"), previous["period"].eqNullSafe(fresh["period"]), "left_anti")
            fresh = kept.unionByName(fresh)
        # Each batch writes a new version of the (small) result; a replayed
        # batch rewrites its own version with the same content.
        fresh.coalesce(1).write.mode("overwrite").parquet(f"{result_path}/epoch={epoch_id}")
        written.append(epoch_id)
        while len(written) > KEPT_RESULTS:
            remove_own(s, f"{result_path}/epoch={written.pop(0)}")

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, items.sparkSession, state_partitions)


RESULT_SCHEMA = "period date, revenue decimal(38,2), orders bigint"
#: How many versions of the result a running stream keeps.  A batch replayed after a crash needs the one
#: before it, so at least 2; more of them serve readers that have opened an older one.
KEPT_RESULTS = 10


def _latest_result(spark: SparkSession, result_path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of the result table (older than ``before`` if given), or None.

    A version is one file with at least one row, so a folder that a crash left
    without files is passed over.
    """
    epochs = [int(name.removeprefix("epoch=")) for name in folder_names(spark, result_path) if name.startswith("epoch=")]
    for epoch in sorted(epochs, reverse=True):
        if before is None or epoch < before:
            version = spark.read.schema(RESULT_SCHEMA).parquet(f"{result_path}/epoch={epoch}")
            if not version.isEmpty():
                return version
    return None


def revenue_result(spark: SparkSession, target: str, period: str = "month") -> DataFrame:
    """The current revenue table written by ``start_revenue``, in the query's shape."""
    df = _latest_result(spark, f"{target}/result")
    if df is None:
        df = spark.createDataFrame([], "period date, revenue decimal(38,2), orders bigint")
    money = F.round(F.col("revenue"), 2).cast("decimal(38,2)")
    if period == "month":
        return df.select(F.col("period").cast("date").alias("month"), money.alias("revenue"), F.col("orders").cast("bigint")).orderBy(
            F.col("month").asc_nulls_last()
        )
    return df.select(F.col("period").cast("date").alias("day"), F.col("orders").cast("bigint"), money.alias("revenue")).orderBy("day")
