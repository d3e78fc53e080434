"""Streaming jobs give the batch results, across batch boundaries and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feira.operators.cleaning import clean_products
from feira.plans.load import load_clean
from feira.plans.questions import monthly_revenue
from feira.schemas import RAW_SCHEMAS
from feira.sources.raw import read_raw
from feira.streaming import pipelines as p


def stage(spark, sf_dir, table, folder, parts, which):
    df = read_raw(spark, sf_dir, table, with_position=True)
    n = df.count()
    size = -(-n // parts)
    for b in which:
        rows = df.where((F.col("_src_row") >= b * size) & (F.col("_src_row") < (b + 1) * size)).drop("_src_file", "_src_row")
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b={b:04d}"))


def test_clean_orders_stream_with_restart(spark, small_dir, scratch):
    customers = read_raw(spark, small_dir, "customers_raw")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for phase in ([0, 1], [2, 3]):
        stage(spark, small_dir, "orders_raw", src, 4, phase)
        stream = p.read_raw_stream(spark, f"{src}/*", "orders_raw", files_per_batch=1)
        p.start_clean_orders(stream, customers, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = load_clean(spark, small_dir).orders
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_a_result_folder_without_files_reads_as_no_result_yet(spark, scratch):
    # A crash during the first write leaves only this.
    os.makedirs(os.path.join(scratch, "result", "epoch=0", "_temporary"))
    assert p.revenue_result(spark, scratch).count() == 0


def test_revenue_and_lines_streams_match_batch(spark, small_dir, scratch):
    customers = read_raw(spark, small_dir, "customers_raw")
    products = clean_products(read_raw(spark, small_dir, "products_raw", with_position=True))
    o_src, i_src = os.path.join(scratch, "orders"), os.path.join(scratch, "items")
    for phase in ([0, 1], [2]):
        stage(spark, small_dir, "order_items_raw", i_src, 3, phase)
        stage(spark, small_dir, "orders_raw", o_src, 3, phase)
        o = p.read_raw_stream(spark, f"{o_src}/*", "orders_raw", files_per_batch=1)
        i = p.read_raw_stream(spark, f"{i_src}/*", "order_items_raw", files_per_batch=1)
        p.start_revenue(i, o, products, customers, os.path.join(scratch, "rev"), os.path.join(scratch, "ck1")).awaitTermination()
        o = p.read_raw_stream(spark, f"{o_src}/*", "orders_raw", files_per_batch=1)
        i = p.read_raw_stream(spark, f"{i_src}/*", "order_items_raw", files_per_batch=1)
        for q in p.start_clean_order_items(i, o, products, customers, os.path.join(scratch, "lines"), os.path.join(scratch, "freight"), os.path.join(scratch, "ck2")):
            q.awaitTermination()
    t = load_clean(spark, small_dir)
    got = p.revenue_result(spark, os.path.join(scratch, "rev"), "month")
    want = monthly_revenue(t.orders, t.lines)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    lines = p.finalize_order_items(spark, os.path.join(scratch, "lines"), os.path.join(scratch, "freight"), os.path.join(scratch, "final"))
    assert lines.count() == t.order_items.count()
    assert lines.exceptAll(t.order_items).count() == 0


def test_freight_gaps_take_the_median_of_distinct_lines_without_state(spark, scratch):
    time = "2024-01-01 00:00:00"
    orders = spark.createDataFrame([("o", "c", "delivered", *[time] * 5)], RAW_SCHEMAS["orders_raw"])
    rows = [("o", 1, "p", "s", "10.00", "1.00"), ("o", 2, "p", "s", "10.00", "5.00"), ("o", 3, "p", "s", "10.00", None)]
    for name, copies in (("a", rows), ("b", [rows[1], rows[1]])):
        spark.createDataFrame(copies, RAW_SCHEMAS["order_items_raw"]).coalesce(1).write.parquet(f"{scratch}/items/{name}")
    orders.write.parquet(f"{scratch}/orders/a")
    queries = p.start_clean_order_items(
        p.read_raw_stream(spark, f"{scratch}/items/*", "order_items_raw", files_per_batch=1),
        p.read_raw_stream(spark, f"{scratch}/orders/*", "orders_raw"),
        spark.createDataFrame([("p",)], "product_id string"),
        spark.createDataFrame([("c",)], "customer_id string"),
        *(f"{scratch}/{name}" for name in ("lines", "freight", "ck")),
        state_partitions=2,
    )
    for query in queries:
        query.awaitTermination()
    assert [len(query.lastProgress["stateOperators"]) for query in queries] == [3, 0]
    lines = p.finalize_order_items(spark, f"{scratch}/lines", f"{scratch}/freight", f"{scratch}/final")
    assert sorted((r.order_item_id, r.freight_value) for r in lines.collect()) == [(1, 1.0), (2, 5.0), (3, 3.0)]


def test_a_running_revenue_stream_keeps_only_the_last_results(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(p, "KEPT_RESULTS", 2)
    customers = read_raw(spark, small_dir, "customers_raw")
    products = clean_products(read_raw(spark, small_dir, "products_raw", with_position=True))
    o_src, i_src, out = (os.path.join(scratch, x) for x in ("orders", "items", "rev"))
    stage(spark, small_dir, "order_items_raw", i_src, 4, range(4))
    stage(spark, small_dir, "orders_raw", o_src, 4, range(4))
    o = p.read_raw_stream(spark, f"{o_src}/*", "orders_raw", files_per_batch=1)
    i = p.read_raw_stream(spark, f"{i_src}/*", "order_items_raw", files_per_batch=1)
    p.start_revenue(i, o, products, customers, out, os.path.join(scratch, "ck"), state_partitions=4).awaitTermination()
    assert len(os.listdir(os.path.join(out, "result"))) == 2
    t = load_clean(spark, small_dir)
    want = monthly_revenue(t.orders, t.lines)
    assert sorted(p.revenue_result(spark, out, "month").collect(), key=str) == sorted(want.collect(), key=str)


def test_state_is_kept_outside_the_heap_unless_the_session_names_a_store(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.range(20).selectExpr("id % 5 AS id").write.parquet(os.path.join(scratch, "in"))

    def state(name):
        rows = spark.readStream.schema("id long").parquet(os.path.join(scratch, "in")).dropDuplicates()
        writer = rows.writeStream.format("parquet").option("path", os.path.join(scratch, name))
        writer = writer.option("checkpointLocation", os.path.join(scratch, f"{name}-ck")).trigger(availableNow=True)
        query = p._start(writer, spark, 2)
        query.awaitTermination()
        assert spark.read.parquet(os.path.join(scratch, name)).count() == 5
        return query.lastProgress["stateOperators"][0]

    assert any(name.startswith("rocksdb") for name in state("usual")["customMetrics"])
    assert spark.conf.get(key, None) is None
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert not any(name.startswith("rocksdb") for name in state("named")["customMetrics"])
    finally:
        spark.conf.unset(key)
