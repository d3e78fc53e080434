"""Published tables, reports read back, CSV intake and an interrupted merge, on small made-up rows."""

import datetime as dt

import pytest
from feira.operators.profiling import column_profile
from feira.plans import analytics, jobs, kpis
from feira.plans.load import load_clean, load_raw
from feira.plans.sql import published
from feira.sources.raw import read_raw_csv
from feira.sources.sinks import export_csv


def test_reports_from_published_tables_equal_those_from_raw(spark, small_dir, scratch):
    jobs.clean_and_load(spark, load_raw(spark, small_dir), scratch)
    published = kpis.KpiSet(jobs.load_published(spark, scratch))
    expected = kpis.KpiSet(load_clean(spark, small_dir))
    for name in ("monthly", "category", "region"):
        assert sorted(map(str, getattr(published, name).collect())) == sorted(map(str, getattr(expected, name).collect()))
    steps = {(r.table_name, r.step) for r in spark.read.parquet(f"{scratch}/cleaning_audit").collect()}
    assert ("order_items", "invalid_price") in steps
    assert spark.read.parquet(f"{scratch}_key_violations/primary").count() == 0


def test_csv_reports_are_sorted_by_value(spark, scratch):
    rows = spark.createDataFrame([("a", 9.5), ("b", 1000.0), ("c", 86.0)], "name string, revenue double")
    export_csv(rows, f"{scratch}/r", [rows.revenue.desc()])
    assert [r.name for r in spark.read.option("header", True).csv(f"{scratch}/r").collect()] == ["b", "c", "a"]


def test_csv_columns_are_matched_by_name(spark, scratch):
    with open(f"{scratch}/s.csv", "w") as file:
        file.write('seller_state,seller_id,seller_city\nSP,s1,"Two\nlines"\nNA,s2,x\n')
    found = {r.seller_id: (r.seller_city, r.seller_state) for r in read_raw_csv(spark, f"{scratch}/s.csv", "sellers_raw").collect()}
    assert found == {"s1": ("Two\nlines", "SP"), "s2": ("x", None)}
    with open(f"{scratch}/more.csv", "w") as file:
        file.write("seller_id,seller_city,seller_state\ns3,Olinda,PE\n")
    both = read_raw_csv(spark, [f"{scratch}/s.csv", f"{scratch}/more.csv"], "sellers_raw")
    assert {r.seller_id: r.seller_state for r in both.collect()} == {"s1": "SP", "s2": None, "s3": "PE"}
    profile = {r.column_name: tuple(r)[2:] for r in column_profile({"sellers_raw": both}).collect()}
    assert profile == {"seller_id": (3, 0, 3, 2), "seller_city": (3, 0, 3, 9), "seller_state": (3, 1, 2, 2)}
    with open(f"{scratch}/t.csv", "w") as file:
        file.write("seller_id,seller_city\ns1,x\n")
    with pytest.raises(ValueError, match="seller_state"):
        read_raw_csv(spark, [f"{scratch}/s.csv", f"{scratch}/t.csv"], "sellers_raw")


def test_profile_of_an_empty_table(spark):
    rows = column_profile({"t": spark.createDataFrame([], "a string, b long")}).collect()
    assert sorted(map(tuple, rows)) == [("t", "a", 0, 0, 0, None), ("t", "b", 0, 0, 0, None)]


def test_sales_mart_has_every_published_line_once(spark, small_dir, scratch):
    jobs.clean_and_load(spark, load_raw(spark, small_dir), f"{scratch}/clean")
    published = jobs.load_published(spark, f"{scratch}/clean")
    mart = jobs.sales_mart(published, f"{scratch}/mart")
    lines = published.order_items
    assert len(mart.columns) == len(set(mart.columns)) == 22
    assert sorted(mart.select(lines.columns).collect()) == sorted(lines.collect())
    assert mart.where("customer_unique_id IS NULL OR product_category_name IS NULL OR order_status IS NULL").count() == 0


def test_baskets_late_rates_and_drifting_categories(spark):
    day, late = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1)
    orders = spark.createDataFrame(
        [("o1", "delivered", day, late, day), ("o2", "delivered", day, day, late), ("o3", "shipped", day, None, late)],
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = spark.createDataFrame([("o1", "s1"), ("o1", "s1"), ("o1", "s2"), ("o2", "s1"), ("o3", "s1")], "order_id string, seller_id string")
    rates = {r.seller_id: (r.timed_orders, r.late_orders, float(r.late_rate_pct)) for r in analytics.seller_monthly_late_rate(items, orders).collect()}
    assert rates == {"s1": (2, 1, 50.0), "s2": (1, 1, 100.0)}
    month = analytics.basket_size_by_month(items, orders).first()
    assert (month.orders, float(month.avg_lines), float(month.avg_sellers)) == (2, 2.0, 1.5)
    listings = [("p1", "TOYS", None, "f", 1), ("p1", "baby", None, "f", 0), ("p2", "Toys ", None, "f", 2), ("p2", "toys", "5", "f", 3)]
    columns = "product_id string, product_category_name string, product_weight_g string, _src_file string, _src_row long"
    drift = [tuple(r) for r in analytics.product_category_drift(spark.createDataFrame(listings, columns)).collect()]
    assert drift == [("p1", "baby", ["baby", "toys"])]
