"""Profiling and approximate queries checked against exact results."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from feira.plans import analytics, kpis, quality
from feira.plans.jobs import kpi_refresh
from feira.plans.kpis import KpiSet
from feira.plans.load import load_clean, load_raw


def test_approx_active_people_within_five_percent(spark, small_dir):
    exact = {r["month"]: r["active_customers"] for r in kpis.run_monthly_trend(spark, small_dir).collect()}
    approx = {r["month"]: r["active_customers_estimate"] for r in analytics.run_approx_active_customers(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_approx_quartiles_rank_bound(spark, small_dir):
    items = load_clean(spark, small_dir).order_items
    rows = {r["column_name"]: r for r in quality.run_approx_numeric_quartiles(spark, small_dir).collect()}
    for col in ("price", "freight_value"):
        values = sorted(float(r[0]) for r in items.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        assert rows[col]["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = rows[col][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v) - 1
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert rows[col]["p25"] <= rows[col]["p50"] <= rows[col]["p75"]


def test_samples_are_seeded_members(spark, small_dir):
    raw = load_raw(spark, small_dir)
    a = sorted(map(tuple, quality.raw_value_samples(raw, seed=5).collect()), key=str)
    b = sorted(map(tuple, quality.raw_value_samples(raw, seed=5).collect()), key=str)
    assert a == b and len(a) == 24
    prices = {r[0] for r in raw.order_items.select("price").collect()}
    cats = {r[0] for r in raw.products.select("product_category_name").collect() if r[0] is not None}
    assert all(v in prices for c, v in a if c == "price")
    assert all(v in cats for c, v in a if c == "product_category_name")
    other = sorted(map(tuple, quality.raw_value_samples(raw, seed=6).collect()), key=str)
    assert other != a


def test_census_lists_ten_tables(spark, small_dir):
    rows = {r["table_name"]: r for r in quality.run_table_census(spark, small_dir).collect()}
    assert len(rows) == 10
    assert rows["order_items"]["column_names"][0] == "id"
    assert rows["order_items"]["column_types"][5] == "decimal(18,2)"
    assert rows["orders"]["column_types"][3] == "timestamp_ntz"
    assert rows["order_items_raw"]["column_types"][1] == "bigint"
    assert rows["products_raw"]["column_names"] == ["product_id", "product_category_name", "product_weight_g"]
    dup = {r["table_name"]: r for r in quality.run_duplicate_rows(spark, small_dir).collect()}
    assert all(rows[t]["rows"] == dup[t]["rows"] for t in dup)


def test_refresh_writes_reports_and_bundle(spark, small_dir, scratch):
    out = os.path.join(scratch, "exports")
    row = kpi_refresh(KpiSet(load_clean(spark, small_dir)), out).first()
    monthly = kpis.run_monthly_trend(spark, small_dir).collect()
    assert row["months"] == len(monthly)
    assert row["latest_month"] == monthly[-1]["month"] and row["latest_month_revenue"] == monthly[-1]["revenue"]
    doc_files = glob.glob(os.path.join(out, "dashboard_data", "part-*"))
    with open(doc_files[0]) as fh:
        doc = json.loads(fh.read())
    assert len(doc["monthly"]) == len(monthly)
    for name in ("monthly_trend", "category_breakdown", "region_breakdown", "kpi_summary"):
        assert glob.glob(os.path.join(out, name, "part-*.csv"))


def test_approx_active_people_on_large_groups(spark):
    from feira.plans.analytics import approx_active_customers
    import datetime as dt

    # Made-up fact rows: two months with many people, one with few.
    rows = [(dt.date(2024, 1, 1), f"p{i}") for i in range(50_000)]
    rows += [(dt.date(2024, 2, 1), f"q{i % 7000}") for i in range(20_000)]
    rows += [(dt.date(2024, 3, 1), "solo")]
    fact = spark.createDataFrame(rows, "month date, customer_unique_id string").repartition(6)
    got = {r["month"]: r["active_customers_estimate"] for r in approx_active_customers(fact).collect()}
    assert abs(got[dt.date(2024, 1, 1)] - 50_000) <= 0.05 * 50_000
    assert abs(got[dt.date(2024, 2, 1)] - 7000) <= 0.05 * 7000
    assert got[dt.date(2024, 3, 1)] == 1.0
