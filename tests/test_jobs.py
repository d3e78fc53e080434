"""Whole jobs: validated load, layouts, KPI export, CSV ingestion, incremental trend."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from feira.plans import jobs
from feira.plans.jobs import (
    PublishBlocked,
    clean_and_load,
    clustered_orders_layout,
    export_kpis,
    load_published,
    read_raw_extracts,
    write_raw_csv,
)
from feira.plans.kpis import KpiSet
from feira.plans.load import load_clean, load_raw
from feira.schemas import RAW_SCHEMAS

from rawdata import write_raw_folder


def test_load_publishes_checked_tables_and_reruns_identically(spark, small_dir, scratch):
    target = os.path.join(scratch, "clean")
    first = {r["table_name"]: (r["raw_rows"], r["clean_rows"]) for r in clean_and_load(spark, load_raw(spark, small_dir), target).collect()}
    items = load_published(spark, target).order_items.collect()
    ids = sorted(r["id"] for r in items)
    assert ids == list(range(1, len(ids) + 1))
    assert first["order_items"][1] == len(ids)
    again = {r["table_name"]: (r["raw_rows"], r["clean_rows"]) for r in clean_and_load(spark, load_raw(spark, small_dir), target).collect()}
    assert first == again
    assert sorted(load_published(spark, target).order_items.collect()) == sorted(items)


def test_load_refuses_on_key_violation(spark, scratch):
    # Made-up extract whose line names a seller that does not exist.
    folder = write_raw_folder(
        spark,
        os.path.join(scratch, "raw"),
        {
            "customers_raw": [("c1", "p1", "x", "SP", "1")],
            "sellers_raw": [("s1", "x", "SP")],
            "products_raw": [("pr1", "toys", "1")],
            "orders_raw": [("o1", "c1", "delivered", "2024-01-01 10:00:00", None, None, None, None)],
            "order_items_raw": [("o1", 1, "pr1", "s9", "10.00", "1.0")],
        },
    )
    target = os.path.join(scratch, "clean")
    with pytest.raises(PublishBlocked):
        clean_and_load(spark, load_raw(spark, folder), target)
    assert not os.path.exists(target)


def test_orders_layout_round_trip(spark, small_dir, scratch):
    orders = load_clean(spark, small_dir).orders
    back = clustered_orders_layout(orders, os.path.join(scratch, "orders"))
    assert back.drop("purchase_month").exceptAll(orders).count() == 0
    assert orders.exceptAll(back.drop("purchase_month")).count() == 0
    assert glob.glob(os.path.join(scratch, "orders", "purchase_month=*"))


def test_kpi_export_files(spark, small_dir, scratch):
    out = os.path.join(scratch, "exports")
    summary = export_kpis(KpiSet(load_clean(spark, small_dir)), out).collect()
    assert len(summary) == 10
    files = {name: glob.glob(os.path.join(out, name, "part-*.csv")) for name in ("monthly_trend", "category_breakdown", "region_breakdown", "kpi_summary")}
    assert all(len(f) == 1 for f in files.values())
    with open(files["kpi_summary"][0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["metric", "value"] and len(rows) == 11
    with open(files["monthly_trend"][0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["month", "revenue", "orders", "active_customers", "aov", "mom_growth_pct"]
    assert rows[1][5] == "" and "E" not in rows[1][1]


def test_csv_ingestion_maps_missing_tokens(spark, scratch):
    # Made-up rows with commas, quotes, accents, padding and missing-value tokens.
    rows = [
        ("o1", "c,1", 'say "hi"', " São ", "NA", "", "null", "#N/A"),
        ("o2", "c2", "n/a", "None", "<NA>", "NaN", "nan", "N/A"),
        ("o2", "c2", "n/a", "None", "<NA>", "NaN", "nan", "N/A"),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string")
    folder = os.path.join(scratch, "csv")
    write_raw_csv(df, folder)
    got = sorted(tuple(r) for r in read_raw_extracts(spark, folder, "orders_raw").collect())
    assert got == sorted(
        [
            ("o1", "c,1", 'say "hi"', " São ", None, None, None, None),
            ("o2", "c2", None, None, None, None, None, None),
            ("o2", "c2", None, None, None, None, None, None),
        ]
    )


def test_large_extracts_become_many_csv_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "CSV_ROWS", 10)
    columns = [f"'{c}' || id AS {c}" for c in RAW_SCHEMAS["orders_raw"].fieldNames()]
    df = spark.range(0, 25, 1, 1).selectExpr(*columns)
    folder = os.path.join(scratch, "csv")
    write_raw_csv(df, folder)
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 3
    assert sorted(read_raw_extracts(spark, folder, "orders_raw").collect()) == sorted(df.collect())


def test_items_layout_round_trip(spark, small_dir, scratch):
    from feira.operators.integrity import item_surrogate_ids
    from feira.plans.jobs import clustered_items_layout

    items = item_surrogate_ids(load_clean(spark, small_dir).order_items)
    want = sorted(map(tuple, items.collect()))
    back = clustered_items_layout(items, os.path.join(scratch, "items"))
    assert sorted(map(tuple, back.collect())) == want
    assert back.columns == items.columns
