"""Cleaning operators, exact quantiles and dense ids on small made-up tables."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.operators.cleaning import clean_customers, clean_products, freight_of_lines
from feira.operators.quantiles import exact_quantiles, fill_with_median
from feira.plans.load import load_clean, load_raw
from feira.operators.integrity import cleaning_audit, foreign_key_violations, primary_key_violations, item_surrogate_ids
from feira.schemas import RAW_SCHEMAS

from rawdata import write_raw_folder


@pytest.mark.parametrize("distinct", [1, 6, 3000])
def test_exact_quantiles_match_numpy(spark, distinct):
    rng = random.Random(7)
    pool = [rng.random() * 100 for _ in range(distinct)]
    values = [rng.choice(pool) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    data = np.array([v for v in values if v is not None])
    want = [float(np.quantile(data, q)) for q in (0.25, 0.5, 0.75)]
    n, got = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert n == len(data)
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_median_fill_interpolates_and_keeps_all_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert sorted(r[0] for r in fill_with_median(df, "v").collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]
    empty = spark.createDataFrame([(None,), (None,)], "v double")
    assert [r[0] for r in fill_with_median(empty, "v").collect()] == [None, None]


def test_customers_dedupe_before_normalizing(spark, scratch):
    # Made-up accounts: one exact copy, one copy differing only in city case.
    rows = [
        ("c1", "p1", "mogi-mirim", " sp", "01310"),
        ("c1", "p1", "mogi-mirim", " sp", "01310"),
        ("c2", "p2", "RIO", "RJ", "1310.0"),
        ("c2", "p2", "rio", "RJ", "1310.0"),
    ]
    folder = write_raw_folder(spark, scratch, {"customers_raw": rows})
    clean = clean_customers(load_raw(spark, folder).customers).orderBy("customer_id").collect()
    assert len(clean) == 3
    assert {r["customer_city"] for r in clean} == {"Mogi-Mirim", "Rio"}
    t = load_clean(spark, folder)
    pk = primary_key_violations(t, item_surrogate_ids(t.order_items)).collect()
    assert [(r["key_column"], r["key_value"], r["rows"]) for r in pk] == [("customers.customer_id", "c2", 2)]


def test_products_first_listing_wins_and_weight_median(spark, scratch):
    rows = [
        ("p1", "Beauty & Health", "100"),
        ("p2", None, None),
        ("p3", "toys", "n/a"),
        ("p1", "books", "900"),
        ("p4", "HOMEAPPLIANCES", "300.0"),
    ]
    folder = write_raw_folder(spark, scratch, {"products_raw": rows})
    got = {r["product_id"]: (r["product_category_name"], r["product_weight_g"]) for r in clean_products(load_raw(spark, folder).products).collect()}
    # Median over kept rows' weights 100 and 300 is 200.
    assert got == {
        "p1": ("beauty_health", 100.0),
        "p2": ("unknown", 200.0),
        "p3": ("toys", 200.0),
        "p4": ("home_appliances", 300.0),
    }


def test_lines_audit_and_orphans(spark, scratch):
    # Made-up extract: bad prices, unknown product and order, unknown seller, a line in both orphan counts.
    tables = {
        "customers_raw": [("c1", "p1", "x", "SP", "1")],
        "sellers_raw": [("s1", "x", "SP")],
        "products_raw": [("pr1", "toys", "1")],
        "orders_raw": [
            ("o1", "c1", "delivered", "2024-01-01 10:00:00", None, None, "2024-01-03 10:00:00", "2024-01-05 00:00:00"),
            ("o2", "c9", "delivered", "2024-01-01 10:00:00", None, None, None, None),
            ("o3", "c1", "Delivered", "2024-01-01 10:00:00", None, None, None, None),
        ],
        "order_items_raw": [
            ("o1", 1, "pr1", "s1", "10.00", "5.0"),
            ("o1", 1, "pr1", "s1", "10.00", "5.0"),
            ("o1", 2, "pr1", "s9", "R$ 1.000,50", None),
            ("o1", 3, "pr1", "s1", "-5,20", "1000"),
            ("o1", 4, "pr9", "s1", "3.00", "1.0"),
            ("o2", 1, "pr9", "s1", "4.00", "3.0"),
            ("o2", 2, "pr1", "s1", "abc", "2.0"),
        ],
    }
    folder = write_raw_folder(spark, scratch, tables)
    raw = load_raw(spark, folder)
    t = load_clean(spark, folder)
    items = {(r["order_id"], r["order_item_id"]): (r["price"], r["freight_value"]) for r in t.order_items.collect()}
    # Freight median over the 6 deduplicated lines' 5 values (5, 1000, 1, 3, 2) is 3.
    assert items == {("o1", 1): (Decimal("10.00"), 5.0), ("o1", 2): (Decimal("1000.50"), 3.0)}
    audit = {(r["table_name"], r["step"]): r["rows"] for r in cleaning_audit(raw, t).collect()}
    assert audit[("order_items", "raw")] == 7
    assert audit[("order_items", "clean")] == 2
    assert audit[("order_items", "invalid_price")] == 2
    assert audit[("order_items", "unknown_product")] == 2
    assert audit[("order_items", "unknown_order")] == 1
    assert audit[("orders", "clean")] == 1
    fk = {(r["relation"], r["key_value"]): r["rows"] for r in foreign_key_violations(t).collect()}
    assert fk == {("order_items.seller_id", "s9"): 1}


def test_freight_counts_distinct_lines_without_shuffling_whole_lines(spark):
    rows = [("o", 1, "p", "s", "10", "2.50"), ("o", 1, "p", "s", "10", "2.50"), ("o", 1, "p", "s", None, "2.50")]
    rows += [("o", 1, "p", None, "10", "2.50"), ("o", 2, "p", "s", "10", None), ("o", 2, "p", "s", "10", None)]
    found = freight_of_lines(spark.createDataFrame(rows, RAW_SCHEMAS["order_items_raw"]))
    assert sorted(str(r.freight_value) for r in found.collect()) == ["2.5", "2.5", "2.5", "None"]
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("seller_id" in line for line in shuffles)
