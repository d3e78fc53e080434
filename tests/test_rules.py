"""Metric rules on small made-up extracts: thresholds, boundaries and rounding."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from feira.plans.kpis import churn_proxy, customer_lifecycle, kpis_of, monthly_trend, region_breakdown
from feira.plans.load import load_clean
from feira.plans.questions import (
    customer_retention,
    delivery_days_by_state,
    mom_revenue_growth,
    monthly_revenue,
    seller_late_rate,
)

from rawdata import write_raw_folder


def ts(d: dt.datetime | None) -> str | None:
    return d.strftime("%Y-%m-%d %H:%M:%S") if d else None


def order(oid, cid, purchase, delivered=None, estimate=None, status="delivered"):
    return (oid, cid, status, ts(purchase), None, None, ts(delivered), ts(estimate))


def folder_with(spark, scratch, name, orders, items, customers=None):
    customers = customers or [("c1", "p1", "x", "SP", "1"), ("c2", "p2", "x", "RJ", "2"), ("c3", "p2", "x", "RJ", "3")]
    products = [("pr1", "toys", "1")]
    sellers = [("s1", "x", "SP"), ("s2", "x", "SP")]
    return write_raw_folder(
        spark,
        os.path.join(scratch, name),
        {
            "customers_raw": customers,
            "sellers_raw": sellers,
            "products_raw": products,
            "orders_raw": orders,
            "order_items_raw": items,
        },
    )


def test_seller_threshold_and_lateness(spark, scratch):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    est = base + dt.timedelta(days=5)
    orders, items = [], []
    # Seller s1: 20 orders, one exactly on the estimate (not late), one a second after (late).
    for i in range(20):
        delivered = est if i == 0 else est + dt.timedelta(seconds=1) if i == 1 else est - dt.timedelta(days=1)
        orders.append(order(f"a{i}", "c1", base, delivered, est))
        items.append((f"a{i}", 1, "pr1", "s1", "10.00", "1"))
        items.append((f"a{i}", 2, "pr1", "s1", "10.00", "1"))  # two lines of one order count once
    # Seller s2: 19 orders, excluded by the threshold.
    for i in range(19):
        orders.append(order(f"b{i}", "c1", base, est + dt.timedelta(days=1), est))
        items.append((f"b{i}", 1, "pr1", "s2", "10.00", "1"))
    t = load_clean(spark, folder_with(spark, scratch, "late", orders, items))
    rows = seller_late_rate(t.lines, t.orders).collect()
    assert [(r["seller_id"], r["delivered_orders"], r["late_orders"], r["late_rate_pct"]) for r in rows] == [
        ("s1", 20, 1, Decimal("5.0"))
    ]
    assert [r["seller_id"] for r in seller_late_rate(t.lines, t.orders, min_orders=19).collect()] == ["s2", "s1"]


def test_delivery_days_and_aov_rounding(spark, scratch):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    orders = [
        order("o1", "c1", base, base + dt.timedelta(hours=36), base + dt.timedelta(days=2)),
        order("o2", "c1", base, None, base + dt.timedelta(days=2)),
    ]
    items = [("o1", 1, "pr1", "s1", "0.12", "1"), ("o2", 1, "pr1", "s1", "0.13", "1")]
    t = load_clean(spark, folder_with(spark, scratch, "days", orders, items))
    (row,) = delivery_days_by_state(t.orders, t.customers).collect()
    assert row["avg_actual_delivery_days"] == Decimal("1.5") and row["avg_promised_delivery_days"] == Decimal("2.0")
    k = kpis_of(spark, os.path.join(scratch, "days"))
    (region,) = region_breakdown(k.fact).collect()
    # 0.25 over two orders is 0.125, rounded half away from zero.
    assert region["revenue"] == Decimal("0.25") and region["avg_order_value"] == Decimal("0.13")


def test_growth_skips_missing_months_and_null_month(spark, scratch):
    orders = [
        order("o1", "c1", dt.datetime(2024, 1, 10)),
        order("o2", "c1", dt.datetime(2024, 3, 10)),
        ("o3", "c1", "delivered", "junk", None, None, None, None),
    ]
    items = [("o1", 1, "pr1", "s1", "100.00", "1"), ("o2", 1, "pr1", "s1", "150.00", "1"), ("o3", 1, "pr1", "s1", "30.00", "1")]
    t = load_clean(spark, folder_with(spark, scratch, "gap", orders, items))
    got = [(r["month"], r["revenue"], r["mom_growth_pct"]) for r in mom_revenue_growth(t.orders, t.lines).collect()]
    assert got == [
        (dt.date(2024, 1, 1), Decimal("100.00"), None),
        (dt.date(2024, 3, 1), Decimal("150.00"), Decimal("50.0")),
        (None, Decimal("30.00"), Decimal("-80.0")),
    ]
    assert [r["orders"] for r in monthly_revenue(t.orders, t.lines).collect()] == [1, 1, 1]
    k = kpis_of(spark, os.path.join(scratch, "gap"))
    assert [r["month"] for r in monthly_trend(k.fact).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]


def test_churn_cutoff_boundaries_and_itemless_orders(spark, scratch):
    now = dt.datetime(2024, 6, 30, 12, 0, 0)
    cutoff = now - dt.timedelta(days=90)
    orders = [
        order("o1", "c1", cutoff),                                   # person p1: only order exactly at the cutoff
        order("o2", "c2", cutoff - dt.timedelta(seconds=1)),         # person p2: one second before
        order("o3", "c3", now),                                      # person p2 again, via another account
        order("o4", "c1", now - dt.timedelta(days=1)),              # p1's second order has no lines
    ]
    items = [("o1", 1, "pr1", "s1", "10.00", "1"), ("o2", 1, "pr1", "s1", "10.00", "1"), ("o3", 1, "pr1", "s1", "10.00", "1")]
    t = load_clean(spark, folder_with(spark, scratch, "churn", orders, items))
    k = kpis_of(spark, os.path.join(scratch, "churn"))
    life = customer_lifecycle(k.fact)
    (c,) = churn_proxy(k.fact, life).collect()
    # p1: eligible, last order at the cutoff is not before it -> not churned.
    # p2: eligible (first order before the cutoff), last order now -> not churned.
    assert (c["eligible"], c["churned"]) == (2, 0)
    (r,) = customer_retention(t.orders, t.customers).collect()
    assert (r["repeat_customers"], r["total_customers"]) == (2, 2)
    rows = {x["customer_unique_id"]: x["n_orders"] for x in life.collect()}
    assert rows == {"p1": 1, "p2": 2}
