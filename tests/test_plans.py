"""Physical plans: no Python in the data path, pushdown and pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from feira.plans import analytics, jobs, kpis, quality, questions
from feira.plans.load import load_clean, load_raw


def plan_text(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        questions.run_monthly_revenue,
        questions.run_seller_late_rate,
        kpis.run_kpi_summary,
        analytics.run_cohort_retention,
        quality.run_parse_failures,
        quality.run_item_rejections,
    ],
)
def test_no_python_in_plans(spark, small_dir, run):
    text = plan_text(run(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_delivery_days_reads_only_what_it_needs(spark, small_dir):
    df = questions.run_delivery_days_by_state(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    # Exact deduplication compares whole rows, so the account and order scans
    # keep all their columns; the lines and products are never read.
    assert "order_items_raw" not in text and "products_raw" not in text


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_status_filter_reaches_the_scan(spark, small_dir):
    text = formatted(questions.run_customer_retention(spark, small_dir))
    assert "EqualTo(order_status,delivered)" in text


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    before = sorted(map(tuple, quality.run_clean_orders(spark, small_dir).collect()), key=str)
    trend_before = kpis.run_monthly_trend(spark, small_dir).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = sorted(map(tuple, quality.run_clean_orders(spark, small_dir).collect()), key=str)
        trend_after = kpis.run_monthly_trend(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert trend_before == trend_after


@pytest.mark.parametrize(
    "run",
    [questions.run_monthly_revenue, questions.run_category_performance, analytics.run_category_monthly_revenue, kpis.run_order_fact],
)
def test_revenue_queries_clean_each_table_once(spark, small_dir, run):
    plan = run(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    for column in ("order_purchase_timestamp", "product_category_name"):
        assert sum(column in line for line in scans) == 1


def test_clean_lines_are_shuffled_once_by_order(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = load_clean(spark, small_dir).lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(" in line]
    # By product, by order, and the lookups' own; none by whole lines or whole orders.
    assert exchanges and not any("order_item_id" in line or "order_status" in line for line in exchanges)


def test_round_trip_cleans_the_extracts_once(spark, small_dir):
    plan = jobs.cleaning_round_trip(load_raw(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation [" not in plan  # the comparison starts from frozen clean tables
