"""KPI summary text, dashboard reports and the JSON bundle."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from feira.plans.kpis import kpi_summary


def trend(spark, rows):
    return spark.createDataFrame(
        rows,
        "month date, revenue decimal(38,2), orders bigint, active_customers bigint, aov decimal(38,2), mom_growth_pct decimal(38,1)",
    )


def test_empty_summary(spark):
    m = trend(spark, [])
    life = spark.createDataFrame([], "customer_unique_id string, n_orders bigint")
    rep = spark.createDataFrame([(0, 0, None)], "repeat_customers bigint, total_customers bigint, repeat_rate_pct decimal(38,1)")
    churn = spark.createDataFrame([(0, 0, None)], "eligible bigint, churned bigint, churn_rate_pct decimal(38,1)")
    values = {r["metric"]: r["value"] for r in kpi_summary(m, life, rep, churn).collect()}
    assert values["total_revenue"] == "0.00" and values["total_orders"] == "0" and values["total_customers"] == "0"
    assert values["latest_month"] is None and values["overall_aov"] is None
