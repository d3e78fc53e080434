"""KPIs on the order fact: trend, lifecycle, repeat rate, churn and summaries.

The order fact has one row per delivered order that has lines, so most KPIs
are plain counts and sums on it.  Month-level and state-level results are
small; person-level results are distributed like the fact itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.numbers import MONEY, money, pct, ratio
from feira.operators.cleaning import CleanTables
from feira.plans.load import load_clean
from feira.plans.questions import category_performance, delivered_orders, month_of, order_values
from feira.session import freeze

TREND_COLUMNS = ["month", "revenue", "orders", "active_customers", "aov", "mom_growth_pct"]


def order_fact(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered order with lines and a known account.

    Lines are summed per order before the joins, so the joins run on one row
    per order; the account join adds the person and state.
    """
    return (
        order_values(items)
        .join(
            delivered_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp"),
            "order_id",
        )
        .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
        .select(
            "order_id",
            "order_purchase_timestamp",
            "customer_unique_id",
            "customer_state",
            F.col("order_value").cast(MONEY).alias("order_value"),
            month_of("order_purchase_timestamp").alias("month"),
        )
    )


def order_fact_of(t: CleanTables) -> DataFrame:
    return order_fact(t.orders, t.customers, t.product_lines)


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue, orders, active people, AOV and growth per month (months with a purchase time).

    People are made distinct per month by a first aggregation on
    (month, person); the second aggregation then only sums and counts.
    Growth compares rounded revenue with the previous month present.
    """
    per_person = (
        fact.where(F.col("month").isNotNull())
        .groupBy("month", "customer_unique_id")
        .agg(F.sum("order_value").alias("v"), F.count("*").alias("n"))
    )
    monthly = per_person.groupBy("month").agg(
        F.sum("v").alias("raw_revenue"),
        F.sum("n").alias("orders"),
        F.count("customer_unique_id").alias("active_customers"),
    )
    rounded = monthly.withColumn("revenue", money("raw_revenue"))
    prev = "lag(revenue) OVER (ORDER BY month)"
    return rounded.select(
        "month",
        "revenue",
        "orders",
        "active_customers",
        ratio("raw_revenue", "orders", 2).alias("aov"),
        pct(f"revenue - {prev}", prev).alias("mom_growth_pct"),
    ).orderBy("month")


def customer_lifecycle(fact: DataFrame) -> DataFrame:
    """Per person: orders in the fact and first and last purchase time."""
    return fact.groupBy("customer_unique_id").agg(
        F.count("*").alias("n_orders"),
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
    )


def repeat_purchase_rate(lifecycle: DataFrame) -> DataFrame:
    """Share of people with more than one order in the fact."""
    return lifecycle.agg(
        F.count_if(F.col("n_orders") > 1).alias("repeat_customers"), F.count("*").alias("total_customers")
    ).select(
        "repeat_customers", "total_customers", pct("repeat_customers", "total_customers").alias("repeat_rate_pct")
    )


def churn_cutoff(fact: DataFrame, days: int = 90) -> DataFrame:
    """One row: the cutoff, i.e. the latest purchase minus ``days`` whole days."""
    return fact.agg(F.max("order_purchase_timestamp").alias("now")).select(
        (F.col("now") - F.make_dt_interval(F.lit(days))).alias("cutoff")
    )


def churn_flags(lifecycle: DataFrame, fact: DataFrame, days: int = 90) -> DataFrame:
    """Lifecycle rows with ``eligible`` and ``churned`` flags against the cutoff.

    The cutoff is a one-row aggregate joined to every person; the one-row
    side is broadcast by construction.
    """
    cut = F.broadcast(churn_cutoff(fact, days))
    eligible = F.coalesce(F.col("first_order") <= F.col("cutoff"), F.lit(False))
    churned = eligible & F.coalesce(F.col("last_order") < F.col("cutoff"), F.lit(False))
    return lifecycle.crossJoin(cut).withColumns({"eligible": eligible, "churned": churned})


def churn_proxy(fact: DataFrame, lifecycle: DataFrame, days: int = 90) -> DataFrame:
    """Eligible people (first order at or before the cutoff), churned (last order before it), rate."""
    return (
        churn_flags(lifecycle, fact, days)
        .agg(F.count_if("eligible").alias("eligible"), F.count_if("churned").alias("churned"))
        .select("eligible", "churned", pct("churned", "eligible").alias("churn_rate_pct"))
    )


def category_breakdown(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The category report: ``category_performance`` with its key named ``category``."""
    return category_performance(items, orders, products).withColumnRenamed("product_category_name", "category")


def region_breakdown(fact: DataFrame) -> DataFrame:
    """Orders, revenue and AOV per customer state; orders of accounts without a state left out."""
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count("*").alias("orders"), F.sum("order_value").alias("raw_revenue"))
        .select(
            "customer_state",
            "orders",
            money("raw_revenue").alias("revenue"),
            ratio("raw_revenue", "orders", 2).alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last())
    )


def _money_text(c: str) -> Column:
    return money(c).cast("string")


def _pct_text(c: Column) -> Column:
    return c.cast("decimal(38,1)").cast("string")


def person_stats(lifecycle: DataFrame, fact: DataFrame, days: int = 90) -> DataFrame:
    """One row of person counts: total, repeat, churn-eligible and churned.

    All four come from one aggregation over the lifecycle, so the order fact
    behind it is planned once for all of them.
    """
    return churn_flags(lifecycle, fact, days).agg(
        F.count("*").alias("total_customers"),
        F.count_if(F.col("n_orders") > 1).alias("repeat_customers"),
        F.count_if("eligible").alias("eligible"),
        F.count_if("churned").alias("churned"),
    )


def _summary(monthly: DataFrame, people: DataFrame) -> DataFrame:
    """Format the ten metrics from the monthly trend and a one-row table of person figures.

    ``people`` holds ``total_customers``, ``repeat_rate_pct`` and
    ``churn_rate_pct``.  Both inputs are small; the cross join pairs single rows.
    """
    latest = F.max_by(F.struct("month", "revenue", "mom_growth_pct", "active_customers"), "month")
    totals = monthly.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        latest.alias("latest"),
    )
    one = totals.crossJoin(people)
    metrics = [
        ("total_revenue", _money_text("total_revenue")),
        ("total_orders", F.col("total_orders").cast("string")),
        ("total_customers", F.col("total_customers").cast("string")),
        ("repeat_purchase_rate_pct", _pct_text(F.col("repeat_rate_pct"))),
        ("churn_rate_pct_90d", _pct_text(F.col("churn_rate_pct"))),
        ("overall_aov", ratio("total_revenue", "total_orders", 2).cast("string")),
        ("latest_month", F.date_format(F.col("latest.month"), "yyyy-MM-dd")),
        ("latest_month_revenue", _money_text("latest.revenue")),
        ("latest_month_mom_growth_pct", _pct_text(F.col("latest.mom_growth_pct"))),
        ("latest_month_active_customers", F.col("latest.active_customers").cast("string")),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(name).alias("metric"), value.alias("value"))
            for i, (name, value) in enumerate(metrics, start=1)
        ]
    )
    return one.select(F.inline(rows)).orderBy("position")


def kpi_summary(monthly: DataFrame, lifecycle: DataFrame, repeat: DataFrame, churn: DataFrame) -> DataFrame:
    """The ten headline metrics as (position, metric, value text), in fixed order."""
    people = (
        lifecycle.agg(F.count("*").alias("total_customers"))
        .crossJoin(repeat.select("repeat_rate_pct"))
        .crossJoin(churn.select("churn_rate_pct"))
    )
    return _summary(monthly, people)


def kpi_summary_from_stats(monthly: DataFrame, stats: DataFrame) -> DataFrame:
    """The ten headline metrics from the monthly trend and ``person_stats``."""
    people = stats.select(
        "total_customers",
        pct("repeat_customers", "total_customers").alias("repeat_rate_pct"),
        pct("churned", "eligible").alias("churn_rate_pct"),
    )
    return _summary(monthly, people)


def recent_trend(monthly: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest months of the trend, oldest first."""
    return monthly.orderBy(F.col("month").desc()).limit(n).orderBy("month")


class KpiSet:
    """All KPIs of one set of clean tables, sharing one order fact.

    ``persist_fact`` keeps the fact in memory (spilling to disk) while the
    KPIs that read it several times are computed.
    """

    def __init__(self, tables: CleanTables, days: int = 90):
        self.tables = tables
        self.days = days
        self.fact = order_fact_of(tables)
        self._lines = None
        self._orders = None

    def persist(self) -> "KpiSet":
        self.fact = self.fact.persist()
        return self

    def frozen(self, with_lines: bool = False) -> "KpiSet":
        """Compute the fact once now and keep it as a reliable checkpoint.

        For results that read the fact several times (summaries, bundles):
        every branch then reads the checkpoint instead of cleaning the raw
        extracts again, and the copy survives the loss of an executor.
        With ``with_lines`` the clean orders and lines are frozen first and
        shared by the fact and the category report.
        """
        if with_lines:
            t = self.tables
            self._orders = freeze(t.orders)
            self._lines = freeze(t.product_lines)
            self.fact = order_fact(self._orders, t.customers, self._lines)
        self.fact = freeze(self.fact)
        return self

    def unpersist(self) -> None:
        self.fact.unpersist()

    @property
    def monthly(self) -> DataFrame:
        return monthly_trend(self.fact)

    @property
    def lifecycle(self) -> DataFrame:
        return customer_lifecycle(self.fact)

    @property
    def repeat(self) -> DataFrame:
        return repeat_purchase_rate(self.lifecycle)

    @property
    def churn(self) -> DataFrame:
        return churn_proxy(self.fact, self.lifecycle, self.days)

    @property
    def category(self) -> DataFrame:
        t = self.tables
        lines = self._lines if self._lines is not None else t.priced_lines
        orders = self._orders if self._orders is not None else t.orders
        return category_breakdown(lines, orders, t.product_categories)

    @property
    def region(self) -> DataFrame:
        return region_breakdown(self.fact)

    @property
    def summary(self) -> DataFrame:
        return kpi_summary_from_stats(self.monthly, person_stats(self.lifecycle, self.fact, self.days))


def kpis_of(spark: SparkSession, source_dir: str) -> KpiSet:
    return KpiSet(load_clean(spark, source_dir))


def run_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).fact


def run_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).monthly


def run_customer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).lifecycle


def run_repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).repeat


def run_churn_proxy(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).frozen().churn


def run_category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).category


def run_region_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).region


def run_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis_of(spark, source_dir).frozen().summary


def run_recent_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_trend(kpis_of(spark, source_dir).monthly)
