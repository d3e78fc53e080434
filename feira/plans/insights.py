"""Questions for planning: retention over time, products bought together, delivery promises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.numbers import pct
from feira.plans.kpis import kpis_of
from feira.plans.load import load_clean
from feira.plans.questions import delivered_lines, timed_delivered_orders
from feira.session import freeze

HISTORY_COUNTS = ["total_orders", "total_customers", "repeat_customers", "eligible", "churned"]


def _change(month: Column, applies: Column | None = None, **counts) -> Column:
    """An entry for ``_running_counts``: what changes from ``month`` on, if ``applies``."""
    when = month if applies is None else F.when(applies, month)
    return F.struct(when.alias("month"), *[F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in HISTORY_COUNTS])


def _running_counts(changes: DataFrame) -> DataFrame:
    """Sum the changes per month, then over all months so far (one row per month)."""
    per_month = changes.where(F.col("month").isNotNull()).groupBy("month").agg(*[F.sum(c).alias(c) for c in HISTORY_COUNTS])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month", *[F.sum(c).over(so_far).alias(c) for c in HISTORY_COUNTS])


def kpi_history(fact: DataFrame, days: int = 90) -> DataFrame:
    """Repeat purchases and churn as they stood at the end of each month.

    A person counts as lost from the month whose cutoff passes their last order
    until the month of their next one.  Each (person, month) therefore gives a
    few dated changes, and running sums of those give every month's figures
    without going through the history once per month.
    """
    active = (
        fact.where(F.col("month").isNotNull())
        .groupBy("customer_unique_id", "month")
        .agg(
            F.count("*").alias("orders"),
            F.min("order_purchase_timestamp").alias("first"),
            F.max("order_purchase_timestamp").alias("last"),
        )
    )
    cutoffs = active.groupBy("month").agg((F.max("last") - F.make_dt_interval(F.lit(days))).alias("cutoff"))
    # One row with an entry per month.
    calendar = cutoffs.agg(F.array_sort(F.collect_list(F.struct("month", "cutoff"))).alias("calendar"))
    person = Window.partitionBy("customer_unique_id").orderBy("month")
    steps = active.withColumns({"next_month": F.lead("month").over(person), "so_far": F.sum("orders").over(person)})
    dated = steps.crossJoin(F.broadcast(calendar)).withColumns(
        {
            "is_new": F.col("so_far") == F.col("orders"),
            "eligible_from": F.get(F.filter("calendar", lambda m: m["cutoff"] >= F.col("first")), F.lit(0))["month"],
            "lost_from": F.get(F.filter("calendar", lambda m: m["cutoff"] > F.col("last")), F.lit(0))["month"],
        }
    )
    new = F.col("is_new")
    repeats = (F.col("so_far") > 1) & (F.col("so_far") - F.col("orders") < 2)
    lost = F.col("next_month").isNull() | (F.col("lost_from") < F.col("next_month"))
    changes = F.array(
        _change(F.col("month"), total_orders=F.col("orders"), total_customers=new, repeat_customers=repeats),
        _change(F.col("eligible_from"), new, eligible=1),
        _change(F.col("lost_from"), lost, churned=1),
        _change(F.col("next_month"), lost & F.col("lost_from").isNotNull(), churned=-1),
    )
    return (
        _running_counts(dated.select(F.inline(changes)))
        .select(
            "month",
            "total_orders",
            "total_customers",
            "repeat_customers",
            pct("repeat_customers", "total_customers").alias("repeat_rate_pct"),
            "eligible",
            "churned",
            pct("churned", "eligible").alias("churn_rate_pct"),
        )
        .orderBy("month")
    )


def co_purchased_products(items: DataFrame, orders: DataFrame, bought: DataFrame | None = None) -> DataFrame:
    """Pairs of products with a common delivered order, and their lift over chance.

    Lift compares the orders that hold both with what independent sales would
    give.  The distinct (order, product) rows are computed once and joined with
    themselves by order, so adaptive execution can split an order of many lines.
    A caller that has frozen these rows already passes them as ``bought``.
    """
    if bought is None:
        bought = freeze(delivered_lines(items, orders).select("order_id", "product_id").distinct())
    first = bought.withColumnRenamed("product_id", "product_a")
    second = bought.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    sold = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    every = bought.select("order_id").distinct().agg(F.count("*").cast("double").alias("every_order"))
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(every))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * F.col("every_order") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def delivery_promise_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state, the share of deliveries that a promise of so many days would have kept.

    A promise of d days is kept by a delivery at most d times 24 hours after the
    purchase.  Deliveries dated before their purchase keep a negative number.
    """
    elapsed = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    per_day = (
        timed_delivered_orders(orders)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", F.ceil(elapsed / F.lit(86_400_000_000)).alias("promise_days"))
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state", "promise_days")
        .agg(F.count("*").alias("orders"))
    )
    state = Window.partitionBy("customer_state")
    up_to = state.orderBy("promise_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.withColumns({"kept": F.sum("orders").over(up_to), "every": F.sum("orders").over(state)})
        .select("customer_state", "promise_days", "orders", pct("kept", "every").alias("kept_pct"))
        .orderBy(F.col("customer_state").asc_nulls_last(), "promise_days")
    )


def run_kpi_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_history(kpis_of(spark, source_dir).frozen().fact)


def run_co_purchased_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return co_purchased_products(t.product_lines, t.orders)


def run_delivery_promise_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return delivery_promise_curve(t.orders, t.customers)
