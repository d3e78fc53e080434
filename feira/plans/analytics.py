"""Further breakdowns of delivered revenue, retention and delivery.

They follow the same rules as the KPIs: delivered orders only, revenue as
the sum of line prices, an order in its purchase month, a person as
``customer_unique_id``.  Each one aggregates in two steps where a distinct
count is needed, so no aggregation multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.numbers import money, pct, ratio
from feira.functions.text import clean_category
from feira.operators.cleaning import product_listings
from feira.plans.kpis import churn_flags, customer_lifecycle, kpis_of
from feira.plans.load import load_clean, load_raw
from feira.plans.questions import (
    late_flag,
    mean_days,
    month_of,
    seconds_between,
    timed_delivered_orders,
)


def state_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders, active people and AOV per (month, customer state)."""
    per_person = (
        fact.where(F.col("month").isNotNull())
        .groupBy("month", "customer_state", "customer_unique_id")
        .agg(F.sum("order_value").alias("v"), F.count("*").alias("n"))
    )
    return (
        per_person.groupBy("month", "customer_state")
        .agg(F.sum("v").alias("raw"), F.sum("n").alias("orders"), F.count("customer_unique_id").alias("people"))
        .select(
            "month",
            "customer_state",
            money("raw").alias("revenue"),
            "orders",
            F.col("people").alias("active_customers"),
            ratio("raw", "orders", 2).alias("aov"),
        )
        .orderBy("month", F.col("customer_state").asc_nulls_last())
    )


def category_monthly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and units per (purchase month, category) for delivered orders with a time."""
    months = (
        orders.where((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", month_of("order_purchase_timestamp").alias("month"))
    )
    lines = items.select("order_id", "product_id", "price").join(months, "order_id").join(
        products.select("product_id", F.col("product_category_name").alias("category")), "product_id"
    )
    per_order = lines.groupBy("month", "category", "order_id").agg(
        F.sum("price").alias("v"), F.count("*").alias("units")
    )
    return (
        per_order.groupBy("month", "category")
        .agg(F.sum("v").alias("raw"), F.count("*").alias("orders"), F.sum("units").alias("units"))
        .select("month", "category", money("raw").alias("revenue"), "orders", "units")
        .orderBy("month", "category")
    )


def seller_scorecard(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with delivered lines: revenue, units, timed and late orders, late rate, state.

    Lines are reduced to one row per (seller, order) before the per-seller
    aggregation, so a seller with a tenth of all lines is combined map-side
    and never lands whole in one task.  Sellers are looked up only after the
    aggregation, one row per seller.
    """
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id",
        F.col("order_delivered_customer_date").isNotNull().alias("timed"),
        late_flag(orders).alias("late"),
    )
    per_order = (
        items.join(delivered, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.sum("price").alias("v"),
            F.count("*").alias("units"),
            F.first("timed").alias("timed"),
            F.first("late").alias("late"),
        )
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("v").alias("raw"),
        F.sum("units").alias("units"),
        F.count_if("timed").alias("timed_orders"),
        F.count_if(F.col("timed") & F.col("late")).alias("late_orders"),
    )
    states = sellers.groupBy("seller_id").agg(F.first("seller_state", ignorenulls=True).alias("seller_state"))
    return (
        per_seller.join(states, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            money("raw").alias("revenue"),
            "units",
            "timed_orders",
            "late_orders",
            pct("late_orders", "timed_orders").alias("late_rate_pct"),
        )
        .orderBy("seller_id")
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active people per (first-purchase month cohort, months since cohort).

    Each person is reduced to the set of their active months, whose first one is
    their cohort.  Everyone is active in month 0, so that cell is the cohort's size.
    """
    people = (
        fact.where(F.col("month").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("bigint")
    per_cell = people.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_people"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_people"))).over(Window.partitionBy("cohort_month"))
    return (
        per_cell.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "months_since",
            "active_people",
            "cohort_size",
            pct("active_people", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def churn_by_state(fact: DataFrame, days: int = 90) -> DataFrame:
    """Churn proxy per person's state at their first order (earliest purchase, then order id)."""
    first_state = fact.where(F.col("order_purchase_timestamp").isNotNull()).groupBy("customer_unique_id").agg(
        F.min_by("customer_state", F.struct("order_purchase_timestamp", "order_id")).alias("customer_state")
    )
    flags = churn_flags(customer_lifecycle(fact), fact, days).where("eligible")
    return (
        flags.join(first_state, "customer_unique_id")
        .groupBy("customer_state")
        .agg(F.count("*").alias("eligible"), F.count_if("churned").alias("churned"))
        .select("customer_state", "eligible", "churned", pct("churned", "eligible").alias("churn_rate_pct"))
        .orderBy(F.col("customer_state").asc_nulls_last())
    )


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month: timed delivered orders, late share, mean actual and promised days."""
    timed = timed_delivered_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    per_month = timed.groupBy(month_of("order_purchase_timestamp").alias("month")).agg(
        F.count("*").alias("timed_orders"),
        F.count_if(late_flag(orders)).alias("late_orders"),
        F.sum(seconds_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("sa"),
        F.count(seconds_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("na"),
        F.sum(seconds_between("order_purchase_timestamp", "order_estimated_delivery_date")).alias("sp"),
        F.count(seconds_between("order_purchase_timestamp", "order_estimated_delivery_date")).alias("np"),
    )
    return per_month.select(
        "month",
        "timed_orders",
        "late_orders",
        pct("late_orders", "timed_orders").alias("late_rate_pct"),
        mean_days("sa", "na").alias("avg_actual_delivery_days"),
        mean_days("sp", "np").alias("avg_promised_delivery_days"),
    ).orderBy("month")


def customer_value(fact: DataFrame) -> DataFrame:
    """Per person: orders, total spend, AOV, first and last purchase."""
    return fact.groupBy("customer_unique_id").agg(
        F.count("*").alias("n_orders"),
        F.sum("order_value").alias("raw"),
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
    ).select(
        "customer_unique_id",
        "n_orders",
        F.col("raw").cast("decimal(38,2)").alias("revenue"),
        ratio("raw", "n_orders", 2).alias("avg_order_value"),
        "first_order",
        "last_order",
    )


def approx_active_customers(fact: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct people per month from theta sketches (Apache DataSketches).

    Sketches are built per month on the map side and merged, so no per-person
    shuffle happens.  A sketch keeps the smallest hashes, so the order of rows
    doesn't change the estimate.  Months of up to about 16,000 people are
    counted exactly; larger ones have a relative standard error of about 0.8%.
    """
    return (
        fact.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.theta_sketch_agg("customer_unique_id", lg_entries).alias("sketch"))
        .select("month", F.theta_sketch_estimate("sketch").cast("double").alias("active_customers_estimate"))
        .orderBy("month")
    )


def run_state_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_monthly_revenue(kpis_of(spark, source_dir).fact)


def run_category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return category_monthly_revenue(t.priced_lines, t.orders, t.product_categories)


def run_seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return seller_scorecard(t.product_lines, t.orders, t.sellers)


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(kpis_of(spark, source_dir).fact)


def run_churn_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_state(kpis_of(spark, source_dir).frozen().fact)


def run_monthly_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_delivery_performance(load_clean(spark, source_dir).orders)


def run_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_value(kpis_of(spark, source_dir).fact)


def run_approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_active_customers(kpis_of(spark, source_dir).fact)


def status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Clean orders per purchase month and status: cancellations and orders still in flight.

    Orders without a readable purchase time form the null month.
    """
    return (
        orders.groupBy(month_of("order_purchase_timestamp").alias("month"), "order_status")
        .agg(F.count("*").alias("orders"))
        .orderBy(F.col("month").asc_nulls_last(), "order_status")
    )


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered revenue, freight charged and freight as a share of revenue per customer state.

    Lines are summed per order first, so the account join sees one row per
    order; a null state forms its own row.
    """
    per_order = (
        items.groupBy("order_id")
        .agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
        .join(orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    return (
        per_order.groupBy("customer_state")
        .agg(F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"), F.count("*").alias("orders"))
        .select(
            "customer_state",
            "orders",
            money("revenue").alias("revenue"),
            F.round("freight", 2).alias("freight"),
            F.round(F.col("freight") * 100 / F.col("revenue").cast("double"), 1).alias("freight_share_pct"),
        )
        .orderBy(F.col("revenue").desc(), F.col("customer_state").asc_nulls_last())
    )


def run_status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_mix_by_month(load_clean(spark, source_dir).orders)


def run_freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return freight_share_by_state(t.order_items, t.orders, t.customers)


def seller_monthly_late_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders with a delivery time, late ones and their share.

    An order counts once for each of its sellers, however many lines it has.
    """
    timed = orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
    ).select("order_id", month_of("order_purchase_timestamp").alias("month"), late_flag(orders).alias("late"))
    per_order = items.select("seller_id", "order_id").distinct().join(timed, "order_id")
    return (
        per_order.groupBy("seller_id", "month")
        .agg(F.count("*").alias("timed_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_rate_pct", pct("late_orders", "timed_orders"))
        .orderBy("seller_id", "month")
    )


def basket_size_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean lines and mean distinct sellers per delivered order with lines, per purchase month."""
    baskets = (
        items.groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("lines"))
        .groupBy("order_id")
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("sellers"))
    )
    delivered = orders.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
    ).select("order_id", month_of("order_purchase_timestamp").alias("month"))
    return (
        baskets.join(delivered, "order_id")
        .groupBy("month")
        .agg(F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("sellers").alias("sellers"))
        .select("month", "orders", ratio("lines", "orders", 2).alias("avg_lines"), ratio("sellers", "orders", 2).alias("avg_sellers"))
        .orderBy("month")
    )


def product_category_drift(products_raw: DataFrame) -> DataFrame:
    """Products whose listings map to different categories, with the one that cleaning keeps."""
    mapped = products_raw.select("product_id", clean_category("product_category_name").alias("category"))
    drifting = (
        mapped.groupBy("product_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
        .where(F.size("categories") > 1)
    )
    kept = product_listings(products_raw).select("product_id", F.col("product_category_name").alias("kept_category"))
    return drifting.join(kept, "product_id").select("product_id", "kept_category", "categories").orderBy("product_id")


def run_seller_monthly_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return seller_monthly_late_rate(t.product_lines, t.orders)


def run_basket_size_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return basket_size_by_month(t.product_lines, t.orders)


def run_product_category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_category_drift(load_raw(spark, source_dir).products)
