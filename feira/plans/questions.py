"""The eight business questions over the clean tables.

All count delivered orders only (status exactly 'delivered'); revenue is the
sum of line prices, freight excluded; an order belongs to its purchase month.
Lines are summed per order before they meet the orders, so every join after
that point sees one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.numbers import money, pct, ratio
from feira.plans.load import load_clean

DELIVERED = "delivered"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return orders.where(F.col("order_status") == DELIVERED)


def month_of(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date (null stays null)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def order_values(items: DataFrame) -> DataFrame:
    """Per order: sum of line prices (``order_value``) and number of lines."""
    return items.groupBy("order_id").agg(
        F.sum("price").alias("order_value"), F.count("*").alias("lines")
    )


def delivered_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order is delivered (left-semi join: lines are never multiplied)."""
    return items.join(delivered_orders(orders).select("order_id"), "order_id", "left_semi")


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered revenue and orders per purchase month; orders without a time form a null month."""
    per_order = order_values(items).join(
        delivered_orders(orders).select("order_id", month_of("order_purchase_timestamp").alias("month")),
        "order_id",
    )
    return (
        per_order.groupBy("month")
        .agg(F.sum("order_value").alias("revenue"), F.count_distinct("order_id").alias("orders"))
        .select("month", money("revenue").alias("revenue"), "orders")
        .orderBy(F.col("month").asc_nulls_last())
    )


def mom_revenue_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Month-over-month % change of unrounded revenue against the previous month present.

    The window runs over one row per month, so a single partition is fine.
    """
    per_order = order_values(items).join(
        delivered_orders(orders).select("order_id", month_of("order_purchase_timestamp").alias("month")),
        "order_id",
    )
    monthly = per_order.groupBy("month").agg(F.sum("order_value").alias("revenue"))
    prev = "lag(revenue) OVER (ORDER BY month ASC NULLS LAST)"
    return monthly.select(
        "month",
        money("revenue").alias("revenue"),
        pct(f"revenue - {prev}", prev).alias("mom_growth_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


def top_products(items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest delivered revenue; ties by product id."""
    per_product = delivered_lines(items, orders).groupBy("product_id").agg(
        F.sum("price").alias("revenue"), F.count("*").alias("units_sold")
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .select("product_id", "product_category_name", money("revenue").alias("revenue"), "units_sold")
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc_nulls_last())
        .limit(k)
    )


def category_performance(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and mean line price per cleaned category.

    Lines are first summed per (category, order), so counting orders per
    category is a plain count on the second aggregation (no distinct count).
    """
    lines = delivered_lines(items, orders).join(
        products.select("product_id", "product_category_name"), "product_id"
    )
    per_order = lines.groupBy("product_category_name", "order_id").agg(
        F.sum("price").alias("revenue"), F.count("*").alias("lines")
    )
    per_cat = per_order.groupBy("product_category_name").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("orders"), F.sum("lines").alias("lines")
    )
    return per_cat.select(
        "product_category_name",
        money("revenue").alias("revenue"),
        "orders",
        ratio("revenue", "lines", 2).alias("avg_item_price"),
    ).orderBy(F.col("revenue").desc_nulls_first(), F.col("product_category_name").asc_nulls_last())


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of people with more than one delivered order; lines are not consulted."""
    per_person = (
        delivered_orders(orders)
        .select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    return per_person.agg(
        F.count_if(F.col("n") > 1).alias("repeat_customers"), F.count("*").alias("total_customers")
    ).select("repeat_customers", "total_customers", pct("repeat_customers", "total_customers").alias("repeat_rate_pct"))


def aov_by_state(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders with lines and their mean value per customer state (null state included)."""
    per_order = (
        order_values(items)
        .join(delivered_orders(orders).select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    return (
        per_order.groupBy("customer_state")
        .agg(F.count("*").alias("orders"), F.sum("order_value").alias("value"))
        .select("customer_state", "orders", ratio("value", "orders", 2).alias("avg_order_value"))
        .orderBy(F.col("avg_order_value").desc_nulls_first(), F.col("customer_state").asc_nulls_last())
    )


def late_flag(orders: DataFrame) -> Column:
    """Delivered strictly after the estimate; a null estimate is not late."""
    return F.coalesce(
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)
    )


def timed_delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders that carry a delivery time."""
    return delivered_orders(orders).where(F.col("order_delivered_customer_date").isNotNull())


def seller_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (seller, timed delivered order, late) triples: each order once per seller."""
    timed = timed_delivered_orders(orders).select("order_id", late_flag(orders).alias("is_late"))
    return items.select("seller_id", "order_id").distinct().join(timed, "order_id")


def seller_late_rate(items: DataFrame, orders: DataFrame, min_orders: int = 20, k: int = 15) -> DataFrame:
    """The k sellers with the highest late-delivery share among those with enough orders."""
    per_seller = seller_orders(items, orders).groupBy("seller_id").agg(
        F.count("*").alias("delivered_orders"), F.count_if("is_late").alias("late_orders")
    )
    return (
        per_seller.where(F.col("delivered_orders") >= min_orders)
        .select(
            "seller_id",
            "delivered_orders",
            "late_orders",
            pct("late_orders", "delivered_orders").alias("late_rate_pct"),
        )
        .orderBy(F.col("late_rate_pct").desc_nulls_first(), F.col("seller_id").asc_nulls_last())
        .limit(k)
    )


def seconds_between(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def mean_days(seconds_sum: str, n: str) -> Column:
    """Exact mean of durations in days, from a sum of seconds and a count, to 1 place."""
    return ratio(seconds_sum, f"{n} * 86400", 1)


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean actual and promised delivery days per customer state (lines not used)."""
    timed = timed_delivered_orders(orders).select(
        "customer_id",
        seconds_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual"),
        seconds_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised"),
    )
    per_state = (
        timed.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("actual").alias("sa"),
            F.count("actual").alias("na"),
            F.sum("promised").alias("sp"),
            F.count("promised").alias("np"),
        )
    )
    return per_state.select(
        "customer_state",
        mean_days("sa", "na").alias("avg_actual_delivery_days"),
        mean_days("sp", "np").alias("avg_promised_delivery_days"),
    ).orderBy(F.col("avg_actual_delivery_days").desc_nulls_first(), F.col("customer_state").asc_nulls_last())


# Runners over a folder of raw extracts --------------------------------------------------


def run_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return monthly_revenue(t.orders, t.product_lines)


def run_mom_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return mom_revenue_growth(t.orders, t.product_lines)


def run_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return top_products(t.priced_lines, t.orders, t.product_categories)


def run_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return category_performance(t.priced_lines, t.orders, t.product_categories)


def run_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return customer_retention(t.orders, t.customers)


def run_aov_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return aov_by_state(t.orders, t.customers, t.product_lines)


def run_seller_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return seller_late_rate(t.product_lines, t.orders)


def run_delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return delivery_days_by_state(t.orders, t.customers)
