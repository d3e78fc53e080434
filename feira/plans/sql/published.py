"""The eight business questions as SQL text over the published tables.

The texts are plain Spark SQL over customers, sellers, products, orders and
order_items, as an analyst would write them; ``feira.plans.publishing.sql_session``
gives a session that knows these names.  They answer exactly what the functions
of the same names in ``feira.plans.questions`` do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTHLY_REVENUE = """
SELECT CAST(trunc(order_purchase_timestamp, 'month') AS DATE) AS month,
       CAST(sum(price) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM orders JOIN order_items USING (order_id)
WHERE order_status = 'delivered'
GROUP BY 1
ORDER BY month NULLS LAST
"""

MOM_REVENUE_GROWTH = """
WITH monthly AS (
    SELECT CAST(trunc(order_purchase_timestamp, 'month') AS DATE) AS month, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue
    FROM orders JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY 1
), with_previous AS (
    SELECT *, lag(revenue) OVER (ORDER BY month NULLS LAST) AS previous FROM monthly
)
SELECT month, revenue, round(100 * (revenue - previous) / nullif(previous, 0), 1) AS mom_growth_pct
FROM with_previous
ORDER BY month NULLS LAST
"""

TOP_PRODUCTS = """
SELECT product_id, product_category_name, sum(price) AS revenue, count(*) AS units_sold
FROM order_items JOIN orders USING (order_id) JOIN products USING (product_id)
WHERE order_status = 'delivered'
GROUP BY product_id, product_category_name
ORDER BY revenue DESC, product_id
LIMIT 10
"""

CATEGORY_PERFORMANCE = """
SELECT product_category_name, sum(price) AS revenue, count(DISTINCT order_id) AS orders,
       round(CAST(sum(price) AS DECIMAL(18, 2)) / count(*), 2) AS avg_item_price
FROM order_items JOIN orders USING (order_id) JOIN products USING (product_id)
WHERE order_status = 'delivered'
GROUP BY product_category_name
ORDER BY revenue DESC, product_category_name
"""

CUSTOMER_RETENTION = """
WITH people AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n
    FROM orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
)
SELECT count_if(n > 1) AS repeat_customers, count(*) AS total_customers,
       round(100.0 * count_if(n > 1) / nullif(count(*), 0), 1) AS repeat_rate_pct
FROM people
"""

AOV_BY_STATE = """
WITH order_values AS (
    SELECT order_id, CAST(sum(price) AS DECIMAL(18, 2)) AS value FROM order_items GROUP BY order_id
)
SELECT customer_state, count(*) AS orders, round(CAST(sum(value) AS DECIMAL(18, 2)) / count(*), 2) AS avg_order_value
FROM order_values JOIN orders USING (order_id) JOIN customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY customer_state
ORDER BY avg_order_value DESC, customer_state
"""

SELLER_LATE_RATE = """
WITH deliveries AS (
    SELECT DISTINCT seller_id, order_id,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late
    FROM order_items JOIN orders USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT seller_id, count(*) AS delivered_orders, count_if(is_late) AS late_orders,
       round(100.0 * count_if(is_late) / count(*), 1) AS late_rate_pct
FROM deliveries
GROUP BY seller_id
HAVING count(*) >= 20
ORDER BY late_rate_pct DESC, seller_id
LIMIT 15
"""

DELIVERY_DAYS_BY_STATE = """
WITH deliveries AS (
    SELECT customer_state,
           timestampdiff(SECOND, order_purchase_timestamp, order_delivered_customer_date) AS actual,
           timestampdiff(SECOND, order_purchase_timestamp, order_estimated_delivery_date) AS promised
    FROM orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT customer_state,
       round(CAST(sum(actual) AS DECIMAL(20)) / nullif(86400 * count(actual), 0), 1) AS avg_actual_delivery_days,
       round(CAST(sum(promised) AS DECIMAL(20)) / nullif(86400 * count(promised), 0), 1) AS avg_promised_delivery_days
FROM deliveries
GROUP BY customer_state
ORDER BY avg_actual_delivery_days DESC NULLS FIRST, customer_state NULLS LAST
"""

QUESTIONS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "mom_revenue_growth": MOM_REVENUE_GROWTH,
    "top_products": TOP_PRODUCTS,
    "category_performance": CATEGORY_PERFORMANCE,
    "customer_retention": CUSTOMER_RETENTION,
    "aov_by_state": AOV_BY_STATE,
    "seller_late_rate": SELLER_LATE_RATE,
    "delivery_days_by_state": DELIVERY_DAYS_BY_STATE,
}
NUMBERS = ("decimal", "bigint", "int", "double")


def answers(session: SparkSession) -> DataFrame:
    """Every question's answer in long form: (question, row_key, measure, value).

    ``row_key`` is the first column of an answer's row as text; it is null where
    all columns are numbers.  Other text columns are left out.
    """
    parts = []
    for question, text in QUESTIONS.items():
        answer = session.sql(text)
        first, kind = answer.dtypes[0]
        key = F.lit(None).cast("string") if kind.startswith(NUMBERS) else F.col(first).cast("string")
        measures = [name for name, kind in answer.dtypes if kind.startswith(NUMBERS)]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,2)").alias("value")) for m in measures])
        parts.append(answer.select(F.lit(question).alias("question"), key.alias("row_key"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)
