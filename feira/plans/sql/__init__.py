"""Reference SQL (DuckDB dialect) for the queries, over the raw tables as views.

Each constant restates a query's meaning directly in SQL, independently of
the Spark code, so tests can compare the two.  ``CLEAN_TABLES`` is a chain
of common table expressions that cleans the raw views (``customers_raw``,
``sellers_raw``, ``products_raw``, ``orders_raw``, ``order_items_raw``) into
``clean_customers``, ``clean_sellers``, ``clean_products``, ``clean_orders``
and ``clean_order_items``; the query constants append their SELECT to it.
Rounding is done in integer arithmetic (half away from zero) so that no
floating-point division decides a tie.
"""

from __future__ import annotations

# White space as Python's str.isspace() sees it.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    pieces = f"regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+')"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform({pieces}, "
        f"lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') END"
    )


def number(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END"


def rdiv(n: str, d: str, places: int) -> str:
    """round(n / d, places) half away from zero for integer expressions, as DECIMAL(38,places)."""
    scale = 10**places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    q = (
        f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL ELSE "
        f"sign(({n})::HUGEINT) * sign(({d})::HUGEINT) * "
        f"((2 * abs(({n})::HUGEINT * {scale}) + abs(({d})::HUGEINT)) // (2 * abs(({d})::HUGEINT))) END)"
    )
    return f"({q}::DECIMAL(38,0) * {unit}::DECIMAL(38,{places}))::DECIMAL(38,{places})"


def cents(x: str) -> str:
    return f"(({x}) * 100)::HUGEINT"


def _ts_iso(s: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST({s} AS TIMESTAMP) END"


def _ts_day_first(s: str) -> str:
    p = "(\\d{1,2})/(\\d{1,2})/(\\d{4}) (\\d{1,2}):(\\d{1,2})"
    g = lambda i: f"regexp_extract({s}, '^{p}$', {i})"
    iso = f"{g(3)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(1)}, 2, '0') || ' ' || lpad({g(4)}, 2, '0') || ':' || lpad({g(5)}, 2, '0') || ':00'"
    return f"CASE WHEN regexp_full_match({s}, '{p}') THEN TRY_CAST({iso} AS TIMESTAMP) END"


def _ts_iso_any(s: str) -> str:
    p = "(\\d{4})-(\\d{2})-(\\d{2})(?:[T ](\\d{2}):(\\d{2})(?::(\\d{2}(?:\\.\\d{1,6})?))?)?"
    g = lambda i: f"regexp_extract({s}, '^{p}$', {i})"
    hh = f"CASE WHEN {g(4)} = '' THEN '00' ELSE {g(4)} END"
    mi = f"CASE WHEN {g(5)} = '' THEN '00' ELSE {g(5)} END"
    ss = f"CASE WHEN {g(6)} = '' THEN '00' ELSE {g(6)} END"
    iso = f"{g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {hh} || ':' || {mi} || ':' || {ss}"
    return f"CASE WHEN regexp_full_match({s}, '{p}') THEN TRY_CAST({iso} AS TIMESTAMP) END"


def _ts_slash_date(s: str) -> str:
    p = "(\\d{1,2})/(\\d{1,2})/(\\d{4})"
    g = lambda i: f"regexp_extract({s}, '^{p}$', {i})"
    month_first = f"TRY_CAST({g(3)} || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0') || ' 00:00:00' AS TIMESTAMP)"
    day_first = f"TRY_CAST({g(3)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(1)}, 2, '0') || ' 00:00:00' AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({s}, '{p}') THEN coalesce({month_first}, {day_first}) END"


def timestamp(x: str) -> str:
    s = strip(x)
    return f"coalesce({_ts_iso(s)}, {_ts_day_first(s)}, {_ts_iso_any(s)}, {_ts_slash_date(s)})"


def price(x: str) -> str:
    p1 = strip(f"replace({strip(x)}, 'R$', '')")
    p2 = f"(CASE WHEN contains({p1}, ',') THEN replace(replace({p1}, '.', ''), ',', '.') ELSE {p1} END)"
    return (
        f"CASE WHEN regexp_full_match({p2}, '{_NUM}') "
        f"THEN TRY_CAST(round(TRY_CAST({p2} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END"
    )


def zip_code(x: str) -> str:
    s = strip(x)
    d = f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DECIMAL(38,10)) END)"
    return f"CASE WHEN {d} = floor({d}) THEN {d}::BIGINT END"


# Canonical product categories: the catalog's fifteen snake-case names.
_CANON = (
    "electronics", "home_appliances", "furniture", "sports_leisure", "toys",
    "beauty_health", "fashion_clothing", "books", "auto_parts", "garden_tools",
    "pet_supplies", "computers_accessories", "watches_gifts", "baby", "stationery",
)

_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

_canon_values = ", ".join(f"('{c}')" for c in _CANON)
_norm_cat = (
    "CASE WHEN product_category_name IS NULL THEN 'unknown' ELSE "
    f"regexp_replace(regexp_replace(lower({strip('product_category_name')}), '{_WS}+', '_', 'g'), '[^a-z_]', '', 'g') END"
)

CLEAN_TABLES = f"""
WITH
canon(name) AS (VALUES {_canon_values}),
clean_customers AS (
  SELECT customer_id, customer_unique_id,
         {title(strip('customer_city'))} AS customer_city,
         upper({strip('customer_state')}) AS customer_state,
         {zip_code('customer_zip_code_prefix')} AS customer_zip_code_prefix
  FROM (SELECT DISTINCT * FROM customers_raw)
),
clean_sellers AS (
  SELECT seller_id, {title(strip('seller_city'))} AS seller_city, upper({strip('seller_state')}) AS seller_state
  FROM (SELECT DISTINCT * FROM sellers_raw)
),
products_pos AS (
  SELECT *, row_number() OVER () AS pos FROM products_raw
),
products_first AS (
  SELECT product_id, {_norm_cat} AS n, {number('product_weight_g')} AS w
  FROM products_pos p
  WHERE pos = (SELECT min(pos) FROM products_pos q WHERE q.product_id = p.product_id)
),
clean_products AS (
  SELECT product_id,
         coalesce((SELECT name FROM canon WHERE replace(name, '_', '') = replace(n, '_', '')), n) AS product_category_name,
         coalesce(w, (SELECT median(w) FROM products_first)) AS product_weight_g
  FROM products_first
),
clean_orders AS (
  SELECT order_id, customer_id, order_status,
         {", ".join(f"{timestamp(c)} AS {c}" for c in _TIMES)}
  FROM (SELECT DISTINCT * FROM orders_raw)
  WHERE order_status IN ('delivered', 'shipped', 'processing', 'canceled', 'unavailable')
    AND customer_id IN (SELECT customer_id FROM customers_raw)
),
items_parsed AS (
  SELECT order_id, order_item_id, product_id, seller_id,
         price AS raw_price, freight_value AS raw_freight_value,
         {price('price')} AS price, {number('freight_value')} AS freight_value
  FROM (SELECT DISTINCT * FROM order_items_raw)
),
items_flagged AS (
  SELECT *,
         coalesce(price <= 0, true) AS invalid_price,
         product_id NOT IN (SELECT product_id FROM clean_products) AS unknown_product,
         order_id NOT IN (SELECT order_id FROM clean_orders) AS unknown_order
  FROM items_parsed
),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, price,
         coalesce(freight_value, (SELECT median(freight_value) FROM items_parsed)) AS freight_value
  FROM items_flagged
  WHERE NOT invalid_price AND NOT unknown_product AND NOT unknown_order
),
delivered AS (
  SELECT * FROM clean_orders WHERE order_status = 'delivered'
),
order_value AS (
  SELECT order_id, sum(price) AS order_value FROM clean_order_items GROUP BY order_id
),
order_fact AS (
  SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
         v.order_value::DECIMAL(38,2) AS order_value,
         date_trunc('month', o.order_purchase_timestamp)::DATE AS month
  FROM delivered o JOIN order_value v USING (order_id) JOIN clean_customers c USING (customer_id)
),
monthly_trend AS (
  SELECT month, revenue, orders, active_customers, aov,
         {rdiv("(revenue - lag(revenue) OVER (ORDER BY month)) * 100 * 100", "lag(revenue) OVER (ORDER BY month) * 100", 1)} AS mom_growth_pct
  FROM (
    SELECT month, sum(order_value)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS orders,
           count(DISTINCT customer_unique_id)::BIGINT AS active_customers,
           {rdiv(cents("sum(order_value)"), "count(*) * 100", 2)} AS aov
    FROM order_fact WHERE month IS NOT NULL GROUP BY month
  )
),
customer_lifecycle AS (
  SELECT customer_unique_id, count(*)::BIGINT AS n_orders,
         min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order
  FROM order_fact GROUP BY customer_unique_id
),
churn_people AS (
  SELECT l.*, coalesce(first_order <= cutoff, false) AS eligible,
         coalesce(first_order <= cutoff, false) AND coalesce(last_order < cutoff, false) AS churned
  FROM customer_lifecycle l,
       (SELECT max(order_purchase_timestamp) - INTERVAL 90 DAY AS cutoff FROM order_fact)
),
category_performance AS (
  SELECT p.product_category_name, sum(i.price)::DECIMAL(38,2) AS revenue,
         count(DISTINCT i.order_id)::BIGINT AS orders,
         {rdiv(cents("sum(i.price)"), "count(*) * 100", 2)} AS avg_item_price
  FROM clean_order_items i JOIN delivered o USING (order_id) JOIN clean_products p USING (product_id)
  GROUP BY p.product_category_name
),
region_breakdown AS (
  SELECT customer_state, count(*)::BIGINT AS orders, sum(order_value)::DECIMAL(38,2) AS revenue,
         {rdiv(cents("sum(order_value)"), "count(*) * 100", 2)} AS avg_order_value
  FROM order_fact WHERE customer_state IS NOT NULL GROUP BY customer_state
)
"""

_TS_DIFF = "(epoch(({b}) - ({a})))::BIGINT"

QUERIES: dict[str, str] = {
    "clean_customers": "SELECT * FROM clean_customers",
    "clean_sellers": "SELECT * FROM clean_sellers",
    "clean_products": "SELECT * FROM clean_products",
    "clean_orders": "SELECT * FROM clean_orders",
    "clean_order_items": "SELECT * FROM clean_order_items",
    "monthly_revenue": """
        SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
               sum(i.price)::DECIMAL(38,2) AS revenue, count(DISTINCT o.order_id)::BIGINT AS orders
        FROM delivered o JOIN clean_order_items i USING (order_id)
        GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "mom_revenue_growth": f"""
        SELECT month, revenue::DECIMAL(38,2) AS revenue,
               {rdiv("(revenue - lag(revenue) OVER (ORDER BY month NULLS LAST)) * 100 * 100", "lag(revenue) OVER (ORDER BY month NULLS LAST) * 100", 1)} AS mom_growth_pct
        FROM (SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, sum(i.price) AS revenue
              FROM delivered o JOIN clean_order_items i USING (order_id) GROUP BY 1)
        ORDER BY month NULLS LAST""",
    "top_products": """
        SELECT i.product_id, p.product_category_name, sum(i.price)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS units_sold
        FROM clean_order_items i JOIN delivered o USING (order_id) JOIN clean_products p USING (product_id)
        GROUP BY i.product_id, p.product_category_name
        ORDER BY revenue DESC, product_id LIMIT 10""",
    "category_performance": "SELECT * FROM category_performance ORDER BY revenue DESC, product_category_name",
    "customer_retention": f"""
        SELECT count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers, count(*)::BIGINT AS total_customers,
               {rdiv("count(*) FILTER (WHERE n > 1) * 100", "count(*)", 1)} AS repeat_rate_pct
        FROM (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
              FROM delivered o JOIN clean_customers c USING (customer_id) GROUP BY 1)""",
    "aov_by_state": f"""
        SELECT c.customer_state, count(*)::BIGINT AS orders,
               {rdiv(cents("sum(v.order_value)"), "count(*) * 100", 2)} AS avg_order_value
        FROM delivered o JOIN order_value v USING (order_id) JOIN clean_customers c USING (customer_id)
        GROUP BY 1 ORDER BY avg_order_value DESC NULLS FIRST, customer_state NULLS LAST""",
    "seller_late_rate": f"""
        SELECT seller_id, count(*)::BIGINT AS delivered_orders, count(*) FILTER (WHERE is_late)::BIGINT AS late_orders,
               {rdiv("count(*) FILTER (WHERE is_late) * 100", "count(*)", 1)} AS late_rate_pct
        FROM (SELECT DISTINCT i.seller_id, o.order_id,
                     coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late
              FROM clean_order_items i JOIN delivered o USING (order_id)
              WHERE o.order_delivered_customer_date IS NOT NULL)
        GROUP BY seller_id HAVING count(*) >= 20
        ORDER BY late_rate_pct DESC, seller_id LIMIT 15""",
    "delivery_days_by_state": f"""
        SELECT c.customer_state,
               {rdiv("sum(" + _TS_DIFF.format(a="o.order_purchase_timestamp", b="o.order_delivered_customer_date") + ")", "count(" + _TS_DIFF.format(a="o.order_purchase_timestamp", b="o.order_delivered_customer_date") + ") * 86400", 1)} AS avg_actual_delivery_days,
               {rdiv("sum(" + _TS_DIFF.format(a="o.order_purchase_timestamp", b="o.order_estimated_delivery_date") + ")", "count(" + _TS_DIFF.format(a="o.order_purchase_timestamp", b="o.order_estimated_delivery_date") + ") * 86400", 1)} AS avg_promised_delivery_days
        FROM delivered o JOIN clean_customers c USING (customer_id)
        WHERE o.order_delivered_customer_date IS NOT NULL
        GROUP BY 1 ORDER BY avg_actual_delivery_days DESC NULLS FIRST, customer_state NULLS LAST""",
    "order_fact": "SELECT * FROM order_fact",
    "monthly_trend": "SELECT * FROM monthly_trend ORDER BY month",
    "recent_trend": "SELECT * FROM (SELECT * FROM monthly_trend ORDER BY month DESC LIMIT 6) ORDER BY month",
    "customer_lifecycle": "SELECT * FROM customer_lifecycle",
    "repeat_purchase_rate": f"""
        SELECT count(*) FILTER (WHERE n_orders > 1)::BIGINT AS repeat_customers, count(*)::BIGINT AS total_customers,
               {rdiv("count(*) FILTER (WHERE n_orders > 1) * 100", "count(*)", 1)} AS repeat_rate_pct
        FROM customer_lifecycle""",
    "churn_proxy": f"""
        SELECT count(*) FILTER (WHERE eligible)::BIGINT AS eligible, count(*) FILTER (WHERE churned)::BIGINT AS churned,
               {rdiv("count(*) FILTER (WHERE churned) * 100", "count(*) FILTER (WHERE eligible)", 1)} AS churn_rate_pct
        FROM churn_people""",
    "category_breakdown": """
        SELECT product_category_name AS category, revenue, orders, avg_item_price
        FROM category_performance ORDER BY revenue DESC, category""",
    "region_breakdown": "SELECT * FROM region_breakdown ORDER BY revenue DESC, customer_state",
    "state_monthly_revenue": f"""
        SELECT month, customer_state, sum(order_value)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS orders,
               count(DISTINCT customer_unique_id)::BIGINT AS active_customers,
               {rdiv(cents("sum(order_value)"), "count(*) * 100", 2)} AS aov
        FROM order_fact WHERE month IS NOT NULL GROUP BY 1, 2""",
    "category_monthly_revenue": """
        SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, p.product_category_name AS category,
               sum(i.price)::DECIMAL(38,2) AS revenue, count(DISTINCT i.order_id)::BIGINT AS orders, count(*)::BIGINT AS units
        FROM clean_order_items i JOIN delivered o USING (order_id) JOIN clean_products p USING (product_id)
        WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2""",
    "seller_scorecard": f"""
        SELECT i.seller_id, (SELECT min(seller_state) FROM clean_sellers s WHERE s.seller_id = i.seller_id) AS seller_state,
               sum(i.price)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS units,
               count(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL)::BIGINT AS timed_orders,
               count(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)::BIGINT AS late_orders,
               {rdiv("count(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) * 100", "count(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL)", 1)} AS late_rate_pct
        FROM clean_order_items i JOIN delivered o USING (order_id) GROUP BY i.seller_id""",
    "cohort_retention": f"""
        SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::BIGINT AS months_since,
               count(*)::BIGINT AS active_people, any_value(s.cohort_size)::BIGINT AS cohort_size,
               {rdiv("count(*) * 100", "any_value(s.cohort_size)", 1)} AS retention_pct
        FROM (SELECT DISTINCT customer_unique_id, month FROM order_fact WHERE month IS NOT NULL) a
        JOIN (SELECT customer_unique_id, min(month) AS cohort_month FROM order_fact WHERE month IS NOT NULL GROUP BY 1) c
          USING (customer_unique_id)
        JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
                SELECT customer_unique_id, min(month) AS cohort_month FROM order_fact WHERE month IS NOT NULL GROUP BY 1)
              GROUP BY 1) s USING (cohort_month)
        GROUP BY 1, 2""",
    "churn_by_state": f"""
        SELECT f.customer_state, count(*)::BIGINT AS eligible, count(*) FILTER (WHERE churned)::BIGINT AS churned,
               {rdiv("count(*) FILTER (WHERE churned) * 100", "count(*)", 1)} AS churn_rate_pct
        FROM churn_people p JOIN (
          SELECT customer_unique_id, arg_min_null(customer_state, (order_purchase_timestamp, order_id)) AS customer_state
          FROM order_fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1) f USING (customer_unique_id)
        WHERE eligible GROUP BY 1""",
    "monthly_delivery_performance": f"""
        SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*)::BIGINT AS timed_orders,
               count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT AS late_orders,
               {rdiv("count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) * 100", "count(*)", 1)} AS late_rate_pct,
               {rdiv("sum(" + _TS_DIFF.format(a="order_purchase_timestamp", b="order_delivered_customer_date") + ")", "count(" + _TS_DIFF.format(a="order_purchase_timestamp", b="order_delivered_customer_date") + ") * 86400", 1)} AS avg_actual_delivery_days,
               {rdiv("sum(" + _TS_DIFF.format(a="order_purchase_timestamp", b="order_estimated_delivery_date") + ")", "count(" + _TS_DIFF.format(a="order_purchase_timestamp", b="order_estimated_delivery_date") + ") * 86400", 1)} AS avg_promised_delivery_days
        FROM delivered WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        GROUP BY 1""",
    "customer_value": f"""
        SELECT customer_unique_id, count(*)::BIGINT AS n_orders, sum(order_value)::DECIMAL(38,2) AS revenue,
               {rdiv(cents("sum(order_value)"), "count(*) * 100", 2)} AS avg_order_value,
               min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order
        FROM order_fact GROUP BY 1""",
    "seller_monthly_late_rate": f"""
        SELECT seller_id, month, count(*)::BIGINT AS timed_orders, count(*) FILTER (WHERE late)::BIGINT AS late_orders,
               {rdiv("count(*) FILTER (WHERE late) * 100", "count(*)", 1)} AS late_rate_pct
        FROM (SELECT DISTINCT i.seller_id, o.order_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
                     coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS late
              FROM clean_order_items i JOIN delivered o USING (order_id)
              WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL)
        GROUP BY 1, 2""",
    "basket_size_by_month": f"""
        SELECT month, count(*)::BIGINT AS orders, {rdiv("sum(lines)", "count(*)", 2)} AS avg_lines, {rdiv("sum(sellers)", "count(*)", 2)} AS avg_sellers
        FROM (SELECT o.order_id, date_trunc('month', any_value(o.order_purchase_timestamp))::DATE AS month,
                     count(*) AS lines, count(DISTINCT i.seller_id) AS sellers
              FROM clean_order_items i JOIN delivered o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1)
        GROUP BY 1""",
    "product_category_drift": f"""
        SELECT p.product_id, any_value(c.product_category_name) AS kept_category, list_sort(list(DISTINCT p.category)) AS categories
        FROM (SELECT product_id, coalesce((SELECT name FROM canon WHERE replace(name, '_', '') = replace(n, '_', '')), n) AS category
              FROM (SELECT product_id, {_norm_cat} AS n FROM products_raw)) p
        JOIN clean_products c USING (product_id)
        GROUP BY 1 HAVING count(DISTINCT p.category) > 1""",
    "kpi_history": f"""
        SELECT month, sum(n)::BIGINT AS total_orders, count(*)::BIGINT AS total_customers,
               count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
               {rdiv("count(*) FILTER (WHERE n > 1) * 100", "count(*)", 1)} AS repeat_rate_pct,
               count(*) FILTER (WHERE first_order <= cutoff)::BIGINT AS eligible,
               count(*) FILTER (WHERE first_order <= cutoff AND last_order < cutoff)::BIGINT AS churned,
               {rdiv("count(*) FILTER (WHERE first_order <= cutoff AND last_order < cutoff) * 100", "count(*) FILTER (WHERE first_order <= cutoff)", 1)} AS churn_rate_pct
        FROM (SELECT m.month, f.customer_unique_id, count(*) AS n, any_value(m.cutoff) AS cutoff,
                     min(f.order_purchase_timestamp) AS first_order, max(f.order_purchase_timestamp) AS last_order
              FROM (SELECT month, max(order_purchase_timestamp) - INTERVAL 90 DAY AS cutoff
                    FROM order_fact WHERE month IS NOT NULL GROUP BY 1) m
              JOIN order_fact f ON f.month <= m.month GROUP BY 1, 2)
        GROUP BY 1""",
    "co_purchased_products": """
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id)::BIGINT AS orders_together,
               any_value(x.n)::BIGINT AS orders_a, any_value(y.n)::BIGINT AS orders_b,
               count(DISTINCT a.order_id) * (SELECT count(DISTINCT order_id) FROM clean_order_items JOIN delivered USING (order_id))::DOUBLE
                 / (any_value(x.n) * any_value(y.n)) AS lift
        FROM clean_order_items a JOIN delivered USING (order_id) JOIN clean_order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
        JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM clean_order_items JOIN delivered USING (order_id) GROUP BY 1) x ON x.product_id = a.product_id
        JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM clean_order_items JOIN delivered USING (order_id) GROUP BY 1) y ON y.product_id = b.product_id
        GROUP BY 1, 2""",
    "rfm_scores": """
        SELECT customer_unique_id,
               1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
               1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS frequency_score,
               1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
        FROM (SELECT customer_unique_id, count(*) AS n_orders, sum(order_value) AS revenue, max(order_purchase_timestamp) AS last_order
              FROM order_fact GROUP BY 1)
        WHERE last_order IS NOT NULL""",
    "product_recommendations": """
        , sold AS (SELECT DISTINCT order_id, product_id FROM clean_order_items JOIN delivered USING (order_id)),
        owned AS (SELECT DISTINCT customer_unique_id, product_id FROM sold JOIN clean_orders USING (order_id) JOIN clean_customers USING (customer_id)),
        pairs AS (SELECT a.product_id AS mine, b.product_id AS other, count(*) AS together
                  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
        popular AS (SELECT product_id, count(*) AS n FROM sold GROUP BY 1),
        best AS (SELECT customer_unique_id, other AS product_id, mine AS because_of, together
                 FROM owned JOIN pairs ON mine = product_id
                 WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_unique_id = owned.customer_unique_id AND x.product_id = other)
                 QUALIFY row_number() OVER (PARTITION BY customer_unique_id, other ORDER BY together DESC, mine) = 1)
        SELECT customer_unique_id, row_number() OVER (PARTITION BY customer_unique_id ORDER BY together DESC, n, product_id)::BIGINT AS position,
               product_id, because_of, together::BIGINT AS orders_together
        FROM best JOIN popular USING (product_id)
        QUALIFY position <= 5""",
    "order_backlog": """
        , counted AS (SELECT * FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
                      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
        days AS (SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day FROM counted)
        SELECT day, count(order_id)::BIGINT AS open_orders,
               count(order_id) FILTER (WHERE NOT coalesce(order_delivered_carrier_date < day + INTERVAL 1 DAY, false))::BIGINT AS awaiting_carrier,
               count(order_id) FILTER (WHERE order_delivered_carrier_date < day + INTERVAL 1 DAY)::BIGINT AS in_transit,
               count(order_id) FILTER (WHERE order_estimated_delivery_date < day + INTERVAL 1 DAY)::BIGINT AS overdue
        FROM days LEFT JOIN counted ON order_purchase_timestamp < day + INTERVAL 1 DAY
             AND NOT coalesce(order_delivered_customer_date < day + INTERVAL 1 DAY, false)
        GROUP BY day ORDER BY day""",
    "delivery_promise_curve": f"""
        SELECT customer_state, promise_days, n::BIGINT AS orders,
               {rdiv("sum(n) OVER (PARTITION BY customer_state ORDER BY promise_days) * 100", "sum(n) OVER (PARTITION BY customer_state)", 1)} AS kept_pct
        FROM (SELECT c.customer_state, ceil(epoch(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400)::BIGINT AS promise_days, count(*) AS n
              FROM delivered o JOIN clean_customers c USING (customer_id)
              WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)""",
    "item_surrogate_ids": """
        SELECT row_number() OVER (ORDER BY order_id, order_item_id, product_id, seller_id, price, freight_value)::BIGINT AS id, *
        FROM clean_order_items""",
    "cleaning_audit": """
        SELECT 'customers' AS table_name, 'raw' AS step, (SELECT count(*) FROM customers_raw)::BIGINT AS rows
        UNION ALL SELECT 'customers', 'clean', (SELECT count(*) FROM clean_customers)
        UNION ALL SELECT 'sellers', 'raw', (SELECT count(*) FROM sellers_raw)
        UNION ALL SELECT 'sellers', 'clean', (SELECT count(*) FROM clean_sellers)
        UNION ALL SELECT 'products', 'raw', (SELECT count(*) FROM products_raw)
        UNION ALL SELECT 'products', 'clean', (SELECT count(*) FROM clean_products)
        UNION ALL SELECT 'orders', 'raw', (SELECT count(*) FROM orders_raw)
        UNION ALL SELECT 'orders', 'clean', (SELECT count(*) FROM clean_orders)
        UNION ALL SELECT 'order_items', 'raw', (SELECT count(*) FROM order_items_raw)
        UNION ALL SELECT 'order_items', 'clean', (SELECT count(*) FROM clean_order_items)
        UNION ALL SELECT 'order_items', 'invalid_price', (SELECT count(*) FROM items_flagged WHERE invalid_price)
        UNION ALL SELECT 'order_items', 'unknown_product', (SELECT count(*) FROM items_flagged WHERE NOT invalid_price AND unknown_product)
        UNION ALL SELECT 'order_items', 'unknown_order', (SELECT count(*) FROM items_flagged WHERE NOT invalid_price AND unknown_order)""",
    "item_rejections": """
        SELECT order_id, order_item_id, product_id, seller_id, raw_price AS price, raw_freight_value AS freight_value,
               invalid_price, unknown_product, unknown_order
        FROM items_flagged WHERE invalid_price OR unknown_product OR unknown_order""",
    "primary_key_violations": """
        SELECT 'customers.customer_id' AS key_column, customer_id AS key_value, count(*)::BIGINT AS rows FROM clean_customers GROUP BY 2 HAVING count(*) > 1 OR customer_id IS NULL
        UNION ALL SELECT 'sellers.seller_id', seller_id, count(*) FROM clean_sellers GROUP BY 2 HAVING count(*) > 1 OR seller_id IS NULL
        UNION ALL SELECT 'products.product_id', product_id, count(*) FROM clean_products GROUP BY 2 HAVING count(*) > 1 OR product_id IS NULL
        UNION ALL SELECT 'orders.order_id', order_id, count(*) FROM clean_orders GROUP BY 2 HAVING count(*) > 1 OR order_id IS NULL""",
    "foreign_key_violations": """
        SELECT 'orders.customer_id' AS relation, customer_id AS key_value, count(*)::BIGINT AS rows FROM clean_orders
          WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL) GROUP BY 2
        UNION ALL SELECT 'order_items.order_id', order_id, count(*) FROM clean_order_items
          WHERE order_id NOT IN (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL) GROUP BY 2
        UNION ALL SELECT 'order_items.product_id', product_id, count(*) FROM clean_order_items
          WHERE product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL) GROUP BY 2
        UNION ALL SELECT 'order_items.seller_id', seller_id, count(*) FROM clean_order_items
          WHERE seller_id NOT IN (SELECT seller_id FROM clean_sellers WHERE seller_id IS NOT NULL) GROUP BY 2""",
    "parse_failures": f"""
        SELECT 'customers_raw' AS table_name, 'customer_zip_code_prefix' AS column_name, customer_zip_code_prefix AS raw_value, count(*)::BIGINT AS rows
          FROM (SELECT DISTINCT * FROM customers_raw) WHERE customer_zip_code_prefix IS NOT NULL AND ({zip_code('customer_zip_code_prefix')}) IS NULL GROUP BY 3
        UNION ALL SELECT 'products_raw', 'product_weight_g', product_weight_g, count(*)
          FROM (SELECT DISTINCT * FROM products_raw) WHERE product_weight_g IS NOT NULL AND ({number('product_weight_g')}) IS NULL GROUP BY 3
        {" ".join(f"UNION ALL SELECT 'orders_raw', '{c}', {c}, count(*) FROM (SELECT DISTINCT * FROM orders_raw) WHERE {c} IS NOT NULL AND ({timestamp(c)}) IS NULL GROUP BY 3" for c in _TIMES)}
        UNION ALL SELECT 'order_items_raw', 'price', price, count(*)
          FROM (SELECT DISTINCT * FROM order_items_raw) WHERE price IS NOT NULL AND ({price('price')}) IS NULL GROUP BY 3
        UNION ALL SELECT 'order_items_raw', 'freight_value', freight_value, count(*)
          FROM (SELECT DISTINCT * FROM order_items_raw) WHERE freight_value IS NOT NULL AND ({number('freight_value')}) IS NULL GROUP BY 3""",
    "duplicate_rows": """
        SELECT 'customers_raw' AS table_name, (SELECT count(*) FROM customers_raw)::BIGINT AS rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw))::BIGINT AS distinct_rows,
               ((SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw)))::BIGINT AS duplicate_rows
        UNION ALL SELECT 'sellers_raw', (SELECT count(*) FROM sellers_raw), (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers_raw)),
               (SELECT count(*) FROM sellers_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers_raw))
        UNION ALL SELECT 'products_raw', (SELECT count(*) FROM products_raw), (SELECT count(*) FROM (SELECT DISTINCT * FROM products_raw)),
               (SELECT count(*) FROM products_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products_raw))
        UNION ALL SELECT 'orders_raw', (SELECT count(*) FROM orders_raw), (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_raw)),
               (SELECT count(*) FROM orders_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_raw))
        UNION ALL SELECT 'order_items_raw', (SELECT count(*) FROM order_items_raw), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items_raw)),
               (SELECT count(*) FROM order_items_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items_raw))""",
    "key_cardinality": """
        SELECT (SELECT count(DISTINCT customer_id) FROM customers_raw)::BIGINT AS accounts,
               (SELECT count(DISTINCT customer_unique_id) FROM customers_raw)::BIGINT AS people,
               (SELECT count(DISTINCT product_category_name) FROM products_raw)::BIGINT AS raw_categories,
               (SELECT count(DISTINCT product_category_name) FROM clean_products)::BIGINT AS clean_categories""",
    "category_value_counts": """
        SELECT product_category_name AS category, count(*)::BIGINT AS products FROM clean_products
        GROUP BY 1 ORDER BY products DESC, category LIMIT 8""",
    "numeric_summary": """
        SELECT 'price' AS column_name, count(price)::BIGINT AS n, avg(price::DOUBLE) AS mean, stddev_samp(price::DOUBLE) AS stddev,
               min(price)::DOUBLE AS min, quantile_cont(price::DOUBLE, 0.25) AS p25, quantile_cont(price::DOUBLE, 0.5) AS p50,
               quantile_cont(price::DOUBLE, 0.75) AS p75, max(price)::DOUBLE AS max FROM clean_order_items
        UNION ALL
        SELECT 'freight_value', count(freight_value), avg(freight_value), stddev_samp(freight_value), min(freight_value),
               quantile_cont(freight_value, 0.25), quantile_cont(freight_value, 0.5), quantile_cont(freight_value, 0.75),
               max(freight_value) FROM clean_order_items""",
}


def _h(seed: str, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


_IDS = """(SELECT row_number() OVER (ORDER BY order_id, order_item_id, product_id, seller_id, price, freight_value)::BIGINT AS id, *
           FROM clean_order_items)"""
_SEED = "feira"

QUERIES.update(
    {
        "kpi_summary": f"""
        SELECT * FROM (
          SELECT 1::BIGINT AS position, 'total_revenue' AS metric, coalesce(sum(revenue), 0)::DECIMAL(38,2)::VARCHAR AS value FROM monthly_trend
          UNION ALL SELECT 2, 'total_orders', coalesce(sum(orders), 0)::BIGINT::VARCHAR FROM monthly_trend
          UNION ALL SELECT 3, 'total_customers', count(*)::VARCHAR FROM customer_lifecycle
          UNION ALL SELECT 4, 'repeat_purchase_rate_pct',
                 ({rdiv("count(*) FILTER (WHERE n_orders > 1) * 100", "count(*)", 1)})::VARCHAR FROM customer_lifecycle
          UNION ALL SELECT 5, 'churn_rate_pct_90d',
                 ({rdiv("count(*) FILTER (WHERE churned) * 100", "count(*) FILTER (WHERE eligible)", 1)})::VARCHAR FROM churn_people
          UNION ALL SELECT 6, 'overall_aov', ({rdiv(cents("sum(revenue)"), "sum(orders) * 100", 2)})::VARCHAR FROM monthly_trend
          UNION ALL SELECT 7, 'latest_month', strftime(max(month), '%Y-%m-%d') FROM monthly_trend
          UNION ALL SELECT 8, 'latest_month_revenue', (SELECT revenue::VARCHAR FROM monthly_trend ORDER BY month DESC LIMIT 1)
          UNION ALL SELECT 9, 'latest_month_mom_growth_pct', (SELECT mom_growth_pct::VARCHAR FROM monthly_trend ORDER BY month DESC LIMIT 1)
          UNION ALL SELECT 10, 'latest_month_active_customers', (SELECT active_customers::VARCHAR FROM monthly_trend ORDER BY month DESC LIMIT 1)
        ) ORDER BY position""",
        "status_mix_by_month": """
        SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_status, count(*)::BIGINT AS orders
        FROM clean_orders GROUP BY 1, 2 ORDER BY month NULLS LAST, order_status""",
        "freight_share_by_state": """
        SELECT customer_state, count(*)::BIGINT AS orders, sum(revenue)::DECIMAL(38,2) AS revenue,
               round(sum(freight), 2) AS freight, round(sum(freight) * 100 / sum(revenue)::DOUBLE, 1) AS freight_share_pct
        FROM (SELECT o.order_id, c.customer_state, sum(i.price) AS revenue, sum(i.freight_value) AS freight
              FROM clean_order_items i JOIN delivered o USING (order_id) JOIN clean_customers c USING (customer_id)
              GROUP BY 1, 2)
        GROUP BY 1""",
        "inject_duplicates": f"""
        SELECT * FROM clean_orders
        UNION ALL SELECT * FROM clean_orders WHERE {_h(_SEED, "order_id")} < 0.01 * 4294967296""",
        "inject_nulls": f"""
        SELECT id, order_id, order_item_id, product_id, seller_id, price,
               CASE WHEN {_h(_SEED, "id")} < 0.03 * 4294967296 THEN NULL ELSE freight_value END AS freight_value
        FROM {_IDS}""",
        "inject_orphans": f"""
        SELECT id, order_id, order_item_id,
               CASE WHEN {_h(_SEED, "id")} < 0.005 * 4294967296 THEN 'orphan_' || (id % 500)::VARCHAR ELSE product_id END AS product_id,
               seller_id, price, freight_value
        FROM {_IDS}""",
        "inject_invalid_prices": f"""
        SELECT id, order_id, order_item_id, product_id, seller_id,
               CASE WHEN {_h(_SEED, "id")} < 0.002 * 4294967296
                    THEN (-({_h(_SEED, "id")} % 2001)::DECIMAL(18,2) / 100)::DECIMAL(18,2) ELSE price END AS price,
               freight_value
        FROM {_IDS}""",
        "inject_date_formats": f"""
        SELECT order_id, customer_id, order_status,
               CASE WHEN order_purchase_timestamp IS NULL THEN NULL
                    WHEN {_h(_SEED, "order_id")} < 0.12 * 4294967296 THEN strftime(order_purchase_timestamp, '%d/%m/%Y %H:%M')
                    ELSE strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
               order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
        FROM clean_orders""",
    }
)


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement (cleaning CTEs plus the query)."""
    out = {}
    for name, body in QUERIES.items():
        out[name] = CLEAN_TABLES + body
    return out
