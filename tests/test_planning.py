"""Change feeds, backlog, scores and late-delivery risk on small made-up rows and samples."""

import datetime as dt

from pyspark.sql import functions as F

from feira.operators.changes import apply_changes, table_changes
from feira.operators.quantiles import values_at_shares
from feira.plans import delivery
from feira.plans.load import load_clean
from feira.plans.people import product_recommendations

ORDER = (
    "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, customer_id string"
)


def test_changes_turn_one_load_into_the_other(spark):
    columns = "id string, a int, b string"
    before = spark.createDataFrame([("1", 1, "x"), ("2", None, None), ("3", 3, None), ("4", 4, "w")], columns)
    after = spark.createDataFrame([("1", 1, "x"), ("2", None, "new"), ("3", None, "z"), ("5", None, None)], columns)
    feed = table_changes(before, after, "id")
    assert sorted(map(tuple, feed.collect())) == [
        ("2", "changed", ["b"], None, "new"),
        ("3", "changed", ["a", "b"], None, "z"),
        ("4", "removed", [], 4, "w"),
        ("5", "added", [], None, None),
    ]
    assert sorted(apply_changes(before, feed, "id").collect()) == sorted(after.collect())
    assert table_changes(before, before, "id").count() == 0


def test_backlog_counts_orders_at_each_midnight(spark):
    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour)

    orders = spark.createDataFrame(
        [
            ("same day", "delivered", at(1, 8), at(1, 9), at(1, 20), at(5, 0), "c"),
            ("late", "delivered", at(1), at(3), at(4), at(3, 0), "c"),
            ("no carrier", "delivered", at(2), None, at(4), None, "c"),
            ("forever", "shipped", at(2), at(2, 23), None, at(1, 0), "c"),
            ("canceled", "canceled", at(1), None, None, at(2, 0), "c"),
            ("unknown end", "delivered", at(1), None, None, at(2, 0), "c"),
            ("last", "processing", at(5), None, None, at(9, 0), "c"),
        ],
        ORDER,
    )
    assert [tuple(r)[1:] for r in delivery.order_backlog(orders).collect()] == [
        (1, 1, 0, 0),
        (3, 2, 1, 1),
        (3, 1, 2, 2),
        (1, 0, 1, 1),
        (2, 1, 1, 1),
    ]
    assert delivery.order_backlog(orders.limit(0)).count() == 0


def test_values_at_shares_are_order_statistics(spark):
    values = spark.createDataFrame([(v,) for v in [5, 1, 1, 1, 9, 7, None]], "v int")
    assert values_at_shares(values, "v", [0.2, 0.5, 0.6, 2 / 3, 1.0]) == [1, 1, 5, 5, 9]


def test_late_risk_ranks_and_calibrates_on_orders_it_has_not_seen(spark, small_dir, scratch):
    folder = small_dir.replace("sf0.001", "sf0.01")
    t = load_clean(spark, folder)
    orders = t.orders.persist()
    scores = delivery.late_delivery_risk(orders, t.customers, f"{scratch}/model").persist()
    timed = orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int").alias("late")
    rows = sorted((r.late_probability, r.late) for r in timed.select("order_id", late).join(scores, "order_id").collect())
    assert len(rows) >= 500 and scores.where("late_probability IS NULL").count() == 0
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, x in rows if x for b, y in rows if not y)
    lates = sum(x for _, x in rows)
    assert wins / (lates * (len(rows) - lates)) > 0.85
    assert abs(sum(p for p, _ in rows) - lates) / len(rows) < 0.03
    # What happens after the purchase changes no score, and the stored model gives the same ones.
    unknown = {c: F.lit(None).cast("timestamp_ntz") for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    again = delivery.score_late_delivery(orders.join(scores.select("order_id"), "order_id").withColumns(unknown), t.customers, spark.read.parquet(f"{scratch}/model"))
    assert sorted(again.collect()) == sorted(scores.collect())


def test_late_risk_without_deliveries(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame([("o", "shipped", day, None, None, day, "c")], ORDER)
    customers = spark.createDataFrame([("c", None)], "customer_id string, customer_state string")
    assert [tuple(r) for r in delivery.late_delivery_risk(orders, customers, f"{scratch}/m").collect()] == [("o", None)]
    assert delivery.late_delivery_risk(orders.limit(0), customers, f"{scratch}/n").count() == 0


def test_offers_are_dealt_out_by_person_once(spark):
    def table(sql, columns):
        return spark.sql(f"SELECT * FROM VALUES {sql} AS t({columns})")

    orders = table("('1', 'a', 'delivered'), ('2', 'b', 'delivered'), ('3', 'b', 'delivered'), ('4', 'c', 'delivered')", "order_id, customer_id, order_status")
    items = table("('1', 'p'), ('1', 'q'), ('2', 'p'), ('2', 'r'), ('3', 'q'), ('4', 'p')", "order_id, product_id")
    people = table("('a', 'ann'), ('b', 'bo'), ('c', 'cy')", "customer_id, customer_unique_id")
    offers = product_recommendations(items, orders, people)
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_unique_id") == 1 and "BroadcastExchange" not in plan
    assert sorted(map(tuple, offers.collect())) == [("ann", 1, "r", "p", 1), ("cy", 1, "r", "p", 1), ("cy", 2, "q", "p", 1)]
