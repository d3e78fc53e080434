"""Orders on their way: the backlog of each day, and how likely a new order is to come late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.plans.load import load_clean
from feira.plans.questions import late_flag, timed_delivered_orders
from feira.session import freeze, output_root
from feira.sources.sinks import write_table

# Backlog -------------------------------------------------------------------------------

STAGES = ["open_orders", "awaiting_carrier", "overdue"]


def _from_until(start: Column, end: Column, stage: str) -> list[Column]:
    """Changes of one count: one more order from ``start`` on, one less from ``end`` on (null: never)."""
    applies = start.isNotNull() & (end.isNull() | (end > start))

    def change(day: Column, by: int) -> Column:
        return F.struct(F.when(applies, day).alias("day"), *[F.lit(by if s == stage else 0).alias(s) for s in STAGES])

    return [change(start, 1), change(end, -1)]


def order_backlog(orders: DataFrame) -> DataFrame:
    """Per calendar day, the orders still open when it ended, by where they were.

    Canceled and unavailable orders don't count, nor do delivered ones without a
    delivery time.  Each order gives a few dated changes, so the history is read
    once however many days it spans; running sums then go over one row per day.
    """
    ended = F.col("order_status").isin("canceled", "unavailable")
    unknown_end = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()
    counted = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~F.coalesce(ended | unknown_end, F.lit(False)))
    bought, carried, delivered, promised = (
        F.to_date(c)
        for c in ("order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    changes = F.array(
        *_from_until(bought, delivered, "open_orders"),
        *_from_until(bought, F.least(carried, delivered), "awaiting_carrier"),
        # An estimate in the past counts from the purchase on; a missing one never does.
        *_from_until(F.when(promised.isNotNull(), F.greatest(bought, promised)), delivered, "overdue"),
    )
    per_day = counted.select(F.inline(changes)).where("day IS NOT NULL").groupBy("day").agg(*[F.sum(s).alias(s) for s in STAGES])
    span = counted.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(F.coalesce(s, F.lit(0))).over(so_far).cast("bigint").alias(s) for s in STAGES]
    in_transit = (F.col("open_orders") - F.col("awaiting_carrier")).alias("in_transit")
    return days.join(per_day, "day", "left").select("day", *running).select("day", *STAGES[:2], in_transit, "overdue").orderBy("day")


# Late deliveries -----------------------------------------------------------------------

SCORED_DAYS = 90
#: Longer deliveries count as this long.
MAX_HOURS = 90 * 24
#: A state's own history weighs as much as the whole country's from this many deliveries on.
WEIGHT_OF_ALL = 50
NO_ESTIMATE = -1


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000)


def fit_delivery_times(orders: DataFrame, customers: DataFrame, until: Column) -> DataFrame:
    """How often deliveries made by ``until`` took longer than each number of hours, per state.

    Returns (customer_state, hours, late_probability) for every state and hour,
    and under an empty state for all of them together.  The row of -1 hours holds
    the share of late deliveries, for orders without an estimate.  The table has
    about 2,000 rows a state, whatever the number of orders; it has none if there
    are no deliveries.
    """
    past = timed_delivered_orders(orders).where(F.col("order_delivered_customer_date") <= until)
    took = F.ceil(_hours("order_purchase_timestamp", "order_delivered_customer_date"))
    timed = past.where("order_purchase_timestamp IS NOT NULL").select(
        "customer_id", F.least(F.greatest(took, F.lit(0)), F.lit(MAX_HOURS + 1)).cast("int").alias("hours")
    )
    state = F.coalesce("customer_state", F.lit("")).alias("customer_state")
    counts = freeze(timed.join(customers.select("customer_id", state), "customer_id").groupBy("customer_state", "hours").agg(F.count("*").alias("n")))
    every_hour = F.explode(F.sequence(F.lit(0), F.lit(MAX_HOURS + 1))).alias("hours")
    grid = counts.select("customer_state").distinct().select("customer_state", every_hour).join(counts, ["customer_state", "hours"], "left")
    of_state = Window.partitionBy("customer_state")
    longer = of_state.orderBy(F.col("hours").desc()).rowsBetween(Window.unboundedPreceding, -1)
    share = grid.select(
        "customer_state", "hours", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("longer"), F.sum("n").over(of_state).alias("of")
    )
    overall = share.groupBy("hours").agg((F.sum("longer") / F.sum("of")).alias("overall"))
    mixed = (F.col("longer") + WEIGHT_OF_ALL * F.col("overall")) / (F.col("of") + WEIGHT_OF_ALL)
    by_state = share.where("customer_state <> ''").join(overall, "hours").select("customer_state", "hours", mixed.alias("late_probability"))
    without = past.agg(F.avg(late_flag(past).cast("double")).alias("p")).where("p IS NOT NULL")
    return by_state.unionByName(overall.select(F.lit("").alias("customer_state"), "hours", F.col("overall").alias("late_probability"))).unionByName(
        without.select(F.lit("").alias("customer_state"), F.lit(NO_ESTIMATE).alias("hours"), F.col("p").alias("late_probability"))
    )


def score_late_delivery(orders: DataFrame, customers: DataFrame, model: DataFrame) -> DataFrame:
    """Return (order_id, late_probability) from what is known at purchase: account, time and promise.

    The probability is the share of past deliveries to the state that took longer
    than promised; null only if the model has no rows.
    """
    promised = F.floor(_hours("order_purchase_timestamp", "order_estimated_delivery_date"))
    hours = F.coalesce(F.least(F.greatest(promised, F.lit(0)), F.lit(MAX_HOURS)), F.lit(NO_ESTIMATE)).cast("int")
    state = F.coalesce("customer_state", F.lit("")).alias("customer_state")
    asked = orders.select("order_id", "customer_id", hours.alias("hours")).join(customers.select("customer_id", state), "customer_id", "left")
    anywhere = model.where("customer_state = ''").select("hours", F.col("late_probability").alias("overall"))
    scored = asked.join(model, ["customer_state", "hours"], "left").join(anywhere, "hours", "left")
    return scored.select("order_id", F.coalesce("late_probability", "overall").alias("late_probability"))


def late_delivery_risk(orders: DataFrame, customers: DataFrame, model_path: str, days: int = SCORED_DAYS) -> DataFrame:
    """Learn from deliveries up to ``days`` before the last purchase, and score the orders bought since.

    The model stays at ``model_path``, so ``score_late_delivery`` can score later
    orders without learning again.
    """
    last = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    if last is None:
        return orders.limit(0).select("order_id", F.lit(None).cast("double").alias("late_probability"))
    cutoff = F.lit(last).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    write_table(fit_delivery_times(orders, customers, cutoff), model_path)
    model = orders.sparkSession.read.parquet(model_path)
    return score_late_delivery(orders.where(F.col("order_purchase_timestamp") > cutoff), customers, model)


def run_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_backlog(load_clean(spark, source_dir).orders)


def run_late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    return late_delivery_risk(freeze(t.orders), t.customers, output_root(spark, "late_delivery_model"))
