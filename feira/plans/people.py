"""People to write to, and what to offer them: value scores and product recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.operators.quantiles import values_at_shares
from feira.plans.analytics import customer_value
from feira.plans.insights import co_purchased_products
from feira.plans.kpis import kpis_of
from feira.plans.load import load_clean
from feira.plans.questions import delivered_lines
from feira.session import freeze

SCORES = 5
OFFERS = 5


def _score(people: DataFrame, value: Column) -> Column:
    """1 to 5 by the share of people whose value is strictly lower.

    A score rises with each fifth of the people left behind.  Only the four
    values at those places are looked up; people are never sorted in one task.
    """
    steps = values_at_shares(people, value, [k / SCORES for k in range(1, SCORES)])
    passed = [(value.cast("double") > step).cast("bigint") for step in steps if step is not None]
    return sum(passed, F.lit(1).cast("bigint"))


def rfm_scores(values: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores of everyone with a dated order (5 is best).

    ``values`` is the result of ``customer_value``.  Equal values get equal scores.
    """
    people = freeze(values.where("last_order IS NOT NULL").select("customer_unique_id", "last_order", "n_orders", "revenue"))
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    since = F.timestamp_diff("MICROSECOND", start, F.col("last_order"))
    return people.select(
        "customer_unique_id",
        _score(people, since).alias("recency_score"),
        _score(people, F.col("n_orders")).alias("frequency_score"),
        _score(people, F.col("revenue")).alias("monetary_score"),
    )


def product_recommendations(items: DataFrame, orders: DataFrame, customers: DataFrame, k: int = OFFERS) -> DataFrame:
    """The k products to offer each person next: those most often bought together with their own.

    Ties go to the product with fewer orders, then to the smaller id.  A product
    with many partners offers each person only its first k plus as many as the
    person owns: behind those, k better offers always remain.  Who owns a single
    product gets its first k partners as they stand; only the offers to others
    are dealt out by person, once, and ranked.
    """
    sold = freeze(delivered_lines(items, orders).select("order_id", "product_id").distinct())
    pairs = freeze(co_purchased_products(items, orders, sold).select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))
    both_ways = pairs.select("product_a", "product_b", "orders_together", F.col("orders_b").alias("n")).unionByName(
        pairs.select(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"), "orders_together", F.col("orders_a").alias("n"))
    )
    person = Window.partitionBy("customer_unique_id")
    owner = orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    owned = freeze(
        sold.join(owner.where("customer_unique_id IS NOT NULL"), "order_id")
        .select("customer_unique_id", "product_id")
        .repartition("customer_unique_id")
        .distinct()
        .withColumn("owned", F.count("*").over(person).cast("int"))
    )
    most = (owned.agg(F.max("owned")).first()[0] or 0) + k
    best_first = [F.col("orders_together").desc(), "n", "product_b"]
    place = F.row_number().over(Window.partitionBy("product_a").orderBy(*best_first))
    partner = F.struct("place", "product_b", "orders_together", "n")
    partners = (
        both_ways.withColumn("place", place)
        .where(F.col("place") <= most)
        .groupBy(F.col("product_a").alias("product_id"))
        .agg(F.array_sort(F.collect_list(partner)).alias("partners"))
    )

    def offers(people: DataFrame, length: Column) -> DataFrame:
        # The lists are far longer than Spark estimates: never broadcast them.
        found = people.join(partners.hint("merge"), "product_id").select(
            "customer_unique_id", F.col("product_id").alias("because_of"), F.inline(F.slice("partners", F.lit(1), length))
        )
        return found.withColumnRenamed("product_b", "product_id")

    only = offers(owned.where("owned = 1"), F.lit(k)).withColumnRenamed("place", "position")
    several = owned.where("owned > 1")
    offer = F.struct((-F.col("orders_together")).alias("less"), "because_of", "n")
    best = (
        offers(several, F.col("owned") + k)
        .select("customer_unique_id", "product_id", offer.alias("offer"))
        .unionByName(several.select("customer_unique_id", "product_id", F.lit(True).alias("has")), allowMissingColumns=True)
        .repartition("customer_unique_id")
        .groupBy("customer_unique_id", "product_id")
        .agg(F.min("offer").alias("best"), F.max("has").alias("has"))
        .where("has IS NULL")
    )
    ranked = best.select(
        "customer_unique_id",
        F.row_number().over(person.orderBy("best.less", "best.n", "product_id")).alias("position"),
        "product_id",
        "best.because_of",
        (-F.col("best.less")).alias("orders_together"),
    ).where(F.col("position") <= k)
    columns = ["customer_unique_id", F.col("position").cast("bigint").alias("position"), "product_id", "because_of", "orders_together"]
    return only.select(*columns).unionByName(ranked.select(*columns))


def run_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(customer_value(kpis_of(spark, source_dir).fact))


def run_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_clean(spark, source_dir)
    orders = freeze(t.orders.select("order_id", "customer_id", "order_status"))
    return product_recommendations(t.product_lines, orders, t.customers)
