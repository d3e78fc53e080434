"""feira: cleaning and KPI analytics for marketplace order data, on Spark.

The package turns five raw marketplace extracts (customer accounts, sellers,
products, orders and order lines) into validated tables and computes revenue,
retention, churn, delivery and catalog reports from them.  Every operator is a
plain function over Spark DataFrames or Columns built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.

Layout:
    functions/  Column -> Column building blocks (text, parsing, numbers, hashing)
    sources/    readers and writers (raw tables, CSV extracts, report sinks)
    operators/  DataFrame -> DataFrame operators (cleaning, integrity, profiling,
                defect injection, exact quantiles, dense ids)
    plans/      business queries, KPIs, reports and whole jobs
    streaming/  Structured Streaming versions of the cleaning and revenue jobs
"""

__version__ = "0.1.0"
