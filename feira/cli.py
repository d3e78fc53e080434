"""Command-line entry points for scheduled runs.

    python -m feira.cli load    --source RAW_DIR --target CLEAN_DIR
    python -m feira.cli refresh --source CLEAN_DIR --target EXPORT_DIR
    python -m feira.cli export  --source CLEAN_DIR --target EXPORT_DIR
    python -m feira.cli outdated --source CLEAN_DIR

``load`` cleans the raw extracts; the reports read the tables it published.
``outdated`` prints the folders of loads that were replaced a week ago or
earlier, which nothing should read any more; it deletes none.

``refresh`` is the daily job: it recomputes every KPI report and the
dashboard document, logs the latest month, its revenue and the run time,
and exits with status 1 on any failure, so a scheduler sees the run fail.
Submit it with ``spark-submit`` (or run it with ``python -m``) on any
cluster; the session's own settings (master, checkpoint folder) apply.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import SparkSession

from feira.plans import jobs
from feira.plans.kpis import KpiSet
from feira.plans.load import load_raw
from feira.plans.publishing import outdated_versions

log = logging.getLogger("feira")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feira", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["load", "refresh", "export", "outdated"])
    parser.add_argument("--source", required=True, help="raw extracts for load, the published clean tables otherwise")
    parser.add_argument("--target", help="output folder; outdated needs none")
    args = parser.parse_args(argv)
    if args.command != "outdated" and not args.target:
        parser.error("--target is required")
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s %(asctime)s: %(message)s")
    started = time.time()
    # Let adaptive execution also size the partitions of cached results
    # (the refresh caches the order fact while it writes the reports).
    spark = (
        SparkSession.builder.appName(f"feira-{args.command}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .getOrCreate()
    )
    try:
        if args.command == "load":
            rows = jobs.clean_and_load(spark, load_raw(spark, args.source), args.target).collect()
            for r in rows:
                log.info("%s: %d raw rows, %d clean rows", r["table_name"], r["raw_rows"], r["clean_rows"])
        elif args.command == "outdated":
            for row in outdated_versions(spark, args.source).orderBy("version").collect():
                print(f"{args.source.rstrip('/')}/{row['folder']}")
        elif args.command == "refresh":
            row = jobs.kpi_refresh(KpiSet(jobs.load_published(spark, args.source)), args.target).first()
            log.info(
                "refresh done in %.1fs; latest month %s, revenue %s, %d months",
                time.time() - started,
                row["latest_month"],
                row["latest_month_revenue"],
                row["months"],
            )
        else:
            jobs.export_kpis(KpiSet(jobs.load_published(spark, args.source)), args.target).collect()
            log.info("export done in %.1fs", time.time() - started)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
