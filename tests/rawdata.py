"""Builders for small raw extracts written by tests (all values made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from feira.schemas import RAW_SCHEMAS


def write_raw(spark: SparkSession, folder: str, table: str, rows: list[tuple]) -> None:
    """Write ``rows`` as the raw table ``table`` (one Parquet file, rows in the given order)."""
    df = spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


def write_raw_folder(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write all five raw tables (missing ones empty) into ``folder``."""
    for t in RAW_SCHEMAS:
        write_raw(spark, folder, t, tables.get(t, []))
    return folder
