"""Entry helpers: raw and clean tables of one source folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feira.operators.cleaning import CleanTables, clean_all
from feira.sources.raw import RawTables, read_raw_tables


def load_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """The five raw extracts stored as Parquet in ``source_dir``."""
    return read_raw_tables(spark, source_dir)


def load_clean(spark: SparkSession, source_dir: str) -> CleanTables:
    """The five clean tables derived from the raw extracts in ``source_dir``."""
    return clean_all(load_raw(spark, source_dir))
