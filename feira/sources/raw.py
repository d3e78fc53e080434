"""Reading the five raw extracts with their declared all-text schemas."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.schemas import RAW_SCHEMAS

# Texts that mean "missing" in the extracts; read as null (matched exactly).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Columns carrying a row's position in its source, used where "first in file
# order" matters.  They never take part in deduplication or output.
POSITION_FILE = "_src_file"
POSITION_ROW = "_src_row"


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str, with_position: bool = False) -> DataFrame:
    """Read one raw table stored as Parquet under ``source_dir``.

    With ``with_position`` the file path and the row's index inside that file
    are kept (from Parquet's hidden ``_metadata`` columns) as the row's position.
    """
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))
    if with_position:
        df = df.withColumns(
            {POSITION_FILE: F.col("_metadata.file_path"), POSITION_ROW: F.col("_metadata.row_index")}
        )
    return df


@dataclass(frozen=True)
class RawTables:
    """The five raw extracts as DataFrames."""

    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers_raw": self.customers,
            "sellers_raw": self.sellers,
            "products_raw": self.products,
            "orders_raw": self.orders,
            "order_items_raw": self.order_items,
        }


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Read all five raw extracts; products keep their file position."""
    return RawTables(
        customers=read_raw(spark, source_dir, "customers_raw"),
        sellers=read_raw(spark, source_dir, "sellers_raw"),
        products=read_raw(spark, source_dir, "products_raw", with_position=True),
        orders=read_raw(spark, source_dir, "orders_raw"),
        order_items=read_raw(spark, source_dir, "order_items_raw"),
    )


def null_missing_tokens(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null for the exact texts that mean "missing", the value otherwise."""
    return F.when(~c.isin(*tokens), c)


CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
}


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The column names that the files start with, and the files of each."""
    text = spark.read.text(path)
    lines = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    first = lines.where("at = 0").withColumn("line", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    if sum(len(row["files"]) for row in found) < len(text.inputFiles()):
        raise ValueError(f"{path}: a file is empty and has no header")
    return {tuple(next(csv.reader([row["header"].removeprefix("\ufeff")]))): row["files"] for row in found}


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    with_position: bool = False,
) -> DataFrame:
    """Read header CSV extracts of one raw table with its declared schema.

    Columns are matched by header name, in an order that may differ between
    files; a file without one of them is an error.  The headers take a pass of
    their own over the text.  Fields may be quoted, with quotes doubled and line
    breaks allowed inside; spaces are kept.  A file with such fields can't be
    split, so deliver large extracts as many files.  The missing-value tokens
    (``MISSING_TOKENS``) become null, as does an empty field.  With
    ``with_position`` the file path and the byte offset of the file split plus a
    per-split counter give each row an ordering key.
    """
    schema = RAW_SCHEMAS[table]
    by_header = _files_by_header(spark, path)
    parts = []
    for header, files in by_header.items():
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"{table}: {files[0]} has no column {', '.join(missing)}")
        names = T.StructType([T.StructField(name, T.StringType()) for name in header])
        part = spark.read.options(**CSV_OPTIONS).schema(names).csv(path)
        if len(by_header) > 1:
            part = part.where(F.col("_metadata.file_path").isin(files))
        keep = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        parts.append(part.select(*keep, *([F.col("_metadata")] if with_position else [])))
    df = reduce(DataFrame.unionByName, parts)
    text_cols = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    df = df.withColumns({c: null_missing_tokens(F.col(c)) for c in text_cols})
    if with_position:
        df = df.withColumns(
            {
                POSITION_FILE: F.col("_metadata.file_path"),
                POSITION_ROW: F.struct(
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("seq"),
                ),
            }
        ).drop("_metadata")
    return df
