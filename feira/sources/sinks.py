"""Writers: table replacement, clustered layouts, CSV reports and the JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.formats import iso_time


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: list[str],
    sort_by: list[str],
    partition_by: list[str] | None = None,
) -> None:
    """Replace a Parquet table laid out for lookups.

    Rows are range-partitioned on the folder columns, then ``cluster_by`` and
    ``sort_by`` (sampled bounds, so a key holding a third of the rows is
    split over several tasks instead of landing in one), and sorted inside
    each file.  Each file then covers a narrow, non-overlapping key range:
    a key's rows sit in one file or a few adjacent ones, and Parquet min/max
    statistics let readers skip the rest.  With ``partition_by`` the folders
    are split by those columns as well, for partition pruning.
    """
    order = list(dict.fromkeys((partition_by or []) + cluster_by + sort_by))
    laid_out = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    write_table(laid_out, path, partition_by)


def _csv_text(df: DataFrame) -> DataFrame:
    """Columns as the text a CSV report shows: dates yyyy-MM-dd, decimals plain, nulls empty."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.typeName()
        if t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif t in ("timestamp", "timestamp_ntz"):
            c = iso_time(c)
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write a small report as one header CSV file, rows in the order of the typed columns.

    Reports are month-, state- or category-level tables, so one output
    partition is safe here; text is written as is (no trimming, no quotes
    unless needed) and nulls as empty fields.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    (
        _csv_text(ordered.coalesce(1))
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-column JSON text as a single text file."""
    doc.coalesce(1).write.mode("overwrite").text(path)
