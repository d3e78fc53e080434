"""Preparation of a document corpus for language-model training.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the corpus tables, and returns the documents that the next step
works on.  ``run`` writes each step's result as Parquet and reads it back, so a
lost executor costs one step and no plan grows across steps.

An empty table passes every stage, and extra columns of ``docs`` are kept up to
the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import byte_bpe, decontamination, pseudonyms, simhash, toxicity
from feira.session import scratch_path


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is among those in the column ``keep``; a null id can match too."""
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["keep"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the threshold."""
    model = toxicity.fit_on_tables(spark, folder)
    return docs.where(toxicity.score_column(model)(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of its repeated rows."""
    groups = simhash.near_duplicate_groups(docs)
    free = "_" * (1 + max(map(len, docs.columns)))
    first = groups.where("id <=> component_id").groupBy("id").agg(F.count("*").alias(free)).withColumnRenamed("id", f"{free}id")
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first[f"{free}id"]))
    once, repeated = kept.where(F.col(free) == 1), kept.where(F.col(free) > 1).dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _keep(docs, found.where("n_hit = 0").select(F.col("id").alias("keep")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same length; no document goes."""
    return pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to it."""
    texts = docs.select("doc_id", "lang", "source", "text")
    return byte_bpe.encode_and_decode(texts, byte_bpe.read_ranks()).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
