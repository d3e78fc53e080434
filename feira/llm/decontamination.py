"""Benchmark passages in documents, by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words (an item shorter
than a window is one window).  A window counts only when all its words occur in
order, so one of them is a sufficient prefix: the one that is rarest in the
corpus.  Documents meet windows on that word only.  Its place in the window
says where the occurrence would start; it must lie within the document's length
and is then compared word by word.

Everything runs as Spark expressions, in two passes over the texts: one counts the
benchmark's words, one matches.  Windows are broadcast without the items that
hold them, in slices of a fixed number of rows, so a benchmark of any size fits
in memory; each further slice costs one more pass.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import freeze

WINDOW_WORDS = 10
WINDOWS_PER_SLICE = 250_000
#: Between words stand ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """An empty entry, then the words as written; another empty one may end the list.

    Only comparisons ignore the case of A-Z.  Splitting costs a fraction of
    collecting matches, and the first entry gives every text at least one.
    """
    return F.split(F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS)


def _count(words: str) -> Column:
    return F.size(words) - 1 - (F.element_at(words, -1) == "").cast("int") * (F.size(words) > 1).cast("int")


def _plain(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Return (window, item): every distinct window of each item, its words joined by spaces."""
    words = items.select(F.col(id_col).cast("string").alias("item"), _words(text_col).alias("words"))
    words = words.select("item", F.slice("words", F.lit(2), _count("words")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item", "words", F.explode(starts).alias("start"))
    return windows.select(_plain(F.array_join(F.slice("words", F.col("start"), size), " ")).alias("window"), "item").distinct()


def _with_rarest(docs: DataFrame, windows: DataFrame, text_col: str) -> DataFrame:
    """Return (window, length, key, place): each window's rarest word in the corpus, if the corpus has them all."""
    placed = windows.select("window", F.posexplode(F.split("window", " ")).alias("place", "word"))
    placed = freeze(placed.withColumn("word", F.lower("word")))
    wanted = freeze(placed.select("word").distinct())
    seen = docs.select(F.explode_outer(_words(text_col)).alias("word")).select(F.lower("word").alias("word"))
    if wanted.count() <= WINDOWS_PER_SLICE:
        seen = seen.join(F.broadcast(wanted), "word")
    counts = seen.groupBy("word").agg(F.count("*").alias("n"))
    rarest = placed.join(counts, "word", "left").groupBy("window").agg(
        F.count("*").cast("int").alias("length"),
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "word")).alias("rarest"),
    )
    return rarest.where("rarest.n > 0").select(
        "window", "length", F.col("rarest.word").alias("key"), F.col("rarest.place").alias("place")
    )


def _occurrences(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """One row per document (``copy`` = 1) and one per window that occurs in it.

    The text is split once for both.  Outer forms keep Spark from adding a filter
    that would split it again.
    """
    words = docs.select("id", "mark", _words("text").alias("words"))
    each = words.select("id", "mark", "words", _count("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    near = each.join(F.broadcast(keyed), F.lower("word") == F.col("key"), "left")
    # Only functions that compile to code: the words are then passed by reference, not copied per row.
    start = F.col("at") - 1 - F.col("place")
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    found = inside & (_plain(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 2, F.col("length")), " ")) == F.col("window"))
    return near.where((F.col("at") == 0) | found).select(
        "id",
        "mark",
        "n_words",
        (F.col("at") == 0).cast("int").alias("copy"),
        F.when(F.col("at") > 0, F.struct(start.alias("start"), "length", "window")).alias("hit"),
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
) -> DataFrame:
    """Return (id, n_words, n_hit, items) per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists, as text, the items that such windows belong to.  Null and
    empty texts have no words and no hits; null items and items without words
    match nothing.  Repeated rows all stay, with equal results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("mark"), F.col(text_col).alias("text"))
    members = freeze(benchmark_windows(benchmark, item_id, item_text, size))
    keyed = freeze(_with_rarest(rows, members.select("window").distinct(), "text"))
    slices = max(1, -(-keyed.count() // WINDOWS_PER_SLICE))
    part = F.pmod(F.xxhash64("window"), F.lit(slices))
    found = _occurrences(rows, keyed.where(part == 0))
    for number in range(1, slices):
        found = found.unionByName(_occurrences(rows, keyed.where(part == number)).where("copy = 0"))
    spans = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    per_text = found.groupBy("id", "mark").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum("copy").cast("int").alias("copies"), F.collect_set("hit").alias("hits")
    )
    per_text = freeze(
        per_text.select(
            "id",
            "mark",
            "n_words",
            "copies",
            F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"),
            F.array_distinct("hits.window").alias("windows"),
        )
    )
    keys = ["id", "mark", "n_words", "copies", "n_hit"]
    named = per_text.where("n_hit > 0").select(*keys, F.explode("windows").alias("window")).join(members, "window")
    listed = named.groupBy(*keys).agg(F.array_sort(F.collect_set("item")).alias("items"))
    clean = per_text.where("n_hit = 0").select(*keys, F.array().cast("array<string>").alias("items"))
    both = clean.unionByName(listed)
    return both.select("id", "n_words", "n_hit", "items", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = find_benchmark_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
