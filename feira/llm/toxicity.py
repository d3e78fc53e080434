"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, no accents, look-alike letters and digits
read as the letters they stand for.  An Aho-Corasick automaton then finds the
lexicon's terms and the exception phrases in one pass.  A term inside an
exception phrase doesn't count.  The summed weight, alone and per word of the
text, gives the score.

The lexicon is learned from labelled texts.  A term's evidence is the number of
different words that follow it in toxic texts, so that a passage copied a
thousand times is one piece of evidence.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.labelled import held_out, training_sample

THRESHOLD = 0.5
MIN_EVIDENCE = 4
#: Word pairs of so many texts are held in memory together.
TEXTS_AT_ONCE = 100
#: Harmless phrases that contain a term which is abusive elsewhere.
EXCEPTIONS = ("clown fish", "class clown", "trash can", "trash bin")
#: Digits and signs read as letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
#: Cyrillic and Greek letters that look like Latin ones, as small letters or as capitals.
LOOKALIKES = dict(zip("аеорсухіјѕԁһвкмнтαερουικντβζημχ", "aeopcyxijsdhbkmhtaepouikvtbzhmx"))
#: Greek capitals that look like other Latin letters than their small forms do.
CAPITALS = str.maketrans("ΝΥ", "NY")
#: A word with a Latin letter, or whose Greek letters are all capitals that look Latin.
LATIN_LOOKING = re.compile(r"(?=.*[A-Za-z])|(?!.*(?![ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ])[Ͱ-Ͽ])", re.S)


class Fold(dict):
    """Translation table from characters to folded ones, filled as they turn up.

    Letters and combining marks keep the base letter; all else separates words.
    """

    def __missing__(self, code: int) -> str:
        low = chr(code).lower()
        low = SUBSTITUTES.get(low) or LOOKALIKES.get(low) or low
        base = "".join(c for c in unicodedata.normalize("NFKD", low) if not unicodedata.combining(c))
        if unicodedata.combining(chr(code)):
            self[code] = ""
        else:
            self[code] = LOOKALIKES.get(base, base) if base.isalpha() else " "
        return self[code]


FOLD = Fold()


def fold(text: str | None) -> str:
    """Folded text, with one space before and after every word."""
    text = text or ""
    if "Ν" in text or "Υ" in text:
        text = re.sub(r"\w+", lambda m: m[0].translate(CAPITALS) if LATIN_LOOKING.match(m[0]) else m[0], text)
    return " " + " ".join(text.translate(FOLD).split()) + " "


@dataclass
class ToxicityModel:
    """Term weights, exception phrases and the logistic coefficients of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 1.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def matches(self, folded: str) -> list[str]:
        """Terms in a folded text, once per occurrence outside every exception phrase."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term in self.weights:
                self._automaton.add_word(f" {term} ", (len(term), term))
            for phrase in map(fold, self.exceptions):
                self._automaton.add_word(phrase, (len(phrase) - 2, None))
            if len(self._automaton):
                self._automaton.make_automaton()
        if not len(self._automaton):
            return []
        found = [(end - size, end, term) for end, (size, term) in self._automaton.iter(folded)]
        spared = sorted((a, b) for a, b, term in found if term is None)
        if not spared:
            return [term for _, _, term in found]
        # A phrase that begins no later than a term holds it if any of them reaches the term's end.
        starts, reach = [a for a, _ in spared], list(accumulate((b for _, b in spared), max, initial=-1))
        return [term for a, b, term in found if term is not None and reach[bisect_right(starts, a)] < b]

    def features(self, text: str | None) -> tuple[float, float]:
        """Log of the summed weight, and of the weight per thousand words."""
        folded = fold(text)
        weight = sum(map(self.weights.__getitem__, self.matches(folded)))
        return np.log1p(weight), np.log1p(1000 * weight / (50 + folded.count(" ")))

    def score(self, text: str | None) -> float:
        """0 to 1, higher for texts like those labelled toxic; low for empty texts."""
        base, total, density = self.coefficients
        x, y = self.features(text)
        return float(1 / (1 + np.exp(-np.clip(base + total * x + density * y, -50, 50))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Coefficients of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ b)
    return tuple(map(float, b))


def fit_toxicity(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and the score from a bounded (text, label) sample.

    A term needs ``MIN_EVIDENCE`` different following words in toxic texts; its
    weight is the log odds of toxic against other texts that hold it.  Without a
    toxic example there are no terms and every text scores low.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch["text"].iloc[at : at + TEXTS_AT_ONCE]
                pairs = {p for t in texts for w in [fold(t).split()] for p in zip(w, [*w[1:], ""])}
                yield pd.DataFrame(sorted(pairs), columns=["term", "next"], dtype=object)

    candidates = (
        sample.where("label = 1")
        .mapInPandas(contexts, "term string, next string")
        .groupBy("term")
        .agg(F.countDistinct("next").alias("evidence"))
        .where(F.col("evidence") >= MIN_EVIDENCE)
    )
    # The sample is bounded, and with it the number of terms.
    terms = sorted(row.term for row in candidates.collect())
    counter = ToxicityModel(dict.fromkeys(terms, 1.0), exceptions)

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [(term, int(label)) for t, label in zip(batch["text"], batch["label"]) for term in set(counter.matches(fold(t)))]
            yield pd.DataFrame(held, columns=["term", "label"]).groupby(["term", "label"], as_index=False).size()

    counts = sample.mapInPandas(presence, "term string, label int, size long").groupBy("term")
    rows = counts.agg(F.sum(F.expr("if(label = 1, size, 0)")).alias("toxic"), F.sum("size").alias("all")).collect()
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    odds = {r.term: np.log((r.toxic + 0.5) / (toxic + 1)) - np.log((r["all"] - r.toxic + 0.5) / (other + 1)) for r in rows}
    model = ToxicityModel({t: float(v) for t, v in odds.items() if v > 3.0}, exceptions)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([model.features(t) for t in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame({"total": found[:, 0], "density": found[:, 1], "label": batch["label"].to_numpy()})

    rows = sample.mapInPandas(measured, "total double, density double, label int").toPandas()
    if toxic and other and model.weights:
        model.coefficients = _logistic(rows[["total", "density"]].to_numpy(), rows["label"].to_numpy())
    return model


def score_column(model: ToxicityModel):
    """Column function from texts to scores; null texts score like empty ones."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(each, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, score) per row of ``docs``."""
    return docs.select(F.col(id_col).alias("id"), score_column(model)(F.col(text_col)).alias("score"))


def fit_on_tables(spark: SparkSession, folder: str) -> ToxicityModel:
    """Learn from the documents and labels of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return fit_toxicity(training_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted).

    Repeated rows all stay and score alike.  Without labels every text gets the
    same score; without documents the result is empty.
    """
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), fit_on_tables(spark, folder))
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
