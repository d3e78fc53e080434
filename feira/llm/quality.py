"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics of its characters and words, transformed so
that both classes are roughly normal.  Each class has a mean and a covariance,
shrunk towards its diagonal.  A score is the difference of the two Mahalanobis
log densities, through Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.labelled import held_out, training_sample

SHRINKAGE = 0.1
THRESHOLD = 0.3
#: Pseudo-counts of an ordinary text, so that a short text isn't judged by a few characters.
PRIOR_WORDS, PRIOR_BYTES = 12.0, 80.0


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; a null or empty text gives those of the pseudo-counts."""
    data = (text or "").encode()
    words = data.split()
    codes = np.frombuffer(data, np.uint8)
    kinds = np.bincount(codes, minlength=256)
    upper = kinds[65:91].sum()
    letters = upper + kinds[97:123].sum() + kinds[128:].sum()
    spaces = kinds[9:14].sum() + kinds[32]
    n_words, n_bytes = len(words) + PRIOR_WORDS, len(data) + PRIOR_BYTES
    adjacent = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log((adjacent + 0.01 * PRIOR_WORDS) / n_words),
        np.log((len(set(words)) + PRIOR_WORDS) / n_words) + 0.1 * np.log(n_words),
        np.log((upper + 0.02 * PRIOR_BYTES) / n_bytes),
        np.log((len(data) - letters - spaces + 0.02 * PRIOR_BYTES) / n_bytes),
        np.log((kinds[124] + 0.0001 * PRIOR_BYTES) / n_bytes),
        np.log((len(data) - spaces + 5.6 * PRIOR_WORDS) / n_words),
    ]


@dataclass(frozen=True)
class ClassDensity:
    """A normal density with its whitening matrix and log normaliser."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    @staticmethod
    def fit(rows: np.ndarray, share: float, shrinkage: float) -> ClassDensity:
        covariance = np.atleast_2d(np.cov(rows.T, bias=True))
        spread = np.diag(np.diag(covariance)) + 1e-4 * np.eye(rows.shape[1])
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread)
        return ClassDensity(rows.mean(0), np.linalg.inv(factor), np.log(share) - np.log(np.diag(factor)).sum())

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(1)


@dataclass(frozen=True)
class QualityModel:
    """Densities of high- and low-quality texts, or one score for all where a class has no example."""

    good: ClassDensity | None
    bad: ClassDensity | None
    constant: float

    @staticmethod
    def fit(rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
        share = float(labels.mean()) if len(labels) else 0.5
        if share in (0.0, 1.0) or not len(labels):
            return QualityModel(None, None, share)
        good = ClassDensity.fit(rows[labels == 1], share, shrinkage)
        return QualityModel(good, ClassDensity.fit(rows[labels == 0], 1 - share, shrinkage), share)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.good is None:
            return np.full(len(rows), self.constant)
        ratio = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(ratio, -50, 50)))


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float).reshape(len(texts), -1)


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on a bounded (text, label) sample; only its few statistics per row reach the driver."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(_statistics(texts)), dtype=object)

    rows = sample.select("label", F.pandas_udf(each, "array<double>")("text").alias("x")).toPandas()
    return QualityModel.fit(np.array(rows["x"].tolist(), float), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, score) per row: 0 to 1, higher for texts like those labelled good.

    Null and empty texts are scored like a text of which nothing is known.
    """

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(_statistics(texts)) if len(texts) else [], dtype="float64")

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(each, "double")(F.col(text_col)).alias("score"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted).

    Repeated rows all stay and score alike.  Without labels every text gets the
    same score; without documents the result is empty.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(training_sample(docs, labels, "quality"))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
