"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a position.
Dynamic programming over the positions keeps only the best score and its piece
count.  Ties go to the piece that starts earliest, and a character that is no
piece costs the lowest score less a fixed penalty and counts once per byte, as
in the published unigram tokenizers.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000
#: The Zipf-Mandelbrot law: the k-th piece is as frequent as 1 / (k + ZIPF_OFFSET).
ZIPF_OFFSET = 100


def read_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """(piece, score) of a SentencePiece model; by default the one in TOKENIZER_DIR.

    A unigram model's scores are log-probabilities and are used as they are.  Those
    of a BPE model are whole numbers that only rank its pieces, most frequent
    first; the Zipf-Mandelbrot law then gives each rank its log-probability.
    Nothing is trained.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    found = [(model.id_to_piece(i), model.get_score(i)) for i in usual]
    if not all(score.is_integer() for _, score in found):
        return found
    total = math.log(sum(1 / (k + ZIPF_OFFSET) for k in range(len(found))))
    return [(piece, -math.log(k + ZIPF_OFFSET) - total) for k, (piece, _) in enumerate(found)]


class UnigramCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        joined = "\n".join(piece for piece, _ in vocabulary if len(piece) > 1)
        # Where no piece reaches across a boundary, the parts on both sides are independent.
        apart = "" if re.search(f"[^{SPACE}\n]{SPACE}", joined) else SPACE
        lines = "\n" if not any("\n" in piece for piece, _ in vocabulary) else ""
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{lines}]+|{SPACE}+|{lines or '(?!)'}" if apart else r"(?s).+")
        self.known: dict[str, int] = {}

    def _part(self, part: str) -> int:
        size = len(part)
        best, counts = [0.0] + [None] * size, [0] * (size + 1)
        matches: list[list] = [[] for _ in range(size)]
        for end, piece in self.pieces.iter(part):
            matches[end].append(piece)
        for end, char in enumerate(part, 1):
            top = None
            for length, score in matches[end - 1]:  # longest first: the earliest start wins ties
                total = best[end - length] + score
                if top is None or total > top:
                    top, count = total, counts[end - length] + 1
            if char not in self.single and (top is None or best[end - 1] + self.unknown > top):
                top, count = best[end - 1] + self.unknown, counts[end - 1] + len(char.encode())
            best[end], counts[end] = top, count
        return counts[size]

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; none for null and empty texts."""
        if not text:
            return 0
        known, total = self.known, 0
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            number = known.get(part)
            if number is None:
                number = self._part(part)
                if len(part) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = number
            total += number
        return total


_BUILT: dict[int, UnigramCounter] = {}


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, n_tokens) per row of ``docs``; null and empty texts have none.

    Repeated rows all stay, other columns are ignored, and an empty table gives
    an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = hash(tuple(vocabulary))

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _BUILT:
            _BUILT[key] = UnigramCounter(shared.value)
        counter = _BUILT[key]
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(each, "long")(F.col(text_col)).alias("n_tokens"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document: (doc_id, n_tokens)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, read_vocabulary()).withColumnRenamed("id", "doc_id")
