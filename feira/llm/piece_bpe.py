"""SentencePiece BPE: texts to token ids and back.

Spaces become ``▁``, one more stands before the text, and the text falls into
words that no piece of the vocabulary can bridge.  Words not met before are
merged together: one flat array holds the symbols of all of them, and each round
merges the best pair of every word, the leftmost among equals, then closes the
gaps.  A word leaves when none of its pairs is a piece.  The few that need very
many rounds, such as long runs of spaces, are finished pair by pair.

Characters outside the vocabulary become one token per UTF-8 byte.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A symbol from here on is a character that is no piece; the rest is its code point.
OUTSIDE = 1 << 22
NEVER = np.int64(1 << 62)
ROUNDS = 100
CHARS_AT_ONCE = 1 << 20
REMEMBERED = 1 << 18
LONG_WORD = 64

# Each byte that is no valid UTF-8 reads as one replacement character.
codecs.register_error("byte_by_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceBpe:
    """Encoder and decoder of a SentencePiece BPE model that keeps all spaces and has byte pieces."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        if "".join(source.encode("a  a ", out_type=str)) != "▁a▁▁a▁":
            raise ValueError("the model changes spaces; only models that keep them are supported")
        size = source.get_piece_size()
        self.byte_ids = [source.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = {k for k in range(size) if source.is_control(k) or source.is_unknown(k) or source.is_byte(k)}
        self.pieces = {source.id_to_piece(k): k for k in range(size) if k not in special}
        self.surfaces = [b"" if k in special else source.id_to_piece(k).replace(SPACE, " ").encode() for k in range(size)]
        self.surfaces[source.unk_id()] = " ⁇ ".encode()
        for byte, k in enumerate(self.byte_ids):
            self.surfaces[k] = bytes([byte])
        self.spaced = {k for piece, k in self.pieces.items() if piece[0] == SPACE}

        # Every way to make a piece from two symbols: its rank (0 is best; equal scores share one) and the piece.
        scores = {k: -source.get_score(k) for k in self.pieces.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        self.merges: dict[int, tuple[int, int]] = {}
        for piece, k in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = (ranks[scores[k]], k)
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.ranks, self.made = np.array([self.merges[p] for p in self.pairs.tolist()], np.int64).reshape(-1, 2).T.copy()
        single = sorted((ord(piece), k) for piece, k in self.pieces.items() if len(piece) == 1)
        self.points, self.point_ids = np.array(single, np.int64).reshape(-1, 2).T.copy()

        bridged = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.words = re.compile("(?s).+" if bridged else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.cut = None if bridged else re.compile(f"(?<=[^{SPACE}]){SPACE}")
        self.known: dict[str, bytes] = {}

    def _symbol(self, text: str) -> int | None:
        found = self.pieces.get(text)
        return OUTSIDE + ord(text) if found is None and len(text) == 1 else found

    def _orders(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number; ``NEVER`` if the pair makes no piece."""
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.ranks[found] << 32 | at, NEVER)

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` together and remember them."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        found = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        symbols = np.where(self.points[found] == points, self.point_ids[found], OUTSIDE + points)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at = np.arange(len(symbols))
        orders = np.full(len(symbols), NEVER)
        orders[:-1] = np.where(word[1:] == word[:-1], self._orders(symbols[:-1], symbols[1:], at[:-1]), NEVER)
        done = []
        for _ in range(ROUNDS):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(orders, starts)
            keep = np.repeat(best < NEVER, sizes)
            done.append((word[~keep], symbols[~keep]))
            hit = np.flatnonzero(orders[keep] == np.repeat(best, sizes)[keep])
            word, symbols, at, orders = word[keep], symbols[keep], at[keep], orders[keep]
            if not len(word):
                break
            pairs = symbols[hit] << 32 | symbols[hit + 1]
            symbols[hit] = self.made[np.searchsorted(self.pairs, pairs)]
            stay = np.ones(len(word), bool)
            stay[hit + 1] = False
            word, symbols, at, orders = word[stay], symbols[stay], at[stay], orders[stay]
            hit = hit - np.arange(len(hit))
            # Only pairs with a merged symbol have changed.
            new = np.concatenate([hit, hit[hit > 0] - 1])
            after = np.minimum(new + 1, len(word) - 1)
            inside = (after > new) & (word[after] == word[new])
            orders[new] = np.where(inside, self._orders(symbols[new], symbols[after], at[new]), NEVER)
        for number in np.unique(word).tolist():
            rest = self._finish(symbols[word == number].tolist())
            done.append((np.full(len(rest), number), np.array(rest, np.int64)))
        word, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        packed = symbols.astype("<i4").tobytes()
        ends = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        odd = set(word[symbols >= OUTSIDE].tolist())
        for k, text in enumerate(words):
            self.known[text] = self._with_bytes(symbols[ends[k] : ends[k + 1]]) if k in odd else packed[4 * ends[k] : 4 * ends[k + 1]]

    def _finish(self, symbols: list[int]) -> list[int]:
        """Merge the best pair of one word, the leftmost among equals, until none is left."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int]] = []

        def add(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if left >= 0 and right >= 0 and pair in self.merges:
                heapq.heappush(queue, (self.merges[pair][0], left, pair))

        for left in range(len(symbols) - 1):
            add(left, left + 1)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if symbols[left] < 0 or right < 0 or symbols[left] << 32 | symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = self.merges[pair][1], -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            add(before[left], left)
            add(left, after[left])
        return [s for s in symbols if s >= 0]

    def _with_bytes(self, symbols: np.ndarray) -> bytes:
        ids: list[int] = []
        for symbol in symbols.tolist():
            ids += [self.byte_ids[b] for b in chr(symbol - OUTSIDE).encode("utf-8", "replace")] if symbol >= OUTSIDE else [symbol]
        return np.array(ids, "<i4").tobytes()

    def _parts(self, text: str) -> Iterator[str]:
        """``text`` in parts of about ``CHARS_AT_ONCE``, cut between words."""
        start = 0
        while self.cut and len(text) - start > CHARS_AT_ONCE and (found := self.cut.search(text, start + CHARS_AT_ONCE)):
            yield text[start : found.start()]
            start = found.start()
        yield text[start:]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers; none for null and empty texts."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        chars = 0

        def flush() -> None:
            new = {word for _, words in waiting for word in words}.difference(self.known)
            if new:
                self._learn(list(new))
            for k, words in waiting:
                out[k].append(b"".join(map(self.known.__getitem__, words)))
            for word in new:
                if len(word) > LONG_WORD:
                    del self.known[word]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            waiting.clear()

        for k, text in enumerate(texts):
            for part in self._parts(SPACE + text.replace(" ", SPACE)) if text else ():
                waiting.append((k, self.words.findall(part)))
                chars += len(part)
                if chars >= CHARS_AT_ONCE:
                    flush()
                    chars = 0
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: list[int]) -> str:
        """The text that token ids stand for, without the space put before it."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((k for k in ids if self.surfaces[k]), None)
        return (data[1:] if first in self.spaced else data).decode("utf-8", "byte_by_byte")


_LOADED: dict[bytes, PieceBpe] = {}


def _codec(model: bytes) -> PieceBpe:
    """The codec of a model file, built once per Python worker."""
    if model not in _LOADED:
        _LOADED[model] = PieceBpe(model)
    return _LOADED[model]


def read_model(path: str | None = None) -> bytes:
    """Content of a model file; by default the 32k one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts, a few MB at a time."""
    part, chars = [], 0
    for text in texts:
        part.append(text.as_py())
        chars += len(part[-1] or "")
        if chars >= 4 * CHARS_AT_ONCE:
            yield part
            part, chars = [], 0
    if part:
        yield part


def encode_and_decode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the text made from them again).

    Null and empty texts have no ids and decode to the empty text.  Existing
    columns of those names are replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for texts in batches:
            for part in _slices(texts):
                coded = codec.encode(part)
                values = np.frombuffer(b"".join(coded), "<i4")
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                decoded = [codec.decode(np.frombuffer(c, "<i4").tolist()) for c in coded]
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, values), pa.array(decoded, pa.string())], ["token_ids", "decoded"]
                )

    each.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    both = F.arrow_udf(each, "token_ids array<int>, decoded string")(F.col(text_col))
    free = "_" * (1 + max(map(len, docs.columns)))
    return docs.withColumn(free, both).drop("token_ids", "decoded").select("*", f"{free}.*").drop(free)


def run_piece_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, read_model()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
