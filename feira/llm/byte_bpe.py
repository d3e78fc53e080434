"""Byte-level BPE: texts to token ids and back.

A text is cut into overlapping chunks, and the split pattern runs on each chunk
on its own.  A chunk's first matches can be out of step with the text before it;
from the first boundary that both neighbours share, they agree for good, because
a match depends only on its start and on what follows.  There the chunks are
stitched.  The resulting pieces are encoded one by one and remembered.

The chunks of a very long text are matched and encoded by different tasks, see
:func:`encode_and_decode`.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.session import freeze

#: The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
REMEMBERED = 1 << 16
ROWS_AT_ONCE = 500
#: Texts of more bytes are spread over tasks, in chunks of so many characters.
LONG_BYTES = 1 << 22
SPREAD_CHARS = 1 << 20
SPREAD_OVERLAP = 1 << 14


def _boundaries(pattern, text: str, start: int, stop: int) -> list[int]:
    """``start`` and the ends of the matches from there, less a last one that ``stop`` may have cut."""
    ends = [start, *(m.end() for m in pattern.finditer(text, start, stop))]
    return ends if stop >= len(text) else ends[:-1]


def split_in_chunks(text: str, pattern, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """The pieces that ``pattern.findall(text)`` gives, matched chunk by chunk.

    Where a chunk shares no boundary with the one before it, as in a piece
    longer than the overlap, single matches bridge the gap.
    """
    if len(text) <= chunk + overlap:
        return pattern.findall(text)
    chunks = [_boundaries(pattern, text, at, min(len(text), at + chunk + overlap)) for at in range(0, len(text), chunk)]
    cuts = chunks[0]
    for ends in chunks[1:]:
        shared = set(ends)
        first = bisect_left(cuts, ends[0])
        meet = next((k for k in range(first, len(cuts)) if cuts[k] in shared), None)
        if meet is None:
            while cuts[-1] < ends[-1] and cuts[-1] not in shared:
                cuts.append(pattern.match(text, cuts[-1]).end())
            if cuts[-1] not in shared:
                continue
            meet = len(cuts) - 1
        cuts[meet:] = ends[bisect_left(ends, cuts[meet]) :]
    while cuts[-1] < len(text):
        cuts.append(pattern.match(text, cuts[-1]).end())
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class ByteBpe:
    """Encoder and decoder over a published rank file."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.pattern = regex.compile(split)
        self.encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode_pieces(self, pieces: list[str]) -> bytes:
        """Token ids of matches of the split pattern, packed like those of a text."""
        known, piece = self.known, self._piece
        return b"".join([known.get(p) or piece(p) for p in pieces])

    def encode(self, text: str | None) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers."""
        return self.encode_pieces(split_in_chunks(text or "", self.pattern))

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_LOADED: dict[bytes, ByteBpe] = {}


def _codec(ranks: bytes) -> ByteBpe:
    """The codec of a rank file, built once per Python worker."""
    if ranks not in _LOADED:
        _LOADED[ranks] = ByteBpe(ranks)
    return _LOADED[ranks]


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for texts in batches:
            yield pd.Series([codec.encode(t) for t in texts], dtype=object)

    return docs.withColumn(into, F.pandas_udf(each, "binary")(F.col(text_col)))


def decode(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the bytes that packed token ids stand for; none for null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for ids in batches:
            yield pd.Series([codec.decode(i) for i in ids], dtype=object)

    return docs.withColumn(into, F.pandas_udf(each, "binary")(F.col(ids_col)))


def _text_chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of (text_id, text), one row each and once per text_id, spread over tasks."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_id, text in zip(batch["text_id"], batch["text"]):
                for part, at in enumerate(range(0, len(text), chunk)):
                    piece, last = text[at : at + chunk + overlap], at + chunk >= len(text)
                    yield pd.DataFrame({"text_id": [text_id], "part": [part], "last": [last], "chunk": [piece]})

    cut = texts.mapInPandas(each, "text_id string, part int, last boolean, chunk string")
    return cut.dropDuplicates(["text_id", "part"])


def _stitches(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Per chunk, the first boundary it shares with the chunk before it (``start``) and with the next (``stop``).

    Both count from the chunk's first character.  ``start`` is null where the
    two share none; ``stop`` is null in the last chunk too.
    """

    def each(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pattern = regex.compile(SPLIT)
        for texts, lasts in batches:
            head, tail = [], []
            for text, last in zip(texts, lasts):
                cuts = [0, *(m.end() for m in pattern.finditer(text))]
                cuts = cuts if last else cuts[:-1]
                head.append(cuts[: bisect_left(cuts, overlap)])
                tail.append([c - chunk for c in cuts[bisect_left(cuts, chunk) :]])
            yield pd.DataFrame({"head": head, "tail": tail})

    found = chunks.select(
        "text_id", "part", F.pandas_udf(each, "head array<int>, tail array<int>")("chunk", "last").alias("cuts")
    )
    order = Window.partitionBy("text_id").orderBy("part")
    shared = F.array_min(F.array_intersect("cuts.head", F.lag("cuts.tail").over(order)))
    starts = found.select("text_id", "part", F.when(F.col("part") == 0, 0).otherwise(shared).alias("start"))
    return starts.withColumn("stop", F.lead("start").over(order) + chunk)


def _spread(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """(text_id, token_ids, decoded) of distinct long texts, each worked on by many tasks.

    Left out are texts in which two neighbouring chunks share no boundary.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    chunks = freeze(_text_chunks(texts, chunk, overlap))
    stitches = freeze(_stitches(chunks, chunk, overlap))
    torn = stitches.where("start is null").select("text_id").distinct()

    def each(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for rows in batches:
            ids = []
            for text, start, stop in zip(*rows):
                matches = codec.pattern.finditer(text, int(start))
                ids.append(codec.encode_pieces([m[0] for m in matches if m.end() <= stop]))
            yield pd.DataFrame({"token_ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    def join_parts(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        whole = {name: [b"".join(parts[name])] for name in ("token_ids", "decoded")}
        return pd.DataFrame({"text_id": parts["text_id"].iloc[:1].tolist(), **whole})

    stop = F.coalesce("stop", F.length("chunk"))
    return (
        chunks.join(stitches.join(torn, "text_id", "left_anti"), ["text_id", "part"])
        .select("text_id", "part", F.pandas_udf(each, "token_ids binary, decoded binary")("chunk", "start", stop).alias("coded"))
        .select("text_id", "part", "coded.*")
        .groupBy("text_id")
        .applyInPandas(join_parts, "text_id string, token_ids binary, decoded binary")
    )


def _encode_whole(docs: DataFrame, ranks: bytes, text_col: str, free: str) -> DataFrame:
    """Both columns for every row, each text in one task.

    Two passes keep two Python workers per task, each with a batch of texts and
    the tables; here one worker does both, and hands rows back a few at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                ids = [codec.encode(t) for t in texts.iloc[at : at + ROWS_AT_ONCE]]
                yield pd.DataFrame({"token_ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    both = F.pandas_udf(each, "token_ids binary, decoded binary")(F.col(text_col))
    return docs.withColumn(free, both).drop("token_ids", "decoded").select("*", f"{free}.*").drop(free)


def encode_and_decode(
    docs: DataFrame,
    ranks: bytes,
    text_col: str = "text",
    long_bytes: int = LONG_BYTES,
    chunk: int = SPREAD_CHARS,
    overlap: int = SPREAD_OVERLAP,
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` as :func:`encode` and :func:`decode` do, in one pass.

    Texts of more than ``long_bytes`` bytes are cut into chunks that overlap.
    Tasks match the split pattern on them in parallel, neighbours are stitched at
    the first boundary they share, and the stitched parts are encoded in parallel
    too.  A text with a single piece longer than the overlap may have nothing to
    stitch at; one task encodes it whole.  Copies of a long text are encoded once.
    ``docs`` is read once beforehand, to see whether it holds long texts.
    """
    free = "_" * (1 + max(map(len, docs.columns)))
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    if (docs.agg(F.max(size)).first()[0] or 0) <= long_bytes:
        return _encode_whole(docs, ranks, text_col, free)
    text_id = F.sha2(F.col(text_col).cast("binary"), 256)
    long = docs.where(size > long_bytes).withColumn(free, text_id)
    coded = freeze(_spread(long.select(F.col(free).alias("text_id"), F.col(text_col).alias("text")), ranks, chunk, overlap))
    names = coded.select(F.col("text_id").alias(free), F.struct("token_ids", "decoded").alias(f"{free}c"))
    spread = long.join(names, free).drop(free, "token_ids", "decoded").select("*", f"{free}c.*").drop(f"{free}c")
    torn = long.join(names, free, "left_anti").drop(free)
    return _encode_whole(docs.where(size <= long_bytes).unionByName(torn), ranks, text_col, free).unionByName(spread)


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, read_ranks()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
