"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  Every word of a window whose
word sequence also starts anywhere else is removed.

Windows overlap, so each is represented by an anchor: the word group inside it
with the smallest hash.  Equal windows have equal anchors at the same place, so
a window can't occur more often than its anchor.  Neighbouring windows mostly
share an anchor and form a block.

1. Every partition counts its anchors in a count-min sketch; the merged sketch
   overestimates how often each window occurs.
2. A second pass keeps only blocks whose anchor is estimated to repeat, which
   loses none, and groups those exactly: first whole blocks, so that copies
   collapse, then the single windows of the distinct ones.

The sketch grows with the corpus, up to a bound that fits in every worker's
memory.  Beyond that the second pass receives more blocks by chance and gives the
same result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import freeze, scratch_path

WINDOW_WORDS = 35
ANCHOR_WORDS = 16
SKETCH_ROWS = 2
SEGMENT_BITS = 20
#: A row of the sketch has 2 to the power of at most so many cells: 128 MB, as one bit each.
MAX_SKETCH_BITS = 30
#: An anchor comes about every 58 bytes; with eight cells for each, 1 % of the single ones pass by chance.
CELLS_PER_BYTE = 8 / 58
#: Texts are hashed together up to this many bytes at a time.
BATCH_BYTES = 1 << 22

_random = np.random.default_rng(20_240_607)
_BYTE_CODES = _random.integers(1, 1 << 62, 256, dtype=np.uint64)
_BASES = _random.integers(1 << 40, 1 << 62, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Bits of each number spread over all 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range, independent of where it lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return _mixed((sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts])


class Blocks:
    """Anchored blocks of the windows of some texts.

    For each block: ``text`` (position in the input), ``start`` (first window's
    first word), ``windows`` (how many), ``anchor`` and ``content`` (hashes).
    """

    def __init__(self, texts: list[bytes], window: int):
        group = min(window, max(ANCHOR_WORDS, window - 40))  # a block has at most 41 windows
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        space = _IS_SPACE[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        edge = edge if space[0] else np.concatenate([[0], edge])
        starts, ends = edge[0::2], edge[1::2]
        self.words = _range_hashes(_BYTE_CODES[data], starts, ends, _BASES[0])
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(starts, begins)  # first word of each text
        of_word = np.repeat(np.arange(len(texts)), np.diff(self.first))
        count = max(0, len(starts) - window + 1)
        at = np.arange(count)
        self.window = window
        groups = at if not count else np.arange(len(starts) - group + 1)
        hashes = _range_hashes(self.words, groups, groups + group, _BASES[1])
        # The low bits hold the position, so the smallest value is also the leftmost of equal hashes.
        low = np.uint64((1 << 31) - 1)
        lowest = (hashes & ~low) | groups.astype(np.uint64)
        span, width = window - group + 1, 1
        while width < span:
            step = min(width, span - width)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            width += step
        picked = (lowest[:count] & low).astype(np.int64)
        inside = of_word[at] == of_word[at + window - 1] if count else np.zeros(0, bool)
        at, picked = at[inside], picked[inside]
        new = np.ones(len(at), bool)
        new[1:] = (picked[1:] != picked[:-1]) | (at[1:] != at[:-1] + 1)
        head = np.flatnonzero(new)
        self.windows = np.diff(np.append(head, len(at)))
        self.begin = at[head]
        self.text = of_word[self.begin] if len(head) else head
        self.start = self.begin - self.first[self.text]
        self.anchor = hashes[picked[head]]

    def content(self, chosen: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hash of each chosen block's words and place of its anchor, and the hashes of its windows."""
        begin, windows = self.begin[chosen], self.windows[chosen]
        whole = _range_hashes(self.words, begin, begin + windows + self.window - 1, _BASES[2])
        cuts = np.cumsum(windows)
        at = np.repeat(begin - cuts + windows, windows) + np.arange(cuts[-1] if len(cuts) else 0)
        single = _range_hashes(self.words, at, at + self.window, _BASES[2]).view(np.int64)
        return whole ^ _mixed(windows.astype(np.uint64)), np.split(single, cuts[:-1]) if len(cuts) else []


def sketch_bits(text_bytes: int) -> int:
    """Size of a sketch row for a corpus, as a power of two."""
    return min(MAX_SKETCH_BITS, max(SEGMENT_BITS, math.ceil(math.log2(max(1, text_bytes * CELLS_PER_BYTE)))))


def _cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """An anchor's cell in each row of the sketch."""
    for row in range(SKETCH_ROWS):
        yield _mixed(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)


def _in_parts(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about ``BATCH_BYTES``, with the position of the first."""
    first, part, size = 0, [], 0
    for k, text in enumerate(texts):
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= BATCH_BYTES or k == len(texts) - 1:
            yield first, part
            first, part, size = k + 1, [], 0


def _sketcher(window: int, bits: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """This partition's sketch, by segment: the cells it touched, those hit twice listed twice."""
        for batch in batches:
            anchors = [Blocks(part, window).anchor for _, part in _in_parts(batch["text"])]
            for row, cells in enumerate(_cells(np.concatenate(anchors), bits) if anchors else ()):
                cells, counts = np.unique(cells, return_counts=True)
                cells = np.repeat(cells, np.minimum(counts, 2))
                segments = (cells >> np.uint64(SEGMENT_BITS)).astype(np.int64) + (row << (bits - SEGMENT_BITS))
                offsets = (cells & np.uint64((1 << SEGMENT_BITS) - 1)).astype("<u4")
                names, cuts = np.unique(segments, return_index=True)
                if len(names):
                    parts = np.split(offsets, cuts[1:])
                    yield pd.DataFrame({"segment": names, "cells": [c.tobytes() for c in parts]})

    return each


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per segment, a bit for each cell that was hit more than once."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, cells in zip(batch["segment"], batch["cells"]):
            held = counts.setdefault(segment, np.zeros(1 << SEGMENT_BITS, np.uint8))
            offsets, hits = np.unique(np.frombuffer(cells, "<u4"), return_counts=True)
            held[offsets] = np.minimum(held[offsets] + hits, 2)
    for segment, held in counts.items():
        yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(held > 1).tobytes()]})


def repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """The merged sketch as one bit per cell; see ``sketch_bits`` for its size."""
    size = sketch_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    segments = SKETCH_ROWS << (size - SEGMENT_BITS)
    partial = docs.select("text").mapInPandas(_sketcher(window, size), "segment long, cells binary")
    merged = partial.repartition(segments, "segment").mapInPandas(_merged, "segment long, bits binary")
    bits = np.zeros((segments, (1 << SEGMENT_BITS) // 8), np.uint8)
    for segment, row in merged.toPandas().itertuples(index=False):
        bits[segment] = np.frombuffer(row, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _finder(window: int, sketch):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks whose anchor may occur more than once, with the hashes of their windows."""
        size = int(sketch.value.shape[1] * 8).bit_length() - 1
        for batch in batches:
            ids, marks = batch["id"].to_numpy(), batch["mark"].to_numpy()
            for first, part in _in_parts(batch["text"]):
                blocks = Blocks(part, window)
                maybe = np.ones(len(blocks.anchor), bool)
                for bits, cells in zip(sketch.value, _cells(blocks.anchor, size)):
                    maybe &= (bits[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                chosen = np.flatnonzero(maybe)
                if not len(chosen):
                    continue
                whole, single = blocks.content(chosen)
                of_text, anchor, starts = blocks.text[chosen], blocks.anchor[chosen], blocks.start[chosen]
                # A text that repeats itself gives one row for all places of a block.
                order = np.lexsort((starts, whole, anchor, of_text))
                same = np.ones(len(order), bool)
                for column in (of_text, anchor, whole):
                    same[1:] &= column[order[1:]] == column[order[:-1]]
                heads = np.flatnonzero(~same | (np.arange(len(order)) == 0))
                one = order[heads]
                yield pd.DataFrame(
                    {
                        "id": ids[first + of_text[one]],
                        "mark": marks[first + of_text[one]],
                        "starts": np.split(starts[order].astype(np.int32), heads[1:]),
                        "anchor": anchor[one].view(np.int64),
                        "block": whole[one].view(np.int64),
                        "windows": [single[k] for k in one],
                    }
                )

    return each


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder: smaller than a checkpoint, and each use reads only its columns."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return (id, mark, starts, repeated) for each block with repeated windows.

    ``docs`` has (id, mark, text).  Bit k of ``repeated`` says that the windows
    from word ``start + k`` also start elsewhere, for each of ``starts``.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window))
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, mark long, starts array<int>, anchor long, block long, windows array<long>"
    blocks = _written(docs.mapInPandas(_finder(window, sketch), schema), "blocks")

    contents = freeze(blocks.groupBy("anchor", "block").agg(F.sum(F.size("starts")).alias("n"), F.max(F.size("windows")).alias("size")))
    copied = contents.where("n > 1").select("anchor", "block", F.expr("shiftleft(1L, size) - 1").alias("repeated"))
    # Only anchors that stand in different blocks can have windows that repeat outside their own block's copies.
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1").select("anchor")
    single = _written(
        blocks.join(mixed, "anchor", "left_semi").select(
            "anchor", "block", F.size("starts").alias("places"), F.posexplode("windows").alias("at", "window")
        ),
        "windows",
    )
    often = single.groupBy("anchor", "window").agg(F.sum("places").alias("n")).where("n > 1").select("anchor", "window")
    partly = single.join(often, ["anchor", "window"], "left_semi").select("anchor", "block", F.expr("shiftleft(1L, at)").alias("repeated"))
    masks = copied.unionByName(partly).groupBy("anchor", "block").agg(F.bit_or("repeated").alias("repeated"))
    return blocks.join(masks, ["anchor", "block"]).select("id", "mark", "starts", "repeated")


@lru_cache(1 << 16)
def _runs(mask: int) -> list[tuple[int, int]]:
    """First and last position of each run of set bits."""
    return [(m.start(), m.end() - 1) for m in re.finditer("1+", f"{mask:b}"[::-1])]


def _removed(count: int, blocks: list[tuple[np.ndarray, int]], window: int) -> np.ndarray:
    """True for each of ``count`` words that a repeated window covers."""
    begins, ends = [], []
    for starts, mask in blocks:
        for start in starts.tolist():
            for low, high in _runs(mask):
                begins.append(start + low)
                ends.append(start + high + window)
    change = np.bincount(begins, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change[:count]) > 0


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Return (id, n_words, n_removed, kept) per row of ``docs``.

    Words are separated by ASCII white space; ``kept`` joins what is left by
    single spaces.  Null texts have no words.  Two rows with the same id and
    text are two places, so their windows repeat.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("mark"), F.col(text_col).alias("text")
    )
    found = repeated_windows(rows, window).groupBy(F.col("id").alias("found_id"), F.col("mark").alias("found_mark"))
    per_row = found.agg(F.collect_set(F.struct("starts", "repeated")).alias("blocks"))
    joined = rows.join(per_row, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark")), "left")

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, masks in zip(batch["text"], batch["starts"], batch["masks"]):
                words = (text or "").encode().split()
                gone = np.zeros(len(words), bool) if starts is None else _removed(len(words), list(zip(starts, masks.tolist())), window)
                kept = b" ".join(compress(words, (~gone).tolist()) if gone.any() else words)
                out.append((len(words), int(gone.sum()), kept.decode()))
            result = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), result], axis=1)

    kind = rows.schema["id"].dataType.simpleString()
    return joined.select("id", "text", F.col("blocks.starts").alias("starts"), F.col("blocks.repeated").alias("masks")).mapInPandas(
        each, f"id {kind}, n_words long, n_removed long, kept string"
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
