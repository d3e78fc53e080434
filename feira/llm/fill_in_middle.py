"""Fill-in-the-middle training texts: a document's middle moves to its end.

A document is cut at line ends into prefix, middle and suffix, at places that a
seeded hash of its id fixes.  The parts are written in the order prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``), each behind its marker.

Texts travel as pieces of bounded size, keyed by document and place in the
output.  One shuffle by document and a sort on the full key (the DataFrame form
of ``repartitionAndSortWithinPartitions``) hand each task its pieces in output
order, so a document of any length streams into its digest, or into its new
text, without being gathered first.  Restoration reads the markers off the
output, numbers the pieces by their old place, and sorts the partition again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
SEED = 7
CHANGED_PERCENT = 100
SPM_PERCENT = 50
PIECE_BYTES = 1 << 16
BATCH_BYTES = 1 << 22

KEY = ["id", "mark", "row"]
FACTS = "n_lines long, form string, prefix_chars long, middle_chars long"


def _cut(data: bytes, picks: tuple, changed: int, spm: int) -> tuple[tuple, list[tuple[bytes, bytes]]]:
    """Values of ``FACTS``, and (marker, part) in output order."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    if data and data[-1] != 10:
        ends = np.append(ends, len(data))
    n = len(ends)
    if not data or any(m in data for m in MARKERS) or picks[2] % 100 >= changed:
        return (n, "plain", None, None), [(b"", data)]
    bounds = np.concatenate([[0], ends])
    low, high = sorted(int(bounds[pick % (n + 1)]) for pick in picks[:2])
    first, middle, last = (PREFIX, data[:low]), (MIDDLE, data[low:high]), (SUFFIX, data[high:])
    is_spm = picks[3] % 100 < spm
    facts = n, "spm" if is_spm else "psm", len(first[1].decode("utf-8", "replace")), len(middle[1].decode("utf-8", "replace"))
    return facts, [last, first, middle] if is_spm else [first, last, middle]


def _chunks(part: bytes) -> Iterator[bytes]:
    """``part`` in runs of whole lines; a line longer than a piece is cut too."""
    start = 0
    while len(part) - start > PIECE_BYTES:
        end = part.rfind(b"\n", start, start + PIECE_BYTES) + 1 or start + PIECE_BYTES
        yield part[start:end]
        start = end
    yield part[start:]


def _cutter(changed: int, spm: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [*KEY, "place", "piece", *(f.split()[0] for f in FACTS.split(", "))]
        for batch in batches:
            rows, size = [], 0
            for row in batch.itertuples(index=False):
                facts, parts = _cut(row.data or b"", row[4:8], changed, spm)
                place = 0
                for marker, part in parts:
                    for piece in _chunks(marker + part):
                        rows.append((*row[:3], place, piece, *facts))
                        place += 1
                        size += len(piece)
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return each


def output_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    changed_percent: int = CHANGED_PERCENT,
    spm_percent: int = SPM_PERCENT,
) -> DataFrame:
    """Return the pieces of all new texts, each document's in one partition and in output order.

    Texts that are null, empty or hold a marker stay as they are (``plain``), as
    do those that the hash leaves out when ``changed_percent`` is below 100.
    ``mark`` and ``row`` tell apart rows that share an id; a null id is hashed as
    an empty one.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    picks = [F.conv(F.substring(hashed, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("mark"),
        F.monotonically_increasing_id().alias("row"),
        F.col(text_col).cast("binary").alias("data"),
        *picks,
    )
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, mark long, row long, place long, piece binary, {FACTS}"
    # The partition depends on content only, so a map task that runs again sends every row where it went before.
    return rows.mapInPandas(_cutter(changed_percent, spm_percent), schema).repartition("id", "mark").sortWithinPartitions(*KEY, "place")


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, bool, bool]]:
    """(row, is the first of its document, is its last) for each piece of a sorted partition."""
    held, new = None, True
    for batch in batches:
        for row in batch.itertuples(index=False):
            if held is not None:
                last = held.row != row.row
                yield held, new, last
                new = last
            held = row
    if held is not None:
        yield held, new, True


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, parts, size = [], [], 0
    names = ["id", "n_lines", "form", "prefix_chars", "middle_chars", "text"]
    for piece, _, last in _documents(batches):
        parts.append(piece.piece)
        size += len(piece.piece)
        if last:
            rows.append((piece.id, piece.n_lines, piece.form, piece.prefix_chars, piece.middle_chars, b"".join(parts).decode("utf-8", "replace")))
            parts = []
            if size >= BATCH_BYTES:
                yield pd.DataFrame(rows, columns=names, dtype=object)
                rows, size = [], 0
    yield pd.DataFrame(rows, columns=names, dtype=object)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Return (id, n_lines, form, prefix_chars, middle_chars, text) per row of ``docs``.

    ``settings`` are those of :func:`output_pieces`, which also states what
    happens to odd texts.  Other columns are ignored; repeated rows all stay.
    """
    pieces = output_pieces(docs, id_col, text_col, **settings)
    return pieces.mapInPandas(_joined, f"id {pieces.schema['id'].dataType.simpleString()}, {FACTS}, text string")


#: Where each part stood in the document; the last place holds the output's digest.
OLD_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
DIGEST_PART = 3


def _written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest each document as it streams by, and number its pieces by their old place."""
    rows, size, part, digest = [], 0, 0, hashlib.sha256()
    names = [*KEY, "part", "place", "piece", *(f.split()[0] for f in FACTS.split(", "))]
    for piece, first, last in _documents(batches):
        data = piece.piece
        if first:
            part, digest = 0, hashlib.sha256()
        digest.update(data)
        if piece.form != "plain" and data[:3] in OLD_PART:
            part, data = OLD_PART[data[:3]], data[3:]
        key, facts = piece[:3], piece[5:]
        rows.append((*key, part, piece.place, data, *facts))
        size += len(data)
        if last:
            rows.append((*key, DIGEST_PART, 0, digest.hexdigest().encode(), *facts))
        if size >= BATCH_BYTES:
            yield pd.DataFrame(rows, columns=names, dtype=object)
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=names, dtype=object)


def _restored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest the pieces in their old order."""
    rows, digest = [], hashlib.sha256()
    names = ["id", "n_lines", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    for piece, first, last in _documents(batches):
        if first:
            digest = hashlib.sha256()
        if not last:
            digest.update(piece.piece)
            continue
        rows.append((piece.id, *piece[6:], piece.piece.decode(), digest.hexdigest()))
        if len(rows) >= 10_000:
            yield pd.DataFrame(rows, columns=names, dtype=object)
            rows = []
    yield pd.DataFrame(rows, columns=names, dtype=object)


def output_digests(pieces: DataFrame) -> DataFrame:
    """Return SHA-256 digests of each new text and of the text restored from it.

    ``pieces`` comes from :func:`output_pieces`.  The restored text is made from
    the output and its form alone; equal digests before and after prove that the
    change can be undone.
    """
    kind = pieces.schema["id"].dataType.simpleString()
    written = pieces.mapInPandas(_written, f"id {kind}, mark long, row long, part int, place long, piece binary, {FACTS}")
    return written.sortWithinPartitions(*KEY, "part", "place").mapInPandas(
        _restored, f"id {kind}, {FACTS}, output_sha256 string, restored_sha256 string"
    )


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form, sizes and digests of the fill-in-the-middle text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return output_digests(output_pieces(docs)).select(
        F.col("id").alias("doc_id"),
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )
