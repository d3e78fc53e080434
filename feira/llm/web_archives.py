"""Conversion of legacy ARC web archives to WARC 1.1, and a WARC reader.

An ARC file starts with a version block whose last line names the fields of the
one-line record headers; version 1 has five, version 2 ten.  Each header
declares its record's length, so payloads may contain anything.  The converter
makes up what WARC asks for and ARC lacks: record identifiers from the archive's
name and the record's offset, ISO timestamps, record types from the address
scheme, and SHA-1 digests.  The version block becomes a ``warcinfo`` record.
Records whose payload was already stored become revisits that point to the
stored one.

A damaged or cut archive stops the job with the file's name and the place.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import freeze

BATCH_BYTES = 1 << 24
#: Readers hold a file whole, so new files end at about this size before compression.
FILE_BYTES = 1 << 27
HEADER_END = re.compile(rb"\r?\n\r?\n")
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = (
    "record_id string, record_type string, target_uri string, ip string, warc_date string, content_type string, "
    "http_header binary, payload binary, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, target_uri string, warc_date string, refers_to string, "
    "http_header binary, payload binary, payload_digest string"
)


class _Inflated(io.RawIOBase):
    """Bytes of a gzip file of one or more members, or of a plain file."""

    def __init__(self, data: bytes):
        self.rest, self.plain = data, data[:2] != b"\x1f\x8b"
        self.member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        out = b""
        while not out and self.rest:
            if self.plain:
                out, self.rest = self.rest[: len(into)], self.rest[len(into) :]
            else:
                out = self.member.decompress(self.rest, len(into))
                self.rest = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
                if self.member.eof:
                    self.member = zlib.decompressobj(31)
        into[: len(out)] = out
        return len(out)


def _open(content: bytes) -> io.BufferedReader:
    return io.BufferedReader(_Inflated(content), 1 << 16)


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its empty line, and the payload; no header if there is none.

    Old servers ended header lines with a bare line feed.
    """
    end = HEADER_END.search(block) if block[:5] == b"HTTP/" else None
    return (block[: end.end()], block[end.end() :]) if end else (b"", block)


def _read(file: io.BufferedReader, size: int, name: str, at: object) -> bytes:
    block = file.read(size)
    if len(block) < size:
        raise ValueError(f"{name}: the record at {at} should have {size} bytes and has {len(block)}")
    return block


def read_arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """Rows of ``ARC_SCHEMA`` for every record of one ARC file; the version block comes first."""
    file = _open(content)
    fields: list[str] = []
    offset = 0
    while line := file.readline():
        at, offset = offset, offset + len(line)
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        size = text.rsplit(" ", 1)[-1]
        if not size.isascii() or not size.isdigit():
            raise ValueError(f"{name}: the record at byte {at} declares no length: {text[:80]!r}")
        size = int(size)
        block = _read(file, size, name, f"byte {at}")
        offset += size
        about = not fields
        if about:
            # Version block: "<version> <reserved> <origin>", then the names of the header fields.
            # Its own header line has the five fields of version 1.
            lines = block.decode("utf-8", "replace").splitlines()
            if len(lines) < 2:
                raise ValueError(f"{name}: the version block names no header fields")
            fields = "URL IP-address Archive-date Content-type Archive-length".split(" ")
        values = dict(zip(fields[1:], text.rsplit(" ", len(fields) - 1)[1:]))
        uri = text.rsplit(" ", len(fields) - 1)[0]
        scheme = uri.split(":", 1)[0].lower()
        web = scheme in ("http", "https") and not about
        header, payload = _split_http(block) if web else (b"", block)
        d = values["Archive-date"].ljust(14, "0")
        yield (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
            "warcinfo" if about else "response" if web or scheme == "dns" else "resource",
            uri,
            values["IP-address"],
            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            values["Content-type"],
            header,
            payload,
            digest_of(payload),
        )
        if about:
            fields = lines[1].split(" ")


def read_warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """Rows of ``WARC_SCHEMA`` for every record of one WARC file; the digest is that of the bytes read."""
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record starts with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, value = line.decode().split(":", 1)
            fields[key.lower()] = value.strip()
        block = _read(file, int(fields["content-length"]), name, fields["warc-record-id"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        header, payload = _split_http(block) if is_http else (b"", block)
        revisit = fields["warc-type"] == "revisit"
        yield (
            fields["warc-record-id"],
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields["warc-date"],
            fields.get("warc-refers-to"),
            header,
            None if revisit else payload,
            fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest_of(payload),
        )


def _archives(spark: SparkSession, path: str, schema: str, records) -> DataFrame:
    """Rows that ``records`` finds in the archive files under ``path``, a few MB at a time."""
    names = [field.split()[0] for field in schema.split(", ")]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in records(name.rsplit("/", 1)[-1], bytes(content)):
                    rows.append(row)
                    size += len(row[-2] or b"")
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(each, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files (plain or gzip) in a folder, as ``ARC_SCHEMA``."""
    return _archives(spark, path, ARC_SCHEMA, read_arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files (plain or gzip) in a folder, as ``WARC_SCHEMA``."""
    return _archives(spark, path, WARC_SCHEMA, read_warc_records)


def write_warc(records: DataFrame, path: str, order: Column) -> None:
    """Write rows of ``ARC_SCHEMA`` as gzipped WARC 1.1 files.

    Of records with equal payloads, the one with the smallest ``order`` keeps
    the payload and its type; the others become revisits of it.  Rows with equal
    ``order`` are told apart by their record id.  Nulls in ``order`` come first.
    ``warcinfo`` records always keep theirs.

    Which record is stored is found on rows without payloads.  Payloads meet
    only the list of revisits, by record id, so equal pages never gather.
    """
    size = F.octet_length("http_header") + F.octet_length("payload")
    small = freeze(
        records.select(
            "payload_digest", "record_type", size.cast("long").alias("bytes"), F.struct(order.alias("order"), "record_id").alias("rank"), "target_uri", "warc_date"
        )
    )
    pages = small.where("record_type <> 'warcinfo'")
    first = F.min(F.struct("rank", "target_uri", "warc_date")).alias("stored")
    stored = pages.groupBy("payload_digest").agg(first, F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = pages.join(stored, "payload_digest").where("rank.record_id <> stored.rank.record_id")
    again = F.col("stored").isNotNull()
    joined = records.join(revisits.select(F.col("rank.record_id").alias("record_id"), "stored"), "record_id", "left")
    mean = small.agg(F.avg("bytes")).first()[0] or 0
    crlf = F.lit("\r\n")
    body = F.concat(F.col("http_header"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))

    def field(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, crlf)

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("warc_date")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(
            again,
            F.concat(
                field("WARC-Profile", F.lit(IDENTICAL_PAYLOAD)),
                field("WARC-Refers-To", F.col("stored.rank.record_id")),
                field("WARC-Refers-To-Target-URI", F.col("stored.target_uri")),
                field("WARC-Refers-To-Date", F.col("stored.warc_date")),
            ),
        ).otherwise(""),
        field("Content-Type", F.when(F.octet_length("http_header") > 0, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(body).cast("string")),
        crlf,
    )
    # A record ends with two line breaks, which the text writer adds; bytes pass through it unchanged.
    record = F.concat(header.cast("binary"), body).cast("string")
    (
        joined.select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES // (mean + 1000))))
        .text(path)
    )


def stored_payloads(records: DataFrame) -> DataFrame:
    """Add the payload size to WARC records and, for revisits, that and the header of the record they refer to.

    Only revisits are looked up; all other records stay where they are.
    """
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    small = freeze(records.select("record_id", "record_type", "refers_to", "http_header", "payload_digest", size))
    revisit = F.col("record_type") == "revisit"
    kept = small.where(~revisit).select(
        F.col("record_id").alias("refers_to"), F.col("http_header").alias("stored_header"), F.col("payload_bytes").alias("stored_bytes")
    )
    found = small.where(revisit).drop("payload_bytes").join(kept, "refers_to", "left").withColumnRenamed("stored_bytes", "payload_bytes")
    return small.where(~revisit).withColumn("stored_header", F.lit(None).cast("binary")).unionByName(found)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column) -> DataFrame:
    """Convert a folder of ARC files to WARC files and return the records read back from them.

    ``order`` is that of :func:`write_warc`; the result that of
    :func:`stored_payloads`, without ``warcinfo`` records.
    """
    write_warc(read_arc(spark, arc_path), warc_path, order)
    return stored_payloads(read_warc(spark, warc_path).where("record_type <> 'warcinfo'"))
