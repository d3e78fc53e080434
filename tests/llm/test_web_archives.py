"""Legacy archives: readers, conversion and a round trip against a plain version."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from feira.llm import web_archives


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """An ARC file of web pages made up for the test."""
    fields = "URL IP-address Archive-date Content-type " + ("" if version == 1 else "Result-code Checksum Location Offset Filename ")
    block = f"{version} 0 test\n{fields}Archive-length\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(block), block)
    more = b"" if version == 1 else b"200 - - 0 t.arc "
    for uri, data in records:
        out += b"%s 192.0.2.9 20010203040506 text/html %s%d\n%s\n" % (uri.encode(), more, len(data), data)
    return out


def test_arc_to_warc_keeps_payloads_and_marks_revisits(spark, scratch):
    head = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n"
    odd = b"\xff\x00\r\n\r\nWARC/1.1\r\n\r\n"
    os.makedirs(f"{scratch}/in")
    for version, pages in ((1, [("http://a/1 2", head + odd), ("dns:a", b"1.2.3.4")]), (2, [("http://b/", head + odd), ("http://c/", head)])):
        with open(f"{scratch}/in/v{version}.arc", "wb") as file:
            file.write(arc(version, pages))
    web_archives.write_warc(web_archives.read_arc(spark, f"{scratch}/in"), f"{scratch}/out", F.col("target_uri"))
    found = {r.target_uri: r for r in web_archives.read_warc(spark, f"{scratch}/out").collect()}
    assert {u: r.record_type for u, r in found.items()} == {
        "http://a/1 2": "response",
        "dns:a": "response",
        "filedesc://t.arc": "warcinfo",
        "http://b/": "revisit",
        "http://c/": "response",
    }
    assert bytes(found["http://a/1 2"].payload) == odd and found["http://b/"].payload is None
    assert found["http://b/"].refers_to == found["http://a/1 2"].record_id
    assert found["http://b/"].payload_digest == web_archives.digest_of(odd)
    assert hashlib.sha1(b"").digest() and found["http://c/"].payload_digest == web_archives.digest_of(b"")
    assert found["dns:a"].warc_date == "2001-02-03T04:05:06Z"


def test_text_that_looks_like_http_and_bare_line_feeds(spark, scratch):
    text = b"HTTP/1.1 is a protocol.\n\nThis paragraph stays with the first."
    old_page = b"HTTP/1.0 200 OK\nX: 1\n\n<p>a\r\n\r\nb"
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.arc", "wb") as file:
        file.write(arc(1, [("ftp://a/notes.txt", text), ("http://b/", old_page)]))
    web_archives.write_warc(web_archives.read_arc(spark, f"{scratch}/in"), f"{scratch}/out", F.col("target_uri"))
    found = {r.target_uri: r for r in web_archives.read_warc(spark, f"{scratch}/out").collect()}
    assert bytes(found["ftp://a/notes.txt"].payload) == text
    assert bytes(found["http://b/"].payload) == b"<p>a\r\n\r\nb"
    assert bytes(found["filedesc://t.arc"].payload).startswith(b"1 0 test\n")


@pytest.mark.parametrize("damage", [lambda d: d[:-9], lambda d: d.replace(b" 30\n", b" x\n")])
def test_a_damaged_archive_is_named(damage):
    page = b"HTTP/1.0 200 OK\r\n\r\n" + b"x" * 11
    data = arc(1, [("http://a/", page)])
    assert len(list(web_archives.read_arc_records("a.arc", data))) == 2
    with pytest.raises(ValueError, match="a.arc: the record at byte"):
        list(web_archives.read_arc_records("a.arc", damage(data)))


def test_conversion_equals_a_plain_version(spark, scratch):
    payloads = [b"", b"one", b"two" * 9000, b"one", b"", b"one", bytes(range(256))]
    head = b"HTTP/1.0 200 OK\r\n\r\n"
    os.makedirs(f"{scratch}/in")
    for part in range(3):
        pages = [(f"http://p/{k:02d}", head + data) for k, data in enumerate(payloads * 2) if k % 3 == part]
        with open(f"{scratch}/in/{part}.arc", "wb") as file:
            file.write(arc(1 + part % 2, pages * (1 + part // 2)))
    found = web_archives.convert_archives(spark, f"{scratch}/in", f"{scratch}/out", F.col("target_uri")).collect()
    assert len(found) == 2 * len(payloads) + 4
    first: dict[bytes, int] = {}
    for data in payloads:
        first.setdefault(web_archives.digest_of(data), len(data))
    assert sum(r.record_type == "response" for r in found) == len(first)
    assert all(first[r.payload_digest] == r.payload_bytes for r in found)
    ids = {r.record_id for r in found if r.record_type == "response"}
    assert all(r.refers_to in ids for r in found if r.record_type == "revisit")


def test_no_records(spark, scratch):
    none = spark.createDataFrame([], web_archives.ARC_SCHEMA)
    web_archives.write_warc(none, f"{scratch}/out", F.col("target_uri"))
    assert web_archives.read_warc(spark, f"{scratch}/out").count() == 0
