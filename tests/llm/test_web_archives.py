"""Archives written and read back. All pages are made up for the tests."""

import base64
import glob
import gzip
import hashlib
from collections import Counter

import pytest

from wordmill.llm import web_archives as w
from wordmill.session import work_path


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_chunked_framing():
    for payload in (b"", b"a", b"ab\r\n0\r\n\r\n" * 3000):
        assert w.unchunked(w.chunked(payload)) == payload
    assert w.unchunked(b"3;name=x\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == b"abc"
    assert [w.unchunked(x) for x in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\n", b"3\r\nabcd\r\n0\r\n\r\n")] == [None] * 5


@pytest.fixture(scope="module")
def rows():
    odd = ["", None, "x", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 900, "\r\n\r\nWARC/1.", "é🎉" * 9000, "\r\n" * 40_000, "copy"]
    return [(i, f"http://h.example/{i} \r\nX: y", odd[i % len(odd)] if i % 3 else f"page {i} " * (i * 7), "extra") for i in range(1, 400)]


def test_pages_come_back(spark, rows):
    path = work_path(spark, "archives")
    w.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3), path)
    got = w.read_archives(spark, path).collect()
    pages = {i: (text or "").encode() for i, _, text, _ in rows}
    first = {}
    for i, payload in sorted(pages.items()):
        first.setdefault(payload, i)
    want = {i: (len(p), _digest(p), *(("response", None, p) if first[p] == i else ("revisit", first[p], None))) for i, p in pages.items()}
    assert len(got) == len(rows) and all(r.intact for r in got)
    assert {int(r.page_id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to), r.payload and bytes(r.payload) or
                             (None if r.payload is None else b"")) for r in got} == want
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    assert text.count(b"WARC-Type: continuation") > 20 and b"\r\nX: y" not in text


def test_repeated_and_missing_ids(spark):
    rows = [(1, None, "same"), (1, None, "same"), (None, None, "same"), (2, None, "same"), (None, None, "long " * 9000), (3, None, "a" * 40_000), (3, None, "b" * 40_000)]
    path = work_path(spark, "archives")
    w.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in w.read_archives(spark, path).collect())
    assert got == Counter([("1", "response", None, 4)] * 2 + [(None, "revisit", "1", 4), ("2", "revisit", "1", 4), (None, "response", None, 45_000)]
                          + [("3", "response", None, 40_000)] * 2)


def test_damaged_archives(spark, tmp_path):
    record = lambda kind, fields, block, length=None: "\r\n".join(
        ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block) if length is None else length}", "", block, "", ""]).encode()
    part = lambda origin, k, block, *more: record("continuation", [f"WARC-Segment-Origin-ID: {origin}", f"WARC-Segment-Number: {k}", *more], block)
    whole, lost = ["WARC-Record-ID: <a>", "WARC-Segment-Number: 1"], ["WARC-Record-ID: <b>", "WARC-Segment-Number: 1"]
    one = part("<a>", 3, "ef", "WARC-Segment-Total-Length: 6") + record("resource", lost, "ab") + part("<a>", 2, "cd") + record("response", [], "HTTP/1.1 200 OK\r\n\r\nhi", 99)
    two = record("request", [], "GET /") + record("resource", whole, "ab") + part("<b>", 3, "ef", "WARC-Segment-Total-Length: 6") + part("<a>", 2, "cd") + record("resource", ["WARC-Payload-Digest: sha1:" + "A" * 32], "?")
    for name, data in (("1", one), ("2", two)):  # two: each record compressed by itself
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(data[:40]) + gzip.compress(data[40:]))
    got = Counter((r.record_id, r.intact, r.payload and bytes(r.payload)) for r in w.read_archives(spark, str(tmp_path)).collect())
    assert got == Counter([("<a>", True, b"abcdef"), ("<b>", False, None), (None, False, None), (None, False, b"?")])


def test_no_pages(spark):
    path = work_path(spark, "archives")
    w.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert w.read_archives(spark, path).collect() == []
