"""Web archives (WARC): pages written as records, and records read back as pages.

A response is kept as it travelled, in chunked transfer framing. Where that is longer than a record
may be, it goes on in continuation records, which name the first by its identifier. Reading groups
them by it, orders them by their segment number, checks the total length and takes the framing off.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.tables import materialise, read_table
from wordmill.session import work_path

SEGMENT = 16_384  # bytes of a response in one record
_CHUNK = 4_096  # bytes of a page in one chunk
_BETWEEN = b"\r\n\r\n"
_NEXT = _BETWEEN + b"WARC/1."  # where a record ends and another begins
PAGE_SCHEMA = ("record_id string, page_id string, url string, record_type string, refers_to string, payload_bytes long, "
               "payload_digest string, payload binary, intact boolean")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def chunked(payload: bytes, size: int = _CHUNK) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)] + [b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts)


def unchunked(framed: bytes) -> bytes | None:
    """The payload in chunked transfer framing; None if a part is missing or no chunk."""
    parts, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        size = re.match(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;|$)", framed[at:line]) if line >= 0 else None
        if size is None:
            return None
        start, length = line + 2, int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(framed[start : start + length])
        at = start + length + 2
        if framed[at - 2 : at] != b"\r\n":
            return None


def _record(kind: str, fields: Iterable[tuple[str, object]], block: bytes, written: str) -> bytes:
    lines = [("WARC-Type", kind), *fields, ("WARC-Date", written), ("Content-Length", len(block))]
    named = [f"{name}: {re.sub('[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', str(value))}" for name, value in lines if value is not None]
    return "\r\n".join(["WARC/1.1", *named]).encode(errors="replace") + _BETWEEN + block


def _records_of_page(page_id, url: str | None, payload: bytes, refers_to, segment: int, written: str) -> Iterator[bytes]:
    """A revisit record for a page whose payload another has, else a response in as many records as it needs."""
    name = f"<{uuid.uuid4().urn}>"
    fields = [("WARC-Record-ID", name), ("WARC-Target-URI", url), ("Page-ID", page_id), ("WARC-Payload-Digest", "sha1:" + digest(payload))]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("Refers-To-Page-ID", refers_to)]
        yield _record("revisit", fields, head + b"Content-Length: %d" % len(payload) + _BETWEEN, written)
        return
    block = head + b"Transfer-Encoding: chunked" + _BETWEEN + chunked(payload)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    if len(parts) == 1:
        yield _record("response", fields, block, written)
        return
    yield _record("response", [*fields, ("WARC-Segment-Number", 1)], parts[0], written)
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        yield _record("continuation", [("WARC-Record-ID", f"<{uuid.uuid4().urn}>"), ("WARC-Segment-Origin-ID", name),
                                       ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", total)], part, written)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   segment: int = SEGMENT) -> None:
    """Write a record for each page to compressed archives in the new folder ``path``.

    Of pages with equal payloads, that with the smallest id has the payload, in a response record;
    the others revisit it. A null payload is empty. A page without an id revisits others but is
    never revisited; rows that repeat the smallest id all keep their payload. Control characters
    and spaces in an address are percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    same = F.unhex(F.sha1("payload")).alias("same")
    copied = materialise(source.select("id", same).groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                         .where("n > 1 and first is not null").select("same", "first"), "copied-payloads")
    refers_to = F.when(F.coalesce(F.col("id") != F.col("first"), F.lit(True)), F.col("first"))
    decided = source.withColumn("same", same).join(copied, "same", "left").select("id", "url", "payload", refers_to.alias("refers_to"))
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = [_record("warcinfo", [("WARC-Record-ID", f"<{uuid.uuid4().urn}>")], b"format: WARC File Format 1.1\r\n", written)]
        yield pa.RecordBatch.from_arrays([pa.array(info, pa.binary())], names=["record"])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(start, 256).columns), strict=True)
                records = [record for row in rows for record in _records_of_page(*row, segment, written)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    lines = decided.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", _BETWEEN.decode()).option("compression", "gzip").text(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Fields and block of each record, and whether the block is whole, from ``(file, piece)`` in the order of the files.

    A block can hold what else separates records; then the next pieces belong to it as well.
    """
    parts: list[bytes] = []
    missing, at, fields = 0, None, {}

    def finished() -> Iterator[tuple[dict[str, str], bytes, bool]]:
        if parts:
            yield fields, _NEXT.join(parts)[: int(fields.get("content-length", 0))], missing <= 0

    for batch in batches:
        for file, piece in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            piece = piece.as_py()
            if parts and file == at and missing > 0:
                parts.append(piece)
                missing -= len(piece) + len(_NEXT)
                continue
            yield from finished()
            head, _, block = piece.partition(_BETWEEN)
            lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            length = fields.get("content-length", "")
            fields["content-length"] = length if re.fullmatch(r"[0-9]{1,15}", length) else "0"
            parts, at, missing = [block], file, int(fields["content-length"]) - len(block)
    yield from finished()


def _page(fields: dict[str, str], block: bytes, whole: bool) -> tuple:
    """A row of ``PAGE_SCHEMA`` from the first record of a page and the blocks of all."""
    head, _, body = block.partition(_BETWEEN)
    http = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    if not head.startswith(b"HTTP/"):
        http, body = {}, block
    given, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-type")
    known = fields.get("warc-record-id"), fields.get("page-id"), fields.get("warc-target-uri"), kind, fields.get("refers-to-page-id")
    if kind == "revisit":
        size = http.get("content-length", "")
        return *known, int(size) if re.fullmatch(r"[0-9]{1,15}", size) else None, given or None, None, whole
    payload = unchunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
    if payload is None or not whole:
        return *known, None, given or None, None, False
    found = digest(payload)
    return *known, len(payload), found, payload, len(given) != len(found) or given == found


_SEGMENT_SCHEMA = "origin string, number int, total long, fields map<string,string>, block binary, whole boolean"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of pages that have several, one at a time: each is as long as it may be."""
    names = ["origin", "number", "total", "fields", "block", "whole"]
    types = [pa.string(), pa.int32(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.bool_()]
    for fields, block, whole in _records(batches):
        number, total = fields.get("warc-segment-number", ""), fields.get("warc-segment-total-length", "")
        if number.isdecimal():
            row = (fields.get("warc-segment-origin-id", fields.get("warc-record-id")), int(number), int(total) if total.isdecimal() else None,
                   list(fields.items()) if number == "1" else None, block, whole)
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, types, strict=True)], names=names)


def _page_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary(), pa.bool_()]
    names = [field.split()[0] for field in PAGE_SCHEMA.split(", ")]
    held: list[tuple] = []
    size = 0
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
            size += len(row[7] or b"") + 200
        if held and (row is None or size > 4_000_000):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*held, strict=True), types, strict=True)], names=names)
            held, size = [], 0


def _pages_of_one_record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = ("response", "resource", "revisit")
    yield from _page_batches(_page(*record) for record in _records(batches) if record[0].get("warc-type") in kinds and "warc-segment-number" not in record[0])


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pages() -> Iterator[tuple]:
        for batch in batches:
            for group in batch.column("segments"):
                of_number = {s["number"]: s for s in group.as_py()}
                block = b"".join(of_number[k]["block"] for k in sorted(of_number))
                last = of_number[max(of_number)]
                whole = sorted(of_number) == list(range(1, len(of_number) + 1)) and last["total"] == len(block) and all(s["whole"] for s in of_number.values())
                yield _page(dict((of_number.get(1) or {}).get("fields") or ()), block, whole)

    yield from _page_batches(pages())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the compressed archives of a folder, with the columns of ``PAGE_SCHEMA``.

    One row for each response, resource and revisit record, with its continuations. ``payload`` is
    the page without transfer framing; a revisit has none, only its size and digest. ``intact`` is
    false, and a response has no payload, if a segment or the end of a record is missing, the total
    length differs or the framing is broken; also if the digest differs. Segments may lie in
    different archives, in any order, and repeat. Records are read one at a time, so archives can
    be of any size.
    """
    pieces = spark.read.option("lineSep", _NEXT.decode()).text(path).select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
    segments = pieces.mapInArrow(_segments, _SEGMENT_SCHEMA)
    grouped = segments.groupBy("origin").agg(F.collect_list(F.struct("number", "total", "fields", "block", "whole")).alias("segments"))
    return pieces.mapInArrow(_pages_of_one_record, PAGE_SCHEMA).union(grouped.select("segments").mapInArrow(_reassembled, PAGE_SCHEMA))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and report what these hold."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda name: F.col(name).cast("long").alias(name)
    return read_archives(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
