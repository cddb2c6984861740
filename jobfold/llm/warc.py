"""WARC archives: pages written as records, and records assembled into captures.

A capture is a transaction of several records: the server's response (or a
revisit that refers to an equal, earlier stored payload), the request, and
metadata. They name each other by record id in WARC-Concurrent-To; assembly
joins them on it and returns one nested row per capture.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored each time.
LEAST_REVISIT_BYTES = 1000
#: Pages in one archive file, and bytes of records that a reader hands on at a time.
PAGES_PER_FILE = 10_000
BYTES_AT_ONCE = 1 << 23

RECORDS = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("uri", pa.string()), ("date", pa.string()), ("content_type", pa.string()), ("head", pa.string()), ("body", pa.binary()),
])
RECORD_COLUMNS = "record_id string, type string, concurrent_to string, refers_to string, uri string, date string, content_type string, head string, body binary"


def _record_id(kind: str, page: Column) -> Column:
    h = F.md5(F.concat(F.lit(kind + " "), page.cast("string")))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *fields: tuple[str, Column]) -> Column:
    """One record as text, up to the first of the two line ends after its block."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    # A field without a value is left out.
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in named])
    return F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files: a response or revisit, a request and metadata for each.

    Of pages with equal html of at least ``LEAST_REVISIT_BYTES`` bytes the one
    with the largest page_id is stored; the others are revisits of it. Missing
    html counts as empty, and a missing url leaves the target out.
    """
    pages = pages.select("page_id", F.regexp_replace("url", r"[\s\x00-\x1f]", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("page_id != stored").select("page_id", "digest", "stored")
    page, url, now = F.col("page_id"), ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    capture, again = _record_id("capture", page), F.col("stored").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    target = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-z]+://([^/?#]*)([^#]*)", 1), F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-z]+://([^/?#]*)([^#]*)", 2)
    records = [
        _record(
            F.when(again, "revisit").otherwise("response"), capture, "application/http;msgtype=response", F.when(again, http).otherwise(F.concat(http, F.col("html"))),
            url, now,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Refers-To", F.when(again, _record_id("capture", F.col("stored")))),
            ("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ),
        _record(
            "request", _record_id("request", page), "application/http;msgtype=request",
            F.concat(F.lit("GET "), F.when(target[1] == "", "/").otherwise(target[1]), F.lit(" HTTP/1.1\r\nHost: "), target[0], F.lit("\r\n\r\n")),
            url, now, ("WARC-Concurrent-To", capture),
        ),
        _record("metadata", _record_id("metadata", page), "application/warc-fields", F.concat(F.lit("page_id: "), page.cast("string"), F.lit("\r\n")), url, now, ("WARC-Concurrent-To", capture)),
    ]
    (
        pages.join(revisits, "page_id", "left").select(F.concat_ws("\r\n", *records).alias("value"))
        .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)
    )


class _Bytes:
    """A file's bytes in order, unpacked as they are asked for if they are gzipped."""

    def __init__(self, data: bytes):
        self.data, self.at, self.ready = memoryview(data), 0, bytearray()
        self.gzipped, self.unpack = data[:2] == b"\x1f\x8b", None

    def more(self) -> bool:
        if self.at >= len(self.data) and not (self.unpack and self.unpack.unconsumed_tail):
            return False
        if not self.gzipped:
            self.ready += self.data[self.at : self.at + BYTES_AT_ONCE]
            self.at += BYTES_AT_ONCE
            return True
        self.unpack = self.unpack or zlib.decompressobj(31)
        part = self.data[self.at : self.at + BYTES_AT_ONCE]
        self.ready += self.unpack.decompress(part)
        self.at += len(part) - len(self.unpack.unused_data)
        if self.unpack.eof:
            self.unpack = None
        return True

    def line(self) -> bytes | None:
        start = 0
        while (end := self.ready.find(b"\n", start)) < 0:
            start = len(self.ready)
            if not self.more():
                return None
        return self.take(end + 1)

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self.more():
            pass
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped or not; one that is cut off ends the file."""
    file = _Bytes(data)
    while (line := file.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := (file.line() or b"").strip()):
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
        size = fields.get("content-length", "")
        if not size.isdecimal():
            continue
        block = file.take(int(size))
        if len(block) < int(size):
            return
        head, body = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
        yield {
            "record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "content_type": fields.get("content-type"), "head": head.decode("utf-8", "replace"), "body": body,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files at ``path``; ``head`` holds HTTP headers, ``body`` what follows them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, held = [], 0
                for record in parse_records(file.as_py()):
                    rows.append(record)
                    held += len(record["body"])
                    if held > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_COLUMNS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, uri, date, type, refers_to, payload, response_head, request, metadata``.

    ``request`` is a struct of the request's id and HTTP headers, ``metadata`` a
    map of the fields of a metadata record. Either is null where no record names
    the capture; of several of a kind the one with the smallest id counts.
    Records that name no capture that exists are left out.
    """
    capture = F.col("type").isin("response", "revisit")
    one = lambda kind, value: F.min(F.when(F.col("type") == kind, F.struct("record_id", value)))
    text = F.regexp_replace(F.col("body").cast("string"), r"\r\n$|\r", "")
    sides = (
        records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("capture_id"))
        .agg(one("request", F.col("head").alias("head")).alias("request"), one("metadata", text.alias("fields")).alias("_metadata"))
    )
    return (
        records.where(capture)
        .select(F.col("record_id").alias("capture_id"), "uri", "date", "type", "refers_to", F.col("body").alias("payload"), F.col("head").alias("response_head"))
        .join(sides, "capture_id", "left")
        .withColumn("metadata", F.expr("map_from_entries(transform(split(_metadata.fields, '\\n'), l -> struct(substring_index(l, ':', 1), trim(substr(l, instr(l, ':') + 1)))))"))
        .drop("_metadata")
    )
