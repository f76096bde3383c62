"""Web archives: writes pages as WARC records and reads them back, with segments and chunked transfer framing.

A page becomes a `response` record that holds an HTTP message with a chunked body. A message longer than
SEGMENT_BYTES is cut: its first part is the response, the others are `continuation` records. Of pages
with equal payloads of at least MIN_REVISIT_BYTES only the one with the smallest identifier keeps the
payload; the others become `revisit` records that name it.

Reading groups the parts of a record by their origin, orders them by segment number and checks the total
length, then takes the HTTP message apart. Spark reads the archives record by record, so a task never
holds a whole file, and parts may lie in different files. A record whose parts, length or digest don't fit
stays in the result with `intact` false.

Null payloads are empty. Rows without an identifier are always responses. Rows that repeat an identifier
and its payload are written once each. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import StepTables
from slotcast.session import scratch_dir, table_path

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
MIN_REVISIT_BYTES = 100
BATCH_BYTES = 8 << 20
#: One payload may be that of very many pages, so they are looked up in this many parts.
LOOKUP_PARTS = 32
VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, intact boolean"
PART = "origin string, segment long, total long, fields array<string>, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (min(size, len(payload) - k), payload[k:k + size]) for k in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at:line]) if line >= 0 else None
        if not size:
            return None
        n, start = int(size[0], 16), line + 2
        if not n:
            return b"".join(parts)
        if body[start + n:start + n + 2] != b"\r\n":
            return None
        parts.append(body[start:start + n])
        at = start + n + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the empty lines after it; fields that are None are left out."""
    lines = [f"{name}: {re.sub('[\r\n]+', ' ', str(value))}\r\n" for name, value in fields.items() if value is not None]
    return VERSION + "".join(lines).encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page_id, url, payload: bytes, digest: str, refers_to, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    own = f"<urn:uuid:{uuid.uuid4()}>"
    page = {"WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id,
            "Payload-Length": len(payload)}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": own, **page, "WARC-Profile": REVISIT_PROFILE, "Refers-To-Page-ID": refers_to}, b"")
        return
    message = HTTP_HEAD + chunked(payload)
    first = {"WARC-Type": "response", "WARC-Record-ID": own, **page, "Content-Type": "application/http;msgtype=response"}
    if len(message) <= segment_bytes:
        yield record(first, message)
        return
    yield record({**first, "WARC-Segment-Number": 1}, message[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(message), segment_bytes), 2):
        total = len(message) if start + segment_bytes >= len(message) else None
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": own,
                      "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, message[start:start + segment_bytes])


def _in_batches(rows: Iterator[tuple], size_of, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row) + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def find_revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, digest, size) whose payload another page keeps: page_id, digest, refers_to."""
    long_ones = pages.filter(F.col("size") >= MIN_REVISIT_BYTES)
    kept = long_ones.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("refers_to <> last")
    kept = kept.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))).alias("part"))
    placed = long_ones.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(LOOKUP_PARTS)).cast("int"))
    return placed.join(kept, ["digest", "part"]).filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes all pages as compressed WARC files into a new folder."""
    body = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).cast("binary")
    whole = pages.select(F.col(f"`{id_column}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"), body.alias("payload"))
    whole = whole.withColumn("digest", F.sha2("payload", 256))
    date, segment_bytes = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), SEGMENT_BYTES
    schema = pa.schema([("record", pa.binary())])

    def write(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _in_batches(((made,) for row in rows for made in page_records(*row, date, segment_bytes)), lambda r: len(r[0]), schema)

    with StepTables(pages.sparkSession, "archive-steps") as tables:
        revisits = tables.store(find_revisits(tables.store(whole.select("page_id", "digest", F.octet_length("payload").alias("size")))))
        marked = whole.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
        records = marked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
        records.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parse_records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record, from archives (name, text) that were split wherever a record seems to begin.

    A block may hold such a place itself. The record's length tells, and the pieces are joined again.
    """
    fields, pieces, missing, current = {}, [], 0, None
    for archive, line in lines:
        if pieces and archive != current:
            yield fields, b"".join(pieces)
            pieces = []
        if pieces:
            piece = END + VERSION + line
        else:
            head, _, piece = line.removeprefix(VERSION).partition(END)
            fields = dict(field.split(": ", 1) for field in head.decode("utf-8", "replace").split("\r\n") if ": " in field)
            current, missing = archive, int(fields.get("Content-Length", 0))
        pieces.append(piece[:missing])
        missing -= len(pieces[-1])
        if not missing:
            yield fields, b"".join(pieces)
            pieces = []
    if pieces:
        yield fields, b"".join(pieces)


def _capture(fields: dict[str, str], message: bytes, whole: bool, with_payload: bool) -> tuple:
    """A row of CAPTURE from a complete record."""
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    page = (fields.get("Page-ID"), fields.get("WARC-Target-URI"), fields.get("WARC-Type"))
    if page[2] == "revisit":
        return (*page, fields.get("Refers-To-Page-ID"), int(fields.get("Payload-Length", 0)), digest, None, whole)
    head, _, body = message.partition(END)
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    if payload is None:
        return (*page, None, None, digest, None, False)
    own = hashlib.sha256(payload).hexdigest()
    return (*page, None, len(payload), own, payload if with_payload else None, whole and digest in ("", own))


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each archived page: identifier, url, record type, what it refers to, and the payload with its size and digest."""
    lines = spark.read.option("lineSep", (END + VERSION).decode()).text(path).select(
        "_metadata.file_path", F.col("value").cast("binary"))
    capture = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}.get(t, pa.string())) for n, t in map(str.split, CAPTURE.split(", "))])
    part = pa.schema([("origin", pa.string()), ("segment", pa.int64()), ("total", pa.int64()), ("fields", pa.list_(pa.string())), ("block", pa.binary())])
    size_of_payload = lambda row: len(row[6] or b"")

    def records(batches):
        return parse_records(line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))

    def read_whole(batches):
        rows = (_capture(fields, block, len(block) == int(fields.get("Content-Length", -1)), with_payload)
                for fields, block in records(batches) if "WARC-Segment-Number" not in fields and fields.get("WARC-Type") in ("response", "revisit"))
        yield from _in_batches(rows, size_of_payload, capture)

    def read_parts(batches):
        rows = ((fields.get("WARC-Segment-Origin-ID", fields.get("WARC-Record-ID")), int(fields["WARC-Segment-Number"]),
                 int(fields["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in fields else None,
                 [f"{name}: {value}" for name, value in fields.items()] if fields["WARC-Segment-Number"] == "1" else None, block)
                for fields, block in records(batches) if "WARC-Segment-Number" in fields)
        yield from _in_batches(rows, lambda row: len(row[4]), part)

    def join_parts(batches):
        def rows():
            for batch in batches:
                for fields, total, blocks in zip(*(column.to_pylist() for column in batch.columns)):
                    message = b"".join(block["block"] for block in blocks)
                    whole = total == len(message) and [block["segment"] for block in blocks] == list(range(1, len(blocks) + 1))
                    yield _capture(dict(field.split(": ", 1) for field in fields or ()), message, whole, with_payload)
        yield from _in_batches(rows(), size_of_payload, capture)

    # Only the parts of cut records are shuffled.
    joined = (lines.mapInArrow(read_parts, PART).groupBy("origin")
                   .agg(F.first("fields", ignorenulls=True).alias("fields"), F.max("total").alias("total"),
                        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("blocks")))
    return lines.mapInArrow(read_whole, CAPTURE).union(joined.select("fields", "total", "blocks").mapInArrow(join_parts, CAPTURE))


def run_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archive back and lists what it holds."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    archive = scratch_dir(spark, "archive")
    write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, archive, with_payload=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "intact")
