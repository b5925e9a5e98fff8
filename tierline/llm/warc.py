"""Write pages to WARC archives and read them back, in bounded pieces.

A payload is written in segments of at most ``SEGMENT_BYTES``: the first is the
response record, the others are continuation records that name the record and
their number. Segments carry the digest of the payload so far, so that a reader
can check a long record as it arrives. Archives are gzip files of about
``ARCHIVE_BYTES`` before compression, written and committed by Spark; a record
may continue in the next file. No step holds more than one archive of payload
beside the row it comes from.

Of equal payloads of at least ``LEAST_SHARED`` bytes only the one with the
smallest page id is stored; the other pages revisit it.

Null payloads count as empty, null urls are left out. Rows that repeat a
page are written as often as they occur, and share its record type.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import materialize, scratch_path
from tierline.sources.tables import read_input

SEGMENT_BYTES = 1 << 20
ARCHIVE_BYTES = 16 << 20
LEAST_SHARED = 100
LINE = b"\r\n"
SAFE_IN_URL = "%/:?#[]@!$&'()*+,;=~"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_SCHEMA = ("page_id long, record_type string, refers_to long, capture string, segment long, "
                  "payload_bytes long, payload_digest string, so_far string, payload binary")


def header(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + LINE + LINE


def with_originals(pages: DataFrame) -> DataFrame:
    """Add each payload's digest, and the page to revisit where there is one."""
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    hashed = hashed.withColumn("digest", F.sha2("payload", 256))
    shared = (hashed.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    # Stored first, so that a payload of many copies can be split in the join.
    joined = hashed.join(materialize(shared.select("digest", "original")), "digest", "left")
    return joined.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))


def records(row: dict, capture: str, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page; each segment of its payload is one."""
    payload, digest = memoryview(row["payload"].as_buffer()), row["digest"]
    http = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    page, revisit = f"<urn:page:{row['page_id']}>", row["original"] is not None
    stored = payload[:0] if revisit else payload
    count = max(1, -(-len(stored) // segment_bytes))
    so_far = hashlib.sha256()
    for number in range(1, count + 1):
        part = stored[(number - 1) * segment_bytes:number * segment_bytes]
        fields = {"WARC-Record-ID": page if number == 1 else f"<urn:page:{row['page_id']}:{capture}:{number}>",
                  "WARC-Date": date, "WARC-Capture": capture}
        if number == 1:
            fields |= {"WARC-Type": "revisit" if revisit else "response",
                       "WARC-Target-URI": row["url"] and quote(row["url"], safe=SAFE_IN_URL),
                       "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
        else:
            fields |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": page}
        if revisit:
            fields |= {"WARC-Refers-To": f"<urn:page:{row['original']}>", "WARC-Profile": PROFILE}
        if count > 1:
            so_far.update(part)
            fields |= {"WARC-Segment-Number": number, "WARC-Digest-So-Far": f"sha256:{so_far.hexdigest()}"}
            if number == count:
                fields["WARC-Segment-Total-Length"] = len(http) + len(stored)
        block = http if number == 1 else b""
        yield b"".join([header("WARC/1.1", fields | {"Content-Length": len(block) + len(part)}), block, part,
                        LINE, LINE])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a WARC record for each of ``pages`` (page_id, url, html) under ``path``."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written, archive = TaskContext.get().partitionId(), 0, io.BytesIO()

        def close() -> pa.RecordBatch:
            # The text writer ends the row with the last line end itself.
            return pa.record_batch({"archive": pa.array([archive.getvalue()[:-len(LINE)]], pa.binary())})
        for batch in batches:
            columns = {name: batch.column(name) for name in ("page_id", "url", "digest", "original")}
            for i, payload in enumerate(batch.column("payload")):
                row = {name: column[i].as_py() for name, column in columns.items()} | {"payload": payload}
                for record in records(row, f"{part}-{written}", date, segment_bytes):
                    archive.write(record)
                    if archive.tell() >= archive_bytes:
                        yield close()
                        archive = io.BytesIO()
                written += 1
        if archive.tell():
            yield close()
    archives = with_originals(pages).mapInArrow(run, "archive binary")
    (archives.select(F.col("archive").cast("string")).write.option("lineSep", "\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", 1).text(path))


def read_header(file) -> dict[str, str]:
    """Fields up to the next empty line; empty at the end of the file."""
    fields, line = {}, file.readline()
    while line.strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip()] = value.strip()
        line = file.readline()
    return fields


def page_of(name: str | None) -> int | None:
    value = name.strip("<>").split(":")[2] if name else "None"
    return None if value == "None" else int(value)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record in the archives under ``path``.

    Only segments of longer payloads bring their bytes along; the digest of any
    other payload is taken while it is read.
    """
    def read(content) -> Iterator[tuple]:
        with gzip.open(io.BytesIO(content)) as file:
            while fields := read_header(file):
                length, kind = int(fields["Content-Length"]), fields["WARC-Type"]
                size = None
                if kind != "continuation":
                    before = file.tell()
                    size = int(read_header(file)["Content-Length"])
                    length -= file.tell() - before
                payload = file.read(length)
                file.read(2 * len(LINE))
                page = page_of(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]))
                digest, longer = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"), "WARC-Segment-Number" in fields
                if kind == "response" and not longer and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"page {page}: the payload differs from its digest")
                yield (page, kind, page_of(fields.get("WARC-Refers-To")), fields["WARC-Capture"],
                       int(fields.get("WARC-Segment-Number", 1)), size, digest,
                       fields.get("WARC-Digest-So-Far", "").removeprefix("sha256:"), payload if longer else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in read(content.as_buffer()):
                    rows.append(row)
                    held += len(row[-1] or b"") + 200
                    if held >= ARCHIVE_BYTES // 4:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    long, text = pa.int64(), pa.string()
    types = [long, text, long, text, long, long, text, text, pa.binary()]
    names = [field.split()[0] for field in SEGMENT_SCHEMA.split(", ")]
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, SEGMENT_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page, its payload checked against its digest.

    The segments of a record meet in one task, in order, and are checked one
    after another; only the current one is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far, left, page = hashlib.sha256(), 0, None
        for batch in batches:
            for i, part in enumerate(batch.column("payload")):
                if not part.is_valid:
                    continue
                if batch.column("segment")[i].as_py() == 1:
                    if left:
                        raise ValueError(f"page {page}: a segment is missing")
                    so_far, page = hashlib.sha256(), batch.column("page_id")[i].as_py()
                    left = batch.column("payload_bytes")[i].as_py()
                so_far.update(part.as_buffer())
                left -= len(part.as_buffer())
                if so_far.hexdigest() != batch.column("so_far")[i].as_py():
                    raise ValueError(f"page {page}: a segment differs from its digest")
            firsts = batch.filter(pc.equal(batch.column("segment"), 1))
            yield firsts.select(["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        if left:
            raise ValueError(f"page {page}: a segment is missing")
    return (read_segments(spark, path).repartition("capture").sortWithinPartitions("capture", "segment")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                             "refers_to long"))


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive all pages under ``path`` (a new shared folder) and read them back."""
    path = path or scratch_path(spark, "warc")
    write_archives(read_input(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    return read_records(spark, path)
