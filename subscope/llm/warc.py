"""Web archives: writing WARC files with revisit records, and a reader that
salvages what is left of damaged ones."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.tables import materialise

VERSION = "WARC/1.1"
_END = b"\r\n\r\n"
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")

RECORDS = (
    "path string, begin long, length long, problem string, record_id string, record_type string, "
    "refers_to string, headers map<string,string>, payload binary, payload_digest string, payload_length long"
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as upper-case base32: each 20 bits of the hash make 4 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2026-01-01T00:00:00Z",
    least_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per row of ``pages`` under the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest key holds the payload; the others are revisit records that refer to
    it.  A null payload is empty; a null address is left out.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
    repeated = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Written first: while the list is small Spark sends it to the pages, and
    # no payload is shuffled.
    rows = rows.join(materialise(repeated.drop("n"), "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("original"), F.col("original").isNotNull())
    name = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    line = lambda label, value: F.coalesce(F.concat(F.lit(f"{label}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit(f"{VERSION}\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(revisit, name(F.col("original")))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
    )
    # The text writer ends every row with the record terminator.
    archive = rows.select(F.concat(head, F.lit("\r\n"), block).alias("value"))
    archive.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)


def _record(data: bytes, at: int) -> tuple[int, dict]:
    """The record that begins at ``at`` and its end; ValueError if it is damaged."""
    head_end = data.find(_END, at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        raise ValueError("no header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no length")
    begin = head_end + 4
    end = begin + int(size)
    if data[end : end + 4] != _END:
        raise ValueError("wrong length")
    block, kind, length = data[begin:end], headers.get("warc-type"), None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(_END)
        found = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        length = int(found[1]) if found else None
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        if headers.get("warc-payload-digest", "").startswith("sha1:") and stated != digest:
            raise ValueError("wrong digest")
        stated, length = digest, len(block)
    return end + 4, {
        "record_id": headers.get("warc-record-id"), "record_type": kind, "refers_to": headers.get("warc-refers-to"),
        "headers": list(headers.items()), "payload": block, "payload_digest": stated, "payload_length": length,
    }


def _member(data: bytes, at: int) -> tuple[int, dict]:
    """The record in the gzip member that begins at ``at``, and the member's end."""
    unzip = zlib.decompressobj(31)
    try:
        plain = unzip.decompress(memoryview(data)[at:])
    except zlib.error as e:
        raise ValueError("damaged member") from e
    if not unzip.eof:
        raise ValueError("member cut short")
    end, found = _record(plain, 0)
    if end != len(plain):
        raise ValueError("more than one record in a member")
    return len(data) - len(unzip.unused_data), found


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive, and every stretch of bytes between
    them, in order.

    After a failed check the reader moves to the next version line or gzip
    member that begins a sound record; what it passed over is one gap with the
    first ``problem`` met.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            end, found = (_member if data.startswith(b"\x1f\x8b", at) else _record)(data, at)
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            later = _NEXT.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield {"begin": gap, "length": at - gap, "problem": problem}
            gap = None
        yield {"begin": at, "length": end - at, **found}
        at = end
    if gap is not None:
        yield {"begin": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows of :data:`RECORDS` for all archives under ``path``, plain or with a
    gzip member per record.  Rows with a ``problem`` are gaps: their bytes were
    passed over.  An archive is read whole by one task; an empty one has no row.
    """
    schema = pa.schema([
        ("path", pa.string()), ("begin", pa.int64()), ("length", pa.int64()), ("problem", pa.string()), ("record_id", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
        ("payload_digest", pa.string()), ("payload_length", pa.int64()),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"path": name.as_py(), **row})
                    size += row["length"]
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, RECORDS)
