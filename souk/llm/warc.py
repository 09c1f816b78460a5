"""WARC archives of captured pages: a writer that stores equal payloads once, and a salvage reader.

Every record is written as a gzip member of its own; the reader also takes members that hold several
records, and records that are not compressed. It checks each record's length and digests; where
a check fails, it searches for the next member or version line that starts a valid record, goes on
from there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from souk.sources.storage import checkpoint_dir

#: Bytes after which a task starts its next archive; a reader holds one archive at a time.
ARCHIVE_BYTES = 16_000_000
#: Bytes of an archive that are decompressed at a time.
STEP_BYTES = 1 << 14

TEXT, NUMBER = T.StringType(), T.LongType()
ARCHIVES = T.StructType().add("archive", TEXT).add("records", NUMBER).add("bytes", NUMBER)
RECORDS = (
    T.StructType()
    .add("archive", TEXT)
    .add("start", NUMBER)
    .add("end", NUMBER)
    .add("record_type", TEXT)
    .add("page_id", NUMBER)
    .add("url", TEXT)
    .add("payload", T.BinaryType())
    .add("payload_bytes", NUMBER)
    .add("payload_digest", TEXT)
    .add("refers_to", NUMBER)
    .add("problem", TEXT)
)

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record where the payload is stored under ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=VISIBLE)}"] if url is not None else []),
        *([f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] * (refers_to is not None)),
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


#: Characters that a URL keeps in a header line.
VISIBLE = "".join(map(chr, range(33, 127)))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or a plain path, as Spark writes either."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def write_archives(pages: DataFrame, folder: str, dedupe_from: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``.

    The payload is the html in UTF-8; NULL counts as empty. Of rows with equal payloads of at least
    ``dedupe_from`` bytes, the largest page_id gets the response and the others revisit it; rows that
    share that page_id, and rows without one, are responses. Returns the archives as (archive,
    records, bytes), read back from a list that only finished tasks add to, so archives that a lost
    task left behind are never read. Other columns are not stored.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.where(F.octet_length("html") >= dedupe_from).select("page_id", F.sha1("html").alias("payload"))
    kept = keyed.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    shared = kept.where("least < refers_to").drop("least")
    revisits = keyed.join(shared, "payload").where("page_id < refers_to").select("page_id", "payload", "refers_to").distinct()
    planned = rows.withColumn("payload", F.sha1("html")).join(revisits, ["page_id", "payload"], "left")
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    schema = to_arrow_schema(ARCHIVES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        store.create_dir(top, recursive=True)
        name, parts, records, size = "", [], 0, 0

        def finish() -> pa.RecordBatch:
            with store.open_output_stream(f"{top}/{name}", compression=None) as out:
                for part in parts:
                    out.write(part)
            return pa.RecordBatch.from_pylist(
                [{"archive": f"{folder}/{name}", "records": records, "bytes": size}], schema=schema
            )

        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "html", "refers_to"))
            for page_id, url, html, refers_to in zip(*columns, strict=True):
                name = name or f"{uuid.uuid4().hex}.warc.gz"
                record = record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                pack = zlib.compressobj(wbits=31)
                parts.append(pack.compress(record) + pack.flush())
                records, size = records + 1, size + len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield finish()
                    name, parts, records, size = "", [], 0, 0
        if parts:
            yield finish()

    planned.mapInArrow(run, ARCHIVES).write.parquet(f"{folder}/archives")
    return spark.read.schema(ARCHIVES).parquet(f"{folder}/archives")


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and its end; ValueError says which check failed."""
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("headers do not end")
    if VERSION.search(data, at + 1, end):
        raise ValueError("another record starts within the headers")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start, size = end + 4, int(headers["content-length"])
    block = data[start : start + size]
    if len(block) < size or data[start + size : start + size + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    if headers.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        raise ValueError("wrong block digest")
    kind = headers.get("warc-type", "")
    http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", block)
    stated = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
    number = lambda name: int(m[1]) if (m := re.search(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    return {
        "record_type": kind,
        "page_id": number("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "payload": payload if kind != "revisit" else None,
        "payload_bytes": int(stated[1]) if stated else len(payload),
        "payload_digest": headers.get("warc-payload-digest", f"sha1:{digest(payload)}").removeprefix("sha1:"),
        "refers_to": number("warc-refers-to"),
    }, start + size + 4


def inflate(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at ``at``, and its end.

    The archive is fed in steps, since what follows a member is copied with each.
    """
    member, parts, rest = zlib.decompressobj(wbits=31), [], memoryview(data)
    while not member.eof:
        if at >= len(data):
            raise ValueError("member does not end")
        parts.append(member.decompress(rest[at : at + STEP_BYTES]))
        at = min(at + STEP_BYTES, len(data))
    return b"".join(parts), at - len(member.unused_data)


def member_records(content: bytes) -> Iterator[dict]:
    """What ``read_records`` finds in a decompressed member; ValueError if there is no valid record."""
    found, head = read_records(content), []
    for record in found:
        head.append(record)
        if record["record_type"] != "quarantined":
            return chain(head, found)
    raise ValueError(head[0]["problem"] if head else "no version line")


def read_records(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and a ``quarantined`` row for each run of bytes without one.

    ``start`` and ``end`` are places in ``data``; what stands in a gzip member has those of the member.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, end = inflate(data, at)
                records = member_records(content)
            else:
                record, end = parse_record(data, at)
                records = [record]
        except (ValueError, zlib.error) as failure:
            if gap is None:
                gap, problem = at, str(failure)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"record_type": "quarantined", "start": gap, "end": at, "problem": problem}
            gap = None
        for record in records:
            yield record | {"start": at, "end": end}
        at = end
    if gap is not None:
        yield {"record_type": "quarantined", "start": gap, "end": len(data), "problem": problem}


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives named in column ``archive``: a row for each record and each quarantined gap.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, which hold
    none. Archives that cannot be opened fail the job; a repeated name is read once and a NULL
    name not at all.
    """
    schema = to_arrow_schema(RECORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, name = _open(path)
                with store.open_input_stream(name, compression=None) as source:
                    data = source.read()
                rows, held = [], 0
                for record in read_records(data):
                    rows.append(record | {"archive": path})
                    held += len(record.get("payload") or b"")
                    if held >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    names = archives.select("archive").where("archive IS NOT NULL").distinct()
    # One archive is one task's work, however short the list of names is.
    return names.repartition(max(names.count(), 1)).mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, base_path: str) -> DataFrame:
    """Archive every page below the shared checkpoint folder, then describe the records read back."""
    pages = spark.read.parquet(f"{base_path}/pages.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    records = read_archives(write_archives(pages, folder))
    return records.where("record_type IN ('response', 'revisit')").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
