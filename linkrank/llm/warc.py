"""Web archives: WARC files with one gzip member per record and an offset index.

Many tools write a WARC file as a single gzip stream, which can only be read
from the start.  ``normalise`` inflates such a stream once, writes every record
as its own member and puts an index of offsets beside the file, so readers jump
to any record.  On the way, a payload stored before becomes a revisit record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.stores import new_file, open_file
from linkrank.storage import durable

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "file string, number bigint, record_id string, page_id bigint, digest string, payload_bytes bigint"
#: Tasks that rewrite or read archives at most.
TASKS = 10_000
PAGES = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def page_of(record_id: str | None) -> int | None:
    """The page id in ``<urn:page:ID:PLACE>``."""
    number = record_id.split(":")[2] if record_id else ""
    return int(number) if number else None


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an inflated stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def write_streams(pages: DataFrame, folder: str, date: str, file_bytes: int) -> DataFrame:
    """Write pages as WARC files of a single gzip stream each; one row per record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        rows = (row for b in batches for row in zip(*(x.to_pylist() for x in b.columns), strict=True))
        row = next(rows, None)
        while row:
            uri, size, done = f"{folder}/stream-{part:06d}-{number:04d}.warc.gz", 0, []
            with new_file(uri) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream:
                while row and size < file_bytes:
                    page_id, url, html = row
                    payload = (html or "").encode()
                    digest = hashlib.sha256(payload).hexdigest()
                    name = f"<urn:page:{'' if page_id is None else page_id}:{part}-{number}-{len(done)}>"
                    headers = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
                    stream.write(record(headers, HTTP + payload))
                    done.append((uri, len(done), name, page_id, digest, len(payload)))
                    size += len(payload) + 1
                    row = next(rows, None)
            number += 1
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), kinds, strict=True)], [x.split()[0] for x in RECORDS.split(", ")])

    return durable(pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(write, RECORDS))


def normalise(stream_uri: str, archive_uri: str, refers_to: dict[int, str]) -> int:
    """Rewrite a single-stream WARC file with a member per record and an index beside it.

    ``refers_to`` names, by record number, the record that already holds the
    payload.  Index lines are ``offset length type record-id``.
    """
    index, at = [], 0
    with gzip.GzipFile(fileobj=open_file(stream_uri)) as inflated, new_file(archive_uri) as out:
        for number, (headers, block) in enumerate(records(io.BufferedReader(inflated, 1 << 20))):
            if number in refers_to:
                head, _, payload = block.partition(b"\r\n\r\n")
                headers |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": refers_to[number], "X-Payload-Length": str(len(payload))}
                block = head + b"\r\n\r\n"
            member = gzip.compress(record(headers, block), 6, mtime=0)
            out.write(member)
            index.append(f"{at} {len(member)} {headers['WARC-Type']} {headers['WARC-Record-ID']}\n")
            at += len(member)
    with new_file(f"{archive_uri}.index") as out:
        out.write("".join(index).encode())
    return len(index)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100, file_bytes: int = 1 << 25) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives; one row per archive.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest
    page id is stored and the others revisit it; of repeated page ids, the one
    written first.  A null html is an empty payload; a null page id is stored
    and never revisited.  ``folder`` must lie on storage that all executors
    share.  An empty table gives no archive.
    """
    written = write_streams(pages, folder, date, file_bytes)
    large = written.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    kept = large.groupBy("digest").agg(F.min(F.struct("page_id", "file", "number", "record_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = large.join(kept.select("digest", "kept"), "digest").where("record_id != kept.record_id").select("file", "number", F.col("kept.record_id").alias("refers_to"))
    files = written.where("number = 0").select("file", F.lit(None).cast("bigint").alias("number"), F.lit(None).cast("string").alias("refers_to"))

    def rewrite(table: pa.Table) -> pa.Table:
        uri = table["file"][0].as_py()
        refers_to = {k: v for k, v in zip(table["number"].to_pylist(), table["refers_to"].to_pylist(), strict=True) if k is not None}
        archive = uri.replace("/stream-", "/archive-")
        return pa.table({"archive": [archive], "n_records": [normalise(uri, archive, refers_to)]})

    # A few small rows stand for each file, so the number of tasks is set by the files.
    tasks = min(TASKS, max(1, files.count()))
    return durable(files.unionAll(copies).repartition(tasks, "file").groupBy("file").applyInArrow(rewrite, "archive string, n_records bigint"))


def read_record(member: bytes) -> tuple:
    """One row of ``PAGES`` from a gzip member; a stored payload is checked against its digest."""
    headers, block = next(records(io.BytesIO(zlib.decompress(member, 31))))
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    page_id, refers_to = page_of(headers["WARC-Record-ID"]), page_of(headers.get("WARC-Refers-To"))
    payload = None
    if headers["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    size = int(headers["X-Payload-Length"]) if payload is None else len(payload)
    return page_id, headers["WARC-Target-URI"], payload, size, digest, headers["WARC-Type"], refers_to


def read_archives(archives: DataFrame, rows_per_read: int = 1000) -> DataFrame:
    """Every record of the archives, found through their indexes; revisits have no payload."""
    ranges = archives.selectExpr("archive", f"explode(sequence(0, n_records - 1, {rows_per_read})) AS first")
    kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, first in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                lines = open_file(f"{archive}.index").read().decode().splitlines()[first : first + rows_per_read]
                source, rows = open_file(archive), []
                for line in lines:
                    offset, length, _ = line.split(" ", 2)
                    source.seek(int(offset))
                    rows.append(read_record(source.read(int(length))))
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in PAGES.split(", ")])

    tasks = min(TASKS, max(1, ranges.count()))
    return ranges.repartition(tasks, "archive", "first").mapInArrow(read, PAGES)
