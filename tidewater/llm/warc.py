"""WARC archives of web pages: written with payload de-duplication, read in byte ranges.

Every record is a gzip member of its own, so a reader can start anywhere: it looks for
the next gzip signature and tests whether a WARC record begins there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import shared_path, stored

RANGE_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed; without the payload if it refers to another record."""
    name = f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name,
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    block = HTTP + (payload if refers_to is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": str(len(block))}).items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); the archives as (path, bytes).

    Of pages with equal payloads, that with the smallest id is a response and the others
    revisit it.  A null html is an empty payload, a null url no target; pages that share
    both id and payload are all responses, and so are rows without id whose payload no
    page with an id has.  An archive counts only when its task has reported it, so a task
    that runs twice does no harm.
    """
    spark = pages.sparkSession
    pages = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("sha1", F.sha1(F.col("html").cast("binary"))))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    folder = shared_path(spark, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, top = _open(folder)
        path, written, out = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0, None
        for batch in batches:
            for r in batch.to_pylist():
                if out is None:
                    store.create_dir(top, recursive=True)
                    out = store.open_output_stream(f"{top}/{path.rpartition('/')[2]}", compression=None)
                digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                same = None if r["first_id"] == r["page_id"] else r["first_id"]
                data = record(r["page_id"], r["url"], r["html"].encode(), digest, same, date)
                out.write(data)
                written += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": pa.array([written], pa.int64())})

    return stored(pages.join(first, "sha1").mapInArrow(write, "path string, bytes long"), "archives")


def parse_record(data: bytes) -> tuple[int | None, str | None, str, int | None, str, bytes]:
    """Page id, url, record type, page referred to, named digest and payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    page = re.compile(r"<urn:page:(-?\d+)>")
    own, other = page.fullmatch(fields["WARC-Record-ID"]), page.fullmatch(fields.get("WARC-Refers-To", ""))
    return (own and int(own[1]), fields.get("WARC-Target-URI"), fields["WARC-Type"], other and int(other[1]),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), block.partition(b"\r\n\r\n")[2])


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The uncompressed records of an archive that begin at ``start`` or later and before ``end``."""
    size, at, data, base = file.size(), start, b"", start

    def ahead(position: int, n: int) -> bytes:
        """At least ``n`` bytes from ``position``, fewer at the end of the file."""
        nonlocal data, base
        if position < base or position + n > base + len(data):
            file.seek(position)
            data, base = file.read(max(n, 1 << 20)), position
        return data[position - base:position - base + n]

    def member(position: int) -> tuple[bytes, int] | None:
        """The record that begins here and where it ends, or None if none does."""
        unpack, out, here = zlib.decompressobj(31), [], position
        while not unpack.eof:
            chunk = ahead(here, 1 << 16)
            if not chunk:
                return None
            try:
                out.append(unpack.decompress(chunk))
            except zlib.error:
                return None
            here += len(chunk)
            if len(b"".join(out[:2])) >= 7 and not b"".join(out[:2]).startswith(b"WARC/1."):
                return None
        here -= len(unpack.unused_data)
        return (b"".join(out), here) if here == size or ahead(here, 3) == MAGIC else None

    while at < end:
        found = member(at) if ahead(at, 3) == MAGIC else None
        if found:
            yield found[0]
            at = found[1]
            continue
        window = ahead(at + 1, 1 << 16)
        if len(window) < 3:
            return
        hit = window.find(MAGIC)
        at += 1 + (hit if hit >= 0 else len(window) - 2)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of ``archives`` (path, bytes): page_id, url, record_type, refers_to, digest, payload.

    Each task takes byte ranges of any archive and reads the records that begin in them.
    """
    ranges = (archives.withColumn("start", F.explode(F.expr(f"sequence(0L, bytes, {RANGE_BYTES}L)")))
              .where("start < bytes").withColumn("end", F.least("bytes", F.col("start") + RANGE_BYTES))
              .select("path", "start", "end"))
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    ranges = ranges.repartition(int(1 + total // RANGE_BYTES), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for r in batch.to_pylist():
                store, path = _open(r["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for data in records_in(file, r["start"], r["end"]):
                        rows.append(parse_record(data))
                        held += len(data)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return ranges.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, digest string, payload binary")


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read them back, and describe each page's record and full payload.

    A revisit has the size of the response with the id and the digest that it names.
    """
    read = read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet")))

    def base32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            digests = [base64.b32encode(hashlib.sha1(x).digest()).decode() for x in b.column("payload").to_pylist()]
            sizes = np.array([len(x) for x in b.column("payload").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in range(4)), pa.array(sizes), pa.array(digests, pa.string())],
                                             names=["page_id", "record_type", "refers_to", "digest", "payload_bytes", "payload_digest"])

    records = stored(read.select("page_id", "record_type", "refers_to", "digest", "payload").mapInArrow(
        base32, "page_id long, record_type string, refers_to long, digest string, payload_bytes long, payload_digest string"), "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'").select(*columns)
    whole = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = (records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", F.col("digest").alias("payload_digest"))
                .join(whole, ["refers_to", "payload_digest"]))
    return responses.unionByName(revisits.select(*columns))
