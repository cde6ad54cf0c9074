"""Web archives: writing pages as WARC files and reading them back.

A WARC file is a row of gzip members, one record each, so a reader can take
record after record from a stream and a damaged one doesn't spoil the rest.
Pages with the payload of another page are written as revisits that refer to
it. Archives lie under the cluster's shared folder; tasks reach it through the
file system that its address names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.session import scratch_location

#: Equal payloads from this size are written once.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, intact boolean"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit of ``original``:
    it holds the HTTP header only, which keeps the payload's length."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {"WARC-Type": "response" if original is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
               "WARC-Payload-Digest": sha1(payload), "Content-Type": "application/http; msgtype=response"}
    if original is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers |= {"WARC-Block-Digest": sha1(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def members(stream: BinaryIO) -> Iterator[bytes | None]:
    """The unpacked gzip members of a stream, read piece by piece; ``None``,
    and nothing after it, where the stream is cut short or damaged."""
    unpack, parts, begun = zlib.decompressobj(31), [], False
    while data := stream.read(READ_BYTES):
        while data:
            begun = True
            try:
                parts.append(unpack.decompress(data))
            except zlib.error:
                yield None
                return
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts, begun = zlib.decompressobj(31), [], False
    if begun:
        yield None


def headers_of(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def page_number(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def parse_record(record: bytes | None) -> dict[str, object]:
    """A record's fields. It is intact if it is as long as it says and its
    digests hold; a revisit's payload lies in the record it refers to."""
    head, _, rest = (record or b"").partition(b"\r\n\r\n")
    headers = headers_of(head)
    size = int(headers.get("content-length", -1))
    if record is None or size < 0 or len(rest) < size + 4:
        return dict.fromkeys(["page_id", "payload_bytes", "payload_digest", "refers_to", "url"]) \
            | {"record_type": "damaged", "intact": False}
    block = rest[:size]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "")
    intact = sha1(block) == headers.get("warc-block-digest") and rest[size:] == b"\r\n\r\n"
    if kind == "response":
        intact &= sha1(payload) == digest
    return {"page_id": page_number(headers.get("warc-record-id")),
            "payload_bytes": len(payload) if kind == "response" else int(headers_of(http).get("content-length", 0)),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(), "record_type": kind,
            "refers_to": page_number(headers.get("warc-refers-to")), "url": headers.get("warc-target-uri"),
            "intact": intact}


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages with the page that holds their payload, the largest id among
    equals, or null for those written in full."""
    sized = pages.withColumns({"payload": F.coalesce(F.encode("html", "utf-8"), F.lit(b""))}) \
        .withColumn("digest", F.sha1("payload"))
    originals = sized.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest") \
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return sized.join(originals, "digest", "left") \
        .withColumn("original", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")))


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into archives in ``folder``;
    returns their addresses. A task that runs again writes new files, and only
    those of the attempt that counted are named."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name = None, None
        for batch in batches:
            for page_id, url, payload, original in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record_bytes(page_id, url, payload, original, date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch([pa.array([f"{folder}/{name}"])], names=["archive"])
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"])], names=["archive"])

    rows = with_originals(pages).select(F.col("page_id").cast("long"), "url", "payload", F.col("original").cast("long"))
    return store(spark, rows.mapInArrow(save, "archive string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the named archives. Where an archive is damaged,
    its last row has record type ``damaged``."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("intact", pa.bool_())])
        for batch in batches:
            for address in batch["archive"].to_pylist():
                system, path = fs.FileSystem.from_uri(address)
                with system.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for record in members(stream):
                        rows.append(parse_record(record))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(load, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then return the index of what the archives hold."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    folder = scratch_location(spark, "warc")
    return read_archives(write_archives(spark, pages, folder))
