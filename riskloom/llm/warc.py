"""WARC archives: write pages as records and read archives back record by record.

Every record is a gzip member of its own. The reader streams an archive in
pieces: it inflates one member after the other, frames the record by its
Content-Length and checks the digests, so memory holds one record at a time.
Pages with equal payloads are stored once; the others become revisit records,
whose HTTP header still tells the length of the payload.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.operators.sampling import repeat_rows
from riskloom.session import join_path, new_job_dir
from riskloom.sources.tables import read_table

READ_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


# Spark's names of object stores where pyarrow has another.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, mark, rest = path.partition("://")
    path = SCHEMES.get(scheme, scheme) + mark + rest
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, revisit: bool, date: str) -> bytes:
    """One record: WARC header, HTTP header and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _page_uri(page_id)),
        ("WARC-Date", date),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=~")))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _page_uri(response_id))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def decode_record(record: bytes) -> dict:
    """The fields of one inflated record; raises ValueError if its framing or a digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields = _headers(head)
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')}: its length is not {length} bytes")
    block = rest[:length]
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
        raise ValueError(f"record {fields.get('warc-record-id')}: wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit, digest = fields["warc-type"] == "revisit", fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(http)["content-length"])
    if not revisit and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"record {fields.get('warc-record-id')}: wrong payload")
    url = fields.get("warc-target-uri")
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": None if url is None else unquote(url),
        "record_type": fields["warc-type"],
        "refers_to": _page_of(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def members(stream, read_bytes: int = READ_BYTES) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one after the other."""
    inflate, parts = zlib.decompressobj(31), []
    while data := stream.read(read_bytes):
        while data:
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def _writer(folder: str, date: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out, size, count, path = None, None, 0, 0, ""
        done: list[tuple[str, int, int]] = []
        for batch in batches:
            for page_id, url, html, first, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    files, root = _filesystem(folder)
                    path = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size, count = files.open_output_stream(posixpath.join(root, path), compression=None), 0, 0
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                record = encode_record(page_id, url, html or b"", first, revisit, date)
                size += out.write(packer.compress(record) + packer.flush())
                count += 1
                if size >= archive_bytes:
                    out.close()
                    done.append((path, count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count, size))
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names=["path", "records", "bytes"])

    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder``.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest page_id (null last, then
    any one of repeated rows) is the response and the others revisit it.
    Returns the list of archives: path in the folder, records, bytes. A file
    that isn't in the list was left by a failed task.
    """
    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("binary").alias("html"),
        F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")).alias("digest"),
    )
    equal = rows.groupBy("digest", "page_id", "url").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("url"), F.col("copies"))
    first = stored(equal.groupBy("digest").agg(F.min(order).alias("first")), "payloads")
    long_enough = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    joined = rows.join(first, "digest").withColumn("revisit", long_enough & ~is_first)
    columns = ["page_id", "url", "html", F.col("first.page_id").alias("response"), "revisit"]
    repeated = is_first & long_enough & (F.col("first.copies") > 1)
    marked = joined.where(~repeated).select(*columns)
    if not first.where("first.copies > 1").isEmpty():
        # Of a row that is repeated, one copy is the response; the others need no payload of their own.
        once = joined.where(repeated).dropDuplicates(["digest"])
        again = repeat_rows(once.withColumn("more", F.col("first.copies") - 1), "more").withColumn("revisit", F.lit(True))
        marked = marked.unionByName(once.select(*columns)).unionByName(again.select(*columns))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    listed = marked.mapInArrow(_writer(folder, date, archive_bytes), "path string, records long, bytes long")
    return stored(listed, "warc-list")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives listed in ``archives`` (column path), each archive read in one pass."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(posixpath.join(root, path), compression=None) as stream:
                    for record in members(stream):
                        row = decode_record(record)
                        if not payloads:
                            row["payload"] = None
                        held += len(row["payload"] or b"") + 200
                        rows.append(row)
                        if held >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in _RECORD.split(", "))])
    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    archive = join_path(new_job_dir(spark, "warc"), "archives")
    listed = write_archives(read_table(spark, folder, "pages"), archive)
    records = read_archives(listed, archive, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
