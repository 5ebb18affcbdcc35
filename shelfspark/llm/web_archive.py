"""Web archives: writing pages as WARC records, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.storage import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FOUND = (
    "path string, kind string, at bigint, size bigint, record_type string, page_id bigint, url string, "
    "refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
)
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def _page_uri(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record(page: Column, url: Column, html: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """One record up to the two line ends that close it."""
    revisit = refers_to.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _page_uri(page)),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace(url, "\\s+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", _page_uri(refers_to)),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 16_000_000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as uncompressed WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a response and the others revisit it. Null html
    is an empty payload, a null url or id leaves its header out, and rows that
    repeat an id are records of their own. Files hold about ``file_bytes``.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    repeated = stored(
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    mean = rows.agg(F.avg(F.octet_length("html") + 700)).first()[0] or 1
    refers_to = F.when(F.col("page_id") != F.col("latest"), F.col("latest"))
    record = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), refers_to, date)
    (
        rows.join(repeated, "digest", "left")
        .select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("maxRecordsPerFile", max(1, int(file_bytes / mean)))
        .text(path)
    )


class Found(NamedTuple):
    """A record, or a gap of bytes that belong to none."""

    kind: str
    at: int
    size: int
    headers: dict[str, str]
    payload: bytes


def sha1_digest(label: str) -> str | None:
    """The digest in a header as lower-case hex; archives write it in hex or base32. None for other algorithms."""
    algorithm, _, value = label.rpartition(":")
    read = {40: bytes.fromhex, 32: base64.b32decode}.get(len(value))
    if algorithm.lower() not in ("", "sha1", "sha-1") or not read:
        return None
    try:
        return read(value.upper()).hex()
    except ValueError:
        return None


def _parse(data: bytes, at: int) -> Found | None:
    """The record that begins at ``at``, or None if it fails a check of its framing or digest."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    end = head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    http, _, payload = data[head_end + 4 : end].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    headers["payload-bytes"] = size[1].decode() if size else str(len(payload))
    digest = sha1_digest(headers.get("warc-payload-digest", ""))
    if headers.get("warc-type") == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        return None
    return Found("record", at, end + 4 - at, headers, payload)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member that begins at ``at`` and its size, or None if it is damaged."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and end < len(data):  # in pieces, since zlib copies what follows the member
            parts.append(unzip.decompress(data[end : end + 65536]))
            end += 65536
    except zlib.error:
        return None
    return (b"".join(parts), min(end, len(data)) - at - len(unzip.unused_data)) if unzip.eof else None


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive file in order, and the byte gaps between them.

    Where a record or gzip member fails its checks, the search goes on at the
    next version line or member magic that starts a sound one, and everything
    before it is one gap. Records inside a gzip member carry the member's
    position and size; a gap inside one carries its own size. Empty data has
    neither records nor gaps.
    """
    at = bad_from = 0
    while at < len(data):
        found: list[Found] = []
        size = 0
        if data.startswith(b"\x1f\x8b\x08", at):
            if member := _member(data, at):
                size = member[1]
                found = [x._replace(at=at, size=size if x.kind == "record" else x.size) for x in salvage(member[0])]
        elif record := _parse(data, at):
            found, size = [record], record.size
        if size:
            if bad_from < at:
                yield Found("gap", bad_from, at - bad_from, {}, b"")
            yield from found
            at = bad_from = at + size
        else:
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
    if bad_from < len(data):
        yield Found("gap", bad_from, len(data) - bad_from, {}, b"")


def _page(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archive files under ``path``, plain or gzip.

    One row each: ``kind`` (record or gap), file, position and size in bytes;
    for records also type, page id, url, the page a revisit refers to, digest,
    length and bytes of the payload (a revisit stores no bytes, but the length
    and digest of the payload it repeats). Digests other than SHA-1 are neither
    checked nor returned. One task reads one file at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FOUND.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        kinds += [pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for i in range(batch.num_rows):
                rows = []
                for x in salvage(batch.column("content")[i].as_py()):
                    h = x.headers
                    digest = sha1_digest(h.get("warc-payload-digest", ""))
                    details = (None,) * 7
                    if x.kind == "record":
                        ids = _page(h.get("warc-record-id")), h.get("warc-target-uri"), _page(h.get("warc-refers-to"))
                        details = (h.get("warc-type"), *ids, digest, int(h["payload-bytes"]), x.payload)
                    rows.append((batch.column("path")[i].as_py(), x.kind, x.at, x.size, *details))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, FOUND)
