"""Write and parse WARC 1.1 files, deduplicating payloads with revisit records.

Each record is a separate gzip member, so readers can seek to it. Output goes through Spark's built-in writer, so it
works on any file system that Spark supports, and failed or retried tasks leave no partial files.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
)

from tallyhouse.llm.texts import pieces, quoted
from tallyhouse.operators.membership import bloom_filter_join
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.workspace import Scratch

SUFFIX = ".warc.gz"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "X-Page-ID"
_REFERS_TO_PAGE_ID = "X-Refers-To-Page-ID"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record with its content block and its headers, keyed by lowercase name.

    ``offset`` and ``length`` locate the record in the file, or its gzip member if the file is compressed.
    """

    headers: dict[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def page_id(self) -> int | None:
        """The id of the source page, or None if the header is missing."""
        return self._number(_PAGE_ID)

    @property
    def refers_to(self) -> int | None:
        """For a revisit record, the id of the page whose response record holds the payload."""
        return self._number(_REFERS_TO_PAGE_ID)

    def payload_summary(self) -> tuple[int | None, str | None]:
        """Return the full payload's size and hex SHA-1: computed for a response, read from headers for a revisit."""
        http_headers, _, payload = self.block.partition(_HEADER_TERMINATOR)
        algorithm, _, value = self.headers.get("warc-payload-digest", "").partition(":")
        declared_digest = (
            base64.b32decode(value).hex()
            if algorithm == "sha1" and len(value) == 32
            else None
        )
        if self.headers["warc-type"] == "revisit":
            size = _parse_headers(http_headers).get("content-length", "")
            return int(size) if size.isdecimal() else None, declared_digest
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"The payload at offset {self.offset} doesn't match its digest."
            )
        return len(payload), digest

    def _number(self, name: str) -> int | None:
        return int(self.headers[name.lower()]) if name.lower() in self.headers else None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 50_000,
    max_file_bytes: int = 2**26,
) -> None:
    """Write one WARC record per page to ``output_dir``, which must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits of it. Rows tied for the largest id, such as duplicate rows, are all written as
    responses. Null ids sort lowest.

    ``fetched_at`` is a timezone-naive timestamp in UTC; null defaults to the Unix epoch. Null HTML becomes an empty
    payload, and a null URL is omitted from the record. Control characters and spaces in URLs are percent-encoded.

    Files are capped at ``max_file_bytes``, unless a single record exceeds it. Each task splits its output at this limit
    and writes the n-th split to the ``volume=n`` partition. Empty input produces no archives. Only pages that may be
    duplicates are shuffled.
    """
    timestamp = (lit(None) if fetched_at is None else fetched_at).cast("string")
    warc_date = regexp_replace(substring(timestamp, 1, 19), " ", "T")
    payload = coalesce(quoted(html_col), lit("")).cast("binary")
    hashed_pages = pages.select(
        quoted(page_id_col).cast("bigint").alias("page_id"),
        quoted(url_col).alias("url"),
        coalesce(concat(warc_date, lit("Z")), lit(UNKNOWN_TIME)).alias("date"),
        payload.alias("payload"),
        # Deduplicate on SHA-256. WARC headers declare SHA-1, but it is vulnerable to collision attacks.
        sha2(payload, 256).alias("content"),
    )
    with Scratch(pages.sparkSession, "warc") as scratch:
        originals = scratch.save(
            hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url", "date")).alias("original"),
                count("*").alias("n_pages"),
            )
            .filter(col("n_pages") > 1)
            .drop("n_pages")
        )
        is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
        joined = bloom_filter_join(hashed_pages, originals, ["content"]).drop("content")
        records = joined.withColumn("original", when(is_revisit, col("original")))
        members = records.mapInArrow(
            partial(_compress_records, max_file_bytes), "volume long, member binary"
        )
        writer = members.withColumn(
            "member", col("member").cast("string")
        ).write.partitionBy("volume")
        writer.option("maxRecordsPerFile", records_per_file).text(
            output_dir, compression="none", lineSep="\0"
        )
    HadoopFileSystem(pages.sparkSession, output_dir).change_suffix(
        "volume=*/part-*", ".txt", SUFFIX
    )


def format_record(page: dict) -> bytes:
    """Serialize a page's ``page_id``, ``url``, ``date`` and ``payload`` as a WARC record.

    The record is a revisit if the page has an ``original``, and a response otherwise.
    """
    payload = page["payload"]
    original = page.get("original")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": digest,
        _PAGE_ID: page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            _REFERS_TO_PAGE_ID: original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_archive(content: bytes | memoryview) -> Iterator[WarcRecord]:
    """Yield the records of a gzipped or uncompressed WARC file. Raise ValueError if it is truncated or malformed."""
    is_compressed = bytes(memoryview(content)[:2]) == _GZIP_MAGIC
    for data, member_range in (
        _decompress_members(memoryview(content))
        if is_compressed
        else [(bytes(content), None)]
    ):
        position = 0
        while position < len(data):
            block_start = data.find(_HEADER_TERMINATOR, position) + len(
                _HEADER_TERMINATOR
            )
            headers = _parse_headers(data[position:block_start])
            size = headers.get("content-length", "")
            end = block_start + int(size) if size.isdecimal() else len(data)
            offset, length = member_range or (
                position,
                end + len(_HEADER_TERMINATOR) - position,
            )
            if not data.startswith(b"WARC/", position) or not data.startswith(
                _HEADER_TERMINATOR, end
            ):
                raise ValueError(f"The record at offset {offset} is malformed.")
            yield WarcRecord(headers, data[block_start:end], offset, length)
            position = end + len(_HEADER_TERMINATOR)


def _compress_records(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip its trailing zero byte, which the text writer restores as the line separator."""
    volume, n_bytes = 0, 0
    for chunk in pieces(batches, "payload"):
        members, volumes = [
            zlib.compress(format_record(page), 3, _GZIP) for page in chunk.to_pylist()
        ], []
        # The trailing byte is the most significant byte of the uncompressed size. If it is nonzero, append an empty
        # gzip member so that the output still ends in a zero.
        members = [
            member + zlib.compress(b"", 3, _GZIP) if member[-1] else member
            for member in members
        ]
        for member in members:
            if n_bytes and n_bytes + len(member) > max_bytes:
                volume, n_bytes = volume + 1, 0
            n_bytes += len(member)
            volumes.append(volume)
        yield pa.record_batch(
            {"volume": volumes, "member": [member[:-1] for member in members]}
        )


def _decompress_members(content: memoryview) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """Yield each gzip member's decompressed data along with its (offset, length) in the file."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        end = start
        while not decompressor.eof:
            if end >= len(content):
                raise ValueError(f"The record at offset {start} is cut short.")
            try:
                chunks.append(
                    decompressor.decompress(content[end : end + _READ_CHUNK_BYTES])
                )
            except zlib.error as error:
                raise ValueError(
                    f"The record at offset {start} is malformed."
                ) from error
            end = min(end + _READ_CHUNK_BYTES, len(content))
        end -= len(decompressor.unused_data)
        yield b"".join(chunks), (start, end - start)
        start = end


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
        if line
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _escape_header_value(url: str | None) -> str | None:
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {page['url']} {page['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
