"""Reader for WARC files, either uncompressed or with one gzip member per record.

Every byte of a file belongs to exactly one record. An unparseable byte range becomes a corrupt
record that ends at the next valid one, so corruption never prevents reading the rest of the file.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devpulse.sources import files

RECORD_SCHEMA = (
    "file string, offset long, length long, digest string, intact boolean, uri string"
)

_MAX_HEADER_BYTES = 2**16
_CHUNK_BYTES = 2**13
_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_START = re.compile(rb"WARC/\d\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_TARGET_URI = re.compile(rb"\r\nwarc-target-uri:[ \t]*([^\r]*)", re.IGNORECASE)
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """WARC record metadata: byte range, SHA-256 of the stored bytes, validity and target URI."""

    offset: int
    length: int
    digest: str
    intact: bool
    uri: str | None


def _read_header(data: memoryview | bytes, start: int) -> bytes | None:
    if not _RECORD_START.match(data, start):
        return None
    terminator = re.compile(_BLANK_LINE).search(data, start, start + _MAX_HEADER_BYTES)
    return bytes(data[start : terminator.end()]) if terminator else None


def _parse_plain_record(data: memoryview, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``start``, or None if invalid or truncated."""
    header = _read_header(data, start)
    length_match = header and _CONTENT_LENGTH.search(header)
    if not length_match:
        return None
    end = start + len(header) + int(length_match[1]) + len(_BLANK_LINE)
    return (end, header) if data[end - len(_BLANK_LINE) : end] == _BLANK_LINE else None


def _parse_gzip_record(data: memoryview, start: int) -> tuple[int, bytes] | None:
    """Parse a gzip member like ``_parse_plain_record``, buffering only a prefix of its content."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    end = start
    try:
        while not decompressor.eof and end < len(data):
            chunk = data[end : end + _CHUNK_BYTES]
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
            end += len(chunk)
    except zlib.error:
        return None
    return (
        (end - len(decompressor.unused_data), _read_header(prefix, 0) or b"")
        if decompressor.eof
        else None
    )


def split_records(data: memoryview, compressed: bool) -> Iterator[Record]:
    """Yield the records in a file's content, in order."""
    marker, parse = (
        (_GZIP_START, _parse_gzip_record)
        if compressed
        else (_RECORD_START, _parse_plain_record)
    )

    def build_record(start: int, end: int, header: bytes | None) -> Record:
        uri_match = _TARGET_URI.search(header or b"")
        uri = uri_match[1].decode(errors="replace") if uri_match else None
        digest = hashlib.sha256(data[start:end]).hexdigest()
        return Record(start, end - start, digest, header is not None, uri)

    last_end = position = 0
    while match := marker.search(data, position):
        position = match.start() + 1
        if parsed := parse(data, match.start()):
            if last_end < match.start():
                yield build_record(last_end, match.start(), None)
            yield build_record(match.start(), *parsed)
            last_end = position = parsed[0]
    if last_end < len(data):
        yield build_record(last_end, len(data), None)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively read WARC files under ``archive_dir`` as ``file`` (relative path) and ``content``.

    Spark loads each file in full, so it must be under 2 GB and fit in executor memory.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    warc_files = spark.read.load(archive_dir, format="binaryFile", **options)
    relative_path = F.substr(
        "path", F.lit(len(files.qualify_path(spark, archive_dir)) + 2)
    )
    return warc_files.select(relative_path.alias("file"), "content")


def hash_records(archive: DataFrame) -> DataFrame:
    """Hash each record in the ``content`` of each ``file``, treating .gz files as compressed.

    Returns one row per record. Files with a null or empty name or content produce no rows.
    Other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                data = memoryview(content.as_buffer()).cast("B")
                rows = [
                    (name, *record)
                    for record in split_records(data, name.endswith(".gz"))
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )

    valid_files = archive.select("file", "content").where(
        "file != '' AND content IS NOT NULL"
    )
    return valid_files.mapInArrow(hash_files, RECORD_SCHEMA)
