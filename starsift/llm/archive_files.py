"""Streaming archive I/O inside Spark tasks, keeping memory usage low regardless of file size.

Spark lists the files, and tasks open them through Arrow filesystems (shared mounts, HDFS, S3, etc.).
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_BATCH_BYTES = 4 << 20
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def scan_files(
    spark: SparkSession,
    path: str,
    read_records: Callable[[BinaryIO], Iterator[dict]],
    record_schema: str,
) -> DataFrame:
    """Read records from all plain or gzipped files under a path or glob.

    The output has `file`, the columns of `record_schema`, and `problem`. A file that is truncated or fails to
    decompress yields the records read so far, followed by a row with `problem` set.
    """
    schema = StructType.fromDDL(f"file string, {record_schema}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (
            file for batch in path_batches for file in batch["path"].to_pylist()
        ):
            for record in _read_file_records(file, read_records):
                rows.append({"file": file, **record})
                buffered_bytes += sum(
                    len(value)
                    for value in rows[-1].values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(scan_partition, schema)
    )


@contextmanager
def open_archive(url: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    filesystem, path = _locate(url)
    with io.BufferedReader(filesystem.open_input_file(path), CHUNK_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def write_archive(
    url: str, records: Iterable[Iterable[bytes]], compression_level: int = 4
) -> int:
    """Write each record, an iterable of chunks, as a separate gzip member and return the record count.

    Data goes to a temporary file that is renamed on completion, so failed or retried tasks never expose partial output.
    """
    filesystem, path = _locate(url)
    temp_path = f"{path.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for chunks in records:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW_BITS)
            for chunk in chunks:
                stream.write(compressor.compress(chunk))
            stream.write(compressor.flush())
            record_count += 1
    filesystem.move(temp_path, path)
    return record_count


def read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the next `length` bytes in chunks."""
    while length:
        chunk = stream.read(min(length, CHUNK_BYTES))
        if not chunk:
            raise EOFError(f"The last record lacks {length} of its declared bytes")
        length -= len(chunk)
        yield chunk


def http_head(block: bytes) -> bytes:
    """Return a block's HTTP status line and headers, including the blank line; empty if it is not an HTTP response."""
    match = _HTTP_HEADER_PATTERN.match(block)
    return match[0] if match else b""


def read_leading_chunks(chunks: Iterator[bytes]) -> bytes:
    """Read the first chunk of a block and, for an HTTP response, keep reading until the headers are complete."""
    buffer = bytearray(next(chunks, b""))
    search_offset = 0
    while (
        buffer.startswith(b"HTTP/")
        and not _BLANK_LINE_PATTERN.search(buffer, search_offset)
        and (chunk := next(chunks, b""))
    ):
        search_offset = len(buffer) - 2
        buffer += chunk
    return bytes(buffer)


def _read_file_records(
    file: str, read_records: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    try:
        with open_archive(file) as stream:
            yield from read_records(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}


def _locate(url: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URL (with a scheme, not percent-encoded) to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", url, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
