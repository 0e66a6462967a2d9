"""Read legacy ARC web archives, versions 1 and 2.

An ARC record consists of a header line, whose last field is a length, and a block of that many bytes. The first record,
whose URL starts with `filedesc:`, declares the version, which determines the remaining header fields.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rpad,
    when,
)

from starsift.llm.archive_files import (
    http_head,
    read_leading_chunks,
    read_block,
    scan_files,
)

# Header field patterns by version. Legacy crawlers allowed spaces in URLs and content types, and truncated dates.
_COMMON_FIELDS = {
    "url": r".+?",
    "ip_address": r"[^ ]+",
    "archive_date": r"[0-9]{8,14}",
    "content_type": r".*?",
}
_LENGTH_FIELD = {"length": r"[0-9]{1,18}"}
HEADER_FIELDS = {
    1: _COMMON_FIELDS | _LENGTH_FIELD,
    2: _COMMON_FIELDS
    | {
        "result_code": r"[0-9]+|-",
        "checksum": r"[^ ]+",
        "location": r".+?",
        "offset": r"[0-9]+|-",
        "name": r"[^ ]+",
    }
    | _LENGTH_FIELD,
}
_HEADER_PATTERNS = {
    version: re.compile(
        "(?s)^" + " ".join(f"({pattern})" for pattern in fields.values()) + "$"
    )
    for version, fields in HEADER_FIELDS.items()
}
_RECORD_SCHEMA = (
    "position long, version int, header string, is_version_block boolean, length long, http_head binary,"
    " block_digest binary, payload_digest binary"
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under a path or glob, one row per record. Payloads are hashed but not returned.

    Columns: `file`; `position` and `length` of the block in the decompressed file; `version`; `is_version_block`;
    `url`, `ip_address`, `date` (UTC; null if invalid) and `content_type`; `result_code`, `checksum` and `location`
    (version 2 only); `http_head`, empty unless the block is an HTTP response; the SHA-256 `block_digest` and
    `payload_digest`; and `problem`.

    Corrupt data yields a row with only `file` and `problem` set. After malformed header lines, parsing resumes at the
    next valid header; a truncated record ends its file. Empty files and directories yield no rows. Header lines and
    HTTP headers have no length limit and, unlike payloads, are fully buffered in memory.
    """
    records_df = scan_files(spark, path, _parse_records, _RECORD_SCHEMA)
    padded_date = rpad(_extract_header_field("archive_date"), 14, "0")
    iso_date = regexp_replace(
        padded_date, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return records_df.select(
        *("file", "position", "length", "version", "is_version_block"),
        *(_extract_header_field(name).alias(name) for name in ("url", "ip_address")),
        iso_date.try_cast("timestamp_ntz").alias("date"),
        *(
            _extract_header_field(name).alias(name)
            for name in ("content_type", "result_code", "checksum", "location")
        ),
        *("http_head", "block_digest", "payload_digest", "problem"),
    )


def _extract_header_field(name: str) -> Column:
    """Extract a header field using the record's version; null if the version lacks the field or it is empty or `-`."""
    by_version = (
        when(
            col("version") == version,
            regexp_extract(
                "header",
                _HEADER_PATTERNS[version].pattern,
                list(fields).index(name) + 1,
            ),
        )
        for version, fields in HEADER_FIELDS.items()
        if name in fields
    )
    return regexp_substr(coalesce(*by_version), lit("(?s)^(?!-$).+"))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Split a stream into records using their declared lengths."""
    version, is_resyncing = 1, False
    while line := stream.readline():
        header = line.decode(errors="replace").strip("\r\n")
        if not header:
            continue
        # A version block's header is read before its version is known; the version 1 pattern matches both formats.
        header_pattern = _HEADER_PATTERNS[
            1 if header.startswith("filedesc:") else version
        ]
        header_match = header[-1].isdigit() and header_pattern.match(header)
        if not header_match:
            if not is_resyncing:
                yield {
                    "problem": f"No version {version} header at byte {stream.tell() - len(line)}"
                }
            is_resyncing = True
            continue

        is_resyncing = False
        position = stream.tell()
        length = int(header_match.groups()[-1])
        chunks = read_block(stream, length)
        prefix = read_leading_chunks(chunks)
        http_headers = http_head(prefix)
        is_version_block = header.startswith("filedesc:") and not http_headers
        if is_version_block:
            version = 2 if prefix.startswith(b"2 ") else 1
        block_hash = hashlib.sha256(prefix)
        payload_hash = hashlib.sha256(prefix[len(http_headers) :])
        for chunk in chunks:
            block_hash.update(chunk)
            payload_hash.update(chunk)
        yield {
            "position": position,
            "version": version,
            "header": header,
            "is_version_block": is_version_block,
            "length": length,
            "http_head": http_headers,
            "block_digest": block_hash.digest(),
            "payload_digest": payload_hash.digest(),
        }
