"""Convert ARC archives to WARC 1.1, and read WARC files.

The conversion reads the ARC files twice. The first pass hashes their records into a small metadata table, which Spark
uses to find duplicate payloads and generate every WARC header. The second pass streams each block to the output after
its new header, so payloads are never shuffled or fully loaded into memory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, takewhile
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha1,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from starsift.llm.arc import read_arc
from starsift.llm.archive_files import (
    http_head,
    open_archive,
    read_block,
    scan_files,
    write_archive,
)
from starsift.llm.frames import bind_once, salted_join
from starsift.runtime import checkpoint, get_parallelism
from starsift.sources.files import ensure_directory

# Deduplicating payloads smaller than this saves no space.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for invalid dates, since WARC requires a date on every record.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*([0-9]+)\s*$", re.IGNORECASE | re.MULTILINE
)


class ConversionResult(NamedTuple):
    """Converted `files` (`arc_file`, `warc_file`, `records`) and any `problems` found (`file`, `problem`)."""

    files: DataFrame
    problems: DataFrame


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> ConversionResult:
    """Write one `.warc.gz` file to the `target` directory for each non-empty ARC file under `source`.

    Version blocks become `warcinfo` records, HTTP and DNS captures become `response` records, and the rest become
    `resource` records. HTTP payloads of at least `min_revisit_bytes` are deduplicated: the first occurrence stays a
    response, and the others become `revisit` records that keep their HTTP headers and refer to it. Occurrences are
    ordered by `precedence` (an expression over the `read_arc` columns; date by default), then by file and position.

    Record IDs are name-based UUIDs of the file and position, so reruns are idempotent. Blocks, URLs and HTTP headers
    have no length limit, duplicate records are never dropped, and missing fields are omitted. Corrupt sections are
    skipped and reported in `problems`. A source with no records produces no files.
    """
    arc_df = checkpoint(read_arc(spark, source))
    output_dir = ensure_directory(spark, target)
    file_stem = regexp_extract("file", r"([^/]*?)(\.arc)?(\.gz)?$", 1)
    iso_date = regexp_replace(col("date").cast("string"), " (.*)", "T$1Z")
    records_df = arc_df.filter("problem IS NULL").withColumns(
        {
            "record_id": _record_id(format_string("%s#%d", "file", "position")),
            "warc_date": coalesce(iso_date, lit(UNKNOWN_DATE)),
            "target_uri": regexp_replace(
                coalesce("url", lit("-")), r"[\x00-\x20]", "%20"
            ),
            # Append a path hash, since files in different directories may share a name.
            "warc_name": format_string("%s-%016x.warc.gz", file_stem, xxhash64("file")),
        }
    )
    linked_df = _with_revisit_targets(
        records_df,
        min_revisit_bytes,
        col("warc_date") if precedence is None else precedence,
    )
    block_bytes = when(col("original").isNull(), col("length")).otherwise(
        length("http_head")
    )
    plan_df = linked_df.select(
        col("file").alias("arc_file"),
        concat(lit(f"{output_dir}/"), "warc_name").alias("warc_file"),
        "position",
        block_bytes.alias("kept_bytes"),
        _build_warc_header(block_bytes).cast("binary").alias("header"),
    )
    partitioned_df = plan_df.repartition(
        get_parallelism(spark), "arc_file"
    ).sortWithinPartitions("arc_file", "position")
    written_df = partitioned_df.mapInArrow(
        _write_files, "arc_file string, warc_file string, records long"
    )
    return ConversionResult(
        checkpoint(written_df),
        arc_df.filter("problem IS NOT NULL").select("file", "problem"),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under a path or glob pattern, returning one row per record.

    Columns: `file`, `record_id`, `record_type`, `date`, `target_uri`, `refers_to`, `payload_digest`, the full
    `header` (see `header_field`), `http_head`, `payload` and `problem`. Values are never truncated. Corrupt data is
    reported the same way as in `read_arc`.
    """
    header = col("header")
    return scan_files(
        spark, path, _parse_records, "header string, http_head binary, payload binary"
    ).select(
        "file",
        header_field(header, "WARC-Record-ID").alias("record_id"),
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Date").try_cast("timestamp").alias("date"),
        header_field(header, "WARC-Target-URI").alias("target_uri"),
        header_field(header, "WARC-Refers-To").alias("refers_to"),
        header_field(header, "WARC-Payload-Digest").alias("payload_digest"),
        *("header", "http_head", "payload", "problem"),
    )


def header_field(header: Column, name: str) -> Column:
    """Extract the first value of a field from a WARC or HTTP header, or null if the field is missing."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(header.cast("string"), lit(pattern), 1), 0)


def _with_revisit_targets(
    records_df: DataFrame, min_bytes: int, precedence: Column
) -> DataFrame:
    """Add an `original` column with the record that each revisit refers to, or null for other records."""
    is_eligible = (length("http_head") > 0) & (
        col("length") - length("http_head") >= min_bytes
    )
    sort_key = struct(
        precedence.alias("precedence"),
        "file",
        "position",
        "record_id",
        "target_uri",
        "warc_date",
    )
    payloads_df = records_df.groupBy("payload_digest").agg(
        count("*").alias("count"), F.min(when(is_eligible, sort_key)).alias("first")
    )
    duplicates_df = checkpoint(payloads_df.filter("count > 1"))
    joined_df = salted_join(
        records_df, duplicates_df, "payload_digest", "left", sizes=duplicates_df
    )
    is_revisit = is_eligible & (col("first.record_id") != col("record_id"))
    return joined_df.withColumn("original", when(is_revisit, col("first")))


def _build_warc_header(block_bytes: Column) -> Column:
    """Build a record's WARC header, omitting null fields."""
    is_info = col("is_version_block")
    is_revisit = col("original").isNotNull()
    is_http = length("http_head") > 0
    is_response = is_http | col("url").startswith("dns:")
    record_type = (
        when(is_info, "warcinfo")
        .when(is_revisit, "revisit")
        .when(is_response, "response")
        .otherwise("resource")
    )
    media_type = regexp_substr("content_type", lit(r"^[\w.+-]+/[ -~]+$"))
    block_digest = when(is_revisit, sha2("http_head", 256)).otherwise(
        lower(F.hex("block_digest"))
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("warc_date"),
        "WARC-Filename": when(is_info, col("warc_name")),
        "WARC-Target-URI": when(~is_info, col("target_uri")),
        "WARC-IP-Address": when(
            ~is_info, regexp_substr("ip_address", lit(r"^(?![0.]+$)[\p{XDigit}.:]+$"))
        ),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.target_uri"),
        "WARC-Refers-To-Date": col("original.warc_date"),
        "WARC-Truncated": when(is_revisit, "length"),
        "WARC-Payload-Digest": when(
            ~is_info, concat(lit("sha256:"), lower(F.hex("payload_digest")))
        ),
        "WARC-Block-Digest": concat(lit("sha256:"), block_digest),
        "Content-Type": coalesce(
            when(is_http, "application/http; msgtype=response"),
            media_type,
            lit("application/octet-stream"),
        ),
        "Content-Length": block_bytes.cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _record_id(name: Column) -> Column:
    """Build a WARC record ID from the version 5 UUID of `name` in the URL namespace."""

    def format_uuid(digest: Column) -> Column:
        variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        groups = (
            digest.substr(1, 8),
            digest.substr(9, 4),
            digest.substr(14, 3),
            variant,
            digest.substr(18, 3),
        )
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups, digest.substr(21, 12)
        )

    return bind_once(
        sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))), format_uuid
    )


def _write_files(plans: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planned_records = (record for batch in plans for record in batch.to_pylist())
    for (arc_file, warc_file), records in groupby(
        planned_records, itemgetter("arc_file", "warc_file")
    ):
        with open_archive(arc_file) as stream:
            record_count = write_archive(warc_file, _copy_records(stream, records))
        yield pa.record_batch(
            {
                "arc_file": [arc_file],
                "warc_file": [warc_file],
                "records": [record_count],
            }
        )


def _copy_records(
    stream: BinaryIO, records: Iterable[dict]
) -> Iterator[Iterable[bytes]]:
    for record in records:
        stream.seek(record["position"])
        yield chain(
            [record["header"]], read_block(stream, record["kept_bytes"]), [b"\r\n\r\n"]
        )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Split a WARC stream into records using their Content-Length headers."""
    is_resyncing = False
    while header := stream.readline():
        if header.isspace():
            continue
        length_match = None
        if header.startswith(b"WARC/"):
            header += b"".join(takewhile(bytes.strip, iter(stream.readline, b"")))
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if length_match:
            block = b"".join(read_block(stream, int(length_match[1])))
            head = http_head(block)
            yield {
                "header": header.decode(errors="replace"),
                "http_head": head,
                "payload": block[len(head) :],
            }
        elif not is_resyncing:
            yield {"problem": f"No WARC header before byte {stream.tell()}"}
        is_resyncing = not length_match
