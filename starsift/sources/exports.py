"""Read the shop's CSV review exports into a single typed DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)

from starsift.functions.coercion import cast_string
from starsift.functions.dates import iso_timestamp
from starsift.functions.expressions import column, constant
from starsift.operators.columns import require_columns
from starsift.operators.joins import join_lookup
from starsift.runtime import checkpoint, create_local_df, repartition_small_scan
from starsift.sources.csv_records import (
    parse_header_names,
    read_csv,
    read_records,
    parse_text_fields,
)
from starsift.sources.review_store import ReviewStore
from starsift.sources.tables import is_csv, read_table

# The declared export schema, as (CSV header, column name, data type).
EXPORT_SCHEMA = (
    ("id", "product_id", "string"),
    ("dateAdded", "date_added", "string"),
    ("dateUpdated", "date_updated", "string"),
    ("name", "product_name", "string"),
    ("asins", "asins", "string"),
    ("brand", "brand", "string"),
    ("categories", "categories", "string"),
    ("primaryCategories", "primary_category", "string"),
    ("imageURLs", "image_urls", "string"),
    ("keys", "product_keys", "string"),
    ("manufacturer", "manufacturer", "string"),
    ("manufacturerNumber", "manufacturer_number", "string"),
    ("reviews.date", "review_date", "timestamp"),
    ("reviews.dateSeen", "review_date_seen", "string"),
    ("reviews.didPurchase", "did_purchase", "boolean"),
    ("reviews.doRecommend", "do_recommend", "boolean"),
    ("reviews.id", "review_id", "string"),
    ("reviews.numHelpful", "num_helpful", "double"),
    ("reviews.rating", "review_rating", "int"),
    ("reviews.sourceURLs", "review_source_urls", "string"),
    ("reviews.text", "review_text", "string"),
    ("reviews.title", "review_title", "string"),
    ("reviews.username", "username", "string"),
    ("sourceURLs", "source_urls", "string"),
)
REQUIRED_HEADERS = ("name", "reviews.date", "reviews.rating", "reviews.text")

# These patterns only count fields and split archived files into records; Spark's CSV parser decodes the values.
# Possessive quantifiers keep matching linear regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_HEADER_PATTERN = rf"\A\uFEFF?(?:[ \t]*+\r?\n)*+{_RECORD_PATTERN}"


class ParsedExports(NamedTuple):
    reviews: DataFrame
    refused_files: DataFrame
    refused_records: DataFrame


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's input reviews from Parquet (as is), a review store, or CSV exports that share a header."""
    if is_csv(path):
        export_df = _apply_export_schema(
            read_table(spark, path, infer_types=False, numbered=True)
        )
        typed_df = export_df.withColumn("review_date", iso_timestamp("review_date"))
        missing_cols = {
            name: lit(None).cast(data_type)
            for _, name, data_type in EXPORT_SCHEMA
            if name not in export_df.columns
        }
        return typed_df.withColumns(missing_cols).select(
            "row_no", *(name for _, name, _ in EXPORT_SCHEMA)
        )
    store = ReviewStore(spark, path)
    return store.history() if store.exists() else read_table(spark, path, numbered=True)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports that share a header, without adding missing columns or parsing `review_date`.

    Declared columns are renamed and cast, and others remain strings. `row_no` is added unless the files have it.
    """
    return _apply_export_schema(read_csv(spark, path, numbered_as="row_no"))


def parse_exports(spark: SparkSession, path: str) -> ParsedExports:
    """Read exports whose headers differ in order and content, matching columns by name.

    `path` points to CSV files of any size or, if it ends in .parquet, an archive of `file_name` and `csv_text`.
    Files missing a required column and records with more fields than their header are rejected and
    reported. Missing columns, missing trailing fields, empty fields and unparseable values are null.
    Each record is parsed using its own header's field count, and rejected files are not parsed at all.
    """
    is_archive = path.rstrip("/").endswith(".parquet")
    headers, records = (
        _read_archive_records(repartition_small_scan(read_table(spark, path)))
        if is_archive
        else _read_file_records(spark, path)
    )
    records = _with_parsed_fields(records, headers)
    declared_headers = [header for header, _, _ in EXPORT_SCHEMA]
    typed_cols = _build_typed_columns(
        lambda header: expr(f"get(fields, places[{declared_headers.index(header)}])")
    )
    return ParsedExports(
        records.filter("field_count <= header_count").select("file_name", *typed_cols),
        headers.filter("NOT is_accepted").select("file_name", "missing_columns"),
        records.filter("field_count > header_count").select(
            "file_name", "record", "field_count", "header_count"
        ),
    )


def _apply_export_schema(raw_df: DataFrame) -> DataFrame:
    require_columns(REQUIRED_HEADERS, export=raw_df)
    column_specs = {
        header: (name, data_type) for header, name, data_type in EXPORT_SCHEMA
    }
    column_specs |= {
        "row_no": ("row_no", "bigint"),
        "reviews.date": ("review_date", "string"),
    }
    fields = (
        (header, *column_specs.get(header, (header, "string")))
        for header in raw_df.columns
    )
    return raw_df.select(
        *(
            cast_string(column(header), data_type).alias(name)
            for header, name, data_type in fields
        )
    )


def _read_archive_records(archive_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the header metadata of all archived files and the raw records of the accepted ones."""
    files_df = _with_header_metadata(
        archive_df.withColumn(
            "header_line", regexp_extract("csv_text", _HEADER_PATTERN, 1)
        )
    )
    body = when(
        col("is_accepted"), regexp_extract("csv_text", f"{_HEADER_PATTERN}((?s).*)", 2)
    )
    records = (
        files_df.select("file_name", "header_count", "places", body.alias("body"))
        .withColumn(
            "record", explode_outer(regexp_extract_all("body", lit(_RECORD_PATTERN)))
        )
        .filter(col("record").rlike(r"[^ \t]"))
    )
    return checkpoint(files_df.drop("csv_text")), records


def _read_file_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Like `_read_archive_records`, but for CSV files of any size."""
    raw_headers, records = (
        df.withColumn("file", _normalize_file_url("file"))
        for df in read_records(spark, path)
    )
    # Zero-byte files appear in the file listing but not in a scan.
    listing = create_local_df(
        spark, [(url,) for url in spark.read.text(path).inputFiles()], "url string"
    )
    file_name = url_decode(
        replace(substring_index("url", "/", -1), lit("+"), lit("%2B"))
    )
    files_df = listing.select(
        _normalize_file_url("url"), file_name.alias("file_name")
    ).join(raw_headers, "file", "left")
    headers = checkpoint(
        _with_header_metadata(
            files_df.withColumn("header_line", coalesce("record", lit("")))
        )
    )
    accepted_files = headers.filter("is_accepted").select(
        "file", "file_name", "header_count", "places"
    )
    return headers, join_lookup(records, accepted_files, ["file"]).dropna(
        subset="file_name"
    )


def _with_parsed_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each record's `field_count`, and its `fields` parsed using its own header's field count."""
    widths = sorted(
        width
        for (width,) in headers.filter("is_accepted")
        .select("header_count")
        .distinct()
        .collect()
    )
    fields_by_width = (
        when(col("header_count") == width, parse_text_fields("record", width))
        for width in widths or [1]
    )
    return records.withColumns(
        {
            "field_count": _count_fields(col("record")),
            "fields": coalesce(*fields_by_width),
        }
    )


def _with_header_metadata(files_df: DataFrame) -> DataFrame:
    """Parse `header_line` into column names, their count, missing required columns and declared column indexes."""
    declared_headers = constant(
        [header for header, _, _ in EXPORT_SCHEMA], "array<string>"
    )
    missing_headers = array_except(
        constant(list(REQUIRED_HEADERS), "array<string>"), "header"
    )
    return files_df.withColumn(
        "header", parse_header_names(col("header_line"))
    ).withColumns(
        {
            "header_count": size("header"),
            "missing_columns": missing_headers,
            "is_accepted": size(missing_headers) == 0,
            "places": transform(
                declared_headers,
                lambda header: array_position("header", header).cast("int") - 1,
            ),
        }
    )


def _normalize_file_url(url: str) -> Column:
    """Collapse the slashes after the URL scheme, which differ between file listings and scans."""
    return regexp_replace(url, ":/+", ":/").alias("file")


def _build_typed_columns(get_raw_column: Callable[[str], Column]) -> list[Column]:
    return [
        cast_string(get_raw_column(header), data_type).alias(name)
        for header, name, data_type in EXPORT_SCHEMA
    ]


def _count_fields(line: Column) -> Column:
    return regexp_count(concat(lit(","), line), lit(f",{_FIELD_PATTERN}"))
