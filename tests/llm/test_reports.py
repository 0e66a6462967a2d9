"""All pages and documents in this module are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, substring_index

from starsift.llm.reports import (
    CAPTURE_REPORT_SQL,
    build_capture_report,
    build_fingerprint_report,
    with_next_text,
)
from starsift.llm.warc import convert_arc, header_field, read_warc
from starsift.runtime import create_local_df
from tests.llm.corpus import jaccard, shingles, run_duckdb_query, words
from tests.support import assert_same_rows, get_physical_plan


def test_conversion_preserves_captures_with_long_url_or_http_header(spark, tmp_path):
    pages = [(1, "same " * 30), (2, "same " * 30), (3, "small"), (4, "small"), (5, "")]
    long_url = "http://a.example/" + "u" * (2 << 20)
    long_header = "Set-Cookie: " + "c" * (2 << 20) + "\r\n"
    with open(tmp_path / "pages.arc", "w", newline="") as archive:
        for page_id, html in pages:
            block = f"HTTP/1.1 200 OK\r\n{long_header * (page_id == 2)}X-Page-Id: {page_id}\r\n\r\n{html}"
            url = long_url if page_id == 1 else "http://a.example/"
            archive.write(
                f"{url} 192.0.2.1 20080430204825 text/html {len(block)}\n{block}\n"
            )
    assert convert_arc(
        spark, str(tmp_path / "pages.arc"), str(tmp_path / "warc")
    ).problems.isEmpty()

    records_df = read_warc(spark, str(tmp_path / "warc"))
    assert records_df.where(col("target_uri") == long_url).count() == 1
    create_local_df(spark, pages, "page_id long, html string").toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    report_df = build_capture_report(
        records_df, header_field(col("http_head"), "X-Page-Id").cast("long")
    )
    assert_same_rows(
        report_df, run_duckdb_query(CAPTURE_REPORT_SQL, str(tmp_path), "pages")
    )


def test_fingerprint_similarities_approximate_exact_jaccard(spark):
    passage = words(random.Random(6), 4000)
    texts = [
        None,
        "",
        *(" ".join(passage[20 * n : 20 * n + 30 + 25 * n]) for n in range(60)),
    ]
    paired_df = with_next_text(
        create_local_df(spark, enumerate(texts), "doc_id long, text string")
    )
    report_df = build_fingerprint_report(
        paired_df.withColumn("edited_text", substring_index("text", " ", 25))
    )
    assert len(re.findall(r"Exchange \w+\(.*_range", get_physical_plan(report_df))) == 1
    report_rows = sorted(report_df.collect())
    for row, text in zip(report_rows, texts, strict=True):
        text_shingles = shingles(text)
        edited_shingles = shingles(" ".join((text or "").split()[:25]))
        tolerance = 1e-9 if len(text_shingles) < 100 else 0.15
        assert row.near_next == pytest.approx(
            jaccard(text_shingles, shingles(texts[row.doc_id - 1])), abs=tolerance
        )
        assert row.near_edited == pytest.approx(
            jaccard(text_shingles, edited_shingles), abs=tolerance
        )
