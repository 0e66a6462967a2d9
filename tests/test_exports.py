import csv
import io
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.jobs.cleaning import ingest_exports
from starsift.operators.panel import product_features
from starsift.plans.features import export_refusals, review_csv_ingest
from starsift.sources.exports import (
    EXPORT_SCHEMA,
    REQUIRED_HEADERS,
    parse_exports,
    read_reviews,
)
from starsift.sources.releases import latest
from tests.support import assert_same_rows, data_dir, settings

HEADER = "name,reviews.date,reviews.rating,reviews.text"
# Synthetic test data; some files are intentionally malformed.
FILES = {
    "plain.csv": f'{HEADER}\nLamp,2020-01-05,5," two\r\nlines, ""quoted"" \\"\n\n  \nFan,soon,five,7" wide\n#Mug\n',
    "shuffled.csv": '\n reviews.text ,x,"name",reviews.rating,reviews.date\r\n,x, Lamp ,4,2020-01-05T10:00:00+09:00',
    "overlong.csv": f'{HEADER}\r\nLamp,,,,\r\nLamp,,,"a,b",stray\r\n,,,\r\n"",,1,"{"long, " * 20_000}"\r\n',
    "lacking.csv": "name,reviews.date\nLamp,2020-01-05\n",
    "bare.csv": HEADER,
    "empty.csv": "",
    "late [start] 100%+.csv": f'\r\n \r\n{HEADER}\r\nMug,,2,"a\r\nb\nc"\r\n\r\nCup,2020-01-05\r\nJug,,3,plain\r\n',
    "junk.json": ",".join(f"key{i}" for i in range(1000)),
}


def parse(text: str | None, data_type: str):
    parsers = {
        "string": str,
        "int": int,
        "double": float,
        "boolean": lambda raw: {"true": True, "false": False}[raw.lower()],
        "timestamp": datetime.fromisoformat,
    }
    try:
        value = parsers[data_type](text) if text else None
    except (ValueError, KeyError):
        return None
    return (
        value.replace(tzinfo=value.tzinfo or UTC)
        if isinstance(value, datetime)
        else value
    )


def load_sample_exports():
    return (
        pq.read_table(f"{data_dir('sf0.01')}/review_exports.parquet")
        .to_pandas()
        .itertuples(index=False)
    )


def read_with_python(files, schema: pa.Schema) -> pa.Table:
    rows = []
    for file_name, text in files:
        records = [
            record
            for record in csv.reader(io.StringIO(text, newline=""))
            if ",".join(record).strip()
        ]
        header = [name.strip() for name in records[0]] if records else []
        for record in records[1:]:
            if set(REQUIRED_HEADERS) <= set(header) and len(record) <= len(header):
                fields = dict(zip(header, record))
                rows.append(
                    {"file_name": file_name}
                    | {
                        column: parse(fields.get(source), dtype)
                        for source, column, dtype in EXPORT_SCHEMA
                    }
                )
    return pa.Table.from_pylist(rows, schema)


def test_sample_exports_match_python_csv(spark):
    actual = review_csv_ingest(spark, data_dir("sf0.01")).toArrow()
    assert_same_rows(actual, read_with_python(load_sample_exports(), actual.schema))


def stored(files: dict[str, str], base_dir: Path, storage_format: str) -> str:
    """Write the exports as a directory of files or a Parquet archive and return the path."""
    if storage_format == "archive":
        pq.write_table(
            pa.table({"file_name": list(files), "csv_text": list(files.values())}),
            base_dir / "all.parquet",
        )
        return str(base_dir / "all.parquet")
    (base_dir / "exports").mkdir()
    for name, text in files.items():
        (base_dir / "exports" / name).write_bytes(text.encode())
    return str(base_dir / "exports")


@pytest.mark.parametrize("form", ["files", "archive"])
def test_ingest_parses_or_rejects_edge_case_files_and_is_idempotent(
    spark, tmp_path, output, form, stored_plans
):
    path = stored(FILES, tmp_path, form)
    for _ in range(2):
        ingest_exports(spark, path, output)

    release = latest(spark, output)
    actual = release.table("reviews").drop("row_no").toArrow()
    assert release.table("reviews").select("row_no").distinct().count() == 9
    assert actual.shape == (9, 25)
    assert_same_rows(actual, read_with_python(FILES.items(), actual.schema))
    assert sorted(release.table("refused_records").collect()) == [
        ("overlong.csv", 'Lamp,,,"a,b",stray', 5, 4),
        ("overlong.csv", "Lamp,,,,", 5, 4),
    ]
    assert dict(release.table("refused_files").collect()) == {
        "lacking.csv": ["reviews.rating", "reviews.text"],
        **dict.fromkeys(["empty.csv", "junk.json"], list(REQUIRED_HEADERS)),
    }
    assert "field_5" not in "".join(stored_plans)


def test_exports_larger_than_split_size_match_python_csv(spark, tmp_path):
    files = dict(load_sample_exports()) | {
        "large.csv": f"{HEADER}\n" + 'Lamp,2020-01-05,5,"two\nlines"\n' * 5_000
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 40_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = parse_exports(
            spark, stored(files, tmp_path, "files")
        ).reviews.toArrow()
    assert_same_rows(actual, read_with_python(files.items(), actual.schema))


def test_returns_no_reviews_when_all_files_are_rejected(spark, tmp_path):
    parsed = parse_exports(spark, stored({"empty.csv": ""}, tmp_path, "files"))
    assert [df.count() for df in parsed] == [0, 1, 0]


def test_reports_rejected_files_and_records_in_sample_exports(spark):
    expected = {}
    for name, text in load_sample_exports():
        header, *records = csv.reader(io.StringIO(text, newline=""))
        missing_headers = [
            required
            for required in REQUIRED_HEADERS
            if required not in map(str.strip, header)
        ]
        malformed_count = sum(len(record) > len(header) for record in records)
        if missing_headers or malformed_count:
            expected[name] = (
                (missing_headers, None) if missing_headers else (None, malformed_count)
            )
    assert {
        row[0]: row[1:] for row in export_refusals(spark, data_dir("sf0.01")).collect()
    } == expected


def test_read_reviews_accepts_single_csv_export(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        f'{HEADER}, brand \nLamp,2020-01-05,5,"so\nbright",First\nLamp,2020-01-08,1,dim,Second\n'
    )
    row = product_features(read_reviews(spark, str(export_path))).head()
    assert (
        row.total_reviews,
        row.avg_review_length_words,
        row.brand,
        row.review_period_days,
    ) == (2, 1.5, "First", 3)

    export_path.write_text(FILES["lacking.csv"])
    with pytest.raises(ValueError, match=r"reviews.rating .*reviews.text"):
        read_reviews(spark, str(export_path))
