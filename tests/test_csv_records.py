"""Tests for the CSV reader. All input files are synthetic, and some are intentionally malformed."""

import bz2
import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.sources import csv_records
from starsift.sources.csv_records import read_csv
from starsift.sources.tables import read_table
from tests.support import get_physical_plan, settings

CSV_FRAGMENTS = [
    "a",
    "é😀",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "id,text,note\n",
    '7,"x",y\n',
    "#",
]


def generate_edge_case_csv(rng: random.Random, num_records: int) -> str:
    def generate_field() -> str:
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 3, 9])))
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 3 + ['7" wide', " plain ", ""]
        )

    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    return "id,text,note\n" + "".join(
        f"{n},{generate_field()},{generate_field()}{rng.choice(line_endings)}"
        for n in range(num_records)
    )


def parse_with_python_csv(text: str) -> list[tuple]:
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [tuple(field or None for field in record) for record in records]


def make_split_size_conf(split_bytes: int) -> dict:
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }


@pytest.mark.parametrize("edge_bytes", [csv_records.EDGE_BYTES, 30])
def test_parallel_read_of_single_file_matches_python_csv(
    spark, tmp_path, monkeypatch, edge_bytes
):
    monkeypatch.setattr(csv_records, "EDGE_BYTES", edge_bytes)
    multi_split_field = '"' + "1,looks,like a record\n" * 300 + '"'
    text = (
        generate_edge_case_csv(random.Random(1), 600)
        + f'600,{multi_split_field},{"x" * 5000}\n601,last,"no line end"'
    )
    (tmp_path / "one.csv").write_bytes(f"\ufeff{text}".encode())
    with settings(spark, make_split_size_conf(1500)):
        df = read_csv(spark, str(tmp_path / "one.csv"), numbered_as="row_no")
    assert "Exchange hashpartitioning" not in get_physical_plan(df)
    rows = sorted(df.withColumn("task", spark_partition_id()).collect())
    assert [row[1:4] for row in rows] == parse_with_python_csv(text)
    assert [row.row_no for row in rows] == list(range(2, 604))
    assert len({row.task for row in rows}) > 10


def test_bzip2_file_is_splittable_when_blocks_end_inside_quotes(spark, tmp_path):
    text = generate_edge_case_csv(random.Random(3), 30_000)
    path = tmp_path / "one.csv.bz2"
    path.write_bytes(bz2.compress(text.encode(), compresslevel=1))
    with settings(spark, make_split_size_conf(path.stat().st_size // 20)):
        df = read_table(spark, str(path), infer_types=False, numbered=True)
    rows = sorted(df.withColumn("task", spark_partition_id()).collect())
    assert [row[1:4] for row in rows] == parse_with_python_csv(text)
    assert len({row.task for row in rows}) > 5


def test_records_are_independent_of_split_and_batch_boundaries():
    rng = random.Random(2)
    for _ in range(150):
        text = generate_edge_case_csv(rng, 12)
        lines, in_quotes, record_offset, fragments_by_record = (
            text.split("\n")[:-1],
            False,
            0,
            {},
        )
        while lines:
            assembler = csv_records._RecordAssembler(in_quotes)
            assembled = []
            for batch_size in (rng.randint(1, 7) for _ in range(rng.randint(1, 4))):
                batch = pa.array(lines[:batch_size], pa.string())
                lines = lines[batch_size:]
                if len(batch):
                    record_numbers, texts = assembler.add(
                        batch, csv_records._compute_quote_transitions(batch)
                    )
                    assembled += zip(record_numbers.tolist(), texts.to_pylist())
            split_summary = assembler.outline()
            for record_number, fragment in sorted(assembled + split_summary["edges"]):
                fragments_by_record.setdefault(
                    record_offset + record_number, []
                ).append(fragment)
            in_quotes = split_summary["ends_quoted"]
            record_offset = record_offset + split_summary["records"]
        assert list(fragments_by_record) == list(range(1, 14))
        records = [
            parse_with_python_csv("header\n" + "\n".join(fragments))
            for fragments in fragments_by_record.values()
        ]
        assert records[1:] == [[record] for record in parse_with_python_csv(text)]


def test_infers_schema_across_plain_and_gzipped_files(spark, tmp_path):
    input_dir = tmp_path / "table.csv"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text('\n n ,"two\nlines",flag\n1,"x\ny",true\n2\n')
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(b'n,"two\nlines", flag\r\n2.5,,false,surplus\r\n')
    )
    df = read_table(spark, str(input_dir), numbered=True)
    assert df.dtypes == [
        ("row_no", "bigint"),
        ("n", "double"),
        ("two\nlines", "string"),
        ("flag", "boolean"),
    ]
    assert [row[1:] for row in sorted(df.collect())] == [
        (1, "x\ny", True),
        (2, None, None),
        (2.5, None, False),
    ]

    (input_dir / "c.csv").write_text("other,header\n")
    assert read_table(spark, str(input_dir / "c.csv")).collect() == []
    with pytest.raises(ValueError, match="share one header.*c.csv"):
        read_table(spark, str(input_dir))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(input_dir / "absent.csv"))
