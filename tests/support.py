"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsift.runtime import MAX_BROADCAST_BYTES, MAX_TASK_ROWS

# Low thresholds force large-scale query plans even on tiny tables. Also sets a session time zone far from UTC.
LARGE_SCALE_CONF = {
    MAX_TASK_ROWS.key: 100,
    MAX_BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
TABLES = (
    "reviews",
    "recent_reviews",
    "review_exports",
    "labelled_texts",
    "scored_reference",
    "scored_current",
    "risk_scores",
    "stop_words",
)


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, data_path: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_path`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_path, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            _rows(table),
            key=lambda row: [_sort_key(row[name]) for name in sort_columns],
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute `df` and return the column names and number of rows written for each shuffle."""

    def iter_shuffles(node):
        if node.nodeName() == "Exchange":
            yield node.schema().fieldNames(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        children = node.children()
        for child in (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        ):
            yield from iter_shuffles(child)

    df.collect()
    return [
        (list(columns), row_count)
        for columns, row_count in iter_shuffles(
            df._jdf.queryExecution().executedPlan().executedPlan()
        )
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _rows(table: pa.Table) -> list[dict]:
    tz_naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(tz_naive_fields)).to_pylist()


def _sort_key(value: object) -> str:
    return repr(round(value, 6) + 0.0 if isinstance(value, float) else value)


def _close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right
