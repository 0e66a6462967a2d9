"""Read input tables from Parquet or CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from starsift.runtime import checkpoint
from starsift.sources.csv_records import read_csv

# Standard CSV: a header row, quotes escaped by doubling, multiline quoted fields, and no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz", ".csv.bz2"))


def read_table(
    spark: SparkSession, path: str, infer_types: bool = True, numbered: bool = False
) -> DataFrame:
    """Read CSV if the path has a CSV extension, otherwise Parquet. If `numbered` is set, add `row_no` when missing.

    Files in .csv and .csv.bz2 format are read in parallel at any size, but .csv.gz is not splittable; see `read_csv`.
    """
    try:
        if is_csv(path):
            return read_csv(spark, path, infer_types, "row_no" if numbered else None)
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Input does not exist: {path}") from error
        raise
    return with_row_numbers(df) if numbered else df


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add a non-consecutive `row_no` in scan order to a freshly read table, unless it already has one.

    Another scan could be partitioned differently, so the result is checkpointed. Store large tables
    with `row_no` to avoid that copy.
    """
    if "row_no" in df.columns:
        return df
    return checkpoint(df.select(monotonically_increasing_id().alias("row_no"), "*"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table `name` from `data_dir`, which contains one Parquet file or directory per table."""
    return read_table(spark, table_path(data_dir, name))
