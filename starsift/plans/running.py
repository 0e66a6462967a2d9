"""Run a job on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from starsift.runtime import make_scratch_path
from starsift.sources.tables import table_path

T = TypeVar("T")


def run_job(
    job: Callable[..., T],
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    **options,
) -> T:
    """Call `job` with the paths of the named tables and a unique output path."""
    input_paths = (table_path(data_dir, table_name) for table_name in table_names)
    return job(spark, *input_paths, make_scratch_path(spark, job.__name__), **options)
