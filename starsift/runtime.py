"""Spark session setup, checkpointing, and the size thresholds used to select execution strategies."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit whose default can be overridden by the Spark config `key`."""

    key: str
    default: int

    def of(self, frame: DataFrame) -> int:
        return int(frame.sparkSession.conf.get(self.key, str(self.default)))


# Maximum rows a single task sorts for a running total; larger tables are range-partitioned.
MAX_TASK_ROWS = ConfigurableLimit("spark.starsift.taskRows", 250_000)
# Maximum measured size of a broadcast lookup table; larger tables use a salted join.
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.starsift.broadcastBytes", 64 * 1024 * 1024
)
# Maximum one-hot levels initially given a covariance column; rarer levels stay in a table unless a model needs them.
MAX_DENSE_LEVELS = ConfigurableLimit("spark.starsift.denseLevels", 1_000)
# Maximum text model coefficients to broadcast during training; above this they stay in a table.
MAX_BROADCAST_COEFFICIENTS = ConfigurableLimit(
    "spark.starsift.broadcastCoefficients", 3_000_000
)


def build_session(
    master: str | None = None, settings: dict[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("starsift")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Clean up this application's unreferenced checkpoints so they do not accumulate in long-running streams.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Call-site capture makes every Column operation several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Folds and iterations generate identical code; these two settings let them reuse the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, where it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metric(
    frame: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `frame` and compute an aggregate metric (row count by default) in the same pass."""
    observation = Observation()
    metric = count("*") if metric is None else metric
    checkpointed_df = checkpoint(frame.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0


@contextmanager
def cached(stored: DataFrame) -> Iterator[DataFrame]:
    """Cache a checkpointed DataFrame for the duration of a block that reads it repeatedly."""
    if stored.is_cached:
        yield stored
        return
    try:
        yield stored.persist()
    finally:
        stored.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that is compute-intensive relative to its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them; otherwise return it unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() * 2 > num_cores
        else scan_df.repartition(num_cores)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
