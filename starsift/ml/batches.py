"""Aggregate linear algebra statistics over a DataFrame by summing Arrow batches on the executors."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from starsift.runtime import get_parallelism

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Maximum total size of the partial sums merged by a single task or the driver.
MERGE_BYTES = 256 * 1024 * 1024

_PARTIAL_SUM_SCHEMA = StructType().add("mask", BinaryType()).add("values", BinaryType())

AccumulateFn = Callable[[pa.RecordBatch, np.ndarray], None]


def sum_batches(
    df: DataFrame,
    size: int,
    accumulate: AccumulateFn,
    merge_bytes: int = MERGE_BYTES,
    num_partitions: int | None = None,
) -> np.ndarray:
    """Sum all batches into a vector of `size` doubles in a single pass, calling `accumulate` on each batch.

    Each task returns one partial sum. These are tree-aggregated until few enough remain to collect. Passing the
    DataFrame's `num_partitions` skips the coalesce, so each partition is read on the executor that caches it.
    """
    num_tasks = num_partitions or get_parallelism(df.sparkSession)
    fan_in = max(2, merge_bytes // (8 * size))
    partials_df = _sum_per_task(
        df if num_partitions else df.coalesce(num_tasks), size, accumulate
    )
    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        partials_df = _sum_per_task(
            partials_df.repartition(num_tasks), size, _add_partials
        )
    total = np.zeros(size)
    for batch in partials_df.toArrow().to_batches():
        _add_partials(batch, total)
    return total


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to bytes, which Spark passes to Python in one copy (lists go element by element)."""
    return b"".join([batch.schema.serialize(), batch.serialize()])


def deserialize_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a value produced by `serialize_batch`."""
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def arrays_to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length, null-free arrays to a matrix."""
    values = arrays.flatten().to_numpy()
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def matrix_to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column of arrays, one per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def _sum_per_task(df: DataFrame, size: int, accumulate: AccumulateFn) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            accumulate(batch, total)
        # Each task sees only a few of the terms or categories, so send only the non-zero entries.
        is_nonzero = total != 0
        yield pa.RecordBatch.from_pydict(
            {
                "mask": [np.packbits(is_nonzero).tobytes()],
                "values": [total[is_nonzero].tobytes()],
            }
        )

    return df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)


def _add_partials(batch: pa.RecordBatch, total: np.ndarray) -> None:
    for mask, values in zip(batch["mask"], batch["values"]):
        is_nonzero = np.unpackbits(np.frombuffer(mask.as_buffer(), np.uint8)).view(bool)
        total[np.flatnonzero(is_nonzero)] += np.frombuffer(values.as_buffer())
