"""Constant-memory folds for inherently sequential computations over groups of any size.

Callers first pre-aggregate each group in parallel into chunks of many rows. Only those chunks are streamed in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_CHUNK = 1024


def fold_groups(
    chunks_df: DataFrame,
    order_by: Column | str,
    fold: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each `group`'s rows through `fold` in order. Return `group` and the yielded columns in `output_ddl`."""
    schema = StructType([chunks_df.schema["group"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("group")
        )
        results = (
            {"group": group, **result}
            for group, rows in groups
            for result in fold(rows)
        )
        while output_rows := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        chunks_df.repartition("group")
        .sortWithinPartitions("group", order_by)
        .mapInArrow(fold_partition, schema)
    )


def sha256_by_group(chunks_df: DataFrame, order_by: str, separator: str) -> DataFrame:
    """Return the hex `sha256` of each `group`'s `piece` values, joined in order by `separator`. Nulls are skipped."""

    def hash_group(rows: Iterator[dict]) -> Iterator[dict]:
        hasher, prefix = hashlib.sha256(), ""
        for chunk in (row["piece"] for row in rows if row["piece"] is not None):
            hasher.update((prefix + chunk).encode())
            prefix = separator
        yield {"sha256": hasher.hexdigest()}

    return fold_groups(
        chunks_df.select("group", order_by, "piece"),
        order_by,
        hash_group,
        "sha256 string",
    )
