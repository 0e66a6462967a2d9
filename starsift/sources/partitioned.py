"""Write Parquet tables partitioned by column values, so that filters on those columns can prune partitions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import StructType


class PartitionedOutput(NamedTuple):
    """A DataFrame to be written partitioned by the `by` columns. Null values get their own partition.

    Rows are first rebalanced on the partition columns, and adaptive query execution splits skewed partitions into
    evenly sized tasks: a rare value gets one file instead of one per task, and a hot value is written by many tasks.
    Even mostly sorted input needs this, since a few late-arriving rows would make every task write to every partition.
    """

    rows: DataFrame
    by: Sequence[str]

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    def write(
        self, path: str, mode: str = "error", measures: Sequence[Column] = ()
    ) -> list[Any]:
        """Write the rows and return the observed values of the aggregate expressions in `measures`.

        Metrics are collected after the shuffle, where Spark counts each task once even if it is retried.
        """
        rebalanced_df = self.rows.hint("rebalance", *self.by)
        observation = Observation()
        if measures:
            rebalanced_df = rebalanced_df.observe(observation, *measures)
        rebalanced_df.write.parquet(path, mode, partitionBy=list(self.by))
        return list(observation.get.values()) if measures else []
