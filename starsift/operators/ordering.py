"""Top-k, running totals and row indexing that never sort a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
)

from starsift.operators.joins import LookupTable
from starsift.runtime import MAX_TASK_ROWS, checkpoint, checkpoint_with_metric


def top_k_per_group(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `rank_col`.

    Spark applies the limit inside every task before the shuffle, so at most `k` rows per task and
    group reach the window, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def running_totals(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add `<weight>_upto`, the inclusive cumulative sum, and `<weight>_total`, the group total.

    Rows are counted first. If there are too many to sort in one task, they are range partitioned on
    the sort order; each partition's cumulative sum is offset by the total of the preceding partitions.
    """
    frame, row_count = checkpoint_with_metric(frame)
    max_task_rows = MAX_TASK_ROWS.of(frame)
    if row_count <= max_task_rows:
        return _windowed_totals(frame, by, order, weights)

    num_partitions = max(
        math.ceil(row_count / max_task_rows),
        2 * frame.sparkSession.sparkContext.defaultParallelism,
    )
    # Checkpoint the partition IDs so that a task retry cannot assign a row to a different range.
    partitioned = checkpoint(
        frame.repartitionByRange(num_partitions, *by, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = struct(*by, "_range").alias("_piece")
    range_sums = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = _windowed_totals(range_sums, by, ["_range"], weights).select(
        range_key,
        *(expr(f"{weight}_upto - {weight} AS {weight}_upto") for weight in weights),
        *(f"{weight}_total" for weight in weights),
    )
    window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{weight}_upto": col(f"{weight}_upto") + F.sum(weight).over(window)
        for weight in weights
    }
    return (
        partitioned.select("*", range_key)
        .join(offsets, "_piece")
        .withColumns(totals)
        .drop("_range", "_piece")
    )


def totals_in_many_groups(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` for mostly small groups. Those take one shuffle; only large groups are range partitioned."""
    frame, row_count = checkpoint_with_metric(frame)
    max_task_rows = MAX_TASK_ROWS.of(frame)
    if row_count <= max_task_rows:
        return _windowed_totals(frame, by, order, weights)

    large_groups = LookupTable(
        frame.groupBy(*by)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > max_task_rows),
        by,
    )
    if large_groups.table.isEmpty():
        return _windowed_totals(frame, by, order, weights)
    joined = large_groups.attach(frame)
    is_small = isnull("_size")
    small_group_totals = _windowed_totals(joined.filter(is_small), by, order, weights)
    return small_group_totals.unionByName(
        running_totals(joined.filter(~is_small), by, order, weights)
    ).drop("_size")


def with_row_index(frame: DataFrame, order: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order."""
    counted = running_totals(frame.withColumn("_one", lit(1)), [], order, ["_one"])
    return counted.withColumn(index_col, expr("_one_upto - 1")).drop(
        "_one", "_one_upto", "_one_total"
    )


def _windowed_totals(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    base_window = Window.partitionBy(*by).orderBy(*order)
    windows = {
        "upto": base_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": base_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return frame.withColumns(
        {
            f"{weight}_{suffix}": F.sum(weight).over(window)
            for suffix, window in windows.items()
            for weight in weights
        }
    )
