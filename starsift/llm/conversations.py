"""Separate conversations that fit in one row from those that must be split. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, spark_partition_id

from starsift.operators.joins import LookupTable
from starsift.operators.ordering import running_totals

MAX_TURNS_PER_PART = 1024


def split_by_length(
    df: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of conversations with at most `max_turns` turns, and the remaining rows (None if empty)."""
    turn_counts = df.groupBy("conv_id").agg(count("*").alias("_turns"))
    long_conversations = LookupTable(
        turn_counts.filter(col("_turns") > max_turns), ["conv_id"]
    )
    if long_conversations.table.isEmpty():
        return df, None
    joined_df = long_conversations.attach(df)
    return joined_df.filter("_turns IS NULL").drop("_turns"), joined_df.filter(
        "_turns IS NOT NULL"
    ).drop("_turns")


def with_group_index(
    df: DataFrame, group_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Add `place`, a zero-based row number within groups of any size. Tied rows are also distributed across tasks."""
    prepared_df = df.withColumns({"_partition": spark_partition_id(), "_rows": lit(1)})
    totals_df = running_totals(
        prepared_df, group_columns, [*order_columns, "_partition"], ["_rows"]
    )
    return totals_df.withColumn("place", col("_rows_upto") - 1).drop(
        "_partition", "_rows", "_rows_upto", "_rows_total"
    )
