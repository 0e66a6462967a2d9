"""Schema and data quality comparison between reference and current data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starsift.operators.columns import SIDES, numeric_columns
from starsift.operators.distributions import with_cumulative_counts, summary_statistics
from starsift.runtime import create_local_df


def schema_status(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per side and column, stating whether the other side has the column and whether the types match."""
    rows = []
    for side, frame, other_frame in zip(
        SIDES, (reference, current), (current, reference)
    ):
        other_dtypes = dict(other_frame.dtypes)
        numeric_names = numeric_columns(frame)
        for name, dtype in frame.dtypes:
            if name not in other_dtypes:
                status = f"{side}_only"
            else:
                status = "same" if other_dtypes[name] == dtype else "type_changed"
            rows.append((side, name, status, name in numeric_names))
    schema = "side string, column_name string, schema_status string, is_number boolean"
    return create_local_df(reference.sparkSession, rows, schema)


def quality_summary(counts: DataFrame, status: DataFrame) -> DataFrame:
    """Return null and distinct counts per side and column, plus min, mean, median, max and stddev for numeric columns.

    All statistics are derived from the `truncated_category_counts` of all columns, so the data is not rescanned.
    """
    keys = ["side", "column_name"]
    stack_args = ", ".join(f"'{side}', {side}_count, {side}_nulls" for side in SIDES)
    unpivoted = counts.selectExpr(
        "column_name", "category", f"stack(2, {stack_args}) AS (side, rows, nulls)"
    )
    column_stats = unpivoted.groupBy(*keys).agg(
        expr("sum(rows) AS row_count"),
        expr("sum(nulls) AS null_count"),
        expr("count_if(rows > nulls) AS distinct_count"),
    )
    numeric_counts = unpivoted.filter("rows > nulls").join(
        broadcast(status.filter("is_number")), keys, "left_semi"
    )
    value_counts = numeric_counts.selectExpr(
        "side",
        "column_name AS variable",
        "try_cast(category AS double) AS value",
        "rows",
    )
    numeric_stats = summary_statistics(
        with_cumulative_counts(value_counts.withColumn("n", col("rows")), ["side"]),
        ["side"],
        median=0.5,
    )
    numeric_stats = numeric_stats.selectExpr(
        "side",
        "variable AS column_name",
        "minimum",
        "mean",
        "median",
        "maximum",
        "stddev",
    )
    summary = (
        status.drop("is_number").join(broadcast(column_stats), keys, "left").fillna(0)
    )
    return summary.join(broadcast(numeric_stats), keys, "left")
