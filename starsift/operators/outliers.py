"""IQR and z-score outlier detection, and winsorization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    lit,
    size,
    try_divide,
    when,
)

from starsift.functions.expressions import column
from starsift.operators.columns import filter_without_pushdown
from starsift.operators.distributions import distribution, quantile, summary_statistics
from starsift.runtime import checkpoint

IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3


def outlier_limits(value_counts: DataFrame) -> DataFrame:
    """Compute the quartiles, IQR fences, mean and population standard deviation for each variable of a `distribution`."""
    limits = summary_statistics(value_counts, q1=0.25, q3=0.75).selectExpr(
        "variable",
        "q1",
        "q3",
        "q3 - q1 AS iqr",
        f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS lower_fence",
        f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS upper_fence",
        "mean",
        "population_stddev AS stddev",
    )
    return checkpoint(limits)


def iqr_summary(value_counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the count, percentage, min and max of each variable's values strictly outside the IQR fences."""
    is_outlier = _is_iqr_outlier(col("value"), col("lower_fence"), col("upper_fence"))
    return _summarize_outliers(value_counts, limits.drop("mean", "stddev"), is_outlier)


def zscore_summary(value_counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the count, percentage, min and max of each variable's values with an absolute population z-score above 3."""
    is_outlier = _is_zscore_outlier(col("value"), col("mean"), col("stddev"))
    return _summarize_outliers(
        value_counts, limits.select("variable", "mean", "stddev"), is_outlier
    )


def with_outlier_flags(frame: DataFrame, limits: DataFrame) -> DataFrame:
    """Add alphabetically sorted arrays of each row's IQR and z-score outlier variables. Nulls are never outliers."""
    iqr_flags, zscore_flags = [], []
    for limit in sorted(limits.collect(), key=lambda row: row.variable):
        name = limit.variable
        value = column(limit.variable)
        iqr_flags.append(
            when(
                _is_iqr_outlier(value, lit(limit.lower_fence), lit(limit.upper_fence)),
                name,
            )
        )
        zscore_flags.append(
            when(_is_zscore_outlier(value, lit(limit.mean), lit(limit.stddev)), name)
        )
    flagged = frame.withColumns(
        {
            "iqr_variables": array_compact(array(*iqr_flags)),
            "zscore_variables": array_compact(array(*zscore_flags)),
        }
    )
    return flagged.withColumn("has_iqr_outlier", size("iqr_variables") > 0)


def filter_up_to_quantile(
    frame: DataFrame, column_name: str, probability: float = 0.95
) -> DataFrame:
    """Keep the rows whose value is at or below the given quantile of the column."""
    (cutoff,) = distribution(frame, [column_name]).agg(quantile(probability)).head()
    return filter_without_pushdown(frame, column(column_name) <= lit(cutoff))


def winsorize(
    frame: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Add `<column>_winsorized`: the value clipped to the column's `lower` and `upper` quantiles. Nulls are preserved."""
    bounds = summary_statistics(
        distribution(frame, columns), low=lower, high=upper
    ).select("variable", "low", "high")
    bounds = {name: (lit(low), lit(high)) for name, low, high in bounds.collect()}
    clipped = {}
    for name in columns:
        value, (low, high) = column(name).cast("double"), bounds[name]
        clipped[f"{name}_winsorized"] = (
            when(value < low, low).when(value > high, high).otherwise(value)
        )
    return frame.withColumns(clipped)


def _is_iqr_outlier(value: Column, lower: Column, upper: Column) -> Column:
    return (value < lower) | (value > upper)


def _is_zscore_outlier(value: Column, mean: Column, stddev: Column) -> Column:
    return F.abs(value - mean) > ZSCORE_THRESHOLD * stddev


def _summarize_outliers(
    value_counts: DataFrame, limits: DataFrame, is_outlier: Column
) -> DataFrame:
    joined = value_counts.select("variable", "value", "n").join(
        broadcast(limits), "variable"
    )
    outlier_value = when(is_outlier, col("value"))
    outlier_count = F.sum(when(is_outlier, col("n")).otherwise(0))
    return joined.groupBy(*limits.columns).agg(
        outlier_count.alias("outlier_count"),
        try_divide(100 * outlier_count, F.sum("n")).alias("outlier_pct"),
        F.min(outlier_value).alias("min_outlier"),
        F.max(outlier_value).alias("max_outlier"),
    )
