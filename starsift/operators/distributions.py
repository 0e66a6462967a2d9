"""Exact statistics of numeric columns, computed from value counts.

Rows are first aggregated to one per distinct value. Spark does this map-side, before the shuffle,
so frequent values cause no data skew. Running totals over those counts then locate any quantile
without loading a column's values into a single task, as the built-in exact `percentile` does.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from starsift.functions.grades import kurtosis_label, skew_label
from starsift.operators.columns import stack_numbers, with_placeholder_rows
from starsift.operators.ordering import running_totals
from starsift.runtime import checkpoint

SUMMARY_PERCENTS = (25, 50, 75, 90, 95)


def value_counts(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, `variable` and `value`. `rows` includes nulls, while `n` excludes them."""
    long_df = stack_numbers(frame, columns, by)
    return long_df.groupBy(*by, "variable", "value").agg(
        count("value").alias("n"), count("*").alias("rows")
    )


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the running count `n_upto`, the total `n_total` and the group `mean` to value counts."""
    weighted = counts.withColumn("mass", expr("coalesce(value * n, 0D)"))
    totals = running_totals(weighted, [*by, "variable"], ["value"], ["n", "mass"])
    # Use the value itself as the mean of a constant column, so its deviations are exactly 0.
    mean = expr(
        "CASE WHEN n = n_total THEN value WHEN n > 0 THEN mass_total / n_total END"
    )
    return totals.withColumn("mean", mean).drop("mass", "mass_upto", "mass_total")


def distribution(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return cumulative value counts, with at least one row per column even if the input is empty."""
    return with_cumulative_counts(
        with_placeholder_rows(value_counts(frame, columns), "variable", columns).fillna(
            0, ["n", "rows"]
        )
    )


def quantile(probability: float, weight_col: str = "n") -> Column:
    """Aggregate cumulative counts into the linearly interpolated quantile.

    The position `(count - 1) * probability` uses integer arithmetic, so a quantile that falls on an
    observed value equals it exactly. Bin edges and outlier fences depend on this.
    """
    numerator, denominator = (
        Fraction(probability).limit_denominator(10_000).as_integer_ratio()
    )
    position = f"({weight_col}_total - 1) * {numerator}"
    lower = f"min(if({weight_col} > 0 AND {weight_col}_upto * {denominator} > {position}, value, NULL))"
    upper = f"min(if({weight_col} > 0 AND ({weight_col}_upto - 1) * {denominator} >= {position}, value, NULL))"
    return expr(
        f"{lower} + ({upper} - {lower}) * max({position} % {denominator}) / {denominator}"
    )


def summary_statistics(
    values: DataFrame, by: Sequence[str] = (), **quantiles: float
) -> DataFrame:
    """Compute summary statistics and the named quantiles per group and variable from cumulative counts.

    Skewness and kurtosis are the bias-corrected sample versions. Undefined statistics are null.
    """
    aggregated = values.groupBy(*by, "variable").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(n) AS value_count"),
        expr("count(value) AS distinct_count"),
        expr("max(mean) AS mean"),
        expr("min(struct(-n, value)).value AS mode"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        *(
            expr(f"try_divide(sum(n * pow(value - mean, {power})), sum(n)) AS m{power}")
            for power in (2, 3, 4)
        ),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
    )
    stats = aggregated.withColumn("k", expr("double(value_count)")).selectExpr(
        "*",
        "m2 AS population_variance",
        "sqrt(m2) AS population_stddev",
        "if(k < 2, NULL, sqrt(m2 * k / (k - 1))) AS stddev",
        """CASE WHEN k < 3 THEN NULL WHEN m2 = 0 THEN 0D
           ELSE m3 / pow(m2, 1.5D) * sqrt(k * (k - 1)) / (k - 2) END AS skewness""",
        """CASE WHEN k < 4 THEN NULL WHEN m2 = 0 THEN 0D
           ELSE ((k + 1) * (m4 / (m2 * m2) - 3) + 6) * (k - 1) / ((k - 2) * (k - 3)) END AS kurtosis""",
    )
    return stats.drop("k", "m2", "m3", "m4")


def numeric_summary(values: DataFrame) -> DataFrame:
    """Summarise each variable of a `distribution`: central tendency, spread, percentiles, skewness and kurtosis."""
    percentiles = {f"p{percent}": percent / 100 for percent in SUMMARY_PERCENTS}
    return summary_statistics(values, **percentiles).select(
        "variable",
        "value_count",
        "distinct_count",
        "mean",
        "mode",
        "minimum",
        *percentiles,
        "maximum",
        "stddev",
        "skewness",
        "kurtosis",
        skew_label(col("skewness")).alias("skew_label"),
        kurtosis_label(col("kurtosis")).alias("kurtosis_label"),
    )


def summary_by_class(
    frame: DataFrame, columns: Sequence[str], target: str, classes: Sequence[str]
) -> DataFrame:
    """Return summary statistics per class and variable, including classes with no rows."""
    counts = value_counts(frame.filter(col(target).isin(*classes)), columns, [target])
    placeholders = with_placeholder_rows(counts.limit(0), "variable", columns).fillna(
        0, ["n", "rows"]
    )
    padded = counts.unionByName(
        placeholders.withColumn(target, explode(lit(list(classes))))
    )
    summary = summary_statistics(
        with_cumulative_counts(padded, [target]), [target], median=0.5
    )
    return summary.select(
        target,
        "variable",
        "value_count",
        "mean",
        "median",
        "stddev",
        "minimum",
        "maximum",
    )


def means_by_class(frame: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute the `mean` of each `variable` per class in a single aggregation."""
    return (
        stack_numbers(frame, columns, [target])
        .groupBy(target, "variable")
        .agg(avg("value").alias("mean"))
    )


def trimmed_box_plot_stats(
    frame: DataFrame, columns: Sequence[str], target: str, cutoff_quantile: float = 0.95
) -> DataFrame:
    """Compute box plot statistics per class, excluding values above each variable's overall `cutoff_quantile`."""
    counts = checkpoint(value_counts(frame, columns, [target]))
    overall = with_cumulative_counts(
        counts.groupBy("variable", "value").agg(F.sum("n").alias("n"))
    )
    cutoff_per_variable = checkpoint(
        overall.groupBy("variable").agg(quantile(cutoff_quantile).alias("cutoff"))
    )
    trimmed = (
        counts.join(broadcast(cutoff_per_variable), "variable")
        .filter("value <= cutoff")
        .dropna(subset=target)
    )
    stats = summary_statistics(
        with_cumulative_counts(trimmed, [target]),
        [target, "cutoff"],
        q1=0.25,
        median=0.5,
        q3=0.75,
    )
    return stats.select(
        "variable",
        target,
        "cutoff",
        "value_count",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )


def histograms(
    frame: DataFrame, columns: Sequence[str], bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and densities over equal-width bins shared by all groups. Each group's density integrates to 1."""
    counts = checkpoint(value_counts(frame, columns, by).filter("n > 0"))
    range_per_variable = counts.groupBy("variable").agg(
        expr("min(value) AS low"), expr("max(value) - min(value) AS span")
    )
    binned = (
        counts.join(broadcast(range_per_variable), "variable")
        .withColumn(
            "bin_no",
            expr(
                f"if(span = 0, 0, int(least({bins - 1}, floor({bins} * (value - low) / span))))"
            ),
        )
        .groupBy("variable", *by, "low", "span", "bin_no")
        .agg(F.sum("n").alias("review_count"))
    )
    group_total = (
        f"sum(review_count) OVER (PARTITION BY {', '.join(['variable', *by])})"
    )
    return binned.selectExpr(
        "variable",
        *by,
        "bin_no",
        f"low + bin_no * span / {bins} AS lower_edge",
        f"low + (bin_no + 1) * span / {bins} AS upper_edge",
        "review_count",
        f"try_divide(review_count, span / {bins}) / {group_total} AS density",
    )


def approx_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles in a single scan using mergeable sketches, so only the sketches are shuffled."""
    probabilities = [percent / 100 for percent in percents]
    # Merging many sketches can use up their whole error budget, so target half of `rank_error`.
    accuracy = round(2 / rank_error)
    estimates = (
        with_placeholder_rows(stack_numbers(frame, columns), "variable", columns)
        .groupBy("variable")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
    )
    exploded = estimates.select(
        "*", posexplode(lit(list(percents))).alias("position", "percent")
    )
    return exploded.select(
        "variable",
        "percent",
        "value_count",
        get("estimates", "position").alias("estimate"),
    )
