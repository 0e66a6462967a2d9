"""Per-period drift against a single reference dataset, without replicating the reference for each period."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)

from starsift.functions.expressions import column, double, ratio_or_zero
from starsift.operators.columns import SIDES
from starsift.operators.distributions import distribution, value_counts
from starsift.operators.drift import (
    MISSING_CATEGORY,
    PSI_SMOOTHING,
    bin_edges,
    deciles,
    fails_ks_test,
    fails_variation_test,
    has_drifted,
    ks_p_value,
    with_psi,
)
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import running_totals
from starsift.runtime import checkpoint, run_concurrently

# A period's empirical CDF only changes at values observed in that period, so its distance from the
# reference CDF is largest at or just before one of those values.
_KS_DISTANCE_SQL = """greatest(
    abs(try_divide(n_upto, n_total) - try_divide(reference_upto, reference_total)),
    abs(try_divide(n_upto - n, n_total) - try_divide(reference_upto - reference, reference_total)))"""


def numeric_drift_by_period(
    reference: DataFrame, current: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compute PSI, the exact KS test, the change in missing rate and the drift flag per period and variable.

    Bin edges are unioned with each period's values as zero-weight points. Evaluating both CDFs at
    all these points gives the KS statistic and, by differencing, the counts per bin.
    """
    group_cols = [period_col, "variable"]
    reference_counts, current_counts = run_concurrently(
        reference.sparkSession,
        [
            partial(distribution, reference, columns),
            partial(checkpoint, value_counts(current, columns, [period_col])),
        ],
    )
    edges = _bin_edges_by_period(reference_counts, current_counts, group_cols)
    points = (
        current_counts.drop("rows")
        .unionByName(edges, allowMissingColumns=True)
        .fillna({"n": 0})
    )
    # An edge sorts before an equal value, so its running total counts only the values strictly below it.
    points = _with_reference_counts(
        running_totals(points, group_cols, ["value", "n"], ["n"]), reference_counts
    )

    counts_below_edge = (
        "struct(bin_no, reference_upto - reference AS reference, n_upto AS current)"
    )
    stats = points.groupBy(*group_cols).agg(
        expr("max(current_rows) AS current_rows"),
        expr("max(missing_rate_change) AS missing_rate_change"),
        expr("max(reference_total) AS reference_count"),
        expr("max(n_total) AS current_count"),
        expr(f"coalesce(max(if(n > 0, {_KS_DISTANCE_SQL}, NULL)), 0D) AS ks_statistic"),
        expr(
            f"sort_array(collect_list(if(bin_no IS NULL, NULL, {counts_below_edge}))) AS below"
        ),
    )
    stats = stats.withColumn("ks_p_value", ks_p_value()).drop(
        "reference_count", "current_count"
    )
    drift_detected = has_drifted(col("missing_rate_change")) | fails_ks_test()
    return _with_binned_psi(stats, group_cols).withColumn(
        "drift_detected", drift_detected
    )


def approx_ks_by_period(
    reference: DataFrame,
    current: DataFrame,
    value_col: str,
    period_col: str,
    max_error: float = 0.005,
) -> DataFrame:
    """Estimate a continuous column's KS statistic per period to within `max_error`, without shuffling raw values.

    Both sides are bucketed on a grid of approximate reference quantiles. Each grid point gets its own bucket,
    so ties are exact, and each bucket between points holds less than `max_error` of the reference.
    """
    reference = reference.select(column(value_col).cast("double").alias("raw")).dropna()
    current = current.select(
        period_col, column(value_col).cast("double").alias("raw")
    ).dropna(subset="raw")
    num_steps = round(2 / max_error)
    grid = reference.approxQuantile(
        "raw", [step / num_steps for step in range(num_steps + 1)], max_error / 10
    )
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *grid,
            *(math.nextafter(point, math.inf) for point in grid),
        }
    )
    bucketizer = Bucketizer(splits=splits, inputCol="raw", outputCol="cell")

    points = running_totals(
        value_counts(bucketizer.transform(current), ["cell"], [period_col]),
        [period_col],
        ["value"],
        ["n"],
    )
    return (
        _with_reference_counts(
            points, value_counts(bucketizer.transform(reference), ["cell"])
        )
        .groupBy(period_col)
        .agg(
            expr("max(reference_total) AS reference_count"),
            expr("max(n_total) AS current_count"),
            expr(f"coalesce(max({_KS_DISTANCE_SQL}), 0D) AS ks_estimate"),
        )
    )


class CategoryBaseline:
    """Reference category shares, computed once and reused for any number of periods.

    Each metric is a sum over the categories of either side. It starts from the result of comparing the
    reference with an empty period and is then corrected for the categories present in the period.
    """

    def __init__(self, reference_counts: DataFrame):
        counts = checkpoint(_aggregate_category_counts(reference_counts, []))
        total_per_column = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
        shares = counts.join(broadcast(total_per_column), "column_name").selectExpr(
            "column_name",
            "category",
            "n / total AS expected",
            "nulls / total AS expected_missing",
        )
        self._shares = LookupTable(shares, ["column_name", "category"])
        column_stats = self._shares.table.groupBy("column_name").agg(
            expr("count(*) AS known_categories"),
            expr("sum(expected_missing) AS reference_missing_rate"),
            expr(f"sum({_psi_term('0D', 'expected')}) AS psi_if_absent"),
        )
        self._per_column = checkpoint(column_stats)

    def compare(self, counts: DataFrame, period_col: str) -> DataFrame:
        """Compute PSI, TVD, new categories and the drift flag per column and period from stored `category_counts`."""
        group_key = struct("column_name", period_col).alias("group")
        group_sizes = counts.groupBy(group_key).agg(
            F.sum("review_count").alias("current_rows")
        )
        # Safe to broadcast: at most one row per column and calendar period.
        joined = (
            self._shares.attach(_aggregate_category_counts(counts, [period_col]))
            .select("*", group_key)
            .join(broadcast(group_sizes), "group")
        )
        joined = joined.selectExpr(
            "*", "n / current_rows AS actual", "coalesce(expected, 0D) AS known"
        )
        aggregated = joined.groupBy("column_name", period_col, "current_rows").agg(
            expr(
                f"sum({_psi_term('actual', 'known')} - {_psi_term('0D', 'known')}) AS psi_correction"
            ),
            expr("sum(least(actual, known)) AS overlap"),
            expr("count_if(expected IS NULL) AS new_categories"),
            expr("sum(nulls) AS nulls"),
        )
        normaliser = (
            f"1 + (known_categories + new_categories) * {double(PSI_SMOOTHING)}"
        )
        drift = aggregated.join(broadcast(self._per_column), "column_name").selectExpr(
            "*",
            f"(psi_if_absent + psi_correction) / ({normaliser}) AS psi",
            "greatest(1 - overlap, 0D) AS tvd",
        )
        drift_detected = (
            has_drifted(expr("nulls / current_rows - reference_missing_rate"))
            | fails_variation_test()
        )
        return drift.select(
            "column_name",
            period_col,
            "current_rows",
            "psi",
            "tvd",
            "new_categories",
            drift_detected.alias("drift_detected"),
        )


def _bin_edges_by_period(
    reference_counts: DataFrame, current_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each bin's upper edge as `value`, with its period's row count and change in missing rate.

    A period that cannot be compared gets a single row with a null edge.
    """
    reference_stats = reference_counts.groupBy("variable").agg(
        deciles("n").alias("deciles"),
        ratio_or_zero("sum(rows - n)", "sum(rows)").alias("reference_missing_rate"),
    )
    period_stats = current_counts.groupBy(*group_cols).agg(
        expr("sum(rows) AS current_rows"),
        expr("sum(rows - n) / sum(rows) AS current_missing_rate"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    low = expr("least(low, deciles[0])")
    high = expr("greatest(high, element_at(deciles, -1))")
    is_comparable = expr("low IS NOT NULL AND deciles[0] IS NOT NULL") & (low < high)
    edges = array_append(bin_edges(col("deciles"), low, high), math.inf)
    return period_stats.join(broadcast(reference_stats), "variable").select(
        *group_cols,
        "current_rows",
        expr("current_missing_rate - reference_missing_rate AS missing_rate_change"),
        posexplode_outer(when(is_comparable, edges)).alias("bin_no", "value"),
    )


def _with_binned_psi(stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace `below` (both sides' cumulative counts below each bin's upper edge) with the `psi` of those bins."""
    passthrough_cols = [name for name in stats.columns if name != "below"]
    bin_count_exprs = (
        f"upper.{side} - coalesce(get(below, bin_no - 1).{side}, 0) AS {side}_count"
        for side in SIDES
    )
    bins = stats.selectExpr(
        "*", "posexplode_outer(below) AS (bin_no, upper)"
    ).selectExpr(*passthrough_cols, *bin_count_exprs)
    return (
        with_psi(bins, group_cols)
        .groupBy(*passthrough_cols)
        .agg(expr("coalesce(max(psi), 0D) AS psi"))
    )


def _with_reference_counts(points: DataFrame, reference_counts: DataFrame) -> DataFrame:
    """Add the reference count, running count and total count to each point. A value has one point per period."""
    weights = reference_counts.selectExpr("variable", "value", "n").union(
        points.selectExpr("variable", "value", "0L")
    )
    grid = weights.groupBy("variable", "value").agg(F.sum("n").alias("reference"))
    return points.join(
        running_totals(grid, ["variable"], ["value"], ["reference"]),
        ["variable", "value"],
        "left",
    )


def _aggregate_category_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    renamed = counts.withColumnRenamed("category", "text")
    return renamed.groupBy(
        *by, "column_name", coalesce("text", lit(MISSING_CATEGORY)).alias("category")
    ).agg(
        expr("sum(review_count) AS n"),
        expr("sum(if(text IS NULL, review_count, 0)) AS nulls"),
    )


def _psi_term(actual: str, expected: str) -> str:
    smoothing = double(PSI_SMOOTHING)
    return f"({actual} - {expected}) * ln(({actual} + {smoothing}) / ({expected} + {smoothing}))"
