"""Data drift between reference and current data: PSI, Kolmogorov-Smirnov and total variation distance (TVD).

Both sides are reduced to counts per column and value in one aggregation, so the number of Spark jobs
does not grow with the number of columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    size,
    startswith,
    transform,
    when,
)

from starsift.functions.expressions import (
    column,
    double,
    flag,
    ratio_or_zero,
    round_for_comparison,
)
from starsift.functions.text import compact_group_key, char_count, word_count
from starsift.operators.columns import (
    SIDES,
    numeric_columns,
    stack_numbers,
    stack_texts,
    tagged_union,
)
from starsift.operators.distributions import quantile
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import running_totals
from starsift.runtime import checkpoint, run_concurrently, create_local_df

# A column is flagged as drifted when any of these thresholds is crossed.
PSI_THRESHOLD = 0.20
KS_P_VALUE_THRESHOLD = 0.05
TOTAL_VARIATION_THRESHOLD = 0.20
MISSING_RATE_THRESHOLD = 0.10

PSI_BINS = 10
# Added to every bin before normalising, to avoid log(0) for empty bins.
PSI_SMOOTHING = 1e-6
MISSING_CATEGORY = "__MISSING__"
NUMERIC = "numérica"
CATEGORICAL = "categórica/texto"
# Columns treated as free text by default.
TEXT_COLUMNS = (
    "reviews.text",
    "review_text",
    "review_texto",
    "text",
    "content",
    "review",
)

_REPORT_SCHEMA = """
    column_name string, feature_type string, reference_missing_rate double, current_missing_rate double,
    psi double, secondary_metric string, secondary_value double, drift_detected boolean,
    reference_rows bigint, current_rows bigint,
    reference_mean double, current_mean double, reference_median double, current_median double,
    reference_top string, reference_top_share double, current_top string, current_top_share double,
    new_categories bigint"""


def with_text_metrics(
    frame: DataFrame, text_columns: Iterable[str] = TEXT_COLUMNS
) -> DataFrame:
    """Add a character count, a word count and an empty flag (no words) for each text column present."""
    for name in text_columns:
        if name in frame.columns:
            text = column(name).cast("string")
            prefix = re.sub(r"[. ]", "_", name)
            frame = frame.withColumns(
                {
                    f"{prefix}_char_count": char_count(text),
                    f"{prefix}_word_count": word_count(text),
                }
            )
            frame = frame.withColumn(
                f"{prefix}_empty", flag(column(f"{prefix}_word_count") == 0)
            )
    return frame


def drift_report(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    category_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per column with its drift metrics, summary statistics and drift flag.

    A column is numeric if it has a numeric or boolean type on both sides; all others are compared as strings.
    Pass precomputed `truncated_category_counts` for these columns as `category_counts` to save a scan.
    """
    numeric_cols = set(numeric_columns(reference, booleans=True)) & set(
        numeric_columns(current, booleans=True)
    )

    def build_numeric_report(names: list[str]) -> DataFrame:
        drift = (
            NumericComparison(reference, current, names)
            .drift()
            .withColumnRenamed("variable", "column_name")
        )
        label_exprs = (
            f"'{NUMERIC}' AS feature_type",
            "'KS p-value' AS secondary_metric",
        )
        return drift.selectExpr("*", *label_exprs, "ks_p_value AS secondary_value")

    def build_categorical_report(names: list[str]) -> DataFrame:
        counts = (
            truncated_category_counts(reference, current, names)
            if category_counts is None
            else category_counts
        )
        drift = _drift_with_full_top_categories(
            counts.filter(col("column_name").isin(names)), reference, current
        )
        label_exprs = (f"'{CATEGORICAL}' AS feature_type", "'TVD' AS secondary_metric")
        return drift.selectExpr("*", *label_exprs, "tvd AS secondary_value")

    columns_by_builder = {
        build_numeric_report: [name for name in columns if name in numeric_cols],
        build_categorical_report: [
            name for name in columns if name not in numeric_cols
        ],
    }
    spark = reference.sparkSession
    report = empty_df = create_local_df(spark, [], _REPORT_SCHEMA)
    for part in run_concurrently(
        spark,
        [
            partial(builder, names)
            for builder, names in columns_by_builder.items()
            if names
        ],
    ):
        report = report.unionByName(part, allowMissingColumns=True)
    return report.select(*empty_df.columns)


class NumericComparison:
    """Drift metrics for numeric columns, computed from the cumulative value counts of both sides.

    If `decimals` is set, values and bin edges are rounded first. This is useful for columns
    produced by floating-point sums.
    """

    def __init__(
        self,
        reference: DataFrame,
        current: DataFrame,
        columns: Sequence[str],
        decimals: int | None = None,
    ):
        long_df = _unpivot_both_sides(stack_numbers, reference, current, columns)
        if decimals is not None:
            long_df = long_df.withColumn("value", F.round("value", decimals))
        counts = long_df.groupBy("variable", "value").agg(
            *(expr(f"count_if(side = '{side}') AS {side}_rows") for side in SIDES),
            *(
                expr(f"count_if(side = '{side}' AND value IS NOT NULL) AS {side}")
                for side in SIDES
            ),
        )
        self._values = running_totals(counts, ["variable"], ["value"], SIDES)
        self._decimals = decimals

    def tests(self) -> DataFrame:
        """Return the exact KS test, bin `edges` and each side's counts, missing rate, mean and median per variable."""
        agg_exprs = []
        for side in SIDES:
            agg_exprs += [
                expr(f"sum({side}_rows) AS {side}_rows"),
                expr(f"sum({side}) AS {side}_count"),
                ratio_or_zero(f"sum({side}_rows - {side})", f"sum({side}_rows)").alias(
                    f"{side}_missing_rate"
                ),
                expr(f"try_divide(sum(value * {side}), sum({side})) AS {side}_mean"),
                quantile(0.5, side).alias(f"{side}_median"),
            ]
        cdf_diff = "try_divide(reference_upto, reference_total) - try_divide(current_upto, current_total)"
        edges = bin_edges(
            deciles("reference"), F.min("value"), F.max("value"), self._decimals
        )
        is_comparable = expr(
            "sum(reference) > 0 AND sum(current) > 0 AND min(value) < max(value)"
        )
        stats = self._values.groupBy("variable").agg(
            *agg_exprs,
            expr(f"coalesce(max(abs({cdf_diff})), 0D) AS ks_statistic"),
            when(is_comparable, edges).alias("edges"),
        )
        return stats.withColumn("ks_p_value", ks_p_value())

    def bins(self) -> DataFrame:
        """Return one row per variable and bin with its PSI contribution, including empty bins."""
        return self._bins(checkpoint(self.tests().select("variable", "edges")))

    def drift(self) -> DataFrame:
        """Return the `tests` results with each variable's PSI and drift flag."""
        stats = checkpoint(self.tests())
        psi_per_variable = (
            self._bins(stats).groupBy("variable").agg(F.max("psi").alias("psi"))
        )
        drift = stats.join(broadcast(psi_per_variable), "variable", "left").fillna(
            {"psi": 0.0}
        )
        drift_detected = (
            has_drifted(expr("current_missing_rate - reference_missing_rate"))
            | fails_ks_test()
        )
        return drift.withColumn("drift_detected", drift_detected).drop("edges")

    def _bins(self, stats: DataFrame) -> DataFrame:
        edges_per_variable = stats.select("variable", "edges").dropna()
        binned = self._values.dropna(subset="value").join(
            broadcast(edges_per_variable), "variable"
        )
        binned = binned.selectExpr(
            "variable",
            "edges",
            "size(filter(edges, edge -> edge <= value)) AS bin_no",
            *SIDES,
        )
        empty_bins = edges_per_variable.selectExpr(
            "*", "explode(sequence(0, size(edges)))", "0L", "0L"
        )
        grouped = binned.union(empty_bins).groupBy(
            "variable",
            "bin_no",
            expr("get(edges, bin_no - 1) AS lower_edge"),
            expr("get(edges, bin_no) AS upper_edge"),
        )
        return with_psi(
            grouped.agg(*(F.sum(side).alias(f"{side}_count") for side in SIDES)),
            ["variable"],
        )


def deciles(weight_col: str) -> Column:
    """Aggregate cumulative counts into the array of quantiles that delimit the PSI bins."""
    return array(
        *(quantile(step / PSI_BINS, weight_col) for step in range(PSI_BINS + 1))
    )


def bin_edges(
    reference_deciles: Column, low: Column, high: Column, decimals: int | None = None
) -> Column:
    """Return the inner edges of the PSI bins; the outer bins are unbounded.

    Uses the distinct reference deciles, falling back to equal-width bins from `low` to `high` if
    the deciles would produce a single bin.
    """
    uniform_edges = transform(
        expr(f"sequence(0, {PSI_BINS})"),
        lambda step: low + (high - low) * step / PSI_BINS,
    )
    if decimals is not None:
        reference_deciles = transform(
            reference_deciles, lambda edge: F.round(edge, decimals)
        )
        uniform_edges = transform(uniform_edges, lambda edge: F.round(edge, decimals))
    distinct_edges = array_distinct(reference_deciles)
    num_inner = size(distinct_edges) - 2
    return when(num_inner > 0, F.slice(distinct_edges, 2, num_inner)).otherwise(
        F.slice(uniform_edges, 2, PSI_BINS - 1)
    )


def with_psi(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each bin's `psi_term` and the group total `psi` from both sides' counts. Expects few bins per group."""
    window = f"OVER (PARTITION BY {', '.join(by)})"
    smoothed = {side: f"({side}_count + {double(PSI_SMOOTHING)})" for side in SIDES}
    shares = bins.selectExpr(
        "*",
        *(
            f"{count} / sum({count}) {window} AS _{side}"
            for side, count in smoothed.items()
        ),
    )
    terms = shares.withColumn(
        "psi_term", expr("(_current - _reference) * ln(_current / _reference)")
    )
    return terms.withColumn("psi", expr(f"sum(psi_term) {window}")).drop(
        "_reference", "_current"
    )


def ks_p_value() -> Column:
    """Approximate the KS p-value, or return 1 if either side has no values.

    Uses the leading term of Kolmogorov's series with Stephens' correction.
    """
    sqrt_effective_n = "sqrt(double(reference_count) * current_count / (reference_count + current_count))"
    p_value = f"2 * exp(-2 * pow(({sqrt_effective_n} + 0.12D + 0.11D / {sqrt_effective_n}) * ks_statistic, 2))"
    return expr(
        f"if(reference_count > 0 AND current_count > 0, least(1D, {p_value}), 1D)"
    )


def has_drifted(missing_rate_change: Column) -> Column:
    """Check the PSI and missing rate thresholds, which apply to both numeric and categorical columns."""
    return (round_for_comparison("psi") >= PSI_THRESHOLD) | (
        F.abs(round_for_comparison(missing_rate_change)) >= MISSING_RATE_THRESHOLD
    )


def fails_ks_test() -> Column:
    return round_for_comparison("ks_p_value") < KS_P_VALUE_THRESHOLD


def fails_variation_test() -> Column:
    return round_for_comparison("tvd") >= TOTAL_VARIATION_THRESHOLD


def paired_category_counts(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each side's count, share and null count per `column_name` and `category` found on either side."""
    return _count_categories(
        reference, current, columns, _fill_missing_category("text").alias("category")
    )


def truncated_category_counts(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return checkpointed `paired_category_counts`, with long categories truncated and disambiguated by `digest`."""
    prefix, digest = compact_group_key(_fill_missing_category("text"))
    return checkpoint(
        _count_categories(
            reference,
            current,
            columns,
            prefix.alias("category"),
            digest.alias("digest"),
        )
    )


def category_shift(counts: DataFrame) -> DataFrame:
    """Return both sides' shares from `paired_category_counts`, flagging new and most frequent categories."""
    counts = checkpoint(counts)
    top_per_column = counts.groupBy("column_name").agg(*map(_top_category, SIDES))
    return counts.join(broadcast(top_per_column), "column_name").selectExpr(
        "column_name",
        "category",
        *(f"{side}_count" for side in SIDES),
        *(f"{side}_share" for side in SIDES),
        "reference_count = 0 AS is_new",
        *(f"category <=> {side}_top AS is_{side}_top" for side in SIDES),
    )


def categorical_drift(counts: DataFrame) -> DataFrame:
    """Compute PSI, TVD, top and new categories, and the drift flag per column from `paired_category_counts`."""
    agg_exprs = []
    for side in SIDES:
        agg_exprs += [
            expr(f"sum({side}_count) AS {side}_rows"),
            ratio_or_zero(f"sum({side}_nulls)", f"sum({side}_count)").alias(
                f"{side}_missing_rate"
            ),
            _top_category(side),
            expr(f"max({side}_share) AS {side}_top_share"),
        ]
    reference, current = (f"({side}_share + {double(PSI_SMOOTHING)})" for side in SIDES)
    # The normalising constants inside the logarithm cancel out, so one pass over the counts is enough.
    log_ratio = f"ln({current} / {reference})"
    psi = f"sum({current} * {log_ratio}) / sum({current}) - sum({reference} * {log_ratio}) / sum({reference})"
    drift = counts.groupBy("column_name").agg(
        *agg_exprs,
        expr(f"{psi} AS psi"),
        expr("sum(abs(current_share - reference_share)) / 2 AS tvd"),
        expr("count_if(reference_count = 0) AS new_categories"),
    )
    drift_detected = (
        has_drifted(expr("current_missing_rate - reference_missing_rate"))
        | fails_variation_test()
    )
    return drift.withColumn("drift_detected", drift_detected)


def _fill_missing_category(text_col: str) -> Column:
    return coalesce(text_col, lit(MISSING_CATEGORY))


def _count_categories(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    *group_keys: Column,
) -> DataFrame:
    long_df = _unpivot_both_sides(
        stack_texts, reference, current, columns
    ).withColumnRenamed("category", "text")
    agg_exprs = []
    for side, frame in zip(SIDES, (reference, current)):
        agg_exprs += [
            f"count_if(side = '{side}') AS {side}_count",
            f"count_if(side = '{side}') / {max(frame.count(), 1)}L AS {side}_share",
            f"count_if(side = '{side}' AND text IS NULL) AS {side}_nulls",
        ]
    return long_df.groupBy("column_name", *group_keys).agg(*map(expr, agg_exprs))


def _drift_with_full_top_categories(
    counts: DataFrame, reference: DataFrame, current: DataFrame
) -> DataFrame:
    """Compute `categorical_drift` from truncated counts, rescanning the inputs to restore truncated top categories.

    Ties between values with the same prefix and count are broken by code point order.
    """
    stack_args = ", ".join(f"'{side}', {side}_count" for side in SIDES)
    side_counts = counts.selectExpr(
        "column_name", "category", "digest", f"stack(2, {stack_args}) AS (side, n)"
    ).filter("n > 0")
    top_expr = expr(
        "min(struct(-n, category AS start, digest IS NOT NULL AS is_cut, n AS most)) AS top"
    )
    truncated_df = (
        side_counts.groupBy("side", "column_name")
        .agg(top_expr)
        .filter("top.is_cut")
        .select("side", "column_name", "top.*")
    )
    spark = counts.sparkSession
    join_keys = ["side", "column_name"]
    drift, truncated_rows = run_concurrently(
        spark, [partial(checkpoint, categorical_drift(counts)), truncated_df.collect]
    )
    if not truncated_rows:
        return drift

    top_prefixes = [
        (row.side, row.column_name, row.start, row.most) for row in truncated_rows
    ]
    top_prefixes = broadcast(
        create_local_df(
            spark,
            top_prefixes,
            "side string, column_name string, start string, most long",
        )
    )
    long_df = _unpivot_both_sides(
        stack_texts,
        reference,
        current,
        sorted({row.column_name for row in truncated_rows}),
    )
    prefix_matches = long_df.join(top_prefixes, join_keys).filter(
        startswith("category", "start")
    )
    # If the top count is 1, every value is tied, so no digest lookup is needed.
    tied_digests = (
        side_counts.join(top_prefixes, join_keys)
        .filter("n = most AND n > 1 AND category = start")
        .select(*join_keys, "digest", "n")
    )
    _, digest = compact_group_key("category")
    matches_with_counts = join_lookup(
        prefix_matches.filter("most > 1").withColumn("digest", digest),
        tied_digests,
        [*join_keys, "digest"],
    )
    candidates = prefix_matches.filter("most = 1").unionByName(
        matches_with_counts.filter("n = most").drop("digest", "n")
    )
    full_value_exprs = (
        expr(f"min(if(side = '{side}', category, NULL)) AS {side}_whole")
        for side in SIDES
    )
    joined = drift.join(
        broadcast(candidates.groupBy("column_name").agg(*full_value_exprs)),
        "column_name",
        "left",
    )
    return joined.withColumns(
        {f"{side}_top": coalesce(f"{side}_whole", f"{side}_top") for side in SIDES}
    )


def _top_category(side: str) -> Column:
    return expr(
        f"min(if({side}_count > 0, struct(-{side}_count, category), NULL)).category AS {side}_top"
    )


def _unpivot_both_sides(
    unpivot_fn: Callable,
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    def unpivot_side(frame: DataFrame) -> DataFrame:
        return unpivot_fn(frame, [name for name in columns if name in frame.columns])

    return tagged_union(
        "side", reference=unpivot_side(reference), current=unpivot_side(current)
    )
