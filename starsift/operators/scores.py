"""Binary classifier evaluation: metrics, decision thresholds and run ranking.

Scored rows have an `outcome` of 0 or 1 and the predicted `probability` of class 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from starsift.functions.expressions import double, ratio_or_zero, round_for_comparison
from starsift.operators.columns import tagged_union
from starsift.operators.ordering import running_totals, top_k_per_group
from starsift.runtime import checkpoint

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
DEFAULT_THRESHOLD = 0.5
# Runs are ranked on metrics rounded to this many decimals.
RANKING_DECIMALS = 4
# Means are rounded far below any meaningful difference, so that floating-point summation order cannot break a tie.
MEAN_DECIMALS = 13


@dataclass(frozen=True)
class ThresholdRule:
    """Threshold search range, in percent, with an optional minimum precision for the selected threshold."""

    lowest: int
    highest: int
    precision_floor: float | None = None


BEST_F1_RULE = ThresholdRule(20, 70)
PRECISION_FLOOR_RULE = ThresholdRule(15, 80, precision_floor=0.35)


@dataclass(frozen=True)
class MetricBlend:
    """Weights for combining cross-validated metrics into one score, with a penalty for precision below a floor."""

    f1: float
    roc_auc: float
    precision: float
    recall: float
    precision_floor: float
    penalty: float

    def score(self) -> Column:
        """Compute the combined score from the `mean_<metric>` columns, treating nulls as 0."""
        weights = {
            "f1": self.f1,
            "roc_auc": self.roc_auc,
            "precision": self.precision,
            "recall": self.recall,
        }
        weighted_sum = " + ".join(
            f"{double(weight)} * coalesce(mean_{name}, 0D)"
            for name, weight in weights.items()
        )
        is_below_floor = (
            round_for_comparison(expr("coalesce(mean_precision, 0D)"))
            < self.precision_floor
        )
        return expr(weighted_sum) - when(is_below_floor, self.penalty).otherwise(0.0)


# Metric weights used for model selection in the fourth and fifth searches.
METRIC_BLENDS = {
    4: MetricBlend(
        f1=0.42,
        roc_auc=0.28,
        precision=0.22,
        recall=0.08,
        precision_floor=0.25,
        penalty=0.05,
    ),
    5: MetricBlend(
        f1=0.38,
        roc_auc=0.32,
        precision=0.24,
        recall=0.06,
        precision_floor=0.30,
        penalty=0.04,
    ),
}


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Keep rows with a binary outcome and a non-null probability."""
    return scored.filter("outcome IN (0, 1) AND probability IS NOT NULL")


def binary_metrics(
    scored: DataFrame, group_cols: Sequence[str], predicted: Column | None = None
) -> DataFrame:
    """Compute confusion counts, the rates derived from them and the exact ROC-AUC per group.

    `predicted` is a boolean expression over `probability` and the group columns; it defaults to `probability > 0.5`.
    The AUC counts, for each distinct probability, the negatives below it and half of those tied.
    """
    predicted = (
        col("probability") > DEFAULT_THRESHOLD if predicted is None else predicted
    )
    cumulative = running_totals(
        _outcome_counts(scored, [*group_cols, "probability"]),
        group_cols,
        ["probability"],
        ["negatives"],
    )
    concordant_pairs = "sum(positives * (negatives_upto - negatives / 2))"
    auc = expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
    )
    counts = (
        cumulative.withColumn("predicted", predicted)
        .groupBy(*group_cols)
        .agg(*_confusion_count_exprs(), auc)
    )
    return with_rates(counts).select(*group_cols, "tp", "fp", "fn", "tn", *METRICS)


def decision_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates per group from `outcome` and a boolean `predicted`, in one aggregation."""
    outcomes = predictions.selectExpr(
        *group_cols, "predicted", "outcome AS positives", "1 - outcome AS negatives"
    )
    return with_rates(outcomes.groupBy(*group_cols).agg(*_confusion_count_exprs()))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1. Each is one division of integers, so equal rates give equal doubles."""
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
            "precision": ratio_or_zero("tp", "tp + fp"),
            "recall": ratio_or_zero("tp", "tp + fn"),
            "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
        }
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `support` and rates from each group's confusion counts, per `label` and as macro and weighted averages."""
    per_class_sql = (
        "stack(2, '0', tn, fn, fp, tp, '1', tp, fp, fn, tn) AS (label, tp, fp, fn, tn)"
    )
    per_class = with_rates(counts.selectExpr(*group_cols, per_class_sql)).withColumn(
        "support", expr("tp + fn")
    )
    weighted = per_class.selectExpr(
        "*", "stack(3, label, 1L, 'macro', 1L, 'weighted', support) AS (item, share)"
    )
    rates = (
        ratio_or_zero(f"sum({name} * share)", "sum(share)").alias(name)
        for name in ("precision", "recall", "f1")
    )
    return weighted.groupBy(*group_cols, col("item").alias("label")).agg(
        F.sum("support").alias("support"), *rates
    )


def fold_means(per_fold: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `mean_<metric>` and population `std_<metric>` across folds; both are null if any fold lacks the metric."""
    means = (
        f"if(count({m}) = count(*), round(avg({m}), {MEAN_DECIMALS}), NULL) AS mean_{m}"
        for m in METRICS
    )
    stddevs = (
        f"if(count({m}) = count(*), stddev_pop({m}), NULL) AS std_{m}" for m in METRICS
    )
    return per_fold.groupBy(*group_cols).agg(*map(expr, means), *map(expr, stddevs))


def threshold_sweep(
    scored: DataFrame, group_cols: Sequence[str], min_pct: int, max_pct: int
) -> DataFrame:
    """Compute confusion counts and rates per group and `threshold_pct`, predicting 1 at or above the threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only those counts are exploded.
    """
    # Floating-point error in `probability * 100` can cross an integer, so compare against the nearest threshold.
    nearest_pct = (
        f"floor(least(greatest(probability * 100, {min_pct}), {max_pct}) + 0.5D)"
    )
    binned = scored.withColumn(
        "passed", expr(f"{nearest_pct} - int(probability < {nearest_pct} / 100)")
    )
    exploded = _outcome_counts(binned, [*group_cols, "passed"]).selectExpr(
        "*", f"explode(sequence({min_pct}, {max_pct})) AS threshold_pct"
    )
    predictions = exploded.withColumn("predicted", expr("passed >= threshold_pct"))
    return with_rates(
        predictions.groupBy(*group_cols, "threshold_pct").agg(*_confusion_count_exprs())
    )


def select_best_threshold(
    sweep: DataFrame, group_cols: Sequence[str], rule: ThresholdRule
) -> DataFrame:
    """Select each group's highest-F1 threshold, preferring those that meet the precision floor.

    `fell_back` is true if none meets it. Ties are broken by recall without a floor and by precision with one.
    Remaining ties go to the lowest threshold.
    """
    candidates = sweep.filter(col("threshold_pct").between(rule.lowest, rule.highest))
    candidates = candidates.withColumn(
        "fell_back", col("precision") < (rule.precision_floor or 0.0)
    )
    sort_metrics = (
        ("f1", "recall", "precision")
        if rule.precision_floor is None
        else ("f1", "precision", "recall")
    )
    return top_k_per_group(
        candidates,
        group_cols,
        ["fell_back", *map(desc, sort_metrics), "threshold_pct"],
        1,
    ).drop("_rank")


def tune_thresholds(scored: DataFrame, rules: Mapping[str, ThresholdRule]) -> DataFrame:
    """Tune a threshold per run and rule on out-of-fold rows, and report its F1 on the test rows (null `fold`)."""
    min_pct = min(rule.lowest for rule in rules.values())
    max_pct = max(rule.highest for rule in rules.values())
    sweep = threshold_sweep(
        scored.withColumn("is_test", isnull("fold")),
        ["run_name", "is_test"],
        min_pct,
        max_pct,
    )
    test_f1 = expr(
        "max(if(is_test, f1, 0D)) OVER (PARTITION BY run_name, threshold_pct)"
    )
    out_of_fold = checkpoint(sweep.withColumn("test_f1", test_f1).filter("NOT is_test"))
    best_by_rule = {
        name: select_best_threshold(out_of_fold, ["run_name"], rule)
        for name, rule in rules.items()
    }
    thresholds = tagged_union("rule", **best_by_rule)
    return thresholds.select(
        "run_name",
        "rule",
        "threshold_pct",
        "precision",
        "recall",
        "f1",
        "fell_back",
        "test_f1",
    )


def rank_by_combined_score(
    means: DataFrame, blends: Mapping[int, MetricBlend] = METRIC_BLENDS
) -> DataFrame:
    """Compute `combined_score` per run and `scheme` from `fold_means` output, flagging each scheme's best run."""
    scheme_scores = (
        struct(lit(scheme).alias("scheme"), blend.score().alias("combined_score"))
        for scheme, blend in blends.items()
    )
    window = Window.partitionBy("scheme").orderBy(
        round_for_comparison("combined_score").desc(), "run_name"
    )
    return means.select("*", inline(array(*scheme_scores))).withColumn(
        "is_best", row_number().over(window) == 1
    )


def leaderboard(runs: DataFrame) -> DataFrame:
    """Rank runs by F1, then ROC-AUC, then name. Expects one row of metrics per run."""
    window = Window.orderBy(
        _ranked("f1").desc(), _ranked("roc_auc").desc_nulls_last(), "run_name"
    )
    return runs.withColumn("run_rank", row_number().over(window)).withColumn(
        "is_best", col("run_rank") == 1
    )


def compare_with_baseline(runs: DataFrame, baseline_name: str = "base") -> DataFrame:
    """Compare every other run's metrics with the baseline run's. Returns no rows if the baseline is missing."""
    baseline = (
        runs.filter(col("run_name") == baseline_name).select(struct(*METRICS)).scalar()
    )
    other_runs = (
        runs.filter(col("run_name") != baseline_name)
        .withColumn("base", baseline)
        .dropna(subset="base")
    )
    f1 = _ranked("f1")
    baseline_f1 = _ranked("base.f1")
    beats_baseline = (f1 > baseline_f1) | (
        (f1 == baseline_f1) & (_ranked("roc_auc") > _ranked("base.roc_auc"))
    )
    stack_args = ", ".join(f"'{metric}', base.{metric}, {metric}" for metric in METRICS)
    unpivoted = other_runs.withColumn(
        "beats_base", coalesce(beats_baseline, lit(False))
    ).selectExpr(
        "run_name",
        f"stack({len(METRICS)}, {stack_args}) AS (metric, base_value, run_value)",
        "beats_base",
    )
    return unpivoted.selectExpr(
        *unpivoted.columns[:-1], "run_value - base_value AS difference", "beats_base"
    )


def _ranked(metric: str) -> Column:
    return F.round(metric, RANKING_DECIMALS)


def _outcome_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group_cols).agg(
        expr("sum(outcome) AS positives"), expr("sum(1 - outcome) AS negatives")
    )


def _confusion_count_exprs() -> list[Column]:
    return [
        expr("sum(if(predicted, positives, 0)) AS tp"),
        expr("sum(if(predicted, negatives, 0)) AS fp"),
        expr("sum(if(predicted, 0, positives)) AS fn"),
        expr("sum(if(predicted, 0, negatives)) AS tn"),
    ]
