"""Threshold tuning and rankings based on logged model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import run_tracking
from starsift.operators import scores
from starsift.operators.scores import BEST_F1_RULE, METRICS, PRECISION_FLOOR_RULE
from starsift.runtime import checkpoint, make_scratch_path
from starsift.sources.tables import load, table_path


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's out-of-fold metrics at every threshold from 15% to 80%."""
    out_of_fold_df = _load_score_log(spark, data_dir).filter("fold IS NOT NULL")
    return scores.threshold_sweep(
        out_of_fold_df,
        ["run_name"],
        PRECISION_FLOOR_RULE.lowest,
        PRECISION_FLOOR_RULE.highest,
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best out-of-fold threshold, with and without a precision floor, and report its test F1."""
    return scores.tune_thresholds(
        _load_score_log(spark, data_dir),
        {"best_f1": BEST_F1_RULE, "precision_floor": PRECISION_FLOOR_RULE},
    )


def combined_score_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each run's cross-validated metrics into one score under two schemes, and flag each scheme's best run."""
    fold_metrics_df = scores.binary_metrics(
        _load_score_log(spark, data_dir).filter("fold IS NOT NULL"),
        ["run_name", "fold"],
    )
    return scores.rank_by_combined_score(
        scores.fold_means(fold_metrics_df, ["run_name"])
    ).select(
        "run_name",
        "scheme",
        "mean_f1",
        "mean_roc_auc",
        "mean_precision",
        "mean_recall",
        "combined_score",
        "is_best",
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by their test metrics."""
    run_metrics_df = _test_metrics(spark, data_dir).selectExpr(
        "run_name", "tp + fp + fn + tn AS test_rows", *METRICS
    )
    return scores.leaderboard(run_metrics_df)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tuned run's test metrics with the baseline run's."""
    return scores.compare_with_baseline(checkpoint(_test_metrics(spark, data_dir)))


def run_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one sentiment model run per serving day and return each run's rank and the best run to date.

    The "current" experiment is logged twice to simulate a job rerun; logging is idempotent, so no duplicates are stored.
    """
    log_path = make_scratch_path(spark, "run_log")
    for experiment in ("reference", "current", "current"):
        run_tracking.log_daily_runs(
            spark, table_path(data_dir, f"scored_{experiment}"), log_path, experiment
        )
    return (
        run_tracking.rank_logged_runs(
            spark, log_path, make_scratch_path(spark, "standings")
        )
        .table("standings")
        .selectExpr(
            *(
                "run_name",
                "experiment",
                "run_date",
                "bigint(metrics.evaluated_rows) AS evaluated_rows",
            ),
            *(
                "metrics.accuracy AS accuracy",
                "metrics.f1_macro AS f1_macro",
                "run_rank",
                "best_so_far",
            ),
        )
    )


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.filter_evaluable_rows(load(spark, data_dir, "risk_scores"))


def _test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.binary_metrics(
        _load_score_log(spark, data_dir).filter("fold IS NULL"), ["run_name"]
    )
