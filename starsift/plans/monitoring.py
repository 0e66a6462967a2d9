"""Queries for data drift and model degradation between the reference and current datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import year_month
from starsift.functions.expressions import COMPARISON_DECIMALS
from starsift.jobs import monitoring
from starsift.operators import drift, drift_history
from starsift.operators.columns import SIDES, numeric_columns
from starsift.operators.panel import risk_dataset
from starsift.operators.performance import PerformanceComparison
from starsift.operators.reviews import (
    NUMERIC_VARIABLES,
    PRODUCT_ATTRIBUTES,
    review_timestamp,
    with_variables,
)
from starsift.plans.running import run_job
from starsift.sources.tables import load

REVIEW_TABLES = ("reviews", "recent_reviews")
SCORED_TABLES = ("scored_reference", "scored_current")

_MISSING_RATE_COLUMNS = ("reference_missing_rate", "current_missing_rate")
_DRIFT_COLUMNS = (
    "column_name",
    "feature_type",
    *_MISSING_RATE_COLUMNS,
    "psi",
    "secondary_value",
    "drift_detected",
)


def data_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between historical and recent reviews for every shared column."""
    return (
        run_job(monitoring.monitor_drift, spark, data_dir, *REVIEW_TABLES)
        .table("drift")
        .select(*_DRIFT_COLUMNS)
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column data quality for both datasets, including missing columns, new columns and type changes."""
    return (
        run_job(monitoring.monitor_quality, spark, data_dir, *REVIEW_TABLES)
        .table("quality")
        .drop("generated_at")
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in a model's confidence, predictions and targets."""
    columns = ["confidence", "predicted_label", "target_label"]
    release = run_job(
        monitoring.monitor_drift, spark, data_dir, *SCORED_TABLES, columns=columns
    )
    return release.table("drift").select(*_DRIFT_COLUMNS)


def risk_dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between the risk datasets built from historical and from recent reviews."""
    reference, current = (
        risk_dataset(load(spark, data_dir, table_name)) for table_name in REVIEW_TABLES
    )
    comparison = drift.NumericComparison(
        reference, current, numeric_columns(reference), COMPARISON_DECIMALS
    )
    report = comparison.drift().withColumnRenamed("variable", "column_name")
    return report.select(
        "column_name", *_MISSING_RATE_COLUMNS, "psi", "ks_p_value", "drift_detected"
    )


def monthly_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per variable and month of the recent reviews, to show when it began."""
    reference, current = _load_review_variables(spark, data_dir)
    current_with_month = current.withColumn(
        "year_month", year_month(review_timestamp(current))
    )
    return drift_history.numeric_drift_by_period(
        reference, current_with_month, NUMERIC_VARIABLES, "year_month"
    ).select(
        "year_month",
        "variable",
        "current_rows",
        "missing_rate_change",
        "psi",
        "ks_p_value",
        "drift_detected",
    )


def numeric_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's population stability index (PSI) by bin, to show where the distribution shifted."""
    return drift.NumericComparison(
        *_load_review_variables(spark, data_dir), NUMERIC_VARIABLES
    ).bins()


def numeric_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's exact two-sample Kolmogorov-Smirnov test, with both datasets' count, mean and median."""
    tests = drift.NumericComparison(
        *_load_review_variables(spark, data_dir), NUMERIC_VARIABLES
    ).tests()
    stat_columns = (
        f"{side}_{stat}" for stat in ("count", "mean", "median") for side in SIDES
    )
    return tests.select("variable", *stat_columns, "ks_statistic", "ks_p_value")


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of every product, brand, category and user across datasets, flagging new and top values."""
    reference, current = (
        load(spark, data_dir, table_name) for table_name in REVIEW_TABLES
    )
    return drift.category_shift(
        drift.paired_category_counts(
            reference, current, [*PRODUCT_ATTRIBUTES, "username"]
        )
    )


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly KS statistic of model confidence against the reference, to within 0.005."""
    reference, current = (
        load(spark, data_dir, table_name) for table_name in SCORED_TABLES
    )
    current_with_month = current.withColumn("year_month", year_month("scored_at"))
    return drift_history.approx_ks_by_period(
        reference, current_with_month, "confidence", "year_month"
    )


def performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's overall metrics on both datasets, with an alert if it has degraded."""
    return (
        run_job(monitoring.monitor_performance, spark, data_dir, *SCORED_TABLES)
        .table("metrics")
        .drop("generated_at")
    )


def performance_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's metrics and confusion matrix from the stored audit report."""
    release = run_job(
        monitoring.bundle_performance_report, spark, data_dir, *SCORED_TABLES
    )
    return release.table("sides").drop("class_metrics", "generated_at")


def class_metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in precision, recall and F1 for each class."""
    return _build_performance_comparison(spark, data_dir).class_deltas()


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference and current confusion matrices over a shared label set."""
    return _build_performance_comparison(spark, data_dir).confusion_matrices


def _load_review_variables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        with_variables(load(spark, data_dir, table_name))
        for table_name in REVIEW_TABLES
    ]


def _build_performance_comparison(
    spark: SparkSession, data_dir: str
) -> PerformanceComparison:
    reference, current = (
        load(spark, data_dir, table_name) for table_name in SCORED_TABLES
    )
    return PerformanceComparison(reference, current, "target_label", "predicted_label")
