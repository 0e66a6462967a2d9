"""Batch monitoring jobs for data drift, data quality and model performance.

Each run publishes a new release with a UTC timestamp, which its tables record as `generated_at`, so
`read_append_only_table` can read a monitor's full history as a single table.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from starsift.operators.columns import require_columns, resolve_shared_columns
from starsift.operators.drift import (
    TEXT_COLUMNS,
    truncated_category_counts,
    drift_report,
    with_text_metrics,
)
from starsift.operators.performance import OVERALL_METRICS, PerformanceComparison
from starsift.operators.quality import quality_summary, schema_status
from starsift.runtime import run_concurrently
from starsift.sources import files
from starsift.sources.releases import Release, publish
from starsift.sources.tables import read_table

_SUMMARY_METRICS = ("accuracy", "macro_f1", "weighted_f1")


def monitor_drift(
    spark: SparkSession,
    reference: str,
    current: str,
    output: str,
    columns: Sequence[str] = (),
    text_columns: Sequence[str] = TEXT_COLUMNS,
    summary_output: str | None = None,
) -> Release:
    """Write a `drift` report for `columns` (default: all shared columns) and a summary of the drifted columns."""
    reference_df, current_df = (
        _read_monitored_table(spark, path, text_columns)
        for path in (reference, current)
    )
    report = drift_report(
        reference_df,
        current_df,
        resolve_shared_columns(reference_df, current_df, columns),
    )
    with publish(spark, output) as release:
        _write_with_timestamp(release, {"drift": report})
        rows = sorted(release.table("drift").collect(), key=lambda row: row.column_name)
        drifted_rows = [row for row in rows if row.drift_detected]
        summary = {
            "Reference": reference,
            "Current": current,
            "Report": release.path("drift"),
            "Drifted columns": f"{len(drifted_rows)} of {len(rows)}",
        }
        for row in drifted_rows:
            summary[f"`{row.column_name}`"] = (
                f"PSI {row.psi:.4f}, {row.secondary_metric} {row.secondary_value:.4f}"
            )
        _write_summary(release, "Data drift", summary, summary_output)
    return release


def monitor_quality(
    spark: SparkSession,
    reference: str,
    current: str,
    output: str,
    target_column: str | None = None,
    prediction_column: str | None = None,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> Release:
    """Write a `quality` report for both datasets and a `drift` report for their shared columns.

    Also writes model performance tables if both `target_column` and `prediction_column` are set.
    """
    reference_df, current_df = (
        _read_monitored_table(spark, path, text_columns)
        for path in (reference, current)
    )
    require_columns(
        filter(None, (target_column, prediction_column)),
        reference=reference_df,
        current=current_df,
    )
    shared_columns = resolve_shared_columns(reference_df, current_df)
    counts = truncated_category_counts(
        reference_df, current_df, sorted({*reference_df.columns, *current_df.columns})
    )
    report_builders = {
        "quality": partial(
            quality_summary, counts, schema_status(reference_df, current_df)
        ),
        "drift": partial(
            drift_report, reference_df, current_df, shared_columns, counts
        ),
    }
    tables = dict(
        zip(report_builders, run_concurrently(spark, report_builders.values()))
    )
    if target_column and prediction_column:
        tables |= _build_performance_tables(
            PerformanceComparison(
                reference_df, current_df, target_column, prediction_column
            )
        )
    with publish(spark, output) as release:
        _write_with_timestamp(release, tables)
    return release


def monitor_performance(
    spark: SparkSession,
    reference: str,
    current: str,
    output: str,
    target_column: str = "target_label",
    prediction_column: str = "predicted_label",
    summary_output: str | None = None,
) -> Release:
    """Compare model performance on two scored datasets and alert if it has degraded.

    Writes a summary and the tables `metrics`, `classes`, `sides` and `confusion_matrices` (non-zero cells only).
    """
    tables = _build_performance_tables(
        _build_comparison(spark, reference, current, target_column, prediction_column)
    )
    with publish(spark, output) as release:
        _write_with_timestamp(release, tables)
        _write_summary(
            release,
            "Model performance",
            _build_performance_summary(release, reference, current),
            summary_output,
        )
    return release


def bundle_performance_report(
    spark: SparkSession,
    reference: str,
    current: str,
    output: str,
    target_column: str = "target_label",
    prediction_column: str = "predicted_label",
) -> Release:
    """Write what `monitor_performance` does, and all of it again nested in one document, `metrics.json`, for audit."""
    comparison = _build_comparison(
        spark, reference, current, target_column, prediction_column
    )
    tables = _build_performance_tables(comparison) | {
        "sides": comparison.nested_sides()
    }
    with publish(spark, output) as release:
        _write_with_timestamp(release, tables)
        metrics_by_dataset = {
            row.side: _serialize_dataset_metrics(row)
            for row in release.table("sides").collect()
        }
        audit_report = {
            "generated_at": release.time.isoformat(timespec="seconds"),
            **_build_alert_summary(release),
            **metrics_by_dataset,
        }
        release.write_document(
            "metrics.json", json.dumps(audit_report, ensure_ascii=False)
        )
        summary = _build_performance_summary(release, reference, current) | {
            "JSON": release.path("metrics.json")
        }
        _write_summary(release, "Model performance", summary, None)
    return release


def _read_monitored_table(
    spark: SparkSession, path: str, text_columns: Sequence[str]
) -> DataFrame:
    return with_text_metrics(read_table(spark, path).drop("row_no"), text_columns)


def _build_comparison(
    spark: SparkSession, reference: str, current: str, *label_columns: str
) -> PerformanceComparison:
    scored_dfs = (
        read_table(spark, path, infer_types=False) for path in (reference, current)
    )
    return PerformanceComparison(*scored_dfs, *label_columns)


def _build_performance_tables(
    comparison: PerformanceComparison,
) -> dict[str, DataFrame]:
    comparison.require_evaluated_rows()
    return {
        "metrics": comparison.metric_deltas(),
        "classes": comparison.class_deltas(),
        "confusion_matrices": comparison.confusion_cells(),
        "sides": comparison.sides(),
    }


def _build_alert_summary(release: Release) -> dict:
    metrics = {row.metric: row for row in release.table("metrics").collect()}
    return {
        "alert_detected": metrics["accuracy"].alert_detected,
        "deltas": {name: metrics[name].delta for name in _SUMMARY_METRICS},
        "classes_with_f1_drop": metrics["accuracy"].classes_with_f1_drop,
    }


def _build_performance_summary(
    release: Release, reference: str, current: str
) -> dict[str, str]:
    alert_summary = _build_alert_summary(release)
    return {
        "Status": "ALERTA" if alert_summary["alert_detected"] else "OK",
        "Reference": reference,
        "Current": current,
        **{
            f"Change in {metric}": f"{delta:+.2%}"
            for metric, delta in alert_summary["deltas"].items()
        },
        "Classes whose F1 fell": ", ".join(alert_summary["classes_with_f1_drop"])
        or "none",
        "Report": release.path("metrics"),
    }


def _serialize_dataset_metrics(dataset_row: Row) -> dict:
    return {
        **{
            name: dataset_row[name]
            for name in ("row_count", "evaluated_rows", "dropped_rows")
        },
        "metrics": {name: dataset_row[name] for name in OVERALL_METRICS},
        "class_metrics": [row.asDict() for row in dataset_row.class_metrics],
        "confusion_matrix": {
            "labels": dataset_row.labels,
            "values": dataset_row.confusion_values,
        },
    }


def _write_with_timestamp(release: Release, tables: Mapping[str, DataFrame]) -> None:
    release.write(
        {
            name: df.withColumn("generated_at", lit(release.time))
            for name, df in tables.items()
        }
    )


def _write_summary(
    release: Release, title: str, summary: Mapping[str, str], summary_output: str | None
) -> None:
    """Write `summary.md` to the release, and a timestamped copy to the `summary_output` directory if set."""
    heading = f"# {title}, {release.time:%Y-%m-%d %H:%M:%S} UTC\n\n"
    markdown = heading + "".join(
        f"- {key}: {value}\n" for key, value in summary.items()
    )
    release.write_document("summary.md", markdown)
    if summary_output:
        file_prefix = title.lower().replace(" ", "_")
        files.write_text(
            release.spark,
            f"{summary_output.rstrip('/')}/{file_prefix}_{release.stamp}.md",
            markdown,
        )
