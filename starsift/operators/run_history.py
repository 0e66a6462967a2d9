"""Build run log records from a model's daily results and rank them within each experiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_format, expr, lit, when

from starsift.functions.dates import to_utc_date
from starsift.functions.expressions import constant, round_for_comparison
from starsift.operators.columns import require_columns
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import running_totals
from starsift.operators.performance import (
    class_metrics,
    confusion_counts,
    overall_metrics,
)
from starsift.runtime import checkpoint

RANKING_METRICS = ("f1_macro", "accuracy")

_DAILY_RUN_KEYS = ["experiment", "run_date"]


def build_daily_runs(
    scored: DataFrame,
    experiment: str,
    time_col: str,
    target_col: str,
    prediction_col: str,
) -> DataFrame:
    """Build one run per UTC day, evaluated on the rows with a non-null target and prediction.

    Metrics cover only the labels present in those rows. A day without such rows has 0 `evaluated_rows`
    and null metrics. Rows with a null timestamp are dropped.
    """
    require_columns([time_col, target_col, prediction_col], scored=scored)
    dated = scored.withColumn("run_date", to_utc_date(time_col)).dropna(
        subset="run_date"
    )
    counts = checkpoint(
        confusion_counts(dated, target_col, prediction_col, ["run_date"])
    )
    daily_metrics = overall_metrics(
        class_metrics(counts.dropna(), ["run_date"]), ["run_date"]
    )
    metrics_sql = "map('evaluated_rows', double(coalesce(evaluated_rows, 0)), 'accuracy', accuracy, 'f1_macro', macro_f1)"
    parameters = {
        "time_column": time_col,
        "target_column": target_col,
        "prediction_column": prediction_col,
    }
    return (
        counts.select("run_date")
        .distinct()
        .join(daily_metrics, "run_date", "left")
        .select(
            lit(experiment).alias("experiment"),
            concat(lit(f"{experiment}_"), date_format("run_date", "yyyyMMdd")).alias(
                "run_name"
            ),
            "run_date",
            constant(parameters, "map<string, string>").alias("parameters"),
            expr(f"{metrics_sql} AS metrics"),
        )
    )


def with_run_ranks(
    runs: DataFrame, metrics: Sequence[str] = RANKING_METRICS
) -> DataFrame:
    """Add `run_rank` within each experiment, and `best_so_far`: the best-ranked run on or before each run's date.

    Runs are ordered by each of `metrics` descending, then by date and name ascending. A run missing any of the metrics
    has a null rank. The `best_so_far` window sees only each day's best run, so it scales to any number of runs.
    """
    sort_keys = {
        f"_shortfall_{i}": -round_for_comparison(col("metrics")[name])
        for i, name in enumerate(metrics)
    }
    is_ranked = expr(" AND ".join(f"{name} IS NOT NULL" for name in sort_keys))
    flagged = runs.withColumns(sort_keys).withColumn("_ranked", is_ranked.cast("int"))
    cumulative = running_totals(
        flagged, ["experiment"], [*sort_keys, "run_date", "run_name"], ["_ranked"]
    )
    ranked = cumulative.select(
        *runs.columns,
        when(is_ranked, col("_ranked_upto")).cast("int").alias("run_rank"),
    )
    daily_best = ranked.groupBy(*_DAILY_RUN_KEYS).agg(
        expr("min(if(run_rank IS NULL, NULL, struct(run_rank, run_name))) AS best")
    )
    best_so_far_sql = "(min(best) OVER (PARTITION BY experiment ORDER BY run_date)).run_name AS best_so_far"
    return join_lookup(
        ranked,
        daily_best.selectExpr(*_DAILY_RUN_KEYS, best_so_far_sql),
        _DAILY_RUN_KEYS,
    )
