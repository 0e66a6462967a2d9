"""Jobs that append to and query the run log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from starsift.operators.run_history import (
    RANKING_METRICS,
    build_daily_runs,
    with_run_ranks,
)
from starsift.sources.releases import Release, publish
from starsift.sources.run_log import RunLog
from starsift.sources.tables import read_table


def log_daily_runs(
    spark: SparkSession,
    scored: str,
    output: str,
    experiment: str,
    time_column: str = "scored_at",
    target_column: str = "target_label",
    prediction_column: str = "predicted_label",
) -> RunLog:
    """Log one run per day of a model's scored rows, with its accuracy and macro F1.

    `output` is the run log path. Logged days are never overwritten, so log a day only once its labels are available.
    """
    log = RunLog(spark, output)
    log.append(
        build_daily_runs(
            read_table(spark, scored),
            experiment,
            time_column,
            target_column,
            prediction_column,
        )
    )
    return log


def rank_logged_runs(
    spark: SparkSession,
    log: str,
    output: str,
    first_date: str = date.min.isoformat(),
    last_date: str = date.max.isoformat(),
    metrics: Sequence[str] = RANKING_METRICS,
) -> Release:
    """Write `standings` for the runs in a date range: each run's rank within its experiment and the running best."""
    runs = RunLog(spark, log).read(
        date.fromisoformat(first_date), date.fromisoformat(last_date)
    )
    with publish(spark, output) as release:
        release.write({"standings": with_run_ranks(runs, metrics)})
    return release
