"""Command-line interface for running a job. Options are generated from each job's function signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql.streaming import StreamingQuery

from starsift.jobs import (
    cleaning,
    datasets,
    exploration,
    features,
    labels,
    monitoring,
    risk,
    risk_upkeep,
    run_tracking,
    sentiment,
    sentiment_studies,
    store,
)
from starsift.ml.tuning import ALL_SEARCHES, Search
from starsift.runtime import build_session
from starsift.sources.releases import Release
from starsift.streaming import jobs as streams

JOBS = (
    cleaning.ingest_exports,
    store.load_review_store,
    store.merge_review_batch,
    store.compact_review_store,
    cleaning.deduplicate_reviews,
    cleaning.merge_spellings,
    cleaning.rebalance_reviews,
    exploration.explore_reviews,
    exploration.find_outliers,
    features.build_review_features,
    features.build_product_features,
    features.build_risk_dataset,
    features.build_same_month_dataset,
    labels.store_risk_labels,
    labels.merge_risk_labels,
    datasets.export_scaled_dataset,
    datasets.export_encoded_dataset,
    datasets.export_split_dataset,
    datasets.filter_by_variance,
    datasets.select_features,
    risk.train_risk_model,
    risk.tune_risk_model,
    risk.explain_risk_model,
    risk.score_risk_batch,
    risk_upkeep.audit_risk_model,
    risk_upkeep.explain_risk_scores,
    risk_upkeep.backtest_risk_model,
    risk_upkeep.refresh_risk_model,
    sentiment.train_sentiment_models,
    sentiment.fit_sentiment_model,
    sentiment.compare_sentiment_models,
    sentiment.score_sentiment_batch,
    sentiment_studies.find_rating_mismatches,
    sentiment_studies.study_class_imbalance,
    run_tracking.log_daily_runs,
    run_tracking.rank_logged_runs,
    monitoring.monitor_drift,
    monitoring.monitor_quality,
    monitoring.monitor_performance,
    monitoring.bundle_performance_report,
    streams.track_product_months,
    streams.watch_performance,
    streams.watch_category_drift,
    streams.classify_arrivals,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its output path."""
    options = vars(_parser().parse_args(argv))
    job = options["job"]
    result = job(build_session(), **_build_kwargs(job, options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    print(result.path("") if isinstance(result, Release) else options["output"])


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Product-review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _get_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return `(name, type, default)` for each parameter of a job or settings class, excluding `spark`."""
    type_hints = get_type_hints(target)
    parameters = inspect.signature(target).parameters
    return [
        (name, type_hints[name], parameter.default)
        for name, parameter in parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, param_type, default in _get_parameters(target):
        if is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        value_type = get_args(param_type)[0] if get_args(param_type) else param_type
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_search_named if value_type is Search else value_type,
            nargs="*" if get_origin(param_type) is Sequence else None,
            required=default is inspect.Parameter.empty,
            default=default,
            help=(
                f"default: {default}"
                if isinstance(default, (str, int, float))
                else None
            ),
        )


def _build_kwargs(target: Callable, options: dict[str, Any]) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, options))
            if is_dataclass(param_type)
            else options[name]
        )
        for name, param_type, _ in _get_parameters(target)
    }


def _search_named(name: str) -> Search:
    searches = {search.name: search for search in ALL_SEARCHES}
    if name not in searches:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(searches)}")
    return searches[name]
