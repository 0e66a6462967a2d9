"""Maintenance jobs for the risk model: auditing, score explanation, backtesting, and retraining with promotion."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct

from starsift.jobs.risk import split_risk_dataset
from starsift.ml.backtest import backtest_by_year
from starsift.ml.explanation import (
    component_map,
    summarize_components,
    explain_variance_filter,
    permutation_importance,
    compute_feature_contributions,
)
from starsift.ml.risk import RiskClassifier, RiskModel, RiskSettings
from starsift.ml.tuning import CrossValidation
from starsift.operators.columns import stack_numbers, tagged_union, union_all
from starsift.operators.panel import (
    PANEL_KEYS,
    LABEL_COLUMN,
    monthly_totals,
    risk_dataset,
)
from starsift.operators.performance import CLASS_METRICS, PerformanceComparison
from starsift.operators.reviews import union_exports
from starsift.operators.sampling import FOLDS, SEED, TEST, TRAIN, part, stratified_split
from starsift.operators.scores import (
    DEFAULT_THRESHOLD,
    binary_metrics,
    classification_report,
    compare_with_baseline,
)
from starsift.runtime import checkpoint, run_concurrently, create_local_df
from starsift.sources.exports import read_reviews
from starsift.sources.releases import Release, latest, publish

_CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
_PREDICTION_EXPRS = (
    *PANEL_KEYS,
    "split",
    LABEL_COLUMN,
    "probability",
    f"int(probability > {DEFAULT_THRESHOLD}D) AS prediction",
)


def audit_risk_model(
    spark: SparkSession,
    model: str,
    reviews: str,
    output: str,
    folds: int = FOLDS,
    seed: int = SEED,
) -> Release:
    """Audit a trained or tuned model at a decision threshold of 0.5. `seed` must match the model's split seed.

    `audit` holds permutation importance, PCA components, cross-validation stability and per-class test metrics in long
    format. Only the cross-validation folds are refitted. Details are written to `confusion_matrix`, `features`
    (selected and dropped), `components` (with their top features) and `component_map`.
    """
    risk_model = replace(RiskModel.load_from(latest(spark, model)), threshold=None)
    dataset = split_risk_dataset(read_reviews(spark, reviews), seed)
    train_df = part(dataset, TRAIN)
    test_df = part(dataset, TEST)
    importance, stability, test_metrics = run_concurrently(
        spark,
        [
            partial(permutation_importance, risk_model, test_df, seed=seed),
            lambda: checkpoint(
                CrossValidation(dataset, [risk_model.settings], folds, seed).stability()
            ),
            lambda: checkpoint(
                _compute_metrics(risk_model.transform(test_df), []).fillna(
                    0, _CONFUSION_COLUMNS
                )
            ),
        ],
    )
    components = summarize_components(spark, risk_model)
    stability_exprs = {
        "concat('fold_', fold)": "metric_value",
        "'mean'": "metric_mean",
        "'std'": "metric_std",
    }
    sections = tagged_union(
        "section",
        importance=_unpivot_metrics(
            importance, "column_name", ["importance_mean", "importance_std"]
        ),
        components=_unpivot_metrics(
            components,
            "concat('PC', component)",
            ["explained_ratio", "cumulative_ratio", "coefficient"],
        ),
        stability=union_all(
            stability.selectExpr(
                f"{item_expr} AS item", "metric", f"{value_column} AS metric_value"
            ).distinct()
            for item_expr, value_column in stability_exprs.items()
        ),
        classes=_unpivot_metrics(
            classification_report(test_metrics, []),
            "label",
            [*CLASS_METRICS, "support"],
        ),
    )
    setting_columns = {
        name: lit(value) for name, value in asdict(risk_model.settings).items()
    }
    confusion_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (target_label, predicted_label, row_count)"
    with publish(spark, output) as release:
        release.write(
            {
                "audit": sections.select(
                    "section", "item", "metric", "metric_value"
                ).withColumns(setting_columns),
                "confusion_matrix": test_metrics.selectExpr(confusion_expr),
                "features": explain_variance_filter(risk_model, train_df),
                "components": components,
                "component_map": component_map(risk_model, train_df, dataset),
            }
        )
    return release


def explain_risk_scores(
    spark: SparkSession, model: str, reviews: str, output: str, seed: int = SEED
) -> Release:
    """Write `reasons`: each input column's contribution to the log-odds of every product-month.

    `model` is the output path of a training or tuning job, and `seed` must match its split seed. `inputs` summarizes
    each column's mean absolute contribution and the number of product-months for which it is the top reason.
    """
    dataset = split_risk_dataset(read_reviews(spark, reviews), seed)
    contributions = compute_feature_contributions(
        RiskModel.load_from(latest(spark, model)),
        part(dataset, TRAIN),
        dataset,
        [*PANEL_KEYS, "split"],
    )
    with publish(spark, output) as release:
        release.write({"reasons": contributions})
        agg_exprs = expr("avg(abs(contribution)) AS mean_effect"), expr(
            "count_if(reason_rank = 1) AS first_reasons"
        )
        release.write(
            {"inputs": release.table("reasons").groupBy("column_name").agg(*agg_exprs)}
        )
    return release


def backtest_risk_model(
    spark: SparkSession,
    reviews: str,
    output: str,
    settings: RiskSettings = RiskSettings(),
) -> Release:
    """Estimate production performance by scoring each year with a model fitted on the preceding years.

    `predictions` contains every dated product-month; `years` contains confusion counts and metrics per scored year.
    """
    predictions = backtest_by_year(
        risk_dataset(read_reviews(spark, reviews), point_in_time=True), settings
    )
    with publish(spark, output) as release:
        release.write({"predictions": predictions})
        release.write(
            {
                "years": _compute_metrics(
                    release.table("predictions").dropna(subset="probability"),
                    ["test_year"],
                )
            }
        )
    return release


def refresh_risk_model(
    spark: SparkSession,
    history: str,
    batch: str,
    output: str,
    held_out_share: float = 0.25,
    seed: int = SEED,
) -> Release:
    """Evaluate the production model on a batch's new product-months, retrain, and promote the candidate if better.

    `output` is the model store that a training or tuning job published to. The new release contains the `candidate`,
    its metadata in `version.json`, and the `evaluations`. Its `model` is the current production model, so scoring,
    which loads the latest release, uses the candidate only if it was promoted. Earlier releases are not modified.
    """
    latest_release = latest(spark, output)
    production_model = RiskModel.load_from(latest_release)
    history_df = read_reviews(spark, history)
    dataset = _build_holdout_dataset(
        history_df, read_reviews(spark, batch), held_out_share, seed
    )
    retrained_model = RiskClassifier(production_model.settings).fit(
        part(dataset, TRAIN).drop("is_new")
    )
    models = {
        "production": production_model,
        "candidate": replace(retrained_model, threshold=production_model.threshold),
    }

    if latest_release.has_table("predictions"):
        reference_df = latest_release.table("predictions")
    else:
        reference_df = production_model.transform(split_risk_dataset(history_df, seed))
    predictions = {"reference": reference_df} | {
        name: model.transform(dataset) for name, model in models.items()
    }
    predictions = {
        name: checkpoint(part(df, TEST).selectExpr(*_PREDICTION_EXPRS))
        for name, df in predictions.items()
    }
    metrics = checkpoint(
        _compute_metrics(tagged_union("run_name", **predictions), ["run_name"])
    )

    metric_deltas = PerformanceComparison(
        predictions["reference"], predictions["production"], LABEL_COLUMN, "prediction"
    ).metric_deltas()
    is_promoted = (
        not compare_with_baseline(metrics, "production")
        .filter("run_name = 'candidate' AND beats_base")
        .isEmpty()
    )
    new_row_count, new_positive_count = (
        dataset.filter("is_new")
        .selectExpr("count(*)", f"count_if({LABEL_COLUMN} = 1)")
        .head()
    )
    alert_detected = not predictions["production"].isEmpty() and bool(
        metric_deltas.head().alert_detected
    )
    status_df = create_local_df(
        spark,
        [
            (name, new_row_count, new_positive_count, alert_detected, is_promoted)
            for name in predictions
        ],
        "run_name string, new_rows bigint, new_positives bigint, alert_detected boolean, promoted boolean",
    )
    evaluations = (
        status_df.join(metrics, "run_name", "left")
        .fillna(0, _CONFUSION_COLUMNS)
        .selectExpr(
            *(
                "run_name AS evaluation",
                "new_rows",
                "new_positives",
                *_CONFUSION_COLUMNS,
            ),
            *("accuracy", "f1", "roc_auc", "alert_detected", "promoted"),
        )
    )
    serving_name = "candidate" if is_promoted else "production"
    with publish(spark, output) as release:
        models["candidate"].save_to(release, "candidate")
        models[serving_name].save_to(release)
        release.write(
            {"evaluations": evaluations, "predictions": predictions[serving_name]}
        )
        version_metadata = {
            "trained_at": release.time.isoformat(),
            "inputs": {
                "history": history,
                "batch": batch,
                "production": latest_release.path("model"),
            },
            "settings": asdict(production_model.settings),
            "metrics": release.table("evaluations")
            .filter("evaluation = 'candidate'")
            .head()
            .asDict(),
        }
        release.write_document("version.json", json.dumps(version_metadata, indent=2))
    return release


def _build_holdout_dataset(
    history: DataFrame, batch: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    """Build the full dataset, flag product-months absent from the history as `is_new`, and hold out a fraction of them."""
    history_keys = monthly_totals(history, ["review_rows"]).select(
        struct(*PANEL_KEYS).alias("known")
    )
    dataset = risk_dataset(union_exports(history, batch)).join(
        history_keys, struct(*PANEL_KEYS) == col("known"), "left"
    )
    flagged_df = checkpoint(dataset.withColumn("is_new", isnull("known")).drop("known"))
    new_df = stratified_split(
        flagged_df.filter("is_new"),
        PANEL_KEYS,
        LABEL_COLUMN,
        {TEST: test_fraction},
        seed,
    ).drop("class_rows")
    return checkpoint(
        flagged_df.filter("NOT is_new")
        .withColumn("split", lit(TRAIN))
        .unionByName(new_df)
    )


def _compute_metrics(scored_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return binary_metrics(
        scored_df.withColumnRenamed(LABEL_COLUMN, "outcome"), group_columns
    )


def _unpivot_metrics(
    wide_df: DataFrame, item_expr: str, metric_columns: Sequence[str]
) -> DataFrame:
    keyed_df = wide_df.withColumn("item", expr(item_expr))
    return stack_numbers(keyed_df, metric_columns, ["item"]).toDF(
        "item", "metric", "metric_value"
    )
