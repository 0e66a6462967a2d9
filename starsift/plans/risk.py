"""Training, validation, tuning and explanation of the sales-drop risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from starsift.jobs import risk, risk_upkeep
from starsift.ml.explanation import permutation_importance
from starsift.ml.risk import RiskClassifier
from starsift.ml.tuning import BASE_SEARCH, BROAD_SEARCH, NARROW_SEARCH, CrossValidation
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN, risk_dataset
from starsift.operators.sampling import TEST, TRAIN, part
from starsift.operators.scores import METRICS
from starsift.plans.running import run_job
from starsift.runtime import checkpoint, make_scratch_path
from starsift.sources.tables import load, table_path

_HYPERPARAMETER_COLUMNS = ("variance_threshold", "pca_share", "c", "penalty")


def risk_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the risk model on the training set and return each product-month's split and predicted risk."""
    return run_job(risk.train_risk_model, spark, data_dir, "reviews").table(
        "predictions"
    )


def risk_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to score the product-months affected by recent reviews."""
    model_path = run_job(risk.train_risk_model, spark, data_dir, "reviews").output
    history_path = table_path(data_dir, "reviews")
    batch_path = table_path(data_dir, "recent_reviews")
    return risk.score_risk_batch(
        spark,
        model_path,
        history_path,
        batch_path,
        make_scratch_path(spark, "risk_scores"),
    ).table("predictions")


def risk_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation and return per-fold metrics with their mean and standard deviation."""
    risk_df = checkpoint(risk_dataset(load(spark, data_dir, "reviews")))
    return CrossValidation(risk_df).stability().drop("model")


def risk_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold risk predictions for training rows, with nulls for test and unseen rows."""
    split_df = risk.split_risk_dataset(load(spark, data_dir, "reviews"))
    out_of_fold_df = (
        CrossValidation(part(split_df, TRAIN), keep=[*PANEL_KEYS, "split"])
        .out_of_fold()
        .withColumnRenamed("outcome", LABEL_COLUMN)
    )
    holdout_df = split_df.filter(col("split") != TRAIN).select(
        *PANEL_KEYS, LABEL_COLUMN, "split"
    )
    return holdout_df.unionByName(
        out_of_fold_df.drop("model"), allowMissingColumns=True
    )


def risk_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 50 random hyperparameter candidates by cross-validated F1, with test metrics for the best one."""
    release = run_job(
        risk.tune_risk_model, spark, data_dir, "reviews", searches=[BROAD_SEARCH]
    )
    best_run = release.table("leaderboard").head()
    return release.table("candidates").select(
        "candidate",
        *_HYPERPARAMETER_COLUMNS,
        "class_weight",
        *(f"mean_{metric}" for metric in METRICS),
        "std_f1",
        col("score_rank").alias("f1_rank"),
        "is_best",
        *(
            when(col("is_best"), best_run[metric])
            .cast("double")
            .alias(f"test_{metric}")
            for metric in ("f1", "roc_auc")
        ),
    )


def risk_search_with_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the narrow search's best model at the default and tuned thresholds.

    The threshold is tuned on out-of-fold predictions.
    """
    test_metrics_df = run_job(
        risk.tune_risk_model, spark, data_dir, "reviews", searches=[NARROW_SEARCH]
    ).table("test_metrics")
    return test_metrics_df.select(
        "variant",
        "threshold",
        *_HYPERPARAMETER_COLUMNS,
        "tp",
        "fp",
        "fn",
        "tn",
        *METRICS,
    )


def risk_search_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline and the best model from each of the six searches on the test set.

    Includes each metric's gain over the baseline.
    """
    leaderboard_df = run_job(risk.tune_risk_model, spark, data_dir, "reviews").table(
        "leaderboard"
    )
    baseline_run = leaderboard_df.filter(col("run_name") == BASE_SEARCH.name).head()
    gain_columns = {
        f"{metric}_gain": col(metric) - baseline_run[metric] for metric in METRICS
    }
    return leaderboard_df.withColumns(gain_columns)


def risk_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank input columns by permutation importance, measured as the drop in test F1."""
    split_df = risk.split_risk_dataset(load(spark, data_dir, "reviews"))
    return permutation_importance(
        RiskClassifier().fit(part(split_df, TRAIN)), part(split_df, TEST)
    )


def risk_model_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance ratio, model coefficient and top features."""
    return run_job(risk.explain_risk_model, spark, data_dir, "reviews").table(
        "components"
    )


def tuned_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the best model saved by the random search.

    Covers feature importance, principal components, fold stability and per-class test metrics.
    """
    model_path = run_job(
        risk.tune_risk_model, spark, data_dir, "reviews", searches=[BROAD_SEARCH]
    ).output
    reviews_path = table_path(data_dir, "reviews")
    output_path = make_scratch_path(spark, "risk_audit")
    return risk_upkeep.audit_risk_model(
        spark, model_path, reviews_path, output_path
    ).table("audit")


def risk_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model on new months in the recent reviews.

    The results are compared with its original test metrics and with a retrained model.
    """
    model_store_path = run_job(risk.train_risk_model, spark, data_dir, "reviews").output
    history_path = table_path(data_dir, "reviews")
    batch_path = table_path(data_dir, "recent_reviews")
    return risk_upkeep.refresh_risk_model(
        spark, history_path, batch_path, model_store_path
    ).table("evaluations")


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product-month with a model trained only on earlier years, adding the test year's F1 and ROC-AUC."""
    release = run_job(risk_upkeep.backtest_risk_model, spark, data_dir, "reviews")
    predictions_df = release.table("predictions")
    yearly_metrics_df = release.table("years").selectExpr(
        "test_year", "f1 AS year_f1", "roc_auc AS year_roc_auc"
    )
    return predictions_df.join(
        broadcast(yearly_metrics_df), "test_year", "left"
    ).select(*predictions_df.columns, *yearly_metrics_df.columns[1:])


def risk_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input column's contribution to each product-month's risk score, ranked by magnitude."""
    model_path = run_job(risk.train_risk_model, spark, data_dir, "reviews").output
    reviews_path = table_path(data_dir, "reviews")
    output_path = make_scratch_path(spark, "risk_reasons")
    return (
        risk_upkeep.explain_risk_scores(spark, model_path, reviews_path, output_path)
        .table("reasons")
        .select(
            *PANEL_KEYS,
            "column_name",
            "split",
            "probability",
            "log_odds",
            "base_log_odds",
            "contribution",
            "reason_rank",
        )
    )
