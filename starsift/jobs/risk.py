"""Train, tune, explain and apply the sales-drop risk model."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from starsift.ml.explanation import (
    component_map,
    summarize_components,
    explain_variance_filter,
)
from starsift.ml.risk import RiskClassifier, RiskModel, RiskSettings
from starsift.ml.tuning import (
    BASE_SEARCH,
    ALL_SEARCHES,
    Search,
    evaluate_models,
    run_searches,
)
from starsift.operators.columns import tagged_union
from starsift.operators.joins import LookupTable
from starsift.operators.panel import (
    PANEL_KEYS,
    LABEL_COLUMN,
    monthly_totals,
    risk_dataset,
)
from starsift.operators.performance import class_metrics, confusion_counts
from starsift.operators.reviews import union_exports
from starsift.operators.sampling import (
    FOLDS,
    SEED,
    TEST,
    TRAIN,
    part,
    stratified_split,
    validate_disjoint_splits,
)
from starsift.operators.scores import (
    binary_metrics,
    classification_report,
    compare_with_baseline,
    leaderboard,
)
from starsift.runtime import checkpoint, run_concurrently, create_local_df
from starsift.sources.exports import read_reviews
from starsift.sources.releases import Release, latest, publish


def split_risk_dataset(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Build the risk dataset with a `split` column (train, test or unseen). Shared by all risk jobs."""
    return checkpoint(
        stratified_split(
            checkpoint(risk_dataset(reviews)), PANEL_KEYS, LABEL_COLUMN, seed=seed
        ).drop("class_rows")
    )


def train_risk_model(
    spark: SparkSession,
    reviews: str,
    output: str,
    seed: int = SEED,
    settings: RiskSettings = RiskSettings(),
) -> Release:
    """Fit the model on the training split and save it with the `predictions` for all rows.

    `metrics` (including confusion counts) and `classes` are reported per split. `fit_evidence` records how
    many rows each step was fitted on.
    """
    dataset = split_risk_dataset(read_reviews(spark, reviews), seed)
    validate_disjoint_splits(dataset, PANEL_KEYS)
    model = RiskClassifier(settings).fit(part(dataset, TRAIN))
    predictions = model.transform(dataset).select(
        *PANEL_KEYS, "split", LABEL_COLUMN, "probability", "prediction"
    )
    with publish(spark, output) as release:
        model.save_to(release)
        release.write(
            {"predictions": predictions, "fit_evidence": model.fit_evidence(spark)}
        )
        scored_df = release.table("predictions").withColumnRenamed(
            LABEL_COLUMN, "outcome"
        )
        counts = confusion_counts(scored_df, "outcome", "prediction", ["split"])
        release.write(
            {
                "metrics": binary_metrics(scored_df, ["split"]),
                "classes": class_metrics(counts, ["split"]),
            }
        )
    return release


def score_risk_batch(
    spark: SparkSession, model: str, history: str, batch: str, output: str
) -> Release:
    """Write the saved model's `predictions` for the product-months present in a batch of reviews.

    `model` is the output path of a training or tuning job. The history provides the earlier months and
    product totals required by the features. Nothing is refitted.
    """
    risk_model = RiskModel.load_from(latest(spark, model))
    batch_df = read_reviews(spark, batch)
    batch_keys = checkpoint(
        monthly_totals(batch_df, ["review_rows"]).select(
            struct(*PANEL_KEYS).alias("touched")
        )
    )
    history_df = read_reviews(spark, history)
    products = LookupTable(
        batch_keys.select("touched.product_name").distinct(), ["product_name"]
    )
    # Prefilter only when the products can be broadcast; otherwise aggregating all reviews is cheaper than the shuffle.
    if products.is_small:
        history_df = history_df.join(
            broadcast(products.table), "product_name", "left_semi"
        )
    dataset = risk_dataset(union_exports(history_df, batch_df))
    scored_df = risk_model.transform(
        dataset.join(batch_keys, struct(*PANEL_KEYS) == col("touched"), "left_semi")
    )
    with publish(spark, output) as release:
        release.write(
            {
                "predictions": scored_df.select(
                    *PANEL_KEYS,
                    "monthly_reviews",
                    LABEL_COLUMN,
                    "probability",
                    "prediction",
                )
            }
        )
    return release


def tune_risk_model(
    spark: SparkSession,
    reviews: str,
    output: str,
    folds: int = FOLDS,
    seed: int = SEED,
    searches: Sequence[Search] = ALL_SEARCHES,
) -> Release:
    """Run random searches on the training split, then rank each search's best model on the test split.

    Saves each of these models, and the top-ranked one as `model`. Output tables: the ranked `candidates`;
    `test_metrics` and `classes` at the default and any tuned threshold; the `leaderboard` at each run's final
    threshold; `effort` (fit counts and runtime); and, where applicable, the out-of-fold `thresholds` and the
    `base_comparison`.
    """
    dataset = split_risk_dataset(read_reviews(spark, reviews), seed)
    start_time = time.perf_counter()
    results = run_searches(part(dataset, TRAIN), searches, folds, seed)
    search_stats = [
        (results.fits // folds, folds, results.fits, time.perf_counter() - start_time)
    ]

    test_metrics = checkpoint(evaluate_models(results.winners, part(dataset, TEST)))
    is_final = (col("variant") == "tuned") | ~col("run_name").isin(list(results.sweeps))
    leaderboard_df = checkpoint(
        leaderboard(test_metrics.filter(is_final).drop("variant"))
    )
    tables = {
        "candidates": results.candidates,
        "test_metrics": test_metrics,
        "classes": classification_report(test_metrics, ["run_name", "variant"]),
        "leaderboard": leaderboard_df,
        "effort": create_local_df(
            spark, search_stats, "candidates int, folds int, fits int, seconds double"
        ),
    }
    if results.sweeps:
        tables["thresholds"] = tagged_union("run_name", **results.sweeps)
    if BASE_SEARCH.name in results.winners:
        tables["base_comparison"] = compare_with_baseline(
            leaderboard_df, BASE_SEARCH.name
        )
    with publish(spark, output) as release:
        release.write(tables)
        models = {f"models/{name}": model for name, model in results.winners.items()}
        models["model"] = results.winners[
            leaderboard_df.filter("is_best").head().run_name
        ]
        run_concurrently(
            spark,
            [partial(model.save_to, release, name) for name, model in models.items()],
        )
    return release


def explain_risk_model(
    spark: SparkSession, reviews: str, output: str, seed: int = SEED
) -> Release:
    """Fit the model and write its PCA `components`, their `loadings`, the selected `features` and a `component_map`."""
    dataset = split_risk_dataset(read_reviews(spark, reviews), seed)
    train_df = part(dataset, TRAIN)
    model = RiskClassifier().fit(train_df)
    with publish(spark, output) as release:
        release.write(
            {
                "components": summarize_components(spark, model),
                "loadings": model.components.loadings(spark),
                "features": explain_variance_filter(model, train_df),
                "component_map": component_map(model, train_df, dataset),
            }
        )
    return release
