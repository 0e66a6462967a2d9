"""Imputation, scaling, encoding and feature selection jobs for the product-month dataset.

The scaling jobs also save their fitted steps, which can be loaded with `load_steps` to transform new rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.ml.encoding import OneHot
from starsift.ml.selection import (
    VARIANCE_THRESHOLD,
    VarianceFilter,
    eliminate_features,
    numeric_variances,
)
from starsift.ml.steps import (
    HybridImputer,
    HybridImputerModel,
    RobustScaler,
    ScalerModel,
    save_steps,
    summarize_scaling,
)
from starsift.operators.columns import numeric_columns
from starsift.operators.panel import (
    PANEL_KEYS,
    LABEL_COLUMN,
    numeric_features,
    build_panel_with_product_features,
    risk_dataset,
    with_same_month_label,
    with_yearly_totals,
)
from starsift.operators.profiling import null_report
from starsift.operators.reviews import PRODUCT_ATTRIBUTES
from starsift.operators.sampling import SEED, TEST, TRAIN, part, stratified_split
from starsift.runtime import checkpoint, create_local_df
from starsift.sources.exports import read_reviews
from starsift.sources.releases import Release, publish

# `SplitDataset` leaves the monthly review count unscaled and `select_features` exempts it from the variance filter,
# because consumers use it to weight every rate.
VOLUME_COLUMN = "monthly_reviews"


@dataclass(frozen=True)
class SplitDataset:
    """Train/test split of the risk dataset, both `raw` and `scaled` by steps fitted on the training set only."""

    raw: DataFrame
    scaled: DataFrame
    features: list[str]
    imputer: HybridImputerModel
    scaler: ScalerModel

    @classmethod
    def of(
        cls, reviews: DataFrame, test_size: float = 0.20, seed: int = SEED
    ) -> SplitDataset:
        dataset = checkpoint(risk_dataset(reviews))
        features = numeric_features(dataset)
        raw = checkpoint(
            stratified_split(
                dataset, PANEL_KEYS, LABEL_COLUMN, {TEST: test_size}, seed
            ).drop("class_rows")
        )
        imputer = HybridImputer(
            [*features, "brand", "primary_category"], complete_too=True
        ).fit(part(raw, TRAIN))
        imputed = imputer.transform(raw)
        scaler = RobustScaler([name for name in features if name != VOLUME_COLUMN]).fit(
            part(imputed, TRAIN)
        )
        return cls(raw, scaler.transform(imputed), features, imputer, scaler)


def export_scaled_dataset(spark: SparkSession, reviews: str, output: str) -> Release:
    """Impute and robust-scale all product-months, writing `imputed`, `scaled.csv`, `nulls` and `scaling`.

    The steps are fitted on all rows and the same-month label is used, so the output is suitable for descriptive
    analysis but not for model evaluation.
    """
    dataset = _build_same_month_dataset(spark, reviews)
    imputer = HybridImputer(numeric_features(dataset)).fit(dataset)
    imputed = imputer.transform(dataset)
    scaler = RobustScaler(numeric_features(imputed)).fit(imputed)
    scaled = scaler.transform(imputed)
    with publish(spark, output) as release:
        save_steps([imputer, scaler], release)
        release.write(
            {
                "imputed": imputed,
                "scaled.csv": scaled,
                "nulls": null_report(before=dataset, after=imputed),
                "scaling": summarize_scaling(
                    list(scaler.columns), before=imputed, after=scaled
                ),
            }
        )
    return release


def export_encoded_dataset(spark: SparkSession, reviews: str, output: str) -> Release:
    """Impute and one-hot encode all product-months, writing `encoded` (with yearly totals) and `feature_names`."""
    dataset = _build_same_month_dataset(spark, reviews)
    categorical_cols = [*PANEL_KEYS, "brand", "primary_category"]
    imputer = HybridImputer([*numeric_columns(dataset), *categorical_cols]).fit(dataset)
    imputed = imputer.transform(
        dataset.withColumn("_original_month", col("year_month"))
    )
    encoder = OneHot(categorical_cols).fit(imputed)
    encoded = encoder.transform(with_yearly_totals(imputed)).withColumns(
        {
            "year_month": col("_original_month"),
            "feature_count": lit(encoder.feature_count).cast("bigint"),
        }
    )
    with publish(spark, output) as release:
        release.write(
            {
                "encoded": encoded.drop("_original_month"),
                "feature_names": encoder.feature_names(),
            }
        )
    return release


def export_split_dataset(
    spark: SparkSession,
    reviews: str,
    output: str,
    test_size: float = 0.20,
    seed: int = SEED,
) -> Release:
    """Write the imputed and scaled train/test split as `dataset.csv`, with `nulls` and `scaling` reports.

    The imputer and scaler are fitted on the training set only.
    """
    split = SplitDataset.of(read_reviews(spark, reviews), test_size, seed)
    null_summary = null_report(
        train_before=part(split.raw, TRAIN).select(*split.features),
        train_after=part(split.scaled, TRAIN).select(*split.features),
        test_after=part(split.scaled, TEST).select(*split.features),
    )
    imputed_train = split.imputer.transform(part(split.raw, TRAIN))
    scaling_summary = summarize_scaling(
        list(split.scaler.columns),
        before=imputed_train,
        after=part(split.scaled, TRAIN),
    )
    with publish(spark, output) as release:
        save_steps([split.imputer, split.scaler], release)
        release.write(
            {
                "dataset.csv": split.scaled,
                "nulls": null_summary,
                "scaling": scaling_summary,
            }
        )
    return release


def filter_by_variance(
    spark: SparkSession,
    reviews: str,
    output: str,
    threshold: float = VARIANCE_THRESHOLD,
) -> Release:
    """Drop low-variance numeric and one-hot features, writing `decisions`, the reduced `dataset` and `feature_counts`."""
    dataset = checkpoint(risk_dataset(read_reviews(spark, reviews)))
    features = numeric_features(dataset)
    imputed = (
        HybridImputer([*features, *PRODUCT_ATTRIBUTES]).fit(dataset).transform(dataset)
    )
    selector = VarianceFilter(imputed, features, PRODUCT_ATTRIBUTES, threshold)
    with publish(spark, output) as release:
        release.write(
            {
                "decisions": selector.decisions,
                "dataset": selector.reduce(imputed, [*PANEL_KEYS, LABEL_COLUMN]),
                "feature_counts": selector.counts(),
            }
        )
    return release


def select_features(
    spark: SparkSession, reviews: str, output: str, fewest: int = 5, seed: int = SEED
) -> Release:
    """Run recursive feature elimination on the training set, writing `ranking`, `f1_by_count` and the reduced `dataset`."""
    split = SplitDataset.of(read_reviews(spark, reviews), seed=seed)
    train_df = part(split.scaled, TRAIN)
    above_threshold_df = numeric_variances(train_df, split.features).filter(
        col("variance") > VARIANCE_THRESHOLD
    )
    candidate_features = {
        VOLUME_COLUMN,
        *(row.column_name for row in above_threshold_df.collect()),
    }
    result = eliminate_features(
        train_df, candidate_features, PANEL_KEYS, LABEL_COLUMN, fewest, seed=seed
    )

    selection_stats = (len(result.selected), result.f1_by_count[len(result.selected)])
    ranking = [
        (name, name in result.selected, result.rank(name), *selection_stats)
        for name in split.features
    ]
    schema = "feature string, selected boolean, elimination_rank int, selected_count int, cv_f1 double"
    with publish(spark, output) as release:
        release.write(
            {
                "ranking": create_local_df(spark, ranking, schema),
                "f1_by_count": create_local_df(
                    spark,
                    result.f1_by_count.items(),
                    "feature_count int, mean_f1 double",
                ),
                "dataset": split.scaled.select(
                    *PANEL_KEYS, "split", LABEL_COLUMN, *result.selected
                ),
            }
        )
    return release


def _build_same_month_dataset(spark: SparkSession, reviews: str) -> DataFrame:
    return checkpoint(
        with_same_month_label(
            build_panel_with_product_features(read_reviews(spark, reviews))
        )
    )
