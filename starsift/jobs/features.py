"""Jobs that build and store the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.crosstabs import class_balance
from starsift.operators.panel import (
    LABEL_COLUMN,
    build_panel_with_product_features,
    product_features,
    risk_dataset,
    with_same_month_label,
)
from starsift.operators.reviews import with_review_features
from starsift.sources.exports import read_reviews
from starsift.sources.partitioned import PartitionedOutput
from starsift.sources.releases import Release, publish


def build_review_features(spark: SparkSession, reviews: str, output: str) -> Release:
    """Write the cleaned `reviews` with text, calendar and polarity features, partitioned by `year_month`."""
    features_df = with_review_features(read_reviews(spark, reviews))
    with publish(spark, output) as release:
        release.write({"reviews": PartitionedOutput(features_df, ["year_month"])})
    return release


def build_product_features(spark: SparkSession, reviews: str, output: str) -> Release:
    """Write `products.csv` with each product's volume, ratings, votes, rates and review frequency."""
    with publish(spark, output) as release:
        release.write({"products.csv": product_features(read_reviews(spark, reviews))})
    return release


def build_risk_dataset(spark: SparkSession, reviews: str, output: str) -> Release:
    """Write the modelling `dataset` with the lagged risk label, and its `label_balance`."""
    return _publish_labelled_dataset(risk_dataset(read_reviews(spark, reviews)), output)


def build_same_month_dataset(spark: SparkSession, reviews: str, output: str) -> Release:
    """Write the product-month `dataset` with the same-month decline label, and its `label_balance`."""
    return _publish_labelled_dataset(
        with_same_month_label(
            build_panel_with_product_features(read_reviews(spark, reviews))
        ),
        output,
    )


def _publish_labelled_dataset(dataset: DataFrame, output: str) -> Release:
    with publish(dataset.sparkSession, output) as release:
        release.write({"dataset": dataset})
        balance_df = class_balance(release.table("dataset"), LABEL_COLUMN)
        release.write(
            {
                "label_balance": balance_df.selectExpr(
                    LABEL_COLUMN, "review_count AS product_months", "share_pct"
                )
            }
        )
    return release
