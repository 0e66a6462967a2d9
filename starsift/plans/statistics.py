"""Distributions, correlations and outliers for ratings, votes and text lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.sentiment import SENTIMENTS
from starsift.functions.text import fill_text
from starsift.jobs import exploration
from starsift.operators import association, distributions, outliers
from starsift.operators.reviews import (
    CORRELATED_VARIABLES,
    NUMERIC_VARIABLES,
    filter_rated_reviews,
    with_variables,
)
from starsift.plans.running import run_job
from starsift.sources.tables import load

APPROX_PERCENTILES = (1, 25, 50, 75, 90, 95, 99)
WINSORIZED_VARIABLES = ("num_helpful", "review_length_chars", "review_length_words")
# Potentially redundant columns, mapped to the fill value for their nulls.
ASSOCIATION_FILL_VALUES = {
    "brand": "missing",
    "manufacturer": "missing",
    "username": "unknown",
}


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's exact quantiles and moments, and classify its distribution shape."""
    return distributions.numeric_summary(_load_distribution(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's approximate percentiles with a relative rank error of at most 0.001."""
    return distributions.approx_quantiles(
        _load_review_variables(spark, data_dir), NUMERIC_VARIABLES, APPROX_PERCENTILES
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of counts and densities per variable and sentiment."""
    return distributions.histograms(
        filter_rated_reviews(load(spark, data_dir, "reviews")),
        NUMERIC_VARIABLES,
        by=["sentiment"],
    )


def numeric_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each variable's central tendency, spread and range by sentiment."""
    reviews_df = filter_rated_reviews(load(spark, data_dir, "reviews"))
    return distributions.summary_by_class(
        reviews_df, NUMERIC_VARIABLES, "sentiment", SENTIMENTS
    )


def trimmed_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per variable and sentiment, trimming the top 5% to keep the plot readable."""
    return distributions.trimmed_box_plot_stats(
        _load_review_variables(spark, data_dir), NUMERIC_VARIABLES, "sentiment"
    )


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations, classify their strength and flag highly correlated pairs."""
    return association.pearson_pairs(
        _load_review_variables(spark, data_dir), CORRELATED_VARIABLES
    )


def spearman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations."""
    return association.spearman_pairs(
        _load_review_variables(spark, data_dir), CORRELATED_VARIABLES
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's variance inflation factor (VIF) to measure multicollinearity."""
    return association.variance_inflation(
        _load_review_variables(spark, data_dir), NUMERIC_VARIABLES
    )


def categorical_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redundancy between brand, manufacturer and username using Cramér's V and the exact match rate."""
    filled_columns = (
        fill_text(name, fill_value).alias(name)
        for name, fill_value in ASSOCIATION_FILL_VALUES.items()
    )
    reviews_df = load(spark, data_dir, "reviews").select(*filled_columns)
    return association.categorical_association(reviews_df, reviews_df.columns)


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each variable's outliers using the interquartile range (IQR) rule."""
    distribution_df = _load_distribution(spark, data_dir)
    return outliers.iqr_summary(
        distribution_df, outliers.outlier_limits(distribution_df)
    )


def zscore_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each variable's outliers more than three standard deviations from the mean."""
    distribution_df = _load_distribution(spark, data_dir)
    return outliers.zscore_summary(
        distribution_df, outliers.outlier_limits(distribution_df)
    )


def outlier_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier reviews with the variables flagged by each rule."""
    return (
        run_job(exploration.find_outliers, spark, data_dir, "reviews")
        .table("outliers")
        .drop(*NUMERIC_VARIABLES)
    )


def typical_length_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews up to the 95th percentile of word count so that very long ones do not distort plots."""
    lengths_df = _load_review_variables(spark, data_dir).select(
        "row_no", "review_length_words", "sentiment"
    )
    return outliers.filter_up_to_quantile(lengths_df, "review_length_words")


def winsorized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's votes and lengths, both raw and winsorized at the 1st and 99th percentiles."""
    return outliers.winsorize(
        _load_review_variables(spark, data_dir).select("row_no", *WINSORIZED_VARIABLES),
        WINSORIZED_VARIABLES,
    )


def _load_review_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_variables(load(spark, data_dir, "reviews"))


def _load_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.distribution(
        _load_review_variables(spark, data_dir), NUMERIC_VARIABLES
    )
