"""Queries for sentiment class distribution, sampling, stratified splits and rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import year_month
from starsift.functions.sentiment import NEGATIVE, POSITIVE
from starsift.jobs import cleaning
from starsift.operators import crosstabs, sampling
from starsift.operators.reviews import (
    CROSSTAB_COLUMNS,
    NUMERIC_VARIABLES,
    filter_rated_reviews,
    review_timestamp,
    with_length_segment,
    with_variables,
)
from starsift.plans.running import run_job
from starsift.runtime import checkpoint
from starsift.sources.tables import load


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and balancing weight of each sentiment class, and the degree of imbalance."""
    return crosstabs.class_balance(_load_rated_reviews(spark, data_dir), "sentiment")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each star rating, including ratings outside 1-5."""
    ratings = crosstabs.class_balance(load(spark, data_dir, "reviews"), "review_rating")
    return ratings.select("review_rating", "review_count", "share_pct")


def sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment counts and shares per category, brand, manufacturer, product and recommendation."""
    return crosstabs.crosstab_by_column(
        _load_rated_reviews(spark, data_dir), CROSSTAB_COLUMNS
    ).drop("total_reviews")


def ranked_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's top ten values by negative and by positive share, among those with at least 20 reviews."""
    crosstab = crosstabs.crosstab_by_column(
        _load_rated_reviews(spark, data_dir), CROSSTAB_COLUMNS
    )
    return crosstabs.ranked_class_share(crosstab, [NEGATIVE, POSITIVE])


def top_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution of the five largest product categories."""
    return crosstabs.top_category_sentiment_shares(
        with_variables(load(spark, data_dir, "reviews")), "primary_category"
    )


def length_segment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution of very short, short, medium and long reviews."""
    segmented = with_length_segment(_load_rated_reviews(spark, data_dir))
    return crosstabs.sentiment_shares(segmented, ["segment", "segment_order"]).drop(
        "classified_count"
    )


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution per month."""
    reviews = _load_rated_reviews(spark, data_dir)
    reviews_with_month = reviews.withColumn(
        "year_month", year_month(review_timestamp(reviews))
    )
    return crosstabs.crosstab(reviews_with_month, ["year_month"]).drop("total_reviews")


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 3,000 rated reviews with non-null `num_helpful`, for plotting."""
    eligible = _load_rated_reviews(spark, data_dir).filter("num_helpful IS NOT NULL")
    return sampling.sample_rows(
        eligible.select("row_no", *NUMERIC_VARIABLES, "sentiment"), "row_no", 3_000
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to the train, test or unseen split, with exact sentiment proportions."""
    reviews = _load_rated_reviews(spark, data_dir).select("row_no", "sentiment")
    assignments = checkpoint(
        sampling.stratified_split(reviews, ["row_no"], "sentiment")
    )
    sampling.validate_disjoint_splits(assignments, ["row_no"])
    return assignments


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled text to a cross-validation fold, stratified by sentiment."""
    texts = load(spark, data_dir, "labelled_texts").filter(
        "review_text IS NOT NULL AND sentiment IS NOT NULL"
    )
    return sampling.stratified_folds(
        texts.select("row_no", "sentiment"), ["row_no"], "sentiment"
    )


def class_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each review appears after over- or undersampling the sentiment classes to equal size."""
    return run_job(cleaning.rebalance_reviews, spark, data_dir, "reviews").table("plan")


def _load_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_rated_reviews(load(spark, data_dir, "reviews"))
