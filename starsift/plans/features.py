"""Queries for ingestion, feature tables and risk labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsift.jobs import cleaning, features, labels, store
from starsift.operators import panel
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN
from starsift.operators.reviews import with_sentiment_targets
from starsift.plans.running import run_job
from starsift.runtime import make_scratch_path
from starsift.sources.exports import parse_exports
from starsift.sources.review_store import ReviewStore
from starsift.sources.tables import load, table_path


def review_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as typed rows, excluding rejected files and records."""
    return (
        run_job(cleaning.ingest_exports, spark, data_dir, "review_exports")
        .table("reviews")
        .select(
            "file_name",
            "product_name",
            "brand",
            "primary_category",
            "review_date",
            "review_rating",
            "do_recommend",
            "num_helpful",
            "review_title",
            "review_text",
            "username",
        )
    )


def export_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exports with missing columns or overlong records, which the shop needs to resend."""
    parsed = parse_exports(spark, table_path(data_dir, "review_exports"))
    rejected_counts = parsed.refused_records.groupBy("file_name").agg(
        count("*").alias("refused_records")
    )
    return parsed.refused_files.unionByName(rejected_counts, allowMissingColumns=True)


def review_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recent export into the review store, skipping already stored reviews, and return the result."""
    review_store = ReviewStore(spark, make_scratch_path(spark, "review_store"))
    review_store.replace(load(spark, data_dir, "reviews"), "reviews")
    store.merge_review_batch(
        spark, table_path(data_dir, "recent_reviews"), review_store.location
    )
    return review_store.read().select(
        *(
            "export_name",
            "row_no",
            "year_month",
            "product_name",
            "review_date",
            "review_rating",
            "review_text",
        ),
        *("review_id", "did_purchase", "review_channel"),
    )


def review_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back each review's calendar, text and polarity features."""
    return (
        run_job(features.build_review_features, spark, data_dir, "reviews")
        .table("reviews")
        .select(
            "row_no",
            "review_ts",
            "review_year",
            "review_month",
            "review_quarter",
            "year_month",
            "num_helpful",
            "review_full_text",
            "review_length_chars",
            "review_length_words",
            "is_negative_review",
            "is_neutral_review",
            "is_positive_review",
            "not_recommended",
        )
    )


def review_sentiment_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's three-class, ordinal and binary sentiment, and its helpful votes per word."""
    targets = with_sentiment_targets(load(spark, data_dir, "reviews"))
    return targets.select(
        "row_no",
        "sentiment",
        "sentiment_numeric",
        "binary_sentiment",
        "helpful_per_word",
    )


def product_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product feature table and read it back from CSV."""
    return run_job(features.build_product_features, spark, data_dir, "reviews").table(
        "products.csv"
    )


def product_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-month panel with rates, lagged values, deltas and rolling means."""
    return panel.product_month_panel(load(spark, data_dir, "reviews"))


def risk_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the modelling dataset: product-months labelled by whether the previous month declined."""
    return run_job(features.build_risk_dataset, spark, data_dir, "reviews").table(
        "dataset"
    )


def point_in_time_risk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling dataset with product features as of each month's end, to avoid leaking later reviews."""
    return panel.risk_dataset(load(spark, data_dir, "reviews"), point_in_time=True)


def same_month_risk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-months labelled by same-month decline, with the metrics that determine the label."""
    return (
        run_job(features.build_same_month_dataset, spark, data_dir, "reviews")
        .table("dataset")
        .select(
            *PANEL_KEYS,
            "monthly_reviews",
            "monthly_avg_rating",
            "monthly_negative_rate",
            "rating_change",
            "negative_rate_change",
            "rolling_3m_negative_rate",
            LABEL_COLUMN,
        )
    )


def risk_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert risk labels from the recent reviews and return the stored table; `is_new` flags inserted months."""
    output = run_job(labels.store_risk_labels, spark, data_dir, "reviews").output
    table = labels.merge_risk_labels(
        spark, table_path(data_dir, "recent_reviews"), "recent_reviews", output
    )
    is_new = (col("first_batch") != labels.HISTORY_BATCH).alias("is_new")
    return table.read().select(
        *PANEL_KEYS,
        "monthly_reviews",
        "monthly_avg_rating",
        "monthly_negative_rate",
        LABEL_COLUMN,
        is_new,
    )
