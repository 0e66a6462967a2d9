"""Run each streaming job over a full input table and return its persisted state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.sentiment import fit_sentiment_model
from starsift.plans.running import run_job
from starsift.runtime import make_scratch_path
from starsift.sources.releases import latest
from starsift.sources.tables import table_path
from starsift.streaming import jobs


def stream_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-month aggregates, updated incrementally from the review stream."""
    output_path = make_scratch_path(spark, "product_months")
    jobs.track_product_months(
        spark, table_path(data_dir, "reviews"), output_path
    ).awaitTermination()
    return jobs.product_months(spark, output_path)


def stream_performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's monthly metrics and alerts, updated incrementally from the scored review stream."""
    reference_path = table_path(data_dir, "scored_reference")
    scored_path = table_path(data_dir, "scored_current")
    output_path = make_scratch_path(spark, "performance_watch")
    jobs.watch_performance(
        spark, reference_path, scored_path, output_path
    ).awaitTermination()
    return latest(spark, output_path).table("months")


def stream_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly brand, manufacturer and category drift, updated incrementally from the review stream."""
    reference_path = table_path(data_dir, "reviews")
    reviews_path = table_path(data_dir, "recent_reviews")
    output_path = make_scratch_path(spark, "category_watch")
    jobs.watch_category_drift(
        spark, reference_path, reviews_path, output_path
    ).awaitTermination()
    return jobs.read_category_drift(spark, output_path)


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the review stream with a saved naive Bayes model and return predicted sentiment counts per product."""
    model_path = run_job(fit_sentiment_model, spark, data_dir, "labelled_texts").output
    output_path = make_scratch_path(spark, "classified_reviews")
    jobs.classify_arrivals(
        spark, model_path, table_path(data_dir, "recent_reviews"), output_path
    ).awaitTermination()
    return jobs.read_predicted_sentiment_counts(spark, output_path)
