"""Streaming jobs. Each returns its running query and resumes from its checkpoint when called with the same `output`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import year_month
from starsift.ml.text_models import TextClassifier
from starsift.operators.categories import category_counts
from starsift.operators.drift_history import CategoryBaseline
from starsift.operators.panel import PANEL_KEYS, monthly_column_exprs, monthly_totals
from starsift.operators.performance import confusion_counts, performance_by_period
from starsift.operators.reviews import review_timestamp
from starsift.runtime import checkpoint
from starsift.sources.keyed import KeyedTable
from starsift.sources.releases import ReleaseHistory, latest
from starsift.sources.tables import read_table
from starsift.streaming.runner import TriggerSettings, read_parquet_stream, start

# Input file schemas. Columns not listed here are not read.
REVIEW_SCHEMA = """row_no bigint, product_name string, brand string, manufacturer string, primary_category string,
    review_date string, review_rating int, do_recommend boolean, num_helpful double, review_title string,
    review_text string"""
SCORED_SCHEMA = "scored_at timestamp, target_label string, predicted_label string"

WATCHED_COLUMNS = ("brand", "manufacturer", "primary_category")
_DRIFT_KEY_COLUMNS = ("column_name", "year_month")
_SENTIMENT_KEY_COLUMNS = ("product_name", "prediction")
_STREAMING_TOTAL_COLUMNS = (
    "review_rows",
    "ratings",
    "rating_sum",
    "negatives",
    "positives",
    "refusals",
    "vote_sum",
)
_STREAMING_METRIC_COLUMNS = (
    "monthly_reviews",
    "monthly_avg_rating",
    "monthly_negative_reviews",
    "monthly_positive_reviews",
    "monthly_not_recommended",
    "monthly_negative_rate",
    "monthly_avg_helpful",
)


def track_product_months(
    spark: SparkSession,
    reviews: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Maintain the table read by `product_months`, upserting only the months that each micro-batch changes."""
    totals_df = monthly_totals(
        read_parquet_stream(spark, reviews, REVIEW_SCHEMA, pace),
        _STREAMING_TOTAL_COLUMNS,
    )
    monthly_df = totals_df.select(
        *PANEL_KEYS, *monthly_column_exprs(_STREAMING_METRIC_COLUMNS)
    )
    history = ReleaseHistory(spark, output)
    return start(
        monthly_df, "update", history, pace, KeyedTable(history, PANEL_KEYS).upsert
    )


def product_months(spark: SparkSession, output: str) -> DataFrame:
    """Read the current aggregates written by `track_product_months`."""
    return KeyedTable(ReleaseHistory(spark, output), PANEL_KEYS).read()


def watch_performance(
    spark: SparkSession,
    reference: str,
    scored: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Publish the `months` table after each micro-batch: monthly accuracy and F1 against the reference, with alerts."""
    label_columns = ("target_label", "predicted_label")
    baseline_df = checkpoint(
        confusion_counts(read_table(spark, reference), *label_columns)
    )
    stream_df = read_parquet_stream(spark, scored, SCORED_SCHEMA, pace).withColumn(
        "year_month", year_month("scored_at")
    )
    history = ReleaseHistory(spark, output)

    def write_batch(counts_df: DataFrame, batch_label: str) -> None:
        with history.publish(batch_label) as release:
            release.write({"counts": counts_df})
            release.write(
                {
                    "months": performance_by_period(
                        baseline_df, release.table("counts"), "year_month"
                    )
                }
            )

    return start(
        confusion_counts(stream_df, *label_columns, ["year_month"]),
        "complete",
        history,
        pace,
        write_batch,
    )


def watch_category_drift(
    spark: SparkSession,
    reference: str,
    reviews: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Maintain the table read by `read_category_drift`: monthly drift from the reference category distribution.

    Each micro-batch upserts only the changed counts and recomputes drift only for the affected months.
    """
    baseline = CategoryBaseline(
        category_counts(read_table(spark, reference), WATCHED_COLUMNS)
    )
    history = ReleaseHistory(spark, output)
    counts_table = KeyedTable(
        ReleaseHistory(spark, f"{output}/counts"), [*_DRIFT_KEY_COLUMNS, "category"]
    )
    stream_df = read_parquet_stream(spark, reviews, REVIEW_SCHEMA, pace)
    stream_df = stream_df.withColumn(
        "year_month", year_month(review_timestamp(stream_df))
    )

    def write_batch(updates_df: DataFrame, batch_label: str) -> None:
        updates_df = checkpoint(updates_df)
        if not counts_table.has_batch(batch_label):
            counts_table.upsert(updates_df, batch_label)
        months_df = updates_df.select(col("year_month").alias("touched")).distinct()
        affected_df = counts_table.read().join(
            broadcast(months_df), expr("year_month <=> touched"), "left_semi"
        )
        KeyedTable(history, _DRIFT_KEY_COLUMNS).upsert(
            baseline.compare(affected_df, "year_month"), batch_label
        )

    return start(
        category_counts(stream_df, WATCHED_COLUMNS, ["year_month"]),
        "update",
        history,
        pace,
        write_batch,
    )


def read_category_drift(spark: SparkSession, output: str) -> DataFrame:
    """Read the current drift per column and month written by `watch_category_drift`."""
    return KeyedTable(ReleaseHistory(spark, output), _DRIFT_KEY_COLUMNS).read()


def classify_arrivals(
    spark: SparkSession,
    model: str,
    reviews: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Classify incoming reviews with a saved model, appending to `predictions` and updating running totals per product."""
    classifier = TextClassifier.load_from(latest(spark, model))
    # Duplicate reviews are counted separately, so rows are keyed by source file and row index.
    row_id = expr(
        "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index) AS place"
    )
    stream_df = read_parquet_stream(spark, reviews, REVIEW_SCHEMA, pace).select(
        row_id, "row_no", "product_name", "review_text"
    )
    history = ReleaseHistory(spark, output)
    totals_table = _open_sentiment_totals(spark, output)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        scored_df = classifier.predict(
            batch_df, "review_text", ["place", "row_no", "product_name"]
        )
        with history.publish(batch_label) as release:
            release.write(
                {
                    "predictions": scored_df.selectExpr(
                        "row_no", "product_name", "prediction", "confidence"
                    )
                }
            )
            if not totals_table.has_batch(batch_label):
                totals_table.upsert(
                    _increment_sentiment_totals(
                        totals_table, release.table("predictions")
                    ),
                    batch_label,
                )

    return start(
        stream_df.dropna(subset="review_text"), "append", history, pace, write_batch
    )


def read_predicted_sentiment_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the cumulative review count and mean probability per product and predicted sentiment."""
    totals_df = _open_sentiment_totals(spark, output).read()
    return totals_df.selectExpr(
        *_SENTIMENT_KEY_COLUMNS,
        "reviews AS review_count",
        "mass / reviews AS mean_probability",
    )


def _open_sentiment_totals(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        ReleaseHistory(spark, f"{output}/tallies"), _SENTIMENT_KEY_COLUMNS
    )


def _increment_sentiment_totals(
    totals_table: KeyedTable, predictions_df: DataFrame
) -> DataFrame:
    """Return the updated running totals for the product and sentiment keys present in the new predictions."""
    df = predictions_df.selectExpr(
        *_SENTIMENT_KEY_COLUMNS, "1L AS reviews", "confidence AS mass", "true AS is_new"
    )
    if any(totals_table.history.releases()):
        df = df.unionByName(totals_table.read(), allowMissingColumns=True)
    totals_df = (
        df.groupBy(*_SENTIMENT_KEY_COLUMNS)
        .agg(F.sum("reviews"), F.sum("mass"), F.max("is_new"))
        .toDF(*df.columns)
    )
    return checkpoint(totals_df.filter("is_new").drop("is_new"))
