"""Jobs that turn raw exports into analysis-ready review tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from starsift.operators.categories import spellings, with_canonical_spelling
from starsift.operators.duplicates import deduplicate_by_key
from starsift.operators.reviews import REVIEW_DEDUP_KEYS, filter_rated_reviews
from starsift.operators.sampling import SEED, oversampled, rebalance_plan, undersampled
from starsift.sources.exports import parse_exports, read_reviews
from starsift.sources.releases import Release, publish


def ingest_exports(spark: SparkSession, exports: str, output: str) -> Release:
    """Ingest CSV exports into a typed `reviews` table, reporting rejects in `refused_files` and `refused_records`.

    Adds a `row_no` column so that downstream jobs can read the table directly.
    """
    parsed = parse_exports(spark, exports)
    numbered_df = parsed.reviews.select(
        monotonically_increasing_id().alias("row_no"), "*"
    )
    with publish(spark, output) as release:
        release.write(parsed._asdict() | {"reviews": numbered_df})
    return release


def deduplicate_reviews(spark: SparkSession, reviews: str, output: str) -> Release:
    """Deduplicate `reviews` by product, text and rating, keeping the first row and its occurrence count."""
    deduplicated_df = deduplicate_by_key(
        read_reviews(spark, reviews), REVIEW_DEDUP_KEYS, "row_no"
    )
    with publish(spark, output) as release:
        release.write({"reviews": deduplicated_df})
    return release


def merge_spellings(
    spark: SparkSession, reviews: str, output: str, column: str = "brand"
) -> Release:
    """Canonicalize a column's spelling variants, writing the `spellings` mapping and the updated `reviews`."""
    reviews_df = read_reviews(spark, reviews)
    with publish(spark, output) as release:
        release.write({"spellings": spellings(reviews_df, column)})
        release.write(
            {
                "reviews": with_canonical_spelling(
                    reviews_df, column, release.table("spellings")
                )
            }
        )
    return release


def rebalance_reviews(
    spark: SparkSession, reviews: str, output: str, seed: int = SEED
) -> Release:
    """Balance the sentiment classes, writing `oversampled` and `undersampled` reviews and the sampling `plan`."""
    reviews_df = read_reviews(spark, reviews).drop("sentiment")
    plan = rebalance_plan(
        filter_rated_reviews(reviews_df).select(*reviews_df.columns, "sentiment"),
        ["row_no"],
        "sentiment",
        seed,
    )
    with publish(spark, output) as release:
        release.write(
            {
                "plan": plan.select(
                    "row_no",
                    "sentiment",
                    "class_rows",
                    "oversample_copies",
                    "undersample_kept",
                ),
                "oversampled": oversampled(plan),
                "undersampled": undersampled(plan),
            }
        )
    return release
