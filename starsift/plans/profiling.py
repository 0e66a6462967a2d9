"""Data quality profiling for reviews: nulls, duplicates and categorical values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import cleaning, exploration
from starsift.operators import categories, crosstabs, duplicates, profiling
from starsift.operators.reviews import (
    CATEGORICAL_COLUMNS,
    PRODUCT_ATTRIBUTES,
    REVIEW_DEDUP_KEYS,
    duplicate_key_sets,
)
from starsift.plans.running import run_job
from starsift.sources.tables import load


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis, write its tables and return the summary metrics."""
    return run_job(exploration.explore_reviews, spark, data_dir, "reviews").table(
        "headline"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review column's content type, null count and exact distinct count."""
    return profiling.column_profile(load(spark, data_dir, "reviews").drop("row_no"))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review column's null count and approximate distinct count."""
    return profiling.approx_cardinality(load(spark, data_dir, "reviews").drop("row_no"))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate reviews by full row, by text, and by product, text and rating."""
    reviews_df = load(spark, data_dir, "reviews")
    return duplicates.duplicate_summary(reviews_df, duplicate_key_sets(reviews_df))


def repeated_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews with duplicate text, flagging those with the most frequent text."""
    reviews_df = load(spark, data_dir, "reviews")
    selected_df = reviews_df.select(
        "row_no", "product_name", "review_rating", "review_title", "review_text"
    )
    return duplicates.find_duplicate_rows(selected_df, "review_text")


def review_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by product, text and rating, keeping the first with its occurrence count."""
    deduplicated_df = run_job(
        cleaning.deduplicate_reviews, spark, data_dir, "reviews"
    ).table("reviews")
    return deduplicated_df.select(
        "row_no", *REVIEW_DEDUP_KEYS, "review_date", "username", "copies"
    )


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    return categories.top_values(_load_category_counts(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categorical columns by cardinality and summarise their most frequent and rare values."""
    return categories.categorical_profile(_load_category_counts(spark, data_dir))


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values that occur in five or fewer reviews."""
    return categories.filter_rare_values(_load_category_counts(spark, data_dir))


def top_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reviews to the five largest product categories for comparison."""
    reviews_df = load(spark, data_dir, "reviews").select(
        "row_no", "primary_category", "review_rating"
    )
    return categories.filter_top_categories(reviews_df, "primary_category")


def brand_manufacturer_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate brand and manufacturer, with each manufacturer's share of the brand's reviews."""
    return crosstabs.contingency_table(
        load(spark, data_dir, "reviews"), "brand", "manufacturer"
    )


def brand_case_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand spelling to the most frequent spelling of that brand."""
    return run_job(cleaning.merge_spellings, spark, data_dir, "reviews").table(
        "spellings"
    )


def group_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's product, brand and category, with rare values grouped into a single bucket."""
    reviews_df = load(spark, data_dir, "reviews").select("row_no", *PRODUCT_ATTRIBUTES)
    return categories.group_rare(reviews_df, PRODUCT_ATTRIBUTES)


def _load_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_counts(
        load(spark, data_dir, "reviews"), CATEGORICAL_COLUMNS
    )
