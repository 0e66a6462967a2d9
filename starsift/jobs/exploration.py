"""Exploratory data analysis jobs for review exports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, expr, lit

from starsift.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS
from starsift.operators import (
    association,
    categories,
    crosstabs,
    distributions,
    outliers,
)
from starsift.operators.columns import filter_without_pushdown
from starsift.operators.duplicates import duplicate_summary
from starsift.operators.profiling import column_profile
from starsift.operators.reviews import (
    CATEGORICAL_COLUMNS,
    CORRELATED_VARIABLES,
    CROSSTAB_COLUMNS,
    NUMERIC_VARIABLES,
    duplicate_key_sets,
    filter_rated_reviews,
    review_timestamp,
    with_variables,
)
from starsift.runtime import checkpoint, run_concurrently
from starsift.sources.exports import read_reviews
from starsift.sources.releases import Release, publish


def explore_reviews(spark: SparkSession, reviews: str, output: str) -> Release:
    """Write data quality, summary, sentiment, correlation and outlier tables, plus a one-row `headline` overview.

    Text metrics are computed once and checkpointed in a narrow DataFrame shared by all numeric analyses.
    """
    reviews_df = read_reviews(spark, reviews)
    numeric_df = with_variables(reviews_df).select(
        *CORRELATED_VARIABLES,
        "sentiment",
        review_timestamp(reviews_df).alias("review_ts"),
    )
    counts_df = categories.category_counts(reviews_df, CATEGORICAL_COLUMNS)
    numeric_df, counts_df = run_concurrently(
        spark, [partial(checkpoint, numeric_df), partial(checkpoint, counts_df)]
    )
    distribution = distributions.distribution(numeric_df, NUMERIC_VARIABLES)
    bounds = outliers.outlier_limits(distribution)
    analyses: dict[str, Callable[[], DataFrame]] = {
        "columns": lambda: column_profile(reviews_df.drop("row_no")),
        "duplicates": lambda: duplicate_summary(
            reviews_df, duplicate_key_sets(reviews_df)
        ),
        "spearman": lambda: association.spearman_pairs(
            numeric_df, CORRELATED_VARIABLES
        ),
        "pearson": lambda: association.pearson_pairs(numeric_df, CORRELATED_VARIABLES),
        "variance_inflation": lambda: association.variance_inflation(
            numeric_df, NUMERIC_VARIABLES
        ),
        "numeric_summary": lambda: distributions.numeric_summary(distribution),
        "histograms": lambda: distributions.histograms(numeric_df, NUMERIC_VARIABLES),
        "by_sentiment": lambda: distributions.summary_by_class(
            numeric_df, NUMERIC_VARIABLES, "sentiment", SENTIMENTS
        ),
        "categorical_summary": lambda: categories.categorical_profile(counts_df),
        "top_values": lambda: categories.top_values(counts_df),
        "sentiment_crosstab": lambda: crosstabs.crosstab_by_column(
            filter_rated_reviews(reviews_df), CROSSTAB_COLUMNS
        ),
        "class_balance": lambda: crosstabs.class_balance(numeric_df, "sentiment"),
        "iqr_outliers": lambda: outliers.iqr_summary(distribution, bounds),
        "zscore_outliers": lambda: outliers.zscore_summary(distribution, bounds),
    }
    with publish(spark, output) as release:
        run_concurrently(
            spark,
            [
                lambda name=name: release.write({name: analyses[name]()})
                for name in analyses
            ],
        )
        flagged_df = outliers.with_outlier_flags(numeric_df, bounds)
        release.write(
            {
                "headline": _build_overview(
                    flagged_df, release.table("columns"), release.table("duplicates")
                )
            }
        )
    return release


def find_outliers(spark: SparkSession, reviews: str, output: str) -> Release:
    """Write reviews flagged by the IQR or z-score rule to `outliers`, and the IQR outlier percentage to `share`."""
    numeric_df = with_variables(read_reviews(spark, reviews)).select(
        "row_no", "product_name", *NUMERIC_VARIABLES
    )
    bounds = outliers.outlier_limits(
        distributions.distribution(numeric_df, NUMERIC_VARIABLES)
    )
    flagged_df = outliers.with_outlier_flags(numeric_df, bounds)
    with publish(spark, output) as release:
        release.write(
            {
                "outliers": filter_without_pushdown(
                    flagged_df, expr("has_iqr_outlier OR size(zscore_variables) > 0")
                )
            }
        )
        counts_df = release.table("outliers").agg(
            count_if("has_iqr_outlier").alias("outlier_reviews")
        )
        counts_df = counts_df.withColumn(
            "row_count", numeric_df.agg(count("*")).scalar()
        )
        release.write(
            {
                "share": counts_df.selectExpr(
                    "*", "try_divide(100 * outlier_reviews, row_count) AS outlier_pct"
                )
            }
        )
    return release


def _build_overview(
    flagged_df: DataFrame, profile_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    product_count = profile_df.filter("column_name = 'product_name'").selectExpr(
        "distinct_count - int(null_count > 0)"
    )
    duplicate_count = duplicates_df.filter("basis = 'full_row'").select(
        "duplicate_count"
    )
    totals = flagged_df.selectExpr(
        "count(*) AS row_count",
        "min(review_ts) AS first_review_date",
        "max(review_ts) AS last_review_date",
        f"count_if(sentiment = '{NEGATIVE}') AS negative_reviews",
        f"count_if(sentiment = '{NEUTRAL}') AS neutral_reviews",
        f"count_if(sentiment = '{POSITIVE}') AS positive_reviews",
        "avg(review_rating) AS avg_rating",
        "avg(review_length_words) AS avg_length_words",
        "count_if(has_iqr_outlier) AS outlier_reviews",
    )
    return totals.select(
        "row_count",
        coalesce(product_count.scalar(), lit(0)).alias("product_count"),
        coalesce(duplicate_count.scalar(), lit(0)).alias("duplicate_rows"),
        *totals.columns[1:],
    )
