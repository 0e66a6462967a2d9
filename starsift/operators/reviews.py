"""Row-level features of reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    lit,
    month,
    quarter,
    try_divide,
    year,
)
from pyspark.sql.types import TimestampType

from starsift.functions.dates import iso_timestamp, format_month, to_utc_date
from starsift.functions.expressions import flag
from starsift.functions.sentiment import (
    UNCLASSIFIED,
    binary_sentiment,
    sentiment,
    sentiment_ordinal,
)
from starsift.functions.text import char_count, concat_title_body, word_count
from starsift.operators.columns import filter_without_pushdown, union_all

NUMERIC_VARIABLES = (
    "review_rating",
    "num_helpful",
    "review_length_chars",
    "review_length_words",
)
CORRELATED_VARIABLES = (*NUMERIC_VARIABLES, "sentiment_numeric")
PRODUCT_ATTRIBUTES = ("product_name", "brand", "primary_category")
CATEGORICAL_COLUMNS = (
    "brand",
    "manufacturer",
    "primary_category",
    "categories",
    "product_name",
    "asins",
    "do_recommend",
    "username",
)
CROSSTAB_COLUMNS = (
    "primary_category",
    "brand",
    "manufacturer",
    "product_name",
    "do_recommend",
)
NEARLY_EMPTY_COLUMNS = ("did_purchase", "review_id")
# Reviews that match on these columns are treated as duplicates.
REVIEW_DEDUP_KEYS = ("product_name", "review_text", "review_rating")

# Length segments as (name, maximum word count) pairs.
LENGTH_SEGMENTS = (("Muy corta", 10), ("Corta", 30), ("Media", 75), ("Larga", None))


def review_timestamp(reviews: DataFrame) -> Column:
    """Return `review_date` as a timestamp, parsing it if it is stored as a string."""
    is_timestamp = isinstance(reviews.schema["review_date"].dataType, TimestampType)
    return col("review_date") if is_timestamp else iso_timestamp("review_date")


def with_review_features(reviews: DataFrame) -> DataFrame:
    """Clean the reviews and add their calendar, text and polarity features."""
    cleaned = reviews.drop(*NEARLY_EMPTY_COLUMNS).withColumns(
        {
            "review_ts": review_timestamp(reviews),
            "num_helpful": coalesce("num_helpful", lit(0.0)),
            "review_full_text": concat_title_body("review_title", "review_text"),
        }
    )
    utc_date = to_utc_date("review_ts")
    rating = col("review_rating")
    return cleaned.withColumns(
        {
            "review_year": year(utc_date),
            "review_month": month(utc_date),
            "review_quarter": quarter(utc_date),
            "year_month": format_month(utc_date),
            "review_length_chars": char_count("review_full_text"),
            "review_length_words": word_count("review_full_text"),
            "is_negative_review": flag(rating <= 2),
            "is_neutral_review": flag(rating == 3),
            "is_positive_review": flag(rating >= 4),
            "not_recommended": flag(~col("do_recommend")),
        }
    )


def with_variables(reviews: DataFrame) -> DataFrame:
    """Add the variables used for exploration and monitoring: sentiment and text lengths (excluding the title)."""
    return reviews.withColumns(
        {
            "review_length_chars": char_count("review_text"),
            "review_length_words": word_count("review_text"),
            "sentiment": sentiment("review_rating"),
            "sentiment_numeric": sentiment_ordinal("review_rating"),
        }
    )


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews rated 1-5 and add the analysis variables. The filter is pushed down to the scan."""
    return with_variables(reviews.filter("review_rating BETWEEN 1 AND 5"))


def with_sentiment_targets(reviews: DataFrame) -> DataFrame:
    """Add the three-class, ordinal and binary sentiment, and the helpful votes per word."""
    return reviews.withColumns(
        {
            "sentiment": sentiment("review_rating", UNCLASSIFIED),
            "sentiment_numeric": sentiment_ordinal("review_rating"),
            "binary_sentiment": binary_sentiment("review_rating"),
            "helpful_per_word": try_divide("num_helpful", word_count("review_text")),
        }
    )


def with_length_segment(
    df: DataFrame, word_count_col: str = "review_length_words"
) -> DataFrame:
    """Keep rows with a positive word count and add `segment` and `segment_order`."""
    order = expr(
        "1 + "
        + " + ".join(
            f"int({word_count_col} > {max_words})"
            for _, max_words in LENGTH_SEGMENTS[:-1]
        )
    )
    segment = element_at(lit([name for name, _ in LENGTH_SEGMENTS]), order)
    return filter_without_pushdown(df, col(word_count_col) > 0).withColumns(
        {"segment": segment, "segment_order": order}
    )


def duplicate_key_sets(reviews: DataFrame) -> dict[str, Sequence[str]]:
    """Return the key columns for each of the three definitions of a duplicate review."""
    return {
        "full_row": [name for name in reviews.columns if name != "row_no"],
        "review_text": ["review_text"],
        "product_text_rating": REVIEW_DEDUP_KEYS,
    }


def union_exports(*exports: DataFrame) -> DataFrame:
    """Union exports on their common columns, offsetting `row_no` so that earlier exports sort first."""
    common_columns = [
        name
        for name in exports[0].columns
        if all(name in export.columns for export in exports)
    ]
    return union_all(
        export.select(*common_columns)
        .drop(*NEARLY_EMPTY_COLUMNS)
        .withColumns(
            {
                "row_no": expr(f"row_no + {index << 64}BD"),
                "review_date": review_timestamp(export),
            }
        )
        for index, export in enumerate(exports)
    )
