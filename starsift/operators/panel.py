"""Product features, the product-month panel and the sales-drop risk label.

Reviews are pre-aggregated into mergeable totals before any shuffle. However many reviews a product
has, downstream windows see one row per calendar month. Product-level features come from the
same windows, so the modelling dataset takes one scan and no join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, substring, try_divide

from starsift.functions.dates import full_days_between, month_start, format_month
from starsift.functions.expressions import flag, round_for_comparison
from starsift.operators.columns import numeric_columns
from starsift.operators.reviews import with_review_features

PANEL_KEYS = ("product_name", "year_month")
LABEL_COLUMN = "sales_drop_risk"
_PRODUCT_WINDOW = "PARTITION BY product_name ORDER BY year_month_date NULLS LAST"

# A month counts as declining when it breaches any of these thresholds.
RATING_DROP_THRESHOLD = -0.5
NEGATIVE_RATE_RISE_THRESHOLD = 0.10
ROLLING_NEGATIVE_RATE_THRESHOLD = 0.15
MIN_HEALTHY_RATING = 4.0

# The label is derived from these columns, so using them as features would cause target leakage.
LEAKAGE_COLUMNS = (
    "rating_change",
    "negative_rate_change",
    "rolling_3m_negative_rate",
    "monthly_avg_rating",
)

# Maps each total to (aggregate function, input expression). The same function merges partial totals.
TOTAL_AGGREGATES = {
    "review_rows": ("sum", "1"),
    "ratings": ("sum", "int(review_rating IS NOT NULL)"),
    "rating_sum": ("sum", "review_rating"),
    "lowest_rating": ("min", "review_rating"),
    "highest_rating": ("max", "review_rating"),
    "negatives": ("sum", "is_negative_review"),
    "neutrals": ("sum", "is_neutral_review"),
    "positives": ("sum", "is_positive_review"),
    "refusals": ("sum", "not_recommended"),
    "vote_sum": ("sum", "num_helpful"),
    "word_sum": ("sum", "review_length_words"),
    "earliest": ("min", "review_ts"),
    "latest": ("max", "review_ts"),
}
# A product's listing attributes are taken from its first review.
_LISTING_COLUMNS = ("brand", "primary_category")

# Panel columns, as SQL expressions over the monthly totals.
MONTHLY_COLUMNS = {
    "monthly_reviews": "ratings",
    "monthly_avg_rating": "try_divide(rating_sum, ratings)",
    "monthly_negative_reviews": "negatives",
    "monthly_positive_reviews": "positives",
    "monthly_not_recommended": "refusals",
    "monthly_avg_helpful": "vote_sum / review_rows",
    "monthly_avg_length_words": "word_sum / review_rows",
    "brand": "product.listing.brand",
    "primary_category": "product.listing.primary_category",
    "monthly_negative_rate": "try_divide(negatives, ratings)",
    "monthly_positive_rate": "try_divide(positives, ratings)",
    "monthly_not_recommended_rate": "try_divide(refusals, ratings)",
    "year_month_date": "year_month_date",
}

# Product feature columns, as SQL expressions over the `product` struct of all-time totals.
PRODUCT_COLUMNS = {
    "total_reviews": "product.ratings",
    "avg_rating": "try_divide(product.rating_sum, product.ratings)",
    "min_rating": "product.lowest_rating",
    "max_rating": "product.highest_rating",
    "negative_reviews": "product.negatives",
    "neutral_reviews": "product.neutrals",
    "positive_reviews": "product.positives",
    "not_recommended_count": "product.refusals",
    "avg_helpful_votes": "product.vote_sum / product.review_rows",
    "total_helpful_votes": "product.vote_sum",
    "avg_review_length_words": "product.word_sum / product.review_rows",
    "first_review_date": "product.earliest",
    "last_review_date": "product.latest",
    "brand": "product.listing.brand",
    "primary_category": "product.listing.primary_category",
    "negative_review_rate": "try_divide(product.negatives, product.ratings)",
    "positive_review_rate": "try_divide(product.positives, product.ratings)",
    "not_recommended_rate": "try_divide(product.refusals, product.ratings)",
}


def monthly_totals(
    reviews: DataFrame, names: Iterable[str] = TOTAL_AGGREGATES
) -> DataFrame:
    """Compute the named totals per product and month. Reviews without a parseable date are grouped under a null month."""
    grouped = _features(reviews).groupBy("product_name", "year_month_date")
    return grouped.agg(*_total_exprs(names)).withColumn(
        "year_month", format_month("year_month_date")
    )


def merge_totals_exprs(names: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [expr(f"{TOTAL_AGGREGATES[name][0]}({name}) AS {name}") for name in names]


def monthly_column_exprs(names: Iterable[str] = MONTHLY_COLUMNS) -> list[Column]:
    """Return the named panel columns as expressions over the monthly totals."""
    return [expr(f"{MONTHLY_COLUMNS[name]} AS {name}") for name in names]


def product_features(reviews: DataFrame) -> DataFrame:
    """Compute per-product features: volume, ratings, votes, text length, rates and review frequency.

    Brand and category come from the product's first review, even if they are null in that review.
    """
    totals = _totals_with_listing(reviews, []).select(
        "product_name", struct(*TOTAL_AGGREGATES, "listing").alias("product")
    )
    return _with_product_columns(totals).drop("product")


def product_month_panel(reviews: DataFrame) -> DataFrame:
    """Return one row per product and month, with monthly rates and their trends."""
    return _build_panel(reviews).drop("product")


def build_panel_with_product_features(
    reviews: DataFrame, point_in_time: bool = False
) -> DataFrame:
    """Build the panel with product features on every row: all-time, or as of month end if `point_in_time` is set."""
    return _with_product_columns(_build_panel(reviews, point_in_time)).drop("product")


def risk_dataset(reviews: DataFrame, point_in_time: bool = False) -> DataFrame:
    """Build the modelling dataset: the panel, product features and the lagged label, without `LEAKAGE_COLUMNS`.

    All-time product features leak data from later months; `point_in_time` prevents this look-ahead.
    """
    return with_risk_label(
        build_panel_with_product_features(reviews, point_in_time)
    ).drop(*LEAKAGE_COLUMNS)


def with_trends(panel: DataFrame) -> DataFrame:
    """Add lagged values, deltas and three-row rolling means. Windows span a product's rows, not calendar months."""
    rating_col = "monthly_avg_rating"
    rate_col = "monthly_negative_rate"
    return panel.selectExpr(
        "*",
        f"lag({rating_col}) OVER ({_PRODUCT_WINDOW}) AS prev_month_avg_rating",
        f"lag({rate_col}) OVER ({_PRODUCT_WINDOW}) AS prev_month_negative_rate",
        f"{rating_col} - lag({rating_col}) OVER ({_PRODUCT_WINDOW}) AS rating_change",
        f"{rate_col} - lag({rate_col}) OVER ({_PRODUCT_WINDOW}) AS negative_rate_change",
        f"avg({rating_col}) OVER ({_PRODUCT_WINDOW} ROWS 2 PRECEDING) AS rolling_3m_avg_rating",
        f"avg({rate_col}) OVER ({_PRODUCT_WINDOW} ROWS 2 PRECEDING) AS rolling_3m_negative_rate",
    )


def with_risk_label(panel: DataFrame) -> DataFrame:
    """Label a month 1 if the product's previous month declined, so a month's own reviews never affect its label."""
    return with_same_month_label(panel).withColumn(
        LABEL_COLUMN, expr(f"lag({LABEL_COLUMN}, 1, 0) OVER ({_PRODUCT_WINDOW})")
    )


def with_same_month_label(panel: DataFrame) -> DataFrame:
    """Label a month 1 if that same month declined. This is descriptive only; training on it causes target leakage."""
    is_declining = (
        (round_for_comparison("rating_change") <= RATING_DROP_THRESHOLD)
        | (round_for_comparison("negative_rate_change") >= NEGATIVE_RATE_RISE_THRESHOLD)
        | (
            round_for_comparison("rolling_3m_negative_rate")
            >= ROLLING_NEGATIVE_RATE_THRESHOLD
        )
        | (round_for_comparison("monthly_avg_rating") < MIN_HEALTHY_RATING)
    )
    return panel.withColumn(LABEL_COLUMN, flag(is_declining))


def numeric_features(dataset: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding the label."""
    return [name for name in numeric_columns(dataset) if name != LABEL_COLUMN]


def with_yearly_totals(dataset: DataFrame) -> DataFrame:
    """Add `review_year` and the yearly sums of each row's all-time negative, neutral and positive review counts.

    A product is therefore counted once for every month in which it appears that year.
    """
    total_exprs = (
        F.sum(f"{polarity}_reviews").alias(f"total_{polarity}_reviews")
        for polarity in ("negative", "neutral", "positive")
    )
    with_year = dataset.withColumn(
        "review_year", substring("year_month", 1, 4).try_cast("int")
    )
    yearly_totals = with_year.groupBy(col("review_year").alias("_year")).agg(
        *total_exprs
    )
    return with_year.join(broadcast(yearly_totals), expr("review_year <=> _year")).drop(
        "_year"
    )


def _features(reviews: DataFrame) -> DataFrame:
    features = with_review_features(reviews.filter("product_name IS NOT NULL"))
    return features.withColumn("year_month_date", month_start("review_ts"))


def _total_exprs(names: Iterable[str]) -> list[Column]:
    return [
        expr("{}({}) AS {}".format(*TOTAL_AGGREGATES[name], name)) for name in names
    ]


def _totals_with_listing(reviews: DataFrame, by: list[str]) -> DataFrame:
    """Compute all totals and the first `listing`, grouped by product and `by`.

    Taking the minimum of a struct forces a sort-based aggregate over every review. Grouping by the listing columns
    first allows a hash aggregate, so only the few pre-aggregated rows are sorted.
    """
    by_listing = _features(reviews).groupBy("product_name", *by, *_LISTING_COLUMNS)
    partial_totals = by_listing.agg(
        *_total_exprs(TOTAL_AGGREGATES), F.min("row_no").alias("row_no")
    ).repartition("product_name")
    first_listing = F.min(struct("row_no", *_LISTING_COLUMNS)).alias("listing")
    return partial_totals.groupBy("product_name", *by).agg(
        *merge_totals_exprs(TOTAL_AGGREGATES), first_listing
    )


def _build_panel(reviews: DataFrame, point_in_time: bool = False) -> DataFrame:
    window_end = "CURRENT ROW" if point_in_time else "UNBOUNDED FOLLOWING"
    over_clause = (
        f"OVER ({_PRODUCT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {window_end})"
    )
    product_fields = ", ".join(
        f"'{name}', {agg_func}({name}) {over_clause}"
        for name, (agg_func, _) in TOTAL_AGGREGATES.items()
    )
    monthly = _totals_with_listing(reviews, ["year_month_date"]).withColumns(
        {
            "year_month": format_month("year_month_date"),
            "product": expr(
                f"named_struct({product_fields}, 'listing', min(listing) {over_clause})"
            ),
        }
    )
    return with_trends(monthly.select(*PANEL_KEYS, *monthly_column_exprs(), "product"))


def _with_product_columns(frame: DataFrame) -> DataFrame:
    period_days = full_days_between(col("product.earliest"), col("product.latest"))
    columns = {name: expr(sql) for name, sql in PRODUCT_COLUMNS.items()}
    return frame.withColumns(
        columns
        | {
            "review_period_days": period_days,
            "review_frequency": try_divide("product.ratings", period_days),
        }
    )
