"""Class label distributions, overall and by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    format_string,
    lit,
    posexplode,
)

from starsift.functions.expressions import column, quoted
from starsift.functions.grades import imbalance_level
from starsift.functions.sentiment import SENTIMENTS
from starsift.operators.columns import stack_texts
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import checkpoint


def class_balance(frame: DataFrame, target: str) -> DataFrame:
    """Return one row per class with its count, share, balanced class weight and the overall imbalance ratio."""
    label = quoted(target)
    class_counts = (
        frame.filter(f"{label} IS NOT NULL")
        .groupBy(column(target))
        .agg(count("*").alias("review_count"))
    )
    balance = class_counts.selectExpr(
        "*",
        "100 * review_count / sum(review_count) OVER () AS share_pct",
        "sum(review_count) OVER () / review_count / count(*) OVER () AS class_weight",
        f"row_number() OVER (ORDER BY review_count DESC, {label}) = 1 AS is_majority",
        f"row_number() OVER (ORDER BY review_count, {label}) = 1 AS is_minority",
        "max(review_count) OVER () / min(review_count) OVER () AS imbalance_ratio",
    )
    return balance.withColumn(
        "imbalance_level", imbalance_level(col("imbalance_ratio"))
    )


def contingency_table(frame: DataFrame, row_col: str, column_col: str) -> DataFrame:
    """Cross-tabulate two columns of any cardinality, returning the non-empty cells with their row percentages."""
    cells = checkpoint(
        frame.groupBy(column(row_col), column(column_col)).agg(
            count("*").alias("review_count")
        )
    )
    row_totals = cells.groupBy(column(row_col)).agg(
        F.sum("review_count").alias("_total")
    )
    return (
        join_lookup(cells, row_totals, [row_col])
        .withColumn("share_pct", expr("100 * review_count / _total"))
        .drop("_total")
    )


def crosstab(
    frame: DataFrame,
    by: Sequence[str],
    target: str = "sentiment",
    classes: Sequence[str] = SENTIMENTS,
) -> DataFrame:
    """Return `review_count`, `total_reviews` and `share_pct` per group and class, including zero counts.

    All classes are counted in one aggregation, so the group total needs no second shuffle.
    """
    class_counts = array(*(count_if(column(target) == label) for label in classes))
    groups = frame.groupBy(*by).agg(class_counts.alias("counts"))
    groups = groups.withColumn(
        "total_reviews", expr("aggregate(counts, 0L, (total, count) -> total + count)")
    )
    cells = groups.filter("total_reviews > 0").select(
        "*", posexplode(lit(list(classes))).alias("position", target)
    )
    return cells.selectExpr(
        *by,
        quoted(target),
        "counts[position] AS review_count",
        "total_reviews",
        "100 * counts[position] / total_reviews AS share_pct",
    )


def crosstab_by_column(
    frame: DataFrame,
    columns: Sequence[str],
    target: str = "sentiment",
    classes: Sequence[str] = SENTIMENTS,
) -> DataFrame:
    """Cross-tabulate the target against each column's non-null values, formatting cells like `7 (12.5%)`."""
    long_df = stack_texts(frame, columns, [target]).dropna(subset="category")
    return crosstab(long_df, ["column_name", "category"], target, classes).withColumn(
        "cell_text", _format_cell()
    )


def ranked_class_share(
    cells: DataFrame,
    classes: Sequence[str],
    target: str = "sentiment",
    min_support: int = 20,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` categories by share per column and class, among those that meet `min_support`.

    `cells` is the output of `crosstab_by_column`.
    """
    eligible = cells.filter(
        column(target).isin(*classes) & (col("total_reviews") >= min_support)
    )
    ranked = top_k_per_group(
        eligible,
        ["column_name", target],
        [desc("share_pct"), "category"],
        k,
        "share_rank",
    )
    return ranked.select(
        "column_name", target, "share_rank", "category", "total_reviews", "share_pct"
    )


def sentiment_shares(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with each sentiment's percentage of the classified reviews."""
    share_exprs = (
        expr(
            f"try_divide(100 * count_if(sentiment = '{label}'), count(sentiment)) AS {prefix}_pct"
        )
        for label, prefix in zip(SENTIMENTS, ("negative", "neutral", "positive"))
    )
    return frame.groupBy(*by).agg(
        count("*").alias("review_count"),
        count("sentiment").alias("classified_count"),
        *share_exprs,
    )


def top_category_sentiment_shares(
    frame: DataFrame, category_col: str, k: int = 5
) -> DataFrame:
    """Return the `sentiment_shares` of the `k` most frequent non-null values of a column."""
    shares = sentiment_shares(frame.dropna(subset=category_col), [category_col])
    top_categories = top_k_per_group(
        shares, [], [desc("review_count"), category_col], k, "category_rank"
    )
    return top_categories.select(category_col, "category_rank", *shares.columns[1:])


def _format_cell() -> Column:
    """Format the count and share, rounding half to even with integer arithmetic since doubles can misround ties."""
    tenths = expr("1000 * review_count div total_reviews")
    excess_over_half = expr("2 * (1000 * review_count % total_reviews) - total_reviews")
    rounded = tenths + (excess_over_half + tenths % 2 > 0).cast("int")
    return format_string(
        "%d (%d.%d%%)", "review_count", floor(rounded / 10), rounded % 10
    )
