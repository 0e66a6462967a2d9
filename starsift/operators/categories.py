"""Frequency counts and frequency-based cleaning of categorical columns.

Unless a function says otherwise, values are compared exactly and null counts as a category. Ties are
broken by the lowest value in code point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from starsift.functions.expressions import column
from starsift.functions.text import folded
from starsift.operators.columns import stack_texts
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import checkpoint

# Values with at most this many reviews are rare; `group_rare` replaces them with the catch-all category.
MAX_RARE_COUNT = 5
OTHER_CATEGORY = "Otros"


def category_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return `review_count` per group, `column_name` and `category`, using one scan for any number of columns."""
    long_df = stack_texts(df, columns, group_by)
    return long_df.groupBy(*group_by, "column_name", "category").agg(
        count("*").alias("review_count")
    )


def top_values(counts_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each column's `k` most frequent values with their percentage of all rows."""
    counts_df = checkpoint(counts_df)
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("review_count").alias("total")
    )
    top_k_df = top_k_per_group(
        counts_df,
        ["column_name"],
        [desc("review_count"), asc_nulls_last("category")],
        k,
        "value_rank",
    )
    return top_k_df.join(broadcast(totals_df), "column_name").selectExpr(
        "column_name",
        "value_rank",
        "category",
        "review_count",
        "100 * review_count / total AS share_pct",
    )


def filter_top_categories(df: DataFrame, column_name: str, k: int = 5) -> DataFrame:
    """Keep rows with one of a column's `k` most frequent non-null values. The filter is pushed down to the scan."""
    value = column(column_name)
    sorted_counts_df = (
        df.filter(value.isNotNull())
        .groupBy(value.alias("value"))
        .count()
        .orderBy(desc("count"), "value")
    )
    return df.filter(value.isin([row.value for row in sorted_counts_df.take(k)]))


def categorical_profile(
    counts_df: DataFrame, max_rare_count: int = MAX_RARE_COUNT
) -> DataFrame:
    """Return one row per column with its cardinality rank, most frequent value and number of rare values."""
    column_stats_df = counts_df.groupBy("column_name").agg(
        expr("count(*) AS cardinality"),
        expr("sum(review_count) AS total"),
        expr(
            "min(struct(-review_count, category IS NULL, category)).category AS dominant_value"
        ),
        expr("max(review_count) AS dominant_count"),
        count_if(col("review_count") <= max_rare_count).alias("rare_count"),
    )
    return column_stats_df.select(
        "column_name",
        "cardinality",
        expr("100 * cardinality / total AS cardinality_pct"),
        row_number()
        .over(Window.orderBy(desc("cardinality"), "column_name"))
        .alias("cardinality_rank"),
        "dominant_value",
        "dominant_count",
        expr("100 * dominant_count / total AS dominant_pct"),
        "rare_count",
    )


def filter_rare_values(
    counts_df: DataFrame, max_rare_count: int = MAX_RARE_COUNT
) -> DataFrame:
    """Filter the output of `category_counts` to values with at most `max_rare_count` reviews."""
    return counts_df.filter(col("review_count") <= max_rare_count)


def compute_modes(counts_df: DataFrame) -> dict[str, str]:
    """Return the most frequent non-null value of each column, omitting all-null columns."""
    grouped_by_column = counts_df.dropna(subset="category").groupBy("column_name")
    return dict(
        grouped_by_column.agg(
            expr("min(struct(-review_count, category)).category")
        ).collect()
    )


def group_rare(
    df: DataFrame,
    columns: Sequence[str],
    max_rare_count: int = MAX_RARE_COUNT,
    other_category: str = OTHER_CATEGORY,
) -> DataFrame:
    """Replace rare values in each string column with `other_category`. Nulls are preserved."""
    rare_df = filter_rare_values(category_counts(df, columns), max_rare_count).dropna(
        subset="category"
    )
    join_keys_by_alias = {
        f"_rare_{idx}": [lit(name), name] for idx, name in enumerate(columns)
    }
    joined_df = LookupTable(rare_df, ["column_name", "category"]).attach_as(
        df, join_keys_by_alias
    )
    replacements = {
        name: when(col(alias).isNull(), column(name)).otherwise(other_category)
        for name, alias in zip(columns, join_keys_by_alias)
    }
    return joined_df.withColumns(replacements).drop(*join_keys_by_alias)


def spellings(df: DataFrame, column_name: str) -> DataFrame:
    """Map each non-null value to its most frequent spelling, ignoring case and surrounding whitespace."""
    counts_df = (
        df.filter(column(column_name).isNotNull())
        .groupBy(column(column_name).alias("spelling"))
        .count()
    )
    counts_df = checkpoint(counts_df.withColumn("folded", folded("spelling")))
    canonical_df = counts_df.groupBy("folded").agg(
        expr("min(struct(-count, spelling)).spelling AS canonical"),
        expr("sum(count) AS family_count"),
    )
    mapping_df = join_lookup(counts_df, canonical_df, ["folded"]).select(
        "spelling", "canonical", "count", "family_count"
    )
    return mapping_df.toDF(
        column_name,
        f"canonical_{column_name}",
        "spelling_count",
        f"{column_name}_count",
    )


def with_canonical_spelling(
    df: DataFrame, column_name: str, mapping_df: DataFrame
) -> DataFrame:
    """Normalize a column using the mapping from `spellings`. Only spellings that change are joined."""
    lookup_df = mapping_df.select(
        column(column_name), column(f"canonical_{column_name}").alias("_canonical")
    )
    joined_df = join_lookup(
        df, lookup_df.filter(column(column_name) != col("_canonical")), [column_name]
    )
    return joined_df.withColumn(
        column_name, coalesce("_canonical", column(column_name))
    ).drop("_canonical")
