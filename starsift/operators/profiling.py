"""Table profiling: shape, and null counts and cardinality for every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    when,
)

from starsift.functions.expressions import constant, quoted
from starsift.functions.text import short_digest
from starsift.operators.columns import (
    numeric_columns,
    stack_texts,
    tagged_union,
    with_placeholder_rows,
)

# A string column whose mean length in code points exceeds this is classified as free text rather than categorical.
FREE_TEXT_LENGTH_THRESHOLD = 30
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
_SHORT_VALUE_BYTES = 48


def column_profile(frame: DataFrame) -> DataFrame:
    """Return each column's semantic type, null count and exact distinct count. Null counts as a distinct value.

    Long values are hashed before the shuffle.
    """
    # The grouping keys must not share a large subexpression: right after an unpivot, Spark's generated code fails to compile.
    is_short = octet_length("category") <= _SHORT_VALUE_BYTES
    group_keys = when(is_short, col("category")), when(
        ~is_short, short_digest("category")
    )
    grouped = stack_texts(frame, frame.columns).groupBy("column_name", *group_keys)
    value_counts = grouped.agg(
        count("*").alias("review_count"), F.sum(length("category")).alias("code_points")
    )
    padded_counts = with_placeholder_rows(value_counts, "column_name", frame.columns)
    column_stats = padded_counts.groupBy("column_name").agg(
        expr("coalesce(sum(review_count), 0) AS row_count"),
        expr(
            "coalesce(sum(if(code_points IS NULL, review_count, 0)), 0) AS null_count"
        ),
        expr("count(review_count) AS distinct_count"),
        expr("sum(code_points) AS code_points"),
    )
    return column_stats.select(
        "column_name",
        _infer_semantic_type(
            frame, expr("try_divide(code_points, row_count - null_count)")
        ).alias("semantic_type"),
        "row_count",
        lit(len(frame.columns)).alias("column_count"),
        expr("row_count - null_count AS non_null_count"),
        "null_count",
        expr("try_divide(100 * null_count, row_count) AS null_pct"),
        "distinct_count",
    )


def approx_cardinality(frame: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts, with null as a distinct value. Only sketches are shuffled."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(
        expr("if(category IS NULL, NULL, xxhash64(category))"), SKETCH_LOG_SIZE
    )
    unpivoted = stack_texts(frame, frame.columns).withColumn(
        "is_null", isnull("category")
    )
    column_stats = (
        with_placeholder_rows(unpivoted, "column_name", frame.columns)
        .groupBy("column_name")
        .agg(
            count_if("is_null").alias("null_count"),
            hll_sketch_estimate(sketch).alias("estimate"),
        )
    )
    return column_stats.selectExpr(
        "column_name",
        "null_count",
        "estimate + int(null_count > 0) AS distinct_estimate",
    )


def null_counts(frame: DataFrame) -> DataFrame:
    """Return `row_count` and `null_count` per `column_name`."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in frame.columns)
    counts = frame.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )
    column_names = constant(frame.columns, "array<string>")
    exploded = counts.select(
        "*", posexplode(column_names).alias("position", "column_name")
    )
    return exploded.selectExpr(
        "column_name", "row_count", "row_count - filled[position] AS null_count"
    )


def null_report(**stages: DataFrame) -> DataFrame:
    """Report each column's null count (`<stage>`) and percentage (`<stage>_pct`) per stage, or 0 if the stage lacks the column."""
    counts = tagged_union(
        "stage", **{stage: null_counts(frame) for stage, frame in stages.items()}
    )
    agg_exprs = []
    for stage in stages:
        agg_exprs.append(f"sum(if(stage = '{stage}', null_count, 0)) AS {stage}")
        agg_exprs.append(
            f"sum(if(stage = '{stage}' AND row_count > 0, 100 * null_count / row_count, 0)) AS {stage}_pct"
        )
    return counts.groupBy("column_name").agg(*map(expr, agg_exprs))


def _infer_semantic_type(frame: DataFrame, mean_length: Column) -> Column:
    boolean_columns = [name for name, dtype in frame.dtypes if dtype == "boolean"]
    date_columns = [
        name
        for name, dtype in frame.dtypes
        if any(keyword in f"{name} {dtype}".lower() for keyword in ("date", "time"))
    ]
    name = col("column_name")
    return (
        when(name.isin(boolean_columns), "Booleana")
        .when(name.isin(date_columns), "Fecha")
        .when(name.isin(numeric_columns(frame)), "Numérica")
        .when(mean_length > FREE_TEXT_LENGTH_THRESHOLD, "Texto")
        .otherwise("Categórica")
    )
