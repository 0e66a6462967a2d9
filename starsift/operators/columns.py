"""Schema validation and reshaping between wide and long format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, stack, when
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from starsift.functions.expressions import constant, quoted

SIDES = ("reference", "current")
_SUMS_PER_ROW = 16


def require_columns(columns: Iterable[str], **frames: DataFrame) -> None:
    """Fail fast with a ValueError that lists every missing column and the input that lacks it."""
    required = list(dict.fromkeys(columns))
    missing = [
        f"{name} ({side})"
        for side, frame in frames.items()
        for name in required
        if name not in frame.columns
    ]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def resolve_shared_columns(
    reference: DataFrame, current: DataFrame, requested: Sequence[str] | None = None
) -> list[str]:
    """Return the requested columns after validating both inputs, or all shared columns if none are requested."""
    if requested:
        require_columns(requested, reference=reference, current=current)
        return list(dict.fromkeys(requested))
    shared = sorted(set(reference.columns) & set(current.columns))
    if not shared:
        raise ValueError("The reference and the current data share no column.")
    return shared


def numeric_columns(frame: DataFrame, booleans: bool = False) -> list[str]:
    accepted_types = (NumericType, BooleanType) if booleans else NumericType
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, accepted_types)
    ]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def tagged_union(tag_col: str, /, **frames: DataFrame) -> DataFrame:
    """Union the DataFrames, recording the name of each row's source in `tag_col`."""
    return union_all(
        frame.withColumn(tag_col, lit(name)) for name, frame in frames.items()
    )


def with_placeholder_rows(
    long_df: DataFrame, key_col: str, key_values: Sequence[str]
) -> DataFrame:
    """Add one otherwise null row per key value, so grouping by `key_col` also returns keys with no data."""
    placeholders = long_df.sparkSession.tvf.explode(
        constant(list(key_values), "array<string>")
    ).toDF(key_col)
    return long_df.unionByName(placeholders, allowMissingColumns=True)


def with_sql_columns(frame: DataFrame, sql_exprs: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but takes SQL strings, which are much faster to pass to Spark for dozens of columns."""
    columns = {name: quoted(name) for name in frame.columns} | dict(sql_exprs)
    return frame.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )


def filter_without_pushdown(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    A plain `where` is pushed below the projection, which then recomputes those columns for the matching rows.
    """
    return frame.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def unpivot_features(
    frame: DataFrame,
    keep: Sequence[str],
    features: Sequence[str],
    **values: Callable[[str], str],
) -> DataFrame:
    """Unpivot to one row per `feature`. Each of `values` maps a feature name to the SQL for one value column."""
    stack_args = [
        arg
        for name in features
        for arg in (lit(name), *(F.expr(to_sql(name)) for to_sql in values.values()))
    ]
    return frame.select(
        *keep, stack(lit(len(features)), *stack_args).alias("feature", *values)
    )


def elementwise_sums(
    frame: DataFrame, by: Sequence[str], element_sql: str, length: int, output_col: str
) -> DataFrame:
    """Compute an array of `length` sums per group. `element_sql` is the SQL to sum, with # as the array index.

    Long arrays are summed in chunks, so the query plan stays small even for thousands of elements.
    """
    if length <= _SUMS_PER_ROW:
        sums_sql = ", ".join(
            f"sum({element_sql.replace('#', str(index))})" for index in range(length)
        )
        return frame.groupBy(*by).agg(F.expr(f"array({sums_sql}) AS {output_col}"))
    chunks = frame.withColumn(
        "_start", F.expr(f"explode(sequence(0, {length - 1}, {_SUMS_PER_ROW}))")
    )
    chunk_element_sql = element_sql.replace("#", f"least(_start + #, {length - 1})")
    chunk_sums = elementwise_sums(
        chunks, [*by, "_start"], chunk_element_sql, _SUMS_PER_ROW, "_sums"
    )
    flattened_sql = "flatten(sort_array(collect_list(struct(_start, _sums)))._sums)"
    return chunk_sums.groupBy(*by).agg(
        F.expr(f"slice({flattened_sql}, 1, {length}) AS {output_col}")
    )


def stack_numbers(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `variable` and `value`, so a single aggregation can handle any number of columns."""
    values = [f"double({quoted(name)})" for name in columns]
    return _unpivot(frame, columns, values, keep).toDF(*keep, "variable", "value")


def stack_texts(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `column_name` and `category`, casting every value to string."""
    float_cols = {
        field.name
        for field in frame.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    # Adding zero normalises -0.0 to 0.0; the two are equal but would cast to different strings.
    values = [
        f"string({quoted(name)}{' + 0' if name in float_cols else ''})"
        for name in columns
    ]
    return _unpivot(frame, columns, values, keep).toDF(*keep, "column_name", "category")


def _unpivot(
    frame: DataFrame, names: Sequence[str], values: list[str], keep: Sequence[str]
) -> DataFrame:
    id_cols = [f"_keep_{index}" for index in range(len(keep))]
    projections = zip([*map(quoted, keep), *values], [*id_cols, *map(quoted, names)])
    return frame.selectExpr(
        *(f"{expr} AS {name}" for expr, name in projections)
    ).unpivot(id_cols, None, "_name", "_value")
