"""Preprocessing steps implemented as Spark ML estimators.

Fitting runs aggregations that return one entry per column. Transforming is a projection with
those results inlined as literals, so a chain of fitted steps compiles into a single stage.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, regexp_replace, year

from starsift.functions.dates import iso_timestamp, to_utc_date
from starsift.functions.expressions import column, double, flag, quoted
from starsift.functions.sentiment import helpfulness_pressure
from starsift.functions.text import fill_text
from starsift.operators.categories import category_counts, compute_modes
from starsift.operators.columns import (
    numeric_columns,
    stack_numbers,
    tagged_union,
    with_sql_columns,
)
from starsift.operators.distributions import distribution, quantile
from starsift.runtime import run_concurrently, create_local_df
from starsift.sources.releases import Release

MISSING_PLACEHOLDER = "missing"
PRESSURE_COLUMN = "negative_helpfulness_pressure"
HIGH_PRESSURE_COLUMN = f"high_{PRESSURE_COLUMN}"
PRESSURE_INPUT_COLUMNS = ("monthly_negative_rate", "monthly_avg_helpful")

_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")
_DATE_NAME_HINTS = ("date", "year_month")
# Differences below these tolerances are treated as floating-point error.
_PRESSURE_TOLERANCE = 1e-12
_MIN_SCALE = 1e-9


class Step(Estimator):
    """Base class for estimators whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class FittedStep(Model):
    """Base class for models that store their fitted state and training row count in JSON-serializable dataclass fields."""

    rows_fitted: int

    def __post_init__(self) -> None:
        Model.__init__(self)


def save_steps(
    steps: Sequence[FittedStep], release: Release, name: str = "steps.json"
) -> None:
    """Serialize fitted steps, in order, to a single JSON document."""
    serialized_steps = [
        {"kind": type(step).__name__, "state": asdict(step)} for step in steps
    ]
    release.write_document(name, json.dumps(serialized_steps))


def load_steps(release: Release, name: str = "steps.json") -> list[FittedStep]:
    step_classes = {
        step_class.__name__: step_class for step_class in FittedStep.__subclasses__()
    }
    return [
        step_classes[step["kind"]](**step["state"])
        for step in json.loads(release.document(name))
    ]


@dataclass(eq=False)
class DateParts(Step):
    """Detect date columns: those with a date-like type or name and at least one parseable value."""

    def _fit(self, train_df: DataFrame) -> DatePartsModel:
        candidates = [
            (name, dtype)
            for name, dtype in train_df.dtypes
            if dtype in _DATE_TYPES
            or (
                dtype == "string"
                and any(hint in name.lower() for hint in _DATE_NAME_HINTS)
            )
        ]
        row_count, *parsed_counts = train_df.agg(
            F.count("*"),
            *(F.count(_parse_utc_date(*candidate)) for candidate in candidates),
        ).head()
        return DatePartsModel(
            row_count,
            [name for (name, _), count in zip(candidates, parsed_counts) if count],
        )


@dataclass(eq=False)
class DatePartsModel(FittedStep):
    """Replace each detected date column with `<column>_year` and `<column>_month`, in UTC."""

    columns: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        date_parts = {}
        for name, dtype in df.dtypes:
            if name in self.columns:
                utc_date = _parse_utc_date(name, dtype)
                date_parts |= {
                    f"{name}_year": year(utc_date),
                    f"{name}_month": month(utc_date),
                }
        return df.withColumns(date_parts).drop(*self.columns)


@dataclass(eq=False)
class HybridImputer(Step):
    """Compute a fill value for each column with nulls: the exact median if numeric, otherwise the mode.

    With `complete_too`, columns without nulls are also fitted, to handle nulls that only appear in later data.
    """

    columns: Sequence[str] | None = None
    complete_too: bool = False

    def _fit(self, train_df: DataFrame) -> HybridImputerModel:
        columns = list(self.columns or train_df.columns)
        row_count, *non_null_counts = train_df.selectExpr(
            "count(*)", *(f"count({quoted(name)})" for name in columns)
        ).head()
        columns_to_impute = [
            name
            for name, count in zip(columns, non_null_counts)
            if count < row_count or self.complete_too
        ]
        median_columns = [
            name for name in numeric_columns(train_df) if name in columns_to_impute
        ]
        mode_columns = [
            name for name in columns_to_impute if name not in median_columns
        ]
        medians, modes = run_concurrently(
            train_df.sparkSession,
            [
                lambda: _aggregate_per_variable(
                    train_df, median_columns, quantile(0.5)
                ),
                lambda: (
                    compute_modes(category_counts(train_df, mode_columns))
                    if mode_columns
                    else {}
                ),
            ],
        )
        return HybridImputerModel(
            row_count,
            {name: medians[name][0] or 0.0 for name in median_columns},
            {name: modes.get(name, MISSING_PLACEHOLDER) for name in mode_columns},
        )


@dataclass(eq=False)
class HybridImputerModel(FittedStep):
    """Impute the fitted columns and add a `<column>_is_null` indicator for each. Other columns keep their nulls."""

    numbers: dict[str, float]
    texts: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        sql_exprs, text_exprs = {}, {}
        for name, dtype in df.dtypes:
            if name in self.numbers:
                sql_exprs[name] = (
                    f"coalesce(double({quoted(name)}), {double(self.numbers[name])})"
                )
            elif name in self.texts:
                dtype = "string" if self.texts[name] == MISSING_PLACEHOLDER else dtype
                text_exprs[name] = fill_text(name, self.texts[name]).cast(dtype)
            else:
                continue
            sql_exprs[f"{name}_is_null"] = f"int({quoted(name)} IS NULL)"
        return with_sql_columns(df, sql_exprs).withColumns(text_exprs)

    def fill_values(self, spark: SparkSession) -> DataFrame:
        """Return one row per imputed column with its fill value."""
        rows = [(name, value, None) for name, value in self.numbers.items()]
        rows += [(name, None, value) for name, value in self.texts.items()]
        return create_local_df(
            spark, rows, "column_name string, fill_number double, fill_text string"
        )


@dataclass(eq=False)
class PressureFlag(Step):
    """Compute the threshold for high helpfulness pressure as the `share` quantile of the training data."""

    share: float = 0.75

    def _fit(self, train_df: DataFrame) -> PressureFlagModel:
        pressure_df = train_df.select(
            helpfulness_pressure(*PRESSURE_INPUT_COLUMNS).alias(PRESSURE_COLUMN)
        )
        row_count, threshold = _aggregate_per_variable(
            pressure_df, [PRESSURE_COLUMN], F.sum("rows"), quantile(self.share)
        )[PRESSURE_COLUMN]
        return PressureFlagModel(row_count, threshold)


@dataclass(eq=False)
class PressureFlagModel(FittedStep):
    """Add the helpfulness pressure and a flag for values above the fitted threshold."""

    threshold: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        pressure = helpfulness_pressure(*PRESSURE_INPUT_COLUMNS)
        return df.withColumns(
            {
                PRESSURE_COLUMN: pressure,
                HIGH_PRESSURE_COLUMN: flag(
                    pressure - self.threshold > _PRESSURE_TOLERANCE
                ),
            }
        )


@dataclass(eq=False)
class RobustScaler(Step):
    """Compute the exact median and interquartile range (IQR) of numeric columns.

    Spark's built-in scaler approximates them, and turns a column with an IQR of 0, such as a rare flag,
    into all zeros. If `null_as` is set, nulls are replaced with it at transform time, before scaling.
    """

    columns: Sequence[str] | None = None
    null_as: float | None = None

    def _fit(self, train_df: DataFrame) -> ScalerModel:
        agg_exprs = (
            F.sum("rows"),
            quantile(0.5),
            quantile(0.75) - quantile(0.25),
            F.min("value"),
            F.max("value"),
        )
        return ScalerModel.of(
            _aggregate_per_variable(
                train_df, self.columns or numeric_columns(train_df), *agg_exprs
            ),
            self.null_as,
        )


@dataclass(eq=False)
class StandardScaler(Step):
    """Compute the mean and population standard deviation of numeric columns."""

    columns: Sequence[str] | None = None

    def _fit(self, train_df: DataFrame) -> ScalerModel:
        columns = self.columns or numeric_columns(train_df)
        agg_exprs = (
            "count(*)",
            "avg(value)",
            "stddev_pop(value)",
            "min(value)",
            "max(value)",
        )
        rows = (
            stack_numbers(train_df, columns)
            .groupBy("variable")
            .agg(*map(expr, agg_exprs))
            .collect()
        )
        stats_by_column = {name: stats for name, *stats in rows}
        return ScalerModel.of(
            {
                name: stats_by_column.get(name, [0, None, None, None, None])
                for name in columns
            }
        )


@dataclass(eq=False)
class ScalerModel(FittedStep):
    """Center each column and divide by its scale, or by 1 if the scale is effectively zero.

    `columns` maps each name to its center, scale, minimum and maximum. A column with no non-null
    training values becomes null.
    """

    columns: dict[str, list[float | None]]
    null_as: float | None = None

    @classmethod
    def of(
        cls, stats_by_column: dict[str, list], null_as: float | None = None
    ) -> ScalerModel:
        row_count = max(stats[0] for stats in stats_by_column.values())
        return cls(
            row_count,
            {name: stats[1:] for name, stats in stats_by_column.items()},
            null_as,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df,
            {name: self.formula(name) for name in df.columns if name in self.columns},
        )

    def formula(self, name: str) -> str:
        """Return the SQL expression that scales a column."""
        center, scale, *_ = self.columns[name]
        if center is None:
            return "double(NULL)"
        value_sql = f"double({quoted(name)})"
        if self.null_as is not None:
            value_sql = f"coalesce({value_sql}, {double(self.null_as)})"
        # Most flags need no centering or scaling; skipping these no-ops keeps the generated code small enough to compile.
        if center != 0:
            value_sql = f"({value_sql} - {double(center)})"
        return (
            value_sql if _safe_scale(scale) == 1 else f"{value_sql} / {double(scale)}"
        )


def summarize_scaling(columns: Sequence[str], **stage_dfs: DataFrame) -> DataFrame:
    """Return each column's median, interquartile range, minimum and maximum at every `stage`."""
    agg_exprs = (
        quantile(0.5),
        quantile(0.75) - quantile(0.25),
        F.min("value"),
        F.max("value"),
    )
    spark = next(iter(stage_dfs.values())).sparkSession
    distribution_dfs = run_concurrently(
        spark, [partial(distribution, df, columns) for df in stage_dfs.values()]
    )
    stats_df = (
        tagged_union("stage", **dict(zip(stage_dfs, distribution_dfs)))
        .groupBy("variable", "stage")
        .agg(*agg_exprs)
    )
    return stats_df.toDF(
        "feature", "stage", "median", "iqr", "minimum", "maximum"
    ).dropna(subset="median")


def derived_column_names(source_column: str) -> list[str]:
    """Return the column names that `DateParts` and `HybridImputer` can produce from a source column."""
    return [
        source_column + date_suffix + null_suffix
        for date_suffix in ("", "_year", "_month")
        for null_suffix in ("", "_is_null")
    ]


def _safe_scale(scale: float) -> float:
    return scale if scale >= _MIN_SCALE else 1.0


def _aggregate_per_variable(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> dict[str, list]:
    """Evaluate aggregate expressions over each column's cumulative value counts."""
    if not columns:
        return {}
    stats_by_column = {
        name: stats
        for name, *stats in distribution(df, columns)
        .groupBy("variable")
        .agg(*agg_exprs)
        .collect()
    }
    return {name: stats_by_column[name] for name in columns}


def _parse_utc_date(name: str, dtype: str) -> Column:
    value = column(name)
    if dtype == "timestamp":
        return to_utc_date(value)
    if dtype in _DATE_TYPES:
        return value.cast("date")
    if "year_month" in name.lower():
        value = regexp_replace(value, r"\A(\d{4}-\d\d)\z", "$1-01")
    return to_utc_date(iso_timestamp(value))
