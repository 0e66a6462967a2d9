"""Feature selection by variance threshold and recursive feature elimination (RFE)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, var_pop

from starsift.functions.expressions import COMPARISON_DECIMALS, double, quoted
from starsift.functions.grades import variance_decision
from starsift.ml.encoding import LEVEL_COLUMNS, OneHotModel, count_levels
from starsift.ml.logistic import FitState, LogisticProblem, fit_logistic, predict
from starsift.operators.columns import stack_numbers
from starsift.operators.sampling import FOLDS, SEED, stratified_folds
from starsift.operators.scores import DEFAULT_THRESHOLD, MEAN_DECIMALS, decision_metrics
from starsift.runtime import cached, checkpoint, checkpoint_with_metric

VARIANCE_THRESHOLD = 0.01
_LOOKAHEAD_STEPS = 6


def numeric_variances(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's population `variance`, keyed like a level table with a null `category`."""
    variances_df = (
        stack_numbers(df, columns)
        .groupBy("variable")
        .agg(var_pop("value").alias("variance"))
    )
    return variances_df.selectExpr(
        "variable AS column_name", "string(NULL) AS category", "variance"
    )


def with_decision(
    variances_df: DataFrame, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Add a `selected` flag for variances above the threshold, and a matching `decision` label."""
    is_selected = col("variance") > threshold
    return variances_df.withColumns(
        {"selected": is_selected, "decision": variance_decision(is_selected)}
    )


class VarianceFilter:
    """Select numeric columns and one-hot encoded categories by population variance.

    A category's variance is derived from its relative frequency, so its indicator column is never materialized.
    """

    def __init__(
        self,
        df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
        threshold: float = VARIANCE_THRESHOLD,
    ):
        frequency_sql = f"review_count / {double(df.count())}"
        levels_df = count_levels(df, categorical_columns).selectExpr(
            *LEVEL_COLUMNS, f"{frequency_sql} * (1 - {frequency_sql}) AS variance"
        )
        self.decisions = checkpoint(
            with_decision(
                numeric_variances(df, numeric_columns).unionByName(levels_df), threshold
            )
        )
        self._numeric = numeric_columns
        self._categorical = categorical_columns

    def counts(self) -> DataFrame:
        return self.decisions.selectExpr(
            "count(*) AS features_before", "count_if(selected) AS features_after"
        )

    def reduce(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return the passthrough columns, the selected numeric columns, and the selected categories as `active_features`."""
        selected_df = self.decisions.filter("selected")
        selected_numeric = {
            name
            for (name,) in selected_df.filter("category IS NULL")
            .select("column_name")
            .collect()
        }
        encoded_df = OneHotModel(
            self._categorical, selected_df.dropna(subset="category")
        ).transform(df)
        return encoded_df.select(
            *passthrough_columns,
            *(name for name in self._numeric if name in selected_numeric),
            "active_features",
        )


@dataclass(frozen=True)
class EliminationResult:
    """The selected features, the dropped features in elimination order, and the mean validation F1 per feature count."""

    selected: list[str]
    dropped: list[str]
    f1_by_count: dict[int, float]

    def rank(self, feature: str) -> int | None:
        """Return 1 for a selected feature, 2 for the last one dropped and so on, or None if it was not a candidate."""
        if feature in self.dropped:
            return 1 + len(self.dropped) - self.dropped.index(feature)
        return 1 if feature in self.selected else None


def eliminate_features(
    train_df: DataFrame,
    features: Sequence[str],
    key_columns: Sequence[str],
    label_column: str,
    min_features: int = 5,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> EliminationResult:
    """Run cross-validated recursive feature elimination with logistic regression.

    Each step drops the feature with the smallest absolute coefficient, down to the feature count with the best
    validation F1. The eliminations for all folds and for the full training set share their passes over the data.
    """
    features = sorted(features)
    features_sql = ", ".join(f"double({quoted(name)})" for name in features)
    folds_df = stratified_folds(train_df, key_columns, label_column, num_folds, seed)
    folds_df = folds_df.selectExpr(
        "fold AS group",
        f"{quoted(label_column)} AS outcome",
        f"array({features_sql}) AS features",
    )
    folds_df, row_count = checkpoint_with_metric(folds_df)
    if not row_count:
        raise ValueError("There are no rows to select features on.")

    feature_indices = tuple(range(len(features)))
    all_folds = tuple(range(1, num_folds + 1))
    train_splits = [
        all_folds,
        *(tuple(other for other in all_folds if other != fold) for fold in all_folds),
    ]
    with cached(folds_df):
        full_path, *fold_paths = _fit_elimination_paths(
            folds_df,
            [LogisticProblem(groups, feature_indices) for groups in train_splits],
            min_features,
        )

    fold_fits = [
        (fold, len(fit.coefficients), fit)
        for fold, path in zip(all_folds, fold_paths)
        for fit in path
    ]
    scored_df = predict(folds_df.withColumn("fold", col("group")), fold_fits)
    predictions_df = scored_df.withColumn(
        "predicted", col("probability") > DEFAULT_THRESHOLD
    )
    mean_f1_df = (
        decision_metrics(predictions_df, ["model", "fold"])
        .groupBy("model")
        .agg(F.round(avg("f1"), MEAN_DECIMALS))
    )
    f1_by_count = dict(sorted(mean_f1_df.collect()))

    best_count = min(f1_by_count, key=lambda count: (-f1_by_count[count], count))
    *earlier_fits, best_fit = (
        fit for fit in full_path if len(fit.coefficients) >= best_count
    )
    dropped = [
        features[fit.problem.columns[_weakest_feature_index(fit)]]
        for fit in earlier_fits
    ]
    return EliminationResult(
        [features[idx] for idx in best_fit.problem.columns], dropped, f1_by_count
    )


def _fit_elimination_paths(
    df: DataFrame, problems: Sequence[LogisticProblem], min_features: int
) -> list[list[FitState]]:
    """Return each problem's sequence of fits, from all features down to `min_features`.

    A fit's Hessian predicts the next few eliminations well, so those are fitted speculatively in one batch. Each
    path is then truncated at the first elimination that the completed fits do not confirm, which keeps the result exact.
    """
    paths = [
        [fit] for fit in fit_logistic(df, [FitState(problem) for problem in problems])
    ]
    while any(len(path[-1].coefficients) > min_features for path in paths):
        for path in paths:
            for _ in range(
                min(_LOOKAHEAD_STEPS, len(path[-1].coefficients) - min_features)
            ):
                path.append(path[-1].without(_weakest_feature_index(path[-1])))
        fit_logistic(df, [fit for path in paths for fit in path])
        for path in paths:
            for idx, (previous_fit, current_fit) in enumerate(pairwise(path), 1):
                if (
                    previous_fit.problem.columns[_weakest_feature_index(previous_fit)]
                    in current_fit.problem.columns
                ):
                    del path[idx:]
                    break
    return paths


def _weakest_feature_index(fit: FitState) -> int:
    return int(np.abs(fit.coefficients).round(COMPARISON_DECIMALS).argmin())
