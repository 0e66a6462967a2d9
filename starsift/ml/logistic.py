"""Fit many binary logistic regressions in shared passes over the data.

A hyperparameter search needs thousands of fits. Run separately, each would scan the data dozens of times.
Here, each pass aggregates the loss and its derivatives for all unconverged problems, and each problem then
takes a step. Narrow problems use the full Hessian and converge in about ten passes. For wide problems, the
size of the per-pass aggregates is linear in the number of features; see `descent`.

Problems that differ only in their penalty have the same aggregates at any point, and on large datasets their
optima are close together. In that case, one is fitted first and the others warm-start from its last pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.ml.batches import AccumulateFn, arrays_to_matrix, sum_batches
from starsift.ml.descent import NewtonOptimizer, QuasiNewtonOptimizer, GradientInfo
from starsift.runtime import cached

MAX_PASSES = 2_000
# A fit has converged when the expected decrease from its next step is below this fraction of the objective.
_TOLERANCE = 1e-9
_SUFFICIENT_DECREASE = 1e-4
# Maximum number of doubles a task returns per pass; remaining problems are deferred to a later pass.
_PASS_DOUBLES = 4_000_000
# Minimum row count at which the aggregation saved by `FitState.follow` outweighs the extra passes it needs.
FOLLOWING_ROWS = 200_000


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise `c` times the class-weighted log loss, plus the L1 norm or half the squared L2 norm.

    `groups` selects the rows and `columns` indexes into their feature array. The intercept is not penalised.
    The Hessian covers at most `exact_columns` features, which affects the number of passes but not the optimum.
    """

    groups: tuple[int, ...]
    columns: tuple[int, ...]
    c: float = 1.0
    penalty: str = "l2"
    class_weights: tuple[float, float] = (1.0, 1.0)
    exact_columns: int = 64

    @property
    def width(self) -> int:
        return len(self.columns) + 1

    @property
    def is_narrow(self) -> bool:
        return len(self.columns) <= self.exact_columns

    @property
    def leading(self) -> np.ndarray:
        """Indices of the exact Hessian block: up to `exact_columns` leading features, plus the intercept."""
        return np.append(
            np.arange(min(len(self.columns), self.exact_columns)), len(self.columns)
        )

    @property
    def sum_count(self) -> int:
        return 2 + 2 * self.width + len(self.leading) ** 2

    def sums(
        self, features: np.ndarray, labels: np.ndarray, point: np.ndarray
    ) -> np.ndarray:
        """Return a batch's row count, loss, gradient, Hessian diagonal and leading Hessian block as one flat vector."""
        design = features[[*self.columns, -1]]
        weights = np.take(self.class_weights, labels)
        margins = point @ design
        exp_neg_abs = np.exp(-np.abs(margins))
        max_probability = 1 / (1 + exp_neg_abs)
        probabilities = np.where(
            margins > 0, max_probability, exp_neg_abs * max_probability
        )
        curvature = weights * exp_neg_abs * max_probability**2
        loss = weights @ (
            np.log1p(exp_neg_abs) + np.maximum(margins, 0) - labels * margins
        )
        leading_design = design if self.is_narrow else design[self.leading]
        hessian_block = (leading_design * curvature) @ leading_design.T
        hessian_diag = (
            np.diag(hessian_block)
            if self.is_narrow
            else np.einsum("fr,fr,r->f", design, design, curvature)
        )
        return np.concatenate(
            [
                [len(labels), loss],
                design @ (weights * (probabilities - labels)),
                hessian_diag,
                hessian_block.ravel(),
            ]
        )


class FitState:
    """The state of one problem's optimisation. `point` holds the coefficients, then the intercept."""

    def __init__(self, problem: LogisticProblem, start: np.ndarray | None = None):
        self.problem = problem
        self.point = np.zeros(problem.width) if start is None else start
        self.passes = 0
        self.rows_fitted = 0
        self.finished = False
        reg_strength = np.append(np.full(len(problem.columns), 1 / problem.c), 0.0)
        self._l1, self._l2 = (
            (reg_strength, 0 * reg_strength)
            if problem.penalty == "l1"
            else (0 * reg_strength, reg_strength)
        )
        self._steps = (NewtonOptimizer if problem.is_narrow else QuasiNewtonOptimizer)(
            self._l1
        )
        self._objective = np.inf
        self._promised = 0.0
        self._length = 1.0
        self._hessian, self._visited = None, None

    @property
    def coefficients(self) -> np.ndarray:
        return self.point[:-1]

    @property
    def intercept(self) -> float:
        return float(self.point[-1])

    def without(self, position: int) -> FitState:
        """Return a new fit with one column dropped, warm-started at the optimum the Hessian predicts, if available."""
        columns = self.problem.columns[:position] + self.problem.columns[position + 1 :]
        reduced_fit = FitState(
            replace(self.problem, columns=columns), np.delete(self.point, position)
        )
        if self._hessian is not None:
            inv_hessian_col = np.linalg.solve(
                self._hessian, np.eye(len(self.point))[position]
            )
            reduced_fit.point -= (
                np.delete(inv_hessian_col, position)
                * self.point[position]
                / inv_hessian_col[position]
            )
            reduced_fit._hessian = np.delete(
                np.delete(self._hessian, position, 0), position, 1
            )
        return reduced_fit

    def follow(self, seed_fit: FitState) -> None:
        """Take the first step without a data pass, from the last accepted point of a fit with the same loss."""
        self.point, aggregates = seed_fit._visited
        self.advance(aggregates)

    def advance(self, aggregates: np.ndarray) -> None:
        """Step from `point` using `LogisticProblem.sums` over all rows, or backtrack by half on insufficient decrease."""
        self.passes += 1
        point, leading = self.point, self.problem.leading
        (row_count, loss), gradient, hessian_diag, hessian_block = np.split(
            aggregates, np.cumsum([2, len(point), len(point)])
        )
        objective, self.rows_fitted = loss + self._l1 @ np.abs(
            point
        ) + self._l2 @ point**2 / 2, int(row_count)
        if objective > self._objective - _SUFFICIENT_DECREASE * self._promised:
            self._length /= 2
        else:
            self._visited = (
                (point, aggregates.copy()) if self.problem.is_narrow else None
            )
            # The small ridge keeps the system solvable when features are collinear or classes separable.
            ridge = self._l2 + 1e-12 * (1 + hessian_diag)
            hessian_block = hessian_block.reshape(len(leading), -1) + np.diag(
                ridge[leading]
            )
            self._steps.aim(
                GradientInfo(
                    point,
                    gradient + self._l2 * point,
                    hessian_diag + ridge,
                    leading,
                    hessian_block,
                )
            )
            self._objective, self._length, self._hessian = (
                objective,
                1.0,
                hessian_block if self.problem.is_narrow else None,
            )
        self.point, self._promised = self._steps.trial(self._length)
        self.finished = self._promised <= _TOLERANCE * max(1.0, self._objective)
        if self.finished:
            self._steps = None


def fit_logistic(df: DataFrame, fits: Sequence[FitState]) -> Sequence[FitState]:
    """Run fits to convergence on a materialised DataFrame of `group`, `outcome` (0 or 1) and `features`."""
    reg_paths = _group_regularization_paths(fits)
    with cached(df):
        if any(len(path) > 1 for path in reg_paths) and df.count() >= FOLLOWING_ROWS:
            seed_fits = [path.pop(len(path) // 2) for path in reg_paths]
            _run_until_converged(df, seed_fits)
            for seed_fit, remaining_fits in zip(seed_fits, reg_paths):
                for fit in remaining_fits:
                    fit.follow(seed_fit)
        _run_until_converged(df, fits)
    return fits


def make_batch_scorer(
    fits: Iterable[tuple[int, int, FitState]],
) -> Callable[[pa.RecordBatch], Iterator[tuple[int, pa.RecordBatch, np.ndarray]]]:
    """Return an executor-side function yielding (model ID, group rows, probabilities) per (group, model ID, fit)."""
    models_by_group = defaultdict(list)
    for group, model_id, fit in fits:
        models_by_group[group].append((model_id, [*fit.problem.columns, -1], fit.point))

    def score_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        for group, group_rows, features in _iter_batch_groups(batch):
            for model_id, columns, point in models_by_group[group]:
                yield model_id, group_rows, np.exp(
                    -np.logaddexp(0, -point @ features[columns])
                )

    return score_batch


def predict(df: DataFrame, fits: Iterable[tuple[int, int, FitState]]) -> DataFrame:
    """Score the group's rows for each (group, model ID, fit), adding `model` and `probability` columns."""
    score_batch = make_batch_scorer(fits)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id, group_rows, probabilities in score_batch(batch):
                rows_with_model = group_rows.append_column(
                    "model", pa.array(np.full(len(group_rows), model_id, np.int32))
                )
                yield rows_with_model.append_column(
                    "probability", pa.array(probabilities)
                )

    schema_df = df.drop("group", "features").selectExpr(
        "*", "int(NULL) AS model", "double(NULL) AS probability"
    )
    return df.mapInArrow(predict_batches, schema_df.schema)


def balanced_class_weights(negatives: int, positives: int) -> tuple[float, float]:
    """Return class weights that give both classes the same total weight."""
    total = negatives + positives
    return (
        (total / (2 * negatives), total / (2 * positives))
        if negatives and positives
        else (1.0, 1.0)
    )


def _group_regularization_paths(fits: Sequence[FitState]) -> list[list[FitState]]:
    """Group unstarted narrow fits by loss function, with each group sorted by `c`."""
    reg_paths = defaultdict(list)
    for fit in sorted(fits, key=lambda fit: fit.problem.c):
        if fit.problem.is_narrow and not fit.passes:
            reg_paths[replace(fit.problem, c=1.0, penalty="l2")].append(fit)
    return list(reg_paths.values())


def _run_until_converged(df: DataFrame, fits: Sequence[FitState]) -> None:
    while pending_fits := [fit for fit in fits if not fit.finished]:
        if any(fit.passes >= MAX_PASSES for fit in pending_fits):
            raise RuntimeError(
                f"Logistic regression did not converge in {MAX_PASSES} passes."
            )
        _warm_start_fits(fits)
        _run_pass(df, pending_fits)


def _warm_start_fits(fits: Sequence[FitState]) -> None:
    """Start each deferred fit at the optimum of the otherwise identical converged fit with the closest `c`."""
    unstarted_fits = [fit for fit in fits if not fit.passes]
    converged_by_problem = defaultdict(list)
    for fit in fits:
        if unstarted_fits and fit.finished:
            converged_by_problem[replace(fit.problem, c=1.0)].append(fit)
    for fit in unstarted_fits:
        if candidates := converged_by_problem.get(replace(fit.problem, c=1.0)):
            fit.point = min(
                candidates,
                key=lambda other: abs(math.log(other.problem.c / fit.problem.c)),
            ).point


def _run_pass(df: DataFrame, pending_fits: Sequence[FitState]) -> None:
    """Advance as many fits as `_PASS_DOUBLES` allows in one pass. Their aggregates are concatenated into one vector."""
    end_offsets = np.cumsum([fit.problem.sum_count for fit in pending_fits])
    end_offsets = end_offsets[: max(1, np.searchsorted(end_offsets, _PASS_DOUBLES))]
    active_fits = pending_fits[: len(end_offsets)]
    totals = sum_batches(
        df, int(end_offsets[-1]), _make_derivative_accumulator(active_fits, end_offsets)
    )
    for fit, aggregates in zip(active_fits, np.split(totals, end_offsets[:-1])):
        fit.advance(aggregates)


def _iter_batch_groups(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield each group's ID, remaining columns and transposed feature matrix, with a final intercept row of ones."""
    groups = batch["group"].to_numpy()
    for group in np.unique(groups).tolist():
        group_rows = batch.filter(groups == group)
        features = np.vstack(
            [arrays_to_matrix(group_rows["features"]).T, np.ones(len(group_rows))]
        )
        yield group, group_rows.drop_columns(
            ["group", "features"]
        ), np.ascontiguousarray(features)


def _make_derivative_accumulator(
    fits: Sequence[FitState], end_offsets: np.ndarray
) -> AccumulateFn:
    problems_by_group = defaultdict(list)
    for fit, start, end in zip(fits, [0, *end_offsets], end_offsets):
        for group in fit.problem.groups:
            problems_by_group[group].append((slice(start, end), fit.problem, fit.point))

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for group, group_rows, features in _iter_batch_groups(batch):
            labels = group_rows["outcome"].to_numpy()
            for output_slice, problem, point in problems_by_group[group]:
                total[output_slice] += problem.sums(features, labels, point)

    return accumulate
