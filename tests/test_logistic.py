from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from starsift.ml.logistic import FitState, LogisticProblem, fit_logistic, predict
from starsift.runtime import checkpoint, create_local_df
from tests.brute_force import sigmoid

FEATURE_INDICES = (0, 1, 2, 3, 4)


@pytest.fixture(scope="module")
def data():
    """Return (x, y) with two informative features (one heavy-tailed), then noise, duplicate and constant features."""
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.normal(size=300), 50 * rng.standard_cauchy(300), rng.normal(size=300)]
    )
    y = (rng.random(300) < sigmoid(2 * x[:, 0] + x[:, 1] / 100 - 1)).astype(int)
    return np.column_stack([x, x[:, 0], np.zeros(300)]), y


def stored(spark, x, y, groups=1):
    rows = [
        (i % groups, int(label), features.tolist())
        for i, (features, label) in enumerate(zip(x, y))
    ]
    return checkpoint(
        create_local_df(
            spark, rows, "group int, outcome int, features array<double>"
        ).repartition(3)
    )


def test_each_batched_fit_satisfies_optimality_conditions(spark, data):
    x, y = data
    problems = [
        LogisticProblem(groups, FEATURE_INDICES, c, penalty, (0.7, 2.0))
        for groups in ((0,), (1, 2))
        for c in (0.001, 0.05, 100.0)
        for penalty in ("l1", "l2")
    ]
    for fit in fit_logistic(
        stored(spark, x, y, groups=3), [FitState(problem) for problem in problems]
    ):
        train_mask = np.isin(np.arange(len(y)) % 3, fit.problem.groups)
        residuals = np.take((0.7, 2.0), y[train_mask]) * (
            sigmoid(x[train_mask] @ fit.coefficients + fit.intercept) - y[train_mask]
        )
        neg_gradient = -fit.problem.c * residuals @ x[train_mask]
        assert residuals.sum() == pytest.approx(0, abs=1e-5)
        if fit.problem.penalty == "l2":
            np.testing.assert_allclose(neg_gradient, fit.coefficients, atol=1e-3)
        else:
            subgradient = np.where(
                fit.coefficients, np.sign(fit.coefficients), neg_gradient.clip(-1, 1)
            )
            np.testing.assert_allclose(neg_gradient, subgradient, atol=1e-3)
        assert fit.passes < 25


@pytest.mark.parametrize(("penalty", "mix"), [("l2", 0.0), ("l1", 1.0)])
def test_coefficients_match_spark_ml(spark, data, penalty, mix):
    train_df = stored(spark, data[0][:, [0, 2]], data[1])
    (fit,) = fit_logistic(
        train_df, [FitState(LogisticProblem((0,), (0, 1), 0.1, penalty))]
    )
    estimator = LogisticRegression(
        regParam=1 / 30, elasticNetParam=mix, standardization=False, tol=1e-12
    )
    model = estimator.fit(
        train_df.select(array_to_vector("features"), "outcome").toDF(
            "features", "label"
        )
    )
    np.testing.assert_allclose(
        fit.point, [*model.coefficients, model.intercept], atol=1e-5
    )


def test_converges_on_separable_and_single_class_data(spark):
    x = np.array([[-2.0], [-1.0], [1.0], [2.0]])
    for y in ([0, 0, 1, 1], [0, 0, 0, 0]):
        train_df = stored(spark, x, y)
        fits = fit_logistic(
            train_df,
            [
                FitState(LogisticProblem((0,), (0,), 1_000.0, penalty))
                for penalty in ("l1", "l2")
            ],
        )
        predictions = predict(
            train_df, [(0, i, fit) for i, fit in enumerate(fits)]
        ).toPandas()
        assert len(predictions) == 8
        np.testing.assert_allclose(
            predictions.probability, predictions.outcome, atol=0.01
        )


def test_high_dimensional_fits_match_newton_with_linear_aggregate_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 150)) * np.geomspace(5, 0.05, 150)
    y = (rng.random(400) < sigmoid(x @ rng.normal(size=150) / 8)).astype(int)
    problems = [
        LogisticProblem((0,), tuple(range(150)), c, penalty, (0.7, 2.0))
        for penalty in ("l1", "l2")
        for c in (0.3, 0.33)
    ]
    newton_fits = [
        FitState(replace(problem, exact_columns=150)) for problem in problems
    ]
    for fit in newton_fits:
        while not fit.finished:
            fit.advance(fit.problem.sums(np.vstack([x.T, np.ones(400)]), y, fit.point))

    monkeypatch.setattr(
        "starsift.ml.logistic._PASS_DOUBLES", 2 * problems[0].sum_count + 1
    )
    first_l1, second_l1, first_l2, second_l2 = fits = [
        FitState(problem) for problem in problems
    ]
    fit_logistic(
        stored(spark, x, y).coalesce(1), [first_l1, first_l2, second_l2, second_l1]
    )
    for fit, newton_fit in zip(fits, newton_fits):
        actual, expected = (
            sigmoid(x @ model.coefficients + model.intercept)
            for model in (fit, newton_fit)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-3)
    assert second_l1.passes + second_l2.passes < first_l1.passes + first_l2.passes
    assert LogisticProblem((0,), tuple(range(4_667))).sum_count < 3 * 4_667


def test_fits_differing_only_in_regularization_share_passes_on_large_data(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6_000, 3))
    train_df = stored(spark, x, rng.random(6_000) < sigmoid(x @ [3, -2, 0] - 2))
    problems = [
        LogisticProblem((0,), (0, 1, 2), c, penalty)
        for c in (0.01, 0.3, 1, 10, 100)
        for penalty in ("l1", "l2")
    ]
    independent_fits = fit_logistic(
        train_df, [FitState(problem) for problem in problems]
    )
    monkeypatch.setattr("starsift.ml.logistic.FOLLOWING_ROWS", 6_000)
    shared_fits = fit_logistic(train_df, [FitState(problem) for problem in problems])
    np.testing.assert_allclose(
        [fit.point for fit in shared_fits],
        [fit.point for fit in independent_fits],
        atol=1e-6,
    )
    assert {fit.rows_fitted for fit in shared_fits} == {6_000}
    assert sum(fit.passes for fit in shared_fits) < 0.6 * sum(
        fit.passes for fit in independent_fits
    )
