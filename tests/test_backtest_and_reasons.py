import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, expr, lit, spark_partition_id

from starsift.jobs.risk import split_risk_dataset
from starsift.ml.backtest import backtest_by_year
from starsift.ml.components import PrincipalComponents
from starsift.ml.feature_space import FeatureSpace
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN, risk_dataset
from starsift.plans import risk as queries
from starsift.sources.releases import publish
from starsift.sources.tables import load
from tests.brute_force import (
    TEXT_COLUMNS,
    f1_score,
    fit_logistic_regression,
    compute_principal_axes,
    build_risk_features,
    predict_risk_probabilities,
    roc_auc,
    sigmoid,
)
from tests.test_risk_model import ordered


def test_backtest_matches_dense_fit_on_prior_years(spark, odd_dir):
    actual = ordered(queries.risk_backtest(spark, odd_dir))
    dataset = ordered(
        risk_dataset(load(spark, odd_dir, "reviews"), point_in_time=True).dropna(
            subset="year_month"
        )
    )
    assert actual[[*PANEL_KEYS, LABEL_COLUMN]].equals(
        dataset[[*PANEL_KEYS, LABEL_COLUMN]]
    )
    years = dataset.year_month.str[:4].astype(int)
    assert actual.probability.notna().any()
    for year, fold in actual.groupby("test_year"):
        train_mask = years < year
        assert set(zip(fold.train_rows, fold.train_positives)) == {
            (train_mask.sum(), dataset[LABEL_COLUMN][train_mask].sum())
        }
        if dataset[LABEL_COLUMN][train_mask].nunique() < 2:
            assert (
                fold[["probability", "prediction", "year_f1", "year_roc_auc"]]
                .isna()
                .all(axis=None)
            )
            continue
        np.testing.assert_allclose(
            fold.probability,
            predict_risk_probabilities(dataset, train_mask)[years == year],
            atol=1e-4,
        )
        assert (fold.prediction == (fold.probability > 0.5)).all()
        np.testing.assert_allclose(
            fold.year_f1, f1_score(fold[LABEL_COLUMN], fold.prediction)
        )
        np.testing.assert_allclose(
            fold.year_roc_auc, roc_auc(fold[LABEL_COLUMN], fold.probability)
        )


def test_backtest_returns_null_probabilities_for_single_class_training_data(
    spark, odd_dir
):
    dataset = risk_dataset(
        load(spark, odd_dir, "reviews"), point_in_time=True
    ).withColumn(LABEL_COLUMN, lit(0))
    results = backtest_by_year(dataset).toPandas()
    assert len(results) > 0 and results.probability.isna().all()
    assert backtest_by_year(dataset.limit(0)).count() == 0


def test_feature_contributions_match_dense_fit_and_sum_to_log_odds(spark, odd_dir):
    actual = (
        queries.risk_score_reasons(spark, odd_dir)
        .toPandas()
        .fillna({"year_month": "undated"})
    )
    dataset = ordered(split_risk_dataset(load(spark, odd_dir, "reviews")))
    train_mask = dataset.split == "train"
    features = build_risk_features(dataset, train_mask, 0.01)
    labels = dataset[LABEL_COLUMN][train_mask].to_numpy()
    centred = features - features[train_mask].mean()
    variance_ratios, axes = compute_principal_axes(features[train_mask].to_numpy())
    axes = axes[: 1 + np.sum(variance_ratios.cumsum() <= 0.95)]
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    params = fit_logistic_regression(
        centred[train_mask].to_numpy() @ axes.T, labels, weights=sample_weights
    )

    input_columns = [
        name for name in dataset.columns if name not in (LABEL_COLUMN, "split")
    ]
    suffixes = ("", "_year", "_month", "_is_null", "_year_is_null", "_month_is_null")
    column_by_feature = {
        name + suffix: name for name in input_columns for suffix in suffixes
    }

    def get_source_column(feature: str) -> str:
        matching_columns = (
            name for name in TEXT_COLUMNS if feature.startswith(f"{name}_")
        )
        return column_by_feature.get(feature) or next(
            matching_columns, "helpfulness_pressure"
        )

    expected = (centred * (params[:-1] @ axes)).T.groupby(get_source_column).sum().T
    pivoted = actual.pivot(
        index=list(PANEL_KEYS), columns="column_name", values="contribution"
    )
    pivoted = pivoted.loc[
        list(zip(dataset.product_name, dataset.year_month.fillna("undated")))
    ]
    assert (
        sorted(pivoted.columns) == sorted([*input_columns, "helpfulness_pressure"])
        and len(pivoted.columns) == 36
    )
    np.testing.assert_allclose(
        pivoted, expected.reindex(columns=pivoted.columns, fill_value=0), atol=1e-4
    )
    np.testing.assert_allclose(actual.base_log_odds, params[-1], atol=1e-4)
    np.testing.assert_allclose(actual.probability, sigmoid(actual.log_odds), atol=1e-12)
    for _, group in actual.groupby(list(PANEL_KEYS)):
        np.testing.assert_allclose(
            group.base_log_odds + group.contribution.sum(), group.log_odds, atol=1e-9
        )
        by_magnitude = sorted(
            zip(-group.contribution.abs(), group.column_name, group.reason_rank)
        )
        assert [rank for *_, rank in by_magnitude] == list(range(1, 37))


def test_large_pca_loadings_are_partitioned_and_saved_as_vectors(spark, output):
    vectors = np.random.default_rng(1).normal(size=(1100, 1000))
    selected = np.arange(1100) % 11 > 0
    space = FeatureSpace([f"x{i}" for i in range(1100)])
    components = PrincipalComponents(
        space,
        5,
        selected,
        np.zeros(1100),
        vectors * selected[:, None],
        np.full(1000, 0.001),
        1.0,
    )
    loadings_df = components.loadings(spark).withColumn("task", spark_partition_id())
    sample_loading = expr("max(if(component = 7 AND feature = 'x12', loading, NULL))")
    assert loadings_df.agg(
        count("*"), count_distinct("task"), sample_loading
    ).first() == (1_000_000, 5, vectors[12, 6])

    with publish(spark, output) as release:
        components.save_to(release, "model")
    assert len(release.document("model/components.json")) < 50_000
    np.testing.assert_array_equal(
        PrincipalComponents.load_from(release, "model").vectors, components.vectors
    )


def test_audit_reports_test_f1_of_best_search_candidate(spark, odd_dir):
    audit_df = queries.tuned_model_audit(spark, odd_dir).where(
        "section = 'classes' AND item = '1' AND metric = 'f1'"
    )
    best_candidate = queries.risk_random_search(spark, odd_dir).where("is_best").first()
    assert audit_df.select("metric_value", "c").first() == (
        pytest.approx(best_candidate.test_f1),
        best_candidate.c,
    )
