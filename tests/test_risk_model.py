from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, struct

from starsift.jobs import risk as jobs
from starsift.ml.explanation import permutation_importance, compute_permutation_scores
from starsift.ml.logistic import fit_logistic
from starsift.ml.risk import DesignMatrix, RiskClassifier, RiskModel, RiskSettings
from starsift.ml.tuning import (
    BASE_SEARCH,
    BROAD_SEARCH,
    ALL_SEARCHES,
    PRECISE_SEARCH,
    Search,
)
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN, risk_dataset
from starsift.operators.reviews import union_exports
from starsift.operators.sampling import part, stratified_folds
from starsift.operators.scores import METRICS
from starsift.plans import risk as queries
from starsift.runtime import MAX_DENSE_LEVELS, MAX_TASK_ROWS, checkpoint
from starsift.sources.releases import latest, publish
from starsift.sources.tables import load
from tests.brute_force import (
    f1_score,
    compute_principal_axes,
    build_risk_features,
    predict_risk_probabilities,
    roc_auc,
)
from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings


def ordered(df) -> pd.DataFrame:
    return df.toPandas().sort_values(list(PANEL_KEYS), ignore_index=True)


def out_of_fold(
    pdf: pd.DataFrame, candidate: RiskSettings = RiskSettings()
) -> np.ndarray:
    fold_probabilities = [
        predict_risk_probabilities(pdf, pdf.fold != fold, candidate)
        for fold in range(1, pdf.fold.max() + 1)
    ]
    return np.choose(pdf.fold.to_numpy() - 1, fold_probabilities)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return jobs.split_risk_dataset(load(spark, odd_dir, "reviews"))


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    return jobs.train_risk_model(
        spark, f"{odd_dir}/reviews.parquet", str(tmp_path_factory.mktemp("model"))
    )


@pytest.fixture(scope="module")
def model(trained):
    return RiskModel.load_from(trained)


def test_probabilities_match_dense_fit(rows, trained):
    pdf = ordered(rows)
    actual = ordered(trained.table("predictions"))
    np.testing.assert_allclose(
        actual.probability,
        predict_risk_probabilities(pdf, pdf.split == "train"),
        atol=1e-6,
    )
    assert (actual.prediction == (actual.probability > 0.5)).all()
    assert actual.split.equals(pdf.split)


def test_training_reports_metrics_and_rows_fitted_per_stage(trained):
    scored = ordered(trained.table("predictions"))
    for row in trained.table("metrics").collect():
        subset = scored[scored.split == row.split]
        expected = (
            f1_score(subset[LABEL_COLUMN], subset.prediction),
            roc_auc(subset[LABEL_COLUMN], subset.probability),
            len(subset),
        )
        assert (
            row.f1,
            row.roc_auc,
            row.tp + row.fp + row.fn + row.tn,
        ) == pytest.approx(expected)
    assert (
        trained.table("fit_evidence").toPandas().rows_fitted.tolist()
        == [(scored.split == "train").sum()] * 8
    )


def test_loaded_model_reproduces_saved_predictions(rows, trained, model):
    saved_df = trained.table("predictions")
    assert_same_rows(
        model.transform(rows).select(*saved_df.columns), saved_df, tolerance=0
    )


def test_batch_scoring_covers_only_batch_months_and_includes_new_products(
    spark, odd_dir, trained, model, output
):
    paths = [f"{odd_dir}/{name}.parquet" for name in ("reviews", "recent_reviews")]
    actual_df = jobs.score_risk_batch(spark, trained.output, *paths, output).table(
        "predictions"
    )
    history_df, batch_df = map(spark.read.parquet, paths)
    assert_same_rows(
        actual_df.select(*PANEL_KEYS), risk_dataset(batch_df).select(*PANEL_KEYS)
    )
    all_predictions_df = model.transform(
        risk_dataset(union_exports(history_df, batch_df))
    ).select(*actual_df.columns)
    assert actual_df.exceptAll(all_predictions_df).isEmpty()
    assert (
        actual_df.where(
            "product_name = 'New Toaster' AND probability BETWEEN 0 AND 1"
        ).count()
        > 0
    )
    assert actual_df.where("probability IS NULL").isEmpty()


@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_SCALE_CONF | {MAX_DENSE_LEVELS.key: 12}],
    ids=["dense", "rare_levels_in_a_table"],
)
def test_model_with_all_categories_matches_dense_fit(spark, rows, output, limits):
    params = RiskSettings(0.0, 0.9, 3.0, "l1", "none")
    pdf = ordered(rows)
    with settings(spark, limits), publish(spark, output) as release:
        RiskClassifier(params).fit(part(rows, "train")).save_to(release)
    loaded_model = RiskModel.load_from(latest(spark, output))
    assert (loaded_model.components.space.rare is not None) == bool(limits)
    expected = predict_risk_probabilities(pdf, pdf.split == "train", params)
    np.testing.assert_allclose(
        ordered(loaded_model.transform(rows)).probability, expected, atol=1e-6
    )


def test_pca_subspace_adds_rare_levels_to_reach_variance_target(spark, rows):
    params = RiskSettings(0.0, 0.999_999_9)
    pdf = ordered(rows)
    with settings(spark, {MAX_DENSE_LEVELS.key: 12}):
        fitted_model = RiskClassifier(params).fit(part(rows, "train"))
    assert fitted_model.components.ratios.sum() > params.pca_share
    expected = predict_risk_probabilities(pdf, pdf.split == "train", params)
    np.testing.assert_allclose(
        ordered(fitted_model.transform(rows)).probability, expected, atol=1e-5
    )


def test_pca_reaches_high_variance_targets_when_evenly_sized_products_exceed_dense_level_limit(
    spark,
):
    """Use synthetic reviews of 1,500 products with two to four months each, where product name explains much of the variance."""
    reviews_df = (
        spark.range(12_000)
        .where("id < 6000 OR pmod(hash(id), 3) > 0")
        .selectExpr(
            "id AS row_no",
            "concat('product ', id % 1500) AS product_name",
            "concat('2020-0', 1 + id DIV 3000, '-15') AS review_date",
            "3 + pmod(hash(id, 1), 3) AS review_rating",
            *(
                "'Acme' AS brand",
                "'Home' AS primary_category",
                "'' AS review_title",
                "'fine' AS review_text",
            ),
            *("true AS do_recommend", "0D AS num_helpful"),
        )
    )
    dataset = checkpoint(risk_dataset(reviews_df))
    candidates = [RiskSettings(0.0, pca_share, c=0.01) for pca_share in (0.95, 0.99)]
    pdf = ordered(dataset)
    design = DesignMatrix(dataset, candidates)
    fit_logistic(design.rows, design.fits)
    for index, candidate in enumerate(candidates):
        fitted_model = design.model(index)
        assert (
            fitted_model.components.ratios[:-1].sum()
            <= candidate.pca_share
            < fitted_model.components.ratios.sum()
        )
        expected = predict_risk_probabilities(pdf, pdf[LABEL_COLUMN] >= 0, candidate)
        np.testing.assert_allclose(
            ordered(fitted_model.transform(dataset)).probability, expected, atol=0.01
        )
    single_product_variance = 4 / len(pdf)
    assert fitted_model.components.ratios[
        -1
    ] * fitted_model.components.total_variance == pytest.approx(single_product_variance)


def test_rejects_invalid_settings_and_inputs(rows, model):
    with pytest.raises(ValueError, match="settings"):
        RiskSettings(penalty="elastic")
    with pytest.raises(ValueError, match="rank by"):
        Search("typo", BROAD_SEARCH.space, 5, rank_by="auc")
    with pytest.raises(ValueError, match="brand"):
        model.transform(rows.drop("brand"))
    with pytest.raises(ValueError, match="no rows"):
        RiskClassifier().fit(rows.limit(0))


def test_out_of_fold_probabilities_are_fitted_on_other_folds(spark, odd_dir, rows):
    actual = ordered(queries.risk_out_of_fold(spark, odd_dir))
    pdf = ordered(rows)
    is_train = pdf.split == "train"
    assert actual.fold.notna().equals(is_train)
    assert actual.probability.notna().equals(is_train)
    train_pdf = pdf[is_train].assign(fold=actual.fold.dropna().astype(int))
    np.testing.assert_allclose(
        actual.probability[is_train], out_of_fold(train_pdf), atol=1e-6
    )


@pytest.mark.parametrize(
    "limits", [{}, {MAX_TASK_ROWS.key: 12}], ids=["whole", "in_ranges"]
)
def test_cross_validation_reports_each_fold(spark, odd_dir, rows, limits):
    pdf = ordered(stratified_folds(rows, PANEL_KEYS, LABEL_COLUMN).drop("class_rows"))
    per_fold = pdf.assign(probability=out_of_fold(pdf)).groupby("fold")
    expected = [roc_auc(fold[LABEL_COLUMN], fold.probability) for _, fold in per_fold]
    with settings(spark, limits):
        actual = queries.risk_cross_validation(spark, odd_dir).toPandas()
    assert len(actual) == 5 * len(METRICS)
    auc = actual[actual.metric == "roc_auc"].sort_values("fold")
    np.testing.assert_allclose(auc.metric_value, expected)
    np.testing.assert_allclose(
        auc[["metric_mean", "metric_std"]], [[np.mean(expected), np.std(expected)]] * 5
    )
    assert auc.fold_positives.tolist() == per_fold[LABEL_COLUMN].sum().tolist()
    assert set(auc.total_rows) == {len(pdf)}


def test_searches_select_on_train_and_evaluate_on_test(spark, odd_dir, rows, output):
    searches = [
        BASE_SEARCH,
        replace(BROAD_SEARCH, candidates=5),
        replace(PRECISE_SEARCH, candidates=3),
    ]
    release = jobs.tune_risk_model(
        spark, f"{odd_dir}/reviews.parquet", output, folds=3, searches=searches
    )
    pdf = ordered(rows)
    train_pdf = ordered(
        stratified_folds(part(rows, "train"), PANEL_KEYS, LABEL_COLUMN, 3).drop(
            "class_rows"
        )
    )
    candidates = release.table("candidates").toPandas().sort_values("candidate")
    leaderboard = release.table("leaderboard").toPandas().set_index("run_name")
    class_metrics = (
        release.table("classes").toPandas().set_index(["run_name", "variant", "label"])
    )

    for search in searches:
        actual, sampled_params = candidates[
            candidates.run_name == search.name
        ], search.draw(42)
        scored = [
            train_pdf.assign(probability=out_of_fold(train_pdf, candidate))
            for candidate in sampled_params
        ]
        f1 = [
            [
                f1_score(fold[LABEL_COLUMN], fold.probability > 0.5)
                for _, fold in oof_pdf.groupby("fold")
            ]
            for oof_pdf in scored
        ]
        np.testing.assert_allclose(
            [actual.mean_f1, actual.std_f1],
            [np.mean(f1, axis=1), np.std(f1, axis=1)],
            atol=1e-9,
        )
        best_index = actual.score.argmax()
        assert np.flatnonzero(actual.is_best).tolist() == [best_index]

        refit_probabilities = predict_risk_probabilities(
            pdf, pdf.split == "train", sampled_params[best_index]
        )
        test_pdf = pdf.assign(probability=refit_probabilities).query("split == 'test'")
        result = leaderboard.loc[search.name]
        assert result.f1 == pytest.approx(
            f1_score(test_pdf[LABEL_COLUMN], test_pdf.probability >= result.threshold)
        )
        negative_class = class_metrics.loc[
            search.name, "tuned" if search.threshold_rule else "default", "0"
        ]
        assert negative_class.f1 == pytest.approx(
            f1_score(
                1 - test_pdf[LABEL_COLUMN], test_pdf.probability < result.threshold
            )
        )
        saved = RiskModel.load_from(release, f"models/{search.name}")
        assert (saved.settings, saved.threshold) == (
            sampled_params[best_index],
            result.threshold if search.threshold_rule else None,
        )
        if search.threshold_rule:
            sweep = release.table("thresholds").toPandas()
            expected = [
                f1_score(
                    train_pdf[LABEL_COLUMN], scored[best_index].probability >= pct / 100
                )
                for pct in sweep.threshold_pct
            ]
            np.testing.assert_allclose(sweep.f1, expected)

    assert (
        RiskModel.load_from(release).settings.c
        == leaderboard[leaderboard.is_best].c.item()
    )
    assert release.table("base_comparison").count() == 2 * len(METRICS)
    assert release.table("effort").head()[:3] == (9, 3, 27)


def test_random_search_ranks_fifty_candidates(spark, odd_dir):
    actual = (
        queries.risk_random_search(spark, odd_dir).toPandas().sort_values("candidate")
    )
    assert actual.candidate.tolist() == list(range(1, 51))
    assert (
        actual.f1_rank.tolist()
        == actual.mean_f1.rank(method="min", ascending=False).tolist()
    )
    assert actual.candidate[actual.is_best].tolist() == [
        actual.candidate[actual.f1_rank == 1].min()
    ]
    assert actual.test_f1.notna().equals(actual.is_best)


def test_threshold_search_returns_default_and_tuned_variants_of_same_model(
    spark, odd_dir
):
    actual = (
        queries.risk_search_with_threshold(spark, odd_dir)
        .toPandas()
        .set_index("variant")
    )
    assert actual.threshold["default"] == 0.5
    assert 0.2 <= actual.threshold["tuned"] <= 0.7
    assert (
        actual.roc_auc.nunique()
        == actual.c.nunique()
        == (actual.tp + actual.fn).nunique()
        == 1
    )


def test_search_campaign_ranks_seven_runs(spark, odd_dir):
    actual = (
        queries.risk_search_campaign(spark, odd_dir).toPandas().set_index("run_name")
    )
    assert sorted(actual.run_rank) == list(range(1, 8))
    assert actual.f1_gain["base"] == 0 <= actual.f1_gain[actual.is_best].item()


def test_search_campaign_samples_reproducible_settings_within_each_search_space():
    assert [search.candidates for search in ALL_SEARCHES] == [
        1,
        20,
        50,
        60,
        50,
        120,
        120,
    ]
    assert BASE_SEARCH.draw(42) == [RiskSettings()]
    for search in ALL_SEARCHES[1:]:
        assert search.draw(42) == search.draw(42) != search.draw(43)
        assert all(
            search.space.c.low <= candidate.c <= search.space.c.high
            for candidate in search.draw(42)
        )


def test_permutation_scores_match_rescoring_permuted_rows(rows, model):
    test_df = part(rows, "test")
    keyed_df = test_df.select(
        struct(*PANEL_KEYS).alias("key"), struct(*model.inputs).alias("values")
    )
    scored_df = compute_permutation_scores(model, test_df, repeats=2).select(
        "repeat",
        "variant",
        col("probability").alias("swapped"),
        *(
            struct(*(col(role)[key].alias(key) for key in PANEL_KEYS)).alias(
                f"{role}_key"
            )
            for role in ("own", "donor")
        ),
    )
    paired_df = scored_df.join(keyed_df.toDF("own_key", "own"), "own_key").join(
        keyed_df.toDF("donor_key", "donor"), "donor_key"
    )
    permuted_exprs = (
        f"if(variant = {n}, donor.{name}, own.{name}) AS {name}"
        for n, name in enumerate(model.inputs)
    )
    permuted_df = paired_df.selectExpr(
        "swapped", "repeat", "variant", "string(donor_key) AS donor", *permuted_exprs
    )
    rescored = model.transform(permuted_df).toPandas()
    np.testing.assert_allclose(rescored.swapped, rescored.probability, atol=1e-12)
    assert (
        rescored.groupby(["repeat", "variant"]).donor.nunique().tolist()
        == [test_df.count()] * 2 * 36
    )


def test_constant_column_has_zero_permutation_importance(rows, model):
    test_df = part(rows, "test").withColumn("prev_month_negative_rate", lit(0.25))
    importances = (
        permutation_importance(model, test_df).toPandas().set_index("column_name")
    )
    scored = model.transform(test_df).toPandas()
    assert set(importances.index) == set(model.inputs)
    assert set(importances.baseline_f1) == {
        f1_score(scored[LABEL_COLUMN], scored.prediction)
    }
    assert importances.loc[
        "prev_month_negative_rate", ["importance_mean", "importance_std"]
    ].tolist() == [0, 0]
    by_rank = importances.sort_values(
        ["importance_mean", "column_name"], ascending=[False, True]
    )
    assert by_rank.importance_rank.tolist() == list(range(1, 36))


def test_explanation_matches_dense_pca(spark, odd_dir, rows, output):
    release = jobs.explain_risk_model(spark, f"{odd_dir}/reviews.parquet", output)
    pdf = ordered(rows)
    features = build_risk_features(pdf, pdf.split == "train", 0.01)
    train_features = features[pdf.split == "train"]
    variance_ratios, axes = compute_principal_axes(train_features.to_numpy())

    components = release.table("components").toPandas().sort_values("component")
    np.testing.assert_allclose(
        components.explained_ratio, variance_ratios[: len(components)]
    )
    assert (components.cumulative_ratio > 0.95).tolist() == [False] * (
        len(components) - 1
    ) + [True]
    assert (
        components.coefficient_rank.tolist()
        == components.coefficient.abs().rank(ascending=False).tolist()
    )
    for axis, feature_names, loadings in zip(
        axes, components.top_features, components.top_loadings
    ):
        abs_loadings = pd.Series(abs(axis), features.columns)
        np.testing.assert_allclose(
            [abs_loadings[feature_names], abs_loadings.nlargest(10)],
            [loadings, loadings],
            atol=1e-9,
        )

    assert release.table("features").where("selected").count() == features.shape[1]
    np.testing.assert_allclose(
        ordered(release.table("component_map"))[["pc1", "pc2"]],
        (features - train_features.mean()) @ axes[:2].T,
        atol=1e-8,
    )
