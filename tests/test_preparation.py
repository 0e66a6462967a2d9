import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from starsift.jobs import datasets
from starsift.ml.steps import (
    DateParts,
    HybridImputer,
    PressureFlag,
    RobustScaler,
    StandardScaler,
    load_steps,
    save_steps,
)
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN, risk_dataset
from starsift.operators.sampling import stratified_folds
from starsift.plans import preparation, load_reference_sql
from starsift.sources.releases import publish
from starsift.sources.tables import load
from tests import brute_force
from tests.support import assert_same_rows, data_dir, run_sql


def load_risk_features(input_dir: str, side: str = "reference") -> pd.DataFrame:
    pdf = (
        run_sql(load_reference_sql("risk_by_side"), input_dir)
        .to_pandas()
        .fillna({"year_month": ""})
    )
    return (
        pdf[pdf.side == side]
        .set_index(list(PANEL_KEYS))
        .sort_index()
        .drop(columns=LABEL_COLUMN)
        .select_dtypes("number")
    )


@pytest.mark.parametrize("scaler", [RobustScaler, StandardScaler])
def test_scaler_centers_constant_column_without_zeroing_it(spark, scaler):
    train_df = spark.range(30, numPartitions=7).selectExpr(
        "0.1D AS flat", "double(NULL) AS empty"
    )
    batch_df = spark.sql("SELECT 2.1D AS flat, 1D AS empty")
    assert scaler().fit(train_df).transform(batch_df).head() == pytest.approx(
        (2.0, None)
    )


def test_imputer_handles_all_null_complete_and_tied_columns(spark):
    schema = "number int, text string, flag boolean, no_number double, no_text string, complete int"
    rows = [
        (1, "b", True, None, None, 1),
        (4, "B", None, None, None, 1),
        (None, None, None, None, None, 1),
    ]
    train_df = spark.createDataFrame(rows, schema)
    batch_df = spark.createDataFrame([(None,) * 6], schema)
    assert HybridImputer().fit(train_df).transform(batch_df).head() == (
        2.5,
        "B",
        True,
        0.0,
        "missing",
        None,
        1,
        1,
        1,
        1,
        1,
    )
    assert (
        HybridImputer(complete_too=True)
        .fit(train_df)
        .transform(batch_df)
        .head()
        .complete
        == 1
    )


def test_fitted_stages_round_trip_through_save_and_load(spark, odd_dir, output):
    dataset = risk_dataset(load(spark, odd_dir, "reviews"))
    model = Pipeline(
        stages=[DateParts(), HybridImputer(), PressureFlag(), RobustScaler()]
    ).fit(dataset)
    with publish(spark, output) as release:
        save_steps(model.stages, release)
    assert_same_rows(
        PipelineModel(load_steps(release)).transform(dataset),
        model.transform(dataset),
        tolerance=0,
    )


def test_imputation_and_scaling_are_fitted_on_train_split_only(spark, odd_dir):
    long_pdf = (
        preparation.leakage_safe_dataset(spark, odd_dir)
        .toPandas()
        .fillna({"year_month": ""})
    )
    product_months = long_pdf.groupby(list(PANEL_KEYS))[["split", LABEL_COLUMN]].first()
    split_counts = pd.crosstab(product_months[LABEL_COLUMN], product_months.split)
    assert (split_counts.test - 0.2 * split_counts.sum(axis=1)).abs().max() <= 0.5

    raw = load_risk_features(odd_dir)
    is_train = product_months.split == "train"
    imputed = raw.fillna(raw[is_train].median())
    iqr = imputed[is_train].quantile(0.75) - imputed[is_train].quantile(0.25)
    expected = (imputed - imputed[is_train].median()) / iqr.where(iqr >= 1e-9, 1)
    expected["monthly_reviews"] = raw.monthly_reviews
    wide_pdf = long_pdf.pivot(index=list(PANEL_KEYS), columns="feature")
    assert wide_pdf.feature_value.shape == raw.shape == (len(product_months), 28)
    np.testing.assert_allclose(wide_pdf.feature_value[raw.columns], expected, atol=1e-9)
    np.testing.assert_array_equal(wide_pdf.was_null[raw.columns], raw.isna())


def test_scaling_report_matches_exported_dataset(spark, odd_dir, output):
    release = datasets.export_scaled_dataset(
        spark, f"{odd_dir}/reviews.parquet", output
    )
    report = (
        release.table("scaling")
        .toPandas()
        .query("stage == 'after'")
        .set_index("feature")
    )
    exported = release.table("scaled.csv").toPandas()
    scaled = exported[report.index]
    expected_stats = [
        scaled.median(),
        scaled.quantile(0.75) - scaled.quantile(0.25),
        scaled.min(),
        scaled.max(),
    ]
    np.testing.assert_allclose(
        report[["median", "iqr", "minimum", "maximum"]].T, expected_stats, atol=1e-9
    )
    assert set(exported[LABEL_COLUMN]) == {0, 1}
    null_counts = (
        release.table("nulls").toPandas().set_index("column_name").loc[report.index]
    )
    assert null_counts.before.sum() > 0 == null_counts.after.sum()


def test_encoded_dataset_preserves_feature_names(spark, odd_dir, output):
    release = datasets.export_encoded_dataset(
        spark, f"{odd_dir}/reviews.parquet", output
    )
    feature_names = dict(
        release.table("feature_names").select("feature_index", "feature").collect()
    )
    for row in release.table("encoded").collect():
        assert [
            feature_names[index] for index in row.active_indices
        ] == row.active_features
        assert row.feature_count == len(feature_names)
        assert row.prev_month_avg_rating is not None


def test_variance_filter_outputs_only_selected_features(spark, odd_dir, output):
    release = datasets.filter_by_variance(
        spark, f"{odd_dir}/reviews.parquet", output, threshold=0.05
    )
    decisions = release.table("decisions").toPandas()
    reduced = release.table("dataset").toPandas()
    selected = decisions[decisions.selected]
    levels = selected.dropna(subset="category")
    assert set(reduced.columns) == {
        *PANEL_KEYS,
        LABEL_COLUMN,
        "active_features",
        *selected[selected.category.isna()].column_name,
    }
    assert set(reduced.active_features.explode().dropna()) == set(
        levels.column_name + "_" + levels.category
    )
    assert release.table("feature_counts").head() == (len(decisions), len(selected))


def test_pca_components_and_projection_match_svd(spark):
    input_dir = data_dir("sf0.001")
    train_pdf = load_risk_features(input_dir)
    new_pdf = load_risk_features(input_dir, "current")
    imputed = train_pdf.fillna(train_pdf.median())
    stddevs = imputed.std(ddof=0).replace(0, 1)
    variance_ratios, axes = brute_force.compute_principal_axes(
        ((imputed - imputed.mean()) / stddevs).to_numpy()
    )
    num_components = 1 + np.sum(variance_ratios.cumsum() < 0.95)

    components = preparation.pca_components(spark, input_dir).toPandas()
    loadings = components.pivot(index="component", columns="feature").loading
    np.testing.assert_allclose(
        loadings[train_pdf.columns], axes[:num_components], atol=1e-8
    )
    np.testing.assert_allclose(
        components.groupby("component").cumulative_ratio.max(),
        variance_ratios.cumsum()[:num_components],
    )

    projected = (
        preparation.pca_projection(spark, input_dir)
        .toPandas()
        .fillna("")
        .set_index(["dataset", *PANEL_KEYS])
        .sort_index()
    )
    for name, pdf in (("train", train_pdf), ("new", new_pdf)):
        expected = (
            (pdf.fillna(train_pdf.median()) - imputed.mean()) / stddevs @ axes[:2].T
        )
        np.testing.assert_allclose(
            projected.loc[name, ["pc1", "pc2"]], expected, atol=1e-8
        )


def compute_elimination_path(
    pdf: pd.DataFrame, features: list[str]
) -> dict[int, tuple[list[str], np.ndarray]]:
    path = {}
    while len(features) >= 5:
        weights = brute_force.fit_logistic_regression(
            pdf[features].to_numpy(float), pdf[LABEL_COLUMN].to_numpy()
        )
        path[len(features)] = (features, weights)
        features = list(np.delete(features, np.abs(weights[:-1]).round(9).argmin()))
    return path


def test_recursive_feature_elimination_matches_sequential_fits(spark, output):
    input_dir = data_dir("sf0.001")
    dataset = datasets.SplitDataset.of(load(spark, input_dir, "reviews"))
    train_pdf = stratified_folds(
        dataset.scaled.where("split = 'train'"), PANEL_KEYS, LABEL_COLUMN
    ).toPandas()
    initial_features = sorted(
        {
            "monthly_reviews",
            *(name for name in dataset.features if train_pdf[name].var(ddof=0) > 0.01),
        }
    )
    f1_scores = {}
    for fold, held_out in train_pdf.groupby("fold"):
        for count, (features, weights) in compute_elimination_path(
            train_pdf[train_pdf.fold != fold], initial_features
        ).items():
            predicted = held_out[features] @ weights[:-1] + weights[-1] > 0
            f1_scores.setdefault(count, []).append(
                brute_force.f1_score(held_out[LABEL_COLUMN], predicted)
            )
    mean_f1 = {count: round(np.mean(values), 12) for count, values in f1_scores.items()}
    best_count = min(mean_f1, key=lambda count: (-mean_f1[count], count))
    path = compute_elimination_path(train_pdf, initial_features)
    ranks = {
        name: 1
        + sum(name not in path[count][0] for count in path if count >= best_count)
        for name in initial_features
    }

    release = datasets.select_features(spark, f"{input_dir}/reviews.parquet", output)
    assert dict(release.table("f1_by_count").collect()) == pytest.approx(mean_f1)
    actual_ranks = dict(
        release.table("ranking").select("feature", "elimination_rank").collect()
    )
    assert actual_ranks == dict.fromkeys(dataset.features) | ranks
    assert release.table("dataset").columns == [
        *PANEL_KEYS,
        "split",
        LABEL_COLUMN,
        *path[best_count][0],
    ]
