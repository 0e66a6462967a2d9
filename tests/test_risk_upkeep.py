import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from starsift.jobs.risk import split_risk_dataset, train_risk_model
from starsift.jobs.risk_upkeep import audit_risk_model, refresh_risk_model
from starsift.ml.risk import RiskModel, RiskSettings
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN, risk_dataset
from starsift.operators.reviews import union_exports
from starsift.operators.sampling import stratified_folds
from starsift.sources.releases import latest, publish, releases
from starsift.sources.tables import load
from tests.brute_force import (
    f1_score,
    compute_principal_axes,
    build_risk_features,
    predict_risk_probabilities,
    roc_auc,
)
from tests.test_risk_model import ordered, out_of_fold

SETTINGS = RiskSettings(0.02, 0.99, 0.3, "l1", "balanced")


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("store"))
    return train_risk_model(
        spark, f"{odd_dir}/reviews.parquet", model_dir, settings=SETTINGS
    )


def test_audit_evaluates_saved_model_with_its_saved_settings(
    spark, odd_dir, trained, output
):
    release = audit_risk_model(
        spark, trained.output, f"{odd_dir}/reviews.parquet", output
    )
    audit_pdf = release.table("audit").toPandas()
    assert audit_pdf.iloc[:, 4:].drop_duplicates().values.tolist() == [
        [0.02, 0.99, 0.3, "l1", "balanced"]
    ]
    metrics = (
        audit_pdf.set_index(["section", "metric", "item"], verify_integrity=True)
        .sort_index()
        .metric_value
    )

    split_df = split_risk_dataset(load(spark, odd_dir, "reviews"))
    pdf = ordered(
        stratified_folds(split_df, PANEL_KEYS, LABEL_COLUMN).drop("class_rows")
    )
    is_train = pdf.split == "train"
    is_test = pdf.split == "test"
    features = build_risk_features(pdf, is_train, SETTINGS.variance_threshold)
    variance_ratios = compute_principal_axes(features[is_train].to_numpy())[0]
    component_ids = range(1, 2 + np.sum(variance_ratios.cumsum() <= SETTINGS.pca_share))
    assert metrics["components", "explained_ratio"].to_dict() == pytest.approx(
        {f"PC{n}": variance_ratios[n - 1] for n in component_ids}
    )

    folds = pdf.assign(probability=out_of_fold(pdf, SETTINGS)).groupby("fold")
    auc = {
        f"fold_{fold_id}": roc_auc(fold[LABEL_COLUMN], fold.probability)
        for fold_id, fold in folds
    }
    auc_stats = {"mean": np.mean([*auc.values()]), "std": np.std([*auc.values()])}
    assert metrics["stability", "roc_auc"].to_dict() == pytest.approx(auc | auc_stats)

    y_true = pdf[LABEL_COLUMN][is_test]
    y_pred = predict_risk_probabilities(pdf, is_train, SETTINGS)[is_test] > 0.5
    f1 = [f1_score(1 - y_true, ~y_pred), f1_score(y_true, y_pred)]
    support = np.bincount(y_true)
    assert metrics["classes", "f1"].tolist() == pytest.approx(
        [*f1, np.mean(f1), np.average(f1, weights=support)]
    )
    assert metrics["classes", "support"].tolist() == [
        *support,
        len(y_true),
        len(y_true),
    ]
    assert len(metrics["importance"]) == 2 * 35

    confusion = {
        row[:2]: row.row_count for row in release.table("confusion_matrix").collect()
    }
    assert confusion == {
        (label, pred): np.sum((y_true == label) & (y_pred == pred))
        for label in (0, 1)
        for pred in (0, 1)
    }
    assert release.table("features").where("selected").count() == features.shape[1]
    assert len(release.table("components").head().top_features) == 10
    assert release.table("component_map").dropna(subset=["pc1", "pc2"]).count() == len(
        pdf
    )


def test_retrained_model_is_evaluated_on_held_out_new_months_and_promoted_only_if_better(
    spark, odd_dir, trained, output
):
    """Simulate a degraded production model that scored perfectly on its test split but now never predicts a drop."""
    paths = [f"{odd_dir}/{name}.parquet" for name in ("reviews", "recent_reviews")]
    degraded_model = RiskModel.load_from(trained)
    degraded_model.coefficients, degraded_model.intercept = (
        0 * degraded_model.coefficients,
        -5.0,
    )
    with publish(spark, output) as first_release:
        degraded_model.save_to(first_release)
        first_release.write(
            {
                "predictions": trained.table("predictions").withColumn(
                    "probability", col(LABEL_COLUMN) * 1.0
                )
            }
        )

    second_release = refresh_risk_model(spark, *paths, output)
    evaluations = second_release.table("evaluations").toPandas().set_index("evaluation")
    history_df, batch_df = map(spark.read.parquet, paths)
    pdf = ordered(risk_dataset(union_exports(history_df, batch_df)))
    held_out = ordered(second_release.table("predictions"))
    is_historical, is_held_out = (
        pdf.merge(subset[list(PANEL_KEYS)], how="left", indicator="side").side == "both"
        for subset in (ordered(risk_dataset(history_df)), held_out)
    )
    new_label_counts = np.bincount(pdf[LABEL_COLUMN][~is_historical])
    assert not (is_historical & is_held_out).any()
    assert (
        np.abs(np.bincount(held_out[LABEL_COLUMN]) - new_label_counts / 4).max() <= 0.5
    )
    assert set(zip(evaluations.new_rows, evaluations.new_positives)) == {
        (new_label_counts.sum(), new_label_counts[1])
    }

    expected = predict_risk_probabilities(pdf, ~is_held_out, SETTINGS)[is_held_out]
    np.testing.assert_allclose(held_out.probability, expected, atol=1e-5)
    expected_f1 = {
        "reference": 1,
        "production": 0,
        "candidate": f1_score(held_out[LABEL_COLUMN], expected > 0.5),
    }
    assert evaluations.f1.to_dict() == pytest.approx(expected_f1)
    assert evaluations.alert_detected.all() and evaluations.promoted.all()
    version = json.loads(second_release.document("version.json"))
    assert (version["inputs"]["batch"], version["settings"]["c"]) == (paths[1], 0.3)
    assert version["metrics"]["f1"] == evaluations.f1["candidate"]

    third_release = refresh_risk_model(spark, *paths, output)
    assert not any(
        row.promoted or row.alert_detected
        for row in third_release.table("evaluations").collect()
    )
    assert list(releases(spark, output)) == [
        third_release,
        second_release,
        first_release,
    ]
    assert latest(spark, output).document(
        "model/model.json"
    ) == second_release.document("candidate/model.json")
    assert RiskModel.load_from(first_release).intercept == -5


def test_refresh_without_new_months_skips_evaluation_and_promotion(
    spark, odd_dir, trained
):
    history_path = f"{odd_dir}/reviews.parquet"
    rows = (
        refresh_risk_model(spark, history_path, history_path, trained.output)
        .table("evaluations")
        .collect()
    )
    assert {row.evaluation for row in rows if row.accuracy is None} == {
        "production",
        "candidate",
    }
    assert {(row.new_rows, row.alert_detected, row.promoted) for row in rows} == {
        (0, False, False)
    }
