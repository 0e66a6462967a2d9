"""Check that named queries that train models independently return consistent results for the same model or rows."""

import pytest

from starsift.operators.panel import LABEL_COLUMN
from starsift.plans import risk
from starsift.sources.tables import load
from tests.brute_force import f1_score
from tests.support import data_dir

HYPERPARAMETER_NAMES = [
    "variance_threshold",
    "pca_share",
    "c",
    "penalty",
    "class_weight",
]
SENTIMENT_BY_RATING = {
    1: "Negativo",
    2: "Negativo",
    3: "Neutral",
    4: "Positivo",
    5: "Positivo",
}


@pytest.fixture(scope="module")
def rated(spark, odd_dir):
    valid_df = load(spark, odd_dir, "reviews").where(
        "review_rating BETWEEN 1 AND 5 AND review_text IS NOT NULL"
    )
    reviews = (
        valid_df.select("row_no", "review_text", "review_rating")
        .toPandas()
        .set_index("row_no")
    )
    return reviews.assign(sentiment=reviews.review_rating.map(SENTIMENT_BY_RATING))


def test_audit_matches_hyperparameters_and_test_f1_of_best_search_candidate(spark):
    input_dir = data_dir("sf0.001")
    (best_candidate,) = (
        risk.risk_random_search(spark, input_dir)
        .where("is_best")
        .select(*HYPERPARAMETER_NAMES, "test_f1")
        .collect()
    )
    audit_df = risk.tuned_model_audit(spark, input_dir)
    assert audit_df.select(*HYPERPARAMETER_NAMES).distinct().collect() == [
        best_candidate[:-1]
    ]
    (positive_f1_row,) = audit_df.where(
        "section = 'classes' AND item = '1' AND metric = 'f1'"
    ).collect()
    assert best_candidate.test_f1 > 0
    assert positive_f1_row.metric_value == pytest.approx(best_candidate.test_f1)


def test_refresh_uses_trained_model_test_metrics_as_reference(spark, odd_dir):
    test_set = risk.risk_model_train(spark, odd_dir).where("split = 'test'").toPandas()
    y_true = test_set[LABEL_COLUMN] == 1
    y_pred = test_set.probability > 0.5
    evaluations = {
        row.evaluation: row for row in risk.risk_model_refresh(spark, odd_dir).collect()
    }
    assert set(evaluations) == {"reference", "production", "candidate"}
    confusion_masks = {
        "tp": y_true & y_pred,
        "fp": ~y_true & y_pred,
        "fn": y_true & ~y_pred,
        "tn": ~y_true & ~y_pred,
    }
    assert {name: evaluations["reference"][name] for name in confusion_masks} == {
        name: mask.sum() for name, mask in confusion_masks.items()
    }
    assert evaluations["reference"].f1 == pytest.approx(
        f1_score(test_set[LABEL_COLUMN], y_pred)
    )
