"""Compare the toxicity query with a dense classifier chain that shares only term extraction. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa

from starsift.llm.queries import toxicity_scores
from starsift.llm.toxicity import terms_of
from starsift.llm.toxicity_training import MIN_CHI_SQUARED, ChainSettings
from starsift.runtime import create_local_df
from tests.brute_force import sigmoid
from tests.llm.corpus import generate_text

SETTINGS = ChainSettings()


def fit_dense_chain_classifier(
    term_matrix: np.ndarray,
    upstream_probs: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
):
    """Select terms with a G-test on the training rows, fit by proximal gradient descent, and return a scoring function."""
    x, y = term_matrix[is_train], labels[is_train]
    observed = np.array(
        [
            [term_mask.T @ class_mask for class_mask in (y, 1 - y)]
            for term_mask in (x, 1 - x)
        ]
    )
    expected = (
        observed.sum(axis=1, keepdims=True)
        * observed.sum(axis=0, keepdims=True)
        / len(y)
    )
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    is_selected = (g_statistic >= MIN_CHI_SQUARED) & (observed[0, 0] > expected[0, 0])
    log_ratios = np.log(
        (observed[0, 0] / y.mean() + 1) / (observed[0, 1] / (1 - y.mean()) + 1)
    )[is_selected]

    def build_design_matrix(chain_features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                term_matrix[:, is_selected] * log_ratios,
                chain_features,
                np.ones(len(term_matrix)),
            ]
        )

    design_matrix = build_design_matrix(upstream_probs)[is_train]
    num_upstream = upstream_probs.shape[1]
    l1_penalty = np.array([SETTINGS.l1] * len(log_ratios) + [0] * (num_upstream + 1))
    l2_penalty = np.array([SETTINGS.l2] * (len(log_ratios) + num_upstream) + [0])
    weights, step_size = np.zeros(len(l2_penalty)), 1 / (
        np.linalg.norm(design_matrix, 2) ** 2 / 4 + SETTINGS.l2
    )
    for _ in range(20_000):
        updated = weights - step_size * (
            design_matrix.T @ (sigmoid(design_matrix @ weights) - y)
            + l2_penalty * weights
        )
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
    return lambda chain_features: sigmoid(build_design_matrix(chain_features) @ weights)


def test_probabilities_match_dense_chain_trained_out_of_fold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starsift.llm.toxicity_training._TOLERANCE", 1e-10)
    rng, rows = random.Random(4), []
    for doc_id in range(240):
        junk = rng.random() < 0.35
        toxic = rng.random() < (0.6 if junk else 0.15)
        # Each junk token is rare enough that some folds do not select it, so out-of-fold probabilities differ from in-sample ones.
        signal_tokens = [f"z{rng.randrange(12)}"] * junk + ["grb"] * (
            rng.random() < 0.05 + 0.6 * toxic
        )
        rows.append(
            (
                doc_id,
                " ".join([generate_text(rng, 8), *signal_tokens]),
                int(not junk),
                int(toxic),
            )
        )
    df = create_local_df(
        spark, rows, "doc_id long, text string, quality int, toxic int"
    )
    df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")

    _, texts, quality, toxic = zip(*rows)
    terms = [row for chunk in terms_of(pa.array(texts)) for row in chunk.rows()]
    term_matrix = np.array(
        [np.isin(np.unique(np.concatenate(terms)), row) for row in terms], float
    )
    folds = np.ravel(
        df.selectExpr(
            f"pmod(xxhash64(text, {SETTINGS.seed}), {SETTINGS.folds})"
        ).collect()
    )
    junk, no_upstream = 1 - np.array(quality), np.zeros((len(rows), 0))
    fold_probs = [
        fit_dense_chain_classifier(term_matrix, no_upstream, junk, folds != fold)(
            no_upstream
        )
        for fold in range(SETTINGS.folds)
    ]
    expected_junk = fit_dense_chain_classifier(
        term_matrix, no_upstream, junk, folds >= 0
    )(no_upstream)
    expected_toxic, in_sample_toxic = (
        fit_dense_chain_classifier(
            term_matrix, junk_probs[:, None], np.array(toxic), folds >= 0
        )(expected_junk[:, None])
        for junk_probs in (np.choose(folds, fold_probs), expected_junk)
    )

    actual = toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    np.testing.assert_allclose(actual.junk_probability, expected_junk, atol=1e-3)
    np.testing.assert_allclose(actual.toxic_probability, expected_toxic, atol=1e-3)
    assert np.abs(expected_toxic - in_sample_toxic).max() > 3e-3
