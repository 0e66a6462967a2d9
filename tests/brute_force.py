"""Slow, dense, single-machine reference implementations used to verify the distributed models."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd

from starsift.ml.risk import RiskSettings

DATE_COLUMNS = [
    "year_month",
    "year_month_date",
    "first_review_date",
    "last_review_date",
]
TEXT_COLUMNS = ["product_name", "brand", "primary_category"]
LABEL_COLUMN = "sales_drop_risk"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic_regression(x, y, c=1.0, penalty="l2", weights=None) -> np.ndarray:
    """Fit by damped IRLS, using coordinate descent for L1, and return the coefficients followed by the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.ones(len(x)) if weights is None else weights
    reg_strength = np.append(np.ones(x.shape[1] - 1) / c, 0)
    coefficients = np.zeros(x.shape[1])
    for _ in range(80):
        probs = sigmoid(x @ coefficients)
        gradient = x.T @ (weights * (probs - y))
        hessian = (x.T * weights * probs * (1 - probs)) @ x
        if penalty == "l2":
            candidate = coefficients - np.linalg.solve(
                hessian + np.diag(reg_strength), gradient + reg_strength * coefficients
            )
        else:
            candidate = coefficients.copy()
            for j in np.tile(np.arange(len(coefficients)), 30):
                rho = (
                    hessian[j, j] * candidate[j]
                    - gradient[j]
                    - hessian[j] @ (candidate - coefficients)
                )
                candidate[j] = (
                    np.sign(rho) * max(abs(rho) - reg_strength[j], 0) / hessian[j, j]
                )
        coefficients += (candidate - coefficients) / 2
    return coefficients


def compute_principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return explained variance ratios and principal axes (as rows, largest-magnitude entry positive) using SVD."""
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return singular_values**2 / (singular_values**2).sum(), axes * signs[:, None]


def build_risk_features(
    df: pd.DataFrame, is_train: pd.Series, variance_threshold: float
) -> pd.DataFrame:
    """Return scaled, variance-filtered features for all rows, with every statistic fitted on the training rows."""
    x = df.drop(columns=[LABEL_COLUMN, "split", "fold", "probability"], errors="ignore")
    for name in DATE_COLUMNS:
        timestamps = pd.to_datetime(x.pop(name))
        x[f"{name}_year"], x[f"{name}_month"] = timestamps.dt.year, timestamps.dt.month
    for name in x.columns[x[is_train].isna().any()]:
        x[f"{name}_is_null"] = x[name].isna()
        x[name] = x[name].fillna(
            x.loc[is_train, name].mode().min()
            if name in TEXT_COLUMNS
            else x.loc[is_train, name].median()
        )
    pressure = x.monthly_negative_rate.fillna(0) * np.log1p(
        np.maximum(x.monthly_avg_helpful, -0.99999)
    )
    x["negative_helpfulness_pressure"] = pressure
    x["high_negative_helpfulness_pressure"] = (
        pressure > pressure[is_train].quantile(0.75) + 1e-12
    )
    x = (
        pd.get_dummies(
            x.fillna(dict.fromkeys(TEXT_COLUMNS, "missing")), columns=TEXT_COLUMNS
        )
        .astype(float)
        .fillna(0)
    )
    iqr = x[is_train].quantile(0.75) - x[is_train].quantile(0.25)
    x = (x - x[is_train].median()) / iqr.where(iqr > 1e-9, 1)
    return x.loc[:, x[is_train].var(ddof=0) > variance_threshold]


def predict_risk_probabilities(
    df: pd.DataFrame, is_train: pd.Series, settings: RiskSettings = RiskSettings()
) -> np.ndarray:
    x = build_risk_features(df, is_train, settings.variance_threshold).to_numpy()
    y = df.loc[is_train, LABEL_COLUMN].to_numpy()
    variance_ratios, axes = compute_principal_axes(x[is_train])
    scores = (x - x[is_train].mean(axis=0)) @ axes[
        : 1 + np.sum(variance_ratios.cumsum() <= settings.pca_share)
    ].T
    weights = (
        len(y) / 2 / np.bincount(y)[y] if settings.class_weight == "balanced" else None
    )
    coefficients = fit_logistic_regression(
        scores[is_train], y, settings.c, settings.penalty, weights
    )
    return sigmoid(scores @ coefficients[:-1] + coefficients[-1])


def f1_score(y_true, y_pred) -> float:
    y_true = np.asarray(y_true, int)
    y_pred = np.asarray(y_pred, int)
    return 2 * (y_true @ y_pred) / max(y_true.sum() + y_pred.sum(), 1)


def roc_auc(y_true, y_score) -> float:
    y_true = np.asarray(y_true)
    y_score = np.asarray(y_score)
    return (1 + np.sign(y_score[y_true == 1, None] - y_score[y_true == 0]).mean()) / 2


def build_tfidf_matrices(
    train_texts: list[str], test_texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized unigram and bigram TF-IDF matrices for both sets, using the training vocabulary."""
    tokenized = [
        re.findall(r"\w\w+", text.lower()) for text in train_texts + test_texts
    ]
    counts = pd.DataFrame(
        [
            Counter(tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])])
            for tokens in tokenized
        ]
    )
    doc_freq = counts[: len(train_texts)].count()
    tfidf = (
        (counts.fillna(0) * (np.log((1 + len(train_texts)) / (1 + doc_freq)) + 1))
        .loc[:, doc_freq > 0]
        .to_numpy()
    )
    tfidf = tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
    return tfidf[: len(train_texts)], tfidf[len(train_texts) :]


def predict_softmax_probabilities(
    x_train: np.ndarray, labels: list[str], x_test: np.ndarray, weights=1.0
) -> np.ndarray:
    """Fit L2-regularized multinomial regression by gradient descent and return class probabilities for `x_test`."""

    def predict_proba(x: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(x @ coefficients + intercepts)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    y_one_hot = pd.get_dummies(labels).to_numpy(float)
    coefficients, intercepts = np.zeros(
        (x_train.shape[1], y_one_hot.shape[1])
    ), np.zeros(y_one_hot.shape[1])
    weights = np.ones(len(x_train)) * np.asarray(weights, float)
    for _ in range(20 * len(x_train)):
        errors = (predict_proba(x_train) - y_one_hot) * weights[:, None]
        coefficients -= (x_train.T @ errors + coefficients) / weights.sum()
        intercepts -= errors.sum(axis=0) / weights.sum()
    return predict_proba(x_test)
