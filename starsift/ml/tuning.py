"""Cross-validation and random hyperparameter search for the risk model."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, explode, expr, when

from starsift.functions.expressions import constant, round_for_comparison
from starsift.ml.held_out import held_out_metrics
from starsift.ml.logistic import FitState, fit_logistic, predict
from starsift.ml.risk import DesignMatrix, RiskModel, RiskSettings
from starsift.operators.columns import tagged_union, union_all
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN
from starsift.operators.sampling import FOLDS, SEED, stratified_folds
from starsift.operators.scores import (
    BEST_F1_RULE,
    METRIC_BLENDS,
    DEFAULT_THRESHOLD,
    METRICS,
    PRECISION_FLOOR_RULE,
    MetricBlend,
    ThresholdRule,
    select_best_threshold,
    binary_metrics,
    fold_means,
    threshold_sweep,
)
from starsift.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    create_local_df,
    checkpoint_with_metric,
)

SETTINGS_SCHEMA = "variance_threshold double, pca_share double, c double, penalty string, class_weight string"


@dataclass(frozen=True)
class LogUniform:
    """A log-uniform distribution, either continuous or restricted to `points` log-spaced values."""

    low: float
    high: float
    points: int | None = None

    def draw(self, rng: random.Random) -> float:
        fraction = (
            rng.randrange(self.points) / (self.points - 1)
            if self.points
            else rng.random()
        )
        return min(self.high, self.low * math.pow(self.high / self.low, fraction))


@dataclass(frozen=True)
class SearchSpace:
    """The values from which each `RiskSettings` hyperparameter is sampled."""

    variance_thresholds: Sequence[float]
    pca_shares: Sequence[float]
    c: LogUniform
    penalties: Sequence[str] = ("l1", "l2")
    class_weights: Sequence[str] = ("none", "balanced")

    def draw(self, rng: random.Random) -> RiskSettings:
        return RiskSettings(
            rng.choice(self.variance_thresholds),
            rng.choice(self.pca_shares),
            self.c.draw(rng),
            rng.choice(self.penalties),
            rng.choice(self.class_weights),
        )


@dataclass(frozen=True)
class Search:
    """A random search: its space, candidate count, ranking metric or blend, and optional threshold tuning rule."""

    name: str
    space: SearchSpace
    candidates: int
    rank_by: str | MetricBlend = "f1"
    threshold_rule: ThresholdRule | None = None

    def __post_init__(self) -> None:
        if self.candidates < 1 or not (
            isinstance(self.rank_by, MetricBlend) or self.rank_by in METRICS
        ):
            raise ValueError(
                f"Search {self.name} needs a candidate, and a blend or one of {METRICS} to rank by."
            )

    def draw(self, seed: int) -> list[RiskSettings]:
        rng = random.Random(seed)
        return [self.space.draw(rng) for _ in range(self.candidates)]

    def score(self) -> Column:
        """Return the objective to maximize, as an expression over the `fold_means` columns."""
        return (
            round_for_comparison(self.rank_by.score())
            if isinstance(self.rank_by, MetricBlend)
            else col(f"mean_{self.rank_by}")
        )


# Predefined searches: a baseline with the default settings, an initial search ranked by ROC-AUC, a broad
# search, two narrower ones focused on strong regularization, and two wider ones ranked by a metric blend.
BASE_SEARCH = Search(
    "base", SearchSpace([0.01], [0.95], LogUniform(1.0, 1.0), ["l2"], ["balanced"]), 1
)
AUC_SEARCH = Search(
    "auc_search",
    SearchSpace(
        [0.0, 0.001, 0.005, 0.01, 0.02],
        [0.90, 0.95, 0.99],
        LogUniform(0.001, 100.0, points=20),
        ["l2"],
    ),
    candidates=20,
    rank_by="roc_auc",
)
BROAD_SEARCH = Search(
    "iteration_1",
    SearchSpace(
        [0.0, 0.001, 0.005, 0.01, 0.02],
        [0.80, 0.85, 0.90, 0.95],
        LogUniform(0.001, 100.0),
    ),
    candidates=50,
)
FINE_SEARCH = Search(
    "iteration_2",
    SearchSpace(
        [0.005, 0.0075, 0.01, 0.0125, 0.015, 0.02],
        [0.80, 0.825, 0.85, 0.875, 0.90],
        LogUniform(0.0005, 0.05),
        class_weights=["balanced"],
    ),
    candidates=60,
)
NARROW_SEARCH = Search(
    "iteration_3",
    SearchSpace(
        [0.0075, 0.01, 0.0125, 0.015],
        [0.825, 0.85, 0.875],
        LogUniform(0.0008, 0.02),
        class_weights=["balanced"],
    ),
    candidates=50,
    threshold_rule=BEST_F1_RULE,
)
BLENDED_SEARCH = Search(
    "iteration_4",
    SearchSpace(
        [0.0, 0.001, 0.003, 0.005, 0.0075, 0.01, 0.0125],
        [0.80, 0.825, 0.85, 0.875, 0.90, 0.925, 0.95, 0.975],
        LogUniform(0.001, 10.0),
    ),
    candidates=120,
    rank_by=METRIC_BLENDS[4],
)
PRECISE_SEARCH = Search(
    "iteration_5",
    SearchSpace(
        [0.0, 0.001, 0.003, 0.005, 0.0075, 0.01],
        [0.875, 0.90, 0.925, 0.95, 0.975],
        LogUniform(0.002, 20.0),
    ),
    candidates=120,
    rank_by=METRIC_BLENDS[5],
    threshold_rule=PRECISION_FLOOR_RULE,
)
ALL_SEARCHES = (
    BASE_SEARCH,
    AUC_SEARCH,
    BROAD_SEARCH,
    FINE_SEARCH,
    NARROW_SEARCH,
    BLENDED_SEARCH,
    PRECISE_SEARCH,
)


class CrossValidation:
    """Stratified k-fold cross-validation of candidates, with every step fitted on the training folds only.

    All regressions share their passes over the data. With `refit`, the preprocessing steps are also fitted
    on the full dataset, so the best candidates can be refitted later.
    """

    def __init__(
        self,
        dataset: DataFrame,
        candidates: Sequence[RiskSettings] = (RiskSettings(),),
        folds: int = FOLDS,
        seed: int = SEED,
        keep: Sequence[str] = (),
        refit: bool = False,
    ):
        folds_df, row_count = checkpoint_with_metric(
            stratified_folds(dataset, PANEL_KEYS, LABEL_COLUMN, folds, seed)
        )
        held_out_conditions = [f"fold = {fold}" for fold in range(1, folds + 1)] + (
            ["false"] if refit else []
        )
        tasks = (
            partial(
                DesignMatrix,
                folds_df,
                candidates,
                condition,
                [*keep, "fold"],
                first_group=idx * len(candidates),
            )
            for idx, condition in enumerate(held_out_conditions)
        )
        with cached(folds_df):
            designs = run_concurrently(folds_df.sparkSession, tasks)
        self._designs = designs[:folds]
        self._whole = designs[-1] if refit else None
        self._fold_rows = row_count // folds
        combined_df = union_all(design.rows for design in self._designs)
        self._held_out = combined_df.filter("held_out").drop("held_out")
        train_df = combined_df.filter("NOT held_out").select(
            "group", "features", "outcome"
        )
        fit_logistic(train_df, [fit for design in self._designs for fit in design.fits])

    def out_of_fold(self, candidate_id: int = 0) -> DataFrame:
        """Return each row's out-of-fold `probability`, with its `model`, `fold`, `outcome` and the `keep` columns."""
        return predict(self._held_out, self._fits([candidate_id]))

    def refitted(self, candidates: Sequence[int]) -> list[RiskModel]:
        """Refit the given candidates on the full dataset and return their models. Requires `refit=True`."""
        train_df = self._whole.rows.select("group", "features", "outcome")
        fit_logistic(
            train_df, [self._whole.fits[candidate_id] for candidate_id in candidates]
        )
        return [self._whole.model(candidate_id) for candidate_id in candidates]

    def fold_metrics(self) -> DataFrame:
        """Return confusion matrix counts and metrics per `model` (the candidate index) and `fold`."""
        return held_out_metrics(
            self._held_out,
            self._fits(range(len(self._designs[0].fits))),
            self._fold_rows,
        )

    def stability(self) -> DataFrame:
        """Return one row per candidate, fold and metric, with the metric's mean and standard deviation across folds."""
        metrics_df = self.fold_metrics().selectExpr(
            "*", "tp + fp + fn + tn AS fold_rows", "tp + fn AS fold_positives"
        )
        long_df = metrics_df.unpivot(
            ["model", "fold", "fold_rows", "fold_positives"],
            METRICS,
            "metric",
            "metric_value",
        )
        over_folds = "OVER (PARTITION BY model, metric)"
        return long_df.selectExpr(
            "model",
            "fold",
            "metric",
            "metric_value",
            f"avg(metric_value) {over_folds} AS metric_mean",
            f"stddev_pop(metric_value) {over_folds} AS metric_std",
            "fold_rows",
            "fold_positives",
            f"sum(fold_rows) {over_folds} AS total_rows",
            f"sum(fold_positives) {over_folds} AS total_positives",
        )

    def _fits(self, candidates: Sequence[int]) -> list[tuple[int, int, FitState]]:
        fits = (
            (candidate_id, design.fits[candidate_id])
            for design in self._designs
            for candidate_id in candidates
        )
        return [
            (fit.problem.groups[0], candidate_id, fit) for candidate_id, fit in fits
        ]


@dataclass(frozen=True)
class SearchResults:
    """The output of `run_searches`.

    `candidates` has one row per `run_name` and `candidate`. `sweeps` holds the out-of-fold threshold sweep of
    each run that tunes its threshold.
    """

    candidates: DataFrame
    winners: dict[str, RiskModel]
    sweeps: dict[str, DataFrame]
    fits: int


def run_searches(
    train_df: DataFrame,
    searches: Sequence[Search],
    folds: int = FOLDS,
    seed: int = SEED,
) -> SearchResults:
    """Run searches with shared folds and passes over the data, then refit each best candidate on all of `train_df`."""
    trials = [
        (s.name, candidate_number, settings)
        for s in searches
        for candidate_number, settings in enumerate(s.draw(seed), 1)
    ]
    cv = CrossValidation(
        train_df, [settings for _, _, settings in trials], folds, seed, refit=True
    )
    settings_df = create_local_df(
        train_df.sparkSession,
        [
            (model_id, name, candidate_number, *astuple(settings))
            for model_id, (name, candidate_number, settings) in enumerate(trials)
        ],
        f"model int, run_name string, candidate int, {SETTINGS_SCHEMA}",
    )
    mean_metrics_df = broadcast(settings_df).join(
        fold_means(cv.fold_metrics(), ["model"]), "model"
    )
    score = coalesce(
        *(when(col("run_name") == search.name, search.score()) for search in searches)
    )
    rank_window = "PARTITION BY run_name ORDER BY score DESC NULLS LAST"
    ranked_df = mean_metrics_df.withColumn("score", score).selectExpr(
        "*",
        f"rank() OVER ({rank_window}) AS score_rank",
        f"row_number() OVER ({rank_window}, candidate) = 1 AS is_best",
    )
    candidates_df = checkpoint(ranked_df)

    best_model_ids = dict(
        candidates_df.filter("is_best").select("run_name", "model").collect()
    )
    best_models = dict(zip(best_model_ids, cv.refitted(list(best_model_ids.values()))))
    sweeps = {}
    for name, rule in (
        (search.name, search.threshold_rule)
        for search in searches
        if search.threshold_rule
    ):
        sweep_df = checkpoint(
            threshold_sweep(
                cv.out_of_fold(best_model_ids[name]),
                ["model"],
                rule.lowest,
                rule.highest,
            )
        )
        best_threshold_row = select_best_threshold(sweep_df, ["model"], rule).head()
        best_models[name] = replace(
            best_models[name], threshold=best_threshold_row.threshold_pct / 100
        )
        sweeps[name] = sweep_df.drop("model")
    return SearchResults(
        candidates_df.drop("model"), best_models, sweeps, fits=len(trials) * folds
    )


def evaluate_models(models: Mapping[str, RiskModel], df: DataFrame) -> DataFrame:
    """Return settings and metrics on `df` per `run_name` and threshold `variant`: default, plus tuned if available."""
    settings_df = create_local_df(
        df.sparkSession,
        [(name, *astuple(model.settings)) for name, model in models.items()],
        f"run_name string, {SETTINGS_SCHEMA}",
    )
    scored_df = tagged_union(
        "run_name",
        **{name: _score_variants(model, df) for name, model in models.items()},
    )
    predicted = expr(
        "if(variant = 'tuned', probability >= threshold, probability > threshold)"
    )
    metrics_df = binary_metrics(
        scored_df, ["run_name", "variant", "threshold"], predicted
    )
    return broadcast(settings_df).join(metrics_df, "run_name")


def _score_variants(model: RiskModel, df: DataFrame) -> DataFrame:
    thresholds = {"default": DEFAULT_THRESHOLD} | (
        {} if model.threshold is None else {"tuned": model.threshold}
    )
    variants = explode(constant(thresholds, "map<string, double>")).alias(
        "variant", "threshold"
    )
    return model.transform(df).select(
        col(LABEL_COLUMN).alias("outcome"), "probability", variants
    )
