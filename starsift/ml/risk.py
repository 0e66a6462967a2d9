"""The sales-drop risk classifier, from raw dataset columns to a probability.

Pipeline stages, in order: date parts, imputation, helpfulness pressure, one-hot encoding, robust scaling,
variance filter, PCA and logistic regression.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starsift.functions.expressions import flag, quoted
from starsift.ml.components import PrincipalComponents, fit_filtered_pca
from starsift.ml.logistic import (
    FitState,
    LogisticProblem,
    balanced_class_weights,
    fit_logistic,
)
from starsift.ml.steps import (
    DateParts,
    HybridImputer,
    PressureFlag,
    RobustScaler,
    Step,
    load_steps,
    save_steps,
)
from starsift.operators.columns import require_columns, union_all
from starsift.operators.panel import LABEL_COLUMN
from starsift.operators.scores import DEFAULT_THRESHOLD
from starsift.runtime import create_local_df, checkpoint_with_metric
from starsift.sources.releases import Release

# Metadata columns added when the dataset is split; never used as model inputs.
_METADATA_COLUMNS = ("split", "fold", "class_rows")
_PREPARATION_STEPS = ("date_parts", "imputation", "helpfulness_pressure", "scaling")


@dataclass(frozen=True)
class RiskSettings:
    """Tunable hyperparameters. `c` is the inverse regularisation strength; `class_weight` is "none" or "balanced"."""

    variance_threshold: float = 0.01
    pca_share: float = 0.95
    c: float = 1.0
    penalty: str = "l2"
    class_weight: str = "balanced"

    def __post_init__(self) -> None:
        has_valid_options = self.penalty in ("l1", "l2") and self.class_weight in (
            "none",
            "balanced",
        )
        if not (
            has_valid_options
            and self.variance_threshold >= 0
            and 0 < self.pca_share < 1
            and self.c > 0
        ):
            raise ValueError(f"Invalid risk model settings: {self}")


@dataclass(eq=False)
class RiskClassifier(Step):
    """Estimator that fits the full pipeline, using every column except the label and split metadata as input."""

    settings: RiskSettings = RiskSettings()

    def _fit(self, train_df: DataFrame) -> RiskModel:
        design = DesignMatrix(train_df, [self.settings])
        fit_logistic(design.rows, design.fits)
        return design.model(0)


@dataclass(eq=False)
class RiskModel(Model):
    """Fitted model that adds `probability` and `prediction` (1 if above 0.5, or at or above `threshold` once tuned)."""

    settings: RiskSettings
    inputs: list[str]
    preparation: PipelineModel
    components: PrincipalComponents
    coefficients: np.ndarray
    intercept: float
    rows_fitted: int
    threshold: float | None = None

    def __post_init__(self) -> None:
        Model.__init__(self)

    @property
    def weights(self) -> np.ndarray:
        """The PCA projection and regression coefficients combined into one weight per feature."""
        return self.components.vectors @ self.coefficients

    @property
    def offset(self) -> float:
        """The log-odds of a row whose features are all 0."""
        return self.intercept - float(self.components.means @ self.weights)

    def _transform(self, df: DataFrame) -> DataFrame:
        prepared_df = self.prepare(df, df.columns)
        scored_df = self.components.space.with_linear(
            prepared_df, "_margin", self.weights, self.offset
        )
        return self.with_decision(
            scored_df.select("_kept.*", "_margin"), "_margin"
        ).drop("_margin")

    def with_decision(self, df: DataFrame, log_odds_sql: str) -> DataFrame:
        """Add `probability` and `prediction` columns computed from a SQL expression for the log-odds."""
        probability = col("probability")
        is_positive = (
            probability > DEFAULT_THRESHOLD
            if self.threshold is None
            else probability >= self.threshold
        )
        scored_df = df.withColumn(
            "probability", expr(f"1 / (1 + exp(-({log_odds_sql})))")
        )
        return scored_df.withColumn("prediction", flag(is_positive))

    def prepare(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the scaled features, passing the raw `keep` columns through in the `_kept` struct."""
        require_columns(self.inputs, input=df)
        return _apply_preparation(self.preparation, df, self.inputs, keep)

    def fit_evidence(self, spark: SparkSession) -> DataFrame:
        """Return the number of rows each step was fitted on."""
        row_counts = [
            (name, step.rows_fitted)
            for name, step in zip(_PREPARATION_STEPS, self.preparation.stages)
        ]
        row_counts += [
            ("one_hot_encoding", self.components.rows_encoded),
            ("variance_filter", self.components.rows_fitted),
            ("principal_components", self.components.rows_fitted),
            ("logistic_regression", self.rows_fitted),
        ]
        return create_local_df(spark, row_counts, "step string, rows_fitted bigint")

    def save_to(self, release: Release, name: str = "model") -> None:
        """Save every fitted step, so that the loaded model scores exactly like this one."""
        save_steps(self.preparation.stages, release, f"{name}/steps.json")
        self.components.save_to(release, name)
        payload = {
            "settings": asdict(self.settings),
            "inputs": self.inputs,
            "coefficients": self.coefficients.tolist(),
            "intercept": self.intercept,
            "rows_fitted": self.rows_fitted,
            "threshold": self.threshold,
        }
        release.write_document(f"{name}/model.json", json.dumps(payload))

    @classmethod
    def load_from(cls, release: Release, name: str = "model") -> RiskModel:
        payload = json.loads(release.document(f"{name}/model.json"))
        return cls(
            RiskSettings(**payload["settings"]),
            payload["inputs"],
            PipelineModel(load_steps(release, f"{name}/steps.json")),
            PrincipalComponents.load_from(release, name),
            np.array(payload["coefficients"]),
            payload["intercept"],
            payload["rows_fitted"],
            payload["threshold"],
        )


class DesignMatrix:
    """A dataset projected onto its training set's principal components, with one regression per candidate.

    No hyperparameter affects preprocessing or the feature moments, so all candidates share them. Rows where
    `held_out` is true are excluded from fitting but transformed like the others. `rows` contains
    `group`, `features`, `outcome`, `held_out` and the `keep` columns. Group IDs start at
    `first_group`, so that several design matrices can share the data passes of `fit_logistic`.
    """

    def __init__(
        self,
        dataset: DataFrame,
        candidates: Sequence[RiskSettings],
        held_out: str = "false",
        keep: Sequence[str] = (),
        first_group: int = 0,
    ):
        self._candidates = candidates
        self._inputs = [
            name
            for name in dataset.columns
            if name not in (LABEL_COLUMN, *_METADATA_COLUMNS)
        ]
        dataset = dataset.selectExpr(
            "*", f"{LABEL_COLUMN} AS outcome", f"{held_out} AS held_out"
        )
        pipeline = Pipeline(
            stages=[
                DateParts(),
                HybridImputer(),
                PressureFlag(),
                RobustScaler(null_as=0.0),
            ]
        )
        self._preparation = pipeline.fit(
            dataset.filter("NOT held_out").selectExpr(*map(quoted, self._inputs))
        )
        row_count = self._preparation.stages[0].rows_fitted
        if not row_count:
            raise ValueError("There are no rows to fit the risk model on.")

        prepared_df = _apply_preparation(
            self._preparation, dataset, self._inputs, ["outcome", "held_out", *keep]
        )
        max_pca_share = max(settings.pca_share for settings in candidates)
        thresholds = {settings.variance_threshold for settings in candidates}
        train_df = prepared_df.filter("NOT _kept.held_out").drop("_kept")
        self._components = fit_filtered_pca(
            train_df, row_count, thresholds, max_pca_share
        )
        projected_df, score_positions = _project_by_threshold(
            prepared_df, self._components, first_group
        )
        is_positive = f"outcome = 1 AND NOT held_out AND group = {first_group}"
        self.rows, positive_count = checkpoint_with_metric(
            projected_df, expr(f"count_if({is_positive})")
        )

        class_weights = {
            "none": (1.0, 1.0),
            "balanced": balanced_class_weights(
                row_count - positive_count, positive_count
            ),
        }
        self.fits = []
        for settings in candidates:
            group, start = score_positions[settings.variance_threshold]
            columns = tuple(range(start, start + len(self._components_of(settings))))
            problem = LogisticProblem(
                (group,),
                columns,
                settings.c,
                settings.penalty,
                class_weights[settings.class_weight],
            )
            self.fits.append(FitState(problem))

    def model(self, candidate_idx: int) -> RiskModel:
        """Build the complete model for a candidate. Its fit must already have been run."""
        settings = self._candidates[candidate_idx]
        fit = self.fits[candidate_idx]
        preprocessing_args = (
            self._inputs,
            self._preparation,
            self._components_of(settings),
        )
        return RiskModel(
            settings,
            *preprocessing_args,
            fit.coefficients,
            fit.intercept,
            fit.rows_fitted,
        )

    def _components_of(self, settings: RiskSettings) -> PrincipalComponents:
        return self._components[settings.variance_threshold].explaining(
            settings.pca_share
        )


def _project_by_threshold(
    prepared_df: DataFrame,
    components_by_threshold: dict[float, PrincipalComponents],
    first_group: int,
) -> tuple[DataFrame, dict[float, tuple[int, int]]]:
    """Project rows onto every threshold's components, and map each threshold to its scores' group and start index.

    Thresholds that share a feature space form one group of rows.
    """
    components_by_space = defaultdict(dict)
    for threshold, components in components_by_threshold.items():
        components_by_space[components.space][threshold] = components
    group_dfs, score_positions = [], {}
    for group, (space, group_components) in enumerate(
        components_by_space.items(), first_group
    ):
        start_indices = accumulate(map(len, group_components.values()), initial=0)
        score_positions |= {
            threshold: (group, start)
            for threshold, start in zip(group_components, start_indices)
        }
        vectors = np.hstack(
            [components.vectors for components in group_components.values()]
        )
        offsets = np.hstack(
            [components.offsets for components in group_components.values()]
        )
        projected_df = space.with_projection(prepared_df, "features", vectors, offsets)
        group_dfs.append(
            projected_df.selectExpr(f"{group} AS group", "features", "_kept.*")
        )
    return union_all(group_dfs), score_positions


def _apply_preparation(
    preparation: PipelineModel,
    df: DataFrame,
    input_cols: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    passthrough_sql = f"struct({', '.join(map(quoted, keep))}) AS _kept"
    return preparation.transform(
        df.selectExpr(*map(quoted, input_cols), passthrough_sql)
    )
