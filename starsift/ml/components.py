"""One-hot encoding, variance filtering and PCA, computed from one pass of second moments.

The scale and variance of a one-hot level depend only on its count, so the filter runs on the table
of counts. A threshold of 0.01 keeps at most 100 levels per column, which go directly into the
covariance matrix. A threshold near 0 can keep any number. Past a limit, the loadings of the rare
levels are found by subspace iteration on a table and enter the matrix as a few basis directions.
If the target explained variance needs components as small as individual rare levels, the largest of
those levels are added to the subspace until the target is met. Components are never truncated early.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, expr, inline

from starsift.functions.expressions import constant, double
from starsift.ml.batches import matrix_to_arrays, arrays_to_matrix, sum_batches
from starsift.ml.encoding import LEVEL_COLUMNS, count_levels
from starsift.ml.feature_space import FeatureSpace, Level, Moments
from starsift.operators.columns import numeric_columns
from starsift.operators.joins import LookupTable
from starsift.runtime import MAX_DENSE_LEVELS, checkpoint, checkpoint_with_metric
from starsift.sources.releases import Release

# Subspace iteration resolves components whose variance exceeds this multiple of the largest rare level's.
_RESOLUTION = 8
# Iteration has converged once no explained variance ratio changes by more than this.
_SHARE_TOLERANCE = 1e-10
# If it has not converged after this many iterations, the subspace is enlarged instead.
_MAX_ITERATIONS = 12
# One eigendecomposition already uses every core, so running several folds at once would only cause contention.
_DECOMPOSITION_LOCK = threading.Lock()
_ENTRIES_PER_TASK = 250_000


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A fitted PCA model, with one component per column of `vectors` and explained variance ratios in `ratios`.

    Features not `selected` by the variance filter have a loading of 0. `rows_fitted` is the number of rows used
    for the moments, which determine the filter and components. `rows_encoded` is the number used to count levels.
    """

    space: FeatureSpace
    rows_fitted: int
    selected: np.ndarray
    means: np.ndarray
    vectors: np.ndarray
    ratios: np.ndarray
    total_variance: float
    rows_encoded: int = 0

    def __len__(self) -> int:
        return len(self.ratios)

    @property
    def offsets(self) -> np.ndarray:
        """The mean-centering offset added to each component's score."""
        return -self.means @ self.vectors

    def leading(self, count: int) -> PrincipalComponents:
        return replace(
            self, vectors=self.vectors[:, :count].copy(), ratios=self.ratios[:count]
        )

    def explaining(
        self, target_ratio: float, strictly: bool = True
    ) -> PrincipalComponents:
        """Return the fewest components whose cumulative ratio exceeds `target_ratio` (or reaches it, if not `strictly`)."""
        return self.leading(
            1
            + int(
                np.searchsorted(
                    self.ratios.cumsum(), target_ratio, "right" if strictly else "left"
                )
            )
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add each row's centered component scores as columns `pc1`, `pc2` and so on."""
        for index, (vector, offset) in enumerate(zip(self.vectors.T, self.offsets), 1):
            df = self.space.with_linear(df, f"pc{index}", vector, offset)
        return df

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `component` with its explained variance ratios and `vector`, partitioned by component.

        The matrix is sent to Spark as Arrow buffers, so any per-entry processing runs on the executors.
        """
        columns = {
            "component": np.arange(1, len(self) + 1, dtype=np.int32),
            "explained_ratio": self.ratios,
            "cumulative_ratio": self.ratios.cumsum(),
            "vector": matrix_to_arrays(self.vectors.T),
        }
        batches = pa.table(columns).to_batches(
            math.ceil(_ENTRIES_PER_TASK / max(len(self.vectors), 1))
        )
        arrow_table = pa.Table.from_batches(batches, pa.table(columns).schema)
        return spark.createDataFrame(arrow_table).repartition(
            max(len(batches), 1), "component"
        )

    def named_loadings(self) -> Column:
        """Build an array of (`feature`, `loading`) structs for the selected features from a row of `table`."""
        names = [
            name if is_selected else None
            for name, is_selected in zip(self.space.names, self.selected)
        ]
        zipped = arrays_zip(
            constant(names, "array<string>").alias("feature"),
            col("vector").alias("loading"),
        )
        return F.filter(zipped, lambda entry: entry.feature.isNotNull())

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings with one row per component and selected feature."""
        entries = inline(self.named_loadings())
        return self.table(spark).select(
            "component", entries, "explained_ratio", "cumulative_ratio"
        )

    def save_to(self, release: Release, name: str) -> None:
        space_fields = {
            field: value for field, value in vars(self.space).items() if field != "rare"
        }
        metadata_json = json.dumps(
            vars(self) | {"space": space_fields, "vectors": None},
            default=np.ndarray.tolist,
        )
        release.write_document(f"{name}/components.json", metadata_json)
        rare_tables = (
            {f"{name}/rare_levels": self.space.rare.table} if self.space.rare else {}
        )
        release.write({f"{name}/vectors": self.table(release.spark), **rare_tables})

    @classmethod
    def load_from(cls, release: Release, name: str) -> PrincipalComponents:
        metadata = json.loads(release.document(f"{name}/components.json"))
        space_fields = metadata.pop("space")
        space_fields["levels"] = [Level(*level) for level in space_fields["levels"]]
        if space_fields["rare_width"]:
            space_fields["rare"] = LookupTable(
                release.table(f"{name}/rare_levels"), LEVEL_COLUMNS
            )
        # Models saved by earlier versions store their vectors inline in the JSON.
        if metadata["vectors"] is None:
            vectors = (
                release.table(f"{name}/vectors")
                .toArrow()
                .sort_by("component")["vector"]
                .combine_chunks()
            )
            metadata["vectors"] = (
                arrays_to_matrix(vectors)
                .reshape(len(vectors), len(metadata["selected"]))
                .T.copy()
            )
        fields = {
            field: np.array(value) if isinstance(value, list) else value
            for field, value in metadata.items()
        }
        return cls(FeatureSpace(**space_fields), **fields)


def principal_components(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
    """Compute all principal components of the given numeric columns, which must not contain nulls."""
    space = FeatureSpace(list(columns))
    return _decompose(space, space.moments(df), threshold=-np.inf)


def compute_level_statistics(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Compute each level's `scale` (the IQR of its 0/1 indicator, or 1 if that is 0) and scaled `variance`."""
    # When sorted, the indicator is 1 for the last `review_count` rows and 0 before them.
    q1, q3 = (
        f"greatest(0D, least(1D, review_count - {double((1 - q) * (row_count - 1))}))"
        for q in (0.25, 0.75)
    )
    frequency = f"review_count / {double(row_count)}"
    scaled_df = count_levels(df, columns).withColumn(
        "scale", expr(f"if({q3} > {q1}, {q3} - {q1}, 1D)")
    )
    return scaled_df.selectExpr(
        *LEVEL_COLUMNS,
        "scale",
        f"{frequency} * (1 - {frequency}) / (scale * scale) AS variance",
    )


def fit_filtered_pca(
    df: DataFrame, row_count: int, thresholds: Iterable[float], target_ratio: float
) -> dict[float, PrincipalComponents]:
    """For each variance threshold, fit PCA on the features above it, keeping enough components for `target_ratio`.

    The features are the DataFrame's numeric columns plus the one-hot levels of its other columns.
    """
    numeric_cols = numeric_columns(df)
    categorical_cols = [name for name in df.columns if name not in numeric_cols]
    variance, max_levels = col("variance"), MAX_DENSE_LEVELS.of(df)
    pending, models = sorted(thresholds), {}
    while pending:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        levels_df = compute_level_statistics(
            observed_df, categorical_cols, row_count
        ).filter(variance > pending[0])
        top_levels = [
            Level(*row)
            for row in levels_df.orderBy(variance.desc(), *LEVEL_COLUMNS)
            .limit(max_levels + 1)
            .collect()
        ]
        cutoff = top_levels[-1].variance if len(top_levels) > max_levels else -np.inf

        space = FeatureSpace(
            numeric_cols,
            categorical_cols,
            [level for level in top_levels if level.variance > cutoff],
        )
        moments = space.moments(df)
        for threshold in pending:
            components = _decompose(space, moments, threshold)
            if threshold < cutoff:
                rare_df = levels_df.filter(
                    (variance > threshold) & (variance <= cutoff)
                )
                components = _extend_to_rare_levels(
                    df,
                    components,
                    rare_df,
                    threshold,
                    target_ratio,
                    _RESOLUTION * cutoff,
                )
            if components is not None:
                models[threshold] = replace(
                    components.explaining(target_ratio),
                    rows_encoded=observation.get["rows"],
                )
        pending, max_levels = [
            threshold for threshold in pending if threshold not in models
        ], 2 * max_levels + 1
    return models


def _decompose(
    space: FeatureSpace, moments: Moments, threshold: float, rare_variance: float = 0.0
) -> PrincipalComponents:
    feature_variances = np.diag(moments.covariance)
    selected = feature_variances > threshold
    selected[space.directions] = False
    total_variance = float(feature_variances[selected].sum() + rare_variance) or 1.0
    selected[space.directions] = True

    with _DECOMPOSITION_LOCK:
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.covariance[np.ix_(selected, selected)]
        )
    vectors = np.zeros((len(selected), len(eigenvalues)))
    vectors[selected] = eigenvectors[:, ::-1]
    # Flip signs so that each component's largest-magnitude loading is positive.
    vectors *= np.sign(
        vectors[np.abs(vectors).round(12).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    ratios = np.maximum(eigenvalues[::-1], 0) / total_variance
    return PrincipalComponents(
        space, moments.rows, selected, moments.means, vectors, ratios, total_variance
    )


def _extend_to_rare_levels(
    df: DataFrame,
    dense_pca: PrincipalComponents,
    rare_df: DataFrame,
    threshold: float,
    target_ratio: float,
    min_variance: float,
) -> PrincipalComponents | None:
    """Extend the components of the dense features to the rare levels by subspace iteration.

    A level's loading on a component is proportional to the sum of its rows' scores on that component.
    Each iteration uses those sums as basis directions and solves the eigenproblem again. The error
    shrinks by the ratio of a rare level's variance to the component's, so a few iterations are enough.

    Components with variance below `min_variance` cannot be resolved this way. Returns None if they are
    needed to reach `target_ratio`, or if the iteration does not converge.
    """

    def select_components(components: PrincipalComponents) -> PrincipalComponents:
        num_resolved = int(
            np.sum(components.ratios * components.total_variance > min_variance)
        )
        return components.explaining(target_ratio).leading(max(num_resolved, 1))

    rare_df, rare_variance = checkpoint_with_metric(rare_df, F.sum("variance"))
    total_variance = dense_pca.total_variance + rare_variance
    current = select_components(
        replace(
            dense_pca,
            ratios=dense_pca.ratios * dense_pca.total_variance / total_variance,
            total_variance=total_variance,
        )
    )
    for _ in range(_MAX_ITERATIONS):
        basis, rank = _orthonormalize(
            _sum_scores_by_level(df, current, rare_df), len(current)
        )
        space = replace(dense_pca.space, rare=basis, rare_width=rank)
        previous = current
        current = select_components(
            _decompose(space, space.moments(df), threshold, rare_variance)
        )
        if current.ratios.sum() <= target_ratio and len(current) <= len(previous):
            return None
        if (
            len(current) == len(previous)
            and np.abs(current.ratios - previous.ratios).max() <= _SHARE_TOLERANCE
        ):
            return current
    return None


def _sum_scores_by_level(
    df: DataFrame, components: PrincipalComponents, rare_df: DataFrame
) -> DataFrame:
    """Compute each rare level's `direction`: the sum of its scaled indicator times the score, per component."""
    level_sums_df = components.space.level_sums(
        df, components.vectors, components.offsets
    )
    return checkpoint(
        level_sums_df.join(rare_df, LEVEL_COLUMNS).selectExpr(
            *LEVEL_COLUMNS, "transform(sums, x -> x / scale) AS direction"
        )
    )


def _orthonormalize(directions_df: DataFrame, width: int) -> tuple[LookupTable, int]:
    """Return an orthonormal basis for the span of the directions, and its rank."""

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        matrix = arrays_to_matrix(batch["direction"])
        total += (matrix.T @ matrix).ravel()

    gram = sum_batches(
        directions_df.select("direction"), width * width, accumulate
    ).reshape(width, width)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > 1e-12 * eigenvalues.max()
    whitening = eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])

    @arrow_udf("array<double>")
    def whiten(direction: pa.Array) -> pa.Array:
        return matrix_to_arrays(arrays_to_matrix(direction) @ whitening)

    return (
        LookupTable(
            directions_df.withColumn("direction", whiten("direction")), LEVEL_COLUMNS
        ),
        whitening.shape[1],
    )
