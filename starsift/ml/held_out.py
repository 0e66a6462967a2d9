"""Exact held-out metrics for many fits, without materialising a row per prediction.

Each task computes confusion counts for the batches it scores. For ROC-AUC it emits each fit's distinct
probabilities as arrays, one per probability range, and the ranges are then ranked in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from starsift.ml.logistic import FitState, predict, make_batch_scorer
from starsift.operators.scores import DEFAULT_THRESHOLD, METRICS, with_rates
from starsift.runtime import MAX_TASK_ROWS, get_parallelism

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
_RANGE_KEYS = ("model", "fold", "part")
_COUNTS_SCHEMA = ", ".join(
    f"{name} long" for name in (*_RANGE_KEYS, *_CONFUSION_COLUMNS)
)
_SAMPLES_PER_RANGE = 100


def held_out_metrics(
    df: DataFrame, fits: Sequence[tuple[int, int, FitState]], fold_size: int
) -> DataFrame:
    """Compute the same result as `binary_metrics(predict(df, fits), ["model", "fold"])`.

    Each group must belong to a single `fold`. `fold_size` is the approximate number of rows per fold.
    """
    score_batch = make_batch_scorer(fits)
    boundaries = _compute_range_boundaries(df, fits, fold_size)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for model_id, group_rows, probabilities in score_batch(batch):
                fold = group_rows["fold"][0].as_py()
                range_blocks = _blocks(
                    probabilities,
                    group_rows["outcome"].to_numpy(),
                    boundaries.get((model_id, fold), []),
                )
                records += [
                    {"model": model_id, "fold": fold, **block} for block in range_blocks
                ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    schema = f"{_COUNTS_SCHEMA}, chances array<double>, positives array<int>, negatives array<int>"
    partitioned_df = df.mapInArrow(aggregate_batches, schema).repartition(
        get_parallelism(df.sparkSession), *_RANGE_KEYS
    )
    ranges_df = partitioned_df.groupBy(*_RANGE_KEYS).applyInArrow(
        _ranked, f"{_COUNTS_SCHEMA}, ordered_pairs double"
    )
    lower_negatives_sql = (
        "sum(fp + tn) OVER (PARTITION BY model, fold ORDER BY part) - fp - tn"
    )
    concordant_pairs_sql = "sum(ordered_pairs + double(tp + fn) * lower_negatives)"
    counts_df = (
        ranges_df.withColumn("lower_negatives", expr(lower_negatives_sql))
        .groupBy("model", "fold")
        .agg(
            *(F.sum(name).alias(name) for name in _CONFUSION_COLUMNS),
            expr(
                f"try_divide({concordant_pairs_sql}, double(sum(tp + fn)) * sum(fp + tn)) AS roc_auc"
            ),
        )
    )
    return with_rates(counts_df).selectExpr(
        "int(model) AS model", "int(fold) AS fold", *_CONFUSION_COLUMNS, *METRICS
    )


def _compute_range_boundaries(
    df: DataFrame, fits: Sequence[tuple[int, int, FitState]], fold_size: int
) -> dict[tuple, list[float]]:
    """Return probability boundaries per fit so that one task can rank each range. They do not affect the metrics."""
    num_ranges = math.ceil(fold_size / MAX_TASK_ROWS.of(df))
    if num_ranges <= 1:
        return {}
    sample_df = predict(
        df.sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / fold_size), 0), fits
    )
    quantiles = percentile_approx(
        "probability", [idx / num_ranges for idx in range(1, num_ranges)]
    )
    return {
        (model_id, fold): boundaries
        for model_id, fold, boundaries in sample_df.groupBy("model", "fold")
        .agg(quantiles)
        .collect()
    }


def _blocks(
    probabilities: np.ndarray, labels: np.ndarray, boundaries: list[float]
) -> Iterator[dict]:
    histogram = _count_by_probability(probabilities, labels, 1 - labels)
    split_indices = np.searchsorted(histogram[0], boundaries)
    for range_idx, (range_probabilities, positives, negatives) in enumerate(
        zip(*(np.split(values, split_indices) for values in histogram))
    ):
        if len(range_probabilities):
            prediction_masks = (
                range_probabilities > DEFAULT_THRESHOLD,
                range_probabilities <= DEFAULT_THRESHOLD,
            )
            confusion_counts = (
                int(counts[mask].sum())
                for mask in prediction_masks
                for counts in (positives, negatives)
            )
            class_counts = {
                "positives": positives.astype(np.int32),
                "negatives": negatives.astype(np.int32),
            }
            yield {
                "part": range_idx,
                **dict(zip(_CONFUSION_COLUMNS, confusion_counts)),
                "chances": range_probabilities,
                **class_counts,
            }


def _ranked(blocks: pa.Table) -> pa.Table:
    """Return a range's confusion counts and its number of concordant positive-negative pairs, counting ties as half."""
    arrays = (
        blocks[name].combine_chunks().flatten().to_numpy()
        for name in ("chances", "positives", "negatives")
    )
    _, positives, negatives = _count_by_probability(*arrays)
    confusion_counts = {
        name: [blocks[name].to_numpy().sum()] for name in _CONFUSION_COLUMNS
    }
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    return pa.table(
        {
            **{name: blocks[name][:1] for name in _RANGE_KEYS},
            **confusion_counts,
            "ordered_pairs": [concordant_pairs],
        }
    )


def _count_by_probability(
    probabilities: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, ...]:
    unique_probabilities, inverse_indices = np.unique(
        probabilities, return_inverse=True
    )
    return (
        unique_probabilities,
        np.bincount(inverse_indices, positives),
        np.bincount(inverse_indices, negatives),
    )
