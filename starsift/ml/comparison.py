"""Compare three types of sentiment classifier on one train/test split. Each uses the full training vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, get

from starsift.functions.expressions import constant
from starsift.ml.evidence import ClassEvidence, with_holdout_folds
from starsift.ml.term_blocks import TermBlocks
from starsift.ml.text_models import (
    TrainingSet,
    class_sizes,
    tokenised,
    with_class_numbers,
)
from starsift.operators.columns import tagged_union
from starsift.operators.performance import (
    class_metrics,
    confusion_counts,
    confusion_matrix,
    overall_metrics,
)
from starsift.operators.scores import binary_metrics
from starsift.operators.tfidf import term_bags
from starsift.runtime import checkpoint, run_concurrently

# Minimum metrics that a sentiment model must reach on the test set.
QUALITY_TARGETS = {
    "accuracy": 0.80,
    "macro_precision": 0.75,
    "macro_recall": 0.75,
    "macro_f1": 0.75,
    "roc_auc": 0.80,
}

# The forest trains on a few dense features that summarize all terms, so shallow trees are enough.
FOREST_SETTINGS = {
    "numTrees": 16,
    "maxDepth": 7,
    "minInstancesPerNode": 2,
    "featureSubsetStrategy": "0.5",
}
# Bagging depends on partitioning, so for reproducibility the partition count is based on data size, not cluster size.
_FOREST_TASK_BYTES = 32 * 1024 * 1024
_MIN_FOREST_TASKS = 4


def compare_classifiers(
    train: DataFrame, test: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit on labelled rows and return test metrics (with quality flags) and a confusion matrix per `model_name`."""
    predictions_df = _predict_test_set(train, test, seed)
    counts_df = checkpoint(
        confusion_counts(predictions_df, "target", "prediction", ["model_name"])
    )
    metrics_df = overall_metrics(
        class_metrics(counts_df, ["model_name"]), ["model_name"]
    )

    per_class_df = predictions_df.selectExpr(
        "model_name", "label", "posexplode(probabilities) AS (class, probability)"
    )
    one_vs_rest_df = per_class_df.withColumn("outcome", expr("int(label = class)"))
    auc_df = (
        binary_metrics(one_vs_rest_df, ["model_name", "class"])
        .groupBy("model_name")
        .avg("roc_auc")
    )

    meets_targets_sql = " AND ".join(
        f"{metric} >= {target}D" for metric, target in QUALITY_TARGETS.items()
    )
    results_df = metrics_df.join(
        broadcast(auc_df.toDF("model_name", "roc_auc")), "model_name"
    ).selectExpr(
        "model_name",
        "row_count AS test_rows",
        *QUALITY_TARGETS,
        f"coalesce({meets_targets_sql}, false) AS meets_targets",
        "row_number() OVER (ORDER BY macro_f1 DESC, model_name) = 1 AS is_best",
    )
    return results_df, confusion_matrix(counts_df, ["model_name"])


def _predict_test_set(train: DataFrame, test: DataFrame, seed: int) -> DataFrame:
    class_counts = class_sizes(train)
    if len(class_counts) < 2:
        raise ValueError(
            "Comparing classifiers needs training rows of at least two classes."
        )
    # Square-root weights are about halfway to balanced on a log scale, which helps recall on minority classes
    # without over-predicting them. Rounding to integers keeps sums exact in any order.
    class_weights = constant(
        [
            round((max(class_counts.values()) / count) ** 0.5)
            for count in class_counts.values()
        ],
        "array<double>",
    )
    train = with_class_numbers(train, class_counts).withColumn(
        "class_weight", get(class_weights, "label")
    )
    bags_df = with_holdout_folds(
        term_bags(
            train, "text", ["text_id", "target", "class_weight", "text"], pairs=False
        )
    )
    training_set = TrainingSet(bags_df, pairs=False, keep=["class_weight", "view"])
    keys = ["text_id", "target", "label"]
    test_blocks = tokenised(
        with_class_numbers(test, class_counts), "text", keys, training_set.pairs
    )
    model_tasks = {
        "logistic_regression": lambda: training_set.logistic_regression(
            "class_weight"
        ).predict_blocks(test_blocks),
        "naive_bayes": lambda: training_set.naive_bayes("class_weight").predict_blocks(
            test_blocks
        ),
        "random_forest": partial(
            _predict_with_forest,
            training_set,
            sum(class_counts.values()),
            test_blocks,
            keys,
            seed,
        ),
    }
    scored_dfs = run_concurrently(train.sparkSession, model_tasks.values())
    predictions_by_model = {
        name: df.select(*keys, "prediction", "probabilities")
        for name, df in zip(model_tasks, scored_dfs)
    }
    return checkpoint(tagged_union("model_name", **predictions_by_model))


def _predict_with_forest(
    words: TrainingSet, rows: int, test: TermBlocks, keys: Sequence[str], seed: int
) -> DataFrame:
    evidence = ClassEvidence(words)
    features = array_to_vector("evidence").alias("features")
    num_partitions = max(
        math.ceil(rows * 8 * evidence.width / _FOREST_TASK_BYTES), _MIN_FOREST_TASKS
    )
    labelled_df = with_class_numbers(evidence.out_of_fold(), words.classes)
    train_df = labelled_df.repartition(num_partitions, "text_id").sortWithinPartitions(
        "text_id"
    )
    # The classifier rejects more than 100 classes unless the class count is set in the label metadata.
    label = col("label").alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": len(words.classes)}},
    )
    classifier = RandomForestClassifier(
        weightCol="class_weight", seed=seed, **FOREST_SETTINGS
    )
    model = classifier.fit(checkpoint(train_df.select(label, "class_weight", features)))
    predicted_class = get(
        constant(words.classes, "array<string>"), col("prediction").cast("int")
    )
    scored_df = model.transform(evidence.transform_blocks(test).select(*keys, features))
    return scored_df.withColumns(
        {"prediction": predicted_class, "probabilities": vector_to_array("probability")}
    )
