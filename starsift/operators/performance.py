"""Classification metrics from target and predicted labels, and their change between two datasets.

Scored rows are aggregated once into confusion counts, from which all metrics are derived. Only rows
with both labels are evaluated, but the label set includes labels that occur only on incomplete rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from starsift.functions.expressions import column, ratio_or_zero, round_for_comparison
from starsift.operators.columns import SIDES, require_columns, tagged_union
from starsift.runtime import checkpoint, checkpoint_with_metric

# A drop of at least this much triggers an alert.
ACCURACY_DROP_THRESHOLD = 0.05
MACRO_F1_DROP_THRESHOLD = 0.05
CLASS_F1_DROP_THRESHOLD = 0.10

CLASS_METRICS = ("precision", "recall", "f1")
OVERALL_METRICS = (
    "accuracy",
    *(
        f"{average}_{metric}"
        for average in ("macro", "weighted")
        for metric in CLASS_METRICS
    ),
)

_LABEL_COLUMNS = ("target_label", "predicted_label")
_LABELS_PER_BLOCK = 256
_EVALUATED_ROWS_SQL = (
    "if(target_label IS NULL OR predicted_label IS NULL, 0, row_count)"
)


def confusion_counts(
    scored: DataFrame, target: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, `target_label` and `predicted_label`. Labels are cast to string, and null labels are included."""
    labels = (
        column(source).cast("string").alias(name)
        for source, name in zip((target, prediction), _LABEL_COLUMNS)
    )
    return scored.groupBy(*by, *labels).agg(count("*").alias("row_count"))


def class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 (0 when undefined) per group and `label`, with the group's `row_count`."""
    # Unpivot so that each cell counts once for its target label and once for its predicted label.
    unpivoted = counts.withColumn("evaluated", expr(_EVALUATED_ROWS_SQL)).selectExpr(
        "*",
        "stack(2, true, target_label, false, predicted_label) AS (is_target, label)",
    )
    class_counts = unpivoted.groupBy(*by, "label").agg(
        expr(
            f"sum(sum(if(is_target, row_count, 0))) OVER (PARTITION BY {', '.join(by)}) AS row_count"
        ),
        expr("sum(if(is_target, evaluated, 0)) AS support"),
        expr("sum(if(is_target, 0, evaluated)) AS predicted"),
        expr(
            "sum(if(is_target AND target_label = predicted_label, evaluated, 0)) AS hits"
        ),
    )
    return class_counts.dropna(subset="label").withColumns(
        {
            "precision": ratio_or_zero("hits", "predicted"),
            "recall": ratio_or_zero("hits", "support"),
            "f1": ratio_or_zero("2 * hits", "support + predicted"),
        }
    )


def overall_metrics(per_class_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row counts, accuracy, and the macro and support-weighted averages of `class_metrics`."""
    return per_class_metrics.groupBy(*by).agg(
        expr("max(row_count) AS row_count"),
        expr("sum(support) AS evaluated_rows"),
        expr("max(row_count) - sum(support) AS dropped_rows"),
        *(expr(f"{sql} AS {name}") for name, sql in _overall_metric_exprs().items()),
    )


def confusion_cells(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's sparse confusion matrix in long format. Zero cells, which can be quadratic in the label count, are omitted."""
    cells = counts.dropna(subset=_LABEL_COLUMNS).filter("row_count > 0")
    return cells.groupBy(*by, *_LABEL_COLUMNS).agg(
        F.sum("row_count").alias("row_count")
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's dense confusion matrix in long format, over the labels of all groups.

    Labels stay distributed and are hashed into blocks. Each pair of blocks generates its own zero cells for every
    group, so the number of groups should be small.
    """
    distinct_labels = (
        counts.select(explode(array(*_LABEL_COLUMNS)).alias("label"))
        .dropna()
        .distinct()
    )
    labels, label_count = checkpoint_with_metric(distinct_labels)
    max_block_id = label_count // _LABELS_PER_BLOCK
    blocks = labels.groupBy(expr(f"pmod(hash(label), {max_block_id + 1})")).agg(
        collect_list("label")
    )
    replicated = blocks.selectExpr("*", f"explode(sequence(0, {max_block_id}))")
    target_blocks = replicated.toDF("down", "targets", "across")
    predicted_blocks = replicated.toDF("across", "guesses", "down")
    block_pairs = target_blocks.join(predicted_blocks, ["down", "across"])
    groups = counts.agg(collect_set(struct(*by))).scalar()
    zero_cells = block_pairs.withColumn("groups", groups).select(
        inline("groups"), "targets", "guesses"
    )
    for name, source in zip(_LABEL_COLUMNS, ("targets", "guesses")):
        zero_cells = zero_cells.withColumn(name, explode(source)).drop(source)
    cells = counts.dropna(subset=_LABEL_COLUMNS).unionByName(
        zero_cells.withColumn("row_count", lit(0))
    )
    return cells.groupBy(*by, *_LABEL_COLUMNS).agg(
        F.sum("row_count").alias("row_count")
    )


class PerformanceComparison:
    """Compare a model's performance on reference and current data, over the union of their labels."""

    def __init__(
        self, reference: DataFrame, current: DataFrame, target: str, prediction: str
    ):
        require_columns([target, prediction], reference=reference, current=current)
        counts = (
            confusion_counts(scored, target, prediction)
            for scored in (reference, current)
        )
        self._counts = checkpoint(_align_labels(*counts))

    @cached_property
    def classes(self) -> DataFrame:
        return checkpoint(class_metrics(self._counts, ["side"]))

    @cached_property
    def confusion_matrices(self) -> DataFrame:
        return confusion_matrix(self._counts, ["side"])

    def confusion_cells(self) -> DataFrame:
        return confusion_cells(self._counts, ["side"])

    def require_evaluated_rows(self) -> None:
        evaluated_counts = dict(self.classes.groupBy("side").sum("support").collect())
        for side in SIDES:
            if not evaluated_counts.get(side):
                raise ValueError(
                    f"The {side} data has no row with both a target and a prediction."
                )

    def class_deltas(self) -> DataFrame:
        """Return one row per label with the reference and current metrics, the F1 delta and its alert status."""
        metric_columns = (
            f"{side}_{name}" for name in ("support", *CLASS_METRICS) for side in SIDES
        )
        status = when(col("has_fallen"), "Alerta").otherwise("OK")
        return _compare_class_metrics(self.classes, []).select(
            "label", *metric_columns, "f1_delta", status.alias("status")
        )

    def metric_deltas(self) -> DataFrame:
        """Return one row per overall metric with its delta. The alert flag and degraded classes repeat on every row."""
        stack_args = ", ".join(
            f"'{name}', reference_{name}, current_{name}" for name in OVERALL_METRICS
        )
        unpivoted = _compare_overall_metrics(self.classes, []).selectExpr(
            "*",
            f"stack({len(OVERALL_METRICS)}, {stack_args}) AS (metric, reference_value, current_value)",
        )
        delta = expr("current_value - reference_value")
        return unpivoted.select(
            "metric",
            "reference_value",
            "current_value",
            delta.alias("delta"),
            when(round_for_comparison(delta) < 0, "Baja")
            .otherwise("Mejora/estable")
            .alias("status"),
            "classes_with_f1_drop",
            "alert_detected",
        )

    def sides(self) -> DataFrame:
        """Return the overall metrics, with one row per side (reference and current)."""
        return overall_metrics(self.classes, ["side"])

    def nested_sides(self) -> DataFrame:
        """Return `sides` with nested per-class metrics and dense confusion matrices, for use in an audit document."""
        matrix_rows = self.confusion_matrices.groupBy(
            "side", col("target_label").alias("label")
        ).agg(
            expr(
                "sort_array(collect_list(struct(predicted_label, row_count))).row_count AS cells"
            )
        )
        class_struct_sql = "struct(label, support, precision, recall, f1 AS f1_score)"
        nested = (
            self.classes.join(matrix_rows, ["side", "label"])
            .groupBy("side")
            .agg(
                expr("sort_array(collect_list(label)) AS labels"),
                expr(
                    "sort_array(collect_list(struct(label, cells))).cells AS confusion_values"
                ),
                expr(f"sort_array(collect_list({class_struct_sql})) AS class_metrics"),
            )
        )
        return self.sides().join(nested, "side")


def performance_by_period(
    reference: DataFrame, current: DataFrame, period_col: str
) -> DataFrame:
    """Compare each period's confusion counts with the reference's, over the union of their labels.

    The reference counts are replicated for each period, so the number of periods should be small. A
    period's metrics are null if it or the reference has no rows to evaluate.
    """
    all_periods = current.agg(collect_set(struct(period_col))).scalar()
    replicated_reference = reference.withColumn("periods", all_periods).select(
        inline("periods"), *_LABEL_COLUMNS, "row_count"
    )
    period_metrics = _compare_overall_metrics(
        class_metrics(
            _align_labels(replicated_reference, current), [period_col, "side"]
        ),
        [period_col],
    )
    output_columns = {
        "accuracy": "current_accuracy",
        "macro_f1": "current_macro_f1",
        "accuracy_delta": "accuracy_delta",
        "macro_f1_delta": "macro_f1_delta",
        "alert_detected": "alert_detected",
    }
    metric_exprs = (
        f"if(accuracy_delta IS NULL, NULL, {source}) AS {name}"
        for name, source in output_columns.items()
    )
    row_counts = current.groupBy(period_col).agg(
        expr("sum(row_count) AS row_count"),
        expr(f"sum({_EVALUATED_ROWS_SQL}) AS evaluated_rows"),
    )
    return row_counts.join(
        period_metrics.selectExpr(period_col, *metric_exprs), period_col, "left"
    )


def _align_labels(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union both sides' confusion counts, padding each with the other's cells at count 0 so they share a label set."""
    cells = tagged_union("origin", reference=reference, current=current)
    replicated = cells.withColumn("side", explode(lit(list(SIDES))))
    return replicated.withColumn(
        "row_count", expr("if(side = origin, row_count, 0)")
    ).drop("origin")


def _overall_metric_exprs(prefix: str = "") -> dict[str, str]:
    """Map each overall metric to a SQL aggregate over the per-class columns whose names start with `prefix`."""
    support_col = f"{prefix}support"
    return (
        {"accuracy": f"try_divide(sum({prefix}hits), sum({support_col}))"}
        | {f"macro_{name}": f"avg({prefix}{name})" for name in CLASS_METRICS}
        | {
            f"weighted_{name}": f"try_divide(sum({prefix}{name} * {support_col}), sum({support_col}))"
            for name in CLASS_METRICS
        }
    )


def _compare_class_metrics(
    per_class_metrics: DataFrame, by: Sequence[str]
) -> DataFrame:
    pivot_exprs = (
        expr(f"max(if(side = '{side}', {name}, NULL)) AS {side}_{name}")
        for name in ("support", "hits", *CLASS_METRICS)
        for side in SIDES
    )
    pivoted = (
        per_class_metrics.groupBy(*by, "label")
        .agg(*pivot_exprs)
        .selectExpr("*", "current_f1 - reference_f1 AS f1_delta")
    )
    return pivoted.withColumn(
        "has_fallen", _has_degraded("f1_delta", CLASS_F1_DROP_THRESHOLD)
    )


def _compare_overall_metrics(
    per_class_metrics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per group with the reference and current overall metrics and the alert flag."""
    metric_exprs = (
        expr(f"{sql} AS {side}_{name}")
        for side in SIDES
        for name, sql in _overall_metric_exprs(f"{side}_").items()
    )
    comparison = (
        _compare_class_metrics(per_class_metrics, by)
        .groupBy(*by)
        .agg(
            *metric_exprs,
            expr(
                "sort_array(collect_list(if(has_fallen, label, NULL))) AS classes_with_f1_drop"
            ),
        )
    )
    delta_exprs = (
        f"current_{name} - reference_{name} AS {name}_delta"
        for name in ("accuracy", "macro_f1")
    )
    should_alert = (
        _has_degraded("accuracy_delta", ACCURACY_DROP_THRESHOLD)
        | _has_degraded("macro_f1_delta", MACRO_F1_DROP_THRESHOLD)
        | (size("classes_with_f1_drop") > 0)
    )
    return comparison.selectExpr("*", *delta_exprs).withColumn(
        "alert_detected", should_alert
    )


def _has_degraded(delta_col: str, threshold: float) -> Column:
    return round_for_comparison(delta_col) <= -threshold
