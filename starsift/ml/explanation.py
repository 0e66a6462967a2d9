"""Explainability for a fitted risk model: PCA summaries, feature contributions and permutation importance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    get,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from starsift.functions.expressions import constant, double
from starsift.ml.components import fit_filtered_pca, compute_level_statistics
from starsift.ml.risk import RiskModel
from starsift.ml.selection import numeric_variances, with_decision
from starsift.ml.steps import (
    HIGH_PRESSURE_COLUMN,
    PRESSURE_COLUMN,
    PRESSURE_INPUT_COLUMNS,
    derived_column_names,
)
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN
from starsift.operators.sampling import SEED, shuffled
from starsift.operators.scores import MEAN_DECIMALS, decision_metrics
from starsift.runtime import checkpoint, get_parallelism

# Helpfulness pressure is derived from two inputs, so its contribution is reported under its own name.
HELPFULNESS_PRESSURE_REASON = "helpfulness_pressure"

_UNSHUFFLED = -1


def summarize_components(
    spark: SparkSession, model: RiskModel, top: int = 10
) -> DataFrame:
    """Return each component's explained variance ratio, coefficient and top features by absolute loading."""

    def to_sortable_loading(entry: Column) -> Column:
        magnitude = F.round(F.abs(entry.loading), MEAN_DECIMALS)
        return struct(
            (-magnitude).alias("order"),
            entry.feature.alias("feature"),
            magnitude.alias("size"),
        )

    sorted_loadings = sort_array(
        transform(model.components.named_loadings(), to_sortable_loading)
    )
    summary_df = (
        model.components.table(spark)
        .withColumn("top", F.slice(sorted_loadings, 1, top))
        .drop("vector")
    )
    coefficient = get(
        constant(model.coefficients.tolist(), "array<double>"), col("component") - 1
    )
    return summary_df.select(
        "component",
        "explained_ratio",
        "cumulative_ratio",
        coefficient.alias("coefficient"),
        row_number()
        .over(Window.orderBy(F.abs(coefficient).desc(), "component"))
        .alias("coefficient_rank"),
        expr("top.feature AS top_features"),
        expr("top.size AS top_loadings"),
    )


def explain_variance_filter(model: RiskModel, train_df: DataFrame) -> DataFrame:
    """Return each scaled feature's variance on the training set and whether it passed the variance filter."""
    space = model.components.space
    prepared_df = model.prepare(train_df, [LABEL_COLUMN])
    levels_df = compute_level_statistics(
        prepared_df, space.categorical, model.components.rows_fitted
    ).drop("scale")
    variances_df = numeric_variances(prepared_df, space.numeric).unionByName(levels_df)
    return with_decision(variances_df, model.settings.variance_threshold)


def component_map(model: RiskModel, train_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Project `rows` onto the first two principal components of the training set, keeping their keys and label."""
    components = model.components
    if len(components) < 2:
        threshold = model.settings.variance_threshold
        target_ratio = components.ratios.sum() + 1e-9
        features_df = model.prepare(train_df, [LABEL_COLUMN]).drop("_kept")
        components = fit_filtered_pca(
            features_df, components.rows_fitted, [threshold], target_ratio
        )[threshold]
    projected_df = components.leading(2).with_scores(
        model.prepare(rows, [*PANEL_KEYS, LABEL_COLUMN])
    )
    return projected_df.select(
        "_kept.*", *(name for name in ("pc1", "pc2") if name in projected_df.columns)
    )


def compute_feature_contributions(
    model: RiskModel,
    train_df: DataFrame,
    rows: DataFrame,
    keep: Sequence[str] = PANEL_KEYS,
) -> DataFrame:
    """Return the `contribution` to `log_odds` and the `reason_rank` for each row and input `column_name`.

    The log-odds are a sum of one term per input, covering all features derived from it. A contribution is that term
    minus its mean over `train_df`, so a row's contributions add up to its log-odds minus `base_log_odds`, the training
    mean. Contributions are ranked by magnitude within each row before it is exploded, which avoids a shuffle.
    """
    features_by_input = {name: derived_column_names(name) for name in model.inputs} | {
        HELPFULNESS_PRESSURE_REASON: [PRESSURE_COLUMN, HIGH_PRESSURE_COLUMN]
    }
    terms = {
        f"_part{idx}": features
        for idx, features in enumerate(features_by_input.values())
    }

    def compute_terms(df: DataFrame) -> DataFrame:
        return model.components.space.with_weighted_sums(
            model.prepare(df, keep), model.weights, terms
        )

    def to_sortable_contribution(term: Column, idx: Column) -> Column:
        contribution = term - constant(term_means, "array<double>")[idx]
        name = constant(list(features_by_input), "array<string>")[idx]
        return struct(
            (-F.abs(contribution)).alias("order"),
            name.alias("name"),
            contribution.alias("contribution"),
        )

    term_means = list(compute_terms(train_df).agg(*map(avg, terms)).head())
    log_odds_sql = f"{' + '.join(terms)} + {double(model.offset)} AS log_odds"
    scored_df = compute_terms(rows).selectExpr(
        "_kept.*", f"array({', '.join(terms)}) AS parts", log_odds_sql
    )
    ranked_reasons = posexplode(
        sort_array(transform("parts", to_sortable_contribution))
    ).alias("place", "reason")
    return (
        model.with_decision(scored_df, "log_odds")
        .select("*", ranked_reasons)
        .selectExpr(
            *(*keep, "reason.name AS column_name", "probability", "log_odds"),
            f"{double(model.offset + math.fsum(term_means))} AS base_log_odds",
            *("reason.contribution", "place + 1 AS reason_rank"),
        )
    )


def permutation_importance(
    model: RiskModel, rows: DataFrame, repeats: int = 20, seed: int = SEED
) -> DataFrame:
    """Return the mean, standard deviation and rank of the F1 drop from permuting each input column across all rows."""
    scored_df = compute_permutation_scores(model, rows, repeats, seed).withColumn(
        "predicted", expr("prediction = 1")
    )
    baseline_f1 = expr(
        f"max(if(variant = {_UNSHUFFLED}, f1, NULL)) OVER (PARTITION BY repeat)"
    )
    metrics_df = decision_metrics(scored_df, ["repeat", "variant"]).withColumns(
        {
            "baseline_f1": baseline_f1,
            "column_name": get(constant(model.inputs, "array<string>"), "variant"),
        }
    )
    importance_df = (
        metrics_df.filter(f"variant != {_UNSHUFFLED}")
        .groupBy("column_name", "baseline_f1")
        .agg(
            expr(f"round(avg(baseline_f1 - f1), {MEAN_DECIMALS}) AS importance_mean"),
            expr(
                f"round(stddev_pop(baseline_f1 - f1), {MEAN_DECIMALS}) AS importance_std"
            ),
        )
    )
    rank_window = Window.orderBy(desc("importance_mean"), "column_name")
    return importance_df.withColumn("importance_rank", row_number().over(rank_window))


def compute_permutation_scores(
    model: RiskModel, rows: DataFrame, repeats: int, seed: int = SEED
) -> DataFrame:
    """Score every row per `repeat` and `variant`, where `variant` is the index of the input taken from the `donor` row.

    The log-odds are a sum of one term per input, so each variant swaps a single term instead of rerunning
    the model. Only helpfulness pressure, which depends on two inputs, is recomputed.
    """
    space = model.components.space
    weights = model.weights
    terms = {
        f"_part{idx}": derived_column_names(name)
        for idx, name in enumerate(model.inputs)
    }
    terms_df = space.with_weighted_sums(
        model.prepare(rows, [*PANEL_KEYS, LABEL_COLUMN, *PRESSURE_INPUT_COLUMNS]),
        weights,
        terms,
    )
    terms_df = terms_df.selectExpr(
        "_kept.*",
        f"array({', '.join(terms)}) AS parts",
        f"{' + '.join(terms)} AS total",
    )

    pairs_df = _with_permuted_rows(checkpoint(terms_df), repeats, seed)
    variants_df = pairs_df.selectExpr(
        "*", f"explode(sequence({_UNSHUFFLED}, {len(terms) - 1})) AS variant"
    ).selectExpr(
        "*",
        f"own.{LABEL_COLUMN} AS outcome",
        "own.total + coalesce(get(donor.parts, variant) - get(own.parts, variant), 0D) AS additive",
        *(
            f"if(variant = {model.inputs.index(name)}, donor.{name}, own.{name}) AS {name}"
            for name in PRESSURE_INPUT_COLUMNS
        ),
    )
    pressure_df = model.preparation.transform(variants_df)
    interaction_df = space.with_weighted_sums(
        pressure_df, weights, {"mixed": [PRESSURE_COLUMN, HIGH_PRESSURE_COLUMN]}
    )
    return model.with_decision(
        interaction_df, f"additive + mixed + {double(model.offset)}"
    )


def _with_permuted_rows(rows: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Pair each row (`own`) one-to-one with a random `donor` row per `repeat`, by joining on shuffled position."""
    row_struct = struct(*rows.columns)
    recipients_df = shuffled(rows, PANEL_KEYS, [], seed, "taker").select(
        "_position", row_struct.alias("own")
    )
    repeated_df = rows.withColumn("repeat", expr(f"explode(sequence(1, {repeats}))"))
    donors_df = shuffled(
        repeated_df, [*PANEL_KEYS, "repeat"], ["repeat"], seed, "donor"
    )
    donors_df = donors_df.select("_position", "repeat", row_struct.alias("donor"))
    return donors_df.repartition(get_parallelism(rows.sparkSession), "_position").join(
        recipients_df, "_position"
    )
