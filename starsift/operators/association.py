"""Correlation and collinearity of numeric columns, and association between categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    coalesce,
    col,
    grouping,
    inline,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from starsift.functions.expressions import column, quoted, round_for_comparison
from starsift.functions.grades import correlation_strength, vif_label
from starsift.functions.text import folded
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.ordering import running_totals
from starsift.runtime import (
    checkpoint,
    create_local_df,
    checkpoint_with_metric,
    get_parallelism,
)

HIGH_CORRELATION_THRESHOLD = 0.70
# A residual below this fraction of the sum of squares is floating-point error, so the fit is treated as perfect.
_PERFECT_FIT_TOLERANCE = 1e-11
_PAIR_KEYS = ["name_a", "name_b"]


def pearson_pairs(
    frame: DataFrame, columns: Sequence[str], high: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Compute the Pearson correlation and its strength label for each column pair, over rows where both are non-null."""
    pair_structs = []
    for name_a, name_b in combinations(sorted(columns), 2):
        a, b = (
            f"if({quoted(other)} IS NULL, NULL, double({quoted(name)}))"
            for name, other in ((name_a, name_b), (name_b, name_a))
        )
        has_variance_sql = f"min({a}) < max({a}) AND min({b}) < max({b})"
        correlation_sql = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        stats = F.expr(
            f"struct(count({a}), if({has_variance_sql}, {correlation_sql}, NULL))"
        )
        pair_structs.append(struct(lit(name_a), lit(name_b), stats))
    pairs_df = (
        frame.agg(array(*pair_structs).alias("cells"))
        .select(inline("cells"))
        .select("col1", "col2", "col3.*")
    )
    abs_correlation = F.abs(round_for_comparison("correlation"))
    return pairs_df.toDF(
        "variable_a", "variable_b", "pair_count", "correlation"
    ).withColumns(
        {
            "strength": correlation_strength(abs_correlation),
            "is_high": coalesce(abs_correlation >= high, lit(False)),
        }
    )


def spearman_pairs(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation for each column pair, ranking within rows where both are non-null.

    The input is aggregated to counts in a single pass. Tied values get their average rank from running
    totals, and the correlation is weighted by the frequency of each pair of values.
    """
    cells_df = checkpoint(_count_complete_cells(frame, sorted(columns)))
    grouped_by_value = cells_df.unpivot(
        [*_PAIR_KEYS, "cell"], ["a", "b"], "side", "value"
    ).groupBy(*_PAIR_KEYS, "side", "value")
    cumulative_df = running_totals(
        grouped_by_value.agg(F.sum("cell").alias("n")),
        [*_PAIR_KEYS, "side"],
        ["value"],
        ["n"],
    )
    centered_ranks_df = cumulative_df.selectExpr(
        *_PAIR_KEYS, "side", "value", "(2 * n_upto - n - n_total) / 2 AS rank"
    )
    ranked_df = LookupTable(
        centered_ranks_df, [*_PAIR_KEYS, "side", "value"]
    ).attach_as(
        cells_df, {"x": [*_PAIR_KEYS, lit("a"), "a"], "y": [*_PAIR_KEYS, lit("b"), "b"]}
    )
    denominator_sql = "sqrt(sum(cell * x.rank * x.rank) * sum(cell * y.rank * y.rank))"
    pairs_df = ranked_df.groupBy(*_PAIR_KEYS).agg(
        F.sum("cell"),
        F.expr(f"try_divide(sum(cell * x.rank * y.rank), {denominator_sql})"),
    )
    return pairs_df.toDF("variable_a", "variable_b", "pair_count", "correlation")


def variance_inflation(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's variance inflation factor (VIF) over complete rows, without an intercept.

    A single aggregation produces the Gram matrix, whose size depends only on the number of columns.
    """
    value_exprs = [f"double({quoted(name)})" for name in columns]
    complete_df = frame.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    products_sql = ", ".join(
        f"coalesce(sum({left} * {right}), 0D)"
        for left in value_exprs
        for right in value_exprs
    )
    row_count, gram_entries = complete_df.selectExpr(
        "count(*)", f"array({products_sql})"
    ).first()
    vifs = _variance_inflation_factors(
        np.reshape(gram_entries, (len(columns), len(columns)))
    )
    vif_df = create_local_df(
        frame.sparkSession,
        [(name, row_count, vif) for name, vif in zip(columns, vifs)],
        "variable string, complete_rows bigint, vif double",
    )
    return vif_df.withColumn("vif_label", vif_label(col("vif")))


def categorical_association(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute bias-corrected Cramer's V and the value match rate for each pair of non-null string columns.

    Chi-square is computed as `n * (sum(observed^2 / (row total * column total)) - 1)`, so the empty cells, which
    make up nearly all of the contingency table, are never materialized. The sum runs over a single joint
    frequency table, in which each row contributes its fraction of its cell.
    """
    value_exprs = (
        column(name).cast("string").alias(_value_column_name(idx))
        for idx, name in enumerate(columns)
    )
    approx_distinct_counts = array(
        *(approx_count_distinct(_value_column_name(idx)) for idx in range(len(columns)))
    )
    joint_counts_df, cardinalities = checkpoint_with_metric(
        frame.groupBy(*value_exprs).count(), approx_distinct_counts
    )
    pairs_df = _with_marginal_totals(
        joint_counts_df, sorted(range(len(columns)), key=cardinalities.__getitem__)
    )
    match_count = when(folded("a") == folded("b"), col("count")).otherwise(0)
    pair_stats_df = pairs_df.groupBy("place_a", "place_b").agg(
        F.expr("double(sum(count)) AS n"),
        # The fractions for each value of `a` sum to 1, so the total is the number of distinct values.
        F.expr("bigint(round(sum(count / total_a))) AS r"),
        F.expr("count_if(is_first_of_b) AS k"),
        F.expr(
            "sum(count) * greatest(sum(count / total_a * cell / total_b) - 1, 0D) AS plain"
        ),
        F.expr(
            "sum(count) * sum(count / total_a / total_a) * sum(count / total_b / total_b) AS inverse_expected"
        ),
        (100 * F.sum(match_count) / F.sum("count")).alias("match_pct"),
    )
    # All four absolute deviations in a 2 x 2 table are equal, so Yates' correction follows from the uncorrected statistic.
    yates_corrected_sql = (
        "pow(greatest(sqrt(plain / inverse_expected) - 0.5D, 0D), 2) * inverse_expected"
    )
    chi_square_df = pair_stats_df.selectExpr(
        "*",
        f"CASE WHEN r = 1 OR k = 1 THEN 0D WHEN r = 2 AND k = 2 THEN {yates_corrected_sql} ELSE plain END AS chi_square",
        "try_divide(least((r - 1) * (n - r), (k - 1) * (n - k)), n - 1) AS divisor",
    )
    phi_squared_sql = "greatest(chi_square / n - (r - 1) / (n - 1) * (k - 1), 0D)"
    return chi_square_df.withColumn("names", lit(list(columns))).selectExpr(
        "names[least(place_a, place_b)] AS column_a",
        "names[greatest(place_a, place_b)] AS column_b",
        "if(place_a < place_b, r, k) AS levels_a",
        "if(place_a < place_b, k, r) AS levels_b",
        "chi_square",
        f"if(divisor > 0, sqrt({phi_squared_sql} / divisor), NULL) AS cramers_v",
        "match_pct",
    )


def _with_marginal_totals(
    joint_counts_df: DataFrame, column_indices: Sequence[int]
) -> DataFrame:
    """Explode joint counts into all column pairs, adding the `cell` count and the marginals `total_a` and `total_b`.

    `column_indices` must be in ascending order of cardinality. The totals of the highest-cardinality column then
    never need a lookup, and skew is bounded: even a hot key in `b` has only one row per combination of the
    lower-cardinality columns.
    """

    def aggregate_leading_columns(counts_df: DataFrame, num_columns: int) -> DataFrame:
        return counts_df.groupBy(
            *map(_value_column_name, column_indices[:num_columns])
        ).agg(F.sum("count").alias("count"))

    low_cardinality_df = checkpoint(
        aggregate_leading_columns(joint_counts_df, len(column_indices) - 1)
    )
    totals_a_df = (
        low_cardinality_df.select(_explode_a_values(column_indices[:-1]), "count")
        .groupBy("place_a", "a")
        .agg(F.sum("count").alias("total_a"))
    )
    low_cardinality_pair_dfs = (
        _explode_column_pairs(
            aggregate_leading_columns(low_cardinality_df, num_columns),
            column_indices[:num_columns],
        )
        for num_columns in range(2, len(column_indices))
    )
    pairs_df = reduce(
        DataFrame.unionByName,
        low_cardinality_pair_dfs,
        _explode_column_pairs(joint_counts_df, column_indices),
    )
    b_window = Window.partitionBy("b", "place_a", "place_b").orderBy("a")
    window_exprs = {
        "cell": F.sum("count").over(
            b_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "total_b": F.sum("count").over(
            b_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "is_first_of_b": row_number().over(b_window) == 1,
    }
    return join_lookup(
        pairs_df.withColumns(window_exprs), totals_a_df, ["place_a", "a"]
    )


def _explode_column_pairs(
    counts_df: DataFrame, column_indices: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per pairing of the last column (`b`) with an earlier column (`a`).

    Rows are repartitioned by `b` before exploding, so all of these pairs share one shuffle.
    """
    *a_indices, b_index = column_indices
    partitioned_df = counts_df.withColumnRenamed(
        _value_column_name(b_index), "b"
    ).repartition(get_parallelism(counts_df.sparkSession), "b")
    return partitioned_df.select(
        _explode_a_values(a_indices), lit(b_index).alias("place_b"), "b", "count"
    )


def _explode_a_values(column_indices: Sequence[int]) -> Column:
    """Unpivot the given columns into rows of column index `place_a` and value `a`."""
    stack_args = (
        expr
        for idx in column_indices
        for expr in (lit(idx), col(_value_column_name(idx)))
    )
    return stack(lit(len(column_indices)), *stack_args).alias("place_a", "a")


def _value_column_name(place: int) -> str:
    return f"_value_{place}"


def _count_complete_cells(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as `cell` per column pair and value pair, using grouping sets over one joint frequency table.

    Cells with a null value are kept with null values and a zero count, so a pair with no complete rows is still reported.
    """
    aliases = {name: f"_value_{idx}" for idx, name in enumerate(columns)}
    joint_counts_df = frame.groupBy(
        *(column(name).cast("double").alias(alias) for name, alias in aliases.items())
    ).count()
    grouping_sets = joint_counts_df.groupingSets(
        [list(pair) for pair in combinations(aliases.values(), 2)], *aliases.values()
    )
    column_structs = (
        when(
            grouping(alias) == 0,
            struct(lit(name).alias("name"), col(alias).alias("value")),
        )
        for name, alias in aliases.items()
    )
    pair_counts_df = grouping_sets.agg(
        F.sum("count").alias("rows"), array(*column_structs).alias("sides")
    )
    return pair_counts_df.select(
        "rows", array_compact("sides").alias("pair")
    ).selectExpr(
        *("pair[0].name AS name_a", "pair[1].name AS name_b"),
        "if(pair[1].value IS NULL, NULL, pair[0].value) AS a",
        "if(pair[0].value IS NULL, NULL, pair[1].value) AS b",
        "if(pair[0].value IS NULL OR pair[1].value IS NULL, 0, rows) AS cell",
    )


def _variance_inflation_factors(gram: np.ndarray) -> list[float | None]:
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1.0
    normalized_gram = gram / np.outer(norms, norms)
    vifs = []
    for target in range(len(gram)):
        predictor_mask = np.arange(len(gram)) != target
        coefficients = np.linalg.lstsq(
            normalized_gram[np.ix_(predictor_mask, predictor_mask)],
            normalized_gram[predictor_mask, target],
            rcond=1e-13,
        )[0]
        residual = (
            normalized_gram[target, target]
            - normalized_gram[predictor_mask, target] @ coefficients
        )
        vifs.append(
            max(1.0, float(1 / residual)) if residual > _PERFECT_FIT_TOLERANCE else None
        )
    return vifs
