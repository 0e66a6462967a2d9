import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from starsift.operators import association, distributions, duplicates, outliers
from starsift.operators.crosstabs import crosstab_by_column
from starsift.operators.duplicates import duplicate_summary, deduplicate_by_key
from starsift.operators.profiling import approx_cardinality, column_profile
from starsift.plans import profiling, load_reference_sql, statistics
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    data_dir,
    run_sql,
    settings,
    collect_shuffle_stats,
)


def summary(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    return distributions.numeric_summary(distributions.distribution(df, ["x"])).head()


def test_summary_has_interpolated_quantiles_and_bias_corrected_moments(spark):
    row = summary(spark, [1.0, 2.0, 2.0, 3.0, 10.0, 0.0, None])
    assert (row.value_count, row.distinct_count, row.p25, row.p50, row.mode) == (
        6,
        5,
        1.25,
        2.0,
        2.0,
    )
    assert (row.stddev, row.skewness, row.kurtosis) == pytest.approx(
        (3.5777, 2.0046, 4.4311), abs=1e-4
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (None, None, None, None)),
        ([None, 0.1], (0.1, None, None, None)),
        ([0.1] * 3, (0.1, 0.0, 0.0, None)),
        ([0.1] * 7, (0.1, 0.0, 0.0, 0.0)),
    ],
)
def test_summary_handles_small_or_constant_samples(spark, values, expected):
    row = summary(spark, values)
    assert (row.p90, row.stddev, row.skewness, row.kurtosis) == expected


def test_quantile_at_integer_rank_returns_exact_value(spark):
    distribution_df = distributions.distribution(
        spark.range(101).selectExpr("id * id AS x"), ["x"]
    )
    actual = distribution_df.agg(
        *(distributions.quantile(percent / 100) for percent in (0, 7, 29, 57, 58, 100))
    ).head()
    assert list(actual) == [0, 49, 841, 3_249, 3_364, 10_000]


def test_outliers_are_strictly_outside_bounds_when_iqr_is_zero(spark):
    df = spark.createDataFrame(
        [(5.0, None)] * 9 + [(6.0, None)], "x double, empty double"
    )
    dist_df = distributions.distribution(df, ["x", "empty"])
    rows = {
        row.variable: row
        for row in outliers.iqr_summary(
            dist_df, outliers.outlier_limits(dist_df)
        ).collect()
    }
    assert (rows["x"].iqr, rows["x"].outlier_count, rows["x"].min_outlier) == (
        0.0,
        1,
        6.0,
    )
    assert list(rows["empty"])[1:] == [None] * 5 + [0] + [None] * 3


@pytest.mark.parametrize(
    "pairs", [association.pearson_pairs, association.spearman_pairs]
)
def test_correlation_is_null_for_constant_or_disjoint_columns(spark, pairs):
    df = spark.range(50, numPartitions=7).selectExpr(
        "id AS a", "0.1D AS b", "double(NULL) AS c"
    )
    actual = {
        row[:2]: (row.pair_count, row.correlation)
        for row in pairs(df, ["a", "b", "c"]).collect()
    }
    assert actual == {
        ("a", "b"): (50, None),
        ("a", "c"): (0, None),
        ("b", "c"): (0, None),
    }


def test_vif_is_null_for_perfectly_collinear_columns(spark):
    df = spark.range(1, 40).selectExpr(
        "id AS a", "id % 5 AS b", "2 * id - id % 5 AS c", "id * id % 11 AS d"
    )
    vifs = dict(
        association.variance_inflation(df, df.columns)
        .select("variable", "vif")
        .collect()
    )
    pdf = df.toPandas()
    residual = pdf.d - pdf[["a", "b"]] @ np.linalg.lstsq(pdf[["a", "b"]], pdf.d)[0]
    assert vifs == {
        "a": None,
        "b": None,
        "c": None,
        "d": pytest.approx((pdf.d**2).sum() / (residual**2).sum()),
    }


@pytest.mark.parametrize(
    "table",
    [
        [[12, 5], [3, 9]],
        [[7, 0], [0, 4]],
        [[5, 5], [5, 6]],
        [[4, 0, 1], [0, 6, 2]],
        [[3, 4]],
    ],
)
def test_chi_square_includes_empty_cells_and_applies_yates_correction(spark, table):
    observed = np.array(table)
    rows = [
        (str(a), str(b))
        for (a, b), count in np.ndenumerate(observed)
        for _ in range(count)
    ]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviations = np.maximum(
        abs(observed - expected) - 0.5 * (observed.shape == (2, 2)), 0
    )
    row = association.categorical_association(
        spark.createDataFrame(rows, "a string, b string"), ["a", "b"]
    ).head()
    assert row.chi_square == pytest.approx((deviations**2 / expected).sum(), abs=1e-9)
    assert (row.cramers_v is None) == (len(table) == 1)


@pytest.mark.parametrize(
    "columns", [["brand", "maker", "user"], ["user", "brand", "maker"]]
)
def test_association_shuffles_each_combination_once_despite_hot_key(spark, columns):
    user_expr = "if(id % 5 = 0, 'guest', concat('user', id)) AS user"
    df = spark.range(2_000).selectExpr(
        "string(id % 2) AS brand", "string(id % 3) AS maker", user_expr
    )
    *other_sizes, max_size = sorted(
        size
        for _, size in collect_shuffle_stats(
            association.categorical_association(df, columns)
        )
    )
    # 1,600 users occur once, and 'guest' occurs with each of the six brand/maker combinations.
    assert max_size == 1_606 and sum(other_sizes) < 100


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF], ids=["broadcast", "salted"])
def test_association_preserves_column_order_and_counts_null_empty_and_duplicate_values(
    spark, limits
):
    columns = ["the.user", "count", "b", "a"]
    labels = [None, "", "x", " X", "y"]
    rows = [
        (f"{n * n % 17}", labels[n % 5], labels[n * n % 7 % 3], labels[n % 11 % 4])
        for n in range(90)
    ] * 2
    df = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in columns))
    with settings(spark, limits):
        actual = {
            row[:2]: row
            for row in association.categorical_association(df, columns).collect()
        }
        assert association.categorical_association(df.limit(0), columns).isEmpty()
    assert set(actual) == set(combinations(columns, 2))
    for (name_a, a), (name_b, b) in combinations(zip(columns, zip(*rows)), 2):
        observed = pd.crosstab(
            np.array([*map(repr, a)]), np.array([*map(repr, b)])
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(rows)
        match_count = sum(
            None not in (x, y) and x.strip().lower() == y.strip().lower()
            for x, y in zip(a, b)
        )
        row = actual[name_a, name_b]
        assert (row.levels_a, row.levels_b) == observed.shape
        assert row.chi_square == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert row.match_pct == pytest.approx(100 * match_count / len(rows))


def test_cell_text_rounds_half_to_even(spark):
    counts = {"a": (1, 16), "b": (3, 16), "c": (7, 2_000), "d": (1, 3)}
    rows = [
        (name, "yes" if n < yes_count else "no")
        for name, (yes_count, total) in counts.items()
        for n in range(total)
    ]
    crosstab_df = crosstab_by_column(
        spark.createDataFrame(rows, "x string, y string"), ["x"], "y", ["yes", "no"]
    )
    actual = dict(
        crosstab_df.where("y = 'yes'").select("category", "cell_text").collect()
    )
    assert actual == {
        "a": "1 (6.2%)",
        "b": "3 (18.8%)",
        "c": "7 (0.4%)",
        "d": "1 (33.3%)",
    }


def test_duplicate_summary_distinguishes_nulls_empty_strings_and_field_boundaries(
    spark,
):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ('a","b":"', ""),
        ("a", None),
    ]
    row = duplicate_summary(
        spark.createDataFrame(rows, "a string, b string"), {"both": ["a", "b"]}
    ).head()
    assert (row.distinct_count, row.duplicate_count) == (5, 1)


def test_deduplication_is_idempotent(spark, odd_dir):
    keys = ["product_name", "review_text", "review_rating"]
    deduped_df = deduplicate_by_key(
        spark.read.parquet(f"{odd_dir}/reviews.parquet"), keys, "row_no"
    )
    assert_same_rows(
        deduplicate_by_key(deduped_df, keys, "row_no").drop("copies"),
        deduped_df.drop("copies"),
    )


@pytest.mark.parametrize(
    ("filter_words", "most_compared"), [(2**20, 1_010), (1, 5_000)]
)
def test_deduplication_shuffles_only_candidate_duplicates(
    spark, monkeypatch, filter_words, most_compared
):
    candidate_dfs = []
    original_fn = duplicates._collapsed
    monkeypatch.setattr(duplicates, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(
        duplicates,
        "_collapsed",
        lambda *args: candidate_dfs.append(args[0]) or original_fn(*args),
    )
    df = spark.range(5_000).selectExpr("id", "string(nullif(id % 4500, 0)) AS key")
    expected_df = df.where("id < 4500").selectExpr(
        "*", "if(id < 500, 2L, 1L) AS copies"
    )
    assert_same_rows(deduplicate_by_key(df, ["key"], "id"), expected_df)
    assert 1_000 <= candidate_dfs[0].count() <= most_compared


def test_profiling_handles_empty_table(spark):
    empty_df = spark.range(0)
    assert column_profile(empty_df).collect() == [
        ("id", "Numérica", 0, 1, 0, 0, None, 0)
    ]
    assert approx_cardinality(empty_df).collect() == [("id", 0, 0)]
    assert duplicate_summary(empty_df, {"key": ["id"]}).collect() == [
        ("key", 0, 0, 0, None)
    ]
    assert distributions.approx_quantiles(empty_df, ["id"], [50]).collect() == [
        ("id", 50, 0, None)
    ]


def assert_within_rank_error(estimates_df, values_pdf: pd.DataFrame):
    for row in estimates_df.collect():
        non_null_values = values_pdf.loc[
            values_pdf.variable == row.variable, "value"
        ].dropna()
        fraction = row.percent / 100
        assert row.value_count == len(non_null_values)
        assert (non_null_values < row.estimate).sum() <= (fraction + 0.001) * len(
            non_null_values
        ) + 1
        assert (non_null_values <= row.estimate).sum() >= (fraction - 0.001) * len(
            non_null_values
        ) - 1


def test_approx_quantiles_of_reviews_are_within_rank_error(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        values_pdf = (
            run_sql(load_reference_sql("review_variables"), input_dir)
            .to_pandas()
            .query("side == 'reference'")
        )
        assert_within_rank_error(
            statistics.approx_numeric_quantiles(spark, input_dir), values_pdf
        )


def test_approx_quantiles_stay_within_rank_error_after_merging_many_sketches(spark):
    df = spark.range(200_000, numPartitions=64).selectExpr(
        "sin(id) * id AS value", "'value' AS variable"
    )
    assert_within_rank_error(
        distributions.approx_quantiles(df, ["value"], [1, 50, 99]), df.toPandas()
    )


def test_approx_cardinality_of_reviews_is_within_tolerance(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        exact = (
            run_sql(load_reference_sql("column_profile"), input_dir)
            .to_pandas()
            .set_index("column_name")
        )
        actual = (
            profiling.approx_cardinality(spark, input_dir)
            .toPandas()
            .set_index("column_name")
            .loc[exact.index]
        )
        assert actual.null_count.tolist() == exact.null_count.tolist()
        assert actual.distinct_estimate.tolist() == pytest.approx(
            exact.distinct_count.tolist(), rel=0.05, abs=2
        )


def test_approx_cardinality_of_high_cardinality_column_is_within_tolerance(spark):
    assert approx_cardinality(
        spark.range(500_000)
    ).head().distinct_estimate == pytest.approx(500_000, rel=0.03)


def test_spearman_aggregates_rows_before_exploding_column_pairs(spark, stored_plans):
    association.spearman_pairs(
        spark.range(50).selectExpr("id % 2 AS a", "id % 3 AS b", "id % 5 AS c"),
        ["a", "b", "c"],
    )
    assert not re.search(
        "Generate|Expand", stored_plans[0].rpartition("HashAggregate")[2]
    )
