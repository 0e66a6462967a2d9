"""Test queries against hand-computed results on small synthetic tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.jobs import cleaning, exploration
from starsift.plans import (
    classes,
    monitoring,
    profiling,
    load_reference_sql,
    runs,
    statistics,
)
from tests.odd_tables import make_review_table
from tests.support import assert_same_rows, run_sql

DEFAULT_REVIEW = {
    **dict.fromkeys(
        [
            "product_name",
            "brand",
            "manufacturer",
            "primary_category",
            "username",
            "review_title",
        ]
    ),
    **{
        "review_date": "2020-01-05",
        "review_rating": 5,
        "do_recommend": None,
        "num_helpful": None,
        "review_text": "",
    },
}


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes review tables from overrides of DEFAULT_REVIEW and returns their directory."""

    def write_tables(**tables: list[dict]) -> str:
        for name, overrides in tables.items():
            rows = [
                {"row_no": row_no, **DEFAULT_REVIEW, **override}
                for row_no, override in enumerate(overrides)
            ]
            pq.write_table(make_review_table(rows), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture
def logged(tmp_path):
    """Return a function that writes the risk_scores table and returns its directory.

    Each run is a list of (fold, probabilities of positives, probabilities of negatives) tuples.
    """

    def write_scores(**folds_by_run: list[tuple]) -> str:
        rows = [
            {
                "run_name": run_name,
                "fold": fold,
                "outcome": outcome,
                "probability": probability,
            }
            for run_name, folds in folds_by_run.items()
            for fold, *probabilities_by_class in folds
            for outcome, probabilities in zip((1, 0), probabilities_by_class)
            for probability in probabilities
        ]
        fields = {
            "run_name": pa.string(),
            "fold": pa.int32(),
            "outcome": pa.int32(),
            "probability": pa.float64(),
        }
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            tmp_path / "risk_scores.parquet",
        )
        return str(tmp_path)

    return write_scores


def make_vote_rows(*vote_counts, rating=5):
    return [
        {"num_helpful": float(count), "review_rating": rating} for count in vote_counts
    ]


def test_best_threshold_breaks_ties_by_rule_and_falls_back_when_precision_floor_is_unmet(
    spark, logged
):
    # F1 is 2/3 both up to 0.40 (precision 1/2, recall 1) and from 0.51 to 0.60 (precision 1, recall 1/2).
    tied_folds = [(1, [0.6, 0.4], [0.5, 0.5]), (None, [0.3, 0.9], [])]
    actual = runs.best_threshold(
        spark, logged(tied=tied_folds, imprecise=[(1, [0.5], [0.9, 0.9, 0.3])])
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        ("tied", "best_f1"): (20, 0.5, 1, 2 / 3, False, 1),
        ("tied", "precision_floor"): (51, 1, 0.5, 2 / 3, False, 2 / 3),
        ("imprecise", "best_f1"): (31, 1 / 3, 1, 0.5, False, 0),
        ("imprecise", "precision_floor"): (31, 1 / 3, 1, 0.5, True, 0),
    }


def test_combined_score_penalises_low_precision_and_treats_missing_auc_as_zero(
    spark, logged
):
    input_dir = logged(
        eager=[(1, [0.9], [0.6] * 4)], one_sided=[(1, [0.9], [0.1]), (2, [0.1], [])]
    )
    actual = {
        row[:2]: (row.combined_score, row.is_best)
        for row in runs.combined_score_selection(spark, input_dir).collect()
    }
    assert actual == {
        ("eager", 4): (pytest.approx(0.42 / 3 + 0.28 + 0.22 / 5 + 0.08 - 0.05), True),
        ("eager", 5): (pytest.approx(0.38 / 3 + 0.32 + 0.24 / 5 + 0.06 - 0.04), True),
        ("one_sided", 4): (pytest.approx(0.36), False),
        ("one_sided", 5): (pytest.approx(0.34), False),
    }


def test_baseline_comparison_uses_f1_with_auc_as_tiebreaker(spark, logged):
    baseline = [(None, [0.9, 0.2], [0.3])]
    input_dir = logged(
        base=baseline,
        same=baseline,
        ordered=[(None, [0.9, 0.4], [0.3])],
        timid=[(None, [0.4, 0.4], [0.3])],
    )
    actual = {
        row[:2]: (row.difference, row.beats_base)
        for row in runs.baseline_comparison(spark, input_dir).collect()
    }
    assert (actual["same", "f1"], actual["ordered", "roc_auc"]) == (
        (0, False),
        (0.5, True),
    )
    assert (actual["timid", "f1"], actual["timid", "roc_auc"]) == (
        (-2 / 3, False),
        (0.5, False),
    )


def test_class_balance_reports_weights_and_imbalance_level(spark, folder):
    reviews = [
        {"review_rating": rating} for rating in [1, 2, 3, 3, *[5] * 10, 10, None]
    ]
    actual = {
        row[0]: row[1:]
        for row in classes.class_balance(spark, folder(reviews=reviews)).collect()
    }
    assert actual["Positivo"] == pytest.approx(
        (10, 100 * 10 / 14, 14 / 30, True, False, 5, "Desbalance alto")
    )
    assert actual["Negativo"] == pytest.approx(
        (2, 100 * 2 / 14, 14 / 6, False, True, 5, "Desbalance alto")
    )
    assert actual["Neutral"][3:5] == (False, False)


def test_class_share_ranks_only_categories_with_at_least_twenty_reviews(spark, folder):
    ratings = {
        "a": [1] * 5 + [5] * 15,
        "B": [1] * 10 + [3] * 30,
        "c": [5] * 20,
        "few": [1] * 19,
    }
    reviews = [
        {"brand": brand, "review_rating": rating}
        for brand in ratings
        for rating in ratings[brand]
    ]
    actual = (
        classes.ranked_class_share(spark, folder(reviews=reviews))
        .orderBy("sentiment", "share_rank")
        .collect()
    )
    expected = [("B", 25), ("a", 25), ("c", 0), ("c", 100), ("a", 75), ("B", 0)]
    assert [(row.category, row.share_pct) for row in actual] == expected


def test_histograms_share_bin_edges_and_have_unit_area(spark, folder):
    input_dir = folder(
        reviews=[
            *make_vote_rows(0, 1, 2, 60),
            *make_vote_rows(59, rating=1),
            *make_vote_rows(999, rating=0),
        ]
    )
    actual = (
        statistics.numeric_histograms(spark, input_dir)
        .filter("variable = 'num_helpful'")
        .drop("variable")
        .collect()
    )
    assert sorted(actual) == [
        ("Negativo", 29, 58, 60, 1, 0.5),
        ("Positivo", 0, 0, 2, 2, 0.25),
        ("Positivo", 1, 2, 4, 1, 0.125),
        ("Positivo", 29, 58, 60, 1, 0.125),
    ]


def test_box_plot_statistics_are_trimmed_at_global_percentile(spark, folder):
    input_dir = folder(
        reviews=[*make_vote_rows(0, 1, 2, 7, 108), *make_vote_rows(8, rating=0)]
    )
    actual = (
        statistics.trimmed_box_statistics(spark, input_dir)
        .filter("variable = 'num_helpful'")
        .collect()
    )
    assert actual == [("num_helpful", "Positivo", 83, 4, 0, 0.75, 1.5, 3.25, 7)]


def test_winsorizing_clips_to_interpolated_percentiles_and_preserves_nulls(
    spark, folder
):
    actual = (
        statistics.winsorized_reviews(
            spark, folder(reviews=[*make_vote_rows(0, 50, 150), {}])
        )
        .orderBy("row_no")
        .collect()
    )
    assert [row.num_helpful_winsorized for row in actual] == pytest.approx(
        [1, 50, 148, None]
    )


@pytest.mark.parametrize(("zeros", "outliers"), [(9, 0), (16, 1)])
def test_zscore_outliers_are_strictly_beyond_three_standard_deviations(
    spark, folder, zeros, outliers
):
    input_dir = folder(reviews=make_vote_rows(*[0] * zeros, zeros + 1))
    row = (
        statistics.zscore_outlier_summary(spark, input_dir)
        .filter("variable = 'num_helpful'")
        .head()
    )
    assert (row.mean, row.stddev, row.outlier_count) == pytest.approx(
        (1, zeros**0.5, outliers)
    )


def test_only_categories_with_at_most_five_reviews_are_grouped_as_rare(spark, folder):
    reviews = [{"brand": brand} for brand in ["Acme"] * 6 + ["acme"] * 5 + [None]]
    actual = (
        profiling.group_rare_categories(spark, folder(reviews=reviews))
        .orderBy("row_no")
        .collect()
    )
    assert [row.brand for row in actual] == ["Acme"] * 6 + ["Otros"] * 5 + [None]


def test_category_shift_aligns_shares_and_breaks_top_category_ties_by_code_point(
    spark, folder
):
    reference, current = (
        [{"brand": brand} for brand in brands]
        for brands in (["a", "a", None, None], ["a", "b", "b"])
    )
    shift_df = monitoring.category_shift(
        spark, folder(reviews=reference, recent_reviews=current)
    )
    assert sorted(
        shift_df.filter("column_name = 'brand'").drop("column_name").collect()
    ) == [
        ("__MISSING__", 2, 0, 0.5, 0, False, True, False),
        ("a", 2, 1, 0.5, 1 / 3, False, False, False),
        ("b", 0, 2, 0, 2 / 3, True, False, True),
    ]


def test_find_outliers_writes_share_of_reviews_with_outliers(spark, folder, output):
    path = f"{folder(reviews=[*make_vote_rows(0, 1, 2, 3, 4, 5, 100), {}])}/reviews.parquet"
    assert exploration.find_outliers(spark, path, output).table("share").collect() == [
        (1, 8, 12.5)
    ]


def test_merge_spellings_normalizes_to_most_frequent_variant(spark, folder, output):
    reviews = [
        {"brand": brand} for brand in ("acme", "Acme", "Acme", "ACME ", "Other", None)
    ]
    normalized_df = cleaning.merge_spellings(
        spark, f"{folder(reviews=reviews)}/reviews.parquet", output
    ).table("reviews")
    assert [row.brand for row in normalized_df.orderBy("row_no").collect()] == [
        "Acme"
    ] * 4 + ["Other", None]


def test_exploration_tables_match_reference_queries(spark, odd_dir, output):
    release = exploration.explore_reviews(spark, f"{odd_dir}/reviews.parquet", output)
    query_by_table = {
        "columns": "column_profile",
        "duplicates": "duplicate_summary",
        "spearman": "spearman_pairs",
        "pearson": "pearson_pairs",
        "variance_inflation": "variance_inflation",
        "numeric_summary": "numeric_summary",
        "by_sentiment": "numeric_by_sentiment",
        "categorical_summary": "categorical_profile",
        "top_values": "top_value_counts",
        "sentiment_crosstab": "sentiment_crosstab",
        "class_balance": "class_balance",
        "iqr_outliers": "iqr_outlier_summary",
        "zscore_outliers": "zscore_outlier_summary",
    }
    for table_name, query_name in query_by_table.items():
        expected = run_sql(load_reference_sql(query_name), odd_dir)
        assert_same_rows(
            release.table(table_name).select(*expected.column_names), expected
        )
    histogram_totals = (
        release.table("histograms").groupBy("variable").sum("review_count").collect()
    )
    assert dict(histogram_totals) == {
        row[0]: row[1] for row in release.table("numeric_summary").collect()
    }
