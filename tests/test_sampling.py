import pandas as pd
import pytest

from starsift.jobs.cleaning import rebalance_reviews
from starsift.operators import sampling
from starsift.plans import classes, load_reference_sql
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    data_dir,
    run_sql,
    settings,
)


@pytest.fixture
def rows(spark):
    """Return an imbalanced dataset with classes of 1, 2, 20, 77 and 1,900 rows, one of which has a null label."""
    label_expr = "CASE WHEN id < 1 THEN 'a' WHEN id < 3 THEN 'b' WHEN id < 23 THEN NULL WHEN id < 100 THEN 'c' ELSE 'd' END"
    return spark.range(2_000).selectExpr("id", f"{label_expr} AS label")


def load_rated_reviews(input_dir):
    return (
        run_sql(load_reference_sql("past_reviews"), input_dir)
        .to_pandas()
        .dropna(subset="sentiment")
    )


@pytest.mark.parametrize(
    "assign",
    [sampling.stratified_split, sampling.stratified_folds, sampling.rebalance_plan],
)
def test_assignment_depends_on_seed_but_not_on_partitioning_or_row_order(
    spark, rows, assign
):
    expected = assign(rows, ["id"], "label").toArrow()
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(
            assign(rows.orderBy(-rows.id).repartition(5), ["id"], "label"), expected
        )
    assert assign(rows, ["id"], "label", seed=1).toArrow().sort_by(
        "id"
    ) != expected.sort_by("id")


def test_stratified_split_rounds_to_nearest_row_even_for_tiny_classes(rows):
    split_pdf = (
        sampling.stratified_split(rows, ["id"], "label").toPandas().fillna("null")
    )
    split_counts = pd.crosstab(split_pdf.label, split_pdf.split)
    assert (split_counts.unseen - 0.15 * split_counts.sum(axis=1)).abs().max() <= 0.5
    assert (
        split_counts.test - 0.25 * (split_counts.test + split_counts.train)
    ).abs().max() <= 0.5
    assert split_pdf.query("split == 'unseen'").id.mean() == pytest.approx(
        1_000, rel=0.1
    )


def test_review_split_is_complete_and_stratified_by_sentiment(spark, odd_dir):
    split_pdf = classes.stratified_split(spark, odd_dir).toPandas()
    expected = load_rated_reviews(odd_dir)
    assert sorted(split_pdf.row_no) == sorted(expected.row_no)
    assert (
        split_pdf.class_rows
        == split_pdf.sentiment.map(expected.sentiment.value_counts())
    ).all()
    split_counts = pd.crosstab(split_pdf.sentiment, split_pdf.split)
    assert (split_counts.unseen - 0.15 * split_counts.sum(axis=1)).abs().max() <= 0.5


def test_folds_are_balanced_per_class_and_overall(spark, rows, odd_dir):
    review_folds_df = classes.stratified_folds(spark, odd_dir).withColumnRenamed(
        "sentiment", "label"
    )
    assert review_folds_df.count() == len(
        run_sql(load_reference_sql("training_tokens"), odd_dir)
    )
    for df in (review_folds_df, sampling.stratified_folds(rows, ["id"], "label")):
        folds_pdf = df.toPandas().fillna("null")
        fold_counts = pd.crosstab(folds_pdf.label, folds_pdf.fold, margins=True).drop(
            columns="All"
        )
        assert list(fold_counts.columns) == [1, 2, 3, 4, 5]
        assert (fold_counts.max(axis=1) - fold_counts.min(axis=1)).max() <= 1


def test_rejects_overlapping_splits_and_invalid_fractions(spark, rows):
    overlapping_df = spark.createDataFrame(
        [(1, "train"), (1, "test"), (2, "test")], ["id", "split"]
    )
    with pytest.raises(ValueError, match="1 keys"):
        sampling.validate_disjoint_splits(overlapping_df, ["id"])
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stratified_split(rows, ["id"], "label", {"test": 25})


def test_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    population_df = spark.range(100_000)
    sample_df = sampling.sample_rows(population_df, "id", 500)
    assert_same_rows(
        sampling.sample_rows(population_df.repartition(3), "id", 500), sample_df
    )
    sample_pdf = sample_df.toPandas().sort_values("id")
    assert sample_pdf.sample_no.tolist() == list(range(1, 501))
    assert sample_pdf.id.mean() == pytest.approx(50_000, rel=0.1)


def test_review_sample_returns_up_to_3000_eligible_rows(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        sample = classes.review_sample(spark, input_dir).toPandas()
        eligible = load_rated_reviews(input_dir).dropna(subset="num_helpful")
        assert set(sample.eligible_rows) == {len(eligible)}
        assert (
            sample.row_no.nunique()
            == len(sample.merge(eligible))
            == min(3_000, len(eligible))
        )


def test_rebalanced_classes_have_equal_size(spark, odd_dir, output):
    release = rebalance_reviews(spark, f"{odd_dir}/reviews.parquet", output)
    original = load_rated_reviews(odd_dir)
    class_counts = original.sentiment.value_counts()
    oversampled = release.table("oversampled").toPandas()
    undersampled = release.table("undersampled").toPandas()
    assert oversampled.sentiment.value_counts().tolist() == [class_counts.max()] * 3
    assert undersampled.sentiment.value_counts().tolist() == [class_counts.min()] * 3
    assert set(oversampled.row_no) == set(original.row_no)
    assert undersampled.row_no.is_unique
    assert "review_text" in oversampled.columns
    plan = classes.class_rebalance(spark, odd_dir).toPandas().set_index("row_no")
    assert (
        plan.oversample_copies.to_dict() == oversampled.row_no.value_counts().to_dict()
    )
    assert set(plan.index[plan.undersample_kept]) == set(undersampled.row_no)


def test_oversampling_replicates_row_across_multiple_batches(rows):
    copies = (
        sampling.oversampled(sampling.rebalance_plan(rows, ["id"], "label"))
        .where("label = 'a'")
        .toPandas()
    )
    assert sorted(copies.copy_no) == list(range(1, 1_901))
