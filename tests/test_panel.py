from pyspark.sql.functions import lit

from starsift.jobs.labels import merge_risk_labels, store_risk_labels
from starsift.operators.panel import (
    PANEL_KEYS,
    LABEL_COLUMN,
    LEAKAGE_COLUMNS,
    product_features,
    product_month_panel,
    risk_dataset,
)
from starsift.operators.reviews import union_exports
from starsift.sources.releases import latest, releases
from starsift.sources.tables import load
from tests.support import assert_same_rows, data_dir, get_physical_plan

SCHEMA = "row_no bigint, product_name string, review_date string, review_rating int"


def reviews(spark, *rows, brand="Acme"):
    df = spark.createDataFrame(
        [(row_no, *row) for row_no, row in enumerate(rows)], SCHEMA
    )
    defaults = {
        "brand": brand,
        "primary_category": "Home",
        "review_title": "",
        "review_text": "fine",
    }
    defaults |= {"do_recommend": True, "num_helpful": 0.0}
    return df.withColumns({name: lit(value) for name, value in defaults.items()})


def labels(dataset):
    return dict(dataset.select("year_month", LABEL_COLUMN).collect())


def test_trend_windows_are_row_based_and_sort_null_month_last(spark):
    dated_ratings = [
        ("2020-01-05", 5),
        ("2020-02-05", 4),
        ("2020-09-05", 3),
        ("unknown", 2),
    ]
    panel_df = product_month_panel(
        reviews(spark, *(("Lamp", *dated_rating) for dated_rating in dated_ratings))
    )
    actual = {
        row.year_month: (row.prev_month_avg_rating, row.rolling_3m_avg_rating)
        for row in panel_df.collect()
    }
    assert actual == {
        "2020-01": (None, 5.0),
        "2020-02": (5.0, 4.5),
        "2020-09": (4.0, 4.0),
        None: (3.0, 3.0),
    }


def test_label_is_derived_from_previous_month(spark):
    rows = [
        ("Lamp", "2020-01-05", 5),
        ("Lamp", "2020-02-05", 1),
        ("Lamp", "2020-03-05", 5),
    ]
    dataset = risk_dataset(reviews(spark, *rows))
    assert labels(dataset) == {"2020-01": 0, "2020-02": 0, "2020-03": 1}
    assert not set(LEAKAGE_COLUMNS) & set(dataset.columns)


def test_rate_increase_equal_to_threshold_is_flagged_despite_float_rounding(spark):
    assert 3 / 25 - 1 / 50 < 0.10
    ratings_by_date = {
        "2020-01-05": [2] + [5] * 49,
        "2020-02-05": [2] * 3 + [5] * 22,
        "2020-03-05": [5],
    }
    rows = [
        ("Lamp", review_date, rating)
        for review_date, ratings in ratings_by_date.items()
        for rating in ratings
    ]
    assert labels(risk_dataset(reviews(spark, *rows)))["2020-03"] == 1


def test_product_attributes_come_from_earlier_export(spark):
    history_df = reviews(
        spark, ("Other", "2020-01-05", 5), ("Lamp", "2020-01-05", 5), brand="Old"
    )
    batch_df = reviews(spark, ("Lamp", "2019-01-05", 5), brand="New")
    assert (
        product_features(union_exports(history_df, batch_df))
        .filter("product_name = 'Lamp'")
        .head()
        .brand
        == "Old"
    )


def test_risk_dataset_plan_has_one_pruned_scan_two_shuffles_and_no_join(spark):
    plan = get_physical_plan(risk_dataset(load(spark, data_dir("sf0.001"), "reviews")))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("Join"),
    ) == (1, 2, 0)
    assert "IsNotNull(product_name)" in plan
    assert "image_urls" not in plan


def test_reviews_are_hash_aggregated_before_any_sort(spark):
    reviews_df = load(spark, data_dir("sf0.001"), "reviews")
    for transform in (risk_dataset, product_features):
        for source_df in (reviews_df, union_exports(reviews_df, reviews_df)):
            pre_shuffle_plan = get_physical_plan(transform(source_df)).rpartition(
                "Exchange"
            )[2]
            assert "HashAggregate" in pre_shuffle_plan
            assert "Sort" not in pre_shuffle_plan


def test_point_in_time_rows_are_unaffected_by_later_reviews(spark):
    rows = [
        ("Lamp", "2020-01-05", 5),
        ("Lamp", "2020-02-04", 1),
        ("Lamp", "2020-03-05", 3),
    ]
    earlier_df, later_df = (
        risk_dataset(reviews(spark, *snapshot), point_in_time=True)
        for snapshot in (rows[:2], rows)
    )
    assert len(later_df.columns) == 36
    assert_same_rows(later_df.filter("year_month < '2020-03'"), earlier_df)
    actual_df = later_df.orderBy("year_month").select(
        "total_reviews", "avg_rating", "min_rating", "review_frequency"
    )
    assert actual_df.collect() == [
        (1, 5, 5, None),
        (2, 3, 1, 2 / 30),
        (3, 3, 1, 3 / 60),
    ]


def test_late_arriving_review_updates_next_label_and_merge_is_idempotent(
    spark, tmp_path, output
):
    positive_reviews = [
        (name, f"2020-0{month}-05", 5) for name in ("Lamp", "Fan") for month in (1, 3)
    ]
    batches = {
        "history": positive_reviews,
        "late": [("Lamp", "2020-02-05", 1)],
        "more": [("Lamp", "2020-03-09", 4), ("Mug", None, 5)],
    }
    paths = {name: str(tmp_path / name) for name in batches}
    for name, rows in batches.items():
        reviews(spark, *rows).write.parquet(paths[name])

    store_risk_labels(spark, paths["history"], output)
    merge_risk_labels(spark, paths["late"], "late", output)
    assert labels(latest(spark, output).table("changes")) == {
        "2020-02": 0,
        "2020-03": 1,
    }

    merge_risk_labels(spark, paths["more"], "more", output)
    store_risk_labels(spark, paths["history"], output)
    table = merge_risk_labels(spark, paths["late"], "late", output)
    assert [release.label for release in releases(spark, output)] == [
        "more",
        "late",
        "history",
    ]
    columns = [*PANEL_KEYS, "monthly_reviews", "monthly_negative_rate", LABEL_COLUMN]
    assert_same_rows(
        table.read().select(*columns),
        risk_dataset(spark.read.parquet(*paths.values())).select(*columns),
    )
    assert dict(table.read().groupBy("first_batch").count().collect()) == {
        "history": 4,
        "late": 1,
        "more": 1,
    }
