"""Tests for the review store. All reviews built here are synthetic."""

import math
import random
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit, udf

from starsift.jobs.features import build_review_features
from starsift.runtime import create_local_df
from starsift.sources.exports import read_reviews
from starsift.sources.partitioned import PartitionedOutput
from starsift.sources.releases import Release
from starsift.sources.review_store import ReviewStore, select_loads_to_compact
from starsift.sources.tables import load
from tests.support import LARGE_SCALE_CONF, get_physical_plan, settings

STORE_INPUT_SCHEMA = "row_no long, review_date string, review_text string"


def assert_reads_one_month(df, month):
    month_df = df.filter(col("year_month") == month)
    assert re.search(
        r"PartitionFilters: \[[^]]*year_month", get_physical_plan(month_df)
    )
    assert {
        f"year_month={month}" in file
        for (file,) in month_df.select(input_file_name()).collect()
    } == {True}


def test_merge_reconciles_batch_and_is_atomic_and_idempotent(
    spark, output, monkeypatch
):
    history = [
        (1, "2020-01-05", "Good", "7", True),
        (2, "2020-01-05", "Good", "7", True),
        (9, None, None, None, None),
    ]
    duplicate_rows = [(1, "2020-01-05", "Good", 7, "web"), (2, None, None, None, "app")]
    new_rows = [
        (3, "2020-01-05", "good", 7, None),
        (4, "2020-01-05T00:00:00Z", "Good", 7, None),
    ]
    new_rows += [(5, None, "", None, None)]
    new_rows += [
        (6, "2024-03-31T23:00:00-05:00", "New", 8, "web"),
        (7, "2024-03-31T23:00:00-05:00", "New", 8, "web"),
    ]
    batch_df = create_local_df(
        spark,
        duplicate_rows + new_rows,
        f"{STORE_INPUT_SCHEMA}, review_id long, review_channel string",
    )
    store = ReviewStore(spark, output)
    store.replace(
        create_local_df(
            spark,
            history,
            f"{STORE_INPUT_SCHEMA}, review_id string, did_purchase boolean",
        ),
        "old",
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "write", lambda *_: 1 / 0)
        store.merge(batch_df, "new")
    assert store.read().count() == 3

    release = store.merge(batch_df, "new")
    assert release.table("row_counts").collect() == [("new", 5, 2)]
    assert sorted(release.table("column_changes").collect()) == [
        ("did_purchase", "absent", "boolean", None),
        ("review_channel", "new", None, "string"),
        ("review_id", "retyped", "string", "bigint"),
    ]
    merged_df = store.read().select(
        "export_name",
        "row_no",
        "year_month",
        "review_id",
        "did_purchase",
        "review_channel",
    )
    assert sorted(merged_df.collect()) == [
        *(("new", row_no, "2020-01", "7", None, None) for row_no in (3, 4)),
        ("new", 5, None, None, None, None),
        *(("new", row_no, "2024-04", "8", None, "web") for row_no in (6, 7)),
        *(("old", row_no, "2020-01", "7", True, None) for row_no in (1, 2)),
        ("old", 9, None, None, None, None),
    ]
    assert sorted(row.row_no for row in read_reviews(spark, output).collect()) == [
        1,
        2,
        9,
        10,
        11,
        12,
        13,
        14,
    ]

    assert store.merge(batch_df, "new").table("row_counts").collect() == [("new", 0, 7)]
    assert sorted(store.read().inputFiles()) == sorted(merged_df.inputFiles())
    with pytest.raises(ValueError, match="another export named 'new'"):
        store.merge(batch_df.withColumn("review_text", lit("Other")), "new")


def test_merge_widens_types_losslessly_and_prunes_to_batch_partitions(
    spark, output, stored_plans
):
    timestamp = datetime(2020, 1, 31, 23, 30, 0, 123456, UTC)
    store = ReviewStore(spark, output)
    old_rows = [(1, timestamp, "Good", 2**60 + 1)]
    store.replace(
        create_local_df(
            spark,
            old_rows,
            "row_no long, review_date timestamp, review_text string, id long",
        ),
        "old",
    )
    new_rows = [
        (1, "2020-01-31T23:30:00.123456Z", "Good", str(2**60 + 1)),
        (2, "2020-01-01", "Bad", "A-1"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        store.merge(
            create_local_df(spark, new_rows, f"{STORE_INPUT_SCHEMA}, id string"), "new"
        )
    assert sorted(row[:5] for row in store.read().collect()) == [
        (*new_rows[0], "old"),
        (*new_rows[1], "new"),
    ]
    assert re.search(
        r"PartitionFilters: \[[^]]*year_month[^]]*2020-01", "".join(stored_plans)
    )


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF], ids=["broadcast", "salted"])
def test_merge_scans_batch_twice_and_history_once_without_rereading_output(
    spark, output, limits
):
    def with_read_counter(df, accumulator):
        def count_read(value):
            accumulator.add(1)
            return value

        return df.filter(
            udf(count_read, "boolean", useArrow=False).asNondeterministic()(lit(True))
        )

    class CountingStore(ReviewStore):
        def _scan(self, contents):
            return with_read_counter(super()._scan(contents), store_reads)

    store_reads, batch_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    reviews = [(row_no, "2020-01-05", f"Review {row_no}") for row_no in range(30)]
    store = CountingStore(spark, output)
    with settings(spark, limits):
        store.replace(create_local_df(spark, reviews[:20], STORE_INPUT_SCHEMA), "old")
        assert store_reads.value == 0
        release = store.merge(
            with_read_counter(
                create_local_df(spark, reviews[20:], STORE_INPUT_SCHEMA), batch_reads
            ),
            "new",
        )
    assert release.table("row_counts").collect() == [("new", 10, 0)]
    assert (store_reads.value, batch_reads.value) == (20, 20)


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF], ids=["broadcast", "salted"])
def test_row_counts_and_ranges_handle_null_and_duplicate_row_numbers_and_empty_batches(
    spark, output, limits
):
    def merge_and_count(rows, export_name: str, schema: str = STORE_INPUT_SCHEMA):
        return tuple(
            store.merge(create_local_df(spark, rows, schema), export_name)
            .table("row_counts")
            .first()[1:]
        )

    store = ReviewStore(spark, output)
    good_review = ("2020-01-05", "Good")
    null_review = (None, None)
    with settings(spark, limits):
        store.replace(
            create_local_df(
                spark,
                [(1, *good_review), (1, *good_review), (None, *null_review)],
                STORE_INPUT_SCHEMA,
            ),
            "old",
        )
        assert merge_and_count([], "empty") == (0, 0)
        batch = [
            (5, *good_review, 1),
            (5, *good_review, 1),
            (5, "2020-01-05", "Bad", 1),
            (None, "soon", None, 2),
            (7, *null_review, 3),
        ]
        assert merge_and_count(
            [*batch, (6, None, "", 4), (6, None, "", 4)],
            "new",
            f"{STORE_INPUT_SCHEMA}, votes int",
        ) == (4, 3)
        widening_batch = [
            (8, *good_review, 9),
            (8, "2020-01-05", "Bad", 1),
            (9, "2020-01-05", "Bad", 2**40),
        ]
        assert merge_and_count(
            widening_batch, "wide", f"{STORE_INPUT_SCHEMA}, votes long"
        ) == (1, 2)
    assert sorted(row.row_no or 0 for row in store.history().collect()) == [
        0,
        0,
        1,
        1,
        2,
        3,
        3,
        4,
    ]


def test_empty_store_compacts_and_partition_column_collision_is_rejected(spark, output):
    store = ReviewStore(spark, output)
    empty_df = create_local_df(spark, [], STORE_INPUT_SCHEMA)
    store.replace(empty_df, "old")
    assert [row[1:] for row in store.compact().table("loads").collect()] == [(0, False)]
    assert store.read().isEmpty()
    with pytest.raises(ValueError, match="would hide"):
        store.merge(empty_df.withColumn("Load", lit(1)), "new")


def test_compaction_after_every_merge_bounds_load_count_and_write_amplification():
    rng = random.Random(6)
    load_sizes = {"history": 10**9}
    merged_rows = 0
    rewritten_rows = 0
    for day in range(1000):
        load_sizes[f"merge {day}"] = rng.randint(500, 1500)
        merged_rows += load_sizes[f"merge {day}"]
        if loads_to_compact := select_loads_to_compact(load_sizes):
            load_sizes[f"compaction {day}"] = sum(map(load_sizes.pop, loads_to_compact))
            rewritten_rows += load_sizes[f"compaction {day}"]
        assert len(load_sizes) <= 12 and not select_loads_to_compact(load_sizes)
    assert "history" in load_sizes
    assert rewritten_rows < math.log2(1000) * merged_rows


def test_late_reviews_across_input_splits_produce_one_feature_file_per_month(
    spark, odd_dir, tmp_path, output
):
    load(spark, odd_dir, "reviews").repartition(6).write.parquet(f"{tmp_path}/reviews")
    files = (
        build_review_features(spark, f"{tmp_path}/reviews", output)
        .table("reviews")
        .inputFiles()
    )
    assert len(files) == len({Path(file).parent for file in files}) > 1


def test_skewed_partition_is_written_as_multiple_files_and_small_partition_as_one(
    spark, output
):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "sha2(string(id), 256) AS text", "int(id % 1000 = 0) AS is_rare"
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000_000}
    ):
        PartitionedOutput(df, ["is_rare"]).write(output)
    hot_file_count, rare_file_count = (
        len(list(Path(output, f"is_rare={value}").glob("*.parquet")))
        for value in (0, 1)
    )
    assert hot_file_count >= 3 and rare_file_count == 1
