"""Tests for the primitives that distribute large or skewed groups across tasks."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from starsift.ml.batches import sum_batches
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import (
    with_row_index,
    running_totals,
    top_k_per_group,
    totals_in_many_groups,
)
from starsift.runtime import MAX_TASK_ROWS, make_scratch_path, get_checkpoint_dir
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_physical_plan,
    settings,
)

FIXED_PARTITIONS_CONF = {"spark.sql.adaptive.enabled": False}


def compute_max_task_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share a hot key and a tenth have a null key."""
    return spark.range(6_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 997) END AS key",
        "id",
        "id % 7 AS weight",
    )


@pytest.mark.parametrize("totals", [running_totals, totals_in_many_groups])
@pytest.mark.parametrize("task_rows", [50, 4_000, 1_000_000])
def test_running_totals_match_window_aggregation(spark, skewed, task_rows, totals):
    expected_df = skewed.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY key ORDER BY id) AS weight_upto",
        "sum(weight) OVER (PARTITION BY key) AS weight_total",
    )
    with settings(spark, {MAX_TASK_ROWS.key: task_rows}):
        assert_same_rows(totals(skewed, ["key"], ["id"], ["weight"]), expected_df)


def test_grouped_totals_range_partition_only_oversized_groups(
    spark, skewed, stored_plans
):
    with settings(spark, LARGE_SCALE_CONF | FIXED_PARTITIONS_CONF):
        small_groups_df = totals_in_many_groups(
            skewed.filter("key != 'hot'"), ["key"], ["id"], ["weight"]
        )
        assert get_physical_plan(small_groups_df).count("Exchange") == 1
        assert "rangepartitioning" not in "".join(stored_plans)
        assert (
            compute_max_task_share(
                totals_in_many_groups(skewed, ["key"], ["id"], ["weight"])
            )
            < 0.3
        )


def test_running_totals_distribute_single_large_group_across_tasks(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF | FIXED_PARTITIONS_CONF):
        ranked_df = with_row_index(skewed, ["id"], "rank")
        assert compute_max_task_share(ranked_df) < 0.3
        assert ranked_df.filter("rank != id").isEmpty()


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF], ids=["broadcast", "salted"])
def test_lookup_join_matches_null_safe_left_join(spark, skewed, limits):
    lookup_df = skewed.filter("NOT key <=> '5'").groupBy("key").count()
    expected_df = skewed.join(
        lookup_df.toDF("other", "count"), expr("key <=> other"), "left"
    ).drop("other")
    with settings(spark, limits):
        joined_df = join_lookup(skewed, lookup_df, ["key"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (not limits)
        assert_same_rows(joined_df, expected_df)


def test_lookup_join_distributes_duplicate_hot_key_rows_across_tasks(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF | FIXED_PARTITIONS_CONF):
        assert (
            compute_max_task_share(
                join_lookup(
                    skewed.select("key"), skewed.groupBy("key").count(), ["key"]
                )
            )
            < 0.3
        )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    top_df = top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("Exchange")[1]
    assert [
        row.id for row in top_df.filter("key = 'hot'").orderBy("_rank").collect()
    ] == [5_998, 5_996]


@pytest.mark.parametrize("merge_bytes", [1, 1 << 20], ids=["tree", "flat"])
def test_batches_are_summed_exactly_once(skewed, merge_bytes):
    def accumulate(batch, acc):
        acc += np.bincount(batch["weight"].to_numpy(), minlength=7)

    assert sum_batches(skewed, 7, accumulate, merge_bytes).tolist() == [858] + [857] * 6


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_scratch_path(spark, "job")
    second_path = make_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
