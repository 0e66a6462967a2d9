"""Random splits, folds, samples and rebalancing with exact sizes.

Randomness comes from a seeded hash of each row's unique key, so results are deterministic regardless
of input order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from starsift.functions.expressions import column, double, flag
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import running_totals
from starsift.runtime import get_parallelism

SEED = 42
FOLDS = 5
TRAIN, TEST, UNSEEN = "train", "test", "unseen"
# Each fraction applies to the rows remaining after the preceding splits.
THREE_WAY_SPLIT = {UNSEEN: 0.15, TEST: 0.25}

_BUCKETS_PER_PARTITION = 16
_COPIES_PER_BATCH = 1_000
_REBALANCE_COLUMNS = ("class_rows", "oversample_copies", "undersample_kept")


def shuffled(
    frame: DataFrame, keys: Sequence[str], strata: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Randomly order the rows of each stratum, adding a 0-based `_position`, `class_rows` and `_class_start`.

    The hash is uniform, so its leading bits split even the largest stratum into balanced buckets. Rows are
    numbered within their bucket and offset by the row count of the preceding buckets.
    `_class_start` is the row count of all preceding strata. Different salts give independent orderings.
    """
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    bucket = struct(
        struct(lit(0), *map(column, strata)).alias("stratum"),
        shiftright("_draw", 64 - bucket_bits),
    )
    bucketed = frame.withColumn("_draw", _draw(keys, seed, salt)).withColumn(
        "_bucket", bucket
    )

    bucket_sizes = running_totals(
        bucketed.groupBy("_bucket").agg(count("*").alias("n")), [], ["_bucket"], ["n"]
    )
    offsets = bucket_sizes.selectExpr(
        "_bucket",
        "n_upto - n AS _bucket_start",
        "min(n_upto - n) OVER (PARTITION BY _bucket.stratum) AS _class_start",
        "sum(n) OVER (PARTITION BY _bucket.stratum) AS class_rows",
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("_bucket").orderBy("_draw", *map(column, keys))
        )
        - 1
    )
    indexed = bucketed.drop("class_rows").join(offsets, "_bucket")
    indexed = indexed.withColumn(
        "_position", expr("_bucket_start - _class_start") + index_in_bucket
    )
    return indexed.drop("_draw", "_bucket", "_bucket_start")


def stratified_split(
    frame: DataFrame,
    keys: Sequence[str],
    label: str,
    parts: Mapping[str, float] = THREE_WAY_SPLIT,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, assigning each split its fraction of every class to the nearest row; the rest goes to train."""
    if not all(0 < fraction < 1 for fraction in parts.values()):
        raise ValueError(
            f"Split shares must lie strictly between 0 and 1: {dict(parts)}"
        )
    cutoff_sql, cases = "0", []
    for name, fraction in parts.items():
        cutoff_sql = f"({cutoff_sql} + floor((class_rows - {cutoff_sql}) * {double(fraction)} + 0.5D))"
        cases.append(when(expr(f"_position < {cutoff_sql}"), name))
    indexed = shuffled(frame, keys, [label], seed, "split")
    return indexed.withColumn("split", coalesce(*cases, lit(TRAIN))).drop(
        "_position", "_class_start"
    )


def part(frame: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the given split."""
    return frame.filter(col("split") == split_name)


def stratified_folds(
    frame: DataFrame,
    keys: Sequence[str],
    label: str,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based `fold`. Round-robin assignment continues across classes, so overall fold sizes are balanced too."""
    indexed = shuffled(frame, keys, [label], seed, "folds")
    fold = expr(f"int((_class_start + _position) % {folds}) + 1")
    return indexed.withColumn("fold", fold).drop("_position", "_class_start")


def assign_group_folds(
    frame: DataFrame, group_col: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` by uniformly hashing `group_col`, so that all rows of a group share a fold."""
    return frame.withColumn(
        "fold", pmod(_draw([group_col], seed, "folds"), lit(folds)).cast("int") + 1
    )


def validate_disjoint_splits(frame: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ValueError` if any key occurs in more than one split."""
    in_multiple_splits = expr("min(hash(split)) != max(hash(split)) AS _mixed")
    overlap_count = (
        frame.groupBy(*map(column, keys))
        .agg(in_multiple_splits)
        .filter("_mixed")
        .count()
    )
    if overlap_count:
        raise ValueError(
            f"{overlap_count} keys ({', '.join(keys)}) occur in more than one split."
        )


def sample_rows(frame: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample the `size` rows with the lowest hashes, adding `sample_no` (in key order) and the `eligible_rows` count.

    Rows with high hashes are pre-filtered during the scan, so that the final top-k sees a few times
    `size` rows rather than `size` from every task. With the margin below, the probability that
    fewer than `size` rows pass the filter is under 1e-200.
    """
    row_count = frame.count()
    prefilter_fraction = (2 * size + 1_000) / max(row_count, 1)
    hashed = frame.withColumn("_draw", _draw([key], seed, "sample"))
    if prefilter_fraction < 1:
        hashed = hashed.filter(col("_draw") < int((2 * prefilter_fraction - 1) * 2**63))
    return (
        hashed.orderBy("_draw", column(key))
        .limit(size)
        .select(
            row_number().over(Window.orderBy(column(key))).alias("sample_no"),
            lit(row_count).cast("bigint").alias("eligible_rows"),
            *map(column, frame.columns),
        )
    )


def rebalance_plan(
    frame: DataFrame, keys: Sequence[str], label: str, seed: int = SEED
) -> DataFrame:
    """Add `oversample_copies` and `undersample_kept`, which resample each class to the largest or smallest class size.

    Only the keys are randomly ordered, to find two cutoffs per class: the last row that gets an extra copy
    and the last row that is kept. Full rows are compared against these cutoffs and never shuffled.
    """
    class_sizes = frame.groupBy(column(label)).agg(count("*").alias("_rows"))
    min_size, max_size = (
        size or 0 for size in class_sizes.agg(F.min("_rows"), F.max("_rows")).first()
    )
    sort_key = struct(_draw(keys, seed, "rebalance"), *map(column, keys))
    is_last_extra, is_last_kept = (
        expr(f"_position + 1 = {n}") for n in (f"{max_size}L % class_rows", min_size)
    )

    indexed = shuffled(frame.select(*keys, label), keys, [label], seed, "rebalance")
    cutoffs = (
        indexed.filter(is_last_extra | is_last_kept)
        .groupBy(label, "class_rows")
        .agg(
            F.max(when(is_last_extra, sort_key)).alias("_last_extra"),
            F.max(when(is_last_kept, sort_key)).alias("_last_kept"),
        )
    )
    plan_columns = {
        "oversample_copies": expr(f"{max_size}L div class_rows")
        + flag(sort_key <= col("_last_extra")),
        "undersample_kept": sort_key <= col("_last_kept"),
    }
    return (
        join_lookup(frame.drop("class_rows"), cutoffs, [label])
        .withColumns(plan_columns)
        .drop("_last_extra", "_last_kept")
    )


def oversampled(plan: DataFrame) -> DataFrame:
    """Replicate each row of a `rebalance_plan` `oversample_copies` times, numbering the copies in `copy_no`.

    A row of a tiny class can need millions of copies. To avoid skew, batches after the first are
    repartitioned across all tasks before they are exploded.
    """
    batch_size = _COPIES_PER_BATCH
    first_batches = plan.withColumn("_first", expr("1L"))
    later_batches = (
        plan.filter(f"oversample_copies > {batch_size}")
        .withColumn(
            "_first",
            expr(
                f"explode(sequence({batch_size + 1}L, oversample_copies, {batch_size}L))"
            ),
        )
        .repartition(get_parallelism(plan.sparkSession))
    )
    copy_no = expr(
        f"explode(sequence(_first, least(_first + {batch_size - 1}, oversample_copies)))"
    )
    return (
        first_batches.unionByName(later_batches)
        .withColumn("copy_no", copy_no)
        .drop("_first", *_REBALANCE_COLUMNS)
    )


def undersampled(plan: DataFrame) -> DataFrame:
    """Return the rows of a `rebalance_plan` that are kept by undersampling."""
    return plan.filter("undersample_kept").drop(*_REBALANCE_COLUMNS)


def _draw(keys: Sequence[str], seed: int, salt: str) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), *map(column, keys))
