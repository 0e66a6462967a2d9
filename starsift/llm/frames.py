"""DataFrame helpers for the corpus operators, implemented with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from starsift.functions.expressions import column, quoted
from starsift.runtime import (
    MAX_BROADCAST_BYTES,
    checkpoint_with_metric,
    get_parallelism,
)

# At most this many keys are salted, so any key beyond the limit holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 128
# Smaller partitions do not justify the overhead of a separate task.
ROWS_PER_TASK = 10_000


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and coalesce it to a partition count suited to its row count."""
    return coalesce_by_row_count(*checkpoint_with_metric(df))


def coalesce_by_row_count(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most `max_rows` rows to limit task overhead, but not below the default parallelism."""
    return df.coalesce(
        max(max_rows // ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism)
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null key that sorts by id, nulls last, and distinguishes null or duplicate ids by content hash."""
    row_id = column(id_column)
    content_hash = xxhash64(*(xxhash64(column(name)) for name in content_columns))
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        content_hash.alias("content"),
    )


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a `row` struct so that their names cannot collide with `extra_columns`."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_row(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `result_columns`, overwriting columns with the same names."""
    row = col("row")
    for name, value in (result_columns or {}).items():
        row = row.withField(quoted(name), value)
    return df.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if it is referenced repeatedly or in nested lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting hot keys to spread their rows across tasks.

    `key` must be short and non-null. `sizes` holds the `count` of `fact_df` rows for every frequent key and is computed
    if omitted. Only the `MAX_HOT_KEYS` most frequent keys are broadcast. Each row's salt is derived from its `salt`
    column and its input partition id, which separates identical rows and is stable across task retries.
    """
    sizes = fact_df.groupBy(key).count() if sizes is None else sizes
    num_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(get_parallelism(fact_df.sparkSession))
    )
    top_keys_df = (
        sizes.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(top_keys_df.select(key, num_salts.alias("_ways")))
    salt_hash = xxhash64(salt or key, spark_partition_id())
    salted_df = fact_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(salt_hash, expr("coalesce(_ways, 1)"))
    )
    replicated_df = dim_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", expr("explode(sequence(0L, coalesce(_ways, 1) - 1))")
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [key, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows of `df` that cannot match the checkpointed `keys_df`, so that a later join does not shuffle them.

    Uses a broadcast semi-join on the key hashes. If their measured size exceeds the limit, `df` is returned unfiltered.
    """
    if 16 * keys_df.count() > MAX_BROADCAST_BYTES.of(df):
        return df
    key_hashes_df = broadcast(keys_df.select(xxhash64(key).alias("_wanted")))
    return df.join(key_hashes_df, xxhash64(key) == col("_wanted"), "left_semi")


def with_offsets(
    df: DataFrame,
    output_column: str,
    weight: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    order_bits: int,
) -> DataFrame:
    """Add `output_column`, the cumulative `weight` of the preceding rows in each group (an exclusive prefix sum).

    The first `order_by` column must be uniformly distributed over the integers below `2 ** order_bits`. Its leading
    bits split each group into ranges that are summed in parallel, so no task sorts a whole group.
    """
    range_bits = (16 * get_parallelism(df.sparkSession)).bit_length()
    leading_bits = shiftright(order_by[0], max(order_bits - range_bits, 0))
    bucketed_df = df.withColumn(
        "_range", struct(*group_by, leading_bits.alias("_number"))
    )

    def sum_preceding(
        value: Column, partition_columns: Sequence[str], order_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    range_totals_df = bucketed_df.groupBy("_range").agg(F.sum(weight).alias("_weight"))
    range_offset = sum_preceding(
        col("_weight"), [f"_range.{name}" for name in group_by], ["_range._number"]
    )
    joined_df = bucketed_df.join(
        range_totals_df.select("_range", range_offset.alias("_start")), "_range"
    )
    return joined_df.withColumn(
        output_column, col("_start") + sum_preceding(weight, ["_range"], order_by)
    ).drop("_range", "_start")
