"""Add lag and lead values over a global key order in a single shuffle, using only built-in functions.

Rows are range-partitioned, one range per task, on bounds taken from a small sample of the keys. One row of each key
around a bound is replicated to the adjacent range as a ghost row, so that no neighbour is missed. A hot key is sampled
as several bounds and is salted across their ranges. The result does not depend on the choice of bounds.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    get,
    lag,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.functions.expressions import constant
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import create_local_df, get_parallelism

_SAMPLES_PER_RANGE = 32


def with_neighbours(
    df: DataFrame,
    value: Column,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `own`, `previous` and `next`: `value` for the current row and for the next smaller and next larger `key`.

    Keys must not be null. The order wraps around, so the largest key precedes the smallest and a single key is its own
    neighbour. Among rows with the same key, the one with the smallest `rank` supplies the value. Put row-level work
    that is too expensive to run twice in `preprocess`, which runs before the shuffle but after ghost rows are selected.
    `value` should use only built-in functions, because Spark would shuffle again after a Python UDF.
    """
    spark = df.sparkSession
    keys = df.select("key")
    key_type = df.schema["key"].dataType.simpleString()
    bounds = _sample_range_bounds(keys, get_parallelism(spark))
    first_range, last_range = (
        _range_index(bounds, key_type, inclusive) for inclusive in (False, True)
    )
    range_stats = (
        keys.groupBy(first_range + last_range).agg(F.min("key"), F.max("key")).collect()
    )
    boundary_keys = sorted({key for _, *min_max in range_stats for key in min_max})
    assignments = broadcast(
        create_local_df(
            spark,
            _assign_boundary_keys(boundary_keys, bounds),
            f"key {key_type}, _range int, _lap int",
        )
    )
    boundary_rows = preprocess(df.join(assignments, "key", "left_semi"))
    ghost_rows = top_k_per_group(boundary_rows, ["key"], ["rank"], 1, "_is_guest").join(
        assignments, "key"
    )

    salt = pmod(xxhash64("rank", spark_partition_id()), last_range - first_range + 1)
    range_columns = {
        "_range": (first_range + salt).cast("int"),
        "_lap": lit(0),
        "_is_guest": lit(0),
    }
    primary_rows = preprocess(df).withColumns(range_columns)
    partitioned = (
        primary_rows.unionByName(ghost_rows)
        .repartitionById(len(bounds) + 1, "_range")
        .withColumn("own", value)
    )

    window = Window.partitionBy("_range").orderBy("_lap", "key", "rank")
    sort_key = struct("_lap", "key")
    flagged = partitioned.withColumn(
        "_lends", ~sort_key.eqNullSafe(lag(sort_key).over(window))
    )

    def neighbour_value(function: str, offset: int) -> Column:
        window_spec = "PARTITION BY _range ORDER BY _lap, key, rank"
        return expr(
            f"{function}(if(_lends, own, NULL), {offset}) IGNORE NULLS OVER ({window_spec})"
        )

    previous = when(col("_lends"), neighbour_value("lag", 1)).otherwise(
        neighbour_value("lag", 2)
    )
    result = flagged.withColumns(
        {"previous": previous, "next": neighbour_value("lead", 1)}
    )
    return result.filter("_is_guest = 0").drop("_range", "_lap", "_is_guest", "_lends")


def _sample_range_bounds(keys: DataFrame, num_ranges: int) -> list:
    """Return sorted bounds for ranges of roughly equal size. Their number scales with tasks, not with rows."""
    count = keys.count()
    sample = sorted(
        key
        for (key,) in keys.sample(
            min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(count, 1)), 0
        ).collect()
    )
    return [
        sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample
    ]


def _assign_boundary_keys(boundary_keys: list, bounds: list) -> set[tuple]:
    """Return (key, range, wraparound count) per ghost row: each range's end keys and the nearest keys outside it."""
    index_by_key = {key: index for index, key in enumerate(boundary_keys)}
    bound_indices = (
        [0, *(index_by_key[bound] for bound in bounds), len(boundary_keys) - 1]
        if boundary_keys
        else []
    )
    return {
        (
            boundary_keys[index % len(boundary_keys)],
            range_id,
            index // len(boundary_keys),
        )
        for range_id, (low, high) in enumerate(pairwise(bound_indices))
        for index in (low - 1, low, high, high + 1)
    }


def _range_index(bounds: list, key_type: str, inclusive: bool) -> Column:
    """Binary-search for the number of bounds less than `key`, or less than or equal to it if `inclusive`."""
    bounds_array = constant(bounds, f"array<{key_type}>")
    key = col("key")

    def advance(index: Column, step: Column) -> Column:
        bound = get(bounds_array, index + step - 1)
        return when(bound <= key if inclusive else bound < key, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]),
        lit(0),
        advance,
    )
