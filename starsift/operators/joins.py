"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from starsift.functions.expressions import column, quoted
from starsift.runtime import MAX_BROADCAST_BYTES, checkpoint_with_metric

# Keys with at least this fraction of the rows are salted; there are at most 1 / HOT_KEY_SHARE of them.
HOT_KEY_SHARE = 0.001
_FIELD_OVERHEAD_BYTES = 16


class LookupTable:
    """A table with one row per key, checkpointed and sized once and then joined to large DataFrames.

    It is broadcast if it fits the broadcast limit. Otherwise both sides are shuffled, with hot keys
    salted across all partitions. Joins are null-safe. Hot keys are detected by scanning the large
    DataFrame, unless `frequency_rank_col` names a column of the table that ranks keys, most frequent first.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        frequency_rank_col: str | None = None,
    ):
        row_size_sql = " + ".join(map(_field_size_sql, table.schema))
        self.table, size_bytes = checkpoint_with_metric(
            table, expr(f"sum({row_size_sql})")
        )
        self.keys = list(keys)
        self.is_small = size_bytes <= MAX_BROADCAST_BYTES.of(table)
        self._commonest_first = frequency_rank_col

    def attach(self, facts: DataFrame) -> DataFrame:
        """Left join this table to `facts` on the key columns, matched by name."""
        return (
            self.attach_as(facts, {"_match": self.keys})
            .select("*", "_match.*")
            .drop("_match")
        )

    def attach_as(
        self, facts: DataFrame, lookups: Mapping[str, Sequence[Column | str]]
    ) -> DataFrame:
        """Add a struct column per lookup with the matching row's non-key columns, or null if there is no match.

        `lookups` maps each output column name to its join key expressions.
        """
        key_types = [self.table.schema[key].dataType for key in self.keys]
        key_aliases = [f"_key_{position}" for position in range(len(self.keys))]
        value_struct = struct(
            *(column(name) for name in self.table.columns if name not in self.keys)
        )
        joined = facts
        for name, key_exprs in lookups.items():
            keys = [
                column(key_expr).cast(dtype)
                for key_expr, dtype in zip(key_exprs, key_types, strict=True)
            ]
            lookup = self.table.select(*map(column, self.keys), value_struct).toDF(
                *key_aliases, name
            )
            condition = [
                key.eqNullSafe(col(alias)) for key, alias in zip(keys, key_aliases)
            ]
            if self.is_small:
                lookup = broadcast(lookup)
            else:
                joined, lookup = _salt_hot_keys(
                    joined, keys, lookup, key_aliases, self._hot_hashes(facts, keys)
                )
                condition.append(expr("_salt = _copy"))
            joined = joined.join(lookup, condition, "left").drop(
                *key_aliases, "_salt", "_copy"
            )
        return joined

    def _hot_hashes(self, facts: DataFrame, keys: Sequence[Column]) -> list[int]:
        if self._commonest_first is None:
            return find_hot_key_hashes(facts, keys)
        top_keys = self.table.orderBy(self._commonest_first).limit(
            round(1 / HOT_KEY_SHARE)
        )
        return [
            key_hash
            for (key_hash,) in top_keys.select(
                xxhash64(*map(column, self.keys))
            ).collect()
        ]


def join_lookup(facts: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a table that has one row per key; see `LookupTable`."""
    return LookupTable(table, keys).attach(facts)


def find_hot_key_hashes(facts: DataFrame, keys: Sequence[Column]) -> list[int]:
    """Return the hashes of all hot keys using a fixed-size sketch. The result may include false positives."""
    return (
        facts.select(xxhash64(*keys).alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )


def _salt_hot_keys(
    facts: DataFrame,
    keys: Sequence[Column],
    lookup: DataFrame,
    key_aliases: Sequence[str],
    hot_hashes: list[int],
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys by input partition ID, which also spreads identical rows, and replicate their lookup rows per salt."""
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = (
        f"_hash IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    facts = facts.withColumn("_hash", xxhash64(*keys))
    lookup = lookup.withColumn("_hash", xxhash64(*key_aliases))
    return (
        facts.withColumn(
            "_salt", expr(f"if({is_hot}, spark_partition_id() % {num_salts}, 0)")
        ).drop("_hash"),
        lookup.withColumn(
            "_copy", expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
        ).drop("_hash"),
    )


def _field_size_sql(field: StructField) -> str:
    name, dtype = quoted(field.name), field.dataType
    if isinstance(dtype, StringType):
        payload_size = f"octet_length({name})"
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_size = f"8 * array_size({name})"
    elif isinstance(dtype, AtomicType):
        payload_size = "0"
    else:
        payload_size = f"octet_length(to_json({name}))"
    return f"coalesce({payload_size}, 0) + {_FIELD_OVERHEAD_BYTES}L"
