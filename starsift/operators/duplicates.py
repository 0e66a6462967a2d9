"""Duplicate detection and deduplication. Values are compared exactly, and comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from starsift.functions.expressions import column
from starsift.operators.columns import with_placeholder_rows
from starsift.operators.joins import LookupTable
from starsift.runtime import checkpoint

# Maximum size, in 64-bit words, of the broadcast Bloom filter of duplicate keys. False positives only add shuffled rows.
FILTER_WORDS = 2**20


def duplicate_summary(
    frame: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count duplicate rows, excluding first occurrences, for each named set of columns.

    All sets share one scan, and each row is shuffled as a 32-byte digest instead of in full.
    """
    digests = frame.select(
        *(_digest(columns).alias(basis) for basis, columns in column_sets.items())
    )
    digest_counts = (
        digests.unpivot([], list(column_sets), "basis", "digest")
        .groupBy("basis", "digest")
        .count()
    )
    basis_counts = (
        with_placeholder_rows(digest_counts, "basis", list(column_sets))
        .groupBy("basis")
        .agg(
            expr("coalesce(sum(count), 0) AS row_count"),
            expr("count(digest) AS distinct_count"),
        )
    )
    return basis_counts.selectExpr(
        "*",
        "row_count - distinct_count AS duplicate_count",
        "try_divide(100 * (row_count - distinct_count), row_count) AS duplicate_pct",
    )


def find_duplicate_rows(frame: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate key, adding `occurrences` and a flag for the most frequent non-null key.

    Keys are counted and stored as digests. The original values are compared only to break a tie for most frequent.
    """
    key_col = column(key)
    hashed = frame.withColumn("_digest", _digest([key]))
    counts = hashed.groupBy("_digest").agg(
        count("*").alias("occurrences"), count(key_col).alias("_filled")
    )
    duplicate_keys = LookupTable(counts.filter("occurrences > 1"), ["_digest"])
    duplicates = duplicate_keys.attach(hashed).filter("occurrences > 1")
    top_keys = (
        duplicate_keys.table.filter("_filled > 0").orderBy(desc("occurrences")).head(2)
    )
    if len(top_keys) == 2 and top_keys[0].occurrences == top_keys[1].occurrences:
        top_keys = (
            duplicates.filter(col("_filled") == top_keys[0].occurrences)
            .orderBy(key_col)
            .select("_digest")
            .head(1)
        )
    is_most_frequent = (
        col("_digest") == lit(top_keys[0]["_digest"]) if top_keys else lit(False)
    )
    return duplicates.withColumn("is_most_repeated", is_most_frequent).drop(
        "_digest", "_filled"
    )


def deduplicate_by_key(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest `order` for each key, adding the key's original row count as `copies`.

    Key hashes are counted first, and the duplicates populate a single-hash Bloom filter. Rows that miss the filter
    are unique and skip the shuffle. Only the remaining candidates are shuffled and compared on their actual keys.
    """
    key_hash = xxhash64(*map(column, keys))
    word_index = expr(f"pmod(_hash >> 6, {FILTER_WORDS})")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = (
        frame.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    )
    bloom_filter = checkpoint(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    joined = frame.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    unique, candidates = (
        joined.filter(condition).select(*map(column, frame.columns))
        for condition in (~is_candidate, is_candidate)
    )
    return _collapsed(candidates, keys, order).unionByName(
        unique.withColumn("copies", lit(1).cast("long"))
    )


def _collapsed(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate with an aggregate rather than a window, so partial aggregation drops duplicates before the shuffle."""
    non_key_struct = struct(
        *(column(name) for name in frame.columns if name not in keys)
    )
    first_rows = frame.groupBy(*map(column, keys)).agg(
        min_by(non_key_struct, column(order)).alias("_first"),
        count("*").alias("_copies"),
    )
    flattened = first_rows.select("*", "_first.*").select(
        *map(column, frame.columns), "_copies"
    )
    return flattened.drop("copies").withColumnRenamed("_copies", "copies")


def _digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the values as JSON, which distinguishes nulls from empty strings and preserves field boundaries."""
    json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return unhex(sha2(to_json(struct(*map(column, columns)), json_options), 256))
