"""Distributed list ranking: prefix sums over a linked list stored as one row per item.

The list is contracted level by level. Items are partitioned into blocks of bounded size, and each sublist that lies
within a block becomes a single item at the next level. From the second level on, an item is partitioned by the smaller
hash of its two links. Both ends of a link land in the same block whenever its hash is the smallest of three consecutive
links, so each shuffle shrinks the list by a third or more regardless of its layout, and the total work is linear.
The levels are then expanded in reverse, adding each sublist's prefix sums to the local sums of its items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, pmod, struct, xxhash64

from starsift.runtime import checkpoint_with_metric

ITEMS_PER_BLOCK = 32_768


def compute_prefix_sums(
    links: DataFrame,
    weights: Sequence[str],
    num_items: int,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the exclusive prefix sum of each `weights` column for every `item`. A weight of 1 yields the item's rank.

    `links` has about `num_items` rows, with long columns `item`, `next` (null at the tail), the weights, and `hint`.
    Items with the same hint start in the same block, which saves levels if they are adjacent. Hints must not be skewed.
    """
    columns = [
        "item",
        "head",
        "next",
        *weights,
        *(f"{weight}_total" for weight in weights),
    ]
    schema = ", ".join(f"{name} long" for name in columns)
    num_blocks = max(
        math.ceil(num_items / block_items),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    levels, block_hash = [], xxhash64("hint")
    while num_blocks:
        grouped = links.select(
            "item", "next", *weights, pmod(block_hash, lit(num_blocks)).alias("block")
        ).groupBy("block")
        contracted = grouped.applyInArrow(
            lambda block: pa.table(_contract_block(block, weights), names=columns),
            schema,
        )
        level, remaining_links = checkpoint_with_metric(contracted, count("next"))
        levels.append(level)
        links = level.filter("item = head").selectExpr(
            "item", "next", *(f"{name}_total AS {name}" for name in weights)
        )
        block_hash = least(
            *(xxhash64(lit(len(levels)), endpoint) for endpoint in ("item", "next"))
        )
        num_blocks = math.ceil(remaining_links / block_items)

    sums = levels.pop().select("item", *weights)
    for level in reversed(levels):
        joined = level.join(
            sums.select(col("item").alias("head"), struct(*weights).alias("start")),
            "head",
        )
        sums = joined.selectExpr(
            "item", *(f"start.{weight} + {weight} AS {weight}" for weight in weights)
        )
    return sums


def _contract_block(block: pa.Table, weight_columns: Sequence[str]) -> list:
    """Return each item with its sublist head and local prefix sums, plus the sublist's successor and totals for heads."""
    weights = np.column_stack([block[name].to_numpy() for name in weight_columns])
    indices = np.arange(len(block))
    successors = pc.index_in(block["next"], block["item"]).fill_null(-1).to_numpy()
    non_tails = indices[successors >= 0]
    tails = indices[successors < 0]
    heads = indices.copy()
    sums = np.zeros_like(weights)
    heads[successors[non_tails]], sums[successors[non_tails]] = (
        non_tails,
        weights[non_tails],
    )
    while not np.array_equal(heads, new_heads := heads[heads]):
        heads, sums = new_heads, sums + sums[heads]

    tail_by_head = indices.copy()
    totals = np.zeros_like(weights)
    tail_by_head[heads[tails]], totals[heads[tails]] = (
        tails,
        sums[tails] + weights[tails],
    )
    next_items = block["next"].take(pa.array(tail_by_head, mask=heads != indices))
    return [block["item"], block["item"].take(heads), next_items, *sums.T, *totals.T]
