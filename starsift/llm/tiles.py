"""Run all-pairs comparisons within groups of any size without materialising the pairs as rows.

Each group is split into blocks of bounded size. A tile pairs a block with itself or with another block, so every pair
belongs to exactly one tile. Tiles are distributed across tasks, which generate the pairs locally in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, when, xxhash64
from pyspark.sql.types import StructType

from starsift.llm.arrays import lengths_to_offsets, iter_weighted_slices, concat_ranges
from starsift.runtime import get_parallelism

# A row's side in a tile: the only block of a diagonal tile, or the first or second block of an off-diagonal tile.
_ONLY, _FIRST, _SECOND = range(3)
_BYTES_PER_CHUNK = 2 << 20
_PAIRS_PER_CHUNK = 1 << 17


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
    largest_column: str,
) -> DataFrame:
    """Shuffle each row to the tile of its `own` and `other` blocks, and call `compare` on batches of complete tiles.

    Rows within a tile are sorted by `key`. The byte size of `largest_column` determines how many rows fit in a batch.
    """
    own_block = col("own")
    other_block = col("other")
    tile = xxhash64(least(own_block, other_block), greatest(own_block, other_block))
    side = (
        when(own_block == other_block, _ONLY)
        .when(own_block < other_block, _FIRST)
        .otherwise(_SECOND)
    )
    tiled = members.withColumns({"tile": tile, "side": side}).drop("own", "other")
    ordered = tiled.repartition(
        get_parallelism(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", "key")
    return ordered.mapInArrow(
        lambda batches: map(compare, _rebatch_by_tile(batches, largest_column)), schema
    )


def pairs(
    tiles: pa.RecordBatch, chunk_size: int = _PAIRS_PER_CHUNK
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in complete tiles as left and right row indices. Pairs with the same left row are adjacent."""
    sides = tiles["side"].to_numpy()
    blocks = 3 * _tile_indices(tiles) + sides
    row_indices = np.argsort(blocks, kind="stable")
    sides = sides[row_indices]
    blocks = blocks[row_indices]
    right_starts = np.where(
        sides == _ONLY,
        np.arange(len(row_indices)) + 1,
        np.searchsorted(blocks, blocks, "right"),
    )
    pair_counts = (
        np.searchsorted(blocks, blocks + (sides == _FIRST), "right") - right_starts
    )
    for chunk in iter_weighted_slices(pair_counts, chunk_size):
        yield np.repeat(row_indices[chunk], pair_counts[chunk]), row_indices[
            concat_ranges(right_starts[chunk], pair_counts[chunk])
        ]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], largest_column: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for chunk in iter_weighted_slices(
            pc.binary_length(batch[largest_column]).fill_null(0).to_numpy(),
            _BYTES_PER_CHUNK,
        ):
            rows = pa.concat_batches([*pending, batch[chunk]])
            last_tile_start = int(np.argmax(_tile_indices(rows)))
            if last_tile_start:
                yield rows[:last_tile_start]
            pending = [rows[last_tile_start:]]
    yield from pending


def _tile_indices(batch: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(np.diff(batch["tile"].to_numpy()) != 0)
