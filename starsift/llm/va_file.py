"""Exact top-k inner product search with vector-approximation files (VA-files).

Vectors are hash-partitioned into shards. A shard's VA-file stores each vector with its grid cell and its distance from
the cell's centre. A search first scans the cells to compute lower and upper bounds on every distance (the negated
inner product), using one single-precision matrix product. It then evaluates exact vectors in lower-bound order until
no remaining candidate can beat the k-th result. Queries are broadcast in blocks of bounded size, so the shards are not
shuffled during a search. See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    size,
    transform,
    when,
    xxhash64,
)

from starsift.functions.expressions import column
from starsift.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from starsift.operators.columns import union_all
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import checkpoint, checkpoint_with_metric, get_parallelism

# Number of vector components per broadcast block of queries (32 MB).
COMPONENTS_PER_BLOCK = 1 << 22

_FILE_SCHEMA = "shard int, ids array<long>, centres array<float>, cells binary, radii array<float>, vectors binary"
_HIT_SCHEMA = "query_id long, vec_id long, score long"
_QUERIES_PER_SCAN = 64
# During a search, overflowing scores are clipped to plus or minus this value. Clipped scores are never returned.
_OVERFLOW_SENTINEL = 2**63 - 2
_DISTANCE_SENTINEL = np.iinfo(np.int64).max


def quantize_vectors(
    df: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantized to floor(scale * x) so that scores are exact.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other columns are ignored.
    Values are not clamped: a component that does not fit in 64 bits raises an error.
    """

    def quantize(x: Column) -> Column:
        overflow_error = raise_error(
            format_string(f"The component %s times {scale} does not fit in 64 bits.", x)
        )
        return when(F.abs(x * scale) < 2.0**63, floor(x * scale)).otherwise(
            overflow_error
        )

    vector = column(vector_column).cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole predicate null, so both are filtered out.
    valid_df = df.filter(
        column(id_column).isNotNull() & forall(vector, lambda x: F.abs(x) < math.inf)
    )
    return valid_df.select(
        column(id_column).cast("long").alias("vec_id"),
        transform(vector, quantize).alias("vector"),
    )


class VaIndex:
    """A VA-file index over the output of `quantize_vectors`, with `2 ** bits` cells per dimension.

    Rows are deduplicated, and missing components are treated as zeros. Each shard buckets its vectors by length, with
    one file per power of two, so padding at most doubles a vector's size regardless of the longest vector.
    """

    def __init__(self, vectors: DataFrame, bits: int = 5, shard_rows: int = 8192):
        if not 1 <= bits <= 8:
            raise ValueError("A cell number has from 1 to 8 bits.")
        sharded_df, self.shards = _assign_shards(vectors, "shard", lit(1), shard_rows)
        num_partitions = min(self.shards, get_parallelism(vectors.sparkSession))
        by_shard = sharded_df.repartitionById(num_partitions, "shard").groupBy("shard")
        self.files = checkpoint(
            by_shard.applyInArrow(
                lambda table: _build_va_files(table, bits), _FILE_SCHEMA
            )
        )

    def search(
        self, queries: DataFrame, k: int, block_components: int = COMPONENTS_PER_BLOCK
    ) -> DataFrame:
        """Return up to `k` highest-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

        Ties go to the smaller `vec_id`, and a query never matches its own id. Queries with the same id share one
        ranking. The result is empty if either input is. A result score that does not fit in 64 bits raises an error.
        """

        def select_top_k(hits: DataFrame) -> DataFrame:
            return top_k_per_group(
                hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
            )

        query_blocks, num_blocks = _assign_shards(
            queries, "block", size("vector") + 1, block_components
        )
        block_results = []
        for block in range(num_blocks):
            broadcast_queries = queries.sparkSession.sparkContext.broadcast(
                query_blocks.filter(col("block") == block).toArrow()
            )
            block_results.append(
                checkpoint(
                    select_top_k(
                        self.files.mapInArrow(
                            partial(_search_files, broadcast_queries, k), _HIT_SCHEMA
                        )
                    )
                )
            )
            broadcast_queries.unpersist()
        ranked_df = (
            block_results[0]
            if num_blocks == 1
            else select_top_k(union_all(block_results).drop("rank"))
        )
        overflow_message = format_string(
            "The score of %d and %d does not fit in 64 bits.", "query_id", "vec_id"
        )
        score = when(F.abs("score") < _OVERFLOW_SENTINEL, col("score")).otherwise(
            raise_error(overflow_message)
        )
        return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))


class VaFile(NamedTuple):
    """An in-memory VA-file, sorted by id. `radii` bounds each vector's distance from its cell centre in `centres`."""

    ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    vectors: np.ndarray

    @classmethod
    def load(cls, record: pa.Table | pa.RecordBatch) -> VaFile:
        ids, centres, radii = (
            record[name][0].values.to_numpy() for name in ("ids", "centres", "radii")
        )
        cells = np.frombuffer(record["cells"][0].as_buffer(), np.uint8).reshape(
            len(ids), -1
        )
        vectors = np.frombuffer(record["vectors"][0].as_buffer(), np.int64).reshape(
            cells.shape
        )
        return cls(
            ids,
            np.take_along_axis(centres.reshape(-1, cells.shape[1]), cells, 0),
            radii,
            vectors,
        )

    def scan(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each query's top-k candidate rows and their ascending lower bounds, using only the approximations.

        Projected onto a unit vector, a vector differs from its cell's centre by at most its radius.
        """
        norms = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1)
        approx_distances = (queries / -norms[:, None]).astype(
            np.float32
        ) @ self.centres.T
        starts, ends = (
            np.searchsorted(self.ids, query_ids, side) for side in ("left", "right")
        )
        approx_distances[
            np.repeat(np.arange(len(queries)), ends - starts),
            concat_ranges(starts, ends - starts),
        ] = np.inf
        upper = approx_distances + self.radii
        kth = min(k, len(self.ids)) - 1
        upper.partition(kth, axis=1)
        lower = np.subtract(approx_distances, self.radii, out=approx_distances)
        flat_indices = np.flatnonzero(
            lower <= np.minimum(upper[:, [kth]], np.finfo(np.float32).max)
        )
        query_idx, row_idx = np.divmod(flat_indices, len(self.ids))
        bounds = lower[query_idx, row_idx] * norms[query_idx]
        order = np.lexsort((bounds, query_idx))
        return (
            RaggedArray(
                lengths_to_offsets(np.bincount(query_idx, minlength=len(queries))),
                row_idx[order],
            ),
            bounds[order],
        )

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return each query's exact top `k`, scoring candidates `k` at a time until none can improve the result."""
        candidates, bounds = self.scan(query_ids, queries, k)
        cursor = candidates.offsets[:-1].copy()
        end = candidates.offsets[1:]
        best_distances = np.full((len(queries), k), _DISTANCE_SENTINEL)
        best_rows = np.zeros((len(queries), k), np.intp)
        pending = np.flatnonzero(cursor < end)
        while len(pending):
            positions = cursor[pending, None] + np.arange(k)
            rows = candidates.values.take(positions, mode="clip")
            exact_distances = -_inner_products(queries[pending], self.vectors[rows])
            distances = np.hstack(
                [
                    best_distances[pending],
                    np.where(
                        positions < end[pending, None],
                        exact_distances,
                        _DISTANCE_SENTINEL,
                    ),
                ]
            )
            rows = np.hstack([best_rows[pending], rows])
            top_k_indices = np.lexsort((rows, distances))[:, :k]
            best_distances[pending] = np.take_along_axis(distances, top_k_indices, 1)
            best_rows[pending] = np.take_along_axis(rows, top_k_indices, 1)
            cursor += k
            pending = pending[cursor[pending] < end[pending]]
            pending = pending[bounds[cursor[pending]] <= best_distances[pending, -1]]
        query_idx, rank_idx = np.nonzero(best_distances != _DISTANCE_SENTINEL)
        vec_ids = self.ids[best_rows[query_idx, rank_idx]]
        scores = -best_distances[query_idx, rank_idx]
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
        )


def _assign_shards(
    vectors: DataFrame, shard_column: str, row_size: Column, target_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate rows and hash them into shards of about `target_size`. Return the rows and the shard count."""
    deduped_df, total_size = checkpoint_with_metric(
        vectors.select("vec_id", "vector").distinct(), F.sum(row_size)
    )
    num_shards = max(math.ceil(total_size / target_size), 1)
    return (
        deduped_df.withColumn(
            shard_column,
            pmod(xxhash64("vec_id", "vector"), lit(num_shards)).cast("int"),
        ),
        num_shards,
    )


def _build_va_files(table: pa.Table, bits: int) -> pa.Table:
    _, exponents = np.frexp(pc.list_value_length(table["vector"]).to_numpy())
    return pa.concat_tables(
        _build_va_file(table.filter(exponents == exponent), bits)
        for exponent in np.unique(exponents)
    )


def _build_va_file(table: pa.Table, bits: int) -> pa.Table:
    """Build one VA-file, splitting each dimension into roughly equal-frequency cells centred on their medians."""
    table = table.sort_by("vec_id")
    width = max(pc.max(pc.list_value_length(table["vector"])).as_py(), 1)
    vectors = _to_padded_matrix(table["vector"].combine_chunks(), width)
    quantiles = np.sort(vectors, axis=0)[
        np.arange(2 << bits) * len(vectors) >> bits + 1
    ]
    boundaries = quantiles[::2]
    centres = quantiles[1::2].astype(np.float32)
    cells = np.stack(
        [
            np.searchsorted(*dimension, side="right") - 1
            for dimension in zip(boundaries.T, vectors.T)
        ],
        axis=1,
    )
    approximations = np.take_along_axis(centres, cells, 0).astype(float)
    radii, norms = (
        np.linalg.norm(matrix, axis=1)
        for matrix in (vectors - approximations, approximations)
    )
    # Widen the radii so that rounding errors in the single-precision scan cannot prune a true result.
    radii += (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps) * (radii + norms)
    return pa.table(
        {
            "shard": table["shard"][:1],
            "ids": [table["vec_id"].to_numpy()],
            "centres": [centres.ravel()],
            "cells": [cells.astype(np.uint8).tobytes()],
            "radii": [radii.astype(np.float32)],
            "vectors": [vectors.tobytes()],
        }
    )


def _search_files(
    asked: Broadcast, k: int, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids = asked.value["vec_id"].to_numpy()
    queries = asked.value["vector"].combine_chunks()
    for va_file in (
        VaFile.load(batch[row : row + 1])
        for batch in files
        for row in range(len(batch))
    ):
        width = va_file.vectors.shape[1]
        for query_slice in (
            slice(start, start + _QUERIES_PER_SCAN)
            for start in range(0, len(queries), _QUERIES_PER_SCAN)
        ):
            yield from va_file.nearest(
                query_ids[query_slice],
                _to_padded_matrix(queries[query_slice], width),
                k,
            ).to_batches()


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute each query's inner products with its candidates, falling back to Python ints if int64 might overflow."""
    if (
        np.abs(queries).sum(axis=1, dtype=float).max()
        * max(vectors.max(), -vectors.min())
        < _OVERFLOW_SENTINEL / 2
    ):
        return np.einsum("qd,qcd->qc", queries, vectors)
    products = (queries[:, None].astype(object) * vectors).sum(axis=2)
    return products.clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL).astype(np.int64)


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors into a matrix with `width` columns.

    Truncating a query is safe because components beyond a file's width would only be multiplied by zeros.
    """
    lengths = np.minimum(vectors.value_lengths().to_numpy(), width)
    components = vectors.values.take(
        concat_ranges(vectors.offsets.to_numpy()[:-1], lengths)
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = components.to_numpy()
    return matrix
