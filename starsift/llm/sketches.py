"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the `size` smallest hashes of a text's distinct shingles in sorted order, which form a uniform sample.
Sketches merge losslessly and estimate resemblance, containment and the number of distinct shingles. See Broder,
"On the resemblance and containment of documents" (1997), and Beyer et al., "On synopses for distinct-value
estimation under multiset operations" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.expressions import column
from starsift.llm.arrays import distinct, to_list_array, iter_text_chunks
from starsift.llm.frames import bind_once, unpack_row
from starsift.llm.hashing import NO_WORDS, SHINGLE_WORDS, shingle_hashes
from starsift.operators.ordering import top_k_per_group

HASH_BITS = 48

_HASH_RANGE = 1 << HASH_BITS
_HEX_DIGITS = HASH_BITS // 4


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches. Estimates are exact below `size` shingles; above, error is about `size ** -0.5`.

    Words are split on whitespace and lowercased. A text with fewer than `shingle_words` words is a single shingle.
    Null, empty and blank texts produce the empty sketch, which resembles only itself and is contained in every sketch.
    All methods except `merge_by` return column expressions, so duplicate rows, extra columns and empty input need no
    special handling.
    """

    size: int = 128
    shingle_words: int = SHINGLE_WORDS

    def sketch(self, text: Column | str) -> Column:
        """Sketch a full text of any length. The result depends only on the text, so equal texts get equal sketches."""

        @arrow_udf("array<long>")
        def bottom_k(texts: pa.Array) -> pa.Array:
            return self._sketches(texts)

        return bottom_k(column(text))

    def sketch_pair(self, text: Column | str, neighbour: Column | str) -> Column:
        """Sketch both texts as `own` and `neighbour`. A neighbour matching the previous row's text reuses its sketch."""

        @arrow_udf("struct<own: array<long>, neighbour: array<long>>")
        def bottom_k_pair(texts: pa.Array, neighbours: pa.Array) -> pa.Array:
            text_sketches = self._sketches(texts)
            is_new = np.ones(len(texts), bool)
            is_new[1:] = (
                pc.not_equal(neighbours[1:], texts[:-1])
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
            all_sketches = pa.concat_arrays(
                [text_sketches, self._sketches(neighbours.filter(is_new))]
            )
            neighbour_indices = (
                np.where(is_new, len(texts) + is_new.cumsum(), np.arange(len(texts)))
                - 1
            )
            return pa.StructArray.from_arrays(
                [text_sketches, all_sketches.take(neighbour_indices)],
                ["own", "neighbour"],
            )

        return bottom_k_pair(column(text), column(neighbour))

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of both shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.size)

    def merge_by(
        self, df: DataFrame, by: Sequence[str], sketch_column: str = "sketch"
    ) -> DataFrame:
        """Merge sketches per group, for example chapters into a book or documents into a source.

        Parts that overlap by `shingle_words - 1` words merge into exactly the sketch of the full text. Each task
        contributes at most `size` hashes to a group's final merge, regardless of group size. Null sketches are ignored,
        and a null key forms its own group. Empty input returns no rows.
        """
        group_key = struct(*map(column, by)).alias("row")
        hashes = df.select(
            group_key, explode_outer(column(sketch_column)).alias("hash")
        ).distinct()
        smallest = top_k_per_group(hashes, ["row"], [asc_nulls_last("hash")], self.size)
        merged = smallest.groupBy("row").agg(
            sort_array(collect_list("hash")).alias("merged")
        )
        return unpack_row(merged, {sketch_column: col("merged")})

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets as the fraction of the merged sketch present in both."""
        intersection = array_intersect(left, right)
        return bind_once(
            self.merge(left, right),
            lambda sample: _containment_ratio(sample, intersection),
        )

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of the shingles of `inner` that also occur in `outer`.

        If the `outer` sketch is full, only hashes up to its maximum can be compared. The estimate is null when `inner`
        has no such hashes, which happens when its text is hundreds of times shorter.
        """
        threshold = coalesce(get(outer, self.size - 1), lit(_HASH_RANGE))
        comparable = bind_once(
            threshold, lambda max_hash: F.filter(inner, lambda value: value <= max_hash)
        )
        return bind_once(
            comparable,
            lambda sample: when(
                (F.size(sample) > 0) | (F.size(inner) == 0),
                _containment_ratio(sample, outer),
            ),
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
        estimate = float((self.size - 1) * _HASH_RANGE) / (
            get(sketch, self.size - 1) + 1
        )
        return greatest(estimate, array_size(sketch).cast("double"))

    def _sketches(self, texts: pa.Array) -> pa.ListArray:
        rows = (
            row
            for chunk in iter_text_chunks(texts)
            for row in shingle_hashes(chunk, self.shingle_words).rows()
        )
        smallest = (
            distinct(row[row != NO_WORDS] >> 64 - HASH_BITS)[: self.size]
            for row in rows
        )
        return to_list_array([row.astype(np.int64) for row in smallest])


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string for tables and logs."""
    return lower(
        concat_ws(
            "", transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
        )
    )


def from_hex(fingerprint: Column) -> Column:
    """Decode a hex string produced by `to_hex` into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _containment_ratio(sample: Column, hashes: Column) -> Column:
    num_matches = array_size(array_intersect(sample, hashes))
    return when(F.size(sample) == 0, 1.0).otherwise(num_matches / F.size(sample))
