"""Self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

1. Exact duplicates are collapsed, and a MinHash signature is computed for each distinct text.
2. LSH banding generates candidates: texts whose signatures match in a band share a bucket.
3. Candidate signatures are compared incrementally. A pair is pruned as soon as the posterior probability that it
   reaches the threshold falls below the tolerance. No text has been shuffled up to this point.
4. A single join with the corpus fetches the texts of the remaining pairs, which are then verified exactly.
5. Verified pairs (links) are counted and grouped into clusters by connected components.

Steps 3 and 4 run in tiles (pairs of blocks), so a large group of near-duplicates is spread over many tasks and pairs
are never materialized as rows. When link counts are not needed, such a group is first connected using a number of
tiles linear in its size, and pairs within the resulting cluster are skipped.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from starsift.functions.expressions import column
from starsift.llm.arrays import (
    RaggedArray,
    distinct,
    lengths_to_offsets,
    iter_text_chunks,
)
from starsift.llm.components import find_component_roots, union_edges
from starsift.llm.frames import (
    pack_row,
    row_key,
    salted_join,
    prefilter_by_keys,
    stored,
    unpack_row,
)
from starsift.llm.hashing import shingle_hashes
from starsift.llm.minhash import BayesianPruner, SimilaritySettings
from starsift.llm.tiles import map_tiles, pairs
from starsift.operators.columns import union_all
from starsift.runtime import get_parallelism

# Approximate maximum number of texts per block. A text counts once per `_TEXT_BYTES` bytes, rounded up.
TEXTS_PER_BLOCK = 1024
_TEXT_BYTES = 4096
# Lower bound on the block size when a large group is split into smaller blocks to spread it over all tasks.
_TEXTS_PER_SMALL_BLOCK = 64
# When link counts are not needed, pairs are verified in small batches so that already connected pairs can be skipped.
_PAIRS_BETWEEN_MERGES = 2048
# For buckets with more blocks than this, pre-clustering the texts is cheaper than comparing all pairs.
_LARGE_BUCKET_BLOCKS = 2
# Sentinel `known_class` for a text with no known link yet.
_UNKNOWN_CLASS = 0
# Columns required by the pruning step.
_TILE_COLUMNS = ("key", "count", "block", "known_class", "signature")


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = TEXTS_PER_BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, its cluster as `class_id`, and the number of other similar rows as `links`.

    A cluster is a connected component of the similarity graph, identified by its smallest id. The full text is split
    on whitespace and compared in lowercase. A text shorter than a shingle forms a single shingle, so it only matches
    texts with the same words; null, empty and blank texts all match each other. The threshold is inclusive.
    Duplicate rows are treated like any other duplicate, null ids sort last, other columns are ignored, and empty
    input returns an empty result.
    """
    members = _assign_clusters(
        _select_keyed_texts(docs, id_column, text_column),
        similarity,
        block_texts,
        count_links=True,
    )
    return members.selectExpr("key.id AS doc_id", "leader.id AS class_id", "links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = TEXTS_PER_BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row per `cluster_by_jaccard` cluster, choosing one with the smallest id.

    Line deduplication removes the very content that makes near-duplicates similar, so `originals` can supply the
    documents from before that step. If a document's lines are a subset of those of the only original with its id, both
    versions are compared, and the document is dropped if either shares a cluster with an earlier document.
    """
    rows = _select_keyed_texts(docs, id_column, text_column)
    versions = (
        [rows]
        if originals is None
        else [
            rows,
            _get_original_texts(
                rows, _select_keyed_texts(originals, id_column, text_column)
            ),
        ]
    )
    versioned = (
        df.withColumn("key", col("key").withField("version", lit(i)))
        for i, df in enumerate(versions)
    )
    members = _assign_clusters(
        union_all(versioned), similarity, block_texts, count_links=False
    )
    doc_key, leader_key = (
        col(name).dropFields("version") for name in ("key", "leader")
    )
    duplicate_keys = (
        members.filter(doc_key != leader_key).select(doc_key.alias("key")).distinct()
    )
    distinct_rows = pack_row(docs, key=row_key(id_column, text_column)).dropDuplicates(
        ["key"]
    )
    return unpack_row(distinct_rows.join(duplicate_keys, "key", "left_anti"))


def _get_original_texts(rows: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `key` and original `text` of each row that had lines removed. No other text is shuffled."""
    hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    versions = originals.groupBy("key.id").agg(
        F.min("key.content").alias("only"), F.max("key.content").alias("last")
    )
    hashed_rows = rows.select("key", "key.id", hashes.alias("lines")).distinct()
    changed = stored(
        hashed_rows.join(versions.filter("only = last"), "id").filter(
            "key.content != only"
        )
    )
    texts = prefilter_by_keys(
        originals.select("key.id", "text"), changed, "id"
    ).dropDuplicates(["id"])
    return stored(
        texts.join(changed, "id")
        .filter(F.size(array_except("lines", hashes)) == 0)
        .select("key", "text")
    )


def _assign_clusters(
    rows: DataFrame, similarity: SimilaritySettings, block_texts: int, count_links: bool
) -> DataFrame:
    """Return each row's `key`, the smallest key in its cluster as `leader`, and its number of `links`.

    Without `count_links`, `links` may be an undercount, since only enough links to form the clusters are needed.
    """
    row_digests, texts = _compute_signatures(rows, similarity)
    candidates = _with_shared_buckets(texts, similarity).withColumn(
        "known_class", lit(_UNKNOWN_CLASS).cast("long")
    )
    skewed = candidates.filter(
        array_max("buckets.members") > _LARGE_BUCKET_BLOCKS * block_texts
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            rows, stored(_prune_candidates(tiles, similarity)), similarity, count_links
        )

    if count_links or skewed.isEmpty():
        entries = _explode_buckets(candidates, block_texts).withColumns(
            {"core_size": lit(0), "in_core": lit(False)}
        )
        linked = _with_cluster_roots(
            find_links(_build_bucket_tiles(entries, block_texts))
        )
    else:
        known = stored(
            _with_cluster_roots(find_links(_build_tree_tiles(skewed, block_texts)))
        )
        entries = _with_bucket_cores(
            _explode_buckets(_with_known_classes(candidates, known), block_texts),
            block_texts,
        )
        new_links = find_links(_build_bucket_tiles(entries, block_texts))
        linked = _with_cluster_roots(
            new_links.unionByName(known.withColumnRenamed("leader", "root"))
        )
    clusters = texts.join(linked, "key", "left").selectExpr(
        "digest",
        "coalesce(leader, key) AS leader",
        "coalesce(links, 0) + count - 1 AS links",
    )
    members = salted_join(
        row_digests,
        clusters.filter("links > 0"),
        "digest",
        "left",
        sizes=texts,
        salt="key",
    )
    return members.selectExpr(
        "key", "coalesce(leader, key) AS leader", "coalesce(links, 0) AS links"
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column), coalesce(column(text_column), lit(""))
    ).toDF("key", "text")


def _compute_signatures(
    rows: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `digest`, and each digest's smallest `key`, row `count` and `signature`."""
    digest = substring(unhex(sha2("text", 256)), 1, 16)
    hashed = stored(
        rows.select(
            "key",
            digest.alias("digest"),
            _minhash_signature(similarity).alias("signature"),
        )
    )
    texts = hashed.groupBy("digest").agg(
        F.min("key").alias("key"),
        count("*").alias("count"),
        first("signature").alias("signature"),
    )
    return hashed.drop("signature"), stored(texts)


def _minhash_signature(similarity: SimilaritySettings) -> Column:
    """Build a struct of the `text` column's MinHash `values` and its `weight` for block sizing."""

    @arrow_udf("binary")
    def min_hashes(texts: pa.Array) -> pa.Array:
        shingles = (
            shingle_hashes(chunk, similarity.shingle_words)
            for chunk in iter_text_chunks(texts)
        )
        return pa.array(
            [
                row.tobytes()
                for chunk in shingles
                for row in similarity.signatures(chunk)
            ],
            pa.binary(),
        )

    weight = expr(f"octet_length(text) DIV {_TEXT_BYTES} + 1")
    return struct(min_hashes("text").alias("values"), weight.alias("weight"))


def _with_shared_buckets(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Keep texts that share an LSH bucket, adding those `buckets` and the smallest tag in them as `anchor`."""
    tagged = texts.withColumn("tag", xxhash64("digest"))
    band_width = similarity.band_values
    bucket = xxhash64(
        "band", substring("signature.values", col("band") * band_width + 1, band_width)
    )
    banded = tagged.withColumn(
        "band", expr(f"explode(sequence(0, {similarity.bands - 1}))")
    )
    entries = banded.select("tag", bucket.alias("bucket"), "band")
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("count"), F.min("tag").alias("smallest")
    )
    shared_buckets = stored(bucket_stats.filter("count > 1"))
    memberships = salted_join(
        entries, shared_buckets, "bucket", sizes=shared_buckets, salt="tag"
    ).groupBy("tag")
    buckets = collect_list(
        struct("bucket", "band", col("count").alias("members"))
    ).alias("buckets")
    return stored(
        tagged.join(memberships.agg(buckets, F.min("smallest").alias("anchor")), "tag")
    )


def _assign_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Add `block`. Near-duplicates usually share an anchor, so a small group fits in one block and is fetched once."""
    blocks_for_two_tiles_per_task = 2 * math.isqrt(
        get_parallelism(candidates.sparkSession)
    )
    num_blocks = greatest(
        ceil(F.sum("signature.weight") / block_texts),
        least(
            ceil(count("*") / _TEXTS_PER_SMALL_BLOCK),
            lit(blocks_for_two_tiles_per_task),
        ),
    )
    anchors = stored(
        candidates.groupBy("anchor").agg(
            count("*").alias("count"), num_blocks.alias("blocks")
        )
    )
    joined = salted_join(
        candidates, anchors.drop("count"), "anchor", sizes=anchors, salt="tag"
    )
    return joined.withColumn("block", xxhash64("anchor", pmod("tag", "blocks")))


def _with_known_classes(candidates: DataFrame, known_clusters: DataFrame) -> DataFrame:
    """Populate `known_class`. Unclustered texts get separate blocks, which confines them to a few tiles."""
    is_known = col("leader").isNotNull()
    known_class = when(is_known, xxhash64("leader")).otherwise(_UNKNOWN_CLASS)
    joined = candidates.join(known_clusters.select("key", "leader"), "key", "left")
    labeled = joined.withColumns(
        {"known_class": known_class, "anchor": xxhash64("anchor", is_known)}
    )
    return stored(labeled.drop("leader"))


def _explode_buckets(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Return one row per text and shared `bucket`."""
    return _assign_blocks(candidates, block_texts).select(
        *_TILE_COLUMNS, inline("buckets")
    )


def _with_bucket_cores(entries: DataFrame, block_texts: int) -> DataFrame:
    """Add `core_size` and `in_core`, where the core of a multi-block bucket is its largest known cluster."""
    is_large = col("members") > block_texts
    cluster_sizes = entries.filter(is_large).groupBy("bucket", "known_class").count()
    largest = F.max(
        when(col("known_class") != _UNKNOWN_CLASS, struct("count", "known_class"))
    )
    cores = stored(
        cluster_sizes.groupBy("bucket").agg(
            largest.alias("core"), F.sum("count").alias("count")
        )
    )
    large_entries = salted_join(
        entries.filter(is_large), cores.drop("count"), "bucket", sizes=cores, salt="key"
    )
    core_cols = {
        "core_size": expr("coalesce(core.count, 0)"),
        "in_core": expr("known_class <=> core.known_class"),
    }
    return large_entries.unionByName(
        entries.filter(~is_large), allowMissingColumns=True
    ).withColumns(core_cols)


def _build_bucket_tiles(entries: DataFrame, block_texts: int) -> DataFrame:
    """Split each bucket into parts and tile all pairs of parts except core-core pairs. Core parts are numbered last."""
    outer_parts, core_parts = (
        ceil(expr(size) / block_texts) for size in ("members - core_size", "core_size")
    )
    part = when(col("in_core"), outer_parts + pmod("block", core_parts)).otherwise(
        pmod("block", outer_parts)
    )
    num_partners = when(col("in_core"), outer_parts).otherwise(outer_parts + core_parts)
    paired = entries.filter(num_partners > 0).withColumn(
        "other_part", explode(sequence(lit(0), num_partners - 1))
    )
    part_id = xxhash64("bucket", part)
    partner_id = xxhash64("bucket", "other_part")
    return paired.select(
        *_TILE_COLUMNS, "band", part_id.alias("own"), partner_id.alias("other")
    )


def _build_tree_tiles(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Arrange each anchor's blocks in a binary tree and pair each block with itself, its parent and its children."""
    nodes = _assign_blocks(candidates, block_texts).withColumn(
        "place", pmod("tag", "blocks")
    )
    neighbors = expr(
        "explode(array_distinct(array(place, (place - 1) DIV 2, 2 * place + 1, 2 * place + 2)))"
    )
    paired = nodes.withColumn("relative", neighbors).filter("relative < blocks")
    return paired.selectExpr(
        *_TILE_COLUMNS,
        "0 AS band",
        "block AS own",
        "xxhash64(anchor, relative) AS other",
    )


def _prune_candidates(tiles: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each text that still has a candidate pair after pruning, with the paired texts' blocks as `partners`."""
    schema = tiles.select(
        "key", "count", "block", array("block").alias("partners")
    ).schema
    flattened = tiles.withColumn("signature", col("signature.values"))
    pruned = map_tiles(
        flattened, partial(_prune, similarity=similarity), schema, "signature"
    )
    partners = array_distinct(flatten(collect_list("partners")))
    return (
        pruned.groupBy("key")
        .agg(F.max("count"), F.max("block"), partners)
        .toDF(*pruned.columns)
    )


def _verify_candidates(
    rows: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    count_links: bool,
) -> DataFrame:
    """Return a row per linked text and tile, with its `links` to rows with other texts and its tile-local `root`."""
    texts = (
        prefilter_by_keys(rows, candidates, "key")
        .dropDuplicates(["key"])
        .join(candidates, "key")
    )
    tiles = texts.selectExpr(
        "key", "count", "text", "block AS own", "explode(partners) AS other"
    )
    schema = tiles.selectExpr("key", "key AS root", "count AS links").schema
    return map_tiles(
        tiles,
        partial(_verify_tiles, similarity=similarity, count_links=count_links),
        schema,
        "text",
    )


def _with_cluster_roots(tile_links: DataFrame) -> DataFrame:
    """Resolve each key's `leader`. Tiles are already merged locally, so only roots of cross-tile clusters are joined."""
    linked = stored(
        tile_links.groupBy("key").agg(
            F.sum("links").alias("links"), collect_set("root").alias("roots")
        )
    )
    nodes = linked.withColumn("node", array_min("roots"))
    edges = nodes.select(
        explode("roots").alias("high"), col("node").alias("low")
    ).filter("high != low")
    joined = salted_join(
        nodes.drop("roots"), find_component_roots(edges), "node", "left"
    )
    return joined.select("key", "links", coalesce("root", "node").alias("leader"))


def _prune(tiles: pa.RecordBatch, similarity: SimilaritySettings) -> pa.RecordBatch:
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint8
    ).reshape(len(tiles), -1)
    band_keys = signatures.reshape(len(tiles), similarity.bands, -1) @ 257 ** np.arange(
        similarity.band_values
    )
    bands = tiles["band"].to_numpy()
    pruner = BayesianPruner(similarity)
    blocks, block_indices = np.unique(tiles["block"].to_numpy(), return_inverse=True)
    clusters = tiles["known_class"].to_numpy()
    encoded_pairs = []
    has_known_clusters = (clusters != _UNKNOWN_CLASS).any()
    for left, right in pairs(tiles):
        if has_known_clusters:
            unconnected = (clusters[left] != clusters[right]) | (
                clusters[left] == _UNKNOWN_CLASS
            )
            left, right = left[unconnected], right[unconnected]
        # Evaluate each pair only in its first matching band.
        for band, keys in enumerate(band_keys.T[: bands.max()]):
            unseen = (bands[left] <= band) | (keys[left] != keys[right])
            left, right = left[unseen], right[unseen]
        left, right = pruner.survivors(signatures, left, right)
        encoded_pairs += [
            distinct(src * len(blocks) + block_indices[dst])
            for src, dst in ((left, right), (right, left))
        ]
    rows, partners = np.divmod(distinct(np.concatenate(encoded_pairs)), len(blocks))
    rows, counts = np.unique(rows, return_counts=True)
    partners = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), blocks[partners]
    )
    return (
        tiles.select(["key", "count", "block"])
        .take(rows)
        .append_column("partners", partners)
    )


def _verify_tiles(
    tiles: pa.RecordBatch, similarity: SimilaritySettings, count_links: bool
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity. Recomputing the pairs is cheaper than shuffling them."""
    shingles = [
        shingle_hashes(chunk, similarity.shingle_words)
        for chunk in iter_text_chunks(tiles["text"])
    ]
    signatures = np.vstack([similarity.signatures(chunk) for chunk in shingles])
    shingle_sets = _ShingleSets(
        [distinct(row) for chunk in shingles for row in chunk.rows()]
    )
    row_counts = tiles["count"].to_numpy()
    pruner = BayesianPruner(similarity)
    links = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for left, right in (
        pairs(tiles) if count_links else pairs(tiles, _PAIRS_BETWEEN_MERGES)
    ):
        needs_check = count_links | (roots[left] != roots[right])
        left, right = pruner.survivors(
            signatures, left[needs_check], right[needs_check]
        )
        is_similar = shingle_sets.jaccard(left, right) >= similarity.threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(links, left, row_counts[right])
        np.add.at(links, right, row_counts[left])
        union_edges(roots, left, right)
    result = pa.record_batch(
        {"key": tiles["key"], "root": tiles["key"].take(roots), "links": links}
    )
    return result.filter(links > 0)


class _ShingleSets:
    """Shingle sets, dictionary-encoded so that a membership test is an array lookup."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        encoded = pc.dictionary_encode(pa.array(np.concatenate(sets)))
        self._sets = RaggedArray(
            lengths_to_offsets(self._sizes), encoded.indices.to_numpy().astype(np.intp)
        ).rows()
        self._marked = np.zeros(len(encoded.dictionary), np.int32)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair. Consecutive pairs with the same left set reuse its mask."""
        overlap = np.zeros(len(left), np.int64)
        for start, end in pairwise(
            np.flatnonzero(np.diff(left, prepend=-1, append=-1))
        ):
            left_set, right_ids = self._sets[left[start]], right[start:end]
            self._marked[left_set] = 1
            hits = self._marked[
                np.concatenate(
                    [self._sets[right_id] for right_id in right_ids.tolist()]
                )
            ]
            overlap[start:end] = np.add.reduceat(
                hits, lengths_to_offsets(self._sizes[right_ids])[:-1], dtype=np.int32
            )
            self._marked[left_set] = 0
        return overlap / (self._sizes[left] + self._sizes[right] - overlap)
