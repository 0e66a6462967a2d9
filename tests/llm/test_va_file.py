import math

import numpy as np
import pytest

from starsift.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from starsift.llm.va_file import VaFile, VaIndex, quantize_vectors
from starsift.runtime import create_local_df
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_same_rows, data_dir


def make_vectors_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return quantize_vectors(df.selectExpr("*", "1 AS vector", "2 AS scaled"), 64)


def brute_force_top_k(rows, query_ids, k):
    vectors = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}
    neighbours = []
    for query_id in query_ids:
        scores = {
            i: sum(map(math.prod, zip(vectors[query_id], vectors[i])))
            for i in vectors
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


@pytest.mark.parametrize(("bits", "shard_rows"), [(1, 70), (5, 1000), (8, 3)])
def test_search_matches_brute_force_with_many_ties(spark, bits, shard_rows):
    embeddings = np.random.default_rng(13).normal(0, 0.3, (300, 12))
    embeddings[::3] = embeddings[0]
    embeddings[[7, 50]] *= 1e7
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    result_df = VaIndex(vectors_df, bits, shard_rows).search(
        vectors_df.filter("vec_id % 10 = 0"), 8, block_components=200
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, range(0, 300, 10), 8
    )


def test_ignores_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [0.5, -0.01]), (2, [0.25]), (3, []), (4, [-1.0, 2.0, 3.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [1.0, -math.inf]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    actual = VaIndex(vectors_df).search(vectors_df, 20).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(valid_rows, [1, 2, 3, 4], 20)


def test_high_dimensional_vectors_are_indexed_without_truncation_or_padding(spark):
    rng = np.random.default_rng(3)
    rows = [*enumerate(rng.normal(size=(200, 4)).tolist())]
    rows += [
        (200, rng.normal(size=5000).tolist()),
        (201, rng.normal(size=3000).tolist()),
    ]
    vectors_df = make_vectors_df(spark, rows)
    index = VaIndex(vectors_df)
    assert sum(len(va_file.vectors) for va_file in index.files.collect()) == 8 * sum(
        len(vector) for _, vector in rows
    )
    actual = index.search(vectors_df.filter("vec_id >= 199"), 201).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(rows, [199, 200, 201], 201)


def test_large_magnitude_vectors_score_exactly_and_int64_overflow_raises(spark):
    rows = [
        (1, [1 / 64, 1 / 64]),
        (2, [4e16]),
        (3, [8e16]),
        (4, [8e16, 1 / 64]),
        (5, [-1.4e17]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    index = VaIndex(vectors_df)
    assert sorted(
        index.search(vectors_df.filter("vec_id = 1"), 4).collect()
    ) == brute_force_top_k(rows, [1], 4)
    assert index.search(
        vectors_df.filter("vec_id = 5"), 1
    ).collect() == brute_force_top_k(rows, [5], 1)
    with pytest.raises(Exception, match="score of 2 and . does not fit"):
        index.search(vectors_df.filter("vec_id = 2"), 1).collect()
    with pytest.raises(Exception, match="component 1.0E30 times 64 does not fit"):
        make_vectors_df(spark, [(1, [1e30])]).collect()


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_search_returns_no_rows_for_empty_inputs_or_self_match(spark, indexed, asked):
    index = VaIndex(make_vectors_df(spark, [(1, [1.0])] * indexed))
    assert index.search(make_vectors_df(spark, [(1, [1.0])] * asked), 3).count() == 0


def test_cell_distance_bounds_hold_and_prune_most_vectors(spark):
    rows = list(
        enumerate(np.random.default_rng(14).normal(0, 0.2, (3000, 32)).tolist())
    )
    va_file = VaFile.load(VaIndex(make_vectors_df(spark, rows)).files.toArrow())
    assert np.all(
        np.linalg.norm(va_file.vectors - va_file.centres, axis=1) <= va_file.radii
    )
    candidates, bounds = va_file.scan(va_file.ids[:1], va_file.vectors[:1], 10)
    assert 10 <= len(candidates.values) < 600
    assert np.all(np.diff(bounds) >= 0)
    assert np.all(bounds <= -va_file.vectors[candidates.values] @ va_file.vectors[0])


def test_nearest_vectors_match_reference_sql_on_sample_data(spark):
    data_path = data_dir("sf0.01")
    assert_same_rows(
        nearest_vectors(spark, data_path),
        run_duckdb_query(NEAREST_VECTORS_SQL, data_path, "embeddings"),
    )
