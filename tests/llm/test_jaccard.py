import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.hashing import shingle_hashes
from starsift.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from starsift.llm.minhash import BayesianPruner, SimilaritySettings
from starsift.llm.queries import near_duplicate_classes
from starsift.llm.tiles import map_tiles
from tests.llm.corpus import (
    jaccard,
    generate_text,
    shingles,
    read_table_rows,
    make_texts_df,
    words,
)
from tests.support import data_dir


def brute_force_clusters(rows, threshold=0.8):
    """Compare all pairs and return a Counter of each row's (doc ID, cluster ID, number of similar rows)."""
    shingle_sets = [shingles(text) for _, text in rows]
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (
            not shingle_sets[left].isdisjoint(shingle_sets[right])
            and jaccard(shingle_sets[left], shingle_sets[right]) >= threshold
        ):
            degrees.update([left, right])
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_ids = [
        min(
            (rows[member][0] for member in cluster),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        for cluster in clusters
    ]
    return Counter((row[0], cluster_ids[i], degrees[i]) for i, row in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    """Return synthetic exact and near-duplicates of various kinds, mixed with unrelated texts."""
    rng = random.Random(5)

    def apply_random_edits(original, num_edits):
        edited_words = list(original)
        for i in rng.sample(range(len(original)), num_edits):
            edited_words[i] = f"edit{rng.random()}"
        return " ".join(edited_words)

    base_words = words(rng, 150)
    window_words = words(rng, 400)
    long_words = words(rng, 60_000)
    passage = generate_text(rng, 80)
    unique_words = [f"word{i}" for i in range(14)]
    texts = [
        *(apply_random_edits(base_words, rng.randint(0, 4)) for _ in range(90)),
        *(" ".join(window_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{passage} {generate_text(rng, 25)}" for _ in range(30)),
        *(generate_text(rng, 60) for _ in range(30)),
        apply_random_edits(long_words, 0),
        apply_random_edits(long_words, 300),
        " ".join(long_words[:30_000] + words(rng, 30_000)),
        # Ten, eight and six shingles: the similarity of the first two is exactly at the threshold.
        *(" ".join(unique_words[:count]) for count in (14, 12, 10)),
        *(None, "", " \n", "two words", "TWO\twords", "two other words"),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (8, generate_text(rng, 30)),
        (None, texts[9]),
        (None, generate_text(rng, 30)),
    ]


@pytest.mark.parametrize(
    ("threshold", "block_texts"), [(0.8, 1024), (0.8, 6), (0.6, 20)]
)
def test_clusters_and_degrees_match_brute_force(spark, rows, threshold, block_texts):
    actual = cluster_by_jaccard(
        make_texts_df(spark, rows), SimilaritySettings(threshold), block_texts
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows, threshold)


@pytest.mark.parametrize(("threshold", "block_texts"), [(0.8, 4), (0.6, 12)])
def test_connecting_large_buckets_first_matches_brute_force_clusters(
    spark, rows, threshold, block_texts
):
    indexed_rows = list(enumerate(text for _, text in rows))
    deduped_rows = drop_near_duplicates(
        make_texts_df(spark, indexed_rows), SimilaritySettings(threshold), block_texts
    ).collect()
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force_clusters(indexed_rows, threshold)
    }
    assert sorted(row.doc_id for row in deduped_rows) == sorted(cluster_ids)


def test_large_bucket_replicates_each_text_to_few_tiles(spark, monkeypatch):
    member_counts = []

    def map_tiles_spy(members_df, *args):
        member_counts.append(members_df.count())
        return map_tiles(members_df, *args)

    monkeypatch.setattr("starsift.llm.jaccard.map_tiles", map_tiles_spy)
    original = generate_text(random.Random(8), 300)
    num_docs = 2000
    near_duplicates = [
        (doc_id, f"{original} edit{doc_id}") for doc_id in range(num_docs)
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_texts_df(spark, near_duplicates), block_texts=20
        ).collect()
    ] == [0]
    # An all-pairs comparison would replicate each text to 100 tiles in every band.
    assert sum(member_counts) < 8 * num_docs


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = random.Random(6)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (3, first),
        (1, first + " more"),
        (2, second),
        (2, second),
        (None, second),
        (None, third),
        (5, None),
    ]
    docs_df = make_texts_df(spark, rows).selectExpr(
        "map(1, 2) AS key", "text", "doc_id", "'kept' AS row"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter([rows[1], rows[2], rows[5], rows[6]])
    assert (
        Counter(
            (row.doc_id, row.text)
            for row in deduped_df.filter("row = 'kept'").collect()
        )
        == expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(make_texts_df(spark, [])).count() == 0


def test_sample_document_clusters_match_brute_force(spark):
    sample_dir = data_dir("sf0.01")
    expected = brute_force_clusters(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    assert (
        Counter(map(tuple, near_duplicate_classes(spark, sample_dir).collect()))
        == expected
    )


def test_posterior_matches_numerical_integration():
    grid = np.linspace(0, 1, 200_001)
    match_prob = 1 / 256 + grid * 255 / 256
    for num_matches in (0, 12, 20, 26, 32):
        likelihood = match_prob**num_matches * (1 - match_prob) ** (32 - num_matches)
        expected = likelihood[grid >= 0.8].sum() / likelihood.sum()
        assert SimilaritySettings().posterior(32)[num_matches] == pytest.approx(
            expected, rel=2e-3
        )


@pytest.mark.parametrize(("shared_words", "survivors"), [(54, 0), (93, 300)])
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    shared_words, survivors
):
    rng = random.Random(7)
    prefixes = [generate_text(rng, shared_words) for _ in range(300)]
    texts = pa.array(
        [
            f"{prefix} {generate_text(rng, 104 - shared_words)}"
            for prefix in prefixes * 2
        ],
        pa.large_string(),
    )
    signatures = SimilaritySettings().signatures(shingle_hashes(texts, 5))
    left, _ = BayesianPruner(SimilaritySettings()).survivors(
        signatures, np.arange(300), np.arange(300, 600)
    )
    assert len(left) == survivors


def test_uses_original_text_only_for_documents_trimmed_from_it(spark):
    shared_text = generate_text(random.Random(3), 200)
    docs = [
        (1, shared_text),
        (2, "left over"),
        (3, "another text under the same id"),
        (4, "twice"),
        (None, "no id"),
    ]
    originals = [
        (1, shared_text),
        (2, f"left over\n{shared_text}"),
        (3, shared_text),
        (None, f"no id\n{shared_text}"),
    ]
    originals += [
        (4, f"twice\n{shared_text}"),
        (4, "twice"),
        (5, shared_text),
        originals[1],
    ]
    deduped_df = drop_near_duplicates(
        make_texts_df(spark, docs), originals=make_texts_df(spark, originals)
    )
    assert {row.doc_id for row in deduped_df.collect()} == {1, 3, 4, None}
