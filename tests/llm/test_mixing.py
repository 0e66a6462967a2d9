import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starsift.llm.mixing import SourceMix, MixSettings, build_cyclic_weights
from starsift.llm.queries import source_mix
from starsift.runtime import create_local_df
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import LARGE_SCALE_CONF, assert_same_rows, data_dir, settings

MIX_INPUT_SCHEMA = "doc_id long, text string, source string"
SOURCE_WEIGHTS = {
    "large": 1,
    "small": 6,
    "medium": 3,
    None: 2,
    "blank": 4,
    "unwanted": 0,
}
BLOCK_TOKENS = 32


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_capped_targets(sizes, weights):
    """Allocate token targets by weight, capping and redistributing until none exceeds 3x its source's size."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return defaultdict(float, targets | capped_targets)
        capped_targets |= newly_capped


def make_mix(spark, rows, partitions=3):
    docs_df = (
        create_local_df(spark, rows, MIX_INPUT_SCHEMA)
        .repartition(partitions)
        .selectExpr("*", "'x' AS size", "map(1, 2) AS key")
    )
    weights_df = create_local_df(
        spark, SOURCE_WEIGHTS.items(), "source string, weight int"
    )
    return SourceMix(docs_df, weights_df, MixSettings(block_tokens=BLOCK_TOKENS))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    sources = (
        ["large"] * 300
        + ["small"] * 8
        + ["medium"] * 55
        + [None] * 90
        + ["unwanted", "unlisted"] * 5
    )
    generated_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1, None, "large"),
        (-2, " \t", "blank"),
        (None, "a b c", None),
        (-3, generate_text(rng, 700), "large"),
    ]
    return [*generated_rows, *edge_case_rows, generated_rows[0]]


@pytest.fixture(scope="module")
def targets(rows):
    sizes = Counter()
    for _, text, source in set(rows):
        sizes[source] += size(text)
    return compute_capped_targets(sizes, SOURCE_WEIGHTS)


@pytest.fixture(scope="module")
def mix(spark, rows):
    return make_mix(spark, rows)


def test_each_source_meets_its_capped_target_and_samples_documents_evenly(
    mix, rows, targets
):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], size(row[1])) for row in set(rows)
    )
    sampled_tokens = Counter()
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        sampled_tokens[source] == round(targets[source]) for source in sampled_tokens
    )


def test_slots_are_full_blocks_and_every_prefix_approximates_target_proportions(
    mix, targets
):
    slots = defaultdict(list)
    for piece in mix.pieces().orderBy("slot", "offset").collect():
        assert piece.offset == sum(
            prev_piece.length for prev_piece in slots[piece.slot]
        )
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    assert all(
        len({piece.source for piece in pieces}) == 1 for pieces in slots.values()
    )
    partial_block_counts = Counter(
        pieces[0].source
        for pieces in slots.values()
        if sum(piece.length for piece in pieces) != BLOCK_TOKENS
    )
    assert max(partial_block_counts.values()) == 1

    running_counts = Counter()
    for slot, pieces in slots.items():
        running_counts[pieces[0].source] += 1
        for source in SOURCE_WEIGHTS:
            assert (
                abs(
                    running_counts[source]
                    - (slot + 1) * targets[source] / sum(targets.values())
                )
                < 4
            )


def test_schedule_matches_reference_van_der_corput_order(mix, targets):
    sources = sorted(targets, key=lambda source: (source is not None, source))
    block_sources = [
        source
        for source in sources
        for _ in range(math.ceil(round(targets[source]) / BLOCK_TOKENS))
    ]
    num_bits = (len(block_sources) - 1).bit_length()
    block_counts = Counter()
    expected = []
    for i in range(2**num_bits):
        block_index = int(f"{i:0{num_bits}b}"[::-1], 2)
        if block_index < len(block_sources):
            expected.append(
                (
                    len(expected),
                    block_sources[block_index],
                    block_counts[block_sources[block_index]],
                )
            )
            block_counts[block_sources[block_index]] += 1
    assert sorted(map(tuple, mix.schedule().collect())) == expected


def test_whole_documents_are_interleaved_and_approximate_targets(mix, rows, targets):
    documents_df = mix.documents()
    assert documents_df.columns == ["doc_id", "text", "source", "size", "key"]
    actual = documents_df.collect()
    assert {row[:3] for row in actual} <= set(rows)
    assert len({row.source for row in actual[:40]}) == 4
    for source in ("small", "medium", None, "unwanted"):
        assert (
            abs(
                sum(size(row.text) for row in actual if row.source == source)
                - targets[source]
            )
            <= 31
        )


def test_mix_is_independent_of_partitioning_and_query_plan(
    spark, mix, rows, assert_built_in
):
    expected = mix.pieces().toArrow()
    with settings(
        spark,
        LARGE_SCALE_CONF
        | {"spark.starsift.taskRows": 3, "spark.sql.shuffle.partitions": 17},
    ):
        pieces_df = make_mix(spark, rows[::-1], partitions=5).pieces()
        assert_same_rows(pieces_df, expected)
    assert_built_in(pieces_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs_df = create_local_df(spark, rows, MIX_INPUT_SCHEMA)
    usage = (
        SourceMix(docs_df, build_cyclic_weights(docs_df, [5, 2, 1])).usage().collect()
    )
    assert [(row.target, row.taken) for row in usage] == [(0, 0)] * len(rows)


def test_sample_sources_use_cyclic_weights(spark):
    sample_dir = data_dir("sf0.01")
    sizes = Counter()
    sampled_tokens = Counter()
    for row in read_table_rows(sample_dir, "documents"):
        sizes[row["source"]] += size(row["text"])
    expected = compute_capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    for row in source_mix(spark, sample_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(expected[row.source]),
        )
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(expected, abs=0.5)
