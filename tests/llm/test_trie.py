"""All conversations constructed in this module are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from starsift.llm.list_ranking import compute_prefix_sums
from starsift.llm.reports import build_trie_report
from starsift.llm.trie import build_conversation_paths, build_prefix_trie
from starsift.runtime import create_local_df
from tests.llm.corpus import TURN_SCHEMA, read_table_rows
from tests.support import LARGE_SCALE_CONF, data_dir, settings


def group_turns_by_conversation(rows) -> dict:
    """Map each conversation ID to its ordered (role, text) turns."""
    conversations = defaultdict(list)
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        filled_rows, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        conversations[conv_id].append((role, text))
    return conversations


def brute_force_trie_nodes(conversations: dict) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])] |= set(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        stats = (
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        nodes.append((*position, *stats, sha256(terminal_ids.encode()).hexdigest()))
    return sorted(nodes)


def make_conversation_paths(spark, rows, **options):
    turns_df = create_local_df(spark, rows, TURN_SCHEMA).repartition(3)
    return build_conversation_paths(
        turns_df.selectExpr("*", "1 AS depth", "2 AS steps", "3 AS node"), **options
    )


def collect_trie_report(paths) -> list[tuple]:
    return sorted(row[:8] for row in build_trie_report(paths).collect())


def test_small_trie_matches_hand_computed_nodes(spark):
    conversations = {
        1: ["hi", "yes"],
        2: ["hi", "nö"],
        3: ["hi", "nö", "bye"],
        4: ["yo"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(make_conversation_paths(spark, rows))
    assert [row[1:] for row in trie.nodes.orderBy("enter").collect()] == [
        (1, 0, None, 4, 2, 3, 7, 0, 11),
        (1, 1, 1, 3, 2, 2, 7, 1, 8),
        (1, 2, 1, 1, 0, 1, 0, 2, 3),
        (2, 2, 1, 2, 1, 1, 3, 4, 7),
        (3, 3, 2, 1, 0, 1, 0, 5, 6),
        (4, 1, 1, 1, 0, 1, 0, 9, 10),
    ]
    assert dict(
        trie.ends.join(trie.nodes.select("node", "enter"), "node")
        .drop("node")
        .collect()
    ) == {
        1: 2,
        2: 4,
        3: 5,
        4: 9,
    }
    assert (
        build_prefix_trie(make_conversation_paths(spark, rows, tokens=lit(1)))
        .nodes.filter("depth = 0")
        .first()
        .saved_tokens
        == 3
    )


def test_wide_deep_and_skewed_trie_matches_brute_force_with_large_scale_plans(spark):
    rng = random.Random(5)
    conversations = {
        conv_id: rng.choices(["a", "bé", "ccc"], k=rng.randint(1, 6))
        for conv_id in range(-50, 150)
    }
    conversations |= {conv_id * 997: ["hot", "copy"] for conv_id in range(1, 200)}
    conversations |= {conv_id: [f"only {conv_id}"] for conv_id in range(200, 400)}
    conversations |= {500: ["a", "bé"] * 200, 501: ["a", "bé"] * 150 + ["other"]}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        nodes_df = build_prefix_trie(
            make_conversation_paths(spark, rows), block_arcs=150
        ).with_end_digests()
        actual = sorted(map(tuple, nodes_df.drop("node", "enter", "exit").collect()))
    assert actual == brute_force_trie_nodes(group_turns_by_conversation(rows))


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", "first"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (2, -9, "user", "first"),
        (2, 4, "", ""),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
    ]
    rows += [
        (3, 0, "user", long_text + "x"),
        (4, 0, "user", long_text + "y"),
        (5, 0, "user", long_text + "x"),
    ]
    rows += [(6, 0, "use", "rfirst"), (7, 0, "assistant", "first")]
    assert collect_trie_report(
        make_conversation_paths(spark, rows)
    ) == brute_force_trie_nodes(group_turns_by_conversation(rows))


def test_null_ids_form_one_conversation_and_empty_input_has_no_root(spark):
    nodes_df = build_prefix_trie(
        make_conversation_paths(
            spark, [(None, 0, "user", "a"), (None, 1, "user", "b"), (1, 0, "user", "a")]
        )
    ).nodes
    assert nodes_df.orderBy("depth").select("conv_id", "n_convs").collect() == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert collect_trie_report(make_conversation_paths(spark, [])) == []


def test_trie_matches_brute_force_on_sample_data(spark):
    rows = [
        tuple(row.values())
        for row in read_table_rows(data_dir("sf0.01"), "conversations")
    ]
    assert collect_trie_report(
        make_conversation_paths(spark, rows)
    ) == brute_force_trie_nodes(group_turns_by_conversation(rows))


@pytest.mark.parametrize("length", [1, 2000])
def test_ranks_randomly_ordered_linked_list_in_few_levels(spark, length, stored_plans):
    items = random.Random(length).sample(range(10**12), length)
    rows = [
        (item, next_item, 1, item % 7, item)
        for item, next_item in zip(items, [*items[1:], None])
    ]
    links_df = create_local_df(
        spark, rows, "item long, next long, rank long, weight long, hint long"
    )
    actual = (
        compute_prefix_sums(links_df, ["rank", "weight"], length, block_items=200)
        .orderBy("rank")
        .collect()
    )
    assert [row[:2] for row in actual] == list(zip(items, range(length)))
    assert [row.weight for row in actual] == [
        sum(item % 7 for item in items[:rank]) for rank in range(length)
    ]
    assert len(stored_plans) <= 7
