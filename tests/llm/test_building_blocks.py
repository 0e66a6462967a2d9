import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, spark_partition_id

from starsift.llm.arrays import iter_text_chunks
from starsift.llm.components import _with_parents, find_component_roots, union_edges
from starsift.llm.frames import pack_row, salted_join, unpack_row, with_offsets
from starsift.llm.hashing import shingle_hashes
from starsift.runtime import create_local_df
from tests.llm.corpus import generate_text, shingles
from tests.support import settings


def test_shingle_hashes_map_one_to_one_to_shingles():
    rng = random.Random(1)
    long_word = "x" * 1000
    texts = [generate_text(rng, rng.randint(0, 30)) for _ in range(200)]
    texts += [
        None,
        " \n",
        "A  b\tC d　e",
        "a b c d e",
        "a b",
        "a b\0",
        long_word,
        long_word + "y",
        "ab",
        "ba",
    ]
    hash_sets = [
        set(row)
        for chunk in iter_text_chunks(pa.array(texts), 500)
        for row in shingle_hashes(chunk, 5).rows()
    ]
    shingle_sets = [shingles(text) for text in texts]
    assert [len(row) for row in hash_sets] == [len(row) for row in shingle_sets]
    assert len(set().union(*hash_sets)) == len(set().union(*shingle_sets))


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    facts_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "2 * id AS doubled")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        rows = (
            salted_join(facts_df, lookup_df, "key", "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(row.doubled == (2 * row.key if row.key < 5000 else None) for row in rows)
    assert max(Counter(row.task for row in rows if row.key == -1).values()) <= 1500


def test_offsets_accumulate_per_group_across_ranges(spark):
    rows = [
        (None if position % 3 else "a", position, position % 7)
        for position in range(1024)
    ]
    df = create_local_df(spark, rows, "name string, place long, weight long")
    actual = (
        with_offsets(df, "before", col("weight"), ["name"], ["place"], 10)
        .orderBy("place")
        .collect()
    )
    for name in ("a", None):
        group = [row for row in actual if row.name == name]
        assert [row.before for row in group] == list(
            accumulate((row.weight for row in group[:-1]), initial=0)
        )


def test_unpack_row_restores_special_column_names_and_overwrites_collisions(spark):
    df = spark.range(1).selectExpr(
        "1 AS row", "2 AS `a.b`", "map(1, 2) AS key", "4 AS Result"
    )
    unpacked_df = unpack_row(pack_row(df, key=lit(9)), {"result": col("key")})
    assert unpacked_df.first().asDict() == {
        "row": 1,
        "a.b": 2,
        "key": {1: 2},
        "result": 9,
    }


def test_component_root_is_smallest_node_id(spark):
    nodes = random.Random(2).sample(range(300), 300)
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(pair),
    ]
    expected = {
        node: min(component) for component in (chain, star, pair) for node in component
    }

    roots = np.arange(300)
    for edge_batch in (edges[::2], edges[1::2]):
        union_edges(roots, *np.array(edge_batch).T)
    assert dict(enumerate(roots.tolist())) == expected

    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    assert dict(find_component_roots(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_giant_component_root_edges_are_distributed_across_partitions(spark):
    num_leaves = 12_000
    star_df = spark.range(2, num_leaves + 2, 1, 8).selectExpr("id AS high", "1L AS low")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = Counter(
            partition
            for (partition,) in _with_parents(star_df, num_leaves)
            .select(spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == num_leaves
    assert max(partition_sizes.values()) <= 0.6 * num_leaves

    roots_df = find_component_roots(
        star_df.union(create_local_df(spark, [(num_leaves, 0)], "high long, low long"))
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, num_leaves + 2), 0)
