"""Build a prefix trie of conversations and compute the tokens saved by prefix sharing.

Each node is keyed by a hash of the turns leading to it, so the trie takes one aggregation and no text is shuffled.
Subtree aggregates use an Euler tour: every node has an entry arc and an exit arc, list ranking orders the arcs, and a
subtree is the range between its root's two arcs. No stage depends on the depth of the trie or on a node's fan-out.
See Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm" (1985).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsift.functions.expressions import constant
from starsift.functions.text import compact_group_key, null_to_empty, short_digest
from starsift.llm.folds import sha256_by_group
from starsift.llm.frames import coalesce_by_row_count, salted_join, stored
from starsift.llm.list_ranking import ITEMS_PER_BLOCK, compute_prefix_sums
from starsift.operators.ordering import totals_in_many_groups
from starsift.runtime import checkpoint_with_metric

# A prefix hash consists of three sums of signed 42-bit values, leaving headroom in a long for billions of turns.
_LIMBS = ("low", "middle", "high")
_LIMB_BITS = 42
# The conversation ids that end at a node are collected in chunks of at most 2 ** _PIECE_BITS.
_PIECE_BITS = 12


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    Columns of `nodes`:
        node: The prefix hash.
        conv_id, depth: The smallest conversation id through the node, and the node's turn number in that conversation.
        parent_conv_id: The parent's `conv_id`.
        n_convs: The number of conversations that pass through the node.
        n_children: The number of child nodes.
        n_leaves: The number of leaves in the subtree, including the node itself.
        saved_tokens: The tokens saved in the subtree, including the node itself, by computing each shared turn once.
        enter, exit: The node's Euler tour positions. Descendants lie between them, and sorting by `enter` groups
            conversations with common prefixes together.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the hash of the sorted, comma-separated integer ids ending at each."""
        ids_csv = concat_ws(
            ",", sort_array(collect_list("conv_id")).cast("array<string>")
        )
        by_id_range = self.ends.groupBy(
            col("node").alias("group"),
            shiftright("conv_id", _PIECE_BITS).alias("range"),
        )
        digests = sha256_by_group(
            by_id_range.agg(ids_csv.alias("piece")), "range", ","
        ).toDF("node", "ends_sha256")
        joined_df = self.nodes.join(digests, "node", "left")
        return joined_df.withColumn(
            "ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256))
        )


def build_conversation_paths(
    turns: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows to path steps: `conv_id`, `depth`, `content` digest, `tokens`.

    Every conversation starts with an empty step at depth 0. `tokens` gives the size of a turn and defaults to the byte
    length of its text. A null role or text is treated as empty, and texts are hashed without truncation. Null turn
    numbers sort first. Rows with the same turn number, including duplicates, are all kept and ordered by role, then by
    text, or by its digest when the texts share a prefix. Rows with a null `conv_id` form one conversation. Other
    columns are ignored.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    token_count = octet_length(text) if tokens is None else coalesce(tokens, lit(0))
    # The input partition id only serves to distribute otherwise identical rows.
    sort_keys = ["turn", "role", "start", "digest", "partition"]
    keyed_df = turns.select(
        "conv_id",
        token_count.cast("long"),
        "turn",
        role,
        *compact_group_key(text),
        spark_partition_id(),
    )
    counted_df = keyed_df.toDF("conv_id", "tokens", *sort_keys).withColumn(
        "steps", lit(1)
    )
    content = short_digest(
        to_json(
            struct(col("role").cast("binary"), col("start").cast("binary"), "digest")
        )
    )
    steps = totals_in_many_groups(
        counted_df, ["conv_id"], sort_keys, ["steps"]
    ).withColumn("content", content)
    root_step = "struct(0L AS depth, X'' AS content, 0L AS tokens)"
    turn_step = "struct(steps_upto AS depth, content, tokens)"
    return steps.selectExpr(
        "conv_id",
        f"inline(if(steps_upto = 1, array({root_step}, {turn_step}), array({turn_step})))",
    )


def build_prefix_trie(
    paths: DataFrame, block_arcs: int = ITEMS_PER_BLOCK
) -> PrefixTrie:
    """Build the trie from the output of `build_conversation_paths`.

    The root has depth 0 and no parent. An empty input produces no nodes.
    """
    steps = _with_node_hashes(paths)
    nodes = steps.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.max("tokens").alias("tokens"),
    )
    tree, node_count = checkpoint_with_metric(_with_tree_links(nodes))
    tree = coalesce_by_row_count(tree, node_count)
    prefix_sums = compute_prefix_sums(
        _build_euler_tour(tree),
        ["arcs", "leaves", "savings"],
        2 * node_count,
        block_arcs,
    )
    subtree_stats = prefix_sums.groupBy(expr("item DIV 2 AS number")).agg(
        expr("sum(if(item % 2 = 1, leaves, -leaves)) AS n_leaves"),
        expr("sum(if(item % 2 = 1, savings, -savings)) AS saved_tokens"),
        F.min("arcs").alias("enter"),
        F.max("arcs").alias("exit"),
    )
    node_attributes = tree.select(
        "number", "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children"
    )
    ends = steps.filter("is_last").select("conv_id", "node")
    return PrefixTrie(
        node_attributes.join(subtree_stats, "number").drop("number"), ends
    )


def _with_node_hashes(paths: DataFrame) -> DataFrame:
    """Add each step's `node` and `parent` hashes, using running sums so that no task needs a whole conversation."""
    hashes = (
        shiftright(xxhash64(lit(limb), "depth", "content"), 64 - _LIMB_BITS).alias(limb)
        for limb in _LIMBS
    )
    hashed_df = paths.select(
        "conv_id", "depth", "tokens", lit(1).alias("steps"), *hashes
    )
    node_key = concat_ws(" ", *(f"{limb}_upto" for limb in _LIMBS))
    parent_key = concat_ws(" ", *(col(f"{limb}_upto") - col(limb) for limb in _LIMBS))
    return totals_in_many_groups(
        hashed_df, ["conv_id"], ["depth"], ["steps", *_LIMBS]
    ).select(
        *("conv_id", "depth", "tokens"),
        short_digest(node_key).alias("node"),
        when(col("depth") > 0, short_digest(parent_key)).alias("parent"),
        expr("steps_upto = steps_total AS is_last"),
    )


def _with_tree_links(nodes: DataFrame) -> DataFrame:
    """Assign each node a `number`, consecutive among siblings, and add its child and parent references."""
    nodes = _with_global_row_number(nodes, "parent", "conv_id")
    child_aggs = count("*").alias("count"), F.min("number").alias("first_child")
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(*child_aggs)
    with_children = nodes.join(child_stats, "node", "left")
    parents = with_children.filter("count > 0").selectExpr(
        "node AS parent",
        "conv_id AS parent_conv_id",
        "number AS parent_number",
        "first_child + count - 1 AS youngest",
    )
    key_counts = child_stats.withColumnRenamed("node", "parent")
    with_parents = salted_join(
        with_children, parents, "parent", "left", sizes=key_counts, salt="number"
    )
    return with_parents.withColumn("n_children", expr("coalesce(count, 0)")).drop(
        "parent", "count"
    )


def _with_global_row_number(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Add a zero-based global row `number` in `sort_keys` order.

    Rows are numbered within range partitions and offset by the preceding row counts, so siblings may span partitions.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered_df = stored(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    offsets, preceding_rows = [], 0
    for partition_id, min_id, row_count in sorted(
        numbered_df.groupBy("range").agg(F.min("number"), count("*")).collect()
    ):
        offsets += [preceding_rows - min_id] * (partition_id + 1 - len(offsets))
        preceding_rows += row_count
    return numbered_df.withColumn(
        "number", col("number") + constant(offsets, "array<long>")[col("range")]
    ).drop("range")


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list.

    Arc `2 * number` enters a node and carries its weights; arc `2 * number + 1` exits it.
    """
    entry_successor = "coalesce(2 * first_child, 2 * number + 1)"
    exit_successor = "if(number < youngest, 2 * (number + 1), 2 * parent_number + 1)"
    entry_arc = (
        f"2 * number, {entry_successor}, bigint(n_children = 0), (n_convs - 1) * tokens"
    )
    exit_arc = f"2 * number + 1, {exit_successor}, 0L, 0L"
    return tree.selectExpr(
        f"stack(2, {entry_arc}, {exit_arc}) AS (item, next, leaves, savings)",
        "1L AS arcs",
        # Locality hint: a first child usually shares its parent's `conv_id`, so the tour follows that conversation.
        "xxhash64(conv_id, depth DIV 1024) AS hint",
    )
