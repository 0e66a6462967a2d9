"""Connected components, labeled by their smallest node: in memory for small graphs and on Spark for large ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from starsift.llm.frames import ROWS_PER_TASK, coalesce_by_row_count, salted_join
from starsift.runtime import checkpoint_with_metric


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into the union-find array `roots`, which maps each node to its component's smallest node."""
    while len(left):
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component, given edges with `high` > `low`.

    A node's parent is its smallest lower neighbour. Each iteration redirects parent edges to the grandparent and all
    other edges to the parents of their endpoints. This preserves the components, never increases the edge count and
    halves path lengths, until only star graphs remain. See Liu and Tarjan, "Simple Concurrent Connected Components
    Algorithms" (2022).
    """
    edges, edge_count = checkpoint_with_metric(edges.select("high", "low").distinct())
    edges = coalesce_by_row_count(edges, edge_count)
    changed_count = edge_count
    while changed_count:
        is_parent_edge = col("low") == col("parent")
        endpoints = when(is_parent_edge, col("high")).otherwise(
            col("parent")
        ), coalesce("low_parent", "low")
        redirected_edges = _with_parents(edges, edge_count).select(
            greatest(*endpoints).alias("high"),
            least(*endpoints).alias("low"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        deduplicated_edges = (
            redirected_edges.filter("high != low")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, changed_count = checkpoint_with_metric(
            coalesce_by_row_count(deduplicated_edges, edge_count), count_if("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_parents(edges: DataFrame, edge_count: int) -> DataFrame:
    """Add `parent` and `low_parent`. When the edges exceed one task, salt the joins to handle skew from hub nodes."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    low_parents = parents.toDF("low", "low_parent")
    if edge_count <= ROWS_PER_TASK:
        return edges.join(parents, "high").join(low_parents, "low", "left")
    joined_df = salted_join(edges, parents, "high", salt="low")
    return salted_join(
        joined_df,
        low_parents,
        "low",
        "left",
        sizes=edges.groupBy("low").count(),
        salt="high",
    )
