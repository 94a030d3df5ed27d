"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from emberline.operators.lookup import lookup, mark_matches
from emberline.sources.scratch import materialize


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return each `node` in the materialized `edges` (`a`, `b`) with its component's `root`.

    Each pass partitions the nodes with their edges, contracts connected nodes within each
    partition, and rebuilds the edges between the merged nodes. This removes a constant fraction of
    the nodes, so even a long chain takes a logarithmic number of passes.
    """
    contractions = []
    while n_edges := edges.count():
        merged = materialize(
            _merge_within_partitions(edges, n_edges, links_per_task, len(contractions))
        )
        contractions.append(merged)
        for endpoint in ("a", "b"):
            edges = lookup(edges, merged.toDF(endpoint, "root"), [endpoint])
            edges = edges.withColumn(endpoint, col("root")).drop("root")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            edges.filter(col("a") != col("b")).select(*endpoints).distinct()
        )
    roots = contractions.pop() if contractions else edges.toDF("node", "root")
    for merged in reversed(contractions):
        joined = lookup(
            merged.toDF("node", "via"), roots.toDF("via", "root"), ["via"], "left"
        )
        roots = materialize(
            joined.select("node", coalesce("root", "via").alias("root"))
        )
    return roots


def _merge_within_partitions(
    edges: DataFrame, n_edges: int, links_per_task: int, seed: int
) -> DataFrame:
    """Map each node to the node with the lowest random rank reachable within its partition."""
    directed_edges = edges.select("a", "b").union(edges.select("b", "a"))
    n_partitions = ceil(n_edges / links_per_task)
    directed_edges = directed_edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    partition_key = col("rank_a")
    if n_partitions > 1:
        # Salt high-degree nodes across all partitions, since their edges may not fit in one.
        hubs = materialize(
            directed_edges.groupBy("a")
            .count()
            .filter(col("count") > links_per_task)
            .select("a")
        )
        directed_edges = mark_matches(directed_edges, hubs, "is_hub")
        partition_key = when(col("is_hub"), xxhash64("a", "rank_b")).otherwise(
            partition_key
        )
    by_partition = directed_edges.withColumn(
        "share", pmod(partition_key, lit(n_partitions))
    ).groupBy("share")
    merged = by_partition.applyInArrow(
        _merge_partition, "node long, root long, rank long"
    )
    return merged.groupBy("node").agg(min_by("root", "rank").alias("root"))


def _merge_partition(share: pa.Table) -> pa.Table:
    endpoints = np.append(share["a"].to_numpy(), share["b"].to_numpy())
    ranks = np.append(share["rank_a"].to_numpy(), share["rank_b"].to_numpy())
    ranks, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    src, dst = np.split(node_indices, 2)
    nodes = endpoints[first_indices]
    roots = _min_reachable_nodes(src, dst, len(first_indices))
    src = np.unique(src)
    return pa.table(
        {"node": nodes[src], "root": nodes[roots[src]], "rank": ranks[roots[src]]}
    )


def _min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    parent = np.arange(n_nodes)
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent
