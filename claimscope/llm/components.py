"""Connected components of a graph represented as an edge list DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from claimscope.llm.batches import map_partitions
from claimscope.sources.scratch import materialize

_EDGES_AT_ONCE = 1 << 20


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edge_list` to its `root`, the smallest reachable node.

    Nodes that are their own root are omitted.

    Edges always point to a smaller node. In each iteration, tasks contract their local edges into
    stars, which connects the parents of a node. Pointer jumping then redirects every edge to its
    parent's smallest parent. Nothing is grouped by root, so a very large component stays
    distributed across all tasks.
    """
    src, dst = (col(name) for name in edge_list.columns)
    edges = edge_list.select(greatest(src, dst), least(src, dst)).toDF("node", "root")
    edges = materialize(edges, "links")
    while True:
        # Contraction is more effective with more edges per partition.
        coalesced = edges.coalesce(edges.count() // _EDGES_AT_ONCE + 1)
        by_node = (
            _contract_edges(coalesced)
            .repartition("node")
            .sortWithinPartitions("node", "root")
        )
        edges = materialize(_contract_edges(by_node), "stars")
        parents = edges.groupBy(col("node").alias("child")).agg(
            F.min("root").alias("parent")
        )
        # Spark only splits a skewed join partition (a hot root) if neither side is an aggregate.
        parents = materialize(parents, "parents")
        joined = materialize(
            edges.join(parents, col("root") == col("child"), "left"), "jumps"
        )
        if joined.selectExpr(
            "count(parent) = 0 AND count(DISTINCT node) = count(*)"
        ).first()[0]:
            return edges
        edges = joined.select("node", coalesce("parent", "root").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return map_partitions(edges, _contract_partition, "node long, root long")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        if buffer.shape[1] >= _EDGES_AT_ONCE:
            # Carry over the last node so it is contracted with any edges it has in the next batch.
            contracted = stars(buffer)
            carry_over = contracted[0] == buffer[0, -1]
            buffer = contracted[:, carry_over]
            yield tuple(contracted[:, ~carry_over])
    yield tuple(stars(buffer))


def stars(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component of `edges`."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return np.array([nodes, nodes[parent]])[:, nodes != nodes[parent]]
