"""Distributed connected components, including skewed graphs where one component contains most of the nodes."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormwarden.llm.corpus import materialize_frame
from stormwarden.operators.frames import aggregate

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000
_MIN_TASKS = 4


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each component to a star centred on its smallest node. Each array column is one edge."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def contract_edges(parts: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Incrementally contract a task's edges to stars, keeping about one edge per node in memory."""
    edge_buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for edges in parts:
        edge_buffer.append(edges)
        n_pending += edges.shape[1]
        if n_pending > EDGES_PER_TASK:
            edge_buffer = [_to_star_edges(np.hstack(edge_buffer))]
            n_pending = 0
    nodes, parents = _to_star_edges(np.hstack(edge_buffer))
    return pa.record_batch({"node": nodes, "parent": parents})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's root (smallest node) as ``parent``, omitting roots and isolated nodes.

    Input edges are undirected ``node``/``parent`` pairs. Each iteration partitions the edges by their larger endpoint,
    contracts them within each partition, and then points each node at its grandparent, until only stars remain.
    The centre of a star is never a partition key, so a large component stays distributed across all tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield contract_edges(
            np.stack([batch["node"], batch["parent"]]) for batch in batches
        )

    directed_df = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = materialize_frame(directed_df.filter("node > parent").distinct())
    n_partitions = max(_MIN_TASKS, math.ceil(edges.count() / EDGES_PER_TASK))
    stale_dfs = [edges]
    while True:
        edges = materialize_frame(
            edges.repartition(n_partitions, "node")
            .mapInArrow(contract_partition, EDGE_SCHEMA)
            .distinct(),
            instead_of=stale_dfs,
        )
        endpoints_df = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (member, above)"
        )
        node_stats_df = aggregate(
            endpoints_df,
            ["member"],
            grandparent="min(above)",
            parents="count(above)",
            edges="count(*)",
        )
        unconverged_df = materialize_frame(
            node_stats_df.filter("parents > 0 AND edges > 1").selectExpr(
                "member AS parent", "grandparent"
            )
        )
        if unconverged_df.isEmpty():
            return edges
        stale_dfs = [edges, unconverged_df]
        edges = edges.join(unconverged_df, "parent", "left").selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
