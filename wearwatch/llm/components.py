"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.operators.frames import aggregate
from wearwatch.operators.joins import salted_join
from wearwatch.sources.scratch import staged

EDGES_PER_TASK = 1_000_000


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two non-null long columns. Each task contracts about ``edges_per_task`` edges
    at a time into stars. Large-star and small-star steps (Kiveris et al., 2014) then merge stars
    across tasks until they are disjoint. No step increases the number of edges.
    """
    endpoints = edge_list.toDF("a", "b").filter("a != b")
    edges = staged(
        endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    contract = partial(_contract_partition, edges_per_task)
    while n_edges := edges.count():
        coalesced = edges.coalesce(-(-n_edges // edges_per_task))
        edges = staged(coalesced.mapInArrow(contract, "node long, root long"))
        if _are_disjoint_stars(edges):
            break
        edges = staged(_small_star(staged(_large_star(edges))))
    return edges


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    degrees = aggregate(endpoints, ["node"], is_leaf="max(is_leaf)", n="count(*)")
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    joined = salted_join(edges, min_neighbours, "root", spread_by="node")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)")
    joined = salted_join(edges, min_neighbours, "node", spread_by="root")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _contract_partition(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch[start : start + limit])
            n_buffered += len(buffer[-1])
            if n_buffered >= limit:
                yield _union_find(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _union_find(pa.concat_batches(buffer))


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorised union-find: link roots to smaller roots, then compress paths."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
