"""Compute connected components using union-find, with a bounded number of edges per task."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.llm.arrays import mix64
from forgemart.operators.joins import lookup
from forgemart.runtime import spool

LINKS_PER_TASK = 1_000_000
ROOTS_SCHEMA = "node bigint, root bigint, rank bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the minimum id in its ``component``.

    Edges are partitioned evenly regardless of node degree, and each task runs union-find on its
    partition. Each node is then assigned its lowest-ranked root across partitions, and the edges
    remaining between different roots are processed recursively. Every pass uses new random ranks
    to choose roots, so even a long chain contracts by a constant factor.
    """
    edges = spool(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
    n_partitions = edges.count() // links_per_task + 1
    if n_partitions == 1:
        local_roots = edges.coalesce(1).mapInArrow(
            partial(_union_find, seed=None), ROOTS_SCHEMA
        )
        return spool(local_roots.selectExpr("node", "root AS component"))

    local_roots = edges.repartition(n_partitions, "a", "b").mapInArrow(
        partial(_union_find, seed=seed), ROOTS_SCHEMA
    )
    roots = spool(
        local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
    )
    for endpoint in "ab":
        edges = lookup(
            edges, roots.toDF(endpoint, f"root_{endpoint}"), endpoint, "inner"
        )
    root_edges = edges.selectExpr(
        "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
    )
    root_components = connected_components(
        root_edges.filter("a < b").distinct(), links_per_task, seed + 1
    )
    assignments = lookup(roots, root_components.toDF("root", "merged"), "root")
    assignments = spool(
        assignments.selectExpr("node", "coalesce(merged, root) AS root")
    )
    component_ids = assignments.groupBy("root").agg(F.min("node").alias("component"))
    return spool(lookup(assignments, component_ids, "root", "inner").drop("root"))


def _union_find(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Run union-find with path halving, using each set's lowest-ranked node as its root.

    A node's rank is a seeded hash of its id, or the id itself if ``seed`` is None.
    """
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    ids = np.concatenate(edge_arrays).ravel()
    ranks = (
        ids if seed is None else mix64(mix64(ids.view(np.uint64)) + seed).view(np.int64)
    )
    ranks, first_seen, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    parent = list(range(len(ranks)))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for u, v in zip(map(int, node_indices[::2]), map(int, node_indices[1::2])):
        u, v = find(u), find(v)
        parent[max(u, v)] = min(u, v)
    roots = np.fromiter(map(find, range(len(parent))), np.int64)
    nodes = ids[first_seen]
    yield pa.record_batch([nodes, nodes[roots], ranks[roots]], ["node", "root", "rank"])
