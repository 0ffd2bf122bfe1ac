"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.operators.joins import lookup
from forgemart.runtime import spool

# The first passes rank nodes by ID rather than by hash. This contracts a star centred on its
# lowest node in a single pass, regardless of its size.
PASSES_WITHOUT_HASH = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a representative of its ``component``.

    Each pass assigns every node to the lowest-hash node among itself and its neighbours, then
    contracts the edges onto those representatives. Rehashing on each pass shrinks any graph,
    including long chains, by a constant factor, so there are O(log n) passes of decreasing size.
    Each pass is materialized to the shared directory, which also gives Spark accurate size
    statistics.
    """
    mappings = []
    edges = spool(edges.select("a", "b"))
    for seed in count():
        mapping = spool(_assign_components(edges, seed))
        mappings.append(mapping)
        edges = spool(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    # Compose the mappings in reverse so that only the final join is as large as the graph.
    components = mappings.pop()
    while mappings:
        next_mapping = components.toDF("component", "merged_into")
        components = lookup(mappings.pop(), next_mapping, "component").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    min_rank = F.least(*(_node_rank(endpoint, seed) for endpoint in "ab"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_rank.alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["end"].alias("component"))


def _node_rank(endpoint: str, seed: int) -> Column:
    rank = F.lit(0) if seed < PASSES_WITHOUT_HASH else F.xxhash64(F.lit(seed), endpoint)
    return F.struct(rank.alias("rank"), F.col(endpoint).alias("end"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    cross_edges = edges.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) a", "greatest(new_a, new_b) b"
    ).distinct()
