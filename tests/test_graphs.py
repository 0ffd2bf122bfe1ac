"""Tests of graph operators against brute-force results on pathological graphs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from forgemart.operators.components import connected_components
from forgemart.operators.propagation import Bipartite
from forgemart.operators.similarity import (
    candidate_pairs,
    order_members_by_frequency,
    find_similar_sets,
)
from forgemart.runtime import clone_session
from tests.comparing import assert_same_rows
from tests.samples import make_df


def test_connected_components_on_long_chain_star_and_ring(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(spark, "a int, b int", [*chain, *star, *ring, (3000, 3000)])

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    expected = [range(301), range(1000, 1200), range(2000, 2003), [3000]]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(1, 5), 2), (Fraction(1, 2), 1)]
)
def test_find_similar_sets_matches_brute_force(
    large, monkeypatch, threshold, min_shared
):
    monkeypatch.setattr("forgemart.operators.similarity.SMALL_SET", 5)
    rng = random.Random(5)
    sets = {
        set_id: {int(rng.paretovariate(0.6)) % 40 for _ in range(rng.randint(1, 14))}
        for set_id in range(70)
    }
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= min_shared
        and Fraction(intersection_size, union_size) >= threshold
    ]
    assert len(expected) > 50
    members = [(set_id, member) for set_id in sets for member in sets[set_id]]
    actual_df = find_similar_sets(
        make_df(large, "set int, member int", members), threshold, min_shared
    )
    assert_same_rows(actual_df, expected)


def test_member_common_to_all_sets_does_not_cause_join_explosion(spark):
    """Self-joining these sets on their common member would produce five billion pairs."""
    members_df = spark.range(100_000).selectExpr(
        "id AS set", "explode(array(-1, id DIV 2)) AS member"
    )
    assert find_similar_sets(members_df, Fraction(1, 5), 2).count() == 50_000


def test_candidate_pairs_require_two_shared_frequent_members(spark):
    member_pairs = list(combinations(range(40), 2))
    members = [
        (set_id, member)
        for set_id, pair in enumerate(member_pairs * 2)
        for member in pair
    ]
    ordered_df = order_members_by_frequency(
        make_df(spark, "set int, member int", members)
    )
    assert candidate_pairs(ordered_df, Fraction(1, 5), 2).count() == len(member_pairs)


def test_round_trips_deliver_every_message_once_when_hot_nodes_are_salted(large):
    edges = {("hub", f"p{i}") for i in range(40)}
    edges |= {(f"r{i}", person) for i in range(40) for person in ("p0", f"p{i % 7}")}
    expected = {left: 1 for left, _ in edges}
    for _ in range(5):
        right_values = {
            right: sum(expected[a] for a, b in edges if b == right)
            for _, right in edges
        }
        expected = {
            left: sum(right_values[b] for a, b in edges if a == left)
            for left in expected
        }

    graph = Bipartite.of(make_df(large, "repo string, person string", sorted(edges)))
    walk_counts_df = graph.round_trips(
        graph.left.selectExpr("node", "1L AS value"),
        lambda messages_df: messages_df.groupBy("node").agg(
            F.sum("value").alias("value")
        ),
        trips=5,
    )
    assert_same_rows(
        graph.left.join(walk_counts_df, "node").select("name", "value"),
        expected.items(),
    )


@pytest.mark.parametrize("full_task, tasks_per_core", [(1000, 1), (20, 2)])
def test_tasks_per_core_increase_only_above_max_links_per_task(
    spark, monkeypatch, full_task, tasks_per_core
):
    monkeypatch.setattr("forgemart.operators.propagation.MIN_LINKS_PER_TASK", 5)
    monkeypatch.setattr("forgemart.operators.propagation.MAX_LINKS_PER_TASK", full_task)
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    session = clone_session(spark, {"spark.sql.shuffle.partitions": str(5 * num_cores)})

    def aggregate_messages(messages_df):
        partition_counts.append(messages_df.rdd.getNumPartitions())
        return messages_df.groupBy("node").agg(F.sum("value").alias("value"))

    graph = Bipartite.of(
        session.range(30 * num_cores).selectExpr("id DIV 3 AS repo", "id AS person")
    )
    walk_counts_df = graph.round_trips(
        graph.left.selectExpr("node", "1L AS value"), aggregate_messages, trips=1
    )
    assert partition_counts == [tasks_per_core * num_cores] * 2
    assert_same_rows(walk_counts_df.select("value"), [(3,)] * 10 * num_cores)
