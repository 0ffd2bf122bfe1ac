"""Tests for lookup join semantics, skew handling and key filtering without false negatives."""

import pytest

from forgemart.models import marts
from forgemart.operators import joins
from forgemart.operators.joins import KeyFilter, lookup, unseen
from forgemart.runtime import clone_session
from tests.comparing import assert_same_rows
from tests.samples import make_df
from tests.sessions import LARGE_DATA_SETTINGS, get_final_plan

# Spark's AQE skew join thresholds, scaled down from hundreds of megabytes.
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one repository name accounts for a third of the rows."""
    session = clone_session(spark, LARGE_DATA_SETTINGS | SMALL_PARTITIONS)
    return session.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS repo_name",
        "sha1(string(id)) AS sha",
        "timestamp_seconds(id) AS committed_at",
    )


@pytest.mark.parametrize(
    "how, match_nulls, expected",
    [
        ("left", False, [("a", 1), ("a", 2), ("A", None), ("", None), (None, None)]),
        ("left", True, [("a", 1), ("a", 2), ("A", None), ("", None), (None, 3)]),
        ("inner", False, [("a", 1), ("a", 2)]),
        ("left_anti", False, [("A",), ("",), (None,)]),
        ("left_anti", True, [("A",), ("",)]),
    ],
)
def test_lookup_is_null_safe_only_when_requested(large, how, match_nulls, expected):
    left_df = make_df(large, "name string", [("a",), ("A",), ("",), (None,)])
    right_df = make_df(large, "name string, id int", [("a", 1), ("a", 2), (None, 3)])
    assert_same_rows(lookup(left_df, right_df, "name", how, match_nulls), expected)


def test_dimension_key_lookup_uses_skew_join_for_hot_key(skewed):
    repos_df = skewed.sparkSession.range(1000).selectExpr(
        "string(id) AS repo_name", "id AS repo_id"
    )
    assert "skew=true" in get_final_plan(
        marts.with_dimension_keys(skewed, repos_df, "committed_at")
    )


def test_lookup_against_aggregate_uses_skew_join_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("repo_name").count()
    assert "skew=true" in get_final_plan(lookup(skewed, counts_df, "repo_name"))
    assert "skew=true" not in get_final_plan(
        skewed.join(counts_df, "repo_name", "left")
    )


def test_key_filter_has_low_false_positive_rate_at_capacity(spark):
    keys_df = spark.range(128 * joins.KEYS_PER_WORD - 1)
    unmatched_df = spark.range(10_000, 110_000)
    assert (
        KeyFilter(keys_df, ["id"]).candidates(unmatched_df).count()
        < 0.04 * unmatched_df.count()
    )


@pytest.mark.parametrize("limit", [200, 199], ids=["few keys", "too many keys"])
def test_key_filter_preserves_rows_and_broadcasts_only_within_limit(
    large, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", limit)
    monkeypatch.setattr(joins, "KEYS_PER_WORD", 32)
    keys_df = large.range(0, 600, 3)
    df = large.range(300)
    key_filter = KeyFilter(keys_df, ["id"])
    candidate_ids = [row.id for row in key_filter.candidates(df).collect()]
    excluded_ids = [row.id for row in key_filter.others(df).collect()]
    assert set(candidate_ids) > set(range(0, 300, 3))
    assert sorted(candidate_ids + excluded_ids) == list(range(300))

    new_keys_df = unseen(keys_df, df, ["id"])
    assert_same_rows(new_keys_df, [(key,) for key in range(300, 600, 3)])
    assert ("Broadcast" in get_final_plan(new_keys_df)) == (limit == 200)


def test_key_filter_is_sized_by_distinct_keys_and_not_by_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", 200)
    duplicate_keys_df = spark.range(5000).selectExpr("id % 100 AS id")
    assert KeyFilter(duplicate_keys_df, ["id"]).others(spark.range(1000)).count() > 800


@pytest.mark.parametrize(
    "names", [[], ["hot"] * 300 + [None] * 200 + ["", "rare", "lost"]]
)
def test_fan_out_join_returns_each_match_exactly_once(large, names):
    left_rows = [(name, i // 2) for i, name in enumerate(names)]
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("", 4),
        ("rare", 5),
        ("unread", 6),
    ]
    fan_out = joins.FanOut(
        make_df(large, "name string, number int", left_rows), "name", matches=3
    )
    expected = [
        (*row, right_id)
        for row in left_rows
        for name, right_id in right_rows
        if name == row[0]
    ]
    assert_same_rows(
        fan_out.join(make_df(large, "name string, id int", right_rows)), expected
    )
