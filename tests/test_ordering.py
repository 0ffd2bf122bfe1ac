"""Tests that ordering operators match a Python reference, with and without hot key splitting."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgemart.operators.ordering import (
    with_row_number,
    quantile,
    rank_values,
    with_running_totals,
    top,
    top_per_group,
)
from forgemart.operators.skew import find_hot_keys
from forgemart.runtime import clone_session
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_df
from tests.sessions import LARGE_DATA_SETTINGS

SCHEMA = "team string, place int, amount int"


def sample_rows() -> list[tuple]:
    """Return skewed rows in which the "hot" and null teams each hold about a third of the data."""
    rng = random.Random(3)
    teams = ["hot"] * 8 + [None] * 8 + ["", *"abcdefg"]
    return [
        (rng.choice(teams), place, rng.choice([None, -2, 0, 5, 5, 9]))
        for place in range(300)
    ]


def group_by_team(rows: list[tuple], descending: bool = False) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), -row[1] if descending else row[1])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.fixture(params=["spark", "large"])
def rows(request):
    return make_df(request.getfixturevalue(request.param), SCHEMA, sample_rows())


def test_only_keys_exceeding_average_partition_size_are_hot(large):
    df = make_df(large, SCHEMA, sample_rows())
    hot_teams = df.filter(find_hot_keys(df, ["team"]).match()).select("team").distinct()
    assert_same_rows(hot_teams, [("hot",), (None,)])
    assert not find_hot_keys(df, ["place"])


def test_key_with_few_rows_is_not_hot_regardless_of_share(spark):
    assert not find_hot_keys(make_df(spark, SCHEMA, sample_rows()), ["team"])


def test_computes_running_totals_and_lag_values(rows):
    expected = []
    for group in group_by_team(sample_rows(), descending=True):
        running_totals = list(accumulate(amount or 0 for _, _, amount in group))
        previous_rows = [
            None,
            *({"team": name, "amount": amount} for name, _, amount in group),
        ]
        expected += [
            (*row, running_total, running_totals[-1], previous_row)
            for row, running_total, previous_row in zip(
                group, running_totals, previous_rows
            )
        ]
    weight = F.coalesce("amount", F.lit(0))
    actual = with_running_totals(
        rows, ["team"], [F.desc("place")], weight, carry=["team", "amount"]
    )
    assert_same_rows(actual, expected)


def test_hot_key_is_split_across_partitions(large):
    df = large.range(3000).selectExpr("IF(id % 3 = 0, id, -1) AS team", "id AS place")
    totals = with_running_totals(df, ["team"], ["place"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in totals.collect() if row.team == -1}) > 1


def test_row_numbers_are_global_without_partition_keys(rows):
    numbered = with_row_number(rows, [], [F.desc("place")], "number").select(
        "place", "number"
    )
    assert_same_rows(numbered, [(place, 300 - place) for place in range(300)])


def test_quantiles_are_exact(rows):
    probabilities = [0.0, 0.5, 0.9, 1.0]
    expected = [
        (
            group[0][0],
            *np.quantile(
                [row[2] for row in group if row[2] is not None], probabilities
            ).tolist(),
        )
        for group in group_by_team(sample_rows())
    ]
    ranked = rank_values(rows, ["team"], "amount", ["place"])
    actual = ranked.groupBy("team").agg(*(quantile("amount", p) for p in probabilities))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("limit", [0, 3, 40])
def test_top_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    threshold_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    df = make_df(
        clone_session(spark, LARGE_DATA_SETTINGS | threshold_conf),
        SCHEMA,
        sample_rows(),
    )
    expected = [
        (*row, rank)
        for group in group_by_team(sample_rows())
        for rank, row in enumerate(group[:limit], 1)
    ]
    assert_same_rows(top_per_group(df, ["team"], ["place"], limit, "rank"), expected)


@pytest.mark.parametrize(
    "limit, expected", [(-1, []), (0, []), (2, [(1, 299), (2, 298)])]
)
def test_top_returns_first_n_rows(spark, limit, expected):
    top_df = top(
        make_df(spark, SCHEMA, sample_rows()), [F.desc("place")], limit, "rank"
    )
    assert collect_rows(top_df.select("rank", "place")) == expected
