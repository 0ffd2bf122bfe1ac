"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from forgemart.analytics import estimates, queries
from forgemart.statements import statement
from tests.comparing import collect_rows, run_sql
from tests.odd_data import make_edge_case_tables
from tests.samples import write_inputs


@pytest.fixture(scope="module", params=["usual", "odd"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "usual":
        return f"{data_root}/sf0.1"
    return write_inputs(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=6))


def assert_heavy_hitters(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    names = [name for name, _, _ in actual]
    assert len(names) == len(set(names))
    assert set(names) >= {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    for name, estimate, total_commits in actual:
        assert total_commits == total and exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_active_author_and_repo_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        WITH dated AS (SELECT *, timezone('UTC', committed_at)::DATE AS day FROM raw_commits)
        SELECT last, count(*) FILTER (day = last),
               count(DISTINCT author_name), count(DISTINCT repo_name)
        FROM (SELECT DISTINCT day AS last FROM dated) JOIN dated ON day BETWEEN last - 27 AND last
        GROUP BY last ORDER BY last
    """
    actual = sorted(collect_rows(queries.approx_active_authors(spark, folder)))
    for actual_row, expected_row in zip(
        actual, collect_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    days_by_group = defaultdict(list)
    for issue in run_sql(statement("stg_issues"), folder).to_pylist():
        if issue["days_to_close"] is not None:
            days_by_group["all", None].append(issue["days_to_close"])
            days_by_group["repo", issue["repo_name"]].append(issue["days_to_close"])

    actual = collect_rows(queries.approx_close_time_quantiles(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(days_by_group.keys())
    for scope, name, issue_count, *quantiles in actual:
        sorted_days = sorted(days_by_group[scope, name])
        assert issue_count == len(sorted_days) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * issue_count), 1)
            max_rank = min(math.ceil((probability + 0.005) * issue_count), issue_count)
            assert sorted_days[min_rank - 1] <= estimate <= sorted_days[max_rank - 1]


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, folder):
    actual = collect_rows(queries.approx_heavy_hitters(spark, folder))
    for column in ("repo_name", "author_name"):
        names = (
            run_sql(f"SELECT {column} FROM raw_commits", folder)[0]
            .drop_null()
            .to_pylist()
        )
        assert_heavy_hitters(
            [row[1:] for row in actual if row[0] == column], Counter(names)
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_counter_capacity(spark):
    name_expr = "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1001 = 0 THEN 'out' ELSE hex(id) END"
    commits_df = spark.range(300_000).selectExpr(
        f"{name_expr} AS repo_name", "string(NULL) AS author_name"
    )
    exact_counts = Counter(commits_df.toArrow()["repo_name"].to_pylist())
    assert_heavy_hitters(
        [row[1:] for row in collect_rows(estimates.heavy_hitters(commits_df))],
        exact_counts,
    )
