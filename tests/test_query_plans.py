"""Query plan tests for column pruning, predicate pushdown, shuffle counts and JVM-only execution."""

import re

import pytest

from forgemart.catalog import named_queries
from forgemart.feeds import COMMITS, stamped
from forgemart.operators.merge import compute_changes
from forgemart.plans.incremental import filter_to_matching_days
from forgemart.sources.datasets import read_dataset
from forgemart.sources.landing import Landing
from tests.sessions import get_plan

QUERIES = named_queries()

# Maximum number of shuffles per query when no table is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "stg_commits": 0,
    "record_consistency": 0,
    "check_not_null": 0,
    "trending_repos": 0,
    "select_top_repos": 0,
    "scan_commit_pages": 1,
    "validate_batch": 1,
    "dim_dates": 1,
    "recent_commits_per_repo": 1,
    "open_issue_aging": 1,
    "fact_commits": 2,
    "fact_issues": 2,
    "rolling_commit_velocity": 2,
    "issue_backlog": 2,
    "pull_request_split": 2,
    # One shuffle by repository, plus two fixed-size shuffles for the global aggregate.
    "approx_close_time_quantiles": 3,
}

EXPECTED_SCANNED_COLUMNS = {
    "dim_dates": {"committed_at", "created_at"},
    "commit_velocity": {"repo_name", "committed_at", "name"},
    "issue_closure_by_repo": {"repo_name", "closed_at", "name"},
    "source_freshness": {"fetched_at"},
    "raw_row_counts": set(),
}


@pytest.fixture
def plan(large, data_root):
    return lambda name: get_plan(QUERIES[name](large, f"{data_root}/sf0.001"))


def get_scanned_columns(plan: str) -> list[set]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_queries_run_in_jvm_within_shuffle_limit(plan, name):
    assert len(re.findall(r"\bExchange ", plan(name))) <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast", plan(name)
    )


@pytest.mark.parametrize("name", EXPECTED_SCANNED_COLUMNS)
def test_unused_columns_are_pruned(plan, name):
    assert (
        set().union(*get_scanned_columns(plan(name))) == EXPECTED_SCANNED_COLUMNS[name]
    )


def test_null_filter_is_pushed_down(plan):
    assert "PushedFilters: [Or(IsNull(sha),IsNull(repo_name))]" in plan(
        "check_not_null"
    )


def test_per_repo_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan("recent_commits_per_repo")
    )


def test_response_body_is_parsed_once(plan):
    assert plan("scan_commit_pages").count("from_json(ArrayType(VariantType") == 1


@pytest.mark.parametrize("positions", [False, True], ids=["plain", "with positions"])
def test_commit_merge_deduplicates_map_side_and_prunes_target_columns(
    large, data_root, positions
):
    spec = COMMITS.table.extended("first_seq bigint") if positions else COMMITS.table
    target = read_dataset(large, f"{data_root}/sf0.001", spec)
    records = stamped(read_dataset(large, f"{data_root}/sf0.001", COMMITS.records))
    plan = get_plan(compute_changes(target, records, COMMITS.rule, "seq"))
    assert "partial_min_by" in plan
    expected = {"sha", "first_seq"} if positions else {"sha"}
    assert get_scanned_columns("\n".join(re.findall(".*raw_commits.*", plan))) == [
        expected
    ]


def test_batch_id_range_is_pushed_down_to_page_scans(large, data_root):
    landing = Landing(large, f"{data_root}/sf0.001")
    runs = large.range(3, 6).selectExpr(
        "id AS batch_id", "1 AS num_repos", "1 AS max_commit_pages"
    )
    for pages in landing.pages_of(runs):
        assert (
            "GreaterThanOrEqual(batch_id,3), LessThanOrEqual(batch_id,5)"
            in get_plan(pages)
        )
        assert "LessThanOrEqual(page,1)" in get_plan(pages)
        assert not re.search(r"\bExchange ", get_plan(pages))


def test_load_summary_parses_listings_once_and_precomputes_search_results(plan):
    summary_plan = plan("load_summary")
    assert (
        summary_plan.count("from_json(ArrayType(VariantType") == 2
        and "repo_pages" not in summary_plan
    )


def test_commit_velocity_applies_semi_join_before_counting_by_name(plan):
    aggregate_plan = plan("commit_velocity").split("HashAggregate(keys=[repo_name")[2]
    assert re.search(r"(?s)partial_count.*LeftSemi.*raw_commits", aggregate_plan)


def test_forecast_end_date_filter_is_pushed_down(plan):
    assert "LessThan(committed_at," in plan("forecast_commit_velocity")


def test_backfill_recomputes_only_affected_days(large, data_root):
    commits = read_dataset(large, f"{data_root}/sf0.001", COMMITS.table)
    affected = filter_to_matching_days(
        commits, commits.dropna().orderBy("sha").limit(1)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(committed_at", get_plan(affected)
    )
    assert 0 < affected.count() < commits.count() / 10
    assert filter_to_matching_days(commits, commits.limit(0)).isEmpty()
