"""End-to-end tests of the daily job on two days of pages, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from forgemart.analytics import cards
from forgemart.plans.daily import load_and_build
from forgemart.plans.queries import full_elt_run
from forgemart.quality.freshness import Freshness, table_freshness
from forgemart.schemas import (
    DIM_DATES,
    DIM_REPOSITORIES,
    FACT_COMMITS,
    FACT_ISSUES,
    RAW_ISSUES,
    RAW_REPOS,
)
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_statement, assert_same_rows, collect_rows
from tests.odd_data import make_edge_case_tables
from tests.samples import at, write_inputs
from tests.two_days import MONDAY, TWO_DAY_LANDING_ROWS, WEDNESDAY

THURSDAY = at("2024-03-07 06:00:00")


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    landing = Landing(
        spark, write_inputs(tmp_path_factory.mktemp("landing"), TWO_DAY_LANDING_ROWS)
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    return warehouse, load_and_build(landing, warehouse, Freshness(THURSDAY))


@pytest.fixture
def built(job) -> Warehouse:
    return job[0]


def test_report_covers_every_stage(job):
    _, result = job
    assert not result.failed
    assert_same_rows(
        result.report,
        [
            ("load", "raw_repos", "done", 5),
            ("load", "raw_commits", "done", 8),
            ("load", "raw_issues", "done", 7),
            ("build", "stg_repos", "pass", 3),
            ("build", "stg_commits", "pass", 5),
            ("build", "stg_issues", "pass", 3),
            ("build", "dim_repositories", "pass", 3),
            ("build", "dim_dates", "pass", 5),
            ("build", "fact_commits", "pass", 5),
            ("build", "fact_issues", "pass", 3),
            ("freshness", "raw_repos", "pass", 86_400),
            ("freshness", "raw_commits", "pass", 86_400),
            ("freshness", "raw_issues", "warn", 259_200),
        ],
    )


def test_repo_upsert_keeps_original_name_and_updates_counts(built):
    assert_same_rows(
        built.read(RAW_REPOS).select(
            "name", "stars", "forks", "description", "fetched_at"
        ),
        [
            ("alpha", 110, 11, "first", MONDAY),
            ("beta", 110, 6, None, WEDNESDAY),
            ("gamma", None, 0, "", WEDNESDAY),
        ],
    )


def test_issue_upsert_updates_only_state_and_close_time(built):
    assert_same_rows(
        built.read(RAW_ISSUES).drop("created_at"),
        [
            (10, "alpha", "a", "closed", at("2024-03-06 00:00:00"), MONDAY),
            (11, "alpha", "b", "open", None, MONDAY),
            (12, "beta", "c", "closed", None, MONDAY),
        ],
    )


def test_date_dimension_contains_dates_with_activity(built):
    assert_same_rows(
        built.read(DIM_DATES).select("date_key", "day_of_week", "day_name"),
        [
            (20240228, 3, "Wednesday"),
            (20240301, 5, "Friday   "),
            (20240303, 0, "Sunday   "),
            (20240305, 2, "Tuesday  "),
            (None, None, None),
        ],
    )


def test_facts_with_null_dimension_keys_are_retained(built):
    columns = ["sha", "author_name", "repo_id", "date_key", "message_length"]
    assert_same_rows(
        built.read(FACT_COMMITS).select(*columns),
        [
            ("c1", "dev-a", 1, 20240301, 3),
            ("c2", "unknown", 1, 20240301, 250),
            ("c3", None, 2, 20240303, 3),
            ("c4", "unknown", 2, None, 0),
            ("c5", "dev-b", None, 20240305, 6),
        ],
    )


def test_is_closed_is_derived_from_close_time_not_state(built):
    assert_same_rows(
        built.read(FACT_ISSUES).select(
            "issue_id", "repo_id", "is_closed", "days_to_close"
        ),
        [(10, 1, True, 4.25), (11, 1, False, None), (12, 2, False, None)],
    )


def test_cards_sort_null_stars_first_and_null_dates_last(built):
    trending_df = cards.trending_repos(built.read(DIM_REPOSITORIES)).drop("repo_id")
    assert collect_rows(trending_df) == [
        (1, "gamma", None),
        (2, "alpha", 110),
        (3, "beta", 110),
    ]

    daily_counts_df = cards.commits_per_day(built.read(FACT_COMMITS)).orderBy(
        *cards.day_sort_order()
    )
    march_counts = [
        (date(2024, 3, day), count) for day, count in ((1, 2), (3, 1), (5, 1))
    ]
    assert collect_rows(daily_counts_df) == [*march_counts, (None, 1)]

    closure_counts_df = cards.closure_counts(built.read(FACT_ISSUES)).orderBy(
        *cards.closed_issues_sort_order()
    )
    assert collect_rows(closure_counts_df) == [("alpha", 1, 1), ("beta", 0, 1)]


def test_freshness_status_changes_one_microsecond_past_threshold(built):
    freshness_df = table_freshness(
        built.read_raw_tables(), Freshness(THURSDAY + timedelta(microseconds=1))
    )
    assert_same_rows(
        freshness_df.select("table_name", "status"),
        [("raw_repos", "warn"), ("raw_commits", "warn"), ("raw_issues", "error")],
    )


def test_edge_case_tables_with_unique_names_reach_freshness_stage(large, inputs):
    report = full_elt_run(
        large, write_inputs(inputs, make_edge_case_tables(8, unique_names=True))
    ).toArrow()
    assert "skipped" not in report["status"].to_pylist()
    assert_matches_statement(report, "full_elt_run", inputs)
