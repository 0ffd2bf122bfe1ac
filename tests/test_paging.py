"""Tests for pagination within a fetch run. Invalid pages are synthetic."""

import pytest

from forgemart.ingest import queries
from forgemart.schemas import (
    COMMIT_PAGES,
    FETCH_RUNS,
    ISSUE_PAGES,
    RAW_REPOS,
    REPO_PAGES,
)
from tests.comparing import assert_same_rows
from tests.samples import (
    commit_json,
    listing_body,
    repo_json,
    search_body,
    write_inputs,
)
from tests.two_days import MONDAY

SHORT = listing_body(commit_json("a"))
FULL = listing_body(*[commit_json("a")] * 100)

# Repo name -> (landed commit pages, pages read with a 3-page limit, refetch reason and page).
PAGINATION_CASES = {
    "short pages go on": ({1: SHORT, 2: SHORT, 3: SHORT, 4: SHORT}, [1, 2, 3], None),
    "ends": ({1: FULL, 2: "[]", 3: SHORT}, [1], None),
    "capped": ({0: SHORT, 1: SHORT, 2: SHORT, 3: FULL}, [1, 2, 3], ("capped", 4)),
    "gap": ({1: SHORT, 3: SHORT}, [1], ("missing", 2)),
    "no first page": ({2: SHORT}, [], ("missing", 1)),
    "failed": ({1: SHORT, 2: None, 3: SHORT}, [1], ("failed", 2)),
    "malformed": ({1: SHORT, 2: "<html>", 3: SHORT}, [1, 2], ("malformed", 2)),
}

ONE = search_body(repo_json(1, "a"))
TWO = search_body(repo_json(2, "b"), repo_json(1, "a"))
INVALID_SEARCH_BODY = search_body(repo_json(None, "x"))

# Each run is (requested repo count, search pages, expected IDs by rank, expected status).
SEARCH_CASES = [
    (5, {1: ONE, 2: TWO}, {1: 1, 2: 2, 3: 1}, "loaded"),
    (2, {1: ONE, 2: TWO}, {1: 1, 2: 2}, "loaded"),
    (0, {1: "<html>"}, {}, "loaded"),
    (5, {1: ONE, 2: None, 3: "<html>"}, {1: 1}, "loaded"),
    (2, {1: TWO, 2: "<html>"}, {1: 2, 2: 1}, "loaded"),
    (3, {1: TWO, 2: "<html>"}, {1: 2, 2: 1}, "rejected"),
    (2, {1: TWO, 2: INVALID_SEARCH_BODY}, {1: 2, 2: 1}, "loaded"),
    (2, {1: INVALID_SEARCH_BODY, 2: TWO}, {2: 2}, "rejected"),
]


@pytest.fixture
def listings(inputs) -> str:
    tables = {
        FETCH_RUNS: [(1, MONDAY, "python", 10, 3)],
        REPO_PAGES: [
            (
                1,
                1,
                search_body(
                    *(repo_json(*repo) for repo in enumerate(PAGINATION_CASES))
                ),
            )
        ],
        COMMIT_PAGES: [
            (batch_id, "acme", name, page, body)
            for batch_id in (1, 1, 2)
            for name, (bodies, _, _) in PAGINATION_CASES.items()
            for page, body in bodies.items()
        ],
        ISSUE_PAGES: [(1, "acme", name, 1, "[]") for name in PAGINATION_CASES],
    }
    return write_inputs(inputs, tables)


@pytest.fixture
def searches(inputs) -> str:
    runs = list(enumerate(SEARCH_CASES))
    tables = {
        FETCH_RUNS: [
            (batch_id, MONDAY, "python", case[0], 1) for batch_id, case in runs
        ],
        REPO_PAGES: [
            (batch_id, *page) for batch_id, case in runs for page in case[1].items()
        ]
        * 2,
    }
    return write_inputs(inputs, tables)


def test_pagination_ends_at_first_stop_condition(spark, listings):
    expected = [
        (name, page)
        for name, (_, pages_read, _) in PAGINATION_CASES.items()
        for page in pages_read
    ]
    assert_same_rows(
        queries.page_cutoff(spark, listings).select("repo", "page"), expected
    )


def test_refetch_list_reports_resume_page_for_incomplete_requests(spark, listings):
    expected = [
        (name, "commit", *refetch)
        for name, (_, _, refetch) in PAGINATION_CASES.items()
        if refetch
    ]
    assert_same_rows(
        queries.refetch_list(spark, listings).drop("batch_id", "owner"), expected
    )


def test_invalid_search_entry_leaves_gap_in_ranks(spark, searches):
    expected = [
        (batch_id, *entry)
        for batch_id, case in enumerate(SEARCH_CASES)
        for entry in case[2].items()
    ]
    tracked = queries.tracked_repos(spark, searches)
    assert_same_rows(tracked.select("batch_id", "repo_rank", "id"), expected)


def test_run_is_rejected_only_for_faults_in_pages_it_reads(spark, searches):
    expected = [(batch_id, case[3]) for batch_id, case in enumerate(SEARCH_CASES)]
    assert_same_rows(
        queries.load_summary(spark, searches).select("batch_id", "status"), expected
    )


@pytest.mark.parametrize(
    "limit, expected", [(-1, []), (0, []), (3, [(1, 2), (2, 3), (3, 1)])]
)
def test_select_top_repos_applies_language_filter_and_limit(
    spark, inputs, limit, expected
):
    repos = [(1, None, "Go"), (3, 5, "GO"), (2, 5, "go"), (4, 9, "go "), (5, 9, None)]
    rows = [
        {"id": repo_id, "stars": stars, "language": language}
        for repo_id, stars, language in repos
    ]
    write_inputs(inputs, {RAW_REPOS: rows})
    top_repos = queries.select_top_repos(spark, inputs, "gO", limit)
    assert_same_rows(top_repos.select("repo_rank", "id"), expected)
