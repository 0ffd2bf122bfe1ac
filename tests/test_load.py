"""Tests for load and merge error handling, recovery and idempotency. Invalid pages are synthetic."""

from unittest.mock import patch

import pytest

from forgemart.feeds import FEEDS
from forgemart.ingest.reading import Reading
from forgemart.plans.daily import load_and_build, merge_delivery
from forgemart.plans.load import LOAD_FAULTS, load, load_stepwise, read_stored_records
from forgemart.plans.merging import quarantine_spec
from forgemart.plans.prepare import prepare_raw_tables
from forgemart.quality.freshness import Freshness
from forgemart.schemas import (
    COMMIT_PAGES,
    FETCH_RUNS,
    ISSUE_PAGES,
    MARTS,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_TABLES,
    REPO_PAGES,
)
from forgemart.sources import pages
from forgemart.sources.datasets import read_dataset
from forgemart.sources.landing import Landing
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.odd_data import make_edge_case_tables
from tests.samples import (
    commit_json,
    make_df,
    issue_json,
    listing_body,
    repo_json,
    search_body,
    write_inputs,
)
from tests.stopping import stopping_after
from tests.two_days import MONDAY, TWO_DAY_LANDING_ROWS, WEDNESDAY

# One fetch run with three repositories; the second has an issue with a null ID.
FAULTY_RUN = {
    FETCH_RUNS: [(1, MONDAY, "python", 3, 1)],
    REPO_PAGES: [
        (1, 1, search_body(*(repo_json(*repo) for repo in enumerate("abc", 1))))
    ],
    COMMIT_PAGES: [
        (1, "acme", name, 1, listing_body(commit_json(f"of {name}"))) for name in "abc"
    ],
    ISSUE_PAGES: [
        (1, "acme", "a", 1, listing_body(issue_json(10))),
        (1, "acme", "b", 1, listing_body(issue_json(20), issue_json(None))),
    ],
}


def versions(warehouse) -> list:
    return [warehouse.table(spec).versions() for spec in RAW_TABLES]


def test_faulty_run_loads_no_records_and_is_reported(spark, inputs, warehouse):
    summary = load(Landing(spark, write_inputs(inputs, FAULTY_RUN)), warehouse)
    assert_same_rows(summary, [(1, "rejected", 0, 0, 0)])
    assert read_stored_records(warehouse).isEmpty()
    fault = ("issue_pages", 1, "acme", "b", 1, 1, "bad_key")
    assert_same_rows(warehouse.read(LOAD_FAULTS), [fault])


def test_daily_job_warns_on_rejected_run_and_continues(
    spark, inputs, warehouse, caplog
):
    landing = Landing(spark, write_inputs(inputs, FAULTY_RUN))
    assert not load_and_build(
        landing, warehouse, Freshness(MONDAY), transform=False
    ).failed
    assert "rejected fetch runs: 1" in caplog.text


@pytest.mark.parametrize("limit", [2, 1], ids=["broadcast", "shuffled"])
def test_broadcast_and_shuffle_joins_select_same_pages(spark, inputs, limit):
    page_rows = [(batch_id, page) for batch_id in range(5) for page in range(4)]
    landing = Landing(spark, write_inputs(inputs, {REPO_PAGES: page_rows}))
    runs = make_df(
        spark, FETCH_RUNS, [(1, MONDAY, "python", 1, 1), (3, MONDAY, "python", 2, 1)]
    )
    with patch("forgemart.sources.landing.MAX_BROADCAST_RUNS", limit):
        search_pages, _, _ = landing.pages_of(runs)
    assert_same_rows(search_pages.drop("body"), [(1, 1), (3, 1), (3, 2)])


def test_parses_only_requested_pages(spark, inputs):
    orphan_page = (3, "acme", "alpha", 1, "[]")
    tables = TWO_DAY_LANDING_ROWS | {
        COMMIT_PAGES: [*TWO_DAY_LANDING_ROWS[COMMIT_PAGES], orphan_page]
    }
    landing = Landing(spark, write_inputs(inputs, tables))
    with patch.object(pages, "commit_entries", wraps=pages.commit_entries) as parser:
        Reading.lazy(landing, landing.runs())
    parsed = (
        parser.call_args.args[0].select("batch_id", "owner", "repo", "page").distinct()
    )
    expected = [
        (1, "acme", "alpha", 1),
        (1, "acme", "beta", 1),
        (2, "acme", "beta2", 1),
    ]
    assert_same_rows(parsed, expected)


def test_loads_run_with_very_large_commit_message(spark, inputs, warehouse):
    body = listing_body(commit_json("huge", "x" * 20_100_000))
    tables = FAULTY_RUN | {COMMIT_PAGES: [(1, "acme", "a", 1, body)], ISSUE_PAGES: []}
    summary = load(Landing(spark, write_inputs(inputs, tables)), warehouse)
    assert_same_rows(summary, [(1, "loaded", 3, 1, 0)])
    assert_same_rows(
        warehouse.read(RAW_COMMITS).selectExpr("length(message)"), [(20_100_000,)]
    )


def test_stepwise_load_keeps_records_loaded_before_fault(spark, inputs, warehouse):
    summary = load_stepwise(Landing(spark, write_inputs(inputs, FAULTY_RUN)), warehouse)
    assert_same_rows(summary, [(1, "stopped", 2, 3, 2, 1, 6)])
    keys = [row.record_key for row in read_stored_records(warehouse).collect()]
    assert sorted(keys) == ["1", "10", "2", "3", "of a", "of b"]


def test_load_recovers_from_interruption_and_is_idempotent(spark, inputs, warehouse):
    landing = Landing(spark, write_inputs(inputs, make_edge_case_tables(seed=2)))
    with stopping_after(writes=2):
        load(landing, warehouse)
    load(landing, warehouse)
    assert_matches_statement(
        read_stored_records(warehouse).toArrow(), "load_raw", inputs
    )

    versions_before = versions(warehouse)
    load(landing, warehouse)
    assert versions(warehouse) == versions_before


def test_daily_job_loads_json_lines_without_building_marts(spark, tmp_path, warehouse):
    landing = Landing(spark, str(tmp_path / "landing area"), "json")
    for spec, rows in TWO_DAY_LANDING_ROWS.items():
        landing.add(spec, make_df(spark, spec, rows))
    result = load_and_build(landing, warehouse, Freshness(WEDNESDAY), transform=False)
    assert_same_rows(
        result.report.select("subject", "amount"),
        [("raw_repos", 5), ("raw_commits", 8), ("raw_issues", 7)],
    )
    assert not any(warehouse.published(mart).exists() for mart in MARTS)


@pytest.mark.parametrize("writes", [1, 4])
def test_merge_delivery_recovers_from_interruption(spark, inputs, warehouse, writes):
    tables = make_edge_case_tables(seed=3)
    write_inputs(inputs, tables)
    batch = {feed: read_dataset(spark, inputs, feed.records) for feed in FEEDS}
    with stopping_after(writes):
        merge_delivery(warehouse, batch)
    merge_delivery(warehouse, batch)

    for feed, name in zip(
        FEEDS, ["upsert_repos", "insert_new_commits", "upsert_issues"]
    ):
        assert_matches_statement(warehouse.read(feed.table).toArrow(), name, inputs)
        null_key_rows = {row for row in tables[feed.records] if row[1] is None}
        assert null_key_rows
        assert_same_rows(warehouse.read(quarantine_spec(feed)), null_key_rows)


def test_schema_migration_preserves_unknown_columns_and_is_idempotent(spark, warehouse):
    warehouse.save(
        RAW_ISSUES.name, make_df(spark, "id bigint, label string", [(1, "bug")])
    )
    prepare_raw_tables(warehouse, MONDAY)
    versions_before = versions(warehouse)
    prepare_raw_tables(warehouse, WEDNESDAY)

    assert versions(warehouse) == versions_before and all(versions_before)
    stored = warehouse.read(warehouse.written_spec(RAW_ISSUES))
    assert stored.columns == [*RAW_ISSUES.columns, "label"]
    assert_same_rows(stored, [(1, None, None, None, None, None, MONDAY, "bug")])
