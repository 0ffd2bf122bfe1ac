"""Tests that successive jobs on one warehouse cause no duplicates, data loss or stale files."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from forgemart.feeds import FEEDS, ISSUES, REPOS
from forgemart.files import Location
from forgemart.models.catalog import MODELS
from forgemart.plans.attribution import load_and_attribute
from forgemart.plans.build import build, build_with_quarantine, check_published
from forgemart.plans.dashboard import refresh_dashboard
from forgemart.plans.incremental import QUARANTINED_ISSUES, update_issue_facts
from forgemart.plans.load import load
from forgemart.plans.merging import merge_records
from forgemart.plans.prepare import prepare_raw_tables
from forgemart.plans.snapshots import snapshot_repos
from forgemart.schemas import (
    DIM_REPOSITORIES,
    FACT_COMMITS,
    FACT_ISSUES,
    ISSUE_RECORDS,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    TableSpec,
)
from forgemart.sources.landing import Landing
from forgemart.sources.queries import scan_table
from forgemart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import add_file, make_df, write_inputs
from tests.two_days import MONDAY, TWO_DAY_LANDING_ROWS, WEDNESDAY

DUPLICATE_NAME_REPO = {RAW_REPOS: [(7, "alpha", "somebody else")]}
NUMBERS = TableSpec("numbers", "id bigint")


def read_with_pyarrow(
    warehouse: Warehouse, table_name: str, *columns: str
) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{warehouse.root}/{table_name}", columns=list(columns))
    )


def test_quarantine_persists_across_dashboard_refresh_update_and_rebuild(
    spark, inputs, warehouse
):
    load(
        Landing(
            spark, write_inputs(inputs, TWO_DAY_LANDING_ROWS | DUPLICATE_NAME_REPO)
        ),
        warehouse,
    )
    assert not build_with_quarantine(warehouse).failed
    refresh_dashboard(warehouse)
    assert_same_rows(
        read_with_pyarrow(warehouse, "fact_commits", "sha"), [("c3",), ("c4",), ("c5",)]
    )
    assert read_with_pyarrow(warehouse, "card_issue_closure_by_repo", "label") == [
        ("beta",)
    ]

    records = [
        (1, 12, "beta", "c", "closed", MONDAY, WEDNESDAY, WEDNESDAY),
        (2, 13, "alpha", "d", "open", MONDAY, None, WEDNESDAY),
        (3, 14, "beta", "e", "open", WEDNESDAY, None, WEDNESDAY),
        (4, 15, "beta", "f", "merged", MONDAY, None, WEDNESDAY),
    ]
    updated_facts = collect_rows(
        update_issue_facts(warehouse, make_df(spark, ISSUE_RECORDS, records))
    )
    assert sorted((row[0], row[6]) for row in updated_facts) == [
        (12, True),
        (14, False),
    ]
    assert_same_rows(
        warehouse.read(QUARANTINED_ISSUES).select("id"), [(10,), (11,), (13,), (15,)]
    )
    assert not check_published(warehouse).failed

    assert not build_with_quarantine(warehouse).failed
    assert_same_rows(warehouse.read(FACT_ISSUES), updated_facts)


def test_readers_see_only_current_rows_and_expired_versions_are_removed(
    spark, inputs, warehouse
):
    write_inputs(
        inputs, DUPLICATE_NAME_REPO | {RAW_COMMITS: [("c1", "alpha"), ("c2", "beta")]}
    )
    assert not any(build(warehouse).failed for _ in range(2))
    warehouse.table(RAW_REPOS).append(make_df(spark, RAW_REPOS, [(8, "alpha")]))
    assert build(warehouse).failed

    facts_df = spark.read.parquet(f"{warehouse.root}/fact_commits")
    assert_same_rows(facts_df.select("sha", "repo_id"), [("c1", 7), ("c2", None)])
    assert len(list(Path(warehouse.root).glob("_replaced/*/*"))) == 4
    assert not warehouse.expired_versions()
    row_counts = [
        scan_table(spark, warehouse.root, model.name).count() for model in MODELS
    ]
    assert row_counts == [2, 2, 0, 2, 1, 2, 0]

    dim_table = warehouse.published(DIM_REPOSITORIES)
    dim_table.replace(dim_table.read().filter("repo_id <> 7"))
    result = check_published(warehouse)
    expected_failures = [("fact_commits", "repo_id", "relationships", 2, 1, "fail")]
    assert (
        result.failed
        and collect_rows(result.report.filter("failures > 0")) == expected_failures
    )
    dim_table.restore()
    assert not check_published(warehouse).failed


def test_versions_from_another_process_are_listed_but_not_removed(spark, warehouse):
    table = warehouse.published(NUMBERS)
    with patch("forgemart.files._OWN_MARK", "_MADE-BY-another"):
        table.replace(spark.range(1))
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    assert [table.read(version).count() for version in table.replaced_versions()] == [
        1,
        3,
    ]
    assert warehouse.expired_versions() == table.replaced_versions()[:1]


def test_replace_interrupted_between_renames_preserves_data(spark, warehouse):
    table = warehouse.published(NUMBERS)
    original_move_to = Location.move_to
    table.replace(spark.range(1))

    def fail_on_staged_move(source, target):
        if "_staged" in str(source):
            raise RuntimeError("stopped on purpose")
        original_move_to(source, target)

    with patch.object(Location, "move_to", fail_on_staged_move), pytest.raises(
        RuntimeError
    ):
        table.replace(spark.range(2))
    assert table.read().count() == 1
    assert table.replace(spark.range(2)).count() == 2


def test_dashboard_requires_published_marts(warehouse):
    with pytest.raises(FileNotFoundError, match="fact_commits"):
        refresh_dashboard(warehouse)


def test_origin_chain_is_resolved_and_persisted(spark, inputs, warehouse, tmp_path):
    add_file(inputs, RAW_COMMITS, [("c1",)])
    child_warehouse = Warehouse(spark, str(tmp_path / "second"), warehouse.root)
    assert Warehouse(spark, child_warehouse.root).read(RAW_COMMITS).count() == 1
    assert scan_table(spark, child_warehouse.root, "fact_commits").count() == 1
    with pytest.raises(ValueError, match="started from"):
        Warehouse(spark, child_warehouse.root, inputs)


def test_merge_preserves_extra_columns_and_uses_supplied_timestamp(spark, warehouse):
    labelled_df = make_df(spark, "id bigint, label string", [(1, "bug"), (2, "idea")])
    warehouse.save(RAW_ISSUES.name, labelled_df)
    prepare_raw_tables(warehouse, MONDAY)
    for state in ("open", "closed"):
        records_df = make_df(
            spark, ISSUE_RECORDS, [(key, key, None, None, state) for key in (1, 3)]
        )
        merge_records(warehouse, ISSUES, records_df.drop("loaded_at"), WEDNESDAY)
    assert_same_rows(
        warehouse.table_to_change(RAW_ISSUES)
        .read()
        .select("id", "state", "fetched_at", "label"),
        [
            (1, "closed", MONDAY, "bug"),
            (2, None, MONDAY, "idea"),
            (3, "closed", WEDNESDAY, None),
        ],
    )


def test_attribution_is_idempotent_with_one_fact_per_commit(spark, inputs, warehouse):
    preexisting_commits = {RAW_COMMITS: [("c0", "alpha")]}
    landing = Landing(
        spark,
        write_inputs(
            inputs, TWO_DAY_LANDING_ROWS | DUPLICATE_NAME_REPO | preexisting_commits
        ),
    )
    expected = [("c0", None), ("c1", 1), ("c2", 1), ("c3", 2), ("c4", 2), ("c5", None)]
    for _ in range(2):
        result = load_and_attribute(landing, warehouse)
        assert not result.failed
        assert_same_rows(
            read_with_pyarrow(warehouse, FACT_COMMITS.name, "sha", "repo_id"), expected
        )
    attributed_rows = [(key, "acme", 1) for key in ("c1", "c2", "10", "11")]
    report_df = result.report.select("record_key", "owner", "batch_id")
    assert_same_rows(report_df, [("c0", None, None), *attributed_rows])


def test_snapshot_rerun_overwrites_only_requested_days(spark, warehouse):
    def make_feed_records(base_stars):
        repo_records = [
            {"seq": seq, "id": 1, "stars": base_stars + seq, "loaded_at": loaded_at}
            for seq, loaded_at in enumerate([MONDAY, WEDNESDAY])
        ]
        return {
            feed: make_df(spark, feed.records, repo_records if feed == REPOS else [])
            for feed in FEEDS
        }

    snapshot_repos(warehouse, make_feed_records(10))
    snapshots_df = snapshot_repos(
        warehouse, make_feed_records(20), first_day=date(2024, 3, 5)
    )
    expected = [(MONDAY.date(), 10), (WEDNESDAY.date(), 21)]
    assert_same_rows(snapshots_df.select("snapshot_day", "stars"), expected)
