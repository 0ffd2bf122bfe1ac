"""Multi-step jobs reuse intermediate results instead of rescanning their inputs.

All records, including the malformed ones, are synthetic.
"""

from unittest.mock import patch

from forgemart import clocks
from forgemart.feeds import COMMITS
from forgemart.plans import attribution, build, queries
from forgemart.plans.daily import merge_delivery
from forgemart.plans.load import LOAD_FAULTS
from forgemart.schemas import (
    COMMIT_PAGES,
    COMMIT_RECORDS,
    FACT_COMMITS,
    FACT_ISSUES,
    FETCH_RUNS,
    ISSUE_PAGES,
    MARTS,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    RAW_TABLES,
    REPO_PAGES,
)
from forgemart.sources.landing import Landing
from forgemart.streaming import runs
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.samples import (
    commit_json,
    make_df,
    issue_json,
    listing_body,
    repo_json,
    search_body,
    write_inputs,
)
from tests.two_days import MONDAY, TWO_DAY_LANDING_ROWS

RAW_TABLE_ROWS = {
    RAW_REPOS: [(1, "alpha"), (2, "beta"), (3, "beta")],
    RAW_COMMITS: [("c1", "alpha", "dev", "work", MONDAY), ("c2", "beta"), ("c3", None)],
    RAW_ISSUES: [(10, "alpha", "a", "open", MONDAY), (11, "beta", "b", "open")],
}
RECORD_TABLE_ROWS = {
    COMMIT_RECORDS: [(1, "c4", "alpha"), (2, None, "alpha"), (2, None, "alpha")]
}
SAME_NAME_REPO_ROWS = {RAW_REPOS: [(7, "alpha", "somebody else")]}

# Run 1 has a duplicate, an empty and a failed page; run 2 has invalid data; run 3 has no pages.
_VALID_COMMITS_BODY = listing_body(
    commit_json("c1"), commit_json("c2"), commit_json("c1")
)
_INVALID_COMMITS_BODY = listing_body(
    commit_json(None), commit_json("c3"), commit_json("c4", message=None)
)
_SEARCH_BODY = search_body(
    repo_json(1, "alpha"), repo_json(2, "beta"), repo_json(1, "alpha")
)
LANDING_TABLE_ROWS = {
    FETCH_RUNS: [(run_id, MONDAY, "python", 3, 3) for run_id in (1, 2, 3, 3)],
    REPO_PAGES: [(1, 1, _SEARCH_BODY), (2, 1, _SEARCH_BODY)],
    COMMIT_PAGES: [
        *[
            (1, "acme", "alpha", 1, _VALID_COMMITS_BODY),
            (2, "acme", "alpha", 1, _INVALID_COMMITS_BODY),
        ]
        * 2,
        (1, "acme", "alpha", 2, "[]"),
        (1, "acme", "alpha", 3, _INVALID_COMMITS_BODY),
        (1, "acme", "beta", 1, None),
    ],
    ISSUE_PAGES: [
        (1, "acme", "beta", 1, listing_body(issue_json(10), issue_json(11))),
        (2, "acme", "alpha", 1, "no JSON"),
    ],
}


def get_scanned_tables(df) -> set[str]:
    files = " ".join(df.inputFiles())
    return {spec.name for spec in (*RAW_TABLES, *MARTS) if f"/{spec.name}" in files}


def test_table_is_recounted_only_after_a_step_writes_it(spark, inputs):
    write_inputs(inputs, RAW_TABLE_ROWS | RECORD_TABLE_ROWS)
    with patch.object(
        queries, "checkpoint", wraps=queries.checkpoint
    ) as checkpoint_spy:
        result_df = queries.publish_marts(spark, inputs)
    assert_matches_statement(result_df.toArrow(), "publish_marts", inputs)

    raw, marts = ({spec.name for spec in specs} for specs in (RAW_TABLES, MARTS))
    counted_tables = [
        get_scanned_tables(call.args[0]) for call in checkpoint_spy.call_args_list
    ]
    assert counted_tables == [
        raw | marts,
        {"dim_repositories", "dim_dates"},
        raw,
        marts,
    ]


def test_reused_counts_handle_duplicate_keys_null_keys_and_empty_tables(spark, inputs):
    null_key_row = {"repo_name": "beta", "fetched_at": clocks.AFTER_LOADS}
    edge_cases = {
        RAW_COMMITS: [*RAW_TABLE_ROWS[RAW_COMMITS], ("c2", "beta"), null_key_row],
        RAW_ISSUES: [],
    }
    result_df = queries.publish_marts(
        spark, write_inputs(inputs, RAW_TABLE_ROWS | RECORD_TABLE_ROWS | edge_cases)
    )
    counts = {(row.table_name, row.step): row[2:] for row in result_df.collect()}

    def get_counts_by_step(table_name):
        return [counts[table_name, step] for step in (1, 2, 3, 4)]

    assert result_df.count() == len(counts) == 28
    assert get_counts_by_step("raw_commits") == [
        (5, 3, 1),
        (5, 3, 1),
        (6, 4, 2),
        (6, 4, 2),
    ]
    assert get_counts_by_step("fact_commits") == [(2, 2, None)] * 3 + [(3, 3, None)]
    assert get_counts_by_step("raw_issues") == [(0, 0, 0)] * 4


def test_merge_report_counts_are_computed_lazily(spark, warehouse):
    def merge_commits(rows):
        return merge_delivery(
            warehouse, {COMMITS: make_df(spark, COMMIT_RECORDS, rows)}
        )

    first_report_df = merge_commits(RECORD_TABLE_ROWS[COMMIT_RECORDS])
    second_report_df = merge_commits([(3, "c4", "beta"), (4, "c5", None)])
    assert get_scanned_tables(first_report_df) == {"raw_commits"}
    assert_same_rows(first_report_df, [("raw_commits", "merged", 1, 1)])
    assert_same_rows(second_report_df, [("raw_commits", "merged", 2, 0)])
    assert merge_delivery(warehouse, {}).isEmpty()


def test_attribution_scans_source_records_once_and_counts_only_tested_models(
    spark, inputs, warehouse
):
    # The SHA "10" collides with the ID of an issue fetched under the same repository name.
    edge_cases = {
        RAW_COMMITS: [("10", "alpha"), ("c9", None)],
        RAW_ISSUES: [(-1, "alpha")],
    }
    landing = Landing(
        spark,
        write_inputs(inputs, TWO_DAY_LANDING_ROWS | SAME_NAME_REPO_ROWS | edge_cases),
    )
    with (
        patch.object(attribution, "spool", wraps=attribution.spool) as spool_spy,
        patch.object(
            build, "count_checks", wraps=build.count_checks
        ) as count_checks_spy,
    ):
        result = attribution.load_and_attribute(landing, warehouse)

    assert not result.failed
    assert_matches_statement(result.report.toArrow(), "attribute_shared_names", inputs)
    assert_same_rows(
        warehouse.read(FACT_COMMITS).select("sha", "repo_id"),
        [
            ("10", None),
            ("c1", 1),
            ("c2", 1),
            ("c3", 2),
            ("c4", 2),
            ("c5", None),
            ("c9", None),
        ],
    )
    assert_same_rows(
        warehouse.read(FACT_ISSUES).select("issue_id", "repo_id"),
        [(-1, None), (10, 1), (11, 1), (12, 2)],
    )
    assert all(warehouse.published(mart).exists() for mart in MARTS)

    counted_tables = {
        check.table
        for call in count_checks_spy.call_args_list
        for check in call.args[1]
    }
    assert counted_tables == {"fact_commits", "fact_issues"}
    spooled_tables = [
        get_scanned_tables(call.args[0]) for call in spool_spy.call_args_list
    ]
    assert spooled_tables == [{"raw_repos"}, {"raw_commits", "raw_issues"}]


def test_attribution_reports_duplicate_and_null_keys_and_does_not_publish_invalid_facts(
    spark, inputs, warehouse
):
    edge_cases = {
        RAW_REPOS: [(1, "alpha"), (2, "alpha"), (None, "beta"), (3, None), (4, None)],
        RAW_COMMITS: [("c1", "alpha"), ("c1", "alpha"), (None, "alpha")],
        RAW_ISSUES: [(10, "beta"), (11, None)],
    }
    result = attribution.load_and_attribute(
        Landing(spark, write_inputs(inputs, edge_cases)), warehouse
    )
    assert result.failed and not warehouse.published(FACT_COMMITS).exists()
    assert_same_rows(result.report.select("record_key"), [("c1",), ("c1",), (None,)])
    assert_same_rows(
        warehouse.read(FACT_ISSUES)["issue_id", "repo_id"], [(10, None), (11, None)]
    )


def test_load_computes_validation_errors_and_rejected_runs_once(
    spark, inputs, warehouse
):
    original_merge_steps = runs.merge_steps
    input_files = {}

    def capture_input_files(warehouse, tables, parsed_pages):
        dataframes = {
            "entries": parsed_pages.commits.select("pos").union(
                parsed_pages.issues.select("pos")
            ),
            "search": parsed_pages.search,
            "faults": parsed_pages.faults(),
            "summary": parsed_pages.summary(),
            "submissions": parsed_pages.submissions(COMMITS),
        }
        input_files.update(
            {name: set(df.inputFiles()) for name, df in dataframes.items()}
        )
        return original_merge_steps(warehouse, tables, parsed_pages)

    with patch.object(runs, "merge_steps", capture_input_files):
        summary_df = runs.load_new_runs(
            Landing(spark, write_inputs(inputs, LANDING_TABLE_ROWS)), warehouse
        )

    expected = [
        (1, "loaded", 3, 6, 2),
        (2, "rejected", 0, 0, 0),
        (3, "loaded", 0, 0, 0),
    ]
    assert_same_rows(summary_df, expected)
    assert_same_rows(warehouse.read(RAW_COMMITS).select("sha"), [("c1",), ("c2",)])
    assert_same_rows(
        warehouse.read(LOAD_FAULTS),
        [
            ("commit_pages", 2, "acme", "alpha", 1, 0, "bad_key"),
            ("commit_pages", 2, "acme", "alpha", 1, 2, "bad_value"),
            ("issue_pages", 2, "acme", "alpha", 1, None, "bad_body"),
        ],
    )
    assert all(input_files.values())
    assert not input_files["entries"] & input_files["faults"]
    assert not input_files["search"] & (
        input_files["summary"] | input_files["submissions"]
    )
