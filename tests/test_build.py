"""Tests that builds publish passing models and withhold failed models and their dependents."""

from forgemart.models.catalog import derive_models
from forgemart.plans.build import build, build_with_quarantine
from forgemart.quality.suite import run_suite
from forgemart.schemas import (
    DIM_REPOSITORIES,
    FACT_COMMITS,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
)
from tests.comparing import assert_same_rows
from tests.samples import make_df, write_inputs
from tests.two_days import MONDAY, WEDNESDAY

VALID_INPUTS = {
    RAW_REPOS: [(1, "alpha"), (2, "beta")],
    RAW_COMMITS: [
        ("c1", "alpha", "dev", "work", MONDAY),
        ("c2", "alpha", "dev", "work", WEDNESDAY),
        ("c3", "renamed", None, None, None),
    ],
    RAW_ISSUES: [(10, "alpha", "a", "open", MONDAY), (11, "beta", "b", None, MONDAY)],
}
DUPLICATE_NAME_REPO = {RAW_REPOS: [(3, "alpha")]}
MERGED_ISSUES = {
    RAW_ISSUES: [(12, "beta", "c", "merged"), (13, "alpha", "d", "merged")]
}


def inputs_with_extra_rows(extra_rows: dict) -> dict:
    return {
        spec: rows + extra_rows.get(spec, []) for spec, rows in VALID_INPUTS.items()
    }


def raw_tables(spark, extra_rows: dict) -> dict:
    return {
        spec.name: make_df(spark, spec, rows)
        for spec, rows in inputs_with_extra_rows(extra_rows).items()
    }


def non_passing_models(result) -> dict:
    rows = result.report.filter("status <> 'pass'").collect()
    return {row.model: (row.status, row.failures) for row in rows}


def test_failed_and_skipped_marts_keep_previous_versions(spark, warehouse):
    assert not build(warehouse, raw_tables(spark, {})).failed
    original_fact_files = sorted(warehouse.read(FACT_COMMITS).inputFiles())

    result = build(warehouse, raw_tables(spark, DUPLICATE_NAME_REPO))
    assert result.failed
    assert non_passing_models(result) == {
        "fact_commits": ("fail", 2),
        "fact_issues": ("fail", 1),
    }
    assert warehouse.read(DIM_REPOSITORIES).count() == 3

    result = build(warehouse, raw_tables(spark, MERGED_ISSUES))
    skipped = dict.fromkeys(
        ["dim_dates", "fact_commits", "fact_issues"], ("skipped", None)
    )
    assert result.failed
    assert non_passing_models(result) == {"stg_issues": ("fail", 1)} | skipped
    assert warehouse.read(DIM_REPOSITORIES).count() == 2

    assert sorted(warehouse.read(FACT_COMMITS).inputFiles()) == original_fact_files
    assert spark.sql("SELECT * FROM fact_commits").count() == 3


def test_build_with_quarantine_passes_and_records_reasons(spark, inputs, warehouse):
    write_inputs(inputs, inputs_with_extra_rows(DUPLICATE_NAME_REPO | MERGED_ISSUES))
    assert not build_with_quarantine(warehouse).failed
    assert_same_rows(
        warehouse.read(RAW_ISSUES.extended("reason string", "quarantine_issues"))[
            "id", "reason"
        ],
        [(10, "shared_repo_name"), (12, "unaccepted_state"), (13, "shared_repo_name")],
    )
    assert_same_rows(warehouse.read(FACT_COMMITS).select("sha"), [("c3",)])


def test_each_data_test_type_detects_violations(spark):
    invalid_rows = {RAW_COMMITS: [("c3",), ("c3",), (None,), (None,)]} | MERGED_ISSUES
    models = derive_models(raw_tables(spark, invalid_rows))
    models["dim_repositories"] = models["dim_repositories"].filter("repo_id <> 1")
    models["dim_dates"] = models["dim_dates"].filter("date_key <> 20240306")

    report = run_suite(models).collect()
    assert len(report) == 17
    assert_same_rows(
        [row[:4] for row in report if row.status == "fail"],
        [
            ("stg_commits", "sha", "unique", 1),
            ("stg_commits", "sha", "not_null", 2),
            ("stg_issues", "state", "accepted_values", 1),
            ("fact_commits", "sha", "unique", 1),
            ("fact_commits", "sha", "not_null", 2),
            ("fact_commits", "repo_id", "relationships", 2),
            ("fact_commits", "date_key", "relationships", 1),
            ("fact_issues", "repo_id", "relationships", 2),
        ],
    )
