"""End-to-end CLI tests covering scheduled jobs and ad hoc queries."""

import pytest

from forgemart.catalog import named_queries
from forgemart.cli import main
from forgemart.quality.queries import raw_row_counts
from forgemart.schemas import (
    FETCH_RUNS,
    ISSUE_RECORDS,
    LEGACY_COMMITS,
    PAGE_TABLES,
    RAW_COMMITS,
    RAW_REPOS,
    REPO_RECORDS,
)
from forgemart.sources.datasets import dataset_path
from tests.comparing import assert_same_rows
from tests.samples import add_file, make_df, write_inputs
from tests.two_days import MONDAY, TWO_DAY_LANDING_ROWS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command against the test warehouse and return its exit code and output rows."""

    def run_command(*args):
        exit_code = main([*args, "--warehouse", str(tmp_path / "warehouse")], spark)
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return exit_code, [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_load_build_and_query(spark, run, inputs, tmp_path):
    write_inputs(inputs, TWO_DAY_LANDING_ROWS)
    expected_runs = [["2", "loaded", "2", "2", "2"], ["1", "loaded", "3", "6", "5"]]
    assert run("load-new", "--landing", inputs) == (0, expected_runs)
    assert run("build")[0] == 0

    query = "SELECT count(*) FROM fact_commits JOIN dim_dates USING (date_key) WHERE month = 3"
    assert run("sql", query) == (0, [["4"]])
    exit_code, freshness_rows = run(
        "freshness", "--now", "2024-03-06T08:00", "--warn-after", "1"
    )
    assert exit_code == 0 and {row[-1] for row in freshness_rows} == {"warn"}
    assert_same_rows(raw_row_counts(spark, str(tmp_path / "warehouse")), [(3, 5, 3)])


def test_daily_job_handles_partitioned_pages_and_duplicate_repo_name(
    spark, run, inputs
):
    add_file(inputs, RAW_REPOS, [(7, "alpha", "somebody else")])
    add_file(inputs, FETCH_RUNS, TWO_DAY_LANDING_ROWS[FETCH_RUNS])
    for spec in PAGE_TABLES:
        writer = make_df(spark, spec, TWO_DAY_LANDING_ROWS[spec]).write.partitionBy(
            "batch_id"
        )
        writer.parquet(dataset_path(inputs, spec.name))

    exit_code, report = run(
        "run", "--landing", inputs, "--origin", inputs, "--new-only", "--quarantine"
    )
    assert exit_code == 0
    assert ["load", "raw_commits", "done", "8"] in report
    assert ["build", "fact_commits", "pass", "3"] in report


def test_failed_data_test_exits_nonzero_and_prints_report(run, inputs):
    issue = {
        "seq": 1,
        "id": 10,
        "repo_name": "alpha",
        "state": "merged",
        "loaded_at": MONDAY,
    }
    write_inputs(inputs, {ISSUE_RECORDS: [issue]})
    exit_code, report = run("merge", "--input", inputs)
    assert exit_code == 1 and ["stg_issues", "fail", "1", "1"] in report
    exit_code, report = run("test")
    assert exit_code == 1 and len(report) == 17
    assert run("build", "--quarantine")[0] == 0


def test_stream_and_backfill_initialize_from_origin(run, inputs):
    tables = {
        RAW_REPOS: [(1, "alpha", "acme", 5), (2, "beta", "acme", 3)],
        REPO_RECORDS: [(1, 2, "renamed", "acme", 8)],
        RAW_COMMITS: [("c1", "alpha", "dev", "work", MONDAY)],
        LEGACY_COMMITS: [(sha, "alpha", "dev", "work", MONDAY) for sha in ("c0", "c1")],
    }
    path_args = "--input", write_inputs(inputs, tables), "--origin", inputs
    expected_trending = [["1", "2", "beta", "8"], ["2", "1", "alpha", "5"]]
    assert run("stream", "trending", *path_args) == (0, expected_trending)
    assert run("backfill", *path_args) == (0, [["2024-03-04", "1", "1", "2"]])


def test_query_writes_full_result_regardless_of_row_limit(spark, inputs, tmp_path):
    write_inputs(inputs, {RAW_REPOS: [(1, "alpha", "acme", 5), (2, "beta", "acme", 7)]})
    output_path = str(tmp_path / "result")
    options = ["--input", inputs, "--rows", "1", "--output", output_path]
    assert main(["query", "trending_repos", *options], spark) == 0
    assert_same_rows(spark.read.parquet(output_path), [(1, "beta", 7), (2, "alpha", 5)])


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(named_queries())
