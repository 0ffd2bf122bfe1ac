"""Streaming results match batch results regardless of input order, batching and restarts."""

from functools import partial
from pathlib import Path

import pytest

from forgemart.feeds import FEEDS
from forgemart.plans.load import LOAD_FAULTS, read_stored_records
from forgemart.runtime import shared_folder
from forgemart.schemas import (
    COMMIT_RECORDS,
    FETCH_RUNS,
    ISSUE_RECORDS,
    RAW_ISSUES,
    REPO_RECORDS,
)
from forgemart.sources.datasets import stream_dataset
from forgemart.sources.landing import Landing
from forgemart.statements import statement
from forgemart.streaming import records
from forgemart.streaming.deliveries import process_available_batches
from forgemart.streaming.runs import load_new_runs
from tests.comparing import assert_matches_statement, assert_same_rows, run_sql
from tests.odd_data import make_edge_case_tables
from tests.samples import add_file, write_inputs
from tests.stopping import stopping_after
from tests.two_days import MONDAY, WEDNESDAY

# Query name -> (streaming job, source table, number of table writes per micro-batch).
STREAMS = {
    "stream_trending_repos": (records.keep_trending, REPO_RECORDS, 2),
    "stream_fact_commits": (records.keep_commit_facts, COMMIT_RECORDS, 1),
    "stream_commit_velocity": (records.keep_commit_velocity, COMMIT_RECORDS, 2),
    "stream_issue_closure": (records.keep_issue_closure, ISSUE_RECORDS, 2),
    "stream_issue_changes": (records.keep_issue_changes, ISSUE_RECORDS, 2),
}


def deliver_with_restarts(
    inputs: str, stream_specs: list, run_stream, writes_per_batch: int
):
    """Stream out-of-order rows in three micro-batches, interrupting and restarting each once.

    The first two are interrupted after their first write. The third is interrupted after its last
    write, before Spark commits the batch to the checkpoint.
    """
    tables = make_edge_case_tables(seed=5)
    write_inputs(
        inputs,
        {spec: rows for spec, rows in tables.items() if spec not in stream_specs},
    )
    for batch_index, writes in enumerate([1, 1, writes_per_batch]):
        for spec in stream_specs:
            add_file(inputs, spec, tables[spec][batch_index::3])
        with stopping_after(writes):
            run_stream()
        result_df = run_stream()
    return result_df


@pytest.mark.parametrize("name", STREAMS)
def test_record_stream_is_exactly_once_across_restarts(spark, inputs, warehouse, name):
    streaming_job, spec, writes_per_batch = STREAMS[name]

    def run_stream():
        return streaming_job(stream_dataset(spark, inputs, spec), warehouse)

    result_df = deliver_with_restarts(inputs, [spec], run_stream, writes_per_batch)
    assert_matches_statement(result_df.toArrow(), name, inputs)


def test_load_monitor_is_exactly_once_across_restarts(spark, inputs, warehouse):
    def run_stream():
        streams = {feed: stream_dataset(spark, inputs, feed.records) for feed in FEEDS}
        return records.monitor_loads(streams, warehouse)

    result_df = deliver_with_restarts(
        inputs, [feed.records for feed in FEEDS], run_stream, 2
    )
    assert_matches_statement(result_df.toArrow(), "stream_load_monitor", inputs)


def test_load_handles_late_and_duplicate_fetch_runs(spark, inputs, warehouse):
    tables = make_edge_case_tables(seed=2)
    runs = sorted(tables.pop(FETCH_RUNS))
    run_stream = partial(
        load_new_runs, Landing(spark, write_inputs(inputs, tables)), warehouse
    )

    add_file(inputs, FETCH_RUNS, runs[1::2])
    run_stream()
    add_file(inputs, FETCH_RUNS, runs[::2])
    expected = run_sql(statement("load_raw"), inputs)
    summary = run_sql(statement("load_summary"), inputs).to_pylist()
    add_file(inputs, FETCH_RUNS, runs[:12])
    with stopping_after(writes=2):
        run_stream()
    run_stream()

    assert_same_rows(read_stored_records(warehouse), expected)
    rejected_ids = [
        (run["batch_id"],) for run in summary if run["status"] == "rejected"
    ]
    assert_same_rows(
        warehouse.read(LOAD_FAULTS).select("batch_id").distinct(), rejected_ids
    )


def test_late_record_corrects_change_log(spark, inputs, warehouse):
    def process_updates(*updates):
        rows = [
            {"seq": seq, "id": 1, "closed_at": closed_at} for seq, closed_at in updates
        ]
        add_file(inputs, ISSUE_RECORDS, rows)
        changes_df = records.keep_issue_changes(
            stream_dataset(spark, inputs, ISSUE_RECORDS), warehouse
        )
        return changes_df.select("seq", "change_type", "closed_at")

    assert_same_rows(
        process_updates((1, None), (9, WEDNESDAY)), [(9, "closed", WEDNESDAY)]
    )
    assert_same_rows(process_updates((5, MONDAY)), [(5, "closed", MONDAY)])


def test_backlog_is_processed_one_file_per_batch_with_aqe_enabled(
    spark, inputs, warehouse
):
    """Joins rely on adaptive query execution to handle skew, but stateful streams disable it."""
    for seq in range(3):
        add_file(inputs, ISSUE_RECORDS, [(seq,)])
    observed_batches = []

    def record_batch(batch_df, _):
        aqe_enabled = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        observed_batches.append((batch_df.count(), aqe_enabled))

    stream = stream_dataset(spark, inputs, ISSUE_RECORDS, files_per_delivery=1)
    process_available_batches(stream, warehouse, "backlog", record_batch)
    process_available_batches(stream, warehouse, "backlog", record_batch)
    assert observed_batches == [(1, "true")] * 3


def test_micro_batch_writes_only_affected_counters_and_cleans_up_temp_files(
    spark, inputs, warehouse
):
    add_file(inputs, RAW_ISSUES, [(key, f"repo {key}") for key in range(200)])
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    temp_dirs_before = set(checkpoint_dir.glob("forgemart-*"))
    for key in (1, 2):
        add_file(inputs, ISSUE_RECORDS, [{"seq": key, "id": key, "closed_at": MONDAY}])
        counts_df = records.keep_issue_closure(
            stream_dataset(spark, inputs, ISSUE_RECORDS), warehouse
        )
    assert_same_rows(counts_df.groupBy().sum(), [(2, 198)])
    closure_table = warehouse.table(records.CLOSURE)
    assert_same_rows(
        closure_table.scan(closure_table.versions()[-1]), [("repo 2", 1, 0)]
    )
    assert set(checkpoint_dir.glob("forgemart-*")) == temp_dirs_before
