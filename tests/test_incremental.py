"""Tests that incremental updates match a full rebuild, including after an interrupted run."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from forgemart.functions.dates import timestamp_literal, utc_day
from forgemart.models import marts
from forgemart.plans.incremental import (
    DAILY_COMMITS,
    backfill_commits,
    update_issue_facts,
)
from forgemart.schemas import DIM_DATES, ISSUE_RECORDS, LEGACY_COMMITS, RAW_COMMITS
from forgemart.sources.datasets import read_dataset
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.odd_data import make_edge_case_tables
from tests.samples import write_inputs
from tests.stopping import stopping_after
from tests.two_days import MONDAY


@pytest.fixture
def tables(inputs) -> dict:
    edge_case_tables = make_edge_case_tables(seed=4)
    write_inputs(inputs, edge_case_tables)
    return edge_case_tables


def test_issue_facts_are_recomputed_only_for_incoming_records(
    spark, inputs, warehouse, tables
):
    records_df = read_dataset(spark, inputs, ISSUE_RECORDS)
    with stopping_after(writes=3):
        update_issue_facts(warehouse, records_df)
    update_issue_facts(warehouse, records_df)
    with patch.object(marts, "fact_issues", wraps=marts.fact_issues) as fact_issues_spy:
        facts_df = update_issue_facts(warehouse, records_df)

    assert_matches_statement(facts_df.toArrow(), "incremental_fact_issues", inputs)
    date_keys_df = facts_df.select("date_key").distinct()
    assert_same_rows(warehouse.read(DIM_DATES).select("date_key"), date_keys_df)
    recomputed_ids = {
        row.issue_id
        for call in fact_issues_spy.call_args_list
        for row in call.args[0].collect()
    }
    assert recomputed_ids and recomputed_ids <= {
        record[1] for record in tables[ISSUE_RECORDS]
    }


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_retried_backfill_does_not_double_count_commits(
    spark, inputs, warehouse, tables, writes
):
    legacy_df = read_dataset(spark, inputs, LEGACY_COMMITS).withColumn(
        "fetched_at", timestamp_literal(MONDAY)
    )
    with stopping_after(writes):
        backfill_commits(warehouse, legacy_df)
    backfill_commits(warehouse, legacy_df)

    commits_df = warehouse.read(RAW_COMMITS)
    expected_shas = {row[:1] for row in tables[RAW_COMMITS] + tables[LEGACY_COMMITS]}
    assert_same_rows(commits_df.select("sha"), expected_shas)
    expected_counts_df = commits_df.groupBy(utc_day("committed_at")).agg(F.count("*"))
    assert_same_rows(warehouse.read(DAILY_COMMITS), expected_counts_df)
