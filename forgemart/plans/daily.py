"""End-to-end daily pipelines, from landed pages or flat records to a tested star schema."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import FEEDS, Feed
from forgemart.plans.build import JobResult, build
from forgemart.plans.load import LOAD_FAULTS, load
from forgemart.plans.merging import merge_records
from forgemart.plans.prepare import prepare_raw_tables
from forgemart.quality.freshness import Freshness, table_freshness
from forgemart.runtime import run_in_parallel, create_summary_df, union_all
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_and_build(
    landing: Landing,
    warehouse: Warehouse,
    freshness: Freshness,
    transform: bool = True,
    load_job: Callable[[Landing, Warehouse], DataFrame] = load,
    build_job: Callable[[Warehouse], JobResult] = build,
) -> JobResult:
    """Load, build and check freshness, with one report row per stage and table.

    A failed build does not roll back the load, but skips the freshness stage. Stale data is
    reported but never fails the job. If ``transform`` is false, the job ends after the load. Pass
    ``load_new_runs`` as ``load_job`` to load incrementally, or ``build_with_quarantine`` as
    ``build_job`` to quarantine invalid rows.
    """
    runs = load_job(landing, warehouse)
    if rejected_count := runs.filter(F.col("status") == "rejected").count():
        log.warning(
            "rejected fetch runs: %d; the table %s tells why",
            rejected_count,
            LOAD_FAULTS.name,
        )
    totals = runs.agg(
        *(
            F.coalesce(F.sum(feed.name), F.lit(0)).alias(feed.table.name)
            for feed in FEEDS
        )
    )
    load_counts = totals.unpivot([], None, "subject", "amount").withColumn(
        "status", F.lit("done")
    )
    load_report = _stage_report("load", load_counts, "subject", "amount")
    if not transform:
        return JobResult(load_report, failed=False)

    build_result = build_job(warehouse)
    if build_result.failed:
        skipped = [
            {"table_name": feed.table.name, "status": "skipped"} for feed in FEEDS
        ]
        freshness_report = create_summary_df(
            warehouse.spark, skipped, "table_name string, status string"
        )
        freshness_report = freshness_report.withColumn("age_seconds", F.lit(None))
    else:
        freshness_report = table_freshness(warehouse.read_raw_tables(), freshness)
    stage_reports = [
        load_report,
        _stage_report("build", build_result.report, "model", "row_count"),
        _stage_report("freshness", freshness_report, "table_name", "age_seconds"),
    ]
    return JobResult(union_all(stage_reports), build_result.failed)


def merge_delivery(
    warehouse: Warehouse,
    records: Mapping[Feed, DataFrame],
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge flat records into the raw tables, creating the tables if needed.

    Returns each table's row count and, as ``failures``, its quarantined record count. Both are
    evaluated lazily, against the table versions produced by this merge. The job is idempotent and
    can be rerun after an interruption: completed merges become no-ops. If given, ``load_time``
    overrides the records' own load time.
    """

    def merge_feed(feed):
        quarantined = merge_records(warehouse, feed, records[feed], load_time)
        return warehouse.read(feed.table).select(
            F.lit(feed.table.name).alias("subject"),
            F.lit("merged").alias("status"),
            F.count("*").alias("row_count"),
            quarantined.select(F.count("*")).scalar().alias("failures"),
        )

    prepare_raw_tables(warehouse)
    feed_reports = run_in_parallel(
        warehouse.spark, (partial(merge_feed, feed) for feed in records)
    )
    schema = "subject string, status string, row_count bigint, failures bigint"
    return union_all([create_summary_df(warehouse.spark, [], schema), *feed_reports])


def merge_and_build(
    warehouse: Warehouse,
    records: Mapping[Feed, DataFrame],
    load_time: datetime | None = None,
) -> JobResult:
    """Merge a batch of records, then build the models, with one report row per table and model."""
    merge_report = merge_delivery(warehouse, records, load_time)
    build_result = build(warehouse)
    return JobResult(merge_report.union(build_result.report), build_result.failed)


def _stage_report(
    stage: str, df: DataFrame, subject_col: str, amount_col: str
) -> DataFrame:
    return df.select(
        F.lit(stage).alias("stage"),
        F.col(subject_col).alias("subject"),
        "status",
        F.col(amount_col).alias("amount"),
    )
