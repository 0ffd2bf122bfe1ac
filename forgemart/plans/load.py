"""Jobs that load the landed pages of completed fetch runs into the three raw tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import FEEDS, Feed
from forgemart.ingest.reading import SUBMISSION_TYPE, Reading
from forgemart.operators.joins import KeyFilter
from forgemart.plans.merging import merge_into, with_position_columns
from forgemart.plans.prepare import prepare_raw_tables
from forgemart.runtime import run_in_parallel, union_all
from forgemart.schemas import TableSpec
from forgemart.sources.landing import Landing
from forgemart.sources.tables import conform_to_schema
from forgemart.sources.warehouse import Warehouse

# Raw table specs extended with lineage columns that identify each row's source submissions.
TRACED_TABLES = {
    feed: with_position_columns(feed.table, feed.rule, "submission", SUBMISSION_TYPE)
    for feed in FEEDS
}

LOAD_RUNS = TableSpec(
    "load_runs",
    "batch_id bigint, status string, repos bigint, commits bigint, issues bigint",
    ("batch_id",),
)
LOAD_FAULTS = TableSpec(
    "load_faults",
    "table_name string, batch_id bigint, owner string, repo string, page int, pos int, "
    "reason string",
    ("batch_id",),
)

# A common schema for all raw tables, followed by the mapping of raw column names to it.
COMMON_RECORD = TableSpec(
    "any_record",
    "table_name string, record_key string, repo_name string, actor string, content string, "
    "event_at timestamp, stars int, forks int, state string, closed_at timestamp, "
    "fetched_at timestamp",
)
_COMMON_COLUMN_NAMES = {
    "id": "record_key",
    "sha": "record_key",
    "name": "repo_name",
    "owner": "actor",
    "author_name": "actor",
    "description": "content",
    "message": "content",
    "title": "content",
    "committed_at": "event_at",
    "created_at": "event_at",
}


def load(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Merge every error-free run and return each run's status and record counts.

    The summary is stored in ``load_runs``. A run with errors is skipped entirely, and its errors
    are written to ``load_faults``. Merges are idempotent, so an interrupted load can simply be
    rerun.
    """
    merge_all_runs(landing, warehouse)
    return warehouse.read(LOAD_RUNS)


def merge_all_runs(landing: Landing, warehouse: Warehouse) -> Reading:
    """Perform the same writes as ``load``, but return the ``Reading`` for downstream queries."""
    reading = _prepare_and_read(warehouse, landing, landing.runs())
    merge_tasks = merge_steps(warehouse, {feed: feed.table for feed in FEEDS}, reading)
    report_tasks = [
        lambda: warehouse.table(LOAD_RUNS).replace(reading.summary()),
        lambda: warehouse.table(LOAD_FAULTS).replace(reading.faults()),
    ]
    run_in_parallel(warehouse.spark, merge_tasks + report_tasks)
    return reading


def load_stepwise(
    landing: Landing,
    warehouse: Warehouse,
    language: str = "python",
    num_repos: int = 50,
    max_commit_pages: int = 1,
) -> DataFrame:
    """Load one language's runs with shared limits, keeping records up to each run's first error.

    A run saves its repositories first, then each repository's commits and issues. Returns where
    each run stopped, how many records it saved, and how many rows it inserted.
    """
    limits = {
        "num_repos": F.lit(num_repos),
        "max_commit_pages": F.lit(max_commit_pages),
    }
    runs = landing.runs().filter(F.col("language") == language).withColumns(limits)
    reading = _prepare_and_read(warehouse, landing, runs)
    merge_tasks = merge_steps(warehouse, TRACED_TABLES, reading, stepwise=True)
    report_tasks = [lambda: warehouse.table(LOAD_FAULTS).replace(reading.faults())]
    run_in_parallel(warehouse.spark, merge_tasks + report_tasks)

    source_batch_ids = union_all(
        warehouse.read(spec).select("first_submission.batch_id")
        for spec in TRACED_TABLES.values()
    )
    insert_counts = source_batch_ids.groupBy("batch_id").agg(
        F.count("*").alias("inserted")
    )
    return (
        reading.stepwise_summary()
        .join(insert_counts, "batch_id", "left")
        .fillna(0, ["inserted"])
    )


def read_stored_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three raw tables, conformed to a common schema."""
    return union_all(
        conform_to_schema(
            df.withColumnsRenamed(_COMMON_COLUMN_NAMES).withColumn(
                "table_name", F.lit(name)
            ),
            COMMON_RECORD,
        )
        for name, df in warehouse.read_raw_tables().items()
    )


def merge_steps(
    warehouse: Warehouse,
    tables: Mapping[Feed, TableSpec],
    reading: Reading,
    stepwise: bool = False,
) -> list[Callable[[], None]]:
    """Return one merge task per feed. The tasks are independent and can run in parallel."""

    def merge_feed(feed):
        records = reading.submissions(feed, stepwise)
        key_filter = KeyFilter(reading.entries(feed), [feed.rule.key])
        merge_into(
            warehouse.table_to_change(tables[feed]),
            records,
            feed.rule,
            "submission",
            key_filter,
        )

    return [partial(merge_feed, feed) for feed in tables]


def _prepare_and_read(
    warehouse: Warehouse, landing: Landing, runs: DataFrame
) -> Reading:
    tasks = [
        partial(Reading.stored, landing, runs),
        partial(prepare_raw_tables, warehouse),
    ]
    return run_in_parallel(warehouse.spark, tasks)[0].validated()
