"""Query wrappers that run each stream over an input directory in its own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from forgemart.feeds import FEEDS
from forgemart.plans.load import read_stored_records
from forgemart.schemas import COMMIT_RECORDS, ISSUE_RECORDS, REPO_RECORDS
from forgemart.sources.datasets import stream_dataset
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse
from forgemart.streaming import records
from forgemart.streaming.runs import load_new_runs


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load completed fetch runs incrementally and return the rows of the raw tables."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load_new_runs(Landing(spark, data_dir), warehouse)
    return read_stored_records(warehouse)


def stream_trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most starred repositories from a stream of repository records."""
    stream = stream_dataset(spark, data_dir, REPO_RECORDS)
    return records.keep_trending(stream, Warehouse.temporary(spark, data_dir))


def stream_fact_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows added by a stream of commit records."""
    stream = stream_dataset(spark, data_dir, COMMIT_RECORDS)
    return records.keep_commit_facts(stream, Warehouse.temporary(spark, data_dir))


def stream_commit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily commit counts, handling duplicate and late-arriving records."""
    stream = stream_dataset(spark, data_dir, COMMIT_RECORDS)
    return records.keep_commit_velocity(stream, Warehouse.temporary(spark, data_dir))


def stream_issue_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain closed and open issue counts per repository as issues close and reopen."""
    stream = stream_dataset(spark, data_dir, ISSUE_RECORDS)
    return records.keep_issue_closure(stream, Warehouse.temporary(spark, data_dir))


def stream_issue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of close and reopen events from a stream of issue records."""
    stream = stream_dataset(spark, data_dir, ISSUE_RECORDS)
    return records.keep_issue_changes(stream, Warehouse.temporary(spark, data_dir))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and invalid records in the three record streams, per load day."""
    streams = {feed: stream_dataset(spark, data_dir, feed.records) for feed in FEEDS}
    return records.monitor_loads(streams, Warehouse.temporary(spark))
