"""Data quality checks and audits for the tables in an input directory."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart import clocks
from forgemart.feeds import FEEDS
from forgemart.functions.dates import date_key, utc_day
from forgemart.models import queries as models
from forgemart.models.catalog import derive_models
from forgemart.operators import checks
from forgemart.quality import audits, changes, freshness, identities
from forgemart.quality.freshness import Freshness
from forgemart.quality.suite import run_suite
from forgemart.runtime import run_in_parallel, union_all
from forgemart.schemas import (
    COMMIT_RECORDS,
    ISSUE_RECORDS,
    ISSUE_STATES,
    LEGACY_ISSUES,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    REPO_RECORDS,
    TableSpec,
)
from forgemart.sources.datasets import read_dataset, read_raw_tables
from forgemart.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 17 data quality checks on the models derived from the raw tables."""
    return run_suite(derive_models(read_raw_tables(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in incoming records and duplicate names in stored repositories."""
    unique_columns = {feed.records: feed.rule.key for feed in FEEDS} | {
        RAW_REPOS: "name"
    }
    return union_all(
        checks.find_duplicate_values(
            read_dataset(spark, data_dir, spec), column
        ).select(_table_name_column(spec), F.lit(column).alias("column_name"), "*")
        for spec, column in unique_columns.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records with a null key or repository name."""
    required_columns = {
        REPO_RECORDS: ["id", "name"],
        COMMIT_RECORDS: ["sha", "repo_name"],
        ISSUE_RECORDS: ["id", "repo_name"],
    }
    return union_all(
        checks.find_null_rows(read_dataset(spark, data_dir, spec), columns).select(
            _table_name_column(spec), "column_name", "seq", "loaded_at"
        )
        for spec, columns in required_columns.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states other than open and closed in stored, incoming and legacy issues."""
    return union_all(
        checks.find_unaccepted_values(
            read_dataset(spark, data_dir, spec), "state", ISSUE_STATES
        ).select(_table_name_column(spec), "*")
        for spec in (RAW_ISSUES, ISSUE_RECORDS, LEGACY_ISSUES)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming commits and issues whose repository or date is missing from the dimensions."""
    child_tables = {
        spec: read_dataset(spark, data_dir, spec).withColumn(
            "date_key", date_key(utc_day(ts_col))
        )
        for spec, ts_col in (
            (COMMIT_RECORDS, "committed_at"),
            (ISSUE_RECORDS, "created_at"),
        )
    }
    parent_tables = {
        "repo_name": models.stg_repos(spark, data_dir),
        "date_key": models.dim_dates(spark, data_dir),
    }
    return union_all(
        checks.find_orphan_rows(child_df, column, parent_df).select(
            _table_name_column(spec),
            F.lit(column).alias("column_name"),
            "seq",
            F.col(column).cast("string").alias("checked_value"),
        )
        for spec, child_df in child_tables.items()
        for column, parent_df in parent_tables.items()
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = clocks.BEFORE_LOADS,
    warn_after: timedelta = Freshness.warn_after,
    error_after: timedelta = Freshness.error_after,
) -> DataFrame:
    """Check each raw table's latest load against the freshness thresholds."""
    thresholds = Freshness(as_of, warn_after, error_after)
    return freshness.table_freshness(read_raw_tables(spark, data_dir), thresholds)


def repo_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = clocks.BEFORE_LOADS
) -> DataFrame:
    """Return the freshness status of each repository."""
    return freshness.repo_freshness(
        *read_raw_tables(spark, data_dir).values(), Freshness(as_of)
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose load volume is far below or above the previous week's median."""
    return freshness.volume_alerts(
        {
            spec.name: read_dataset(spark, data_dir, spec)
            for spec in (RAW_COMMITS, RAW_ISSUES)
        }
    )


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag of commits and issues by load month."""
    _, commits, issues = read_raw_tables(spark, data_dir).values()
    return freshness.load_lag(commits, issues)


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three raw tables."""
    return audits.row_counts(
        {feed.name: read_dataset(spark, data_dir, feed.table) for feed in FEEDS}
    )


def repo_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository names that drop or duplicate fact rows when used as the join key."""
    _, commits, issues = read_raw_tables(spark, data_dir).values()
    return audits.audit_repo_names(models.stg_repos(spark, data_dir), commits, issues)


def renamed_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository names with orphaned activity and resolve each to its repository."""
    _, commits, issues = read_raw_tables(spark, data_dir).values()
    repos = models.stg_repos(spark, data_dir)
    records = read_dataset(spark, data_dir, REPO_RECORDS)
    return identities.resolve_renamed_repos(repos, commits, issues, records)


def author_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author name variants and the canonical name for each."""
    return identities.find_author_name_variants(
        read_dataset(spark, data_dir, RAW_COMMITS)
    )


def record_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored commits and issues with inconsistent states or timestamps."""
    _, commits, issues = read_raw_tables(spark, data_dir).values()
    return audits.find_inconsistent_records(commits, issues)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and string lengths for every column of the raw tables."""
    return audits.profile_columns(read_raw_tables(spark, data_dir))


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged and rejected records in each day's load."""

    def audit_feed(feed):
        inputs = (
            read_dataset(spark, data_dir, spec) for spec in (feed.table, feed.records)
        )
        return changes.merge_effects(feed, *inputs)

    return union_all(
        run_in_parallel(spark, (partial(audit_feed, feed) for feed in FEEDS))
    )


def repo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change history of each repository's name, owner, language and description."""
    versions = changes.repo_versions(read_dataset(spark, data_dir, REPO_RECORDS))
    return Warehouse.temporary(spark).publish("repo_history", versions)


def repo_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renames, transfers and other changes not reflected in the stored repositories."""
    return changes.attribute_drift(
        read_dataset(spark, data_dir, RAW_REPOS),
        read_dataset(spark, data_dir, REPO_RECORDS),
    )


def _table_name_column(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")
