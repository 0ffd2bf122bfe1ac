"""Query entry points that run each job on an input directory, in its own temporary warehouse."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart import clocks
from forgemart.feeds import COMMITS, FEEDS, ISSUES, REPOS, Feed, stamped
from forgemart.functions.dates import timestamp_literal
from forgemart.operators.joins import KeyFilter
from forgemart.plans import (
    attribution,
    build,
    daily,
    incremental,
    load,
    prepare,
    snapshots,
)
from forgemart.plans.dashboard import refresh_dashboard
from forgemart.plans.merging import merge_into, merge_records, with_position_columns
from forgemart.quality.audits import row_counts
from forgemart.quality.changes import version_diff
from forgemart.quality.freshness import Freshness
from forgemart.runtime import checkpoint, run_in_parallel, union_all
from forgemart.schemas import (
    COMMIT_RECORDS,
    ISSUE_RECORDS,
    LEGACY_COMMITS,
    LEGACY_ISSUES,
    MARTS,
    RAW_COMMITS,
    RAW_ISSUES,
)
from forgemart.sources.datasets import read_dataset
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all completed fetch runs and return the rows of the three raw tables."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load.load(Landing(spark, data_dir), warehouse)
    return load.read_stored_records(warehouse)


def standalone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse one repository at a time and report each run's progress."""
    return load.load_stepwise(Landing(spark, data_dir), Warehouse.temporary(spark))


def full_elt_run(
    spark: SparkSession, data_dir: str, as_of: datetime = clocks.AFTER_LOADS
) -> DataFrame:
    """Load, build, test and check freshness, returning one row per stage and table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data_dir)
    return daily.load_and_build(landing, warehouse, Freshness(as_of)).report


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from only the flat records and return its tables' row counts."""
    warehouse = Warehouse.temporary(spark)
    daily.merge_delivery(warehouse, _read_all_records(spark, data_dir))
    return row_counts({feed.name: warehouse.read(feed.table) for feed in FEEDS})


def prepare_raw_tables(
    spark: SparkSession, data_dir: str, now: datetime = clocks.MIGRATION
) -> DataFrame:
    """Run the schema migration twice on a legacy warehouse and describe the resulting columns."""
    warehouse = Warehouse.temporary(spark)
    legacy_specs = {RAW_COMMITS: LEGACY_COMMITS, RAW_ISSUES: LEGACY_ISSUES}
    run_in_parallel(
        spark,
        [
            partial(
                warehouse.save,
                raw_spec.name,
                read_dataset(spark, data_dir, legacy_spec),
            )
            for raw_spec, legacy_spec in legacy_specs.items()
        ],
    )
    prepare.prepare_raw_tables(warehouse, now)
    prepare.prepare_raw_tables(warehouse, now + timedelta(days=1))
    return prepare.describe_raw_tables(warehouse)


def evolve_raw_schema(
    spark: SparkSession, data_dir: str, now: datetime = clocks.MIGRATION
) -> DataFrame:
    """Migrate the legacy issue table, merge the records into it, and rerun the migration."""
    warehouse = Warehouse.temporary(spark)
    warehouse.save(RAW_ISSUES.name, read_dataset(spark, data_dir, LEGACY_ISSUES))
    prepare.prepare_table(warehouse, RAW_ISSUES, now)
    merge_records(warehouse, ISSUES, read_dataset(spark, data_dir, ISSUE_RECORDS))
    prepare.prepare_table(warehouse, RAW_ISSUES, now + timedelta(days=1))
    return warehouse.read(RAW_ISSUES)


def stamp_fetched_at(
    spark: SparkSession, data_dir: str, load_time: datetime | None = None
) -> DataFrame:
    """Return commit records with ``fetched_at`` set to ``load_time``, or to their own load time."""
    return stamped(read_dataset(spark, data_dir, COMMIT_RECORDS), load_time)


def upsert_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert repository records, updating only stars, forks and load time for existing ids."""
    return _merge_and_read(spark, data_dir, REPOS)


def insert_new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new commit records, keeping the first row written for each sha."""
    return _merge_and_read(spark, data_dir, COMMITS)


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert issue records, updating only ``state`` and ``closed_at`` for existing ids."""
    return _merge_and_read(spark, data_dir, ISSUES)


def issue_version_diff(
    spark: SparkSession, data_dir: str, cutoff: datetime = clocks.MID_LOADS
) -> DataFrame:
    """Merge the issue records in two batches split at ``cutoff`` and diff the table versions."""
    records = stamped(read_dataset(spark, data_dir, ISSUE_RECORDS))
    is_before_cutoff = F.col("fetched_at") < timestamp_literal(cutoff)
    spec = with_position_columns(RAW_ISSUES, ISSUES.rule, "seq", "bigint")
    table = Warehouse.temporary(spark, data_dir).table(spec)
    merge_into(table, records.filter(is_before_cutoff), ISSUES.rule, "seq")
    old_version = table.versions()[-1].number
    merge_into(table, records.filter(~is_before_cutoff), ISSUES.rule, "seq")

    key_filter = KeyFilter(records.filter(~is_before_cutoff), spec.key)
    old_df = key_filter.candidates(table.read(old_version))
    new_df = key_filter.candidates(table.read())
    return version_diff(old_df, new_df, "id", ISSUES.rule.updated).withColumnRenamed(
        "id", "issue_id"
    )


def merge_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all flat records, then build and test, returning one row per table and model."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return daily.merge_and_build(warehouse, _read_all_records(spark, data_dir)).report


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the seven models, skipping those downstream of a failure."""
    return build.build(Warehouse.temporary(spark, data_dir)).report


def build_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, quarantining the rows that would fail its data tests."""
    return build.build_with_quarantine(
        Warehouse.temporary(spark, data_dir)
    ).report.drop("failures")


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven models without tests and count their rows, querying each by name in SQL."""
    build.build_without_tests(Warehouse.temporary(spark, data_dir))
    return build.describe_published(spark)


def materialize_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging views and count each view's rows per repository name in SQL."""
    build.register_views(Warehouse.temporary(spark, data_dir))
    return union_all(
        spark.sql(
            f"SELECT '{view}' AS model, repo_name, count(*) AS row_count FROM {view} GROUP BY 2"
        )
        for view in ("stg_repos", "stg_commits", "stg_issues")
    )


def materialize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and count commits and issues per owner and year with a SQL star join."""
    build.build_without_tests(Warehouse.temporary(spark, data_dir))
    return spark.sql("""
        SELECT owner, year, sum(commits) AS commits, sum(issues) AS issues
        FROM (
            SELECT repo_id, date_key, count(*) AS commits, 0 AS issues
            FROM fact_commits GROUP BY repo_id, date_key
            UNION ALL
            SELECT repo_id, date_key, 0, count(*) FROM fact_issues GROUP BY repo_id, date_key
        )
        LEFT JOIN dim_repositories USING (repo_id)
        LEFT JOIN dim_dates USING (date_key)
        GROUP BY owner, year
    """)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts, then publish and return the rows of the three dashboard cards."""
    warehouse = Warehouse.temporary(spark, data_dir)
    build.build_without_tests(warehouse)
    return refresh_dashboard(warehouse)


def publish_marts(
    spark: SparkSession, data_dir: str, load_time: datetime = clocks.AFTER_LOADS
) -> DataFrame:
    """Report table stats as readers see them after a quarantine build, build, merge and rebuild."""
    warehouse = Warehouse.temporary(spark, data_dir)
    records = _read_all_records(spark, data_dir)
    merge = partial(daily.merge_delivery, records=records, load_time=load_time)
    steps = [
        build.build_with_quarantine,
        build.build,
        merge,
        build.build_with_quarantine,
    ]

    def compute_table_stats(step_number: int, name: str, df: DataFrame) -> DataFrame:
        is_raw = "fetched_at" in df.columns
        loaded_count = (
            F.count_if(F.col("fetched_at") == timestamp_literal(load_time))
            if is_raw
            else F.lit(None)
        )
        return df.select(
            F.lit(step_number).alias("step"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("key_count"),
            loaded_count.cast("bigint").alias("stamped"),
        )

    step_stats, previous_files = [], {}
    for step_number, step in enumerate(steps, start=1):
        step(warehouse)
        # Read the marts directly by path, as an external tool would.
        marts = {
            spec.name: spark.read.parquet(f"{warehouse.root}/{spec.name}")
            for spec in MARTS
        }
        tables = warehouse.read_raw_tables() | marts
        # Every write creates new file names, so stats can be reused if the file set is unchanged.
        files = {name: set(df.inputFiles()) for name, df in tables.items()}
        unchanged = [name for name in tables if files[name] == previous_files.get(name)]
        table_stats = [
            compute_table_stats(step_number, name, tables[name])
            for name in tables
            if name not in unchanged
        ]
        if unchanged:
            reused_stats = step_stats[-1].filter(F.col("table_name").isin(unchanged))
            table_stats.append(reused_stats.withColumn("step", F.lit(step_number)))
        step_stats.append(checkpoint(union_all(table_stats)))
        previous_files = files
    return union_all(step_stats)


def attribute_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then attribute records with an ambiguous repository name to their source repository."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data_dir)
    return attribution.load_and_attribute(landing, warehouse).report


def daily_repo_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Return each repository's star, commit and issue counts as of the end of each load day."""
    warehouse = Warehouse.temporary(spark, data_dir)
    records = _read_all_records(spark, data_dir)
    return snapshots.snapshot_repos(warehouse, records, first_day, last_day)


def incremental_fact_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the issue fact table, then update it incrementally from the issue records."""
    records = read_dataset(spark, data_dir, ISSUE_RECORDS)
    return incremental.update_issue_facts(Warehouse.temporary(spark, data_dir), records)


def backfill_commit_days(
    spark: SparkSession, data_dir: str, now: datetime = clocks.BEFORE_LOADS
) -> DataFrame:
    """Backfill missing commits from the legacy warehouse and return the affected days' counts."""
    commits = read_dataset(spark, data_dir, LEGACY_COMMITS).withColumn(
        "fetched_at", timestamp_literal(now)
    )
    return incremental.backfill_commits(Warehouse.temporary(spark, data_dir), commits)


def _read_all_records(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_dataset(spark, data_dir, feed.records) for feed in FEEDS}


def _merge_and_read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark, data_dir)
    merge_records(warehouse, feed, read_dataset(spark, data_dir, feed.records))
    return warehouse.read(feed.table)
