"""Jobs that update derived tables incrementally instead of rebuilding them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import ISSUES
from forgemart.functions.dates import MICROS_PER_DAY, utc_day
from forgemart.models import marts, staging
from forgemart.operators.joins import KeyFilter, lookup, unseen
from forgemart.plans.build import SCREENED_MARKER, split_invalid_rows
from forgemart.plans.merging import merge_records
from forgemart.runtime import checkpoint, spool
from forgemart.schemas import (
    DIM_DATES,
    DIM_REPOSITORIES,
    FACT_ISSUES,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    TableSpec,
)
from forgemart.sources.tables import conform_to_schema
from forgemart.sources.warehouse import Warehouse

QUARANTINED_ISSUES = RAW_ISSUES.extended("reason string", "quarantine_issues")
DAILY_COMMITS = TableSpec(
    "daily_commits", "date_day date, num_commits bigint", ("date_day",)
)


def update_issue_facts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge issue records into the raw table, update their facts, and return the full fact table.

    A missing fact table is first built from the raw issues. After that, only the issues in
    ``records`` are recomputed, using the published repository dimension if it exists. If the fact
    table was built with quarantine enabled, invalid issues go to the quarantine table instead.
    """
    fact_table = warehouse.published(FACT_ISSUES)
    date_dim = warehouse.published(DIM_DATES)
    raw_repos = warehouse.read(RAW_REPOS)
    repo_dim = warehouse.published(DIM_REPOSITORIES)
    repos = repo_dim.read() if repo_dim.exists() else staging.stg_repos(raw_repos)

    def build_facts(issues: DataFrame) -> DataFrame:
        # Write the date dimension first so an interrupted job cannot leave orphaned date keys.
        existing_dates = date_dim.read().select("date_day")
        date_dim.replace(
            marts.build_date_dimension(
                _creation_days(issues).union(existing_dates).distinct()
            )
        )
        return marts.fact_issues(staging.stg_issues(issues), repos)

    if not fact_table.exists():
        fact_table.replace(build_facts(warehouse.read(RAW_ISSUES)))
    merge_records(warehouse, ISSUES, records)
    candidates = KeyFilter(records, ["id"]).candidates(warehouse.read(RAW_ISSUES))
    issues = spool(
        lookup(candidates, records.select("id").distinct(), "id", "left_semi")
    )

    issue_ids = issues.select("id")
    marker = SCREENED_MARKER if fact_table.has_mark(SCREENED_MARKER) else None
    if marker:
        valid, invalid = split_invalid_rows(
            warehouse.read_raw_tables() | {RAW_ISSUES.name: issues}
        )
        warehouse.published(QUARANTINED_ISSUES).replace_keys(
            issue_ids, invalid["issues"]
        )
        issues = valid[RAW_ISSUES.name]
    return fact_table.replace_keys(
        issue_ids.toDF("issue_id"), build_facts(issues), marker
    )


def backfill_commits(warehouse: Warehouse, commits: DataFrame) -> DataFrame:
    """Insert missing commits into the raw table and update ``daily_commits`` for their days.

    ``commits`` must have the raw table's columns and be unique by sha. Returns the counts for the
    affected days. Counts are written before the commits, as totals rather than deltas, so
    retrying after a failure between the two writes is idempotent.
    """
    commits_table = warehouse.table_to_change(RAW_COMMITS)
    counts_table = warehouse.table(DAILY_COMMITS)
    new_commits = checkpoint(unseen(commits, commits_table.read(), RAW_COMMITS.key))
    if counts_table.exists():
        previous_counts = checkpoint(
            _commits_per_day(filter_to_matching_days(commits_table.read(), new_commits))
        )
    else:
        previous_counts = counts_table.scan(
            counts_table.replace(_commits_per_day(commits_table.read()))
        )
    added_counts = _commits_per_day(new_commits).withColumnRenamed(
        "num_commits", "commits_added"
    )
    updated_counts = lookup(
        added_counts, previous_counts, "date_day", match_nulls=True
    ).selectExpr(
        "date_day",
        "coalesce(num_commits, 0) AS commits_before",
        "commits_added",
        "coalesce(num_commits, 0) + commits_added AS commits_after",
    )
    if not new_commits.isEmpty():
        counts_table.patch(
            updated_counts.withColumnRenamed("commits_after", "num_commits")
        )
        commits_table.append(conform_to_schema(new_commits, commits_table.spec))
    return updated_counts


def filter_to_matching_days(
    commits: DataFrame, reference_commits: DataFrame
) -> DataFrame:
    """Keep commits on days present in ``reference_commits``. A range filter prunes the scan."""
    committed_at = F.col("committed_at")
    day_start = F.unix_micros(committed_at) - F.pmod(
        F.unix_micros(committed_at), F.lit(MICROS_PER_DAY)
    )
    agg_exprs = (
        F.min(day_start),
        F.max(day_start) + MICROS_PER_DAY,
        F.bool_or(committed_at.isNull()),
    )
    *bounds, has_nulls = reference_commits.agg(*agg_exprs).head()
    start, end = (F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds)
    in_range = (committed_at >= start) & (committed_at < end)
    # Safe to broadcast: at most one row per calendar day.
    days = F.broadcast(
        reference_commits.select(day_start.alias("day_start")).distinct()
    )
    candidates = commits.filter(
        in_range | committed_at.isNull() if has_nulls else in_range
    )
    return candidates.join(days, day_start.eqNullSafe(F.col("day_start")), "left_semi")


def _creation_days(issues: DataFrame) -> DataFrame:
    return issues.select(utc_day("created_at").alias("date_day")).distinct()


def _commits_per_day(commits: DataFrame) -> DataFrame:
    day = utc_day("committed_at").alias("date_day")
    return commits.groupBy(day).agg(F.count("*").alias("num_commits"))
