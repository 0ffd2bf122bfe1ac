"""Streaming jobs that maintain rankings, counters, facts and changelogs from flat records.

Each function takes a streaming DataFrame, processes the available data, and returns its stored
result. The result depends only on ``seq``, not on arrival order or micro-batch boundaries.
The warehouse's raw tables provide the initial state and are never modified by these streams.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.analytics import cards
from forgemart.feeds import COMMITS, ISSUES, REPOS, Feed, stamped
from forgemart.functions.dates import utc_day
from forgemart.models import marts, staging
from forgemart.operators.joins import KeyFilter, unseen
from forgemart.operators.merge import compute_changes
from forgemart.plans.merging import merge_into, write_changes
from forgemart.quality.changes import closure_changes
from forgemart.runtime import spool, union_all
from forgemart.schemas import (
    FACT_COMMITS,
    ISSUE_STATES,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    TableSpec,
)
from forgemart.sources.warehouse import Warehouse
from forgemart.streaming.deliveries import (
    update_counters,
    process_available_batches,
    read_counters,
    to_signed_rows,
)

# State tables.
LIVE_REPOS = RAW_REPOS.extended("first_seq bigint, last_seq bigint", "live_repos")
LIVE_ISSUES = RAW_ISSUES.extended("first_seq bigint, last_seq bigint", "live_issues")
NEW_COMMIT_DAYS = TableSpec(
    "new_commit_days", "sha string, date_day date, first_seq bigint", ("sha",)
)
ISSUE_OBSERVATIONS = TableSpec(
    "issue_sightings",
    "id bigint, seq bigint, repo_name string, closed_at timestamp, loaded_at timestamp",
)
SEEN_RECORDS = TableSpec(
    "seen_records", "table_name string, seq bigint", ("table_name", "seq")
)

# Output tables.
TRENDING = TableSpec(
    "live_trending", "ordinal int, repo_id bigint, repo_name string, stars int"
)
ADDED_FACTS = FACT_COMMITS.extended("first_seq bigint", "added_fact_commits")
VELOCITY = TableSpec(
    "live_velocity",
    "date_day date, num_commits bigint, new_commits bigint",
    ("date_day",),
)
CLOSURE = TableSpec(
    "live_closure",
    "repo_name string, closed_issues bigint, open_issues bigint",
    ("repo_name",),
)
ISSUE_CHANGES = TableSpec(
    "issue_changes",
    "issue_id bigint, seq bigint, change_type string, repo_name string, "
    "closed_at timestamp, loaded_at timestamp",
    ("issue_id",),
)
LOAD_COUNTERS = TableSpec(
    "load_counters",
    "table_name string, load_day date, delivered bigint, records bigint, "
    "redelivered bigint, null_keys bigint, bad_states bigint",
    ("table_name", "load_day"),
)


def keep_trending(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert repository records and rank the most starred after each micro-batch.

    Star counts can decrease, so all repositories are ranked, using a top-k scan without a shuffle.
    """
    repos = warehouse.table(LIVE_REPOS, lambda: warehouse.read(RAW_REPOS))

    def get_top_repos():
        return cards.trending_repos(staging.stg_repos(repos.read()))

    trending = warehouse.table(TRENDING, get_top_repos)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(repos, stamped(batch_df), REPOS.rule, "seq")
        trending.replace(get_top_repos())

    process_available_batches(records, warehouse, TRENDING.name, process_batch)
    return trending.read()


def keep_commit_facts(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store facts for commits missing from the raw table, using each commit's earliest record."""
    facts = warehouse.table(ADDED_FACTS)
    columns = ["sha", "repo_name", "author_name", "committed_at", "message_length"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        commits = batch_df.withColumn("message_length", F.length("message"))
        stored = facts.read().select(*columns, "first_seq")
        # Deduplicate: a non-unique repository name fans out a commit's facts and their changes.
        changes = _new_commit_changes(
            stored, commits.select(*columns, "seq"), warehouse
        ).distinct()
        repos = staging.stg_repos(warehouse.read(RAW_REPOS))
        write_changes(
            facts, spool(marts.with_dimension_keys(changes, repos, "committed_at"))
        )

    process_available_batches(records, warehouse, ADDED_FACTS.name, process_batch)
    return facts.read().drop("first_seq")


def keep_commit_velocity(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count commits per day. A late record with a lower ``seq`` may change a commit's day."""
    date_day = utc_day("committed_at").alias("date_day")

    def compute_baseline():
        daily_counts = cards.commits_per_day(
            warehouse.read(RAW_COMMITS).select(date_day)
        )
        return daily_counts.withColumn("new_commits", F.lit(0))

    days = warehouse.table(NEW_COMMIT_DAYS)
    counters = warehouse.table(VELOCITY, compute_baseline)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commits = batch_df.select("sha", date_day, "seq")
        changes = spool(
            _new_commit_changes(days.read(), commits, warehouse, before=["date_day"])
        )
        deltas = to_signed_rows(changes).selectExpr(
            "date_day", "sign AS num_commits", "sign AS new_commits"
        )
        update_counters(counters, deltas, batch_id)
        write_changes(days, changes)

    process_available_batches(records, warehouse, VELOCITY.name, process_batch)
    return read_counters(counters)


def keep_issue_closure(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert issue records and update each repository's closed and open issue counts."""
    issues = warehouse.table(LIVE_ISSUES, lambda: warehouse.read(RAW_ISSUES))
    counters = warehouse.table(
        CLOSURE, lambda: cards.closure_counts(staging.stg_issues(issues.read()))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before_cols = ["repo_name", "closed_at"]
        changes = spool(
            compute_changes(
                issues.read(), stamped(batch_df), ISSUES.rule, "seq", before=before_cols
            )
        )
        deltas = to_signed_rows(changes).selectExpr(
            "repo_name",
            "IF(closed_at IS NULL, 0, sign) AS closed_issues",
            "IF(closed_at IS NULL, sign, 0) AS open_issues",
        )
        update_counters(counters, deltas, batch_id)
        write_changes(issues, changes)

    process_available_batches(records, warehouse, CLOSURE.name, process_batch)
    return read_counters(counters)


def keep_issue_changes(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Log close and reopen events, recomputing the changelog for each issue in a micro-batch.

    A late record can shift an issue's events but never remove all of them, so the upsert always
    has new entries to replace the stale ones.
    """
    observations = warehouse.table(ISSUE_OBSERVATIONS)
    changelog = warehouse.table(ISSUE_CHANGES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming = batch_df.filter(F.isnotnull("id")).select(
            *ISSUE_OBSERVATIONS.columns
        )
        history = KeyFilter(incoming, ["id"]).candidates(observations.read())
        changelog.patch(
            closure_changes(warehouse.read(RAW_ISSUES), history.unionByName(incoming))
        )
        observations.append(incoming)

    process_available_batches(records, warehouse, ISSUE_CHANGES.name, process_batch)
    return changelog.read()


def monitor_loads(streams: Mapping[Feed, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Count each feed's total, redelivered and invalid records per load day."""
    seen = warehouse.table(SEEN_RECORDS)
    counters = warehouse.table(LOAD_COUNTERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Filter on the batch's seq range so the scan can skip most previously seen records.
        min_seq, max_seq = batch_df.select(F.min("seq"), F.max("seq")).first()
        seen_in_range = seen.read().filter(F.col("seq").between(min_seq, max_seq))
        new_records = spool(
            unseen(batch_df.distinct(), seen_in_range, SEEN_RECORDS.key)
        )
        # Count every row as redelivered, then subtract one for each record's first occurrence.
        row_deltas = batch_df.selectExpr(
            *LOAD_COUNTERS.key, "1 AS delivered", "1 AS redelivered"
        )
        new_record_deltas = new_records.selectExpr(
            *LOAD_COUNTERS.key,
            "1 AS records",
            "-1 AS redelivered",
            "int(has_null_key) AS null_keys",
            "int(has_bad_state) AS bad_states",
        )
        update_counters(
            counters, union_all([row_deltas, new_record_deltas]).fillna(0), batch_id
        )
        seen.append(new_records)

    flagged = union_all(
        _flag_records(feed, records) for feed, records in streams.items()
    )
    process_available_batches(flagged, warehouse, LOAD_COUNTERS.name, process_batch)
    return read_counters(counters)


def _flag_records(feed: Feed, records: DataFrame) -> DataFrame:
    state = F.col("state") if "state" in records.columns else F.lit(None)
    return records.select(
        F.lit(feed.records.name).alias("table_name"),
        "seq",
        utc_day("loaded_at").alias("load_day"),
        F.isnull(feed.rule.key).alias("has_null_key"),
        state.isin(*ISSUE_STATES).eqNullSafe(False).alias("has_bad_state"),
    )


def _new_commit_changes(
    stored: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    before: Sequence[str] = (),
) -> DataFrame:
    """Compute the changes ``records`` make to ``stored``, excluding commits in the raw table."""
    key_filter = KeyFilter(records, ["sha"])
    changes = compute_changes(stored, records, COMMITS.rule, "seq", key_filter, before)
    return changes.join(
        key_filter.candidates(warehouse.read(RAW_COMMITS)), "sha", "left_anti"
    )
