"""Point-in-time repository snapshots per load day, preserving history that rebuilds overwrite.

Instead of replaying the merges day by day, a single pass computes the validity interval of each
state of a key. Running totals over these intervals give the daily counts.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemart.feeds import COMMITS, ISSUES, REPOS, Feed
from forgemart.functions.dates import utc_day
from forgemart.operators.joins import KeyFilter, lookup
from forgemart.runtime import union_all
from forgemart.schemas import TableSpec
from forgemart.sources.warehouse import Warehouse

SNAPSHOTS = TableSpec(
    "repo_snapshots",
    "snapshot_day date, repo_id bigint, repo_name string, stars int, forks int, "
    "commits bigint, closed_issues bigint, open_issues bigint",
    ("snapshot_day",),
)
COUNT_COLUMNS = ["commits", "closed_issues", "open_issues"]


def snapshot_repos(
    warehouse: Warehouse,
    records: Mapping[Feed, DataFrame],
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Write a snapshot for each of the records' load days in the range and return all snapshots.

    Each snapshot reflects the raw tables merged with the records loaded through that day; the raw
    tables are not modified. Rerunning a day overwrites only that day's rows.
    """
    load_days = union_all(df.select(utc_day("loaded_at")) for df in records.values())
    # Safe to collect: at most one row per calendar day.
    days = sorted(
        day for (day,) in load_days.distinct().collect() if first_day <= day <= last_day
    )
    table = warehouse.table(SNAPSHOTS)
    if not days:
        return table.read()

    def build_intervals(feed: Feed, *columns: str) -> DataFrame:
        return _state_intervals(
            warehouse.read(feed.table), records[feed], feed, columns
        )

    repos = build_intervals(REPOS, "name", "stars", "forks")
    repos = repos.withColumnsRenamed({"id": "repo_id", "name": "repo_name"})
    totals = _count_intervals(
        build_intervals(COMMITS, "repo_name"),
        build_intervals(ISSUES, "repo_name", "closed_at"),
    )
    joined = lookup(
        _explode_to_days(repos, days),
        _explode_to_days(totals, days),
        ["repo_name", "snapshot_day"],
    )
    table.patch(joined.fillna(0, COUNT_COLUMNS))
    return table.read()


def _state_intervals(
    existing: DataFrame, records: DataFrame, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    """Return each key's merged ``columns`` per ``[since, until)`` interval; null is unbounded."""
    key = feed.rule.key
    key_filter = KeyFilter(records, [feed.rule.key])
    existing = existing.select(key, *columns)
    dated_records = records.dropna(subset=key).withColumn("since", utc_day("loaded_at"))
    # Existing rows have null since and seq values, so they sort before all incoming records.
    values = F.struct("seq", *columns)
    daily_states = union_all([key_filter.candidates(existing), dated_records]).groupBy(
        key, "since"
    )
    daily_states = daily_states.agg(
        F.min(values).alias("first"), F.max(values).alias("last")
    )
    window = Window.partitionBy(key).orderBy("since")
    first = F.min("first").over(window)
    last = F.max("last").over(window)
    merged_cols = (
        (last if name in feed.rule.updated else first)[name].alias(name)
        for name in columns
    )
    intervals = daily_states.select(
        key, *merged_cols, "since", F.lead("since").over(window).alias("until")
    )
    return union_all([intervals, key_filter.others(existing)])


def _count_intervals(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Return commit and issue counts per repository name, with their validity intervals."""
    interval_cols = ["repo_name", "since", "until"]
    issue_category = F.when(F.isnull("closed_at"), "open_issues").otherwise(
        "closed_issues"
    )
    intervals = issues.select(*interval_cols, issue_category.alias("kind"))
    intervals = intervals.union(commits.select(*interval_cols, F.lit("commits")))
    unpivot_expr = "stack(2, since, 1, until, -1) AS (since, step)"
    deltas = intervals.selectExpr("repo_name", "kind", unpivot_expr)
    daily_deltas = deltas.filter("step = 1 OR since IS NOT NULL").groupBy(
        "repo_name", "since"
    )
    daily_deltas = daily_deltas.agg(
        *(
            F.sum(F.when(F.col("kind") == name, F.col("step"))).alias(name)
            for name in COUNT_COLUMNS
        )
    )
    window = Window.partitionBy("repo_name").orderBy("since")
    running_totals = {name: F.sum(name).over(window) for name in COUNT_COLUMNS}
    return daily_deltas.withColumns(
        running_totals | {"until": F.lead("since").over(window)}
    )


def _explode_to_days(intervals: DataFrame, days: list[date]) -> DataFrame:
    def is_in_interval(day: Column) -> Column:
        since, until = F.col("since"), F.col("until")
        return (since.isNull() | (day >= since)) & (until.isNull() | (day < until))

    days_in_interval = F.filter(F.lit(days), is_in_interval)
    return intervals.withColumn("snapshot_day", F.explode(days_in_interval)).drop(
        "since", "until"
    )
