"""Freshness checks for tables and repositories, load volume alerts and ingestion lag metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemart.functions.dates import (
    MICROS_PER_SECOND,
    days_between,
    timestamp_literal,
    micros_between,
    utc_day,
    utc_month,
)
from forgemart.operators.joins import lookup
from forgemart.runtime import union_all

BASELINE_DAYS = 7


@dataclass(frozen=True)
class Freshness:
    """The reference time and the warning and error thresholds for a freshness check."""

    as_of: datetime
    warn_after: timedelta = timedelta(days=1)
    error_after: timedelta = timedelta(days=3)

    def age_micros(self, loaded_at_col: str) -> Column:
        return micros_between(loaded_at_col, timestamp_literal(self.as_of))

    def status(self, loaded_at_col: str) -> Column:
        """Return ``pass``, ``warn`` or ``error``. A null load timestamp is an error."""
        age = self.age_micros(loaded_at_col)
        microsecond = timedelta(microseconds=1)
        return (
            F.when(age.isNull() | (age > self.error_after // microsecond), "error")
            .when(age > self.warn_after // microsecond, "warn")
            .otherwise("pass")
        )


def table_freshness(tables: Mapping[str, DataFrame], freshness: Freshness) -> DataFrame:
    """Return each table's latest load timestamp, its age and its freshness status."""
    latest_loads = union_all(
        df.select(
            F.lit(name).alias("table_name"), F.max("fetched_at").alias("max_loaded_at")
        )
        for name, df in tables.items()
    )
    return latest_loads.select(
        "*",
        F.floor(freshness.age_micros("max_loaded_at") / MICROS_PER_SECOND).alias(
            "age_seconds"
        ),
        freshness.status("max_loaded_at").alias("status"),
    )


def repo_freshness(
    repos: DataFrame, commits: DataFrame, issues: DataFrame, freshness: Freshness
) -> DataFrame:
    """Return each raw repository's freshness status and latest commit and issue load times."""
    sources = {"last_commit_load": commits, "last_issue_load": issues}
    loads = union_all(
        df.select("repo_name", F.col("fetched_at").alias(name))
        for name, df in sources.items()
    )
    repo_statuses = repos.select(
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "fetched_at",
        freshness.status("fetched_at").alias("status"),
    )
    latest_loads = loads.groupBy("repo_name").agg(
        *(F.max(name).alias(name) for name in sources)
    )
    return lookup(repo_statuses, latest_loads, "repo_name")


def volume_alerts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each day's new row count with the median of the previous seven days.

    Days without new rows count as 0. The windows run over one row per table and calendar day.
    """
    loads = union_all(
        df.filter(F.isnotnull("fetched_at")).select(
            F.lit(name).alias("table_name"), utc_day("fetched_at").alias("day")
        )
        for name, df in tables.items()
    )
    table_window = Window.partitionBy("table_name")
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(table_window.orderBy("day")), 1), "day"
    )
    daily_counts = (
        loads.groupBy("table_name", "day")
        .count()
        .withColumn("gap_end", gap_end)
        .withColumn("load_day", F.explode(F.sequence("day", "gap_end")))
        .selectExpr(
            "table_name", "load_day", "IF(load_day = day, count, 0) AS new_rows"
        )
    )

    baseline_window = table_window.orderBy("load_day").rowsBetween(-BASELINE_DAYS, -1)
    prior_counts = F.sort_array(F.collect_list("new_rows").over(baseline_window))
    new_rows = F.col("new_rows")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(new_rows * 2 < baseline, "low")
        .when(new_rows > baseline * 2, "high")
        .otherwise("normal")
    )
    median = F.when(
        F.size(prior_counts) == BASELINE_DAYS, F.get(prior_counts, BASELINE_DAYS // 2)
    )
    return daily_counts.withColumn("baseline", median).withColumn("status", status)


def load_lag(raw_commits: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Summarize the lag from event time to load time, in whole days, per table and load month.

    This shows how far back late-arriving data can change a daily metric. The windows run over one
    row per distinct lag, so their size is bounded by the date range.
    """
    events = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            utc_month("fetched_at").alias("load_month"),
            F.floor(days_between(event_time_col, "fetched_at")).alias("days"),
        )
        for name, df, event_time_col in (
            ("raw_commits", raw_commits, "committed_at"),
            ("raw_issues", raw_issues, "created_at"),
        )
    )
    group_cols = ["table_name", "load_month"]
    days = F.col("days")
    count = F.col("count")
    window = Window.partitionBy(*group_cols)
    totals = {
        "so_far": F.sum(count).over(window.orderBy(days)),
        "total": F.sum(count).over(window),
    }

    def percentile(percent):
        meets_threshold = F.col("so_far") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_threshold, days)).alias(f"p{percent}_days")

    return (
        events.filter(days.isNotNull())
        .groupBy(*group_cols, days)
        .count()
        .withColumns(totals)
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("new_rows"),
            F.sum(F.when(days < 0, count).otherwise(0)).alias("ahead_of_load"),
            F.sum(F.when(days == 0, count).otherwise(0)).alias("within_a_day"),
            percentile(50),
            percentile(99),
            F.max(days).alias("max_days"),
        )
    )
