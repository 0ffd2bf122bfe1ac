"""Issue lifecycle reports, built from staged issues and repositories."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemart.analytics.repos import with_language
from forgemart.functions.dates import (
    days_between,
    timestamp_literal,
    utc_day,
    utc_month,
)
from forgemart.operators.ordering import quantile, rank_values


def closure_rates(issues: DataFrame, repositories: DataFrame) -> DataFrame:
    """Compute closure rate and time to close for issue facts, by language and creation month."""
    group_cols = ["language", "created_month"]
    dated_issues = issues.filter(F.isnotnull("created_at"))
    close_times = with_language(dated_issues, repositories).select(
        "language",
        utc_month("created_at").alias("created_month"),
        "days_to_close",
        "issue_id",
        "facts",
    )
    weight = F.col("facts")
    days = F.col("days_to_close")
    closed_count = F.sum(F.when(days.isNotNull(), weight).otherwise(0))
    return (
        rank_values(
            close_times, group_cols, "days_to_close", ["issue_id"], copies=weight
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("issues"),
            closed_count.alias("closed_issues"),
            (closed_count / F.sum(weight)).alias("closure_rate"),
            F.try_divide(F.sum(days * weight), closed_count).alias("avg_days"),
            quantile("days_to_close", 0.5).alias("median_days"),
            quantile("days_to_close", 0.9).alias("p90_days"),
        )
    )


def backlog(issues: DataFrame) -> DataFrame:
    """Count each repository's open issues at the end of every day with an open or close event.

    If ``closed_at`` precedes ``created_at``, the issue is treated as closed on its creation day.
    Window partitions hold one row per day, so their size is bounded by the date range.
    """
    closed_at = F.when(F.col("is_closed"), F.greatest("closed_at", "created_at"))
    event_dates = F.array(utc_day("created_at"), utc_day(closed_at))
    running_window = Window.partitionBy("repo_name").orderBy("date_day")
    return (
        issues.dropna(subset=["repo_name", "created_at"])
        .select("repo_name", F.posexplode(event_dates).alias("event", "date_day"))
        .filter(F.isnotnull("date_day"))
        .groupBy("repo_name", "date_day")
        .agg(
            F.count_if(F.col("event") == 0).alias("opened"),
            F.count_if(F.col("event") == 1).alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
    )


def aging(issues: DataFrame, as_of: datetime) -> DataFrame:
    """Count each repository's issues open at ``as_of`` by age bucket, and identify the oldest."""
    cutoff = timestamp_literal(as_of)
    was_open = (F.col("created_at") <= cutoff) & (
        ~F.col("is_closed") | (F.col("closed_at") > cutoff)
    )
    age = days_between("created_at", cutoff)
    return (
        issues.filter(was_open)
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("open_issues"),
            F.count_if(age < 30).alias("under_30d"),
            F.count_if((age >= 30) & (age < 365)).alias("from_30d_to_365d"),
            F.count_if(age >= 365).alias("from_365d"),
            F.min(F.struct("created_at", "issue_id"))["issue_id"].alias(
                "oldest_issue_id"
            ),
            F.max(age).alias("oldest_age_days"),
        )
    )


def survival_curves(issues: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier probability that an issue is still open, by age and creation year.

    Issues open at ``as_of`` are right-censored: they count as at risk for as long as they were
    observed. Window partitions hold one row per age in days.
    """
    cutoff = timestamp_literal(as_of)
    age = F.floor(days_between("created_at", F.least("closed_at", cutoff)))
    age_counts = (
        issues.filter(F.col("created_at") <= cutoff)
        .groupBy(
            F.year(utc_day("created_at")).alias("cohort_year"),
            F.greatest(age, F.lit(0)).cast("int").alias("age_days"),
        )
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("closed_at") <= cutoff).alias("closed"),
        )
    )
    window = Window.partitionBy("cohort_year")
    survival_rate = 1 - F.col("closed") / F.col("at_risk")
    return (
        age_counts.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("age_days")))
        )
        .filter(F.col("closed") > 0)
        .select(
            "cohort_year",
            "age_days",
            "at_risk",
            "closed",
            F.product(survival_rate)
            .over(window.orderBy("age_days"))
            .alias("still_open"),
        )
    )


def pull_request_split(records: DataFrame) -> DataFrame:
    """Count issues and pull requests per repository, using the latest ingested record per id."""
    # The ingestion-order fields come first, so the maximum struct is the latest record.
    record = F.struct(
        "batch_id",
        "owner",
        "repo_name",
        "page",
        "pos",
        "is_pull_request",
        F.isnotnull("closed_at").alias("is_closed"),
    )
    is_pr = F.col("is_pull_request")
    is_closed = F.col("is_closed")
    return (
        records.groupBy("id")
        .agg(F.max(record).alias("last"))
        .select("last.*")
        .groupBy("owner", "repo_name")
        .agg(
            F.count_if(~is_pr).alias("issues"),
            F.count_if(~is_pr & is_closed).alias("closed_issues"),
            F.count_if(is_pr).alias("pull_requests"),
            F.count_if(is_pr & is_closed).alias("closed_pull_requests"),
        )
    )
