"""Staging models: one-to-one views of the raw tables with renamed and derived columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import days_between, utc_day
from forgemart.functions.text import description_or_default, message_preview


def stg_repos(raw_repos: DataFrame) -> DataFrame:
    return raw_repos.select(
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "owner",
        "stars",
        "forks",
        "language",
        description_or_default("description").alias("description"),
        "url",
        utc_day("fetched_at").alias("fetched_date"),
    )


def stg_commits(raw_commits: DataFrame) -> DataFrame:
    """Stage commits. ``message_length`` measures the full stored message, not the preview."""
    return raw_commits.select(
        "sha",
        "repo_name",
        "author_name",
        message_preview("message").alias("message_preview"),
        F.length("message").alias("message_length"),
        "committed_at",
    )


def stg_issues(raw_issues: DataFrame) -> DataFrame:
    """Stage issues. An issue is closed if ``closed_at`` is not null, regardless of ``state``."""
    return raw_issues.select(
        F.col("id").alias("issue_id"),
        "repo_name",
        "title",
        "state",
        "created_at",
        "closed_at",
        F.isnotnull("closed_at").alias("is_closed"),
        days_between("created_at", "closed_at").alias("days_to_close"),
    )
