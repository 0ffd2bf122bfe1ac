"""The repository, commit and issue feeds, and the rules for merging them into raw tables."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from forgemart.functions.dates import timestamp_literal
from forgemart.operators.merge import MergeRule
from forgemart.schemas import (
    COMMIT_RECORDS,
    ISSUE_RECORDS,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    REPO_RECORDS,
    TableSpec,
)


@dataclass(frozen=True)
class Feed:
    """A raw table, the spec of its flat input records, and its merge rule for existing keys."""

    name: str
    table: TableSpec
    records: TableSpec
    rule: MergeRule


# Upserts preserve a repository's original name and description, and an issue's title and first
# load time. Commits are insert-only.
REPOS = Feed(
    "repos", RAW_REPOS, REPO_RECORDS, MergeRule("id", ("stars", "forks", "fetched_at"))
)
COMMITS = Feed("commits", RAW_COMMITS, COMMIT_RECORDS, MergeRule("sha"))
ISSUES = Feed(
    "issues", RAW_ISSUES, ISSUE_RECORDS, MergeRule("id", ("state", "closed_at"))
)
FEEDS = (REPOS, COMMITS, ISSUES)


def stamped(records: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Return the records with their load timestamp in ``fetched_at``, ready to store.

    Use ``load_time`` if given, falling back to the ``loaded_at`` column, then the current time.
    """
    if load_time is None and "loaded_at" in records.columns:
        return records.withColumnRenamed("loaded_at", "fetched_at")
    fetched_at = timestamp_literal(load_time or datetime.now(UTC))
    return records.drop("loaded_at").withColumn("fetched_at", fetched_at)
