"""The star schema: two dimensions and two fact tables, built from the staging models.

Commits and issues join to repositories by name, which is not a unique key. A row that matches
several repositories produces one fact row per match, and the uniqueness tests report the
duplicates. An unmatched row produces one fact row with a null ``repo_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import date_key, day_name, day_of_week, utc_day
from forgemart.operators.joins import lookup
from forgemart.schemas import DIM_REPOSITORIES, FACT_COMMITS, FACT_ISSUES


def dim_repositories(stg_repos: DataFrame) -> DataFrame:
    return stg_repos.select(*DIM_REPOSITORIES.columns).distinct()


def build_date_spine(stg_commits: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Return the distinct commit and issue creation dates, including null for null timestamps."""
    commit_dates = stg_commits.select(utc_day("committed_at").alias("date_day"))
    return commit_dates.union(stg_issues.select(utc_day("created_at"))).distinct()


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Build a date dimension row for each ``date_day``."""
    return days.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        day_of_week("date_day").alias("day_of_week"),
        day_name("date_day").alias("day_name"),
    )


def dim_dates(stg_commits: DataFrame, stg_issues: DataFrame) -> DataFrame:
    return build_date_dimension(build_date_spine(stg_commits, stg_issues))


def with_dimension_keys(
    activity: DataFrame, repositories: DataFrame, time_col: str
) -> DataFrame:
    """Add the repository and date keys. The date key is derived from the date and needs no join."""
    day = utc_day(time_col)
    joined = lookup(activity, repositories.select("repo_name", "repo_id"), "repo_name")
    return joined.withColumns({"date_day": day, "date_key": date_key(day)})


def fact_commits(stg_commits: DataFrame, repositories: DataFrame) -> DataFrame:
    facts = with_dimension_keys(stg_commits, repositories, "committed_at")
    return facts.select(*FACT_COMMITS.columns)


def fact_issues(stg_issues: DataFrame, repositories: DataFrame) -> DataFrame:
    facts = with_dimension_keys(stg_issues, repositories, "created_at")
    return facts.select(*FACT_ISSUES.columns)


def count_repos_by_name(repositories: DataFrame) -> DataFrame:
    """Count repositories per non-null name."""
    named_repos = repositories.filter(F.isnotnull("repo_name"))
    return named_repos.groupBy("repo_name").agg(F.count("*").alias("matches"))


def find_duplicate_names(repositories: DataFrame) -> DataFrame:
    return count_repos_by_name(repositories).filter(F.col("matches") > 1)


def scale_to_fact_counts(
    counts: DataFrame, repositories: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Scale staging row counts per ``repo_name`` by the join fan-out to get fact row counts.

    This lets reports aggregate before joining, which avoids shuffling individual commits or
    issues.
    """
    facts_per_row = F.coalesce("matches", F.lit(1))
    scaled = {name: F.col(name) * facts_per_row for name in measures}
    joined = lookup(counts, find_duplicate_names(repositories), "repo_name")
    return joined.withColumns(scaled).drop("matches")
