"""Reproduce the hosting service's server-side filtering and ranking on stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.ingest.paging import COMMITS_PER_PAGE, ISSUES_PER_PAGE, MAX_ISSUE_PAGES
from forgemart.operators.ordering import top, top_per_group


def filter_by_language(repos: DataFrame, language: str) -> DataFrame:
    """Filter repositories by language, case-insensitively."""
    return repos.filter(F.lower("language") == F.lower(F.lit(language)))


def most_starred(repos: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` repositories by star count, with their ``repo_rank``."""
    return top(repos, _stars_sort_order(), limit, "repo_rank")


def most_starred_per_language(repos: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` repositories by star count per language, lowercasing ``language``."""
    normalized = repos.filter(F.isnotnull("language")).withColumn(
        "language", F.lower("language")
    )
    return top_per_group(
        normalized, ["language"], _stars_sort_order(), limit, "repo_rank"
    )


def recent_commits(commits: DataFrame, max_pages: int = 1) -> DataFrame:
    """Return each repository's latest ``max_pages`` pages of commits, with a ``recency`` rank."""
    order = [F.desc_nulls_last("committed_at"), "sha"]
    return top_per_group(
        commits, ["repo_name"], order, max_pages * COMMITS_PER_PAGE, "recency"
    )


def recent_issues(issues: DataFrame, max_pages: int = MAX_ISSUE_PAGES) -> DataFrame:
    """Return each repository's latest ``max_pages`` pages of issues, with a ``recency`` rank."""
    order = [F.desc_nulls_last("created_at"), "id"]
    return top_per_group(
        issues, ["repo_name"], order, max_pages * ISSUES_PER_PAGE, "recency"
    )


def _stars_sort_order() -> list:
    return [F.desc_nulls_last("stars"), "id"]
