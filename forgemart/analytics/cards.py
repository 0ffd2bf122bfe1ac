"""Dashboard card queries over the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import utc_day
from forgemart.models.marts import scale_to_fact_counts, find_duplicate_names
from forgemart.operators.joins import KeyFilter, lookup
from forgemart.operators.ordering import top

# Number of repositories shown on each top-N card.
TRENDING_LIMIT = 15
TOP_CLOSURE_LIMIT = 5


def day_sort_order() -> list[Column]:
    return [F.asc_nulls_last("date_day")]


def closed_issues_sort_order() -> list[Column]:
    return [F.desc("closed_issues"), F.asc_nulls_last("repo_name")]


def trending_repos(repositories: DataFrame, limit: int = TRENDING_LIMIT) -> DataFrame:
    """Return the most-starred repositories. Null star counts sort first."""
    sort_order = [F.desc_nulls_first("stars"), "repo_id"]
    return top(
        repositories.select("repo_id", "repo_name", "stars"),
        sort_order,
        limit,
        "ordinal",
    )


def commits_per_day(commits: DataFrame) -> DataFrame:
    """Count commits per ``date_day``. Days with no commits are omitted."""
    return commits.groupBy("date_day").agg(F.count("*").alias("num_commits"))


def closure_counts(issues: DataFrame) -> DataFrame:
    """Count closed and open issues per ``repo_name``."""
    return issues.groupBy("repo_name").agg(
        F.count_if("is_closed").alias("closed_issues"),
        F.count_if(~F.col("is_closed")).alias("open_issues"),
    )


def commits_per_day_from_staging(
    stg_commits: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Compute ``commits_per_day`` for the commit fact table without building that table.

    Commits are aggregated by day only. The few with a duplicate repository name are also counted
    by name, to add the extra fact rows that join fan-out would produce.
    """
    commits = stg_commits.select("repo_name", utc_day("committed_at").alias("date_day"))
    dupes = find_duplicate_names(repositories)
    by_name = (
        KeyFilter(dupes, ["repo_name"])
        .candidates(commits)
        .groupBy(commits.columns)
        .count()
    )
    fanout = lookup(by_name, dupes, "repo_name", "inner")
    fact_counts = commits.selectExpr("date_day", "1L AS facts")
    fact_counts = fact_counts.union(
        fanout.selectExpr("date_day", "count * (matches - 1)")
    )
    return fact_counts.groupBy("date_day").agg(F.sum("facts").alias("num_commits"))


def closure_counts_from_staging(
    stg_issues: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Compute ``closure_counts`` for the issue fact table without building that table."""
    measures = ["closed_issues", "open_issues"]
    return scale_to_fact_counts(closure_counts(stg_issues), repositories, measures)
