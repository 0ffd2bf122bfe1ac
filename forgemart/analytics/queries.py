"""Named queries that run each analytics report on the tables in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgemart import clocks
from forgemart.analytics import cards, commits, estimates, issues, network, repos
from forgemart.models.queries import stg_commits, stg_issues, stg_repos
from forgemart.operators.ordering import top
from forgemart.runtime import union_all
from forgemart.schemas import COMMIT_RECORDS, ISSUE_PAGES, RAW_COMMITS, REPO_RECORDS
from forgemart.sources import pages
from forgemart.sources.datasets import read_dataset


def trending_repos(
    spark: SparkSession, data_dir: str, limit: int = cards.TRENDING_LIMIT
) -> DataFrame:
    """Return the repositories with the most stars."""
    return cards.trending_repos(stg_repos(spark, data_dir), limit).drop("repo_id")


def commit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per day across all repositories, sorted by date."""
    staged = stg_commits(spark, data_dir), stg_repos(spark, data_dir)
    return cards.commits_per_day_from_staging(*staged).orderBy(*cards.day_sort_order())


def issue_closure_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed and open issues per repository name, sorted by closed count descending."""
    return _closure_counts(spark, data_dir).orderBy(*cards.closed_issues_sort_order())


def top_closure_repos(
    spark: SparkSession, data_dir: str, limit: int = cards.TOP_CLOSURE_LIMIT
) -> DataFrame:
    """Return the repository names with the most closed issues."""
    ranked = top(
        _closure_counts(spark, data_dir),
        cards.closed_issues_sort_order(),
        limit,
        "ordinal",
    )
    return ranked.withColumnsRenamed({"closed_issues": "closed", "open_issues": "open"})


def star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stars each repository gained between its first and latest snapshots."""
    return repos.star_growth(read_dataset(spark, data_dir, REPO_RECORDS))


def repo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity, commit activity and issue closure metrics for each repository."""
    return repos.build_scorecard(*_staging_models(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits and issues by language, year and month, with subtotals."""
    return repos.activity_rollup(*_staging_models(spark, data_dir))


def rolling_commit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily commits per repository, with rolling 7-day and 28-day totals and idle days."""
    return commits.rolling_velocity(stg_commits(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits by language, weekday and hour."""
    return commits.weekday_activity(
        stg_commits(spark, data_dir), stg_repos(spark, data_dir)
    )


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's commits are among its top authors."""
    return commits.author_concentration(stg_commits(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of first commit."""
    return commits.author_retention(stg_commits(spark, data_dir))


def issue_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute issue closure rate and time to close by language and creation month."""
    return issues.closure_rates(stg_issues(spark, data_dir), stg_repos(spark, data_dir))


def issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's open issues over time."""
    return issues.backlog(stg_issues(spark, data_dir))


def open_issue_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = clocks.BEFORE_LOADS
) -> DataFrame:
    """Count each repository's open issues by age bucket."""
    return issues.aging(stg_issues(spark, data_dir), as_of)


def issue_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = clocks.BEFORE_LOADS
) -> DataFrame:
    """Estimate the probability that an issue is still open, by age in days and creation year."""
    return issues.survival_curves(stg_issues(spark, data_dir), as_of)


def pull_request_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues and pull requests separately in each repository's issue pages."""
    entries = pages.issue_entries(read_dataset(spark, data_dir, ISSUE_PAGES))
    return issues.pull_request_split(pages.select_valid_records(entries))


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active authors and repositories over a trailing 28-day window."""
    return estimates.active_authors(stg_commits(spark, data_dir))


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 time to close, per repository and overall."""
    return estimates.close_time_quantiles(stg_issues(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories and authors with a large share of commits, with estimated counts."""
    return estimates.heavy_hitters(stg_commits(spark, data_dir))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repository names that share commits through forks or renames."""
    commit_dfs = (
        read_dataset(spark, data_dir, spec) for spec in (RAW_COMMITS, COMMIT_RECORDS)
    )
    return network.fork_families(union_all(commit_dfs))


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the author-repository graph."""
    return network.compute_pagerank(
        network.author_repo_edges(stg_commits(spark, data_dir))
    )


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories that share authors."""
    return network.detect_communities(
        network.author_repo_edges(stg_commits(spark, data_dir))
    )


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of repositories with similar author sets."""
    return network.similar_repos(
        network.author_repo_edges(stg_commits(spark, data_dir))
    )


def _staging_models(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [model(spark, data_dir) for model in (stg_repos, stg_commits, stg_issues)]


def _closure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stg_issues(spark, data_dir), stg_repos(spark, data_dir)
    return cards.closure_counts_from_staging(*staged)
