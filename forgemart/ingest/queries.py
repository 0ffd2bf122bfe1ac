"""Queries on the data that fetch runs ingest and the data to fetch next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.feeds import COMMITS
from forgemart.ingest import paging, selection
from forgemart.ingest.activity import submitted_activity
from forgemart.ingest.reading import Reading, search_and_listings
from forgemart.schemas import (
    COMMIT_PAGES,
    ISSUE_PAGES,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
)
from forgemart.sources import pages
from forgemart.sources.datasets import read_dataset
from forgemart.sources.landing import Landing


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit and issue pages each run ingests, with their element counts."""
    landing = Landing(spark, data_dir)
    table_name = paging.by_kind(COMMIT_PAGES.name, ISSUE_PAGES.name).alias("table_name")
    _, *listings = landing.pages_of(landing.runs())
    ingestible_pages = paging.select_ingestible_pages(
        landing.runs(), _listing_sizes(*listings)
    )
    return ingestible_pages.select(table_name, *pages.LISTING_PAGE_KEY, "elements")


def tracked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories each run tracks: its first search results, ranked in source order."""
    landing = Landing(spark, data_dir)
    repos = search_and_listings(landing, landing.runs())[0].filter(pages.is_record())
    return repos.select("batch_id", "repo_rank", "id", "name", "owner", "stars")


def tracked_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits and issues of each run's tracked repositories, with submission order."""
    landing = Landing(spark, data_dir)
    return submitted_activity(Reading.stored(landing, landing.runs(), with_texts=False))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the commits of all loadable runs into one ordered batch, including resubmissions."""
    landing = Landing(spark, data_dir)
    commits = Reading.stored(landing, landing.runs()).submissions(COMMITS)
    return commits.select("submission.*", *RAW_COMMITS.columns).distinct()


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run can be loaded and how many records of each kind it submits."""
    landing = Landing(spark, data_dir)
    return Reading.lazy(landing, landing.runs()).summary()


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that failed or hit their page limit, with the page to resume from."""
    landing = Landing(spark, data_dir)
    search_entries, *listings = search_and_listings(landing, landing.runs())
    return paging.unfinished_requests(
        landing.runs(), search_entries, _listing_sizes(*listings)
    )


def filter_language(
    spark: SparkSession, data_dir: str, language: str = "python"
) -> DataFrame:
    """Filter the stored repositories by language (case-insensitive)."""
    return selection.filter_by_language(
        read_dataset(spark, data_dir, RAW_REPOS), language
    )


def select_top_repos(
    spark: SparkSession, data_dir: str, language: str = "python", limit: int = 50
) -> DataFrame:
    """Select a language's most-starred repositories for tracking."""
    repos = filter_language(spark, data_dir, language).drop("fetched_at")
    return selection.most_starred(repos, limit)


def top_repos_per_language(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most-starred repositories for each language."""
    repos = read_dataset(spark, data_dir, RAW_REPOS)
    return selection.most_starred_per_language(repos, limit).select(
        "language",
        "repo_rank",
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "owner",
        "stars",
    )


def recent_commits_per_repo(
    spark: SparkSession, data_dir: str, max_pages: int = 1
) -> DataFrame:
    """Return the latest commits for each repository, at 100 commits per page."""
    recent = selection.recent_commits(
        read_dataset(spark, data_dir, RAW_COMMITS), max_pages
    )
    return recent.select(
        "repo_name", "recency", "sha", "author_name", "message", "committed_at"
    )


def recent_issues_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 issues for each repository, regardless of state."""
    recent = selection.recent_issues(read_dataset(spark, data_dir, RAW_ISSUES))
    return recent.select(
        "repo_name", "recency", "id", "title", "state", "created_at", "closed_at"
    )


def _listing_sizes(commit_pages: DataFrame, issue_pages: DataFrame) -> DataFrame:
    commits = pages.parse_listing_pages(commit_pages)
    issues = pages.parse_listing_pages(issue_pages)
    return pages.page_sizes(paging.union_commits_and_issues(commits, issues))
