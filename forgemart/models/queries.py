"""Entry points that build each model directly from the raw tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from forgemart.models import marts, staging
from forgemart.schemas import RAW_COMMITS, RAW_ISSUES, RAW_REPOS
from forgemart.sources.datasets import read_dataset


def stg_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories with a default description and their last load date."""
    return staging.stg_repos(read_dataset(spark, data_dir, RAW_REPOS))


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits with their message preview and message length."""
    return staging.stg_commits(read_dataset(spark, data_dir, RAW_COMMITS))


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues with a closed flag and days to close."""
    return staging.stg_issues(read_dataset(spark, data_dir, RAW_ISSUES))


def dim_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository dimension."""
    return marts.dim_repositories(stg_repos(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct commit and issue creation dates."""
    return marts.build_date_spine(
        stg_commits(spark, data_dir), stg_issues(spark, data_dir)
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: dates with activity and their calendar attributes."""
    return marts.dim_dates(stg_commits(spark, data_dir), stg_issues(spark, data_dir))


def fact_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit facts with their repository and date keys."""
    return marts.fact_commits(stg_commits(spark, data_dir), stg_repos(spark, data_dir))


def fact_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue facts with closure measures and their repository and creation date keys."""
    return marts.fact_issues(stg_issues(spark, data_dir), stg_repos(spark, data_dir))
