"""Queries that apply each column function to its input and return the result with the row key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.functions import dates, json_values, text
from forgemart.models.queries import stg_commits, stg_issues, stg_repos
from forgemart.schemas import COMMIT_PAGES, REPO_PAGES
from forgemart.sources import pages
from forgemart.sources.datasets import read_dataset


def fn_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each landed repository's owner login; null if any key in the path is missing."""
    items = pages.parse_search_pages(
        read_dataset(spark, data_dir, REPO_PAGES), pages.REPO_ELEMENT
    )
    login = json_values.as_text(F.col("item.owner.login"))
    return _select_from_elements(
        items, pages.SEARCH_PAGE_KEY, login.alias("owner_login")
    )


def fn_author_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed commit's author, with a placeholder if the name is missing."""
    name = json_values.author_or_unknown(_author_field("name"))
    return _select_from_commits(spark, data_dir, name.alias("author_name"))


def fn_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line of each landed commit message."""
    message = json_values.as_text(F.col("item.commit.message"))
    return _select_from_commits(
        spark, data_dir, text.first_line(message).alias("first_line")
    )


def fn_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed commit's author date as a timestamp; null if it is invalid."""
    return _select_from_commits(
        spark,
        data_dir,
        json_values.as_timestamp(_author_field("date")).alias("committed_at"),
    )


def fn_default_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's description, replacing null with a placeholder."""
    return stg_repos(spark, data_dir).select("repo_id", "description")


def fn_message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of each commit message."""
    return stg_commits(spark, data_dir).select("sha", "message_preview")


def fn_message_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each commit message."""
    return stg_commits(spark, data_dir).select("sha", "message_length")


def fn_is_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each issue has a closing timestamp."""
    return stg_issues(spark, data_dir).select("issue_id", "is_closed")


def fn_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's time to close in fractional days."""
    return stg_issues(spark, data_dir).select("issue_id", "days_to_close")


def fn_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's UTC date."""
    day = dates.utc_day("committed_at")
    return stg_commits(spark, data_dir).select("sha", day.alias("date_day"))


def fn_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's date and integer date key."""
    return fn_to_date(spark, data_dir).withColumn(
        "date_key", dates.date_key("date_day")
    )


def fn_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's date, year and month."""
    date_parts = {"year": F.year("date_day"), "month": F.month("date_day")}
    return fn_to_date(spark, data_dir).withColumns(date_parts)


def fn_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's date and weekday number."""
    return fn_to_date(spark, data_dir).withColumn(
        "day_of_week", dates.day_of_week("date_day")
    )


def fn_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's date and weekday name."""
    return fn_to_date(spark, data_dir).withColumn(
        "day_name", dates.day_name("date_day")
    )


def _author_field(key: str) -> Column:
    return F.col("item.commit.author").try_cast(pages.COMMIT_AUTHOR)[key]


def _select_from_commits(
    spark: SparkSession, data_dir: str, value: Column
) -> DataFrame:
    items = pages.parse_listing_pages(
        read_dataset(spark, data_dir, COMMIT_PAGES), pages.COMMIT_ELEMENT
    )
    return _select_from_elements(items, pages.LISTING_PAGE_KEY, value)


def _select_from_elements(
    items: DataFrame, page_key: tuple[str, ...], value: Column
) -> DataFrame:
    return (
        pages.explode_items(items)
        .filter(F.isnotnull("pos"))
        .select(*page_key, "pos", value)
        .distinct()
    )
