"""Commits and issues of each run's tracked repositories, numbered in submission order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemart.ingest.paging import union_commits_and_issues
from forgemart.ingest.reading import Reading
from forgemart.operators.ordering import with_running_totals
from forgemart.sources.pages import LISTING_PAGE_KEY, is_record


def submitted_activity(reading: Reading) -> DataFrame:
    """Return one row per valid element on a visited page, including runs with validation errors.

    Only pages are sorted across a run. Each element's sequence number is its page's offset plus
    its row number within the page.
    """
    page_key = ["kind", *LISTING_PAGE_KEY]
    offsets = with_running_totals(
        reading.visits.select(*page_key, "repo_rank", "records"),
        ["batch_id", "kind"],
        ["repo_rank", "page"],
        weight=F.col("records"),
    )
    keys = union_commits_and_issues(
        _keys(reading.commits, "sha"), _keys(reading.issues, "id")
    ).distinct()
    keys = keys.withColumn(
        "on_page", F.row_number().over(Window.partitionBy(page_key).orderBy("pos"))
    )
    return keys.join(offsets, page_key).select(
        "batch_id",
        "kind",
        (F.col("running") - F.col("records") + F.col("on_page")).alias("submit_order"),
        "repo_rank",
        "owner",
        F.col("repo").alias("repo_name"),
        "page",
        "pos",
        "record_key",
    )


def _keys(entries: DataFrame, key_column: str) -> DataFrame:
    record_key = F.col(key_column).cast("string").alias("record_key")
    return entries.filter(is_record()).select(*LISTING_PAGE_KEY, "pos", record_key)
