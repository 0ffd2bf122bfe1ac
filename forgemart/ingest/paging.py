"""Pagination rules that determine which landed pages a fetch run reads.

A run searches for repositories, tracks the first ``num_repos`` results, and requests the commits
and issues of each. Every request reads pages 1, 2, ... up to a limit, and stops early at a page
that is missing, failed, empty or malformed. The landing area may contain additional pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemart.operators.joins import lookup
from forgemart.schemas import MAX_ISSUE_PAGES
from forgemart.sources.pages import LISTING_PAGE_KEY, SEARCH_PAGE_KEY, is_record

COMMIT, ISSUE = "commit", "issue"

# Page size of each listing.
COMMITS_PER_PAGE = 100
ISSUES_PER_PAGE = 50

REPOSITORY = ("batch_id", "owner", "repo")
REQUEST = ("kind", *REPOSITORY)


def by_kind(commit_value, issue_value) -> Column:
    return F.when(F.col("kind") == COMMIT, commit_value).otherwise(issue_value)


def union_commits_and_issues(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Union commit and issue rows, adding a ``kind`` discriminator column."""
    return commits.withColumn("kind", F.lit(COMMIT)).unionByName(
        issues.withColumn("kind", F.lit(ISSUE))
    )


def filter_first_or_invalid_entries(entries: DataFrame) -> DataFrame:
    """Keep each page's first entry and all invalid entries. Only valid elements are dropped."""
    return entries.filter(_is_first_entry() | F.isnotnull("fault"))


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return one narrow row per listing page: size, valid ``records`` count and ``faulty`` flag.

    ``faults`` lists the ``pos`` and ``fault`` of each invalid entry, deduplicated across copies of
    the page. Applying ``filter_first_or_invalid_entries`` first does not change the result.
    """
    copy_count = F.count_if(_is_first_entry())
    total_count = copy_count * F.coalesce("elements", F.lit(0))
    invalid_count = F.count_if(F.isnotnull("pos") & ~is_record())
    error = F.when(F.isnotnull("fault"), F.struct("pos", "fault"))
    pages = entries.groupBy(*LISTING_PAGE_KEY, "elements").agg(
        ((total_count - invalid_count) / copy_count).cast("bigint").alias("records"),
        F.bool_or(F.isnotnull("fault")).alias("faulty"),
        F.collect_set(error).alias("faults"),
    )
    return pages.withColumn("malformed", F.isnull("elements") & F.col("faulty"))


def rank_search_entries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the search entries each run reads, with ``repo_rank`` and the run's ``loaded_at``.

    Invalid elements still consume a rank. The entry for a page without elements gets the rank
    that the page's first element would have had.
    """
    page_sizes = entries.select(*SEARCH_PAGE_KEY, "elements").distinct()
    # Pagination only continues past non-empty pages, so a run needs at most num_repos pages.
    limits = runs.select("batch_id", "loaded_at", F.col("num_repos").alias("limit"))
    reachable = _reachable_pages(
        lookup(page_sizes, limits, "batch_id", "inner"), ["batch_id"]
    )
    rank = F.col("offset") + F.coalesce("pos", F.lit(0)) + 1
    return (
        entries.distinct()
        .join(reachable.drop("elements"), list(SEARCH_PAGE_KEY))
        .filter(rank <= F.col("limit"))
        .select(*entries.columns, rank.cast("int").alias("repo_rank"), "loaded_at")
    )


def select_ingestible_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter ``pages`` (one row per kind and listing page) to those a finished run ingests.

    Malformed pages are retained so that validation can report them.
    """
    return _reachable_listing_pages(runs, pages).filter(
        (F.col("elements") > 0) | F.col("malformed")
    )


def visited_pages(search_entries: DataFrame, ingestible_pages: DataFrame) -> DataFrame:
    """Return the ingestible pages of tracked repositories, one row per page and ``repo_rank``."""
    ranks = select_tracked_repos(search_entries).select(
        *REPOSITORY, "repo_rank", "loaded_at"
    )
    return lookup(ingestible_pages, ranks, REPOSITORY, "inner")


def unfinished_requests(
    runs: DataFrame, search_entries: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the requests for tracked repositories that stopped before the end of the listing."""
    page = F.col("page")
    elements = F.col("elements")
    limit = F.col("limit")
    last_page = F.max_by(F.struct("page", "elements", "malformed"), "page")
    last_pages = (
        _reachable_listing_pages(runs, pages)
        .groupBy(*REQUEST)
        .agg(last_page.alias("last"))
    )
    repos = select_tracked_repos(search_entries).select(*REPOSITORY).dropna().distinct()
    requests = _with_page_limit(
        runs, repos.withColumn("kind", F.explode(F.lit([COMMIT, ISSUE])))
    )

    has_elements = elements > 0
    reason = (
        F.when(page.isNull() | (has_elements & (page < limit)), "missing")
        .when(F.col("malformed"), "malformed")
        .when(elements.isNull(), "failed")
        .when(elements >= by_kind(COMMITS_PER_PAGE, ISSUES_PER_PAGE), "capped")
    )
    return (
        lookup(
            requests.filter(limit >= 1), last_pages.select(*REQUEST, "last.*"), REQUEST
        )
        .select(
            "batch_id",
            "owner",
            F.col("repo").alias("repo_name"),
            "kind",
            reason.alias("reason"),
            F.coalesce(F.when(has_elements, page + 1), page, F.lit(1)).alias(
                "next_page"
            ),
        )
        .filter(F.isnotnull("reason"))
    )


def select_tracked_repos(search_entries: DataFrame) -> DataFrame:
    """Return valid search entries, renaming ``name`` to ``repo`` to match the listing pages."""
    return search_entries.filter(is_record()).withColumnRenamed("name", "repo")


def _is_first_entry() -> Column:
    return F.coalesce("pos", F.lit(0)) == 0


def _with_page_limit(runs: DataFrame, df: DataFrame) -> DataFrame:
    joined = lookup(
        df, runs.select("batch_id", "max_commit_pages"), "batch_id", "inner"
    )
    limit = by_kind(F.col("max_commit_pages"), MAX_ISSUE_PAGES)
    return joined.select(*df.columns, limit.alias("limit"))


def _reachable_listing_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    return _reachable_pages(_with_page_limit(runs, pages), REQUEST).drop(
        "limit", "offset"
    )


def _reachable_pages(pages: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return the pages up to ``limit`` whose preceding pages are all present and non-empty.

    ``offset`` is the total element count of the preceding pages. The window processes one narrow
    row per page, without duplicates or payloads, and at most ``limit`` rows per request.
    """
    preceding_window = Window.partitionBy(*request_key).orderBy("page")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        "followed": F.count_if(F.col("elements") > 0).over(preceding_window),
        "offset": F.coalesce(F.sum("elements").over(preceding_window), F.lit(0)),
    }
    return (
        pages.filter(F.col("page").between(1, F.col("limit")))
        .withColumns(running_totals)
        .filter(F.col("followed") == F.col("page") - 1)
        .drop("followed")
    )
