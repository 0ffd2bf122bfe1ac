"""Parse and validate the pages of a set of fetch runs, and select the records to merge.

All runs are processed together. Their sequential order is stored in each record's ``submission``
column: its run, repository rank, page and position.

A run is divided into numbered *work units*: unit 0 is the search, and units 2r and 2r + 1 are the
commits and issues of the repository at rank r.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import COMMITS, ISSUES, REPOS, Feed, stamped
from forgemart.ingest import paging
from forgemart.ingest.paging import COMMIT, ISSUE
from forgemart.operators.joins import KeyFilter, lookup
from forgemart.runtime import run_in_parallel, spool, repartition_small_scan, union_all
from forgemart.schemas import COMMIT_PAGES, ISSUE_PAGES, REPO_PAGES
from forgemart.sources import pages
from forgemart.sources.landing import Landing
from forgemart.sources.pages import LISTING_PAGE_KEY

COUNT_COLUMNS = ("repos", "commits", "issues")
SUBMISSION_TYPE = "struct<batch_id:bigint,repo_rank:int,page:int,pos:int>"
TEXT_COLUMNS = ("author_name", "message", "title", "state")


@dataclass(frozen=True)
class Reading:
    """Fetch runs with their ranked search entries, listing entries and visited pages.

    ``outcomes`` holds each run's record counts and first failed work unit.
    """

    runs: DataFrame
    search: DataFrame
    commits: DataFrame
    issues: DataFrame
    visits: DataFrame
    outcomes: DataFrame

    @classmethod
    def lazy(cls, landing: Landing, runs: DataFrame) -> "Reading":
        """Build a reading for one-off use. Every action re-parses the listings."""
        search, commits, issues = _parse_entries(landing, runs)
        visits = _build_page_visits(runs, search, commits, issues)
        return cls(
            runs, search, commits, issues, visits, _summarize_runs(search, visits)
        )

    @classmethod
    def stored(
        cls, landing: Landing, runs: DataFrame, with_texts: bool = True
    ) -> "Reading":
        """Build a reusable reading by materializing the parsed listings in the shared directory."""
        search, *listings = _parse_entries(landing, runs)
        projected = (
            entries if with_texts else entries.drop(*TEXT_COLUMNS)
            for entries in listings
        )
        commits, issues = run_in_parallel(
            landing.spark, (partial(spool, entries) for entries in projected)
        )
        visits = spool(
            _build_page_visits(
                runs,
                search,
                paging.filter_first_or_invalid_entries(commits),
                paging.filter_first_or_invalid_entries(issues),
            )
        )
        return cls(
            runs, search, commits, issues, visits, _summarize_runs(search, visits)
        )

    def validated(self) -> "Reading":
        """Return a copy with ``outcomes`` materialized, for loads where every merge reads them."""
        return replace(self, outcomes=spool(self.outcomes))

    def summary(self) -> DataFrame:
        """Return each run's status and record counts. Rejected runs have zero counts."""
        is_rejected = F.isnotnull("stop_unit")
        return self.runs.join(self.outcomes, "batch_id", "left").select(
            "batch_id",
            F.when(is_rejected, "rejected").otherwise("loaded").alias("status"),
            *(
                F.coalesce(F.when(~is_rejected, F.col(name)), F.lit(0)).alias(name)
                for name in COUNT_COLUMNS
            ),
        )

    def stepwise_summary(self) -> DataFrame:
        """Return where each run first failed and the record counts of the preceding work units."""
        loadable_units = self._saved(
            _build_work_units(self.search, self.visits), stepwise=True
        )
        totals = loadable_units.groupBy("batch_id").agg(*_count_aggregates())
        stop_unit = F.col("stop_unit")
        return (
            self.runs.join(self._stops(), "batch_id", "left")
            .join(totals, "batch_id", "left")
            .select(
                "batch_id",
                F.when(stop_unit.isNull(), "done").otherwise("stopped").alias("status"),
                F.floor(stop_unit / 2).cast("int").alias("stopped_rank"),
                *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNT_COLUMNS),
            )
        )

    def entries(self, feed: Feed) -> DataFrame:
        """Return all parsed entries for a feed, including those that will not be merged."""
        return {REPOS: self.search, COMMITS: self.commits, ISSUES: self.issues}[feed]

    def submissions(self, feed: Feed, stepwise: bool = False) -> DataFrame:
        """Return the records to merge into a feed's raw table, with their run's load timestamp.

        A failed run is excluded entirely or, if ``stepwise``, from its first failed unit onward.
        """
        if feed == REPOS:
            entries = self._saved(self.search.withColumn("unit", F.lit(0)), stepwise)
        else:
            kind = COMMIT if feed == COMMITS else ISSUE
            entries = _join_visited_pages(
                self.entries(feed), self._saved(self.visits, stepwise), kind
            )
        submission = F.struct("batch_id", "repo_rank", "page", "pos").alias(
            "submission"
        )
        return stamped(pages.select_valid_records(entries)).select(
            *feed.table.columns, submission
        )

    def faults(self) -> DataFrame:
        """Return the runs' validation errors, ignoring pages that no run visits."""
        listing_faults = self.visits.filter("faulty").select(
            "kind", *LISTING_PAGE_KEY, F.inline("faults")
        )
        return union_all(
            [
                pages.select_faults(self.search, REPO_PAGES.name),
                pages.select_faults(
                    listing_faults, paging.by_kind(COMMIT_PAGES.name, ISSUE_PAGES.name)
                ),
            ]
        ).distinct()

    def _stops(self) -> DataFrame:
        return self.outcomes.filter(F.isnotnull("stop_unit")).select(
            "batch_id", "stop_unit"
        )

    def _saved(self, df: DataFrame, stepwise: bool) -> DataFrame:
        is_excluded = F.col("unit") >= F.col("stop_unit") if stepwise else None
        return lookup(df, self._stops(), "batch_id", "left_anti", condition=is_excluded)


def search_and_listings(landing: Landing, runs: DataFrame) -> tuple[DataFrame, ...]:
    """Return the runs' ranked search entries and their candidate commit and issue pages.

    Pages are filtered by run, page limit and tracked repository before their bodies are parsed.
    """
    search_pages, *listings = (
        repartition_small_scan(df, pages.BYTES_PER_TASK)
        for df in landing.pages_of(runs)
    )
    search = spool(
        paging.rank_search_entries(runs, spool(pages.repo_entries(search_pages)))
    )
    repo_filter = KeyFilter(paging.select_tracked_repos(search), paging.REPOSITORY)
    return search, *map(repo_filter.candidates, listings)


def _parse_entries(landing: Landing, runs: DataFrame) -> tuple[DataFrame, ...]:
    search, commit_pages, issue_pages = search_and_listings(landing, runs)
    return search, pages.commit_entries(commit_pages), pages.issue_entries(issue_pages)


def _build_page_visits(
    runs: DataFrame, search: DataFrame, commits: DataFrame, issues: DataFrame
) -> DataFrame:
    page_index = paging.union_commits_and_issues(
        paging.build_page_index(commits), paging.build_page_index(issues)
    )
    unit = F.col("repo_rank").cast("bigint") * 2 + paging.by_kind(0, 1)
    summary_columns = ["records", "faulty", "faults"]
    return paging.visited_pages(
        search, paging.select_ingestible_pages(runs, page_index)
    ).select(
        "kind",
        *LISTING_PAGE_KEY,
        "repo_rank",
        "loaded_at",
        *summary_columns,
        unit.alias("unit"),
    )


def _build_work_units(search: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per search entry and visited page, with its work unit and record count."""
    search_units = search.select(
        "batch_id",
        F.lit(0).alias("unit"),
        F.isnotnull("fault").alias("faulty"),
        pages.is_record().cast("bigint").alias("repos"),
    )
    listing_units = visits.select(
        "batch_id",
        "unit",
        "faulty",
        paging.by_kind(F.col("records"), 0).alias("commits"),
        paging.by_kind(0, F.col("records")).alias("issues"),
    )
    return union_all([search_units, listing_units])


def _summarize_runs(search: DataFrame, visits: DataFrame) -> DataFrame:
    stop_unit = F.min(F.when(F.col("faulty"), F.col("unit")))
    return (
        _build_work_units(search, visits)
        .groupBy("batch_id")
        .agg(stop_unit.alias("stop_unit"), *_count_aggregates())
    )


def _join_visited_pages(entries: DataFrame, visits: DataFrame, kind: str) -> DataFrame:
    visited_pages = visits.filter(F.col("kind") == kind).select(
        *LISTING_PAGE_KEY, "repo_rank", "loaded_at"
    )
    return lookup(entries, visited_pages, LISTING_PAGE_KEY, "inner")


def _count_aggregates() -> list:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]
