"""Attribute commits and issues with an ambiguous repository name to their source repository.

Facts join to repositories by name, so duplicate names fan out the fact rows. The landed runs
resolve the ambiguity, because each commit and issue was fetched for a specific owner's repository.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import COMMITS, ISSUES, Feed
from forgemart.models import staging
from forgemart.models.catalog import FACTS, Model
from forgemart.models.marts import find_duplicate_names
from forgemart.operators.joins import KeyFilter, lookup
from forgemart.plans.build import JobResult, build
from forgemart.plans.load import merge_all_runs
from forgemart.quality.suite import CHECKS
from forgemart.runtime import spool, union_all
from forgemart.schemas import RAW_REPOS
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse

ACTIVITY_FEEDS = (COMMITS, ISSUES)


def load_and_attribute(landing: Landing, warehouse: Warehouse) -> JobResult:
    """Load all runs, then build marts with exactly one fact row per commit and issue.

    The report has one row per stored record with an ambiguous repository name, giving the run and
    repository where it was first seen. If no run contains the record, these are null, as is the
    fact's ``repo_id``. Fact tables are published only if they pass their uniqueness and
    referential integrity checks.
    """
    loaded_runs = merge_all_runs(landing, warehouse)
    duplicate_names = spool(
        find_duplicate_names(staging.stg_repos(warehouse.read(RAW_REPOS))).select(
            "repo_name"
        )
    )
    name_filter = KeyFilter(duplicate_names, ["repo_name"])

    def select_candidates(feed: Feed, df: DataFrame, *extra_cols: str) -> DataFrame:
        return name_filter.candidates(df).select(
            F.lit(feed.table.name).alias("table_name"),
            F.col(feed.rule.key).cast("string").alias("record_key"),
            "repo_name",
            *extra_cols,
        )

    # Process commits and issues in one plan so that the names and runs are scanned only once.
    join_keys = ["table_name", "record_key", "repo_name"]
    stored = union_all(
        select_candidates(feed, warehouse.read(feed.table)) for feed in ACTIVITY_FEEDS
    )
    submissions = (
        select_candidates(feed, loaded_runs.submissions(feed), "submission")
        for feed in ACTIVITY_FEEDS
    )
    first_seen = (
        union_all(submissions)
        .groupBy(*join_keys)
        .agg(F.min("submission").alias("first"))
    )
    tracked_repos = loaded_runs.search.selectExpr(
        "batch_id", "repo_rank", "id AS repo_id", "owner"
    )
    source_repos = lookup(
        first_seen.select(*join_keys, "first.*"),
        tracked_repos,
        ["batch_id", "repo_rank"],
        "inner",
    )
    attributed = lookup(
        lookup(stored, duplicate_names, "repo_name", "left_semi"),
        source_repos,
        join_keys,
    )
    report = spool(attributed.select(*join_keys, "repo_id", "owner", "batch_id"))

    def build_facts(
        model: Model, feed: Feed, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        # Spark infers this filter for one union branch only. Applying it to both enables shuffle reuse.
        repositories = tables["dim_repositories"].filter("repo_id IS NOT NULL")
        unambiguous = lookup(repositories, duplicate_names, "repo_name", "left_anti")
        facts = model.derive({**tables, "dim_repositories": unambiguous})
        (fact_key,) = model.table.key
        attributions = report.filter(F.col("table_name") == feed.table.name).select(
            F.col("record_key").try_cast(model.table.types[fact_key]).alias(fact_key),
            F.col("repo_id").alias("sighted_in"),
        )
        resolved = lookup(facts.filter("repo_id IS NULL"), attributions, fact_key)
        resolved = resolved.withColumn("repo_id", F.col("sighted_in")).drop(
            "sighted_in"
        )
        return facts.filter("repo_id IS NOT NULL").union(resolved)

    builders = {
        model.name: partial(build_facts, model, feed)
        for model, feed in zip(FACTS, ACTIVITY_FEEDS)
    }
    checks = [check for check in CHECKS if check.table in builders]
    build_result = build(
        warehouse, checks=checks, recipes=builders, count_untested=False
    )
    return JobResult(report, build_result.failed)
