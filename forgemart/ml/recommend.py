"""Recommend repositories to authors based on other authors' transitions between repositories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.analytics.commits import filter_human_commits
from forgemart.functions.dates import timestamp_literal
from forgemart.operators.joins import FanOut, lookup
from forgemart.operators.ordering import (
    with_row_number,
    with_running_totals,
    top_per_group,
)
from forgemart.runtime import checkpoint, spool, union_all

# Factor by which the scan depth into the neighbour lists grows on each pass.
DEPTH_GROWTH = 4


def next_repos(commits: DataFrame, before: datetime, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` repositories each author had not committed to as of ``before``.

    Two repositories are neighbours if an author started contributing to them consecutively. This
    yields one pair per transition rather than every pair of an author's repositories. A neighbour's
    affinity is the share of the source repository's authors who made that transition, in either
    direction. A candidate's score is its highest affinity to any of the author's repositories.

    Popularity breaks ties and acts as a fallback: every author also gets a null source repository
    that has all repositories as neighbours, with affinity 0.
    """
    if limit < 1:
        raise ValueError("the limit must be at least 1")
    first_commits = checkpoint(
        filter_human_commits(commits)
        .filter(F.col("committed_at") < timestamp_literal(before))
        .groupBy("author_name", "repo_name")
        .agg(F.min("committed_at").alias("joined_at"))
    )
    history = spool(
        with_running_totals(
            first_commits,
            ["author_name"],
            ["joined_at", "repo_name"],
            carry=["repo_name"],
        )
    )
    sort_key = F.expr(
        "struct(-affinity AS distance, -authors AS obscurity, repo_name) AS place"
    )
    neighbours = checkpoint(
        _repo_affinities(history).select("source", "repo_name", sort_key)
    )
    top_k = _top_recommendations(
        history,
        spool(with_row_number(neighbours, ["source"], ["place"], "rank")),
        limit,
    )
    return top_k.select("author_name", "ordinal", "repo_name")


def _top_recommendations(
    history: DataFrame, neighbours: DataFrame, limit: int
) -> DataFrame:
    """Return each author's top ``limit`` unseen repositories, by lowest ``place`` in any list.

    Uses the threshold algorithm (Fagin, Lotem and Naor, 2001): a neighbour list is scanned further
    only while its next entry would outrank the author's last recommendation. The result is the same
    as scoring every candidate, but most lists are pruned after a few entries, regardless of how
    many repositories the author has.

    Popular sources skew the join, so their authors are spread across tasks. Candidates are sorted
    only in stages whose task count scales with the number of candidates.
    """
    author_repos = history.select("author_name", F.col("repo_name").alias("source"))
    active_lists = union_all(
        [author_repos, history.filter("running = 1").select("author_name")]
    )
    keys = ["author_name", "repo_name"]
    rank = F.col("rank")
    previous_top_k = []
    min_rank = 1
    max_rank = 2 * limit
    n_partitions = 1
    while True:
        fan_out = FanOut(active_lists, "source", matches=max_rank - min_rank + 1)
        batch = fan_out.join(neighbours.filter(rank.between(min_rank, max_rank)))
        # Later passes have fewer active lists, but still include every author's current top k.
        n_partitions = max(n_partitions, fan_out.tasks)
        candidates = union_all([batch, *previous_top_k]).repartition(
            n_partitions, *keys
        )
        scored = candidates.groupBy(keys).agg(F.min("place").alias("place"))
        unseen = scored.join(history.select(keys), keys, "left_anti")
        top_k = spool(
            top_per_group(unseen, ["author_name"], ["place"], limit, "ordinal")
        )

        lookahead = fan_out.join(neighbours.filter(rank == max_rank + 1))
        thresholds = top_k.filter(F.col("ordinal") == limit).selectExpr(
            "author_name", "place AS bar"
        )
        eligible = lookup(lookahead, thresholds, "author_name").filter(
            "bar IS NULL OR place < bar"
        )
        active_lists = spool(eligible.select("author_name", "source"))
        if active_lists.isEmpty():
            return top_k
        previous_top_k = [top_k]
        min_rank = max_rank + 1
        max_rank = DEPTH_GROWTH * max_rank


def _repo_affinities(history: DataFrame) -> DataFrame:
    """Return the neighbours of each ``source``, with their ``affinity`` and ``authors`` count."""
    popularity = history.groupBy("repo_name").agg(F.count("*").alias("authors"))
    symmetric_pairs = (
        "stack(2, previous.repo_name, repo_name, repo_name, previous.repo_name)"
    )
    transitions = (
        history.filter(F.isnotnull("previous"))
        .selectExpr(f"{symmetric_pairs} AS (source, repo_name)")
        .groupBy("source", "repo_name")
        .count()
    )
    affinities = lookup(
        transitions, popularity.toDF("source", "movers"), "source"
    ).select(
        "source", "repo_name", (F.col("count") / F.col("movers")).alias("affinity")
    )
    fallback = popularity.withColumn("affinity", F.lit(0.0))
    return union_all([lookup(affinities, popularity, "repo_name"), fallback])
