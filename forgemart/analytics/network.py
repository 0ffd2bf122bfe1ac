"""Graph analytics on repositories connected by shared commits and authors."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.analytics.commits import filter_human_commits
from forgemart.operators.components import connected_components
from forgemart.operators.joins import KeyFilter, lookup
from forgemart.operators.propagation import Bipartite
from forgemart.operators.similarity import find_similar_sets
from forgemart.runtime import checkpoint, spool, union_all

REPO, AUTHOR = "repo_name", "author_name"


def author_repo_edges(commits: DataFrame) -> DataFrame:
    """Return the distinct (repository, named author) pairs as a checkpointed edge list."""
    return checkpoint(filter_human_commits(commits).select(REPO, AUTHOR).distinct())


def fork_families(commits: DataFrame) -> DataFrame:
    """Group repository names into connected components based on shared commits.

    Each name that shares a commit is linked to that commit's smallest name. This gives the same
    components as linking every pair.
    """
    commits = commits.select("sha", REPO).dropna()
    shared_shas = spool(
        commits.groupBy("sha")
        .agg(F.min(REPO).alias("first"), F.max(REPO).alias("last"))
        .filter("first < last")
        .drop("last")
    )
    repo_pairs = spool(
        lookup(
            KeyFilter(shared_shas, ["sha"]).candidates(commits),
            shared_shas,
            "sha",
            "inner",
        )
        .groupBy(REPO, "first")
        .agg(F.count_distinct("sha").alias("commits"))
    )
    edges = repo_pairs.filter(F.col("first") < F.col(REPO)).selectExpr(
        "first AS a", f"{REPO} AS b"
    )
    components = connected_components(edges).toDF(REPO, "component")

    members = checkpoint(
        union_all([commits.select(REPO).distinct(), repo_pairs, components])
        .groupBy(REPO)
        .agg(
            F.coalesce(F.sum("commits"), F.lit(0)).alias("shared_commits"),
            F.coalesce(F.max("component"), REPO).alias("component"),
        )
    )
    families = members.groupBy("component").agg(
        F.min(REPO).alias("family"), F.count("*").alias("family_size")
    )
    joined = lookup(members, families, "component")
    return joined.select(REPO, "family", "family_size", "shared_commits")


def compute_pagerank(
    edges: DataFrame, num_iter: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute repository PageRank for a repository-to-author-to-repository random walk."""
    graph = Bipartite.of(edges)
    uniform_score = 1 / max(graph.left.count(), 1)
    contrib_sum = F.sum(F.col("value") / F.col("degree"))
    damped_score = (1 - damping) * uniform_score + damping * contrib_sum
    score = (
        F.when(F.bool_or("is_left"), damped_score).otherwise(contrib_sum).alias("value")
    )

    initial_scores = graph.left.select("node", F.lit(uniform_score).alias("value"))
    scores = graph.round_trips(
        initial_scores, lambda df: df.groupBy("node").agg(score), num_iter
    )
    repo_scores = graph.left.join(scores, "node")
    return repo_scores.selectExpr(
        f"name AS {REPO}", "degree AS authors", "value AS score"
    )


def detect_communities(edges: DataFrame, num_iter: int = 10) -> DataFrame:
    """Run label propagation: authors, then repositories, adopt their neighbours' majority label.

    Labels are repository node ids, so the lowest label corresponds to the name that sorts first.
    """
    graph = Bipartite.of(edges)
    labels = graph.round_trips(
        graph.left.selectExpr("node", "node AS value"), _majority_vote, num_iter
    )
    communities = (
        labels.groupBy("value")
        .agg(F.count("*").alias("community_size"))
        .join(graph.left.selectExpr("node AS value", "name AS community"), "value")
    )
    members = lookup(graph.left.join(labels, "node"), communities, "value")
    return members.select(F.col("name").alias(REPO), "community", "community_size")


def similar_repos(
    edges: DataFrame, min_similarity: Fraction = Fraction(1, 5), min_shared: int = 2
) -> DataFrame:
    """Find all repository pairs whose author sets meet the similarity and overlap thresholds."""
    pairs = find_similar_sets(edges.toDF("set", "member"), min_similarity, min_shared)
    return pairs.toDF("repo_a", "repo_b", "shared_authors", "similarity")


def _majority_vote(votes: DataFrame) -> DataFrame:
    """Return the most frequent value per node, breaking ties by the lowest value."""
    winner = F.expr("min(struct(-count, value)).value AS value")
    return votes.groupBy("node", "value").count().groupBy("node").agg(winner)
