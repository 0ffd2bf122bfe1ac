"""Segment repositories by popularity, activity and issue closure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.analytics.repos import commit_metrics
from forgemart.operators.joins import lookup
from forgemart.runtime import checkpoint

MEASURES = ("commits", "authors", "issues", "closure_rate")
MIN_TASKS = 4
REPOS_PER_TASK = 500_000
SEED = 1


def segment_repos(
    repositories: DataFrame,
    commits: DataFrame,
    issues: DataFrame,
    n_segments: int = 5,
    max_iterations: int = 1000,
) -> DataFrame:
    """Cluster staged repositories with k-means on standardized features, log-scaling the counts.

    Segments are numbered in ascending order of commits. Training stops when the centroids
    converge; ``max_iterations`` only guards against non-convergence.
    """
    measures = checkpoint(_repo_features(repositories, commits, issues))
    features = [F.log1p(name) for name in ("commits", "authors", "issues", "stars")]
    features.append(F.col("closure_rate"))
    moments = (F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    n_repos, *feature_stats = measures.select(F.count("*"), *moments).first()
    if not n_repos:
        return measures.select("repo_id", *MEASURES, F.lit(0).alias("cluster_id"))

    standardized = [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    # Initial centroids are sampled by row position, so partitioning and sort order must depend
    # only on the data for results to be reproducible on any cluster.
    points = (
        measures.repartition(MIN_TASKS + n_repos // REPOS_PER_TASK, "repo_id")
        .sortWithinPartitions("repo_id")
        .withColumn("features", array_to_vector(F.array(*standardized)))
    )
    # Unlike the default solver, the row solver handles fewer distinct points than segments.
    kmeans = KMeans(
        k=n_segments, seed=SEED, maxIter=max_iterations, tol=0.01, solver="row"
    )
    model = kmeans.fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroid_ranks = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    cluster_id = F.get(centroid_ranks, F.col("prediction")).alias("cluster_id")
    return model.transform(points).select("repo_id", *MEASURES, cluster_id)


def _repo_features(
    repositories: DataFrame, commits: DataFrame, issues: DataFrame
) -> DataFrame:
    issue_metrics = issues.groupBy("repo_name").agg(
        F.count("*").alias("issues"),
        F.avg(F.col("is_closed").cast("int")).alias("closure_rate"),
    )
    metrics = commit_metrics(commits).join(issue_metrics, "repo_name", "full")
    stars = F.greatest("stars", F.lit(0)).alias("stars")
    joined = lookup(
        repositories.select("repo_id", "repo_name", stars), metrics, "repo_name"
    )
    return joined.select("repo_id", "stars", *MEASURES).fillna(0, MEASURES)
