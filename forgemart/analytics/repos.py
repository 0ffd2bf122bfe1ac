"""Repository-level and language-level reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import days_between, utc_month
from forgemart.operators.joins import lookup
from forgemart.operators.ordering import quantile, rank_values, with_running_totals
from forgemart.runtime import checkpoint, union_all


def with_language(activity: DataFrame, repositories: DataFrame) -> DataFrame:
    """Join each row to the distinct lowercase ``language`` values for its ``repo_name``.

    ``facts`` counts the repositories with that name and language, which is the row's join fan-out
    in the fact tables. Unmatched rows get a null language and a count of 1.
    """
    language = F.lower("language").alias("language")
    repo_counts = repositories.groupBy("repo_name", language).agg(
        F.count("*").alias("facts")
    )
    return lookup(activity, repo_counts, "repo_name").fillna(1, ["facts"])


def fact_weighted_sums(measures: Iterable[str]) -> list[Column]:
    """Build sums over ``with_language`` rows, weighted by ``facts`` to match the fact tables."""
    return [F.sum(F.col(name) * F.col("facts")).alias(name) for name in measures]


def commit_metrics(commits: DataFrame) -> DataFrame:
    """Compute commit count, distinct author count and latest commit time per repository name."""
    return commits.groupBy("repo_name").agg(
        F.count("*").alias("commits"),
        F.count_distinct("author_name").alias("authors"),
        F.max("committed_at").alias("last_commit_at"),
    )


def build_scorecard(
    repositories: DataFrame, commits: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return one row per staged repository with star, commit and issue closure metrics."""
    closed_count = F.count_if("is_closed")
    close_times = issues.select("repo_name", "days_to_close", "is_closed", "issue_id")
    issue_metrics = (
        rank_values(close_times, ["repo_name"], "days_to_close", ["issue_id"])
        .groupBy("repo_name")
        .agg(
            closed_count.alias("closed_issues"),
            (F.count("*") - closed_count).alias("open_issues"),
            (closed_count / F.count("*")).alias("closure_rate"),
            quantile("days_to_close", 0.5).alias("median_days_to_close"),
        )
    )
    metrics = commit_metrics(commits).join(issue_metrics, "repo_name", "full")
    scorecard = lookup(
        repositories.select("repo_id", "repo_name", "stars"), metrics, "repo_name"
    )
    return scorecard.fillna(0, ["commits", "authors", "closed_issues", "open_issues"])


def star_growth(records: DataFrame) -> DataFrame:
    """Compute and rank the stars each repository gained between its first and latest snapshots."""
    snapshot = F.struct("name", "stars", "loaded_at")
    first_and_last = (
        records.dropna(subset=["id", "stars"])
        .groupBy("id")
        .agg(
            F.min_by(snapshot, "seq").alias("first"),
            F.max_by(snapshot, "seq").alias("last"),
        )
    )
    stars_gained = F.col("last.stars").cast("bigint") - F.col("first.stars")
    days = days_between("first.loaded_at", "last.loaded_at")
    growth = checkpoint(
        first_and_last.select(
            F.col("id").alias("repo_id"),
            F.col("last.name").alias("repo_name"),
            F.col("first.stars").alias("first_stars"),
            F.col("last.stars").alias("last_stars"),
            stars_gained.alias("stars_gained"),
            F.when(days > 0, stars_gained / days).alias("stars_per_day"),
        )
    )
    counts = growth.groupBy("stars_gained").count()
    ranks = with_running_totals(
        counts, [], [F.desc("stars_gained")], weight=F.col("count")
    ).select(
        "stars_gained", (F.col("running") - F.col("count") + 1).alias("growth_rank")
    )
    return lookup(growth, ranks, "stars_gained")


def activity_rollup(
    repositories: DataFrame, commits: DataFrame, issues: DataFrame
) -> DataFrame:
    """Count commit and issue facts by language and month, with year, language and grand totals."""
    measures = ["commits", "issues", "closed_issues"]
    commit_activity = commits.select(
        "repo_name", utc_month("committed_at").alias("start"), F.lit(1).alias("commits")
    )
    issue_activity = issues.select(
        "repo_name",
        utc_month("created_at").alias("start"),
        F.lit(1).alias("issues"),
        F.col("is_closed").cast("int").alias("closed_issues"),
    )
    per_repo = (
        union_all([commit_activity, issue_activity])
        .fillna(0, measures)
        .groupBy("repo_name", "start")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    grain = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .when(F.grouping("language") == 0, "language")
        .otherwise("total")
    )
    return (
        with_language(per_repo, repositories)
        .withColumns({"year": F.year("start"), "month": F.month("start")})
        .rollup("language", "year", "month")
        .agg(grain.alias("grain"), *fact_weighted_sums(measures))
        .select("grain", "language", "year", "month", *measures)
    )
