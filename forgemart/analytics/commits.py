"""Reports on commit timing and authorship, built from staged commits and repositories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemart.analytics.repos import fact_weighted_sums, with_language
from forgemart.functions.dates import day_of_week, utc_day, utc_hour, utc_month
from forgemart.functions.text import is_named_author


def filter_human_commits(commits: DataFrame) -> DataFrame:
    """Keep commits that have both a repository name and a named author."""
    return commits.filter(
        F.isnotnull("repo_name") & is_named_author(F.col("author_name"))
    )


def rolling_velocity(commits: DataFrame) -> DataFrame:
    """Count commits per repository and active day, with rolling totals and preceding idle days.

    Window partitions hold one row per day, so their size is bounded regardless of commit volume.
    """
    daily_counts = (
        commits.dropna(subset=["repo_name", "committed_at"])
        .groupBy("repo_name", F.unix_date(utc_day("committed_at")).alias("day"))
        .agg(F.count("*").alias("num_commits"))
    )
    repo_window = Window.partitionBy("repo_name").orderBy("day")
    return daily_counts.select(
        "repo_name",
        F.date_from_unix_date("day").alias("date_day"),
        "num_commits",
        F.sum("num_commits").over(repo_window.rangeBetween(-6, 0)).alias("commits_7d"),
        F.sum("num_commits")
        .over(repo_window.rangeBetween(-27, 0))
        .alias("commits_28d"),
        (F.col("day") - F.lag("day").over(repo_window) - 1).alias("idle_days"),
    )


def weekday_activity(commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Count commit facts by language, weekday and hour, with share and mean message length."""
    measures = {
        "num_commits": F.count("*"),
        "messages": F.count("message_length"),
        "characters": F.sum("message_length"),
    }
    per_repo = (
        commits.filter(F.isnotnull("committed_at"))
        .groupBy(
            "repo_name",
            day_of_week(utc_day("committed_at")).alias("day_of_week"),
            utc_hour("committed_at").alias("hour_of_day"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    group_cols = ["language", "day_of_week", "hour_of_day"]
    # Each language partition has at most 168 rows, one per hour of the week.
    language_total = F.sum("num_commits").over(Window.partitionBy("language"))
    return (
        with_language(per_repo, repositories)
        .groupBy(*group_cols)
        .agg(*fact_weighted_sums(measures))
        .select(
            *group_cols,
            "num_commits",
            (F.col("num_commits") / language_total).alias("language_share"),
            F.try_divide("characters", "messages").alias("avg_message_length"),
        )
    )


def author_concentration(commits: DataFrame) -> DataFrame:
    """Find each repository's top author and the fewest authors covering half of its commits.

    Authors are grouped into tiers by commit count, so only the tiers need sorting. A repository
    with n commits has fewer than sqrt(2n) tiers.
    """
    tiers = (
        filter_human_commits(commits)
        .groupBy("repo_name", "author_name")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(F.count("*").alias("authors"), F.min("author_name").alias("first_author"))
    )
    per_author = F.col("each")
    tier_sum = F.col("each") * F.col("authors")
    window = Window.partitionBy("repo_name").orderBy(per_author.desc())
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tiers = tiers.withColumns(
        {
            "total": F.sum(tier_sum).over(unbounded),
            "above": F.sum(tier_sum).over(window) - tier_sum,
        }
    )
    num_needed = F.greatest(
        F.ceil((F.col("total") / 2 - F.col("above")) / per_author), F.lit(0)
    )
    return tiers.groupBy("repo_name").agg(
        F.sum(tier_sum).alias("commits"),
        F.sum("authors").alias("authors"),
        F.max_by("first_author", per_author).alias("top_author"),
        (F.max(per_author) / F.sum(tier_sum)).alias("top_share"),
        F.sum(F.least("authors", num_needed)).alias("core_authors"),
    )


def author_retention(commits: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of first commit.

    Partitions in both windows hold one row per month, so their size is bounded by the date range.
    """
    author_months = (
        commits.filter(
            F.isnotnull("committed_at") & is_named_author(F.col("author_name"))
        )
        .select("author_name", utc_month("committed_at").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("author_name"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every author is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    return (
        author_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )
