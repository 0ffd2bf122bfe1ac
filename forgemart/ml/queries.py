"""Entry points that train and apply each model on the tables in an input directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgemart import clocks
from forgemart.ml import closure, forecast, recommend, segments, topics
from forgemart.models.queries import stg_commits, stg_issues, stg_repos


def predict_issue_closure(
    spark: SparkSession,
    data_dir: str,
    start: datetime = clocks.HOLDOUT_START,
    end: datetime = clocks.HOLDOUT_END,
) -> DataFrame:
    """Return the 30-day closure probability and actual outcome of each holdout issue."""
    return closure.predict_closure_probabilities(
        stg_issues(spark, data_dir), start, end
    )


def predict_days_to_close(
    spark: SparkSession, data_dir: str, start: datetime = clocks.HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual days to close for each holdout issue."""
    return closure.predict_closing_times(stg_issues(spark, data_dir), start)


def forecast_commit_velocity(
    spark: SparkSession, data_dir: str, start: date = clocks.FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily commits alongside the actual counts."""
    return forecast.daily_forecast(stg_commits(spark, data_dir), start)


def cluster_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into five segments by popularity, activity and issue closure."""
    staged = (model(spark, data_dir) for model in (stg_repos, stg_commits, stg_issues))
    return segments.segment_repos(*staged)


def recommend_repos(
    spark: SparkSession, data_dir: str, before: datetime = clocks.HOLDOUT_START
) -> DataFrame:
    """Recommend five repositories that each author is likely to contribute to next."""
    return recommend.next_repos(stg_commits(spark, data_dir), before)


def issue_topics(
    spark: SparkSession, data_dir: str, vocabulary_size: int = 1000
) -> DataFrame:
    """Return the recurring topics in issue titles, with their volume and time to close."""
    return topics.title_topics(stg_issues(spark, data_dir), vocabulary_size)
