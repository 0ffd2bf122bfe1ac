"""Forecast daily commit counts from the recent level and weekly seasonality."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import timestamp_literal, utc_day

# Smoothing half-lives in weeks: the level adapts quickly, the seasonality slowly.
LEVEL_HALF_LIFE = 2
SEASONAL_HALF_LIFE = 13


def daily_forecast(commits: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return actual and forecast commit counts for ``days`` days beginning at ``start``.

    The forecast is the exponentially smoothed weekly commit count multiplied by the weekday's
    smoothed share of a week. It uses all commits before ``start``, with no lookback limit.
    """
    end = datetime.combine(start + timedelta(days), time.min)
    day = F.datediff(utc_day("committed_at"), F.lit(start)).alias("day")
    counts = (
        commits.filter(F.col("committed_at") < timestamp_literal(end))
        .groupBy(day)
        .count()
    )

    def smooth(half_life: int, condition: Column) -> Column:
        decay = 0.5 ** (1 / half_life)
        weight = (1 - decay) * F.pow(F.lit(decay), F.floor((-F.col("day") - 1) / 7))
        weighted = F.when((F.col("day") < 0) & condition, F.col("count") * weight)
        return F.coalesce(F.sum(weighted), F.lit(0.0))

    weekdays = (
        smooth(SEASONAL_HALF_LIFE, F.pmod("day", F.lit(7)) == i) for i in range(7)
    )
    actuals = F.when(F.col("day") >= 0, F.struct("day", "count"))
    model = counts.agg(
        smooth(LEVEL_HALF_LIFE, F.lit(True)).alias("level"),
        smooth(SEASONAL_HALF_LIFE, F.lit(True)).alias("week"),
        F.array(*weekdays).alias("weekdays"),
        F.map_from_entries(F.collect_list(actuals)).alias("actual"),
    )
    return model.withColumn("day", F.explode(F.lit(list(range(days))))).select(
        F.date_add(F.lit(start), "day").alias("date_day"),
        F.expr("coalesce(try_element_at(actual, day), 0) AS actual_commits"),
        F.expr(
            "level * coalesce(try_divide(weekdays[day % 7], week), 0) AS forecast_commits"
        ),
    )
