"""Date and time expressions. Dates and hours are in UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Weekday names are padded with spaces to the length of the longest, "Wednesday".
DAY_NAME_WIDTH = 9


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key, such as 20240301."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_week(day: Column | str) -> Column:
    """Return the weekday number, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def day_name(day: Column | str) -> Column:
    """Return the English weekday name, right-padded to a fixed width."""
    return F.rpad(F.date_format(day, "EEEE"), DAY_NAME_WIDTH, " ")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional 24-hour days, negative if ``end`` is earlier."""
    return micros_between(start, end) / MICROS_PER_DAY
