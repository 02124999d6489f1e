"""Date expressions: weekend windows, date labels and time-zone-free day keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder, fare-service and ISO spellings of a date.
DATE_STYLES = {"folder": "dd-MM-yyyy", "api": "dd/MM/yyyy", "iso": "yyyy-MM-dd"}

SECONDS_PER_DAY = 86400


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or an existing column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def next_weekday(date: Column, weekday: str = "FRI") -> Column:
    """The first given weekday strictly after ``date`` (a Friday run gets next week's Friday)."""
    return F.next_day(date, weekday)


def weekend_friday(as_of: Column, week: Column) -> Column:
    """Friday of the ``week``-th weekend after ``as_of`` (week 1 is the next Friday)."""
    return F.date_add(next_weekday(as_of, "FRI"), (week - 1) * 7)


def date_label(date: Column, style: str) -> Column:
    """Format a date as a folder name, a fare-service parameter or an ISO key."""
    return F.date_format(date, DATE_STYLES[style])


#: 0001-01-01 and 9999-12-31 in days since 1970-01-01.
DAYS_OF_FOUR_DIGIT_YEARS = (-719162, 2932896)


def utc_day_of_epoch(epoch_seconds: Column) -> Column:
    """UTC calendar day of an epoch in seconds, independent of the session time zone.

    Days outside the years 1 to 9999 give null rather than failing the job.
    """
    days = F.floor(epoch_seconds / SECONDS_PER_DAY)
    return F.date_from_unix_date(F.when(days.between(*DAYS_OF_FOUR_DIGIT_YEARS), days).cast("int"))


def day_key(date: Column) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def utc_date_key(epoch_seconds: Column) -> Column:
    """UTC ``yyyyMMdd`` key of an epoch in seconds; null stays null."""
    return day_key(utc_day_of_epoch(epoch_seconds))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone is."""
    return utc_day_of_epoch(F.unix_seconds(ts))


# Largest epoch second Spark's microsecond timestamps can hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch seconds written as decimal digits only, as an instant; other text gives null.

    Values beyond the timestamp range also give null rather than failing the job.
    """
    seconds = F.when(text.rlike(r"^[0-9]+\z"), text).try_cast("long")
    return F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def weekend_calendar(dates, date_col: str = "as_of", weeks: int = 4):
    """The next ``weeks`` Friday-to-Sunday windows of every date in a DataFrame.

    Adds ``week`` (1..weeks), ``friday`` and ``sunday`` per input row by
    exploding a sequence, so no calendar table is joined.
    """
    week = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")
    with_week = dates.select("*", week)
    friday = weekend_friday(F.col(date_col), F.col("week"))
    return with_week.select("*", friday.alias("friday"), F.date_add(friday, 2).alias("sunday"))
