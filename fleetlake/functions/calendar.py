"""Calendar attributes of a date, for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(d, "week")


def date_attributes(d: Column) -> list[Column]:
    """year, month, English three-letter month and weekday names, quarter, week start."""
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEE").alias("day_name"),
        week_start(d).alias("week_start"),
    ]


def minutes_before(minutes: int, now: Column | None = None) -> Column:
    """The zone-less time `minutes` before `now` (default: the query's start)."""
    start = F.localtimestamp() if now is None else now
    return F.timestamp_add("MINUTE", F.lit(-minutes), start)
