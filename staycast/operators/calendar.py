"""The week calendar and its day expansion.

Week numbers come from the calendar table itself (the business calendar), never
from ISO rules. The calendar is fixed in size: a few hundred weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_days(week_calendar: DataFrame) -> DataFrame:
    """One row per day of each calendar week, with the exclusive week end."""
    weeks = week_calendar.select("year", "week", "week_start").dropDuplicates()
    return weeks.select(
        "year", "week", "week_start",
        F.date_add("week_start", 7).alias("week_end"),
        F.explode(F.sequence(F.col("week_start"), F.date_add("week_start", 6))).alias("date"),
    )


def assign_weeks(nights: DataFrame, week_calendar: DataFrame) -> DataFrame:
    """Attach the calendar (year, week) to each night; nights outside every week drop out.

    The day table has seven rows per calendar week, so it stays a few thousand
    rows whatever the feed size; Spark broadcasts it under its size threshold.
    """
    days = calendar_days(week_calendar).select("date", "year", "week")
    return nights.join(days, "date", "inner")
