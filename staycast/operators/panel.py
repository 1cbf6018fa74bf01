"""Accommodation-by-week panel.

The panel key is (accommodation_code, year, week). Weekly booking facts and
collapsed availability are both aggregated on that key, so the full outer join
between them reuses their hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import code_in_countries, country_of, date_bit, sum_or_zero
from staycast.operators.calendar import assign_weeks

KEY = ["accommodation_code", "year", "week"]

ATTRIBUTES = [
    "accommodation_type", "number_of_persons", "bedroom_count", "bathroom_count",
    "has_wifi", "has_pool", "has_private_pool", "latitude", "longitude", "price",
    "total2018", "total2019", "weeks_in_2019",
]

PANEL_COLUMNS = (["accommodation_code", "country", "year", "week", "availability", "revenue",
                  "days_booked", "occupancy"] + ATTRIBUTES)
# What a stored panel holds, also when it has no rows.
PANEL_SCHEMA = (
    "accommodation_code string, country string, year int, week int, availability double, revenue double, "
    "days_booked bigint, occupancy double, accommodation_type int, number_of_persons int, bedroom_count int, "
    "bathroom_count int, has_wifi int, has_pool int, has_private_pool int, latitude double, longitude double, "
    "price double, total2018 double, total2019 double, weeks_in_2019 int")


def weekly_booking_facts(nights: DataFrame, week_calendar: DataFrame) -> DataFrame:
    """Revenue, booked nights and occupancy per accommodation and calendar week.

    days_booked counts night rows, not distinct dates, so overlapping bookings
    both count and occupancy (days_booked / 7) may exceed 1. A single
    aggregate computes all three; partial aggregation runs before the shuffle,
    which keeps a very large accommodation from flooding one task.
    """
    weeks = assign_weeks(nights.select("accommodation_code", "date", "revenue"), week_calendar)
    return (weeks.groupBy(*KEY)
            .agg(sum_or_zero("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("days_booked"))
            .select("accommodation_code", country_of().alias("country"), "year", "week",
                    "revenue", "days_booked", (F.col("days_booked") / 7.0).alias("occupancy")))


def collapse_availability(availability: DataFrame, countries=None) -> DataFrame:
    """One availability value per key: the largest non-null value, null if none.

    Exact repeated rows cannot change a maximum, so no separate distinct step
    is needed.
    """
    if countries is not None:
        availability = availability.filter(code_in_countries(countries))
    return availability.groupBy(*KEY).agg(F.max("availability").alias("availability"))


def attach_attributes(df: DataFrame, accommodations: DataFrame) -> DataFrame:
    """Left join of accommodation attributes on code.

    Attributes attach only when the master row's stored country equals the
    country of the code, so a code filed under the wrong country gets nulls.
    """
    attrs = accommodations.select(
        F.col("accommodation_code").alias("_code"), F.col("country").alias("_country"), *ATTRIBUTES)
    cond = ((df["accommodation_code"] == attrs["_code"])
            & (df["country"] == attrs["_country"]))
    return df.join(attrs, cond, "left").drop("_code", "_country")


def panel_weeks(facts: DataFrame, availability: DataFrame, countries=None) -> DataFrame:
    """Every key that was booked or listed; missing or null availability, revenue, days_booked and occupancy are 0."""
    avail = collapse_availability(availability, countries)
    if countries is not None:
        facts = facts.filter(F.col("country").isin(list(countries)))
    f = facts.select(*KEY, "revenue", "days_booked", "occupancy")
    return f.join(avail, KEY, "full").select(
        *KEY,
        country_of().alias("country"),
        F.coalesce("availability", F.lit(0.0)).alias("availability"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("days_booked", F.lit(0)).cast("bigint").alias("days_booked"),
        F.coalesce("occupancy", F.lit(0.0)).alias("occupancy"),
    )


def weekly_panel(facts: DataFrame, availability: DataFrame, accommodations: DataFrame,
                 countries=None) -> DataFrame:
    """The full panel: ``panel_weeks`` with attributes, so weeks on sale without a booking stay in with revenue 0."""
    return attach_attributes(panel_weeks(facts, availability, countries), accommodations).select(*PANEL_COLUMNS)


def booked_weeks_panel(facts: DataFrame, availability: DataFrame,
                       accommodations: DataFrame) -> DataFrame:
    """Booked weeks of known accommodations, availability attached but not filled."""
    known = accommodations.select(
        F.col("accommodation_code"), "accommodation_type", "total2018", "total2019")
    avail = collapse_availability(availability)
    return (facts.join(known, "accommodation_code", "inner")
            .join(avail, KEY, "left")
            .select("accommodation_code", "country", "year", "week", "availability", "revenue",
                    "days_booked", "occupancy", "accommodation_type", "total2018", "total2019"))


def double_booked_weeks(nights: DataFrame, week_calendar: DataFrame) -> DataFrame:
    """Accommodation weeks where some night is sold to more than one booking.

    A week has a doubly sold night exactly when it has more night rows than
    distinct dates. The nights of a booking first become one row per week, with
    the seven dates as bits, so counting distinct dates and bookings needs no
    copies of the nights.
    """
    weeks = assign_weeks(nights.select("accommodation_code", "date", "booking_id"), week_calendar)
    stays = weeks.groupBy(*KEY, "booking_id").agg(F.count(F.lit(1)).alias("nights"), F.bit_or(date_bit(F.weekday("date"))).alias("dates"))
    return (stays.groupBy(*KEY)
            .agg(F.sum("nights").alias("days_booked"),
                 F.bit_count(F.bit_or("dates")).cast("bigint").alias("distinct_nights"),
                 F.count("booking_id").alias("bookings"))
            .filter(F.col("days_booked") > F.col("distinct_nights"))
            .select(*KEY, "days_booked", "distinct_nights",
                    (F.col("days_booked") - F.col("distinct_nights")).alias("overlap_nights"),
                    "bookings"))
