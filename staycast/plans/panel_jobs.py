"""Jobs from the raw booking feed to the stored accommodation-by-week panel.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that store tables write below a fresh folder of the
session's work folder unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.columns import country_of
from staycast.operators import bookings as bk
from staycast.operators import calendar as cal
from staycast.operators import panel as pn
from staycast.operators import quality as qa
from staycast.operators import splits as sp
from staycast.session import new_output_dir
from staycast.sources import sinks
from staycast.sources.tables import Tables

NIGHT_COLUMNS = ["booking_id", "accommodation_code", "arrival_date", "departure_date",
                 "booking_date", "booking_status", "amount"]


def _confirmed(t: Tables, countries=None) -> DataFrame:
    current = bk.current_bookings(t.bookings, keep=NIGHT_COLUMNS)
    return bk.confirmed_bookings(current, countries)


def _nights(t: Tables, countries=None) -> DataFrame:
    return bk.booking_nights(_confirmed(t, countries))


def _facts(t: Tables, countries=None) -> DataFrame:
    return pn.weekly_booking_facts(_nights(t, countries), t.week_calendar)


def confirmed_bookings(spark: SparkSession, base_dir: str, countries=None) -> DataFrame:
    """Current bookings that count as stays, for the chosen countries."""
    return _confirmed(Tables(spark, base_dir), countries)


def booking_nights(spark: SparkSession, base_dir: str, countries=None) -> DataFrame:
    """One row per booked night of each confirmed booking, with its revenue share."""
    return _nights(Tables(spark, base_dir), countries)


def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week calendar expanded to days."""
    return cal.calendar_days(Tables(spark, base_dir).week_calendar)


def weekly_booking_facts(spark: SparkSession, base_dir: str, countries=None) -> DataFrame:
    """Revenue, booked nights and occupancy per accommodation and calendar week."""
    return _facts(Tables(spark, base_dir), countries)


def double_booked_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accommodation weeks where a night is sold to more than one confirmed booking."""
    t = Tables(spark, base_dir)
    return pn.double_booked_weeks(_nights(t), t.week_calendar)


def feed_lateness(spark: SparkSession, base_dir: str, late_after_hours: float = 24.0) -> DataFrame:
    """How late changes reach the feed, per load month."""
    return bk.feed_lateness(Tables(spark, base_dir).bookings, late_after_hours)


def weekly_restatements(spark: SparkSession, base_dir: str, countries=None) -> DataFrame:
    """Accommodation weeks whose booked revenue changed after the week was reported."""
    t = Tables(spark, base_dir)
    return bk.weekly_restatements(t.bookings, t.week_calendar, countries)


def booking_feed_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every feed row and store it in a folder per reason: good rows under 'ok', the others in quarantine."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "feed-validation")
    checked = bk.validate_feed(t.bookings, t.accommodations)
    checked.write.partitionBy("reason").parquet(f"{out_dir}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    return stored.select("booking_id", "updated_at", "loaded_at", "reason")


def build_panel(t: Tables, countries=None, code: str | None = None) -> DataFrame:
    """The panel plan for the chosen countries (all by default), not stored.

    With ``code``, only that accommodation's bookings and weeks enter the joins.
    """
    countries = list(countries or bk.ALL_COUNTRIES)
    confirmed, availability = _confirmed(t, countries), t.availability
    if code is not None:
        mine = F.col("accommodation_code") == code
        confirmed, availability = confirmed.filter(mine), availability.filter(mine)
    facts = pn.weekly_booking_facts(bk.booking_nights(confirmed), t.week_calendar)
    return pn.weekly_panel(facts, availability, t.accommodations, countries)


def store_panel(spark: SparkSession, t: Tables, out_dir: str, countries=None,
                write_nights: bool = True) -> list[str]:
    """Build and store nights and panel for countries not yet stored.

    Countries already present in the stored panel are reused; only the missing
    ones are built and written, each replacing only its own partition. Returns
    the countries built in this call. ``write_nights=False`` stores the panel
    only, for jobs that do not keep the night table.
    """
    wanted = list(countries or bk.ALL_COUNTRIES)
    done = set(sinks.stored_countries(spark, f"{out_dir}/panel"))
    missing = [c for c in wanted if c not in done]
    if missing:
        nights = _nights(t, missing)
        if write_nights:
            sinks.write_by_country(nights, f"{out_dir}/nights")
            nights = sinks.read_stored(spark, f"{out_dir}/nights", missing, schema=nights.schema)
        facts = pn.weekly_booking_facts(nights, t.week_calendar)
        panel = pn.weekly_panel(facts, t.availability, t.accommodations, missing)
        sinks.write_by_country(panel, f"{out_dir}/panel")
    return missing


def read_panel(spark: SparkSession, out_dir: str, countries=None) -> DataFrame:
    """The stored panel; countries without rows give none."""
    return sinks.read_stored(spark, f"{out_dir}/panel", countries, schema=pn.PANEL_SCHEMA).select(*pn.PANEL_COLUMNS)


def weekly_panel_build(spark: SparkSession, base_dir: str, countries=None,
                       out_dir: str | None = None) -> DataFrame:
    """Build and store the panel per country; return the stored panel."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "panel")
    store_panel(spark, t, out_dir, countries)
    return read_panel(spark, out_dir, list(countries or bk.ALL_COUNTRIES))


def booked_weeks_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked weeks of known accommodations with unfilled availability."""
    t = Tables(spark, base_dir)
    return pn.booked_weeks_panel(_facts(t), t.availability, t.accommodations)


def panel_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine impossible panel rows with reasons; store corrupt and clean panels per country."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "quarantine")
    store_panel(spark, t, out_dir, write_nights=False)
    panel = read_panel(spark, out_dir)
    bad = qa.quarantine_with_country(panel)
    sinks.write_by_country(bad, f"{out_dir}/corrupt")
    sinks.write_by_country(qa.clean_panel(panel), f"{out_dir}/clean")
    corrupt = sinks.read_stored(spark, f"{out_dir}/corrupt", schema=bad.schema)
    return corrupt.select(*pn.KEY, "reason", "availability", "revenue", "occupancy",
                          "total2018", "total2019", "accommodation_type")


def clean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel without rows breaking any quality rule."""
    return qa.clean_panel(build_panel(Tables(spark, base_dir)))


def trainable_weeks(spark: SparkSession, base_dir: str, before_year: int = 2020) -> DataFrame:
    """Clean panel weeks on sale before the cut-off year."""
    return qa.trainable_weeks(qa.clean_panel(build_panel(Tables(spark, base_dir))), before_year)


def training_sets(trainable: DataFrame, seed: int = 2019, validation_seed: int = 42) -> DataFrame:
    """Split trainable weeks by whole accommodation, with a validation flag inside train."""
    return sp.group_split(trainable, seed=seed, validation_seed=validation_seed)


def training_sets_build(spark: SparkSession, base_dir: str, seed: int = 2019,
                        out_dir: str | None = None) -> DataFrame:
    """Train and test sets per country, stored, with a leakage check."""
    out_dir = out_dir or new_output_dir(spark, "training-sets")
    trainable = trainable_weeks(spark, base_dir)
    sets = training_sets(trainable, seed).select(
        "accommodation_code", "country", "year", "week", "revenue", "occupancy",
        "is_train", "is_validation")
    # one write keeps the whole panel plan from running once per side
    sets.write.mode("overwrite").partitionBy("is_train", "country").parquet(f"{out_dir}/sets")
    stored = spark.read.schema(sets.schema).parquet(f"{out_dir}/sets")
    train, test = stored.filter("is_train"), stored.filter("NOT is_train")
    shared = (train.select("accommodation_code").distinct()
              .join(test.select("accommodation_code").distinct(), "accommodation_code")
              .limit(1).count())
    if shared:
        raise AssertionError("train and test share an accommodation")
    return stored.select(*sets.columns)


def split_leakage(spark: SparkSession, base_dir: str, seed: int = 2019) -> DataFrame:
    """Train and test sizes per country; shared codes must be 0."""
    return sp.split_leakage(training_sets(trainable_weeks(spark, base_dir), seed))


def pending_countries(spark: SparkSession, base_dir: str, done=()) -> DataFrame:
    """Countries of the accommodation master whose panel is not stored yet."""
    acc = Tables(spark, base_dir).accommodations
    return (acc.select(country_of().alias("country"), "accommodation_code")
            .filter(~F.col("country").isin(list(done)) if done else F.lit(True))
            .groupBy("country")
            .agg(F.count_distinct("accommodation_code").alias("accommodations")))
