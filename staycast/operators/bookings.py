"""Booking change feed: current versions, validation, nights and lateness.

The feed holds one row per version of a booking, appended as loaded, with
exact repeats when a batch is reloaded. The current table keeps, per
booking_id, the version with the greatest (updated_at, loaded_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.columns import code_in_countries, country_of, sum_or_zero
from staycast.operators.calendar import calendar_days
from staycast.sources.schemas import BOOKINGS

FEED_COLUMNS = [f.name for f in BOOKINGS.fields]

# Countries the business operates in; the default scope of country filters.
ALL_COUNTRIES = ["DE", "FR", "AT", "IT", "NL", "ES", "HR", "DK"]

# Status values a feed row may carry; anything else is malformed.
KNOWN_STATUSES = ["BOOKING", "OPTION", "CANCELLED"]

CONFIRMED_STATUS = "BOOKING"


def row_fingerprint(df: DataFrame, cols=None):
    """128-bit fingerprint of a row: equal rows give equal text, different rows
    differ except with negligible probability.

    Two xxhash64 values with different seeds over every column, plus a mask of
    which columns are null (Spark's hash skips nulls, so the mask keeps
    (x, null) and (null, x) apart). Doubles get 0.0 added so -0.0 and 0.0 hash
    alike, as they compare equal. Hashing runs in generated code and never
    builds a text copy of wide columns.
    """
    cols = cols or FEED_COLUMNS
    types = dict(df.dtypes)
    values = [F.col(c) + F.lit(0.0) if types.get(c) == "double" else F.col(c) for c in cols]
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h1 = F.xxhash64(*values, mask)
    h2 = F.xxhash64(F.lit("second"), *values, mask)
    return F.concat_ws(":", F.hex(h1), F.hex(h2), mask)


def current_bookings(bookings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Latest version of every booking, with the count of distinct versions.

    Exact repeated rows count once. The latest version has the greatest
    updated_at, then the greatest loaded_at; a booking whose remaining tied
    rows differ in any column is left out. ``keep`` limits the carried columns;
    rows are still compared on every feed column through a fingerprint, so the
    wide free-text columns never enter the shuffle unless asked for.

    Exact copies are removed first by a hash aggregate whose partial step runs
    before the shuffle, so reloaded batches collapse where they are read and a
    group of copies never lands whole in one task. The ranking windows then
    shuffle only distinct versions by booking_id.
    """
    keep = list(keep or FEED_COLUMNS)
    for must in ("booking_id", "updated_at", "loaded_at"):
        if must not in keep:
            keep.append(must)
    slim = bookings.select(*keep, row_fingerprint(bookings).alias("_row"))
    return latest_versions(slim.distinct()).drop("_row")


def mark_latest(distinct_rows: DataFrame) -> DataFrame:
    """Adds ``versions``, the number of distinct rows of each booking, and ``is_latest``.

    A row is the latest if no other row of its booking has an equal or greater
    (updated_at, loaded_at); bookings whose last rows tie have no latest row.
    """
    by_booking = Window.partitionBy("booking_id")
    not_older = F.count(F.lit(1)).over(by_booking.orderBy(F.col("updated_at").desc(), F.col("loaded_at").desc()))
    return (distinct_rows.withColumn("versions", F.count(F.lit(1)).over(by_booking).cast("int"))
            .withColumn("is_latest", not_older == 1))


def latest_versions(distinct_rows: DataFrame) -> DataFrame:
    """The latest of distinct version rows, with ``versions``; see ``mark_latest``."""
    return mark_latest(distinct_rows).filter("is_latest").drop("is_latest")


def confirmed_bookings(current: DataFrame, countries=None) -> DataFrame:
    """Current bookings whose latest status is exactly BOOKING, for the countries.

    The code must start with a listed country followed by '-'; status text is
    compared exactly, so 'booking' or ' BOOKING' do not count.
    """
    countries = countries or ALL_COUNTRIES
    return (current
            .filter((F.col("booking_status") == CONFIRMED_STATUS) & code_in_countries(countries))
            .select("booking_id", "accommodation_code", country_of().alias("country"),
                    "arrival_date", "departure_date", "booking_date", "amount"))


def booking_nights(confirmed: DataFrame) -> DataFrame:
    """One row per booked night with an equal share of the booking amount.

    Nights run from arrival through the day before departure. A booking with a
    missing date, or departure on or before arrival, gives no rows.
    """
    nights = F.datediff("departure_date", "arrival_date")
    valid = confirmed.filter(F.col("arrival_date").isNotNull()
                             & F.col("departure_date").isNotNull()
                             & (F.col("departure_date") > F.col("arrival_date")))
    return valid.select(
        "booking_id", "accommodation_code", "country", "arrival_date", "departure_date",
        "booking_date",
        F.explode(F.sequence(F.col("arrival_date"), F.date_sub("departure_date", 1))).alias("date"),
        (F.col("amount") / nights).alias("revenue"),
    )


VALIDATION_RULES = [
    "status_unknown",
    "dates_missing",
    "stay_not_positive",
    "amount_missing",
    "amount_negative",
    "booked_after_arrival",
    "unknown_accommodation",
]


def validate_feed(bookings: DataFrame, accommodations: DataFrame) -> DataFrame:
    """Feed rows tagged with every rule they break, or 'ok'.

    One output row per (feed row, broken rule); a row breaking none appears
    once with reason 'ok'. Repeated feed rows keep their multiplicity. All
    rules are evaluated in one projection; the accommodation lookup is a
    left join against the master, which has one row per code, so that Spark may
    split an accommodation with very many feed rows over several tasks.
    """
    codes = (accommodations.select(F.col("accommodation_code").alias("_known"))
             .filter(F.col("_known").isNotNull()))
    joined = bookings.join(codes, bookings["accommodation_code"] == codes["_known"], "left")
    a, d = F.col("arrival_date"), F.col("departure_date")
    status = F.col("booking_status")
    rules = {
        "status_unknown": status.isNull() | ~status.isin(KNOWN_STATUSES),
        "dates_missing": a.isNull() | d.isNull(),
        "stay_not_positive": a.isNotNull() & d.isNotNull() & (d <= a),
        "amount_missing": F.col("amount").isNull(),
        "amount_negative": F.col("amount") < 0,
        "booked_after_arrival": F.col("booking_date") > a,
        "unknown_accommodation": F.col("_known").isNull(),
    }
    flags = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]))
    reasons = F.when(F.size(flags) == 0, F.array(F.lit("ok"))).otherwise(flags)
    return joined.select(*FEED_COLUMNS, F.explode(reasons).alias("reason"))


def feed_lateness(bookings: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Delay between a change and its arrival in the feed, per load month."""
    # both times lack a zone, so they are subtracted as they are, whatever the session's zone
    gap = F.col("loaded_at") - F.col("updated_at")
    delay = sum(F.extract(F.lit(part), gap).cast("double") * seconds
                for part, seconds in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return (bookings
            .select(F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month"),
                    delay.alias("_delay"))
            .groupBy("load_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > late_after_hours * 3600).alias("late_rows"),
                 (F.max("_delay") / 3600.0).alias("max_delay_hours"),
                 F.count_if(F.col("_delay") < 0).alias("negative_delay_rows")))


PACE_DAYS = [0, 30, 60, 90, 180]


def booking_states(bookings: DataFrame) -> DataFrame:
    """Every state that a booking was in, with the time span in which it held.

    A state is the version with some updated_at and, among those, the greatest
    loaded_at. It holds from updated_at until the next later one (``until``, null
    for the last). If different rows tie, the booking has no status in that span.
    Both windows lie within one booking, so the distinct rows move only once.
    """
    rows = (bookings.select("booking_id", "accommodation_code", "booking_status", "arrival_date", "amount", "updated_at", "loaded_at",
                            row_fingerprint(bookings).alias("_row")).distinct().repartition("booking_id"))
    change = Window.partitionBy("booking_id", "updated_at")
    last = change.orderBy(F.col("loaded_at").desc())
    latest = rows.withColumn("_rank", F.rank().over(last)).filter("_rank = 1")
    single = (latest.withColumn("_ties", F.count(F.lit(1)).over(change)).withColumn("_place", F.row_number().over(last))
              .filter("_place = 1").withColumn("booking_status", F.when(F.col("_ties") == 1, F.col("booking_status"))))
    following = F.lead("updated_at").over(Window.partitionBy("booking_id").orderBy("updated_at"))
    return single.withColumn("until", following).drop("_row", "_rank", "_ties", "_place", "loaded_at")


def booking_pace(states: DataFrame, days_before: list[int] | None = None) -> DataFrame:
    """Confirmed bookings and revenue per country and arrival month, as known at fixed times before the month.

    One pass over the ``states`` of all bookings: each state adds to the cut-off
    times of its own arrival month that fall into its span. Months in which no
    time has a booking are left out; the others have a row for each time.
    """
    days_before = days_before or PACE_DAYS
    confirmed = (states.filter((F.col("booking_status") == CONFIRMED_STATUS) & F.col("arrival_date").isNotNull())
                 .withColumn("month", F.trunc("arrival_date", "month")))

    def held(days: int | None):
        if days is None:
            return F.col("until").isNull()
        cut = F.date_sub("month", days).cast("timestamp_ntz")
        return (F.col("updated_at") <= cut) & (F.col("until").isNull() | (F.col("until") > cut))

    sums = [F.struct(F.count_if(held(d)).alias("bookings"), sum_or_zero(F.when(held(d), F.col("amount"))).alias("amount"))
            for d in [*days_before, None]]
    months = (confirmed.groupBy(country_of().alias("country"), "month").agg(F.array(*sums).alias("sums"))
              .filter(F.exists("sums", lambda s: s["bookings"] > 0)))
    times = F.array(*[F.struct(F.lit(d).alias("days_before"), F.col("sums")[i]["bookings"].alias("bookings"),
                               F.col("sums")[i]["amount"].alias("amount")) for i, d in enumerate(days_before)])
    final = F.col("sums")[len(days_before)]
    return (months.select("country", "month", final["bookings"].alias("final_bookings"), final["amount"].alias("final_amount"), F.inline(times))
            .select("country", "month", "days_before", "bookings", "amount", "final_bookings", "final_amount"))


STATE_COLUMNS = ["accommodation_code", "booking_status", "arrival_date", "departure_date", "amount"]


def booking_periods(bookings: DataFrame, tasks: int | None = None) -> DataFrame:
    """The states of every booking, each with the period in which it held.

    At each updated_at the row with the greatest loaded_at sets the state, which
    lasts until the next different one; ``valid_to`` is null for the last. Times
    at which different states tie are left out. All windows lie within one
    booking, so rows move once: to ``tasks`` partitions by booking_id, which the
    result keeps, or to as many as the session deals.
    """
    dealt = [tasks, "booking_id"] if tasks else ["booking_id"]
    rows = bookings.select("booking_id", "updated_at", "loaded_at", *STATE_COLUMNS).repartition(*dealt).distinct()
    change, booking = Window.partitionBy("booking_id", "updated_at"), Window.partitionBy("booking_id").orderBy("updated_at")
    not_older = F.count(F.lit(1)).over(change.orderBy(F.col("loaded_at").desc()))
    state = F.struct(*STATE_COLUMNS)
    opens = (F.lag("updated_at").over(booking).isNull()) | ~state.eqNullSafe(F.lag(state).over(booking))
    return (rows.withColumn("_not_older", not_older).filter("_not_older = 1").withColumn("_opens", opens).filter("_opens")
            .select("booking_id", F.row_number().over(booking).alias("period"), F.col("updated_at").alias("valid_from"),
                    F.lead("updated_at").over(booking).alias("valid_to"), *STATE_COLUMNS))


def weekly_restatements(bookings: DataFrame, week_calendar: DataFrame, countries=None) -> DataFrame:
    """Accommodation weeks whose booked nights or revenue changed after the week was reported.

    A week is reported at midnight after its last day from the rows loaded until
    then. A version counts from when it is loaded until a row loaded later, or one
    loaded before it, takes its place as the latest; that time span says for each
    of its nights whether the week's report and the final figures hold it. So
    every version is spread over its own nights only, never over all reports.
    """
    booking = Window.partitionBy("booking_id")
    newest_first = booking.orderBy(F.col("updated_at").desc(), F.col("loaded_at").desc())
    rows = (bookings.select("booking_id", "accommodation_code", "booking_status", "arrival_date", "departure_date", "amount",
                            "updated_at", "loaded_at", row_fingerprint(bookings).alias("_row")).distinct().repartition("booking_id"))
    spans = (rows.withColumn("replaced_at", F.min("loaded_at").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_ties", F.count(F.lit(1)).over(Window.partitionBy("booking_id", "updated_at", "loaded_at")))
             .filter((F.col("_ties") == 1) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("loaded_at")))))
    nights = (spans.filter((F.col("booking_status") == CONFIRMED_STATUS) & code_in_countries(countries or ALL_COUNTRIES)
                           & (F.col("departure_date") > F.col("arrival_date")))
              .select("accommodation_code", "loaded_at", "replaced_at",
                      (F.col("amount") / F.datediff("departure_date", "arrival_date")).alias("revenue"),
                      F.explode(F.sequence(F.col("arrival_date"), F.date_sub("departure_date", 1))).alias("date")))
    closed, final = F.col("week_end").cast("timestamp_ntz"), F.col("replaced_at").isNull()
    reported = (F.col("loaded_at") < closed) & (final | (F.col("replaced_at") >= closed))
    weeks = nights.join(calendar_days(week_calendar).select("date", "year", "week", "week_end"), "date").filter(reported | final)
    return (weeks.groupBy("accommodation_code", "year", "week")
            .agg(sum_or_zero(F.when(reported, F.col("revenue"))).alias("reported_revenue"),
                 sum_or_zero(F.when(final, F.col("revenue"))).alias("final_revenue"),
                 F.count_if(reported).alias("reported_days"), F.count_if(final).alias("final_days"))
            .filter((F.col("reported_days") != F.col("final_days"))
                    | (F.abs(F.col("reported_revenue") - F.col("final_revenue")) > 0.00001)))
