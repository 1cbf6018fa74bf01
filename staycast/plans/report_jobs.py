"""Reporting jobs: profiles, forecast evaluation, blockings, training logs, annual cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.columns import country_of, safe_div
from staycast.operators import annual as an
from staycast.operators import blockings as bl
from staycast.operators import bookings as bk
from staycast.operators import evaluation as ev
from staycast.operators import fitlog as fl
from staycast.operators import gaps
from staycast.operators import panel as pn
from staycast.operators import profile as pr
from staycast.operators import splits as sp
from staycast.plans.panel_jobs import NIGHT_COLUMNS, _nights, build_panel
from staycast.sources.tables import Tables

# Columns of the accommodation master described by summary_stats.
SUMMARY_COLUMNS = ["price", "total2018", "total2019", "weeks_in_2019", "number_of_persons"]
# Columns and probabilities of the exact quantile table.
QUANTILE_COLUMNS = ["total2019", "price"]
QUANTILE_PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
# Probabilities of the approximate booking-amount quantiles.
AMOUNT_PROBS = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
# Histogrammed accommodation columns.
HISTOGRAM_COLUMNS = ["number_of_persons", "price", "total2019", "weeks_in_2019"]
# Columns of the market-listing correlation matrix, in report order.
CORRELATION_COLUMNS = ["beds", "bathrooms", "accommodates", "minimum_nights", "price",
                       "extra_people", "extra_guest_ratio", "price_surge_percent",
                       "price_std_percent", "cleaning_fee_percent", "guest_fee_percent"]


# Profiles -------------------------------------------------------------------

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the accommodation master's columns that have nulls."""
    return pr.null_profile(Tables(spark, base_dir).accommodations)


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, mean, median, std and one-sigma band of main accommodation columns."""
    return pr.summary_stats(Tables(spark, base_dir).accommodations, SUMMARY_COLUMNS)


def quantile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated quantiles of yearly revenue and nightly price."""
    return pr.quantile_table(Tables(spark, base_dir).accommodations, QUANTILE_COLUMNS,
                             QUANTILE_PROBS)


def approx_quantile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of confirmed booking amounts per country."""
    t = Tables(spark, base_dir)
    current = bk.current_bookings(t.bookings, keep=NIGHT_COLUMNS)
    rows = (current.filter((F.col("booking_status") == bk.CONFIRMED_STATUS)
                           & F.col("amount").isNotNull())
            .select(country_of().alias("country"), "amount"))
    return pr.approx_quantiles(rows, "amount", ["country"], AMOUNT_PROBS)


def feature_histograms(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of key accommodation columns per accommodation type."""
    return pr.feature_histograms(Tables(spark, base_dir).accommodations, HISTOGRAM_COLUMNS,
                                 "accommodation_type", bins)


def listing_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupancy and price ratios per market listing."""
    return pr.listing_ratios(Tables(spark, base_dir).market_listings)


def listing_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of listing size, price and ratio columns."""
    listings = Tables(spark, base_dir).market_listings
    return pr.correlation_matrix(pr.with_listing_ratios(listings), CORRELATION_COLUMNS)


def partner_house_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows and gross booking value per partner agency house."""
    return pr.partner_house_totals(Tables(spark, base_dir).partner_listings)


def countries_in_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accommodations per country in master, feed and availability."""
    t = Tables(spark, base_dir)
    return pr.countries_in_data(t.accommodations, t.bookings, t.availability)


def availability_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks listed and mean availability per accommodation."""
    return pr.availability_coverage(Tables(spark, base_dir).availability)


def panel_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean occupancy and availability of the panel per country."""
    return pr.panel_means(build_panel(Tables(spark, base_dir)))


def weekly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, occupancy and availability per country and week number."""
    return pr.weekly_seasonality(build_panel(Tables(spark, base_dir)))


def property_drilldown(spark: SparkSession, base_dir: str, code: str = "DE-0000001-01") -> DataFrame:
    """All panel weeks of one accommodation, flagging idle weeks on sale."""
    t = Tables(spark, base_dir)
    country = code.split("-", 1)[0]
    panel = build_panel(t, [country] if country in bk.ALL_COUNTRIES else None, code)
    return (panel
            .select("accommodation_code", "year", "week", "availability", "revenue", "occupancy",
                    ((F.col("availability") > 0) & (F.col("revenue") == 0)).alias("idle_week")))


def reported_vs_booked_revenue(spark: SparkSession, base_dir: str, year: int = 2019) -> DataFrame:
    """Reported yearly revenue of each accommodation against its booked night revenue."""
    t = Tables(spark, base_dir)
    nights = _nights(t).filter(F.year("date") == year)
    booked = nights.groupBy("accommodation_code").agg(F.sum("revenue").alias("b"))
    total = F.col(f"total{year}")
    booked_col = F.coalesce(F.col("b"), F.lit(0.0))
    return (t.accommodations.select("accommodation_code", total.alias("total"))
            .join(booked, "accommodation_code", "left")
            .select("accommodation_code", booked_col.alias(f"booked_{year}"),
                    F.col("total").alias(f"total{year}"),
                    (booked_col - F.col("total")).alias("difference"),
                    safe_div(booked_col, "total").alias("ratio")))


def monthly_booked_units_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct accommodations with a confirmed arrival per country and month.

    HyperLogLog++ sketches at 1% relative standard deviation, merged across
    partitions; the bookings count is exact.
    """
    t = Tables(spark, base_dir)
    current = bk.current_bookings(t.bookings, keep=NIGHT_COLUMNS)
    confirmed = bk.confirmed_bookings(current).filter(F.col("arrival_date").isNotNull())
    return (confirmed.groupBy("country", F.trunc("arrival_date", "month").alias("month"))
            .agg(F.approx_count_distinct("accommodation_code", 0.01).alias("booked_units"),
                 F.count(F.lit(1)).alias("bookings")))


# Forecast evaluation --------------------------------------------------------

def prediction_errors(spark: SparkSession, base_dir: str, on_zero: str = "skip") -> DataFrame:
    """Error, relative error and ratio of every stored forecast."""
    f = Tables(spark, base_dir).forecasts
    return ev.prediction_errors(f, on_zero=on_zero).select(
        "forecast_id", "model_key", "target", "error", "relative_error", "ratio")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE, mean relative error and mean ratio per model and target."""
    return ev.regression_metrics(Tables(spark, base_dir).forecasts, ["model_key", "target"])


def ratio_band_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of forecasts within the 50% and 30% ratio bands per model and target."""
    return ev.ratio_band_share(Tables(spark, base_dir).forecasts, ["model_key", "target"])


def error_below_share(spark: SparkSession, base_dir: str, limit: float = 3000.0) -> DataFrame:
    """Share of forecasts with signed relative error below ``limit``."""
    return ev.error_below_share(Tables(spark, base_dir).forecasts, ["model_key", "target"], limit)


def prediction_anomalies(spark: SparkSession, base_dir: str, max_ratio: float = 2.0) -> DataFrame:
    """Yearly forecasts overshooting their actual by more than ``max_ratio``."""
    t = Tables(spark, base_dir)
    yearly = t.forecasts.filter(F.col("target") == "total2019")
    return ev.prediction_anomalies(yearly, t.accommodations, max_ratio)


def zero_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero predictions and actuals per model and target."""
    t = Tables(spark, base_dir)
    return ev.zero_audit(t.forecasts, t.accommodations)


def forecast_recheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored weekly forecasts judged again by today's bookings, per model and target."""
    t = Tables(spark, base_dir)
    facts = pn.weekly_booking_facts(_nights(t), t.week_calendar)
    return ev.forecast_recheck(t.forecasts, pn.panel_weeks(facts, t.availability, bk.ALL_COUNTRIES))


def weekly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted per week number across years, per model and target."""
    return ev.weekly_rollup(Tables(spark, base_dir).forecasts, ["model_key", "target"])


def property_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted totals per accommodation, per model and target."""
    return ev.property_rollup(Tables(spark, base_dir).forecasts, ["model_key", "target"])


def annual_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of yearly predicted/actual revenue ratios per model and year."""
    f = Tables(spark, base_dir).forecasts
    return ev.annual_ratio(f.filter((F.col("target") == "revenue") & F.col("week").isNotNull()))


def early_weeks_comparison(spark: SparkSession, base_dir: str, year: int = 2019) -> DataFrame:
    """Predicted revenue of weeks 1-10 against booked revenue of January and February."""
    t = Tables(spark, base_dir)
    f = t.forecasts.filter(F.col("target") == "revenue")
    return ev.early_weeks_comparison(f, _nights(t), year)


# Blockings ------------------------------------------------------------------

def blocked_days(spark: SparkSession, base_dir: str, as_of: str | dt.date = "2020-01-20") -> DataFrame:
    """Owner blockings expanded to blocked days up to a year after ``as_of``."""
    return bl.blocked_days(Tables(spark, base_dir).blockings, as_of)


def blocked_days_by_month(spark: SparkSession, base_dir: str,
                          as_of: str | dt.date = "2020-01-20") -> DataFrame:
    """Blocked days per accommodation and month name, twelve months each."""
    t = Tables(spark, base_dir)
    return bl.blocked_days_by_month(bl.blocked_days(t.blockings, as_of), t.blockings)


def sellable_gaps(spark: SparkSession, base_dir: str, as_of: str | dt.date = "2020-01-20") -> DataFrame:
    """Unsold runs of nights between stays, and how many of those nights could have been sold."""
    t = Tables(spark, base_dir)
    return gaps.sellable_gaps(_nights(t), t.week_calendar, t.availability, bl.blocked_days(t.blockings, as_of))


def blocked_nights_share(spark: SparkSession, base_dir: str, as_of: str | dt.date = "2020-01-20") -> DataFrame:
    """Share of each accommodation's on-sale days that the owner blocked, per month."""
    t = Tables(spark, base_dir)
    return bl.blocked_share(t.availability, t.week_calendar, bl.blocked_days(t.blockings, as_of))


def blocked_booked_conflicts(spark: SparkSession, base_dir: str,
                             as_of: str | dt.date = "2020-01-20") -> DataFrame:
    """Booked nights falling on blocked days."""
    t = Tables(spark, base_dir)
    return bl.blocked_booked_conflicts(_nights(t), bl.blocked_days(t.blockings, as_of))


# Training logs --------------------------------------------------------------

def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn and test RMSE per run and round."""
    return fl.learning_curve(Tables(spark, base_dir).fit_log)


def best_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round with the lowest test RMSE per run."""
    return fl.best_iteration(Tables(spark, base_dir).fit_log)


def fit_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final and best errors per training run."""
    return fl.fit_run_summary(learning_curve(spark, base_dir))


# Annual cohort --------------------------------------------------------------

def annual_cohort(spark: SparkSession, base_dir: str, country: str = "DE") -> DataFrame:
    """Accommodations of one country on sale in 2019 with known 2019 revenue."""
    return an.annual_cohort(Tables(spark, base_dir).accommodations, country)


def annual_target_clip(spark: SparkSession, base_dir: str, country: str = "DE") -> DataFrame:
    """2019 revenue clipped to bounds from the 15th and 85th percentiles."""
    cohort = annual_cohort(spark, base_dir, country)
    bounds = an.outlier_bounds(cohort, "total2019")
    return an.clip_outliers(cohort, "total2019", bounds).select(
        "accommodation_code", "total2019", "lower_bound", "upper_bound", "total2019_clipped",
        "is_outlier")


def tail_holdout(spark: SparkSession, base_dir: str, country: str = "DE", n: int = 200) -> DataFrame:
    """The last ``n`` cohort accommodations in code order form the holdout."""
    return sp.tail_holdout(annual_cohort(spark, base_dir, country), n).select(
        "accommodation_code", "is_holdout")


def annual_folds(spark: SparkSession, base_dir: str, country: str = "DE", k: int = 10,
                 seed: int = 2019) -> DataFrame:
    """Ten seeded cross-validation folds over the non-holdout cohort."""
    rows = tail_holdout(spark, base_dir, country).filter(~F.col("is_holdout"))
    return sp.assign_folds(rows, k=k, seed=seed).select("accommodation_code", "fold")



# Booking behaviour ------------------------------------------------------------

def booking_pace(spark: SparkSession, base_dir: str, days_before: list[int] | None = None) -> DataFrame:
    """Bookings and revenue on the books at fixed times before each arrival month, and finally."""
    return bk.booking_pace(bk.booking_states(Tables(spark, base_dir).bookings), days_before)


def lead_time_profile(spark: SparkSession, base_dir: str, far_ahead_days: int = 90) -> DataFrame:
    """How far ahead confirmed stays are booked, per country and arrival month.

    Uses confirmed bookings with both dates present and the booking made on or
    before arrival; lead days = arrival_date - booking_date.
    """
    t = Tables(spark, base_dir)
    confirmed = bk.confirmed_bookings(bk.current_bookings(t.bookings, keep=NIGHT_COLUMNS))
    lead = F.datediff("arrival_date", "booking_date")
    rows = (confirmed.filter(F.col("arrival_date").isNotNull() & F.col("booking_date").isNotNull()
                             & (F.col("booking_date") <= F.col("arrival_date")))
            .select("country", F.trunc("arrival_date", "month").alias("arrival_month"),
                    lead.alias("lead_days")))
    return (rows.groupBy("country", "arrival_month")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg("lead_days").alias("mean_lead_days"),
                 F.min("lead_days").alias("min_lead_days"),
                 F.max("lead_days").alias("max_lead_days"),
                 (F.count_if(F.col("lead_days") > far_ahead_days) / F.count(F.lit(1)))
                 .alias("share_far_ahead")))


def realised_nightly_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per booked night against the listed nightly price, per accommodation and year.

    From the panel: booked_nights and revenue summed over the year's weeks;
    realised_rate = revenue / booked_nights (null without nights); price_ratio =
    realised_rate / price (null when the price is missing or 0).
    """
    panel = build_panel(Tables(spark, base_dir))
    per_year = (panel.groupBy("accommodation_code", "country", "year")
                .agg(F.sum("days_booked").alias("booked_nights"), F.sum("revenue").alias("revenue"),
                     F.max("price").alias("price")))
    rate = safe_div("revenue", "booked_nights")
    return per_year.select("accommodation_code", "country", "year", "booked_nights", "revenue",
                           rate.alias("realised_rate"), "price",
                           safe_div(rate, "price").alias("price_ratio"))


def booking_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest status of current bookings per country and arrival month.

    Counts confirmed, option and cancelled bookings (exact status text) and
    everything else, and the cancelled share of bookings with a known status.
    Bookings without an arrival date are left out.
    """
    t = Tables(spark, base_dir)
    current = bk.current_bookings(t.bookings, keep=NIGHT_COLUMNS).filter(
        F.col("arrival_date").isNotNull())
    status = F.col("booking_status")
    known = F.count_if(status.isin(*bk.KNOWN_STATUSES))
    return (current.groupBy(country_of().alias("country"),
                            F.trunc("arrival_date", "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(status == "BOOKING").alias("confirmed"),
                 F.count_if(status == "OPTION").alias("options"),
                 F.count_if(status == "CANCELLED").alias("cancelled"),
                 F.count_if(~F.coalesce(status.isin(*bk.KNOWN_STATUSES), F.lit(False)))
                 .alias("other_status"),
                 F.try_divide(F.count_if(status == "CANCELLED").cast("double"),
                              F.when(known > 0, known)).alias("cancelled_share")))


def monthly_calendar_use(spark: SparkSession, base_dir: str,
                         as_of: str | dt.date = "2020-01-20") -> DataFrame:
    """Per accommodation and calendar month: days blocked by the owner, days sold, and both.

    Each date counts once however many blockings or bookings cover it. Blocked
    days follow ``blocked_days`` (up to a year after ``as_of``); sold days are
    nights of confirmed bookings. One row per (code, month) with any such day.
    """
    t = Tables(spark, base_dir)
    blocked = bl.blocked_days(t.blockings, as_of).select(
        "accommodation_code", "date", F.lit(1).alias("b"), F.lit(0).alias("n"))
    sold = _nights(t).select("accommodation_code", "date", F.lit(0).alias("b"), F.lit(1).alias("n"))
    per_day = (blocked.unionByName(sold).groupBy("accommodation_code", "date")
               .agg(F.max("b").alias("b"), F.max("n").alias("n")))
    return (per_day.groupBy("accommodation_code", F.trunc("date", "month").alias("month"))
            .agg(F.sum("b").cast("bigint").alias("blocked_days"),
                 F.sum("n").cast("bigint").alias("sold_days"),
                 F.count_if((F.col("b") == 1) & (F.col("n") == 1)).alias("blocked_and_sold_days"))
            .withColumn("days_in_month", F.dayofmonth(F.last_day("month"))))
