"""Past states of bookings, weeks restated by late rows, and forecasts judged again."""

import datetime as dt

from staycast.operators.bookings import booking_periods, weekly_restatements
from staycast.plans import feed_jobs
from staycast.session import new_output_dir
from staycast.sources.schemas import BOOKINGS
from staycast.sources.tables import Tables

D, T = dt.date, dt.datetime


def version(bid, status, updated, loaded, arrival=D(2019, 7, 22), departure=D(2019, 7, 29), amount=700.0):
    """A made-up row of the booking feed."""
    return (bid, "DE-0000002-01", status, arrival, departure, D(2019, 1, 1), amount, "web", 2, "NL", updated, loaded, None)


def test_equal_states_form_one_period_and_ties_are_left_out(spark):
    feed = [version(1, "OPTION", T(2019, 1, 7), T(2019, 1, 8)), version(1, "BOOKING", T(2019, 1, 8), T(2019, 1, 8)),
            version(1, "BOOKING", T(2019, 1, 11), T(2019, 1, 12)), version(1, "OPTION", T(2019, 1, 14), T(2019, 1, 15)),
            version(1, "BOOKING", T(2019, 1, 9), T(2019, 1, 9)), version(1, "CANCELLED", T(2019, 1, 9), T(2019, 1, 9))]
    got = [(r.period, r.booking_status, r.valid_from, r.valid_to)
           for r in booking_periods(spark.createDataFrame(feed, BOOKINGS)).orderBy("period").collect()]
    assert got == [(1, "OPTION", T(2019, 1, 7), T(2019, 1, 8)), (2, "BOOKING", T(2019, 1, 8), T(2019, 1, 14)),
                   (3, "OPTION", T(2019, 1, 14), None)]


def test_history_from_two_loads_equals_that_from_one(spark, sf0001):
    feed = Tables(spark, sf0001).bookings
    base = new_output_dir(spark, "history-test")
    middle = feed.selectExpr("percentile_approx(updated_at, 0.5)").first()[0]
    feed.where(feed.updated_at >= middle).write.parquet(f"{base}/first/bookings.parquet")
    feed.where(feed.updated_at < middle).write.parquet(f"{base}/late/bookings.parquet")
    feed_jobs.booking_history(spark, f"{base}/first", f"{base}/store")
    merged = feed_jobs.booking_history(spark, f"{base}/late", f"{base}/store")
    whole = booking_periods(feed)
    assert merged.count() == whole.count() > 0
    assert merged.exceptAll(whole.select(*merged.columns)).count() == 0


def test_cancellation_loaded_after_the_week_restates_it(spark):
    calendar = spark.createDataFrame([(2019, 30, D(2019, 7, 22)), (2019, 31, D(2019, 7, 29))], "year int, week int, week_start date")
    feed = [
        # cancelled before arrival, but loaded two weeks later
        version(1, "BOOKING", T(2019, 5, 1), T(2019, 5, 2)), version(1, "CANCELLED", T(2019, 7, 1), T(2019, 8, 6)),
        # a stay over two weeks that a row loaded within the second one cancels: only the first was reported with it
        version(2, "BOOKING", T(2019, 5, 1), T(2019, 5, 2), D(2019, 7, 26), D(2019, 7, 31), 500.0),
        version(2, "CANCELLED", T(2019, 7, 1), T(2019, 7, 30)),
        # an older change that comes late changes nothing
        version(3, "BOOKING", T(2019, 5, 1), T(2019, 5, 2)), version(3, "OPTION", T(2019, 4, 1), T(2019, 9, 1)),
    ]
    got = [tuple(r) for r in weekly_restatements(spark.createDataFrame(feed, BOOKINGS), calendar).collect()]
    assert got == [("DE-0000002-01", 2019, 30, 1700.0, 700.0, 17, 7)]
