"""Work and memory of one task stay bounded as tables grow. All rows are made up for the tests."""

import datetime as dt
import random
import re
from staycast.operators import geo
from staycast.operators import panel as pn
from staycast.operators.bookings import booking_periods
from staycast.session import new_output_dir
from staycast.streaming.feed_store import BookingStore
from staycast.streaming.weekly_stream import BACKLOG_BATCHES, read_feed_stream, run_weekly_stream

CALENDAR = "year int, week int, week_start date"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_coast_compares_few_points(spark):
    rng = random.Random(7)
    places = spark.createDataFrame([(f"DE-{i}-01", rng.uniform(53, 54), rng.uniform(8, 9)) for i in range(40)] + [("NO-1-01", 78.0, 179.9)],
                                   "accommodation_code string, latitude double, longitude double")
    points = spark.createDataFrame([(1, i, rng.uniform(8, 9), rng.uniform(53, 54)) for i in range(3000)] + [(2, 0, 180.0, 78.1)],
                                   "geometry_id bigint, vertex_index int, longitude double, latitude double")
    boxes = geo.search_boxes(places)
    every, closest = geo.coast_candidates(boxes, points), geo.closest_candidates(boxes, points)
    assert sorted(map(tuple, geo.nearest_coast(closest, places).collect())) == sorted(map(tuple, geo.nearest_coast(every, places).collect()))
    assert closest.count() * 10 < every.count()


def test_double_booked_weeks_copy_no_nights(spark):
    calendar = spark.createDataFrame([(2019, 2, dt.date(2019, 1, 7))], CALENDAR)
    nights = spark.createDataFrame([(b, "DE-1-01", dt.date(2019, 1, d)) for b, d in ((1, 7), (1, 8), (2, 8), (2, 9), (3, 13))],
                                   "booking_id bigint, accommodation_code string, date date")
    weeks = pn.double_booked_weeks(nights, calendar)
    assert [tuple(r) for r in weeks.collect()] == [("DE-1-01", 2019, 2, 5, 4, 1, 3)]
    assert "Expand" not in plan(weeks)


def test_a_bucket_of_bookings_fits_one_task(spark):
    assert BookingStore(spark, new_output_dir(spark, "store")).rows_per_bucket <= 500_000


def test_rows_of_the_booking_store_move_once_to_their_buckets(spark, sf0001, monkeypatch):
    feed, written = spark.read.parquet(f"{sf0001}/bookings.parquet"), []
    monkeypatch.setattr(BookingStore, "write", lambda self, state, run, table, rows, *rest: written.append(rows))
    state = BookingStore(spark, new_output_dir(spark, "store")).apply(feed)
    for rows, buckets in ((written[0], state.buckets), (booking_periods(feed, 7), 7)):
        assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, (\d+)\)", plan(rows)) == [("booking_id", str(buckets))]
        assert plan(rows).count("Exchange") == 1


def test_backlog_is_taken_in_few_batches(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/bookings.parquet")
    out = new_output_dir(spark, "backlog")
    feed.repartition(12).write.parquet(f"{out}/feed")
    run_weekly_stream(spark, read_feed_stream(spark, f"{out}/feed"), spark.read.parquet(f"{sf0001}/week_calendar.parquet"), f"{out}/store", f"{out}/checkpoint")
    assert 1 < BookingStore(spark, f"{out}/store").version() <= BACKLOG_BATCHES
