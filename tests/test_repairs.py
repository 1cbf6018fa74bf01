"""Late feed rows, time zones, odd geometry text, boxes near the poles and countries without rows."""

import datetime as dt

from test_feed_store import FEED, rows_of

from staycast.operators import geo
from staycast.operators.bookings import feed_lateness
from staycast.plans import panel_jobs
from staycast.session import new_output_dir
from staycast.sources.schemas import BOOKINGS
from staycast.streaming.feed_store import BookingStore


def test_feed_parts_in_any_order_give_one_table(spark):
    whole = BookingStore(spark, new_output_dir(spark, "whole"))
    whole.apply(spark.createDataFrame(FEED, BOOKINGS))
    parts = BookingStore(spark, new_output_dir(spark, "parts"))
    late_first = sorted(FEED, key=lambda r: r[11], reverse=True)
    for part in (late_first[:4], late_first[4:], FEED):
        parts.apply(spark.createDataFrame(part, BOOKINGS))
    assert rows_of(parts.current()) == rows_of(whole.current())


def test_lateness_does_not_depend_on_the_session_time_zone(spark):
    # over the change to summer time in Berlin
    rows = spark.createDataFrame([(dt.datetime(2019, 3, 30, 12), dt.datetime(2019, 4, 2, 13, 0, 1))],
                                 "updated_at timestamp_ntz, loaded_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(feed_lateness(rows).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert abs(found[0].max_delay_hours - (73 + 1 / 3600)) < 1e-9


def test_white_space_in_geometry_text(spark):
    shapes = spark.createDataFrame([(1, "\n MULTILINESTRING\t(\n(1 2,\n3\t4 ,\r\n 5  6))\n")], "geometry_id long, wkt string")
    got = [(r.longitude, r.latitude) for r in geo.coastline_points(shapes).orderBy("vertex_index").collect()]
    assert got == [(1.0, 2.0), (3.0, 4.0), (5.0, 6.0)]


def test_box_near_the_pole_reaches_all_longitudes(spark):
    boxes = geo.search_boxes(spark.createDataFrame([("a", 89.95, 170.0)], "accommodation_code string, latitude double, longitude double"))
    points = spark.createDataFrame([(1, 0, -100.0, 89.95), (1, 1, 0.0, 89.9), (1, 2, 179.0, 80.0)],
                                   "geometry_id long, vertex_index int, longitude double, latitude double")
    inside = boxes.crossJoin(points.withColumnsRenamed({"longitude": "x", "latitude": "y"})).where(
        "y between lat_min and lat_max and x between lon_min and lon_max")
    got = {r.vertex_index for r in geo.coast_candidates(boxes, points).collect()}
    assert got == {r.vertex_index for r in inside.collect()} and 0 in got


def test_country_without_rows_gives_an_empty_panel(spark, sf0001):
    assert panel_jobs.weekly_panel_build(spark, sf0001, countries=["PT"]).count() == 0
