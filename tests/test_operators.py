"""Operators on small hand-built rows with hand-computed answers."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.functions.columns import haversine_km
from staycast.operators import annual as an
from staycast.operators import bookings as bk
from staycast.operators import geo
from staycast.operators import panel as pn
from staycast.operators import profile as pr
from staycast.sources.schemas import ACCOMMODATIONS, WEEK_CALENDAR

D = dt.date

CONFIRMED = ("booking_id bigint, accommodation_code string, country string, arrival_date date, "
             "departure_date date, booking_date date, amount double")


def calendar(spark, starts):
    return spark.createDataFrame([(s.year, w, s) for w, s in starts], WEEK_CALENDAR)


def test_nights_split_amount_and_fill_weeks(spark):
    cal = calendar(spark, [(2, D(2019, 1, 7)), (3, D(2019, 1, 14))])
    confirmed = spark.createDataFrame([
        (1, "DE-1-01", "DE", D(2019, 1, 12), D(2019, 1, 16), D(2018, 12, 1), 400.0),
        (2, "DE-1-01", "DE", D(2019, 1, 16), D(2019, 1, 16), D(2018, 12, 1), 50.0),
        (3, "DE-1-01", "DE", D(2019, 1, 20), D(2019, 1, 18), D(2018, 12, 1), 50.0),
        (4, "DE-1-01", "DE", None, D(2019, 1, 18), D(2018, 12, 1), 50.0),
        (5, "DE-1-01", "DE", D(2019, 3, 1), D(2019, 3, 3), D(2018, 12, 1), 80.0),
    ], CONFIRMED)
    nights = bk.booking_nights(confirmed)
    got = sorted((r.booking_id, r.date, r.revenue) for r in nights.collect())
    assert [g for g in got if g[0] == 1] == [(1, D(2019, 1, d), 100.0) for d in (12, 13, 14, 15)]
    assert {g[0] for g in got} == {1, 5}
    facts = {(r.week): r for r in pn.weekly_booking_facts(nights, cal).collect()}
    assert set(facts) == {2, 3}
    for w in (2, 3):
        assert facts[w].revenue == 200.0 and facts[w].days_booked == 2
        assert math.isclose(facts[w].occupancy, 2 / 7)


def test_overlapping_bookings_give_occupancy_two(spark):
    cal = calendar(spark, [(2, D(2019, 1, 7))])
    confirmed = spark.createDataFrame([
        (1, "DE-1-01", "DE", D(2019, 1, 7), D(2019, 1, 14), D(2018, 12, 1), 700.0),
        (2, "DE-1-01", "DE", D(2019, 1, 7), D(2019, 1, 14), D(2018, 12, 1), 700.0),
    ], CONFIRMED)
    nights = bk.booking_nights(confirmed)
    row = pn.weekly_booking_facts(nights, cal).first()
    assert row.occupancy == 2.0 and row.days_booked == 14
    dbl = pn.double_booked_weeks(nights, cal).first()
    assert (dbl.days_booked, dbl.distinct_nights, dbl.overlap_nights, dbl.bookings) == (14, 7, 7, 2)


def acc_row(code, **kw):
    base = dict(accommodation_code=code, country=code.split("-")[0], accommodation_type=1,
                number_of_persons=4, bedroom_count=2, bathroom_count=1, has_wifi=1, has_pool=0,
                has_private_pool=0, latitude=50.0, longitude=10.0, price=80.0, total2018=1000.0,
                total2019=1000.0, weeks_in_2019=40, listed_since=None)
    base.update(kw)
    return tuple(base[f.name] for f in ACCOMMODATIONS.fields)


def test_geo_formulas(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    assert math.isclose(df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0], 111.1949,
                        abs_tol=1e-4)
    acc = spark.createDataFrame([acc_row("DE-1-01", latitude=60.0, longitude=10.0)], ACCOMMODATIONS)
    box = geo.search_boxes(acc).first()
    assert math.isclose(box.lat_max - 60.0, 0.269796, abs_tol=1e-6)
    assert math.isclose(box.lon_max - 10.0, 0.539595, abs_tol=1e-6)
    pts = spark.createDataFrame([(1, 0, 10.0, 50.0), (1, 1, -11.0, 50.0), (1, 2, 10.0, 71.2)],
                                "geometry_id bigint, vertex_index int, longitude double, latitude double")
    kept = [(r.longitude, r.latitude) for r in geo.clip_to_region(pts).collect()]
    assert kept == [(10.0, 50.0)]


def test_nearest_coast_box_semantics(spark):
    accs = spark.createDataFrame([acc_row("DE-1-01", latitude=0.0, longitude=0.0),
                                  acc_row("DE-2-01", latitude=None, longitude=None),
                                  acc_row("DE-3-01", latitude=45.0, longitude=100.0)], ACCOMMODATIONS)
    pts = spark.createDataFrame([(1, 0, 0.25, 0.25), (1, 1, 0.25, 0.25), (2, 0, 5.0, 5.0)],
                                "geometry_id bigint, vertex_index int, longitude double, latitude double")
    cands = geo.coast_candidates(geo.search_boxes(accs), pts)
    assert cands.count() == 2
    near = {r.accommodation_code: r for r in geo.nearest_coast(cands, accs).collect()}
    assert near["DE-1-01"].if_near_coast == 1
    assert math.isclose(near["DE-1-01"].distance_from_coast, 39.31, abs_tol=0.01)
    assert near["DE-2-01"].if_near_coast == 0 and near["DE-2-01"].distance_from_coast is None
    assert near["DE-3-01"].if_near_coast == 0


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(7)
    accs = [acc_row(f"DE-{i}-01", latitude=rnd.uniform(-80, 80), longitude=rnd.uniform(-170, 170))
            for i in range(60)]
    accs += [acc_row("DE-900-01", latitude=89.9, longitude=0.0),
             acc_row("DE-901-01", latitude=10.0, longitude=179.9)]
    pts = [(i // 50, i % 50, rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(3000)]
    for a in accs[:30]:
        pts.append((99, len(pts), a[10] + rnd.uniform(-0.5, 0.5), a[9] + rnd.uniform(-0.3, 0.3)))
    acc_df = spark.createDataFrame(accs, ACCOMMODATIONS)
    pts_df = spark.createDataFrame(pts, "geometry_id bigint, vertex_index int, longitude double, latitude double")
    boxes = geo.search_boxes(acc_df)
    fast = {(r.accommodation_code, r.geometry_id, r.vertex_index)
            for r in geo.coast_candidates(boxes, pts_df).collect()}
    brute = boxes.crossJoin(pts_df.withColumnRenamed("longitude", "p_lon").withColumnRenamed(
        "latitude", "p_lat")).filter(
        F.col("p_lat").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("p_lon").between(F.col("lon_min"), F.col("lon_max")))
    slow = {(r.accommodation_code, r.geometry_id, r.vertex_index) for r in brute.collect()}
    assert fast == slow
    assert len(fast) >= 15


def test_coastline_parsing_odd_text(spark):
    # Made-up geometry text with the dirty forms the feed carries.
    shapes = spark.createDataFrame([
        (1, "MULTILINESTRING ((1.5 2.5, 3 4), (5 6,  7 8))"),
        (2, '"LINESTRING (10 20, x 30, 40 50)"'),
        (3, "MULTILINESTRING EMPTY"),
        (4, None),
    ], "geometry_id bigint, wkt string")
    got = sorted(tuple(r) for r in geo.coastline_points(shapes).collect())
    assert got == [(1, 0, 1.5, 2.5), (1, 1, 3.0, 4.0), (1, 2, 5.0, 6.0), (1, 3, 7.0, 8.0),
                   (2, 0, 10.0, 20.0), (2, 2, 40.0, 50.0)]


def test_quantiles_and_clip(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    q = pr.quantile_table(df, ["v"], [0.15]).first()
    assert math.isclose(q.value, 1.45)
    fit = spark.createDataFrame([(float(i),) for i in range(101)], "total2019 double")
    bounds = an.outlier_bounds(fit, "total2019")
    assert bounds == pytest.approx((-265.0, 365.0))
    vals = spark.createDataFrame([(-300.0,), (50.0,), (400.0,), (None,)], "total2019 double")
    out = an.clip_outliers(vals, "total2019", bounds).collect()
    assert [r.total2019_clipped for r in out] == [-265.0, 50.0, 365.0, None]
    assert sum(1 for r in out if r.is_outlier) == 2


def test_histogram_counts_sum_to_values(spark):
    rows = [acc_row(f"DE-{i}-01", price=float(i % 17) if i % 5 else None,
                    accommodation_type=None if i % 7 == 0 else i % 3 + 1) for i in range(100)]
    accs = spark.createDataFrame(rows, ACCOMMODATIONS)
    hist = pr.feature_histograms(accs, ["price"], "accommodation_type", bins=20)
    assert hist.count() == 4 * 20
    assert hist.agg(F.sum("count")).first()[0] == accs.filter(F.col("price").isNotNull()).count()
    top = hist.filter("bin = 20").agg(F.sum("count")).first()[0]
    assert top == accs.filter(F.col("price") == 16.0).count()


def test_confirmed_status_and_prefix(spark):
    current = spark.createDataFrame([
        (1, "DE-1-01", "BOOKING"), (2, "DE-1-01", "booking"), (3, "DE-1-01", " BOOKING"),
        (4, "XDE-1-01", "BOOKING"), (5, "FR-2-01", "BOOKING"), (6, "DE", "BOOKING")],
        "booking_id bigint, accommodation_code string, booking_status string").select(
        "*", F.lit(None).cast("date").alias("arrival_date"), F.lit(None).cast("date").alias("departure_date"),
        F.lit(None).cast("date").alias("booking_date"), F.lit(1.0).alias("amount"))
    ids = sorted(r.booking_id for r in bk.confirmed_bookings(current, ["DE"]).collect())
    assert ids == [1]


def test_correlation_matrix_symmetric(spark):
    rnd = random.Random(3)
    rows = [(rnd.random(), rnd.random() if i % 4 else None, 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r.col_a, r.col_b): r for r in pr.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "b")].corr == pytest.approx(m[("b", "a")].corr)
    assert m[("a", "a")].corr == pytest.approx(1.0) and m[("c", "c")].corr is None
    x = np.array([r[0] for r in rows if r[1] is not None])
    y = np.array([r[1] for r in rows if r[1] is not None])
    assert m[("a", "b")].corr == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert m[("a", "b")].n_pairs == len(x)
