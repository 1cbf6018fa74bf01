"""Booking pace, gaps between stays and neighbours against plain loops over made-up rows."""

import datetime as dt
import math
import random

from staycast.operators import bookings as bk
from staycast.operators import gaps, geo
from staycast.sources.schemas import AVAILABILITY, BOOKINGS, WEEK_CALENDAR

DAY = dt.timedelta(days=1)


def version(booking, status, arrival, amount, updated, loaded=None, remarks=None, code="DE-1-1"):
    return (booking, code, status, arrival, arrival and arrival + 3 * DAY, None, amount, None, None, None, updated, loaded or updated, remarks)


def test_booking_pace_equals_a_loop_over_cut_off_times(spark):
    rng = random.Random(2)
    rows = []
    for booking in range(150):
        at = dt.datetime(2019, 1, 1) + rng.randrange(200) * DAY
        for _ in range(rng.randint(1, 5)):
            arrival = rng.choice([None, dt.date(2019, 7, 1), dt.date(2019, 7, 31), dt.date(2019, 8, 15)])
            rows.append(version(booking, rng.choice(["BOOKING", "BOOKING", "CANCELLED", "booking", None]), arrival, rng.choice([None, 100.0, 250.5]), at,
                                at + rng.randrange(3) * DAY, code=rng.choice(["DE-1-1", "FR-2-1", "odd"])))
            at += rng.choice([0, 0, 1, 20, 60]) * DAY
    rows.append(version(900, "BOOKING", dt.date(2019, 7, 2), 1.0, dt.datetime(2019, 7, 1)))
    rows += rows[:40]
    want = {}
    for month in (dt.date(2019, 7, 1), dt.date(2019, 8, 1)):
        for days in (0, 30, 60, 90, 180, None):
            cut = dt.datetime.max if days is None else dt.datetime.combine(month, dt.time()) - days * DAY
            for booking in {r[0] for r in rows}:
                known = {r for r in rows if r[0] == booking and r[10] <= cut}
                top = max(((r[10], r[11]) for r in known), default=None)
                state = [r for r in known if (r[10], r[11]) == top]
                if len(state) == 1 and state[0][2] == "BOOKING" and state[0][3] and state[0][3].replace(day=1) == month:
                    count, amount = want.setdefault((state[0][1].split("-")[0], month), {}).get(days, (0, 0.0))
                    want[state[0][1].split("-")[0], month][days] = count + 1, amount + (state[0][6] or 0.0)
    expected = sorted((*key, days, *found.get(days, (0, 0.0)), *found.get(None, (0, 0.0))) for key, found in want.items() for days in (0, 30, 60, 90, 180))
    got = bk.booking_pace(bk.booking_states(spark.createDataFrame(rows, BOOKINGS).repartition(4)))
    assert sorted(map(tuple, got.collect())) == expected


def test_sellable_gaps_equal_a_day_by_day_check(spark):
    rng = random.Random(6)
    start = dt.date(2019, 4, 29)
    calendar = [(2019, 18 + w, start + 7 * w * DAY) for w in range(8)] + [(2019, 99, start + 3 * DAY)]
    codes = ["DE-1-1", "DE-2-1", "FR-1-1"]
    nights = [(c, start + rng.randrange(70) * DAY) for c in codes for _ in range(18)]
    nights += nights[:5] + [("DE-3-1", start)]
    available = [(c, 2019, w, rng.choice([None, 0.0, 0.5, 1.0])) for c in codes for _, w, _ in calendar for _ in range(rng.randint(0, 2))]
    blocked = [(c, start + rng.randrange(70) * DAY) for c in codes for _ in range(12)]
    want = []
    for code in codes:
        booked = sorted({d for c, d in nights if c == code})
        for before, after in zip(booked, booked[1:], strict=False):
            free = [before + i * DAY for i in range(1, (after - before).days)]
            sale = [d for d in free if (code, d) not in blocked and any(
                s <= d < s + 7 * DAY and any(a[0] == code and a[2] == w and (a[3] or 0) > 0 for a in available) for _, w, s in calendar)]
            if free:
                want.append((code, free[0], free[-1], len(free), len(sale)))
    got = gaps.sellable_gaps(spark.createDataFrame(nights, "accommodation_code string, date date"), spark.createDataFrame(calendar, WEEK_CALENDAR),
                             spark.createDataFrame(available, AVAILABILITY), spark.createDataFrame(blocked, "accommodation_code string, date date"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def kilometres(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_neighbours_equal_all_pairs_also_at_poles_and_antimeridian(spark):
    rng = random.Random(9)
    centres = [(50.0, 8.0), (89.95, 20.0), (-89.99, 0.0), (10.0, 179.95), (0.0, 0.1)]
    rows = [(f"{i}", lat + rng.uniform(-0.3, 0.04 if lat > 89 else 0.3) * (lat > -89), (lon + rng.uniform(-0.4, 0.4) + 180) % 360 - 180)
            for i in range(200) for lat, lon in [centres[i % 5]]]
    rows += [("near pole", 89.9, -160.0), ("same", *rows[0][1:]), ("no latitude", None, 8.0)]
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and None not in (a[1], b[1]) and kilometres(a, b) <= 30}
    places = spark.createDataFrame(rows, "accommodation_code string, latitude double, longitude double")
    got = [(r.accommodation_code, r.near_code) for r in geo.neighbour_pairs(places).collect()]
    assert len(got) == len(set(got)) and set(got) == want
