"""Upserting the booking change feed: order, splits and repeats do not matter."""

import datetime as dt

from staycast.operators.bookings import current_bookings
from staycast.session import new_output_dir
from staycast.sources.schemas import BOOKINGS
from staycast.streaming.feed_store import CURRENT_COLUMNS, BookingStore

D = dt.date
T = dt.datetime


def row(bid, status, upd, load, amount=100.0, code="DE-0000002-01", remarks=None):
    return (bid, code, status, D(2019, 7, 1), D(2019, 7, 8), D(2019, 1, 1), amount, "web", 2, "NL",
            T(2019, 1, upd), T(2019, 1, load), remarks)


# Made-up feed versions: booking 1 changes status, booking 2 has a reloaded
# duplicate, booking 3 has two different rows tied on both timestamps.
FEED = [
    row(1, "OPTION", 1, 2), row(1, "BOOKING", 3, 4), row(1, "BOOKING", 3, 4),
    row(2, "BOOKING", 5, 30), row(2, "BOOKING", 5, 30),
    row(3, "BOOKING", 6, 7, amount=10.0), row(3, "CANCELLED", 6, 7, amount=10.0),
    row(4, "BOOKING", 2, 3), row(4, "CANCELLED", 9, 9, remarks="guest cancelled"),
]


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*CURRENT_COLUMNS).collect())


def test_batch_rules(spark):
    cur = {r.booking_id: r for r in current_bookings(spark.createDataFrame(FEED, BOOKINGS)).collect()}
    assert set(cur) == {1, 2, 4}
    assert cur[1].booking_status == "BOOKING" and cur[1].versions == 2
    assert cur[2].versions == 1
    assert cur[4].booking_status == "CANCELLED" and cur[4].versions == 2


def test_split_order_and_repeat_give_same_table(spark):
    whole = rows_of(current_bookings(spark.createDataFrame(FEED, BOOKINGS)))
    store = BookingStore(spark, new_output_dir(spark, "store-test"))
    for part in (FEED[5:], FEED[:3], FEED[3:5], FEED[:3]):
        store.apply(spark.createDataFrame(part, BOOKINGS))
    assert rows_of(store.current()) == whole
    assert store.version() == 4


def test_older_version_changes_only_versions(spark):
    store = BookingStore(spark, new_output_dir(spark, "store-test"))
    store.apply(spark.createDataFrame(FEED, BOOKINGS))
    before = {r.booking_id: r for r in store.current().collect()}
    store.apply(spark.createDataFrame([row(1, "OPTION", 1, 1, amount=5.0)], BOOKINGS))
    after = {r.booking_id: r for r in store.current().collect()}
    assert after[1].versions == before[1].versions + 1
    assert after[1].amount == before[1].amount and after[1].booking_status == "BOOKING"


def test_signed_zero_amounts_are_one_version(spark):
    feed = [row(7, "BOOKING", 1, 2, amount=0.0), row(7, "BOOKING", 1, 2, amount=-0.0)]
    cur = current_bookings(spark.createDataFrame(feed, BOOKINGS)).collect()
    assert len(cur) == 1 and cur[0].versions == 1


def test_one_booking_rewrites_one_bucket(spark):
    store = BookingStore(spark, new_output_dir(spark, "store-test"))
    store.apply(spark.createDataFrame([row(i, "BOOKING", 1, 2) for i in range(200)], BOOKINGS))
    before = store.state().live["bookings"]
    store.apply(spark.createDataFrame([row(7, "CANCELLED", 3, 4)], BOOKINGS))
    after = store.state().live["bookings"]
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    statuses = {r.booking_id: r.booking_status for r in store.current().collect()}
    assert len(statuses) == 200 and [b for b, s in statuses.items() if s == "CANCELLED"] == [7]


def test_full_buckets_are_dealt_anew(spark):
    store = BookingStore(spark, new_output_dir(spark, "store-test"), rows_per_bucket=10)
    feed = [row(i, "BOOKING", 1, 2) for i in range(400)]
    store.apply(spark.createDataFrame(feed[:100], BOOKINGS))
    assert store.state().buckets == 16
    store.apply(spark.createDataFrame(feed[50:], BOOKINGS))
    assert store.state().buckets > 16 and store.state().rows == 400
    assert rows_of(store.current()) == rows_of(current_bookings(spark.createDataFrame(feed, BOOKINGS)))


def test_batch_that_stops_before_its_commit_leaves_the_table(spark):
    store = BookingStore(spark, new_output_dir(spark, "store-test"))
    store.apply(spark.createDataFrame(FEED[:5], BOOKINGS))
    kept = rows_of(store.current())

    def stop(applied):
        raise KeyboardInterrupt

    try:
        store.apply(spark.createDataFrame(FEED[5:], BOOKINGS), stop)
    except KeyboardInterrupt:
        pass
    assert rows_of(store.current()) == kept
    store.apply(spark.createDataFrame(FEED[5:], BOOKINGS))
    assert rows_of(store.current()) == rows_of(current_bookings(spark.createDataFrame(FEED, BOOKINGS)))


def test_empty_batch_changes_nothing(spark):
    store = BookingStore(spark, new_output_dir(spark, "store-test"))
    store.apply(spark.createDataFrame([], BOOKINGS))
    assert rows_of(store.current()) == []
