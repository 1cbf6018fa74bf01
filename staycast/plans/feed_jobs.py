"""Jobs that maintain the current-bookings table from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators.bookings import booking_periods
from staycast.session import new_output_dir
from staycast.sources.tables import Tables
from staycast.streaming.feed_store import Applied, BookingStore
from staycast.streaming.weekly_stream import read_feed_stream, run_weekly_stream


def booking_feed_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the booking change feed into the current-bookings table and return it.

    With an existing ``store_dir`` the feed is merged into what it holds:
    rows applied before change nothing, and only buckets of bookings that occur
    in the feed are rewritten.
    """
    store = BookingStore(spark, store_dir or new_output_dir(spark, "bookings-store"))
    store.apply(Tables(spark, base_dir).bookings)
    return store.current()


HISTORY_SCHEMA = ("booking_id bigint, period int, valid_from timestamp_ntz, valid_to timestamp_ntz, accommodation_code string, "
                  "booking_status string, arrival_date date, departure_date date, amount double")


def booking_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every state that each booking was in with its validity period, to look up any past state.

    The history is stored beside the bookings. With an existing ``store_dir`` the
    feed is merged into it, late rows included, and only the histories in
    buckets that the feed touches are built again.
    """
    store = BookingStore(spark, store_dir or new_output_dir(spark, "bookings-history"))

    def write_history(applied: Applied) -> None:
        periods = booking_periods(store.versions(applied.state, applied.buckets), applied.state.buckets)
        store.write(applied.state, applied.run, "history", periods, "booking_id", applied.buckets)

    store.apply(Tables(spark, base_dir).bookings, write_history)
    return store.read(store.state(), "history", HISTORY_SCHEMA)


def booking_feed_stream_weekly(spark: SparkSession, feed_folder: str, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Weekly facts from a folder of feed files consumed as a stream.

    ``feed_folder`` holds the booking feed as Parquet files in arrival order;
    the week calendar is read from ``base_dir``. State lives below ``out_dir``
    (stream checkpoint and booking store), so a rerun resumes where it stopped.
    """
    out_dir = out_dir or new_output_dir(spark, "feed-stream")
    feed = read_feed_stream(spark, feed_folder)
    return run_weekly_stream(spark, feed, Tables(spark, base_dir).week_calendar,
                             f"{out_dir}/store", f"{out_dir}/checkpoint")

