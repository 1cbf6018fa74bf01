"""Weekly booking facts kept current while the booking feed arrives as a stream.

Each micro-batch is upserted into a :class:`BookingStore`. The weekly table of
the new version is the previous weekly table plus the change the batch made:
facts of the touched bookings' new current rows minus facts of their old
ones. Only the buckets of the touched accommodations are rewritten. Work per batch therefore grows with the batch, not with the whole feed,
and no lateness threshold is applied: a change arriving months late still
replaces its booking's earlier version.

The stream's checkpoint records which files were read; the store's commit
records make a replayed micro-batch a no-op, so a restart neither loses nor
double counts a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import bookings as bk
from staycast.operators.panel import KEY, weekly_booking_facts
from staycast.sources import sinks
from staycast.sources.schemas import BOOKINGS
from staycast.streaming.feed_store import Applied, BookingStore

WEEKLY_SCHEMA = "accommodation_code string, year int, week int, revenue double, days_booked bigint, occupancy double"


# A batch may rewrite every bucket of the store, so a large backlog is taken in few batches.
BACKLOG_BATCHES = 3


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The booking feed folder as a stream, oldest files first.

    By default the files are taken in at most ``BACKLOG_BATCHES`` batches, so the
    work on a backlog grows with its size, not with its size times its files.
    """
    if files_per_batch is None:
        files = [n for n in sinks.list_names(spark, folder) if not n.startswith(("_", "."))]
        files_per_batch = max(1, -(-len(files) // BACKLOG_BATCHES))
    return (spark.readStream.schema(BOOKINGS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _facts(current: DataFrame, week_calendar: DataFrame, countries) -> DataFrame:
    nights = bk.booking_nights(bk.confirmed_bookings(current, countries))
    return weekly_booking_facts(nights, week_calendar).select(*KEY, "revenue", "days_booked")


def weekly_change(applied: Applied, week_calendar: DataFrame, countries=None) -> DataFrame:
    """Facts of the new current rows minus facts of the old ones, per week key."""
    old = _facts(applied.before, week_calendar, countries).select(
        *KEY, (-F.col("revenue")).alias("revenue"), (-F.col("days_booked")).alias("days_booked"))
    new = _facts(applied.after, week_calendar, countries)
    return old.unionByName(new)


def merge_weekly(previous: DataFrame, change: DataFrame) -> DataFrame:
    rows = previous.select(*KEY, "revenue", "days_booked").unionByName(change)
    return (rows.groupBy(*KEY)
            .agg(F.sum("revenue").alias("revenue"), F.sum("days_booked").alias("days_booked"))
            .filter(F.col("days_booked") != 0)
            .select(*KEY, "revenue", F.col("days_booked").cast("bigint").alias("days_booked"),
                    (F.col("days_booked") / 7.0).alias("occupancy")))


def apply_batch(spark: SparkSession, store: BookingStore, batch: DataFrame,
                week_calendar: DataFrame, countries=None) -> int:
    """Upsert one feed batch and rewrite the weekly rows of the accommodations' buckets it touches."""
    def write_weekly(applied: Applied) -> None:
        old, state = applied.old, applied.state
        touched = None
        if state.buckets == old.buckets:
            codes = applied.before.select("accommodation_code").unionByName(applied.after.select("accommodation_code"))
            touched = {r[0] for r in codes.select(store.bucket("accommodation_code", state.buckets)).distinct().collect()}
        merged = merge_weekly(store.read(old, "weekly", WEEKLY_SCHEMA, touched), weekly_change(applied, week_calendar, countries))
        store.write(state, applied.run, "weekly", merged.repartition(state.buckets, "accommodation_code"), "accommodation_code", touched)
    return store.apply(batch, write_weekly).version


def run_weekly_stream(spark: SparkSession, feed: DataFrame, week_calendar: DataFrame,
                      store_path: str, checkpoint_path: str, countries=None) -> DataFrame:
    """Run the stream until the available feed is consumed; return the weekly table.

    ``feed`` is a streaming DataFrame of booking feed rows. The calendar is a
    small static table joined inside every micro-batch.
    """
    store = BookingStore(spark, store_path)
    countries = countries or bk.ALL_COUNTRIES

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, store, batch, week_calendar, countries)

    query = (feed.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_weekly(spark, store_path)


def current_weekly(spark: SparkSession, store_path: str) -> DataFrame:
    """The weekly table of the store's latest committed version."""
    store = BookingStore(spark, store_path)
    return store.read(store.state(), "weekly", WEEKLY_SCHEMA)
