"""A current-bookings table kept up to date from batches of the change feed.

Layout below the store folder:

- ``<table>/run=<run>/bucket=<n>/``  rows of one hash bucket as one batch left them
- ``_commits/<version>``             which run holds the live rows of each bucket

The table ``bookings`` holds every distinct version row of every booking, and
its latest ones lie in folders of their own. A batch reads and rewrites only the
buckets that its keys fall into; the commit record is written last and names the
new folders, so a batch that stops halfway leaves the table as it was. Applying
a batch twice, in any split or order, gives the same table. When buckets grow
beyond ``rows_per_bucket`` rows on average, the next batch deals all rows to
twice as many or more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from staycast.operators.bookings import FEED_COLUMNS, mark_latest, row_fingerprint
from staycast.sources import sinks
from staycast.sources.schemas import BOOKINGS

CURRENT_COLUMNS = FEED_COLUMNS + ["versions"]
MIN_BUCKETS = 16
_STORED = (StructType(list(BOOKINGS.fields)).add("_row", StringType()).add("versions", IntegerType())
           .add("is_latest", BooleanType()))


@dataclass
class State:
    """What a commit record says: live runs per table and bucket, and totals."""

    version: int = 0
    watermark: str | None = None
    rows: int = 0
    buckets: int = MIN_BUCKETS
    live: dict[str, dict[str, str]] = field(default_factory=dict)


@dataclass
class Applied:
    """What one batch changed: its buckets (None: all), and current rows of the touched bookings before and after."""

    old: State
    state: State
    run: str
    buckets: set[int] | None
    before: DataFrame
    after: DataFrame


class BookingStore:
    """Upserts change-feed batches into a current-bookings table keyed by booking_id."""

    def __init__(self, spark: SparkSession, path: str, rows_per_bucket: int = 250_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_bucket = rows_per_bucket

    # versions -----------------------------------------------------------
    def version(self) -> int:
        return max((int(n) for n in sinks.list_names(self.spark, f"{self.path}/_commits") if n.isdigit()), default=0)

    def state(self) -> State:
        """The last committed state."""
        version = self.version()
        return State(**json.loads(sinks.read_text(self.spark, f"{self.path}/_commits/{version}"))) if version else State()

    def watermark(self) -> str | None:
        """Highest loaded_at applied so far, for monitoring."""
        return self.state().watermark

    def current(self) -> DataFrame:
        """The latest version of every booking."""
        return self._current(self.state())

    def _current(self, state: State, buckets: set[int] | None = None) -> DataFrame:
        return self.read(state, "bookings", _STORED, buckets).filter("is_latest").select(*CURRENT_COLUMNS)

    def versions(self, state: State, buckets: set[int] | None = None) -> DataFrame:
        """Every distinct row of the feed."""
        return self.read(state, "bookings", _STORED, buckets).select(*FEED_COLUMNS)

    # buckets ------------------------------------------------------------
    def read(self, state: State, table: str, schema: StructType | str, buckets: set[int] | None = None) -> DataFrame:
        """Live rows of a table, of all buckets or of the given ones."""
        paths = [f"{self.path}/{table}/run={run}/bucket={b}" for b, run in state.live.get(table, {}).items()
                 if buckets is None or int(b) in buckets]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}").parquet(*paths).drop("run", "bucket")

    def write(self, state: State, run: str, table: str, rows: DataFrame, key: str, buckets: set[int] | None, *within: str) -> None:
        """Write ``rows`` as the new content of ``buckets`` (of all, if None) and note it in ``state``.

        Rows repartitioned by ``key`` into ``state.buckets`` partitions give one file per bucket.
        """
        path = f"{self.path}/{table}/run={run}"
        rows.withColumn("bucket", self.bucket(key, state.buckets)).write.partitionBy("bucket", *within).parquet(path)
        kept = {b: r for b, r in state.live.get(table, {}).items() if buckets is not None and int(b) not in buckets}
        filled = [n.removeprefix("bucket=") for n in sinks.list_names(self.spark, path) if n.startswith("bucket=")]
        state.live = {**state.live, table: kept | dict.fromkeys(filled, run)}

    @staticmethod
    def bucket(key: str, buckets: int):
        """The bucket of a key: also the partition that Spark's hash partitioning deals it to."""
        return F.pmod(F.hash(key), F.lit(buckets))

    # apply --------------------------------------------------------------
    def apply(self, batch: DataFrame, before_commit: Callable[[Applied], None] | None = None) -> State:
        """Upsert one batch of feed rows and commit the next version.

        Rows already in the store change nothing, and no row is skipped for its
        load time, as old rows can arrive late. ``before_commit`` may write
        further tables of the new state, which are committed together with the
        bookings.
        """
        old = self.state()
        seen = batch.agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").cast("string").alias("mark"),
                         F.collect_set(self.bucket("booking_id", old.buckets)).alias("buckets")).first()
        state = State(old.version + 1, max(filter(None, (old.watermark, seen.mark)), default=None), old.rows, old.buckets, old.live)
        touched: set[int] | None = set(seen.buckets)
        needed = -(-(old.rows + seen.rows) // self.rows_per_bucket)
        if needed > old.buckets:
            state.buckets, state.live, touched = max(needed, 2 * old.buckets), {}, None
        run = f"{state.version}-{uuid.uuid4().hex[:8]}"

        rows = batch.select(*FEED_COLUMNS, row_fingerprint(batch).alias("_row"))
        if old.version:
            rows = self.read(old, "bookings", _STORED, touched).select(*rows.columns).unionByName(rows)
        # Repeats are removed within buckets, so that no task holds more distinct rows than a bucket has.
        rows = rows.repartition(state.buckets, "booking_id").distinct()
        self.write(state, run, "bookings", mark_latest(rows), "booking_id", touched, "is_latest")
        state.rows = self.read(state, "bookings", _STORED).count()

        if before_commit is not None:
            ids = batch.select("booking_id").distinct()
            before, after = (self._current(s, touched).join(ids, "booking_id", "left_semi") for s in (old, state))
            before_commit(Applied(old, state, run, touched, before, after))
        sinks.write_text(self.spark, f"{self.path}/_commits/{state.version}", json.dumps(asdict(state)))
        return state
