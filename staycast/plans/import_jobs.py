"""Import of delimited source exports into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.session import new_output_dir
from staycast.sources import sinks
from staycast.sources.schemas import TABLES
from staycast.sources.tables import read_delimited, read_table, table_path

#: The systems that the panel is built from export these tables.
EXPORTED = ["bookings", "week_calendar", "availability", "accommodations"]


def import_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None, sep: str = ",") -> DataFrame:
    """Store the exports ``<base_dir>/<table>.csv`` as typed tables; returns the stored bookings.

    The tables lie in ``out_dir`` under the names that all other jobs read, so
    ``out_dir`` can be passed to them as their folder of input tables.
    """
    out_dir = out_dir or new_output_dir(spark, "imported")
    for name in EXPORTED:
        sinks.write_table(read_delimited(spark, f"{base_dir.rstrip('/')}/{name}.csv", TABLES[name], sep), table_path(out_dir, name))
    return read_table(spark, out_dir, "bookings")
