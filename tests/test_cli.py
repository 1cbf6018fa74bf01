"""The command-line entry point lists every job and runs one."""

import duckdb

from staycast.__main__ import jobs, main
from staycast.session import new_output_dir


def test_lists_jobs():
    names = jobs()
    for name in ("weekly_panel_build", "booking_feed_upsert", "nearest_coast", "weekly_default_models"):
        assert name in names


def test_runs_a_job(spark, sf0001):
    out = new_output_dir(spark, "cli-test").replace("file:", "")
    assert main(["calendar_days", sf0001, out]) == 0
    rows = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert rows == 7 * duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{sf0001}/week_calendar.parquet'))").fetchall()[0][0]
