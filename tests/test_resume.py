"""Stored per-country tables are reused after a stop; reruns change nothing."""

from pyspark.sql import functions as F

from staycast.plans import panel_jobs
from staycast.session import new_output_dir
from staycast.sources import sinks
from staycast.sources.tables import Tables


def test_panel_build_reuses_stored_countries(spark, sf0001):
    out = new_output_dir(spark, "resume-test")
    t = Tables(spark, sf0001)
    assert panel_jobs.store_panel(spark, t, out, ["DE", "FR"]) == ["DE", "FR"]
    first = panel_jobs.read_panel(spark, out, ["DE", "FR"])
    rows = sorted(tuple(r) for r in first.collect())
    assert panel_jobs.store_panel(spark, t, out, ["DE", "FR", "AT"]) == ["AT"]
    again = sorted(tuple(r) for r in panel_jobs.read_panel(spark, out, ["DE", "FR"]).collect())
    assert again == rows
    assert sinks.stored_countries(spark, f"{out}/panel") == ["AT", "DE", "FR"]
    whole = panel_jobs.build_panel(t, ["DE", "FR", "AT"])
    stored = panel_jobs.read_panel(spark, out, ["DE", "FR", "AT"])
    assert stored.count() == whole.count()
    assert abs(stored.agg(F.sum("revenue")).first()[0] - whole.agg(F.sum("revenue")).first()[0]) < 1e-6


def test_pending_countries_excludes_done(spark, sf0001):
    got = {r.country for r in panel_jobs.pending_countries(spark, sf0001, done=["DE"]).collect()}
    assert "DE" not in got and "FR" in got
