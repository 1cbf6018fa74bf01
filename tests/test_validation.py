"""Feed validation stores good rows and quarantined rows apart."""

from pyspark.sql import functions as F

from staycast.plans import panel_jobs
from staycast.session import new_output_dir
from staycast.sources.tables import Tables


def test_validation_tables_split_the_feed(spark, sf0001):
    out = new_output_dir(spark, "validation-test")
    checked = panel_jobs.booking_feed_validation(spark, sf0001, out_dir=out)
    feed_rows = Tables(spark, sf0001).bookings.count()
    stored = spark.read.parquet(f"{out}/checked")
    ok = spark.read.parquet(f"{out}/checked/reason=ok")
    bad = stored.filter(F.col("reason") != "ok")
    assert ok.count() == checked.filter(F.col("reason") == "ok").count()
    assert bad.filter(F.col("reason") == "ok").count() == 0
    assert checked.count() >= feed_rows >= ok.count()
    assert ok.count() + bad.count() == checked.count()
    assert checked.select("reason").distinct().count() >= 2
