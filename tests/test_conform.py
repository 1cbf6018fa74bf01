"""Table-shaping steps and the delimited reader."""

import csv
import tempfile

from staycast.operators import conform as cf
from staycast.sources.schemas import FIT_LOG
from staycast.sources.tables import read_delimited


def test_cast_truncates_and_tolerates_bad_values(spark):
    df = spark.createDataFrame([("2.7", -1.9), ("x", None), (None, 3.0)], "week string, has_pool double")
    got = [tuple(r) for r in cf.cast_features(df).collect()]
    assert got == [(2, -1), (None, None), (None, 3)]


def test_conform_fill_and_keys(spark):
    df = spark.createDataFrame([("A-1", None, 1), ("B-2", 5.0, 2)], "CODE string, dist double, n int")
    df = cf.conform_columns(df, rename={"CODE": "accommodation_code"}, drop=["n"])
    assert df.columns == ["accommodation_code", "dist"]
    filled = cf.fill_missing(df, {"dist": -999.0})
    assert sorted(r.dist for r in filled.collect()) == [-999.0, 5.0]
    keys = spark.createDataFrame([("B-2",), ("B-2",)], "accommodation_code string")
    assert [r.accommodation_code for r in cf.rows_for_keys(df, keys).collect()] == ["B-2"]
    both = cf.union_batches([df, df.drop("dist")])
    assert both.count() == 4 and cf.distinct_keys(both, "accommodation_code").count() == 2


def test_lookup_elevation_snaps_to_cell(spark):
    tiles = spark.createDataFrame([(60000, 12000, 120.0)], "lat_cell int, lon_cell int, elevation double")
    pts = spark.createDataFrame([("a", 50.0002, 10.0001), ("b", 51.0, 10.0)],
                                "accommodation_code string, latitude double, longitude double")
    got = {r.accommodation_code: r.elevation for r in cf.lookup_elevation(pts, tiles).collect()}
    assert got == {"a": 120.0, "b": None}


def test_read_delimited_drops_saved_index():
    path = tempfile.mkdtemp(prefix="tsv-") + "/log.tsv"
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, delimiter="\t")
        w.writerow(["", "run_key", "split", "iter", "rmse"])
        w.writerow(["0", "r1", "test", "0", "1.5"])
        w.writerow(["1", "r1", "test", "1", "bad"])
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    rows = read_delimited(spark, path, FIT_LOG, sep="\t").collect()
    assert [tuple(r) for r in rows] == [("r1", "test", 0, 1.5), ("r1", "test", 1, None)]
