"""Model jobs on the test tables: every row scored once, importances well formed."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from staycast.plans import model_jobs as mj
from staycast.session import new_output_dir
from staycast.sources.tables import Tables


def test_annual_model_scores_each_row_once(spark, sf01):
    out = new_output_dir(spark, "annual-test")
    preds = mj.annual_revenue_model(spark, sf01, out_dir=out).cache()
    cohort = mj.annual_training_table(Tables(spark, sf01)).count()
    assert preds.count() == cohort
    assert preds.select("accommodation_code").distinct().count() == cohort
    train = preds.filter(~F.col("is_holdout"))
    assert train.filter(F.col("fold").isNull() | F.col("predicted").isNull()).count() == 0
    assert preds.filter("is_holdout").filter(F.col("predicted").isNull()).count() == 0
    imp = mj.feature_importance(spark, sf01, out_dir=out)
    sums = imp.groupBy("fold").agg(F.sum("importance").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert sums and all(r.n == 10 for r in sums)
    assert all(r.s == pytest.approx(1.0) or r.s == 0.0 for r in sums)
    assert imp.filter(F.col("importance") < 0).count() == 0
    top = mj.rank_features(imp, 3)
    assert top.select("feature").distinct().count() == 3


def test_classifier_scores_each_booking_once(spark, sf0001):
    preds = mj.cancellation_classifier(spark, sf0001).cache()
    assert preds.count() == preds.select("booking_id").distinct().count() > 0
    assert preds.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert preds.filter((F.col("probability") >= 0.5) != (F.col("predicted") == 1)).count() == 0
