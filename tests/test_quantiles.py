"""Exact quantiles from a sketch-bracketed pass equal interpolated order statistics."""

import random

import numpy as np
import pytest

from staycast.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.15, 0.25, 0.5, 0.75, 0.85, 1.0]


@pytest.mark.parametrize("kind", ["uniform", "ties", "small"])
def test_matches_numpy(spark, kind):
    rnd = random.Random(11)
    if kind == "uniform":
        vals = [rnd.uniform(-1e6, 1e6) for _ in range(30000)]
    elif kind == "ties":
        vals = [float(rnd.choice([0, 0, 0, 1, 2, 5, 1000])) for _ in range(20000)]
    else:
        vals = [1.0, 2.0, 4.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double").repartition(7)
    got = exact_quantiles(df, "x", PROBS, accuracy=1000)
    want = np.quantile(np.array(vals), PROBS, method="linear")
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-9)


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]
