"""Model training invariants on small hand-built tables."""

import random

import numpy as np
import pytest
from staycast.plans import model_jobs as mj


def weekly_rows(spark, n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        code = f"DE-{i % 20:07d}-01"
        week = i % 52 + 1
        persons = i % 20 % 6 + 2
        revenue = 100.0 * persons + (300.0 if 26 <= week <= 34 else 0.0) + rnd.uniform(-20, 20)
        rows.append((code, "DE", week, 2018 + i % 2, 1.0, 1 + i % 3, persons, 2, 1, 1, i % 2,
                     50.0 + (i % 20) / 10, 10.0, None if i % 9 == 0 else 100.0 + i % 7, 1, 5.0,
                     80.0, revenue, revenue / 1000, i % 20 < 15, i % 5 == 0 and i % 20 < 15))
    schema = ("accommodation_code string, country string, week int, year int, availability double, "
              "accommodation_type int, number_of_persons int, bedroom_count int, bathroom_count int, "
              "has_wifi int, has_pool int, latitude double, longitude double, elevation double, "
              "if_near_coast int, distance_from_coast double, price double, revenue double, "
              "occupancy double, is_train boolean, is_validation boolean")
    return spark.createDataFrame(rows, schema)


def test_linear_coefficients_match_least_squares(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(60, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 3.0]) + rnd.normal(scale=0.01, size=60)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    rows.append((None, 1.0, 1.0, 5.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = {r.term: r for r in mj.linear_coefficients(df, ["a", "b", "c"], "y").collect()}
    design = np.column_stack([x, np.ones(60)])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    for i, term in enumerate(["a", "b", "c", "intercept"]):
        assert got[term].coefficient == pytest.approx(coef[i], rel=1e-6, abs=1e-8)
    assert got["a"].rows == 60


def test_rank_features_orders_by_mean_then_name(spark):
    imp = spark.createDataFrame([(1, "a", 0.5), (2, "a", 0.1), (1, "b", 0.3), (2, "b", 0.3),
                                 (1, "c", 0.2), (2, "c", 0.6)], "fold int, feature string, importance double")
    got = {(r.feature, r.fold): r for r in mj.rank_features(imp, 2).collect()}
    assert {f for f, _ in got} == {"c", "a"}
    assert got[("c", 1)].rank == 1 and got[("a", 2)].rank == 2
    assert got[("a", 1)].mean_importance == pytest.approx(0.3)
