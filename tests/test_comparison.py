"""Weekly model comparison on made-up rows, and the jobs that use its chosen models."""

from dataclasses import replace

import pytest
from staycast.plans import model_jobs as mj


def by_model(result):
    return {(r.target, r.model, r.settings): r for r in result.collect()}


def test_random_search_is_repeatable(spark, sf01, monkeypatch):
    monkeypatch.setattr(mj, "ANNUAL_PARAMS", replace(mj.ANNUAL_PARAMS, rounds=2))
    first, second = (sorted(map(tuple, mj.random_search_annual(spark, sf01, trials=2, folds=2).collect())) for _ in range(2))
    assert [r[:4] for r in first] == [r[:4] for r in second] and sum(r[-1] for r in first) == 1
