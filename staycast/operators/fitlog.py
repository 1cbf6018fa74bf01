"""Boosted-tree training logs: learning curves, best rounds and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learning_curve(log: DataFrame) -> DataFrame:
    """Train and test RMSE side by side per run and round.

    Exact repeated rows count once; per (run, iter, split) the smallest
    non-null value is kept. Only the 'learn' and 'test' splits are read.
    """
    rows = log.filter(F.col("split").isin("learn", "test"))
    return (rows.groupBy("run_key", "iter")
            .agg(F.min(F.when(F.col("split") == "learn", F.col("rmse"))).alias("learn_rmse"),
                 F.min(F.when(F.col("split") == "test", F.col("rmse"))).alias("test_rmse")))


def best_iteration(log: DataFrame) -> DataFrame:
    """Per run, the round with the lowest test RMSE (smallest round on ties)."""
    test = log.filter(F.col("split") == "test")
    return (test.groupBy("run_key")
            .agg(F.min(F.when(F.col("rmse").isNotNull(), F.struct("rmse", "iter"))).alias("b"),
                 F.count_distinct("iter").alias("_iters"),
                 F.max(F.col("iter").isNull().cast("int")).alias("_null_iter"))
            .filter(F.col("b").isNotNull())
            .select("run_key", F.col("b.iter").alias("best_iter"),
                    F.col("b.rmse").alias("best_rmse"),
                    (F.col("_iters") + F.coalesce(F.col("_null_iter"), F.lit(0))).alias("iterations")))


def fit_run_summary(curve: DataFrame) -> DataFrame:
    """One row per run: final round errors, best test error and the overfit gap."""
    return (curve.groupBy("run_key")
            .agg(F.max(F.struct("iter", "learn_rmse", "test_rmse")).alias("f"),
                 F.min("test_rmse").alias("best_test_rmse"))
            .select("run_key", F.col("f.iter").alias("final_iter"),
                    F.col("f.learn_rmse").alias("final_learn_rmse"),
                    F.col("f.test_rmse").alias("final_test_rmse"),
                    "best_test_rmse",
                    (F.col("f.test_rmse") - F.col("f.learn_rmse")).alias("overfit_gap")))
