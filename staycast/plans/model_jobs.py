"""Weekly and annual model jobs: feature rows, fits, scoring and diagnostics.

Feature tables are written once below the job's folder and read back, so every
fit of a job reads the same stored rows instead of re-running the panel plan.
Only model summaries (errors, importances, coefficients) reach the driver.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import replace

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.functions.columns import country_of
from staycast.ml import features as fx
from staycast.ml import training as tr
from staycast.operators import annual as an
from staycast.operators import bookings as bk
from staycast.operators import quality as qa
from staycast.operators import splits as sp
from staycast.operators.panel import KEY
from staycast.plans import geo_jobs
from staycast.plans.panel_jobs import NIGHT_COLUMNS, build_panel, store_panel, read_panel, training_sets
from staycast.session import new_output_dir
from staycast.sources import sinks
from staycast.sources.schemas import RUN_LOG
from staycast.sources.tables import Tables

log = logging.getLogger(__name__)

TARGETS = ["revenue", "occupancy"]

WEEKLY_ROW_COLUMNS = ["accommodation_code", "country", "week", "year", "availability",
                      "accommodation_type", "number_of_persons", "bedroom_count", "bathroom_count",
                      "has_wifi", "has_pool", "latitude", "longitude", "elevation", "if_near_coast",
                      "distance_from_coast", "price", "revenue", "occupancy"]

# The weekly hyperparameter grid: learning rates, l2 values, round counts, depths.
GRID_LEARNING_RATES = [0.01, 0.05, 0.1]
GRID_L2 = [0.0001, 0.0005, 0.01, 0.05, 0.1]
GRID_ROUNDS = [1500, 2000, 2500, 5000]
GRID_DEPTHS = [10, 16]


def _to_log(c):
    """Sign-preserving log1p: yearly revenue is heavily right-skewed."""
    return F.signum(c) * F.log1p(F.abs(c))


def _from_log(c):
    return F.signum(c) * F.expm1(F.abs(c))


# Annual model: each fold keeps the number of rounds that predicts its own rows best.
ANNUAL_PARAMS = tr.BoostParams(learning_rate=0.1, rounds=60, depth=5, l2=0.0,
                               min_leaf_rows=25, subsample=0.75, feature_share="0.75", seed=2019)
# Settings whose number of rounds the cross-validated curve helps to choose.
CURVE_PARAMS = tr.BoostParams(learning_rate=0.1, rounds=60, depth=5)
# Distance filled in for accommodations without a coast point, annual model.
ANNUAL_NO_COAST = 1000.0
# Distance filled in for accommodations without a coast point, weekly model.
WEEKLY_NO_COAST = -999.0


def default_grid() -> list[tr.BoostParams]:
    return [tr.BoostParams(learning_rate=lr, l2=l2, rounds=r, depth=d)
            for lr, l2, r, d in itertools.product(GRID_LEARNING_RATES, GRID_L2, GRID_ROUNDS,
                                                  GRID_DEPTHS)]


# Weekly feature rows ----------------------------------------------------------

def feature_rows_from(trainable: DataFrame, t: Tables) -> DataFrame:
    geo = geo_jobs.geo_features(t).select("accommodation_code", "if_near_coast",
                                          "distance_from_coast", "elevation")
    return (trainable.join(geo, "accommodation_code", "left")
            .withColumn("distance_from_coast",
                        F.coalesce(F.col("distance_from_coast"), F.lit(WEEKLY_NO_COAST)))
            .select(*WEEKLY_ROW_COLUMNS))


def weekly_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trainable weeks with the 15 weekly features and both targets."""
    t = Tables(spark, base_dir)
    trainable = qa.trainable_weeks(qa.clean_panel(build_panel(t)))
    return feature_rows_from(trainable, t)


def stored_training_rows(spark: SparkSession, t: Tables, out_dir: str, seed: int = 2019) -> DataFrame:
    """Weekly feature rows with the train/test/validation split, stored once by country, as models read them."""
    path = f"{out_dir}/weekly_rows"
    trainable = qa.trainable_weeks(qa.clean_panel(build_panel(t)))
    rows = training_sets(feature_rows_from(trainable, t), seed)
    if not sinks.exists(spark, f"{path}/_SUCCESS"):
        rows.hint("rebalance", "country").write.mode("overwrite").partitionBy("country").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _countries(rows: DataFrame, countries) -> list[str]:
    present = sorted(r[0] for r in rows.select("country").distinct().collect() if r[0] is not None)
    return [c for c in present if countries is None or c in countries]


def _country_vectors(rows: DataFrame, country: str, features: list[str]):
    """Feature stages fitted on a country's training rows and its cached vector tables."""
    mine = rows.filter(F.col("country") == country)
    train = mine.filter(F.col("is_train"))
    if not train.limit(1).count():
        return None
    feature_model = tr.fit_feature_model(train, features)
    vectors = feature_model.transform(tr.spread(mine, KEY)).select(
        "accommodation_code", "country", "year", "week", "is_train", "is_validation",
        "revenue", "occupancy", "features").cache()
    return feature_model, vectors


def fit_weekly_models(rows: DataFrame, countries: list[str], targets: list[str],
                      params: tr.BoostParams, model_root: str, features=None,
                      parallelism: int = 8) -> list[tuple[str, str, str]]:
    """Fit and save one model per (country, target); returns (country, target, path).

    The feature stages are fitted once per country and shared by its targets.
    """
    features = features or fx.WEEKLY_12

    def fit(country):
        prepared = _country_vectors(rows, country, features)
        if prepared is None:
            return []
        feature_model, vectors = prepared
        out = []
        for target in targets:
            model = tr.fit_on_vectors(feature_model, vectors.filter(F.col("is_train")), target,
                                      params, validation="is_validation")
            path = tr.model_path(model_root, country, target, params)
            tr.save_model(model, path)
            out.append((country, target, path))
        vectors.unpersist()
        return out

    return [r for rs in tr.run_parallel(countries, fit, parallelism) for r in rs]


def predict_rows(rows: DataFrame, model_path: str, target: str) -> DataFrame:
    scored = tr.score(tr.load_model(model_path), rows, target)
    return scored.select("accommodation_code", "country", "year", "week",
                         F.lit(target).alias("target"), F.col(target).alias("actual"),
                         F.col(f"predicted_{target}").alias("predicted"))


def weekly_default_models(spark: SparkSession, base_dir: str, countries=None,
                          params: tr.BoostParams = tr.WEEKLY_DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Per country, a revenue and an occupancy model with default settings; test predictions."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "weekly-default")
    rows = stored_training_rows(spark, t, out_dir)
    fitted = fit_weekly_models(rows, _countries(rows, countries), TARGETS, params,
                               f"{out_dir}/models")
    preds = [predict_rows(rows.filter((F.col("country") == c) & ~F.col("is_train")), path, tg)
             for c, tg, path in fitted]
    if not preds:
        return spark.createDataFrame([], "accommodation_code string, country string, year int, "
                                         "week int, target string, actual double, predicted double")
    union = preds[0]
    for p in preds[1:]:
        union = union.unionByName(p)
    union.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    return spark.read.parquet(f"{out_dir}/test_predictions")


def weekly_model_grid(spark: SparkSession, base_dir: str, countries=None, grid=None,
                      out_dir: str | None = None, parallelism: int = 8,
                      rows: DataFrame | None = None) -> DataFrame:
    """Fit every grid point per country and target; save models, log and test predictions.

    Returns the run log: one row per fit with train and test RMSE and mean ratio.
    Fits already logged below ``out_dir`` are skipped, so a stopped run resumes.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "weekly-grid")
    rows = rows if rows is not None else stored_training_rows(spark, t, out_dir)
    grid = grid or default_grid()
    prepared = {c: _country_vectors(rows, c, fx.WEEKLY_12) for c in _countries(rows, countries)}
    prepared = {c: p for c, p in prepared.items() if p is not None}
    def log_path(country, target, params):
        return f"{out_dir}/run_log/fit={country}_{target}_{params.key()}"

    tasks = [(c, tg, p) for c in prepared for tg in TARGETS for p in grid
             if not sinks.exists(spark, f"{log_path(c, tg, p)}/_SUCCESS")]

    def fit(task):
        country, target, params = task
        feature_model, vectors = prepared[country]
        train, test = vectors.filter(F.col("is_train")), vectors.filter(~F.col("is_train"))
        model = tr.fit_on_vectors(feature_model, train, target, params, validation="is_validation")
        tr.save_model(model, tr.model_path(f"{out_dir}/models", country, target, params))
        gbt = model.stages[-1]
        pred = f"predicted_{target}"
        scored_train = gbt.transform(train.filter(~F.col("is_validation"))).withColumnRenamed(
            "prediction", pred)
        scored_test = gbt.transform(test).withColumnRenamed("prediction", pred)
        tr_rmse, tr_ratio = tr.rmse_and_ratio(scored_train, target, pred)
        te_rmse, te_ratio = tr.rmse_and_ratio(scored_test, target, pred)
        (scored_test.select("accommodation_code", "country", "year", "week",
                            F.lit(target).alias("target"), F.col(target).alias("actual"),
                            F.col(pred).alias("predicted"))
         .write.mode("overwrite")
         .parquet(f"{out_dir}/test_predictions/{country}/{target}/{params.key()}"))
        entry = (country, target, float(params.learning_rate), float(params.l2),
                 int(params.rounds), int(params.depth), tr_rmse, te_rmse, tr_ratio, te_ratio)
        # One folder per fit: concurrent appends to one folder would share a commit area.
        spark.createDataFrame([entry], RUN_LOG).write.mode("overwrite").parquet(
            log_path(country, target, params))
        return entry

    tr.run_parallel(tasks, fit, parallelism)
    for _, vectors in prepared.values():
        vectors.unpersist()
    if not sinks.exists(spark, f"{out_dir}/run_log"):
        return spark.createDataFrame([], RUN_LOG)
    wanted = {f"fit={c}_{tg}_{p.key()}" for c in prepared for tg in TARGETS for p in grid}
    logged = [f"{out_dir}/run_log/{n}" for n in sinks.list_names(spark, f"{out_dir}/run_log")
              if n in wanted]
    if not logged:
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.parquet(*logged).select(*RUN_LOG.fieldNames())


def country_training_run(spark: SparkSession, base_dir: str, countries=None, grid=None,
                         out_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Panel (reused when stored), quarantine, split and grid fits for a list of countries."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "training-run")
    wanted = list(countries or bk.ALL_COUNTRIES)
    store_panel(spark, t, out_dir, wanted)
    panel = read_panel(spark, out_dir, wanted)
    missing_corrupt = [c for c in wanted if c not in sinks.stored_countries(spark, f"{out_dir}/clean")]
    if missing_corrupt:
        mine = panel.filter(F.col("country").isin(missing_corrupt))
        sinks.write_by_country(qa.quarantine_with_country(mine), f"{out_dir}/corrupt")
        sinks.write_by_country(qa.clean_panel(mine), f"{out_dir}/clean")
    clean = sinks.read_stored(spark, f"{out_dir}/clean", wanted)
    trainable = qa.trainable_weeks(clean)
    sets = training_sets(feature_rows_from(trainable, t))
    sinks.write_by_country(sets.filter("is_train"), f"{out_dir}/train")
    sinks.write_by_country(sets.filter("NOT is_train"), f"{out_dir}/test")
    rows = (sinks.read_stored(spark, f"{out_dir}/train", wanted)
            .unionByName(sinks.read_stored(spark, f"{out_dir}/test", wanted)))
    return weekly_model_grid(spark, base_dir, wanted, grid, out_dir, parallelism, rows=rows)


# Scenarios --------------------------------------------------------------------

def scenario_rows(accommodations: DataFrame, year: int = 2020, weeks: int = 52) -> DataFrame:
    """Every accommodation profile repeated for weeks 1..52 of a hypothetical year, on sale."""
    return accommodations.select(
        "accommodation_code", F.lit(year).alias("year"),
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"),
        F.lit(1.0).alias("availability"), "accommodation_type", "number_of_persons",
        "bedroom_count", "bathroom_count", "has_wifi", "has_pool", "latitude", "longitude")


def scenario_weeks(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Accommodation profiles for every week of a hypothetical year."""
    return scenario_rows(Tables(spark, base_dir).accommodations, year)


def cv_round_curve(spark: SparkSession, base_dir: str, country: str = "DE",
                   target: str = "revenue", k: int = 3, params: tr.BoostParams = CURVE_PARAMS,
                   out_dir: str | None = None) -> DataFrame:
    """Mean and spread over k accommodation folds of held-out RMSE per boosting round.

    Each fold's model grows all rounds on the other folds; then every number of
    rounds is scored, so the curve has one row for each.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "cv-curve")
    rows = stored_training_rows(spark, t, out_dir)
    train = sp.assign_folds(rows.filter((F.col("country") == country) & F.col("is_train")),
                            k=k, seed=params.seed)
    feature_model = tr.fit_feature_model(train, fx.WEEKLY_12) if train.limit(1).count() else None
    if feature_model:
        train = feature_model.transform(tr.spread(train, KEY)).select(target, "fold", "features")
    train = train.cache()

    def fit(fold):
        held, rest = train.filter(F.col("fold") == fold), train.filter(F.col("fold") != fold)
        if not (held.limit(1).count() and rest.limit(1).count()):
            return [], []
        trees = tr.fit_on_vectors(feature_model, rest, target, params).stages[-1]
        return trees.evaluateEachIteration(held, "squared"), trees.evaluateEachIteration(rest, "squared")

    curves = [c for c in tr.run_parallel(list(range(k)), fit, k) if c[0] and c[1]]
    train.unpersist()
    if not curves:
        return spark.createDataFrame([], "country string, target string, iter int, "
                                         "train_rmse_mean double, test_rmse_mean double, "
                                         "test_rmse_std double")
    n = min(len(c[0]) for c in curves)
    test = np.sqrt(np.array([c[0][:n] for c in curves]))
    trn = np.sqrt(np.array([c[1][:n] for c in curves]))
    std = test.std(axis=0, ddof=1) if len(curves) > 1 else np.full(n, np.nan)
    out = [(country, target, i + 1, float(trn[:, i].mean()), float(test[:, i].mean()),
            None if np.isnan(std[i]) else float(std[i])) for i in range(n)]
    return spark.createDataFrame(out, "country string, target string, iter int, "
                                      "train_rmse_mean double, test_rmse_mean double, "
                                      "test_rmse_std double")


# Annual model -----------------------------------------------------------------

def annual_training_table(t: Tables, country: str = "DE", holdout: int = 200,
                          k: int = 10, seed: int = 2019) -> DataFrame:
    """Cohort with clipped target, geo features, holdout flag and folds."""
    cohort = an.annual_cohort(t.accommodations, country)
    bounds = an.outlier_bounds(cohort, "total2019")
    clipped = an.clip_outliers(cohort, "total2019", bounds, out="target")
    flagged = sp.tail_holdout(clipped, holdout)
    geo = geo_jobs.geo_features(t).select("accommodation_code", "distance_from_coast", "elevation")
    with_geo = (flagged.join(geo, "accommodation_code", "left")
                .withColumn("distance_from_coast",
                            F.coalesce(F.col("distance_from_coast"), F.lit(ANNUAL_NO_COAST))))
    folded = sp.assign_folds(with_geo, k=k, seed=seed)
    return folded.withColumn("fold", F.when(~F.col("is_holdout"), F.col("fold")))


def _stored_annual(spark: SparkSession, t: Tables, out_dir: str, country: str) -> DataFrame:
    path = f"{out_dir}/annual_rows"
    if not sinks.exists(spark, f"{path}/_SUCCESS"):
        annual_training_table(t, country).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _importances(model, features: list[str], fold: int) -> list[tuple]:
    vec = model.stages[-1].featureImportances.toArray()
    return [(fold, f, float(vec[i]) if i < len(vec) else 0.0) for i, f in enumerate(features)]


def annual_revenue_model(spark: SparkSession, base_dir: str, country: str = "DE",
                         params: tr.BoostParams = ANNUAL_PARAMS, k: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Out-of-fold and holdout predictions of clipped 2019 revenue.

    Stores per-fold feature importances, the model refit on all training rows
    and a metrics table with out-of-fold and holdout MAE.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "annual")
    rows = _stored_annual(spark, t, out_dir, country).withColumn(
        "log_target", _to_log(F.col("target"))).cache()
    train = rows.filter(~F.col("is_holdout"))
    folds = sorted(r[0] for r in train.select("fold").distinct().collect())

    feature_model = tr.fit_feature_model(train, fx.ANNUAL_10) if folds else None

    def fit(fold):
        data = train.withColumn("_held", F.col("fold") == fold)
        model = tr.fit_best_rounds(feature_model, feature_model.transform(data), "log_target", params, "_held")
        tr.save_model(model, f"{out_dir}/fold_models/fold={fold + 1}")
        pred = tr.score(model, data.filter("_held"), "log_target").select(
            "accommodation_code", _from_log(F.col("predicted_log_target")).alias("predicted_target"))
        return model, pred, _importances(model, fx.ANNUAL_10, fold + 1)

    results = tr.run_parallel(folds, fit, 8)
    importance = [row for _, _, imp in results for row in imp]
    spark.createDataFrame(importance, "fold int, feature string, importance double").write.mode(
        "overwrite").parquet(f"{out_dir}/feature_importance")
    oof = None
    for _, pred, _ in results:
        oof = pred if oof is None else oof.unionByName(pred)

    holdout_pred = None
    if folds:
        trees = int(np.mean([m.stages[-1].getNumTrees for m, _, _ in results]))
        refit_params = tr.BoostParams(**{**params.__dict__, "rounds": max(1, trees)})
        refit = tr.fit_on_vectors(feature_model, feature_model.transform(train), "log_target", refit_params)
        tr.save_model(refit, f"{out_dir}/refit_model")
        holdout_pred = tr.score(refit, rows.filter("is_holdout"), "log_target").select(
            "accommodation_code",
            _from_log(F.col("predicted_log_target")).alias("predicted_target"))
    preds = oof
    if holdout_pred is not None:
        preds = holdout_pred if preds is None else preds.unionByName(holdout_pred)
    out = rows.select("accommodation_code", "country", "is_holdout", "fold",
                      F.col("target").alias("actual"))
    if preds is None:
        out = out.withColumn("predicted", F.lit(None).cast("double"))
    else:
        out = out.join(preds.withColumnRenamed("predicted_target", "predicted"),
                       "accommodation_code", "left")
    out.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    metrics = (stored.groupBy("is_holdout")
               .agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
                    F.count("predicted").alias("rows")))
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    rows.unpersist()
    return stored.select("accommodation_code", "country", "is_holdout", "fold", "actual",
                         "predicted")


def feature_importance(spark: SparkSession, base_dir: str, country: str = "DE",
                       out_dir: str | None = None) -> DataFrame:
    """Importance of each annual feature in each fold model."""
    out_dir = out_dir or new_output_dir(spark, "annual")
    if not sinks.exists(spark, f"{out_dir}/feature_importance/_SUCCESS"):
        annual_revenue_model(spark, base_dir, country, out_dir=out_dir)
    return spark.read.parquet(f"{out_dir}/feature_importance")


def rank_features(importance: DataFrame, k: int = 25) -> DataFrame:
    """Features ranked by mean importance over folds (ties by name), top k with fold rows."""
    means = importance.groupBy("feature").agg(F.avg("importance").alias("mean_importance"))
    # One row per feature: the ordered window sees only the feature list.
    ranked = means.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_importance").desc(), F.col("feature").asc())).cast("int"))
    return (importance.join(ranked.filter(F.col("rank") <= k), "feature")
            .select("feature", "fold", "importance", "mean_importance", "rank"))


def top_features(spark: SparkSession, base_dir: str, k: int = 25, country: str = "DE") -> DataFrame:
    """Top annual features by mean fold importance, with their per-fold values."""
    return rank_features(feature_importance(spark, base_dir, country), k)


def linear_coefficients(rows: DataFrame, features: list[str], target: str) -> DataFrame:
    """Ordinary least squares with an intercept; one row per term."""
    spark = rows.sparkSession
    complete = rows.dropna(subset=features + [target])
    n = complete.count()
    if n == 0:
        return spark.createDataFrame([], "term string, coefficient double, rows bigint")
    from pyspark.ml.feature import VectorAssembler
    data = VectorAssembler(inputCols=features, outputCol="features").transform(
        complete.select(*[F.col(c).cast("double") for c in features], F.col(target).cast("double")))
    model = LinearRegression(featuresCol="features", labelCol=target, solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    terms = [(f, float(c), n) for f, c in zip(features, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept), n))
    return spark.createDataFrame(terms, "term string, coefficient double, rows bigint")


def annual_linear_coefficients(spark: SparkSession, base_dir: str, country: str = "DE") -> DataFrame:
    """Least-squares linear model of clipped 2019 revenue on the annual features."""
    t = Tables(spark, base_dir)
    rows = annual_training_table(t, country).filter(~F.col("is_holdout"))
    return linear_coefficients(rows, fx.ANNUAL_10, "target")


def random_search_annual(spark: SparkSession, base_dir: str, trials: int = 20, folds: int = 5,
                         seed: int = 2019, country: str = "DE", out_dir: str | None = None,
                         parallelism: int = 8) -> DataFrame:
    """Random search over depth, rows per leaf and the share of rows per tree, scored by 5-fold MAE.

    Draws come from a seeded generator on the driver (a handful of numbers), and
    every drawn setting takes effect in the fit.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "random-search")
    rows = _stored_annual(spark, t, out_dir, country)
    train = sp.assign_folds(rows.filter(~F.col("is_holdout")).drop("fold"), k=folds,
                            seed=seed).withColumn("log_target", _to_log(F.col("target"))).cache()
    rng = np.random.default_rng(seed)
    draws = [(i + 1, int(rng.integers(2, 9)), int(rng.integers(5, 51)), round(float(rng.uniform(0.5, 1.0)), 3)) for i in range(trials)]
    present = sorted(r[0] for r in train.select("fold").distinct().collect())

    feature_model = tr.fit_feature_model(train, fx.ANNUAL_10) if present else None

    def score_trial(draw):
        trial, depth, min_rows, share = draw
        params = replace(ANNUAL_PARAMS, depth=depth, min_leaf_rows=min_rows, subsample=share)
        errors = []
        for fold in present:
            data = feature_model.transform(train.withColumn("_held", F.col("fold") == fold))
            model = tr.fit_best_rounds(feature_model, data, "log_target", params, "_held")
            pred = model.stages[-1].transform(data.filter("_held"))
            errors.append(pred.agg(F.avg(F.abs(_from_log(F.col("prediction")) - F.col("target")))).first()[0])
        errors = [e for e in errors if e is not None]
        return trial, depth, min_rows, share, (float(np.mean(errors)) if errors else None)

    results = tr.run_parallel(draws, score_trial, parallelism)
    train.unpersist()
    scored = [r for r in results if r[-1] is not None]
    best = min(scored, key=lambda r: (r[-1], r[0]))[0] if scored else None
    out = [(*r, r[0] == best) for r in results]
    return spark.createDataFrame(out, "trial int, depth int, min_leaf_rows int, subsample double, cv_mae double, best boolean")


# Cancellation classifier ------------------------------------------------------

CLASSIFIER_CATEGORICAL = ["country", "channel", "guest_country"]
CLASSIFIER_NUMERIC = ["guests", "nights", "amount", "lead_days", "arrival_month"]
# Shallow trees with a leaf-size floor: cancellations are rare, and deeper trees
# fit noise in the minority class.
CLASSIFIER_PARAMS = tr.BoostParams(learning_rate=0.1, rounds=30, depth=3, min_leaf_rows=20,
                                   seed=2019)


def cancellation_rows(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("booking_status").isin("BOOKING", "CANCELLED"))
    return rows.select(
        "booking_id",
        (F.col("booking_status") == "CANCELLED").cast("int").alias("label"),
        country_of().alias("country"), "channel", "guest_country",
        F.col("guests").cast("double").alias("guests"),
        F.datediff("departure_date", "arrival_date").cast("double").alias("nights"),
        "amount",
        F.datediff("arrival_date", "booking_date").cast("double").alias("lead_days"),
        F.month("arrival_date").cast("double").alias("arrival_month"))


def cancellation_classifier(spark: SparkSession, base_dir: str, k: int = 5,
                            params: tr.BoostParams = CLASSIFIER_PARAMS,
                            out_dir: str | None = None) -> DataFrame:
    """Out-of-fold cancellation probability per booking from k-fold boosted trees."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or new_output_dir(spark, "cancellation")
    keep = NIGHT_COLUMNS + ["channel", "guests", "guest_country"]
    current = bk.current_bookings(t.bookings, keep=keep)
    sp.assign_folds(cancellation_rows(current), key="booking_id", k=k, seed=params.seed).write.mode(
        "overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    # Feature stages see no labels, so all folds can share one vector table.
    feature_model = tr.fit_feature_model(rows, CLASSIFIER_CATEGORICAL + CLASSIFIER_NUMERIC, CLASSIFIER_CATEGORICAL)
    vectors = feature_model.transform(tr.spread(rows, ["booking_id"])).select("booking_id", "label", "fold", "features").cache()

    def fit(fold):
        trees = tr.fit_classifier(feature_model, vectors.filter(F.col("fold") != fold), "label", params).stages[-1]
        pred = trees.transform(vectors.filter(F.col("fold") == fold))
        return pred.select("booking_id", "label",
                           vector_to_array("probability")[1].alias("probability"))

    parts = tr.run_parallel(list(range(k)), fit, k)
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    out = oof.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
    out.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    acc = stored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    spark.createDataFrame([(k, acc)], "folds int, cv_accuracy double").write.mode(
        "overwrite").parquet(f"{out_dir}/metrics")
    log.info("cancellation classifier cross-validated accuracy %s", acc)
    vectors.unpersist()
    return stored.select("booking_id", "label", "probability", "predicted")
