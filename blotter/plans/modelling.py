"""Model jobs: calendar regressors, the served forest, scoring and evaluation.

The daily feature table (one row per day, both cities) trains three calendar
regressors (least squares, a 200-tree forest, gradient boosting) and the
served model (standardised features, then a 100-tree forest).  Fitted models
are kept per session and input folder, so jobs that need the same model in
one application (save/load checks, importances, scoring) fit it once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import with_calendar_features
from blotter.functions.parsing import parse_report_time
from blotter.operators import models as M
from blotter.operators import series
from blotter.operators.forecasting import fit_lag_models, forecast_days
from blotter.sources.once import input_stamp
from blotter.plans.cities import build_daily_feature_table, lag_feature_table
from blotter.plans.refresh import publish_series_csv
from blotter.plans.shared import memo
from blotter.session import ensure_checkpoint_dir, job_output_dir
from blotter.sources import read_table, series_load, write_parquet_replacing
from blotter.sources.files import path_exists

SUITE = ("linear", "forest", "boosting")


def _model_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_output_dir(spark, tables_dir, "models")


def _memo(spark: SparkSession, tables_dir: str, name: str, fit):
    return memo(spark, tables_dir, f"model:{name}", ["crime_reports", "arrests"], fit)


def _pipeline(name: str, features, label, train: DataFrame):
    if name == "linear":
        return M.linear_pipeline(features, label)
    if name == "forest":
        return M.forest_pipeline(features, label)
    if name == "boosting":
        return M.boosting_pipeline(features, label)
    if name == "final":
        return M.final_pipeline(train, features, label)
    raise ValueError(f"unknown model {name!r}")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = build_daily_feature_table(spark, tables_dir)
    M.require_columns(table)
    return M.gathered(table, "date")


def split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _features(spark, tables_dir)
    return table.withColumn("part", M.hash_part(F.col("date")))


def fitted(spark: SparkSession, tables_dir: str, name: str, scope: str) -> PipelineModel:
    """A fitted calendar model: ``scope`` 'all' (every day) or 'train' (the 80% split)."""
    def fit():
        if scope == "all":
            train = _features(spark, tables_dir)
        else:
            train = split_table(spark, tables_dir).where(F.col("part") == "train").drop("part")
        train = train.cache()
        try:
            return _pipeline(name, M.CALENDAR_FEATURES, M.CALENDAR_LABEL, train).fit(train)
        finally:
            train.unpersist()
    return _memo(spark, tables_dir, f"{scope}:{name}", fit)


def _final(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return fitted(spark, tables_dir, "final", "all")


# -------------------------------------------------------------------- jobs

def seeded_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 20 percent of days 'test', the rest 'train', by a hash of seed and date."""
    return split_table(spark, tables_dir).select("date", "crime_count", "part")


def validate_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required feature and label columns the feature table has."""
    table = build_daily_feature_table(spark, tables_dir)
    rows = M.feature_check(table)
    return spark.createDataFrame(rows, "name string, role string, present boolean")


def resolve_count_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily count column picked by its accepted names, NULL as 0, as bigint."""
    table = build_daily_feature_table(spark, tables_dir)
    return table.select("date", M.resolve_target(table).alias("target"))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features standardised with their mean and population deviation."""
    table = _features(spark, tables_dir)
    statement = M.standardize_statement(table, M.CALENDAR_FEATURES)
    z = M.SQLTransformer(statement=statement).transform(table)
    return z.select("date", *[f"z_{c}" for c in M.CALENDAR_FEATURES])


def linear_calendar_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of daily incidents on the calendar features."""
    model = fitted(spark, tables_dir, "linear", "all")
    M.save_model(model, f"{_model_dir(spark, tables_dir)}/all_days/linear")
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(M.CALENDAR_FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _in_sample(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    model = fitted(spark, tables_dir, name, "all")
    M.save_model(model, f"{_model_dir(spark, tables_dir)}/all_days/{name}")
    return model.transform(_features(spark, tables_dir)).select("date", "crime_count", "prediction")


def forest_calendar_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200-tree random forest on the calendar features, with in-sample predictions."""
    return _in_sample(spark, tables_dir, "forest")


def boosted_calendar_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees on the calendar features, with in-sample predictions."""
    return _in_sample(spark, tables_dir, "boosting")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R^2, MAE and RMSE of the least-squares calendar model over all days."""
    model = fitted(spark, tables_dir, "linear", "all")
    scored = model.transform(_features(spark, tables_dir))
    return M.regression_metrics(scored, "crime_count").select("n", "mae", "rmse", "r2")


def final_calendar_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served model (standardised features, 100-tree forest) fitted on every day."""
    model = _final(spark, tables_dir)
    M.save_model(model, f"{_model_dir(spark, tables_dir)}/final")
    return model.transform(_features(spark, tables_dir)).select("date", "crime_count", "prediction")


def calendar_model_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three regressors trained on the seeded 80 percent, scored on the rest, saved."""
    split = split_table(spark, tables_dir)
    test = split.where(F.col("part") == "test")
    counts = split.groupBy().agg(F.count_if(F.col("part") == "train").alias("n_train"),
                                 F.count_if(F.col("part") == "test").alias("n_test")).first()
    rows = []
    for name in SUITE:
        model = fitted(spark, tables_dir, name, "train")
        M.save_model(model, f"{_model_dir(spark, tables_dir)}/{name}")
        m = M.regression_metrics(model.transform(test), "crime_count").first()
        rows.append((name, counts["n_train"], counts["n_test"], m["r2"], m["mae"], m["rmse"]))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, "
                                       "r2 double, mae double, rmse double")


def _all_models(spark: SparkSession, tables_dir: str) -> dict:
    found = {name: fitted(spark, tables_dir, name, "train") for name in SUITE}
    found["final"] = _final(spark, tables_dir)
    return found


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each calendar model under its name, load it back and compare predictions."""
    folder = job_output_dir(spark, tables_dir, "model_save_load")
    table = _features(spark, tables_dir).cache()
    rows = []
    for name, model in _all_models(spark, tables_dir).items():
        path = f"{folder}/{name}"
        try:
            M.save_model(model, path)
            loaded = M.load_model(path)
        except Exception as exc:  # an unavailable model is reported, the others carry on
            rows.append((name, False, f"{type(exc).__name__}: {exc}", None))
            continue
        a = model.transform(table).select("date", F.col("prediction").alias("a"))
        b = loaded.transform(table).select("date", F.col("prediction").alias("b"))
        diff = a.join(b, "date", "full_outer").where(
            ~F.col("a").eqNullSafe(F.col("b"))).limit(1).count()
        rows.append((name, True, None, diff == 0))
    table.unpersist()
    return spark.createDataFrame(rows, "model string, loaded boolean, error string, "
                                       "same_predictions boolean")


def saved_models(spark: SparkSession, tables_dir: str) -> str:
    """The folder with every model fitted on the present exports; only missing ones are fitted."""
    inputs = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("crime_reports", "arrests")]
    folder = f"{_model_dir(spark, tables_dir)}/{input_stamp(spark, *inputs)}"
    if not all(path_exists(spark, f"{folder}/{name}") for name in [*SUITE, "final"]):
        for name, model in _all_models(spark, tables_dir).items():
            if not path_exists(spark, f"{folder}/{name}"):
                M.save_model(model, f"{folder}/{name}")
    return folder


def score_dates(spark: SparkSession, folder: str, dates: DataFrame, models: list[str]) -> DataFrame:
    """Whole incidents that each saved model in ``models`` predicts for ``dates``.

    A model that cannot be loaded or fails while scoring gives its rows with the
    message in ``error``.  Each model's rows are stored as soon as it is loaded, so
    that a failing one is noticed here and not when the result is read.
    """
    ensure_checkpoint_dir(dates.sparkSession)
    features = with_calendar_features(dates.select("date")).withColumn("crime_count", F.lit(0).cast("bigint"))
    scored = []
    for name in models:
        try:
            rows = M.load_model(f"{folder}/{name}").transform(features).select(
                "date", F.col("prediction").cast("bigint").alias("predicted"), F.lit(None).cast("string").alias("error")).checkpoint()
        except Exception as exc:  # reported in the model's rows, the others carry on
            rows = dates.select("date", F.lit(None).cast("bigint").alias("predicted"),
                                F.lit(f"{type(exc).__name__}: {exc}").alias("error"))
        scored.append(rows.select(F.lit(name).alias("model"), "date", "predicted", "error"))
    result = scored[0]
    for rows in scored[1:]:
        result = result.unionByName(rows)
    return result


def predict_with_chosen_model(spark: SparkSession, tables_dir: str, dates: DataFrame | None = None,
                              models: list[str] | None = None) -> DataFrame:
    """Score a table of dates with the chosen models, by default the days on which revisions were made."""
    if dates is None:
        updates = read_table(spark, tables_dir, "crime_report_updates")
        dates = updates.select(F.to_date(parse_report_time("updated_on")).alias("date")).where("date IS NOT NULL").distinct()
    return score_dates(spark, saved_models(spark, tables_dir), dates, models or [*SUITE, "final"])


def dashboard_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved model scored on every day: rounded R^2, MAE, RMSE and a rank.

    Models are loaded by name from the model folder (fitted and saved first
    when missing).  A model that fails to load or score gets a row with its
    error and NULL metrics; the others carry on.  Each model's metrics are one
    aggregate over the scored days, so only four small rows are collected.
    """
    folder = saved_models(spark, tables_dir)
    table = _features(spark, tables_dir)
    rows = []
    for name in list(SUITE) + ["final"]:
        try:
            model = M.load_model(f"{folder}/{name}")
            m = M.regression_metrics(model.transform(table), "crime_count").first()
            rows.append((name, m["r2"], m["mae"], m["rmse"], None))
        except Exception as exc:  # reported as an error row, the other models carry on
            rows.append((name, None, None, None, f"{type(exc).__name__}: {exc}"))
    metrics = spark.createDataFrame(rows, "model string, r2 double, mae double, rmse double, "
                                          "error string")
    rounded = metrics.select("model", F.round("r2", 3).alias("r2"), F.round("mae", 2).alias("mae"),
                             F.round("rmse", 2).alias("rmse"), "error")
    rank = F.when(F.col("rmse").isNotNull(),
                  F.rank().over(Window.orderBy(F.col("rmse").asc_nulls_last())))
    return rounded.select("model", "r2", "mae", "rmse", rank.cast("int").alias("rank"), "error")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each calendar feature in the served forest, ranked."""
    forest = _final(spark, tables_dir).stages[-1]
    values = forest.featureImportances.toArray()
    pairs = sorted(zip(M.CALENDAR_FEATURES, (float(v) for v in values)),
                   key=lambda p: (-p[1], p[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def dashboard_predict_dates(spark: SparkSession, tables_dir: str, ahead: int = 90) -> DataFrame:
    """Every day from the first observed date to ``ahead`` days after the last, scored.

    Predictions of the served model are truncated toward zero, as the
    dashboard shows whole incidents.
    """
    table = _features(spark, tables_dir)
    bounds = table.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    n_days = (bounds["hi"] - bounds["lo"]).days + ahead + 1
    dates = spark.range(0, n_days).select(
        F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("date"))
    feats = with_calendar_features(dates).withColumn("crime_count", F.lit(0).cast("bigint"))
    scored = _final(spark, tables_dir).transform(feats)
    return scored.select("date", "day_of_week", "is_weekend",
                         F.col("prediction").cast("bigint").alias("predicted"))


def lag_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three regressors on the earliest 80 percent of the lag table, scored on the rest."""
    table = lag_feature_table(spark, tables_dir)
    M.require_columns(table, M.LAG_FEATURES, M.LAG_LABEL)
    # The lag table comes out of one date-ordered window (a single partition);
    # spread it over the cores before the iterative tree training reads it.
    split = series.chronological_split(table, (), "date") \
        .repartition(spark.sparkContext.defaultParallelism).cache()
    try:
        train = split.where(F.col("part") == "train")
        test = split.where(F.col("part") == "test")
        n_train, n_test = train.count(), test.count()
        folder = _model_dir(spark, tables_dir)
        rows = []
        for name in SUITE:
            model = _pipeline(name, M.LAG_FEATURES, M.LAG_LABEL, train).fit(train)
            M.save_model(model, f"{folder}/lag/{name}")
            m = M.regression_metrics(model.transform(test), M.LAG_LABEL).first()
            rows.append((name, n_train, n_test, m["mae"], m["rmse"]))
    finally:
        split.unpersist()
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, "
                                       "mae double, rmse double")


def stored_series_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of the thirty days after each stored daily series, from a lag model of its own.

    The published series files are the input.  The fitted models are stored as a
    table and the forecasts are made from what was stored.
    """
    out = out_dir or job_output_dir(spark, tables_dir, "stored_series_forecast")
    publish_series_csv(spark, tables_dir, f"{out}/series")
    stored = series_load(spark, f"{out}/series/*/*.csv")
    write_parquet_replacing(fit_lag_models(stored, ["source", "label"]), f"{out}/models")
    return forecast_days(spark.read.parquet(f"{out}/models"), ["source", "label"])
