"""Jobs on where incidents happen: near repeats, and a model of all community areas.

Both read city A's records as they stand after revisions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import day_of_week
from blotter.functions.parsing import parse_report_time, whole_long
from blotter.operators import models, series
from blotter.operators.repeats import near_repeats
from blotter.plans.maintenance import upsert_report_updates
from blotter.session import ensure_checkpoint_dir, job_output_dir

AREA_FEATURES = ("day_of_week", "month", "week_of_year", "lag1", "lag7", "lag30", "rolling7", "rolling30")
#: Days that the longest lag needs before the first usable one.
WARM_UP_DAYS = 30


def near_repeat_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that follow others of the same type within 1,000 map units and 14 days."""
    records = upsert_report_updates(spark, tables_dir).select(
        "id", F.to_date(parse_report_time("date")).alias("date"), F.col("primary_type").alias("type"),
        whole_long("x_coordinate").alias("x"), whole_long("y_coordinate").alias("y")).dropna()
    return near_repeats(records).withColumnRenamed("type", "primary_type")


def area_panel(incidents: DataFrame) -> DataFrame:
    """``community_area, date, value`` for every area on every day between the first and last of ``incidents``."""
    counts = incidents.groupBy("community_area", "date").agg(F.count("*").alias("value"))
    first, last = counts.agg(F.min("date"), F.max("date")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return (counts.select("community_area").distinct().withColumn("date", F.explode(days))
            .join(counts, ["community_area", "date"], "left").fillna(0, ["value"]))


def area_features(panel: DataFrame) -> DataFrame:
    """``panel`` with calendar parts, lags and the means of the days before; the first 30 days drop out.

    ``part`` is ``train`` for the earliest four fifths of the days left, else ``test``.
    """
    first, last = panel.agg(F.min("date"), F.max("date")).first()
    train_days = 0 if first is None else 4 * ((last - first).days + 1 - WARM_UP_DAYS) // 5
    window = series.series_window(["community_area"])
    number = F.date_diff("date", F.lit(first).cast("date"))
    lagged = series.lag_columns(panel, ["community_area"], (1, 7, 30)).withColumns({
        "day_of_week": day_of_week("date"), "month": F.month("date"), "week_of_year": F.weekofyear("date"),
        **{f"rolling{size}": F.avg("value").over(window.rowsBetween(-size, -1)) for size in (7, 30)}})
    return lagged.where(number >= WARM_UP_DAYS).withColumn(
        "part", F.when(number < WARM_UP_DAYS + train_days, "train").otherwise("test"))


def independent(rows: DataFrame, features: tuple[str, ...]) -> bool:
    """Whether a least-squares fit with an intercept on ``rows`` has one solution only."""
    pairs = [(a, b) for n, a in enumerate(features) for b in features[n:]]
    found = rows.agg(*[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in pairs]).first()
    if any(value is None for value in found):
        return False
    shared = np.zeros((len(features), len(features)))
    for (a, b), value in zip(pairs, found, strict=True):
        shared[features.index(a), features.index(b)] = shared[features.index(b), features.index(a)] = value
    spread = np.sqrt(np.diag(shared))
    return bool((spread > 0).all() and np.linalg.eigvalsh(shared / np.outer(spread, spread))[0] > 1e-10)


def area_count_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One least-squares model of daily incidents over all community areas, and its error in each.

    The model is saved, and the latest fifth of the days is scored with what was saved.
    """
    incidents = upsert_report_updates(spark, tables_dir).select(
        "community_area", F.to_date(parse_report_time("date")).alias("date")).dropna()
    ensure_checkpoint_dir(spark)
    rows = area_features(area_panel(incidents).checkpoint()).checkpoint()
    train = rows.where("part = 'train'")
    if not independent(train, AREA_FEATURES):
        return spark.createDataFrame([], "community_area string, incidents bigint, mae double, rmse double")
    path = f"{out_dir or job_output_dir(spark, tables_dir, 'area_count_model')}/model"
    models.save_model(models.linear_pipeline(AREA_FEATURES, "value").fit(train), path)
    scored = models.load_model(path).transform(rows.where("part = 'test'"))
    error = F.col("value") - F.col("prediction")
    return scored.groupBy("community_area").agg(
        F.sum("value").alias("incidents"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
