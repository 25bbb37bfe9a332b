"""Regression models of daily incident counts with Spark MLlib.

Estimators are built with every parameter set explicitly (MLlib's defaults
differ from other libraries': 20 trees, depth 5, 32 bins).  Training data is a
daily table (one row per day), so it is small even when the incident data is
huge; ``gathered`` gives it partitions to match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_FEATURES = ["day", "month", "year", "day_of_week", "is_weekend"]
CALENDAR_LABEL = "crime_count"
LAG_FEATURES = ["day_of_week", "month", "week_of_year", "lag1", "lag7", "lag30",
                "rolling7", "rolling30"]
LAG_LABEL = "count"

# Names tried, in order, when loading a daily count column.
COUNT_COLUMN_CANDIDATES = ["crime_count", "count", "daily_count", "value"]

#: Rows of a model's table that one task reads.
TASK_ROWS = 20_000


def feature_check(df: DataFrame, features: Sequence[str] = CALENDAR_FEATURES,
                  label: str = CALENDAR_LABEL) -> list[tuple[str, str, bool]]:
    present = set(df.columns)
    return ([(f, "feature", f in present) for f in features]
            + [(label, "label", label in present)])


def require_columns(df: DataFrame, features: Sequence[str] = CALENDAR_FEATURES,
                    label: str = CALENDAR_LABEL) -> None:
    """Fail with every missing feature or label name before any training starts."""
    missing = [name for name, _, ok in feature_check(df, features, label) if not ok]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))


def gathered(df: DataFrame, order: str) -> DataFrame:
    """``df`` in as many partitions as its own rows need, each sorted by ``order``.

    A table counted from large exports has a partition for every part of their
    shuffle.  Fitting trees runs hundreds of stages with a task for each partition,
    so few rows in many partitions cost time and task results for nothing.  ``df``
    is read twice and should be persisted.
    """
    return df.coalesce(max(1, math.ceil(df.count() / TASK_ROWS))).sortWithinPartitions(order)


def resolve_target(df: DataFrame, candidates: Sequence[str] = COUNT_COLUMN_CANDIDATES) -> Column:
    """The first present count column, NULL as 0, truncated toward zero."""
    for name in candidates:
        if name in df.columns:
            return F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    raise ValueError("none of the count columns is present: " + ", ".join(candidates))


def hash_part(key: Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """'test' or 'train' from a hash of the seed and the row key alone.

    The first 32 bits of ``md5(seed:key)`` as a fraction of 2^32 below
    ``test_share`` mean test, so a row's part never depends on partitioning,
    order or the other rows.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10)
    frac = h.cast("double") / F.lit(4294967296.0)
    return F.when(frac < test_share, "test").otherwise("train")


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def linear_pipeline(features: Sequence[str], label: str) -> Pipeline:
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False)
    return Pipeline(stages=[_assembler(features), lr])


def forest_pipeline(features: Sequence[str], label: str, trees: int = 200, seed: int = 42,
                    max_depth: int = 10) -> Pipeline:
    """Bagged regression trees; every feature is considered at every split."""
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               numTrees=trees, maxDepth=max_depth, maxBins=64,
                               featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
                               minInstancesPerNode=1, seed=seed, maxMemoryInMB=1024,
                               cacheNodeIds=True)
    return Pipeline(stages=[_assembler(features), rf])


def boosting_pipeline(features: Sequence[str], label: str, seed: int = 42) -> Pipeline:
    """Squared-loss gradient boosting: 100 stages of depth-3 trees, rate 0.1."""
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       maxIter=100, maxDepth=3, stepSize=0.1, lossType="squared", maxBins=64,
                       subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed)
    return Pipeline(stages=[_assembler(features), gbt])


def standardize_statement(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> str:
    """A SQL transform ``(x - mean) / population sd`` (0 when sd is 0), fitted on ``df``.

    The statistics come from one aggregate (a single row), and are baked into
    the statement so a saved pipeline carries its scaling with it.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    parts = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0:
            parts.append(f"CAST(0.0 AS DOUBLE) AS {prefix}{c}")
        else:
            parts.append(f"(CAST({c} AS DOUBLE) - ({mean!r})) / ({sd!r}) AS {prefix}{c}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def final_pipeline(df: DataFrame, features: Sequence[str], label: str, trees: int = 100,
                   seed: int = 42, max_depth: int = 10) -> Pipeline:
    """Population standardisation, then a forest on the standardised features."""
    scaler = SQLTransformer(statement=standardize_statement(df, features))
    z = [f"z_{c}" for c in features]
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               numTrees=trees, maxDepth=max_depth, maxBins=64,
                               featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
                               minInstancesPerNode=1, seed=seed, maxMemoryInMB=1024,
                               cacheNodeIds=True)
    return Pipeline(stages=[scaler, _assembler(z), rf])


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction",
                       keys: Sequence[str] = ()) -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - SSE/SST (NULL when the label is constant)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = y - p
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(y) * F.count(y))).alias("r2"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
