"""Profiling aggregates: table and column summaries, distributions, correlations.

Column profiles stack every column into ``(position, value)`` pairs and reduce
them with two hash aggregates, so one scan profiles all columns and a value
shared by most rows collapses map-side before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.series import _keys


def table_summary(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``column_count`` and trimmed ``column_names``."""
    names = [c.strip() for c in df.columns]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def _stacked(df: DataFrame) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").cast("string").alias("v"))
        for i, c in enumerate(df.columns)
    ])).alias("cell")
    return df.select(cells).select("cell.position", "cell.v")


def _value_counts(df: DataFrame) -> DataFrame:
    return _stacked(df).groupBy("position", "v").agg(F.count(F.lit(1)).alias("n"))


def _names(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(i, c, f.dataType.simpleString()) for i, (c, f) in
            enumerate(zip(df.columns, df.schema.fields))]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, NULL count and distinct non-NULL values."""
    per_col = _value_counts(df).groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("missing"),
        F.count_if(F.col("v").isNotNull()).cast("bigint").alias("distinct_values"),
    )
    return (F.broadcast(_names(df)).join(per_col, "position", "left")
            .select("column_name", "position", "data_type",
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: distinct values, where NULL counts as one value when present."""
    per_col = _value_counts(df).groupBy("position").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    return (F.broadcast(_names(df)).join(per_col, "position", "left")
            .select("column_name",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column, one pass.

    Columns are stacked into ``(position, value)`` rows and sketched with one
    aggregate keyed by position, so the sketch buffer does not grow with the
    number of columns.
    """
    per_col = _stacked(df).groupBy("position").agg(
        F.approx_count_distinct("v", rsd).cast("bigint").alias("approx_distinct"))
    return (F.broadcast(_names(df)).join(per_col, "position", "left")
            .select("column_name",
                    F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")))


def count_with_null(c: Column) -> Column:
    """Distinct values of ``c`` with NULL counted as one more value when present."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def frequent_pairs(df: DataFrame, cols: Sequence[str], above: int = 1000) -> DataFrame:
    """Value combinations seen strictly more than ``above`` times, most frequent first."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") > above).orderBy(
        F.col("count").desc(), *[F.col(c).asc() for c in cols])


def describe(series: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per series."""
    k = _keys(keys)
    v = F.col(value_col)
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return series.groupBy(*k).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"),
    ).select(*k, "count", "mean", "std", "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q75"), "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    ``sxy / sqrt(sxx * syy)`` with ``try_divide``: a constant column or fewer
    than two rows gives NULL instead of an error.  One aggregate, one pass.
    """
    cols = list(cols)
    exprs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            exprs.append(F.try_divide(F.regr_sxy(ya, xb),
                                      F.sqrt(F.regr_sxx(ya, xb) * F.regr_syy(ya, xb)))
                         .alias(f"p{i}_{j}"))
            pairs.append((i, j))
    agg = df.agg(*exprs)
    cells = []
    for a_i, a in enumerate(cols):
        for b_i, b in enumerate(cols):
            i, j = min(a_i, b_i), max(a_i, b_i)
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(f"p{i}_{j}").alias("corr")))
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.col_a", "c.col_b", "c.corr")


def histogram(series: DataFrame, keys: Sequence[str], bins: int = 30,
              value_col: str = "value") -> DataFrame:
    """Equal-width bins from each series' min to max; every bin appears.

    Bin ``min(floor((x - lo) * bins / (hi - lo)), bins - 1)`` is computed in
    exact integer arithmetic on the integer counts; a constant series is
    widened to ``lo - 0.5 .. hi + 0.5``.
    """
    k = _keys(keys)
    v = F.col(value_col).cast("bigint")
    stats = series.groupBy(*k).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    const = F.col("_lo") == F.col("_hi")
    bin_of = F.when(const, F.lit(bins // 2)).otherwise(
        F.least(F.expr(f"((`{value_col}` - _lo) * {bins}) div (_hi - _lo)"), F.lit(bins - 1))
    ).cast("int")
    counts = (series.join(stats, k).groupBy(*k, bin_of.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    lo = F.when(const, F.col("_lo") - 0.5).otherwise(F.col("_lo").cast("double"))
    width = F.when(const, F.lit(1.0)).otherwise((F.col("_hi") - F.col("_lo")).cast("double"))
    spine = stats.select(*k, lo.alias("_lo2"), width.alias("_w"),
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (spine.join(counts, k + ["bin"], "left")
            .select(*k, "bin",
                    (F.col("_lo2") + F.col("bin") * F.col("_w") / bins).alias("lower"),
                    (F.col("_lo2") + (F.col("bin") + 1) * F.col("_w") / bins).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kernel_density(series: DataFrame, keys: Sequence[str], points: int = 200, bins: int = 30,
                   value_col: str = "value") -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule ``s * n^(-1/5)``.  The values of each series are
    first reduced to (value, multiplicity); each distinct value then adds its
    weighted kernel to every grid point, so the work is distinct values x
    points per series.  ``scaled`` overlays the density on a ``bins``-bin
    histogram of counts.  Series with fewer than two values or no spread give
    no rows.
    """
    k = _keys(keys)
    v = F.col(value_col).cast("double")
    stats = (series.groupBy(*k).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"),
        F.min(v).alias("_mn"), F.max(v).alias("_mx"))
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))))
    distinct_vals = series.groupBy(*k, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i")
    x = F.col("_mn") + F.col("_i") * (F.col("_mx") - F.col("_mn")) / (points - 1)
    z = (F.col("_x") - F.col("_v")) / F.col("_h")
    contrib = (distinct_vals.join(stats, k)
               .select(*k, "_v", "_c", "_n", "_h", "_mn", "_mx", grid)
               .withColumn("_x", x)
               .withColumn("_kern", F.col("_c") * F.exp(-0.5 * z * z)))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    dens = contrib.groupBy(*k, "_i", "_x", "_n", "_h", "_mn", "_mx").agg(
        F.sum("_kern").alias("_ksum"))
    density = F.col("_ksum") * norm / (F.col("_n") * F.col("_h"))
    return dens.select(
        *k, F.col("_i").cast("int").alias("i"), F.col("_x").alias("x"), density.alias("density"),
        (density * F.col("_n") * (F.col("_mx") - F.col("_mn")) / bins).alias("scaled"))


def approx_quantiles(series: DataFrame, keys: Sequence[str],
                     qs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000, value_col: str = "value") -> DataFrame:
    """Approximate quantiles per series from a mergeable sketch (rank error 1/accuracy)."""
    k = _keys(keys)
    agg = series.groupBy(*k).agg(
        F.percentile_approx(value_col, [float(q) for q in qs], accuracy).alias("vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(*k, F.posexplode("vals").alias("pos", "value")).select(
        *k, F.element_at(qarr, F.col("pos") + 1).alias("q"), F.col("value").cast("bigint").alias("value"))


#: Registers of a distinct-count sketch as a power of two: about 0.8 percent standard error in 16 KB.
SKETCH_SIZE = 14


def part_profile(rows: DataFrame, part: Column) -> DataFrame:
    """Profile of each part of ``rows``: ``part, column_name, rows, missing, sketch``.

    One aggregate reads the rows once.  Sketches of several parts can be merged
    later, which exact distinct counts cannot.
    """
    found = []
    for place, name in enumerate(rows.columns):
        value = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        found += [F.count_if(F.col(name).isNull()).alias(f"missing_{place}"), F.hll_sketch_agg(value, SKETCH_SIZE).alias(f"sketch_{place}")]
    wide = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), *found)
    return wide.select("part", F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("rows").alias("rows"), F.col(f"missing_{place}").alias("missing"),
                 F.col(f"sketch_{place}").alias("sketch")) for place, name in enumerate(rows.columns)])))


def running_profile(profiles: DataFrame) -> DataFrame:
    """Each part's profile with all parts before it, NULL first: ``part, column_name, rows_so_far, ...``.

    A part may have several profiles, one per delivery of its rows.
    """
    merged = profiles.groupBy("part", "column_name").agg(F.sum("rows").alias("rows"), F.sum("missing").alias("missing"),
                                                         F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("column_name").orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("part", "column_name", F.sum("rows").over(so_far).alias("rows_so_far"),
                         F.sum("missing").over(so_far).alias("missing_so_far"),
                         F.hll_union_agg("sketch").over(so_far).alias("sketch")).select(
        "part", "column_name", "rows_so_far", "missing_so_far", F.hll_sketch_estimate("sketch").alias("distinct_so_far"))
