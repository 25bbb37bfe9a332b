"""Daily series: counting, combining, resampling and window features.

A series table is long: ``keys..., date, value`` with one row per key and
observed day.  A day without incidents has **no row** (it is not a zero), and
every row offset below counts observed rows, not calendar days.

Counting reduces incidents to series with one hash aggregate keyed by day, so
partial aggregation collapses busy days map-side before the shuffle.  Series
are small (days x series), so the per-series windows below sort one series per
task at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import WEEKDAY_NAMES, week_end_sunday


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def daily_counts(df: DataFrame, date_col: str = "date", keys: Sequence[str] = ()) -> DataFrame:
    """Rows per day (per key): ``keys..., date, value``; NULL days left out."""
    k = _keys(keys)
    return (df.where(F.col(date_col).isNotNull())
            .groupBy(*k, F.col(date_col).alias("date"))
            .agg(F.count(F.lit(1)).alias("value")))


def labelled_counts(df: DataFrame, predicates: dict[str, Column],
                    date_col: str = "date") -> DataFrame:
    """One daily series per label in a single pass: ``label, date, value``.

    ``predicates`` maps a label to the condition a row must meet to count.
    One aggregate computes every label's count per day, then the counts are
    unpivoted; days where a label counted nothing get no row.
    """
    per_day = (df.where(F.col(date_col).isNotNull())
               .groupBy(F.col(date_col).alias("date"))
               .agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"n_{i}")
                      for i, p in enumerate(predicates.values())]))
    labels = list(predicates)
    stacked = per_day.select(
        "date",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("label"), F.col(f"n_{i}").alias("value"))
            for i, label in enumerate(labels)
        ])).alias("s"))
    return (stacked.select(F.col("s.label").alias("label"), "date",
                           F.col("s.value").cast("bigint").alias("value"))
            .where(F.col("value") > 0))


def rule_matches(type_col: Column, mode: Column, pattern: Column, upper_case: Column) -> Column:
    """Whether offence text matches a category rule.

    Modes: ``all``; ``equals`` (exact text); ``contains`` (literal substring);
    ``regex`` (unanchored, case-sensitive regular expression, for patterns a
    literal cannot express).
    """
    text = F.when(upper_case, F.upper(type_col)).otherwise(type_col)
    return (F.when(mode == "all", F.lit(True))
            .when(mode == "equals", text == pattern)
            .when(mode == "contains", F.instr(text, pattern) > 0)
            .when(mode == "regex", F.regexp_like(text, pattern))
            .otherwise(F.lit(False)))


def rule_counts(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Daily counts for every category rule in one pass.

    ``incidents`` has ``source, date, type``; ``rules`` has ``rule_id, source,
    label, mode, pattern, upper_case``.  Incidents are first counted per source,
    offence text and day, so the rules meet that small table and not each incident.
    """
    r = rules.select("rule_id", F.col("source").alias("rule_source"), "label", "mode",
                     "pattern", "upper_case")
    per_type = (incidents.where(F.col("date").isNotNull())
                .groupBy("source", "type", "date").agg(F.count(F.lit(1)).alias("n")))
    matched = per_type.join(r, (F.col("source") == F.col("rule_source")) & rule_matches(
        F.col("type"), F.col("mode"), F.col("pattern"), F.col("upper_case")))
    return matched.groupBy("rule_id", "source", "label", "date").agg(F.sum("n").alias("value"))


def align(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("label",),
          names: tuple[str, str] = ("left_value", "right_value")) -> DataFrame:
    """Inner equi-join of two series on keys and date, values side by side."""
    k = _keys(keys) + ["date"]
    return (left.select(*k, F.col("value").alias(names[0]))
            .join(right.select(*k, F.col("value").alias(names[1])), k, "inner"))


def sum_aligned(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Adds two series on the dates both have; a date missing from either side is dropped."""
    k = _keys(keys) + ["date"]
    return align(left, right, keys, ("a", "b")).select(
        *k, (F.col("a") + F.col("b")).alias("value"))


def union_totals(frames: Sequence[DataFrame], keys: Sequence[str] = ("label",)) -> DataFrame:
    """Sum of several series per key and date, keeping dates only some have."""
    k = _keys(keys) + ["date"]
    stacked = frames[0].select(*k, "value")
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame.select(*k, "value"))
    return stacked.groupBy(*k).agg(F.sum("value").cast("bigint").alias("value"))


def series_window(keys: Sequence[str], order_col: str = "date") -> Window:
    k = _keys(keys)
    w = Window.partitionBy(*k) if k else Window.partitionBy()
    return w.orderBy(order_col)


def lag_columns(series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = (1, 7, 30),
                value_col: str = "value", order_col: str = "date", prefix: str = "lag") -> DataFrame:
    """The value k observed rows earlier in the same series; NULL for the first k rows."""
    w = series_window(keys, order_col)
    return series.withColumns({f"{prefix}{k}": F.lag(value_col, k).over(w) for k in lags})


def rolling_mean(value_col: str, size: int, w: Window) -> Column:
    """Trailing mean over the row and the ``size - 1`` rows before it; NULL until full."""
    frame = w.rowsBetween(1 - size, 0)
    return F.when(F.count(value_col).over(frame) == size,
                  F.avg(value_col).over(frame))


def rolling_means(series: DataFrame, keys: Sequence[str] = (), sizes: Sequence[int] = (7, 30),
                  value_col: str = "value", order_col: str = "date",
                  prefix: str = "rolling") -> DataFrame:
    w = series_window(keys, order_col)
    return series.withColumns({f"{prefix}{s}": rolling_mean(value_col, s, w) for s in sizes})


def top_k(series: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of each series under ``order``, with ``rank`` 1..k."""
    kk = _keys(keys)
    w = (Window.partitionBy(*kk) if kk else Window.partitionBy()).orderBy(*order)
    return (series.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def sort_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Series rows ordered by key, then ascending date."""
    return series.orderBy(*_keys(keys), "date")


def month_of_year_totals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = _keys(keys)
    return (series.groupBy(*k, F.month("date").alias("month"))
            .agg(F.sum("value").cast("bigint").alias("total")))


def _weekday_spine(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Seven labelled weekday rows for every series key."""
    k = _keys(keys)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (series.select(*k).distinct()
            .select(*k, F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
            .withColumn("weekday_name", F.element_at(names, F.col("weekday") + 1)))


def weekday_profile(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean value per weekday; always seven rows per series, NULL when unseen."""
    k = _keys(keys)
    means = (series.groupBy(*k, F.weekday("date").alias("weekday"))
             .agg(F.avg("value").alias("mean_value")))
    return _weekday_spine(series, keys).join(means, k + ["weekday"], "left")


def weekday_month_pivot(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weekday x month matrix of means (columns m1..m12), seven rows per series."""
    k = _keys(keys)
    cells = (series.withColumn("month_num", F.month("date"))
             .groupBy(*k, F.weekday("date").alias("weekday"))
             .pivot("month_num", list(range(1, 13)))
             .agg(F.avg("value")))
    cells = cells.select(*k, "weekday", *[F.col(str(m)).alias(f"m{m}") for m in range(1, 13)])
    return _weekday_spine(series, keys).join(cells, k + ["weekday"], "left")


def resample(series: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Mean of observed days per week (labelled by Sunday) or month (by last day).

    Every period between a series' first and last one appears; a period without
    rows has a NULL mean.  ``period`` is ``"week"`` or ``"month"``.
    """
    k = _keys(keys)
    if period == "week":
        label = week_end_sunday("date")
        step = F.expr("INTERVAL 1 WEEK")
        name = "week_end"
    elif period == "month":
        label = F.last_day("date")
        step = F.expr("INTERVAL 1 MONTH")
        name = "month_end"
    else:
        raise ValueError(f"unknown period {period!r}")
    means = series.groupBy(*k, label.alias(name)).agg(F.avg("value").alias("mean_value"))
    bounds = means.groupBy(*k).agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
    if period == "week":
        spine = bounds.select(*k, F.explode(F.sequence("lo", "hi", step)).alias(name))
    else:
        firsts = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), step)
        spine = bounds.select(*k, F.transform(firsts, F.last_day).alias("_ends")) \
            .select(*k, F.explode("_ends").alias(name))
    return spine.join(means, k + [name], "left")


def seasonal_difference(monthly: DataFrame, keys: Sequence[str], period: int = 12,
                        value_col: str = "mean_value", order_col: str = "month_end",
                        out_col: str = "seasonal_first_difference") -> DataFrame:
    """``value - value[period rows earlier]`` per series; NULL when either is NULL."""
    w = series_window(keys, order_col)
    return monthly.withColumn(out_col, F.col(value_col) - F.lag(value_col, period).over(w))


def chronological_split(series: DataFrame, keys: Sequence[str], order_col: str,
                        train_share: float = 0.8) -> DataFrame:
    """``part`` = 'train' for the first floor(share * n) rows of each series, else 'test'."""
    k = _keys(keys)
    w = series_window(keys, order_col)
    whole = Window.partitionBy(*k) if k else Window.partitionBy()
    n = F.count(F.lit(1)).over(whole)
    rn = F.row_number().over(w)
    return series.withColumn(
        "part", F.when(rn <= train_rows(n, train_share), "train").otherwise("test"))


def train_rows(n: Column, train_share: float = 0.8) -> Column:
    """floor(share * n) in exact integer arithmetic (0.8 is not exact in binary)."""
    share = Fraction(train_share).limit_denominator(1_000_000)
    scaled = n.cast("bigint") * F.lit(share.numerator)
    return ((scaled - F.pmod(scaled, F.lit(share.denominator))) / F.lit(share.denominator)) \
        .cast("bigint")
