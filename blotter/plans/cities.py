"""City jobs: cleaning both exports, counting incidents per day, merging cities.

City A (``crime_reports``) has 12-hour incident times and exact offence
names; city B (``arrests``) has date-only arrest dates and offence names that
are upper-cased before matching.  The staged variants (``parse_*``) drop
every row left with a NULL after parsing, the one-pass variants keep rows whose
date fails to parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import day_of_week, with_calendar_features
from blotter.operators import cleaning, series
from blotter.plans.shared import shared
from blotter.session import job_output_dir
from blotter.sources import publish_single_csv, read_table, write_csv_folder

# Category series of each city: label -> offence text condition.
REPORT_CATEGORIES = {"type1": ("equals", "BATTERY"), "type2": ("equals", "THEFT")}
ARREST_CATEGORIES = {"type1": ("contains", "ASSAULT"), "type2": ("contains", "LARCENY")}
LABELS = ["all", "type1", "type2"]


def _predicates(type_col: str, categories: dict) -> dict:
    preds = {"all": F.lit(True)}
    for label, (mode, pattern) in categories.items():
        col = F.col(type_col)
        preds[label] = (col == pattern) if mode == "equals" else (F.instr(col, pattern) > 0)
    return preds


def _out(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None) -> str:
    return out_dir or job_output_dir(spark, tables_dir, job)


# ---------------------------------------------------------------- builders

def build_clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "crime_reports")
    return cleaning.clean_incidents(raw, cleaning.REPORTS)


def build_clean_arrests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "arrests")
    return cleaning.clean_incidents(raw, cleaning.ARRESTS).drop("ts")


def build_report_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build():
        cleaned = build_clean_reports(spark, tables_dir)
        return series.labelled_counts(cleaned, _predicates("type", REPORT_CATEGORIES))
    return shared(spark, tables_dir, "report_daily_series", ["crime_reports"], build)


def build_arrest_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build():
        cleaned = build_clean_arrests(spark, tables_dir)
        return series.labelled_counts(cleaned, _predicates("type", ARREST_CATEGORIES))
    return shared(spark, tables_dir, "arrest_daily_series", ["arrests"], build)


def build_parse_reports_droplist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_by_droplist(read_table(spark, tables_dir, "crime_reports"))


def build_parse_arrests_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_by_position(read_table(spark, tables_dir, "arrests"))


def build_merge_city_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = build_clean_reports(spark, tables_dir)
    arrests = cleaning.clean_incidents(read_table(spark, tables_dir, "arrests"), cleaning.ARRESTS)
    return cleaning.merge_sources({"crime_reports": reports, "arrests": arrests})


def build_merged_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared(spark, tables_dir, "merged_daily_counts", ["crime_reports", "arrests"],
                  lambda: series.daily_counts(build_merge_city_incidents(spark, tables_dir)))


def build_daily_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = build_merged_daily_counts(spark, tables_dir)
    return with_calendar_features(daily.select("date", F.col("value").alias("crime_count")))


# -------------------------------------------------------------------- jobs

def _publish_incidents(df: DataFrame, path: str, single_file: bool) -> None:
    """Incident-level output: one CSV file, or a parallel folder of parts at scale.

    A single file is written by one task; for exports of many terabytes pass
    ``single_file=False`` so every task writes its own part.
    """
    if single_file:
        publish_single_csv(df, path)
    else:
        write_csv_folder(df, path)


def clean_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  single_file: bool = True) -> DataFrame:
    """City A cleaning: ``id, ts, date, type, description``; one CSV file."""
    out = _out(spark, tables_dir, "clean_reports", out_dir)
    df = build_clean_reports(spark, tables_dir)
    _publish_incidents(df, f"{out}/incidents.csv", single_file)
    return df


def clean_arrests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  single_file: bool = True) -> DataFrame:
    """City B cleaning: ``id, date, type (upper-cased), description``; one CSV file."""
    out = _out(spark, tables_dir, "clean_arrests", out_dir)
    df = build_clean_arrests(spark, tables_dir)
    _publish_incidents(df, f"{out}/incidents.csv", single_file)
    return df


def _publish_labelled(df: DataFrame, out: str) -> None:
    """One date-sorted file per label."""
    for label in LABELS:
        publish_single_csv(df.where(F.col("label") == label).select("date", "value"),
                           f"{out}/{label}.csv", order_by="date")


def report_daily_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        single_file: bool = True) -> DataFrame:
    """City A daily counts: all incidents, battery (type1) and theft (type2).

    Publishes the cleaned incidents and each series as its own date-sorted file.
    """
    out = _out(spark, tables_dir, "report_daily_series", out_dir)
    _publish_incidents(build_clean_reports(spark, tables_dir), f"{out}/incidents.csv", single_file)
    df = build_report_daily_series(spark, tables_dir)
    _publish_labelled(df, out)
    return df


def arrest_daily_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        single_file: bool = True) -> DataFrame:
    """City B daily counts: all arrests, assault (type1) and larceny (type2)."""
    out = _out(spark, tables_dir, "arrest_daily_series", out_dir)
    _publish_incidents(build_clean_arrests(spark, tables_dir), f"{out}/incidents.csv", single_file)
    df = build_arrest_daily_series(spark, tables_dir)
    _publish_labelled(df, out)
    return df


def parse_reports_droplist(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           single_file: bool = True) -> DataFrame:
    """Staged city A cleaning: keep date, primary_type, description, year; drop NULL rows."""
    out = _out(spark, tables_dir, "parse_reports_droplist", out_dir)
    df = build_parse_reports_droplist(spark, tables_dir)
    _publish_incidents(df, f"{out}/parsed.csv", single_file)
    return df


def parse_arrests_positional(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             single_file: bool = True) -> DataFrame:
    """Staged city B cleaning by column position: ``id, date, type_id, type_desc``."""
    out = _out(spark, tables_dir, "parse_arrests_positional", out_dir)
    df = build_parse_arrests_positional(spark, tables_dir)
    _publish_incidents(df, f"{out}/parsed.csv", single_file)
    return df


def parsed_report_daily_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals, battery and theft counts from the staged city A table."""
    out = _out(spark, tables_dir, "parsed_report_daily_series", out_dir)
    df = shared(spark, tables_dir, "parsed_report_daily_series", ["crime_reports"], lambda: series.labelled_counts(
        build_parse_reports_droplist(spark, tables_dir), _predicates("primary_type", REPORT_CATEGORIES)))
    _publish_labelled(df, out)
    return df


def parsed_arrest_daily_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals and case-sensitive assault / larceny counts on exported text."""
    out = _out(spark, tables_dir, "parsed_arrest_daily_series", out_dir)
    df = shared(spark, tables_dir, "parsed_arrest_daily_series", ["arrests"], lambda: series.labelled_counts(
        build_parse_arrests_positional(spark, tables_dir), _predicates("type_desc", ARREST_CATEGORIES)))
    _publish_labelled(df, out)
    return df


def merge_city_incidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both cities' cleaned incidents stacked with a ``source`` column (a CSV folder)."""
    out = _out(spark, tables_dir, "merge_city_incidents", out_dir)
    df = build_merge_city_incidents(spark, tables_dir)
    write_csv_folder(df, f"{out}/incidents")
    return df


def merged_daily_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily incident totals over both cities, undated rows left out; one CSV file."""
    out = _out(spark, tables_dir, "merged_daily_counts", out_dir)
    df = build_merged_daily_counts(spark, tables_dir)
    publish_single_csv(df, f"{out}/daily_counts.csv", order_by="date")
    return df


def daily_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals over both cities plus day, month, year, day_of_week, is_weekend."""
    out = _out(spark, tables_dir, "daily_feature_table", out_dir)
    df = build_daily_feature_table(spark, tables_dir)
    publish_single_csv(df, f"{out}/features.csv", order_by="date")
    return df


def rule_category_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts for every configured category rule, one pass over both cities."""
    reports = build_clean_reports(spark, tables_dir).select(
        F.lit("crime_reports").alias("source"), "date", "type")
    arrests = build_clean_arrests(spark, tables_dir).select(
        F.lit("arrests").alias("source"), "date", "type")
    rules = read_table(spark, tables_dir, "category_rules")
    return series.rule_counts(reports.unionByName(arrests), rules)


def lag_features(daily: DataFrame) -> DataFrame:
    """Lag and rolling-mean features of ``date, count``; offsets count rows and the first 30 rows drop out.

    The daily table holds one row per day (bounded by the calendar, not by the
    data volume), so its date-ordered window runs in a single task.  Other columns
    are kept at the end.
    """
    feats = daily.withColumns({
        "day_of_week": day_of_week("date"),
        "month": F.month("date"),
        "week_of_year": F.weekofyear("date"),
    })
    feats = series.lag_columns(feats, (), (1, 7, 30), value_col="count")
    feats = series.rolling_means(feats, (), (7, 30), value_col="count")
    w = series.series_window(())
    feats = feats.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 30)
    return feats.select(
        "date", "count", "day_of_week", "month", "week_of_year",
        *[F.col(f"lag{k}").cast("double").alias(f"lag{k}") for k in (1, 7, 30)],
        "rolling7", "rolling30", *[name for name in daily.columns if name not in ("date", "count")])


def lag_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag and rolling-mean features of the merged daily counts over observed days."""
    return lag_features(build_merged_daily_counts(spark, tables_dir).select("date", F.col("value").alias("count")))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days covered, first and last date, incidents and sources, from the data."""
    merged = build_merge_city_incidents(spark, tables_dir)
    # Reduce to (date, source) counts first so the distinct aggregates below
    # run over days x sources rows, not over incidents.
    per_day = series.daily_counts(merged, keys=("source",))
    return per_day.agg(
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("value").cast("bigint").alias("incidents"),
        F.count_distinct("source").alias("sources"),
    )


def recent_rolling_trend(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """The latest ``days`` rows of combined daily counts with their 7-row trailing mean."""
    table = build_daily_feature_table(spark, tables_dir).select("date", "crime_count")
    w = series.series_window(())
    with_mean = table.withColumn("rolling_7", series.rolling_mean("crime_count", 7, w))
    return with_mean.orderBy(F.col("date").desc()).limit(days)


def offence_type_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence types per city and year: incidents, share, rank and change on the year before."""
    dated = build_merge_city_incidents(spark, tables_dir).where(F.col("date").isNotNull())
    counts = dated.groupBy("source", F.year("date").alias("year"), "type").agg(F.count(F.lit(1)).alias("incidents"))
    year = Window.partitionBy("source", "year")
    before = Window.partitionBy("source", "type").orderBy("year").rangeBetween(-1, -1)
    return counts.select(
        "source", "year", "type", "incidents",
        (F.col("incidents") / F.sum("incidents").over(year)).alias("share"),
        F.rank().over(year.orderBy(F.col("incidents").desc())).alias("rank"),
        (F.col("incidents") - F.max("incidents").over(before)).alias("change"))


#: Offences that both cities record, however they word them.
SHARED_CATEGORIES = {"assault": "ASSAULT|BATTERY", "theft": "LARCENY|THEFT", "drugs": "^(NARCOTICS|DRUG)"}


def shared_category_series(spark: SparkSession, tables_dir: str,
                           rules: dict[str, str] | None = None) -> DataFrame:
    """Daily counts per shared category and city; a row counts in every category it matches."""
    texts = {"crime_reports": build_parse_reports_droplist(spark, tables_dir).select("date", F.col("primary_type").alias("type")),
             "arrests": build_parse_arrests_positional(spark, tables_dir).select("date", F.col("type_desc").alias("type"))}
    found = {label: F.regexp_like(F.col("type"), F.lit(rule)) for label, rule in (rules or SHARED_CATEGORIES).items()}
    counted = [series.labelled_counts(rows.withColumn("date", F.to_date("date")), found).select(
        F.col("label").alias("category"), F.lit(source).alias("source"), "date", "value") for source, rows in texts.items()]
    return counted[0].unionByName(counted[1])
