"""Cleaning raw incident exports into canonical incident tables.

A *source spec* says which export columns hold the record id, the incident
time, the offence type and its detail, how the time text is written and
whether the offence text is upper-cased.  No function here knows about a
particular city: sources are configuration.

Two cleaning orders exist and both are kept because they give different rows:

* :func:`clean_incidents` projects, drops rows with a missing field, **then**
  parses; text that fails to parse leaves a NULL date and the row stays.
* :func:`parse_by_droplist` / :func:`parse_by_position` project, parse, **then**
  drop every row with a NULL, so unparseable dates disappear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions.parsing import (
    parse_arrest_date,
    parse_report_time,
    upper_text,
    whole_int,
    whole_long,
)


@dataclass(frozen=True)
class SourceSpec:
    """How one export maps onto canonical incidents."""

    name: str
    id_col: str
    date_col: str
    type_col: str
    description_col: str
    date_kind: str  # "timestamp": 12-hour date-time text; "date": date-only text
    upper_case: bool = False

    def parse_ts(self, c) -> Column:
        """Incident time as timestamp_ntz (midnight for date-only sources)."""
        if self.date_kind == "timestamp":
            return parse_report_time(c)
        return parse_arrest_date(c).cast("timestamp_ntz")

    def parse_day(self, c) -> Column:
        """Incident day as a date."""
        if self.date_kind == "timestamp":
            return F.to_date(parse_report_time(c))
        return parse_arrest_date(c)


# The two exports this project ships with.
REPORTS = SourceSpec("crime_reports", "id", "date", "primary_type", "description",
                     "timestamp", upper_case=False)
ARRESTS = SourceSpec("arrests", "arrest_key", "arrest_date", "ofns_desc", "pd_desc",
                     "date", upper_case=True)
SPECS = {REPORTS.name: REPORTS, ARRESTS.name: ARRESTS}

# Export columns the staged city A cleaning drops by name (it keeps date,
# primary_type, description and year).
REPORT_DROPLIST = [
    "id", "case_number", "block", "iucr", "location_description", "arrest", "domestic",
    "beat", "district", "ward", "community_area", "fbi_code", "x_coordinate",
    "y_coordinate", "updated_on", "latitude", "longitude", "location",
]

# Positions the staged city B cleaning reads, whatever the header says.
ARREST_POSITIONS = {"id": 0, "date": 1, "type_id": 4, "type_desc": 5}


def as_long(df: DataFrame, name: str) -> Column:
    """An id column as bigint, parsing it when the export holds text."""
    if isinstance(df.schema[name].dataType, StringType):
        return whole_long(name)
    return F.col(name).cast("bigint")


def clean_incidents(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Canonical incidents ``id, ts, date, type, description``.

    Keeps rows whose id, date text, type and description are all present
    (NULLs elsewhere never remove a row), then parses.  Repeats stay.
    """
    kept = raw.select(spec.id_col, spec.date_col, spec.type_col, spec.description_col) \
        .dropna(how="any")
    ts = spec.parse_ts(spec.date_col)
    type_col = upper_text(spec.type_col) if spec.upper_case else F.col(spec.type_col)
    return kept.select(
        as_long(raw, spec.id_col).alias("id"),
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        type_col.alias("type"),
        F.col(spec.description_col).alias("description"),
    )


def parse_by_droplist(raw: DataFrame, drop: list[str] = REPORT_DROPLIST,
                      spec: SourceSpec = REPORTS) -> DataFrame:
    """Drop the unused columns by name, parse the day and year, drop NULL rows."""
    kept = raw.drop(*drop)
    parsed = kept.withColumns({
        spec.date_col: spec.parse_day(spec.date_col),
        "year": whole_int("year"),
    })
    return parsed.select(spec.date_col, spec.type_col, spec.description_col, "year") \
        .dropna(how="any")


def parse_by_position(raw: DataFrame, positions: dict = ARREST_POSITIONS,
                      spec: SourceSpec = ARRESTS) -> DataFrame:
    """Take columns by position, parse the date, drop rows with a NULL."""
    cols = raw.columns
    id_name = cols[positions["id"]]
    out = raw.select(
        as_long(raw, id_name).alias("id"),
        spec.parse_day(F.col(cols[positions["date"]])).alias("date"),
        F.col(cols[positions["type_id"]]).cast("string").alias("type_id"),
        F.col(cols[positions["type_desc"]]).cast("string").alias("type_desc"),
    )
    return out.dropna(how="any")


def with_source(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("source"), *df.columns)


def merge_sources(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Bag union of cleaned sources with a ``source`` column; repeats stay."""
    frames = [with_source(df.select("id", "ts", "date", "type", "description"), name)
              for name, df in cleaned.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def latest_versions(df: DataFrame, id_col: str = "id", version_col: str = "updated_on") -> DataFrame:
    """One row per id: the version with the latest ``version_col`` time.

    The version text is parsed as an incident time; unparseable text ranks
    below any parsed time and, among such rows, the greater text wins.  Built
    as one hash aggregate with ``max_by`` so a hot id is reduced map-side
    instead of being sorted in one task.
    """
    cols = df.columns
    parsed = parse_report_time(version_col)
    order_key = F.struct(
        parsed.isNotNull().alias("parsed"),
        F.coalesce(parsed, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        F.coalesce(F.col(version_col), F.lit("")).alias("text"),
    )
    best = df.groupBy(id_col).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("row"))
    return best.select(*[F.col("row")[c].alias(c) for c in cols])
