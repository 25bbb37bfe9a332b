"""Profiling and maintenance jobs against their expected-result SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import profiles
from tests.oracle import assert_matches_sql


def test_approx_distinct_within_bounds(spark, mid_dir):
    exact = {r["column_name"]: r["distinct_values"]
             for r in profiles.column_profile(spark, mid_dir).collect()}
    for r in profiles.approx_distinct_counts(spark, mid_dir).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= max(0.05 * e, 2), (r, e)


def _moved(spark, raw, day):
    """The first five records again, revised for the test to a later version on another day."""
    return raw.dropDuplicates(["id"]).orderBy("id").limit(5).withColumns({
        "date": F.lit(f"{day} 10:00:00 AM"), "updated_on": F.lit(f"{day[:6]}2031 10:00:00 AM")})


def test_a_line_break_after_a_value_is_not_part_of_it(spark):
    from blotter.functions.parsing import parse_report_time, whole_double, whole_int
    # invented values for the test, each closed by a line break
    row = spark.createDataFrame([("01/05/2020 01:30:00 PM\n", "118\n", "1.5\n")], "t string, i string, d string")
    assert tuple(row.select(parse_report_time("t"), whole_int("i"), whole_double("d")).first()) == (None, None, None)
