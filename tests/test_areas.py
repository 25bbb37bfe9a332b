"""Near repeats and the model of all community areas."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from blotter.functions.parsing import parse_report_time
from blotter.operators.repeats import near_repeats
from blotter.plans import areas, areas_sql
from tests.oracle import assert_matches_sql


def test_near_repeats_match_sql(spark, mid_dir):
    assert_matches_sql(areas.near_repeat_incidents(spark, mid_dir), areas_sql.NEAR_REPEAT_INCIDENTS_SQL, mid_dir)


@pytest.mark.parametrize("shift", [0, -2500, 2 ** 63 - 5001])
def test_near_repeats_equal_all_pairs(spark, shift):
    # made-up incidents, crowded enough for ties, edges of the reach and repeated spots
    draw = random.Random(5)
    start = dt.date(1969, 12, 1)
    rows = [(n, start + dt.timedelta(draw.randrange(60)), draw.choice("ab"), draw.randrange(0, 5001, 500) + shift,
             draw.randrange(0, 5001, 500)) for n in range(300)]
    expected = set()
    for n, date, kind, x, y in rows:
        before = [((date - d).days, (x - a) ** 2 + (y - b) ** 2) for _, d, k, a, b in rows
                  if k == kind and 1 <= (date - d).days <= 14 and (x - a) ** 2 + (y - b) ** 2 <= 1000 ** 2]
        if before:
            expected.add((n, date, kind, len(before), min(before)[0], min(d for _, d in before) ** 0.5))
    found = near_repeats(spark.createDataFrame(rows, "id bigint, date date, type string, x bigint, y bigint")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("days", [0, 5, 31, 40])
def test_too_few_days_have_no_unique_fit(spark, days):
    rows = [("1", dt.date(2020, 1, 1) + dt.timedelta(n)) for n in range(days)]
    features = areas.area_features(areas.area_panel(spark.createDataFrame(rows, "community_area string, date date")))
    assert features.count() == max(days - 30, 0)
    assert not areas.independent(features.where("part = 'train'"), areas.AREA_FEATURES)


def test_near_repeats_shuffle_incidents_once(spark, capsys):
    near_repeats(spark.createDataFrame([], "id bigint, date date, type string, x bigint, y bigint")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
