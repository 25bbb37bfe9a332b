"""Record tables under revision: small writes, late versions, replayed change logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.operators import revisions
from blotter.operators.cleaning import latest_versions
from blotter.sources.clustered import read_keys, write_clustered


def _rows(df):
    return sorted(map(str, df.collect()))


def _batches(spark, tables):
    """The base export and three batches of revisions; later versions of a record may come first."""
    base = spark.read.parquet(f"{tables}/crime_reports.parquet")
    updates = spark.read.parquet(f"{tables}/crime_report_updates.parquet").select(*base.columns)
    return base, [updates.where(F.pmod(F.xxhash64("id", "updated_on"), F.lit(3)) == n) for n in range(3)]


def test_a_batch_writes_in_proportion_to_itself(spark, mid_dir, tmp_path):
    base, batches = _batches(spark, mid_dir)
    table = str(tmp_path / "records")
    revisions.create(base, table)
    few = batches[0].distinct().limit(100)
    assert revisions.add(few, table, "few")
    assert spark.read.parquet(f"{table}/added-few/rows").count() == 100
    assert not revisions.compact(spark, table)
    assert _rows(revisions.current(spark, table)) == _rows(latest_versions(base.unionByName(few)))


def test_folding_parts_changes_no_record(spark, small_dir, tmp_path):
    base, batches = _batches(spark, small_dir)
    table = str(tmp_path / "records")
    revisions.create(base, table)
    for number, batch in enumerate(batches):
        revisions.add(batch, table, f"b{number}")
    expected = base
    for batch in batches:
        expected = expected.unionByName(batch)
    before, all_versions = revisions.current(spark, table), _rows(expected.distinct())
    assert revisions.compact(spark, table, share=0.0)
    assert _rows(revisions.current(spark, table)) == _rows(before) == _rows(latest_versions(expected))
    assert _rows(revisions.versions(spark, table)) == all_versions
    assert {os.path.basename(path) for path in revisions.unneeded(spark, table)} >= {"added-b0", "added-b1", "added-b2"}
    # the table as it was after fewer batches can still be read
    assert _rows(revisions.current(spark, table, {revisions.BASE, "b1"})) == _rows(latest_versions(base.unionByName(batches[1])))


def test_only_files_that_can_hold_a_key_are_read(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 400).cast("int")).alias("day"))
    folder = str(tmp_path / "by-day")
    write_clustered(rows, folder, "day", then="id", files=40)
    wanted = rows.where("id IN (3, 5)").select("day")
    found = read_keys(spark, folder, wanted, "day")
    assert len(found.inputFiles()) <= 3 and found.count() == 100
    assert read_keys(spark, folder, wanted.where("day IS NULL"), "day").count() == 0
    hot = rows.withColumn("day", F.lit("2020-02-02").cast("date"))
    write_clustered(hot, str(tmp_path / "one-day"), "day", then="id", files=8)
    assert read_keys(spark, str(tmp_path / "one-day"), hot, "day").count() == 20_000


def test_the_change_log_passes_over_copies_and_rows_without_a_revision(spark):
    # Invented records for the test.
    early, late = "01/02/2020 01:00:00 AM", "01/02/2020 01:00:00 PM"
    rows = [(1, late, "b", None), (1, early, "a", None), (1, early, "a", None), (1, late, "b", None),  # each version twice
            (2, None, "a", "x"), (2, "soon", None, "x"), (2, early, None, "y"),  # no time, no readable time
            (3, early, "a", "x"), (3, early, "b", "x"),  # two rows of one time
            (None, early, "a", "x"), (None, late, "b", "x"), (4, None, None, None)]
    found = revisions.changes(spark.createDataFrame(rows, "id bigint, updated_on string, type string, place string"))
    assert {tuple(row) for row in found.collect()} == {
        (1, late, early, "type", "a", "b"), (2, "soon", None, "type", "a", None), (2, early, "soon", "place", "x", "y")}
    assert found.count() == 3
    assert revisions.changes(spark.createDataFrame([], "id bigint, updated_on string, type string")).count() == 0
