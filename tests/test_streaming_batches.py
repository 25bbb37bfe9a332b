"""Streaming jobs over several batches, a restart, repeats and late rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.plans import maintenance_sql
from blotter.streaming import jobs as streaming
from blotter.streaming import jobs_sql as streaming_sql
from tests.oracle import assert_matches_sql


def _split_export(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write the export as ``parts`` files in reverse row order: late rows come first."""
    table = pq.read_table(src)
    n = table.num_rows
    reversed_rows = table.take(list(range(n - 1, -1, -1)))
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        part = reversed_rows.slice(bounds[i], bounds[i + 1] - bounds[i])
        # each part also repeats a few rows of the previous part
        if i > 0:
            prev = reversed_rows.slice(bounds[i - 1], min(5, bounds[i] - bounds[i - 1]))
            part = pa.concat_tables([part, prev])
        path = os.path.join(dst_dir, f"{name}-part{i}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _folder(scratch: str, name: str) -> str:
    path = os.path.join(scratch, name)
    os.makedirs(path, exist_ok=True)
    return path


def test_ingest_and_counts_survive_batches_and_restart(spark, small_dir, scratch):
    src = _folder(scratch, "stream-src")
    paths = _split_export(os.path.join(small_dir, "crime_reports.parquet"), src, "crime_reports", 3)
    hold = _folder(scratch, "stream-hold")
    held = os.path.join(hold, os.path.basename(paths[-1]))
    os.rename(paths[-1], held)
    out_ingest = os.path.join(scratch, "stream-ingest")
    out_counts = os.path.join(scratch, "stream-counts")
    # one export part per micro-batch, so repeats cross batch boundaries
    one_part = {"file_glob": "crime_reports-part*.parquet", "max_files_per_trigger": 1}
    streaming.streaming_report_ingest(spark, src, out_ingest, **one_part).count()
    streaming.streaming_daily_counts(spark, src, out_counts, **one_part).count()
    os.rename(held, paths[-1])
    ingested = streaming.streaming_report_ingest(spark, src, out_ingest, **one_part)
    counts = streaming.streaming_daily_counts(spark, src, out_counts, **one_part)
    assert_matches_sql(ingested, streaming_sql.STREAMING_REPORT_INGEST_SQL, small_dir)
    assert_matches_sql(counts, streaming_sql.STREAMING_DAILY_COUNTS_SQL, small_dir)


def test_update_merge_in_batches_equals_batch_upsert(spark, small_dir, scratch):
    src = _folder(scratch, "stream-updates")
    _split_export(os.path.join(small_dir, "crime_report_updates.parquet"), src,
                  "crime_report_updates", 3)
    pq.write_table(pq.read_table(os.path.join(small_dir, "crime_reports.parquet")),
                   os.path.join(src, "crime_reports.parquet"))
    out = os.path.join(scratch, "stream-merge")
    merged = streaming.streaming_update_merge(spark, src, out,
                                              file_glob="crime_report_updates-part*.parquet",
                                              max_files_per_trigger=1)
    assert_matches_sql(merged, maintenance_sql.UPSERT_REPORT_UPDATES_SQL, small_dir)
    again = streaming.streaming_update_merge(spark, src, out,
                                             file_glob="crime_report_updates-part*.parquet",
                                              max_files_per_trigger=1)
    assert again.count() == merged.count()
