"""Expected-result SQL (DuckDB dialect) for the streaming jobs' final tables."""

from blotter.plans.cities_sql import report_time
from blotter.plans.maintenance_sql import DEDUPE_REPORTS_SQL, UPSERT_REPORT_UPDATES_SQL

STREAMING_REPORT_INGEST_SQL = DEDUPE_REPORTS_SQL

STREAMING_UPDATE_MERGE_SQL = UPSERT_REPORT_UPDATES_SQL

STREAMING_DAILY_COUNTS_SQL = f"""
SELECT date, CAST(count(*) AS BIGINT) AS value FROM (
  SELECT CAST({report_time('date')} AS DATE) AS date
  FROM (SELECT DISTINCT id, updated_on, date FROM crime_reports) v
) d WHERE date IS NOT NULL GROUP BY date"""
