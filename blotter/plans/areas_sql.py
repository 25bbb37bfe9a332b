"""Expected-result SQL (DuckDB) of the jobs on where incidents happen."""

from blotter.plans.maintenance_sql import CURRENT_RECORDS_CTE, report_time

NEAR_REPEAT_INCIDENTS_SQL = f"""WITH {CURRENT_RECORDS_CTE},
placed AS (
  SELECT id, CAST({report_time('date')} AS DATE) AS date, primary_type,
         CASE WHEN regexp_full_match(x_coordinate, '[+-]?[0-9]+') THEN TRY_CAST(x_coordinate AS BIGINT) END AS x,
         CASE WHEN regexp_full_match(y_coordinate, '[+-]?[0-9]+') THEN TRY_CAST(y_coordinate AS BIGINT) END AS y
  FROM current_records
),
pairs AS (
  SELECT a.id, a.date, a.primary_type, a.date - b.date AS gap, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS apart
  FROM placed a JOIN placed b ON a.primary_type = b.primary_type AND b.date BETWEEN a.date - 14 AND a.date - 1
)
SELECT id, date, primary_type, count(*) AS forerunners, CAST(min(gap) AS INTEGER) AS days_since, min(apart) AS nearest
FROM pairs WHERE apart <= 1000 GROUP BY id, date, primary_type"""
