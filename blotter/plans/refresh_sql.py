"""Expected-result SQL (DuckDB dialect) for the refresh run and the published files."""

from blotter.plans.cities_sql import DAILY_FEATURE_TABLE_SQL
from blotter.plans.panel_sql import PANEL_CTE

INCIDENT_REFRESH_RUN_SQL = DAILY_FEATURE_TABLE_SQL

PUBLISH_SERIES_CSV_SQL = f"""WITH {PANEL_CTE}
SELECT scope AS source, label,
       CAST(row_number() OVER (PARTITION BY scope, label ORDER BY date) AS BIGINT) AS line_number,
       date, value
FROM panel WHERE scope IN ('crime_reports', 'arrests')"""
