"""Expected-result SQL (DuckDB dialect) stating what the maintenance jobs return."""

from blotter.plans.cities_sql import arrest_date, report_time

_REPORT_COLS = ("id, case_number, date, block, iucr, primary_type, description, "
                "location_description, arrest, domestic, beat, district, ward, community_area, "
                "fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, "
                "location")


def _whole_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END AS {c}"


def _whole_double(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END AS {c}")


def _strict_bool(c: str) -> str:
    return f"CASE WHEN {c} = 'true' THEN true WHEN {c} = 'false' THEN false END AS {c}"


INGEST_REPORTS_TYPED_SQL = f"""
SELECT id, case_number, {report_time('date')} AS date, block, iucr, primary_type, description,
       location_description, {_strict_bool('arrest')}, {_strict_bool('domestic')},
       {_whole_int('beat')}, {_whole_int('district')}, {_whole_int('ward')},
       {_whole_int('community_area')}, fbi_code, {_whole_int('x_coordinate')},
       {_whole_int('y_coordinate')}, {_whole_int('year')}, {report_time('updated_on')} AS updated_on,
       {_whole_double('latitude')}, {_whole_double('longitude')}, location
FROM crime_reports"""

INGEST_ARRESTS_TYPED_SQL = f"""
SELECT arrest_key, {arrest_date('arrest_date')} AS arrest_date, {_whole_int('pd_cd')}, pd_desc,
       {_whole_int('ky_cd')}, ofns_desc, law_code, law_cat_cd, arrest_boro,
       {_whole_int('arrest_precinct')}, {_whole_int('jurisdiction_code')}, age_group, perp_sex,
       perp_race, {_whole_int('x_coord_cd')}, {_whole_int('y_coord_cd')},
       {_whole_double('latitude')}, {_whole_double('longitude')}
FROM arrests"""

DEDUPE_REPORTS_SQL = "SELECT DISTINCT * FROM crime_reports"

CURRENT_RECORDS_CTE = f"""
all_versions AS (
  SELECT *, {report_time('updated_on')} AS version_ts FROM (
    SELECT * FROM crime_reports UNION ALL SELECT * FROM crime_report_updates) u
),
current_records AS (
  SELECT {_REPORT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY (version_ts IS NOT NULL) DESC,
                                 version_ts DESC, updated_on DESC) AS rn
    FROM all_versions) r
  WHERE rn = 1
)"""

UPSERT_REPORT_UPDATES_SQL = f"WITH {CURRENT_RECORDS_CTE} SELECT * FROM current_records"

INCREMENTAL_DAILY_REFRESH_SQL = f"""WITH {CURRENT_RECORDS_CTE},
dated AS (
  SELECT CAST({report_time('date')} AS DATE) AS date, primary_type FROM current_records
)
SELECT label, date, CAST(count(*) AS BIGINT) AS value FROM (
  SELECT 'all' AS label, date FROM dated WHERE date IS NOT NULL
  UNION ALL SELECT 'type1', date FROM dated WHERE date IS NOT NULL AND primary_type = 'BATTERY'
  UNION ALL SELECT 'type2', date FROM dated WHERE date IS NOT NULL AND primary_type = 'THEFT'
) s GROUP BY label, date"""

QUARANTINE_INVALID_ROWS_SQL = f"""WITH
rep AS (
  SELECT *, CASE WHEN id IS NULL OR date IS NULL OR primary_type IS NULL OR description IS NULL
                   THEN 'missing_field'
                 WHEN {report_time('date')} IS NULL THEN 'bad_date' END AS reason
  FROM crime_reports
),
arr AS (
  SELECT *, CASE WHEN arrest_key IS NULL OR arrest_date IS NULL OR ofns_desc IS NULL
                      OR pd_desc IS NULL THEN 'missing_field'
                 WHEN {arrest_date('arrest_date')} IS NULL THEN 'bad_date' END AS reason
  FROM arrests
),
rep_groups AS (
  SELECT id, date, count(*) AS k FROM rep WHERE reason IS NULL GROUP BY {_REPORT_COLS}
),
arr_groups AS (
  SELECT arrest_key, arrest_date, count(*) AS k FROM arr WHERE reason IS NULL
  GROUP BY arrest_key, arrest_date, pd_cd, pd_desc, ky_cd, ofns_desc, law_code, law_cat_cd,
           arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race,
           x_coord_cd, y_coord_cd, latitude, longitude
)
SELECT 'crime_reports' AS source, CAST(id AS BIGINT) AS id, date AS raw_date, reason
FROM rep WHERE reason IS NOT NULL
UNION ALL
SELECT 'arrests', CAST(arrest_key AS BIGINT), arrest_date, reason FROM arr WHERE reason IS NOT NULL
UNION ALL
SELECT 'crime_reports', CAST(id AS BIGINT), date, 'repeat'
FROM rep_groups, range(CAST(k - 1 AS BIGINT)) WHERE k > 1
UNION ALL
SELECT 'arrests', CAST(arrest_key AS BIGINT), arrest_date, 'repeat'
FROM arr_groups, range(CAST(k - 1 AS BIGINT)) WHERE k > 1"""

_VERSIONS_CTE = f"""versions AS (
  SELECT * FROM crime_reports UNION SELECT * FROM crime_report_updates
)"""
_VERSION_ORDER = f"PARTITION BY id ORDER BY {report_time('updated_on')} NULLS FIRST, updated_on"

RECORD_CHANGE_LOG_SQL = f"""WITH {_VERSIONS_CTE},
paired AS (
  SELECT *, lag(updated_on) OVER ({_VERSION_ORDER}) AS previous_updated_on, row_number() OVER ({_VERSION_ORDER}) AS n FROM versions
),
fields AS (
  FROM paired UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (id, updated_on, previous_updated_on, n))))
),
compared AS (
  SELECT *, lag(new_value) OVER (PARTITION BY id, column_name ORDER BY n) AS old_value FROM fields
)
SELECT id, updated_on, previous_updated_on, column_name, old_value, new_value
FROM compared WHERE n > 1 AND old_value IS DISTINCT FROM new_value"""

DAILY_COUNT_LEDGER_SQL = f"""WITH {_VERSIONS_CTE},
labels AS (SELECT unnest(['all', 'type1', 'type2']) AS label, unnest([NULL, 'BATTERY', 'THEFT']) AS offence),
placed AS (
  SELECT id, updated_on, CAST({report_time('updated_on')} AS DATE) AS published, label,
         CASE WHEN offence IS NULL OR offence = primary_type THEN CAST({report_time('date')} AS DATE) END AS today
  FROM versions, labels
),
paired AS (
  SELECT *, lag(today) OVER ({_VERSION_ORDER.replace('BY id', 'BY id, label', 1)}) AS before FROM placed
),
moves AS (
  SELECT published, label, today AS date, 1 AS added, 0 AS removed FROM paired WHERE today IS DISTINCT FROM before
  UNION ALL SELECT published, label, before, 0, 1 FROM paired WHERE today IS DISTINCT FROM before
)
SELECT published, label, date, CAST(sum(added) AS BIGINT) AS added, CAST(sum(removed) AS BIGINT) AS removed
FROM moves WHERE date IS NOT NULL GROUP BY published, label, date"""
