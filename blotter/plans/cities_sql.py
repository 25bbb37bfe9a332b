"""Expected-result SQL (DuckDB dialect) stating what the city jobs return.

Each constant computes one job's result from the raw tables registered as
views under their own names; the tests run it in DuckDB and compare it with
the Spark job.  Shared pieces are common table expressions.
"""

# Incident time text -> timestamp, only when the whole text has the
# MM/dd/yyyy hh:mm:ss AM|PM shape; impossible days give NULL.
REPORT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{{4}} "
    "(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)
# Arrest date text -> date, only for two-digit month and day and a 4-digit year.
ARREST_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)


def report_time(c: str) -> str:
    return REPORT_TIME_SQL.format(c=c)


def arrest_date(c: str) -> str:
    return ARREST_DATE_SQL.format(c=c)


CLEAN_REPORTS_CTE = f"""
clean_reports AS (
  SELECT CAST(id AS BIGINT) AS id, ts, CAST(ts AS DATE) AS date,
         primary_type AS type, description
  FROM (SELECT *, {report_time('date')} AS ts FROM crime_reports
        WHERE id IS NOT NULL AND date IS NOT NULL AND primary_type IS NOT NULL
          AND description IS NOT NULL) r
)"""

CLEAN_ARRESTS_CTE = f"""
clean_arrests AS (
  SELECT CAST(arrest_key AS BIGINT) AS id, {arrest_date('arrest_date')} AS date,
         upper(ofns_desc) AS type, pd_desc AS description
  FROM arrests
  WHERE arrest_key IS NOT NULL AND arrest_date IS NOT NULL AND ofns_desc IS NOT NULL
    AND pd_desc IS NOT NULL
)"""

REPORT_SERIES_CTE = CLEAN_REPORTS_CTE + """,
report_series AS (
  SELECT label, date, CAST(count(*) AS BIGINT) AS value FROM (
    SELECT 'all' AS label, date FROM clean_reports WHERE date IS NOT NULL
    UNION ALL SELECT 'type1', date FROM clean_reports WHERE date IS NOT NULL AND type = 'BATTERY'
    UNION ALL SELECT 'type2', date FROM clean_reports WHERE date IS NOT NULL AND type = 'THEFT'
  ) s GROUP BY label, date
)"""

ARREST_SERIES_CTE = CLEAN_ARRESTS_CTE + """,
arrest_series AS (
  SELECT label, date, CAST(count(*) AS BIGINT) AS value FROM (
    SELECT 'all' AS label, date FROM clean_arrests WHERE date IS NOT NULL
    UNION ALL SELECT 'type1', date FROM clean_arrests
      WHERE date IS NOT NULL AND strpos(type, 'ASSAULT') > 0
    UNION ALL SELECT 'type2', date FROM clean_arrests
      WHERE date IS NOT NULL AND strpos(type, 'LARCENY') > 0
  ) s GROUP BY label, date
)"""

MERGED_CTE = CLEAN_REPORTS_CTE + "," + CLEAN_ARRESTS_CTE + """,
merged AS (
  SELECT 'crime_reports' AS source, id, ts, date, type, description FROM clean_reports
  UNION ALL
  SELECT 'arrests' AS source, id, CAST(date AS TIMESTAMP) AS ts, date, type, description
  FROM clean_arrests
),
merged_daily AS (
  SELECT date, CAST(count(*) AS BIGINT) AS value FROM merged
  WHERE date IS NOT NULL GROUP BY date
),
features AS (
  SELECT date, value AS crime_count,
         CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
         CAST(year(date) AS INTEGER) AS year,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM merged_daily
)"""

PARSED_REPORTS_CTE = f"""
parsed_reports AS (
  SELECT * FROM (
    SELECT CAST({report_time('date')} AS DATE) AS date, primary_type, description,
           CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END
             AS year
    FROM crime_reports) p
  WHERE date IS NOT NULL AND primary_type IS NOT NULL AND description IS NOT NULL
    AND year IS NOT NULL
)"""

PARSED_ARRESTS_CTE = f"""
parsed_arrests AS (
  SELECT * FROM (
    SELECT CAST(arrest_key AS BIGINT) AS id, {arrest_date('arrest_date')} AS date,
           ky_cd AS type_id, ofns_desc AS type_desc
    FROM arrests) p
  WHERE id IS NOT NULL AND date IS NOT NULL AND type_id IS NOT NULL AND type_desc IS NOT NULL
)"""

CLEAN_REPORTS_SQL = f"WITH {CLEAN_REPORTS_CTE} SELECT * FROM clean_reports"

CLEAN_ARRESTS_SQL = f"WITH {CLEAN_ARRESTS_CTE} SELECT * FROM clean_arrests"

REPORT_DAILY_SERIES_SQL = f"WITH {REPORT_SERIES_CTE} SELECT * FROM report_series"

ARREST_DAILY_SERIES_SQL = f"WITH {ARREST_SERIES_CTE} SELECT * FROM arrest_series"

PARSE_REPORTS_DROPLIST_SQL = f"WITH {PARSED_REPORTS_CTE} SELECT * FROM parsed_reports"

PARSE_ARRESTS_POSITIONAL_SQL = f"WITH {PARSED_ARRESTS_CTE} SELECT * FROM parsed_arrests"

PARSED_REPORT_DAILY_SERIES_SQL = f"""WITH {PARSED_REPORTS_CTE}
SELECT label, date, CAST(count(*) AS BIGINT) AS value FROM (
  SELECT 'all' AS label, date FROM parsed_reports
  UNION ALL SELECT 'type1', date FROM parsed_reports WHERE primary_type = 'BATTERY'
  UNION ALL SELECT 'type2', date FROM parsed_reports WHERE primary_type = 'THEFT'
) s GROUP BY label, date"""

PARSED_ARREST_DAILY_SERIES_SQL = f"""WITH {PARSED_ARRESTS_CTE}
SELECT label, date, CAST(count(*) AS BIGINT) AS value FROM (
  SELECT 'all' AS label, date FROM parsed_arrests
  UNION ALL SELECT 'type1', date FROM parsed_arrests WHERE strpos(type_desc, 'ASSAULT') > 0
  UNION ALL SELECT 'type2', date FROM parsed_arrests WHERE strpos(type_desc, 'LARCENY') > 0
) s GROUP BY label, date"""

MERGE_CITY_INCIDENTS_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"

MERGED_DAILY_COUNTS_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged_daily"

DAILY_FEATURE_TABLE_SQL = f"WITH {MERGED_CTE} SELECT * FROM features"

RULE_CATEGORY_SERIES_SQL = "WITH " + CLEAN_REPORTS_CTE + "," + CLEAN_ARRESTS_CTE + """,
incidents AS (
  SELECT 'crime_reports' AS source, date, type FROM clean_reports WHERE date IS NOT NULL
  UNION ALL SELECT 'arrests', date, type FROM clean_arrests WHERE date IS NOT NULL
)
SELECT r.rule_id, i.source, r.label, i.date, CAST(count(*) AS BIGINT) AS value
FROM incidents i JOIN category_rules r ON i.source = r.source
WHERE r.mode = 'all'
   OR (r.mode = 'equals' AND (CASE WHEN r.upper_case THEN upper(i.type) ELSE i.type END) = r.pattern)
   OR (r.mode = 'contains'
       AND strpos(CASE WHEN r.upper_case THEN upper(i.type) ELSE i.type END, r.pattern) > 0)
   OR (r.mode = 'regex'
       AND regexp_matches(CASE WHEN r.upper_case THEN upper(i.type) ELSE i.type END, r.pattern))
GROUP BY r.rule_id, i.source, r.label, i.date"""

LAG_FEATURE_TABLE_SQL = f"""WITH {MERGED_CTE},
ordered AS (
  SELECT date, value AS count,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(month(date) AS INTEGER) AS month,
         CAST(weekofyear(date) AS INTEGER) AS week_of_year,
         CAST(lag(value, 1) OVER w AS DOUBLE) AS lag1,
         CAST(lag(value, 7) OVER w AS DOUBLE) AS lag7,
         CAST(lag(value, 30) OVER w AS DOUBLE) AS lag30,
         CASE WHEN count(*) OVER w7 = 7 THEN avg(value) OVER w7 END AS rolling7,
         CASE WHEN count(*) OVER w30 = 30 THEN avg(value) OVER w30 END AS rolling30,
         row_number() OVER w AS rn
  FROM merged_daily
  WINDOW w AS (ORDER BY date),
         w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT date, count, day_of_week, month, week_of_year, lag1, lag7, lag30, rolling7, rolling30
FROM ordered WHERE rn > 30"""

DASHBOARD_KPIS_SQL = f"""WITH {MERGED_CTE}
SELECT CAST(count(DISTINCT date) AS BIGINT) AS days, min(date) AS first_date,
       max(date) AS last_date, CAST(count(*) AS BIGINT) AS incidents,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM merged WHERE date IS NOT NULL"""

RECENT_ROLLING_TREND_SQL = f"""WITH {MERGED_CTE}
SELECT date, crime_count, rolling_7 FROM (
  SELECT date, crime_count,
         CASE WHEN count(*) OVER w7 = 7 THEN avg(crime_count) OVER w7 END AS rolling_7
  FROM features
  WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) t ORDER BY date DESC LIMIT 90"""

OFFENCE_TYPE_RANKING_SQL = f"""
WITH counts AS (
    SELECT source, CAST(year(date) AS INTEGER) AS year, type, count(*) AS incidents
    FROM ({MERGE_CITY_INCIDENTS_SQL.strip().rstrip(';')}) WHERE date IS NOT NULL GROUP BY ALL
)
SELECT c.source, c.year, c.type, c.incidents,
       c.incidents / sum(c.incidents) OVER (PARTITION BY c.source, c.year) AS share,
       CAST(rank() OVER (PARTITION BY c.source, c.year ORDER BY c.incidents DESC) AS INTEGER) AS rank,
       c.incidents - b.incidents AS change
FROM counts c LEFT JOIN counts b ON b.source = c.source AND b.type = c.type AND b.year = c.year - 1
"""

SHARED_CATEGORY_SERIES_SQL = f"""
WITH texts AS (
    SELECT 'crime_reports' AS source, CAST(date AS DATE) AS date, primary_type AS type
    FROM ({PARSE_REPORTS_DROPLIST_SQL.strip().rstrip(';')})
    UNION ALL
    SELECT 'arrests', CAST(date AS DATE), type_desc FROM ({PARSE_ARRESTS_POSITIONAL_SQL.strip().rstrip(';')})
), rules(category, rule) AS (VALUES ('assault', 'ASSAULT|BATTERY'), ('theft', 'LARCENY|THEFT'), ('drugs', '^(NARCOTICS|DRUG)'))
SELECT category, source, date, count(*) AS value
FROM texts JOIN rules ON regexp_matches(type, rule) GROUP BY ALL
"""
