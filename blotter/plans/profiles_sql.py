"""Expected-result SQL (DuckDB dialect) stating what the profiling jobs return."""

from blotter.plans.cities_sql import MERGED_CTE, PARSED_ARRESTS_CTE

PROFILE_ARREST_TYPES_SQL = f"""WITH {PARSED_ARRESTS_CTE},
typed AS (
  SELECT *, CASE WHEN regexp_full_match(type_id, '[+-]?[0-9]+') THEN TRY_CAST(type_id AS INTEGER)
            END AS type_int
  FROM parsed_arrests
)
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT type_int) + max(CASE WHEN type_int IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS distinct_types,
       CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates
FROM typed"""

FREQUENT_ARREST_TYPES_SQL = f"""WITH {PARSED_ARRESTS_CTE}
SELECT type_id, type_desc, CAST(count(*) AS BIGINT) AS count FROM parsed_arrests
GROUP BY type_id, type_desc HAVING count(*) > 1000
ORDER BY count DESC, type_id, type_desc"""

PREVIEW_REPORTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY id, updated_on) AS INTEGER) AS row_number
FROM (SELECT * FROM crime_reports ORDER BY id, updated_on LIMIT 20) t"""

_FEATURES = ["crime_count", "day", "month", "year", "day_of_week", "is_weekend"]

CORRELATION_MATRIX_SQL = f"WITH {MERGED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) "
    f"* regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0 "
    f"THEN regr_sxy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / sqrt(regr_sxx(CAST({a} AS DOUBLE), "
    f"CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))) END AS corr "
    f"FROM features"
    for a in _FEATURES for b in _FEATURES)


def _unpivot_columns(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {i} AS position, CAST(\"{c}\" AS VARCHAR) AS v FROM {table}"
        for i, c in enumerate(columns))


REPORT_COLUMNS = ["id", "case_number", "date", "block", "iucr", "primary_type", "description",
                  "location_description", "arrest", "domestic", "beat", "district", "ward",
                  "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
                  "updated_on", "latitude", "longitude", "location"]
ARREST_COLUMNS = ["arrest_key", "arrest_date", "pd_cd", "pd_desc", "ky_cd", "ofns_desc",
                  "law_code", "law_cat_cd", "arrest_boro", "arrest_precinct",
                  "jurisdiction_code", "age_group", "perp_sex", "perp_race", "x_coord_cd",
                  "y_coord_cd", "latitude", "longitude"]


def _names_values(columns: list[str]) -> str:
    return ", ".join(
        f"({i}, '{c}', '{'bigint' if i == 0 else 'string'}')" for i, c in enumerate(columns))


COLUMN_PROFILE_SQL = f"""WITH cells AS ({_unpivot_columns('crime_reports', REPORT_COLUMNS)}),
names(position, column_name, data_type) AS (VALUES {_names_values(REPORT_COLUMNS)})
SELECT n.column_name, CAST(n.position AS INTEGER) AS position, n.data_type,
       CAST(count(*) FILTER (WHERE c.v IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT c.v) AS BIGINT) AS distinct_values
FROM names n JOIN cells c ON c.position = n.position
GROUP BY n.column_name, n.position, n.data_type"""

DISTINCT_VALUE_COUNTS_SQL = f"""WITH cells AS ({_unpivot_columns('arrests', ARREST_COLUMNS)}),
names(position, column_name) AS (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(ARREST_COLUMNS))})
SELECT n.column_name,
       CAST(count(DISTINCT c.v) + max(CASE WHEN c.v IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS distinct_values
FROM names n JOIN cells c ON c.position = n.position
GROUP BY n.column_name"""

PROFILE_REPORT_EXPORT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(22 AS INTEGER) AS column_count, "
    "[" + ", ".join(f"'{c}'" for c in REPORT_COLUMNS) + "] AS column_names FROM crime_reports")
