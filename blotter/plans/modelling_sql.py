"""Expected-result SQL (DuckDB dialect) for the model jobs whose output SQL can state."""

from blotter.plans.cities_sql import MERGED_CTE

SEEDED_RANDOM_SPLIT_SQL = f"""WITH {MERGED_CTE}
SELECT date, crime_count,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(date AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS part
FROM features"""

VALIDATE_FEATURE_COLUMNS_SQL = """
SELECT name, role, present FROM (VALUES
  ('day', 'feature', true), ('month', 'feature', true), ('year', 'feature', true),
  ('day_of_week', 'feature', true), ('is_weekend', 'feature', true),
  ('crime_count', 'label', true)) t(name, role, present)"""

RESOLVE_COUNT_COLUMN_SQL = f"""WITH {MERGED_CTE}
SELECT date, CAST(coalesce(crime_count, 0) AS BIGINT) AS target FROM features"""

STANDARDIZED_FEATURES_SQL = f"""WITH {MERGED_CTE}
SELECT date, {", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
    f"ELSE 0.0 END AS z_{c}" for c in ["day", "month", "year", "day_of_week", "is_weekend"])}
FROM features"""
