"""Expected-result SQL (DuckDB dialect) stating what the panel jobs return."""

from blotter.plans.cities_sql import ARREST_SERIES_CTE, REPORT_SERIES_CTE

PANEL_CTE = REPORT_SERIES_CTE + "," + ARREST_SERIES_CTE + """,
merged_scope AS (
  SELECT r.label, r.date, CAST(r.value + a.value AS BIGINT) AS value
  FROM report_series r JOIN arrest_series a ON r.label = a.label AND r.date = a.date
),
panel AS (
  SELECT 'crime_reports' AS scope, label, date, value FROM report_series
  UNION ALL SELECT 'arrests', label, date, value FROM arrest_series
  UNION ALL SELECT 'merged', label, date, value FROM merged_scope
),
series_keys AS (SELECT DISTINCT scope, label FROM panel),
weekday_spine AS (
  SELECT scope, label, CAST(w.range AS INTEGER) AS weekday,
         ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][w.range + 1] AS weekday_name
  FROM series_keys CROSS JOIN range(7) w
),
monthly AS (
  SELECT s.scope, s.label, s.month_end, m.mean_value FROM (
    SELECT scope, label,
           last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                                INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM (SELECT scope, label, min(date) AS lo, max(date) AS hi FROM panel GROUP BY scope, label) b
  ) s LEFT JOIN (
    SELECT scope, label, last_day(date) AS month_end, avg(value) AS mean_value
    FROM panel GROUP BY scope, label, last_day(date)
  ) m ON s.scope = m.scope AND s.label = m.label AND s.month_end = m.month_end
),
seasonal AS (
  SELECT scope, label, month_end, mean_value,
         mean_value - lag(mean_value, 12) OVER (PARTITION BY scope, label ORDER BY month_end)
           AS seasonal_first_difference
  FROM monthly
)"""

MERGED_SCOPE_SERIES_SQL = f"WITH {PANEL_CTE} SELECT label, date, value FROM merged_scope"

CITY_SERIES_ALIGNMENT_SQL = f"""WITH {PANEL_CTE}
SELECT r.label, r.date, r.value AS reports_value, a.value AS arrests_value
FROM report_series r JOIN arrest_series a ON r.label = a.label AND r.date = a.date"""

DAILY_TOTALS_SQL = f"""WITH {PANEL_CTE}
SELECT label, date, CAST(sum(value) AS BIGINT) AS value FROM (
  SELECT label, date, value FROM report_series
  UNION ALL SELECT label, date, value FROM arrest_series) u
GROUP BY label, date"""

NINE_SERIES_PANEL_SQL = f"WITH {PANEL_CTE} SELECT scope, label, date, value FROM panel"

MONTH_OF_YEAR_TOTALS_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, CAST(month(date) AS INTEGER) AS month, CAST(sum(value) AS BIGINT) AS total
FROM panel GROUP BY scope, label, month(date)"""

WEEKDAY_PROFILE_SQL = f"""WITH {PANEL_CTE}
SELECT s.scope, s.label, s.weekday, s.weekday_name, m.mean_value
FROM weekday_spine s LEFT JOIN (
  SELECT scope, label, CAST(isodow(date) - 1 AS INTEGER) AS weekday, avg(value) AS mean_value
  FROM panel GROUP BY ALL
) m ON s.scope = m.scope AND s.label = m.label AND s.weekday = m.weekday"""

WEEKDAY_MONTH_PIVOT_SQL = f"""WITH {PANEL_CTE}
SELECT s.scope, s.label, s.weekday, s.weekday_name,
       {", ".join(f"m.m{k}" for k in range(1, 13))}
FROM weekday_spine s LEFT JOIN (
  SELECT scope, label, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
         {", ".join(f"avg(value) FILTER (WHERE month(date) = {k}) AS m{k}" for k in range(1, 13))}
  FROM panel GROUP BY ALL
) m ON s.scope = m.scope AND s.label = m.label AND s.weekday = m.weekday"""

WEEKLY_MEANS_SQL = f"""WITH {PANEL_CTE},
weekly AS (
  SELECT scope, label, CAST(date + to_days(CAST(7 - isodow(date) AS INTEGER)) AS DATE) AS week_end,
         value FROM panel
)
SELECT s.scope, s.label, s.week_end, m.mean_value FROM (
  SELECT scope, label,
         CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM (SELECT scope, label, min(week_end) AS lo, max(week_end) AS hi FROM weekly GROUP BY ALL) b
) s LEFT JOIN (
  SELECT scope, label, week_end, avg(value) AS mean_value FROM weekly GROUP BY ALL
) m ON s.scope = m.scope AND s.label = m.label AND s.week_end = m.week_end"""

MONTHLY_MEANS_SQL = f"WITH {PANEL_CTE} SELECT scope, label, month_end, mean_value FROM monthly"

DESCRIBE_SERIES_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, CAST(min(value) AS BIGINT) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, CAST(max(value) AS BIGINT) AS max
FROM panel GROUP BY scope, label"""

TOP_DAYS_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, rank, date, value FROM (
  SELECT scope, label, date, value,
         CAST(row_number() OVER (PARTITION BY scope, label ORDER BY value DESC, date) AS INTEGER)
           AS rank
  FROM panel) t WHERE rank <= 5"""

LATEST_DAYS_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, rank, date, value FROM (
  SELECT scope, label, date, value,
         CAST(row_number() OVER (PARTITION BY scope, label ORDER BY date DESC) AS INTEGER) AS rank
  FROM panel) t WHERE rank <= 30"""

LAG_VALUES_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, date, value,
       lag(value, 1) OVER w AS lag1, lag(value, 7) OVER w AS lag7, lag(value, 30) OVER w AS lag30
FROM panel WINDOW w AS (PARTITION BY scope, label ORDER BY date)"""

ROLLING_MEANS_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, date, value,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(value) OVER w7 END AS rolling7,
       CASE WHEN count(*) OVER w30 = 30 THEN avg(value) OVER w30 END AS rolling30
FROM panel
WINDOW w7 AS (PARTITION BY scope, label ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY scope, label ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

DAILY_COUNT_HISTOGRAM_SQL = f"""WITH {PANEL_CTE},
stats AS (SELECT scope, label, min(value) AS lo, max(value) AS hi FROM panel GROUP BY ALL),
binned AS (
  SELECT p.scope, p.label,
         CAST(CASE WHEN s.lo = s.hi THEN 15
                   ELSE least(((p.value - s.lo) * 30) // (s.hi - s.lo), 29) END AS INTEGER) AS bin
  FROM panel p JOIN stats s ON p.scope = s.scope AND p.label = s.label
),
counts AS (SELECT scope, label, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT s.scope, s.label, CAST(b.range AS INTEGER) AS bin,
       (CASE WHEN s.lo = s.hi THEN s.lo - 0.5 ELSE CAST(s.lo AS DOUBLE) END)
         + b.range * (CASE WHEN s.lo = s.hi THEN 1.0 ELSE CAST(s.hi - s.lo AS DOUBLE) END) / 30
         AS lower,
       (CASE WHEN s.lo = s.hi THEN s.lo - 0.5 ELSE CAST(s.lo AS DOUBLE) END)
         + (b.range + 1) * (CASE WHEN s.lo = s.hi THEN 1.0 ELSE CAST(s.hi - s.lo AS DOUBLE) END) / 30
         AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM stats s CROSS JOIN range(30) b
LEFT JOIN counts c ON c.scope = s.scope AND c.label = s.label AND c.bin = b.range"""

DAILY_COUNT_DENSITY_SQL = f"""WITH {PANEL_CTE},
stats AS (
  SELECT scope, label, count(value) AS n, stddev_samp(value) AS s,
         CAST(min(value) AS DOUBLE) AS mn, CAST(max(value) AS DOUBLE) AS mx
  FROM panel GROUP BY ALL HAVING count(value) >= 2 AND stddev_samp(value) > 0
),
grid AS (
  SELECT scope, label, n, s * pow(n, -0.2) AS h, mn, mx, CAST(g.range AS INTEGER) AS i,
         mn + g.range * (mx - mn) / 199 AS x
  FROM stats CROSS JOIN range(200) g
)
SELECT g.scope, g.label, g.i, g.x,
       sum(exp(-0.5 * ((g.x - p.value) / g.h) * ((g.x - p.value) / g.h))) / sqrt(2 * pi())
         / (g.n * g.h) AS density,
       sum(exp(-0.5 * ((g.x - p.value) / g.h) * ((g.x - p.value) / g.h))) / sqrt(2 * pi())
         / (g.n * g.h) * g.n * (g.mx - g.mn) / 30 AS scaled
FROM grid g JOIN panel p ON p.scope = g.scope AND p.label = g.label
GROUP BY g.scope, g.label, g.i, g.x, g.n, g.h, g.mn, g.mx"""

SEASONAL_DIFFERENCE_SQL = f"WITH {PANEL_CTE} SELECT * FROM seasonal"

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {PANEL_CTE}
SELECT scope, label, month_end, mean_value,
       CASE WHEN row_number() OVER (PARTITION BY scope, label ORDER BY month_end)
                 <= (count(*) OVER (PARTITION BY scope, label) * 4) // 5
            THEN 'train' ELSE 'test' END AS part
FROM monthly"""

AUTOCORRELATION_SQL = f"""WITH {PANEL_CTE},
kept AS (
  SELECT * FROM (
    SELECT scope, label, seasonal_first_difference AS y,
           row_number() OVER (PARTITION BY scope, label ORDER BY month_end) - 13 AS t
    FROM seasonal) k WHERE t >= 1
),
stats AS (
  SELECT scope, label, count(*) AS n, avg(y) AS m FROM kept GROUP BY ALL
  HAVING count(y) = count(*) AND count(*) >= 2 AND min(y) < max(y)
),
centred AS (
  SELECT k.scope, k.label, k.t, k.y - s.m AS c, s.n
  FROM kept k JOIN stats s ON k.scope = s.scope AND k.label = s.label
),
den AS (SELECT scope, label, sum(c * c) AS d FROM centred GROUP BY ALL),
acf AS (
  SELECT a.scope, a.label, CAST(b.t - a.t AS INTEGER) AS lag, sum(a.c * b.c) / max(d.d) AS acf,
         max(a.n) AS n
  FROM centred a JOIN centred b ON a.scope = b.scope AND a.label = b.label
    AND b.t - a.t BETWEEN 0 AND least(80, a.n - 1)
  JOIN den d ON d.scope = a.scope AND d.label = a.label
  GROUP BY a.scope, a.label, b.t - a.t
)
SELECT scope, label, lag, acf,
       CASE WHEN lag >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf
            ELSE 0 END) OVER (PARTITION BY scope, label ORDER BY lag
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf"""

SEASONAL_RANDOM_WALK_FORECAST_SQL = f"""WITH {PANEL_CTE},
numbered AS (
  SELECT scope, label, month_end, mean_value,
         row_number() OVER (PARTITION BY scope, label ORDER BY month_end) AS rn,
         (count(*) OVER (PARTITION BY scope, label) * 4) // 5 AS tr
  FROM monthly
),
anchors AS (
  SELECT scope, label, max(tr) AS tr,
         max(CASE WHEN rn = tr THEN mean_value END) AS y_t,
         max(CASE WHEN rn = tr - 12 THEN mean_value END) AS y_t12
  FROM numbered GROUP BY ALL
),
test AS (
  SELECT n.scope, n.label, n.month_end, n.mean_value AS actual, n.rn - n.tr AS h,
         CAST(ceil((n.rn - n.tr) / 12.0) AS BIGINT) AS j
  FROM numbered n WHERE n.rn > n.tr
),
joined AS (
  SELECT t.scope, t.label, t.month_end, t.actual, src.mean_value AS y_src, t.j, a.y_t, a.y_t12,
         a.tr
  FROM test t JOIN anchors a ON t.scope = a.scope AND t.label = a.label
  LEFT JOIN numbered src ON src.scope = t.scope AND src.label = t.label
    AND src.rn = a.tr + t.h - 12 * t.j
),
flagged AS (
  SELECT *, max(CASE WHEN y_src IS NULL OR y_t IS NULL OR y_t12 IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY scope, label) AS bad
  FROM joined
)
SELECT scope, label, month_end, actual, y_src + j * (y_t - y_t12) AS forecast
FROM flagged WHERE bad = 0 AND tr >= 13"""

FORECAST_ERROR_SQL = f"""WITH fc AS ({SEASONAL_RANDOM_WALK_FORECAST_SQL})
SELECT scope, label, CAST(count(*) AS BIGINT) AS n_test,
       sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse
FROM fc WHERE actual IS NOT NULL GROUP BY scope, label"""
