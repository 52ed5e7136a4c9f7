"""Reference SQL (DuckDB dialect) for hospital benchmarking."""

from wardlight.plans.measures_sql import ANALYSIS_CTES, MEASURE_CTES
from wardlight.plans.sqltext import pct

_SMOKER_ALIVE = ("coalesce(smoking = 'Current smoker', false) "
                 "AND NOT coalesce(life_status = 'Died as inpatient', false)")

BENCHMARK_CTES = f"""{MEASURE_CTES},
per_hospital AS (
  SELECT hospital_code, count(*) AS cases,
    quantile_cont(stay_days, 0.5) AS median_stay,
    quantile_cont(stay_days, 0.25) AS stay_q1,
    quantile_cont(stay_days, 0.75) AS stay_q3,
    count(*) FILTER (WHERE {_SMOKER_ALIVE} AND el_tobacco = 1) AS tobacco_n,
    count(*) FILTER (WHERE {_SMOKER_ALIVE}) AS tobacco_d,
    count(*) FILTER (WHERE pef_status = '') AS pef_n,
    count(*) FILTER (WHERE coalesce(pef_status, '') <> 'Patient too unwell') AS pef_d,
    count(*) FILTER (WHERE good_practice_care = 1) AS care_n,
    count(*) FILTER (WHERE NOT coalesce(life_status = 'Died as inpatient', false)) AS care_d
  FROM m4 GROUP BY hospital_code
),
bench AS (
  SELECT p.hospital_code, h.hospital_name, h.trust_code, h.trust_name, p.*  EXCLUDE (hospital_code),
    {pct('tobacco_n', 'tobacco_d', 0)} AS tobacco_perc,
    {pct('pef_n', 'pef_d', 0)} AS pef_perc,
    {pct('care_n', 'care_d', 0)} AS care_perc
  FROM per_hospital p LEFT JOIN hospitals h ON h.hospital_code = p.hospital_code
)"""

HOSPITAL_BENCHMARK_SQL = f"""
WITH {BENCHMARK_CTES}
SELECT hospital_code, hospital_name, trust_code, trust_name, cases, median_stay,
  tobacco_n, tobacco_d, tobacco_perc, pef_n, pef_d, pef_perc, care_n, care_d, care_perc
FROM bench
"""


def _fmt1(x):
    return f"printf('%.1f', round_even({x}, 1))"


HOSPITAL_REPORT_CELLS_SQL = f"""
WITH {BENCHMARK_CTES}
SELECT hospital_code,
  '(N=' || format('{{:,}}', cases) || ')' AS cases_label,
  CASE WHEN median_stay IS NOT NULL THEN {_fmt1('median_stay')} || ' (' || {_fmt1('stay_q1')}
    || ' to ' || {_fmt1('stay_q3')} || ')' END AS stay_cell,
  CASE WHEN care_d > 0 THEN format('{{:,}}', care_n) || ' (' ||
    printf('%.1f', {pct('care_n', 'care_d', 1)}) || '%)' END AS care_cell
FROM bench
"""

HOSPITAL_SIZE_QUARTILES_SQL = f"""
WITH {ANALYSIS_CTES},
sizes AS (
  SELECT hospital_code, country, count(*) AS admissions FROM analysis
  WHERE hospital_name IS NOT NULL GROUP BY 1, 2
),
units AS (
  SELECT 'All' AS unit, admissions FROM sizes
  UNION ALL SELECT country, admissions FROM sizes
),
numbered AS (
  SELECT unit, admissions, row_number() OVER (PARTITION BY unit ORDER BY admissions) AS rn,
    count(*) OVER (PARTITION BY unit) AS n FROM units
),
picks AS (
  SELECT unit, n, admissions, rn, p FROM numbered, (VALUES (0.25), (0.5), (0.75)) t(p)
)
SELECT unit, max(n) AS hospitals,
  avg(admissions) FILTER (WHERE p = 0.25 AND (CASE WHEN n * p = floor(n * p)
      THEN rn IN (n * p, n * p + 1) ELSE rn = ceil(n * p) END)) AS q1,
  avg(admissions) FILTER (WHERE p = 0.5 AND (CASE WHEN n * p = floor(n * p)
      THEN rn IN (n * p, n * p + 1) ELSE rn = ceil(n * p) END)) AS median,
  avg(admissions) FILTER (WHERE p = 0.75 AND (CASE WHEN n * p = floor(n * p)
      THEN rn IN (n * p, n * p + 1) ELSE rn = ceil(n * p) END)) AS q3
FROM picks GROUP BY unit
"""
