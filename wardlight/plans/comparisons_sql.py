"""Reference SQL (DuckDB dialect) for comparisons between hospitals and between vital signs."""

from wardlight.plans.benchmark_sql import BENCHMARK_CTES
from wardlight.plans.measures_sql import MEASURE_CTES
from wardlight.plans.sqltext import pct

_STANDARDS = " UNION ALL ".join(
    f"SELECT hospital_code, '{s}' AS standard, {s}_n AS n, {s}_d AS d FROM bench" for s in ("tobacco", "pef", "care")
)

HOSPITAL_OUTLIERS_SQL = f"""
WITH {BENCHMARK_CTES},
rates AS (
  SELECT *, n / nullif(d, 0) AS rate,
    (sum(n) OVER (PARTITION BY standard)) / nullif(sum(d) OVER (PARTITION BY standard), 0) AS target
  FROM ({_STANDARDS})
),
scored AS (SELECT *, (rate - target) / nullif(sqrt(target * (1 - target) / nullif(d, 0)), 0) AS z FROM rates)
SELECT *, CASE WHEN abs(z) > 3 THEN 'alarm' WHEN abs(z) > 2 THEN 'alert' WHEN z IS NOT NULL THEN 'within' END AS status
FROM scored
"""

SEVERITY_SIGN_PATTERNS_SQL = f"""
WITH {MEASURE_CTES},
counts AS (
  SELECT pef_severity_band AS pef_sign, oxygen_band AS oxygen_sign, heart_band AS heart_sign, resp_band AS resp_sign,
    coalesce(pef_status = 'Patient too unwell', false) AS too_unwell, severity4, count(*) AS n
  FROM m4 GROUP BY ALL
),
whole AS (SELECT count(*) AS total FROM m4)
SELECT counts.*, {pct('n', 'total')} AS percent FROM counts, whole
"""
