"""Reference SQL (DuckDB dialect) for the curves and the severity trend."""

from wardlight.plans.measures_sql import ANALYSIS_CTES


def _curve(delay: str, floor_negative: bool) -> str:
    minutes = f"greatest({delay}, 0)" if floor_negative else delay
    return f"""
WITH {ANALYSIS_CTES},
rows AS (SELECT country, CAST({minutes} AS BIGINT) AS minutes FROM analysis
         WHERE {delay} IS NOT NULL AND country IN ('England', 'Wales')),
counts AS (SELECT country, minutes, count(*) AS events FROM rows GROUP BY ALL),
risk AS (
  SELECT *, sum(events) OVER (PARTITION BY country) - sum(events) OVER (PARTITION BY country
    ORDER BY minutes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + events AS at_risk
  FROM counts
),
steps AS (
  SELECT *, 1.0 - CAST(events AS DOUBLE) / at_risk AS f,
    CASE WHEN at_risk > events THEN CAST(events AS DOUBLE) / (at_risk * (at_risk - events))
    END AS g
  FROM risk
),
running AS (
  SELECT country, minutes, CAST(at_risk AS BIGINT) AS at_risk, events,
    CASE WHEN max(CASE WHEN f <= 0 THEN 1 ELSE 0 END) OVER w = 1 THEN 0.0
         ELSE exp(sum(CASE WHEN f > 0 THEN ln(f) ELSE 0 END) OVER w) END AS survival,
    sqrt(sum(g) OVER w) AS v
  FROM steps
  WINDOW w AS (PARTITION BY country ORDER BY minutes ROWS BETWEEN UNBOUNDED PRECEDING
               AND CURRENT ROW)
)
SELECT country, minutes, at_risk, events, survival, 1.0 - survival AS proportion,
  CASE WHEN survival > 0 THEN survival * exp(-1.959964 * v) END AS lower,
  CASE WHEN survival > 0 THEN least(1.0, survival * exp(1.959964 * v)) END AS upper
FROM running
"""


PEF_TIME_CURVE_SQL = _curve("pef_min", True)
STEROIDS_TIME_CURVE_SQL = _curve("steroids_min", False)
AGONIST_TIME_CURVE_SQL = _curve("agonist_min", False)

SEVERITY_REVIEW_TREND_SQL = f"""
WITH {ANALYSIS_CTES},
counts AS (
  SELECT severity4 AS level, count(*) FILTER (WHERE reviewed = 1) AS r,
    count(*) FILTER (WHERE reviewed = 0) AS nr
  FROM analysis WHERE severity4 IS NOT NULL AND reviewed IS NOT NULL GROUP BY 1
),
l AS (
  SELECT
    max(CASE WHEN level = 'Moderate' AND r > 0 AND nr > 0 THEN ln(r / nr) END) AS l1,
    max(CASE WHEN level = 'Severe' AND r > 0 AND nr > 0 THEN ln(r / nr) END) AS l2,
    max(CASE WHEN level = 'LT' AND r > 0 AND nr > 0 THEN ln(r / nr) END) AS l3
  FROM counts
),
terms AS (
  SELECT 'intercept' AS term, (l1 + l2 + l3) / 3.0 AS estimate FROM l
  UNION ALL SELECT 'linear', (l3 - l1) / sqrt(2.0) FROM l
  UNION ALL SELECT 'quadratic', (l1 - 2 * l2 + l3) / sqrt(6.0) FROM l
)
SELECT term, estimate, exp(estimate) AS odds_ratio FROM terms
"""

_CHART = "\n  UNION ALL ".join(
    f"SELECT '{name}' AS treatment, country, greatest({delay}, 0) AS minutes, {end} AS last FROM analysis "
    f"WHERE {delay} IS NOT NULL AND country IN ('England', 'Wales')"
    for name, delay, end in [("pef", "pef_min", 2880), ("steroids", "steroids_min", 2880),
                             ("agonist", "agonist_min", 720)]
)

TREATMENT_TIME_CHART_SQL = f"""
WITH {ANALYSIS_CTES},
delays AS (
  {_CHART}
),
units AS (SELECT *, country AS unit FROM delays UNION ALL SELECT *, 'All' FROM delays),
counts AS (SELECT treatment, unit, last, CAST(minutes AS BIGINT) AS minutes, count(*) AS events
           FROM units GROUP BY ALL),
risk AS (
  SELECT *, sum(events) OVER (PARTITION BY treatment, unit ORDER BY minutes DESC) AS at_risk FROM counts
),
running AS (
  SELECT *, bool_or(at_risk = events) OVER w AS done,
    exp(sum(CASE WHEN at_risk > events THEN ln(1 - events / at_risk) END) OVER w) AS s,
    sqrt(sum(CASE WHEN at_risk > events THEN events / (at_risk * (at_risk - events)) END) OVER w) AS v
  FROM risk WINDOW w AS (PARTITION BY treatment, unit ORDER BY minutes)
)
SELECT treatment, unit, minutes, CAST(at_risk AS BIGINT) AS at_risk, events,
  CASE WHEN done THEN 100.0 ELSE 100 * (1 - s) END AS percent,
  CASE WHEN NOT done THEN 100 * (1 - least(1, s * exp(1.959964 * v))) END AS lower,
  CASE WHEN NOT done THEN 100 * (1 - s * exp(-1.959964 * v)) END AS upper
FROM running WHERE minutes <= last
"""
