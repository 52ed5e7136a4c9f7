"""Reference SQL (DuckDB dialect) for the follow-up queries."""

from wardlight.plans.linkage_sql import ENRICH_CTES
from wardlight.plans.sqltext import pct

_COHORT = """country_cohort AS (
  SELECT c.*, h.country FROM cohort c LEFT JOIN hospitals h USING (hospital_code)
)"""


def _units(table, columns):
    return f"""
  SELECT 'all' AS level, 'All' AS unit, {columns} FROM {table}
  UNION ALL SELECT 'country', country, {columns} FROM {table}
  UNION ALL SELECT 'hospital', hospital_code, {columns} FROM {table}"""


READMISSIONS_SQL = f"""
WITH {ENRICH_CTES}, {_COHORT},
stays AS (
  SELECT hospital_code, country,
    NOT coalesce(life_status = 'Died as inpatient', false)
      AND coalesce(discharge_day BETWEEN arrival_day AND DATE '2019-03-01', false) AS is_stay,
    EXISTS (SELECT 1 FROM cohort o WHERE o.patient_id = c.patient_id
            AND o.arrival_day <> c.arrival_day
            AND o.arrival_day BETWEEN c.discharge_day AND c.discharge_day + 30) AS back
  FROM country_cohort c
),
units AS ({_units('stays', 'is_stay, back')}
),
counts AS (
  SELECT level, unit, count(*) FILTER (WHERE is_stay) AS stays,
    count(*) FILTER (WHERE is_stay AND back) AS readmitted
  FROM units GROUP BY level, unit
)
SELECT *, {pct('readmitted', 'stays')} AS percent FROM counts
"""

_ALL = ["age", "gender", "smoking", "heart_rate", "resp_rate", "spo2", "review", "oxygen", "steroids",
        "agonist", "life_status"]
_SURVIVORS = ["discharge_date", "discharge_time", "bundle", "discharge_elements", "inhaled_steroids",
              "oral_steroids", "repeat_courses", "referred"]
_ANSWERS = "\n  UNION ALL ".join(
    f"SELECT hospital_code, country, '{q}' AS question, coalesce(CAST({q} AS VARCHAR), '') AS answer, "
    + ("true" if q in _ALL else "NOT coalesce(life_status = 'Died as inpatient', false)")
    + " AS asked FROM country_cohort"
    for q in _ALL + _SURVIVORS
)

ANSWER_COMPLETENESS_SQL = f"""
WITH {ENRICH_CTES}, {_COHORT},
answers AS (
  {_ANSWERS}
),
units AS ({_units('answers', 'question, answer, asked')}
),
counts AS (
  SELECT level, unit, question, count(*) FILTER (WHERE asked) AS eligible,
    count(*) FILTER (WHERE asked AND answer NOT IN ('', 'Not recorded', 'Not known')) AS answered,
    count(*) FILTER (WHERE asked AND answer IN ('Not recorded', 'Not known')) AS not_recorded,
    count(*) FILTER (WHERE asked AND answer = '') AS missing
  FROM units GROUP BY level, unit, question
)
SELECT *, {pct('answered', 'eligible')} AS percent FROM counts
"""
