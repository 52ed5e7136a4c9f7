"""Reference SQL (DuckDB dialect) for the derived measures."""

from wardlight.plans.cohort_sql import COHORT_CTES
from wardlight.plans.linkage_sql import ENRICH_CTES

_TARGETS = {
    "pef_1h": ("pef_min", 60), "pef_4h": ("pef_min", 240),
    "steroids_1h": ("steroids_min", 60), "steroids_4h": ("steroids_min", 240),
    "agonist_1h": ("agonist_min", 60), "agonist_4h": ("agonist_min", 240),
    "review_24h": ("review_min", 1440),
}
_TARGET_COLS = ",\n    ".join(
    f"CASE WHEN {col} > -1440 THEN {col} <= {limit} END AS {name}"
    for name, (col, limit) in _TARGETS.items()
)
_SMOKER = "coalesce(smoking = 'Current smoker', false)"
_SURVIVED = "NOT coalesce(life_status = 'Died as inpatient', false)"


def measure_ctes(source: str) -> str:
    """CTEs ``m1``..``m3`` adding every derived measure to relation ``source``."""
    return f"""
m1 AS (
  SELECT *,
    {_TARGET_COLS},
    CAST(100.0 AS DOUBLE) * pef / CAST(nullif(coalesce(best_pef, predicted_pef), 0) AS DOUBLE)
      AS pef_percent,
    (best_pef IS NOT NULL OR predicted_pef IS NOT NULL) AS baseline_recorded,
    CASE WHEN best_pef IS NOT NULL THEN 'Best recorded'
         WHEN predicted_pef_status = '' THEN 'Recorded' ELSE predicted_pef_status END
      AS predicted_status,
    CASE WHEN resp_rate <= 9 THEN 'Low' WHEN resp_rate BETWEEN 10 AND 24 THEN 'Normal'
         WHEN resp_rate >= 25 THEN 'High' END AS resp_band,
    CASE WHEN heart_rate <= 29 THEN 'Low' WHEN heart_rate BETWEEN 30 AND 109 THEN 'Normal'
         WHEN heart_rate >= 110 THEN 'High' END AS heart_band,
    CASE WHEN spo2 < 92 THEN 'Low' WHEN spo2 BETWEEN 92 AND 100 THEN 'Normal' END
      AS oxygen_band,
    CASE WHEN {_SURVIVED} THEN CAST(
      el_inhaler = 1 AND el_medication = 1 AND el_adherence = 1 AND el_action_plan = 1
      AND (el_community = 1 OR el_specialist = 1)
      AND (CASE WHEN {_SMOKER} THEN el_tobacco = 1 ELSE true END) AS INTEGER) END
      AS good_practice_care,
    CASE WHEN pef_status = '' THEN 1 ELSE 0 END AS pef_taken,
    CASE WHEN pef_status = '' THEN 1 WHEN pef_status = 'Patient too unwell' THEN NULL
         ELSE 0 END AS pef_taken_model,
    CASE WHEN review = 'Yes' THEN 1 WHEN review = 'No' THEN 0 END AS reviewed,
    CASE WHEN life_status = 'Died as inpatient' THEN 1 WHEN life_status = 'Alive' THEN 0 END
      AS died,
    CASE WHEN bundle = 'Yes' THEN 1 WHEN bundle IN ('No', 'Self discharge') THEN 0 END
      AS bundle_given,
    CASE WHEN {_SMOKER} AND {_SURVIVED} THEN el_tobacco END AS tobacco_addressed,
    CASE WHEN oxygen IS NULL OR oxygen = '' THEN NULL
         WHEN contains(oxygen, 'Prescribed') AND contains(oxygen, 'Administered') THEN 1
         ELSE 0 END AS oxygen_given,
    dayname(arrival_day) AS arrival_weekday,
    CAST(arrival_clock // 120 AS INTEGER) AS arrival_slot,
    dayname(discharge_day) AS discharge_weekday,
    (SELECT quantile_cont(stay_days, 0.5) FROM {source}) AS median_stay,
    CAST(age AS DOUBLE) - (SELECT avg(age) FROM {source}) AS age_centred
  FROM {source}
),
m2 AS (
  SELECT *,
    CASE WHEN pef_percent <= 74.99999 THEN '<75' WHEN pef_percent > 74.99999 THEN '>=75' END
      AS pef_band,
    CASE WHEN pef_percent < 33 THEN 'LT' WHEN pef_percent >= 33 AND pef_percent <= 50
         THEN 'Severe' WHEN pef_percent > 50 THEN 'Moderate' END AS pef_severity_band,
    CASE WHEN stay_days IS NOT NULL THEN stay_days > median_stay END AS long_stay
  FROM m1
),
m3 AS (
  SELECT *,
    CASE WHEN pef_severity_band = 'LT' OR oxygen_band = 'Low' THEN 'LT'
         WHEN pef_severity_band = 'Severe' OR resp_band IN ('Low', 'High')
              OR heart_band IN ('Low', 'High') THEN 'Severe'
         WHEN resp_band = 'Normal' AND heart_band = 'Normal' THEN 'Moderate' END AS severity1,
    CASE WHEN oxygen_band = 'Low' THEN 'LT'
         WHEN resp_band IN ('Low', 'High') OR heart_band IN ('Low', 'High') THEN 'Severe'
         WHEN resp_band = 'Normal' AND heart_band = 'Normal' THEN 'Moderate' END AS severity3
  FROM m2
),
m4 AS (
  SELECT *,
    CASE WHEN severity1 = 'Moderate' AND (pef_severity_band IS NULL OR oxygen_band IS NULL)
         THEN NULL ELSE severity1 END AS severity2,
    CASE WHEN severity1 = 'Moderate' AND coalesce(pef_status = 'Patient too unwell', false)
         THEN 'Severe' ELSE severity1 END AS severity4
  FROM m3
)"""


MEASURE_CTES = f"{COHORT_CTES},\n{measure_ctes('cohort')}"
ANALYSIS_CTES = f"{ENRICH_CTES},\n{measure_ctes('enriched')},\nanalysis AS (SELECT * FROM m4)"

CARE_TARGETS_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, pef_1h, pef_4h, steroids_1h, steroids_4h, agonist_1h, agonist_4h, review_24h
FROM m4
"""

PEF_BASELINE_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, pef_percent, pef_band, baseline_recorded, predicted_status FROM m4
"""

SEVERITY_CLASSES_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, severity1, severity2, severity3, severity4 FROM m4
"""

GOOD_PRACTICE_CARE_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, good_practice_care FROM m4
"""

STAY_MEDIAN_SPLIT_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, CAST(stay_days AS INTEGER) AS stay_days, median_stay, long_stay FROM m4
"""

CENTRED_AGE_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, age, age_centred FROM m4
"""

ARRIVAL_CALENDAR_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, arrival_weekday, arrival_slot, discharge_weekday FROM m4
"""

MODEL_CODINGS_SQL = f"""
WITH {MEASURE_CTES}
SELECT record_id, pef_taken, pef_taken_model, reviewed, died, bundle_given,
       tobacco_addressed, oxygen_given FROM m4
"""
