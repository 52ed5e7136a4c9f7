"""Reference SQL (DuckDB dialect) for the cohort queries.

Each constant states, independently of the Spark plan, what one query
returns over the tables registered as views under their own names.  The
tests run both and compare.  ``COHORT_CTES`` is the shared prefix: the typed
extract, the first failed rule and the de-duplicated cohort.
"""

_EVENTS = ["arrival", "pef", "review", "steroids", "agonist", "discharge"]
_TIMED = ["pef", "review", "steroids", "agonist"]


def _day(col):
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END")


def _clock(col):
    h = f"TRY_CAST(split_part({col}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({col}, ':', 2) AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}:[0-9]{{2}}') AND {h} <= 23 "
            f"AND {m} <= 59 THEN {h} * 60 + {m} END")


_TYPED = ",\n    ".join(
    f"{_day(e + '_date')} AS {e}_day, {_clock(e + '_time')} AS {e}_clock" for e in _EVENTS
)
_EPOCH = ",\n    ".join(
    f"CAST(datediff('day', DATE '1970-01-01', {e}_day) AS BIGINT) * 1440 + {e}_clock AS {e}_epoch"
    for e in _EVENTS
)
_AT = ",\n    ".join(
    f"CAST({e}_day AS TIMESTAMP) + to_minutes(CAST({e}_clock AS BIGINT)) AS {e}_at"
    for e in _EVENTS
)
_DELAYS = ",\n    ".join(f"{e}_epoch - arrival_epoch AS {e}_min" for e in _TIMED)


def _given(e):
    return f"({e}_day IS NOT NULL OR {e}_clock IS NOT NULL)"


_RULES = [
    "invalid_id IS NOT NULL",
    "arrival_day IS NULL OR arrival_day < DATE '2018-11-01'",
    "arrival_day > DATE '2019-03-31'",
    "heart_rate < 0",
    "heart_rate > 200",
    "resp_rate < 0",
    "resp_rate > 60",
    "spo2 < 60",
    "spo2 > 100",
    "pef IS NOT NULL AND pef_status IN ('Not recorded', 'Patient too unwell')",
    "pef IS NOT NULL AND pef_day IS NOT NULL AND pef_date_status = 'Not recorded'",
    "pef IS NULL AND pef_day IS NOT NULL",
    "pef_min < -60",
    "best_pef IS NOT NULL AND best_pef_status = 'Not recorded'",
    f"review = 'No' AND {_given('review')}",
    f"steroids = 'Not administered' AND {_given('steroids')}",
    f"steroids = 'Not recorded' AND {_given('steroids')}",
    f"agonist = 'Not recorded' AND {_given('agonist')}",
    "life_status = 'Alive' AND coalesce(discharge_elements, '') = ''",
]
_FIRST_RULE = "CASE " + " ".join(
    f"WHEN coalesce({cond}, false) THEN {i}" for i, cond in enumerate(_RULES, start=1)
) + " END"

COHORT_CTES = f"""
typed AS (
  SELECT a.*,
    {_TYPED}
  FROM admissions a
),
epochs AS (
  SELECT *,
    {_EPOCH},
    {_AT}
  FROM typed
),
timed AS (
  SELECT *,
    {_DELAYS},
    datediff('day', arrival_day, discharge_day) AS stay_days
  FROM epochs
),
flagged AS (
  SELECT *, {_FIRST_RULE} AS failed_rule FROM timed
),
survivors AS (
  SELECT * FROM flagged WHERE failed_rule IS NULL
),
keyed AS (
  SELECT *, count(*) OVER (PARTITION BY patient_id, arrival_day) AS visit_rows FROM survivors
),
cohort AS (
  SELECT * EXCLUDE (visit_rows) FROM keyed WHERE visit_rows = 1
)"""

CLEAN_COHORT_SQL = f"""
WITH {COHORT_CTES}
SELECT record_id, patient_id, hospital_code, arrival_day AS arrival_date, arrival_at
FROM cohort
"""

EXCLUSION_FUNNEL_SQL = f"""
WITH {COHORT_CTES},
removed AS (
  SELECT failed_rule AS rule, count(*) AS removed FROM flagged
  WHERE failed_rule IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT 20, (SELECT count(*) FROM survivors) - (SELECT count(*) FROM cohort)
),
rules AS (SELECT CAST(r AS INTEGER) AS rule FROM range(1, 21) t(r))
SELECT r.rule, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
  CAST((SELECT count(*) FROM admissions)
       - sum(coalesce(removed, 0)) OVER (ORDER BY r.rule) AS BIGINT) AS remaining
FROM rules r LEFT JOIN removed USING (rule)
"""

REPEATED_VISIT_KEYS_SQL = f"""
WITH {COHORT_CTES}
SELECT patient_id, arrival_day AS arrival_date, count(*) AS rows,
       count(DISTINCT record_id) AS records
FROM survivors GROUP BY 1, 2 HAVING count(*) > 1
"""

_CHECKS = {
    "pef_date_no_time": "pef_day IS NOT NULL AND pef_clock IS NULL",
    "review_date_no_time": "review_day IS NOT NULL AND review_clock IS NULL",
    "steroids_date_no_time": "steroids_day IS NOT NULL AND steroids_clock IS NULL",
    "agonist_date_no_time": "agonist_day IS NOT NULL AND agonist_clock IS NULL",
    "discharge_date_no_time": "discharge_day IS NOT NULL AND discharge_clock IS NULL",
    "review_yes_no_date": "review = 'Yes' AND review_day IS NULL",
    "steroids_yes_no_date": "steroids = 'Yes' AND steroids_day IS NULL",
    "agonist_yes_no_date": "agonist = 'Yes' AND agonist_day IS NULL",
    "best_and_predicted": "best_pef IS NOT NULL AND predicted_pef IS NOT NULL",
    "agonist_not_given_timed": f"agonist = 'Not administered' AND {_given('agonist')}",
    "pef_without_baseline": "pef IS NOT NULL AND best_pef IS NULL AND predicted_pef IS NULL",
}

CONSISTENCY_CHECKS_SQL = f"""
WITH {COHORT_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE coalesce({cond}, false)) AS n FROM cohort"
    for name, cond in _CHECKS.items()
)

_PAIRS = [("arrival", e) for e in ["pef", "review", "steroids", "agonist", "discharge"]] + [
    (e, "discharge") for e in ["pef", "review", "steroids", "agonist"]
]

EVENT_ORDER_CHECKS_SQL = f"""
WITH {COHORT_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}_{b}' AS pair, "
    f"count(*) FILTER (WHERE {b}_epoch - {a}_epoch < 0) AS negative, "
    f"count(*) FILTER (WHERE {b}_epoch - {a}_epoch = 0) AS zero, "
    f"count(*) FILTER (WHERE {b}_epoch - {a}_epoch > 0) AS positive, "
    f"count({b}_epoch - {a}_epoch) AS timed FROM cohort"
    for a, b in _PAIRS
)

ADMISSION_TIMELINE_SQL = f"""
WITH {COHORT_CTES}
SELECT record_id, pef_at, review_at, steroids_at, agonist_at, discharge_at,
       pef_min, review_min, steroids_min, agonist_min, CAST(stay_days AS INTEGER) AS stay_days
FROM cohort
"""

_BROKEN = ", ".join(f"CASE WHEN {cond} THEN {i} END" for i, cond in enumerate(_RULES, start=1))

EXCLUDED_RECORDS_SQL = f"""
WITH {COHORT_CTES},
broken AS (
  SELECT record_id, submitted_at, hospital_code, patient_id, arrival_day,
    list_filter([{_BROKEN}], lambda x: x IS NOT NULL) AS rules FROM timed
),
visits AS (
  SELECT *, count(*) FILTER (WHERE len(rules) = 0) OVER (PARTITION BY patient_id, arrival_day) AS n
  FROM broken
),
excluded AS (
  SELECT record_id, submitted_at, hospital_code,
    CASE WHEN len(rules) > 0 THEN rules ELSE [20] END AS broken_rules
  FROM visits WHERE len(rules) > 0 OR n > 1
)
SELECT record_id, submitted_at, min(hospital_code) AS hospital_code, count(*) AS copies,
  min(broken_rules)[1] AS first_rule, min(broken_rules) AS broken_rules
FROM excluded GROUP BY record_id, submitted_at
"""

COHORT_BY_DELIVERY_SQL = f"""
WITH {COHORT_CTES},
months AS (
  SELECT date_trunc('month', submitted_at)::DATE AS delivery, count(*) AS received FROM admissions GROUP BY 1
),
-- The cohort after every delivery, worked out from scratch each time.
states AS (
  SELECT delivery, record_id, submitted_at FROM (
    SELECT m.delivery, s.record_id, s.submitted_at,
      count(*) OVER (PARTITION BY m.delivery, s.patient_id, s.arrival_day) AS n
    FROM months m JOIN survivors s ON s.submitted_at < m.delivery + INTERVAL 1 MONTH
  ) WHERE n = 1
),
steps AS (SELECT delivery, lag(delivery) OVER (ORDER BY delivery) AS before, received FROM months)
SELECT t.delivery, t.received,
  (SELECT count(*) FROM states n WHERE n.delivery = t.delivery AND NOT EXISTS (
     SELECT 1 FROM states o WHERE o.delivery = t.before AND o.record_id = n.record_id
       AND o.submitted_at = n.submitted_at)) AS added,
  (SELECT count(*) FROM states o WHERE o.delivery = t.before AND NOT EXISTS (
     SELECT 1 FROM states n WHERE n.delivery = t.delivery AND o.record_id = n.record_id
       AND o.submitted_at = n.submitted_at)) AS removed,
  (SELECT count(*) FROM states n WHERE n.delivery = t.delivery) AS cohort
FROM steps t
"""
