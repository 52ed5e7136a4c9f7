"""Reference SQL (DuckDB dialect) for the report summaries."""

from wardlight.plans.measures_sql import ANALYSIS_CTES, MEASURE_CTES
from wardlight.plans.sqltext import WEEKDAY_VALUES, pct

_UNITS2 = """
u2 AS (
  SELECT 'All' AS unit, * FROM analysis
  UNION ALL SELECT country AS unit, * FROM analysis WHERE country IS NOT NULL
)"""
_UNITS3 = """
u3 AS (
  SELECT 'all' AS level, 'All' AS unit, * FROM analysis
  UNION ALL SELECT 'country', country, * FROM analysis WHERE country IS NOT NULL
  UNION ALL SELECT 'hospital', hospital_code, * FROM analysis
)"""


def _nb(col):
    return f"nullif({col}, '')"


_CATEGORIES = {
    "gender": _nb("gender"), "smoking": _nb("smoking"), "life_status": _nb("life_status"),
    "spo2_on_oxygen": _nb("spo2_on_oxygen"),
    "pef_status": "CASE WHEN pef_status = '' THEN 'Yes' ELSE pef_status END",
    "review": _nb("review"),
    "oxygen": ("CASE WHEN oxygen = 'Administered,Prescribed' THEN 'Prescribed,Administered' "
               "ELSE nullif(oxygen, '') END"),
    "steroids": _nb("steroids"), "agonist": _nb("agonist"), "bundle": _nb("bundle"),
    "inhaled_steroids": _nb("inhaled_steroids"), "oral_steroids": _nb("oral_steroids"),
    "repeat_courses": _nb("repeat_courses"), "referred": _nb("referred"),
    "pef_band": "pef_band", "arrival_weekday": "arrival_weekday",
    "discharge_weekday": "discharge_weekday", "severity4": "severity4",
    "good_practice_care": "CAST(good_practice_care AS VARCHAR)",
}
_CAT_LONG = "\n  UNION ALL ".join(
    f"SELECT unit, '{k}' AS \"column\", {v} AS level FROM u2" for k, v in _CATEGORIES.items()
)

def _category_tables(level: str) -> str:
    """Frequency tables of all categorical answers; a NULL ``level`` is left out."""
    return f"""
WITH {ANALYSIS_CTES}, {_UNITS2},
answers AS (
  {_CAT_LONG}
),
long AS (SELECT unit, "column", {level} AS level FROM answers),
counts AS (SELECT unit, "column", level, count(*) AS n FROM long WHERE level IS NOT NULL
           GROUP BY ALL),
levels AS (SELECT DISTINCT "column", level FROM counts),
unit_cols AS (SELECT DISTINCT unit, "column" FROM long),
grid AS (SELECT u.unit, u."column", l.level FROM unit_cols u JOIN levels l USING ("column")),
filled AS (
  SELECT g.unit, g."column", g.level, coalesce(c.n, 0) AS n FROM grid g
  LEFT JOIN counts c ON g.unit IS NOT DISTINCT FROM c.unit AND g."column" IS NOT DISTINCT FROM c."column" AND g.level IS NOT DISTINCT FROM c.level
)
SELECT unit, "column", level, n, sum(n) OVER (PARTITION BY unit, "column") AS denominator,
  {pct('n', 'sum(n) OVER (PARTITION BY unit, "column")')} AS percent
FROM filled
"""


CATEGORY_FREQUENCIES_SQL = _category_tables("level")
ANSWER_LEVELS_SQL = _category_tables("coalesce(level, '(missing)')")


def _yn(flag_sql):
    return f"CASE WHEN {flag_sql} THEN 'yes' WHEN NOT ({flag_sql}) THEN 'no' END"


_ELIGIBLE = {
    "tobacco_addressed": ("coalesce(smoking = 'Current smoker', false) AND NOT "
                          "coalesce(life_status = 'Died as inpatient', false)",
                          _yn("tobacco_addressed = 1")),
    "predicted_recorded": ("best_pef IS NULL", _yn("predicted_pef IS NOT NULL")),
    "baseline_recorded": ("pef_taken = 1", _yn("baseline_recorded")),
    "referred": ("repeat_courses = 'Yes'",
                 _yn("CASE WHEN referred IN ('Yes', 'No') THEN referred = 'Yes' END")),
}
for _f in ["pef_1h", "pef_4h", "steroids_1h", "steroids_4h", "agonist_1h", "agonist_4h",
           "review_24h"]:
    _ELIGIBLE[_f] = (f"{_f} IS NOT NULL", _yn(_f))

_ELIG_LONG = "\n  UNION ALL ".join(
    f"SELECT unit, '{k}' AS measure, CASE WHEN {e} THEN {v} END AS level FROM u2"
    for k, (e, v) in _ELIGIBLE.items()
)
_ELIG_LEVELS = ", ".join(f"('{k}', '{lv}')" for k in _ELIGIBLE for lv in ("yes", "no"))

ELIGIBLE_FREQUENCIES_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS2},
long AS (
  {_ELIG_LONG}
),
counts AS (SELECT unit, measure, level, count(*) AS n FROM long WHERE level IS NOT NULL
           GROUP BY ALL),
levels AS (SELECT * FROM (VALUES {_ELIG_LEVELS}) t(measure, level)),
grid AS (SELECT DISTINCT u.unit, l.measure, l.level FROM (SELECT DISTINCT unit FROM u2) u,
         levels l),
filled AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c ON g.unit IS NOT DISTINCT FROM c.unit AND g.measure IS NOT DISTINCT FROM c.measure AND g.level IS NOT DISTINCT FROM c.level)
SELECT unit, measure, level, n, sum(n) OVER (PARTITION BY unit, measure) AS denominator,
  {pct('n', 'sum(n) OVER (PARTITION BY unit, measure)')} AS percent
FROM filled
"""

_NUMERIC = {
    "age": "age", "heart_rate": "heart_rate", "resp_rate": "resp_rate", "spo2": "spo2",
    "stay_days": "stay_days", "pef_percent": "pef_percent", "pef_hours": "pef_min / 60.0",
    "review_hours": "review_min / 60.0", "steroids_hours": "steroids_min / 60.0",
    "agonist_minutes": "agonist_min",
}
_NUM_LONG = "\n  UNION ALL ".join(
    f"SELECT level, unit, '{k}' AS measure, CAST({v} AS DOUBLE) AS value FROM u3"
    for k, v in _NUMERIC.items()
)

NUMERIC_QUARTILES_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS3},
long AS (
  {_NUM_LONG}
)
SELECT level, unit, measure, count(value) AS n, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM long GROUP BY ALL
"""

REVIEW_DELAY_BY_SEVERITY_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS2},
rows AS (SELECT unit, severity4 AS severity, review_min / 60.0 AS h FROM u2
         WHERE severity4 IS NOT NULL),
grid AS (SELECT DISTINCT r.unit, s.severity FROM u2 r,
         (VALUES ('Moderate'), ('Severe'), ('LT')) s(severity))
SELECT g.unit, g.severity, count(r.h) AS n, quantile_cont(r.h, 0.25) AS q1,
  quantile_cont(r.h, 0.5) AS median, quantile_cont(r.h, 0.75) AS q3
FROM grid g LEFT JOIN rows r
  ON g.unit IS NOT DISTINCT FROM r.unit AND g.severity = r.severity GROUP BY ALL
"""

ARRIVAL_GRID_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS3},
rows AS (SELECT * FROM u3 WHERE arrival_slot IS NOT NULL),
grid AS (SELECT DISTINCT r.level, r.unit, w.weekday, s.slot FROM u3 r, ({WEEKDAY_VALUES}) w,
         range(0, 12) s(slot)),
counts AS (SELECT level, unit, arrival_weekday AS weekday, arrival_slot AS slot, count(*) AS n
           FROM rows GROUP BY ALL),
filled AS (SELECT g.level, g.unit, g.weekday, CAST(g.slot AS INTEGER) AS slot,
           coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c ON g.level IS NOT DISTINCT FROM c.level AND g.unit IS NOT DISTINCT FROM c.unit AND g.weekday IS NOT DISTINCT FROM c.weekday AND g.slot IS NOT DISTINCT FROM c.slot)
SELECT *, sum(n) OVER (PARTITION BY level, unit, weekday) AS weekday_total,
  {pct('n', 'sum(n) OVER (PARTITION BY level, unit, weekday)')} AS percent
FROM filled
"""

EVENT_RATE_GRID_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS3},
rows AS (SELECT * FROM u3 WHERE arrival_slot IS NOT NULL),
long AS (
  SELECT 'pef_recorded' AS measure, level, unit, arrival_weekday AS weekday, arrival_slot AS slot,
    pef IS NOT NULL AS ok FROM rows
  UNION ALL
  SELECT 'steroids_4h', level, unit, arrival_weekday, arrival_slot,
    coalesce(steroids_4h, false) FROM rows
),
grid AS (SELECT DISTINCT m.measure, l.level, l.unit, w.weekday, s.slot FROM u3 l,
         (VALUES ('pef_recorded'), ('steroids_4h')) m(measure),
         ({WEEKDAY_VALUES}) w, range(0, 12) s(slot)),
counts AS (SELECT measure, level, unit, weekday, slot, count(*) AS arrivals,
           count(*) FILTER (WHERE ok) AS qualifying FROM long GROUP BY ALL),
filled AS (SELECT g.measure, g.level, g.unit, g.weekday, CAST(g.slot AS INTEGER) AS slot,
           coalesce(c.arrivals, 0) AS arrivals, coalesce(c.qualifying, 0) AS qualifying
           FROM grid g LEFT JOIN counts c ON g.measure IS NOT DISTINCT FROM c.measure AND g.level IS NOT DISTINCT FROM c.level AND g.unit IS NOT DISTINCT FROM c.unit AND g.weekday IS NOT DISTINCT FROM c.weekday AND g.slot IS NOT DISTINCT FROM c.slot)
SELECT *, {pct('qualifying', 'arrivals')} AS percent,
  sum(qualifying) OVER (PARTITION BY measure, level, unit, weekday) AS weekday_qualifying
FROM filled
"""

WEEKDAY_BUNDLE_CROSSTAB_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS3},
rows AS (SELECT * FROM u3 WHERE discharge_weekday IS NOT NULL
         AND bundle IN ('Yes', 'No', 'Self discharge')),
grid AS (SELECT DISTINCT r.level, r.unit, w.weekday, b.bundle FROM u3 r, ({WEEKDAY_VALUES}) w,
         (VALUES ('Yes'), ('No'), ('Self discharge')) b(bundle)),
counts AS (SELECT level, unit, discharge_weekday AS weekday, bundle, count(*) AS n
           FROM rows GROUP BY ALL),
filled AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c ON g.level IS NOT DISTINCT FROM c.level AND g.unit IS NOT DISTINCT FROM c.unit AND g.weekday IS NOT DISTINCT FROM c.weekday AND g.bundle IS NOT DISTINCT FROM c.bundle)
SELECT level, unit, weekday, bundle, n,
  {pct('n', 'sum(n) OVER (PARTITION BY level, unit, weekday)')} AS percent
FROM filled
"""

SEVERITY_REVIEW_CROSSTAB_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS2},
rows AS (SELECT * FROM u2 WHERE severity4 IS NOT NULL AND review IN ('Yes', 'No')),
grid AS (SELECT DISTINCT r.unit, s.severity, v.review FROM u2 r,
         (VALUES ('Moderate'), ('Severe'), ('LT')) s(severity), (VALUES ('Yes'), ('No')) v(review)),
counts AS (SELECT unit, severity4 AS severity, review, count(*) AS n FROM rows GROUP BY ALL),
filled AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c ON g.unit IS NOT DISTINCT FROM c.unit AND g.severity IS NOT DISTINCT FROM c.severity AND g.review IS NOT DISTINCT FROM c.review),
margins AS (
  SELECT unit, severity, review, n FROM filled
  UNION ALL SELECT unit, severity, 'Total', sum(n) FROM filled GROUP BY unit, severity
  UNION ALL SELECT unit, 'Total', review, sum(n) FROM filled GROUP BY unit, review
  UNION ALL SELECT unit, 'Total', 'Total', sum(n) FROM filled GROUP BY unit
)
SELECT unit, severity, review, n,
  {pct('n', "sum(CASE WHEN severity = 'Total' THEN n END) OVER (PARTITION BY unit, review)")}
    AS percent
FROM margins
"""

_OUTCOMES = {
    "long_stay": "CAST(long_stay AS VARCHAR)",
    "life_status": "CASE WHEN life_status IN ('Alive', 'Died as inpatient') THEN life_status END",
}
_EXPOSURES = {
    "pef_status": ("CASE WHEN pef_status = '' THEN 'Yes' WHEN pef_status IN ('Not recorded', "
                   "'Patient too unwell') THEN pef_status END"),
    "steroids_4h": "CAST(steroids_4h AS VARCHAR)",
    "agonist_4h": "CAST(agonist_4h AS VARCHAR)",
    "review": "CASE WHEN review IN ('Yes', 'No') THEN review END",
}
_OE_LONG = "\n  UNION ALL ".join(
    f"SELECT unit, '{o}' AS outcome, {ov} AS outcome_level, '{e}' AS exposure, "
    f"{ev} AS exposure_level FROM u2"
    for o, ov in _OUTCOMES.items() for e, ev in _EXPOSURES.items()
)

OUTCOME_BY_CARE_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS2},
long AS (
  {_OE_LONG}
),
rows AS (SELECT * FROM long WHERE outcome_level IS NOT NULL AND exposure_level IS NOT NULL),
counts AS (SELECT unit, outcome, outcome_level, exposure, exposure_level, count(*) AS n
           FROM rows GROUP BY ALL),
levels AS (SELECT DISTINCT outcome, outcome_level, exposure, exposure_level FROM counts),
grid AS (SELECT t.unit, l.* FROM (SELECT DISTINCT unit FROM u2) t, levels l),
filled AS (SELECT g.unit, g.outcome, g.outcome_level, g.exposure, g.exposure_level,
           coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c ON g.unit IS NOT DISTINCT FROM c.unit AND g.outcome IS NOT DISTINCT FROM c.outcome AND g.outcome_level IS NOT DISTINCT FROM c.outcome_level AND g.exposure IS NOT DISTINCT FROM c.exposure AND g.exposure_level IS NOT DISTINCT FROM c.exposure_level)
SELECT *, {pct('n', 'sum(n) OVER (PARTITION BY unit, outcome, exposure, exposure_level)')}
  AS percent
FROM filled
"""

_FLAGS = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan", "el_triggers",
          "el_community", "el_specialist", "el_none"]
_SURV = "NOT coalesce(life_status = 'Died as inpatient', false)"
_DISCHARGE = {
    "tobacco_addressed": ("CAST(tobacco_addressed AS VARCHAR)", ["0", "1"]),
    "bundle": ("CASE WHEN bundle IN ('Yes', 'No', 'Self discharge') THEN bundle END",
               ["Yes", "No", "Self discharge"]),
}
for _f in _FLAGS:
    _DISCHARGE[_f] = (f"CASE WHEN {_SURV} AND {_f} IN (0, 1) THEN CAST({_f} AS VARCHAR) END",
                      ["0", "1"])
_DIS_LONG = "\n  UNION ALL ".join(
    f"SELECT unit, review, '{k}' AS variable, {v} AS level FROM u2 WHERE review IN ('Yes', 'No')"
    for k, (v, _) in _DISCHARGE.items()
)
_DIS_LEVELS = ", ".join(
    f"('{k}', '{lv}', '{r}')" for k, (_, lvs) in _DISCHARGE.items() for lv in lvs
    for r in ("Yes", "No")
)

DISCHARGE_BY_REVIEW_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS2},
long AS (
  {_DIS_LONG}
),
counts AS (SELECT unit, variable, level, review, count(*) AS n FROM long
           WHERE level IS NOT NULL GROUP BY ALL),
levels AS (SELECT * FROM (VALUES {_DIS_LEVELS}) t(variable, level, review)),
grid AS (SELECT g.unit, l.* FROM (SELECT DISTINCT unit FROM u2) g, levels l),
filled AS (SELECT g.unit, g.variable, g.level, g.review, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c ON g.unit IS NOT DISTINCT FROM c.unit AND g.variable IS NOT DISTINCT FROM c.variable AND g.level IS NOT DISTINCT FROM c.level AND g.review IS NOT DISTINCT FROM c.review)
SELECT *, {pct('n', 'sum(n) OVER (PARTITION BY unit, variable, review)')} AS percent
FROM filled
"""

_COMPARED = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan", "el_triggers",
             "el_community", "el_specialist", "el_none"]
_CMP_LONG = "\n  UNION ALL ".join(
    f"SELECT review, '{f}' AS variable, {f} AS level FROM rows WHERE {f} IN (0, 1)"
    for f in _COMPARED
)
_CMP_GRID = ", ".join(f"('{f}', {lv})" for f in _COMPARED for lv in (0, 1))

COMPARE_BY_REVIEW_SQL = f"""
WITH {MEASURE_CTES},
rows AS (SELECT * FROM m4 WHERE NOT coalesce(life_status = 'Died as inpatient', false)
         AND review IN ('Yes', 'No')),
long AS (
  {_CMP_LONG}
),
grid AS (SELECT * FROM (VALUES {_CMP_GRID}) t(variable, level)),
counts AS (
  SELECT g.variable, g.level,
    count(l.review) FILTER (WHERE l.review = 'Yes') AS yes_n,
    count(l.review) FILTER (WHERE l.review = 'No') AS no_n
  FROM grid g LEFT JOIN long l USING (variable, level) GROUP BY ALL
)
SELECT variable, level, yes_n, {pct('yes_n', 'sum(yes_n) OVER (PARTITION BY variable)')}
  AS yes_percent, no_n, {pct('no_n', 'sum(no_n) OVER (PARTITION BY variable)')} AS no_percent
FROM counts
"""

DEPRIVATION_FREQUENCIES_SQL = f"""
WITH {ANALYSIS_CTES}, {_UNITS3},
long AS (
  SELECT level, unit, 'england_quintile' AS "index", england_quintile AS quintile FROM u3
  UNION ALL SELECT level, unit, 'wales_quintile', wales_quintile FROM u3
  UNION ALL SELECT level, unit, 'scotland_quintile', scotland_quintile FROM u3
),
grid AS (SELECT DISTINCT l.level, l.unit, l."index", CAST(q.quintile AS INTEGER) AS quintile
         FROM long l, range(1, 6) q(quintile)),
counts AS (SELECT level, unit, "index", quintile, count(*) AS n FROM long
           WHERE quintile IS NOT NULL GROUP BY ALL),
filled AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c ON g.level IS NOT DISTINCT FROM c.level AND g.unit IS NOT DISTINCT FROM c.unit AND g."index" IS NOT DISTINCT FROM c."index" AND g.quintile IS NOT DISTINCT FROM c.quintile)
SELECT *, sum(n) OVER (PARTITION BY level, unit, "index") AS denominator,
  {pct('n', 'sum(n) OVER (PARTITION BY level, unit, "index")')} AS percent
FROM filled
"""

_PAIRS = [(1, 2), (1, 3), (2, 3), (1, 4)]
_SENS_LONG = "\n  UNION ALL ".join(
    f"SELECT {a} AS variant_a, {b} AS variant_b, coalesce(severity{a}, 'Missing') AS class_a, "
    f"coalesce(severity{b}, 'Missing') AS class_b FROM m4"
    for a, b in _PAIRS
)
_CLASSES = "(VALUES ('Moderate'), ('Severe'), ('LT'), ('Missing'))"

SEVERITY_SENSITIVITY_SQL = f"""
WITH {MEASURE_CTES},
long AS (
  {_SENS_LONG}
),
pairs AS (SELECT * FROM (VALUES {', '.join(f'({a}, {b})' for a, b in _PAIRS)}) t(variant_a, variant_b)),
grid AS (SELECT p.*, x.class_a, y.class_b FROM pairs p, {_CLASSES} x(class_a), {_CLASSES} y(class_b)),
counts AS (SELECT variant_a, variant_b, class_a, class_b, count(*) AS n FROM long GROUP BY ALL),
filled AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g
           LEFT JOIN counts c USING (variant_a, variant_b, class_a, class_b))
SELECT variant_a, variant_b, class_a, class_b, n FROM filled
UNION ALL SELECT variant_a, variant_b, class_a, 'Total', sum(n) FROM filled GROUP BY 1, 2, 3
UNION ALL SELECT variant_a, variant_b, 'Total', class_b, sum(n) FROM filled GROUP BY 1, 2, 4
UNION ALL SELECT variant_a, variant_b, 'Total', 'Total', sum(n) FROM filled GROUP BY 1, 2
"""

PEF_BAND_RANGES_SQL = f"""
WITH {MEASURE_CTES},
long AS (
  SELECT 'split75' AS band_kind, pef_band AS band, pef_percent FROM m4
  UNION ALL SELECT 'severity', pef_severity_band, pef_percent FROM m4
)
SELECT band_kind, band, count(*) AS n, min(pef_percent) AS min, max(pef_percent) AS max,
  avg(pef_percent) AS mean, quantile_cont(pef_percent, 0.5) AS median
FROM long WHERE pef_percent IS NOT NULL AND band IS NOT NULL GROUP BY ALL
"""

_PROFILED = ["age", "heart_rate", "resp_rate", "spo2", "pef", "best_pef", "predicted_pef",
             "stay_days"]
PROFILE_COLUMNS_SQL = f"""
WITH {MEASURE_CTES},
long AS (
  {" UNION ALL ".join(f"SELECT '{k}' AS col, CAST({k} AS DOUBLE) AS v FROM m4" for k in _PROFILED)}
)
SELECT col AS "column", count(v) AS n, count(*) - count(v) AS missing, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
  quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY col
"""

_DELAYS_LONG = " UNION ALL ".join(
    f"SELECT record_id, '{e}' AS event, {e}_min AS minutes FROM m4"
    for e in ["pef", "review", "steroids", "agonist"]
)

EXTREME_DELAYS_SQL = f"""
WITH {MEASURE_CTES},
long AS ({_DELAYS_LONG}),
ranked AS (
  SELECT event, 'smallest' AS "end", record_id, minutes,
    row_number() OVER (PARTITION BY event ORDER BY minutes, record_id) AS rank
  FROM long WHERE minutes IS NOT NULL
  UNION ALL
  SELECT event, 'largest', record_id, minutes,
    row_number() OVER (PARTITION BY event ORDER BY minutes DESC, record_id)
  FROM long WHERE minutes IS NOT NULL
)
SELECT event, "end", CAST(rank AS INTEGER) AS rank, record_id, minutes FROM ranked
WHERE rank <= 10
"""

DELAY_HISTOGRAMS_SQL = f"""
WITH {MEASURE_CTES},
long AS ({_DELAYS_LONG}),
binned AS (
  SELECT event, CASE WHEN minutes <= 60 THEN 0 ELSE CAST(ceil(minutes / 60.0) AS INTEGER) - 1 END
    AS bin FROM long WHERE minutes BETWEEN 0 AND 2880
),
grid AS (SELECT DISTINCT l.event, CAST(b.bin AS INTEGER) AS bin FROM long l, range(0, 48) b(bin))
SELECT g.event, g.bin, g.bin * 60 AS lower_min, (g.bin + 1) * 60 AS upper_min,
  count(b.bin) AS n
FROM grid g LEFT JOIN binned b USING (event, bin) GROUP BY ALL
"""

_ELEMENTS = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan", "el_triggers",
             "el_tobacco", "el_community", "el_specialist"]
_ANY8 = "(" + " OR ".join(f"coalesce({f} = 1, false)" for f in _ELEMENTS) + ")"
_NONE1 = "coalesce(el_none = 1, false)"
_KINDS = {
    "any_flag": _ANY8,
    "none_text": "discharge_elements = 'None'",
    "none_with_flags": f"{_NONE1} AND {_ANY8}",
    "none_text_flag_0": f"discharge_elements = 'None' AND NOT {_NONE1}",
    "flags_no_text": f"{_ANY8} AND discharge_elements IN ('', 'None')",
    "text_no_flags": (f"discharge_elements IS NOT NULL AND discharge_elements NOT IN ('', 'None') "
                      f"AND NOT {_ANY8} AND NOT {_NONE1}"),
}
ELEMENT_FLAG_AGREEMENT_SQL = f"""
WITH {MEASURE_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{k}' AS kind, count(*) FILTER (WHERE coalesce({v}, false)) AS n FROM m4"
    for k, v in _KINDS.items()
)
