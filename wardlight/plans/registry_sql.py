"""Reference SQL (DuckDB dialect) for the latest copies of records."""

from wardlight.sources.schemas import SCHEMAS

_ANSWERS = sorted(set(SCHEMAS["admissions"].names) - {"record_id", "submitted_at"})
_AMENDED = ", ".join(f"CASE WHEN l.{a} IS DISTINCT FROM f.{a} THEN '{a}' END" for a in _ANSWERS)

CURRENT_RECORDS_SQL = f"""
WITH copies AS (SELECT DISTINCT * FROM admissions),
times AS (
  SELECT record_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(DISTINCT submitted_at) AS n
  FROM copies GROUP BY record_id
)
SELECT record_id, l.hospital_code, last_at AS submitted_at, first_at AS first_submitted_at, n AS submissions,
  list_filter([{_AMENDED}], lambda x: x IS NOT NULL) AS amended
FROM times t
JOIN copies l USING (record_id) JOIN copies f USING (record_id)
WHERE l.submitted_at = last_at AND f.submitted_at = first_at
"""
