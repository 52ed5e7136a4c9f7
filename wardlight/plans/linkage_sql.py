"""Reference SQL (DuckDB dialect) for the linkage queries."""

from wardlight.plans.cohort_sql import COHORT_CTES

QUINTILE_CTES = """
quintiles AS (
  SELECT 'England' AS country, area_code,
    CASE WHEN imd_decile BETWEEN 1 AND 10 THEN CAST(ceil(imd_decile / 2.0) AS INTEGER) END
      AS quintile
  FROM england_areas
  UNION ALL
  SELECT 'Wales', area_code, CASE WHEN wimd_quintile BETWEEN 1 AND 5 THEN wimd_quintile END
  FROM wales_areas
  UNION ALL
  SELECT 'Scotland', area_code,
    CAST(ntile(5) OVER (ORDER BY simd_rank, area_code) AS INTEGER)
  FROM scotland_areas WHERE simd_rank IS NOT NULL
  UNION ALL
  SELECT 'Scotland', area_code, CAST(NULL AS INTEGER) FROM scotland_areas
  WHERE simd_rank IS NULL
)"""

ENRICH_CTES = f"""{COHORT_CTES},
{QUINTILE_CTES},
enriched AS (
  SELECT c.* EXCLUDE (trust_code, patient_id, area_code),
    c.trust_code AS entered_trust_code,
    h.hospital_name, h.trust_code, h.trust_name, h.country,
    qe.quintile AS england_quintile, qw.quintile AS wales_quintile,
    qs.quintile AS scotland_quintile
  FROM cohort c
  LEFT JOIN hospitals h ON h.hospital_code = c.hospital_code
  LEFT JOIN (SELECT * FROM quintiles WHERE country = 'England') qe ON qe.area_code = c.area_code
  LEFT JOIN (SELECT * FROM quintiles WHERE country = 'Wales') qw ON qw.area_code = c.area_code
  LEFT JOIN (SELECT * FROM quintiles WHERE country = 'Scotland') qs
    ON qs.area_code = c.area_code
)"""

AREA_QUINTILES_SQL = f"""
WITH {QUINTILE_CTES}
SELECT country, area_code, quintile FROM quintiles
"""

ENRICH_COHORT_SQL = f"""
WITH {ENRICH_CTES}
SELECT record_id, hospital_code, hospital_name, trust_code, trust_name, country,
       entered_trust_code, england_quintile, wales_quintile, scotland_quintile
FROM enriched
"""

UNMATCHED_KEYS_SQL = f"""
WITH {COHORT_CTES}
SELECT 'hospital' AS lookup, hospital_code AS value, count(*) AS n FROM cohort
WHERE hospital_code NOT IN (SELECT hospital_code FROM hospitals WHERE hospital_code IS NOT NULL)
   OR hospital_code IS NULL
GROUP BY 2
UNION ALL
SELECT 'area', area_code, count(*) FROM cohort
WHERE coalesce(area_code NOT IN (SELECT area_code FROM england_areas WHERE area_code IS NOT NULL)
  AND area_code NOT IN (SELECT area_code FROM wales_areas WHERE area_code IS NOT NULL)
  AND area_code NOT IN (SELECT area_code FROM scotland_areas WHERE area_code IS NOT NULL), true)
GROUP BY 2
"""

TRUST_MISMATCHES_SQL = f"""
WITH {COHORT_CTES}
SELECT c.hospital_code, c.trust_code AS entered_trust_code, h.trust_code AS lookup_trust_code,
       count(*) AS n
FROM cohort c JOIN hospitals h ON h.hospital_code = c.hospital_code
WHERE c.trust_code <> '' AND h.trust_code <> '' AND c.trust_code <> h.trust_code
GROUP BY 1, 2, 3
"""

AREA_MATCH_BY_COUNTRY_SQL = f"""
WITH {ENRICH_CTES}
SELECT country, 'England' AS "index", count(england_quintile) AS matched,
       count(*) - count(england_quintile) AS unmatched FROM enriched GROUP BY country
UNION ALL
SELECT country, 'Wales', count(wales_quintile), count(*) - count(wales_quintile)
FROM enriched GROUP BY country
UNION ALL
SELECT country, 'Scotland', count(scotland_quintile), count(*) - count(scotland_quintile)
FROM enriched GROUP BY country
"""

COHORT_COUNTS_SQL = f"""
WITH {ENRICH_CTES}
SELECT 'all' AS level, 'All' AS unit, count(*) AS n FROM enriched
UNION ALL
SELECT 'country', country, count(*) FROM enriched GROUP BY country
UNION ALL
SELECT 'hospital', hospital_code, count(*) FROM enriched GROUP BY hospital_code
"""

SURROGATE_KEYS_SQL = f"""
WITH {COHORT_CTES}
SELECT record_id, patient_id,
  CAST(dense_rank() OVER (ORDER BY record_id) AS BIGINT) AS record_key,
  CAST(dense_rank() OVER (ORDER BY patient_id) AS BIGINT) AS patient_key
FROM cohort
"""
