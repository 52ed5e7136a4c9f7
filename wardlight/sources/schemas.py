"""Declared schemas of the audit inputs.

Reading with a declared schema keeps types stable whatever the file holds and
lets the Parquet reader prune to the columns a plan uses.
"""

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S = StringType()
I = IntegerType()

# One row per submitted case record, as typed into the entry form.
ADMISSIONS = _fields(
    [
        ("record_id", S),
        ("patient_id", S),
        ("invalid_id", I),
        ("overseas", S),
        ("hospital_code", S),
        ("trust_code", S),
        ("area_code", S),
        ("age", I),
        ("gender", S),
        ("smoking", S),
        ("arrival_date", S),
        ("arrival_time", S),
        ("heart_rate", I),
        ("resp_rate", I),
        ("spo2", I),
        ("spo2_status", S),
        ("spo2_on_oxygen", S),
        ("pef", I),
        ("pef_status", S),
        ("pef_date", S),
        ("pef_time", S),
        ("pef_date_status", S),
        ("pef_time_status", S),
        ("best_pef", I),
        ("best_pef_status", S),
        ("predicted_pef", I),
        ("predicted_pef_status", S),
        ("review", S),
        ("review_date", S),
        ("review_time", S),
        ("oxygen", S),
        ("steroids", S),
        ("steroids_date", S),
        ("steroids_time", S),
        ("agonist", S),
        ("agonist_date", S),
        ("agonist_time", S),
        ("life_status", S),
        ("discharge_date", S),
        ("discharge_time", S),
        ("bundle", S),
        ("discharge_elements", S),
        ("el_inhaler", I),
        ("el_medication", I),
        ("el_adherence", I),
        ("el_action_plan", I),
        ("el_triggers", I),
        ("el_tobacco", I),
        ("el_community", I),
        ("el_specialist", I),
        ("el_none", I),
        ("inhaled_steroids", S),
        ("oral_steroids", S),
        ("repeat_courses", S),
        ("referred", S),
        ("submitted_at", TimestampNTZType()),
    ]
)

HOSPITALS = _fields(
    [
        ("hospital_code", S),
        ("hospital_name", S),
        ("trust_code", S),
        ("trust_name", S),
        ("country", S),
    ]
)

ENGLAND_AREAS = _fields(
    [("area_code", S), ("imd_rank", I), ("imd_decile", I), ("area_name", S)]
)
WALES_AREAS = _fields(
    [("area_code", S), ("wimd_rank", I), ("wimd_quintile", I), ("area_name", S)]
)
SCOTLAND_AREAS = _fields([("area_code", S), ("simd_rank", I), ("area_name", S)])

SCHEMAS = {
    "admissions": ADMISSIONS,
    "hospitals": HOSPITALS,
    "england_areas": ENGLAND_AREAS,
    "wales_areas": WALES_AREAS,
    "scotland_areas": SCOTLAND_AREAS,
}
