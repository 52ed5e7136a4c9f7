"""Derived care measures for each admission.

These turn the typed cohort into the indicators the reports and models use:
timeliness against targets, peak flow against the patient's baseline,
severity classes, good-practice discharge care, 0/1 model codings, calendar
positions, a long-stay split and centred age.  All are row-level Column
expressions except the stay median and the mean age, which are whole-cohort
scalars computed once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numeric import bin_numeric, percent_of_baseline
from wardlight.functions.temporal import time_slot, weekday_label, within_target
from wardlight.functions.text import binary_indicator
from wardlight.operators.windows import mean_center, median_split
from wardlight.plans.cohort import cohort_from_source
from wardlight.plans.linkage import enriched_from_source
from wardlight.sources.store import stored_table

c = F.col

# Timeliness targets in minutes from arrival.
TARGETS = {
    "pef_1h": ("pef_min", 60),
    "pef_4h": ("pef_min", 240),
    "steroids_1h": ("steroids_min", 60),
    "steroids_4h": ("steroids_min", 240),
    "agonist_1h": ("agonist_min", 60),
    "agonist_4h": ("agonist_min", 240),
    "review_24h": ("review_min", 1440),
}

# Eight discharge elements, the "none" tick box, and the elements of
# good-practice care.
ELEMENT_FLAGS = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan",
                 "el_triggers", "el_tobacco", "el_community", "el_specialist"]
ELEMENTS_WITH_NONE = ELEMENT_FLAGS + ["el_none"]
CORE_ELEMENTS = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan"]
FOLLOW_UP_ELEMENTS = ["el_community", "el_specialist"]

# Peak flow below this percent of baseline is the lower split band.
PEF_SPLIT_EDGE = 74.99999

# Severity bands of each sign: (label, low, high, low closed, high closed).
PEF_BANDS = [("LT", None, 33, False, False), ("Severe", 33, 50, True, True),
             ("Moderate", 50, None, False, False)]
RESP_BANDS = [("Low", None, 9, False, True), ("Normal", 10, 24, True, True),
              ("High", 25, None, True, False)]
HEART_BANDS = [("Low", None, 29, False, True), ("Normal", 30, 109, True, True),
               ("High", 110, None, True, False)]
OXYGEN_BANDS = [("Low", None, 92, False, False), ("Normal", 92, 100, True, True)]

SEVERITY_LEVELS = ["Moderate", "Severe", "LT"]


def is_current_smoker():
    return F.coalesce(c("smoking") == "Current smoker", F.lit(False))


def survived():
    return ~F.coalesce(c("life_status") == "Died as inpatient", F.lit(False))


def with_care_targets(df: DataFrame) -> DataFrame:
    return df.withColumns({name: within_target(c(col), limit)
                           for name, (col, limit) in TARGETS.items()})


def with_pef_baseline(df: DataFrame) -> DataFrame:
    pct = percent_of_baseline("pef", "best_pef", "predicted_pef")
    return df.withColumn("pef_percent", pct).withColumns({
        "pef_band": F.when(c("pef_percent") <= PEF_SPLIT_EDGE, F.lit("<75"))
        .when(c("pef_percent") > PEF_SPLIT_EDGE, F.lit(">=75")),
        "baseline_recorded": c("best_pef").isNotNull() | c("predicted_pef").isNotNull(),
        "predicted_status": F.when(c("best_pef").isNotNull(), F.lit("Best recorded"))
        .when(c("predicted_pef_status") == "", F.lit("Recorded"))
        .otherwise(c("predicted_pef_status")),
    })


def _abnormal(band):
    return band.isin("Low", "High")


def _classify(pef_band, resp, heart, oxy):
    lt = oxy == "Low"
    severe = _abnormal(resp) | _abnormal(heart)
    if pef_band is not None:
        lt = (pef_band == "LT") | lt
        severe = (pef_band == "Severe") | severe
    moderate = (resp == "Normal") & (heart == "Normal")
    return (F.when(lt, F.lit("LT")).when(severe, F.lit("Severe"))
            .when(moderate, F.lit("Moderate")))


def with_severity(df: DataFrame) -> DataFrame:
    """Severity under the audit's four definitions (``severity4`` is reported)."""
    banded = df.withColumns({
        "pef_severity_band": bin_numeric(c("pef_percent"), PEF_BANDS),
        "resp_band": bin_numeric(c("resp_rate"), RESP_BANDS),
        "heart_band": bin_numeric(c("heart_rate"), HEART_BANDS),
        "oxygen_band": bin_numeric(c("spo2"), OXYGEN_BANDS),
    })
    pb, rb, hb, ob = (c("pef_severity_band"), c("resp_band"), c("heart_band"),
                      c("oxygen_band"))
    s1 = _classify(pb, rb, hb, ob)
    moderate = s1 == "Moderate"
    return banded.withColumn("severity1", s1).withColumns({
        "severity2": F.when(moderate & (pb.isNull() | ob.isNull()), F.lit(None)
                            .cast("string")).otherwise(c("severity1")),
        "severity3": _classify(None, rb, hb, ob),
        "severity4": F.when(moderate & F.coalesce(c("pef_status") == "Patient too unwell",
                                                   F.lit(False)),
                            F.lit("Severe")).otherwise(c("severity1")),
    })


def with_good_practice(df: DataFrame) -> DataFrame:
    """All-or-none good-practice discharge care; NULL for inpatient deaths.

    Three-valued: a missing required element gives NULL unless another
    required element is definitely absent.
    """
    core = None
    for f in CORE_ELEMENTS:
        core = (c(f) == 1) if core is None else core & (c(f) == 1)
    follow_up = (c("el_community") == 1) | (c("el_specialist") == 1)
    tobacco = F.when(is_current_smoker(), c("el_tobacco") == 1).otherwise(F.lit(True))
    met = core & follow_up & tobacco
    return df.withColumn("good_practice_care", F.when(survived(), met.cast("int")))


def with_model_codings(df: DataFrame) -> DataFrame:
    oxygen = c("oxygen")
    both = oxygen.contains("Prescribed") & oxygen.contains("Administered")
    return df.withColumns({
        "pef_taken": F.when(c("pef_status") == "", 1).otherwise(0).cast("int"),
        "pef_taken_model": F.when(c("pef_status") == "", 1)
        .when(c("pef_status") == "Patient too unwell", F.lit(None)).otherwise(0).cast("int"),
        "reviewed": binary_indicator("review", ["Yes"], ["No"]),
        "died": binary_indicator("life_status", ["Died as inpatient"], ["Alive"]),
        "bundle_given": binary_indicator("bundle", ["Yes"], ["No", "Self discharge"]),
        "tobacco_addressed": F.when(is_current_smoker() & survived(), c("el_tobacco"))
        .cast("int"),
        "oxygen_given": F.when(oxygen.isNull() | (oxygen == ""), F.lit(None))
        .when(both, 1).otherwise(0).cast("int"),
    })


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "arrival_weekday": weekday_label(c("arrival_date")),
        "arrival_slot": time_slot(c("arrival_clock"), 2),
        "discharge_weekday": weekday_label(c("discharge_day")),
    })


def with_stay_split(df: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Whole-cohort median stay, computed once before any grouping."""
    return median_split(df, "stay_days", "median_stay", "long_stay", over=cohort)


def with_centred_age(df: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    return mean_center(df, "age", "age_centred", over=cohort)


def derive_measures(df: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Every derived measure, in dependency order.

    ``cohort`` holds the same admissions as ``df`` before lookups were
    attached; when given, the whole-cohort median stay and mean age are
    computed from it, so those statistics do not repeat the lookup joins.
    """
    out = with_care_targets(df)
    out = with_pef_baseline(out)
    out = with_severity(out)
    out = with_good_practice(out)
    out = with_model_codings(out)
    out = with_calendar(out)
    out = with_stay_split(out, cohort)
    return with_centred_age(out, cohort)


def analysis_table(enriched: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """The de-identified analysis table: enriched cohort plus derived measures."""
    return derive_measures(enriched, cohort)


AUDIT_TABLES = ["admissions", "hospitals", "england_areas", "wales_areas", "scotland_areas"]


def analysis_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis table of the audit under ``source_dir``, kept as a stored table."""
    inputs = [os.path.join(source_dir, f"{t}.parquet") for t in AUDIT_TABLES]
    return stored_table(spark, "analysis", inputs,
                        lambda: analysis_table(enriched_from_source(spark, source_dir),
                                               cohort_from_source(spark, source_dir)))


def measures_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort (identifiers kept, no lookups) with derived measures."""
    return derive_measures(cohort_from_source(spark, source_dir))


def analysis_table_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The de-identified analysis table every report reads."""
    table = analysis_from_source(spark, source_dir)
    drop = [col for col in table.columns if col.endswith(("_day", "_clock", "_epoch"))]
    return table.drop(*drop)


def care_targets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each timed care event met its one-hour, four-hour or 24-hour target."""
    return with_care_targets(cohort_from_source(spark, source_dir)).select(
        "record_id", *TARGETS)


def pef_baseline_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak flow as a percent of the best or predicted value, split at 75 percent."""
    return with_pef_baseline(cohort_from_source(spark, source_dir)).select(
        "record_id", "pef_percent", "pef_band", "baseline_recorded", "predicted_status")


def severity_classes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moderate, severe or life-threatening under the four definitions."""
    df = with_severity(with_pef_baseline(cohort_from_source(spark, source_dir)))
    return df.select("record_id", "severity1", "severity2", "severity3", "severity4")


def good_practice_care_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each surviving admission received every good-practice element."""
    return with_good_practice(cohort_from_source(spark, source_dir)).select(
        "record_id", "good_practice_care")


def stay_median_split_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays at most, or above, the whole-cohort median."""
    return with_stay_split(cohort_from_source(spark, source_dir)).select(
        "record_id", "stay_days", "median_stay", "long_stay")


def centred_age_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age centred on the cohort mean."""
    return with_centred_age(cohort_from_source(spark, source_dir)).select(
        "record_id", "age", "age_centred")


def arrival_calendar_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival weekday and two-hour slot, and discharge weekday."""
    return with_calendar(cohort_from_source(spark, source_dir)).select(
        "record_id", "arrival_weekday", "arrival_slot", "discharge_weekday")


def model_codings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 codings of exposures and outcomes for the association models."""
    return with_model_codings(cohort_from_source(spark, source_dir)).select(
        "record_id", "pef_taken", "pef_taken_model", "reviewed", "died", "bundle_given",
        "tobacco_addressed", "oxygen_given")
