"""Follow-up of the audit: patients who come back, and questions left unanswered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numeric import rounded_percent
from wardlight.operators.linkage import join_lookup
from wardlight.operators.summaries import UNIT_GRAIN, fill_declared, report_units, unit_counts
from wardlight.plans.cohort import cohort_from_source
from wardlight.plans.measures import survived
from wardlight.sources.readers import read_table

UNITS = ("all", "country", "hospital")
RETURN_DAYS = 30
# The last discharge with a whole follow-up inside the audit period.
LAST_DISCHARGE = dt.date(2019, 3, 1)

ASKED_OF_ALL = ["age", "gender", "smoking", "heart_rate", "resp_rate", "spo2", "review", "oxygen",
                "steroids", "agonist", "life_status"]
ASKED_OF_SURVIVORS = ["discharge_date", "discharge_time", "bundle", "discharge_elements",
                      "inhaled_steroids", "oral_steroids", "repeat_courses", "referred"]


def _cohort_with_country(spark: SparkSession, source_dir: str) -> DataFrame:
    hospitals = read_table(spark, source_dir, "hospitals").select("hospital_code", "country")
    return join_lookup(cohort_from_source(spark, source_dir), hospitals, "hospital_code")


def readmissions(cohort: DataFrame) -> DataFrame:
    """Stays that ended alive, and how many patients were back within 30 days.

    The cohort has at most one admission per patient and day, so a patient's arrival
    dates fit one short list and no pair of admissions has to be formed.
    """
    arrivals = cohort.groupBy("patient_id").agg(F.collect_set("arrival_date").alias("arrivals"))
    left = F.col("discharge_day")
    stays = cohort.where(survived() & left.between(F.col("arrival_date"), F.lit(LAST_DISCHARGE)))
    back = F.exists("arrivals", lambda day: (day != F.col("arrival_date"))
                    & day.between(left, F.date_add(left, RETURN_DAYS)))
    # A stay whose patient isn't known counts, but nobody can be seen to come back.
    stays = stays.join(arrivals, "patient_id", "left").select(
        *UNIT_GRAIN, F.coalesce(back, F.lit(False)).alias("back"))
    counts = unit_counts(stays, UNITS, [F.lit("stays").alias("kind")], {"readmitted": F.col("back")},
                         country_nulls=True).withColumnRenamed("n", "stays")
    full = fill_declared(counts, report_units(cohort, UNITS, country_nulls=True), ["level", "unit"],
                         ["kind"], [("stays",)], ["stays", "readmitted"])
    return full.select("level", "unit", "stays", "readmitted",
                       rounded_percent(F.col("readmitted"), F.col("stays")).alias("percent"))


def readmissions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readmissions within 30 days of discharge, for every report unit."""
    return readmissions(_cohort_with_country(spark, source_dir))


def answer_completeness(cohort: DataFrame) -> DataFrame:
    """How many rows answered each question, recorded no answer, or left it blank."""
    def state(question: str):
        text = F.coalesce(F.col(question).cast("string"), F.lit(""))
        return (F.when(text == "", "missing").when(text.isin("Not recorded", "Not known"), "not_recorded")
                .otherwise("answered"))

    answers = [F.struct(F.lit(q).alias("question"), state(q).alias("state")) for q in ASKED_OF_ALL]
    answers += [F.struct(F.lit(q).alias("question"), F.when(survived(), state(q)).alias("state"))
                for q in ASKED_OF_SURVIVORS]
    long = cohort.select(*UNIT_GRAIN, F.inline(F.array(*answers))).where("state is not null")
    states = ["answered", "not_recorded", "missing"]
    counts = unit_counts(long, UNITS, ["question"], {s: F.col("state") == s for s in states},
                         country_nulls=True).withColumnRenamed("n", "eligible")
    full = fill_declared(counts, report_units(cohort, UNITS, country_nulls=True), ["level", "unit"],
                         ["question"], [(q,) for q in ASKED_OF_ALL + ASKED_OF_SURVIVORS],
                         ["eligible", *states])
    return full.select("level", "unit", "question", "eligible", *states,
                       rounded_percent(F.col("answered"), F.col("eligible")).alias("percent"))


def answer_completeness_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How completely each audit question was answered, for every report unit."""
    return answer_completeness(_cohort_with_country(spark, source_dir))
