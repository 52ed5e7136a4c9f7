"""Comparisons between hospitals, and between areas of different deprivation.

Hospitals treat different patients, and small ones vary by chance.  These queries set each
hospital against what its own patients or the whole audit would lead one to expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.numeric import rounded_percent
from wardlight.operators.stats import ordinal_trend, two_by_two_counts, with_exact_p
from wardlight.plans.benchmark import hospital_benchmark
from wardlight.plans.cohort import cohort_from_source
from wardlight.plans.evidence import all_models, association_rows, fit_logistic, severity_flags
from wardlight.plans.linkage import QUINTILE_COLUMNS
from wardlight.plans.measures import SEVERITY_LEVELS, analysis_from_source
from wardlight.session import materialize
from wardlight.sources.readers import read_table

c = F.col


def adjusted_stay_by_hospital(analysis: DataFrame) -> DataFrame:
    """Long stays of each hospital against those expected from severity and age.

    One logistic model of all admissions gives each its chance of a long stay.  Rows are
    first counted by hospital, severity and age, so the model and the sums read that much
    smaller table.  Without a finite and unique best fit nothing is expected (NULL).
    """
    rows = analysis.select("hospital_code", "severity4", c("age_centred").cast("double").alias("age_centred"),
                           c("long_stay").cast("double").alias("label")).dropna(
        subset=["severity4", "age_centred", "label"])
    patterns = materialize(rows.groupBy("hospital_code", "age_centred", "label", *severity_flags()).agg(
        F.count(F.lit(1)).cast("double").alias("w")))
    flags = [f"severity_{level}" for level in SEVERITY_LEVELS[1:]]
    seen = patterns.agg(*[F.max(f).alias(f) for f in flags]).first()
    terms = [f for f in flags if seen[f]] + ["age_centred"]
    fit = fit_logistic(patterns.groupBy(*terms, "label").agg(F.sum("w").alias("w")), terms)
    chance = F.lit(None).cast("double")
    if fit:
        intercept, *slopes = fit.estimates
        chance = 1 / (1 + F.exp(-sum((F.lit(b) * c(t) for b, t in zip(slopes, terms)), F.lit(intercept))))
    sums = patterns.withColumn("p", chance).groupBy("hospital_code").agg(
        F.sum("w").cast("long").alias("admissions"), F.sum(c("w") * c("label")).cast("long").alias("observed"),
        F.sum(c("w") * c("p")).alias("expected"), F.sum(c("w") * c("p") * (1 - c("p"))).alias("variance"))
    return sums.select("hospital_code", "admissions", "observed", "expected",
                       (c("observed") / c("expected")).alias("ratio"),
                       ((c("observed") - c("expected")) / F.sqrt("variance")).alias("z"))


def adjusted_stay_by_hospital_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed and expected long stays per hospital."""
    return adjusted_stay_by_hospital(analysis_from_source(spark, source_dir))


def care_association_by_hospital(analysis: DataFrame) -> DataFrame:
    """Every association of care with outcome, within each hospital.

    One aggregation counts all models of all hospitals.  The estimates of each table of
    counts take a moment, so the tables are spread over the cluster.
    """
    hospital = ["hospital_code"]
    counts = two_by_two_counts(analysis, all_models(), hospital)
    spread = materialize(counts.repartition(analysis.sparkSession.sparkContext.defaultParallelism))
    return association_rows(with_exact_p(spread), hospital)


def care_association_by_hospital_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each care process relates to each outcome, hospital by hospital."""
    return care_association_by_hospital(analysis_from_source(spark, source_dir))


# A hospital this many standard errors from the audit's rate is an alert, or an alarm.
ALERT, ALARM = 2, 3


def hospital_outliers(bench: DataFrame) -> DataFrame:
    """Each hospital's care standards against the rate of all hospitals together."""
    standards = [F.struct(F.lit(s).alias("standard"), c(f"{s}_n").alias("n"), c(f"{s}_d").alias("d"))
                 for s in ("tobacco", "pef", "care")]
    # One row per hospital and standard, so summing over a standard is a small task.
    whole = Window.partitionBy("standard")
    rows = bench.select("hospital_code", F.inline(F.array(*standards))).withColumn(
        "target", F.try_divide(F.sum("n").over(whole), F.sum("d").over(whole)))
    spread = F.sqrt(F.try_divide(c("target") * (1 - c("target")), c("d")))
    rows = rows.withColumn("rate", F.try_divide("n", "d")).withColumn(
        "z", F.try_divide(c("rate") - c("target"), spread))
    size = F.abs("z")
    status = F.when(size > ALARM, "alarm").when(size > ALERT, "alert").when(size.isNotNull(), "within")
    return rows.select("hospital_code", "standard", "n", "d", "rate", "target", "z", status.alias("status"))


def hospital_outliers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospitals whose care standards differ from the audit's by more than chance."""
    return hospital_outliers(hospital_benchmark(cohort_from_source(spark, source_dir),
                                                read_table(spark, source_dir, "hospitals")))


def deprivation_gradient(analysis: DataFrame) -> DataFrame:
    """Trends of smoking, care and outcomes across the fifths of each deprivation index."""
    smoker = F.when(c("smoking") == "Current smoker", 1).when(c("smoking").isin("Ex-smoker", "Never smoked"), 0)
    measures = {"current_smoker": smoker, "long_stay": c("long_stay").cast("int")} | {
        m: c(m) for m in ["reviewed", "bundle_given", "tobacco_addressed", "died", "good_practice_care"]}
    # Counted once per combination of the three quintiles: at most a few hundred rows.
    counts = analysis.groupBy(*QUINTILE_COLUMNS.values()).agg(
        *[F.count_if(m == v).alias(f"{k}_{v}") for k, m in measures.items() for v in (1, 0)])
    cells = [F.struct(F.lit(i).alias("index"), c(i).alias("quintile"), F.lit(k).alias("measure"),
                      c(f"{k}_1").alias("ones"), c(f"{k}_0").alias("zeros"))
             for i in QUINTILE_COLUMNS.values() for k in measures]
    # Empty cells for every index and measure, so that all are present.
    empty = analysis.sparkSession.createDataFrame(
        [(i, 1, k, 0, 0) for i in QUINTILE_COLUMNS.values() for k in measures],
        "index string, quintile int, measure string, ones bigint, zeros bigint")
    return ordinal_trend(counts.select(F.inline(F.array(*cells))).unionByName(empty), ["index", "measure"],
                         "quintile", "ones", "zeros", [1, 2, 3, 4, 5])


def deprivation_gradient_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether smoking, care and outcomes change steadily with deprivation."""
    gradient = deprivation_gradient(analysis_from_source(spark, source_dir))
    return gradient.select("index", "measure", "term", "n", "estimate", "std_error", "p_value", "separated")


def severity_sign_patterns(analysis: DataFrame) -> DataFrame:
    """Combinations of vital signs that occur, with the severity class each one leads to."""
    signs = {"pef_sign": "pef_severity_band", "oxygen_sign": "oxygen_band",
             "heart_sign": "heart_band", "resp_sign": "resp_band"}
    unwell = F.coalesce(c("pef_status") == "Patient too unwell", F.lit(False)).alias("too_unwell")
    patterns = analysis.groupBy(*[c(v).alias(k) for k, v in signs.items()], unwell).agg(
        F.min("severity4").alias("severity4"), F.count(F.lit(1)).alias("n"))
    # At most a few hundred combinations, so one task can add them up.
    return patterns.withColumn("percent", rounded_percent(c("n"), F.sum("n").over(Window.partitionBy())))


def severity_sign_patterns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which vital signs lead to which severity class, and why some have none."""
    return severity_sign_patterns(analysis_from_source(spark, source_dir))
