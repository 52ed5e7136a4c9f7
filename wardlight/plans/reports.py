"""National and hospital reports.

Every report measure for every unit (the whole audit, each country, each
hospital) is first gathered into one long table of
``(unit_level, unit, measure, kind, row_level, col_level, n, denominator,
percent, q1, median, q3)``.  The wide export layout is a final reshaping of
that small table: counts, percents and quartiles per variable and level,
grid and crosstab cells in column-major order.  The number of Spark jobs
depends on the number of measure families, not on the number of units.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.temporal import WEEKDAYS
from wardlight.operators.reshape import conform_columns, relabelled, stack_frames, widen
from wardlight.operators.summaries import (
    UNIT_GRAIN,
    unit_frequencies,
    unit_quartiles,
    with_units,
)
from wardlight.plans.benchmark import BENCHMARK_COLUMNS, hospital_benchmark
from wardlight.plans.cohort import cohort_from_source
from wardlight.plans.measures import (
    AUDIT_TABLES,
    SEVERITY_LEVELS,
    analysis_from_source,
    survived,
)
from wardlight.plans.summaries import (
    BUNDLE_LEVELS,
    DISCHARGE_LEVELS,
    EXPOSURE_LEVELS,
    OUTCOME_LEVELS,
    SLOTS,
    arrival_grid,
    category_columns,
    discharge_by_review,
    eligible_measures,
    event_rate_grid,
    outcome_by_care,
    review_delay_by_severity,
    severity_review_crosstab,
    weekday_bundle_crosstab,
)
from wardlight.session import build_concurrently, materialize, scratch_path
from wardlight.sources.readers import read_table
from wardlight.sources.sinks import write_report
from wardlight.sources.store import stored_table

c = F.col

LONG_SCHEMA_COLUMNS = ["unit_level", "unit", "section", "measure", "kind", "row_level",
                       "col_level", "n", "denominator", "percent", "q1", "median", "q3"]

# Discharge elements reported as frequencies (all but tobacco, which is
# reported among current smokers only).
REPORTED_ELEMENTS = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan",
                     "el_triggers", "el_community", "el_specialist", "el_none"]

# Report sections in output order: section -> measures in order.
SECTIONS = {
    1: ["age", "gender", "england_quintile", "wales_quintile", "scotland_quintile",
        "admissions_per_hospital"],
    2: ["arrivals", "stay_days", "life_status", "smoking", "tobacco_addressed"],
    3: ["heart_rate", "resp_rate", "spo2", "spo2_recorded", "spo2_on_oxygen"],
    4: ["pef_hours", "pef_status", "pef_1h", "pef_4h", "pef_recorded"],
    5: ["pef_percent", "best_pef_recorded", "predicted_recorded", "baseline_recorded", "pef_band"],
    6: ["review_hours", "review", "review_24h", "oxygen"],
    7: ["steroids_hours", "steroids", "steroids_1h", "steroids_4h_rate", "steroids_4h"],
    8: ["agonist_minutes", "agonist", "agonist_1h", "agonist_4h"],
    9: ["discharge_weekday", "bundle"] + REPORTED_ELEMENTS + ["good_practice_care",
                                                              "weekday_bundle"],
    10: ["inhaled_steroids", "oral_steroids", "repeat_courses", "referred",
         "referred_after_repeat"],
    11: ["severity4", "severity_review", "review_hours_by_severity", "outcome_by_care",
         "discharge_by_review"],
}
SECTION_OF = {m: s for s, ms in SECTIONS.items() for m in ms}

# Answers that the entry form offers, in report order.  Any other answer is reported
# together with the rest as ``OTHER``, so that it counts without adding a column.
ANSWERS = {
    "gender": ["Female", "Male", "Transgender", "Not recorded"],
    "smoking": ["Never smoked", "Ex-smoker", "Current smoker", "Not recorded"],
    "life_status": ["Alive", "Died as inpatient"],
    "spo2_on_oxygen": ["Yes", "No"],
    "pef_status": ["Yes", "Not recorded", "Patient too unwell"],
    "review": ["Yes", "No"],
    "oxygen": ["Prescribed,Administered", "Prescribed", "No"],
    "steroids": ["Yes", "Not administered", "Not recorded"],
    "agonist": ["Yes", "Not administered", "Not recorded"],
    "bundle": BUNDLE_LEVELS,
    "inhaled_steroids": ["Yes", "No"],
    "oral_steroids": ["Yes", "No"],
    "repeat_courses": ["Yes", "No", "Not known"],
    "referred": ["Yes", "No"],
}
OTHER = "Other answer"
YES_NO = ["yes", "no"]
QUINTILES = ["england_quintile", "wales_quintile", "scotland_quintile"]

# Levels of every frequency table in the reports.
LEVELS = {k: [*v, OTHER] for k, v in ANSWERS.items()} | {
    "pef_band": ["<75", ">=75"], "discharge_weekday": WEEKDAYS, "severity4": SEVERITY_LEVELS,
} | {q: ["1", "2", "3", "4", "5"] for q in QUINTILES} | {
    f: ["0", "1"] for f in [*REPORTED_ELEMENTS, "good_practice_care"]} | {
    m: YES_NO for m in ["spo2_recorded", "best_pef_recorded", "tobacco_addressed", "predicted_recorded",
                        "baseline_recorded", "referred_after_repeat", "pef_1h", "pef_4h", "steroids_1h",
                        "steroids_4h", "agonist_1h", "agonist_4h", "review_24h"]}

# Levels of the two-way tables: first those that go across, then those that go down.
_SLOT_NAMES = [str(s) for s in SLOTS]
TWO_WAY = {
    "arrivals": (WEEKDAYS, _SLOT_NAMES), "pef_recorded": (WEEKDAYS, _SLOT_NAMES),
    "steroids_4h_rate": (WEEKDAYS, _SLOT_NAMES), "weekday_bundle": (BUNDLE_LEVELS, WEEKDAYS),
    "severity_review": (["Yes", "No", "Total"], [*SEVERITY_LEVELS, "Total"]),
} | {
    f"outcome_by_care|{o}|{e}": (across, down)
    for o, down in OUTCOME_LEVELS.items() for e, across in EXPOSURE_LEVELS.items()
} | {
    f"discharge_by_review|{v}": (["Yes", "No"], down) for v, down in DISCHARGE_LEVELS.items()
}

# Measures that only the national report has.
NATIONAL_ONLY = {"admissions_per_hospital", *SECTIONS[11]}


def _unit_level(unit_col="unit"):
    return F.when(c(unit_col) == "All", F.lit("all")).otherwise(F.lit("country"))


def _tag(df: DataFrame, kind: str) -> DataFrame:
    section = F.create_map(*[x for m, s in SECTION_OF.items() for x in (F.lit(m), F.lit(s))])
    return df.withColumn("kind", F.lit(kind)).withColumn(
        "section", F.coalesce(section[F.regexp_extract(c("measure"), r"^([^|]*)", 1)],
                              F.lit(99)))


def _frequency_long(analysis: DataFrame, levels) -> DataFrame:
    cats = category_columns()
    columns = {k: v for k, v in cats.items() if k in SECTION_OF}
    for m, answers in ANSWERS.items():
        columns[m] = F.when(columns[m].isin(answers), columns[m]).when(columns[m].isNotNull(), OTHER)
    for q in QUINTILES:
        columns[q] = c(q).cast("string")
    for f in REPORTED_ELEMENTS:
        columns[f] = F.when(survived() & c(f).isin(0, 1), c(f).cast("string"))
    for recorded in ["spo2", "best_pef"]:
        columns[f"{recorded}_recorded"] = F.when(c(recorded).isNotNull(), "yes").otherwise("no")
    renamed = {"referred": "referred_after_repeat"}
    columns |= {renamed.get(k, k): F.when(e, v) for k, (e, v) in eligible_measures().items()}
    declared = analysis.sparkSession.createDataFrame(
        [(m, lv) for m in columns for lv in LEVELS[m]], "measure string, row_level string")
    return _tag(unit_frequencies(analysis, levels, columns, declared, key_col="measure",
                                 level_col="row_level"), "frequency")


def _quartile_long(analysis: DataFrame, levels) -> DataFrame:
    measures = {
        "age": c("age"), "stay_days": c("stay_days"), "heart_rate": c("heart_rate"),
        "resp_rate": c("resp_rate"), "spo2": c("spo2"), "pef_hours": c("pef_min") / 60.0,
        "pef_percent": c("pef_percent"), "review_hours": c("review_min") / 60.0,
        "steroids_hours": c("steroids_min") / 60.0, "agonist_minutes": c("agonist_min"),
    }
    return _tag(unit_quartiles(analysis, levels, measures), "quartiles")


def _hospital_size_long(analysis: DataFrame) -> DataFrame:
    from wardlight.plans.benchmark import hospital_size_quartiles

    q = hospital_size_quartiles(analysis, interpolated=True)
    return _tag(q.select(_unit_level().alias("unit_level"), "unit",
                         F.lit("admissions_per_hospital").alias("measure"),
                         c("hospitals").alias("n"), "q1", "median", "q3"), "quartiles")


def _grid_long(analysis: DataFrame) -> DataFrame:
    grid = arrival_grid(analysis).select(
        c("level").alias("unit_level"), "unit", F.lit("arrivals").alias("measure"),
        c("slot").cast("string").alias("row_level"), c("weekday").alias("col_level"), "n",
        c("weekday_total").alias("denominator"), "percent")
    rates = event_rate_grid(analysis).select(
        c("level").alias("unit_level"), "unit",
        F.when(c("measure") == "steroids_4h", F.lit("steroids_4h_rate"))
        .otherwise(c("measure")).alias("measure"),
        c("slot").cast("string").alias("row_level"), c("weekday").alias("col_level"),
        c("qualifying").alias("n"), c("arrivals").alias("denominator"), "percent")
    bundle = weekday_bundle_crosstab(analysis).select(
        c("level").alias("unit_level"), "unit", F.lit("weekday_bundle").alias("measure"),
        c("weekday").alias("row_level"), c("bundle").alias("col_level"), "n", "percent")
    return _tag(stack_frames([grid, rates, bundle]), "grid")


def _national_long(analysis: DataFrame) -> DataFrame:
    sev = severity_review_crosstab(analysis).select(
        _unit_level().alias("unit_level"), "unit", F.lit("severity_review").alias("measure"),
        c("severity").alias("row_level"), c("review").alias("col_level"), "n", "percent")
    delay = review_delay_by_severity(analysis).select(
        _unit_level().alias("unit_level"), "unit",
        F.concat(F.lit("review_hours_by_severity|"), c("severity")).alias("measure"),
        "n", "q1", "median", "q3")
    outcome = outcome_by_care(analysis).select(
        _unit_level().alias("unit_level"), "unit",
        F.concat(F.lit("outcome_by_care|"), c("outcome"), F.lit("|"), c("exposure"))
        .alias("measure"),
        c("outcome_level").alias("row_level"), c("exposure_level").alias("col_level"),
        "n", "percent")
    discharge = discharge_by_review(analysis).select(
        _unit_level().alias("unit_level"), "unit",
        F.concat(F.lit("discharge_by_review|"), c("variable")).alias("measure"),
        c("level").alias("row_level"), c("review").alias("col_level"), "n", "percent")
    return stack_frames([
        _tag(sev, "crosstab"), _tag(delay, "quartiles"), _tag(outcome, "crosstab"),
        _tag(discharge, "crosstab"),
    ])


def report_measures_long(analysis: DataFrame, national: bool = True,
                         hospitals: bool = True) -> DataFrame:
    """Every report measure for every unit, in one long table."""
    levels = tuple((["all", "country"] if national else []) + (["hospital"] if hospitals else []))
    builders = [
        lambda: _frequency_long(analysis, levels),
        lambda: _quartile_long(analysis, levels),
        lambda: _grid_long(analysis).where(c("unit_level").isin(list(levels))),
    ]
    if national:
        builders += [lambda: _hospital_size_long(analysis), lambda: _national_long(analysis)]
    return stack_frames(build_concurrently(builders)).select(*LONG_SCHEMA_COLUMNS)


def measures_long_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long measure table of the audit under ``source_dir``, kept as a stored table.

    National, hospital and combined reports all widen slices of this one
    table, so the measure families are computed once per input, not once per
    report.
    """
    inputs = [os.path.join(source_dir, f"{t}.parquet") for t in AUDIT_TABLES]
    return stored_table(spark, "report_measures", inputs,
                        lambda: report_measures_long(analysis_from_source(spark, source_dir)))


def _slice(long: DataFrame, national: bool, hospitals: bool) -> DataFrame:
    levels = (["all", "country"] if national else []) + (["hospital"] if hospitals else [])
    return long.where(c("unit_level").isin(levels))


def report_measures_long_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All report measures of all units before widening."""
    return measures_long_from_source(spark, source_dir)


# ------------------------------------------------------------------ widening

def _cells(long: DataFrame) -> DataFrame:
    """One row per unit and export column: ``(unit_level, unit, name, value, order...)``."""
    m, r, k = c("measure"), c("row_level"), c("col_level")
    measure_name = F.regexp_replace(m, r"\|", "_")
    freq = F.col("kind") == "frequency"
    quart = F.col("kind") == "quartiles"
    entries = F.when(freq, F.array(
        F.struct(F.concat(measure_name, F.lit("_N")).alias("name"),
                 c("denominator").cast("double").alias("value"), F.lit(0).alias("part")),
        F.struct(F.concat(measure_name, F.lit("_"), r, F.lit("_n")).alias("name"),
                 c("n").cast("double").alias("value"), F.lit(1).alias("part")),
        F.struct(F.concat(measure_name, F.lit("_"), r, F.lit("_perc")).alias("name"),
                 c("percent").alias("value"), F.lit(2).alias("part")),
    )).when(quart, F.array(
        F.struct(F.concat(measure_name, F.lit("_n")).alias("name"),
                 c("n").cast("double").alias("value"), F.lit(0).alias("part")),
        F.struct(F.concat(measure_name, F.lit("_median")).alias("name"),
                 c("median").alias("value"), F.lit(1).alias("part")),
        F.struct(F.concat(measure_name, F.lit("_lo_quart")).alias("name"),
                 c("q1").alias("value"), F.lit(2).alias("part")),
        F.struct(F.concat(measure_name, F.lit("_hi_quart")).alias("name"),
                 c("q3").alias("value"), F.lit(3).alias("part")),
    )).otherwise(F.array(
        F.struct(F.concat(k, F.lit("_with_"), r, F.lit("_"), measure_name, F.lit("_n"))
                 .alias("name"), c("n").cast("double").alias("value"), F.lit(0).alias("part")),
        F.struct(F.concat(k, F.lit("_with_"), r, F.lit("_"), measure_name, F.lit("_perc"))
                 .alias("name"), c("percent").alias("value"), F.lit(1).alias("part")),
    ))
    return long.select("unit_level", "unit", "section", "measure", "kind", "row_level",
                       "col_level", F.inline(entries))


def report_columns(national: bool) -> dict[str, str]:
    """Names and types of the export columns, in layout order, whatever the data hold."""
    columns = {}

    def add(count: str, *values: str) -> None:
        columns[count] = "bigint"
        columns.update(dict.fromkeys(values, "double"))

    def add_quartiles(name: str) -> None:
        add(f"{name}_n", f"{name}_median", f"{name}_lo_quart", f"{name}_hi_quart")

    measures = [m for section in SECTIONS.values() for m in section if national or m not in NATIONAL_ONLY]
    for measure in measures:
        tables = {k: v for k, v in TWO_WAY.items() if k.split("|")[0] == measure}
        if measure == "review_hours_by_severity":
            for severity in SEVERITY_LEVELS:
                add_quartiles(f"{measure}_{severity}")
        elif measure in LEVELS:
            columns[f"{measure}_N"] = "bigint"
            for level in LEVELS[measure]:
                add(f"{measure}_{level}_n", f"{measure}_{level}_perc")
        elif not tables:
            add_quartiles(measure)
        for table, (across, down) in tables.items():
            for col in across:
                for row in down:
                    name = f"{col}_with_{row}_{table.replace('|', '_')}"
                    add(f"{name}_n", f"{name}_perc")
    return columns


# How the published template words some answers.
PUBLISHED = {"Died as inpatient": "died", "Patient too unwell": "unwell"}

HEADER_COLUMNS = ["hospital_code", "hospital_name", "trust_code", "trust_name", "cases_n"]


def widen_report(long: DataFrame, labels: DataFrame, national: bool = True) -> DataFrame:
    """The export layout: one row per unit, labels first, then every measure column.

    ``labels`` gives ``(unit_level, unit, hospital_code, hospital_name,
    trust_code, trust_name, cases_n)`` per unit.  ``national`` adds the measures that
    only the whole audit and countries have.
    """
    columns = report_columns(national)
    keys = ["unit_level", "unit"]
    return widen(_cells(long), keys, "name", "value", list(columns), columns,
                 head=labels.select(*keys, *HEADER_COLUMNS))


def _labels(analysis: DataFrame, national: bool, hospitals: bool) -> DataFrame:
    levels = tuple((["all", "country"] if national else []) + (["hospital"] if hospitals else []))
    names = {"_hn": "hospital_name", "_tc": "trust_code", "_tn": "trust_name"}
    per_hospital = analysis.groupBy(*UNIT_GRAIN).agg(
        F.count(F.lit(1)).alias("cases_n"), *[F.max(v).alias(k) for k, v in names.items()])
    units = with_units(per_hospital, levels).withColumnRenamed("level", "unit_level")
    per_unit = units.groupBy("unit_level", "unit").agg(
        F.sum("cases_n").alias("cases_n"), *[F.max(k).alias(k) for k in names])
    hosp = c("unit_level") == "hospital"
    return per_unit.select(
        "unit_level", "unit",
        c("unit").alias("hospital_code"),
        F.when(hosp, c("_hn")).otherwise(c("unit")).alias("hospital_name"),
        F.when(hosp, c("_tc")).otherwise(c("unit")).alias("trust_code"),
        F.when(hosp, c("_tn")).otherwise(c("unit")).alias("trust_name"),
        c("cases_n").cast("long").alias("cases_n"))


def widen_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """National and hospital rows in the export layout, before conforming names."""
    analysis = analysis_from_source(spark, source_dir)
    return widen_report(measures_long_from_source(spark, source_dir),
                        _labels(analysis, True, True))


def build_reports(analysis: DataFrame, exclude: list[str] | None = None,
                  long: DataFrame | None = None):
    """National and hospital reports from one pass over the measure families.

    Returns ``(national, hospital)``, both conformed to export names.  Units
    in ``exclude`` (hospital codes) are left out of the hospital report.
    ``long`` is the measure table of ``analysis`` when already built.
    """
    if long is None:
        long = materialize(report_measures_long(analysis))
    labels = _labels(analysis, True, True)
    national_levels = ["all", "country"]
    national = widen_report(long.where(c("unit_level").isin(national_levels)),
                            labels.where(c("unit_level").isin(national_levels)))
    hospital_long = long.where(c("unit_level") == "hospital")
    hospital_labels = labels.where(c("unit_level") == "hospital")
    if exclude:
        hospital_long = hospital_long.where(~c("unit").isin(list(exclude)))
        hospital_labels = hospital_labels.where(~c("unit").isin(list(exclude)))
    hospital = widen_report(hospital_long, hospital_labels, national=False)
    return conform_columns(national), conform_columns(hospital)


def national_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row for the whole audit and one per country."""
    analysis = analysis_from_source(spark, source_dir)
    long = _slice(measures_long_from_source(spark, source_dir), True, False)
    return conform_columns(widen_report(long, _labels(analysis, True, False)))


def hospital_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per hospital, for feedback to each hospital."""
    analysis = analysis_from_source(spark, source_dir)
    long = _slice(measures_long_from_source(spark, source_dir), False, True)
    return conform_columns(widen_report(long, _labels(analysis, False, True), national=False))


def stack_reports_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """National and hospital rows stacked into one table despite differing columns."""
    national, hospital = build_reports(analysis_from_source(spark, source_dir),
                                       long=measures_long_from_source(spark, source_dir))
    return stack_frames([national, hospital])


def conform_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked report conformed to the national layout as template.

    Hospital rows lack the national-only measures: their counts are set to
    zero and their percents and quartiles left missing.
    """
    national, hospital = build_reports(analysis_from_source(spark, source_dir),
                                       long=measures_long_from_source(spark, source_dir))
    stacked = stack_frames([national, hospital])
    return conform_columns(stacked, template=[relabelled(n, PUBLISHED) for n in national.columns],
                           relabel=PUBLISHED)


def export_reports_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the national report, hospital report and benchmark as tab-separated files.

    Returns one row per file written: report, path, rows and columns.
    """
    analysis = analysis_from_source(spark, source_dir)
    bench = hospital_benchmark(cohort_from_source(spark, source_dir),
                               read_table(spark, source_dir, "hospitals"))
    national, hospital = build_reports(analysis, long=measures_long_from_source(spark, source_dir))
    outputs = {
        "national_report": national,
        "hospital_report": hospital,
        "hospital_benchmark": bench.select(*BENCHMARK_COLUMNS),
    }
    written = []
    for name, df in outputs.items():
        path = write_report(df.orderBy(df.columns[0]), scratch_path(spark, "exports", name))
        back = spark.read.option("header", True).option("sep", "\t").csv(path)
        written.append((name, path, back.count(), len(back.columns)))
    return spark.createDataFrame(written, "report string, path string, rows bigint, "
                                 "columns int")

