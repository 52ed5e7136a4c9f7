"""Report summaries over the analysis table.

Frequency tables, quartiles, weekday-by-slot grids and crosstabs for the
whole audit, each country and each hospital.  Every family of measures is
one aggregation over rows tagged with their units; zero cells are restored
over declared or observed levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.numeric import rounded_percent
from wardlight.functions.temporal import WEEKDAYS
from wardlight.session import materialize
from wardlight.operators.summaries import (
    crosstab_margins,
    fill_declared,
    histogram,
    melt,
    QUARTILES,
    quantiles_of_counts,
    top_k_per_group,
    UNIT_GRAIN,
    report_units,
    unit_counts,
    unit_frequencies,
    unit_quartiles,
    with_units,
)
from wardlight.plans.cohort import TIMED_EVENTS, cohort_from_source
from wardlight.plans.measures import (
    ELEMENT_FLAGS,
    SEVERITY_LEVELS,
    analysis_from_source,
    is_current_smoker,
    survived,
    with_pef_baseline,
    with_severity,
)

c = F.col
ALL_AND_COUNTRIES = ("all", "country")
ALL_LEVELS = ("all", "country", "hospital")
SLOTS = list(range(12))
BUNDLE_LEVELS = ["Yes", "No", "Self discharge"]


def _nonblank(col):
    return F.when(c(col) != "", c(col))


def _text_flag(expr):
    return expr.cast("int").cast("string")


# Categorical answers reported as frequency tables; blank or NULL is missing.
def category_columns():
    return {
        "gender": _nonblank("gender"),
        "smoking": _nonblank("smoking"),
        "life_status": _nonblank("life_status"),
        "spo2_on_oxygen": _nonblank("spo2_on_oxygen"),
        "pef_status": F.when(c("pef_status") == "", F.lit("Yes")).otherwise(c("pef_status")),
        "review": _nonblank("review"),
        "oxygen": F.when(c("oxygen") == "Administered,Prescribed", F.lit("Prescribed,Administered"))
        .otherwise(_nonblank("oxygen")),
        "steroids": _nonblank("steroids"),
        "agonist": _nonblank("agonist"),
        "bundle": _nonblank("bundle"),
        "inhaled_steroids": _nonblank("inhaled_steroids"),
        "oral_steroids": _nonblank("oral_steroids"),
        "repeat_courses": _nonblank("repeat_courses"),
        "referred": _nonblank("referred"),
        "pef_band": c("pef_band"),
        "arrival_weekday": c("arrival_weekday"),
        "discharge_weekday": c("discharge_weekday"),
        "severity4": c("severity4"),
        "good_practice_care": _text_flag(c("good_practice_care")),
    }


def category_frequencies(analysis: DataFrame) -> DataFrame:
    freq = unit_frequencies(analysis, ALL_AND_COUNTRIES, category_columns())
    return freq.select("unit", "column", "level", "n", "denominator", "percent")


def category_frequencies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency tables of the categorical answers, overall and per country."""
    return category_frequencies(analysis_from_source(spark, source_dir))


MISSING = "(missing)"


def answer_levels(analysis: DataFrame) -> DataFrame:
    """Frequency tables of the categorical answers with missing ones as a level.

    Every admission counts in every table, so answers that are missing more often in one
    country than in another stand out.
    """
    freq = unit_frequencies(analysis, ALL_AND_COUNTRIES, category_columns(), missing=MISSING)
    return freq.select("unit", "column", "level", "n", "denominator", "percent")


def answer_levels_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers to each question as shares of all admissions, missing ones included."""
    return answer_levels(analysis_from_source(spark, source_dir))


def _yes_no(flag):
    return F.when(flag, F.lit("yes")).when(~flag, F.lit("no"))


def eligible_measures():
    """Measures that apply to a subgroup: ``name -> (eligible, yes/no value)``."""
    out = {
        "tobacco_addressed": (is_current_smoker() & survived(),
                              _yes_no(c("tobacco_addressed") == 1)),
        "predicted_recorded": (c("best_pef").isNull(), _yes_no(c("predicted_pef").isNotNull())),
        "baseline_recorded": (c("pef_taken") == 1, _yes_no(c("baseline_recorded"))),
        "referred": (c("repeat_courses") == "Yes",
                     _yes_no(F.when(c("referred").isin("Yes", "No"), c("referred") == "Yes"))),
    }
    for flag in ["pef_1h", "pef_4h", "steroids_1h", "steroids_4h", "agonist_1h", "agonist_4h",
                 "review_24h"]:
        out[flag] = (c(flag).isNotNull(), _yes_no(c(flag)))
    return out


def eligible_frequencies(analysis: DataFrame) -> DataFrame:
    spark = analysis.sparkSession
    columns = {name: F.when(eligible, value) for name, (eligible, value) in eligible_measures().items()}
    levels = spark.createDataFrame(
        [(m, lv) for m in columns for lv in ("yes", "no")], "measure string, level string")
    freq = unit_frequencies(analysis, ALL_AND_COUNTRIES, columns, levels, key_col="measure")
    return freq.select("unit", "measure", "level", "n", "denominator", "percent")


def eligible_frequencies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of subgroup measures, each over its own eligible denominator."""
    return eligible_frequencies(analysis_from_source(spark, source_dir))


def numeric_measures():
    return {
        "age": c("age"),
        "heart_rate": c("heart_rate"),
        "resp_rate": c("resp_rate"),
        "spo2": c("spo2"),
        "stay_days": c("stay_days"),
        "pef_percent": c("pef_percent"),
        "pef_hours": c("pef_min") / 60.0,
        "review_hours": c("review_min") / 60.0,
        "steroids_hours": c("steroids_min") / 60.0,
        "agonist_minutes": c("agonist_min"),
    }


def numeric_quartiles(analysis: DataFrame) -> DataFrame:
    q = unit_quartiles(analysis, ALL_LEVELS, numeric_measures())
    return q.select(F.col("unit_level").alias("level"), "unit", "measure", "n", "q1", "median",
                    "q3")


def numeric_quartiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and quartiles of each numeric measure for every report unit."""
    return numeric_quartiles(analysis_from_source(spark, source_dir))


def review_delay_by_severity(analysis: DataFrame) -> DataFrame:
    # Hours are counted per hospital, severity and value, and only those
    # counts are repeated for the countries and the whole audit.
    fine = analysis.where(c("severity4").isNotNull()).groupBy(
        *UNIT_GRAIN, c("severity4").alias("severity"),
        (c("review_min") / 60.0).cast("double").alias("value"),
    ).agg(F.count(F.lit(1)).alias("freq"))
    rolled = with_units(fine, ALL_AND_COUNTRIES).groupBy("unit", "severity", "value").agg(
        F.sum("freq").alias("freq"))
    q = materialize(quantiles_of_counts(rolled, ["unit", "severity"], "value", "freq",
                                        QUARTILES, ["q1", "median", "q3"]))
    return fill_declared(
        q, report_units(analysis, ALL_AND_COUNTRIES), ["unit"], ["severity"],
        [(s,) for s in SEVERITY_LEVELS]
    ).select("unit", "severity", "n", "q1", "median", "q3")


def review_delay_by_severity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of hours to specialist review within each severity class."""
    return review_delay_by_severity(analysis_from_source(spark, source_dir))


GRID_CELLS = [(d, s) for d in WEEKDAYS for s in SLOTS]


def arrival_grid(analysis: DataFrame) -> DataFrame:
    counts = unit_counts(analysis.where(c("arrival_slot").isNotNull()), ALL_LEVELS,
                         [c("arrival_weekday").alias("weekday"), c("arrival_slot").alias("slot")])
    full = fill_declared(counts, report_units(analysis, ALL_LEVELS), ["level", "unit"],
                         ["weekday", "slot"], GRID_CELLS)
    day_total = F.sum("n").over(Window.partitionBy("level", "unit", "weekday"))
    return full.withColumn("weekday_total", day_total.cast("long")).select(
        "level", "unit", "weekday", "slot", F.col("n").cast("long").alias("n"),
        "weekday_total", rounded_percent(c("n"), c("weekday_total")).alias("percent"))


def arrival_grid_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals by weekday and two-hour slot, with percent of that weekday."""
    return arrival_grid(analysis_from_source(spark, source_dir))


def event_rate_grid(analysis: DataFrame) -> DataFrame:
    rows = analysis.where(c("arrival_slot").isNotNull())
    measures = {"pef_recorded": c("pef").isNotNull(),
                "steroids_4h": F.coalesce(c("steroids_4h"), F.lit(False))}
    long = melt(rows, [*UNIT_GRAIN, "arrival_weekday", "arrival_slot"], measures,
                "measure", "ok", cast=None)
    counts = unit_counts(long, ALL_LEVELS, ["measure", c("arrival_weekday").alias("weekday"),
                                            c("arrival_slot").alias("slot")],
                         {"qualifying": c("ok")}).withColumnRenamed("n", "arrivals")
    cells = [(m, *cell) for m in measures for cell in GRID_CELLS]
    full = fill_declared(counts, report_units(analysis, ALL_LEVELS), ["level", "unit"],
                         ["measure", "weekday", "slot"], cells, ["arrivals", "qualifying"])
    day = F.sum("qualifying").over(Window.partitionBy("measure", "level", "unit", "weekday"))
    return full.select(
        "measure", "level", "unit", "weekday", "slot",
        c("arrivals").cast("long").alias("arrivals"),
        c("qualifying").cast("long").alias("qualifying"),
        rounded_percent(c("qualifying"), c("arrivals")).alias("percent"),
        day.cast("long").alias("weekday_qualifying"))


def event_rate_grid_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of arrivals in each weekday and slot with peak flow, or steroids in 4 h."""
    return event_rate_grid(analysis_from_source(spark, source_dir))


def weekday_bundle_crosstab(analysis: DataFrame) -> DataFrame:
    rows = analysis.where(c("discharge_weekday").isNotNull() & c("bundle").isin(BUNDLE_LEVELS))
    counts = unit_counts(rows, ALL_LEVELS, [c("discharge_weekday").alias("weekday"), "bundle"])
    cells = [(d, b) for d in WEEKDAYS for b in BUNDLE_LEVELS]
    full = fill_declared(counts, report_units(analysis, ALL_LEVELS), ["level", "unit"],
                         ["weekday", "bundle"], cells)
    day = F.sum("n").over(Window.partitionBy("level", "unit", "weekday"))
    return full.select("level", "unit", "weekday", "bundle", c("n").cast("long").alias("n"),
                       rounded_percent(c("n"), day).alias("percent"))


def weekday_bundle_crosstab_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge weekday by bundle answer, with row percents within each weekday."""
    return weekday_bundle_crosstab(analysis_from_source(spark, source_dir))


def _with_margins(counts: DataFrame, group_cols, row: str, col: str, total: str = "Total"):
    """Add row, column and grand totals to a zero-filled two-way count table."""
    return crosstab_margins(counts, group_cols, row, col, total)


def severity_review_crosstab(analysis: DataFrame) -> DataFrame:
    rows = analysis.where(c("severity4").isNotNull() & c("review").isin("Yes", "No"))
    counts = unit_counts(rows, ALL_AND_COUNTRIES,
                         [c("severity4").alias("severity"), "review"]).drop("level")
    cells = [(s, r) for s in SEVERITY_LEVELS for r in ["Yes", "No"]]
    full = fill_declared(counts, report_units(analysis, ALL_AND_COUNTRIES), ["unit"],
                         ["severity", "review"], cells)
    table = _with_margins(full.select("unit", "severity", "review", "n"), ["unit"],
                          "severity", "review")
    column_total = F.sum(F.when(c("severity") == "Total", c("n"))).over(
        Window.partitionBy("unit", "review"))
    return table.select("unit", "severity", "review", c("n").cast("long").alias("n"),
                        rounded_percent(c("n"), column_total).alias("percent"))


def severity_review_crosstab_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity class by specialist review, with margins and column percents."""
    return severity_review_crosstab(analysis_from_source(spark, source_dir))


OUTCOME_LEVELS = {"long_stay": ["true", "false"], "life_status": ["Alive", "Died as inpatient"]}
EXPOSURE_LEVELS = {
    "pef_status": ["Yes", "Not recorded", "Patient too unwell"],
    "steroids_4h": ["true", "false"],
    "agonist_4h": ["true", "false"],
    "review": ["Yes", "No"],
}


def outcome_exposure_levels():
    outcomes = {
        "long_stay": c("long_stay").cast("string"),
        "life_status": F.when(c("life_status").isin("Alive", "Died as inpatient"),
                              c("life_status")),
    }
    exposures = {
        "pef_status": F.when(c("pef_status") == "", F.lit("Yes")).when(
            c("pef_status").isin("Not recorded", "Patient too unwell"), c("pef_status")),
        "steroids_4h": c("steroids_4h").cast("string"),
        "agonist_4h": c("agonist_4h").cast("string"),
        "review": F.when(c("review").isin("Yes", "No"), c("review")),
    }
    return outcomes, exposures


def outcome_by_care(analysis: DataFrame) -> DataFrame:
    outcomes, exposures = outcome_exposure_levels()
    pairs = [
        F.struct(F.lit(o).alias("outcome"), ov.alias("outcome_level"),
                 F.lit(e).alias("exposure"), ev.alias("exposure_level"))
        for o, ov in outcomes.items() for e, ev in exposures.items()
    ]
    long = analysis.select(*UNIT_GRAIN, F.inline(F.array(*pairs))).where(
        c("outcome_level").isNotNull() & c("exposure_level").isNotNull())
    counts = unit_counts(long, ALL_AND_COUNTRIES, ["outcome", "outcome_level", "exposure",
                                                   "exposure_level"]).drop("level")
    cell = ["outcome", "outcome_level", "exposure", "exposure_level"]
    cells = [(o, ol, e, el) for o, ols in OUTCOME_LEVELS.items() for ol in ols
             for e, els in EXPOSURE_LEVELS.items() for el in els]
    full = fill_declared(counts, report_units(analysis, ALL_AND_COUNTRIES), ["unit"], cell, cells)
    # A pair of levels that occurs nowhere in the audit has no row.
    full = full.withColumn("_seen", F.max("n").over(Window.partitionBy(*cell))).where("_seen > 0")
    level_total = F.sum("n").over(Window.partitionBy("unit", "outcome", "exposure",
                                                     "exposure_level"))
    return full.select("unit", "outcome", "outcome_level", "exposure", "exposure_level",
                       c("n").cast("long").alias("n"),
                       rounded_percent(c("n"), level_total).alias("percent"))


def outcome_by_care_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes against care processes, with percents within each care level."""
    return outcome_by_care(analysis_from_source(spark, source_dir))


# Elements compared side by side between reviewed and not reviewed survivors.
COMPARED_ELEMENTS = ["el_inhaler", "el_medication", "el_adherence", "el_action_plan",
                     "el_triggers", "el_community", "el_specialist", "el_none"]

# Levels of the discharge answers compared by review.
DISCHARGE_LEVELS = {"tobacco_addressed": ["0", "1"], "bundle": BUNDLE_LEVELS} | {
    flag: ["0", "1"] for flag in COMPARED_ELEMENTS}


def discharge_variables():
    """Discharge care answers compared by review: ``name -> (value, levels)``."""
    values = {
        "tobacco_addressed": _text_flag(c("tobacco_addressed")),
        "bundle": F.when(c("bundle").isin(BUNDLE_LEVELS), c("bundle")),
    } | {flag: F.when(survived() & c(flag).isin(0, 1), c(flag).cast("string")) for flag in COMPARED_ELEMENTS}
    return {name: (value, DISCHARGE_LEVELS[name]) for name, value in values.items()}


def discharge_by_review(analysis: DataFrame) -> DataFrame:
    rows = analysis.where(c("review").isin("Yes", "No"))
    variables = discharge_variables()
    long = melt(rows, [*UNIT_GRAIN, "review"], {k: v for k, (v, _) in variables.items()},
                "variable", "_lvl")
    counts = unit_counts(long, ALL_AND_COUNTRIES, ["variable", "_lvl", "review"]).select(
        "unit", "variable", c("_lvl").alias("level"), "review", "n")
    cells = [(k, lv, r) for k, (_, lvs) in variables.items() for lv in lvs for r in ("Yes", "No")]
    full = fill_declared(counts.where(c("level").isNotNull()),
                         report_units(analysis, ALL_AND_COUNTRIES), ["unit"],
                         ["variable", "level", "review"], cells)
    total = F.sum("n").over(Window.partitionBy("unit", "variable", "review"))
    return full.select("unit", "variable", "level", "review", c("n").cast("long").alias("n"),
                       rounded_percent(c("n"), total).alias("percent"))


def discharge_by_review_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge care received by whether a specialist review happened."""
    return discharge_by_review(analysis_from_source(spark, source_dir))


def compare_by_review(cohort: DataFrame) -> DataFrame:
    rows = cohort.where(survived() & c("review").isin("Yes", "No"))
    long = melt(rows, ["review"], {f: F.when(c(f).isin(0, 1), c(f)) for f in COMPARED_ELEMENTS},
                "variable", "level", cast="int")
    counts = long.where(c("level").isNotNull()).groupBy("variable", "level").pivot(
        "review", ["Yes", "No"]).agg(F.count(F.lit(1)))
    cells = [(v, lv) for v in COMPARED_ELEMENTS for lv in (0, 1)]
    spark = cohort.sparkSession
    grid = spark.createDataFrame(cells, "variable string, level int")
    full = grid.join(counts, ["variable", "level"], "left").fillna(0, subset=["Yes", "No"])
    out = full
    for r, prefix in [("Yes", "yes"), ("No", "no")]:
        total = F.sum(r).over(Window.partitionBy("variable"))
        out = out.withColumn(f"{prefix}_n", c(r).cast("long")).withColumn(
            f"{prefix}_percent", rounded_percent(c(r), total))
    return out.select("variable", "level", "yes_n", "yes_percent", "no_n", "no_percent")


def compare_by_review_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each discharge element's distribution for reviewed versus not reviewed."""
    return compare_by_review(cohort_from_source(spark, source_dir))


QUINTILE_INDICES = ["england_quintile", "wales_quintile", "scotland_quintile"]


def deprivation_frequencies(analysis: DataFrame) -> DataFrame:
    long = melt(analysis, UNIT_GRAIN, {k: c(k) for k in QUINTILE_INDICES}, "index",
                "quintile", cast="int")
    counts = unit_counts(long, ALL_LEVELS, ["index", "quintile"])
    cells = [(i, q) for i in QUINTILE_INDICES for q in range(1, 6)]
    full = fill_declared(counts.where(c("quintile").isNotNull()),
                         report_units(analysis, ALL_LEVELS), ["level", "unit"],
                         ["index", "quintile"], cells)
    den = F.sum("n").over(Window.partitionBy("level", "unit", "index"))
    return full.select("level", "unit", "index", "quintile", c("n").cast("long").alias("n"),
                       den.cast("long").alias("denominator"),
                       rounded_percent(c("n"), den).alias("percent"))


def deprivation_frequencies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions over deprivation quintiles of each national index, per unit."""
    return deprivation_frequencies(analysis_from_source(spark, source_dir))


SENSITIVITY_PAIRS = [(1, 2), (1, 3), (2, 3), (1, 4)]
CLASS_LEVELS = SEVERITY_LEVELS + ["Missing"]


def severity_sensitivity(classified: DataFrame) -> DataFrame:
    pairs = [
        F.struct(F.lit(a).alias("variant_a"), F.lit(b).alias("variant_b"),
                 F.coalesce(c(f"severity{a}"), F.lit("Missing")).alias("class_a"),
                 F.coalesce(c(f"severity{b}"), F.lit("Missing")).alias("class_b"))
        for a, b in SENSITIVITY_PAIRS
    ]
    long = classified.select(F.inline(F.array(*pairs)))
    counts = long.groupBy("variant_a", "variant_b", "class_a", "class_b").agg(
        F.count(F.lit(1)).alias("n"))
    spark = classified.sparkSession
    grid = spark.createDataFrame(
        [(a, b, x, y) for a, b in SENSITIVITY_PAIRS for x in CLASS_LEVELS for y in CLASS_LEVELS],
        "variant_a int, variant_b int, class_a string, class_b string")
    full = grid.join(counts, ["variant_a", "variant_b", "class_a", "class_b"], "left").fillna(
        0, subset=["n"])
    table = _with_margins(full, ["variant_a", "variant_b"], "class_a", "class_b")
    return table.select("variant_a", "variant_b", "class_a", "class_b",
                        c("n").cast("long").alias("n"))


def severity_sensitivity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How admissions move between severity classes under pairs of definitions."""
    return severity_sensitivity(with_severity(with_pef_baseline(
        cohort_from_source(spark, source_dir))))


def pef_band_ranges(measured: DataFrame) -> DataFrame:
    rows = measured.where(c("pef_percent").isNotNull())
    bands = [F.struct(F.lit("split75").alias("band_kind"), c("pef_band").alias("band")),
             F.struct(F.lit("severity").alias("band_kind"),
                      c("pef_severity_band").alias("band"))]
    long = rows.select("pef_percent", F.inline(F.array(*bands))).where(c("band").isNotNull())
    return long.groupBy("band_kind", "band").agg(
        F.count(F.lit(1)).alias("n"), F.min("pef_percent").alias("min"),
        F.max("pef_percent").alias("max"), F.avg("pef_percent").alias("mean"),
        F.percentile("pef_percent", 0.5).alias("median"))


def pef_band_ranges_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range, mean and median of peak-flow percent within each band."""
    return pef_band_ranges(with_severity(with_pef_baseline(cohort_from_source(spark,
                                                                               source_dir))))


PROFILED = ["age", "heart_rate", "resp_rate", "spo2", "pef", "best_pef", "predicted_pef",
            "stay_days"]


def profile_columns(cohort: DataFrame) -> DataFrame:
    long = melt(cohort, [], {k: c(k) for k in PROFILED}, "column", "value", cast="double")
    v = c("value")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return long.groupBy("column").agg(
        F.count(v).alias("n"), F.count_if(v.isNull()).alias("missing"), F.min(v).alias("min"),
        q.alias("_q"), F.avg(v).alias("mean"), F.max(v).alias("max"),
    ).select("column", c("n").cast("long").alias("n"), c("missing").cast("long").alias("missing"),
             "min", c("_q")[0].alias("q1"), c("_q")[1].alias("median"), "mean",
             c("_q")[2].alias("q3"), "max")


def profile_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count, range, quartiles and mean of the cohort's numeric columns."""
    return profile_columns(cohort_from_source(spark, source_dir))


def _delays_long(cohort: DataFrame) -> DataFrame:
    return melt(cohort, ["record_id"], {e: c(f"{e}_min") for e in TIMED_EVENTS}, "event",
                "minutes", cast="long")


def extreme_delays(cohort: DataFrame, k: int = 10) -> DataFrame:
    long = _delays_long(cohort).where(c("minutes").isNotNull())
    ends = [F.struct(F.lit("smallest").alias("end"), c("minutes").alias("_key")),
            F.struct(F.lit("largest").alias("end"), (-c("minutes")).alias("_key"))]
    both = long.select("event", "record_id", "minutes", F.inline(F.array(*ends)))
    ranked = top_k_per_group(both, ["event", "end"], [c("_key"), c("record_id")], k)
    return ranked.select("event", "end", c("rank").cast("int").alias("rank"), "record_id",
                         "minutes")


def extreme_delays_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten shortest and ten longest delays of each timed care event."""
    return extreme_delays(cohort_from_source(spark, source_dir))


def delay_histograms(cohort: DataFrame) -> DataFrame:
    return histogram(_delays_long(cohort), ["event"], "minutes", 60, 48).select(
        "event", "bin", "lower_min", "upper_min", "n")


def delay_histograms_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly histogram of delays from arrival over the first 48 hours."""
    return delay_histograms(cohort_from_source(spark, source_dir))


def _is_one(flag: str):
    return F.coalesce(c(flag) == 1, F.lit(False))


def element_flag_agreement(cohort: DataFrame) -> DataFrame:
    from wardlight.operators.quality import count_checks

    is1 = _is_one
    any8 = is1(ELEMENT_FLAGS[0])
    for f in ELEMENT_FLAGS[1:]:
        any8 = any8 | is1(f)
    text = c("discharge_elements")
    none_text = text == "None"
    blank_or_none = text.isin("", "None")
    checks = {
        "any_flag": any8,
        "none_text": none_text,
        "none_with_flags": is1("el_none") & any8,
        "none_text_flag_0": none_text & ~is1("el_none"),
        "flags_no_text": any8 & blank_or_none,
        "text_no_flags": text.isNotNull() & ~blank_or_none & ~any8 & ~is1("el_none"),
    }
    return count_checks(cohort, checks, "kind")


def element_flag_agreement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement between the discharge-element text answer and the element flags."""
    return element_flag_agreement(cohort_from_source(spark, source_dir))
