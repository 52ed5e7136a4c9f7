"""From the raw admission extract to the validated audit cohort.

The audit keeps admissions that arrived within the audit period, carry
plausible vital signs and consistent answers, and are not repeated: when the
same patient has more than one surviving record for the same arrival date,
none of them is kept because the true record cannot be told apart.
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.temporal import (
    clock_minutes,
    day_month_year,
    epoch_minutes,
    event_timestamp,
)
from wardlight.operators.quality import (
    count_checks,
    drop_all_duplicates,
    event_order_check,
    exclusion_funnel,
    first_failed_rule,
    keep_all_duplicates,
)
from wardlight.sources.readers import read_table
from wardlight.sources.sinks import table_path
from wardlight.sources.store import delivery_of, input_fingerprint, load_deliveries, stored_table, write_build

# The audit period: arrivals from 1 November 2018 to 31 March 2019 inclusive.
PERIOD_START = dt.date(2018, 11, 1)
PERIOD_END = dt.date(2019, 3, 31)

# Care events recorded as a date and a time on each admission, arrival first.
EVENTS = ["arrival", "pef", "review", "steroids", "agonist", "discharge"]
# Events timed from arrival.
TIMED_EVENTS = ["pef", "review", "steroids", "agonist"]

# Peak flow may be taken up to this many minutes before the recorded arrival.
EARLY_PEF_TOLERANCE = 60

# Patient and arrival date identify a visit; repeats are removed.
VISIT_KEYS = ["patient_id", "arrival_date"]
# The same in stored rows, where ``arrival_date`` is the entered text.
STORED_VISIT_KEYS = ["patient_id", "arrival_day"]
DEDUP_RULE = 20


def with_events(raw: DataFrame) -> DataFrame:
    """Add ``e_day`` (date) and ``e_clock`` (minute of day) of each event ``e``.

    The twelve text fields are parsed in one single-row generator, so each is
    parsed exactly once per row: later rules and filters refer to the
    generated columns and the optimizer cannot copy the parsing into each of
    them.
    """
    parsed = []
    for e in EVENTS:
        parsed.append(day_month_year(F.col(f"{e}_date")).alias(f"{e}_day"))
        parsed.append(clock_minutes(F.col(f"{e}_time")).alias(f"{e}_clock"))
    return raw.select("*", F.inline(F.array(F.struct(*parsed))))


def with_delays(df: DataFrame) -> DataFrame:
    """Add what follows from the day and clock of each event.

    ``e_epoch`` (wall-clock minutes since 1970) and ``e_at`` (timestamp) of each event
    ``e``, then delays ``<e>_min`` from arrival and ``stay_days``.  Stored tables leave
    these out, as they take more room than work.
    """
    cols = {}
    for e in EVENTS:
        day, clock = F.col(f"{e}_day"), F.col(f"{e}_clock")
        cols[f"{e}_epoch"] = epoch_minutes(day, clock)
        cols[f"{e}_at"] = event_timestamp(day, clock)
    df = df.withColumns(cols)
    delays = {f"{e}_min": F.col(f"{e}_epoch") - F.col("arrival_epoch") for e in TIMED_EVENTS}
    delays["stay_days"] = F.datediff(F.col("discharge_day"), F.col("arrival_day"))
    return df.withColumns(delays)


def with_timeline(raw: DataFrame) -> DataFrame:
    """Add all typed event columns to the raw extract."""
    return with_delays(with_events(raw))


def _given(event: str):
    return F.col(f"{event}_day").isNotNull() | F.col(f"{event}_clock").isNotNull()


def exclusion_rules():
    """The twenty exclusion rules in order: ``(number, name, violation)``.

    Rule 20 (repeated patient and arrival date) applies to the survivors of
    rules 1-19 and is listed without a row-level condition.
    """
    c = F.col
    return [
        (1, "invalid_id", c("invalid_id").isNotNull()),
        (2, "arrival_before_period",
         c("arrival_day").isNull() | (c("arrival_day") < F.lit(PERIOD_START))),
        (3, "arrival_after_period", c("arrival_day") > F.lit(PERIOD_END)),
        (4, "heart_rate_low", c("heart_rate") < 0),
        (5, "heart_rate_high", c("heart_rate") > 200),
        (6, "resp_rate_low", c("resp_rate") < 0),
        (7, "resp_rate_high", c("resp_rate") > 60),
        (8, "spo2_low", c("spo2") < 60),
        (9, "spo2_high", c("spo2") > 100),
        (10, "pef_with_not_taken_status",
         c("pef").isNotNull() & c("pef_status").isin("Not recorded", "Patient too unwell")),
        (11, "pef_date_marked_not_recorded",
         c("pef").isNotNull() & c("pef_day").isNotNull()
         & (c("pef_date_status") == "Not recorded")),
        (12, "pef_date_without_pef", c("pef").isNull() & c("pef_day").isNotNull()),
        (13, "pef_before_arrival", c("pef_min") < -EARLY_PEF_TOLERANCE),
        (14, "best_pef_marked_not_recorded",
         c("best_pef").isNotNull() & (c("best_pef_status") == "Not recorded")),
        (15, "review_no_but_timed", (c("review") == "No") & _given("review")),
        (16, "steroids_not_given_but_timed",
         (c("steroids") == "Not administered") & _given("steroids")),
        (17, "steroids_not_recorded_but_timed",
         (c("steroids") == "Not recorded") & _given("steroids")),
        (18, "agonist_not_recorded_but_timed",
         (c("agonist") == "Not recorded") & _given("agonist")),
        (19, "alive_without_discharge_elements",
         (c("life_status") == "Alive") & (F.coalesce("discharge_elements", F.lit("")) == "")),
        (DEDUP_RULE, "repeated_visit", None),
    ]


def flag_rules(raw: DataFrame) -> DataFrame:
    """Typed extract with ``failed_rule``: the first of rules 1-19 a row fails."""
    timed = with_timeline(raw)
    rules = [(n, cond) for n, _, cond in exclusion_rules() if cond is not None]
    return timed.withColumn("failed_rule", first_failed_rule(rules))


def sound_rows(raw: DataFrame) -> DataFrame:
    """Rows passing rules 1-19 as they are stored: all source columns, day and clock of events."""
    return flag_rules(raw).where(F.col("failed_rule").isNull()).select(*with_events(raw).columns)


def typed_rows(stored: DataFrame) -> DataFrame:
    """Stored rows with all typed columns; ``arrival_date`` becomes a date."""
    return _typed_dates(with_delays(stored))


def field_rule_survivors(raw: DataFrame) -> DataFrame:
    """Rows passing rules 1-19, typed; ``arrival_date`` becomes a date."""
    return typed_rows(sound_rows(raw))


def _typed_dates(df: DataFrame) -> DataFrame:
    # Keep the entered text under *_text and expose the parsed date under the
    # familiar column name.
    return df.withColumnRenamed("arrival_date", "arrival_date_text").withColumnRenamed(
        "arrival_day", "arrival_date"
    )


def build_cohort(raw: DataFrame) -> DataFrame:
    """The audit cohort: survivors of rules 1-19 whose visit key is not repeated."""
    return drop_all_duplicates(field_rule_survivors(raw), VISIT_KEYS)


def survivors_by_delivery(spark: SparkSession, location: str, submissions: DataFrame) -> DataFrame:
    """Rows that pass rules 1-19 (``sound_rows``), kept at ``location`` and extended by new deliveries.

    Only the submissions of new deliveries are parsed.  Visits repeated across deliveries
    are still all here; ``drop_all_duplicates`` gives the cohort.
    """
    return load_deliveries(spark, location, submissions, lambda rows, _: sound_rows(rows))


def refresh_cohort(spark: SparkSession, location: str, submissions: DataFrame) -> DataFrame:
    """The cohort of all deliveries so far, of which ``submissions`` may bring new ones.

    It equals the cohort built from all submissions at once: a new record that repeats an
    old visit takes the old one out too.  A new copy is kept at ``location``.
    """
    survivors = survivors_by_delivery(spark, posixpath.join(location, "survivors"), submissions)
    cohort = drop_all_duplicates(survivors, STORED_VISIT_KEYS, "hospital_code", survivors.count())
    build = write_build(cohort, posixpath.join(location, "cohort"), partition_by="hospital_code", dealt=True)
    return typed_rows(build.read(spark))


def cohort_from_source(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """The cohort of the extract under ``source_dir``, kept as a stored table.

    The table is partitioned by hospital and rebuilt only when the extract
    changes (or when ``rebuild`` is set).
    """
    source = os.path.join(source_dir, "admissions.parquet")
    raw = read_table(spark, source_dir, "admissions")
    return typed_rows(stored_table(
        spark, "cohort", [source],
        lambda: drop_all_duplicates(sound_rows(raw), STORED_VISIT_KEYS, "hospital_code", raw.count()),
        partition_by="hospital_code", rebuild=rebuild, dealt=True,
    ))


COHORT_COLUMNS = ["record_id", "patient_id", "hospital_code", "arrival_date", "arrival_at"]


def clean_cohort_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, de-duplicated cohort, written as a table partitioned by hospital.

    A new copy is always written here and read from then on; the other queries
    reuse it while the extract is unchanged.
    """
    return cohort_from_source(spark, source_dir, rebuild=True).select(*COHORT_COLUMNS)


def exclusion_funnel_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each exclusion rule removes from the survivors of the earlier rules."""
    flagged = flag_rules(read_table(spark, source_dir, "admissions"))
    numbers = [n for n, _, cond in exclusion_rules() if cond is not None]
    # The visit key uses the parsed arrival date, as the cohort does.
    keys = ["patient_id", "arrival_day"]
    return exclusion_funnel(flagged, "failed_rule", numbers, DEDUP_RULE, final_keys=keys)


def with_broken_rules(raw: DataFrame) -> DataFrame:
    """Extract rows that the cohort leaves out, with every rule they break.

    ``broken_rules`` holds the numbers of all of rules 1-19 that a row breaks by
    itself.  A row that breaks none, but shares patient and arrival date with
    another such row, has ``[20]``.
    """
    timed = with_timeline(raw)
    numbers = F.array(*[F.when(cond, n) for n, _, cond in exclusion_rules() if cond is not None])
    rows = timed.select(*raw.columns, "arrival_day",
                        F.filter(numbers, lambda n: n.isNotNull()).alias("broken_rules"))
    sound = F.size("broken_rules") == 0
    repeated = keep_all_duplicates(rows.where(sound), ["patient_id", "arrival_day"])
    return rows.where(~sound).unionByName(
        repeated.withColumn("broken_rules", F.array(F.lit(DEDUP_RULE))))


def cohort_changes(survivors: DataFrame, submissions: DataFrame) -> DataFrame:
    """How each monthly delivery changed the cohort, one row per delivery.

    A visit joins the cohort with its first delivery if that brings a single row for it,
    and leaves with the next delivery that brings another.  It never comes back, so two
    months per visit tell everything.
    """
    monthly = survivors.groupBy(*VISIT_KEYS, delivery_of().alias("month")).count()
    visits = monthly.groupBy(*VISIT_KEYS).agg(F.sort_array(F.collect_list(F.struct("month", "count"))).alias("m"))
    changes = visits.where("m[0].count = 1").select(F.inline(F.array(
        F.struct(F.col("m")[0]["month"].alias("delivery"), F.lit(1).alias("change")),
        F.struct(F.get("m", F.lit(1))["month"].alias("delivery"), F.lit(-1).alias("change")))))
    per_month = changes.groupBy("delivery").agg(F.count_if(F.col("change") == 1).alias("added"),
                                                F.count_if(F.col("change") == -1).alias("removed"))
    received = submissions.groupBy(delivery_of().alias("delivery")).agg(F.count(F.lit(1)).alias("received"))
    # One row per month, so the running size takes a single small task.
    upto = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return received.join(per_month, "delivery", "left").fillna(0, ["added", "removed"]).withColumn(
        "cohort", F.sum(F.col("added") - F.col("removed")).over(upto))


def cohort_by_delivery_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions that each monthly delivery added to the cohort and took out of it.

    The up-to-date cohort is kept as a table as well (``refresh_cohort``).
    """
    submissions = read_table(spark, source_dir, "admissions")
    source = input_fingerprint(spark, [os.path.join(source_dir, "admissions.parquet")])
    location = table_path(spark, "deliveries", source)
    refresh_cohort(spark, location, submissions)
    survivors = survivors_by_delivery(spark, posixpath.join(location, "survivors"), submissions)
    return cohort_changes(typed_rows(survivors), submissions)


def excluded_records_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions left out of the cohort and the rules they break, for correction.

    The excluded rows themselves are kept as a stored table with all source columns.
    """
    rows = stored_table(
        spark, "excluded", [os.path.join(source_dir, "admissions.parquet")],
        lambda: with_broken_rules(read_table(spark, source_dir, "admissions")))
    return rows.groupBy("record_id", "submitted_at").agg(
        F.min("hospital_code").alias("hospital_code"), F.count(F.lit(1)).alias("copies"),
        F.min("broken_rules").alias("broken_rules"),
    ).select("record_id", "submitted_at", "hospital_code", "copies",
             F.element_at("broken_rules", 1).alias("first_rule"), "broken_rules")


def repeated_visit_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient and arrival-date pairs held by several rows that pass rules 1-19."""
    survivors = field_rule_survivors(read_table(spark, source_dir, "admissions"))
    return (
        survivors.groupBy(*VISIT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("record_id").alias("records"),
        )
        .where(F.col("rows") > 1)
    )


def consistency_checks(cohort: DataFrame) -> DataFrame:
    """Counts of suspect but tolerated entries in the cohort."""
    c = F.col
    checks = {}
    for e in ["pef", "review", "steroids", "agonist", "discharge"]:
        checks[f"{e}_date_no_time"] = c(f"{e}_day").isNotNull() & c(f"{e}_clock").isNull()
    for e in ["review", "steroids", "agonist"]:
        checks[f"{e}_yes_no_date"] = (c(e) == "Yes") & c(f"{e}_day").isNull()
    checks["best_and_predicted"] = c("best_pef").isNotNull() & c("predicted_pef").isNotNull()
    checks["agonist_not_given_timed"] = (c("agonist") == "Not administered") & _given("agonist")
    checks["pef_without_baseline"] = (
        c("pef").isNotNull() & c("best_pef").isNull() & c("predicted_pef").isNull()
    )
    return count_checks(cohort, checks, "check")


def consistency_checks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows with suspect but tolerated entries, per check."""
    return consistency_checks(cohort_from_source(spark, source_dir))


# Ordered pairs of care events whose order is checked.
EVENT_PAIRS = [("arrival", e) for e in ["pef", "review", "steroids", "agonist", "discharge"]] + [
    (e, "discharge") for e in ["pef", "review", "steroids", "agonist"]
]


def event_order_checks(cohort: DataFrame) -> DataFrame:
    gaps = {f"{a}_{b}": F.col(f"{b}_epoch") - F.col(f"{a}_epoch") for a, b in EVENT_PAIRS}
    return event_order_check(cohort, gaps)


def event_order_checks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often one care event precedes, coincides with or follows another."""
    return event_order_checks(cohort_from_source(spark, source_dir))


TIMELINE_COLUMNS = (
    ["record_id"]
    + [f"{e}_at" for e in ["pef", "review", "steroids", "agonist", "discharge"]]
    + [f"{e}_min" for e in TIMED_EVENTS]
    + ["stay_days"]
)


def admission_timeline_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed event times, delays from arrival and length of stay per admission."""
    return cohort_from_source(spark, source_dir).select(*TIMELINE_COLUMNS)
