"""Boundary cases of parsing, rules and derived measures on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from wardlight.functions.numeric import rounded_percent
from wardlight.functions.temporal import clock_minutes, day_month_year, time_slot, within_target
from wardlight.operators.quality import drop_all_duplicates
from wardlight.plans import cohort as C
from wardlight.plans import measures as M
from wardlight.sources.schemas import ADMISSIONS


def test_dates_parse_day_month_year_only(spark):
    rows = [("06/11/2018",), ("6/1/2019",), ("31/02/2019",), ("2018-12-05",), ("",), (None,),
            ("06/11/2018 ",), ("unknown",)]
    out = spark.createDataFrame(rows, "d string").select(day_month_year(F.col("d")).alias("x"))
    got = [r.x for r in out.collect()]
    assert got == [dt.date(2018, 11, 6), dt.date(2019, 1, 6), None, None, None, None, None, None]


def test_times_parse_hour_minute_only(spark):
    rows = [("9:05",), ("23:59",), ("24:10",), ("9.30",), ("??",), ("",), (None,), ("1:1",),
            ("00:00",)]
    out = spark.createDataFrame(rows, "t string").select(clock_minutes(F.col("t")).alias("x"))
    assert [r.x for r in out.collect()] == [545, 1439, None, None, None, None, None, None, 0]


def test_one_hour_target_and_slots(spark):
    df = spark.createDataFrame([(-30,), (0,), (60,), (61,), (None,), (-1440,)], "m int")
    got = [r.x for r in df.select(within_target(F.col("m"), 60).alias("x")).collect()]
    assert got == [True, True, True, False, None, None]
    slots = spark.createDataFrame([(0,), (119,), (120,), (1439,)], "m int")
    assert [r.s for r in slots.select(time_slot(F.col("m")).alias("s")).collect()] == [0, 0, 1, 11]


def test_rounding_is_half_even_from_integers(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (3, 0), (2, 3)], "n int, d int")
    out = df.select(rounded_percent("n", "d", 1).alias("p1"),
                    rounded_percent("n", "d", 0).alias("p0")).collect()
    assert [r.p1 for r in out] == [6.2, 12.5, None, 66.7]
    assert [r.p0 for r in out] == [6, 12, None, 67]


def _admission(**values):
    base = {f.name: None for f in ADMISSIONS.fields}
    base.update(record_id="R1", patient_id="P1", hospital_code="H1", arrival_date="01/12/2018",
                arrival_time="10:00", pef_status="", review="Yes", steroids="Yes",
                agonist="Yes", life_status="Alive", discharge_elements="None",
                submitted_at=dt.datetime(2019, 1, 1))
    base.update(values)
    return tuple(base[f.name] for f in ADMISSIONS.fields)


def _failed(spark, rows):
    df = spark.createDataFrame(rows, ADMISSIONS)
    return [r.failed_rule for r in C.flag_rules(df).orderBy("record_id").collect()]


def test_period_and_range_rules(spark):
    rows = [_admission(record_id=f"R{i}", arrival_date=d) for i, d in
            enumerate(["31/10/2018", "01/11/2018", "31/03/2019", "01/04/2019", ""])]
    assert _failed(spark, rows) == [2, None, None, 3, 2]
    rows = [_admission(record_id=f"R{i}", heart_rate=h) for i, h in
            enumerate([-1, 0, 200, 201, None])]
    assert _failed(spark, rows) == [4, None, None, 5, None]


def test_early_peak_flow_and_review_rules(spark):
    rows = [
        _admission(record_id="R0", pef=300, pef_date="01/12/2018", pef_time="08:59"),
        _admission(record_id="R1", pef=300, pef_date="01/12/2018", pef_time="09:00"),
        _admission(record_id="R2", pef=300, pef_date="01/12/2018", pef_time=""),
        _admission(record_id="R3", review="No", review_date="", review_time=""),
        _admission(record_id="R4", review="No", review_date="", review_time="11:00"),
    ]
    assert _failed(spark, rows) == [13, None, None, None, 15]


def test_repeated_visits_leave_no_copy(spark):
    df = spark.createDataFrame(
        [("P1", "d1", 1), ("P1", "d1", 2), ("P2", "d1", 3), ("P2", "d1", 4), ("P2", "d1", 5),
         ("P3", "d1", 6), (None, "d1", 7), (None, "d1", 8)],
        "p string, d string, v int")
    kept = drop_all_duplicates(df, ["p", "d"]).collect()
    assert [r.v for r in kept] == [6]


def test_valid_row_survives_when_its_twin_is_excluded(spark):
    rows = [_admission(record_id="R1"), _admission(record_id="R2", heart_rate=500)]
    df = spark.createDataFrame(rows, ADMISSIONS)
    assert [r.record_id for r in C.build_cohort(df).collect()] == ["R1"]


def test_severity_variants_and_bands(spark):
    rows = [
        # normal signs, too unwell for peak flow
        _admission(record_id="R0", heart_rate=80, resp_rate=20, spo2=95,
                   pef_status="Patient too unwell"),
        # heart rate missing, other signs normal
        _admission(record_id="R1", resp_rate=20, spo2=95, pef=400, best_pef=500),
        # heart rate missing, low oxygen
        _admission(record_id="R2", resp_rate=20, spo2=90, pef=400, best_pef=500),
        # peak flow band edges: 32.9, 33, 50, 50.1 percent
        _admission(record_id="R3", heart_rate=80, resp_rate=20, spo2=95, pef=329, best_pef=1000),
        _admission(record_id="R4", heart_rate=80, resp_rate=20, spo2=95, pef=330, best_pef=1000),
        _admission(record_id="R5", heart_rate=80, resp_rate=20, spo2=95, pef=500, best_pef=1000),
        _admission(record_id="R6", heart_rate=80, resp_rate=20, spo2=95, pef=501, best_pef=1000),
        _admission(record_id="R7", heart_rate=109, resp_rate=25, spo2=92, pef=900, best_pef=1000),
    ]
    df = M.with_severity(M.with_pef_baseline(C.with_timeline(spark.createDataFrame(rows,
                                                                                   ADMISSIONS))))
    got = {r.record_id: r for r in df.collect()}
    assert [got["R0"][f"severity{i}"] for i in (1, 2, 3, 4)] == ["Moderate", None, "Moderate",
                                                                 "Severe"]
    assert got["R1"].severity1 is None and got["R2"].severity1 == "LT"
    assert [got[f"R{i}"].pef_severity_band for i in (3, 4, 5, 6)] == ["LT", "Severe", "Severe",
                                                                      "Moderate"]
    assert (got["R7"].heart_band, got["R7"].resp_band, got["R7"].oxygen_band) == (
        "Normal", "High", "Normal")


def test_good_practice_composite(spark):
    elements = dict(el_inhaler=1, el_medication=1, el_adherence=1, el_action_plan=1,
                    el_triggers=0, el_tobacco=0, el_community=1, el_specialist=0)
    rows = [
        _admission(record_id="R0", smoking="Never smoked", **elements),
        _admission(record_id="R1", smoking="Current smoker", **elements),
        _admission(record_id="R2", smoking="Never smoked", life_status="Died as inpatient",
                   **elements),
        _admission(record_id="R3", smoking="Never smoked", **{**elements, "el_inhaler": None}),
        _admission(record_id="R4", smoking="Never smoked",
                   **{**elements, "el_inhaler": None, "el_adherence": 0}),
    ]
    df = M.with_good_practice(spark.createDataFrame(rows, ADMISSIONS)).orderBy("record_id")
    assert [r.good_practice_care for r in df.collect()] == [1, 0, None, None, 0]
