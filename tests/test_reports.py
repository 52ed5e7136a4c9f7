"""Report layer: units add up, layouts are complete, exports round-trip."""

import os

import pytest
from pyspark.sql import functions as F
from wardlight.plans import reports, summaries
from wardlight.plans.measures import analysis_from_source


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_country_and_hospital_counts_sum_to_all(spark, folder):
    analysis = analysis_from_source(spark, folder)
    q = summaries.arrival_grid(analysis)
    totals = {lv: r.s for lv, r in [(r.level, r) for r in
              q.groupBy("level").agg({"n": "sum"}).withColumnRenamed("sum(n)", "s").collect()]}
    assert totals["hospital"] == totals["all"]
    assert totals["country"] <= totals["all"]


def test_national_report_rows_and_labels(spark, folder):
    national = reports.national_report_query(spark, folder).toPandas()
    assert national["unit"].iloc[0] is not None
    assert set(national["unit_level"]) == {"all", "country"}
    assert (national["cases_n"][national["unit"] == "All"].iloc[0]
            >= national["cases_n"][national["unit"] != "All"].max())
    assert {"age_n", "age_median", "gender_N", "severity4_N"} <= set(national.columns)
    assert len(national.columns) == len(set(c.lower() for c in national.columns))


def test_admissions_of_unknown_hospitals_keep_their_cells(spark, data_dir):
    analysis = analysis_from_source(spark, os.path.join(data_dir, "sf0.001"))
    unknown = analysis.limit(40).withColumns({"hospital_code": F.lit(None).cast("string"),
                                              "country": F.lit(None).cast("string")})
    grid = summaries.arrival_grid(unknown).where("level = 'hospital' and unit is null")
    assert grid.count() == 84
    assert grid.agg({"n": "sum"}).first()[0] == unknown.where("arrival_slot is not null").count()


def test_layout_does_not_follow_the_answers_seen(spark, data_dir):
    analysis = analysis_from_source(spark, os.path.join(data_dir, "sf0.001"))
    few = analysis.where("country = 'Wales'").limit(5).withColumn("gender", F.lit("Unlisted"))
    long = reports.report_measures_long(few)
    assert {r.name for r in reports._cells(long).select("name").distinct().collect()} <= set(reports.report_columns(True))
    wide = reports.widen_report(long, reports._labels(few, True, True))
    assert wide.columns[-len(reports.report_columns(True)):] == list(reports.report_columns(True))
    # An answer that the form doesn't offer still counts.
    row = wide.where("unit = 'All'").first()
    assert (row["gender_N"], row["gender_Female_n"], row["gender_Other answer_n"]) == (5, 0, 5)


def test_report_cells_equal_hand_counts(spark, data_dir):
    analysis = analysis_from_source(spark, os.path.join(data_dir, "sf0.001"))
    row = reports.national_report_query(spark, os.path.join(data_dir, "sf0.001")).where("unit = 'Wales'").first()
    rows = [r for r in analysis.collect() if r.country == "Wales"]
    assert row["cases_n"] == len(rows)
    assert row["gender_Female_n"] == sum(r.gender == "Female" for r in rows)
    assert row["review_Yes_perc"] == pytest.approx(100 * sum(r.review == "Yes" for r in rows) / len(rows), abs=0.0501)
    assert row["Monday_with_3_arrivals_n"] == sum((r.arrival_weekday, r.arrival_slot) == ("Monday", 3) for r in rows)
    assert row["Yes_with_Severe_severity_review_n"] == sum((r.review, r.severity4) == ("Yes", "Severe") for r in rows)
    assert row["No_with_1_discharge_by_review_el_inhaler_n"] == sum(
        (r.review, r.el_inhaler) == ("No", 1) and r.life_status != "Died as inpatient" for r in rows)
    sizes = {}
    for r in rows:
        sizes[r.hospital_code] = sizes.get(r.hospital_code, 0) + 1
    ordered = sorted(sizes.values())
    place = 0.25 * (len(ordered) - 1)
    low = ordered[int(place)]
    assert row["admissions_per_hospital_lo_quart"] == low + (place % 1) * (ordered[int(place) + 1] - low)


def test_missing_answers_can_be_a_level(spark):
    from wardlight.operators.summaries import crosstab, frequency_table

    df = spark.createDataFrame([("u", "a", "x"), ("u", None, "x"), ("u", "a", None)], "g string, r string, k string")
    found = {r.level: (r.n, r.denominator) for r in frequency_table(df, ["g"], {"r": F.col("r")}, missing="none").collect()}
    assert found == {"a": (2, 3), "none": (1, 3)}
    cells = {(r.r, r.k): r.n for r in crosstab(df, ["g"], "r", "k", ["a"], ["x"], missing="none").collect()}
    assert cells == {("a", "x"): 1, ("a", "none"): 1, ("none", "x"): 1, ("none", "none"): 0}
