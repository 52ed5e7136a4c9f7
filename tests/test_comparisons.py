"""Comparisons between hospitals and areas: known answers, and sums over all hospitals."""

import math
import os

import pytest
from pyspark.sql import functions as F
from wardlight.plans import comparisons
from wardlight.plans.measures import analysis_from_source


@pytest.fixture(scope="module")
def analysis(spark, data_dir):
    return analysis_from_source(spark, os.path.join(data_dir, "sf0.001"))


def test_expected_stays_sum_to_observed_ones(analysis):
    rows = comparisons.adjusted_stay_by_hospital(analysis).collect()
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.observed for r in rows), rel=1e-9)
    assert all(0 < r.expected < r.admissions for r in rows)


def test_nothing_is_expected_without_a_unique_fit(analysis):
    same_age = analysis.withColumn("age_centred", F.lit(0.0))
    found = comparisons.adjusted_stay_by_hospital(same_age).agg(
        F.count("expected"), F.count("z"), F.sum("admissions")).first()
    assert found[0] == found[1] == 0 < found[2]


def test_a_class_without_rows_has_no_term(analysis):
    rows = comparisons.adjusted_stay_by_hospital(analysis.where("severity4 <> 'LT'")).collect()
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.observed for r in rows), rel=1e-9)


def test_outliers_follow_the_limits(spark):
    # Made-up hospitals: one far below a rate of 0.8, which the others keep.
    bench = spark.createDataFrame([("low", 30, 50), ("rest", 1570, 1950), ("none", 0, 0)], "hospital_code string, n int, d int")
    bench = bench.selectExpr("hospital_code", *[f"{x} AS {s}_{x}" for s in ("tobacco", "pef", "care") for x in "nd"])
    found = {r.hospital_code: r for r in comparisons.hospital_outliers(bench).where("standard = 'pef'").collect()}
    assert found["low"].target == 0.8 and found["low"].status == "alarm"
    assert found["low"].z == pytest.approx(-3.535534, abs=1e-6)
    assert found["none"].status is None and found["none"].rate is None
