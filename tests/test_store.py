"""Stored tables are built once, and hold what was put into them."""

import pytest

from wardlight.plans.cohort import with_broken_rules
from wardlight.plans.followup import readmissions
from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.store import stored_table, write_build


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "source.parquet")
    spark.range(3).write.parquet(path)
    return path


def test_second_call_reads_the_first_build(spark, source):
    builds = []

    def build():
        builds.append(1)
        return spark.range(5)

    tables = [stored_table(spark, "numbers", [source], build) for _ in range(3)]
    assert len(builds) == 1
    assert [t.count() for t in tables] == [5, 5, 5]
    stored_table(spark, "numbers", [source], build, rebuild=True)
    assert len(builds) == 2


def test_changed_input_is_built_anew(spark, source):
    first = stored_table(spark, "changing", [source], lambda: spark.range(1))
    spark.range(4).write.mode("append").parquet(source)
    second = stored_table(spark, "changing", [source], lambda: spark.range(2))
    assert (first.count(), second.count()) == (1, 2)


def test_blank_and_missing_partition_values_stay_apart(spark, source):
    rows = [("", 1), (None, 2), ("A1", 3), ("007", 4)]
    for _ in range(2):
        table = stored_table(spark, "codes", [source], lambda: spark.createDataFrame(rows, "code string, n int"),
                             partition_by="code")
        assert table.columns == ["code", "n"]
        assert sorted(map(tuple, table.collect()), key=lambda r: r[1]) == rows


def test_rows_to_deal_out_are_read_in_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardlight.session.DEALT_READ", "1k")
    path, setting = str(tmp_path / "wide.parquet"), "spark.sql.files.maxPartitionBytes"
    spark.range(400).repartition(4).write.parquet(path)
    before = spark.conf.get(setting)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        rows = spark.read.parquet(path).selectExpr("id", "id % 3 code", "spark_partition_id() reader")
        assert rows.select("reader").distinct().count() == 1
        kept = write_build(rows.repartition("code"), str(tmp_path / "kept"), "code", dealt=True).read(spark)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert kept.select("reader").distinct().count() >= 4
    assert kept.count() == 400 and spark.conf.get(setting) == before


def admission(**answers):
    """A made-up admission that breaks no rule, with the given answers changed."""
    blank = {f.name: "" if f.dataType.simpleString() == "string" else None for f in SCHEMAS["admissions"]}
    return {**blank, "record_id": "r", "patient_id": "p", "hospital_code": "H", "arrival_date": "1/12/2018",
            "arrival_time": "10:00", "life_status": "Alive", "discharge_elements": "None",
            "discharge_date": "3/12/2018", **answers}


def admissions(spark, rows):
    schema = SCHEMAS["admissions"]
    return spark.createDataFrame([tuple(admission(**r)[n] for n in schema.names) for r in rows], schema)


def test_repeated_visits_without_a_patient_are_reported(spark):
    raw = admissions(spark, [{"record_id": "a", "patient_id": None}, {"record_id": "b", "patient_id": None},
                             {"record_id": "c"}])
    found = {r.record_id: r.broken_rules for r in with_broken_rules(raw).collect()}
    assert found == {"a": [20], "b": [20]}


def test_stay_without_a_patient_counts_as_a_stay(spark):
    from wardlight.plans.cohort import build_cohort

    cohort = build_cohort(admissions(spark, [{"record_id": "a", "patient_id": None}, {"record_id": "b"}]))
    units = readmissions(cohort.selectExpr("*", "'England' AS country")).where("level = 'all'").collect()
    assert [(u.stays, u.readmitted) for u in units] == [(2, 0)]
