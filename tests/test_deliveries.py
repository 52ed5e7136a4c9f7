"""Tables that grow with each delivery equal those built from everything at once."""

import os

import pytest
from pyspark.sql import functions as F

from wardlight.plans import registry
from wardlight.plans.cohort import build_cohort, refresh_cohort
from wardlight.sources.readers import read_table

MONTHS = ["2018-12-01", "2019-02-01", "2030-01-01"]


@pytest.fixture(scope="module")
def submissions(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "admissions")


def test_refreshed_cohort_equals_a_full_build(spark, submissions, tmp_path):
    for month in MONTHS:
        so_far = submissions.where(F.col("submitted_at") < month)
        refreshed = refresh_cohort(spark, str(tmp_path), so_far)
        rebuilt = build_cohort(so_far).select(*refreshed.columns)
        assert refreshed.exceptAll(rebuilt).count() == rebuilt.exceptAll(refreshed).count() == 0
    again = refresh_cohort(spark, str(tmp_path), submissions)
    assert again.count() == refreshed.count()


def test_keys_last_when_later_deliveries_arrive(spark, submissions, tmp_path):
    before = {}
    for month in MONTHS:
        table = registry.extend_key_registry(spark, str(tmp_path / "steps"), submissions.where(F.col("submitted_at") < month))
        keys = {(r.kind, r.identifier): (r.key, r.first_delivery) for r in table.collect()}
        assert before.items() <= keys.items()
        assert len({k for k, _ in keys.values()}) == len(keys)
        before = keys
    by_key = [first for _, first in sorted(keys.values())]
    assert by_key == sorted(by_key)
    at_once = registry.extend_key_registry(spark, str(tmp_path / "once"), submissions)
    assert {(r.kind, r.identifier): (r.key, r.first_delivery) for r in at_once.collect()} == keys
    repeated = registry.extend_key_registry(spark, str(tmp_path / "once"), submissions)
    assert repeated.count() == len(keys)


def test_stopped_stream_neither_loses_nor_repeats_submissions(spark, submissions, tmp_path, monkeypatch):
    inbox, place = str(tmp_path / "inbox"), str(tmp_path / "place")
    parts = submissions.randomSplit([1.0, 1.0, 1.0], seed=5)

    def follow():
        stream = spark.readStream.schema(submissions.schema).parquet(inbox)
        registry.follow_submissions(stream, place)

    parts[0].write.parquet(inbox)
    follow()
    parts[1].write.mode("append").parquet(inbox)
    write = registry.write_build

    def write_then_stop(*args):
        write(*args)
        raise RuntimeError("stopped for the test after the rows were written")

    monkeypatch.setattr(registry, "write_build", write_then_stop)
    with pytest.raises(Exception, match="stopped for the test"):
        follow()
    monkeypatch.setattr(registry, "write_build", write)
    parts[2].write.mode("append").parquet(inbox)
    follow()
    follow()
    columns = ["record_id", "submitted_at", "first_submitted_at", "submissions", "amended"]
    found = registry.amendments(registry.current_records(spark, place)).select(*columns)
    whole = registry.amendments(registry.newest_and_oldest(submissions)).select(*columns)
    assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0


def test_followed_records_are_kept_in_files_only(spark, submissions, tmp_path):
    inbox, place = str(tmp_path / "inbox"), str(tmp_path / "place")
    submissions.write.parquet(inbox)
    registry.follow_submissions(spark.readStream.schema(submissions.schema).parquet(inbox), place)
    assert os.path.isdir(f"{place}/records") and not os.path.exists(f"{place}/progress/state")
