"""Lasting tables over all submissions: integer keys, and the latest copy of each record.

Both cover every submission, without exclusion rules, and are extended as submissions
arrive instead of being rebuilt.
"""

from __future__ import annotations

import json
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.keys import global_row_number
from wardlight.session import scratch_path
from wardlight.sources.readers import read_table
from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.sinks import table_path
from wardlight.sources.store import complete_builds, delivery_of, input_fingerprint, load_deliveries, write_build

IDENTIFIERS = {"patient": "patient_id", "record": "record_id"}


def number_new_identifiers(submissions: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Keys for the identifiers in ``submissions`` that ``registry`` doesn't hold yet.

    New keys follow the highest one given so far, in order of first delivery, so loading
    several deliveries at once or one by one gives the same keys.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("identifier"))
                               for kind, column in IDENTIFIERS.items()]))
    found = submissions.select(delivery_of().alias("month"), pairs).where("identifier is not null")
    new = found.groupBy("kind", "identifier").agg(F.min("month").alias("first_delivery"))
    last = 0
    if registry is not None:
        new = new.join(registry, ["kind", "identifier"], "left_anti")
        last = registry.agg(F.max("key")).first()[0] or 0
    numbered = global_row_number(new, ["first_delivery", "kind", "identifier"], "position")
    return numbered.select("kind", "identifier", "first_delivery", (F.col("position") + last).alias("key"))


def extend_key_registry(spark: SparkSession, location: str, submissions: DataFrame) -> DataFrame:
    """The key registry at ``location``, with keys for all new deliveries in ``submissions``."""
    return load_deliveries(spark, location, submissions, number_new_identifiers)


def key_registry_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting integer keys of all patients and records, kept as a table."""
    source = input_fingerprint(spark, [os.path.join(source_dir, "admissions.parquet")])
    return extend_key_registry(spark, table_path(spark, "keys", source),
                               read_table(spark, source_dir, "admissions"))


def newest_and_oldest(submissions: DataFrame) -> DataFrame:
    """First and latest copy of every record, and all times at which it was submitted.

    ``first`` is NULL where the record was submitted once.  Submissions are dealt by record
    first, so that each moves once and not as two copies.
    """
    copy = F.struct(*[c for c in submissions.columns if c != "record_id"])
    records = submissions.repartition("record_id").groupBy("record_id").agg(
        F.max_by(copy, "submitted_at").alias("latest"), F.min_by(copy, "submitted_at").alias("first"),
        F.collect_set("submitted_at").alias("times"))
    return records.withColumn("first", F.when(F.size("times") > 1, F.col("first")))


def follow_submissions(submissions: DataFrame, location: str) -> None:
    """Take in all submissions that have arrived in a stream since the last call.

    Spark keeps the place in the stream under ``location/progress``.  Each batch writes what
    it says of its records to a new folder and marks it complete; ``current_records`` puts
    the batches together, so no record has to stay in memory.  A batch done again after a
    stop writes the same rows once more, which changes nothing.
    """
    def keep(batch: DataFrame, _: int) -> None:
        write_build(newest_and_oldest(batch), posixpath.join(location, "records"))

    query = submissions.writeStream.foreachBatch(keep).option(
        "checkpointLocation", posixpath.join(location, "progress")).trigger(availableNow=True).start()
    query.awaitTermination()


def current_records(spark: SparkSession, location: str) -> DataFrame:
    """First and latest copy of every record over all batches, as ``newest_and_oldest``."""
    builds = complete_builds(spark, posixpath.join(location, "records"))
    rows = spark.read.schema(builds[0].schema).parquet(*[b.path for b in builds])
    if len(builds) == 1:
        return rows
    first = F.coalesce("first", "latest")
    records = rows.groupBy("record_id").agg(
        F.max_by("latest", "latest.submitted_at").alias("latest"),
        F.min_by(first, first["submitted_at"]).alias("first"),
        F.array_distinct(F.flatten(F.collect_list("times"))).alias("times"))
    return records.withColumn("first", F.when(F.size("times") > 1, F.col("first")))


def amendments(records: DataFrame) -> DataFrame:
    """When each record was submitted, and which answers changed since the first time."""
    answers = sorted(c for c in records.schema["latest"].dataType.names if c != "submitted_at")
    first = F.coalesce("first", "latest")
    changed = [F.when(~F.col("latest")[c].eqNullSafe(first[c]), c) for c in answers]
    return records.select(
        "record_id", F.col("latest.hospital_code").alias("hospital_code"),
        F.col("latest.submitted_at").alias("submitted_at"), first["submitted_at"].alias("first_submitted_at"),
        F.size("times").cast("long").alias("submissions"),
        F.array_compact(F.array(*changed)).alias("amended"))


def current_records_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest copy of every record, followed as a stream, and what was amended."""
    location = scratch_path(spark, "records")
    # The pattern lets Spark follow a single file as well as a folder of files.
    stream = spark.readStream.schema(SCHEMAS["admissions"]).parquet(os.path.join(source_dir, "admissions.parquet*"))
    follow_submissions(stream, location)
    return amendments(current_records(spark, location))
