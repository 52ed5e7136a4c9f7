"""Derived tables kept between jobs, keyed by the inputs they came from.

Every report reads the same cohort and analysis table.  Rather than rebuild
them for each report, they are written once as Parquet under the shared
table folder, in a location named by a fingerprint of the input files
(path, size and modification time) and of this library's code.  Every build
goes to a folder of its own and the latest complete one is read, so jobs that
still read an earlier build are never disturbed.

Lasting tables grow instead: each monthly delivery of submissions adds its rows to
what earlier ones left (``load_deliveries``).
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.session import small_reads
from wardlight.sources.sinks import table_path

# The packages whose code decides what stored tables hold.
CODE = ("functions", "operators", "plans", "sources")


def code_fingerprint() -> str:
    """A digest of the code that builds stored tables."""
    digest = hashlib.sha1()
    for package in CODE:
        for module in sorted(files("wardlight").joinpath(package).iterdir(), key=lambda m: m.name):
            if module.name.endswith(".py"):
                digest.update(module.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the files under ``paths``: names, sizes, modification times.

    Spark lists the files and reduces them to one row; their contents aren't read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = listing.agg(F.count("path"), F.sum("length"), F.sum(each)).first()
    return hashlib.sha1(f"{code_fingerprint()} {tuple(map(str, row))}".encode()).hexdigest()[:20]


class Build(NamedTuple):
    """One complete copy, or part, of a stored table."""

    path: str
    schema: StructType
    deliveries: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)


def complete_builds(spark: SparkSession, location: str) -> list[Build]:
    """The complete builds at ``location``, oldest first.

    A build is described in a file that is written after its data, so what a stopped
    job left behind is never read.
    """
    try:
        marks = spark.read.text(posixpath.join(location, "mark-*")).select(
            "value", "_metadata.file_path", "_metadata.file_modification_time").collect()
    except AnalysisException:
        return []
    builds = []
    for mark in sorted(marks, key=lambda m: (m.file_modification_time, m.file_path)):
        said = json.loads(mark.value)
        builds.append(Build(posixpath.join(location, said["data"]), StructType.fromJson(said["schema"]),
                            said["deliveries"]))
    return builds


def write_build(df: DataFrame, location: str, partition_by: str | None = None,
                deliveries: Sequence[str] = (), dealt: bool = False) -> Build:
    """Write ``df`` to a new folder at ``location`` and mark it as complete.

    Folders are named by a copy of the column ``partition_by``: folder names can't tell
    blank values from missing ones, but the column itself can.  ``dealt`` says that the
    rows are already dealt to tasks by that column, so they need not move again.
    """
    spark, new = df.sparkSession, uuid.uuid4().hex
    build = Build(posixpath.join(location, f"data-{new}"), df.schema, list(deliveries))
    if partition_by:
        folder = f"by_{partition_by}"
        rows = df.withColumn(folder, F.col(partition_by))
        if not dealt:
            # Rebalance lets adaptive execution merge small partitions and split a
            # very large one before writing partition folders.
            rows = rows.hint("rebalance", folder)
        with small_reads(spark):
            rows.write.partitionBy(folder).parquet(build.path)
    else:
        df.write.parquet(build.path)
    mark = json.dumps({"data": f"data-{new}", "schema": json.loads(df.schema.json()), "deliveries": build.deliveries})
    spark.createDataFrame([(mark,)], "value string").coalesce(1).write.text(posixpath.join(location, f"mark-{new}"))
    return build


def stored_table(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
    partition_by: str | None = None,
    rebuild: bool = False,
    dealt: bool = False,
) -> DataFrame:
    """Return the table ``name`` built from ``inputs``, writing it only if needed.

    ``build`` returns the (lazy) DataFrame to store; it is not called when a
    complete copy exists.  With ``rebuild`` a new copy is always written.  ``partition_by``
    and ``dealt`` are as in ``write_build``.
    """
    location = table_path(spark, "store", name, input_fingerprint(spark, inputs))
    found = [] if rebuild else complete_builds(spark, location)
    latest = found[-1] if found else write_build(build(), location, partition_by, dealt=dealt)
    return latest.read(spark)


def delivery_of(submitted: str = "submitted_at") -> Column:
    """First day of the month in which a row was submitted: its delivery."""
    return F.trunc(submitted, "month")


def load_deliveries(
    spark: SparkSession,
    location: str,
    submissions: DataFrame,
    prepare: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame:
    """Extend the lasting table at ``location`` by the deliveries it doesn't hold yet.

    A delivery is all rows submitted in one calendar month.  ``prepare`` turns the rows of
    all new deliveries into rows to add; it also gets the table so far (None at first).
    Deliveries loaded before are skipped, so loading one again changes nothing, and a load
    that was stopped is done over.  Run one load of a table at a time.
    """
    builds = complete_builds(spark, location)
    loaded = {d for b in builds for d in b.deliveries}
    month = F.coalesce(delivery_of().cast("string"), F.lit("unknown"))
    new = sorted({r[0] for r in submissions.select(month).distinct().collect()} - loaded)
    if new or not builds:
        rows = prepare(submissions.where(month.isin(new)), _read_all(spark, builds))
        builds.append(write_build(rows, location, deliveries=new))
    return _read_all(spark, builds)


def _read_all(spark: SparkSession, builds: Sequence[Build]) -> DataFrame | None:
    """The rows of all builds, which share one schema."""
    if not builds:
        return None
    schema = builds[0].schema
    return spark.read.schema(schema).parquet(*[b.path for b in builds]).select(*schema.names)
