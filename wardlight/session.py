"""Session helpers: where to keep checkpoints and tables."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints and stored tables, which all executors must reach.

    ``spark.checkpoint.dir`` names it.  Without that setting the SQL warehouse is used,
    but not if it lies on the local disk of a machine while executors run on several.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        master = spark.sparkContext.master
        one_machine = master.startswith("local") and not master.startswith("local-cluster")
        if not one_machine and (root.startswith("file:") or ":" not in root):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder; set one only when none is."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or posixpath.join(shared_root(spark), "wardlight-checkpoints"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) and return the checkpointed frame.

    This cuts lineage: a lost executor re-reads the checkpoint files instead
    of recomputing the plan, and nondeterministic layouts are frozen.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# File space that one task reads while whole rows are dealt out.  In memory they take some
# twenty times more, and a task holds all rows that it deals to more than 200 others.
DEALT_READ = "16m"


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run in this block read files in small parts, so that dealing rows doesn't spill."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, DEALT_READ)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root for one run's intermediate tables."""
    return posixpath.join(shared_root(spark), "wardlight", *parts, uuid.uuid4().hex)


def build_concurrently(builders):
    """Call independent plan builders on separate threads; results in order.

    Builders that checkpoint small tables run Spark jobs while they build;
    submitting them from several threads lets those jobs share the cluster
    side by side instead of waiting for one another.
    """
    from concurrent.futures import ThreadPoolExecutor

    builders = list(builders)
    if len(builders) < 2:
        return [b() for b in builders]
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        return list(pool.map(lambda build: build(), builders))
