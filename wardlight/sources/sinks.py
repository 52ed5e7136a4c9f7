"""Sinks: delimited report export and table snapshots."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import shared_root


def table_path(spark: SparkSession, *parts: str) -> str:
    """A place under the shared folder for tables this library keeps between jobs."""
    return posixpath.join(shared_root(spark), "wardlight", *parts)


def snapshot_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    ``path`` must be new, so that no table that others may read is ever replaced.
    Reading back cuts the lineage:
    later plans start from the stored files, and partition pruning applies to
    filters on ``partition_by`` columns.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    single_file: bool = True,
) -> str:
    """Export a report table as delimited text with a header row.

    Report tables are small (one row per unit), so ``single_file`` coalesces
    them to one part file for publication.  Missing values are written as
    empty fields.  ``path`` must be new.  Returns ``path``.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return path
