"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def crc_remainder(id_column: str, parts: int):
    """The fold of a row: CRC-32 of its id written as text, modulo ``parts``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def labelled_sample(rows: DataFrame, id_column: str, label: str, per_label: int = 1000) -> DataFrame:
    """At most ``per_label`` rows of each label, as (id, label).

    Rows are taken in the order of a hash of their id, so the sample is the same
    on every run and independent of how the table is stored.  Spark applies a row
    limit up to 1,000 before the shuffle, so each task sends at most that many
    rows of a label.  Rows without an id or a label are left out.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_column), id_column)
    return (
        rows.select(id_column, label)
        .where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= per_label)
        .drop("_place")
    )
