"""Readers for the admission extract and its lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.sources.schemas import SCHEMAS


def _table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one audit table ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(source_dir, name))


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Load the admission extract with a declared schema.

    ``fmt`` may be ``parquet`` or ``csv``.  CSV has a header, quotes doubled inside
    quoted values, and may hold line breaks in them.  There ``NA`` is missing in every
    column, an empty text is a blank answer and an empty number is missing.
    """
    schema = schema or SCHEMAS["admissions"]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # Spark reads its null value for an empty field, so it must be one that no field has.
        reader = reader.options(header=True, multiLine=True, quote='"', escape='"', emptyValue="", nullValue="\u0001")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    rows = reader.format(fmt).load(path)
    if fmt != "csv":
        return rows
    texts = [f.name for f in schema if f.dataType.simpleString() == "string"]
    return rows.withColumns({t: F.when(F.col(t).eqNullSafe("NA"), None).otherwise(F.coalesce(t, F.lit(""))) for t in texts})


def load_lookup(
    spark: SparkSession,
    path: str,
    key: str,
    columns: dict[str, str],
    fmt: str = "parquet",
    key_alias: str | None = None,
) -> DataFrame:
    """Load a lookup, harmonise its key name and keep only the needed columns.

    ``columns`` maps source column names to the names the audit uses.  Rows
    with a NULL key are dropped: a NULL key can never match an admission and
    would otherwise fan out outer joins.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    df = reader.load(path)
    out_key = key_alias or key
    cols = [F.col(key).alias(out_key)] + [F.col(s).alias(t) for s, t in columns.items()]
    return df.select(*cols).where(F.col(out_key).isNotNull())
