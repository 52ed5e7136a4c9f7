"""wardlight: clinical-audit analytics on Spark.

The library turns a raw extract of hospital admission records plus
organisation and deprivation lookups into a validated audit cohort, derived
care-quality measures, frequency and quartile summaries, statistical
evidence tables and wide per-unit reports.  All record-level work runs as
Spark DataFrame plans; Python only touches small aggregated tables.

Layout:

* ``sources``   - declared schemas, readers and delimited/Parquet sinks.
* ``functions`` - Column expressions (parsing, recoding, rounding, formats).
* ``operators`` - schema-independent DataFrame operators (quality filters,
  linkage, summaries, windows, reshaping, statistics).
* ``plans``     - the audit jobs composed from the operators; every public
  ``*_query(spark, source_dir)`` function returns one result table.
"""

__all__ = ["sources", "functions", "operators", "plans"]
