"""Audit jobs composed from the operators.

Each public ``*_query(spark, source_dir)`` reads the audit tables under
``source_dir`` and returns one result DataFrame; the building blocks they use
(``cohort``, ``enriched``, ``analysis``) accept DataFrames so a team can run
them on tables it already holds.
"""
