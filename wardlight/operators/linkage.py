"""Equi-joins to lookups; Spark broadcasts those that its size limit allows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str | None = None,
) -> DataFrame:
    """Left join ``df`` to a lookup with a unique, non-NULL key.

    ``lookup`` must not share non-key column names with ``df``; alias them
    first.  A NULL or unmatched key leaves the lookup columns NULL.
    """
    lookup_key = lookup_key or key
    small = lookup.where(F.col(lookup_key).isNotNull())
    if lookup_key == key:
        return df.join(small, on=key, how="left")
    return df.join(small, on=df[key] == small[lookup_key], how="left").drop(small[lookup_key])


def unmatched_keys(
    df: DataFrame,
    key: str,
    lookups: Sequence[DataFrame],
    lookup_key: str | None = None,
) -> DataFrame:
    """Distinct values of ``key`` that match none of ``lookups``, with row counts.

    Counts are pre-aggregated per key before the anti joins, so a key held by
    many rows costs one row in the join.
    """
    lookup_key = lookup_key or key
    counts = df.groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    for lk in lookups:
        keys = lk.select(F.col(lookup_key).alias("value")).where(F.col("value").isNotNull())
        counts = counts.join(keys, "value", "left_anti")
    return counts


def reconcile_attribute(
    df: DataFrame,
    key: str,
    entered: str,
    reference: str,
) -> DataFrame:
    """Combinations where an entered attribute disagrees with its reference value.

    A missing or blank side is not a disagreement.  Returns ``(key, entered,
    reference, n)`` with ``n`` the rows holding each combination.
    """
    e, r = F.col(entered), F.col(reference)
    present = e.isNotNull() & (e != "") & r.isNotNull() & (r != "")
    return (
        df.where(present & (e != r))
        .groupBy(key, entered, reference)
        .agg(F.count(F.lit(1)).alias("n"))
    )
