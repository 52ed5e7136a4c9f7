"""Connected components of large link tables, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of the component of every linked id, as (``id``, ``component``).

    ``links`` has two id columns, ``a`` and ``b``.  Each round hangs the neighbours of
    every id under the smallest of them, first the larger and then the smaller ones,
    which at least halves long chains; it ends when all hang under their component's
    smallest id.  Only minima per id are formed, so a much-linked id is combined
    before it is shuffled.  Links with a null or to itself say nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = larger.union(edges.join(lowest, "a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(own).groupBy("id").agg(
        F.min("component").alias("component")
    )
