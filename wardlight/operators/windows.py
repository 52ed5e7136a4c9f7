"""Whole-table statistics applied per row, and rank buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.keys import bucket_of_row, global_row_number


def rank_buckets(
    df: DataFrame,
    rank: str,
    tie_breaker: str,
    n: int,
    out: str,
) -> DataFrame:
    """Split rows with a non-NULL ``rank`` into ``n`` consecutive buckets.

    Rows are ordered by ``(rank, tie_breaker)``; bucket sizes differ by at most
    one with the larger ones first, as SQL ``ntile``.  Rows with a NULL rank get
    a NULL bucket.  Numbering is distributed (see ``global_row_number``).
    """
    ranked = df.where(F.col(rank).isNotNull())
    numbered = global_row_number(ranked, [rank, tie_breaker], "_rn")
    # The row count is a scalar subquery held in one column, so it runs once
    # rather than once per reference in the bucket expression.
    total = ranked.agg(F.count(F.lit(1)).alias("_n")).scalar()
    bucketed = numbered.withColumn("_total", total).withColumn(
        out, bucket_of_row("_rn", "_total", n)).drop("_rn", "_total")
    unranked = df.where(F.col(rank).isNull()).withColumn(out, F.lit(None).cast("int"))
    return bucketed.unionByName(unranked)


def whole_table_value(df: DataFrame, aggregate: Column) -> Column:
    """A scalar aggregate of the whole table, usable in any row expression.

    Planned as an uncorrelated scalar subquery: computed once by a
    distributed aggregate, no driver round trip and no join.
    """
    return df.select(aggregate).scalar()


def median_split(df: DataFrame, column: str, median_out: str, flag_out: str,
                 over: DataFrame | None = None) -> DataFrame:
    """Add the whole-table median of ``column`` and whether each value exceeds it.

    ``over`` is the table whose values define the median (default ``df``);
    pass the narrowest table holding the same rows, so the subquery scans
    one column instead of repeating ``df``'s joins.
    """
    m = whole_table_value(df if over is None else over, F.percentile(F.col(column), 0.5))
    c = F.col(column)
    return df.withColumn(median_out, m.cast("double")).withColumn(
        flag_out, F.when(c.isNotNull(), c > F.col(median_out))
    )


def mean_center(df: DataFrame, column: str, out: str,
                over: DataFrame | None = None) -> DataFrame:
    """Subtract the whole-table mean of non-NULL ``column`` values (of ``over`` if given)."""
    mean = whole_table_value(df if over is None else over, F.avg(F.col(column).cast("double")))
    return df.withColumn(out, F.col(column).cast("double") - mean)


def first_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
