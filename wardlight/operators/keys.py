"""Global ordering helpers: dense row numbers and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.session import materialize


# Rows that one range of a global ordering holds at most, about.
ROWS_PER_RANGE = 2_000_000


def _in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Rows dealt to consecutive ranges of ``order``, numbered in ``_part``.

    The result is checkpointed, so that all later steps see the same ranges.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return materialize(dealt.withColumn("_part", F.spark_partition_id()))


def global_row_number(df: DataFrame, order: Sequence[str], out: str = "row_number") -> DataFrame:
    """Number rows 1..n in ``order`` without moving all rows to one task.

    Rows are dealt to ranges of ``order``, whose number follows that of the rows; each
    range numbers its own rows, and a table of row counts (one row per range) supplies
    running offsets.  ``order`` must be a total order (break ties with a unique column).
    """
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_RANGE)
    ranged = _in_ranges(df, order, ranges)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: a small table, which a single window can order.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        local.join(offsets, "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], order: str, value: str,
                   running: str, total: str) -> DataFrame:
    """Add each group's running sum of ``value`` in ``order``, and its total.

    ``order`` is unique within a group.  A large group is summed by several tasks: rows are
    dealt to ranges of group and ``order``, each range sums its own rows, and the sums of
    whole ranges (one row per range and group) give what went before.  Groups may be NULL;
    a NULL ``order`` comes first.
    """
    ranged = _in_ranges(df, [*group_cols, order])
    here = Window.partitionBy("_part", *group_cols)
    upto = here.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ranged.groupBy("_part", *group_cols).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_at"), *[F.col(g).alias(f"_group{i}") for i, g in enumerate(group_cols)],
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*group_cols)).alias(total))
    same = [F.col("_part") == F.col("_at")] + [
        F.col(g).eqNullSafe(F.col(f"_group{i}")) for i, g in enumerate(group_cols)]
    summed = ranged.withColumn("_here", F.coalesce(F.sum(value).over(upto), F.lit(0)))
    return summed.join(offsets, same).select(
        *df.columns, (F.col("_here") + F.col("_before")).alias(running), total)


def surrogate_key(df: DataFrame, column: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Replace an identifier by a dense 64-bit key, one per distinct value.

    Keys are the rank of the identifier in sorted order, so rerunning on the
    same input gives the same keys.  Returns ``(df_with_key, mapping)`` where
    the mapping has one row per distinct non-NULL identifier.
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    mapping = global_row_number(distinct, [column], out)
    return df.join(mapping, column, "left"), mapping


def bucket_of_row(row_number, total, buckets: int):
    """Bucket (1..buckets) of a 1-based row number among ``total`` ordered rows.

    Sizes differ by at most one, larger buckets first, as SQL ``ntile``.
    """
    rn = F.col(row_number) if isinstance(row_number, str) else row_number
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(
        rn <= big, F.ceil(rn / (q + 1))
    ).otherwise(r + F.ceil((rn - big) / F.nullif(q, F.lit(0)))).cast("int")
