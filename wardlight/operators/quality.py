"""Data-quality filters, exclusion funnels and consistency counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def violated(condition: Column) -> Column:
    """A rule is broken only when its condition is definitely true."""
    return F.coalesce(condition, F.lit(False))


def first_failed_rule(rules: Sequence[tuple[int, Column]]) -> Column:
    """Number of the first rule whose violation holds, NULL when all pass."""
    out = None
    for number, condition in rules:
        cond = violated(condition)
        out = F.when(cond, F.lit(number)) if out is None else out.when(cond, F.lit(number))
    return out.cast("int")


def filter_range(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Keep rows whose values lie in inclusive ranges; a missing value is kept."""
    cond = F.lit(True)
    for column, (lo, hi) in bounds.items():
        c = F.col(column)
        cond = cond & (c.isNull() | c.between(lo, hi))
    return df.where(cond)


def filter_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Inclusive date window; a missing date is dropped."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def filter_missing(df: DataFrame, columns: Sequence[str], keep: str = "present") -> DataFrame:
    """Keep rows whose ``columns`` are all present (``keep="present"``) or all missing."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c).isNotNull() if keep == "present" else F.col(c).isNull())
    return df.where(cond)


def filter_status_conflict(df: DataFrame, status: str, values: Sequence[str],
                           details: Sequence[str]) -> DataFrame:
    """Drop rows marked with one of ``values`` that still carry any detail."""
    any_detail = F.lit(False)
    for d in details:
        any_detail = any_detail | F.col(d).isNotNull()
    return df.where(~violated(F.col(status).isin(list(values)) & any_detail))


def filter_required_when(df: DataFrame, condition: Column, required: str) -> DataFrame:
    """Drop rows missing a field that another field makes mandatory."""
    return df.where(~violated(condition & F.col(required).isNull()))


def filter_event_lead(df: DataFrame, anchor: str, event: str, minutes: int) -> DataFrame:
    """Drop events timed more than ``minutes`` before the anchor; untimed rows stay."""
    gap = F.col(event) - F.col(anchor)
    return df.where(gap.isNull() | (gap >= -minutes))


def filter_subgroup(df: DataFrame, column: str, include: Sequence | None = None,
                    exclude: Sequence | None = None) -> DataFrame:
    """Rows whose value is in ``include`` and not in ``exclude``."""
    cond = F.lit(True)
    if include is not None:
        cond = cond & F.col(column).isin(list(include))
    if exclude:
        cond = cond & ~F.coalesce(F.col(column).isin(list(exclude)), F.lit(False))
    return df.where(cond)


def filter_any_flag(df: DataFrame, columns: Sequence[str], value=1) -> DataFrame:
    """Rows where at least one of ``columns`` equals ``value``."""
    return df.where(F.exists(F.array(*[F.col(c) for c in columns]), lambda x: x == value))


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "duplicated") -> DataFrame:
    """Mark rows whose key occurs more than once with 1, others 0, without fan-out.

    Repeated keys are joined back once each (a key table has one row per
    key), so a key held by many rows never multiplies them.
    """
    dups = duplicated_keys(df, keys).select(
        *[F.col(k).alias(f"_dup_key{i}") for i, k in enumerate(keys)], F.lit(1).alias("_dup"))
    cond = [F.col(k).eqNullSafe(F.col(f"_dup_key{i}")) for i, k in enumerate(keys)]
    joined = df.join(dups, on=cond, how="left")
    return joined.select(*df.columns, F.coalesce(F.col("_dup"), F.lit(0)).alias(out))


def duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row counts.

    A hash aggregate with map-side partial counts: a key holding a large share
    of all rows is reduced per task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def drop_all_duplicates(df: DataFrame, keys: Sequence[str], deal_by: str | None = None, rows: int = 0) -> DataFrame:
    """Remove every row whose key repeats; no copy survives.

    Unlike ``dropDuplicates`` this keeps only keys seen exactly once.  Keys
    are counted in a hash aggregation that shuffles only the key columns
    (partial counts are combined map-side, so a key held by a large share of
    all rows becomes one row per task), and rows are then anti-joined with
    the repeated keys.  Whole rows are never sorted or shuffled for this:
    when the repeated keys are few, adaptive execution broadcasts them and
    the rows stay where they are; otherwise the shuffle join splits skewed
    keys.  NULL key parts match each other, so repeated rows with a missing
    key part are removed too.

    With ``deal_by`` the rows end up dealt to tasks by that column, to be stored by it.
    ``rows`` is then about the number of rows: the more there are, the more tasks share a
    value of the column.
    """
    return _drop_and_deal(df, keys, deal_by, rows) if deal_by else _by_repeated_key(df, keys, "left_anti")


def keep_all_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that ``drop_all_duplicates`` removes: every copy of a repeated key."""
    return _by_repeated_key(df, keys, "left_semi")


def _by_repeated_key(df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    repeated = duplicated_keys(df, keys).select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    same = [df[k].eqNullSafe(repeated[f"_key{i}"]) for i, k in enumerate(keys)]
    return df.join(repeated, same, how)


# When rows are dealt by a column, each value is cut into one slice for so many rows of the table,
# and a task gets about so many rows.  Tasks sort whole rows, which should fit in memory even
# where one value has a tenth of the table.
ROWS_PER_SLICE = 2_000_000
ROWS_PER_TASK = 150_000


def _drop_and_deal(df: DataFrame, keys: Sequence[str], deal_by: str, rows: int) -> DataFrame:
    """Drop repeated keys while rows are dealt by ``deal_by``, so that whole rows move only once.

    Repeated keys are found beforehand, from the key columns alone, and travel with the rows
    to each value of ``deal_by`` that has them, where they meet all rows of their key.
    """
    held = F.collect_set(F.struct(F.col(deal_by).alias("value"))).alias("held")
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), held).where("rows > 1")
    marks = repeated.select(*keys, F.explode("held").alias("held")).select(
        *keys, F.col("held.value").alias(deal_by), F.lit(True).alias("_repeated"))
    piece = F.pmod(F.hash(*keys), F.lit(1 + rows // ROWS_PER_SLICE))
    both = df.unionByName(marks, allowMissingColumns=True).withColumn("_slice", piece)
    tasks = rows // ROWS_PER_TASK
    by = [deal_by, "_slice"]
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = both.repartition(tasks, *by) if tasks > usual else both.repartition(*by)
    same = Window.partitionBy(*by, *[k for k in keys if k != deal_by])
    return dealt.withColumn("_repeated", F.bool_or("_repeated").over(same)).where("_repeated is null").select(*df.columns)


def exclusion_funnel(
    flagged: DataFrame,
    rule_column: str,
    rule_numbers: Sequence[int],
    final_rule: int | None = None,
    final_removed: DataFrame | None = None,
    final_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Rows removed by each rule from the survivors of the earlier rules.

    ``flagged`` holds one row per input row with the number of the first rule
    it fails in ``rule_column`` (NULL if none).  ``final_removed`` optionally
    gives a one-row, one-column count removed by a last rule applied to the
    survivors (e.g. de-duplication).  Alternatively ``final_keys`` names the
    columns of a last rule that removes every survivor whose keys repeat;
    it is counted in the same aggregation as the other rules, so
    ``flagged`` is computed once.  Returns ``(rule, removed, remaining)``
    for every rule, zero-filled.
    """
    spark = flagged.sparkSession
    rule = F.coalesce(F.col(rule_column), F.lit(0)).alias("rule")
    if final_rule is not None and final_keys:
        # Survivors are counted per key, removed rows once per rule (their
        # keys are blanked); partial counts combine before the shuffle.
        survivor = F.col(rule_column).isNull()
        per_key = flagged.groupBy(
            rule, *[F.when(survivor, F.col(k)).alias(f"_key{i}") for i, k in enumerate(final_keys)]
        ).agg(F.count(F.lit(1)).alias("_rows"))
        per_rule = per_key.groupBy("rule").agg(
            F.sum("_rows").alias("removed"),
            F.sum(F.when((F.col("rule") == 0) & (F.col("_rows") > 1), F.col("_rows")))
            .alias("_final"))
        counts = per_rule.select(F.inline(F.array(
            F.struct(F.col("rule").cast("int").alias("rule"), F.col("removed")),
            F.struct(F.when(F.col("rule") == 0, F.lit(final_rule)).alias("rule"),
                     F.coalesce(F.col("_final"), F.lit(0)).cast("long").alias("removed")),
        ))).where(F.col("rule").isNotNull())
    else:
        counts = flagged.groupBy(rule).agg(F.count(F.lit(1)).alias("removed"))
    numbers = [0] + list(rule_numbers)
    if final_rule is not None and final_keys:
        numbers.append(final_rule)
    elif final_rule is not None and final_removed is not None:
        counts = counts.unionByName(
            final_removed.select(
                F.lit(final_rule).alias("rule"),
                F.col(final_removed.columns[0]).cast("long").alias("removed"),
            )
        )
        numbers.append(final_rule)
    rules = spark.createDataFrame([(int(n),) for n in numbers], "rule int")
    table = rules.join(counts, "rule", "left").select(
        "rule", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")
    )
    # The rule table holds one row per declared rule, so windows over it are
    # tiny whatever the data volume.  Rule 0 carries the rows that pass every
    # rule before the final one; raw rows are those plus every removal except
    # the final rule's (which removes rows from the survivors).
    everything = Window.partitionBy(F.lit(1))
    upto = Window.orderBy("rule").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    not_final = F.col("rule") != F.lit(final_rule if final_rule is not None else -1)
    raw_rows = F.sum(F.when(not_final, F.col("removed"))).over(everything)
    return (
        table.withColumn("raw_rows", raw_rows)
        .where(F.col("rule") != 0)
        .select(
            "rule",
            "removed",
            (F.col("raw_rows") - F.sum("removed").over(upto)).cast("long").alias("remaining"),
        )
    )


def count_checks(df: DataFrame, checks: dict[str, Column], name: str = "check") -> DataFrame:
    """Count rows meeting each named condition in a single pass.

    Returns ``(name, n)`` with one row per check, all present.
    """
    aggs = [F.count_if(violated(cond)).alias(f"c{i}") for i, cond in enumerate(checks.values())]
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(k).alias(name), F.col(f"c{i}").cast("long").alias("n"))
             for i, k in enumerate(checks)]
    return row.select(F.inline(F.array(*pairs)))


def event_order_check(df: DataFrame, gaps: dict[str, Column]) -> DataFrame:
    """Count negative, zero and positive gaps for each named pair of events.

    Only rows where the gap is known count.  One aggregate computes every
    pair; returns ``(pair, negative, zero, positive, timed)``.
    """
    aggs = []
    for i, gap in enumerate(gaps.values()):
        aggs += [
            F.count_if(gap < 0).alias(f"n{i}"),
            F.count_if(gap == 0).alias(f"z{i}"),
            F.count_if(gap > 0).alias(f"p{i}"),
            F.count(gap).alias(f"t{i}"),
        ]
    row = df.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(k).alias("pair"),
            F.col(f"n{i}").cast("long").alias("negative"),
            F.col(f"z{i}").cast("long").alias("zero"),
            F.col(f"p{i}").cast("long").alias("positive"),
            F.col(f"t{i}").cast("long").alias("timed"),
        )
        for i, k in enumerate(gaps)
    ]
    return row.select(F.inline(F.array(*pairs)))
