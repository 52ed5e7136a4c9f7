"""Aggregations for audit reports.

Reports describe the same measures for several units at once (the whole
audit, each country, each hospital).  Rows are tagged with every unit they
belong to and all measures of a family are computed in one aggregation, so
the number of Spark jobs does not grow with the number of units or measures.
Zero cells are restored by joining counts to the grid of units and declared
(or observed) levels; every join is an equi-join on small aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numeric import rounded_percent
from wardlight.operators.keys import running_totals
from wardlight.session import materialize

ALL_UNIT = "All"

# Expressions that one step turns into rows.
MELTED_AT_ONCE = 12


def with_units(
    df: DataFrame,
    levels: Sequence[str] = ("all", "country", "hospital"),
    country_nulls: bool = False,
    country: str = "country",
    hospital: str = "hospital_code",
) -> DataFrame:
    """Repeat each row once per report unit it belongs to.

    Adds ``level`` (``all``, ``country`` or ``hospital``) and ``unit`` (``All``,
    the country name or the hospital code).  Rows of unmatched hospitals
    join the country level only with ``country_nulls``.
    """
    tags = []
    if "all" in levels:
        tags.append(F.struct(F.lit("all").alias("level"), F.lit(ALL_UNIT).alias("unit")))
    if "country" in levels:
        tag = F.struct(F.lit("country").alias("level"), F.col(country).alias("unit"))
        tags.append(tag if country_nulls else F.when(F.col(country).isNotNull(), tag))
    if "hospital" in levels:
        tags.append(F.struct(F.lit("hospital").alias("level"), F.col(hospital).alias("unit")))
    chosen = F.filter(F.array(*tags), lambda t: t.isNotNull())
    return df.withColumn("_unit", F.explode(chosen)).select(
        "*", F.col("_unit.level").alias("level"), F.col("_unit.unit").alias("unit")
    ).drop("_unit")


def melt(df: DataFrame, keep: Sequence[str], values: dict[str, Column],
         name: str = "column", value: str = "value", cast: str | None = "string") -> DataFrame:
    """Turn named expressions into ``(name, value)`` rows, one per expression.

    Many expressions are worked out a few at a time, each time from the columns they need:
    all at once they are too much code for the JVM to compile, and run many times slower.
    """
    names, parts = list(values), []
    for first in range(0, len(names), MELTED_AT_ONCE):
        entries = []
        for k in names[first : first + MELTED_AT_ONCE]:
            v = values[k].cast(cast) if cast else values[k]
            entries.append(F.struct(F.lit(k).alias(name), v.alias(value)))
        parts.append(df.select(*keep, F.inline(F.array(*entries))))
    return reduce(DataFrame.unionAll, parts)


def report_units(df: DataFrame, levels: Sequence[str], country_nulls: bool = False) -> DataFrame:
    """Every report unit of the table, as distinct (``level``, ``unit``).

    Taken from all rows, so that a unit keeps its cells in a report even where
    none of its rows qualify.
    """
    units = with_units(df.select(*UNIT_GRAIN).distinct(), levels, country_nulls)
    return materialize(units.select("level", "unit").distinct())


def _zero_filled(counts: DataFrame, grid: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """``counts`` with a row for every cell of ``grid`` and for no other cell.

    Zero rows are stacked on the counts and grouped with them, because grouping
    matches NULL units with each other and a join doesn't.
    """
    cell = grid.columns
    rest = [c for c in counts.columns if c not in cell]
    kinds = dict(counts.dtypes)
    zeros = [F.lit(0 if c in value_cols else None).cast(kinds[c]).alias(c) for c in rest]
    stacked = grid.select(*cell, *zeros, F.lit(True).alias("_wanted")).unionByName(
        counts.select(*cell, *rest, F.lit(False).alias("_wanted")))
    full = stacked.groupBy(*cell).agg(*[F.max(c).alias(c) for c in rest],
                                      F.bool_or("_wanted").alias("_wanted"))
    return full.where("_wanted").drop("_wanted")


def complete_levels(
    counts: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str] | str,
    level_cols: Sequence[str],
    levels: DataFrame,
    value_cols: Sequence[str] = ("n",),
) -> DataFrame:
    """Zero-fill ``counts`` so every group has every level of its key.

    ``counts`` holds one row per ``group_cols`` + ``key_cols`` + ``level_cols``
    that occurred (a NULL level row may mark a group that has no other
    level).  ``levels`` lists the wanted ``(*key_cols, *level_cols)``.  The
    grid is the groups present joined to the levels of their key: an
    equi-join of two aggregated tables.
    """
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    groups = counts.select(*group_cols, *keys).distinct()
    grid = groups.join(levels, keys).select(*group_cols, *keys, *level_cols)
    return _zero_filled(counts, grid, value_cols)


def fill_declared(
    counts: DataFrame,
    groups: DataFrame,
    group_cols: Sequence[str],
    level_names: Sequence[str],
    cells: Sequence[tuple],
    value_cols: Sequence[str] = ("n",),
) -> DataFrame:
    """Zero-fill ``counts`` over a declared grid of cells for every group.

    Each group row of ``groups`` is expanded by the literal list of ``cells``
    (values of ``level_names``), so no join is needed.
    """
    structs = [
        F.struct(*[F.lit(v).alias(name) for v, name in zip(cell, level_names)])
        for cell in cells
    ]
    grid = groups.select(*group_cols).distinct().select(*group_cols, F.inline(F.array(*structs)))
    return _zero_filled(counts, grid, value_cols)


def observed_levels(counts: DataFrame, key_cols, level_cols) -> DataFrame:
    """Distinct non-NULL level combinations of each key seen anywhere in ``counts``."""
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    lv = [level_cols] if isinstance(level_cols, str) else list(level_cols)
    present = counts
    for c in lv:
        present = present.where(F.col(c).isNotNull())
    return present.select(*keys, *lv).distinct()


def declared_levels(spark, schema: str, rows) -> DataFrame:
    """A small table of declared levels, e.g. weekdays by slots."""
    return spark.createDataFrame(list(rows), schema)


def _with_missing_level(columns: dict[str, Column], missing: str | None) -> dict[str, Column]:
    """The same columns with missing values as a level of their own, if it has a name."""
    if missing is None:
        return columns
    return {k: F.coalesce(v.cast("string"), F.lit(missing)) for k, v in columns.items()}


def frequency_table(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: dict[str, Column],
    levels: DataFrame | None = None,
    key_col: str = "column",
    level_col: str = "level",
    digits: int = 1,
    missing: str | None = None,
) -> DataFrame:
    """Counts and percents of each level of many categorical columns at once.

    ``columns`` maps names to expressions; a NULL value is missing and left
    out of the denominator, unless ``missing`` names a level for it.  Levels are those declared in ``levels``
    (``key_col``, ``level_col``) or, by default, every level seen for that
    column in ``df``.  Returns ``(*group_cols, key_col, level_col, n,
    denominator, percent)`` with percent rounded half to even.
    """
    long = melt(df, group_cols, _with_missing_level(columns, missing), key_col, level_col)
    counts = long.groupBy(*group_cols, key_col, level_col).agg(F.count(F.lit(1)).alias("n"))
    return counts_to_frequencies(counts, group_cols, key_col, level_col, levels, digits)


def counts_to_frequencies(counts: DataFrame, group_cols: Sequence[str], key_col: str,
                          level_col: str, levels: DataFrame | None = None,
                          digits: int = 1) -> DataFrame:
    """Zero-filled frequencies with denominators and percents from level counts."""
    wanted = levels if levels is not None else observed_levels(counts, key_col, level_col)
    full = complete_levels(counts, group_cols, key_col, [level_col], wanted)
    denominator = F.sum("n").over(Window.partitionBy(*group_cols, key_col))
    return full.withColumn("denominator", denominator.cast("long")).withColumn(
        "percent", rounded_percent(F.col("n"), F.col("denominator"), digits)
    ).withColumn("n", F.col("n").cast("long"))


# The finest report unit and the attribute that places it in a country.
UNIT_GRAIN = ["hospital_code", "country"]


def unit_frequencies(
    df: DataFrame,
    levels: Sequence[str],
    columns: dict[str, Column],
    declared: DataFrame | None = None,
    key_col: str = "column",
    level_col: str = "level",
    digits: int = 1,
    missing: str | None = None,
) -> DataFrame:
    """Frequencies for report units, counted once per hospital and rolled up.

    Rows are counted by hospital, column and level in one aggregation
    (partial counts are combined map-side), and only that small count table
    is repeated for the country and whole-audit units.  Returns ``(level,
    unit, key_col, level_col, n, denominator, percent)``; the unit level
    column is named ``unit_level``.  ``missing`` is as in ``frequency_table``.
    """
    long = melt(df, UNIT_GRAIN, _with_missing_level(columns, missing), "_key", "_lvl")
    counts = unit_counts(long, levels, ["_key", "_lvl"]).select(
        F.col("level").alias("unit_level"), "unit", F.col("_key").alias(key_col),
        F.col("_lvl").alias(level_col), "n")
    return counts_to_frequencies(counts, ["unit_level", "unit"], key_col, level_col, declared,
                                 digits)


def unit_counts(
    df: DataFrame,
    levels: Sequence[str],
    keys: Sequence[Column | str],
    tallies: dict[str, Column] | None = None,
    country_nulls: bool = False,
) -> DataFrame:
    """Row counts per report unit and key values, counted once per hospital.

    Rows are counted by hospital, country and ``keys`` in one aggregation
    (partial counts are combined before the shuffle, so a hospital holding
    most rows adds no skew); only that small table is repeated for the
    country and whole-audit units and summed.  ``tallies`` are conditions
    counted alongside (``count_if``).  The result is sized by units times key
    values and is checkpointed, so zero-filling, margins and percents read
    it instead of scanning the source again.  Returns ``(level, unit, *keys,
    n, *tallies)``.
    """
    tallies = tallies or {}
    fine = df.groupBy(*UNIT_GRAIN, *keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(cond).alias(name) for name, cond in tallies.items()])
    values = ["n", *tallies]
    key_names = [k for k in fine.columns if k not in UNIT_GRAIN and k not in values]
    rolled = with_units(fine, levels, country_nulls).groupBy("level", "unit", *key_names).agg(
        *[F.sum(v).cast("long").alias(v) for v in values])
    return materialize(rolled)


def unit_quartiles(
    df: DataFrame,
    levels: Sequence[str],
    measures: dict[str, Column],
    key_col: str = "measure",
) -> DataFrame:
    """Count and interpolated quartiles of many measures for report units.

    Values are counted by hospital, measure and value once; the country and
    whole-audit units reuse those counts (``quantiles_of_counts``), which
    gives the same result as ``percentile`` over the raw rows.
    Returns ``(unit_level, unit, key_col, n, q1, median, q3)``.
    """
    long = melt(df, UNIT_GRAIN, measures, "_key", "value", cast="double")
    # Missing values are counted too (and ignored by the quantiles), so every
    # unit reports every measure, even with no values at all.
    fine = long.groupBy(*UNIT_GRAIN, "_key", "value").agg(F.count(F.lit(1)).alias("freq"))
    units = with_units(fine, levels).withColumnRenamed("level", "unit_level")
    groups = ["unit_level", "unit", key_col]
    rolled = units.groupBy("unit_level", "unit", F.col("_key").alias(key_col), "value").agg(
        F.sum("freq").alias("freq"))
    q = quantiles_of_counts(rolled, groups, "value", "freq", QUARTILES, ["q1", "median", "q3"])
    return q.select(*groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3")


def quantiles_of_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value: str,
    freq: str,
    probabilities: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact interpolated quantiles per group from a table of value counts.

    The same result as ``percentile(value, p, freq)``: position ``(n - 1) p``
    between the order statistics at its floor and ceiling, interpolated as
    Spark does.  A running count over the values finds the order statistics; ranges of
    values are counted side by side, so no task holds all values of a group.  NULL values
    and zero counts are ignored; a group without values has ``n = 0`` and NULL quantiles.
    ``counts`` has one row per group and value.  Returns ``(*group_cols, n, *names)``.
    """
    v = F.col("_v")
    weighed = counts.select(*group_cols, F.col(value).cast("double").alias("_v"),
                            F.when(F.col(value).isNotNull(), F.col(freq)).otherwise(F.lit(0)).alias("_f"))
    ranked = running_totals(weighed, group_cols, "_v", "_f", "_cum", "_n")
    n, cum = F.col("_n"), F.col("_cum")
    aggs = [F.max(n).alias("n")]
    for p, name in zip(probabilities, names):
        pos = (n - 1) * F.lit(p)
        aggs += [
            F.max(pos).alias(f"_{name}_pos"),
            F.min(F.when(cum >= F.floor(pos) + 1, v)).alias(f"_{name}_lo"),
            F.min(F.when(cum >= F.ceil(pos) + 1, v)).alias(f"_{name}_hi"),
        ]
    found = ranked.groupBy(*group_cols).agg(*aggs)
    out = []
    for name in names:
        pos = F.col(f"_{name}_pos")
        lower, higher = F.floor(pos), F.ceil(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append(F.when((higher == lower) | (hi == lo), lo)
                   .otherwise((higher - pos) * lo + (pos - lower) * hi).alias(name))
    return found.select(*group_cols, F.coalesce(F.col("n"), F.lit(0)).alias("n"), *out)


QUARTILES = [0.25, 0.5, 0.75]


def quartile_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: dict[str, Column],
    key_col: str = "measure",
) -> DataFrame:
    """Non-NULL count and interpolated quartiles of many measures per group.

    Quartiles interpolate linearly between order statistics (position
    ``1 + (n - 1) p``).  Spark's exact ``percentile`` keeps one count per
    distinct value, so memory follows the number of distinct values, not of
    rows.  Returns ``(*group_cols, key_col, n, q1, median, q3)``.
    """
    long = melt(df, group_cols, measures, key_col, "value", cast="double")
    q = F.percentile(F.col("value"), QUARTILES)
    return (
        long.groupBy(*group_cols, key_col)
        .agg(F.count("value").alias("n"), q.alias("_q"))
        .select(
            *group_cols, key_col, F.col("n").cast("long").alias("n"),
            F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def averaged_quantile(values: DataFrame, group_cols: Sequence[str], value: str,
                      probabilities: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles by the averaged inverse empirical distribution (R type 2).

    With sorted values ``x1..xn``: the mean of ``x(np)`` and ``x(np+1)`` when
    ``np`` is whole, else ``x(ceil(np))``.  Meant for small tables such as one
    row per hospital: values are numbered within each group.
    """
    w = Window.partitionBy(*group_cols).orderBy(value)
    numbered = values.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*group_cols))
    )
    aggs = [F.count(F.lit(1)).alias("count")]
    for p, name in zip(probabilities, names):
        np_ = F.col("_n") * F.lit(p)
        whole = np_ == F.floor(np_)
        lo = F.when(whole, np_).otherwise(F.ceil(np_))
        hi = F.when(whole, np_ + 1).otherwise(F.ceil(np_))
        pick = (F.col("_rn") == lo) | (F.col("_rn") == hi)
        aggs.append(F.avg(F.when(pick, F.col(value).cast("double"))).alias(name))
    return numbered.groupBy(*group_cols).agg(*aggs)


def histogram(df: DataFrame, group_cols: Sequence[str], value: str, width: int,
              bins: int) -> DataFrame:
    """Counts in right-closed bins of ``width``; the first bin includes 0.

    Bin 0 is ``[0, width]`` and bin ``k`` is ``(k width, (k+1) width]``; values
    outside ``[0, bins * width]`` are not counted.  Every bin is present.
    """
    v = F.col(value)
    b = F.when(v <= width, F.lit(0)).otherwise(F.ceil(v / F.lit(width)) - 1).cast("int")
    counted = (
        df.where(v.between(0, bins * width))
        .groupBy(*group_cols, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    groups = df.select(*group_cols).distinct()
    grid = groups.select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counted, [*group_cols, "bin"], "left")
        .fillna(0, subset=["n"])
        .withColumn("lower_min", (F.col("bin") * width).cast("int"))
        .withColumn("upper_min", ((F.col("bin") + 1) * width).cast("int"))
        .withColumn("n", F.col("n").cast("long"))
    )


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``k`` rows per group and task are exchanged even when
    one group holds most rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def crosstab(df: DataFrame, group_cols: Sequence[str], row: str, col: str,
             row_levels: Sequence[str], col_levels: Sequence[str], missing: str | None = None) -> DataFrame:
    """Dense two-way counts per group over declared levels; other values are left out.

    Missing values are left out as well, unless ``missing`` names a level for them.
    """
    if missing is not None:
        df = df.withColumns(_with_missing_level({row: F.col(row), col: F.col(col)}, missing))
        row_levels, col_levels = [*row_levels, missing], [*col_levels, missing]
    rows = df.where(F.col(row).isin(list(row_levels)) & F.col(col).isin(list(col_levels)))
    counts = rows.groupBy(*group_cols, row, col).agg(F.count(F.lit(1)).alias("n"))
    cells = [(r, c) for r in row_levels for c in col_levels]
    return fill_declared(counts, rows, group_cols, [row, col], cells)


def crosstab_margins(counts: DataFrame, group_cols: Sequence[str], row: str, col: str,
                     total: str = "Total") -> DataFrame:
    """Add row, column and grand totals to a zero-filled two-way count table."""
    n = F.sum("n").alias("n")
    row_tot = counts.groupBy(*group_cols, row).agg(n).withColumn(col, F.lit(total))
    col_tot = counts.groupBy(*group_cols, col).agg(n).withColumn(row, F.lit(total))
    grand = counts.groupBy(*group_cols).agg(n).withColumn(row, F.lit(total)).withColumn(
        col, F.lit(total))
    return counts.select(*group_cols, row, col, "n").unionByName(row_tot).unionByName(
        col_tot).unionByName(grand)


def crosstab_percent(counts: DataFrame, group_cols: Sequence[str], within: str,
                     digits: int = 1) -> DataFrame:
    """Percent of each cell within its level of ``within`` (row or column percents)."""
    total = F.sum("n").over(Window.partitionBy(*group_cols, within))
    return counts.withColumn("percent", rounded_percent(F.col("n"), total, digits))
