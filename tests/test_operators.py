"""Generic operators on small rows built by the tests."""

from pyspark.sql import functions as F

from wardlight.operators.columns import (
    categorical_levels,
    mask_ineligible,
    override_where,
    project_columns,
    select_matching,
)
from wardlight.operators.linkage import reconcile_attribute, unmatched_keys
from wardlight.operators.quality import (
    exclusion_funnel,
    filter_any_flag,
    filter_event_lead,
    filter_range,
    filter_status_conflict,
    flag_duplicate_keys,
)
from wardlight.operators.summaries import (
    crosstab,
    crosstab_margins,
    frequency_table,
    histogram,
    top_k_per_group,
)


def test_projection_and_selection(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert project_columns(df, {"y": "name", "x": "id"}, {"src": "t"}).columns == [
        "name", "id", "src"]
    assert select_matching(df, include=["*"], dtype="int").columns == ["x"]
    assert select_matching(df, span=("y", "z")).columns == ["y", "z"]


def test_mask_override_and_levels(spark):
    df = spark.createDataFrame([(1, "a"), (0, "b"), (None, "c")], "f int, g string")
    masked = mask_ineligible(df, ["f"], F.col("g") == "a").collect()
    assert [r.f for r in masked] == [None, 0, None]
    # later rules win; a NULL condition assigns nothing
    expr = override_where("g", [(F.col("f") >= 0, "x"), (F.col("f") == 1, "y")])
    assert [r.v for r in df.select(expr.alias("v")).collect()] == ["y", "x", "c"]
    value, pos = categorical_levels("g", ["b", "a"])
    got = [(r.v, r.p) for r in df.select(value.alias("v"), pos.alias("p")).collect()]
    assert got == [("a", 2), ("b", 1), (None, None)]


def test_quality_filters(spark):
    df = spark.createDataFrame(
        [(1, "Not recorded", "x", -61, 0), (2, "Not recorded", None, -60, 0),
         (3, "", "x", None, 1), (4, None, "x", 5, None)],
        "id int, status string, detail string, lead int, flag int")
    assert [r.id for r in filter_status_conflict(df, "status", ["Not recorded"], ["detail"])
            .collect()] == [2, 3, 4]
    lead = df.withColumn("zero", F.lit(0))
    assert [r.id for r in filter_event_lead(lead, "zero", "lead", 60).collect()] == [2, 3, 4]
    assert [r.id for r in filter_any_flag(df, ["flag"]).collect()] == [3]
    assert [r.id for r in filter_range(df, {"lead": (-60, 10)}).collect()] == [2, 3, 4]


def test_duplicate_flags_do_not_fan_out(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4)], "k string, v int")
    out = flag_duplicate_keys(df, ["k"]).orderBy("v").collect()
    assert [(r.v, r.duplicated) for r in out] == [(1, 1), (2, 1), (3, 1), (4, 0)]


def test_funnel_adds_up(spark):
    df = spark.createDataFrame([(None,), (1,), (1,), (2,), (None,)], "rule int")
    removed = spark.createDataFrame([(1,)], "n long")
    out = exclusion_funnel(df, "rule", [1, 2, 3], 4, removed).orderBy("rule").collect()
    assert [(r.rule, r.removed, r.remaining) for r in out] == [
        (1, 2, 3), (2, 1, 2), (3, 0, 2), (4, 1, 1)]


def test_funnel_counts_repeated_keys_in_one_pass(spark):
    # Survivors p1/1 and a NULL-day pair repeat; p1/1 on a failed row does not count.
    df = spark.createDataFrame(
        [(None, "p1", 1), (None, "p1", 1), (None, "p2", 1), (1, "p1", 1), (2, "p3", 2),
         (None, "p4", None), (None, "p4", None), (None, "p5", 3)],
        "rule int, patient string, day int")
    out = exclusion_funnel(df, "rule", [1, 2, 3], 4, final_keys=["patient", "day"])
    assert [(r.rule, r.removed, r.remaining) for r in out.orderBy("rule").collect()] == [
        (1, 1, 7), (2, 1, 6), (3, 0, 6), (4, 4, 2)]


def test_linkage_checks(spark):
    df = spark.createDataFrame([("H1", "T1", "T1"), ("H2", "T9", "T2"), ("H2", "", "T2"),
                                ("H3", "T3", None)], "h string, e string, t string")
    lk = spark.createDataFrame([("H1",), ("H2",)], "h string")
    assert [(r.value, r.n) for r in unmatched_keys(df, "h", [lk]).collect()] == [("H3", 1)]
    rec = reconcile_attribute(df, "h", "e", "t").collect()
    assert [(r.h, r.e, r.t, r.n) for r in rec] == [("H2", "T9", "T2", 1)]


def test_frequencies_sum_to_denominator(spark):
    df = spark.createDataFrame([("u", "a"), ("u", "b"), ("u", None), ("v", "a")],
                               "g string, x string")
    out = frequency_table(df, ["g"], {"x": F.col("x")}).orderBy("g", "level").collect()
    assert [(r.g, r.level, r.n, r.denominator, r.percent) for r in out] == [
        ("u", "a", 1, 2, 50.0), ("u", "b", 1, 2, 50.0), ("v", "a", 1, 1, 100.0),
        ("v", "b", 0, 1, 0.0)]


def test_crosstab_with_margins(spark):
    df = spark.createDataFrame([("u", "r1", "c1"), ("u", "r1", "c2"), ("u", "r2", "c1"),
                                ("u", "zz", "c1")], "g string, r string, c string")
    table = crosstab(df, ["g"], "r", "c", ["r1", "r2"], ["c1", "c2"])
    full = {(x.r, x.c): x.n for x in crosstab_margins(table, ["g"], "r", "c").collect()}
    assert full[("r2", "c2")] == 0 and full[("Total", "c1")] == 2
    assert full[("r1", "Total")] == 2 and full[("Total", "Total")] == 3


def test_histogram_bins_and_top_k(spark):
    df = spark.createDataFrame([("e", m) for m in [-1, 0, 60, 61, 120, 2880, 2881]],
                               "event string, m long")
    bins = {r.bin: r.n for r in histogram(df, ["event"], "m", 60, 48).collect()}
    assert len(bins) == 48 and bins[0] == 2 and bins[1] == 2 and bins[47] == 1
    top = top_k_per_group(df, ["event"], [F.col("m").desc()], 2).collect()
    assert sorted(r.m for r in top) == [2880, 2881]


def test_unit_counts_match_brute_force(spark):
    from collections import Counter

    from wardlight.operators.quality import drop_all_duplicates
    from wardlight.operators.summaries import unit_counts

    # Made-up rows: one hospital holds most rows, one has no country, keys include NULLs.
    rows = ([("H1", "England", "a", True)] * 40 + [("H1", "England", None, False)] * 3
            + [("H2", "England", "b", False), ("H3", "Wales", "a", True),
               ("H4", None, "b", True), ("H4", None, "a", None)])
    df = spark.createDataFrame(rows, "hospital_code string, country string, k string, ok boolean")
    got = unit_counts(df, ("all", "country", "hospital"), ["k"], {"hits": F.col("ok")})
    expect_n, expect_hits = Counter(), Counter()
    for h, country, k, ok in rows:
        units = [("all", "All"), ("hospital", h)] + ([("country", country)] if country else [])
        for unit in units:
            expect_n[(*unit, k)] += 1
            expect_hits[(*unit, k)] += int(bool(ok))
    actual = {(r.level, r.unit, r.k): (r.n, r.hits) for r in got.collect()}
    assert actual == {key: (expect_n[key], expect_hits[key]) for key in expect_n}

    # Every copy of a repeated key goes, NULL key parts included; single keys stay.
    visits = spark.createDataFrame(
        [("p1", 1, "r1"), ("p1", 1, "r2"), ("p2", 1, "r3"), ("p3", None, "r4"),
         ("p3", None, "r5"), ("p4", None, "r6")], "patient string, day int, rec string")
    kept = drop_all_duplicates(visits, ["patient", "day"])
    assert sorted(r.rec for r in kept.collect()) == ["r3", "r6"]
    assert kept.columns == visits.columns


def test_quantiles_of_counts_match_numpy(spark):
    import math

    import numpy as np

    from wardlight.operators.summaries import quantiles_of_counts

    # Made-up value counts: ties, one value only, NULL values, zero counts, an empty group.
    counts = [("a", 1.0, 3), ("a", 2.5, 1), ("a", 7.0, 2), ("a", None, 4), ("a", 9.0, 0),
              ("b", 4.0, 5), ("c", None, 0), ("d", -2.0, 1), ("d", 10.0, 1)]
    df = spark.createDataFrame(counts, "g string, v double, f long")
    got = {r.g: r for r in quantiles_of_counts(df, ["g"], "v", "f", [0.25, 0.5, 0.75],
                                               ["q1", "q2", "q3"]).collect()}
    for g in "abcd":
        values = [v for k, v, f in counts if k == g and v is not None for _ in range(f)]
        assert got[g].n == len(values)
        for name, p in zip(["q1", "q2", "q3"], [25, 50, 75]):
            if not values:
                assert getattr(got[g], name) is None
            else:
                assert math.isclose(getattr(got[g], name), np.percentile(values, p),
                                    rel_tol=1e-12, abs_tol=1e-12)


def test_repeated_keys_are_dropped_while_rows_are_dealt(spark):
    from pyspark.sql import functions as F

    from wardlight.operators.quality import drop_all_duplicates

    rows = [(i, f"p{i % 70}" if i % 9 else None, i % 11, f"h{i % 5}" if i % 7 else None) for i in range(600)]
    rows += [(1000 + i, f"single{i}", i, f"h{i % 5}" if i % 7 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, patient string, day int, hospital string")
    plain = drop_all_duplicates(df, ["patient", "day"])
    dealt = drop_all_duplicates(df, ["patient", "day"], deal_by="hospital", rows=len(rows))
    assert {r.id for r in dealt.collect()} == {r.id for r in plain.collect()}
    assert dealt.columns == df.columns and dealt.count() == plain.count() < len(rows)
    assert {r.n for r in dealt.withColumn("task", F.spark_partition_id()).groupBy("hospital").agg(
        F.count_distinct("task").alias("n")).collect()} == {1}


def test_a_large_value_is_dealt_to_many_tasks(spark):
    from wardlight.operators.quality import drop_all_duplicates

    rows = spark.range(1000).selectExpr("cast(id as string) patient", "'A' hospital")
    dealt = drop_all_duplicates(rows, ["patient"], "hospital", rows=20_000_000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000
    assert max(sizes) < 200


def test_many_expressions_are_melted_in_steps(spark):
    from wardlight.operators.summaries import melt

    values = {f"m{i}": F.when(F.col("id") > 0, F.col("id") + i) for i in range(30)}
    long = melt(spark.range(3), ["id"], values)
    found = {(r.id, r.column): r.value for r in long.collect()}
    assert found == {(n, f"m{i}"): str(n + i) if n else None for n in range(3) for i in range(30)}
    assert long.count() == 90
    # One step for all of them would be too much code to compile.
    assert long._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 3
