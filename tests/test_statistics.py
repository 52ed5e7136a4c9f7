"""Known answers and brute-force checks of the statistical operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlight.operators.keys import global_row_number
from wardlight.operators.summaries import averaged_quantile, quartile_summary
from wardlight.operators.windows import rank_buckets


def test_quartile_types(spark):
    df = spark.createDataFrame([("u", 1), ("u", 2), ("u", 3), ("u", 10)], "g string, v int")
    t7 = quartile_summary(df, ["g"], {"v": F.col("v")}).first()
    assert (t7.q1, t7.median, t7.q3) == pytest.approx((1.75, 2.5, 4.75))
    t2 = averaged_quantile(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).first()
    assert (t2.q1, t2.median, t2.q3) == pytest.approx((1.5, 2.5, 6.5))


def test_rank_buckets_match_ntile(spark):
    rows = [(f"A{i:03d}", (i * 37) % 23 if i % 11 else None) for i in range(103)]
    df = spark.createDataFrame(rows, "code string, rank int").repartition(5)
    got = {r.code: r.q for r in rank_buckets(df, "rank", "code", 5, "q").collect()}
    ranked = sorted([r for r in rows if r[1] is not None], key=lambda r: (r[1], r[0]))
    n = len(ranked)
    q, rem = divmod(n, 5)
    expected, i = {}, 0
    for bucket in range(1, 6):
        size = q + (1 if bucket <= rem else 0)
        for code, _ in ranked[i:i + size]:
            expected[code] = bucket
        i += size
    for code, rank in rows:
        assert got[code] == (expected[code] if rank is not None else None)


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    out = global_row_number(df, ["k"], "rn").orderBy("rn").collect()
    assert [r.rn for r in out] == list(range(1, 1001))
    assert [r.k for r in out] == sorted(r.k for r in out)
