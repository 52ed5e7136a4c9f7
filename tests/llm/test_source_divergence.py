"""Divergence of sources against reference SQL, also with digests that collide."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from wardlight.llm.source_divergence import source_divergence
from wardlight.llm.source_divergence_sql import SOURCE_DIVERGENCE_SQL


def expected(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return con.execute(SOURCE_DIVERGENCE_SQL).df()


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.mark.parametrize("bits", [64, 9])
def test_given_documents(spark, documents, bits):
    assert_same_rows(source_divergence(documents, bits=bits).toPandas(), expected(documents.toPandas()))


def test_odd_rows(spark):
    # Made-up texts: nulls, a source without terms, other alphabets, and repeated rows.
    rows = [("Straße ÉCOLE École it's", "de", "a")] * 30 + [("straße 123", "de", None)] * 2 + [
        (None, "de", "b"), ("", None, None), ("x y", None, "c"), ("rare", "fr", "a"), ("word\x00word 語 語", "de", "a")]
    df = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS digest", "2 AS n")
    assert_same_rows(source_divergence(df).toPandas(), expected(df.toPandas()))
    assert source_divergence(df.limit(0)).count() == 0
