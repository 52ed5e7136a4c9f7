"""Nearest neighbours against brute force, and the corpus pipeline end to end."""

import numpy as np

import corpus_pipeline
from wardlight.llm.neighbours import nearest_neighbours, nearest_neighbours_query

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_on_stored_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = nearest_neighbours_query(spark, f"{data_dir}/sf0.1").toPandas().groupby("query_id")["vec_id"].apply(set)
    asked = np.flatnonzero(ids % 20 == 0)
    hits = 0
    for i in asked:
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(found[ids[i]] & set(ids[np.lexsort((ids, -scores))[:20]]))
    assert hits >= 0.9 * 20 * len(asked)


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(k, [1.0, 0.0]) for k in range(30)] + [(40, [2.0, 0.0]), (41, [0.0, 0.0]), (42, None), (43, [None, 1.0]), (44, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(vectors, vectors.where("vec_id in (5, 42)")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [40, 0, 1, 2, 3, 4, *range(6, 20)]
    assert [r.score for r in found[:2]] == [2.0, 1.0] and {r.query_id for r in found} == {5}
    few = nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in few) == [(1, 1), (2, 2)]
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = corpus_pipeline.run(spark, source)
    assert kept.columns == [*docs.columns, "piece_ids"]
    assert 0.6 * docs.count() < kept.count() < docs.count()
    assert kept.where("text <> ''").count() == kept.where("text <> ''").select("text").distinct().count()


def test_stages_take_odd_rows_and_keep_columns(spark, data_dir):
    rows = [(1, None, "en", 1), (2, "", None, 0), (None, "some plain words", "en", 16), (3, "a" * 20_000, "en", 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, predicted string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        found = stage(spark, docs, f"{data_dir}/sf0.01")
        assert found.columns == docs.columns and found.count() == len(rows)
        assert stage(spark, docs.where("false"), f"{data_dir}/sf0.01").count() == 0
    assert corpus_pipeline.STAGES[0][1](spark, docs, f"{data_dir}/sf0.01").columns == docs.columns
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/sf0.01")
    assert encoded.columns == [*docs.columns, "piece_ids"]
    assert sorted(encoded.select(docs.columns).collect(), key=str) == sorted(docs.collect(), key=str)
