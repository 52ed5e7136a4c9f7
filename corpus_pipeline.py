"""From a table of documents to clean, encoded training text, stage by stage.

Each stage takes the documents that the one before kept.  Columns other than the id and
the text go along unchanged, but for ``n_chars``, which follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.decontamination import find_contaminated
from wardlight.llm.near_duplicates import near_duplicate_classes
from wardlight.llm.pieces import encode_pieces, load_vocabulary
from wardlight.llm.quality import fit_quality, score_quality
from wardlight.llm.repeated_text import remove_repeats
from wardlight.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the labelled ones, finds poor."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_quality(docs, labels)
    scored = score_quality(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where("predicted = 1").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id."""
    others = near_duplicate_classes(docs).where("id <> class_id").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long strings that earlier text already holds; a document may be left empty."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = find_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the piece ids of every text, and put the text decoded from them in its place."""
    encoded = encode_pieces(docs, load_vocabulary(os.environ["TOKENIZER_DIR"]), decoded=True)
    columns = [F.col("decoded").alias("text") if c == "text" else F.col(c) for c in encoded.columns if c != "decoded"]
    return encoded.select(columns)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_benchmark_text),
    ("pieces", encode_text),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
