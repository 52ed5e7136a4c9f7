"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import text_blocks
from .sampling import crc_remainder, labelled_sample

BUCKETS = 1 << 15
ORDERS = (2, 3)
UNDETERMINED = "und"


def _grams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed n-grams of all texts laid end to end, and where each text starts.

    Each text is lower-cased and preceded by two spaces, so that the n-gram that
    begins at a character or space always belongs to one text.
    """
    lowered = ["  " + (t or "").lower() for t in texts]
    codes = np.frombuffer(("".join(lowered) + "  ").encode("utf-32-le", "replace"), np.uint32)
    starts = np.zeros(len(lowered), np.int64)
    np.cumsum([len(t) for t in lowered[:-1]], out=starts[1:])
    size = len(codes) - 2
    grams = []
    mixed = codes * np.uint32(0x9E3779B1)
    for n in ORDERS:
        h = mixed[:size].copy()
        for k in range(1, n):
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            h += mixed[k : k + size]
        h ^= h >> np.uint32(13)
        h *= np.uint32(0xC2B2AE35)
        grams.append((h >> np.uint32(17)).astype(np.int64))
    return grams, starts


def fit_languages(
    documents: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id", per_language: int = 1000
) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-probability of every n-gram bucket in each.

    At most ``per_language`` whole documents of each language are counted, on the
    executors; the driver receives one count per language and bucket.  Languages
    are equally likely beforehand.  Rows with a null language are left out.
    """
    chosen = labelled_sample(documents, id_column, lang, per_language)
    sample = documents.select(id_column, text).join(F.broadcast(chosen), id_column)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, _, _ in text_blocks(batch, text):
                grams, starts = _grams(rows.column(text).to_pylist())
                ends = [*starts[1:], len(grams[0])]
                for name, a, b in zip(rows.column(lang).to_pylist(), starts, ends):
                    total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                    for g in grams:
                        total += np.bincount(g[a:b], minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used, "n": total[used]})

    counts = sample.select(text, lang).mapInArrow(count, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    table = np.ones((BUCKETS, len(names)))
    place = {name: i for i, name in enumerate(names)}
    table[rows["bucket"].to_numpy(int), rows["lang"].map(place).to_numpy(int)] += rows["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=0)).astype(np.float32) if names else table


def identify_languages(documents: DataFrame, model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row.

    Whole texts are scored.  A null text, or one without a letter, gets ``und`` and
    0.0, as does every text when the model knows no language; equal scores go to
    the language first in alphabetical order.
    """
    names, table = model
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((names, table))
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    source = documents.select(*[F.col(f"`{c}`") for c in kept])
    if text not in kept:
        raise ValueError(f"no column {text}")
    carried = [c for c in kept if c != text]

    def score(batches):
        names, table = shared.value
        for batch in batches:
            for rows, _, _ in text_blocks(batch, text):
                texts = rows.column(text).to_pylist()
                labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if names:
                    grams, starts = _grams(texts)
                    totals = np.zeros((len(texts), len(names)))
                    for j in range(len(names)):
                        column = np.ascontiguousarray(table[:, j])
                        per_place = sum(column[g] for g in grams)
                        totals[:, j] = np.add.reduceat(per_place, starts, dtype=np.float64)
                    best = totals.argmax(axis=1)
                    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                    chance = 1 / odds.sum(axis=1)
                    for i, t in enumerate(texts):
                        if t and _has_letter(t):
                            labels[i], scores[i] = names[best[i]], chance[i]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carried), pa.array(labels, pa.string()), pa.array(scores)],
                    names=[*carried, "lang_pred", "score"],
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != text)
    return source.mapInArrow(score, f"{schema}{', ' if schema else ''}lang_pred string, score double")


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text[:64])) or any(map(str.isalpha, text))


def language_id_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document from models of the other four fifths."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = crc_remainder("doc_id", 5) == 0
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
