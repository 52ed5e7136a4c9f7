"""Toxic passages: maximum-scoring segments over token log-odds, with significance.

A token is a word or, for inflected and compound words, the stem it begins with.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import text_blocks
from .sampling import crc_remainder, labelled_sample

PRIOR_TEXTS = 1.0
LEAST_ERRORS = 3.5
DRIFT = 0.25
SIGNIFICANT = 0.01
WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)
CACHED_WORDS = 500_000


class _WordScores(dict):
    """Scores of words, each that of its strongest stem; 0.0 for words without one."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        known = self.weights
        found = max((known.get(word[:n] + "*", 0.0) for n in STEMS if n <= len(word)), default=0.0)
        found = max(found, known.get(word, 0.0))
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


def token_weights(
    counts: DataFrame, toxic_texts: int, other_texts: int, other_words: float, most_tokens: int = 20_000
) -> tuple[dict[str, float], float, float]:
    """Scores of toxic tokens and the two constants of their extreme-value law.

    ``counts`` has ``token``, ``toxic`` and ``other``: how many toxic and how many other
    texts hold each word or stem, so that one text that repeats a word proves little.
    The log-odds of a token have a Dirichlet prior of ``PRIOR_TEXTS`` texts, dealt to
    both kinds by their number, and only tokens beyond ``LEAST_ERRORS`` standard errors
    are taken, at most ``most_tokens``, the strongest.  Every other word scores
    ``-DRIFT``, so that unrelated words end a passage.
    """
    all_texts = max(toxic_texts + other_texts, 1)
    in_toxic = F.col("toxic") + F.lit(PRIOR_TEXTS * toxic_texts / all_texts)
    in_other = F.col("other") + F.lit(PRIOR_TEXTS * other_texts / all_texts)
    odds = F.log(in_toxic / max(toxic_texts, 1)) - F.log(in_other / max(other_texts, 1))
    error = F.sqrt(1 / in_toxic + 1 / in_other)
    strongest = (
        counts.where(odds > LEAST_ERRORS * error)
        .select("token", (odds - error).alias("weight"), (in_other / other_words).alias("share"))
        .orderBy(F.desc("weight"), "token")
        .limit(most_tokens)
        .collect()
    )
    weights = {r.token: r.weight for r in strongest}
    scores, shares = np.array([r.weight for r in strongest]), np.array([r.share for r in strongest])
    if not weights:
        return {}, 1.0, 1.0
    # The rate at which chance passages grow rarer: the root of E[exp(rate * score)] = 1.
    low, high = 0.0, 50.0
    for _ in range(80):
        rate = (low + high) / 2
        mean = (shares * np.exp(np.minimum(rate * scores, 700))).sum() + (1 - shares.sum()) * np.exp(-rate * DRIFT)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return weights, low, float((shares * np.exp(low * scores)).sum())


def maximal_segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words as (first, last, score), in one pass.

    ``hits`` are the places and scores of words above zero; each word between two of
    them costs ``drift``.  A run is maximal if no longer or shorter run that overlaps
    it scores more.  Each open run keeps the running total before and after it; a new
    hit joins back to the latest run with a lower total before it, if that run's end
    total is lower than the new one.
    """
    runs: list[tuple[int, int, float, float]] = []
    total, previous = 0.0, -1
    for place, score in hits:
        total -= drift * (place - previous - 1)
        first, before = place, total
        total += score
        previous = place
        at = len(runs) - 1
        while at >= 0:
            while at >= 0 and runs[at][2] >= before:
                at -= 1
            if at < 0 or runs[at][3] >= total:
                break
            first, before = runs[at][0], runs[at][2]
            del runs[at:]
            at -= 1
        runs.append((first, place, before, total))
    return [(first, last, after - before) for first, last, before, after in runs]


def find_toxic_passages(documents: DataFrame, weights, text: str = "text") -> DataFrame:
    """Replace the text by its significant toxic passages and the surprise of the whole.

    ``passages`` holds the first and last word number and the score of every passage
    that text of this length would hold by chance less than once in a hundred times;
    ``surprise`` is minus the logarithm of the chance that its best passage is one of
    ordinary text.  Null, empty and clean texts have none and 0.0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    source = documents.drop("passages", "surprise")
    carried = [c for c in source.columns if c != text]

    def scan(batches):
        weights, rate, scale = shared.value
        score_of = _WordScores(weights)
        for batch in batches:
            for rows, _, _ in text_blocks(batch, text):
                passages, surprises = [], []
                for t in rows.column(text).to_pylist():
                    words = WORD.findall(t.lower()) if t else []
                    hits = [(i, x) for i, x in enumerate(map(score_of.__getitem__, words)) if x]
                    kept, best = [], 0.0
                    for first, last, score in maximal_segments(hits):
                        expected = scale * len(words) * np.exp(-rate * score)
                        best = max(best, score)
                        if expected < SIGNIFICANT:
                            kept.append({"first_word": first, "last_word": last, "score": score})
                    passages.append(kept)
                    expected = scale * len(words) * np.exp(-rate * best)
                    surprises.append(-np.log(max(-np.expm1(-expected), 1e-300)) if hits else 0.0)
                kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carried), pa.array(passages, kind), pa.array(surprises, pa.float64())],
                    names=[*carried, "passages", "surprise"],
                )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema if f.name != text)
    return source.mapInArrow(
        scan, f"{schema}passages array<struct<first_word:int,last_word:int,score:double>>, surprise double"
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic curve, held finite by a weak prior."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.01 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", label: str = "toxic", per_label: int = 1000):
    """Word weights and the curve from surprise to probability.

    Both are fitted on at most ``per_label`` whole documents of each label.  The
    curve counts them by their share among all labelled rows.
    """
    chosen = labelled_sample(labels, id_column, label, per_label)
    sample = documents.select(id_column, F.col(text).alias("text")).join(F.broadcast(chosen), id_column)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)
    texts = sample.select(id_column, F.col(label).alias("label"), F.size(words).alias("n"), F.array_distinct(words).alias("words"))
    # Near copies of a text would make all of its words look telling.
    texts = texts.withColumn("gist", F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 4))
    texts = texts.dropDuplicates(["label", "gist"])
    is_toxic = F.when(F.col("label") == 1, 1).otherwise(0)
    toxic, total, other_words = texts.agg(
        F.sum(is_toxic), F.count("*"), F.sum(F.when(F.col("label") == 1, 0).otherwise(F.col("n")))
    ).first()
    word = F.col("word")
    each = texts.select(id_column, "label", F.explode("words").alias("word"))
    stems = [F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEMS]
    tokens = each.select(id_column, "label", F.explode(F.array(word, *stems)).alias("token")).where(F.col("token").isNotNull())
    counts = tokens.distinct().groupBy("token").agg(F.sum(is_toxic).alias("toxic"), F.sum(1 - is_toxic).alias("other"))
    weights = token_weights(counts, toxic or 0, total - (toxic or 0), max(float(other_words or 0), 1.0))
    found = find_toxic_passages(sample.select(F.col(label).alias("label"), "text"), weights).select("label", "surprise").toPandas()
    share = dict(labels.groupBy(label).count().collect())
    y = found["label"].to_numpy(float)
    size = found.groupby("label")["label"].transform("size").to_numpy(float)
    weight = found["label"].map(share).to_numpy(float) / size * len(y) / max(sum(share.values()), 1)
    return weights, fit_logistic(found["surprise"].to_numpy(float), y, weight) if len(y) else (0.0, 0.0)


def score_toxicity(documents: DataFrame, model, text: str = "text") -> DataFrame:
    """Replace the text by ``passages``, ``score`` (probability of a toxic text) and ``predicted``."""
    weights, (intercept, slope) = model
    found = find_toxic_passages(documents, weights, text)
    score = 1 / (1 + F.exp(-(F.lit(intercept) + slope * F.col("surprise"))))
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("surprise")


def toxicity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = crc_remainder("doc_id", 5) == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", "predicted", "passages")
