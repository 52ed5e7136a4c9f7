"""Text quality: a byte-level convolutional network over overlapping chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import text_blocks
from .sampling import crc_remainder, labelled_sample

WIDTH = 8  # bytes that a filter sees
STEP = 4  # bytes between two places of a filter
FILTERS = 12
CHUNK = 128  # places in a chunk
CHUNK_STEP = 96  # places between the starts of two chunks
KEEP = 0.7


def filter_peaks(tables: np.ndarray, data: np.ndarray, offsets: np.ndarray, where: bool = False):
    """Highest response of every filter in every chunk of every text.

    ``tables[k, b]`` is what byte ``b`` at place ``k`` of a window adds to each filter.
    Every text is padded with zero bytes to a whole number of steps and one more, so
    that its last window holds its last byte.  Returns the peaks, the first chunk of
    every text and, if asked for, the windows and the window of every peak.
    """
    lengths = np.diff(offsets)
    places = np.maximum(-(-lengths // STEP), 1)
    room = (places + 1) * STEP
    starts = np.concatenate([[0], np.cumsum(room)])
    padded = np.zeros(starts[-1] + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1], lengths)] = data
    windows = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[: starts[-1] : STEP]
    response = tables[0][windows[:, 0]]
    for k in range(1, WIDTH):
        response += tables[k][windows[:, k]]
    chunks = np.maximum(-(-(places - (CHUNK - CHUNK_STEP)) // CHUNK_STEP), 1)
    first_chunk = np.concatenate([[0], np.cumsum(chunks)])
    within = np.arange(first_chunk[-1]) - np.repeat(first_chunk[:-1], chunks)
    begin = np.repeat(starts[:-1] // STEP, chunks) + within * CHUNK_STEP
    end = np.minimum(begin + CHUNK, np.repeat(starts[:-1] // STEP + places, chunks))
    bounds = np.column_stack([begin, end]).ravel()
    peaks = np.maximum.reduceat(response, bounds, axis=0)[::2]
    if not where:
        return peaks, first_chunk[:-1]
    best = np.stack([response[a:b].argmax(axis=0) + a for a, b in zip(begin, end)])
    return peaks, first_chunk[:-1], windows, best


def text_scores(model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality of every text: its chunks' mean evidence."""
    tables, weights, bias = model
    peaks, first = filter_peaks(tables, data, offsets)
    evidence = np.maximum(peaks, 0) @ weights + bias
    sizes = np.diff(np.append(first, len(evidence)))
    return 1 / (1 + np.exp(-np.clip(np.add.reduceat(evidence.astype(np.float64), first) / sizes, -30, 30)))


def train_filters(chunks: list[bytes], labels: np.ndarray, passes: int = 12, seed: int = 7):
    """Fit filters and weights to labelled chunks by Adam on the logistic loss.

    Both labels weigh the same in total.  With only one label there is nothing to
    tell apart, and every text gets that label's side of one half.
    """
    rng = np.random.default_rng(seed)
    tables = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights = np.where(np.arange(FILTERS) % 2, 0.5, -0.5).astype(np.float32)
    bias = np.zeros(1, np.float32)
    if len(set(labels.tolist())) < 2:
        return np.zeros_like(tables), weights * 0, np.float32(2.0 * float(labels[0]) - 1 if len(labels) else 0.0)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    parts = [tables, weights, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    t = 0
    for _ in range(passes):
        order = rng.permutation(len(chunks))
        for batch in np.array_split(order, max(len(chunks) // 128, 1)):
            texts = [chunks[i] for i in batch]
            data = np.frombuffer(b"".join(texts), np.uint8)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
            peaks, first, windows, best = filter_peaks(tables, data, offsets, where=True)
            peaks, best = peaks[first], best[first]
            active = np.maximum(peaks, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ weights + bias, -30, 30)))
            error = ((p - labels[batch]) * balance[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * weights * (peaks > 0)
            slope = np.zeros_like(tables)
            for k in range(WIDTH):
                np.add.at(slope[k], (windows[best, k], np.arange(FILTERS)), back)
            t += 1
            for part, (m, v), g in zip(parts, moments, (slope, active.T @ error + 1e-4 * weights, error.sum(keepdims=True))):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                part -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return tables, weights, bias[0]


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    label: str = "quality",
    per_label: int = 1000,
    chunks_per_text: int = 4,
):
    """Train the network on at most ``per_label`` documents of each label.

    Each gives at most ``chunks_per_text`` chunks, spread evenly over the whole text,
    so what training reads is bounded.
    """
    chosen = labelled_sample(labels, id_column, label, per_label)
    size = CHUNK * STEP

    def cut(batches):
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                found, marks = [], []
                for i, mark in enumerate(rows.column(label).to_pylist()):
                    a, b = offsets[i], offsets[i + 1]
                    count = min(chunks_per_text, max(-(-(b - a) // size), 1))
                    for at in np.linspace(a, max(b - size, a), count).astype(int):
                        found.append(data[at : min(at + size, b)].tobytes())
                        marks.append(mark)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array(found, pa.binary()), "label": pa.array(marks, pa.int32())})

    sample = documents.select(id_column, text).join(F.broadcast(chosen), id_column)
    sample = sample.select(text, F.col(label).cast("int").alias(label))
    rows = sorted(tuple(r) for r in sample.mapInArrow(cut, "chunk binary, label int").collect())
    return train_filters([bytes(c) for c, _ in rows], np.array([y for _, y in rows], float))


def score_quality(documents: DataFrame, model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, 1 from 0.7 on.

    The whole text is scored.  A null text is scored as an empty one.  The text is
    left out unless ``keep_text``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.drop("score", "predicted")
    carried = [c for c in source.columns if keep_text or c != text]

    def score(batches):
        model = shared.value
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                found = text_scores(model, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carried), pa.array(found), pa.array((found >= KEEP).astype(np.int32))],
                    names=[*carried, "score", "predicted"],
                )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema if f.name in carried)
    return source.mapInArrow(score, f"{schema}score double, predicted int")


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality, learning from three quarters of the labels."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = crc_remainder("doc_id", 4) == 2
    model = fit_quality(documents, labels.where(~held_out))
    return score_quality(documents.withColumn("held_out", held_out), model)
