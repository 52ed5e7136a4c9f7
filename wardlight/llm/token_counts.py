"""Token counts of texts, without building the tokens."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .blocks import text_blocks
from .pieces import SPACE, Segmenter, Vocabulary, load_vocabulary

CACHED_SEGMENTS = 400_000


class _Counted(dict):
    """Piece counts of segments, remembered up to a fixed number of segments."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter = segmenter

    def __missing__(self, segment: str) -> int:
        found = count_pieces(self.segmenter, segment)
        if len(self) < CACHED_SEGMENTS and len(segment) < 64:
            self[segment] = found
        return found


def count_pieces(segmenter: Segmenter, segment: str) -> int:
    """Pieces on the best path through ``segment``.

    One pass carries the best score and its number of pieces for every end.  Pieces
    that end at a character come longest first and replace only a lower score, as
    in encoding; a character without a piece counts its UTF-8 bytes.
    """
    if not segment:
        return len(SPACE.encode()) if segmenter.has_bytes else 1
    n, singles, unknown = len(segment), segmenter.singles, segmenter.unknown
    best, count = [0.0] + [-np.inf] * n, [0] * (n + 1)
    done = 0
    for last, (size, score, _) in [*segmenter.machine.iter(segment), (n, (0, 0.0, 0))] if singles else [(n, (0, 0.0, 0))]:
        while done < last:
            if segment[done] not in singles and best[done] + unknown > best[done + 1]:
                best[done + 1] = best[done] + unknown
                count[done + 1] = count[done] + (len(segment[done].encode()) if segmenter.has_bytes else 1)
            done += 1
        if size:
            value = best[last + 1 - size] + score
            if value > best[last + 1]:
                best[last + 1], count[last + 1] = value, count[last + 1 - size] + 1
    return count[n]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, the number of its best pieces; 0 if null or empty."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))
    source = documents.drop("n_tokens")
    carried = [c for c in source.columns if c != text]

    def count(batches):
        segmenter = Segmenter(Vocabulary(**shared.value))
        known = _Counted(segmenter)
        for batch in batches:
            for rows, _, _ in text_blocks(batch, text):
                found = [sum(map(known.__getitem__, segmenter.segments(t or ""))) for t in rows.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carried), pa.array(found, pa.int64())], names=[*carried, "n_tokens"]
                )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema if f.name != text)
    return source.mapInArrow(count, f"{schema}n_tokens long")


def token_count_query(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of vocabulary pieces in every document."""
    vocabulary = load_vocabulary(model_path or os.environ["TOKENIZER_DIR"])
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), vocabulary)
