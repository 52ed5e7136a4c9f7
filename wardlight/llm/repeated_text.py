"""Removal of long byte strings that an earlier place of the corpus already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .blocks import text_blocks
from .hashing import StretchHash, mix
from .suffix_sort import PERIOD, equal_strings

LENGTH = 100
LARGE_BUCKET = 2000
SORT_BYTES = 1 << 20


def bucket_runs(hasher: StretchHash, data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of starts whose strings belong to the same suffix bucket.

    The bucket of a string is the smallest hash among its stretches of PERIOD bytes, so
    equal strings share it, and neighbours mostly do.  Returns the first start, the number
    of starts, the text and the bucket of every run, a hash of all bytes it spans, and
    whether the smallest hash stands there twice, so that the run may repeat itself.
    """
    starts = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(offsets[1:], np.diff(offsets)))
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none > 0
    hasher.read(data)
    places = np.arange(len(data) - PERIOD + 1)
    hashes = lowest = hasher.of(places, places + PERIOD)
    left, width = length - PERIOD + 1, 1
    while 2 * width <= left:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < left:
        lowest = np.minimum(lowest[: len(lowest) - (left - width)], lowest[left - width :])
    bucket = lowest[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(starts)))
    first = starts[at]
    window = np.lib.stride_tricks.sliding_window_view(hashes, left)
    leftmost = first + (window[first] == bucket[at, None]).argmax(axis=1)
    last = first + counts - 1
    rightmost = last + left - 1 - (window[last] == bucket[at, None])[:, ::-1].argmax(axis=1)
    text = np.searchsorted(offsets, first, "right") - 1
    return first, counts, text, bucket[at], hasher.of(first, last + length), leftmost < rightmost


def _all_runs(documents: DataFrame, length: int) -> DataFrame:
    def cut(batches):
        hasher = StretchHash()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                first, counts, text, bucket, whole, loops = bucket_runs(hasher, data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id").take(pa.array(text)),
                        pa.array(bucket.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.array(first - offsets[text]),
                        pa.array(counts.astype(np.int32)),
                        pa.array(loops),
                    ],
                    names=["id", "bucket", "whole", "start", "n", "loops"],
                )

    return documents.mapInArrow(cut, f"id {documents.schema['id'].dataType.simpleString()}, bucket long, whole long, start long, n int, loops boolean")


def _merged(ids: list, starts: np.ndarray, length: int, kind) -> pa.RecordBatch:
    """Neighbouring starts of one document as one span of bytes; both sorted by document."""
    numbers = np.unique(np.array(ids), return_inverse=True)[1] if len(ids) else np.zeros(0, int)
    order = np.lexsort((starts, numbers))
    starts, numbers = starts[order], numbers[order]
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] > starts[:-1] + 1) | (numbers[1:] != numbers[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts)) - 1 if len(at) else at
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[k] for k in order[at]], kind), pa.array(starts[at]), pa.array(starts[last] + length)],
        names=["id", "start", "stop"],
    )


def _sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings among the pieces of text of each bucket."""
    kind = pieces.schema["id"].dataType.simpleString()

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        lengths = rows["n"].to_numpy().astype(np.int64)
        text = np.frombuffer(b"".join(rows["piece"].to_pylist()), np.uint8)
        begins = np.cumsum(lengths + length - 1) - (lengths + length - 1)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        buckets = np.unique(rows["bucket"].to_numpy(), return_inverse=True)[1]
        same = equal_strings(text, begins[owner] + within, buckets[owner], length)
        ids = rows["id"].to_pylist()
        rank = np.unique(np.array(ids), return_inverse=True)[1][owner]
        start = rows["start"].to_numpy()[owner] + within
        order = np.lexsort((start, rank, same))
        later = np.zeros(len(order), bool)
        heads = np.ones(len(order), bool)
        heads[1:] = same[order][1:] != same[order][:-1]
        head = order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
        later[order] = (rank[order] != rank[head]) | (start[order] != start[head])
        return _merged([ids[k] for k in owner[later]], start[later], length, rows.schema.field("id").type)

    def scan(batches):
        waiting, size, previous = [], 0, None
        for batch in batches:
            single = pc.is_null(batch.column("piece"))
            strings, batch = batch.filter(single), batch.filter(pc.invert(single))
            if strings.num_rows:
                # Equal strings follow each other, the earliest first.
                rows = strings if previous is None else pa.concat_batches([previous, strings])
                one, two = rows.column("bucket").to_numpy(), rows.column("whole").to_numpy()
                ids, start = rows.column("id").to_pylist(), rows.column("start").to_numpy()
                heads = np.ones(len(one), bool)
                heads[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
                head = np.maximum.accumulate(np.where(heads, np.arange(len(one)), 0))
                later = [k for k in np.flatnonzero(~heads) if (ids[k], start[k]) != (ids[head[k]], start[head[k]])]
                yield _merged([ids[k] for k in later], start[later], length, rows.schema.field("id").type)
                previous = rows.slice(int(head[-1]), 1)
            if batch.num_rows:
                waiting.append(batch)
                size += batch.nbytes
            if size > SORT_BYTES:
                rows = pa.Table.from_batches(waiting).combine_chunks()
                # The last bucket may go on in the next batch.
                whole = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"][-1].as_py()))
                if whole:
                    yield repeats(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
                size = sum(b.nbytes for b in waiting) if whole else 0
        if waiting:
            yield repeats(pa.Table.from_batches(waiting).combine_chunks())

    order = ["bucket", "whole", "id", "start"]
    return pieces.repartition("bucket").sortWithinPartitions(*order).mapInArrow(scan, f"id {kind}, start long, stop long")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that also start earlier.

    ``documents`` has ``id`` and ``text``, and perhaps other columns.  Earlier means in a document with a smaller id,
    or before in the same one.  Returns ``id`` and its ``spans``, which may overlap, for
    documents that have any.  Ids are never null.

    Strings are dealt to suffix buckets.  Runs of neighbouring strings that were seen as
    a whole before are repeats; only buckets that hold several different runs, or one that
    may repeat itself, need their text, and are sorted one after the other.  A bucket with very many different runs is
    not sorted in one task: hashes of its single strings are spread and compared instead.
    """
    # One shuffle serves both windows below.
    runs = _all_runs(documents.select("id", "text"), length).repartition("bucket")
    place = F.struct("id", "start")
    of_whole, of_bucket = Window.partitionBy("bucket", "whole", "n"), Window.partitionBy("bucket")
    seen = (
        runs.withColumn("first", F.min(place).over(of_whole))
        .withColumn("later", place > F.col("first"))
        .withColumn("kinds", F.sum(F.when(F.col("later"), 0).otherwise(1)).over(of_bucket))
        .where("later or kinds > 1 or loops")
    )
    marked = seen.groupBy("id").agg(F.collect_list(F.struct("start", "n", "later", "bucket", "kinds")).alias("runs"))
    marked = materialize(marked)
    whole = marked.select("id", F.explode("runs").alias("r")).where("r.later")
    whole = whole.select("id", F.col("r.start").alias("start"), (F.col("r.start") + F.col("r.n") + length - 1).alias("stop"))

    def fetch(batches):
        hasher = StretchHash()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                wanted = rows.column("runs")
                text = np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
                fields = wanted.flatten()
                bucket, n, start, kinds = (fields.field(c).to_numpy() for c in ("bucket", "n", "start", "kinds"))
                at = offsets[text] + start
                small = kinds <= LARGE_BUCKET
                pieces = [data[a : a + k + length - 1].tobytes() for a, k in zip(at[small], n[small])]
                yield batch_of(rows.column("id").take(pa.array(text[small])), bucket[small], bucket[small], start[small], n[small], pieces)
                if not small.all():
                    count = n[~small].astype(np.int64)
                    single = np.repeat(at[~small], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    owner = np.repeat(text[~small], count)
                    hasher.read(data)
                    one = hasher.of(single, single + length)
                    two = mix(hasher.of(single, single + length // 2) + np.uint64(3) * hasher.of(single + length // 2, single + length))
                    ids = rows.column("id").take(pa.array(owner))
                    yield batch_of(ids, one.view(np.int64), two.view(np.int64), single - offsets[owner], np.ones(len(owner), np.int32), [None] * len(owner))

    def batch_of(ids, bucket, whole, start, n, pieces):
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(bucket), pa.array(whole), pa.array(start), pa.array(n, pa.int32()), pa.array(pieces, pa.binary())],
            names=["id", "bucket", "whole", "start", "n", "piece"],
        )

    kind = documents.schema["id"].dataType.simpleString()
    wanted = marked.select("id", F.filter("runs", lambda r: ~r["later"]).alias("runs")).where(F.size("runs") > 0)
    fetched = documents.join(wanted, "id").mapInArrow(fetch, f"id {kind}, bucket long, whole long, start long, n int, piece binary")
    spans = whole.union(_sorted_repeats(fetched, length))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _uncovered(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For blocks of texts with their spans: rows, bytes, offsets, which bytes are covered."""
    for rows, data, offsets in text_blocks(batch):
        spans = rows.column("spans")
        text = np.repeat(np.arange(rows.num_rows), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        fields = spans.flatten()
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, offsets[text] + fields.field("start").to_numpy(), 1)
        np.add.at(change, offsets[text] + fields.field("stop").to_numpy(), -1)
        yield rows, data, offsets, np.cumsum(change[:-1]) > 0


def remove_repeats(documents: DataFrame, text: str = "text", id_column: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """The documents, with repeated strings cut out of their texts.

    A character that loses some of its bytes is dropped whole.  Null texts stay null,
    rows without an id stay as they are, and rows that share an id are compared with
    others as one document, never with each other.
    """
    # Both uses of the texts in the plan ask for the same columns, so they share a shuffle.
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text])
    keyed = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), rest.alias("rest"))
    known = keyed.where("id is not null")
    joined = known.join(repeated_spans(known, length), "id", "left")

    def cut(batches):
        for batch in batches:
            for rows, data, offsets, covered in _uncovered(batch):
                texts = rows.column("text").to_pylist()
                for i in np.unique(np.searchsorted(offsets, np.flatnonzero(covered), "right") - 1):
                    a, b = offsets[i], offsets[i + 1]
                    texts[i] = data[a:b][~covered[a:b]].tobytes().decode("utf-8", "ignore")
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), rows.column("rest")], names=["text", "rest"])

    kept = joined.mapInArrow(cut, known.select("text", "rest").schema).union(keyed.where("id is null").select("text", "rest"))
    return kept.select(*[F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`") for c in documents.columns])


def repeated_text_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    documents = documents.where("id is not null")
    joined = documents.join(repeated_spans(documents), "id", "left")

    def digest(batches):
        for batch in batches:
            for rows, data, offsets, covered in _uncovered(batch):
                sums = np.concatenate([[0], np.cumsum(covered)])
                begins = covered.copy()
                begins[1:] &= ~covered[:-1]
                inner = offsets[:-1][np.diff(offsets) > 0]
                begins[inner] = covered[inner]
                spans = np.concatenate([[0], np.cumsum(begins)])
                kept = [hashlib.sha256(data[a:b][~covered[a:b]].tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array(np.diff(offsets)),
                        pa.array(sums[offsets[1:]] - sums[offsets[:-1]]),
                        pa.array(spans[offsets[1:]] - spans[offsets[:-1]]),
                        pa.array(kept),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
                )

    return joined.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
