"""Which tokens of two tokenizers cover the same bytes, and how usual each such pair is.

Every document yields a record for each pair of tokens that overlap in it.  A task sorts
the records of a block of texts by pair, deals them to ranges of the first token's id and
packs each range as a compressed run.  The runs of a range are merged through a heap to
count the documents of every pair.  As all pairs of a first token stand together in that
order, its highest count is known as soon as they have passed.  The runs are then read
once more, beside these counts, to give every document the sums of its own pairs.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..session import materialize
from .blocks import text_blocks

BLOCK = 1 << 22
RANGES = 8  # of first token ids
FAN_IN = 64  # runs merged by one task at a time
CACHED_WORDS = 100_000
SIDE_BITS = 32


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and that byte.

    Printable Latin-1 characters stand for themselves, other bytes for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Token ids of both tokenizers for single words, cut where tokens of both end.

    A space between two solid characters starts a new token in both, so words can be
    encoded one by one; frequent words are remembered.
    """

    def __init__(self, byte_level: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_level.decode())
        self.first.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.first_bytes = {i: bytes(alphabet[c] for c in token) for token, i in self.first.get_vocab(False).items()}
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.sizes = [np.array([len(of.get(i, b"")) for i in range(1 + max(of))], np.int64)
                      for of in (self.first_bytes, dict(enumerate(self.second_bytes)))]
        # Every id as text before another of its side, and as the last of its side in a group.
        self.spelt = [np.array([[f"{i},", f"{i}{end}"] for i in range(len(sizes))], object)
                      for sizes, end in zip(self.sizes, "|;")]
        self.known = {}

    @staticmethod
    def solid(character: str) -> bool:
        return "!" <= character <= "~" or character > "\xa0" and not character.isspace()

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` that follow a space and can be encoded one by one."""
        found = []
        for word in text.split(" "):
            if found and not (word and self.solid(word[0]) and found[-1] and self.solid(found[-1][-1])):
                found[-1] += " " + word
            else:
                found.append(word)
        return found

    def learn(self, words: list[str]) -> dict:
        """Alignment of every word; None for one that a tokenizer doesn't give back exactly."""
        firsts = [f.ids for f in self.first.encode_batch([" " + w for w in words], add_special_tokens=False)]
        seconds = self.second.encode(words, num_threads=1)
        first_bytes, second_bytes = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        exact = [b"".join(map(first_bytes, a)) == b"".join(map(second_bytes, b)) == b" " + w.encode()
                 for w, a, b in zip(words, firsts, seconds)]
        found = dict.fromkeys(words)
        kept = [k for k, same in enumerate(exact) if same]
        found.update(zip([words[k] for k in kept], self.align([firsts[k] for k in kept], [seconds[k] for k in kept])))
        return found

    def align(self, firsts: list[list[int]], seconds: list[list[int]]):
        """For every word: numbers of tokens, groups and links, linked pairs, and groups as text.

        The words are laid end to end.  Between two neighbouring ends of tokens lies just one
        token of each side, so every such stretch is a link.
        """
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (firsts, seconds)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        tokens = [np.cumsum([len(x) for x in side], dtype=np.int64) for side in (firsts, seconds)]
        stretches, cuts = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        pairs = ids[0][np.searchsorted(ends[0], stretches)] << SIDE_BITS | ids[1][np.searchsorted(ends[1], stretches)]
        last = ends[0][tokens[0] - 1]
        links, groups = (np.searchsorted(at, last, "right") for at in (stretches, cuts))
        # Tokens as text, in order of group and side, with what follows each.
        texts = [spelt[i, np.isin(e, cuts).astype(int)] for spelt, i, e in zip(self.spelt, ids, ends)]
        order = np.argsort(np.concatenate([2 * np.searchsorted(cuts, e) + k for k, e in enumerate(ends)]), kind="stable")
        written = np.concatenate(texts)[order].tolist()
        from_a = from_b = from_link = from_group = 0
        for a, b, link, group in zip(*(x.tolist() for x in (*tokens, links, groups))):
            yield (a - from_a, b - from_b, group - from_group, pairs[from_link:link].tobytes(),
                   "".join(written[from_a + from_b:a + b])[:-1])
            from_a, from_b, from_link, from_group = a, b, link, group

    def texts(self, texts: list[str | None]):
        """For every text the alignments of its words, or None if it has no tokens."""
        split = [self.words(t) if t else None for t in texts]
        new = {w for words in split if words for w in words if w not in self.known}
        learnt = self.learn(list(new)) if new else {}
        if len(self.known) < CACHED_WORDS:
            self.known.update((w, x) for w, x in learnt.items() if len(w) < 40)
        for words in split:
            found = [learnt[w] if w in learnt else self.known[w] for w in words] if words else None
            yield None if found is None or None in found else found


def pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype(np.int64).tobytes() for c in columns), 3)


def unpack(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), np.int64).reshape(columns, -1)


def _aligned(documents: DataFrame, byte_level: bytes, piece_model: bytes, ids: int) -> DataFrame:
    """A row for each document, and rows with the packed runs of each block and range.

    A run has two parts: ``pairs`` holds its pairs in order (as steps) with the number of
    documents of each, and ``records`` the document and number of links of every record.
    """
    shared = documents.sparkSession.sparkContext.broadcast((byte_level, piece_model))
    width = -(-ids // RANGES)

    def encode(batches):
        aligner = Aligner(*shared.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, _, _ in text_blocks(batch, "text", BLOCK):
                sums, digests, links, owner = np.zeros((rows.num_rows, 4), np.int64), [], [], []
                for k, words in enumerate(aligner.texts(rows.column("text").to_pylist())):
                    digests.append("" if words is None else hashlib.sha256(";".join([w[4] for w in words]).encode()).hexdigest())
                    if words is not None:
                        found = np.frombuffer(b"".join([w[3] for w in words]), np.int64)
                        sums[k] = sum(w[0] for w in words), sum(w[1] for w in words), sum(w[2] for w in words), len(found)
                        pairs, times = np.unique(found, return_counts=True)
                        links.append(np.stack([pairs, times]))
                        owner.append(np.full(len(pairs), k))
                numbers = pa.array(np.arange(row, row + rows.num_rows))
                columns = [rows.column("id"), numbers, *map(pa.array, sums.T), pa.array(digests)]
                names = ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                yield _padded(columns, names, schema)
                if links:
                    (pairs, times), owner = np.concatenate(links, axis=1), np.concatenate(owner)
                    order = np.argsort(pairs, kind="stable")
                    pairs, times, owner = pairs[order], times[order], owner[order]
                    cuts = np.searchsorted(pairs >> SIDE_BITS, np.arange(0, ids + width, width)[:RANGES + 1])
                    runs = []
                    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
                        if low < high:
                            distinct, counts = np.unique(pairs[low:high], return_counts=True)
                            runs.append((part, row, pack(np.diff(distinct, prepend=0), counts), pack(owner[low:high], times[low:high])))
                    parts, rows_from, *packed = zip(*runs)
                    yield _padded([pa.array(parts, pa.int64()), pa.array(rows_from, pa.int64()), *(pa.array(p, pa.binary()) for p in packed)],
                                  ["part", "row", "pairs", "records"], schema)
                row += rows.num_rows

    kind = documents.schema["id"].dataType
    fields = (f"id {kind.simpleString()}, row long, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, part long, pairs binary, records binary")
    schema = pa.schema([("id", to_arrow_type(kind)), *((n, pa.int64()) for n in ("row", "n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("part", pa.int64()), ("pairs", pa.binary()), ("records", pa.binary())])
    return documents.mapInArrow(encode, fields)


def _padded(columns: list, names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    """The columns as a batch of ``schema``, with nulls in its other columns."""
    given = dict(zip(names, columns))
    return pa.RecordBatch.from_arrays(
        [given[f.name] if f.name in given else pa.nulls(len(columns[0]), f.type) for f in schema], schema=schema)


def merged(runs: list[bytes]) -> np.ndarray:
    """One run for several: their pairs in order, with the summed counts."""
    def entries(run):
        steps, counts = unpack(run, 2)
        return zip(np.cumsum(steps).tolist(), counts.tolist())

    pairs, sums, last = [], [], None
    for pair, count in heapq.merge(*map(entries, runs)):
        if pair == last:
            sums[-1] += count
        else:
            pairs.append(pair)
            sums.append(count)
            last = pair
    return np.array([pairs, sums], np.int64).reshape(2, -1)


def _pair_counts(runs: DataFrame) -> DataFrame:
    """One run for every range, with the documents of all its pairs.

    Runs are merged by a limited number at a time, as often as it takes, so that no task has
    to hold all runs of a range.
    """
    def merge(batches):
        group, held = None, []
        for key, run in ((k, r) for b in batches for k, r in zip(
                zip(b.column("part").to_pylist(), b.column("place").to_pylist()), b.column("pairs").to_pylist())):
            if key != group and held:
                yield packed(group, held)
                held = []
            group = key
            held.append(run)
        if held:
            yield packed(group, held)

    def packed(group, held):
        pairs, sums = merged(held)
        return pa.RecordBatch.from_pydict({"part": [group[0]], "place": [group[1]], "pairs": [pack(np.diff(pairs, prepend=0), sums)]})

    # Runs of a range are first dealt to as many places as bring at most about FAN_IN to each.
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    places = max(1, -(-most // FAN_IN))
    current = runs.select("part", F.pmod(F.xxhash64("row"), F.lit(places)).alias("place"), "pairs")
    while True:
        dealt = current.repartition("part", "place").sortWithinPartitions("part", "place")
        current = materialize(dealt.mapInArrow(merge, "part long, place long, pairs binary"))
        if places == 1:
            return current.select("part", "pairs")
        places = -(-places // FAN_IN)
        current = current.withColumn("place", F.pmod("place", F.lit(places)))


def _contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """What the pairs of each range add to every document: the sum of counts, and best links.

    A range's counts come first and its runs follow one by one, so a task holds one of each.
    Busy ranges are spread over several tasks, each with its own copy of the counts.
    """
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    copies = max(1, -(-most // FAN_IN))

    def add(batches):
        pairs = sums = best = None
        for batch in batches:
            for row, run, records in zip(*(batch.column(c).to_pylist() for c in ("row", "pairs", "records"))):
                if records is None:
                    steps, sums = unpack(run, 2)
                    pairs = np.cumsum(steps)
                    starts = np.flatnonzero(np.diff(pairs >> SIDE_BITS, prepend=-1))
                    tops = np.maximum.reduceat(sums, starts)
                    best = sums == np.repeat(tops, np.diff(np.append(starts, len(sums))))
                    continue
                steps, held = unpack(run, 2)
                owner, times = unpack(records, 2)
                at = np.repeat(np.searchsorted(pairs, np.cumsum(steps)), held)
                order = np.argsort(owner, kind="stable")
                texts, first = np.unique(owner[order], return_index=True)
                total, good = (np.add.reduceat((x[at] * times)[order], first) for x in (sums, best.astype(np.int64)))
                yield pa.RecordBatch.from_pydict({"row": texts + row, "n_best": good, "count_sum": total})

    copied = counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(-1).cast("long").alias("row"),
                           "pairs", F.lit(None).cast("binary").alias("records"))
    spread = runs.select("part", F.pmod(F.xxhash64("row"), F.lit(copies)).cast("int").alias("copy"), "row", "pairs", "records")
    dealt = copied.union(spread).repartition("part", "copy").sortWithinPartitions("part", "copy", "row")
    return dealt.mapInArrow(add, "row long, n_best long, count_sum long")


def align_tokens(documents: DataFrame, byte_level: bytes, piece_model: bytes, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    ``byte_level`` is a tokenizer file with a byte-level vocabulary, ``piece_model`` a
    SentencePiece one; both encode the text after a space.  Tokens are linked where they cover
    a common byte, and a group ends where tokens of both do.  The count of a pair of ids is the
    number of documents that hold it linked.  Returns ``(id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256)``: ``n_best`` counts links whose pair is the most frequent
    of its first id, ties included, and ``count_sum`` adds up the counts of all links.  A text
    that is null, empty or not given back exactly by both has zeros and an empty digest.
    Every row is a document of its own, also with a null or repeated id.
    """
    ids = 1 + max(json.loads(byte_level)["model"]["vocab"].values())
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = materialize(_aligned(rows, byte_level, piece_model, ids))
    runs = found.where("part is not null").select("part", "row", "pairs", "records")
    added = _contributions(runs, _pair_counts(runs)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = found.where("part is null").drop("part", "pairs", "records")
    return texts.join(added, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_alignment_query(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How byte-level and piece tokens line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), *files).withColumnRenamed("id", "doc_id")
