"""Near-copies of texts: ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .blocks import text_blocks
from .components import connected_components
from .hashing import StretchHash, mix, shingle_hashes, word_hashes, word_table

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 64
BAND = 4
NEIGHBOURS = 3
LARGE_BUCKET = 1000
SLOT_BITS = 20  # shingles are counted by so many bits of their hash


def weighted_shingles(found: np.ndarray, owner: np.ndarray):
    """Distinct shingles of every text with their weights, sorted by text and hash.

    A shingle that stands n times in a text weighs 1 + ln n.
    """
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return found[at], owner[at], 1 + np.log(np.diff(np.append(at, len(found))))


def signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash registers of every text: row i has those of text i.

    Every element arrives again and again after exponential waits, the shorter the
    more it weighs, each time at a random register; a register keeps the element that
    came first.  Two texts share a register with their probability Jaccard similarity.
    An element is left once it can no longer be first anywhere in its text.
    """
    first = np.full(texts * REGISTERS, np.inf)
    slots, times, names = [], [], []
    active, at, clock = np.arange(len(elements)), owner, np.zeros(len(elements))
    turn = 0
    while len(active):
        turn += 1
        draw = mix(elements[active] + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        clock = clock - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / weights[active]
        slot = at * REGISTERS + (mix(draw) >> np.uint64(58)).astype(np.int64)
        wins = clock < first[slot]
        np.minimum.at(first, slot[wins], clock[wins])
        slots.append(slot[wins])
        times.append(clock[wins])
        names.append(elements[active][wins])
        last = first.reshape(texts, REGISTERS).max(axis=1)
        going = clock < last[at]
        active, at, clock = active[going], at[going], clock[going]
    registers = np.zeros(texts * REGISTERS, np.uint64)
    if slots:
        slot, time, name = np.concatenate(slots), np.concatenate(times), np.concatenate(names)
        is_first = time == first[slot]
        registers[slot[is_first]] = name[is_first]
    return registers.reshape(texts, REGISTERS)


def probability_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets of distinct elements."""
    shared, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    ratios = wa[in_a] / wb[in_b]
    only_a, only_b = wa.sum() - wa[in_a].sum(), wb.sum() - wb[in_b].sum()
    order = np.argsort(ratios)
    ratios, x, y = ratios[order], wa[in_a][order], wb[in_b][order]
    # Of the shared elements, those with a higher ratio count by a's weight, the rest by b's.
    above = x.sum() - np.cumsum(x)
    return float((1 / ((above + only_a) / x + (np.cumsum(y) + only_b) / y)).sum())


def _text_signatures(documents: DataFrame, text: str, id_column: str) -> DataFrame:
    """Per document: two hashes of its word sequence, and one hash for every band."""

    def sign(batches):
        hasher, table = StretchHash(), word_table()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                words, bounds = word_hashes(hasher, table, data, offsets)
                found, owner = shingle_hashes(words, bounds, SHINGLE)
                registers = signatures(*weighted_shingles(found, owner), rows.num_rows)
                bands = np.zeros((rows.num_rows, REGISTERS // BAND), np.uint64)
                for k in range(BAND):
                    bands = mix(bands + registers[:, k::BAND] + np.arange(bands.shape[1], dtype=np.uint64))
                places = (np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
                sums = [np.concatenate([[0], np.cumsum(mix(words + places * np.uint64(k)))]).astype(np.uint64) for k in (3, 5)]
                wholes = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), bands.shape[1])
                signed = pa.RecordBatch.from_arrays(
                    [rows.column(id_column), *wholes, lists.cast(pa.list_(pa.int64()))], names=["id", "key1", "key2", "bands"]
                )
                yield signed.filter(pa.array(np.diff(bounds) > 0))

    source = documents.select(id_column, text).where(F.col(id_column).isNotNull())
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(sign, f"id {kind}, key1 long, key2 long, bands array<long>")


def _shingle_sets(documents: DataFrame, text: str) -> DataFrame:
    """Sorted shingle hashes of every text and their weights, as bytes."""

    def gather(batches):
        hasher, table = StretchHash(), word_table()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                words, bounds = word_hashes(hasher, table, data, offsets)
                found, owner, weights = weighted_shingles(*shingle_hashes(words, bounds, SHINGLE))
                cuts = np.searchsorted(owner, np.arange(1, rows.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array([x.tobytes() for x in np.split(found, cuts)], pa.binary()),
                        pa.array([x.astype(np.float32).tobytes() for x in np.split(weights, cuts)], pa.binary()),
                    ],
                    names=["id", "shingles", "weights"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(gather, f"id {kind}, shingles binary, weights binary")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose exact similarity reaches the bound."""

    def compare(batches):
        for batch in batches:
            sets = [(batch.column(c), kind) for c, kind in (("sa", np.uint64), ("wa", np.float32), ("sb", np.uint64), ("wb", np.float32))]
            # The sets are read where they lie, as a batch of long texts is large.
            close = [
                probability_jaccard(*(np.frombuffer(column[k].as_buffer(), kind) for column, kind in sets)) >= similarity - 1e-6
                for k in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"), F.col("weights").alias("wa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"), F.col("weights").alias("wb"))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "wa", "sb", "wb").mapInArrow(compare, f"a {kind}, b {kind}")


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """In how many texts the shingles of every hash slot stand, added up by slot."""

    def count(batches):
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(counts, np.frombuffer(shingles.as_buffer(), np.uint64) >> np.uint64(64 - SLOT_BITS), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    found = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _leading_shingles(sets: DataFrame, room: float) -> DataFrame:
    """The rarest shingles of every text, one of which it shares with any text close to it.

    Shingles are put in one order for all texts, rare ones first.  What stands before the
    first that two texts share is in one of them only.  If that is a part p of the weight
    of one text and q of the other, their similarity is at most 1 / (1 + p/(1-p) + q/(1-q)).
    ``spent`` is p/(1-p); two close texts thus spend no more than ``room`` together.
    """
    shared = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def lead(batches):
        for batch in batches:
            rows, shingles, spent = [], [], []
            for k in range(batch.num_rows):
                found = np.frombuffer(batch.column("shingles")[k].as_buffer(), np.uint64)
                weights = np.frombuffer(batch.column("weights")[k].as_buffer(), np.float32).astype(float)
                often = shared.value[found >> np.uint64(64 - SLOT_BITS)]
                order = np.lexsort((found, often))
                upto = np.cumsum(weights[order])
                before = (upto - weights[order]) / upto[-1]
                kept = np.flatnonzero((before <= room * (1 - before) + 1e-5) & (often[order] > 1))
                rows.append(np.full(len(kept), k))
                shingles.append(found[order][kept])
                spent.append((before / (1 - before))[kept])
            if rows:
                taken = batch.select(["id", "class"]).take(pa.array(np.concatenate(rows)))
                columns = [pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(spent))]
                yield pa.RecordBatch.from_arrays([*taken.columns, *columns], names=["id", "class", "shingle", "spent"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.mapInArrow(lead, f"id {kind}, class {kind}, shingle long, spent double")


def _remaining_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts of different classes that can reach the similarity.

    Texts meet at their leading shingles.  One of two close texts spends at most half the
    room, and one is not of the shingle's most frequent class; only such are brought
    together, so neither a shared template nor a large class is paired with itself.
    """
    room = 1 / similarity - 1 + 2e-5
    leading = materialize(_leading_shingles(sets, room))
    by_class = leading.groupBy("shingle", "class").agg(F.count("*").alias("n"), F.min("spent").alias("least"))
    met = by_class.groupBy("shingle").agg(
        F.max(F.struct("n", "class")).getField("class").alias("main"), F.min("least").alias("least"), F.count("*").alias("classes")
    )
    useful = leading.join(met.where("classes > 1"), "shingle").where(F.col("spent") + F.col("least") <= room)
    useful = materialize(useful.select("shingle", "id", "class", "spent", (F.col("class") == F.col("main")).alias("in_main")))
    left = useful.where(F.col("spent") <= room / 2).select("shingle", "in_main", *[F.col(c).alias(f"{c}_a") for c in ("id", "class", "spent")])
    sides = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    right = useful.select("shingle", "id", "class", "spent", F.explode(sides).alias("in_main"))
    pairs = left.join(right, ["shingle", "in_main"]).where((F.col("class") != F.col("class_a")) & (F.col("spent") + F.col("spent_a") <= room))
    return pairs.select(F.least("id", "id_a").alias("a"), F.greatest("id", "id_a").alias("b")).distinct()


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs to compare first: in each bucket, ``member`` with the first and the nearest before it.

    In buckets of up to four members these are all pairs.  Members of a large bucket
    are lined up in parts, by another band, so that no task has to line up all of them.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("member").alias("first")).where("n > 1")
    part = F.when(F.col("n") > LARGE_BUCKET, F.pmod("other", F.lit(64))).otherwise(0)
    shared = members.join(sizes, "bucket").withColumn("part", part)
    line = Window.partitionBy("bucket", "part").orderBy("other", "member")
    before = [F.lag("member", k).over(line) for k in range(1, NEIGHBOURS + 1)]
    lined = shared.select("member", F.array("first", *before).alias("partners"))
    pairs = lined.select("member", F.explode("partners").alias("partner")).where("member <> partner")
    return pairs.select(F.least("member", "partner").alias("a"), F.greatest("member", "partner").alias("b")).distinct()


def near_duplicate_classes(
    documents: DataFrame, text: str = "text", id_column: str = "doc_id", similarity: float = SIMILARITY
) -> DataFrame:
    """One row (``id``, ``class_id``) for every document that has words.

    Documents with the same words in the same order are copies; of each such group one
    is compared with others.  Others belong together if their weighted shingles of five
    words have a probability Jaccard similarity of ``similarity`` or more, directly or
    through others.  ``class_id`` is the smallest id of the class.  Texts that meet in a
    bucket are compared with a few others there, and their classes through their first
    members, as long as that joins any.  Where a crowded bucket then still holds several
    classes, all pairs of their texts that can be close are compared.  Null ids, and null, empty and wordless texts are
    copies of nothing; rows with the same id count as one document.
    """
    signed = materialize(_text_signatures(documents, text, id_column))
    copies = signed.groupBy("key1", "key2").agg(F.min("id").alias("kept"))
    originals = signed.join(copies, ["key1", "key2"]).where("id = kept")
    other = F.element_at("bands", F.col("band") % (REGISTERS // BAND) + 1)
    banded = originals.select("id", "bands", F.posexplode("bands").alias("place", "bucket")).withColumn("band", F.col("place") + 1)
    members = banded.select("id", "bucket", other.alias("other")).distinct()
    crowded = members.groupBy("bucket").agg(F.countDistinct("id").alias("n")).where("n > 1").select("bucket")
    members = materialize(members.join(crowded, "bucket"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sets = materialize(_shingle_sets(texts.join(members.select("id").distinct(), "id"), "text"))

    kind = signed.schema["id"].dataType.simpleString()
    tried = documents.sparkSession.createDataFrame([], f"a {kind}, b {kind}")
    links, classes = tried, None
    while True:
        if classes is None:
            standing = members.select("bucket", "other", F.col("id").alias("member"))
        else:
            placed = members.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
            standing = placed.groupBy("bucket", "class").agg(F.min(F.struct("id", "other")).alias("m"))
            standing = standing.select("bucket", F.col("m.other").alias("other"), F.col("m.id").alias("member"))
        pairs = materialize(_bucket_pairs(standing).join(tried, ["a", "b"], "left_anti"))
        if pairs.isEmpty():
            break
        found = materialize(_verified(pairs, sets, similarity))
        tried = tried.union(pairs)
        if found.isEmpty():
            break
        links = links.union(found)
        classes = materialize(connected_components(links))
    own = members.select("id", "bucket", F.col("id").alias("class"))
    if classes is not None:
        own = own.join(classes, "id", "left").select("id", "bucket", F.coalesce("component", "id").alias("class"))
    mixed = own.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    mixed = mixed.where(F.col("n") > NEIGHBOURS + 1).where("low < high").select("bucket")
    unsettled = materialize(own.join(mixed, "bucket").select("id", "class").distinct())
    if not unsettled.isEmpty():
        pairs = materialize(_remaining_pairs(sets.join(unsettled, "id"), similarity).join(tried, ["a", "b"], "left_anti"))
        found = materialize(_verified(pairs, sets, similarity))
        if not found.isEmpty():
            classes = materialize(connected_components(links.union(found)))
    grouped = signed.join(copies, ["key1", "key2"]).select("id", "kept")
    if classes is None:
        joined = grouped.withColumn("class_id", F.col("kept"))
    else:
        joined = grouped.join(classes.withColumnRenamed("id", "kept"), "kept", "left").withColumn("class_id", F.coalesce("component", "kept"))
    return joined.groupBy("id").agg(F.min("class_id").alias("class_id"))


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies of every document; a document without one is its own class."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    classes = near_duplicate_classes(documents).withColumnRenamed("id", "doc_id")
    return documents.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
