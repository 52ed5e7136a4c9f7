"""Exact similarity join of texts on sets of word n-grams, by a size-aware heavy-light join.

Two sets that are similar share several of their first elements in any common order.
Small sets meet wherever they share two of those, listed as subsets of size two.  For
large sets that would be too many subsets, so they meet at single elements: every large
set goes through the inverted lists of its first elements.  The size from which sets
count as large is the one with the least total cost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .blocks import text_blocks
from .components import connected_components
from .hashing import StretchHash, mix, shingle_hashes, word_hashes

WORDS = 4
PERCENT = 85
SLOT_BITS = 20  # n-grams are counted by so many bits of their hash
CHUNK_BITS = 14
SIZE_CLASSES = 4  # for each doubling of the size
SUBSET_COST = 200  # of writing and sorting a subset, if passing one entry of a list costs 1


def spaced_words() -> np.ndarray:
    """For every byte, itself with A-Z in lower case, or 0 if it is white space.

    A null byte belongs to words; it is shown as a byte that UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255
    table[[32, *range(9, 14)]] = 0
    return table


def text_sets(batch: pa.RecordBatch, text: str, words: int, hasher: StretchHash, table: np.ndarray):
    """For blocks of texts: the rows, and the sorted distinct n-grams of each with their text."""
    for rows, data, offsets in text_blocks(batch, text):
        found, owner = shingle_hashes(*word_hashes(hasher, table, data, offsets), words)
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield rows, found[new], owner[new]


def overlap_needed(size: Column, other: Column, percent: int) -> Column:
    """Smallest intersection with which two sets of these sizes are similar."""
    return F.ceil((size + other) * percent / F.lit(100.0 + percent) - 1e-9)


def _sizes_and_keys(documents: DataFrame, text: str, words: int) -> DataFrame:
    """Per text: how many n-grams its set has, and two hashes that only equal sets share."""

    def sign(batches):
        hasher, table = StretchHash(), spaced_words()
        for batch in batches:
            for rows, found, owner in text_sets(batch, text, words, hasher, table):
                sizes = np.bincount(owner, minlength=rows.num_rows)
                ends = np.cumsum(sizes)
                keys = []
                for salt in (3, 5):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found * np.uint64(salt)))])
                    keys.append(pa.array((sums[ends] - sums[ends - sizes]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes), *keys], names=["id", "n", "key1", "key2"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"id {kind}, n long, key1 long, key2 long")


def _ngram_counts(documents: DataFrame, text: str, words: int) -> np.ndarray:
    """In about how many texts each n-gram stands, by hash slot.

    The table has a fixed size.  It only orders the n-grams, rare ones first, so slots that
    several share cost time but never a link.
    """

    def count(batches):
        hasher, table = StretchHash(), spaced_words()
        counts = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            for _, found, _ in text_sets(batch, text, words, hasher, table):
                slots, n = np.unique(found >> np.uint64(64 - SLOT_BITS), return_counts=True)
                counts[slots] += n.astype(np.int32)
        chunks = counts.reshape(-1, 1 << CHUNK_BITS)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([chunks[k].tobytes() for k in used], pa.binary())], names=["chunk", "counts"])

    def add(batches):
        sums = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                found = np.frombuffer(counts.as_buffer(), np.int32)
                sums[chunk] = sums.get(chunk, np.zeros(len(found), np.int64)) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            names=["chunk", "counts"])

    schema = "chunk long, counts binary"
    parts = documents.select(text).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    total = np.zeros((1 << (SLOT_BITS - CHUNK_BITS), 1 << CHUNK_BITS), np.int64)
    for chunk, counts in zip(parts["chunk"].to_pylist(), parts["counts"]):
        total[chunk] = np.frombuffer(counts.as_buffer(), np.int64)
    return total.ravel()


def _first_elements(documents: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """The rarest n-grams of every text, among which it shares two with any similar text.

    ``rest`` is the most that a set can share with another if this is the first that they
    share.  Sets too small to be similar to any but an equal one are left out.
    """
    counts = _ngram_counts(documents, text, words)
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def lead(batches):
        hasher, table = StretchHash(), spaced_words()
        for batch in batches:
            for rows, found, owner in text_sets(batch, text, words, hasher, table):
                order = np.lexsort((found, shared.value[found >> np.uint64(64 - SLOT_BITS)], owner))
                found, sizes = found[order], np.bincount(owner, minlength=rows.num_rows)
                size = sizes[owner]
                place = np.arange(len(found)) - (np.cumsum(sizes) - sizes)[owner]
                needed = -(-percent * size // 100)
                kept = np.flatnonzero((place <= size - needed + 1) & (100 * size >= percent * (size + 1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(owner[kept])), pa.array(size[kept]),
                     pa.array(found[kept].view(np.int64)), pa.array((size - place)[kept])],
                    names=["id", "n", "element", "rest"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(lead, f"id {kind}, n long, element long, rest long")


def cheapest_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Largest size to handle by subsets, from (size, cost by subsets, cost by lists) rows.

    Sets up to it take subsets, larger ones go through lists; 0 if lists are best for all.
    """
    best, total = 0, sum(lists for _, _, lists in costs)
    least = total
    for size, subsets, lists in sorted(costs):
        total += subsets - lists
        if total < least:
            best, least = size, total
    return best


def _meeting_places(elements: DataFrame, percent: int) -> DataFrame:
    """Places (``place``) at which any two similar sets meet: shared pairs, or shared elements."""
    lengths = elements.groupBy("element").agg(F.count("*").alias("length")).where("length > 1")
    listed = materialize(elements.join(lengths, "element"))
    per_set = listed.groupBy("id", "n").agg(F.count("*").alias("q"), F.sum("length").alias("scanned"))
    # Sizes are put into a few classes for each doubling, so this has a few hundred rows at most.
    step = F.floor(F.log2("n") * SIZE_CLASSES)
    costs = per_set.groupBy(step.alias("class")).agg(
        F.max("n").alias("n"), F.sum(F.col("q") * (F.col("q") - 1) / 2 * SUBSET_COST), F.sum("scanned").cast("double")).drop("class")
    boundary = cheapest_boundary([tuple(r) for r in costs.collect()])
    small = listed.where(F.col("n") <= boundary).groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("rest")).alias("after"), "element"))).alias("e"))
    # The second of the two says how much more can be shared.
    pairs = small.select("id", "n", F.posexplode("e").alias("at", "second"), "e").select(
        "id", "n", "second", F.explode(F.slice("e", F.lit(1), F.col("at"))).alias("first"))
    subsets = pairs.select(F.xxhash64("first.element", "second.element").alias("place"), "id", "n",
                           (1 - F.col("second.after")).alias("rest"))
    reachable = math.ceil(boundary * percent / 100)
    lists = listed.where(F.col("n") >= reachable).select(F.col("element").alias("place"), "id", "n", "rest")
    large = lists.where(F.col("n") > boundary).select("place").distinct()
    return subsets.unionByName(lists.join(large, "place", "left_semi"))


def _similar(pairs: DataFrame, documents: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """The pairs whose sets really are similar."""
    def gather(batches):
        hasher, table = StretchHash(), spaced_words()
        for batch in batches:
            for rows, found, owner in text_sets(batch, text, words, hasher, table):
                parts = np.split(found, np.searchsorted(owner, np.arange(1, rows.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array([p.tobytes() for p in parts], pa.binary())], names=["id", "set"])

    def compare(batches):
        for batch in batches:
            close = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                close.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    kind = documents.schema["id"].dataType.simpleString()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(documents.join(needed, "id", "left_semi").mapInArrow(gather, f"id {kind}, set binary"))
    left, right = (sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
    return materialize(joined.mapInArrow(compare, f"a {kind}, b {kind}"))


def _crossing_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of sets that meet but are not yet known to belong together.

    Where sets meet, most are of one class by now.  Only the others are put beside all, so a
    large class is never paired with itself.
    """
    placed = members.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
    main = placed.groupBy("place", "class").agg(F.count("*").alias("c")).groupBy("place").agg(
        F.max(F.struct("c", "class")).getField("class").alias("main"), F.count("*").alias("classes"))
    mixed = materialize(placed.join(main.where("classes > 1"), "place").drop("classes"))
    others = mixed.where("class <> main").select("place", *[F.col(x).alias(f"{x}_a") for x in ("id", "n", "rest", "class")])
    possible = F.least("rest", "rest_a") >= overlap_needed(F.col("n"), F.col("n_a"), percent)
    once = (F.col("class") == F.col("main")) | (F.col("id") > F.col("id_a"))
    pairs = others.join(mixed, "place").where((F.col("class") != F.col("class_a")) & once & possible)
    return pairs.select(F.least("id", "id_a").alias("a"), F.greatest("id", "id_a").alias("b")).distinct()


def ngram_components(
    documents: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Groups of texts linked by similar sets of word n-grams, as (``id``, ``n``, ``component``).

    A text's set holds its distinct runs of ``words`` words; a shorter text has one run of all
    its words.  Texts link if their sets have a Jaccard similarity of ``percent`` or more.
    ``component`` is the smallest id reachable by links and ``n`` the size of the set.  Null,
    empty and blank texts have no set and link with nothing.  Equal sets count as one while
    links are searched.  Where sets meet, each is first compared with the smallest id there;
    then all pairs not yet linked that can be similar are compared, so no link is lost.  Rows
    without an id are left out, and an id given to several texts shows the largest set and the
    smallest component of them.  N-grams are told apart by 64-bit hashes.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = materialize(_sizes_and_keys(source, "text", words))
    with_set = signed.where("n > 0")
    copies = with_set.groupBy("key1", "key2").agg(F.min("id").alias("kept"))
    originals = copies.select(F.col("kept").alias("id")).distinct()
    elements = _first_elements(source, "text", words, percent).join(originals, "id", "left_semi")
    members = materialize(_meeting_places(elements, percent))

    first = members.groupBy("place").agg(F.min(F.struct("id", "n", "rest")).alias("f"), F.count("*").alias("c")).where("c > 1")
    possible = F.least("rest", "f.rest") >= overlap_needed(F.col("n"), F.col("f.n"), percent)
    pairs = members.join(first, "place").where((F.col("id") != F.col("f.id")) & possible).select(
        F.col("f.id").alias("a"), F.col("id").alias("b")).distinct()
    links = _similar(materialize(pairs), source, "text", words, percent)
    classes = materialize(connected_components(links))
    tried = pairs
    crossing = materialize(_crossing_pairs(members, classes, percent).join(tried, ["a", "b"], "left_anti"))
    if not crossing.isEmpty():
        more = _similar(crossing, source, "text", words, percent)
        if not more.isEmpty():
            classes = materialize(connected_components(links.union(more)))
    named = copies.join(classes.withColumnRenamed("id", "kept"), "kept", "left").select(
        "key1", "key2", F.coalesce("component", "kept").alias("component"))
    found = signed.join(named, ["key1", "key2"], "left").select(
        "id", "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))
    return found.groupBy("id").agg(F.max("n").alias("n"), F.min("component").alias("component"))


def ngram_join_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of texts with similar word 4-grams, for every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return ngram_components(documents).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
