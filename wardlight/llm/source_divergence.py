"""How the word use of each source differs from that of its language and of other sources.

Counting terms by their text would shuffle every string again and again.  Here terms
travel as digests of fixed width.  Their text is read again once it is known which terms
are kept, and joined to the few of them that are reported.  A digest whose smallest and
largest text differ stands for several terms; those are counted again by their text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .blocks import text_blocks
from .hashing import StretchHash

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK = 1 << 19
SLOT_BITS = 22
CELLS = 1 << 21
HELD_ROWS = 500_000  # summed in a task before they are passed on
TERM = ["digest", "split"]


def term_letters() -> np.ndarray:
    """For every byte, itself with A-Z in lower case if terms hold it, else 0."""
    table = np.zeros(256, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def _spans(table: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """The block with everything but terms blanked, and start, end and text of each term."""
    plain = table[data]
    # A gap after every text keeps terms from running on into the next one.
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spaced = np.zeros(len(data) + len(offsets), np.uint8)
    spaced[np.arange(len(data)) + texts + 1] = plain
    edges = np.diff((spaced != 0).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    owner = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), starts, "right")
    return spaced, starts, ends, owner


def _block_terms(batch: pa.RecordBatch, places: dict, bits: int):
    """For blocks of texts: hasher, term spans, and each term's digest, text and group.

    Texts are put in order of their groups first, so a sort by digest leaves groups in order.
    """
    hasher, table = StretchHash(), term_letters()
    keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
    group = np.array([places[k] for k in keys], np.int64)
    order = np.argsort(group, kind="stable")
    done = 0
    for rows, data, offsets in text_blocks(batch.select(["text"]).take(pa.array(order)), "text", BLOCK):
        spaced, starts, ends, owner = _spans(table, data, offsets)
        hasher.read(spaced)
        yield spaced, starts, ends, hasher.of(starts, ends) >> np.uint64(64 - bits), owner, group[order[done + owner]]
        done += rows.num_rows


def _summed(keys: list[np.ndarray], values: list[np.ndarray], order: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in ``order``, and the sums of their values."""
    if not len(order):
        return [*keys, *values]
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(new)
    return [*(k[at] for k in keys), *(np.add.reduceat(v[order], at) for v in values)]


def _tallied(documents: DataFrame, places: dict, bits: int) -> DataFrame:
    """Documents and occurrences of each digest in each group, summed over much of a task."""
    shared = documents.sparkSession.sparkContext.broadcast(places)

    def tally(batches):
        held, size = [], 0

        def packed():
            digests, groups, texts, n = (np.concatenate(c) for c in zip(*held))
            columns = _summed([digests, groups], [texts, n], np.lexsort((groups, digests)))
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["digest", "place", "texts", "n"])

        for batch in batches:
            for _, _, _, digests, owner, group in _block_terms(batch, shared.value, bits):
                order = np.argsort(digests, kind="stable")
                ordered, texts = digests[order], owner[order]
                first = np.ones(len(order), np.int64)
                first[1:] = (ordered[1:] != ordered[:-1]) | (texts[1:] != texts[:-1])
                held.append(_summed([ordered, group[order]], [first, np.ones_like(first)], np.arange(len(order))))
                size += len(held[-1][0])
                if size > HELD_ROWS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return documents.mapInArrow(tally, "digest long, place long, texts long, n long")


def _chosen_terms(documents: DataFrame, places: dict, bits: int, wanted: np.ndarray, once: bool) -> DataFrame:
    """Text of the terms whose digest's slot is wanted, with their documents and occurrences.

    With ``once`` a task gives every text a single time and uncounted, which is enough to
    name digests.
    """
    shared = documents.sparkSession.sparkContext.broadcast((places, wanted))

    def read(batches):
        places, wanted = shared.value
        other, seen = StretchHash(), set()
        for batch in batches:
            for spaced, starts, ends, digests, owner, group in _block_terms(batch, places, bits):
                at = np.flatnonzero(wanted[digests >> np.uint64(max(0, bits - SLOT_BITS))])
                if once:
                    # Another hash tells apart terms that share a digest.
                    other.read(spaced ^ np.uint8(85))
                    others = other.of(starts[at], ends[at])
                    _, first, group_of = np.unique(digests[at], return_index=True, return_inverse=True)
                    if (others != others[first][group_of]).any():
                        first = np.unique(np.stack([digests[at], others]), axis=1, return_index=True)[1]
                    keys = list(zip(digests[at][first].tolist(), others[first].tolist()))
                    at = at[first[[k for k, key in enumerate(keys) if key not in seen]]]
                    seen.update(keys)
                body, counted = spaced.tobytes(), {}
                for k, start, end in zip(at.tolist(), starts[at].tolist(), ends[at].tolist()):
                    term = (int(digests[k].astype(np.int64)), int(group[k]), body[start:end].decode("utf-8", "replace"))
                    found = counted.setdefault(term, [0, 0, -1])
                    found[0] += found[2] != owner[k]
                    found[1] += 1
                    found[2] = owner[k]
                columns = [*zip(*counted)] or [(), (), ()]
                columns += [*zip(*counted.values())][:2] or [(), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                    names=["digest", "place", "split", "texts", "n"])

    return documents.mapInArrow(read, "digest long, place long, split string, texts long, n long")


def _slots(digests: DataFrame, bits: int) -> np.ndarray:
    """Which slots hold any of the digests: a filter of fixed size, however many there are."""
    slot = F.shiftrightunsigned("digest", max(0, bits - SLOT_BITS)) + 1
    found = digests.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    marks = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    for row in found:
        part = np.frombuffer(bytes(row.bits), np.uint8)
        start = (row.bucket - 1) * len(part)
        marks[start:start + len(part)] = part[:len(marks) - start]
    return np.unpackbits(marks, bitorder="little").astype(bool)


def _kept(counts: DataFrame, groups: DataFrame, term: list[str], least: int) -> DataFrame:
    """Counts of the terms that stand in enough documents of their language."""
    placed = counts.join(groups.select("place", "language"), "place")
    often = F.sum("texts").over(Window.partitionBy(*term, "language"))
    return placed.withColumn("often", often).where(F.col("often") >= least).select("place", *term, "n")


def count_terms(documents: DataFrame, groups: DataFrame, places: dict, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all kept terms by group, and the text of every digest among them.

    A term is a digest, with its text in ``split`` only if others share the digest.
    """
    total = [F.sum("texts").alias("texts"), F.sum("n").alias("n")]
    # Dealt by digest alone, rows needn't move again to be summed by group and by language.
    counts = _tallied(documents, places, bits).repartition("digest").groupBy("digest", "place").agg(*total)
    kept = materialize(_kept(counts, groups, ["digest"], least))
    read = _chosen_terms(documents, places, bits, _slots(kept, bits), once=True)
    texts = materialize(read.groupBy("digest").agg(F.min("split").alias("text"), F.max("split").alias("last")))
    kept = kept.select("place", "digest", F.lit(None).cast("string").alias("split"), "n")
    shared = texts.where("text <> last").select("digest")
    if shared.isEmpty():
        return kept, texts
    apart = _chosen_terms(documents, places, bits, _slots(shared, bits), once=False)
    again = apart.join(shared, "digest", "left_semi").groupBy(*TERM, "place").agg(*total)
    return materialize(kept.join(shared, "digest", "left_anti").select("place", *TERM, "n").unionByName(
        _kept(again, groups, TERM, least))), texts


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, in whole numbers of any size."""
    part = f"cast({count} + {SMOOTHING} as decimal(19,0)) * {SCALE}BD"
    return F.expr(f"cast(1 + ({part}) div cast({total} + {SMOOTHING} * {terms} as decimal(20,0)) as bigint)")


def _differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed difference of shares for every two groups (``a`` < ``b``) of a language.

    Terms are dealt to tasks, each of which compares all sources over its terms at once.
    """
    sources: dict[int, dict[int, tuple[int, int]]] = {}
    for row in groups.orderBy("place").collect():
        of = sources.setdefault(row.language, {})
        of[row.place] = (len(of), row.absent)
    shared = counts.sparkSession.sparkContext.broadcast(sources)

    def compare(batches):
        for batch in batches:
            by_language = {}
            for language, cells in zip(batch.column("language").to_pylist(), batch.column("cells").to_pylist()):
                by_language.setdefault(language, []).append(cells)
            for language, terms in by_language.items():
                of = shared.value[language]
                names, absent = list(of), np.array([p for _, p in of.values()], np.int64)
                sums = [np.zeros(len(names) - k - 1, np.int64) for k in range(len(names) - 1)]
                step = max(1, CELLS // len(names))
                for first in range(0, len(terms), step):
                    part = terms[first:first + step]
                    table = np.tile(absent, (len(part), 1))
                    for row, cells in enumerate(part):
                        for cell in cells:
                            table[row, of[cell["place"]][0]] = cell["p"]
                    for k, total in enumerate(sums):
                        total += np.abs(table[:, k + 1:] - table[:, k:k + 1]).sum(axis=0)
                for k, total in enumerate(sums):
                    yield pa.RecordBatch.from_pydict(
                        {"a": [names[k]] * len(total), "b": names[k + 1:], "value": total})

    cells = counts.groupBy("language", *TERM).agg(F.collect_list(F.struct("place", "p")).alias("cells"))
    found = cells.select("language", "cells").mapInArrow(compare, "a long, b long, value long")
    # A language may have no term; its sources then don't differ.
    one, other = (groups.select("language", F.col("place").alias(x)) for x in "ab")
    pairs = one.join(other, "language").where("a < b").select("a", "b", F.lit(0).cast("long").alias("value"))
    return found.union(pairs).groupBy("a", "b").agg(F.sum("value").alias("value"))


def _numbered_groups(documents: DataFrame) -> tuple[DataFrame, dict[tuple[str, str], int]]:
    """All (lang, source) groups with numbers, as a table and as a dictionary.

    The result lists every pair of sources, so there are few wherever it can be written.
    """
    found = sorted(tuple(r) for r in documents.select("lang", "source").distinct().collect())
    languages = {lang: k for k, lang in enumerate(dict.fromkeys(lang for lang, _ in found))}
    rows = [(k, languages[lang], lang, source) for k, (lang, source) in enumerate(found)]
    table = documents.sparkSession.createDataFrame(rows, "place long, language long, lang string, source string")
    return table, {(lang, source): k for k, _, lang, source in rows}


def source_divergence(
    documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, bits: int = 64
) -> DataFrame:
    """How each source's words differ from other sources and from its language.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty text.  A language
    keeps the terms (runs of letters and non-ASCII characters, A-Z in lower case) that stand in
    ``least`` of its documents.  Shares are smoothed and in billionths.  Returns ``(lang,
    source, part, item, value, rank)``: part ``pair`` has every other source of the language
    with the summed difference of all shares, part ``term`` the ``top`` terms that the source
    uses more than its language does.  Equal values are ranked by item.  Every source of a
    language has its pairs, even without terms; an empty table gives no rows.  ``bits`` is the
    width of the digests: narrow ones collide more and give the same result.
    """
    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    groups, places = _numbered_groups(rows)
    counts, texts = count_terms(rows, groups, places, least, bits)
    counts = counts.join(groups.select("place", "language"), "place")
    whole = counts.groupBy("language", *TERM).agg(F.sum("n").alias("all_n"))
    languages = whole.groupBy("language").agg(F.count("*").alias("terms"), F.sum("all_n").alias("all_total"))
    totals = counts.groupBy("place").agg(F.sum("n").alias("total"))
    sizes = groups.join(totals, "place", "left").join(languages, "language", "left")
    sizes = materialize(sizes.fillna(0, ["total", "terms", "all_total"]).withColumn("zero", F.lit(0)).withColumn(
        "absent", F.when(F.col("terms") > 0, share("zero", "total", "terms")).otherwise(0)))
    sized = counts.join(sizes.drop("language"), "place").withColumn("p", share("n", "total", "terms"))

    names = groups.select("place", "lang", "source")
    pair = _differences(sized, sizes).select(F.inline(F.array(
        F.struct(F.col("a").alias("place"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("place"), F.col("a").alias("other")))), "value")
    pair = pair.join(names, "place").join(names.select(F.col("place").alias("other"), F.col("source").alias("item")), "other")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pair = pair.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))

    same = [sized.language == whole.language, sized.digest == whole.digest, sized.split.eqNullSafe(whole.split)]
    used = sized.join(whole, same).select(sized["*"], "all_n").withColumn("q", share("all_n", "all_total", "terms"))
    used = used.where("n > 0 and p > q").select("lang", "source", *TERM, (F.col("p") - F.col("q")).alias("value"))
    # Ties at the end of the list are kept until their text can order them.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    chosen = used.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    named = chosen.join(texts, "digest").select("lang", "source", F.coalesce("split", "text").alias("item"), "value")
    term = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pair.select(columns).union(term.select(columns))


def source_divergence_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences in word use between the sources of every language."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
