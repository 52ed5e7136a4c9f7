"""Benchmark decontamination: documents that hold a benchmark item, exactly or edited."""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .blocks import text_blocks
from .hashing import mix, plain_words, word_table

EDITS = 0.2  # edits allowed for each character of an item
PIECE = 64  # bytes of an item that are compared at once, one bit each
PIECE_EDITS = 24
SEED = 8  # bytes that stand unchanged somewhere in a long item
STEP = 16
GRAM = 4
BLOCK_ITEMS = 20_000
FILTER_BITS = 22
CHUNK = 4096
LOOK = 8  # bytes between looks at which pieces can still be near


def seed_keys(plain: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from every place on, as one number."""
    keys = np.zeros(max(len(plain) - size + 1, 0), np.uint64)
    for k in range(size):
        keys <<= np.uint64(8)
        keys |= plain[k : k + len(keys)]
    return keys


def seed_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def pieces_within(
    masks: np.ndarray, sizes: np.ndarray, most: np.ndarray, plain: np.ndarray, starts: np.ndarray, columns: int
) -> np.ndarray:
    """Whether some stretch of the ``columns`` bytes from a piece's start on is within ``most`` edits of it.

    Row i of ``masks`` has, for every byte class, the places of piece i that hold it, the
    last at the top bit; bits below the first match anything.  All pieces move on together,
    byte by byte, with their table columns in two bit vectors.  A piece's distance changes by
    at most one a byte: it isn't looked at while it must be too high, and near the end
    pieces that can't come down in time are left.
    """
    one, top = np.uint64(1), np.uint64(63)
    up, down = ~np.uint64(0) << (64 - sizes).astype(np.uint64), np.zeros(len(sizes), np.uint64)
    # Byte k of every stretch lies in row k.
    read = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(plain, columns)[starts].T)
    flat, row = masks.ravel(), np.arange(len(sizes)) * masks.shape[1]
    reach, right, score = np.empty_like(up), np.empty_like(up), None
    near, alive = np.zeros(len(sizes), bool), np.arange(len(sizes))
    first = max(int((sizes - most).min()) - 1, 0)
    for k in range(columns):
        if k == first:
            score = np.bitwise_count(up).astype(np.int64) - np.bitwise_count(down)
            best = score.copy()
        if k > first and k % LOOK == 0:
            close = best <= most
            near[alive[close]] = True
            going = np.flatnonzero(~close & (score - (columns - k) <= most))
            if len(going) < 0.8 * len(alive):
                alive, row, most, read = alive[going], row[going], most[going], read[:, going]
                up, down, score, best = up[going], down[going], score[going], best[going]
                reach, right = np.empty_like(up), np.empty_like(up)
                if not len(alive):
                    break
        same = flat.take(row + read[k])
        np.bitwise_and(same, up, out=reach)
        reach += up
        reach ^= up
        reach |= same
        np.bitwise_and(up, reach, out=right)
        reach |= up
        np.invert(reach, out=reach)
        reach |= down
        if score is not None:
            score += (reach >> top).view(np.int64)
            score -= (right >> top).view(np.int64)
            np.minimum(best, score, out=best)
        reach <<= one
        right <<= one
        same |= down
        np.bitwise_and(reach, same, out=down)
        same |= reach
        np.invert(same, out=same)
        np.bitwise_or(right, same, out=up)
    near[alive[best <= most]] = True
    return near


def edit_distance_within(pattern: bytes, text: bytes) -> int:
    """Fewest edits that turn ``pattern`` into some stretch of ``text``.

    The column of the distance table is kept as two bit vectors of its upward and
    downward steps, so each character of the text costs a few integer operations.
    """
    size = len(pattern)
    masks: dict[int, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, score = full, 0, size
    best = size
    for c in text:
        same = masks.get(c, 0)
        reach = (((same & up) + up) ^ up) | same | down
        right_up = down | (full & ~(reach | up))
        right_down = up & reach
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | (full & ~((same | down) | right_up))
        down = right_up & (same | down)
        best = min(best, score)
    return best


@dataclass
class ItemIndex:
    """Items as plain words, their pieces, and the seeds that lead to these."""

    ids: list
    texts: list[bytes]
    pieces: np.ndarray  # item, place in it and size of every piece
    seeds: dict[int, tuple[np.ndarray, np.ndarray]]  # by size: sorted keys; piece and place in it


def index_items(items: list[tuple]) -> ItemIndex:
    """Index (id, text) pairs; items without a word are left out.

    An item of up to 64 bytes is cut into one part more than it may have edits, so that
    one part stands unchanged wherever the item does.  Longer ones have a seed at every byte.
    """
    named = [(i, (t or "").encode()) for i, t in items]
    offsets = np.concatenate([[0], np.cumsum([len(t) for _, t in named])]).astype(np.int64)
    plain, _ = plain_words(word_table(), np.frombuffer(b"".join(t for _, t in named), np.uint8), offsets)
    texts = [x.strip() for x in plain.tobytes().split(b"\n")[: len(named)]]
    kept = [k for k, t in enumerate(texts) if t]
    texts = [texts[k] for k in kept]
    pieces, found = [], {}
    for item, t in enumerate(texts):
        most, size = int(EDITS * len(t)), min(len(t), PIECE)
        if not most:
            continue
        for place in sorted({*range(0, len(t) - size, PIECE), len(t) - size}):
            short = len(t) <= PIECE
            length = len(t) // (most + 1) if short else SEED
            keys = seed_keys(np.frombuffer(t[place : place + size], np.uint8), length)
            at = np.arange(0, len(keys), length if short else 1)
            found.setdefault(length, []).append((keys[at], np.column_stack([np.full(len(at), len(pieces)), at])))
            pieces.append((item, place, size))
    seeds = {}
    for length, parts in found.items():
        keys, places = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        seeds[length] = keys[order], places[order]
    return ItemIndex([named[k][0] for k in kept], texts, np.array(pieces, np.int64).reshape(-1, 3), seeds)


class ItemFinder:
    """Finds the items of an index in blocks of texts."""

    def __init__(self, index: ItemIndex):
        self.index, self.table = index, word_table()
        self.filters, self.distinct = {}, {}
        for size, (keys, _) in index.seeds.items():
            self.filters[size] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[size][seed_slots(keys)] = True
            self.distinct[size] = np.unique(keys, return_index=True, return_counts=True)
        self.grams = [{t[i : i + GRAM] for i in range(len(t) - GRAM + 1)} for t in index.texts]
        self.masks = np.zeros((len(index.pieces), 64), np.uint64)
        for k, (item, place, size) in enumerate(index.pieces.tolist()):
            for bit, c in enumerate(index.texts[item][place : place + size]):
                self.masks[k, c & 63] |= np.uint64(1 << bit + PIECE - size)
            self.masks[k] |= np.uint64((1 << PIECE - size) - 1)
        self.short = ahocorasick.Automaton()
        for k, t in enumerate(index.texts):
            if not int(EDITS * len(t)):
                self.short.add_word(f" {t.decode('latin-1')} ", [*self.short.get(f" {t.decode('latin-1')} ", []), k])
        if len(self.short):
            self.short.make_automaton()
        self.sizes = np.array([len(t) for t in index.texts], np.int64)
        self.known: dict[tuple[int, bytes], int] = {}

    def distance(self, item: int, region: bytes) -> int:
        """Edits between the item and its nearest stretch of the region, or more than allowed."""
        found = self.known.get((item, region))
        if found is None:
            text, grams = self.index.texts[item], self.grams[item]
            most = int(EDITS * len(text))
            shared = sum(region[i : i + GRAM] in grams for i in range(len(region) - GRAM + 1))
            # Every edit spoils at most GRAM of the item's grams.
            possible = shared >= len(text) - GRAM + 1 - GRAM * most
            found = edit_distance_within(text, region) if possible else most + 1
            if len(self.known) < 50_000:
                self.known[item, region] = found
        return found

    def candidates(self, plain: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, start) where a piece of the item stands nearly; it starts up to STEP bytes later."""
        hits = []
        # A hit is one number made of text, piece and step, so that equal ones are told by a plain sort.
        pieces, span, before = len(self.index.pieces), len(plain) // STEP + 2 * PIECE, PIECE
        for size, (_, places) in self.index.seeds.items():
            seen = seed_keys(plain, size)
            likely = np.flatnonzero(self.filters[size][seed_slots(seen)])
            keys, first, often = self.distinct[size]
            which = np.minimum(np.searchsorted(keys, seen[likely]), len(keys) - 1)
            known = keys[which] == seen[likely]
            likely, which = likely[known], which[known]
            counts = often[which]
            at = np.arange(counts.sum()) + np.repeat(first[which] - np.cumsum(counts) + counts, counts)
            piece, place = places[at].T
            text = np.repeat(np.searchsorted(ends, likely), counts)
            hits.append((text * pieces + piece) * span + (np.repeat(likely, counts) - place) // STEP + before)
        if not hits:
            return []
        found = np.sort(np.concatenate(hits))
        found, step = np.divmod(found[np.diff(found, prepend=-1) != 0], span)
        text, piece = np.divmod(found, pieces)
        start = (step - before) * STEP
        item, place, size = self.index.pieces[piece].T
        # Of the pieces of a long item, one at least has no more than its share of the edits.
        most = np.minimum((EDITS * self.sizes[item]).astype(np.int64), PIECE_EDITS)
        padded = np.concatenate([np.full(PIECE, 10, np.uint8), plain, np.full(4 * PIECE, 10, np.uint8)]) & 63
        near = np.zeros(len(text), bool)
        order = np.argsort(size + 2 * most, kind="stable")
        for k in range(0, len(order), CHUNK):
            part = order[k : k + CHUNK]
            columns = int((size[part] + 2 * most[part]).max()) + STEP
            begin = np.maximum(start[part] - most[part] + PIECE, 0)
            near[part] = pieces_within(self.masks[piece[part]], size[part], most[part], padded, begin, columns)
        return sorted(set(zip(text[near].tolist(), item[near].tolist(), (start - place)[near].tolist())))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, edits) of every text and item that it holds."""
        plain, ends = plain_words(self.table, data, offsets)
        begins = np.concatenate([[0], ends[:-1] + 1])
        found: dict[tuple[int, int], int] = {}
        for where, which, start in self.candidates(plain, ends):
            if found.get((where, which)) == 0:
                continue
            size, most = int(self.sizes[which]), int(EDITS * self.sizes[which])
            region = plain[max(start - most, begins[where]) : min(start + STEP + size + most, ends[where])].tobytes()
            edits = self.distance(which, region)
            if edits <= most:
                found[where, which] = min(edits, found.get((where, which), edits))
        if len(self.short):
            for end, items in self.short.iter(plain.tobytes().decode("latin-1")):
                for item in items:
                    found[int(np.searchsorted(ends, end)), item] = 0
        return [(text, item, edits) for (text, item), edits in sorted(found.items())]


def find_contaminated(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
) -> DataFrame:
    """Every document that holds an item, as (id, item_id, edits).

    Both are compared as lower-case words.  An item counts as held if some stretch of
    the document differs from it by at most a fifth as many edits as the item has
    characters; items under five bytes, which may have none, must stand there as words.
    Candidates come from a few bytes that an item and the document share, at any place:
    so few for items of up to 64 bytes that none is missed, eight for longer ones.  Each is
    compared with a piece of the item, and then its exact edit distance decides.  Items are taken in
    blocks of bounded number, each sent to all tasks.  Null and wordless texts hold
    nothing and wordless items are held by nothing.
    """
    spark = documents.sparkSession
    source = documents.select(id_column, text)
    blocks = -(-items.count() // BLOCK_ITEMS)
    block_of = F.pmod(F.xxhash64(item_text), F.lit(max(blocks, 1)))
    kinds = source.schema[0].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    item_type = to_arrow_type(items.schema[item_id].dataType)
    schema = f"`{id_column}` {kinds[0]}, item_id {kinds[1]}, edits int"
    results = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(block_of == block).select(item_id, item_text).collect()
        shared = spark.sparkContext.broadcast(vars(index_items([tuple(r) for r in rows])))

        def search(batches, shared=shared):
            finder = ItemFinder(ItemIndex(**shared.value))
            for batch in batches:
                for rows, data, offsets in text_blocks(batch, text):
                    found = finder.find(data, offsets)
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column(id_column).take(pa.array([x[0] for x in found], pa.int64())),
                            pa.array([finder.index.ids[x[1]] for x in found], item_type),
                            pa.array([x[2] for x in found], pa.int32()),
                        ],
                        names=[id_column, "item_id", "edits"],
                    )

        results = results.union(source.mapInArrow(search, schema))
    return results


def decontamination_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_contaminated(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
