"""SentencePiece vocabularies: encoding, decoding and token counts by Viterbi search.

The vocabulary of a model file is read as a unigram one: the pieces of a text are
those with the highest sum of scores, whatever algorithm the file was trained for.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .blocks import text_blocks

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_BYTES = 48 << 20
ENTRY_BYTES = 180  # taken by a remembered segment besides its letters and ids
SPELT_IDS = 1 << 17
DECODED_ROWS = 256


@dataclass
class Vocabulary:
    """Pieces with ids and scores, the ids of single bytes, and what each id stands for."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown_id: int
    surface: list[bytes]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that keeps white space and case as they are.

    ``path`` may be the file or its folder.  The vocabulary's size is fixed by the
    file, so it can be sent to every executor.
    """
    from sentencepiece import SentencePieceProcessor

    if os.path.isdir(path):
        path = os.path.join(path, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces, byte_ids, surface = {}, [-1] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            surface.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
        else:
            pieces[piece] = (i, model.get_score(i))
            surface.append(piece.replace(SPACE, " ").encode())
    return Vocabulary(pieces, byte_ids, model.unk_id(), surface)


class Segmenter:
    """Best pieces of text segments, found in one pass over an Aho-Corasick automaton.

    The automaton reports every piece that ends at a character, longest first.
    Each relaxes the best score of that end from the best score of its start; of
    equal scores the one whose last piece is longest stays.  A character without a
    piece of its own becomes its UTF-8 bytes, at a score below every piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids, self.unknown_id = vocabulary.byte_ids, vocabulary.unknown_id
        self.has_bytes = min(self.byte_ids) >= 0
        self.singles = {p for p in vocabulary.pieces if len(p) == 1}
        self.unknown = min((s for _, s in vocabulary.pieces.values()), default=0.0) - UNKNOWN_PENALTY
        self.machine = ahocorasick.Automaton()
        for piece, (number, score) in vocabulary.pieces.items():
            self.machine.add_word(piece, (len(piece), score, number))
        if vocabulary.pieces:
            self.machine.make_automaton()
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in vocabulary.pieces)
        lines = any("\n" in p for p in vocabulary.pieces)
        # No piece crosses these cuts, so segments can be solved one by one.
        self.cut = re.compile("(?s).+" if joined or lines else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall

    def segments(self, text: str) -> list[str]:
        """Parts of ``text`` that can be encoded one by one, after a space put before it.

        A mark for spaces that the text itself holds must not come back as a space:
        it becomes an empty part, which stands for the bytes of the mark.
        """
        if not text:
            return []
        first, *others = text.split(SPACE)
        found = self.cut(SPACE + first.replace(" ", SPACE))
        for other in others:
            found += ["", *self.cut(other.replace(" ", SPACE))]
        return found

    def _relaxed(self, segment: str):
        """For each end: best score, and length and id of the last piece on the best path."""
        n = len(segment)
        best, length, number = [0.0] + [-np.inf] * n, [0] * (n + 1), [0] * (n + 1)
        if self.singles.issuperset(segment):
            for last, (size, score, piece) in self.machine.iter(segment):
                value = best[last + 1 - size] + score
                if value > best[last + 1]:
                    best[last + 1], length[last + 1], number[last + 1] = value, size, piece
            return best, length, number
        done = 0

        def unknowns(upto: int) -> None:
            nonlocal done
            while done < upto:
                if segment[done] not in self.singles:
                    value = best[done] + self.unknown
                    if value > best[done + 1]:
                        best[done + 1], length[done + 1], number[done + 1] = value, 1, -1
                done += 1

        for last, (size, score, piece) in self.machine.iter(segment) if self.singles else ():
            if done < last:
                unknowns(last)
            value = best[last + 1 - size] + score
            if value > best[last + 1]:
                best[last + 1], length[last + 1], number[last + 1] = value, size, piece
        unknowns(n)
        return best, length, number

    def _spelt(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()] if self.has_bytes else [self.unknown_id]

    def encode(self, segment: str) -> list[int]:
        if not segment:
            return self._spelt(SPACE)
        _, length, number = self._relaxed(segment)
        found, end = [], len(segment)
        while end:
            found += self._spelt(segment[end - 1])[::-1] if number[end] < 0 else [number[end]]
            end -= length[end]
        return found[::-1]


class _Encoded(dict):
    """Ids of segments as int32 bytes, remembered until they fill a fixed amount of memory."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter, self.room = segmenter, CACHE_BYTES

    def __missing__(self, segment: str) -> bytes:
        found = array("i", self.segmenter.encode(segment)).tobytes()
        if self.room > 0 and len(segment) < 64:
            self[segment] = found
            self.room -= ENTRY_BYTES + len(segment) + len(found)
        return found


class Speller:
    """What piece ids stand for, looked up for many texts at once."""

    def __init__(self, surface: list[bytes]):
        self.letters = np.frombuffer(b"".join(surface), np.uint8)
        self.lengths = np.array([*map(len, surface), 0], np.int64)  # the last is for unknown ids
        self.starts = np.cumsum(self.lengths) - self.lengths

    def texts(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Text ``i`` is that of ``ids[ends[i]:ends[i + 1]]``, without the space put before it."""
        none = len(self.lengths) - 1
        parts, upto = [], np.zeros(len(ids) + 1, np.int64)
        for first in range(0, len(ids), SPELT_IDS):
            some = ids[first : first + SPELT_IDS]
            some = np.where((some >= 0) & (some < none), some, none)
            lengths = self.lengths[some]
            after = np.cumsum(lengths)
            parts.append(self.letters[np.arange(after[-1]) + np.repeat(self.starts[some] - after + lengths, lengths)].tobytes())
            upto[first + 1 : first + 1 + len(some)] = upto[first] + after
        spelt = b"".join(parts)
        return [spelt[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in pairwise(upto[ends].tolist())]


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``piece_ids``, the ids of each whole text's best pieces; null for a null text.

    An empty text has no pieces.  Decoding the ids gives back exactly the text; with
    ``decoded`` that is done in the same pass, and the result added under this name.
    Input columns named like an added one are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))
    added = [StructField("piece_ids", ArrayType(IntegerType()))] + [StructField("decoded", StringType())] * decoded
    source = documents.drop(*(f.name for f in added))

    def encode(batches):
        vocabulary = Vocabulary(**shared.value)
        segmenter, speller = Segmenter(vocabulary), Speller(vocabulary.surface)
        known = _Encoded(segmenter)
        for batch in batches:
            for rows, _, _ in text_blocks(batch, text):
                texts = rows.column(text).to_pylist()
                found = [b"".join(map(known.__getitem__, segmenter.segments(t or ""))) for t in texts]
                ends = np.zeros(len(found) + 1, np.int32)
                np.cumsum([len(x) // 4 for x in found], out=ends[1:])
                ids, missing = np.frombuffer(b"".join(found), np.int32), np.array([t is None for t in texts])
                columns = [pa.ListArray.from_arrays(pa.array(ends, mask=np.append(missing, False)), pa.array(ids))]
                if decoded:
                    columns.append(pa.array(speller.texts(ids, ends), pa.string(), mask=missing))
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *(f.name for f in added)])

    return source.mapInArrow(encode, StructType([*source.schema.fields, *added]))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for; null for null ids.

    The space that encoding puts before a text is taken away again.  Null ids inside a
    list and ids outside the vocabulary stand for nothing; bytes that are no valid UTF-8
    become replacement characters.  An input column named ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.surface)
    source = encoded.drop("decoded")

    def decode(batches):
        speller = Speller(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(first, DECODED_ROWS)
                lists = rows.column(ids)
                ends = np.zeros(len(lists) + 1, np.int64)
                np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), out=ends[1:])
                numbers = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
                missing = lists.is_null().to_numpy(zero_copy_only=False)
                texts = pa.array(speller.texts(numbers, ends), pa.string(), mask=missing)
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, "decoded"])

    return source.mapInArrow(decode, StructType([*source.schema.fields, StructField("decoded", StringType())]))


def piece_encoding_query(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    vocabulary = load_vocabulary(model_path or os.environ["TOKENIZER_DIR"])
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = encode_pieces(documents, vocabulary, decoded=True)
    return found.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
