"""Piece encoding, decoding and counting, against the SentencePiece library."""

import os

import pytest
from pyspark.sql import functions as F

from wardlight.llm.pieces import Segmenter, decode_pieces, encode_pieces, load_vocabulary
from wardlight.llm.token_counts import count_tokens

# Made-up texts with white space, marks, unknown characters and ties.
TEXTS = ["", None, "a▁b  c   \n\n ☃x", "    ", "\0\0 nul", "Thandble to the fererou.", "aaaa" * 400, "é" * 30]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.environ["TOKENIZER_DIR"])


def test_best_pieces_are_those_of_the_library(vocabulary):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # read its pieces as a unigram vocabulary
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    segmenter = Segmenter(vocabulary)
    for word in ["the", "The", "retitioning", "ndernt.", "Grüße", "naïve", "x☃y", "lower-case", "1,000"]:
        found = [i for part in segmenter.segments(word) for i in segmenter.encode(part)]
        assert found == library.nbest_encode(word, nbest_size=2)[0], word


def test_decoding_restores_every_text_and_counts_agree(spark, data_dir, vocabulary):
    made = spark.createDataFrame(list(enumerate(TEXTS, 10**6)), "doc_id long, text string")
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = made.union(stored)
    both = encode_pieces(docs, vocabulary, decoded=True).withColumnRenamed("decoded", "restored")
    counted = count_tokens(docs, vocabulary)
    rows = decode_pieces(both, vocabulary).join(counted, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.decoded == row.restored == row.text
        assert row.n_tokens == len(row.piece_ids or [])


def test_empty_table_and_extra_columns(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, piece_ids string")
    assert encode_pieces(docs, vocabulary).columns == ["doc_id", "text", "piece_ids"]
    assert count_tokens(docs.where(F.lit(False)), vocabulary).count() == 0


def test_encoding_takes_the_best_of_all_ways_to_cut_a_word(vocabulary):
    def best(word):
        """Highest sum of scores over every way to cut the word, one by one."""
        ways = [vocabulary.pieces[word[:k]][1] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in vocabulary.pieces]
        return max(ways, default=float("-inf")) if word else 0.0

    segmenter = Segmenter(vocabulary)
    scores = dict(vocabulary.pieces.values())
    for word in ["▁the", "▁retitioned", "▁Grüßen", "▁aaaaaaaa", "▁lowercase", "▁1,000"]:
        assert sum(scores[i] for i in segmenter.encode(word)) == pytest.approx(best(word)), word


def test_decoding_odd_ids(spark, vocabulary):
    the = vocabulary.pieces["▁the"][0]
    broken = vocabulary.byte_ids[0xC3]
    rows = [(1, [the, None, 10**6, -5, the]), (2, None), (3, []), (4, [the, broken])]
    ids = spark.createDataFrame(rows, "n int, piece_ids array<int>")
    found = {r.n: r.decoded for r in decode_pieces(ids, vocabulary).collect()}
    assert found == {1: "the the", 2: None, 3: "", 4: "the\ufffd"}
