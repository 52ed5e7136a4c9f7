"""Token alignment against whole texts encoded at once and aligned byte by byte."""

import hashlib
import os
from collections import Counter

import pytest

from wardlight.llm import token_alignment
from wardlight.llm.token_alignment import align_tokens, byte_level_alphabet, merged, pack


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, byte_level, piece_model):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    alphabet = byte_level_alphabet()

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    documents = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            documents.append(None)
            continue
        owners = [[k for k, p in enumerate(side) for _ in p] for side in parts]
        links = sorted(set(zip(*owners)))
        ends = [{sum(map(len, side[:k + 1])) for k in range(len(side))} for side in parts]
        cuts = sorted(ends[0] & ends[1])
        groups, start = [], 0
        for cut in cuts:
            ids = [dict.fromkeys(owner[start:cut]) for owner in owners]
            groups.append("|".join(",".join(str(side[k]) for k in of) for side, of in zip((a, b), ids)))
            start = cut
        documents.append((a, b, [(a[x], b[y]) for x, y in links], groups))
    counts = Counter(pair for d in documents if d for pair in set(d[2]))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for d in documents:
        if d is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, links, groups = d
        rows.append((len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                     sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows


# Made-up texts with white space, marks and symbols that tokenizers treat specially.
ODD = [None, "", " ", "  a", "a  b", "a \n b\n\n  c", "tab\t x", "end ", "it's we'll 'tis", "<|endoftext|> <s> </s>",
       "mark ▁ in text", "日本語 テキスト", "é́  x 　 y", "\x00 \x1c x", "🙂🙂 a🙂", "12345 6,789.0", "a" * 3000,
       "the cat " * 2000, "the cat", "the cat"]


def found_rows(spark, texts, files):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [tuple(r[1:]) for r in sorted(align_tokens(df, *files).collect())]


def test_odd_texts(spark, files):
    assert found_rows(spark, ODD, files) == brute_force(ODD, *files)


def test_given_documents_with_many_merges(spark, data_dir, files, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).orderBy("doc_id")
    texts = [r.text for r in docs.select("text").collect()]
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "BLOCK", 20_000)
    assert found_rows(spark, texts, files) == brute_force(texts, *files)


def test_empty_table_and_repeated_ids(spark, files):
    df = spark.createDataFrame([(None, "x"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert align_tokens(df.limit(0), *files).count() == 0
    assert [r.count_sum for r in align_tokens(df, *files).collect()] == [3, 3, 3]


def test_merged_runs_sum_counts():
    import numpy as np

    runs = [pack(np.array([5, 2]), np.array([1, 1])), pack(np.array([7]), np.array([4]))]
    assert merged(runs).tolist() == [[5, 7], [1, 5]]
