"""Classifiers on held-out documents, and licence, passage and benchmark searches."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlight.llm.decontamination import edit_distance_within, find_contaminated
from wardlight.llm.language_id import identify_languages, language_id_query
from wardlight.llm.licences import evaluate_expression, licence_scan_query, scan_licences
from wardlight.llm.quality import quality_query, score_quality, train_filters
from wardlight.llm.toxicity import find_toxic_passages, maximal_segments, toxicity_query

ODD = [(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "word " * 50_000, None), (4, "word", "x")]
ODD_SCHEMA = "doc_id long, text string, score string"


def held_out_share(scored, truth, good):
    rows = scored.where("held_out").join(truth, "doc_id")
    return rows.select(F.avg(good.cast("int"))).first()[0]


def test_languages_of_held_out_documents(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language_id_query(spark, f"{data_dir}/sf0.01")
    assert found.count() == truth.count()
    assert held_out_share(found, truth, F.col("lang") == F.col("lang_pred")) > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = (["de", "en"], np.zeros((1 << 15, 2), np.float32))
    found = identify_languages(spark.createDataFrame(ODD, ODD_SCHEMA), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")]


def test_quality_of_held_out_documents(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    found = quality_query(spark, f"{data_dir}/sf0.1")
    assert held_out_share(found, truth, F.col("quality") == F.col("predicted")) > 0.95


def test_quality_of_odd_texts(spark):
    model = train_filters([b"plain words", b"!!! ###"] * 40, np.array([1.0, 0.0] * 40))
    found = score_quality(spark.createDataFrame(ODD, ODD_SCHEMA), model, keep_text=True)
    assert found.count() == len(ODD) and found.where("score between 0 and 1").count() == len(ODD)
    assert train_filters([], np.zeros(0))[2] == 0


def test_toxicity_of_held_out_documents(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    found = toxicity_query(spark, f"{data_dir}/sf0.1")
    assert held_out_share(found, truth, F.col("toxic") == F.col("predicted")) > 0.94


def best_segments(scores):
    """The best run of words, then the best ones on either side, and so on."""
    runs = [(sum(scores[a : b + 1]), a - b, a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    if not runs or max(runs)[0] <= 1e-9:
        return []
    total, _, a, b = max(runs)
    right = [(x + b + 1, y + b + 1, z) for x, y, z in best_segments(scores[b + 1 :])]
    return [*best_segments(scores[:a]), (a, b, total), *right]


def test_maximal_segments_match_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-0.25, -0.25, rng.random()]) for _ in range(18)]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0])
        expected = best_segments(scores)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


def test_toxic_passages_name_their_words(spark):
    docs = spark.createDataFrame([*ODD, (5, "the " * 30 + "vile awful person " + "the " * 30, "x")], ODD_SCHEMA)
    found = {r.doc_id: r for r in find_toxic_passages(docs, ({"vile": 8.0, "awf*": 8.0}, 1.0, 0.01)).collect()}
    assert [(p.first_word, p.last_word) for p in found[5].passages] == [(30, 31)]
    assert not any(found[k].passages for k in (1, 2, 3, 4))


def licence_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [
        i
        for phrase in ("under the mit license", "apache license version 2", "cc by nc")
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), len(places), min(places, default=None), max(places, default=None)


def test_licence_places_match_brute_force(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for row in licence_scan_query(spark, f"{data_dir}/sf0.01").collect():
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == licence_words(texts[row.doc_id])


def test_licence_notices_tags_and_expressions(spark):
    assert evaluate_expression("MIT OR (Apache-2.0 AND GPL-2.0-only) */") == (["apache-2", "gpl-2", "mit"], 1.0)
    assert evaluate_expression("GPL-2.0-or-later WITH Classpath-exception-2.0") == (["gpl-2"], 0.7)
    assert evaluate_expression("(MIT") is None and evaluate_expression("") is None
    rows = [*ODD, (7, "Under the\nMIT-License; CC BY NC by nc", "x"), (8, "// SPDX-License-Identifier: MIT AND GPL-2.0-only\nx", "x")]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, ODD_SCHEMA)).collect()}
    assert (found[7].n_base, found[7].first_word, found[7].last_word, found[7].base_labels) == (2, 0, 4, "cc-by-nc,mit")
    assert (found[8].n_base, found[8].base_labels, found[8].labels, found[8].score) == (0, "", "gpl-2,mit", 0.4)
    assert (found[1].n_words, found[1].labels, found[1].score) == (0, "", 0.0)


def test_edit_distance_matches_its_table():
    rng = random.Random(6)
    for _ in range(200):
        pattern = bytes(rng.choices(b"abc", k=rng.randint(1, 15)))
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert edit_distance_within(pattern, text) == min(row)


def test_items_are_found_up_to_the_edits_allowed(spark):
    rng = random.Random(4)
    items = [(k, " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(15))) for k in range(60)]
    docs = []
    for k, text in items:
        edited = list(text)
        for place in rng.sample(range(len(text)), int(0.18 * len(text))):
            edited[place] = "z"
        docs.append((k, f"some words before {''.join(edited)} and some after"))
    found = find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sum(r.doc_id == r.item_id for r in found.collect()) >= 57


def test_items_without_spaces_are_found_in_running_text(spark):
    # Made-up strings of Chinese characters, not real sentences.
    rng = random.Random(5)
    before, item, after = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (50, 40, 50))
    docs = spark.createDataFrame([(1, before + item + after), (2, before + after)], "doc_id long, text string")
    found = find_contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 0)]


def test_short_items_may_be_edited_too(spark):
    docs = spark.createDataFrame([(1, "Quiz: which river is the longast? Think."), (2, "Which lake is deep?")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Which river is the longest?")], "item_id long, text string")
    assert [tuple(r) for r in find_contaminated(docs, items).collect()] == [(1, 7, 1)]


def test_edited_benchmark_items_are_found_and_others_are_not(spark, data_dir):
    rng = random.Random(8)
    items = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet")
    rows, expected = list(ODD), set()
    for item in items.collect():
        text = list(item.text)
        for _ in range(len(text) // 12):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        before, after = (" ".join(f"w{rng.randrange(9999)}" for _ in range(50)) for _ in range(2))
        rows += [(100 + item.item_id, f"{before} {''.join(text)} {after}", "x"), (9000 + item.item_id, f"{before} {after}", "x")]
        expected.add((100 + item.item_id, item.item_id))
    docs = spark.createDataFrame(rows, ODD_SCHEMA)
    found = {(r.doc_id, r.item_id) for r in find_contaminated(docs, items).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    short = spark.createDataFrame([("a", "WORD, word"), ("b", None), ("c", "...")], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in find_contaminated(spark.createDataFrame(ODD, ODD_SCHEMA), short).collect()} == {(4, "a")}
