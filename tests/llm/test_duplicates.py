"""Near copies and repeated strings, against brute force on small tables."""

import hashlib
import random

import numpy as np
import pytest

from wardlight.llm import repeated_text
from wardlight.llm.components import connected_components
from wardlight.llm.near_duplicates import near_duplicate_classes, near_duplicates_query, probability_jaccard
from wardlight.llm.repeated_text import remove_repeats, repeated_text_query
from wardlight.llm.suffix_sort import PERIOD, difference_cover, equal_strings


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 140)]
    smallest = {x: x for pair in links for x in pair}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = connected_components(spark.createDataFrame([*links, (7, None)], "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.id: r.component for r in found} == {x: smallest[x] for x in linked}


def test_probability_jaccard_matches_its_definition():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 12, 8)).astype(np.uint64) for _ in range(2))
        wa, wb = rng.integers(1, 4, len(a)) / 1.0, rng.integers(1, 4, len(b)) / 1.0
        x, y = dict(zip(a.tolist(), wa)), dict(zip(b.tolist(), wb))
        expected = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in x | y) for d in x.keys() & y.keys())
        assert probability_jaccard(a, wa, b, wb) == pytest.approx(expected)


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(5)
    rows, groups = [], {}
    for g in range(12):
        text = words(rng, 300)
        for k in range(1 if g < 4 else 12):
            copy = list(text)
            if k % 3:
                copy[rng.randrange(300)] = "changed"
            groups[len(rows)] = g
            rows.append((len(rows), " ".join(copy), "extra"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "...", None), (None, "no id", "x"), (1003, "two words", "x"), (1004, "Two  words!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    found = {r.id: r.class_id for r in near_duplicate_classes(docs).collect()}
    for doc, g in groups.items():
        assert found[doc] == min(d for d, other in groups.items() if other == g)
    assert found[1004] == found[1003] == 1003
    assert not {1000, 1001, 1002, None} & found.keys()


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    rng = random.Random(8)
    template, rows = words(rng, 260), []
    for _ in range(300):
        own = words(rng, 40)
        rows += [(len(rows) + k, " ".join(template + own[:14] + end)) for k, end in enumerate((own[14:], words(rng, 26)))]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in found} == {doc: doc - doc % 2 for doc, _ in rows}


def test_near_copies_of_an_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_has_a_class(spark, data_dir):
    found = near_duplicates_query(spark, f"{data_dir}/sf0.001")
    assert found.count() == found.select("doc_id").distinct().count() == 200
    assert found.where("class_id > doc_id").count() == 0


def test_suffix_sorting_tells_equal_strings():
    cover = set(difference_cover().tolist())
    for i in range(PERIOD):
        for j in range(PERIOD):
            assert any((i + k) % PERIOD in cover and (j + k) % PERIOD in cover for k in range(PERIOD))
    rng = np.random.default_rng(0)
    for letters in (1, 2, 3):
        base = rng.integers(97, 97 + letters, 400, dtype=np.uint8)
        parts = [base[a : a + 200].copy() for a in rng.integers(0, 200, 12)]
        for part in parts[::2]:
            part[rng.integers(0, 200)] ^= 1
        text = np.concatenate(parts)
        places = np.concatenate([np.arange(k * 200, k * 200 + 101) for k in range(12)])
        groups = rng.integers(0, 2, len(places))
        found = equal_strings(text, places, groups, 100)
        strings = {(g, text[p : p + 100].tobytes()): n for p, g, n in zip(places, groups, found)}
        assert [strings[g, text[p : p + 100].tobytes()] for p, g in zip(places, groups)] == found.tolist()
        assert len(set(found)) == len(strings)


def kept_by_brute_force(rows, length=100):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        data = np.frombuffer((text or "").encode(), np.uint8)
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            string = data[i : i + length].tobytes()
            if string in seen:
                covered[i : i + length] = True
            seen.add(string)
        spans = int((covered & ~np.concatenate([[False], covered[:-1]])).sum()) if len(data) else 0
        result[doc] = (len(data), int(covered.sum()), spans, hashlib.sha256(data[~covered].tobytes()).hexdigest())
    return result


@pytest.mark.parametrize("large", [2000, 2])
def test_repeated_strings_match_brute_force(spark, data_dir, tmp_path, monkeypatch, large):
    monkeypatch.setattr(repeated_text, "LARGE_BUCKET", large)
    rng = random.Random(9)
    passage = " ".join(words(rng, 60))
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    # Made-up texts: runs of one letter, short periods, a shared passage, text that is too short.
    rows += [(10**6 + k, t) for k, t in enumerate(["a" * 500, "ab" * 200, "a" * 99, None, "", "é" * 120, passage * 3])]
    rows += [(2 * 10**6 + k, f"{' '.join(words(rng, 20))} {passage} {' '.join(words(rng, k))}") for k in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in repeated_text_query(spark, str(tmp_path)).collect()}
    assert found == kept_by_brute_force(rows)


def test_removal_keeps_other_columns_and_rows_without_id(spark):
    text = " ".join(words(random.Random(2), 40))
    rows = [(1, text, "a", 1), (2, text, "b", 2), (None, text, "c", 3), (3, None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, id int")
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=lambda r: r[3]) == [
        (1, text, "a", 1), (2, "", "b", 2), (None, text, "c", 3), (3, None, None, 4),
    ]
    assert remove_repeats(docs.where("false")).count() == 0
