"""The n-gram join against all pairs of sets, compared one by one."""

import os
import random
import re

import pytest

from wardlight.llm import ngram_join
from wardlight.llm.ngram_join import cheapest_boundary, ngram_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, words=4, percent=85):
    """Sizes and components from comparing every pair of texts."""
    sets = {}
    for number, text in rows:
        found = WORD.findall((text or "").translate(LOWER))
        sets[number] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    component = {number: number for number in sets}

    def top(x):
        while component[x] != x:
            x = component[x]
        return x

    numbers = sorted(sets)
    for i, a in enumerate(numbers):
        for b in numbers[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                component[y] = x
    return {number: (len(sets[number]), top(number)) for number in sets}


def result(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.id: (r.n, r.component) for r in ngram_components(df, **options).collect()}


def made_up_texts():
    """Templates with few and many edits, so that many pairs lie on both sides of the bound."""
    rng = random.Random(4)
    rows = []
    for size in (9, 30, 90, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(40):
            text = list(base)
            for _ in range(rng.randrange(1 + size // 20)):
                text[rng.randrange(size)] = f"x{rng.randrange(5000)}"
            rows.append(" ".join(text[rng.randrange(3):]))
    return list(enumerate(rows + ["common phrase in all of them"] * 3, 100))


@pytest.mark.parametrize("subset_cost", [0, 0.5, 1e9])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, subset_cost):
    """With subsets for all sets, for small ones only, and for none."""
    monkeypatch.setattr(ngram_join, "SUBSET_COST", subset_cost)
    rows = made_up_texts()
    assert result(spark, rows) == brute_force(rows)
    assert result(spark, rows, words=2, percent=60) == brute_force(rows, 2, 60)


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert result(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\x0btwo "), (6, "one two"), (7, "a\x00b c"),
            (8, "ÉCOLE"), (9, "École"), (10, "word " * 300_000), (11, "word word word word")]
    assert result(spark, rows) == brute_force(rows)
    assert result(spark, []) == {}
    assert result(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c d e f g")]) == {1: (2, 1)}


@pytest.mark.parametrize("costs, size", [([], 0), ([(8, 1.0, 5.0), (64, 9.0, 5.0)], 8), ([(8, 9.0, 5.0), (64, 9.0, 5.0)], 0)])
def test_boundary_has_the_least_cost(costs, size):
    assert cheapest_boundary(costs) == size
