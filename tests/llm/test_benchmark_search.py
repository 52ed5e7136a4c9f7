"""The search for benchmark items, against comparing every item with every whole text."""

import random

import numpy as np

from wardlight.llm.decontamination import STEP, edit_distance_within, find_contaminated, pieces_within


def changed(rng, text, edits):
    """``text`` with letters replaced, put in or taken out; made up for the test."""
    letters = list(text)
    for _ in range(edits):
        k = rng.randrange(len(letters))
        letters[k : k + rng.randrange(2)] = rng.choice(["", "q", "x"])
    return "".join(letters)


def test_pieces_are_near_where_a_plain_comparison_says_so():
    rng = np.random.default_rng(4)
    plain = rng.integers(1, 5, 4000, dtype=np.uint8)
    sizes, starts = rng.integers(20, 65, 500), rng.integers(0, 3800, 500)
    most, masks, expected = sizes * 3 // 10, np.zeros((500, 64), np.uint64), []
    columns = int((sizes + 2 * most).max()) + STEP
    for k, (size, start) in enumerate(zip(sizes.tolist(), starts.tolist())):
        piece = plain[start + 9 : start + 9 + size].copy()
        spoilt = rng.integers(0, size, rng.integers(0, size))
        piece[spoilt] = rng.integers(1, 9, len(spoilt))
        masks[k] = np.uint64((1 << 64 - size) - 1)
        for bit, letter in enumerate(piece.tolist()):
            masks[k, letter] |= np.uint64(1 << bit + 64 - size)
        expected.append(edit_distance_within(piece.tobytes(), plain[start : start + columns].tobytes()) <= most[k])
    assert 50 < sum(expected) < 450
    assert pieces_within(masks, sizes, most, plain, starts, columns).tolist() == expected


def test_short_items_are_found_wherever_brute_force_finds_them(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeo", k=rng.randrange(2, 8))) for _ in range(60)]
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(3, 10)))[:64].strip()) for k in range(40)]
    docs = []
    for k in range(120):
        item = rng.choice(items)[1]
        docs.append((k, " ".join([*rng.choices(words, k=rng.randrange(30)), changed(rng, item, rng.randrange(len(item) // 3)), *rng.choices(words, k=9)])))
    found = find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = set()
    for doc, text in docs:
        for item, wanted in items:
            edits = edit_distance_within(wanted.encode(), " ".join(text.split()).encode())
            if edits <= len(wanted) // 5:
                expected.add((doc, item))
    assert len(expected) > 60
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
