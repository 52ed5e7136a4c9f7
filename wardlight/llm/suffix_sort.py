"""Suffix sorting to a fixed depth, one bucket at a time, with difference-cover ranks."""

from __future__ import annotations

import numpy as np

PERIOD = 32


def difference_cover(period: int = PERIOD) -> np.ndarray:
    """Residues such that any two places have a common shift onto them below ``period``.

    With r near the square root of the period, 0 to r - 1 and all multiples of r do:
    every difference is a multiple of r less a number below r.
    """
    r = int(np.ceil(np.sqrt(period)))
    return np.array(sorted({*range(r), *range(0, period, r)}))


def _shifts(period: int) -> np.ndarray:
    """``[i, j]``: the smallest shift that takes residues i and j both onto the cover."""
    inside = np.isin(np.arange(2 * period) % period, difference_cover(period))
    table = np.zeros((period, period), np.int64)
    for i in range(period):
        for j in range(period):
            table[i, j] = np.flatnonzero(inside[i : i + period] & inside[j : j + period])[0]
    return table


SHIFTS = _shifts(PERIOD)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as a number that sorts as they do."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8")[:, 0].astype(np.uint64)


def _sorted_groups(words: np.ndarray, places: np.ndarray, groups: np.ndarray, depth: int):
    """Order places by group and their next ``depth`` bytes; number runs of equal ones."""
    order, ranks = np.arange(len(places)), groups
    for at in range(0, depth, 8):
        at = min(at, depth - 8)
        key = words[np.minimum(places[order] + at, len(words) - 1)]
        now = np.lexsort((key, ranks[order] if at == 0 else run))
        sorted_run, key = (ranks[order] if at == 0 else run)[now], key[now]
        new = np.ones(len(order), bool)
        new[1:] = (sorted_run[1:] != sorted_run[:-1]) | (key[1:] != key[:-1])
        order, run = order[now], np.cumsum(new)
    return order, run


def equal_strings(text: np.ndarray, places: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """A number for every place, equal where group and the next ``depth`` bytes are.

    Suffixes are sorted group by group on their first PERIOD bytes only.  Longer ties
    are split around a pivot: each suffix and the pivot have a common shift onto the
    difference cover, whose places were ranked beforehand, and the last PERIOD bytes
    settle what those ranks don't reach.  ``depth`` is at least twice PERIOD, and every
    place has that many bytes before it.
    """
    if not len(places):
        return np.zeros(0, np.int64)
    words = _words(text)
    sampled = np.flatnonzero(np.isin(np.arange(len(text)) % PERIOD, difference_cover()))
    order, run = _sorted_groups(words, sampled, np.zeros(len(sampled), np.int64), depth - PERIOD + 1)
    rank = np.zeros(len(text), np.int64)
    rank[sampled[order]] = run
    order, run = _sorted_groups(words, places, groups, PERIOD)
    found = np.zeros(len(places), np.int64)
    found[order] = run
    open_, bucket = order, run
    numbers = int(run[-1]) + 1
    while True:
        first = np.ones(len(bucket), bool)
        first[1:] = bucket[1:] != bucket[:-1]
        heads = np.flatnonzero(first)
        sizes = np.diff(np.append(heads, len(bucket)))
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            return found
        pivot = np.repeat(open_[heads + sizes // 2], sizes)[tied]
        open_, bucket = open_[tied], bucket[tied]
        a, b = places[open_], places[pivot]
        shift = SHIFTS[a % PERIOD, b % PERIOD]
        side = np.sign(rank[a + shift] - rank[b + shift])
        for at in range(depth - PERIOD, depth, 8):
            x, y = words[a + at], words[b + at]
            side = np.where(side == 0, (x > y).astype(np.int64) - (x < y), side)
        order = np.lexsort((side, bucket))
        open_, bucket, side = open_[order], bucket[order], side[order]
        new = np.ones(len(bucket), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (side[1:] != side[:-1])
        bucket = np.cumsum(new) + numbers
        numbers = int(bucket[-1]) + 1
        found[open_] = bucket
        open_, bucket = open_[side != 0], bucket[side != 0]
        if not len(open_):
            return found
