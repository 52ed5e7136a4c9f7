"""Licence scans: notice phrases, identifier tags and licence expressions in text."""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import text_blocks
from .hashing import plain_words, word_table

# Phrases whose places are counted, and the label of each.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further notice phrases, which only add labels.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0-1",
    "all rights reserved": "all-rights-reserved",
}

# How freely text under a licence may be reused, by the start of its label.
FREEDOM = {
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "cc0": 1.0,
    "isc": 1.0,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "cc-by-sa": 0.6,
    "cc-by": 0.9,
    "mpl": 0.7,
    "lgpl": 0.6,
    "gpl": 0.4,
    "agpl": 0.3,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.2

TAG = "spdx license identifier"
_TAG_LINE = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_PRIORITY = {"or": 1, "and": 2, "with": 3}


def licence_label(identifier: str) -> str:
    """``Apache-2.0`` as ``apache-2``, ``GPL-3.0-or-later`` as ``gpl-3``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower().rstrip("."))
    return re.sub(r"(?:\.0)+$", "", label)


def licence_freedom(label: str) -> float:
    fitting = [start for start in FREEDOM if label.startswith(start)]
    return FREEDOM[max(fitting, key=len)] if fitting else UNKNOWN_FREEDOM


def evaluate_expression(text: str) -> tuple[list[str], float] | None:
    """Labels and freedom of the licence expression that ``text`` begins with.

    ``and`` binds its parts to the stricter, ``or`` leaves the freer, ``with``
    adds an exception that takes half of the restriction away.  Reading stops at
    the first word that can't continue the expression.  None if there is no
    complete expression.
    """
    output: list[float] = []
    operators: list[str] = []
    labels: list[str] = []
    wants_name = True

    def apply(operator: str) -> None:
        right, left = output.pop(), output.pop()
        output.append({"and": min, "or": max}[operator](left, right) if operator != "with" else (1 + left) / 2)

    at = 0
    while found := _TOKEN.match(text, at):
        token = found[1]
        word = token.lower()
        if wants_name and token == "(":
            operators.append(token)
        elif wants_name and word not in _PRIORITY and token != ")":
            exception = bool(operators) and operators[-1] == "with"
            if not exception:
                labels.append(licence_label(token))
            output.append(0.0 if exception else licence_freedom(labels[-1]))
            wants_name = False
        elif not wants_name and word in _PRIORITY:
            while operators and operators[-1] != "(" and _PRIORITY[operators[-1]] >= _PRIORITY[word]:
                apply(operators.pop())
            operators.append(word)
            wants_name = True
        elif not wants_name and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply(operators.pop())
            operators.pop()
        else:
            break
        at = found.end()
    if wants_name or "(" in operators:
        return None
    while operators:
        apply(operators.pop())
    return sorted(set(labels)), output[0]


def _automaton():
    machine = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES}.items():
        machine.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    machine.add_word(f" {TAG} ", (len(TAG) + 1, None, False))
    machine.make_automaton()
    return machine


RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licences(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Licence notices and tags of every whole text.

    Words are runs of ASCII letters and digits and of non-ASCII characters, in
    lower case.  ``n_base`` counts all places of the base phrases, ``first_word``
    and ``last_word`` are the word numbers of their outermost starts (null without
    one).  ``labels`` adds further notices and the licences of identifier tags.
    ``score`` says how freely the text may be reused: the strictest of what was
    found, 0 if nothing was.  A null or empty text has no words and no labels.
    """

    def scan(batches):
        machine, table = _automaton(), word_table()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                n = rows.num_rows
                clean, text_ends = plain_words(table, data, offsets)
                begins = np.concatenate([[False], (clean[1:] > 32) & (clean[:-1] <= 32)]) if len(clean) else clean > 32
                before = np.cumsum(begins)
                words_to = before[text_ends]
                words_from = np.concatenate([[0], words_to[:-1]])
                places: dict[int, list[int]] = {}
                base: dict[int, set] = {}
                other: dict[int, set] = {}
                tagged = set()
                for end, (length, label, is_base) in machine.iter(clean.tobytes().decode("latin-1")):
                    row = int(np.searchsorted(text_ends, end))
                    if label is None:
                        tagged.add(row)
                        continue
                    other.setdefault(row, set()).add(label)
                    if is_base:
                        base.setdefault(row, set()).add(label)
                        places.setdefault(row, []).append(int(before[end - length] - words_from[row]))
                scores = np.zeros(n)
                for row in other.keys() | tagged:
                    values = [licence_freedom(x) for x in other.get(row, ())]
                    if row in tagged:
                        for line in _TAG_LINE.findall(rows.column(text)[row].as_py()):
                            if found := evaluate_expression(line):
                                other.setdefault(row, set()).update(found[0])
                                values.append(found[1])
                    scores[row] = min(values, default=0.0)
                joined = lambda sets: pa.array([",".join(sorted(sets.get(i, ()))) for i in range(n)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(id_column),
                        pa.array(words_to - words_from, pa.int64()),
                        pa.array([len(places.get(i, ())) for i in range(n)], pa.int64()),
                        pa.array([min(places[i]) if i in places else None for i in range(n)], pa.int64()),
                        pa.array([max(places[i]) if i in places else None for i in range(n)], pa.int64()),
                        joined(base),
                        joined(other),
                        pa.array(scores),
                    ],
                    names=[id_column, *(x.split()[0] for x in RESULT.split(", "))],
                )

    source = documents.select(id_column, text)
    return source.mapInArrow(scan, f"`{id_column}` {source.schema[0].dataType.simpleString()}, {RESULT}")


def licence_scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels, the places of the base phrases and a reuse score for every document."""
    return scan_licences(spark.read.parquet(f"{source_dir}/documents.parquet"))
