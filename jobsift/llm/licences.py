"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over a text's words.  The expression after a tag, such as
``(MIT OR Apache-2.0) AND CC-BY-4.0``, is parsed with the shunting-yard
algorithm and evaluated: ``AND`` is as free as its less free side, ``OR`` as
its freer side, and ``WITH`` an exception lies halfway to fully free.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices that are counted and located: words that stand one after the other.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further phrases that name a licence.
PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: How freely a text under a licence may be used, by the start of its name.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by-nc": 0.2,
           "cc-by-nd": 0.2, "cc-by-sa": 0.6, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "gpl": 0.4,
           "agpl": 0.3, "all-rights-reserved": 0.0}

_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\n\r]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*", re.ASCII)
_RANK = {"or": 1, "and": 2, "with": 3}
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))


def postfix(expression: str) -> list[str]:
    """The expression's parts with each operator after its two sides, by the
    shunting-yard algorithm.  Reading stops at the first part that does not
    continue the expression; what was complete by then counts."""
    out: list[str] = []
    waiting: list[str] = []
    name_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if token == "(" and name_next:
            waiting.append(token)
        elif token == ")" and not name_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif word in _RANK and not name_next:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[word]:
                out.append(waiting.pop())
            waiting.append(word)
            name_next = True
        elif name_next and word not in _RANK and token not in "()":
            out.append(word)
            name_next = False
        else:
            break
    if name_next and waiting and waiting[-1] in _RANK:
        waiting.pop()  # an operator without a right side
    return out + [w for w in reversed(waiting) if w != "("]


def freedom(licence: str) -> float:
    """How freely one licence lets its text be used; 0.5 for unknown ones."""
    known = [k for k in FREEDOM if licence.startswith(k)]
    return FREEDOM[max(known, key=len)] if known else 0.5


def evaluate(parts: list[str]) -> tuple[float, set[str]]:
    """(freedom, licences) of an expression in postfix order."""
    stack: list[tuple[float, set[str]]] = []
    for part in parts:
        if part in _RANK and len(stack) >= 2:
            right, left = stack.pop(), stack.pop()
            if part == "with":
                stack.append(((left[0] + 1) / 2, left[1]))
            else:
                stack.append(((min if part == "and" else max)(left[0], right[0]), left[1] | right[1]))
        elif part not in _RANK:
            stack.append((freedom(part), {part}))
    return (min(s[0] for s in stack), set().union(*(s[1] for s in stack))) if stack else (0.0, set())


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Phrases between single spaces, so that only whole words match."""
    found = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: None}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """(words, places of notices, first and last of these, their labels, all
    labels, score) of one text."""
    text = text or ""
    words = text.encode().translate(_SPACED).split()
    # One character for each byte; the phrases are plain ASCII.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, scores = [], set(), set(), []
    tagged, at, word = False, 0, 0
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        label = NOTICES.get(phrase) or PHRASES[phrase]
        labels.add(label)
        scores.append(freedom(label))
        if phrase in NOTICES:
            last = word + line.count(" ", at, end)  # the phrase's last word
            places.append(last - phrase.count(" ") - 1)
            at, word = end, last
            base.add(label)
    if tagged:
        for expression in _TAG_LINE.findall(text):
            if parts := postfix(expression):
                score, names = evaluate(parts)
                scores.append(score)
                labels |= names
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0))


def licence_notices(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licence notices in every whole text.

    ``doc_id``; ``n_words`` (runs of letters, digits and non-ASCII characters);
    ``n_base``, the places of NOTICES; ``first_word`` and ``last_word``, the
    smallest and largest of these, counted in words from 0; ``base_labels``,
    their labels; ``labels``, with those of all phrases and expressions;
    ``score``, how freely the text may be used under all of them, 0 if it has
    none.  A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*(scan(t.as_py()) for t in batch.column("text")))
                yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(found, types))],
                                      ["doc_id", *names])

    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
                                 "first_word long, last_word long, base_labels string, labels string, score double")
