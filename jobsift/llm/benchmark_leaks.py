"""Finds texts that contain items of an evaluation benchmark.

The benchmark is an inverted index with BM25 weights.  Every passage of every
text is a query: block-max WAND retrieves all items whose weight the passage
covers to a given share, skipping blocks of postings that cannot reach it, and
an item counts as leaked if the passage holds enough words of its question, and
of its answer, in their order and close together.  So copies with other
punctuation, or with some words changed, added or left out, are found too.

The index of at most ``INDEX_BYTES`` of items travels to the tasks.  A larger
benchmark is taken in blocks of that size, one after the other, with weights from all
of it.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import hashed_words, slices, without_punctuation
from jobsift.session import saved

INDEX_BYTES = 16_000_000
#: Share of an item's total BM25 weight that a passage must cover.
COVERED = 0.5
#: Share of the words of an item's question, and of its answer, that a passage
#: must hold in order.
OVERLAP = 0.5
#: Without a column for answers, the last part of an item counts as its answer.
ANSWER_SHARE = 0.25
_K1, _B, _POSTINGS = 1.2, 0.75, 64
#: Groups of items whose largest weights bound many passages at a time.
_GROUPS = 48


def _in_order(part: list[int], passage: list[int], least: float) -> float:
    """The largest share of the part's words that a stretch of the passage, up
    to half as long again as the part, holds in order; 0 if under ``least``."""
    n = len(part)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(part):
        places[word] |= 1 << i
    here = [places.get(word, 0) for word in passage]
    hits = [0, *accumulate(map(bool, here))]
    step = max(1, n // 4)
    best = max(1, math.ceil(least * n)) - 1
    for a in range(0, max(1, len(here) - n - step), step):
        b = min(len(here), a + n + 2 * step)
        if hits[b] - hits[a] > best:
            # The zeros of ``free`` are the ends of the longest common
            # subsequence so far, for all prefixes of the part at once.
            free = every = (1 << n) - 1
            for place in filter(None, here[a:b]):
                free = (free + (free & place) | free & ~place) & every
            best = max(best, n - free.bit_count())
    return best / n if best >= least * n and best else 0.0


class Statistics(NamedTuple):
    """What BM25 weights take from the whole benchmark: its items with words, their mean
    and greatest number of words, and how many items have each term."""
    items: int
    mean: float
    longest: int
    frequency: Mapping[int, int]


def _item_words(question: str | None, answer: str | None) -> tuple[np.ndarray, np.ndarray]:
    return hashed_words(without_punctuation(pa.array([question, answer], pa.string())))


class ItemIndex:
    """BM25 postings of benchmark items, searched with block-max WAND.

    Weights are divided by the item's own total, so a score is the share of
    the item that the query covers."""

    def __init__(self, items: list[tuple], whole: Statistics, covered: float = COVERED, overlap: float = OVERLAP):
        """``items``: (id, question, answer) of a part of the benchmark; an answer may be
        None.  ``whole`` describes all of it, so parts find what one index would."""
        self.covered, self.overlap = covered, overlap
        self.ids, self.parts, texts = [], [], []
        for item, question, answer in items:
            words, at = _item_words(question, answer)
            if len(words):
                cut = at[1] if at[2] > at[1] else len(words) - math.ceil(len(words) * ANSWER_SHARE)
                self.ids.append(item)
                texts.append(words)
                self.parts.append([p.tolist() for p in (words[:cut], words[cut:]) if len(p)])
        self.longest = whole.longest
        found: dict[int, list] = defaultdict(list)
        for i, words in enumerate(texts):
            for term, count in zip(*(x.tolist() for x in np.unique(words, return_counts=True))):
                found[term].append((i, count))
        total = np.zeros(len(texts))
        weights = {}
        for term, postings in found.items():
            having = whole.frequency[term]
            rarity = math.log(1 + (whole.items - having + 0.5) / (having + 0.5))
            weights[term] = [rarity * c * (_K1 + 1) / (c + _K1 * (1 - _B + _B * len(texts[i]) / whole.mean))
                             for i, c in postings]
            for (i, _), w in zip(postings, weights[term]):
                total[i] += w
        self.terms = np.array(sorted(found), np.uint64)
        self.items, self.shares, self.blocks = [], [], []
        for term in self.terms.tolist():
            self.items.append([i for i, _ in found[term]])
            shares = [w / total[i] for (i, _), w in zip(found[term], weights[term])]
            self.shares.append(shares)
            self.blocks.append([max(shares[a:a + _POSTINGS]) for a in range(0, len(shares), _POSTINGS)])
        self.most = [max(b) for b in self.blocks]
        self.grouped = np.zeros((max(1, len(self.terms)), _GROUPS), np.float32)
        for term, (items, shares) in enumerate(zip(self.items, self.shares)):
            np.maximum.at(self.grouped[term], np.array(items) * _GROUPS // len(texts), shares)

    def search(self, terms: list[int], group: int) -> list[tuple[int, float]]:
        """All items of a group of which the distinct ``terms`` cover the
        wanted share."""
        begin, end = (-(-g * len(self.ids) // _GROUPS) for g in (group, group + 1))
        cursors, out = [], []

        def seek(cursor: list, item: int) -> None:
            postings = self.items[cursor[1]]
            cursor[2] = bisect_left(postings, item, cursor[2])
            cursor[0] = min(end, postings[cursor[2]]) if cursor[2] < len(postings) else end

        for t in terms:
            cursor = [0, t, 0]
            seek(cursor, begin)
            if cursor[0] < end:
                cursors.append(cursor)
        while True:
            cursors.sort()
            bound, pivot = 0.0, -1
            for k, c in enumerate(cursors):
                bound += self.most[c[1]]
                if bound >= self.covered:
                    pivot = k
                    break
            if pivot < 0 or cursors[pivot][0] == end:
                return out
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, ahead = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for c in cursors[:pivot + 1]:
                postings = self.items[c[1]]
                block = bisect_left(postings, item, c[2]) // _POSTINGS
                if block < len(self.blocks[c[1]]):
                    bound += self.blocks[c[1]][block]
                    last = postings[min(len(postings), (block + 1) * _POSTINGS) - 1]
                    ahead = min(ahead, last + 1)
            if bound < self.covered:
                for c in cursors[:pivot + 1]:
                    seek(c, max(ahead, item + 1))
            elif cursors[0][0] == item:
                score = sum(self.shares[c[1]][c[2]] for c in cursors[:pivot + 1])
                if score >= self.covered:
                    out.append((item, score))
                for c in cursors[:pivot + 1]:
                    seek(c, item + 1)
            else:
                for c in cursors[:pivot]:
                    seek(c, item)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap), the best
        passage for each item of a text.  Passages overlap by half, which is
        longer than the longest item, so each item lies within one, also with
        some words added."""
        if not self.ids:
            return
        words, at = hashed_words(without_punctuation(texts))
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[place] == words
        step = self.longest + self.longest // 4
        passages = np.maximum(1, np.ceil(np.diff(at) / step).astype(np.int64) - 1)
        text = np.repeat(np.arange(len(at) - 1), passages)
        first = at[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
        last = np.minimum(first + 2 * step, at[text + 1])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for k, terms, group in self._promising(place, known, first, last):
            a, b = first[k], last[k]
            passage = words[a:b].tolist()
            for item, score in self.search(terms, group):
                shares = [_in_order(part, passage, self.overlap) for part in self.parts[item]]
                if min(shares) >= self.overlap:
                    key = (int(text[k]), item)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, *shares))
        for (i, item), found in best.items():
            yield i, item, *found

    def _promising(self, place: np.ndarray, known: np.ndarray, first: np.ndarray,
                   last: np.ndarray) -> Iterator[tuple[int, list[int], int]]:
        """Passages, with their distinct terms, and groups of items in which
        the terms' largest weights add up to the wanted share.  No other can
        match."""
        for at in range(0, len(first), 1000):
            sizes = (last - first)[at:at + 1000]
            passage = np.repeat(np.arange(len(sizes)), sizes)
            word = np.arange(len(passage)) + np.repeat(first[at:at + 1000] - (np.cumsum(sizes) - sizes), sizes)
            word, passage = word[known[word]], passage[known[word]]
            pairs = np.sort(passage * len(self.terms) + place[word])
            pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
            passage, terms = np.divmod(pairs, len(self.terms))
            starts = np.flatnonzero(np.diff(passage, prepend=-1))
            if not len(starts):
                continue
            bound = np.add.reduceat(self.grouped[terms], starts)
            ends = np.append(starts[1:], len(terms))
            for k, group in zip(*(x.tolist() for x in np.nonzero(bound >= self.covered - 1e-4))):
                yield at + int(passage[starts[k]]), terms[starts[k]:ends[k]].tolist(), group


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's number of words and its distinct terms."""
    for batch in batches:
        blocks, found = batch.column("block").to_pylist(), [
            _item_words(q, a)[0] for q, a in zip(*(batch.column(c).to_pylist() for c in ("question", "answer")))]
        yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array(map(len, found), pa.int64()),
                               pa.array([np.unique(words).view(np.int64) for words in found], pa.list_(pa.int64()))],
                              ["block", "n_words", "terms"])


def item_indexes(benchmark: DataFrame, question: str = "text", answer: str | None = None,
                 item_id: str = "item_id", block_bytes: int = INDEX_BYTES, **options) -> Iterator[ItemIndex]:
    """The benchmark's index, in blocks of bounded size.  Terms are weighed by the whole
    benchmark, so that the number of blocks changes no result."""
    items = benchmark.select(item_id, F.col(question).alias("question"),
                             (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer"))
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0))
                           + F.coalesce(F.octet_length("answer"), F.lit(0)) + 16)).first()[0] or 0
    blocks = math.ceil(size / block_bytes)
    items = items.withColumn("block", F.pmod(F.xxhash64("question", item_id), F.lit(max(1, blocks))))
    terms = saved(items.mapInArrow(_item_terms, "block long, n_words long, terms array<long>"), "item-terms")
    count, mean, longest = terms.filter("n_words > 0").agg(
        F.count(F.lit(1)), F.avg("n_words"), F.max("n_words")).first()
    having = saved(terms.select("block", F.explode("terms").alias("term")).groupBy("term")
                   .agg(F.count(F.lit(1)).alias("items"), F.collect_set("block").alias("blocks"))
                   .select(F.explode("blocks").alias("block"), "term", "items"), "item-frequencies")
    for k in range(blocks):
        frequency = {r["term"] % (1 << 64): r["items"] for r in having.filter(F.col("block") == k).collect()}
        yield ItemIndex([tuple(r)[:3] for r in items.filter(F.col("block") == k).collect()],
                        Statistics(count, mean or 1.0, longest or 1, frequency), **options)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    question: str = "text", answer: str | None = None, item_id: str = "item_id",
                    **options) -> DataFrame:
    """Every document that holds a benchmark item, with the item.

    ``doc_id``, ``item_id``, ``score`` (share of the item's BM25 weight in the
    passage), ``question_overlap`` and ``answer_overlap``.  Null and empty
    texts and items match nothing; repeated rows are each listed.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ids = [t.schema[c].dataType.simpleString() for t, c in ((rows, "doc_id"), (benchmark, item_id))]
    schema = (f"doc_id {ids[0]}, item_id {ids[1]}, score double, "
              "question_overlap double, answer_overlap double")
    out = docs.sparkSession.createDataFrame([], schema)

    def finder(index: ItemIndex):
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    if found := list(index.matches(part.column("text"))):
                        i, item, *shares = zip(*found)
                        yield pa.record_batch(
                            [part.column("doc_id").take(pa.array(i)), pa.array([index.ids[x] for x in item]),
                             *map(pa.array, shares)],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return find

    for index in item_indexes(benchmark, question, answer, item_id, **options):
        out = out.unionByName(rows.mapInArrow(finder(index), schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", question: str = "text",
                  answer: str | None = None, item_id: str = "item_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""

    def cleaner(index: ItemIndex):
        def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    keep = np.ones(part.num_rows, bool)
                    keep[[m[0] for m in index.matches(part.column(text))]] = False
                    yield part.filter(pa.array(keep))
        return clean

    for index in item_indexes(benchmark, question, answer, item_id, **options):
        docs = docs.mapInArrow(cleaner(index), docs.schema)
    return docs
