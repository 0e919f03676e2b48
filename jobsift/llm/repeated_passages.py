"""Removes passages that an earlier document has too, by relative Lempel-Ziv parsing.

Documents are parsed against reference blocks.  To send a passage only to the block
that can hold it, every window of words names an anchor: the smallest hash among its
short word runs.  Equal windows name equal anchors wherever they stand, so a block is
all that was written around one anchor, and anchors of a single document need no block.

Inside a block, documents come in order of their ids.  A passage is cut greedily into
the longest factors that an earlier document has.  A factor of at least a window's
length is a duplicate; the next factor is sought from the first window that reaches
over its end, so none at the boundary is missed.  What is new joins the reference.

Passages around an anchor that very many documents have are not gathered in a block:
their windows are compared by 128-bit hashes, which Spark merges before it shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import hashed_words, mix, slices
from jobsift.session import saved

WINDOW = 50
#: Words of the runs that anchors are chosen from.
ANCHOR_WORDS = 16
#: Documents around one anchor that one task compares as a block.
BLOCK_DOCUMENTS = 1000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words that follow each other."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(len(words), base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE), dtype=np.uint64)])
    found = sums[length:] - sums[:-length] if len(words) >= length else np.zeros(0, np.uint64)
    return mix(found * powers(_INVERSE)[:len(found)])


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values that follow each other."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def anchored_runs(words: np.ndarray, bounds: np.ndarray, window: int = WINDOW,
                  anchor_words: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """(text, anchor, first, last): windows that start from word ``first`` to ``last``
    of the batch lie in one text and name one anchor."""
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    anchors = _smallest_of(run_hashes(words, anchor_words), window - anchor_words + 1)
    starts = np.arange(len(anchors))
    text = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + window <= bounds[text + 1]
    starts, text, anchors = starts[inside], text[inside], anchors[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return text[first], anchors[first], starts[first], starts[last]


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words, digest of its words, and anchors."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            text, anchors, _, _ = anchored_runs(*hashed_words(part.column("text"), keep_case=True))
            pairs = np.unique(np.rec.fromarrays([text, anchors]))
            ends = np.searchsorted(pairs["f0"], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch(
                [part.column("doc_id"), part.column("place"), part.column("text_key"),
                 pa.array([len(words) for words in texts], pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(words)).hexdigest() for words in texts]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs["f1"].view(np.int64)))],
                ["doc_id", "place", "text_key", "n_words", "words_sha256", "anchors"])


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each anchor that the text shares with others."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows, out = part.select(["place", "text_key", "text", "anchors"]).to_pylist(), []
            words, bounds = hashed_words(part.column("text"), keep_case=True)
            split, shared = [r["text"].encode().split() for r in rows], [set(r["anchors"]) for r in rows]
            text, anchors, first, last = anchored_runs(words, bounds)
            for i, anchor, a, b in zip(text.tolist(), anchors.view(np.int64).tolist(),
                                       (first - bounds[text]).tolist(), (last - bounds[text]).tolist()):
                if anchor in shared[i]:
                    out.append((anchor, rows[i]["place"], rows[i]["text_key"], a,
                                b" ".join(split[i][a:b + WINDOW])))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["anchor", "place", "text_key", "first", "passage"])


def _window_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window around the anchors that very many texts share."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, bounds = hashed_words(part.column("text"), keep_case=True)
            text, anchors, first, last = anchored_runs(words, bounds)
            common = part.column("common")
            owner = np.repeat(np.arange(part.num_rows), np.diff(common.offsets.to_numpy()))
            wanted = np.rec.fromarrays([owner, common.flatten().to_numpy().view(np.uint64)])
            hit = np.isin(np.rec.fromarrays([text, anchors]), wanted)
            counts = (last - first + 1)[hit]
            at = np.repeat(first[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            of = pa.array(np.repeat(text[hit], counts))
            yield pa.record_batch(
                [pa.array(run_hashes(w, WINDOW)[at].view(np.int64)) for w in (words, mix(words + np.uint64(1)))]
                + [part.column("place").take(of), part.column("text_key").take(of),
                   pa.array(at - bounds[np.asarray(of)])],
                ["hash", "other", "place", "text_key", "first"])


def repeated_factors(passages: Iterable[tuple[int, int, list[bytes]]],
                     window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """Cuts passages into factors that an earlier document has.

    ``passages`` are (place of the document, key, words), in order of the places.
    Yields (number of the passage, start, end) of every factor of ``window`` words or
    more that a document with a smaller place has.
    """
    reference: dict[bytes, tuple[int, list[bytes], int]] = {}
    for number, (place, _, words) in enumerate(passages):
        at = 0
        while at + window <= len(words):
            known, source, begin = reference.setdefault(b" ".join(words[at:at + window]), (place, words, at))
            if known == place:
                at += 1
                continue
            length = window
            while (at + length < len(words) and begin + length < len(source)
                   and words[at + length] == source[begin + length]):
                length += 1
            yield number, at, at + length
            at += length - window + 1


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Duplicate spans of the passages of each block."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out: list[tuple] = []
    names = ["place", "text_key", "first", "end"]

    def written() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names)

    for _, block in groupby(rows, itemgetter(0)):
        seen: list[tuple[int, int, int]] = []

        def passages() -> Iterator[tuple[int, int, list[bytes]]]:
            for _, place, key, first, passage in block:
                seen.append((place, key, first))
                yield place, key, passage.split(b" ")

        for number, start, end in repeated_factors(passages()):
            place, key, first = seen[number]
            out.append((place, key, first + start, first + end))
        if len(out) > 10_000:
            yield written()
            out.clear()
    if out:
        yield written()


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its duplicate spans."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words, kept, at = row["text"].encode().split(), [], 0
            for span in sorted(row["spans"], key=itemgetter("first")):
                kept += words[at:span["first"]]
                at = max(at, span["end"])
            kept += words[at:]
            out.append((row["place"], row["text_key"], len(words) - len(kept), b" ".join(kept).decode()))
        yield pa.record_batch([pa.array(c) for c in zip(*out)] if out else [
            pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
            ["place", "text_key", "n_removed", "kept_text"])


def _keys(doc_id: str, text: str) -> tuple[Column, Column, Column]:
    """A null id comes after all others; the key tells texts with one id apart."""
    return (F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
            F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      block_documents: int = BLOCK_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """(documents, shortened): the documents' word counts, and the texts that lose words.

    A word goes if it lies in any 50 consecutive words that also stand in a document
    with a smaller id.  Words are runs of characters other than ASCII white space.

    ``documents`` has ``doc_id``, ``place``, ``text_key``, ``n_words``, ``words_sha256``
    (of the words joined by spaces) and ``is_copy``, true for texts that an earlier
    document has as a whole; of 50 words or more, nothing is left of them.
    ``shortened`` has ``place``, ``text_key``, ``n_removed`` and ``kept_text`` of the
    other texts that lose words.  Null texts have no words.  Ids are whole numbers; rows
    that share an id never shorten each other.  An empty table gives no rows.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    place, key, content = _keys(doc_id, text)
    measured = saved(docs.select(F.col(doc_id).alias("doc_id"), place, key, content).mapInArrow(
        _measured, f"doc_id {id_type}, place long, text_key long, n_words long, words_sha256 string, "
                   "anchors array<long>"), "measured-texts")

    # Texts that are equal as a whole take part once.
    first = saved(measured.groupBy("words_sha256").agg(F.min(F.struct("place", "text_key")).alias("first"))
                  .select("first.*"), "first-texts")
    documents = (measured.drop("anchors").join(first.withColumn("is_first", F.lit(True)), ["place", "text_key"], "left")
                 .withColumn("is_copy", F.col("is_first").isNull()).drop("is_first"))

    anchors = (measured.filter("n_words >= %d" % WINDOW).dropDuplicates(["place", "text_key"])
               .join(first, ["place", "text_key"]).select("place", "text_key", F.explode("anchors").alias("anchor")))
    # Written tables as one side let Spark split anchors and windows that very many texts have.
    shared = saved(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"),
                   "shared-anchors")
    is_common = F.col("texts") > block_documents
    lists = (anchors.join(shared, "anchor").groupBy("place", "text_key")
             .agg(F.collect_list(F.when(~is_common, F.col("anchor"))).alias("anchors"),
                  F.collect_list(F.when(is_common, F.col("anchor"))).alias("common")))
    texts = saved(docs.select(place, key, content).join(lists, ["place", "text_key"]), "texts-with-anchors")

    blocks = (texts.mapInArrow(_passages, "anchor long, place long, text_key long, first long, passage binary")
              .repartition("anchor").sortWithinPartitions("anchor", "place", "text_key", "first"))
    factors = blocks.mapInArrow(_parsed, "place long, text_key long, first long, end long")
    windows = texts.filter(F.size("common") > 0).mapInArrow(
        _window_hashes, "hash long, other long, place long, text_key long, first long")
    earliest = saved(windows.groupBy("hash", "other")
                     .agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
                     .filter("earliest < latest").drop("latest"), "common-windows")
    common = (windows.join(earliest, ["hash", "other"]).filter("place > earliest")
              .select("place", "text_key", "first", (F.col("first") + WINDOW).alias("end")))
    spans = factors.unionByName(common).groupBy("place", "text_key").agg(
        F.collect_set(F.struct("first", "end")).alias("spans"))
    shortened = (texts.select("place", "text_key", "text").join(spans, ["place", "text_key"])
                 .mapInArrow(_without_spans, "place long, text_key long, n_removed long, kept_text string"))
    return documents, shortened
