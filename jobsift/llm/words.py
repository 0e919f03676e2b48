"""Words and word n-grams of whole Arrow string columns as 64-bit hashes.

Everything runs on the column's bytes at once, so a batch of texts costs a few
array operations and no Python step per word.  Words are runs of bytes other
than ASCII white space; A-Z is lower-cased.  The same text gives the same
hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _power_table(longest: int) -> np.ndarray:
    global _powers
    if longest > len(_powers):
        _powers = np.multiply.accumulate(np.concatenate(
            [np.ones(1, np.uint64), np.full(2 * longest, _BASE, np.uint64)]))
    return _powers


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about ``limit`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0]).astype(np.int64)


def without_punctuation(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with the punctuation around and within words
    gone.  Signs that stand alone between spaces stay, as words of their own."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "\u00a0", " ")
    for pattern, left in ((r"['\x{2018}\x{2019}\x{AD}]", ""), (r"([^\pP\s])\pP+", r"\1 "), (r"\pP+([^\pP\s])", r" \1")):
        texts = pc.replace_substring_regex(texts, pattern, left)
    return texts


def hashed_words(texts: pa.Array, keep_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the offset of its first word
    (one more offset than texts).  With ``keep_case``, A-Z stays as it is."""
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    begins = np.flatnonzero(starts[inside])
    chars = (data[inside] if keep_case else _LOWER[data[inside]]).astype(np.uint64) + np.uint64(1)
    lengths = np.diff(np.append(begins, len(chars)))
    places = np.arange(len(chars)) - np.repeat(begins, lengths)
    chars *= _power_table(int(lengths.max()))[places]
    return mix(np.add.reduceat(chars, begins)), bounds


def hashed_ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams with their offsets.  A text with fewer
    than ``n`` words, but at least one, has all its words as its only n-gram."""
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(bounds[:-1] - out[:-1], sizes) + np.arange(out[-1])
    left = np.repeat(bounds[1:], sizes) - first
    grams = np.zeros(len(first), np.uint64)
    for k in range(n):
        here = left > k
        grams = grams * _BASE + np.where(here, words[np.where(here, first + k, 0)] if len(words) else 0, 0)
    return mix(grams), out
