"""Languages of texts that may mix several.

A language is a distribution of character trigrams.  A text is a mixture: each
word comes from one of its languages, and expectation-maximisation estimates
how large a part each has.  Starting with all languages, the smallest part is
dropped as long as the likelihood, less a penalty for each language, does not
fall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import _LOWER, slices, text_bytes

#: Trigrams share this many counters, which bounds the model for each language.
COUNTERS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 8
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(counters, first trigram of each word, first word of each text).  Words
    are runs of letters; a word's trigrams include its edges."""
    data, offsets = text_bytes(texts)
    letter = _LETTER[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts[firsts] = letter[firsts]
    at = np.flatnonzero(starts)
    words = np.flatnonzero(starts[letter])
    chars = _LOWER[data[letter]].astype(np.uint32)
    one, two = np.zeros_like(chars), np.zeros_like(chars)
    one[1:], two[2:] = chars[:-1], chars[:-2]
    one[words] = two[words] = 0
    after = words + 1
    two[after[after < len(chars)]] = 0
    mixed = (chars + one * np.uint32(257) + two * np.uint32(66_049)) * np.uint32(2_654_435_761)
    return (mixed >> np.uint32(16)).astype(np.int64), words, np.searchsorted(at, offsets)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the partition's texts of each language have each trigram."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            grams, words, texts = _trigrams(part.column("text"))
            edges = np.append(words, len(grams))[texts]
            langs = part.column("lang").dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(), np.diff(edges))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                counts[lang] = counts.get(lang, 0) + np.bincount(grams[owner == k], minlength=COUNTERS)
    for lang, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at].astype(np.int64))],
                              ["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """Languages and the log probabilities of their trigrams."""

    names: list[str]
    logs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
        """Learn from all texts whose language is known."""
        rows = docs.filter(F.col(lang).isNotNull()).select(F.col(text).alias("text"),
                                                           F.col(lang).cast("string").alias("lang"))
        sums = (rows.mapInArrow(_count, "lang string, gram long, n long")
                .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
        names = sorted(sums["lang"].unique())
        counts = np.full((len(names), COUNTERS), SMOOTHING)
        counts[sums["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int),
               sums["gram"].to_numpy(int)] += sums["n"].to_numpy(float)
        return cls(names, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())

    def proportions(self, texts: pa.Array) -> np.ndarray:
        """Per text the part of each language; zeros for texts without letters."""
        grams, words, at = _trigrams(texts)
        out = np.zeros((len(texts), len(self.names)))
        filled = np.flatnonzero(np.diff(at) > 0)
        if not len(filled) or not self.names:
            return out
        logs = np.add.reduceat(self.logs[grams], words)
        top = logs.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(logs - top, -60)).astype(np.float32)
        starts, sizes = at[:-1][filled], np.diff(at)[filled]

        def fit(parts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Expectation-maximisation for some texts at once."""
            n = sizes[which]
            begins = np.cumsum(n) - n
            word = np.repeat(starts[which] - begins, n) + np.arange(n.sum())
            own = likely[word]
            for _ in range(ROUNDS):
                joint = own * np.repeat(parts, n, axis=0)
                total = joint.sum(axis=1, keepdims=True)
                parts = (np.add.reduceat(joint / total, begins) / n[:, None]).astype(np.float32)
            mixed = np.log((own * np.repeat(parts, n, axis=0)).sum(axis=1) + 1e-30)
            return parts, np.add.reduceat(mixed, begins)

        everything = np.arange(len(filled))
        parts, fits = fit(np.full((len(filled), len(self.names)), 1 / len(self.names), np.float32), everything)
        alive, trying = np.ones_like(parts, bool), everything
        for _ in range(len(self.names) - 1):
            fewer = alive[trying].copy()
            least = np.where(fewer, parts[trying], np.inf).argmin(axis=1)
            fewer[np.arange(len(trying)), least] = False
            start = np.where(fewer, parts[trying] + 1e-3, 0)
            new, fit_ = fit((start / start.sum(axis=1, keepdims=True)).astype(np.float32), trying)
            better = fit_ >= fits[trying] - 0.5 * np.log(sizes[trying]) - 1
            trying = trying[better]
            parts[trying], fits[trying], alive[trying] = new[better], fit_[better], fewer[better]
            if not len(trying):
                break
        out[filled] = parts
        return out


def text_languages(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The languages of every whole text.

    ``doc_id``; ``lang_pred``, the language with the largest part, ``und`` for
    null texts and texts without letters; ``score``, its part (0 for ``und``);
    and ``languages``, all languages of the text with their parts.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                parts = model.proportions(part.column("text"))
                # Dashes, currency signs and pictures are no letters of any language.
                lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False)
                parts[~lettered.to_numpy(zero_copy_only=False)] = 0
                score = parts.max(axis=1, initial=0)
                best = [model.names[k] if s > 0 else UNKNOWN
                        for k, s in zip(parts.argmax(axis=1) if model.names else score, score)]
                found = [[(model.names[k], float(p[k])) for k in np.flatnonzero(p > 0)] for p in parts]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(best, pa.string()), pa.array(np.minimum(score, 1.0)),
                     pa.array(found, pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "languages"])

    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                    "lang_pred string, score double, languages map<string,double>")
