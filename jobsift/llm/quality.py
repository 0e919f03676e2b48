"""Text quality by regularised quadratic discriminant analysis.

A text is described by a few statistics of its words, characters and lines,
brought to comparable scales by logarithms.  Each class of labelled texts gets
a mean and a covariance that is shrunk towards its diagonal; a text's score is
the difference of the two log densities, whose Mahalanobis distances come from
the covariances' Cholesky factors, computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import hashed_words, slices, text_bytes
from jobsift.session import saved

#: Weight of the diagonal in a shrunk covariance.
SHRINKAGE = 0.1
#: A text counts as good from this score on.
GOOD = 0.7

FEATURES = ["words", "distinct", "commonest", "repeats", "word_length", "length_spread", "letters",
            "capitals", "digits", "stops", "symbols", "line_length", "repeated_lines"]

_KINDS = np.zeros(256, dtype=np.uint8)  # 0 other, then letters, capitals, digits, stops, symbols, new lines
_KINDS[97:123] = _KINDS[128:] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 3
_KINDS[[ord(c) for c in ".,;:!?'\"-()"]] = 4
_KINDS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 5
_KINDS[10] = 6

#: Shares of the kinds in ordinary prose.  Short texts are taken to continue
#: with this many characters and words of it, so that one odd sign says little.
_PROSE = np.array([0.15, 0.80, 0.025, 0.0, 0.02, 0.0, 0.005])
_PROSE_CHARS, _PROSE_WORDS = 60, 10


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; null counts as empty."""
    data, offsets = text_bytes(texts)
    words, bounds = hashed_words(texts)
    kinds = _KINDS[data]
    out = np.zeros((len(texts), len(FEATURES)))
    for i in range(len(texts)):
        w, k = words[bounds[i]:bounds[i + 1]], kinds[offsets[i]:offsets[i + 1]]
        n, size = len(w), len(k)
        share = (np.bincount(k, minlength=7) + _PROSE_CHARS * _PROSE) / (size + _PROSE_CHARS)
        if n:
            ordered = np.sort(w)
            at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
            distinct, most = len(at) - 1, int(np.diff(at).max())
            repeats = np.count_nonzero(w[1:] == w[:-1]) / (n + _PROSE_WORDS)
        else:
            distinct = most = repeats = 0
        text = data[offsets[i]:offsets[i + 1]].tobytes()
        gaps = np.diff(np.flatnonzero((k == 0) | (k == 6)), prepend=-1, append=size) - 1 if size else np.zeros(1)
        lines = [x for x in text.split(b"\n") if x.strip()]
        out[i] = [np.log1p(n), np.log1p(distinct) / np.log1p(max(n, 1)), np.log((most + 1) / (n + _PROSE_WORDS)),
                  np.log(repeats + 0.01), np.log1p((size + _PROSE_CHARS) / (n + _PROSE_WORDS)), np.log1p(gaps.std()),
                  share[1], np.log(share[2] + 0.003), np.log(share[3] + 0.003), np.log(share[4] + 0.003),
                  np.log(share[5] + 0.003), np.log1p(size / max(1, len(lines))),
                  np.log(1 - len(set(lines)) / max(1, len(lines)) + 0.01)]
    return out


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values = text_features(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, values.T.copy())],
                                  ["doc_id", *FEATURES])


def described(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and the features of every whole text."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_describe, ", ".join([f"doc_id {kind}", *(f"{f} double" for f in FEATURES)]))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of both classes."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, label: str, shrinkage: float = SHRINKAGE) -> Discriminant | None:
        """Fit on all rows with label 0 or 1, from sums that Spark adds up.
        None if a class has no rows."""
        d = len(FEATURES)
        pairs = [(i, j) for i in range(d) for j in range(i, d)]
        sums = {r[label]: r for r in labelled.filter(F.col(label).isin(0, 1)).groupBy(label).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)],
            *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i, j in pairs]).collect()}
        if len(sums) < 2:
            return None
        means, factors, offsets = [], [], []
        for c in (0, 1):
            r = sums[c]
            mean = np.array([r[f"s{i}"] for i in range(d)]) / r["n"]
            cov = np.zeros((d, d))
            for i, j in pairs:
                cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / r["n"] - mean[i] * mean[j]
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
            root = np.linalg.cholesky(cov)
            means.append(mean)
            factors.append(np.linalg.inv(root))
            offsets.append(np.log(r["n"]) - np.log(np.diag(root)).sum())
        return cls(np.array(means), np.array(factors), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1.  The difference of the log densities is
        divided by the root of the number of features, as these overlap."""
        density = [self.offsets[c] - 0.5 * (((x - self.means[c]) @ self.factors[c].T) ** 2).sum(axis=1)
                   for c in (0, 1)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / np.sqrt(x.shape[1]), -500, 500)))


def scored(features: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1); 0.5 for all without a model."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.column_stack([b.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            yield pa.record_batch([b.column("doc_id"), pa.array(model.score(x) if model else np.full(len(x), 0.5))],
                                  ["doc_id", "score"])

    return features.mapInArrow(score, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on the documents (``doc_id``, ``text``) that have a label."""
    known = labels.select("doc_id", label).filter(F.col(label).isin(0, 1))
    # Texts are described where they lie; only the figures take part in the join.
    return Discriminant.fit(described(docs).join(known, "doc_id"), label, shrinkage)


def good_documents(docs: DataFrame, model: Discriminant | None, text: str = "text",
                   least: float = GOOD) -> DataFrame:
    """The documents that score at least ``least``, with all their columns.
    Without a model all stay."""
    if model is None:
        return docs

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(model.score(text_features(part.column(text))) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from=None, least: float = GOOD) -> DataFrame:
    """A quality score for every document (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality``, 1 for good texts and 0 for bad
    ones; only rows for which the condition ``learn_from`` holds are learned
    from.  Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``least`` on).  Null and empty texts are scored like any other.  With
    labels of fewer than two classes every score is 0.5.
    """
    features = saved(described(docs), "features")
    known = labels.select("doc_id", "quality")
    known = known if learn_from is None else known.filter(learn_from)
    model = Discriminant.fit(features.join(known, "doc_id"), "quality")
    return scored(features, model).withColumn("predicted", (F.col("score") >= least).cast("int"))
