"""Interpolated n-gram model, counted with Spark.

Pairs of words follow modified Kneser-Ney.  Every higher order adds its counts
to those that the order below expects (Dirichlet smoothing), so a phrase that
the texts repeat counts as a whole, and a new one falls back to shorter ones.

Words are 64-bit hashes; a pair of words is kept as two 32-bit fingerprints, so
of ``V`` words about one in ``2**32 / V`` shares its pair counts with another.
Counts of single words use all 64 bits.  Longer phrases use as many as keep the share
of new phrases that are taken for known ones under one in a million, in whole bytes.

Tasks count the pairs they read, deal the counts out by the first bits of the
key, and the tasks that gather them write sorted arrays into the shared folder.
Scoring tasks map these files into memory and look up their sorted keys, so the
model may be larger than a worker's memory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import hashed_words, mix, slices
from jobsift.session import new_output_dir, saved

#: Stand for the end of a text, which is counted as a word, and for its start.
END, START = np.uint64(0xE0D0E0D0E0D0E0D1), np.uint64(0x57A2757A2757A275)
#: Words of the longest phrases that are counted.
ORDER = 3
#: Expected words that a phrase's own counts are added to.
PRIOR = 5.0
#: Words counted in memory before they are passed on.
COUNT_WORDS = 3_000_000
#: Bytes of text for each part of the model.
PART_BYTES = 16_000_000

#: Bits of a phrase's key beyond those that number all phrases.
SPARE_BITS = 20

_CHUNK = "kind string, part int, keys binary, counts binary"
_FILE = "kind string, part int, path string, n long, total long, ones array<long>"
_SHIFT = np.uint64(32)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _unmix(x: np.ndarray) -> np.ndarray:
    """Undo ``words.mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts (columns)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    if counts is None:
        return keys[starts], np.diff(np.append(starts, len(keys)))
    return keys[starts], np.add.reduceat(counts, starts, axis=0) if len(keys) else counts


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal rank together, which compresses the many zeros well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _chunks(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple]:
    """Sorted keys and their counts, one row for each part of the key space."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    edges = [0, *cuts, len(keys)]
    return [(kind, p, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b].astype(np.int64)))
            for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]


def _batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    return _batch(rows, ["kind", "part", "keys", "counts"], [pa.string(), pa.int32(), pa.binary(), pa.binary()])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words, each text followed by END, with the texts' offsets."""
    words, at = hashed_words(texts)
    offsets = at + np.arange(len(at))
    out = np.full(int(offsets[-1]), END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[offsets[1:] - 1] = False
    out[inside] = words
    return out, offsets


def _pairs(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Keys of each token with the token before it, spread over all values."""
    before = np.concatenate([[START], tokens[:-1]])
    before[offsets[:-1]] = START
    return mix((before >> _SHIFT << _SHIFT) | (tokens >> _SHIFT))


@dataclass(frozen=True)
class PhraseKeys:
    """How phrases are kept: ``bits`` of the key choose the part, the next ones an entry
    of the part's directory, and the 32 after them are written."""

    bits: int
    dropped: int

    @classmethod
    def of(cls, text_bytes: int, bits: int) -> PhraseKeys:
        """Keys for texts of this size, which hold a phrase for every four bytes at most."""
        return cls(bits, max(0, 64 - (text_bytes // 4).bit_length() - SPARE_BITS) // 8 * 8)

    @property
    def directory_bits(self) -> int:
        return max(0, 32 - self.dropped - self.bits)

    def cut(self, keys: np.ndarray) -> np.ndarray:
        """Keys without the bits that are not needed."""
        return keys >> np.uint64(self.dropped) << np.uint64(self.dropped)

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(directory entry, written key) of the keys of one part."""
        rest, n = keys << np.uint64(self.bits), self.directory_bits
        entry = rest >> np.uint64(64 - n) if n else np.zeros(len(keys), np.uint64)
        return entry.astype(np.int64), (rest << np.uint64(n) >> _SHIFT).astype(np.uint32)

    def packed(self, keys: np.ndarray) -> list[np.ndarray]:
        """Sorted keys of one part as a directory and the written keys."""
        entry, written = self.split(keys)
        return [np.searchsorted(entry, np.arange((1 << self.directory_bits) + 1)).astype(np.uint32), written]

    def find(self, path: str, n: int, keys: np.ndarray) -> np.ndarray:
        """Counts of the keys in a part's file of ``n`` phrases; 0 for others."""
        head = 4 * ((1 << self.directory_bits) + 1)
        directory, known = _array(path, np.uint32, head // 4), _array(path, np.uint32, n, head)
        width = (len(_mapped[path]) - head) // n - 4
        counts = _array(path, np.dtype(f"u{width}"), n, head + 4 * n)
        entry, wanted = self.split(keys)
        low, end = directory[entry].astype(np.int64), directory[entry + 1].astype(np.int64)
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (known[np.minimum(middle, n - 1)] < wanted)
            high = np.where(open_ & ~less, middle, high)
            low = np.where(less, middle + 1, low)
        at = np.minimum(low, n - 1)
        return np.where((low < end) & (known[at] == wanted), counts[at], 0).astype(np.int64)


def _kinds(order: int) -> list[str]:
    return ["word", "pair", *(f"phrase{n}" for n in range(3, order + 1))]


def _phrases(tokens: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the ``n`` tokens that end at each place, and these places.  The
    start of a text counts as the token before its first."""
    places = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    at = np.flatnonzero(places >= n - 2)
    keys = np.where(places[at] == n - 2, START, tokens[at - n + 1])
    for k in range(n - 2, -1, -1):
        keys = mix(keys * _STEP + tokens[at - k])
    return keys, at


def _counter(phrases: PhraseKeys, order: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            return _chunk_batch([row for kind, keys in zip(_kinds(order), zip(*held))
                                 for row in _chunks(kind, *_summed(np.concatenate(keys)), phrases.bits)])

        for batch in batches:
            for part in slices(batch, "text"):
                tokens, offsets = _tokens(part.column("text"))
                held.append((tokens, _pairs(tokens, offsets),
                             *(phrases.cut(_phrases(tokens, offsets, n)[0]) for n in range(3, order + 1))))
                size += len(tokens)
                if size >= COUNT_WORDS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()
    return count


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> str:
    """A new file with the arrays one after the other.  A task that is run
    again writes another file; only files that its result names are read."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    file = f"{path}/{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(file) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a))
    return f"{folder}/{os.path.basename(file)}"


def _writer(folder: str, phrases: PhraseKeys):
    """Adds up the chunks of each part and writes them as sorted arrays."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                held[row["kind"], row["part"]].append((row["keys"], row["counts"]))
        rows = []
        for (kind, part), chunks in held.items():
            keys, counts = _summed(np.concatenate([np.cumsum(_unplanes(k, np.uint64), dtype=np.uint64)
                                                   for k, _ in chunks]),
                                   np.concatenate([_unplanes(c, np.int64) for _, c in chunks]))
            chunks.clear()
            packed = phrases.packed(keys) if kind.startswith("phrase") else [keys]
            path = _write(folder, f"{kind}-{part}", [*packed, counts.astype(np.min_scalar_type(counts.max()))])
            rows.append((kind, part, path, len(keys), int(counts.sum()),
                         np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()))
        if rows:
            yield _batch(rows, ["kind", "part", "path", "n", "total", "ones"],
                         [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())])
    return write


_mapped: dict[str, np.ndarray] = {}


def _array(path: str, kind: type, n: int, skip: int = 0) -> np.ndarray:
    """An array of a model file, mapped into memory.  A file in a store that
    cannot be mapped is copied once to the worker's scratch folder."""
    if path not in _mapped:
        store, inner = fs.FileSystem.from_uri(path)
        if not isinstance(store, fs.LocalFileSystem):
            scratch = tempfile.TemporaryFile()
            with store.open_input_stream(inner) as source:
                while block := source.read(1 << 24):
                    scratch.write(block)
            scratch.flush()
            _mapped[path] = np.memmap(scratch, np.uint8, "r")
        else:
            _mapped[path] = np.memmap(inner, np.uint8, "r")
    return _mapped[path][skip:skip + n * np.dtype(kind).itemsize].view(kind)


def _counts(path: str, n: int) -> np.ndarray:
    """The counts behind a file's ``n`` keys, as wide as the largest needs."""
    _array(path, np.uint64, n)
    width = len(_mapped[path]) // n - 8
    return _array(path, np.dtype(f"u{width}"), n, 8 * n)


def _discounts(ones: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, from the numbers of
    keys with a count of 1 to 4."""
    n = [max(1, x) for x in ones]
    y = n[0] / (n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.05), k - 0.05) for k, x in zip((1, 2, 3), d))])


def _contexts(bits: int):
    """From the pairs of a part: for each first word its number of pairs with a
    count of 1, 2 and 3 or more and the sum; for each second word its pairs."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = _unmix(_array(row["path"], np.uint64, row["n"]))
                counts = _counts(row["path"], row["n"]).astype(np.int64)
                first, second = keys >> _SHIFT, keys & np.uint64(0xFFFFFFFF)
                values = np.zeros((2 * len(keys), 5), np.int64)
                values[np.arange(len(keys)), np.minimum(counts, 3) - 1] = 1
                values[:len(keys), 3] = counts
                values[len(keys):, 4] = 1
                words, sums = _summed(np.concatenate([first, second]), values)
                yield _chunk_batch(_chunks("context", words << _SHIFT, sums, bits))
    return read


def _context_writer(folder: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                held[row["part"]].append((row["keys"], row["counts"]))
        rows = []
        for part, chunks in held.items():
            keys, sums = _summed(np.concatenate([np.cumsum(_unplanes(k, np.uint64), dtype=np.uint64)
                                                 for k, _ in chunks]),
                                 np.concatenate([_unplanes(c, np.int64).reshape(-1, 5) for _, c in chunks]))
            chunks.clear()
            path = _write(folder, f"context-{part}", [keys, sums])
            rows.append(("context", part, path, len(keys), int(sums[:, 4].sum()),
                         np.bincount(np.minimum(sums[:, 4], 5), minlength=6)[1:5].tolist()))
        if rows:
            yield _batch(rows, ["kind", "part", "path", "n", "total", "ones"],
                         [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())])
    return write


@dataclass
class NgramModel:
    """Where the model's arrays lie, and its totals."""

    bits: int
    files: dict[tuple[str, int], tuple[str, int]]
    words: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Words that follow 1, 2 and 3 or more different words.
    spread: np.ndarray
    phrases: PhraseKeys
    order: int = ORDER
    prior: float = PRIOR

    def _find(self, kind: str, keys: np.ndarray, columns: int = 0) -> np.ndarray:
        """Counts of sorted keys; 0 for keys that the model lacks."""
        out = np.zeros((len(keys), columns) if columns else len(keys), np.int64)
        cuts = np.searchsorted(keys, np.arange(1, 1 << self.bits, dtype=np.uint64)
                               << np.uint64(64 - self.bits)) if self.bits else []
        edges = [0, *cuts, len(keys)]
        for part, (a, b) in enumerate(zip(edges, edges[1:])):
            if b == a or (kind, part) not in self.files:
                continue
            path, n = self.files[kind, part]
            if kind.startswith("phrase"):
                out[a:b] = self.phrases.find(path, n, keys[a:b])
                continue
            known = _array(path, np.uint64, n)
            at = np.minimum(np.searchsorted(known, keys[a:b]), n - 1)
            hit = known[at] == keys[a:b]
            values = _array(path, np.int64, n * columns, 8 * n).reshape(n, columns) if columns else _counts(path, n)
            out[a:b][hit] = values[at[hit]]
        return out

    def _lookup(self, kind: str, keys: np.ndarray, columns: int = 0) -> np.ndarray:
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        found = self._find(kind, ordered[new], columns)
        out = np.empty((len(keys), columns) if columns else len(keys), np.int64)
        out[order] = found[np.cumsum(new) - 1]
        return out

    def log10(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of every token: its count in the training texts, and the log10 of
        its probability after the tokens before it."""
        counts = self._lookup("word", tokens)
        words, where = np.unique(np.concatenate([[START], tokens]) >> _SHIFT, return_inverse=True)
        context = self._find("context", words << _SHIFT, 5).astype(np.float64)
        before = np.concatenate([where[:1], where[1:-1]])
        before[offsets[:-1]] = where[0]
        left = self.word_discounts
        seen = context[:, 4]
        spare = (left[1:] * self.spread).sum() / max(1, self.pairs) if self.pairs else 1.0
        single = np.maximum(seen - left[np.minimum(seen, 3).astype(int)], 0) / max(1, self.pairs) \
            + spare / (self.vocabulary + 1)
        total = np.maximum(context[:, 3], 1)
        back = np.where(context[:, 3] > 0, context[:, :3] @ self.pair_discounts[1:] / total, 1.0)
        pair = self._lookup("pair", _pairs(tokens, offsets))
        own = np.maximum(pair - self.pair_discounts[np.minimum(pair, 3)], 0) / total[before]
        chance = own + back[before] * single[where[1:]]
        shorter = pair
        for n in range(3, self.order + 1):
            keys, at = _phrases(tokens, offsets, n)
            phrase = np.zeros(len(tokens), np.int64)
            phrase[at] = self._lookup(f"phrase{n}", self.phrases.cut(keys))
            # The phrase without its last word ends one token earlier.
            chance[at] = (phrase[at] + self.prior * chance[at]) / (shorter[at - 1] + self.prior)
            shorter = phrase
        return counts, np.log10(chance)


def fit_ngrams(docs: DataFrame, text: str = "text", order: int = ORDER, prior: float = PRIOR) -> NgramModel:
    """Count the phrases of up to ``order`` words, 2 at least, in the whole
    texts of ``docs``; null counts as an empty text."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // PART_BYTES).bit_length())
    phrases = PhraseKeys.of(size, bits)
    folder = new_output_dir(spark, "ngrams")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << bits)

    def dealt(chunks: DataFrame) -> DataFrame:
        return chunks.repartition(n, "kind", "part")

    counted = saved(dealt(texts.mapInArrow(_counter(phrases, order), _CHUNK))
                    .mapInArrow(_writer(folder, phrases), _FILE), "counts")
    pairs = counted.filter("kind = 'pair'").repartition(1 << bits, "part")
    contexts = saved(dealt(pairs.mapInArrow(_contexts(bits), _CHUNK))
                     .mapInArrow(_context_writer(folder), _FILE), "contexts")
    files = counted.unionByName(contexts).collect()  # a row for each part
    total = defaultdict(int)
    ones = defaultdict(lambda: [0] * 4)
    for f in files:
        total[f.kind] += f.total
        total[f.kind, "n"] += f.n
        ones[f.kind] = [a + b for a, b in zip(ones[f.kind], f.ones)]
    spread = np.array([ones["context"][0], ones["context"][1],
                       total["word", "n"] - ones["context"][0] - ones["context"][1]], float)
    return NgramModel(bits, {(f.kind, f.part): (f.path, f.n) for f in files}, total["word"],
                       total["word", "n"], total["pair", "n"], _discounts(ones["pair"]),
                       _discounts(ones["context"]), np.maximum(spread, 0), phrases, order, prior)


def perplexity_scores(docs: DataFrame, model: NgramModel, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """The model's view of every whole text.

    ``doc_id``; ``n_tokens``, the words and one end; ``n_known``, those that
    the training texts hold; ``train_tokens``; ``base_score``, the log10
    probability by single words with one added to each count; ``score``, that
    by the n-gram model; and ``perplexity`` per token.  A null or empty text
    is an end alone.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8_000_000):
                tokens, offsets = _tokens(part.column("text"))
                counts, logs = model.log10(tokens, offsets)
                base = np.log10((counts + 1) / (model.words + model.vocabulary + 1))
                n, starts = np.diff(offsets), offsets[:-1]
                scores = np.add.reduceat(logs, starts)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(n), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(n), model.words)), pa.array(np.add.reduceat(base, starts)),
                     pa.array(scores), pa.array(10 ** np.minimum(-scores / n, 300))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                  "n_known long, train_tokens long, base_score double, score double, perplexity double")
