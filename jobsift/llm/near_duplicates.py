"""Joins texts whose sets of word n-grams are similar (Jaccard).

MinHash signatures are cut into bands; texts that share a band are candidates.
The number of bands and of rows in each follows from the recall wanted at the
similarity threshold.  Candidates are then compared on their full n-gram sets.

A group of near copies may hold a large part of all texts, so pairs are never
written out.  Texts of a band are tied to one of them, which gives families of
candidates.  A family is split into blocks of a bounded number of texts and bytes,
every two blocks meet in one task, and each text leaves it with its number of links
and one link to its class.  Copies of a text are counted first and then take part
as one text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.components import connected_components
from jobsift.llm.frames import fresh_name, runs_of
from jobsift.llm.words import hashed_ngrams, hashed_words, mix, slices
from jobsift.session import saved

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs exactly at the threshold that meet in some band.
RECALL = 0.9995
#: Hashes of a signature at most; more of them allow longer, more selective bands.
SIGNATURE = 160
#: Texts of a family that are compared as one block.
BLOCK = 256
#: Bytes of text in a block, on average; very long texts get smaller blocks.
BLOCK_BYTES = 16_000_000


def band_plan(similarity: float, recall: float, signature: int) -> tuple[int, int]:
    """(bands, rows): the longest bands that reach ``recall`` for pairs at
    ``similarity`` with no more than ``signature`` hashes."""
    best = (signature, 1)
    for rows in range(1, signature + 1):
        hit = similarity ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows > signature:
            break
        best = (bands, rows)
    return best


def _signer(ngram: int, bands: int, rows: int):
    """Adds each text's band hashes; null for texts without words."""
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    offsets = mix(np.arange(1000, 1000 + bands * rows, dtype=np.uint64)).astype(np.uint32)
    prime = np.uint64(0x9E3779B97F4A7C15)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, at = hashed_ngrams(*hashed_words(part.column("text")), ngram)
                filled = np.diff(at) > 0
                hashes = np.zeros((bands, int(filled.sum())), np.uint64)
                if filled.any():
                    short, starts = (grams >> np.uint64(32)).astype(np.uint32), at[:-1][filled]
                    buffer = np.empty_like(short)
                    for k in range(bands * rows):
                        np.multiply(short, factors[k], out=buffer)
                        buffer += offsets[k]
                        low = np.minimum.reduceat(buffer, starts)
                        hashes[k // rows] = hashes[k // rows] * prime + low
                    hashes = mix(hashes + np.arange(1, bands + 1, dtype=np.uint64)[:, None])
                ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(hashes.T.reshape(-1).view(np.int64)))
                size = pc.cast(pc.binary_length(part.column("text")), pa.int64())
                yield pa.record_batch([part.column("doc_id"), part.column("text_key"), size, lists],
                                      ["doc_id", "text_key", "size", "bands"])
    return sign


def _first_of_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops texts that this partition has already passed on."""
    seen: set[int] = set()
    for batch in batches:
        keys = batch.column("text_key").to_pylist()
        new = [k not in seen and not seen.add(k) for k in keys]
        yield batch.filter(pa.array(new, pa.bool_()))


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two of the sets share."""
    n = len(sets)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    column = np.cumsum(new) - 1
    several = np.bincount(column) > 1
    keep = several[column]
    column, owner = (np.cumsum(several) - 1)[column[keep]], owner[keep]
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for a in range(0, int(several.sum()), width):
        lo, hi = np.searchsorted(column, [a, a + width])
        has = np.zeros((n, width), np.float32)
        has[owner[lo:hi], column[lo:hi] - a] = 1
        shared += has @ has.T
    return shared


def _comparer(ngram: int, similarity: float):
    """Compares the texts of two blocks; yields those that have links."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, "pair"):
            keys, first = np.unique(rows.column("text_key").to_numpy(), return_index=True)
            if len(keys) < 2:
                continue
            rows = rows.take(pa.array(first)).combine_chunks()
            block, copies = rows.column("block").to_numpy(), rows.column("copies").to_numpy()
            sets = []
            for part in slices(rows.to_batches()[0], "text"):
                grams, at = hashed_ngrams(*hashed_words(part.column("text")), ngram)
                sets += [np.unique(grams[a:b]) for a, b in zip(at, at[1:])]
            sizes = np.array([len(s) for s in sets], np.float32)
            shared = shared_ngrams(sets)
            linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
            if not rows.column("within")[0].as_py():
                linked &= block[:, None] != block
            np.fill_diagonal(linked, False)
            some = linked.any(axis=1)
            if not some.any():
                continue
            root, before = np.arange(len(keys)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root, len(keys)).min(axis=1))
            yield pa.record_batch([pa.array(keys[some]), pa.array(keys[root[some]]),
                                   pa.array((linked @ copies)[some].astype(np.int64))],
                                  ["text_key", "root", "links"])
    return compare


def text_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 ngram: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL,
                 signature: int = SIGNATURE, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """(documents, texts): every document's id and text key, and the distinct
    texts that have copies or links, with ``copies``, ``links`` (documents with
    another, similar text), ``first_id``, ``class_id`` and ``survivor``, which
    is true for one text of each class.

    The key is a 64-bit hash of the text, null for texts without words.
    """
    bands, rows = band_plan(similarity, recall, signature)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        F.col(text).alias("text"))
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    signed = saved(keyed.mapInArrow(_signer(ngram, bands, rows),
                                    f"doc_id {id_type}, text_key long, size long, bands array<long>")
                   .withColumn("text_key", F.when(F.size("bands") > 0, F.col("text_key"))),
                   "signatures")
    documents = signed.select("doc_id", "text_key")

    # One row for each text from here on, however many copies it has.
    copies = saved(signed.filter("text_key is not null").groupBy("text_key")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
                        F.first("size").alias("size"), F.first("bands").alias("bands")), "copies")
    exploded = copies.select("text_key", F.explode("bands").alias("band"))
    hubs = saved(exploded.groupBy("band").agg(F.min("text_key").alias("hub"), F.max("text_key").alias("other"))
                 .filter("hub <> other").select("band", "hub"), "hubs")
    edges = exploded.join(hubs, "band").select(F.col("text_key").alias("a"), F.col("hub").alias("b"))
    families = (connected_components(edges).withColumnRenamed("node", "text_key")
                .join(copies.select("text_key", "copies", "size"), "text_key"))
    sizes = families.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / block, F.sum("size") / BLOCK_BYTES, F.lit(1.0))).alias("blocks"))
    members = saved(families.join(sizes, "component").drop("size")
                    .withColumn("block", F.pmod(F.xxhash64(F.lit(7), "text_key"), F.col("blocks"))), "members")
    # Members grow with the documents, so they are never broadcast.  Each partition
    # sends a text once.
    distinct = keyed.select("text_key", "text").mapInArrow(_first_of_each, "text_key long, text string")
    texts = distinct.join(members.hint("merge"), "text_key")
    met = (texts.mapInArrow(_first_of_each, texts.schema)
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select(F.xxhash64("component", F.least("block", "with"), F.greatest("block", "with")).alias("pair"),
                   "text_key", "text", "copies", "block", (F.col("block") == F.col("with")).alias("within"))
           .repartition("pair").sortWithinPartitions("pair"))
    links = saved(met.mapInArrow(_comparer(ngram, similarity), "text_key long, root long, links long"),
                  "links")

    classes = connected_components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    linked = (copies.drop("size", "bands").join(links.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left")
              .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
              .filter("copies > 1 or links is not null")
              .withColumn("component", F.coalesce("component", "text_key")))
    order = F.struct(F.col("first_id").isNull(), "first_id", "text_key")
    heads = linked.groupBy("component").agg(F.min(order).alias("head"))
    return documents, saved(
        linked.join(heads, "component")
        .select("text_key", "copies", F.coalesce("links", F.lit(0)).alias("links"), "first_id",
                F.col("head.first_id").alias("class_id"),
                (F.col("head.text_key") == F.col("text_key")).alias("survivor")), "classes")


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Every document with its class of near duplicates.

    ``doc_id``; ``class_id``, the smallest document id of the class; and
    ``n_links``, the number of other documents whose n-gram sets are at least
    ``similarity`` alike, exact copies included.  Classes are the connected
    groups of links.  A document without words (null and empty texts too) is a
    class of its own without links.  Repeated rows count as documents.
    """
    documents, texts = text_classes(docs, **options)
    return (documents.join(texts, "text_key", "left")
            .select("doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
                    .alias("class_id"),
                    F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).alias("n_links")))


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                            **options) -> DataFrame:
    """The documents with one left of each class, that with the smallest id.
    All columns stay; documents without words stay."""
    _, texts = text_classes(docs, text, doc_id, **options)
    key = fresh_name(docs, "text_key")
    first, copies, survivor = (fresh_name(docs, c) for c in ("first_id", "copies", "survivor"))
    marks = texts.select(F.col("text_key").alias(key), F.col("first_id").alias(first),
                         F.col("copies").alias(copies), F.col("survivor").alias(survivor))
    keyed = docs.withColumn(key, F.xxhash64(text))
    single = keyed.join(marks, key, "left").filter(F.col(survivor).isNull()
                                                   | (F.col(survivor) & (F.col(copies) == 1)))
    several = (keyed.join(marks.filter(F.col(survivor) & (F.col(copies) > 1)), key)
               .filter(F.col(doc_id).eqNullSafe(F.col(first))).dropDuplicates([key]))
    return single.select(*docs.columns).unionByName(several.select(*docs.columns))
