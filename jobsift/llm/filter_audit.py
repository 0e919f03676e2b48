"""How document filters overlap: what each removes in every order of applying
them, and its fair share of all removals.

A document leaves at the first filter that it fails, so a set of filters (a
coalition) removes the documents that fail any of them, whatever the order.  The
audit needs only that number for every coalition.  Differences between coalitions
are the steps of an order.  The Hart-Mas-Colell potential of a coalition follows
from those of the coalitions with one filter less, and a filter's Shapley value is
the potential of all filters minus the potential without it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """The failure condition of each filter that looks at one text only.

    A: fewer than 50 words; B: fewer than 65 distinct words in 100; C: more than 5
    capitals A-Z in 100 characters; D: holds a sign of markup or code.  Null counts
    as the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column],
                   text: str = "text", doc_id: str = "doc_id", part: str = "source") -> DataFrame:
    """Documents of each part by the set of filters that they fail.

    ``failed`` has a bit for each of ``filters``, in their order, and one more for
    texts that a document with a smaller id has too.  ``documents``, ``good`` and
    ``toxic`` count rows.  Copies are merged before they meet, so a text with very
    many copies costs no more than others.  A null id counts as the largest.
    """
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(filters.values())]
    rows = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        sum(bits, F.lit(0)).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("is_good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("is_toxic"))
    counted = (rows.groupBy("id", "part", "digest", "failed").agg(F.count(F.lit(1)).alias("documents"))
               .join(marks, "id", "left")
               .select("part", "digest", "failed", F.struct(F.col("id").isNull(), "id").alias("place"), "documents",
                       *[(F.coalesce(mark, F.lit(0)) * F.col("documents")).alias(name)
                         for name, mark in (("good", "is_good"), ("toxic", "is_toxic"))]))
    counts = ["documents", "good", "toxic"]
    texts = (counted.groupBy("digest", "part", "failed")
             .agg(F.min("place").alias("place"), F.min_by(F.struct(*counts), "place").alias("first"),
                  F.struct(*[F.sum(c).alias(c) for c in counts]).alias("all"))
             .withColumn("is_first", F.col("place") == F.min("place").over(Window.partitionBy("digest"))))
    first = {c: F.when(F.col("is_first"), F.col(f"first.{c}")).otherwise(F.lit(0)) for c in counts}
    split = texts.select("part", F.explode(F.array(
        F.struct("failed", *[n.alias(c) for c, n in first.items()]),
        F.struct(F.col("failed").bitwiseOR(F.lit(1 << len(filters))).alias("failed"),
                 *[(F.col(f"all.{c}") - n).alias(c) for c, n in first.items()]))).alias("row"))
    return split.groupBy("part", "row.failed").agg(*[F.sum(f"row.{c}").alias(c) for c in counts])


def removed_by_coalition(failed: Sequence[int], counts: Sequence[int], filters: int) -> list[int]:
    """For every set of filters, the documents that fail at least one of them."""
    failed, counts = np.asarray(failed, np.int64), np.asarray(counts, np.int64)
    return [int(counts[(failed & coalition) > 0].sum()) for coalition in range(1 << filters)]


def scaled_potentials(removed: Sequence[int]) -> list[int]:
    """The Hart-Mas-Colell potential of every coalition, times the factorial of its
    size, which keeps it whole."""
    potential = [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        potential[coalition] = (factorial(len(members) - 1) * removed[coalition]
                                + sum(potential[coalition ^ member] for member in members))
    return potential


def _steps(names: str):
    everyone, n = (1 << len(names)) - 1, len(names)

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        removed, good, toxic = (removed_by_coalition(rows["failed"], rows[c], n)
                                for c in ("documents", "good", "toxic"))
        potential, total = scaled_potentials(removed), int(rows["documents"].sum())
        out = []
        for order in permutations(range(n)):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                here = removed[after] - removed[before]
                out.append((rows["part"].iloc[0], "".join(names[j] for j in order), step, total - removed[after],
                            here, removed[1 << i] - here, removed[everyone] - removed[everyone ^ 1 << i],
                            good[after] - good[before], toxic[after] - toxic[before],
                            potential[everyone] - n * potential[everyone ^ 1 << i]))
                before = after
        return pd.DataFrame(out, columns=[c.split()[0] for c in STEP_SCHEMA.split(", ")])
    return steps


def filter_steps(counts: DataFrame, names: str) -> DataFrame:
    """Every order of the filters, step by step, for each part of ``failure_counts``.

    ``names`` has one letter for each bit of ``failed``.  Per part, order and step:
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing this filter
    but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals added up
    over all orders.  Each part has at most one row for every set of filters.
    """
    return counts.groupBy("part").applyInPandas(_steps(names), STEP_SCHEMA)


def filter_interactions(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """``filter_steps`` of the four text filters and E, texts that a smaller id has.

    Null texts equal empty ones.  Repeated rows count as documents and are no copies
    of each other.  Unlabelled documents are neither good nor toxic.  An empty table
    gives no rows.
    """
    filters = text_filters(F.col(columns.get("text", "text")))
    return filter_steps(failure_counts(docs, labels, filters, **columns), "".join(filters) + "E")
