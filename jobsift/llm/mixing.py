"""Mixes document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has served up to its end,
divided by the source's target.  Serving all sources in the order of virtual
finish times keeps them at their weights throughout, and at time 1 every source
has given exactly its target, which is the total budget.  A source that must
give more than it has starts again from its first document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
EPOCHS = 2
#: Documents of a source that one task adds up in order.
RUN = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   epochs: int = EPOCHS) -> DataFrame:
    """Adds ``target`` to a table of one row per source (``source``, ``source_size``).

    The sources, by code point with null last, take the weights in turn.  They
    share ``share`` times all words by weight; none gives more than ``epochs``
    times its size, and what it cannot give is shared among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(epochs)
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), \
        filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources fill up in the order of cap / weight; the level is what a weight
    # of 1 gets once all that are full by then have given all they can.
    return (
        sizes.withColumn("weight", weight).withColumn("cap", cap)
        .withColumn("level", (F.sum("source_size").over(everything) * share
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("place", F.row_number().over(filled))
        .withColumn("last", F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"),
                                         F.struct("place", "level"))).over(everything))
        .withColumn("target", F.when(F.col("last").isNull() | (F.col("place") < F.col("last.place")),
                                     F.col("cap")).otherwise(F.col("last.level") * F.col("weight")))
        .drop("weight", "cap", "level", "place", "last"))


def queued_documents(docs: DataFrame, text: str = "text", source: str = "source",
                     doc_id: str = "doc_id", weights: Sequence[float] = WEIGHTS,
                     share: float = SHARE, epochs: int = EPOCHS, run: int = RUN) -> DataFrame:
    """The documents with their place in their source's queue.

    Adds ``size`` (words; 0 for null), ``source_size``, ``target`` (words the
    source is to give) and ``served`` (words of the source before the
    document); columns of these names are replaced.  The order in a queue is
    that of a hash of text and id, so reruns agree; equal rows may trade places.
    """
    added = {"size", "source_size", "target", "served"}
    own = [c for c in docs.columns if c.lower() not in added]
    row = docs.select(F.struct(*own).alias("row"), F.col(source).alias("source"),
                      F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                      F.xxhash64(text, doc_id).alias("turn"))
    narrow = saved(row.select("source", "size", "turn"), "sizes")
    sources = source_targets(
        narrow.groupBy("source").agg(F.sum("size").alias("source_size"),
                                     F.ceil(F.count(F.lit(1)) / run).alias("runs")),
        weights, share, epochs)
    sources = saved(sources.withColumnRenamed("source", "name"), "sources")

    def in_runs(rows: DataFrame) -> DataFrame:
        return (rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
                .withColumn("run", F.pmod("turn", F.col("runs"))).drop("runs", "source"))

    runs = (in_runs(narrow).groupBy("name", "run").agg(F.sum("size").alias("words"))
            .select(F.col("name").alias("run_name"), F.col("run").alias("run_no"),
                    (F.sum("words").over(Window.partitionBy("name").orderBy("run")) - F.col("words"))
                    .alias("earlier")))
    in_run = Window.partitionBy("name", "run").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (in_runs(row)
            .withColumn("here", F.coalesce(F.sum("size").over(in_run), F.lit(0)))
            .join(runs, F.col("name").eqNullSafe(F.col("run_name")) & (F.col("run") == F.col("run_no")))
            .select("row.*", "size", "source_size", "target", (F.col("earlier") + F.col("here")).alias("served")))


def words_taken(epochs: int = EPOCHS):
    """Words of a queued document that the mix takes, repeats counted."""
    return sum((_taken(F.lit(k)) for k in range(1, epochs)), _taken(F.lit(0)))


def _taken(epoch):
    left = F.round("target").cast("long") - epoch * F.col("source_size") - F.col("served")
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """The mixed documents in the order in which they are served.

    All columns of the input plus ``epoch`` (0 for a document's first use) and
    ``finish_time``, a source's words up to the document's end by its target.  All
    sources reach their targets at time 1, which spends the total budget, so the mix
    ends there.  The document of each source that lies across the end is served whole
    or not at all, whichever is nearer to the target.  Documents without words are not
    served.
    """
    queued = queued_documents(docs, text, source, doc_id, weights, share, epochs)
    left = [c for c in docs.columns if c in queued.columns and c.lower() not in ("epoch", "finish_time")]
    return (
        queued.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("taken", _taken(F.col("epoch"))).filter("taken > 0 and 2 * taken >= size")
        .withColumn("finish_time", (F.col("epoch") * F.col("source_size") + F.col("served") + F.col("size"))
                    / F.col("target"))
        .select(*left, "epoch", "finish_time").orderBy("finish_time", doc_id, "epoch"))
