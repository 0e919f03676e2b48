"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``, the smallest node of the component.
    Alternating star contraction: in turn, every node hands its larger and its
    smaller neighbours over to the smallest one.  Rounds grow with the logarithm of a
    component's size, each is a few joins on narrow rows, and no component is ever
    gathered in one place.  The smallest neighbours are written before they are joined,
    so that Spark can split the neighbours of a node that has very many.  Loops and
    repeated edges do no harm; an empty table gives no rows.
    """
    now = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = saved(both.join(least, "a").filter("b > a")
                      .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "larger")
        smallest = saved(large.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        small = (large.join(smallest, "a").filter("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        now = saved(small.unionByName(smallest.withColumnRenamed("m", "b")).distinct(), "edges")
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
