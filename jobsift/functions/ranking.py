"""Gap-free numbering of rows by a sort order, without one-task windows.

A window without ``partitionBy`` sorts the whole table in one task.  Here the
rows are range-partitioned on the sort key, numbered inside each partition as
they stream out of the local sort, saved to the shared checkpoint folder, and
shifted by the row counts of the partitions before them.  Only the per-partition
counts (one row per partition) travel to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import saved

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str,
                start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start + 1, ... in the given order.

    The order must be total (unique keys) for the numbering to be repeatable.
    ``start`` may be a literal or a column holding one value per row (for
    example an old maximum plus one, joined in beforehand).
    """
    # Spark reads rows twice to deal them out by range.  Written first, they are derived once.
    rows = saved(df, "unnumbered")
    ranged = rows.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    # Saved too, so the partition layout cannot change between the count of
    # each partition and the numbering, even if an executor is lost.
    tagged = saved(ranged.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part", "left")
        .withColumn(name, (first + F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def dense_keys(df: DataFrame, cols: Sequence[str], name: str,
               nulls_last: bool = True) -> DataFrame:
    """Add ``name``, the dense rank of ``cols`` in ascending binary order
    (nulls last), computed over the distinct values and joined back."""
    order = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc() for c in cols]
    values = df.select(*cols).distinct()
    ranked = number_rows(values, order, name).withColumn(name, F.col(name).cast("int"))
    return df.join(ranked, [df[c].eqNullSafe(ranked[c]) for c in cols], "left").select(
        *[df[c] for c in df.columns], ranked[name])
