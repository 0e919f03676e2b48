"""Exact duplicates by Grace hash partitioning.

Two texts are equal when they are identical after lower-casing A-Z.  Each input
partition first merges the equal rows it holds in memory, so a text with very
many copies leaves each partition a few times at most.  The rest is shuffled on
a 64-bit hash.  A task whose rows do not fit in memory deals them out to spill
files by the next bits of the hash, again and again, until each bucket fits an
open-addressing table, which compares whole contents before it calls two rows
equal.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from jobsift.llm.frames import fresh_name, lower_ascii

#: Bytes of rows that one task merges in memory at a time.
MEMORY_BYTES = 48_000_000
#: Bits of the hash that one level of spill files uses.
FAN_OUT_BITS = 4


class Merger:
    """Merges equal rows of Arrow tables; the largest id among them stays."""

    def __init__(self, text: str, order: str, hash_: str, count: str,
                 memory_bytes: int = MEMORY_BYTES):
        self.text, self.order, self.hash, self.count = text, order, hash_, count
        self.memory_bytes = memory_bytes

    def merged(self, batches: list[pa.RecordBatch]) -> pa.Table:
        """One row for each distinct text, with the count of the merged rows."""
        rows = pa.Table.from_batches(batches).combine_chunks()
        hashes = rows.column(self.hash).to_pylist()
        order = rows.column(self.order).to_pylist()
        counts = rows.column(self.count).to_pylist()
        texts = rows.column(self.text)
        mask = (1 << (2 * max(1, len(hashes)) - 1).bit_length()) - 1
        slots = [-1] * (mask + 1)
        keeper: dict[int, int] = {}
        total: dict[int, int] = {}

        def content(i: int) -> bytes:
            return (texts[i].as_py() or "").encode().lower()

        for i, h in enumerate(hashes):
            at = h & mask
            while (j := slots[at]) >= 0:
                if hashes[j] == h and content(j) == content(i):
                    k = keeper[j]
                    if order[i] is not None and (order[k] is None or order[i] > order[k]):
                        keeper[j] = i
                    total[j] += counts[i]
                    break
                at = (at + 1) & mask
            else:
                slots[at], keeper[i], total[i] = i, i, counts[i]
        out = rows.take(pa.array(list(keeper.values()), pa.int64()))
        return out.set_column(out.schema.get_field_index(self.count), out.schema.field(self.count),
                              pa.array([total[j] for j in keeper], pa.int64()))

    def partly(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge what fits in memory and pass it on, as the step before a shuffle."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > self.memory_bytes:
                yield from self.merged(held).to_batches()
                held, size = [], 0
        if held:
            yield from self.merged(held).to_batches()

    def fully(self, batches: Iterable[pa.RecordBatch], level: int = 0) -> Iterator[pa.RecordBatch]:
        """Merge all equal rows of the input, through spill files if need be."""
        held, size = [], 0
        spilled: dict[int, tuple[str, pa.OSFile, pa.ipc.RecordBatchFileWriter]] = {}
        with tempfile.TemporaryDirectory(prefix="buckets-") as folder:
            for batch in batches:
                held.append(batch)
                size += batch.nbytes
                if size > self.memory_bytes:
                    rows = self.merged(held)
                    held, size = rows.to_batches(), rows.nbytes
                    if size > self.memory_bytes // 2 and level * FAN_OUT_BITS < 60:
                        self._deal(rows, level, folder, spilled)
                        held, size = [], 0
            if not spilled:
                if held:
                    yield from self.merged(held).to_batches()
                return
            if held:
                self._deal(self.merged(held), level, folder, spilled)
            for path, file, writer in spilled.values():
                writer.close()
                file.close()
                with pa.OSFile(path) as source, pa.ipc.open_stream(source) as bucket:
                    yield from self.fully(bucket, level + 1)
                os.remove(path)

    def _deal(self, rows: pa.Table, level: int, folder: str, spilled: dict) -> None:
        # The highest bits first: the table in memory uses the lowest.
        shift = np.uint64(64 - FAN_OUT_BITS * (level + 1))
        hashes = rows.column(self.hash).to_numpy().view(np.uint64)
        buckets = (hashes >> shift) & np.uint64((1 << FAN_OUT_BITS) - 1)
        for b in np.unique(buckets).tolist():
            if b not in spilled:
                path = os.path.join(folder, f"{level}-{b}")
                file = pa.OSFile(path, "wb")
                spilled[b] = (path, file, pa.ipc.new_stream(file, rows.schema))
            spilled[b][2].write_table(rows.filter(pa.array(buckets == b)))


def distinct_documents(docs: DataFrame, text: str = "text", order: str = "doc_id",
                       size: str = "group_size", memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """One whole row for each distinct text, plus ``size``, the number of rows
    that had the text.

    Of equal texts the row with the largest ``order`` stays; nulls come last,
    and of rows that tie any one stays.  A null text equals the empty text.  A
    column that is already named ``size`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != size.lower()]
    hash_ = fresh_name(docs, "text_hash")
    rows = docs.select(*kept, F.lit(1).cast("long").alias(size),
                       F.xxhash64(lower_ascii(F.col(text))).alias(hash_))
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    merger = Merger(text, order, hash_, size, memory_bytes)
    return (rows.mapInArrow(merger.partly, schema).repartition(hash_)
            .mapInArrow(merger.fully, schema).drop(hash_))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Which document stays of each group of equal texts.

    One row per document: ``doc_id``, ``keep_id`` (the largest id with the
    text), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    Exactly one row of a group is kept, also where whole rows repeat or ids are
    null.  An empty table gives no rows.
    """
    digest = F.sha2(lower_ascii(F.col(text)), 256)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       digest.alias("text_sha256"))
    groups = (distinct_documents(rows).filter("group_size > 1")
              .select("text_sha256", F.col("doc_id").alias("keep_id"), "group_size"))
    # Repeated rows are told apart only after counting, so no id is needed.
    counted = rows.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("copies"))
    single = F.col("group_size").isNull()
    return (counted.join(groups, "text_sha256", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id",
                    F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    ((F.col("copy") == 1) & (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))))
                    .alias("kept"), "text_sha256"))
