"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name like ``base`` that the table does not have."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def held_out(doc_id: Column | str, fold: int, folds: int) -> Column:
    """True for documents of one test fold: CRC-32 of the id's text, modulo
    ``folds``.  A null id counts as the empty text."""
    id_text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.crc32(F.coalesce(id_text, F.lit(""))) % folds == fold


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, everything else as it was; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def runs_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that follow each other with the same key, one table per key.  The
    input is sorted by the key inside its partition."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
