"""A fixed-size filter of keys that spares a shuffle most rows without a partner.

The filter has one bit per leading part of a key's hash.  Its size does not
depend on the data; with more keys it lets more rows through, and the join that
follows decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.textarrays import map_batches, mix

BITS = 24


def build_filter(keys: DataFrame) -> np.ndarray:
    """2**BITS bits as bytes (2 MB), set for every long in the only column of ``keys``."""
    bits = np.zeros(1 << (BITS - 3), np.uint8)

    def positions(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64)
        return pa.RecordBatch.from_arrays([pa.array((mix(values) >> np.uint64(64 - BITS)).astype(np.int64) + 1)], ["bit"])

    # Bits are numbered from 1, so that bucket b holds the 32768 bits from (b - 1) * 32768 on.
    rows = (
        keys.mapInArrow(map_batches(positions), "bit long")
        .groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
        .collect()
    )
    for row in rows:
        lo = (row.bucket - 1) * 4096
        bits[lo : lo + 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter."""
    at = (mix(keys) >> np.uint64(64 - BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows (id, text) of ``docs`` (doc_id, text) that may have an id among ``ids``; null ids go."""
    bits = build_filter(ids)

    def select(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(passes(bits, batch["id"].to_numpy(zero_copy_only=False).view(np.uint64))))

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    return rows.mapInArrow(map_batches(select), "id long, text string")
