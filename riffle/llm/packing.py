"""Packing documents into fixed-length training sequences by exact complements.

Only the number of pieces of each length matters for a packing, so the plan is
made from a histogram of at most ``capacity`` lengths, however many documents
there are.  It goes through the lengths from the longest down and looks up what
fills the rest exactly: one length, a pair, or a triple of lengths that are
still available.  A combination is used as often as its scarcest member allows.
What has no exact complement is filled best-fit with the longest lengths that
still fit.  Pieces then take their places by their rank among equal lengths.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm.storage import stored
from riffle.llm.tokens import encoder, tokenizer_path
from riffle.sources.tables import read_table

CAPACITY = 2048
#: Parts in which pieces of equal length are numbered side by side.
SALTS = 64


def exact_complement(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, longest first; ``free`` counts them by length."""
    if free[gap]:
        return (gap,)
    available = free > 0
    # Sums of two: a length and its complement; twice the same needs two pieces.
    def pair(total: int, have: np.ndarray) -> tuple[int, int] | None:
        long = np.arange(total - 1, (total - 1) // 2, -1)
        hits = np.flatnonzero(have[long] & have[total - long])
        for a in long[hits].tolist():
            if 2 * a != total or free[a] > 1:
                return a, total - a
        return None

    if found := pair(gap, available):
        return found
    for a in np.flatnonzero(available[: max(gap - 1, 0)])[::-1].tolist():
        if 3 * a < gap:
            break
        have = available.copy()
        have[a + 1 :] = False
        have[a] = free[a] > 1
        if (found := pair(gap - a, have)) and Counter((a, *found))[a] <= free[a]:
            return a, *found
    return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences), using every piece of ``counts`` once."""
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    residual: list[tuple[int, int]] = []

    def use(lengths: tuple[int, ...], most: int) -> int:
        times = min(most, *(int(free[x]) // n for x, n in Counter(lengths).items()))
        for x in lengths:
            free[x] -= times
        return times

    for length in range(capacity, 0, -1):
        while free[length]:
            if length == capacity:
                plan.append(((length,), use((length,), int(free[length]))))
                continue
            free[length] -= 1
            rest = exact_complement(capacity - length, free)
            free[length] += 1
            if rest is None:
                # Nothing fills the gap; longest available lengths go in until none fits.
                lengths, gap = [length], capacity - length
                left = free.copy()
                left[length] -= 1
                while gap and len(fits := np.flatnonzero(left[: gap + 1])):
                    lengths.append(int(fits[-1]))
                    left[fits[-1]] -= 1
                    gap -= lengths[-1]
                rest = tuple(lengths[1:])
            pattern = (length, *rest)
            plan.append((pattern, use(pattern, int(free[length]))))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text; null text: empty) and cut them: doc_id, piece, start, length, ids_crc32.

    Each document ends with ``end_id``.  Only documents of more than
    ``capacity`` ids are cut; all their pieces but the last are full.
    """
    end, step = struct.pack("<I", end_id), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    piece = ids[at : at + step]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, a stored table with a length column.

    Pieces of equal length are numbered within ``SALTS`` parts, and a part's
    numbers continue those of the parts before it, so no length, however
    frequent, is sorted in one task.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    sizes = salted.groupBy("length", "salt").count()
    # At most capacity x SALTS rows.
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")
    parts = sizes.select("length", "salt", before.alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    places, first, used = [], 0, Counter()
    for pattern, times in plan_packing(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, used[length], used[length] + times, first, offset))
            used[length] += times
            offset += length
        first += times
    table = spark.createDataFrame(places, "length long, lo long, hi long, first long, offset long")

    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start")
    ranked = (
        salted.withColumn("rank", F.row_number().over(order) - 1)
        .join(F.broadcast(parts), ["length", "salt"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    # The plan has a few rows per length, bounded by the capacity and not by the data.
    return (
        ranked.join(F.broadcast(table), "length")
        .where("rank >= lo and rank < hi")
        .withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("lo"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all of ``docs`` into sequences of at most ``capacity`` ids; one row per piece.

    A null or empty text is a piece of its end id alone; repeated rows are
    packed each; rows without a doc_id keep their null.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer, capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, as word-level ids, in as few sequences of 2048 ids as the method finds."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
