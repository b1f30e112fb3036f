"""Benchmark questions in documents, also with other numbers, names and units.

Texts are compared as templates: numbers, names (capitalised words inside a
sentence) and units become placeholders, other words count in lower case.  Number
words that follow each other are one placeholder, as are names: "1,250" is like
"75" and "New York" like "Paris".
Windows of ``WINDOW`` template words are joined by hash.  Where a document and a
question share windows at the same distance, the words behind the placeholders
must also fit: one name or number of the question always stands for the same one
of the document.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.filters import build_filter, passes
from riffle.llm.textarrays import ALPHANUMERIC, SAME, find_words, map_batches, mix, windows
from riffle.sources.tables import read_table

WINDOW = 8
#: Windows with fewer ordinary words say too little.
LEAST_WORDS = 4
#: Share of a question's words that have to be found.
LEAST_COVER = 0.6
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres "
    "kilometer kilometers mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes "
    "ml l litre litres liter liters gallon gallons s sec min h hr hrs second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars euro euros cent cents usd eur percent"
).split()
NUMBER, NAME, UNIT = (mix(np.array([n], np.uint64))[0] for n in (1, 2, 3))
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n:"])
FIELDS = "id long, at int, word int, size int, key long, words array<long>, slots array<boolean>"


def template_windows(texts: DataFrame, filter_bits: np.ndarray | None = None) -> DataFrame:
    """Each window of ``texts`` (id, text): place, first word, the text's size, key, words and which are slots.

    Places and sizes count a run of number words or of names as one word.

    Windows with fewer than ``LEAST_WORDS`` ordinary words are left out, as are
    those whose key is not in the filter, if there is one.
    """
    units = np.sort(next(find_words(pa.array([" ".join(UNITS)]), ALPHANUMERIC)).hashes)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        parts = []
        # The same words twice: folded for comparison, as written for capitals.
        for words, written in zip(find_words(batch["text"], ALPHANUMERIC), find_words(batch["text"], ALPHANUMERIC, SAME)):
            if len(words.hashes) < WINDOW:
                continue
            text, head = words.text_of_word(), written.data[words.start]
            ends = np.r_[0, np.cumsum(SENTENCE_END[written.data])]
            inside = np.r_[False, (ends[words.start[1:]] == ends[words.end[:-1]]) & (text[1:] == text[:-1])]
            number, unit = (head >= 48) & (head <= 57), np.isin(words.hashes, units)
            name = (head >= 65) & (head <= 90) & inside & ~unit
            template = np.select([number, unit, name], [NUMBER, UNIT, NAME], words.hashes)
            slot = number | unit | name
            follows = (text[1:] == text[:-1]) & (number[1:] & number[:-1] | name[1:] & name[:-1])
            first = np.flatnonzero(np.r_[True, ~follows])
            within = np.arange(len(text)) - np.repeat(first, np.diff(np.r_[first, len(text)]))
            hashes = np.add.reduceat(mix(words.hashes + within.astype(np.uint64)), first)
            text, template, slot, bounds = text[first], template[first], slot[first], np.searchsorted(first, words.bounds)
            n = len(first) - WINDOW + 1
            if n <= 0:
                continue
            key = windows(template, WINDOW)
            ordinary = np.r_[0, np.cumsum(~slot)]
            keep = (text[:n] == text[WINDOW - 1 :]) & (ordinary[WINDOW:] - ordinary[:n] >= LEAST_WORDS)
            if filter_bits is not None:
                keep &= passes(filter_bits, key)
            at = np.flatnonzero(keep)
            spans = at[:, None] + np.arange(WINDOW)
            size = np.diff(bounds)
            parts.append((words.first + text[at], at - bounds[text[at]], first[at] - words.bounds[text[at]], size[text[at]], key[at], hashes[spans], slot[spans]))
        if not parts or not (total := sum(len(p[0]) for p in parts)):
            return None
        row, at, word, size, key, spans, slots = (np.concatenate(c) for c in zip(*parts))
        offsets = pa.array(np.arange(total + 1, dtype=np.int32) * WINDOW)
        return pa.RecordBatch.from_arrays(
            [
                batch["id"].take(pa.array(row)),
                pa.array(at.astype(np.int32)),
                pa.array(word.astype(np.int32)),
                pa.array(size.astype(np.int32)),
                pa.array(key.view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(spans.ravel().view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(slots.ravel())),
            ],
            ["id", "at", "word", "size", "key", "words", "slots"],
        )

    return texts.mapInArrow(map_batches(cut), FIELDS)


def best_cover(alignments: list[dict], size: int) -> tuple[int, int, int]:
    """(distinct places of the question, first word, changed slots) of the best group of alignments.

    The shifts of a group, which are in order, differ by less than the question's ``size``.
    """
    held, lo, best, group = Counter(), 0, 0, (0, 0)
    for hi, alignment in enumerate(alignments):
        held.update(alignment["places"])
        while alignment["shift"] - alignments[lo]["shift"] >= size:
            for place in alignments[lo]["places"]:
                held[place] -= 1
                if not held[place]:
                    del held[place]
            lo += 1
        if len(held) > best:
            best, group = len(held), (lo, hi + 1)
    chosen = alignments[slice(*group)]
    return best, min(a["first"] for a in chosen), len({p for a in chosen for p in a["changed"]})


def cover(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """The rows whose alignments cover at least ``LEAST_COVER`` of the question."""
    rows = []
    for row in batch.to_pylist():
        places, first, changed = best_cover(row["alignments"], row["item_size"])
        if places >= LEAST_COVER * row["item_size"]:
            rows.append((row["doc_id"], row["item_id"], first, places / row["item_size"], changed))
    kinds, names = [pa.int64()] * 3 + [pa.float64(), pa.int64()], ["doc_id", "item_id", "first_word", "covered", "changed"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names) if rows else None


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold questions of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word (where it begins, words from 0), covered
    (share of the question's words found in fitting windows near each other, each counted once) and changed (how
    many slots differ).  Questions with fewer than ``WINDOW`` words, and null or
    empty texts on either side, match nothing; repeated rows give one match.
    """
    items = template_windows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    found = template_windows(texts, build_filter(items.select("key")))
    item, doc = (t.select(*(F.col(c).alias(f"{side}_{c}") for c in t.columns)) for t, side in ((items, "item"), (found, "doc")))
    words = (
        doc.join(item, F.col("doc_key") == F.col("item_key"))
        .select("doc_id", "doc_word", "item_id", "item_size", "item_at", (F.col("doc_at") - F.col("item_at")).alias("shift"),
                F.posexplode(F.arrays_zip("doc_words", "item_words", "item_slots")))
        .select("doc_id", "doc_word", "item_id", "item_size", "shift", (F.col("item_at") + F.col("pos")).alias("place"), "col.*")
        .distinct()
    )
    slot = F.col("item_slots")
    aligned = words.groupBy("doc_id", "item_id", "item_size", "shift").agg(
        F.min("doc_word").alias("first"),
        F.collect_set("place").alias("places"),
        F.count_distinct(F.when(slot, F.col("item_words"))).alias("slot_words"),
        F.count_distinct(F.when(slot, F.struct("item_words", "doc_words"))).alias("slot_pairs"),
        F.collect_set(F.when(slot & (F.col("item_words") != F.col("doc_words")), F.col("place"))).alias("changed"),
    )
    together = (
        aligned.where("slot_pairs = slot_words")
        .groupBy("doc_id", "item_id", "item_size")
        .agg(F.sort_array(F.collect_list(F.struct("shift", "first", "places", "changed"))).alias("alignments"))
    )
    return together.mapInArrow(map_batches(cover), "doc_id long, item_id long, first_word long, covered double, changed long")


def documents_with_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark question, as given or with other numbers, names or units."""
    return find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
