"""A supervised text classifier over hashed words and character n-grams.

A text is the mean of the learned vectors of its features: its words, the 3-
and 4-byte n-grams of its characters (with the blank beside a word, but none
inside), and a marker for a word that repeats the one before it.  A softmax
layer turns the mean into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent in numpy on a bounded sample; scoring
runs over whole texts inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.textarrays import NOT_BLANK, SAME, Words, find_words, map_batches
from riffle.sources.tables import read_table

BITS = 17
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5
#: Labelled documents that are learned from at most.
SAMPLE = 4000
REPEAT = 0
WORD, THREE, FOUR = (np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, bounds of each text's share of them) for each kind of feature."""
    shift = np.uint32(32 - BITS)
    bucket = ((words.hashes >> np.uint64(32)).astype(np.uint32) * WORD) >> shift
    same = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    bucket[same[~np.isin(same, words.bounds)]] = REPEAT
    yield bucket, words.bounds
    blank = ~NOT_BLANK[words.data]
    data = np.where(blank, np.uint8(32), words.data).astype(np.uint32)
    ends = words.offsets[1:]
    for n, factor in ((3, THREE), (4, FOUR)):
        size = max(0, len(data) - n + 1)
        code, allowed = data[:size].copy(), np.ones(size, bool)
        for j in range(1, n):
            code = (code << np.uint32(8)) | data[j : j + size]
            if j < n - 1:
                allowed &= ~blank[j : j + size]
        for back in range(1, n):
            over = ends - back
            allowed[over[(over >= 0) & (over < size)]] = False
        at = np.flatnonzero(allowed)
        yield (code[at] * factor) >> shift, np.searchsorted(at, words.offsets)


def train(texts: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int = 2, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(bucket vectors, output layer) from each text's distinct buckets with their shares."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((n_classes, DIMENSIONS + 1), np.float32)
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            rate, done = np.float32(RATE * (1 - done / steps)), done + 1
            buckets, share = texts[i]
            mean = np.append(share @ vectors[buckets], np.float32(1))
            logits = layer @ mean
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[classes[i]] -= 1
            back = error @ layer[:, :-1]
            layer -= rate * np.outer(error, mean)
            # The mean spreads the step over all features; scaled by their number it reaches each.
            vectors[buckets] -= (rate * np.float32(len(buckets)) ** 0.5) * share[:, None] * back
    return vectors, layer


def sampled_features(docs: DataFrame, labels: DataFrame, size: int) -> list:
    """The labelled documents with the smallest hashes of their ids, as (label, buckets, shares) rows."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, shares = [], []
        for words in find_words(batch["text"], NOT_BLANK, SAME):
            kinds = list(features(words))
            for i in range(len(words)):
                found, n = np.unique(np.concatenate([b[at[i] : at[i + 1]] for b, at in kinds]), return_counts=True)
                buckets.append(found.astype(np.int32).tobytes())
                shares.append((n / max(1, n.sum())).astype(np.float32).tobytes())
        return pa.RecordBatch.from_arrays([batch["label"], pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["label", "buckets", "shares"])

    chosen = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
        .select(F.col("label").cast("int"), "text")
        .mapInArrow(map_batches(count), "label int, buckets binary, shares binary")
        .collect()
    )


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, column: str = "score") -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``column``, the probability of label 1.

    ``labels`` has doc_id and label (0, 1 or null); at most ``sample`` of them,
    drawn by a hash of their ids, are learned from.  The score depends on the
    text alone: a null or empty text gets that of a text without features, and
    without any labels every score is 0.5.  Repeated rows get equal scores.  All
    other columns stay, but one that is named ``column`` is replaced.
    """
    docs = docs.drop(column)
    rows = sampled_features(docs, labels, sample)
    texts = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]
    vectors, layer = train(texts, np.array([r.label for r in rows], int)) if rows else (np.zeros((1 << BITS, DIMENSIONS)), np.zeros((2, DIMENSIONS + 1)))
    # With two classes only the difference of the logits counts, and it is a mean over features.
    difference = layer[1] - layer[0]
    value, constant = (vectors @ difference[:-1]).astype(np.float32), float(difference[-1])

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = []
        for words in find_words(batch["text"], NOT_BLANK, SAME):
            total, number = np.zeros(len(words)), np.zeros(len(words))
            for buckets, at in features(words):
                total += np.diff(np.r_[0, np.cumsum(value[buckets], dtype=np.float64)][at])
                number += np.diff(at)
            scores.append(1 / (1 + np.exp(-(total / np.maximum(number, 1) + constant))))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, column])

    return docs.mapInArrow(map_batches(score), f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, `{column}` double")


def fold(divisor: int, remainder: int) -> Column:
    """Whether a document is held out: by a checksum of its id, the same on every run."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored for quality by a model that never saw a quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(4, 2)
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
