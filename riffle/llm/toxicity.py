"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

The classifier is a logistic model over the presence of words and of word
beginnings of four and five bytes, which inflected forms share.  It minimises
the non-negative positive-unlabelled risk: with class prior p, the loss of
toxic examples as toxic, weighted by p, plus the loss of unlabelled text as
harmless less the part of it that the toxic texts among the unlabelled account
for.  That difference estimates a loss, so where noise turns it negative the
step goes the other way instead of fitting it further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.quality_classifier import fold
from riffle.llm.textarrays import ALPHANUMERIC, Words, find_words, map_batches, mix
from riffle.sources.tables import read_table

#: Toxic and unlabelled documents that are learned from at most.
POSITIVES = 2000
UNLABELLED = 6000
BEGINNINGS = (4, 5)
#: Words and beginnings kept as features, and the least number of toxic examples that hold each.
FEATURES = 1000
LEAST_EXAMPLES = 3
#: Standard errors by which a word's share of toxic texts has to exceed its share of unlabelled ones.
LEAST_APART = 6.0


def marks(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, text of each) of the words and of their beginnings."""
    text = words.text_of_word()
    yield words.hashes, text
    for n in BEGINNINGS:
        long = np.flatnonzero(words.end - words.start >= n)
        code = np.full(len(long), n, np.uint64)
        for j in range(n):
            code = (code << np.uint64(8)) | words.data[words.start[long] + j]
        yield mix(code), text[long]


def word_sets(docs: DataFrame) -> DataFrame:
    """The sorted distinct hashes of each text's words and beginnings, as bytes."""

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = []
        for found in find_words(batch["text"], ALPHANUMERIC):
            kinds = [(h, np.searchsorted(text, np.arange(len(found) + 1))) for h, text in marks(found)]
            sets += [np.unique(np.concatenate([h[at[i] : at[i + 1]] for h, at in kinds])).tobytes() for i in range(len(found))]
        return pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["words"])

    return docs.select("text").mapInArrow(map_batches(collect), "words binary")


def telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The sorted words whose share of toxic texts most exceeds their share of unlabelled ones."""
    words, held = np.unique(np.concatenate(positive), return_counts=True)
    words, held = words[held >= LEAST_EXAMPLES], held[held >= LEAST_EXAMPLES]
    every = np.sort(np.concatenate([np.zeros(0, np.uint64), *unlabelled]))
    other = np.searchsorted(every, words, "right") - np.searchsorted(every, words, "left")
    p, q = held / len(positive), (other + 0.5) / (len(unlabelled) + 1)
    # How far the two shares lie apart, in standard errors.
    apart = (p - q) / np.sqrt(q * (1 - np.minimum(q, 0.99)) / len(positive) + 1e-9)
    best = np.argsort(-apart, kind="stable")[:FEATURES]
    return np.sort(words[best[apart[best] >= LEAST_APART]])


def presence(texts: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    return np.array([np.isin(words, t, assume_unique=True) for t in texts], np.float32).reshape(len(texts), len(words))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the non-negative risk, by full-batch Adam."""
    weights = np.zeros(positive.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    x_p, x_u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (positive, unlabelled))
    for step in range(1, steps + 1):
        g_p, g_u = x_p @ weights, x_u @ weights
        s_p, s_u = 1 / (1 + np.exp(-g_p)), 1 / (1 + np.exp(-g_u))
        as_toxic = prior * x_p.T @ (s_p - 1) / len(x_p)
        as_harmless = x_u.T @ s_u / len(x_u) - prior * x_p.T @ s_p / len(x_p)
        harmless_risk = np.logaddexp(0, g_u).mean() - prior * np.logaddexp(0, g_p).mean()
        gradient = as_toxic + as_harmless if harmless_risk >= 0 else -as_harmless
        gradient[:-1] += penalty * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, toxic_ids: DataFrame, unlabelled: DataFrame, prior: float) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``score``, the probability that it is toxic.

    ``toxic_ids`` names confirmed examples, ``unlabelled`` holds texts of any
    kind, of which a share of ``prior`` is toxic.  At most ``POSITIVES`` and
    ``UNLABELLED`` of them, drawn by a hash of their ids, are learned from.  A
    null or empty text scores as one without any telling word; without
    examples every score is ``prior``.
    """
    draw = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = toxic_ids.select("doc_id").distinct().orderBy(*draw).limit(POSITIVES)
    drawn = unlabelled.select("doc_id").orderBy(*draw).limit(UNLABELLED)
    toxic, other = (
        [np.frombuffer(r.words, np.uint64) for r in word_sets(docs.join(F.broadcast(ids), "doc_id")).collect()] for ids in (chosen, drawn)
    )
    words = telling_words(toxic, other) if toxic and other else np.zeros(0, np.uint64)
    if len(words):
        weights, constant = fit_positive_unlabelled(presence(toxic, words), presence(other, words), prior)
    else:
        weights, constant = np.zeros(0), float(np.log(prior / (1 - prior)))
    maybe = np.zeros(1 << 16, bool)
    maybe[words & np.uint64(0xFFFF)] = True

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = []
        for found in find_words(batch["text"], ALPHANUMERIC):
            pairs = []
            for hashes, text in marks(found):
                at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
                hit = words[place] == hashes[at] if len(words) else np.zeros(0, bool)
                pairs.append(text[at[hit]] * len(words) + place[hit])
            once = np.unique(np.concatenate(pairs))
            if len(once):
                total = np.bincount(once // len(words), weights[once % len(words)], len(found))
            else:
                total = np.zeros(len(found))
            scores.append(1 / (1 + np.exp(-(total + constant))))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(map_batches(score), "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored for toxicity by a model that never saw a fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(5, 0)
    labels = read_table(spark, folder, "labels").where(~held_out)
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(0.9, max(0.001, share or 0.0))
    scored = score_toxicity(docs, labels.where("toxic = 1"), docs.where(~held_out), prior)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
