"""Language identification with a Bloom filter that answers for all languages at once.

Every row of the filter is a bit mask with one bit per language.  An n-gram
sets its language's bit in a few rows; the AND of these rows gives all
languages that have it.  A text's n-grams are counted per language bit, each
count is corrected for the share of false positives that the filter's fill
predicts, and the language with the largest share of known n-grams is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riffle.llm.quality_classifier import fold
from riffle.llm.textarrays import LOWER, Words, byte_table, find_words, map_batches, mix
from riffle.sources.tables import read_table

#: Bytes of an n-gram; the first and the last may be the blank beside a word.
SIZE = 4
ROW_BITS = 18
HASHES = 3
#: Documents of each language that are learned from at most.
SAMPLE = 2000
#: An n-gram belongs to a language if at least this share of its documents has it.
LEAST_SHARE = 0.03
UNKNOWN = "und"
#: Letters and all non-ASCII characters.
LETTERS = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalpha()))


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram codes in order, bounds of each text's share of them); none spans two words or two texts."""
    data = np.where(LETTERS[words.data], words.data, np.uint8(32))
    size = max(0, len(data) - SIZE + 1)
    code, allowed = np.zeros(size, np.uint64), np.ones(size, bool)
    for j in range(SIZE):
        code = (code << np.uint64(8)) | data[j : j + size]
        if 0 < j < SIZE - 1:
            allowed &= data[j : j + size] != 32
    for back in range(1, SIZE):
        over = words.offsets[1:] - back
        allowed[over[(over >= 0) & (over < size)]] = False
    at = np.flatnonzero(allowed)
    return code[at], np.searchsorted(at, words.offsets)


def filter_rows(codes: np.ndarray) -> list[np.ndarray]:
    """The filter rows of each n-gram, one array per hash function."""
    hashed = mix(codes)
    return [((hashed >> np.uint64(ROW_BITS * i)) & np.uint64((1 << ROW_BITS) - 1)).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    """``masks[w]`` holds the bits of languages ``64 * w`` to ``64 * w + 63`` for all rows."""

    names: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, names: list[str], ngrams_of: list[np.ndarray]) -> LanguageFilter:
        masks = np.zeros((len(names) // 64 + 1, 1 << ROW_BITS), np.uint64)
        for i, codes in enumerate(ngrams_of):
            for rows in filter_rows(codes):
                masks[i // 64, rows] |= np.uint64(1 << (i % 64))
        return cls(names, masks)

    def false_positives(self) -> np.ndarray:
        """Per language the share of foreign n-grams that the filter takes for its own."""
        fill = [np.count_nonzero(self.masks[i // 64] & np.uint64(1 << (i % 64))) for i in range(len(self.names))]
        return (np.array(fill) / self.masks.shape[1]) ** HASHES

    def shares(self, words: Words) -> np.ndarray:
        """(texts x languages) corrected shares of each text's n-grams; 0 for a text without any."""
        codes, bounds = ngrams(words)
        number = np.maximum(np.diff(bounds), 1)
        rows, wrong = filter_rows(codes), self.false_positives()
        out = np.zeros((len(words), len(self.names)))
        for w, masks in enumerate(self.masks):
            found = masks[rows[0]]
            for other in rows[1:]:
                found &= masks[other]
            for i in range(64 * w, min(64 * w + 64, len(self.names))):
                known = np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)
                hits = np.diff(np.r_[0, known][bounds]) / number
                out[:, i] = np.clip((hits - wrong[i]) / (1 - wrong[i]), 0, 1)
        return out


def learn_languages(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """The filter of all languages in ``labels`` (doc_id, lang), from the texts of ``docs``.

    At most ``sample`` documents of each language are learned from, those with
    the smallest hashes of their ids.  What reaches the driver is bounded: each
    language keeps only n-grams that ``LEAST_SHARE`` of its documents have.
    """
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)).alias("draw")
    labels = labels.where("lang is not null").select("doc_id", "lang", draw)
    totals = labels.groupBy("lang").agg(F.count("*").alias("total"))
    first = Window.partitionBy("lang").orderBy("draw", "doc_id")
    # Of a large language only about twice the sample is ranked, so that no task sees all of it.
    drawn = labels.join(F.broadcast(totals), "lang").where(F.col("draw") * F.col("total") <= 2 * sample + 100)
    chosen = drawn.select("doc_id", "lang", F.row_number().over(first).alias("place")).where(F.col("place") <= sample)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs = batch["lang"].dictionary_encode()
        names, of = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
        found: list[list[np.ndarray]] = [[] for _ in names]
        for words in find_words(batch["text"], LETTERS, LOWER):
            codes, at = ngrams(words)
            for i in range(len(words)):
                found[of[words.first + i]].append(np.unique(codes[at[i] : at[i + 1]]))
        counts = [np.unique(np.concatenate(f), return_counts=True) for f in found]
        # One more row per language says how many documents the batch has of it.
        rows = [pa.array(np.repeat(names, [len(c) + 1 for c, _ in counts]), pa.string())]
        rows.append(pa.array(np.concatenate([np.r_[np.int64(-1), c.view(np.int64)] for c, _ in counts])))
        rows.append(pa.array(np.concatenate([np.r_[len(f), n] for f, (_, n) in zip(found, counts)]).astype(np.int64)))
        return pa.RecordBatch.from_arrays(rows, ["lang", "ngram", "docs"])

    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("lang", "text")
        .mapInArrow(map_batches(count), "lang string, ngram long, docs long")
        .groupBy("lang", "ngram")
        .agg(F.sum("docs").alias("docs"))
    )
    of_language = Window.partitionBy("lang")
    total = F.max(F.when(F.col("ngram") == -1, F.col("docs"))).over(of_language)
    kept = counts.withColumn("total", total).where(F.col("docs") >= LEAST_SHARE * F.col("total")).toPandas()
    sizes = kept[kept.ngram == -1].sort_values(["docs", "lang"], ascending=[False, True])
    by_language = {lang: rows.ngram.to_numpy().view(np.uint64) for lang, rows in kept[kept.ngram != -1].groupby("lang")}
    return LanguageFilter.build(sizes.lang.tolist(), [by_language.get(lang, np.zeros(0, np.uint64)) for lang in sizes.lang])


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    ``score`` is the share of the text's n-grams that the language has.  A null
    text and one without any letter get ``und`` and 0, as does every text if no
    language was learned.  Ties, and texts too short for an n-gram, go to the
    language with more learned documents.  Repeated rows are kept.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        best, score = [], []
        for words in find_words(batch["text"], LETTERS, LOWER):
            shares = languages.shares(words)
            best.append(shares.argmax(axis=1))
            score.append(shares.max(axis=1))
        lettered = batch["lettered"].to_numpy(zero_copy_only=False)
        names = np.array(languages.names, object)[np.concatenate(best)]
        columns = [batch["doc_id"], pa.array(np.where(lettered, names, UNKNOWN), pa.string()), pa.array(np.where(lettered, np.concatenate(score), 0.0))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not languages.names:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(map_batches(predict), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned without a fifth of their language labels."""
    docs, held_out = read_table(spark, folder, "documents"), fold(5, 0)
    languages = learn_languages(docs, docs.where(~held_out).select("doc_id", "lang"))
    return identify_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
