"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule compares one share of a text (symbols, repeated lines, repeated
words, capitals, exclamation marks) with a cutoff of its own per stratum of
text length.  Documents labelled as good are the holdout: a cutoff may be used
only while an exact binomial test rejects "more than ``false_rejection`` of good
documents would fail".  The bound and the error probability are split evenly
over all rules and strata, so the guarantee holds for all of them at once.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.storage import stored
from riffle.llm.textarrays import NOT_BLANK, SAME, find_words, map_batches, windows
from riffle.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
EXCLAMATIONS = np.arange(256) == ord("!")
WINDOW = 8
#: Rule name and the share it looks at; shares are compared in steps of 1 / STEPS.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / n_words",
}
STEPS = 100
#: Strata by number of words: below the first, below the second, and so on.
LENGTHS = (100, 400, 1500)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]


def repeated_words(rolled: np.ndarray) -> int:
    """Words inside windows that occur twice or more, given the hashes of one text's windows."""
    values = np.sort(rolled)
    twice = values[1:][values[1:] == values[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(rolled, twice))
    return int(np.minimum(np.diff(at), WINDOW).sum()) + WINDOW


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the counts in ``COUNTS``, all 0 for a text without words or a null."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[list[np.ndarray]] = []
        for words in find_words(batch["text"], NOT_BLANK, SAME):
            data, at, bounds = words.data, words.offsets, words.bounds
            first_bytes = (data & 0xC0) != 0x80
            per_text = [
                np.diff(np.r_[0, np.cumsum(mask)][at]) for mask in (first_bytes & NOT_BLANK[data], SYMBOLS[data], CAPITALS[data], EXCLAMATIONS[data])
            ]
            rolled = windows(words.hashes, WINDOW)
            repeats = [
                repeated_words(rolled[lo : hi - WINDOW + 1]) if hi - lo > WINDOW else 0
                for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())
            ]
            raw = data.tobytes()
            lines = [[x for x in raw[lo:hi].split(b"\n") if x.strip()] for lo, hi in zip(at[:-1].tolist(), at[1:].tolist())]
            n_lines = np.array([len(x) for x in lines])
            distinct = np.array([len(set(x)) for x in lines])
            columns.append([np.diff(bounds), *per_text[:2], n_lines - distinct, np.array(repeats), n_lines, *per_text[2:]])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns))], ["doc_id", *COUNTS]
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_batches(count), ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    )


def log_binomial_tail(k: int, n: int, p: float) -> float:
    """log P(X <= k) for X ~ Binomial(n, p)."""
    if k >= n:
        return 0.0
    terms = np.array([0.0]) if k == 0 else np.r_[0.0, np.cumsum(np.log(np.arange(n, n - k, -1) / np.arange(1, k + 1)))]
    terms = terms + np.arange(k + 1) * math.log(p) + (n - np.arange(k + 1)) * math.log1p(-p)
    return float(np.logaddexp.reduce(terms))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, error: float) -> int | None:
    """The certified cutoff that best parts good from bad documents, or None.

    ``good`` and ``bad`` count documents by step of the share.  Cutoffs are
    tested from the highest down, each at level ``error``, until one fails:
    testing in a fixed order needs no correction of its own.  Among those that
    hold, a rejected share of good documents weighs ten times one of bad ones.
    """
    total, best, choice, counts = int(good.sum()), 0.0, None, {}
    for cutoff in range(len(good) - 1, 0, -1):
        rejected = int(good[cutoff:].sum())
        if rejected not in counts:
            counts[rejected] = total > 0 and log_binomial_tail(rejected, total, limit) <= math.log(error)
        if not counts[rejected]:
            break
        gain = bad[cutoff:].sum() / max(1, bad.sum()) - 10 * rejected / total
        if gain > best + 1e-12:
            best, choice = gain, cutoff
    return choice


def stratum() -> Column:
    return reduce(lambda a, b: a + b, [(F.col("n_words") >= n).cast("int") for n in LENGTHS])


def rule_step(name: str) -> Column:
    return F.least(F.lit(STEPS), F.coalesce(F.floor(STEPS * F.expr(f"try_divide({RULES[name].replace(' / ', ', ')})")), F.lit(0))).cast("int")


def fit_cutoffs(
    statistics: DataFrame, labels: DataFrame, false_rejection: float = 0.05, error: float = 0.05
) -> dict[tuple[int, str], int]:
    """Cutoffs by (stratum, rule), from all labelled documents (doc_id, quality 0 or 1)."""
    steps = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), rule_step(r).alias("step")) for r in RULES)))
    # One row per stratum, rule and step at most.
    rows = (
        statistics.join(labels.select("doc_id", "quality"), "doc_id")
        .select(stratum().alias("stratum"), "quality", steps.alias("s"))
        .groupBy("stratum", "s.rule", "s.step")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
        .collect()
    )
    cells: dict[tuple[int, str], np.ndarray] = {}
    for r in rows:
        cells.setdefault((r.stratum, r.rule), np.zeros((2, STEPS + 1), np.int64))[:, r.step] = r.good, r.bad
    tests = len(RULES) * (len(LENGTHS) + 1)
    chosen = {k: choose_cutoff(*v, false_rejection / len(RULES), error / tests) for k, v in cells.items()}
    return {k: v for k, v in chosen.items() if v is not None}


def apply_rules(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Statistics, base_failed and kept for every row of ``docs``.

    base_failed marks texts of under 20 words (so also null and empty ones) and
    those with over 30 % repeated words.  kept is false for these and for texts
    at or above a cutoff of their stratum.  Too few labels for the guarantee
    give no cutoffs.
    """
    statistics = stored(text_statistics(docs))
    passed = statistics.where("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words")
    cutoffs = fit_cutoffs(passed, labels, false_rejection, error)
    rejected = reduce(
        lambda a, b: a | b, [(stratum() == s) & (rule_step(r) >= c) for (s, r), c in cutoffs.items()], F.lit(False)
    )
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return statistics.select("doc_id", *COUNTS[:5], base.alias("base_failed"), (~base & ~rejected).alias("kept"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under rules certified on the labelled ones."""
    return apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
