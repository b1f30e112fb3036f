"""Passages that documents share, also with small changes.

Documents are searched twice.  First, few and long seeds, chosen by their own
words only so that copies have the same ones, lead each document to the first
one that has them: this finds whole copies and little changed passages.  What
is left of the texts is searched by short and dense seeds, by pairs of them some
way apart, and by their runs as long as a passage.  The pairs and runs lead to
documents with the whole passage where single seeds lead to others that have
only a piece of it.  Every key leads to its first document alone, which keeps
the comparisons of a passage in thousands of documents linear.

Of two documents, the runs of words they share are chained: in order in both,
with a cost for gaps, the best predecessor found in a Fenwick tree.  Chains are
then aligned word by word, over differences in both directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riffle.llm.filters import build_filter, passes, texts_of
from riffle.llm.storage import stored
from riffle.llm.textarrays import Words, find_words, map_batches, mix, windows
from riffle.sources.tables import read_table

#: 50 words of which 40 agree have four in a row that do.
SEED_WORDS = 4
MIN_WORDS = 50
MIN_AGREEMENT = 0.8
#: Words that differ in a row at most inside a passage.
MAX_GAP = 40
#: What a word of gap costs a chain: the shortest run of words reaches over the widest gap.
GAP_COST = SEED_WORDS / (2 * MAX_GAP)
#: How far the distance between two places may differ from that in the other document.
SHIFT = 4
#: Words of a long seed, and how many places in a row have one at least.
LONG_WORDS = 8
SPREAD = 24
#: Pairs of equal runs that are looked at together.
BLOCK_PAIRS = 1 << 20


def not_repeating(hashes: np.ndarray, size: int, text: np.ndarray | None = None) -> np.ndarray:
    """False for most runs of ``size`` words that are all the same word.

    One word over and over would match itself at every place; every
    ``4 * SEED_WORDS``-th place from its first one is enough.
    """
    n = max(0, len(hashes) - size + 1)
    changes = np.r_[True, hashes[1:] != hashes[:-1]]
    if changes.all():
        return np.ones(n, bool)
    if text is not None:
        changes[1:] |= text[1:] != text[:-1]
    place = np.arange(len(hashes))
    begin = np.maximum.accumulate(np.where(changes[: len(hashes)], place, 0))
    return (begin[size - 1 :][:n] > place[:n]) | ((place - begin)[:n] % (4 * SEED_WORDS) == 0)


def short_seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(places, keys) of runs of ``SEED_WORDS`` words whose smallest word hash is the first or the last.

    This holds for one of any ``SEED_WORDS - 1`` runs that follow each other.
    """
    keys, text = windows(words.hashes, SEED_WORDS), words.text_of_word()
    n = len(keys)
    least = np.minimum.reduce([words.hashes[j : j + n] for j in range(SEED_WORDS)])
    ends = (words.hashes[:n] == least) | (words.hashes[SEED_WORDS - 1 : SEED_WORDS - 1 + n] == least)
    at = np.flatnonzero(ends & (text[:n] == text[SEED_WORDS - 1 : SEED_WORDS - 1 + n]) & not_repeating(words.hashes, SEED_WORDS, text))
    return at, keys[at]


def long_seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(places, keys) of runs of ``LONG_WORDS`` words, the smallest key of every ``SPREAD`` in a row."""
    keys, text = windows(words.hashes, LONG_WORDS), words.text_of_word()
    n = len(keys)
    inside = (text[:n] == text[LONG_WORDS - 1 : LONG_WORDS - 1 + n]) & not_repeating(words.hashes, LONG_WORDS, text)
    if n < SPREAD:
        return np.flatnonzero(inside), keys[inside]
    around = np.lib.stride_tricks.sliding_window_view(np.where(inside, keys, np.iinfo(np.uint64).max), SPREAD)
    at = np.unique(np.arange(len(around)) + around.argmin(axis=1))
    at = at[inside[at]]
    return at, keys[at]


def seeds(texts: DataFrame, choose: Callable[[Words], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The seeds of ``texts`` (id, text, and maybe ``covered``: spans of words to leave out): seed, id, at (in words)."""

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        parts = []
        covered = batch["covered"].to_pylist() if "covered" in batch.schema.names else None
        for words in find_words(batch["text"]):
            at, key = choose(words)
            if covered:
                out = np.zeros(len(words.hashes), bool)
                for i, first in enumerate(words.bounds[:-1].tolist()):
                    for span in covered[words.first + i] or ():
                        out[first + span["first_word"] : first + span["last_word"]] = True
                at, key = at[~out[at]], key[~out[at]]
            text = words.text_of_word()[at] if len(at) else at
            parts.append((words.first + text, at - words.bounds[text], key))
        row, at, key = (np.concatenate(c) for c in zip(*parts))
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), batch["id"].take(pa.array(row)), pa.array(at.astype(np.int32))], ["seed", "id", "at"]
        )

    return texts.mapInArrow(map_batches(sample), "seed long, id long, at int")


def with_source(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` several documents have, with the first of these and its place: source, source_at; one shuffle."""
    same = Window.partitionBy(key)
    first = F.min(F.struct("id", "at")).over(same).alias("first")
    found = rows.select("*", first, F.max("id").over(same).alias("last")).where("first.id < last")
    return found.select(*rows.columns, F.col("first.id").alias("source"), F.col("first.at").alias("source_at"))


def linked_seeds(at: np.ndarray, seed: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, keys) of pairs of seeds up to a passage apart, and of all seeds within a passage's length.

    ``at`` is in order.  The partner of a seed is that with the smallest hash of both.
    """
    reach = max(SEED_WORDS, min_words - 2 * (SEED_WORDS - 1))
    low, high = np.searchsorted(at, at + reach // 3), np.searchsorted(at, at + reach, "right")
    sums = np.r_[np.uint64(0), np.cumsum(mix(seed), dtype=np.uint64)]
    whole = at[high - 1] - at > reach - SEED_WORDS
    starts, runs = at[whole], mix(sums[high] - sums[:-1])[whole]
    size = high - low
    own = np.repeat(np.arange(len(at)), size)
    if not len(own):
        return starts, runs
    other = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + low[own]
    some = np.flatnonzero(size)
    pairs = np.minimum.reduceat(mix(mix(seed[own]) + seed[other]), (np.cumsum(size) - size)[some])
    keys, first = np.unique(np.r_[runs, pairs], return_index=True)
    return np.r_[starts, at[some]][first], keys


def long_candidates(docs: DataFrame) -> DataFrame:
    """Pairs (id, source) of documents that share a long seed."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    return with_source(seeds(rows, long_seeds), "seed").where("id > source").select("id", "source").distinct()


def uncovered_texts(docs: DataFrame, passages: DataFrame) -> list[DataFrame]:
    """The texts of ``docs``: those without ``passages`` as they are, the others with ``covered``, their spans."""
    ids = build_filter(passages.select("doc_id"))

    def select(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(~passes(ids, batch["id"].to_numpy(zero_copy_only=False).view(np.uint64))))

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    spans = passages.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("first_word", "last_word")).alias("covered"))
    return [rows.mapInArrow(map_batches(select), "id long, text string"), texts_of(docs, passages.select("doc_id")).join(spans, "id", "left")]


def short_candidates(texts: list[DataFrame], min_words: int) -> DataFrame:
    """Pairs (id, source) of documents that share two short seeds, or two keys of linked seeds, as far apart in both."""
    plain, partly = (seeds(t, short_seeds) for t in texts)
    shared = with_source(plain.unionByName(partly), "seed").groupBy("id").agg(F.collect_list(F.struct("at", "seed", "source", "source_at")).alias("seeds"))

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, found in zip(batch["id"].to_pylist(), batch["seeds"]):
            at, seed, source, source_at = (found.values.field(c).to_numpy().astype(np.int64) for c in ("at", "seed", "source", "source_at"))
            order = np.lexsort((seed, at))
            order = order[np.r_[True, (np.diff(at[order]) != 0) | (np.diff(seed[order]) != 0)]]
            places, keys = linked_seeds(at[order], seed[order].view(np.uint64), min_words)
            # Single seeds count if two of one source are near each other on one diagonal, without a word in common.
            order = order[np.lexsort((at[order], (at - source_at)[order], source[order]))]
            at, source, shift = at[order], source[order], (at - source_at)[order]
            single = []
            for k in range(1, SEED_WORDS + 1):
                apart = abs(at[k:] - at[:-k])
                near = (source[k:] == source[:-k]) & (apart >= SEED_WORDS) & (apart < min_words) & (shift[k:] - shift[:-k] <= SHIFT)
                single.append(source[k:][near])
            single = np.unique(np.concatenate(single))
            single = single[single != doc]
            none = pa.nulls(len(single), pa.int64())
            rows.append([pa.array(np.full(len(keys), doc)), pa.nulls(len(keys), pa.int64()), pa.array(keys.view(np.int64)), pa.array(places)])
            rows.append([pa.array(np.full(len(single), doc)), pa.array(single), none, none])
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*rows)], ["id", "source", "key", "at"])

    links = stored(shared.mapInArrow(map_batches(link), "id long, source long, key long, at long"))
    further = with_source(links.where("key is not null").select("id", "key", "at"), "key").where("id > source")
    # Neighbouring diagonals fall together in one of two overlapping rows of bands.
    shift = F.col("at") - F.col("source_at")
    bands = F.array(*(F.struct(F.lit(i).alias("row"), F.floor((shift + i * SHIFT) / (2 * SHIFT)).alias("band")) for i in (0, 1)))
    twice = further.select("id", "source", F.explode(bands).alias("band")).groupBy("id", "source", "band").count().where("count > 1")
    return links.where("key is null").select("id", "source").union(twice.select("id", "source")).distinct()


class FenwickMaximum:
    """The largest (value, item) at positions up to a bound, while values are added."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def add(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self.best):
            self.best[position] = max(self.best[position], entry)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        found, position = (-np.inf, -1), position + 1
        while position:
            found = max(found, self.best[position])
            position &= position - 1
        return found


def chains(segments: np.ndarray) -> list[list[int]]:
    """Segments (place in x, place in y, words) in chains that are in order in both, that with most words first.

    A segment's score is its length and what is left of the best score before
    it after the cost of the gap.  No more is passed on than the widest allowed
    gap costs, so a long chain far away does not hide a near one.
    """
    x, y, n = (c.tolist() for c in segments.T)
    ends = np.unique(segments[:, 1] + segments[:, 2])
    place = np.searchsorted(ends, segments[:, 1] + segments[:, 2]).tolist()
    bound = (np.searchsorted(ends, segments[:, 1], "right") - 1).tolist()
    tree, score, before, words = FenwickMaximum(len(ends)), [0.0] * len(x), [-1] * len(x), list(n)
    ended, k = np.argsort(segments[:, 0] + segments[:, 2], kind="stable").tolist(), 0
    for i in np.argsort(segments[:, 0], kind="stable").tolist():
        while x[ended[k]] + n[ended[k]] <= x[i]:
            e = ended[k]
            tree.add(place[e], (min(score[e], 2 * MAX_GAP * GAP_COST) + GAP_COST * (x[e] + n[e] + y[e] + n[e]), e))
            k += 1
        value, previous = tree.up_to(bound[i])
        left = value - GAP_COST * (x[i] + y[i])
        score[i] = n[i] + max(left, 0.0)
        if left > 0:
            before[i], words[i] = previous, n[i] + words[previous]
    out, used = [], [False] * len(x)
    for i in np.argsort(-np.array(words), kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


class Differences:
    """The places where two texts differ, found a stretch at a time and kept while one diagonal is followed."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x, self.y, self.shift, self.end, self.places = x, y, None, 0, []

    def common_run(self, i: int, j: int) -> int:
        """How many words agree from place i of x and j of y on; i never goes back."""
        at, shift, step = i, i - j, 128
        while True:
            if shift != self.shift or at >= self.end:
                u, v = self.x[at : at + step], self.y[at - shift : at - shift + step]
                n = min(len(u), len(v))
                if not n:
                    return at - i
                self.shift, self.end = shift, at + n
                self.places = (np.flatnonzero(u[:n] != v[:n])[::-1] + at).tolist()
            while self.places and self.places[-1] < at:
                self.places.pop()
            if self.places:
                return self.places[-1] - i
            at, step = self.end, 4 * step


def next_agreement(x: np.ndarray, y: np.ndarray) -> tuple[int, int] | None:
    """The nearest places, at most ``MAX_GAP`` words on, from which three words agree again."""
    if min(len(x), len(y)) < 3:
        return None
    # The usual difference is one other word.
    u, v = x[:4].tolist(), y[:4].tolist()
    if len(u) == len(v) == 4 and u[1:] == v[1:] and u[:3] != v[1:] and u[1:] != v[:3]:
        return 1, 1
    for reach in (6, MAX_GAP):
        same = x[: reach + 3, None] == y[None, : reach + 3]
        i, j = np.nonzero(same[:-2, :-2] & same[1:-1, 1:-1] & same[2:, 2:])
        if len(i):
            best = np.lexsort((abs(i - j), i + j))[0]
            if i[best] + j[best] <= reach or reach == MAX_GAP:
                return int(i[best]), int(j[best])
    return None


def align(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs (place in x, place in y, words) from the start of both, over differences.

    It ends where ``MAX_GAP`` more words differ than agree since the best end.
    """
    i = j = score = best = 0
    runs, differences = [], Differences(x, y)
    while True:
        if n := differences.common_run(i, j):
            runs.append((i, j, n))
        i, j, score = i + n, j + n, score + n
        best = max(best, score)
        onward = next_agreement(x[i:], y[j:])
        # Single words between differences agree too, also the last ones.
        ahead = min(onward) if onward else SEED_WORDS
        u, v = x[i : i + ahead], y[j : j + ahead]
        single = np.flatnonzero(u[: len(v)] == v[: len(u)]).tolist() if ahead > 1 else []
        runs += [(i + k, j + k, 1) for k in single]
        if onward is None:
            return runs
        score += 2 * len(single) - max(onward)
        if score < best - MAX_GAP:
            return runs
        i, j = i + onward[0], j + onward[1]


def good_parts(runs: np.ndarray, min_words: int, min_agreement: float) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest parts (start and end in x, in y, agreement) of an alignment that agree well enough."""

    def gains(share: float) -> tuple[np.ndarray, np.ndarray]:
        """Agreeing words less ``share`` of all, up to the start and to the end of each run."""
        places = share * (runs[:, 0] + runs[:, 1])
        return 2 * (same - runs[:, 2]) - places, 2 * same - places - 2 * share * runs[:, 2]

    same = np.cumsum(runs[:, 2])
    if not len(runs) or runs[-1, 0] + runs[-1, 2] - runs[0, 0] < min_words:
        return
    start, end = gains(min_agreement)
    first = np.searchsorted(-np.minimum.accumulate(start), -end - 1e-6)
    last = int(np.argmax(runs[:, 0] + runs[:, 2] - runs[first, 0]))
    lo, hi = int(first[last]), last + 1
    # Ends of which less than half agrees do not belong to it.
    start, end = (g[lo:hi] for g in gains(0.5))
    gain = end - np.minimum.accumulate(start)
    q = len(gain) - 1 - int(np.argmax(gain[::-1]))
    p = int(np.argmin(start[: q + 1]))
    (x0, y0, _), (x1, y1, n) = runs[lo + p].tolist(), runs[lo + q].tolist()
    x1, y1 = x1 + n, y1 + n
    if min(x1 - x0, y1 - y0) >= min_words:
        yield x0, x1, y0, y1, 2 * int(runs[lo + p : lo + q + 1, 2].sum()) / (x1 - x0 + y1 - y0)
    if runs[last, 0] + runs[last, 2] - runs[lo, 0] >= min_words:
        yield from good_parts(runs[: lo + p], min_words, min_agreement)
        yield from good_parts(runs[lo + q + 1 :], min_words, min_agreement)


def common_passages(x: np.ndarray, y: np.ndarray, min_words: int, min_agreement: float) -> set[tuple[int, int, int, int, float]]:
    """Passages (start and end in x, in y, agreement) of x, given as word hashes, that y has as well.

    A place of x is given once, however often y repeats it.
    """
    if np.array_equal(x, y):
        return {(0, len(x), 0, len(y), 1.0)} if len(x) >= min_words else set()
    wanted, keys = windows(x, SEED_WORDS), windows(y, SEED_WORDS)
    # Most places of y have nothing of x; a small table of key endings finds them without sorting.
    endings = np.zeros(1 << 14, bool)
    endings[wanted & np.uint64(len(endings) - 1)] = True
    order = np.flatnonzero(not_repeating(y, SEED_WORDS) & endings[keys & np.uint64(len(endings) - 1)])
    order = order[np.argsort(keys[order])]
    keys = keys[order]
    low = np.searchsorted(keys, wanted)
    usable = not_repeating(x, SEED_WORDS)
    count = (np.searchsorted(keys, wanted, "right") - low) * usable
    # With so few differences, not all words that agree can be in runs shorter than a seed.
    least = min_words * (min_agreement - (SEED_WORDS - 1) * (1 - min_agreement)) - 1e-6
    todo, covered, seen, found = np.flatnonzero(count), np.zeros(len(x), bool), set(), set()
    while len(todo):
        total = np.cumsum(count[todo])
        now = todo[: max(1, int(np.searchsorted(total, BLOCK_PAIRS, "right")))]
        a, before = np.repeat(now, count[now]), np.repeat(total[: len(now)] - count[now], count[now])
        b = order[low[a] + np.arange(len(a)) - before]
        by_diagonal = np.lexsort((a, b - a))
        a, b = a[by_diagonal], b[by_diagonal]
        first = np.flatnonzero(np.r_[True, (np.diff(b - a) != 0) | (np.diff(a) != 1)])
        segments = np.stack([a[first], b[first], np.diff(np.r_[first, len(a)]) + SEED_WORDS - 1], axis=1)
        # A segment that ends where one word begins to repeat may be much longer than it looks.
        onward = np.minimum(segments[:, 0] + segments[:, 2] - SEED_WORDS + 1, len(usable) - 1)
        size = segments[:, 2] + np.where(usable[onward], 0, min_words)
        for k in (k for chain in chains(segments) if size[chain].sum() >= least for k in chain):
            i, j, n = segments[k].tolist()
            last = i + n - 1
            if (i, j) in seen or covered[i] and covered[last]:
                continue
            back = [(i - u - n, j - v - n, n) for u, v, n in align(x[:i][::-1], y[:j][::-1])]
            runs = back[::-1] + [(i + u, j + v, n) for u, v, n in align(x[i:], y[j:])]
            seen.update((u, v) for u, v, _ in runs)
            for part in good_parts(np.array(runs), min_words, min_agreement):
                found.add(part)
                covered[part[0] : part[1]] = True
        todo = todo[len(now) :]
        todo = todo[~(covered[todo] & covered[todo + SEED_WORDS - 1])]
    return found


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document, by doc_id, has as well.

    Returns doc_id, first_word, last_word, source_id, source_first_word,
    source_last_word (words from 0, ends excluded) and agreement, the share of
    words that agree.  Passages have at least ``min_words`` words on both sides.
    Null and empty texts, rows without a doc_id and repeats within one document
    give none; rows that repeat a doc_id are one document.
    """
    pairs = stored(long_candidates(docs))
    copied = stored(compare_documents(docs, pairs, min_words, min_agreement))
    rest = stored(short_candidates(uncovered_texts(docs, copied), min_words).join(pairs, ["id", "source"], "left_anti"))
    return copied.unionByName(compare_documents(docs, rest, min_words, min_agreement)).distinct()


def compare_documents(docs: DataFrame, pairs: DataFrame, min_words: int, min_agreement: float) -> DataFrame:
    """The passages of each document ``id`` that its ``source`` has as well."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows = []
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            x, y = ([w.hashes[i:j] for w in find_words(part[c]) for i, j in zip(w.bounds[:-1], w.bounds[1:])] for c in ("text", "source_text"))
            for u, v, doc, source in zip(x, y, part["id"].to_pylist(), part["source"].to_pylist()):
                rows += [(doc, x0, x1, source, y0, y1, agreement) for x0, x1, y0, y1, agreement in common_passages(u, v, min_words, min_agreement)]
        kinds = [pa.int64()] * 6 + [pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], NAMES) if rows else None

    texts = texts_of(docs, pairs.select(F.explode(F.array("id", "source"))))
    return (
        pairs.join(texts, "id")
        .join(texts.withColumnsRenamed({"id": "source", "text": "source_text"}), "source")
        .mapInArrow(map_batches(compare), ", ".join(f"{n} {'double' if n == 'agreement' else 'long'}" for n in NAMES))
    )


NAMES = ["doc_id", "first_word", "last_word", "source_id", "source_first_word", "source_last_word", "agreement"]


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the words of ``passages`` (doc_id, first_word, last_word) cut from their texts.

    Other columns stay as they are; documents of which no word is left go.
    """
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("first_word", "last_word")).alias("cut_spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch["text"].to_pylist(), []
            place = batch.schema.get_field_index("text")
            for i, spans in enumerate(batch["cut_spans"].to_pylist()):
                if spans:
                    words = next(find_words(pa.array([texts[i]])))
                    raw, at, rest = texts[i].encode(), 0, []
                    for span in sorted(spans, key=lambda s: s["first_word"]):
                        lo, hi = int(words.start[span["first_word"]]), int(words.end[span["last_word"] - 1])
                        rest.append(raw[at : max(at, lo)])
                        at = max(at, hi)
                    texts[i] = b"".join([*rest, raw[at:]]).decode().strip()
                keep.append(not spans or bool(texts[i]))
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns(["cut_spans"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(cut, docs.schema)


def documents_with_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one."""
    return shared_passages(read_table(spark, folder, "documents"))
