"""Ranked lexical search of all documents for a set of query texts, with exact results.

Documents are read once: what remains of each is its length and how often it
has each query term.  Inside a task, a block of documents holds for every term
a bit per document.  For one query these bits form each document's mask of
matched terms; documents with equal masks are a group, whose best possible
score follows from the mask alone.  Groups are evaluated by descending best
score until no other group can reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riffle.llm.storage import stored
from riffle.llm.textarrays import ALPHANUMERIC, LOWER, find_words, map_batches
from riffle.sources.tables import read_table

TOP = 50
#: Characters of query text that one pass over the documents serves; this bounds what the driver and each task hold of the queries.
QUERY_CHARACTERS = 200_000
#: Entries (query terms x documents) of a block.
BLOCK_ENTRIES = 1 << 24
#: Groups of the results, so that no query's candidates meet in one task at once.
PARTS = 64


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """(id, distinct terms) of the different query rows, about ``QUERY_CHARACTERS`` at a time."""
    block, size = [], 0
    for item, text in queries.where("text is not null").distinct().toLocalIterator():
        block.append((item, np.unique(next(find_words(pa.array([text]), ALPHANUMERIC, LOWER)).hashes)))
        size += len(text)
        if size >= QUERY_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document with any term: doc_id, its length in terms, and positions in ``terms`` with their counts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, places, counts = [], [], []
        for words in find_words(batch["text"], ALPHANUMERIC, LOWER):
            at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            text = words.text_of_word()
            known = terms[at] == words.hashes
            pair, n = np.unique(text[known] * len(terms) + at[known], return_counts=True)
            bounds = np.searchsorted(pair, np.arange(len(words) + 1) * len(terms))
            lengths.append(np.diff(words.bounds))
            place, n = (pair % len(terms)).astype(np.int32), n.astype(np.int32)
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                places.append(place[lo:hi].tobytes())
                counts.append(n[lo:hi].tobytes())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.concatenate(lengths).astype(np.int64)), pa.array(places, pa.binary()), pa.array(counts, pa.binary())],
            ["doc_id", "length", "places", "counts"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(map_batches(count), "doc_id long, length long, places binary, counts binary").where("length > 0")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` query terms occurs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["places"].to_pylist()), np.int32), minlength=size)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(total[place])], ["place", "docs"])

    out = np.zeros(size, np.int64)
    for place, docs in counted.select("places").mapInArrow(add, "place int, docs long").groupBy("place").agg(F.sum("docs")).collect():
        out[place] = docs
    return out


@dataclass
class Best:
    """The highest scores of one query so far, ties by ascending id; ``least`` is the score to reach."""

    top: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    least: int = 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        first = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.top:
            self.least = max(1, int(self.scores[-1]))


def search_block(parts: np.ndarray, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add a block's documents to one query's best.

    ``parts`` (all terms x documents) is what each occurrence adds to a score
    before its weight, 0 where the term is absent.
    """
    present = np.packbits(parts[terms] > 0, axis=0)
    some = np.flatnonzero(present.any(axis=0))
    if not len(some):
        return
    masks = np.ascontiguousarray(present[:, some].T)
    _, example, group = np.unique(masks.view(np.dtype((np.void, masks.shape[1]))).ravel(), return_index=True, return_inverse=True)
    matched = np.unpackbits(masks[example], axis=1, count=len(terms))
    highest = matched @ (weights * parts[terms].max(axis=1))
    by_group = np.argsort(group, kind="stable")
    start = np.searchsorted(group[by_group], np.arange(len(example) + 1))
    order, at, step = np.argsort(-highest, kind="stable"), 0, best.top
    while at < len(order) and highest[order[at]] >= best.least:
        chosen = order[at : at + step]
        members = some[np.concatenate([by_group[start[g] : start[g + 1]] for g in chosen])]
        scores = weights @ parts[np.ix_(terms, members)]
        reached = scores >= best.least
        best.add(scores[reached], ids[members[reached]])
        at, step = at + step, 2 * step


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of ``docs`` (doc_id, text) for each query (item_id, text).

    A text's terms are its maximal runs of ASCII letters, digits and non-ASCII
    characters, A-Z lower-cased.  With N documents that have terms, L terms in
    them all and df documents with a term, the term's weight is
    ``floor(1000 ln((2N + 2) / (2df + 1)))``.  A document of n terms gets, for
    each different query term that it has tf times, the weight times
    ``1000000000 tf div (1000 tf + 20 m)``, where m is ``50 + 50nN div L``.

    Returns item_id, rank from 1, doc_id and score; equal scores are ranked by
    ascending doc_id, and only scores above 0 count.  Texts that are null or
    without terms find nothing and are not found.  Each document row counts by
    itself; equal query rows are answered once.
    """
    found = None
    queries = queries.select("item_id", "text")
    for block in query_blocks(queries):
        one = search_once(docs, block, top, queries.schema["item_id"].dataType.simpleString())
        found = one if found is None else found.unionByName(one)
    if found is None:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def search_once(docs: DataFrame, queries: list[tuple[object, np.ndarray]], top: int, id_type: str) -> DataFrame:
    """``search_documents`` for the queries of one block."""
    terms = np.unique(np.concatenate([t for _, t in queries]))
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    counted = stored(count_terms(docs, terms))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    df = document_frequencies(counted, len(terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    places = [np.searchsorted(terms, t) for _, t in queries]
    block_docs = max(1, BLOCK_ENTRIES // len(terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for batch in batches:
            for lo in range(0, batch.num_rows, block_docs):
                rows = batch.slice(lo, block_docs)
                ids, length = rows["doc_id"].to_numpy(zero_copy_only=False), rows["length"].to_numpy()
                found = rows["places"].to_pylist()
                term = np.frombuffer(b"".join(found), np.int32)
                tf = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32).astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), [len(f) // 4 for f in found])
                m = 50 + 50 * length * n_docs // n_terms
                parts = np.zeros((len(terms), len(ids)), np.int64)
                parts[term, doc] = 1_000_000_000 * tf // (1000 * tf + 20 * m[doc])
                for place, one in zip(places, best):
                    if len(place):
                        search_block(parts, ids, place, weights[place], one)
        for i, one in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(one.ids), i, np.int32)), pa.array(one.ids), pa.array(one.scores)], ["query", "doc_id", "score"])

    found = counted.mapInArrow(search, "query int, doc_id long, score long").withColumn("part", F.spark_partition_id() % PARTS)
    order = F.col("score").desc(), F.col("doc_id")
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {id_type}")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The best 50 of all documents for each benchmark question."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
