"""Near-duplicate documents by an inverted join over MinHash signatures.

Each distinct shingle set gets a signature of minima and is posted under the
(coordinate, minimum) pairs of its first ``POSTED`` coordinates.  Two sets that
agree in at least ``MIN_POSTED`` of these must meet in a list outside the
``MIN_POSTED - 1`` longest lists of each, so those longest lists are skipped.
Sets that meet have their collisions counted over the whole signature, and
those with enough are compared on their full shingle sets.  A parity sketch of
each set first rules out pairs with too many shingles that only one side has;
it never rules out a similar pair.

No list is paired with itself.  Every member is first compared with its
list's smallest id only, then with a few random members; the sets that are
still in different components after that are all paired with each other.  A
group of thousands of copies therefore costs a few comparisons a member, and no
link between components is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm.components import connected_components
from riffle.llm.textarrays import find_words, map_batches, mix, shingle_sets
from riffle.llm.filters import texts_of
from riffle.llm.storage import stored
from riffle.sources.tables import read_table

COORDINATES = 768
POSTED = 32
#: Of pairs of sets with similarity 0.8, about 1 in 10,000 agrees in fewer of the posted coordinates.
MIN_POSTED = 16
#: Signatures keep one bit per coordinate, so sets of similarity s differ in (1 - s) / 2 of the bits.
#: Pairs may differ in this many standard deviations more; about 3 in a million do.
DEVIATIONS = 4.5
#: Bits of a parity sketch.
PARITIES = 512
#: Rounds in which members meet random members of their lists, and how many of them.
ROUNDS = 1
HEADS = 4
ROWS_AT_ONCE = 256


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set_key (equal for equal sets), postings, signature and parities.

    A posting stands for a coordinate and its minimum, a signature is one bit of
    each minimum.  Each bit of ``parities`` tells whether an odd number of
    shingles hash to it, so two sets differ in at least as many shingles as
    their parities differ in bits.  A text without words has a null set_key and empty arrays.
    """
    multipliers = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    tags = mix(multipliers)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, least, odd = [], [], [], []
        for words in find_words(batch["text"]):
            for values in shingle_sets(words, shingle_words):
                sizes.append(len(values))
                if len(values):
                    keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    # In slices, so that a long text takes no more memory than a short one.
                    slices = [(values[None, i : i + 512] * multipliers[:, None]).min(axis=1) for i in range(0, len(values), 512)]
                    least.append(np.minimum.reduce(slices))
                    odd.append(np.bincount((values % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1)
                else:
                    keys.append(None)
        filled = np.array([k is not None for k in keys])
        values = mix(np.array(least, np.uint64).reshape(-1, COORDINATES) ^ tags)

        def lists(rows: np.ndarray) -> pa.Array:
            at = np.r_[0, np.cumsum(filled * rows.shape[1])].astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(at), pa.array(rows.ravel()))

        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                lists(values[:, :POSTED].view(np.int64)),
                lists(np.packbits((values & np.uint64(1)).astype(bool), axis=1).view(np.int64)),
                lists(np.packbits(np.array(odd, bool).reshape(-1, PARITIES), axis=1).view(np.int64)),
            ],
            ["doc_id", "n_shingles", "set_key", "postings", "signature", "parities"],
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_batches(sign),
        "doc_id long, n_shingles long, set_key binary, postings array<long>, signature array<long>, parities array<long>",
    )


def confirm_links(pairs: DataFrame, docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep: list[bool] = []
        for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(lo, ROWS_AT_ONCE)
            left, right = (
                [s for words in find_words(part[name]) for s in shingle_sets(words, shingle_words)]
                for name in ("text_a", "text_b")
            )
            for x, y in zip(left, right):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(bool(both) and 100 * both >= percent * (len(x) + len(y) - both))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b"))))
    return (
        pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
        .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(map_batches(check), "a long, b long")
    )


def lists_apart(posted: DataFrame, found: DataFrame) -> DataFrame:
    """The posting lists whose members are still in several components: posting, id, component."""
    grouped = posted.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "posting", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = grouped.groupBy("posting").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return stored(grouped.join(mixed.select("posting"), "posting"))


def pairs_with_random_heads(apart: DataFrame, seed: int) -> DataFrame:
    """Each member with a few members, drawn per list, that are not yet in its component."""
    draws = [F.min(F.struct(F.xxhash64("id", F.lit(HEADS * seed + k)), "id", "component")) for k in range(HEADS)]
    heads = apart.groupBy("posting").agg(F.array(*draws).alias("heads"))
    return (
        apart.join(heads, "posting")
        .select("id", "component", F.explode("heads").alias("head"))
        .where("component != head.component")
        .select(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b"))
        .distinct()
    )


def differing_bits(name: str, words: int) -> Column:
    """In how many bits the arrays ``name`` of the sides a and b differ."""
    counts = [F.bit_count(F.col(f"{name}_a")[i].bitwiseXOR(F.col(f"{name}_b")[i])) for i in range(words)]
    return sum(counts[1:], counts[0])


def enough_collisions(similarity: float) -> Column:
    """Whether sizes, parities and signatures of the sides a and b allow for the similarity."""
    percent = round(100 * similarity)
    expected = (1 - similarity) / 2
    most = COORDINATES * expected + DEVIATIONS * (COORDINATES * expected * (1 - expected)) ** 0.5
    return (
        (F.least("size_a", "size_b") >= (similarity - 1e-9) * F.greatest("size_a", "size_b"))
        & ((100 + percent) * differing_bits("parities", PARITIES // 64) <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
        & (differing_bits("signature", COORDINATES // 64) <= int(most))
    )


def on_side(table: DataFrame, side: str) -> DataFrame:
    return table.select(*(F.col(c).alias(f"{c}_{side}") for c in table.columns))


def pairs_across_components(apart: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The promising pairs of members of one list in different components, each from one list only."""
    own = apart.groupBy("id").agg(F.sort_array(F.collect_set("posting")).alias("lists"))
    members = apart.join(own.join(classes.select("id", "size", "signature", "parities"), "id"), "id")
    promising = (
        F.expr("posting_a = posting_b and component_a < component_b")
        & enough_collisions(similarity)
        & (F.element_at(F.array_intersect("lists_a", "lists_b"), 1) == F.col("posting_a"))
    )
    return (
        on_side(members, "a")
        .join(on_side(members, "b"), promising)
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked when ``intersection >= similarity * union`` of their
    sets of ``shingle_words``-word shingles (words are runs of anything but
    ASCII blanks, A-Z folded to a-z).  component_id is the smallest doc_id
    reachable over links, kept marks the document that bears it.  Documents
    without words (null, empty or blank text) are linked with nothing.  Rows
    that repeat a doc_id are one document; a row without a doc_id is linked
    with nothing, has a null component_id and is kept.
    """
    sets = stored(signatures(docs, shingle_words))
    linkable = sets.where("set_key is not null and doc_id is not null")
    classes = stored(
        linkable.groupBy("set_key")
        .agg(
            F.min("doc_id").alias("id"),
            F.min("n_shingles").alias("size"),
            F.min_by(F.struct("postings", "signature", "parities"), "doc_id").alias("own"),
        )
        .select("set_key", "id", "size", "own.*")
    )
    postings = classes.select("id", F.explode("postings").alias("posting"))
    lists = postings.groupBy("posting").agg(F.count("*").alias("length"), F.min("id").alias("head")).where("length > 1")
    longest_first = Window.partitionBy("id").orderBy(F.desc("length"), "posting")
    posted = stored(
        postings.join(lists, "posting")
        .withColumn("rank", F.row_number().over(longest_first))
        .where(F.col("rank") >= MIN_POSTED)
        .select("id", "posting", "head")
    )

    def similar(pairs: DataFrame) -> DataFrame:
        """Count collisions over whole signatures, then compare full sets."""
        for side in "ab":
            own = on_side(classes.select("id", "size", "signature", "parities"), side).withColumnRenamed(f"id_{side}", side)
            pairs = pairs.join(own, side)
        return confirm_links(pairs.where(enough_collisions(similarity)).select("a", "b"), docs, shingle_words, similarity)

    same_id = linkable.join(classes.select("set_key", "id"), "set_key").where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    links = stored(similar(posted.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()))
    for seed in range(ROUNDS):
        apart = lists_apart(posted, connected_components(links))
        links = stored(links.union(similar(pairs_with_random_heads(apart, seed))))
    apart = lists_apart(posted, connected_components(links))
    across = pairs_across_components(apart, classes, similarity)
    links = links.union(confirm_links(across, docs, shingle_words, similarity))
    groups = connected_components(links.union(same_id))
    return (
        sets.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
