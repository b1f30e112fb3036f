"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and the folder of
the other tables.  All but the last return documents with their own columns,
whatever further columns there are.  Null and empty texts, repeated rows and
empty tables are allowed: texts without words are judged like any other by the
classifier, and no later stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.decontamination import find_benchmark
from riffle.llm.near_duplicates import near_duplicate_groups
from riffle.llm.packing import pack_documents
from riffle.llm.quality_classifier import score_quality
from riffle.llm.shared_passages import shared_passages, without_passages
from riffle.llm.storage import stored
from riffle.llm.tokens import tokenizer_path
from riffle.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier gives a score of at least 0.7."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    column = "quality_score"
    while column in docs.columns:
        column += "_"
    return score_quality(docs, labels, column=column).where(F.col(column) >= 0.7).drop(column)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; n_chars follows the text."""
    rest = without_passages(docs, shared_passages(docs))
    if "n_chars" not in docs.columns:
        return rest
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = find_benchmark(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in training sequences of 2048 token ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
