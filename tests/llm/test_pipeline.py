"""The pipeline and each of its stages on small tables with odd rows. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, n_chars int, label string, score string, quality_score int"
GOOD = range(100, 140)
QUESTION = "A farmer has 17 sheep and buys 5 more of them at the market how many sheep does the farmer have now"


def row(doc_id, text):
    return (doc_id, text, len(text or ""), "x", "y", 7)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, bad texts of signs, a near copy, a repeated row, a benchmark question, and texts without words."""
    good = [row(i, prose(i, 150)) for i in GOOD]
    bad = [row(i, " ".join(["$$$ ### buy"] * (i - 150))) for i in range(200, 240)]
    copy = row(300, prose(100, 150) + " end")
    asked = row(301, f"{prose(301, 60)} {QUESTION} {prose(302, 60)}")
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [*good, *bad, copy, asked, good[1], row(400, None), row(401, ""), row(None, prose(500, 80))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r in good)) for r in good[5:] + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] >= {*GOOD, 300, 301} and not kept[0] & set(range(200, 240))
    assert kept[0] - kept[1] == {300}
    assert kept[1] == kept[2]
    assert kept[2] - kept[3] == {301}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == kept[3]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
