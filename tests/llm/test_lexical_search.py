"""Ranked search against scoring every document in plain Python; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from riffle.llm import lexical_search
from riffle.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, queries, top):
    counted = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs) if c]
    total, number = sum(n for *_, n in counted), len(counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "x1", "ÀB"]
    text = lambda n: " ".join(rng.choice(vocabulary[: rng.choice([5, 40, 303])]).replace("w1", "W1") for _ in range(n))
    docs = [(i * 3, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(2000 + i, docs[7][1]) for i in range(60)]
    docs += [(3000, None), (3001, ""), (3002, "!?"), (3003, text(40_000))]
    return docs, [(i, text(rng.choice([1, 8, 90]))) for i in range(25)]


@pytest.mark.parametrize("top, entries, characters", [(50, 1 << 24, 200_000), (7, 3000, 300)])
def test_equals_scoring_every_document(spark, corpus, monkeypatch, top, entries, characters):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", characters)
    docs, queries = corpus
    queries = queries + [queries[0], (90, None), (91, ""), (92, "nowhere")]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int").repartition(5)
    found = search_documents(rows, spark.createDataFrame(queries, "item_id long, text string"), top)
    assert sorted(map(tuple, found.collect())) == ranked(docs, [q for q in queries if q[1]], top)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    queries = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert search_documents(docs.limit(0), queries).collect() == []
    assert search_documents(docs, queries.limit(0)).collect() == []
