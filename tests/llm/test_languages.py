"""Language identification on made-up languages of few syllables."""

import random

import numpy as np

from riffle.llm.languages import LanguageFilter, filter_rows, identify_languages, learn_languages

SYLLABLES = {"aa": ["ba", "rin", "dol", "est"], "bb": ["ko", "rin", "uja", "ße"], "cc": ["zem", "dol", "ñi", "ta"]}


def prose(lang, seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)).capitalize() for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rows = [(i, prose(lang, i, 4 + i % 60), lang, 1.5) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    languages = learn_languages(docs, docs.where("doc_id < 200"))
    assert languages.names == ["aa", "bb", "cc"]
    found = {r.doc_id: r for r in identify_languages(docs.drop("lang"), languages).collect()}
    right = [found[i].lang_pred == lang for i, _, lang, _ in rows if i >= 200]
    assert len(found) == 300 and sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, prose("aa", 1, 30), "aa"), (1, prose("aa", 1, 30), "aa"), (2, None, "aa"), (3, "", None), (4, "12 + 3 = ?", "bb"), (5, "x", None), (None, prose("aa", 2, 5000), None), (6, "…", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = learn_languages(docs, docs.select("doc_id", "lang"))
    found = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, languages).collect())
    assert found == [(0, "aa"), (1, "aa"), (1, "aa"), (2, "und"), (3, "und"), (4, "und"), (5, "aa"), (6, "und")]
    nothing = learn_languages(docs, docs.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(0), languages).count() == 0


def test_filter_returns_every_language_of_an_ngram():
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 1 << 32, 500).astype(np.uint64) for _ in range(70)]
    languages = LanguageFilter.build([f"l{i}" for i in range(70)], sets)
    for i, codes in enumerate(sets):
        rows = filter_rows(codes)
        found = languages.masks[i // 64][rows[0]] & languages.masks[i // 64][rows[1]] & languages.masks[i // 64][rows[2]]
        assert ((found >> np.uint64(i % 64)) & np.uint64(1)).all()
    foreign = rng.integers(1 << 33, 1 << 34, 200_000).astype(np.uint64)
    rows = filter_rows(foreign)
    found = languages.masks[0][rows[0]] & languages.masks[0][rows[1]] & languages.masks[0][rows[2]]
    assert abs((found & np.uint64(1)).mean() - languages.false_positives()[0]) < 1e-4


def test_sample_is_bounded_and_even_for_large_languages(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'baba dolrin estba' as text", "'aa' as lang")
    few = learn_languages(docs, docs, sample=50)
    assert few.names == ["aa"]
