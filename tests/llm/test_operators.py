"""Each operator on small rows that the test builds, odd ones included, against plain Python.

All texts here are made up for the tests.
"""

import io
import random
import re
import struct
import zipfile
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riffle.llm import (
    decontamination,
    filters,
    licences,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    shared_passages,
    token_files,
    tokens,
    toxicity,
    web_archives,
)
from riffle.llm.components import connected_components
from riffle.llm.storage import new_folder

WORDS = [a + b + c for a in ("ba", "ko", "ti", "su") for b in ("ren", "lom", "dax", "vi") for c in ("", "s", "ed", "ing")]
SCHEMA = "doc_id long, text string, score string, id int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def documents(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(1, 30_000)
    rows = [(1, prose(2, 120)), (2, None), (3, ""), (4, " \n\t "), (5, "one"), (6, long), (7, prose(2, 120)), (7, prose(2, 120)), (None, "no id at all")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def shingles(text, size=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = prose(group, rng.choice([3, 12, 60, 200])).split()
        for _ in range(rng.choice([1, 2, 9])):
            copy = [w if rng.random() > 0.04 else "changed" for w in base]
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    rng.shuffle(rows)
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(documents(spark, rows), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }


def test_parities_never_rule_out_similar_sets(spark):
    # A family around the threshold: every member changes some words of the same text.
    rng, words = random.Random(8), prose(3, 150).split()
    rows = [(i, " ".join(rng.choice(WORDS) if rng.random() < 0.06 else w for w in words)) for i in range(60)]
    sets = {i: shingles(t) for i, t in rows}
    signed = near_duplicates.signatures(documents(spark, rows), 2).select("doc_id", "parities").collect()
    bits = {r.doc_id: [p & (1 << 64) - 1 for p in r.parities] for r in signed}
    for a in sets:
        for b in sets:
            assert sum((x ^ y).bit_count() for x, y in zip(bits[a], bits[b])) <= len(sets[a] ^ sets[b])


def test_near_duplicates_of_odd_rows(odd, empty):
    found = [tuple(r) for r in near_duplicates.near_duplicate_groups(odd).select("doc_id", "component_id", "kept").collect()]
    expected = [(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 1, False), (7, 1, False), (None, None, True)]
    assert Counter(found) == Counter(expected)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_connected_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 91: 90}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_tokenizer(name):
    path, rng = tokens.tokenizer_path(name), random.Random(4)
    exact, ours = Tokenizer.from_file(path), tokens.TextEncoder(path)
    bits = ["a", "The", "it's", "'s", "t", "'", "\n", " ", "  ", "\t", "\x1c", "é", "́", "ß", "İ", "ΟΔΟΣ", "½", "23", "_", "...", "<|endoftext|>", "<|startoftext|>", "中文", "WE'RE", "\r\n", "\n\n", " "]
    for _ in range(4000):
        text = "".join(rng.choice(bits) + rng.choice([" ", ""]) for _ in range(rng.randrange(9)))
        assert ours.encode(text) == struct.pack(f"<{len(i := exact.encode(text, add_special_tokens=False).ids)}I", *i), repr(text)


def test_packing_uses_every_piece_once_and_fills_well():
    rng = random.Random(5)
    counts = Counter(min(2047, max(1, int(rng.lognormvariate(6, 1)))) for _ in range(5000))
    plan = packing.plan_packing(dict(counts))
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        used.update({x: n * times for x, n in Counter(lengths).items()})
    least = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert used == counts and sum(times for _, times in plan) <= 1.01 * least + 1


def test_packed_sequences_have_no_gaps(odd, empty):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(odd, path).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert sum(r.length for r in rows if r.doc_id == 2) == 1
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_round_trip(spark, odd, empty):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    encode = tokens.TextEncoder(path).encode
    found = token_files.read_token_files(token_files.write_token_files(odd, new_folder(spark), path)).orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in odd.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(found, texts, strict=True):
        ids = encode(text) + bytes(4)
        assert tuple(row) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert token_files.read_token_files(token_files.write_token_files(empty, new_folder(spark), path)).count() == 0


def test_reader_opens_only_wanted_frames_and_finds_damage():
    out = io.BytesIO()
    docs = [(i, bytes([i]) * 4 * 200_000) for i in range(6)]
    token_files.write_documents(out, docs)
    source = pa.BufferReader(out.getvalue())
    assert list(token_files.read_documents(source, {4})) == [(4, 800_000, docs[4][1])]
    damaged = bytearray(out.getvalue())
    damaged[int(token_files.FrameReader(source).starts[1]) - 9] ^= 1
    with pytest.raises(Exception):
        list(token_files.read_documents(pa.BufferReader(bytes(damaged)), {0}))


def test_rules_count_like_plain_python(spark, odd):
    texts = {11: "a b c d e f g h i\nx\na b c d e f g h\nx\n\n \n", 12: "#é*  <b>|&\r\n$%", 13: "r " * 40}
    rows = {r.doc_id: r for r in quality_rules.text_statistics(documents(spark, list(texts.items()))).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == expected
    assert {r.n_words for r in quality_rules.text_statistics(odd).where("doc_id in (2, 3, 4)").collect()} == {0}


def test_cutoffs_keep_their_promise():
    good, bad = [0] * 101, [0] * 101
    good[0], good[30], bad[60] = 5000, 5, 900
    import numpy as np

    assert 31 <= quality_rules.choose_cutoff(np.array(good), np.array(bad), 0.01, 0.002) <= 60
    assert quality_rules.choose_cutoff(np.array(good) // 100, np.array(bad), 0.01, 0.002) is None
    assert quality_rules.log_binomial_tail(0, 10, 0.5) == pytest.approx(-6.931, abs=1e-3)


def test_rules_without_labels_keep_all_but_failures(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_rules.apply_rules(odd, labels).collect()
    assert len(rows) == 9 and all(r.kept != r.base_failed for r in rows)


def test_quality_classifier_tells_held_out_texts(spark, empty):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 60).split())) for i in range(200)] + [(500, None), (501, "")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(130, None)], "doc_id long, label int")
    scores = {r.doc_id: r for r in quality_classifier.score_quality(docs.drop("score"), labels).collect()}
    assert all((scores[i].score >= 0.5) == bool(i % 2) for i in range(120, 200))
    assert scores[500].score == scores[501].score and scores[1].id == 7
    assert quality_classifier.score_quality(empty.drop("score"), labels).count() == 0


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark, odd, empty):
    insult = lambda i: prose(i, 50) + (" vilefool" if i % 3 else " rottenclod") + " vilefool"
    docs = documents(spark, [(i, insult(i) if i % 4 == 0 else prose(i, 50)) for i in range(800)])
    known = docs.where("doc_id % 4 = 0 and doc_id < 400").select("doc_id")
    scored = toxicity.score_toxicity(docs, known, docs.where("doc_id < 600"), 0.25).where("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 0.97 * len(scored)
    assert all(r.score == pytest.approx(0.1) for r in toxicity.score_toxicity(odd, empty, odd, 0.1).collect())


def test_licences(spark, odd, empty):
    grant = dict(licences.TEMPLATES[1:2])["mit"]
    rows = [(1, "The MIT-License, and the mit license"), (2, f"{prose(1, 30)} {grant} {prose(2, 9)}"), (3, "Licensed under CC BY-NC 4.0."), (4, "general public\nLICENSE x apache license")]
    found = {r.doc_id: r for r in licences.scan_licences(documents(spark, rows)).collect()}
    assert tuple(found[1])[1:7] == (7, 2, 1, 5, "mit", "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "mit", 1.0)
    assert found[3].labels == "cc-by-nc" and found[4].base_labels == "apache,gpl"
    assert {r.labels for r in licences.scan_licences(odd).collect()} == {""}
    assert licences.scan_licences(empty).count() == 0


def test_licence_notices_are_told_apart(spark):
    kinds = ["", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND"]
    rows = [(i, f"{prose(i, 5)} Licensed under CC BY{kind} 4.0. {prose(9, 5)}") for i, kind in enumerate(kinds)]
    long = {"": "", "-NC": "-NonCommercial", "-SA": "-ShareAlike"}
    rows += [(10 + i, f"licensed under a Creative Commons Attribution{long[k]} 4.0 International License") for i, k in enumerate(long)]
    found = {r.doc_id: r.labels for r in licences.scan_licences(documents(spark, rows)).collect()}
    assert found == {i: f"cc-by{k.lower()}" for i, k in [*enumerate(kinds), *((10 + i, k) for i, k in enumerate(long))]}


def test_words_in_two_runs_cover_a_template_once():
    sequence = list(range(20))
    automaton = licences.SuffixAutomaton([sequence])
    share = lambda text: licences.covered_shares(list(automaton.longest_runs(text)), automaton, [20])[0]
    assert share(sequence[:8]) == 0.4
    assert share(sequence[:8] + [99] + sequence[4:12]) == pytest.approx(0.6)
    assert share(sequence[:8] + [99] + sequence[10:]) == pytest.approx(0.9)


def test_suffix_automaton_finds_longest_runs():
    rng = random.Random(6)
    texts = [[rng.randrange(3) for _ in range(25)] for _ in range(3)]
    automaton, stream = licences.SuffixAutomaton(texts), [rng.randrange(4) for _ in range(300)]
    inside = lambda run: any(run == t[i : i + len(run)] for t in texts for i in range(len(t)))
    for end, size, state in automaton.longest_runs(stream):
        run = stream[end - size : end]
        assert inside(run) and (end == len(stream) or not inside(stream[end - size : end + 1]))
        assert end == size or not inside(stream[end - size - 1 : end])
        assert all(texts[n][p - size + 1 : p + 1] == run for n, p in automaton.ends[state])


def test_benchmark_questions_with_other_numbers_and_names(spark, odd, empty):
    question = "On Monday the baker Anna sold 12 loaves of bread to Peter for 30 euros and then Anna gave 5 more loaves away"
    renamed = question.replace("Anna", "Maria").replace("12", "17").replace("Peter", "Paul").replace("euros", "dollars")
    muddled = question.replace("baker Anna", "baker Maria")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"{prose(1, 40)}. {question} {prose(2, 40)}"), (2, f"{prose(3, 40)} {renamed}"), (3, prose(4, 99)), (4, muddled)]
    found = {r.doc_id: r for r in decontamination.find_benchmark(documents(spark, rows), items).collect()}
    assert set(found) == {1, 2} and found[1].changed == 0 and found[2].changed >= 4 and found[1].first_word == 40
    assert decontamination.find_benchmark(odd, items).count() == decontamination.find_benchmark(empty, items).count() == 0


def test_question_with_numbers_and_names_of_other_lengths(spark):
    question = "A train leaves Paris with 75 people and stops in Rome where 12 people get off before it reaches Oslo with all others"
    other = question.replace("Paris", "New York").replace("75", "1,250").replace("Rome", "Los Angeles").replace("12", "3.5").replace("Oslo", "San Diego")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = [(1, f"{prose(70, 10)} 1,000 {prose(71, 10)}. {other}"), (2, prose(72, 90))]
    found = decontamination.find_benchmark(documents(spark, rows), items).collect()
    assert [(r.doc_id, r.first_word, r.covered, r.changed) for r in found] == [(1, 22, 1.0, 5)]


def test_repeats_of_a_few_question_words_are_no_question(spark):
    line, rest = "what is the total price of all these", prose(50, 30)
    items = spark.createDataFrame([(1, f"{line} {rest}")], "item_id long, text string")
    rows = [(1, " ".join(f"{line} {prose(60 + i, 5)}" for i in range(4))), (2, f"{line} {rest}")]
    assert [(r.doc_id, r.covered) for r in decontamination.find_benchmark(documents(spark, rows), items).collect()] == [(2, 1.0)]


def test_shared_passages_are_found_and_cut(spark, odd, empty):
    passage = prose(9, 80)
    fuzzy = passage.split()
    fuzzy[25], fuzzy[60] = "other", "words here"
    rows = [(1, f"{prose(1, 100)} {passage} {prose(2, 30)}"), (2, f"{prose(3, 10)} {passage}"), (3, f"{prose(4, 70)} {' '.join(fuzzy)} end"), (4, prose(5, 300)), (5, passage)]
    docs = documents(spark, rows)
    passages = shared_passages.shared_passages(docs)
    found = {r.doc_id: r for r in passages.collect()}
    assert set(found) == {2, 3, 5} and {r.source_id for r in found.values()} == {1}
    assert (found[2].first_word, found[2].last_word, found[2].source_first_word) == (10, 90, 100)
    assert found[3].first_word == 70 and found[3].last_word in (151, 152) and found[3].agreement > 0.9
    rest = {r.doc_id: r.text for r in shared_passages.without_passages(docs, passages).collect()}
    assert set(rest) == {1, 2, 3, 4} and rest[2] == prose(3, 10) and rest[1] == rows[0][1]
    assert {(r.doc_id, r.source_id) for r in shared_passages.shared_passages(odd).collect()} == {(7, 1)}
    assert shared_passages.shared_passages(empty).count() == 0


def sharing(spark, *texts):
    """(doc_id, source_id) and the passages' rows, of texts numbered from 1."""
    rows = shared_passages.shared_passages(documents(spark, list(enumerate(texts, 1)))).collect()
    return {(r.doc_id, r.source_id): r for r in rows}


def test_passage_goes_on_after_a_long_difference(spark):
    start, rest = prose(20, 30), prose(21, 200)
    found = sharing(spark, f"{start} {prose(22, 15)} {rest}", f"{prose(23, 9)} {start} {prose(24, 15)} {rest}")
    assert (found[2, 1].first_word, found[2, 1].last_word) == (9, 254)


def test_passage_is_found_behind_a_longer_one(spark):
    long, a, b = prose(30, 1000), prose(31, 30), prose(32, 30)
    docs = documents(spark, [(1, f"{long} {prose(33, 300)} {a} {b}"), (2, f"{long} {prose(34, 300)} {a} inserted {b}")])
    places = {(r.first_word, r.last_word) for r in shared_passages.shared_passages(docs).collect()}
    assert places == {(0, 1000), (1300, 1361)}


def test_passage_is_found_when_earlier_documents_have_pieces_of_it(spark):
    words = prose(40, 90).split()
    first, second, whole = " ".join(words[:45]), " ".join(words[45:]), " ".join(words)
    found = sharing(spark, first, second, f"{prose(41, 20)} {whole}", first, second, f"{whole} {prose(42, 20)}")
    assert set(found) == {(6, 3)} and (found[6, 3].first_word, found[6, 3].last_word) == (0, 90)


@pytest.mark.parametrize("size, every", [(80, 10), (60, 10), (50, 20), (50, 5)])
def test_passages_with_regular_changes_are_found(spark, size, every):
    rows = []
    for i in range(1, 100, 2):
        words = prose(1000 + i, size).split()
        changed = [f"new{i}x{k}" if k % every == every // 2 else w for k, w in enumerate(words)]
        rows += [(i, f"{prose(2000 + i, 40)} {' '.join(words)} {prose(3000 + i, 40)}"), (i + 1, f"{prose(4000 + i, 30)} {' '.join(changed)} {prose(5000 + i, 30)}")]
    found = {(r.doc_id, r.source_id) for r in shared_passages.shared_passages(documents(spark, rows)).collect()}
    assert found == {(i + 1, i) for i in range(1, 100, 2)}


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/", "same"), (5, None, "same"), (3, "u", "same"), (2, "u", None), (9, "u", ""), (4, "u", "größer\r\n\r\nx"), (None, "u", "same"), (8, "u", "x" * 3_000_000)]
    files = web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_folder(spark))
    found = {r.page_id: r for r in web_archives.read_archives(files, with_payload=True).collect()}
    kinds = {i: (r.record_type, r.refers_to) for i, r in found.items()}
    response = ("response", None)
    assert kinds == {1: ("revisit", 5), 3: ("revisit", 5), 5: response, 2: ("revisit", 9), 9: response, 4: response, None: response, 8: response}
    assert found[4].payload.decode() == "größer\r\n\r\nx" and found[1].payload_bytes == 4 and found[8].payload_bytes == 3_000_000
    for row in files.collect():
        with zipfile.ZipFile(row.file.removeprefix("file:")) as archive:
            assert archive.testzip() is None and web_archives.WARC_MEMBER in archive.namelist()
    none = web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), new_folder(spark))
    assert web_archives.read_archives(none).count() == 0


def test_filter_lets_all_keys_pass(spark):
    import numpy as np

    keys = np.array([0, -1, 5, 2**62, -(2**63)], np.int64)
    bits = filters.build_filter(spark.createDataFrame([(int(k),) for k in keys] + [(None,)], "k long"))
    assert filters.passes(bits, keys.view(np.uint64)).all()
    assert filters.passes(bits, np.arange(100, 1100, dtype=np.uint64)).sum() <= 1
