"""Licence scans with a suffix automaton over the words of licence texts.

One automaton holds all templates.  Streaming a document through it gives, at
every word, the length of the longest run ending there that occurs in some
template, and where.  Long runs are chained per template into the share of the
template they cover.  Words that no template has end every run, so only runs
of template words are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.textarrays import ALPHANUMERIC, LOWER, find_words, map_batches
from riffle.sources.tables import read_table

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices and key passages of public licences, as their authors publish them.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]
#: Shortest run of words that counts as a match, and the share of a template that makes its label.
LEAST_RUN = 4
LEAST_COVER = 0.6
#: Templates of up to this many words are notices.  One word can tell two of them apart, so they count only if quoted whole.
NOTICE_WORDS = 12


class SuffixAutomaton:
    """All runs of words of several sequences; each state knows one sequence and place where its runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, symbol in enumerate(sequence):
                last = self._extend(last, symbol)
                self.ends[last].append((number, place))
        # Runs of a state also end wherever longer runs with the same ending do.
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves), self.link.append(link), self.length.append(length), self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if (known := self.next[last].get(symbol)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][symbol]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, symbol, target)
        return new

    def longest_runs(self, symbols: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of every run that cannot be extended to the right."""
        state = size = 0
        for at, symbol in enumerate(symbols):
            if size and symbol not in self.next[state]:
                yield at, size, state
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
        if size:
            yield len(symbols), size, state


def words_of(text: str) -> np.ndarray:
    return next(find_words(pa.array([text]), ALPHANUMERIC)).hashes


def covered_shares(runs: list[tuple[int, int, int]], automaton: SuffixAutomaton, sizes: list[int]) -> dict[int, float]:
    """Per template the largest share covered by runs that follow each other in the text and in the template.

    A later run may continue a chain after a gap of at most a template's length.
    Words that it shares with the chain's last run count once.  Notices are
    covered by a single run.
    """
    chains: dict[int, list[tuple[int, int, int]]] = {}
    best: dict[int, float] = {}
    for end, size, state in runs:
        if size < LEAST_RUN:
            continue
        for number, place in set(automaton.ends[state]):
            open_chains = chains.setdefault(number, [])
            longer = [c + min(size, end - at, place - last) for at, last, c in open_chains if last < place and end - size - at <= sizes[number]]
            covered = max([size, *longer]) if sizes[number] > NOTICE_WORDS else size
            open_chains[:] = [c for c in open_chains if end - c[0] <= 2 * sizes[number]] + [(end, place, covered)]
            best[number] = max(best.get(number, 0.0), covered / sizes[number])
    return best


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each row of ``docs`` (doc_id, text).

    Returns n_words; n_base, first_word and last_word: the number of places of
    ``PHRASES``, the smallest and the largest of their first words (null without
    any); base_labels: labels of these phrases; labels: these and the labels of
    templates covered to at least ``LEAST_COVER`` (notices: in whole); score: the largest covered
    share of a template.  A null or empty text has no words and no labels.
    """
    sequences = [words_of(text).tolist() for _, text in TEMPLATES]
    vocabulary = np.unique(np.concatenate([np.array(s, np.uint64) for s in sequences]))
    phrases = [(words_of(phrase), label) for phrase, label in PHRASES.items()]
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary & np.uint64(0xFFFF)] = True
    sizes = [len(s) for s in sequences]
    automaton = SuffixAutomaton(sequences)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for words in find_words(batch["text"], ALPHANUMERIC, LOWER):
            text = words.text_of_word()
            places: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in phrases:
                n = len(phrase)
                at = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - n + 1)] == phrase[0])
                for j in range(1, n):
                    at = at[words.hashes[at + j] == phrase[j]]
                for a in at[text[at] == text[at + n - 1]].tolist():
                    places.setdefault(int(text[a]), []).append((a - int(words.bounds[text[a]]), label))
            known = maybe[words.hashes & np.uint64(0xFFFF)]
            some = np.flatnonzero(known)
            known[some] = np.isin(words.hashes[some], vocabulary)
            # Runs of template words within one text; shorter ones cannot hold a match.
            some = np.flatnonzero(known)
            cut = np.flatnonzero((np.diff(some) != 1) | (np.diff(text[some]) != 0)) + 1
            starts, stops = np.r_[0, cut], np.r_[cut, len(some)]
            runs: dict[int, list[tuple[int, int, int]]] = {}
            for lo, hi in zip(starts[stops - starts >= LEAST_RUN].tolist(), stops[stops - starts >= LEAST_RUN].tolist()):
                first = int(some[lo])
                found = automaton.longest_runs(words.hashes[first : first + hi - lo].tolist())
                runs.setdefault(int(text[first]), []).extend((first + end, size, state) for end, size, state in found)
            for i, n in enumerate(np.diff(words.bounds).tolist()):
                base = places.get(i, [])
                shares = covered_shares(runs[i], automaton, sizes) if i in runs else {}
                named = {label for _, label in base}
                quoted = {TEMPLATES[k][0] for k, share in shares.items() if share >= (LEAST_COVER if sizes[k] > NOTICE_WORDS else 1)}
                at = [a for a, _ in base]
                score = float(min(1.0, max(shares.values(), default=0.0)))
                rows.append((n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted(named)), ",".join(sorted(named | quoted)), score))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_batches(scan),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that all documents name or quote."""
    return scan_licences(read_table(spark, folder, "documents"))
