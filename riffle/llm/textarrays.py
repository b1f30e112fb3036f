"""Words of many texts at once, as numpy arrays inside Arrow batches.

A word is a run of bytes that a 256-entry table marks as word bytes.  Every
byte of a non-ASCII character is at least 0x80, so a character class that
excludes only ASCII characters is the same class over UTF-8 bytes.  Texts are
handled in blocks of about one megabyte, which bounds the temporary arrays;
a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_table(excluded: str) -> np.ndarray:
    """True for every byte except the ASCII characters of ``excluded``."""
    table = np.ones(256, bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words as runs of anything but blanks: ``[^\x20\x09-\x0D]+``.
NOT_BLANK = byte_table(" \t\n\x0b\x0c\r")
#: Words as runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[str(base)] = known
    return known[:n]


@dataclass
class Words:
    """The words of the texts ``first .. first + len(bounds) - 2`` of a batch.

    ``data`` holds the bytes of these texts and ``offsets`` where each text
    begins and ends in it; ``start`` and ``end`` are byte positions of words in
    ``data``; the words of text i are ``bounds[i] : bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of blocks of whole texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield lo, data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        origin = start[lo]
        hi = max(lo + 1, int(np.searchsorted(end, origin + BLOCK_BYTES, "right")))
        n = int(end[hi - 1] - origin)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data[origin : origin + n]] * powers(BASE, n), out=total[1:])
        a, b = start[lo:hi] - origin, end[lo:hi] - origin
        out[lo:hi] = mix((total[b] - total[a]) * powers(BASE_INVERSE, n + 1)[a] + (b - a).astype(np.uint64))
        lo = hi
    return out


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK, fold: np.ndarray = LOWER) -> Iterator[Words]:
    """The words of all texts, block by block; ``fold`` maps bytes before hashing."""
    for first, raw, offsets in text_blocks(texts):
        data = fold[raw]
        inside = word_bytes[data]
        filled = np.flatnonzero(np.diff(offsets))
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[filled]] = False
        after[offsets[filled + 1] - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        yield Words(first, data, offsets, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; texts are not told apart."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= STEP
        out += hashes[j : j + n]
    return mix(out)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words the empty set.
    """
    rolled = windows(words.hashes, size)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if hi - lo >= size:
            values = np.sort(rolled[lo : hi - size + 1])
            yield values[np.r_[True, values[1:] != values[:-1]]]
        else:
            yield windows(words.hashes[lo:hi], hi - lo) + np.uint64(hi - lo) if hi > lo else np.zeros(0, np.uint64)


def map_batches(make: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` from one that handles a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (made := make(batch)) is not None:
                yield made

    return run
