"""Token ids of whole texts, with a word-level memory in front of the tokenizer.

A byte-pair tokenizer splits a text into pieces before merging, and no piece
reaches over a single blank between two words.  Each blank-separated word is
therefore encoded once and its ids are reused; words are cut further into
runs of letters and runs of other characters where that is exact.  Texts for
which either cut might matter go to the tokenizer whole.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

LETTERS_OR_NOT = regex.compile(r"\p{L}+|\P{L}+")
#: Entries kept in a memory before it starts anew; two of them take under 200 MB.
MEMORY = 400_000
#: Byte-level vocabularies write bytes as characters: printable ones of Latin-1
#: as themselves, the others, in order, from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if sys.byteorder == "big" else array("I", ids).tobytes()


class Pieces(dict):
    """Ids of word pieces: runs of letters, with the blank before them, or anything between."""

    def __init__(self, tokenizer: Tokenizer, keeps_blanks: bool):
        self.tokenizer, self.model, self.keeps_case = tokenizer, tokenizer.model, keeps_blanks

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MEMORY:
            self.clear()
        if piece.lstrip(" ").isalpha() and "\u0130" not in piece:
            # Letters are never split before merging, so the merges alone give the ids.
            text = piece if self.keeps_case else piece.replace("\u03a3", "\u03c3").lower()
            tokens = self.model.tokenize(text.encode().decode("latin-1").translate(BYTE_CHARACTERS))
            ids = [t.id for t in tokens]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = id_bytes(ids)
        return found


class Words(dict):
    """Ids of the blank-separated words of texts; a KeyError means that a word has to stay in its text."""

    def __init__(self, pieces: Pieces, blank: str):
        self.pieces, self.blank = pieces, blank
        self.after_line = self

    def __missing__(self, word: str) -> bytes:
        if len(self) > MEMORY:
            self.clear()
        if self.blank and (not word or word != word.strip()):
            raise KeyError(word)
        lines = word.split("\n")
        if len(lines) > 1 and all(lines) and all(x == x.strip() for x in lines):
            # Each line's first word has no blank before it.
            return self.pieces["\n"].join([self[lines[0]], *map(self.after_line.__getitem__, lines[1:])])
        self[word] = found = b"".join(map(self.pieces.__getitem__, self.cut(word)))
        return found

    def cut(self, word: str) -> list[str]:
        """Pieces whose ids joined are the word's ids."""
        if (self.blank + word).isalpha():
            return [word]
        parts = LETTERS_OR_NOT.findall(word)
        # An apostrophe may belong to the letters after it, and of several blanks the last one does.
        tricky = any(p[-1] in "'\u2019" or len(p) > 1 and p[-2:].isspace() for p in parts[:-1])
        if tricky or not word.isascii() and (not unicodedata.is_normalized("NFC", word) or len(word.lower()) != len(word)):
            parts = [word]
        return [self.blank + parts[0], *parts[1:]] if parts else []


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does.

    A text with a special token written out, which gives that token's id, goes
    to the tokenizer whole.  A word's ids depend on the blank before it in byte-level vocabularies;
    vocabularies with word ends drop blanks.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        keeps_blanks = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        pieces = Pieces(self.tokenizer, keeps_blanks)
        self.first = Words(pieces, "")
        self.later = Words(pieces, " ") if keeps_blanks else self.first
        self.later.after_line = self.first

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; a null is an empty text."""
        if not text:
            return b""
        first, *later = text.split(" ")
        try:
            if later and first != first.rstrip() or any(map(text.__contains__, self.added)):
                raise KeyError(first)
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except KeyError:
            return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The Python worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
