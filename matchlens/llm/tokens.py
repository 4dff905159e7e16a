"""Tokenize whole texts with the tokenizers library, remembering frequent words.

Byte-level BPE splits a text before every blank that a printing character
follows, whatever stands around it.  The pieces between such cuts are encoded
once and remembered, up to a fixed number of them.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CUT = re.compile(f" (?=[^{SPACE}])")
MARKS = string.punctuation.replace("'", "")
# Byte-level BPE writes printing Latin-1 characters as they are and the other bytes, in order, as characters from 256 on.
PRINTING = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTING)}


# The characters by which byte-level BPE names the 256 bytes.
BYTE_CHARACTERS = [chr(BYTE_NAMES.get(b, b)) for b in range(256)]


class Recent(dict):
    """Remembers what ``compute`` gave for the keys asked last, from ``most`` up to twice as many."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        self.older = {}
        self.clear()


class ByteLevelEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers; ``description`` is the text of a tokenizer file."""

    def __init__(self, description: str, most: int = 200_000):
        self.tokenizer = Tokenizer.from_str(description)
        self.model = self.tokenizer.model
        self.pieces, self.words = Recent(self._piece, most), Recent(self._word, most)

    def _piece(self, piece: str) -> bytes:
        """Ids of a blank and letters, or of marks, which are one word of the model."""
        name = "".join([BYTE_CHARACTERS[b] for b in piece.encode()])
        return array("I", [t.id for t in self.model.tokenize(name)] if piece else []).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word and the blank before it.  Letters and then marks are two words of the model; others are left to the library to split."""
        letters = word.rstrip(MARKS)
        if letters.isalpha():
            return self.pieces[" " + letters] + self.pieces[word[len(letters) :]]
        return array("I", self.tokenizer.encode(" " + word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = CUT.split(text)
        start = array("I", self.tokenizer.encode(first, add_special_tokens=False).ids).tobytes()
        return start + b"".join(map(self.words.__getitem__, rest))

    def forget(self) -> None:
        """Give back the memory of the remembered words."""
        self.words.forget()
        self.pieces.forget()
