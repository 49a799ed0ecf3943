"""Token ids of whole texts from a word-level BPE vocabulary, word by word.

The vocabulary's rules never look across white space, so the ids of a text are
the ids of its words in order. Each task keeps the ids of words it has met;
only new words go through the tokenizer.
"""

from __future__ import annotations

import functools
import re
import struct
import unicodedata

# The most words and word parts whose ids a worker keeps; beyond it they start anew.
KEPT_WORDS = 250_000

# Control characters that str.split() drops though the tokenizer keeps them, and special tokens.
_WHOLE = re.compile(r"[\x1c-\x1f]|<\|")


def _latin_parts() -> re.Pattern:
    """The vocabulary's split pattern, for texts within Latin-1."""
    chars = [chr(c) for c in range(256)]
    letters = "".join(re.escape(c) for c in chars if unicodedata.category(c)[0] == "L")
    numbers = "".join(c for c in chars if unicodedata.category(c)[0] == "N")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\t-\r \x85\xa0{letters}{numbers}]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts as packed little-endian 32-bit ids, without special tokens."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._model = self._tokenizer.model
        self._parts = _latin_parts()
        self._letters = _byte_letters()
        self._latin: dict[str, bytes] = {}
        self._part_ids: dict[str, bytes] = {}
        self._other: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        found = self._part_ids.get(part)
        if found is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            ids = [token.id for token in self._model.tokenize(letters)]
            found = self._part_ids[part] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _latin_word(self, word: str) -> bytes:
        return b"".join(map(self._part, self._parts.findall(word)))

    def encode(self, text: str) -> bytes:
        if _WHOLE.search(text):
            return self._direct(text)
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            known, words, new = self._other, text.split(), self._direct
        else:
            known, words, new = self._latin, text.lower().split(), self._latin_word
        # Not a set difference with all kept words: that would visit each of them for every text.
        for word in set(words):
            if word not in known:
                known[word] = new(word)
        out = b"".join(map(known.__getitem__, words))
        if len(self._latin) + len(self._other) + len(self._part_ids) > KEPT_WORDS:
            self._latin, self._other, self._part_ids = {}, {}, {}
        return out


@functools.cache
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokenizer(vocabulary)
