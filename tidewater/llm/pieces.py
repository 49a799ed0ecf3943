"""SentencePiece encoding and decoding as a streaming Viterbi search.

In a byte-pair vocabulary, every prefix of a text has exactly one valid last
piece: one that merging would keep apart from the valid last piece before it.
A forward pass therefore stores one back pointer per position, looking back no
further than the longest piece. Whenever the paths from all positions that can
still be reached meet in one boundary, the ids before it are final and leave
the window, so memory does not grow with the text. No piece crosses from a word
into the space that follows, so paths always meet there and a word has the same
ids wherever it stands; workers remember them. New words are taken in order, so
that each goes on from the pieces of the beginning it shares with the last one.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
WINDOW = 512
KEPT_WORDS = 400_000
KEPT_PAIRS = 1_000_000
# Longer words are not remembered.
KEPT_CHARS = 64
# Texts whose new words are looked up together hold about this many characters.
TOGETHER = 2_000_000
# Documents whose ids are handed on together.
ROWS = 1000

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece byte-pair model."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        table = SentencePieceProcessor(model_file=model)
        self._pieces = [table.id_to_piece(i) for i in range(table.vocab_size())]
        special = {i for i in range(len(self._pieces))
                   if table.is_control(i) or table.is_unknown(i) or table.is_byte(i)}
        self._ids = {p: i for i, p in enumerate(self._pieces) if i not in special}
        self._scores = {p: table.get_score(i) for p, i in self._ids.items()}
        self._bytes = {int(self._pieces[i][3:-1], 16): i for i in special if table.is_byte(i)}
        values = {i: bytes([b]) for b, i in self._bytes.items()}
        # What each id stands for; control pieces stand for nothing.
        self._contents = [values.get(i, b"" if i in special else p.encode()) for i, p in enumerate(self._pieces)]
        self._longest = max(map(len, self._ids))
        # A trie of the reversed pieces; None leads to the piece that ends there.
        self._tails: dict = {}
        for piece in self._ids:
            node = self._tails
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[None] = piece
        self._apart: dict[tuple[str, str], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}  # tuples of numbers cost the garbage collector nothing

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces gives back these two."""
        found = self._apart.get((left, right))
        if found is None:
            parts, scores, border = list(left + right), self._scores, len(left)
            found = True
            while True:
                best, at = float("-inf"), -1
                for k in range(len(parts) - 1):
                    score = scores.get(parts[k] + parts[k + 1])
                    if score is not None and score > best:
                        best, at = score, k
                if at < 0:
                    break
                if at + 1 == border:
                    found = False
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                border -= at < border
            if len(self._apart) > KEPT_PAIRS:
                self._apart.clear()
            self._apart[left, right] = found
        return found

    def _extend(self, text: str, last: list[str], base: int, before: str, stop: int) -> None:
        """Add the valid last piece of each prefix up to ``stop`` to those in the window."""
        tails, apart = self._tails, self._apart
        for end in range(base + len(last) + 1, stop + 1):
            node, pieces = tails, []
            for at in range(end - 1, base - 1, -1):
                node = node.get(text[at])
                if node is None:
                    break
                if None in node:
                    pieces.append(node[None])
            for piece in reversed(pieces):
                size = len(piece)
                previous = last[end - size - base - 1] if end - size > base else before
                if size == 1 or not previous:
                    break
                known = apart.get((previous, piece))
                if known or known is None and self._stays_apart(previous, piece):
                    break
            else:
                piece = text[end - 1]
            last.append(piece)

    def segments(self, text: str) -> Iterator[str]:
        """Pieces of a text in order, given out as soon as they are final."""
        last: list[str] = []  # the valid last piece of each prefix in the window
        base = 0  # where the window starts
        before = ""  # the last piece given out
        size = WINDOW
        while base + size < len(text):
            end = base + size
            self._extend(text, last, base, before, end)
            ends = set(range(max(base + 1, end - self._longest + 1), end + 1))
            while len(ends) > 1:
                farthest = max(ends)
                ends.remove(farthest)
                ends.add(farthest - len(last[farthest - base - 1]))
            meeting = ends.pop()
            if meeting > base:
                final = self._path(last, meeting - base)
                yield from final
                last, base, before, size = last[meeting - base:], meeting, final[-1], WINDOW
            else:
                size += 1
        self._extend(text, last, base, before, len(text))
        yield from self._path(last, len(text) - base)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def _byte_ids(self, piece: str) -> list[int]:
        """Ids of the bytes of a character outside the vocabulary."""
        return [self._bytes[b] for b in piece.encode()]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, each from where it departs from the one before it."""
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        before, last = "", []
        for word in sorted(w for w in words if len(w) <= KEPT_CHARS and w not in self._words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared:]
            self._extend(word, last, 0, "", len(word))
            self._words[word] = tuple(self._ids_of(self._path(last, len(word))))
            before = word

    def _ids_of(self, pieces: Iterable[str]) -> list[int]:
        ids, out = self._ids, []
        for piece in pieces:
            known = ids.get(piece)
            if known is None:
                out += self._byte_ids(piece)
            else:
                out.append(known)
        return out

    def _encode_together(self, texts: list[str]) -> Iterator[list[int]]:
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self._learn(set().union(*split))
        for words in split:
            out: list[int] = []
            for word in words:
                out += self._words[word] if len(word) <= KEPT_CHARS else self._ids_of(self.segments(word))
            yield out

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each text."""
        together, size = [], 0
        for text in texts:
            together.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_together(together)
                together, size = [], 0
        yield from self._encode_together(together)

    def encode(self, text: str) -> list[int]:
        return next(self._encode_together([text]))

    def decode(self, ids: list[int]) -> str:
        raw = b"".join(map(self._contents.__getitem__, ids))
        return raw.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@functools.cache
def piece_codec(model: str) -> PieceCodec:
    """One codec per Python worker, kept between tasks."""
    return PieceCodec(model)


def encode_pieces(text: Column, model: str) -> Column:
    """Piece ids of whole texts; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(piece_codec(model).encode_all(t or "" for t in texts)), dtype=object)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Texts of piece ids; a literal U+2581 in the original comes back as a space."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda r: "" if r is None else piece_codec(model).decode(r.tolist()))

    return decode(ids)


def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to, in one pass.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no ids and decode to an empty text. An empty table gives an
    empty result. Returns ``doc_id, ids, n_ids, decoded``.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                ids = [np.array(x, np.int32) for x in codec.encode_all(t or "" for t in part.text)]
                yield pd.DataFrame({"doc_id": part.doc_id.to_numpy(), "ids": ids, "n_ids": [len(x) for x in ids],
                                    "decoded": [codec.decode(x.tolist()) for x in ids]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        encode, "doc_id long, ids array<int>, n_ids int, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of the documents table."""
    return with_pieces(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
