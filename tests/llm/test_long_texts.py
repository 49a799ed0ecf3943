"""Texts longer than the pieces they are worked on in. All texts here are made up for the tests."""

import random

import numpy as np
import pandas as pd

from tidewater.llm import quality, repeated_text, shingle_join


def test_repeats_across_pieces_are_removed(spark):
    rng = random.Random(6)
    size = repeated_text.CHUNK_BYTES

    def noise(n):
        return "".join(rng.choices("abcdefgh ijklmnop", k=n))

    passage, other = noise(700), noise(200)
    head, middle, tail = noise(size - 300), noise(size - 500), noise(900)
    long = head + passage + middle + other + tail
    rows = [(1, long), (2, "x" + passage + "y"), (3, other), (4, other[1:]), (5, None)]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in found}
    assert kept == {1: (900, 2, head + middle + tail), 2: (700, 1, "xy"), 3: (200, 1, ""), 4: (0, 0, other[1:]),
                    5: (0, 0, "")}


def test_word_prints_do_not_depend_on_pieces(monkeypatch):
    text = b"one \x0btwo\n\nthree  four " * 30 + b"x" * 500 + b" five"
    whole = shingle_join.WordPrints().of(text)
    monkeypatch.setattr(shingle_join, "CHUNK_BYTES", 7)
    monkeypatch.setattr(shingle_join, "KEPT_WORDS", 2)
    assert np.array_equal(shingle_join.WordPrints().of(text), whole)
    assert len(whole) == 122 and len(set(whole.tolist())) == 6


def test_words_that_clash_in_plain_polynomials_differ():
    """The Thue-Morse word and its complement agree in any polynomial hash modulo a power of two."""
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    first, second = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    assert shingle_join.shingle_set(first, 4).tolist() != shingle_join.shingle_set(second, 4).tolist()


def test_grams_of_a_text_do_not_depend_on_its_neighbours():
    texts = [b"", b"tide", b"a longer text", b"x"]
    buckets, starts = quality._gram_buckets(texts)
    parts = np.split(buckets, starts[1:])
    for text, part in zip(texts, parts, strict=True):
        alone, _ = quality._gram_buckets([text])
        assert part.tolist() == alone.tolist() and len(part) == len(text) + 4 - quality.GRAM_BYTES + 1


def test_shares_of_suffixes_hold_each_suffix_once():
    text = "".join(chr(97 + k * k % 23) for k in range(900))
    batch = pd.DataFrame({"doc_id": [5], "text": [text], "spans": [[{"low": 10, "high": 609, "times": 1}]]})
    shares = [pd.concat(repeated_text._suffixes(iter([batch]), k)) for k in range(repeated_text.SHARES)]
    assert sorted(pd.concat(shares)["at"]) == list(range(10, 610))
    assert not set(shares[0].suffix) & set(shares[1].suffix)
