"""Licence matches against a direct search. All texts here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import license_scan as ls

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text):
    lower = (text or "").translate(str.maketrans(UPPER, UPPER.lower()))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def phrase_places(text):
    words = words_of(text)
    found = []
    for phrase in ls.PHRASES | ls.VARIANTS:
        parts = phrase.split()
        found += [(k, phrase) for k in range(len(words)) if words[k:k + len(parts)] == parts]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    filler = ["tide", "Über", "the", "license", "mit", "cc", "by", "general", "x1", "漢字", "K", "İ", "public"]
    texts = [None, "", " \n", "MIT License", "mit\n\nLICENSE; mit-license", "CC BY-NC 4.0", "cc_by", "ccby",
             "the GNU general, public licence", "GNU General Public License " * 200,
             "w " * 63 + "Apache License", "w " * 62 + "Apache License", "Apache " + "w " * 90 + "License",
             " MIT License", "MİT License", "mit license"]
    texts += [" ".join(rng.choice([*filler, "MIT License", "CC BY"]) for _ in range(rng.randrange(400)))
              for _ in range(60)]
    return [(k % 70, t) for k, t in enumerate(texts)] + [(None, "MIT license")]


def test_phrases_equal_a_direct_search(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", *(F.lit("x").alias(c) for c in ("row", "word", "words", "matches", "label")))
    known = set(ls.PHRASES | ls.VARIANTS)
    got = [(r.doc_id, r.n_words, sorted((m.start, m.text) for m in r.matches if m.text in known))
           for r in ls.find_licenses(docs).collect()]
    expected = [(i, len(words_of(t)), phrase_places(t)) for i, t in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_notices_match_from_the_required_share_on(spark):
    notice, label = next(iter(ls.NOTICES.items()))
    distinct = sorted(set(notice.split()))
    required = ls.Template(tuple(notice.split()), label, ls.NOTICE_SHARE).required()
    rows = [(k, "w " * 50 + " ".join(distinct[:k])) for k in range(len(distinct) + 1)]
    found = ls.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        shares = {m.share for m in r.matches if m.text == notice}
        assert shares == ({r.doc_id / len(distinct)} if r.doc_id >= required else set())


def test_empty_table(spark):
    assert ls.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_table(spark, tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(tables("0.001") + "/documents.parquet").collect()}
    for r in ls.licensed_documents(spark, tables("0.001")).collect():
        places = [(k, p) for k, p in phrase_places(docs[r.doc_id]) if p in ls.PHRASES]
        labels = {ls.PHRASES[p] for _, p in places}
        assert r.n_base == len(places) and r.base_labels == ",".join(sorted(labels))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
