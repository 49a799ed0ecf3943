"""Divergence of sources against plain counting. All texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import source_divergence as sd

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SCHEMA = "lang string, source string, text string"


def divergence(rows, min_documents, top=10):
    """All pairs and terms, counted one by one."""
    holders, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source, text = (v or "" for v in row)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(str.maketrans(UPPER, UPPER.lower())))
        groups.add((lang, source))
        counts[lang, source].update(found)
        holders[lang].update(set(found))

    def share(n, total, kept):
        return 1 + sd.SCALE * (n + 2) // (total + 2 * kept)

    def differ(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        sources = [s for g, s in groups if g == lang]
        totals = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        p = {s: {t: share(counts[lang, s][t], totals[s], len(kept)) for t in kept} for s in sources}
        q = {t: share(sum(counts[lang, s][t] for s in sources), sum(totals.values()), len(kept)) for t in kept}
        for s in sources:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            own = [(-differ(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block", [sd.BLOCK_CELLS, 20])
def test_divergence_equals_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(sd, "BLOCK_CELLS", block)
    rng = random.Random(4)
    words = ["tide", "Tide", "Über", "über", "river", "x1y", "漢字", "é", "stone's"] + [f"w{chr(97 + k)}" for k in range(26)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None]),
             " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for _ in range(200)]
    rows += [("en", "empty", None), ("en", "empty", ""), ("xx", "a", "few words"), ("xx", "b", "1 2 3"), ("yy", "a", "")]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, SCHEMA).select(
        "*", *(F.lit("x").alias(c) for c in ("term", "item", "total", "kept", "n")))
    found = [tuple(r) for r in sd.divergence(docs, 5).collect()]
    assert len(found) == len(set(found))
    assert set(found) == divergence(rows, 5)


def test_shares_are_exact_for_large_counts(spark):
    cases = [(10 ** 13, 10 ** 14 + 7, 10 ** 8), (0, 0, 1), (9, 9, 1), (3, 10 ** 15, 12), (10 ** 14, 10 ** 14, 1)]
    exact = [1 + sd.SCALE * (n + 2) // (total + 2 * kept) for n, total, kept in cases]
    assert [int(sd.shares(np.array([n]), total, kept)[0]) for n, total, kept in cases] == exact
    columns = sd.share_column(F.col("n"), F.col("total"), F.col("kept")).alias("p")
    df = spark.createDataFrame(cases, "n long, total long, kept long").select("*", columns)
    assert [r.p for r in df.collect()] == exact


def test_terms_of_long_texts_stay_whole(monkeypatch):
    monkeypatch.setattr(sd, "SPAN", 7)
    text = "One twentytwo, ÜBER漢 four-five"
    assert [t.decode() for part in sd.terms(text) for t in part] == ["one", "twentytwo", "Über漢", "four", "five"]


def test_empty_table(spark):
    assert sd.divergence(spark.createDataFrame([], SCHEMA)).collect() == []
