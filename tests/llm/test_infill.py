"""Fill-in-middle cuts against a direct cut. All texts here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, cut, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or cut % 100 >= 50 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    if order % 100 < 80:
        return doc_id, len(units), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("members", [
    np.arange(1 << 16), np.arange(0, 1 << 16, 2), np.arange(100, 9000), np.array([5, 70, 65535]), np.array([0])],
    ids=["full", "bitmap", "run", "array", "single"])
def test_boundary_set_selects_across_containers(members):
    ends = infill.BoundarySet([members, np.zeros(0, int), members])
    both = np.concatenate([members, members + 2 * infill.CONTAINER])
    assert len(ends) == len(both)
    for k in {0, 1, len(members) - 1, len(members), len(both) - 1, len(both) // 3} & set(range(len(both))):
        assert ends.select(k) == both[k]


def test_unit_ends_around_container_borders():
    size = infill.CONTAINER
    for text in ["", "a", " ", "a ", " a", "x" * size, "x" * size + " y", " " * size + "a", "x" * (size - 1) + " ",
                 "x" * (size - 1) + " y", "a " * size, " " * (size + 5), "漢 " * 40000]:
        ends, direct = infill.unit_ends(text), [0] + [m.end() for m in UNIT.finditer(text)]
        assert len(ends) == len(direct)
        for k in {0, len(direct) // 2, len(direct) - 2, len(direct) - 1} & set(range(len(direct))):
            assert ends.select(k) == direct[k]


def test_outputs_and_restored_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "<P>", "one <M> two", "<", "a<S", "P> b", "\t\x0b\x0c\r\n", "a b  c"]
    texts += ["".join(rng.choice(["a", "<", "S>", " ", "\n", "漢", "🌊", "bc"]) for _ in range(rng.randrange(80)))
              for _ in range(150)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(7, "b c d"), (7, "b c d"), (None, "e f g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("x").alias("cut"), F.lit(0).alias("n"), F.lit(1).alias("draw0"))
    out = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in out), key=repr) == sorted((expected(i, t) for i, t in rows), key=repr)
    assert sorted(r.back for r in out) == sorted(t or "" for _, t in rows)
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_table_restores_every_text(spark, tables):
    docs = spark.read.parquet(tables("0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = infill.infilled_documents(spark, tables("0.001")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
