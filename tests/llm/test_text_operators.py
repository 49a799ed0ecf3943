"""Text operators against brute-force versions, round trips and known answers.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    embedding_dedup,
    exact_dedup,
    line_dedup,
    packing,
    page_text,
    pieces,
    quality,
    repeated_text,
    shingle_join,
    toxicity,
)

WORDS = ["tide", "water", "stone", "Über", "naïve", "river", "cloud", "ember", "x1", "漢字"]


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, exact and near copies, and passages that documents share."""
    rng = random.Random(5)
    base = [_sentence(rng, rng.randrange(1, 150)) for _ in range(25)]
    passage = _sentence(rng, 60)
    texts = [None, None, "", " \n\t", "a", "a a a a a a", "b\x0bc", "x" * 900, "one two", "ONE  two"]
    texts += base + base[:8] + [t.replace(" ", "\n", 1) for t in base[:4]]
    texts += [t + " changed" for t in base[5:15]] + [t[:len(t) // 2] + passage + t for t in base[15:20]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with extra columns named like the operators' own."""
    return spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit(1).alias("n"), F.lit("x").alias("content"), F.lit(None).cast("string").alias("token"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _components(nodes, linked):
    root = {i: i for i in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in nodes}


def test_exact_groups(docs, rows, empty):
    plain = {i: (t or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\f\r"))) for i, t in rows}
    size = Counter(plain.values())
    expected = {}
    for i, _ in rows:
        keep = min((-len(t or ""), k) for k, t in rows if plain[k] == plain[i])[1]
        digest = hashlib.sha256(plain[i].encode()).hexdigest()
        expected[i] = (keep, size[plain[i]], i == keep, digest)
    assert _by_id(exact_dedup.exact_groups(docs)) == expected
    assert exact_dedup.exact_groups(empty).count() == 0


def test_repeated_strings_are_removed(docs, rows, empty):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    expected = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if t else 0
        expected[i] = (len(t), int(gone.sum()), runs, bytes(c for c, g in zip(t, gone, strict=False) if not g))
    found = {i: (*r[:3], bytes(r[3])) for i, r in _by_id(repeated_text.without_repeats(docs)).items()}
    assert found == expected
    assert repeated_text.without_repeats(empty).count() == 0


def test_shingle_groups(docs, rows, empty):
    sets = {}
    for i, t in rows:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").translate(
            dict.fromkeys(map(ord, "\t\n\x0b\f\r"), " ")).split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    roots = _components(list(sets), lambda a, b: sets[a] and (
        100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])))
    expected = {i: (len(s), roots[i]) for i, s in sets.items()}
    assert _by_id(shingle_join.linked_groups(docs, 4, 85)) == expected
    assert shingle_join.linked_groups(empty).count() == 0


def test_edit_distance_limit():
    rng = random.Random(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for k, y in enumerate(b, 1):
                new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (x != y)))
            row = new
        return row[-1]

    for _ in range(1500):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(20)))
        b = "".join(rng.choice("ab") for _ in range(rng.randrange(20)))
        for limit in (1, 2, 3):
            assert line_dedup.within_edits(a, b, limit) == (distance(a, b) <= limit)


def test_near_lines(spark, empty):
    line = "the river carries stones down to the sea"
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort"), (2, line.replace("river", "rivers") + "\nshirt"),
         (3, line.replace("stones", "tone") + "\n" + line), (4, None), (5, " \n")], "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.group_doc_id, r.group_line_no, r.n_places)
             for r in line_dedup.duplicate_lines(docs).collect()}
    assert found == {(1, 0): (1, 0, 2), (1, 1): (1, 1, 1), (2, 0): (1, 0, 1), (2, 1): (1, 1, 1), (3, 0): (1, 0, 1),
                     (3, 1): (1, 0, 2)}
    assert line_dedup.duplicate_lines(empty).count() == 0


def test_every_place_of_a_line_has_its_group(spark):
    docs = spark.createDataFrame([(1, "tide\nwater\ntide"), (2, "tide"), (3, "\nwater")], "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.group_doc_id, r.group_line_no, r.kept)
             for r in line_dedup.duplicate_lines(docs).collect()}
    assert found == {(1, 0): (1, 0, True), (1, 1): (1, 1, True), (1, 2): (1, 0, False),
                     (2, 0): (1, 0, False), (3, 1): (1, 1, False)}


def test_packing_is_gapless_and_tight(docs, rows, empty):
    vocabulary = packing.default_vocabulary()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    found = packing.pack_documents(docs, vocabulary, 64).toPandas()
    total = found.groupby("doc_id").length.sum().to_dict()
    assert total == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    placed = found.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert placed.sequence_id.nunique() <= 1.1 * found.length.sum() / 64 + 1
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_piece_ids_match_the_library(rows):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    codec, library = pieces.PieceCodec(model), SentencePieceProcessor(model_file=model)
    for text in [t or "" for _, t in rows] + ["thein" * 500, "  two  spaces ", "☃é\n"]:
        assert codec.encode(text) == library.encode(text)
        assert codec.decode(codec.encode(text)) == text


def test_documents_get_their_pieces_back(docs, rows, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    codec = pieces.PieceCodec(model)
    found = {r.doc_id: (r.ids, r.n_ids, r.decoded) for r in pieces.with_pieces(docs, model).collect()}
    assert found == {i: (codec.encode(t or ""), len(codec.encode(t or "")), t or "") for i, t in rows}
    assert pieces.with_pieces(empty, model).count() == 0


def test_toxic_texts_are_found_among_unseen_ones(spark, empty):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        toxic = i % 5 == 0
        insult = f" gruntle{rng.choice(['s', 'd', 'r', ''])} " if toxic else " "
        rows.append((i, _sentence(rng, 20) + insult + _sentence(rng, 20), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = _by_id(toxicity.score_toxicity(table, model))
    assert all(scores[i][1] == toxic for i, _, toxic in rows if i >= 300)
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_resampling_keeps_good_texts(spark, empty):
    rng = random.Random(4)
    rows = [(i, "$%#! " * 80 if i % 4 == 0 else _sentence(rng, 60)) for i in range(200)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = docs.where("doc_id % 4 != 0 AND doc_id < 100").select("doc_id")
    found = _by_id(quality.resample(docs, good))
    assert all(found[i][2] == (i % 4 != 0) for i in range(200)) and len(found) == len(rows)
    assert sum(r[2] for r in _by_id(quality.resample(docs, good, k=50)).values()) == 50
    assert quality.resample(empty, good).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.12 * rng.standard_normal(16)).tolist() for i in range(150)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(vectors[:152])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    roots = _components(range(152), lambda a, b: linked[a, b]) | {i: i for i in range(152, 156)}
    expected = {i: (int(linked[i].sum()) - 1 if i < 152 else 0, roots[i], roots[i] == i) for i in range(156)}
    assert _by_id(embedding_dedup.embedding_groups(df)) == expected


def test_embedding_links_between_tight_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = np.eye(16)[[0] * 20 + [1] * 20 + [5] * 20]
    centres[20:40] = 0.93 * np.eye(16)[0] + (1 - 0.93 ** 2) ** 0.5 * np.eye(16)[1]
    vectors = centres + 0.002 * rng.standard_normal((60, 16))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    expected = {i: (39, 0, i == 0) if i < 40 else (19, 40, i == 40) for i in range(60)}
    assert _by_id(embedding_dedup.embedding_groups(df)) == expected
    monkeypatch.setattr(embedding_dedup, "AUDIT_RECALL", 1.1)
    monkeypatch.setattr(embedding_dedup, "MAX_ROUNDS", 1)
    with pytest.raises(RuntimeError, match="incomplete"):
        embedding_dedup.embedding_groups(df)


def test_small_components_share_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 2)
    members = spark.range(40000).selectExpr("id", "id - id % 2 AS root", "1L AS copies", "array(1D) AS vector")
    sizes = embedding_dedup._placed(members).groupBy("part", "low", "high").count()
    assert sizes.agg(F.sum("count"), F.max("count") < 30).first() == (40000, True)


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><header>Top</header><div>Open from nine</div><main>"
            "<h1>Salt &amp; sand</h1><p>A <b>b</b>c{0}<br>d<p>e<form>q</form><div class='comments'><p>hi</div>"
            "<script>'</p>'</script></main><footer>F</footer>")
    plain = "<body><h2>Open from nine</h2><div>Story {0}</div><div>ends</div><ul><li>x{0}<li>y</ul>"
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [
        (8, None, None), (9, "http://b.example", "<body>plain<aside>no</aside>\n text")] + [
        (i, "http://c.example/", plain.format(i)) for i in range(10, 40)]
    found = _by_id(page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert found[9][1:] == ("plain text", 10) and found[8][1:] == ("", 0)
    assert all(found[i][1] == f"Salt & sand A bc{i} d e" for i in range(8))
    assert all(found[i][1] == f"Story {i} ends x{i} y" for i in range(10, 40))


@pytest.mark.parametrize("html,text", [
    ('<body class="no-sidebar"><article><p>Story 0</p></article></body>', "Story 0"),
    ('<body class="sidebar header"><p>Story 1</p></body>', "Story 1"),
    ('<div class="header-and-text"><article><p>Story 2</p></article></div>', "Story 2"),
    ("<p title=it's>One</p><p data-x = \"a>b\" class='x'>Two</p>", "One Two"),
    ('<p title="open>One</p>', "One"),
    ('<article>Text<div class="comment">Not this</div><div id="has-menu">this</div></article>', "Text this"),
    ("<p " + "a=b " * 5000 + "<", "<p " + "a=b " * 5000 + "<"),
    ("<body><div class='cookie-notice'>Only this</div></body>", ""),
    ("", ""),
])
def test_ordinary_pages_keep_their_text(html, text):
    assert page_text.main_text(html, set()) == text
