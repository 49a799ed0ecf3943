"""Linking documents by the Jaccard similarity of their word shingles.

A matrix of tokens (shingles) against groups of documents bounds how much a
document can share with any group before a pair is compared:

1. Documents with the same shingle set form one group. A token found in one
   group only is shared with nobody; a document with too many of those links
   with no other set. A fixed part of the token space suffices to rule out
   most documents this way; the rest are judged on all their tokens.
2. Of each remaining document the rarest shared tokens are kept, as many as
   any partner must hit at least once. For each token, documents are compared
   with the most typical one, which collects near copies into groups.
3. Against every other group, a document's shared tokens and the sizes within
   the group bound the overlap. Only groups that qualify are opened and their
   members compared in full.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import written
from tidewater.session import read_table

SHINGLE_WORDS = 4
PERCENT = 85
# Bytes of a text that are split into words at once, and words whose fingerprints a worker keeps.
CHUNK_BYTES = 1_000_000
KEPT_WORDS = 200_000
# The part of the token space that rules out most documents.
FIRST_PART = 0.25

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


class WordPrints:
    """Fingerprints of words; those met before are kept, up to a number."""

    def __init__(self):
        self._known: dict[bytes, int] = {}

    def _learn(self, words: set[bytes]) -> None:
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        for word in words:
            if word not in self._known:
                self._known[word] = xxhash.xxh3_64_intdigest(word)

    def of(self, text: bytes) -> np.ndarray:
        """Fingerprints of all words of a text, a bounded piece of it at a time."""
        pieces, start = [], 0
        while start < len(text):
            gap = _SPACE.search(text, start + CHUNK_BYTES)
            end = gap.start() if gap else len(text)
            words = text[start:end].split()
            self._learn(set(words))
            pieces.append(np.fromiter(map(self._known.__getitem__, words), np.uint64, len(words)))
            start = end
        return np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)


@functools.cache
def word_prints() -> WordPrints:
    """One for each Python worker, kept between tasks."""
    return WordPrints()


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct shingle fingerprints of a text."""
    # bytes.lower() changes A-Z only, and bytes.split() knows the six white space characters of ASCII.
    word = word_prints().of(text.encode().lower())
    if len(word) >= words:
        shingle = word[:len(word) - words + 1].copy()
        for k in range(1, words):
            shingle = _mixed(shingle) + word[k:len(word) - words + 1 + k]
        return np.unique(_mixed(shingle))
    value = np.array([len(word)] * min(1, len(word)), np.uint64)
    for k in range(len(word)):
        value = _mixed(value) + word[k:k + 1]
    return _mixed(value)


def _sets(batch: pd.DataFrame, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Ids and shingle sets of a batch."""
    for doc_id, text in zip(batch.doc_id.tolist(), batch.text, strict=True):
        yield doc_id, shingle_set(text, words)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``a, b`` pairs whose sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b")


def linked_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` per cent in common.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of characters other than space and U+0009 to U+000D, with A to Z
    in lower case. A set holds the distinct shingles of ``words`` words, or the
    whole sequence if it is shorter. Null texts and those without words have an
    empty set and link with nothing. An empty table gives an empty result.

    Returns one row per document: ``doc_id, n_shingles`` and ``component_id``,
    the smallest ``doc_id`` reachable by links, itself included.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    cut = np.uint64(int(FIRST_PART * 2 ** 64))

    def content_of(tokens: np.ndarray) -> int:
        return int(_mixed(tokens).sum(dtype=np.uint64).view(np.int64))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, len(s), content_of(s)) for i, s in _sets(batch, words)]
            yield pd.DataFrame(rows, columns=["doc_id", "n", "content"])

    def first_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(content_of(s), s[:np.searchsorted(s, cut)].view(np.int64)) for _, s in _sets(batch, words)]
            yield pd.DataFrame(rows, columns=["content", "part"])

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, s.view(np.int64)) for i, s in _sets(batch, words)]
            yield pd.DataFrame(rows, columns=["doc_id", "tokens"])

    profiles = written(docs.mapInPandas(
        profile, "doc_id long, n long, content long"), "shingle-profiles")
    # Tokens are computed again where they are needed: they take more room than the texts.
    alone = (docs.mapInPandas(first_part, "content long, part array<long>")
             .select("content", F.explode("part").alias("token"))
             .groupBy("token").agg(F.min("content").alias("content"), F.max("content").alias("last"))
             .where("content = last").groupBy("content").agg(F.count("*").alias("alone")))
    # A partner holds at least this many of a document's n tokens.
    need = F.expr(f"({percent} * n + 99) div 100")
    classes = written(profiles.where("n > 0").groupBy("content", "n").agg(
        F.min("doc_id").alias("doc_id")), "shingle-classes")
    left = classes.join(alone, "content", "left").where(F.coalesce("alone", F.lit(0)) <= F.col("n") - need)
    sets = written(docs.join(left.select("doc_id"), "doc_id").mapInPandas(
        tokens, "doc_id long, tokens array<long>"), "shingle-sets")

    cells = sets.select("doc_id", F.explode("tokens").alias("token"))
    holders = written(cells.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")), "token-holders")
    sizes = (sets.select("doc_id", F.size("tokens").cast("long").alias("n"))
             .join(holders.where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone")),
                   "doc_id", "left").fillna(0, ["alone"]).where(F.col("alone") <= F.col("n") - need))
    rare = (cells.join(holders.where("holders > 1").select("token", "holders"), "token")
            .groupBy("doc_id").agg(F.sum("holders").alias("common"),
                                   F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
            .join(sizes, "doc_id")
            .select("doc_id", "n", "alone", (F.col("common") / F.col("n")).alias("common"), F.posexplode(F.slice(
                "shared", F.lit(1), (F.col("n") - need + 1 - F.col("alone")).cast("int"))).alias("at", "cell")))
    # Tokens before this one in the common order, which no partner that meets here first can share.
    matrix = written(rare.select("doc_id", "n", "alone", (F.col("alone") + F.col("at")).alias("before"), "common",
                                 F.col("cell.token").alias("token")), "token-rows")

    # The document whose tokens are the commonest has the fewest changes of its own.
    typical = matrix.groupBy("token").agg(F.max(F.struct("common", "doc_id")).alias("typical"))
    near = matrix.join(typical, "token").select(
        F.col("doc_id").alias("a"), F.col("typical.doc_id").alias("b")).where("a != b").distinct()
    links = written(_verified(near, sets, percent), "near-links")
    roots = connected_components(links)

    grouped = matrix.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    grouped = written(grouped, "grouped-rows")
    groups = grouped.groupBy("token", F.col("root").alias("group"), F.col("n").alias("size")).agg(
        F.min("before").alias("least"))

    def fits(missed: str) -> Column:
        """Sharing x tokens, two sets of sizes n and m are similar if 100 x >= percent (n + m - x)."""
        return (100 + percent) * F.least(F.col("n") - F.col(missed), F.col("size") - F.col("least")) >= (
            percent * (F.col("n") + F.col("size")))

    # Similar sets pass at the first token that they share; most later ones fail, so few pairs come up twice.
    opened = grouped.join(groups, "token").where((F.col("root") < F.col("group")) & fits("before")).select(
        "doc_id", "n", "alone", "group", "size").distinct()
    members = grouped.select(
        F.col("doc_id").alias("b"), F.col("root").alias("group"), F.col("n").alias("size"),
        F.col("alone").alias("least")).distinct()
    across = opened.join(members, ["group", "size"]).where(fits("alone")).select(
        F.col("doc_id").alias("a"), "b").distinct()
    links = links.union(_verified(across, sets, percent))

    roots = connected_components(links)
    named = classes.join(roots, classes.doc_id == roots.node, "left").select(
        "content", "n", F.coalesce("root", "doc_id").alias("component"))
    return profiles.join(named, ["content", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies in the documents table: 85 per cent of four-word shingles in common."""
    return linked_groups(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, PERCENT)
