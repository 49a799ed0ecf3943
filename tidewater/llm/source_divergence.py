"""How the wording of one source differs from other sources in the same language.

Every source of a language is a column of term counts over the language's
vocabulary. Most terms are rare, so the columns hold long stretches of equal
counts once terms with equal counts stand together. The columns are therefore
compared as runs: for two sources, their run borders are merged, and each
stretch adds its divergence once, times its length.

The vocabulary is cut into blocks of bounded size; tasks compare all sources
of a language within a block, and the sums over blocks are added up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written
from tidewater.session import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Counts that one block of the vocabulary holds, about.
BLOCK_CELLS = 200_000
# Distinct terms that a task counts before it hands them on.
KEPT_TERMS = 300_000
# Bytes of text that are searched for terms at once.
SPAN = 1 << 22

# ASCII letters, which are lower-cased before, and everything beyond ASCII.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^a-z\x80-\xff]")


def terms(text: str) -> Iterator[list[bytes]]:
    """All terms of a text in UTF-8, in lists of bounded length."""
    data = text.encode().lower()  # bytes.lower() changes A-Z only
    start = 0
    while start < len(data):
        gap = _BETWEEN.search(data, start + SPAN)
        end = gap.start() if gap else len(data)
        yield _TERM.findall(data, start, end)
        start = end


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source, partly summed."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pd.DataFrame]:
        for (lang, source), (places, holders) in found.items():
            if not places:
                continue
            yield pd.DataFrame({
                "lang": lang, "source": source, "term": [t.decode() for t in places],
                "n": list(places.values()), "docs": [holders[t] for t in places]})
        found.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.lang, batch.source, batch.text, strict=True):
            places, holders = found.setdefault((lang, source), (Counter(), Counter()))
            size -= len(places)
            distinct: set[bytes] = set()
            for part in terms(text):
                places.update(part)
                distinct.update(part)
            holders.update(distinct)
            size += len(places)
            if size > KEPT_TERMS:
                yield from flush()
                size = 0
    yield from flush()


def term_table(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The vocabulary: ``lang, term, total`` and ``sources``, an array of ``(source, n)`` by name.

    A term belongs to it if at least ``min_documents`` of the language's
    documents hold it. Null text, language and source count as empty.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt out by language and term, both groupings below need no further shuffle.
    by_source = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                 F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
            .where(F.col("docs") >= min_documents).select("lang", "term", "total", "sources"))


def share_column(count: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * kept))``, exact for any counts."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.call_function("div", scaled, F.nullif(total + 2 * kept, F.lit(0)).cast("decimal(20,0)"))
    return 1 + whole


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """The same as :func:`share_column`, by long division three digits at a time, which stays within 64 bits."""
    size = total + 2 * kept
    whole, rest = np.divmod(counts + 2, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return 1 + whole


def _runs(column: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])


def _compare_sources(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of sources within one block of the vocabulary."""
    out = []
    if len(terms):
        place = {name: k for k, name in enumerate(groups.source)}
        rows = sorted((([place[s] for s in names], list(counts), n) for names, counts, n in
                       zip(terms.names, terms.counts, terms.terms, strict=True)))
        # Equal rows were merged, so a row stands for as many terms as it had; borders are positions of terms.
        borders = np.cumsum([0, *(n for _, _, n in rows)])
        row_of = np.repeat(np.arange(len(rows)), [len(names) for names, _, _ in rows])
        source_of = np.concatenate([names for names, _, _ in rows])
        count_of = np.concatenate([counts for _, counts, _ in rows]).astype(np.int64)
        columns = []
        for k, total in enumerate(groups.total):
            column = np.zeros(len(rows), np.int64)
            column[row_of[source_of == k]] = count_of[source_of == k]
            starts = _runs(column)
            columns.append((starts, shares(column[starts], int(total), int(groups.kept[0]))))
        for a, (starts_a, p) in enumerate(columns):
            for b, (starts_b, q) in enumerate(columns[:a]):
                starts = np.union1d(starts_a, starts_b)
                x = p[np.searchsorted(starts_a, starts, "right") - 1]
                y = q[np.searchsorted(starts_b, starts, "right") - 1]
                length = np.diff(np.append(borders[starts], borders[-1]))
                out.append((key[0], groups.source[a], groups.source[b], int(((x - y) ** 2 // (x + y) * length).sum())))
    return pd.DataFrame(out, columns=["lang", "source", "item", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rank, for every source, the other sources and its own terms by divergence.

    Returns ``lang, source, part, item, value, rank``. Rows of part ``pair``
    name every other source of the language; rows of part ``term`` name the
    terms that the source uses more than its language does, the first ``top``.
    The divergence of two shares p and q is ``(p - q)^2 / (p + q)``, in
    billionths and rounded down. Null text, language and source count as
    empty; a source without terms is compared too, and in a language without
    vocabulary all values are 0. Repeated rows count as often as they occur.
    Other columns are ignored. An empty table gives an empty result.
    """
    vocabulary = written(term_table(docs, min_documents), "vocabulary")
    found = vocabulary.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = vocabulary.groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("total").alias("lang_total"), F.sum(F.size("sources")).alias("cells"))
    groups = written(
        docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
        .join(found, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0), "sources")

    # Terms with equal counts in all sources become one row, then go to blocks by hash.
    blocks = F.ceil(F.col("cells") / BLOCK_CELLS)
    merged = (vocabulary.groupBy("lang", "sources").agg(F.count("*").alias("terms"))
              .join(langs.select("lang", "cells"), "lang")
              .select("lang", F.pmod(F.xxhash64("sources"), blocks).alias("block"), "terms",
                      F.col("sources.source").alias("names"), F.col("sources.n").alias("counts")))
    members = groups.where("kept > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", "total", "kept")
    sums = (merged.groupBy("lang", "block").cogroup(members.groupBy("lang", "block"))
            .applyInPandas(_compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both_ways = sums.union(sums.select("lang", "item", "source", "value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(both_ways, ["lang", "source", "item"], "left").na.fill(0))

    own = vocabulary.select("lang", F.col("term").alias("item"), F.col("total").alias("lang_n"), F.inline("sources"))
    p = share_column(F.col("n"), F.col("total"), F.col("kept"))
    q = share_column(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    typical = own.join(groups, ["lang", "source"]).select("lang", "source", "item", p.alias("p"), q.alias("q")).where(
        "p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return _ranked(pairs, "pair").union(_ranked(typical, "term").where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources in the documents table."""
    return divergence(read_table(spark, tables_dir, "documents"))
