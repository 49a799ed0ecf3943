"""Removal of byte strings that also occur elsewhere in the corpus.

Every byte covered by a string of ``length`` bytes that starts at two or more
places is removed. Sorting all suffixes of a corpus would shuffle several
times its size, so suffixes are sorted by a sample: of the short grams inside
a string, the one with the smallest hash. Equal strings choose the same gram,
so neighbouring suffixes that chose one gram form an interval, and only
intervals that share their gram with another can hold repeats.

1. Intervals with the same gram are compared by a fingerprint of all their
   bytes. Where all are equal, every suffix in them is repeated.
2. Where they differ, one interval of each content is spread into its
   suffixes, and these are compared one by one.
3. The repeated suffixes of a document merge into runs of removed bytes.

Fingerprints have 64 bits. Every grouping aggregates before it shuffles and
returns the suffixes that occur once, so no group is ever gathered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.fingerprints import Fingerprints
from tidewater.llm.tables import written
from tidewater.session import read_table

REPEAT_BYTES = 200
GRAM_BYTES = 32
# Bytes that are fingerprinted at once; the working memory is about 50 times that.
CHUNK_BYTES = 500_000
# Suffixes are compared in so many shares, one after the other, so that only one lies on disk at a time.
SHARES = 2


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """A text in pieces of bounded size, and where each begins.

    Every 200-byte string lies whole in the one piece that it starts in.
    """
    for start in range(0, len(text) - REPEAT_BYTES + 1, CHUNK_BYTES):
        yield start, text[start:start + CHUNK_BYTES + REPEAT_BYTES - 1]


def _chunks(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined pieces of documents: bytes, ids, places in the documents, and where each piece starts (and the end)."""
    ids, places, texts, size = [], [], [], 0
    for doc_id, text in zip(batch.doc_id.tolist(), batch.text, strict=True):
        for place, piece in _pieces(text.encode()):
            if size and size + len(piece) > CHUNK_BYTES:
                yield _joined(ids, places, texts)
                ids, places, texts, size = [], [], [], 0
            ids.append(doc_id)
            places.append(place)
            texts.append(piece)
            size += len(piece)
    if ids:
        yield _joined(ids, places, texts)


def _joined(ids: list[int], places: list[int], texts: list[bytes]) -> tuple[np.ndarray, ...]:
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return np.frombuffer(b"".join(texts), np.uint8), np.array(ids), np.array(places), starts


def _intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Intervals of suffixes that chose the same gram."""
    window = REPEAT_BYTES - GRAM_BYTES + 1
    low = np.uint64(0xFFFFFFFF)
    for batch in batches:
        for buffer, ids, places, starts in _chunks(batch):
            prints = Fingerprints(buffer)
            grams = prints.grams(GRAM_BYTES)
            ordered = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
            chosen = (_smallest(ordered, window) & low).astype(np.int64)
            # The last start of a document lies REPEAT_BYTES before its end.
            here = np.ones(len(chosen), bool)
            for end in starts[1:-1]:
                here[end - REPEAT_BYTES + 1:end] = False
            change = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
            edges = np.flatnonzero(here[1:] != here[:-1]) + 1
            lo = np.unique(np.concatenate([[0], change, edges]))
            hi = np.append(lo[1:], len(chosen)) - 1
            lo, hi = lo[here[lo]], hi[here[lo]]
            doc = np.searchsorted(starts, lo, "right") - 1
            yield pd.DataFrame({
                "doc_id": ids[doc],
                "low": (lo - starts[doc] + places[doc]).astype(np.int32),
                "high": (hi - starts[doc] + places[doc]).astype(np.int32),
                "gram": grams[chosen[lo]].view(np.int64),
                "content": prints.of(lo, hi + REPEAT_BYTES).view(np.int64),
            })


def _suffixes(batches: Iterator[pd.DataFrame], share: int) -> Iterator[pd.DataFrame]:
    """Fingerprints of the suffixes in the given intervals of each document, those of one share."""
    def joined() -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("suffix", "doc_id", "at", "times"), map(np.concatenate, zip(*made, strict=True)),
                                     strict=True)))

    made, size = [], 0
    for batch in batches:
        for doc_id, text, spans in zip(batch.doc_id.tolist(), batch.text, batch.spans, strict=True):
            text = text.encode()
            first, last, times = (np.array([s[c] for s in spans]) for c in ("low", "high", "times"))
            for place, piece in _pieces(text):
                # No interval crosses the border of two pieces.
                inside = (first >= place) & (first < place + CHUNK_BYTES)
                if not inside.any():
                    continue
                prints = Fingerprints(np.frombuffer(piece, np.uint8))
                low = first[inside] - place
                n = last[inside] - place - low + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(low, n) + step
                suffix = prints.of(at, at + REPEAT_BYTES)
                ours = suffix % np.uint64(SHARES) == share
                at = at[ours]
                made.append((suffix[ours].view(np.int64), np.full(len(at), doc_id),
                             (at + place).astype(np.int32), np.repeat(times[inside], n)[ours]))
                size += len(at)
                if size >= CHUNK_BYTES:
                    yield joined()
                    made, size = [], 0
    if made:
        yield joined()


def _removed_runs(size: int, spans: list, single: np.ndarray | None) -> list[tuple[int, int]]:
    """Removed byte runs of a document of ``size`` bytes.

    Every suffix in ``spans`` is repeated, but for those that start at the places in ``single``.
    """
    repeated = np.zeros(size + 1, bool)
    for span in spans:
        repeated[span["low"]:span["high"] + 1] = True
    if single is not None:
        repeated[single] = False
    # Repeated suffixes lie REPEAT_BYTES before the end, so the last value is False.
    edges = np.flatnonzero(np.diff(repeated, prepend=False))
    low, end = edges[::2], edges[1::2] - 1 + REPEAT_BYTES
    apart = np.flatnonzero(low[1:] > end[:-1])
    if not len(low):
        return []
    return list(zip(low[np.append(0, apart + 1)].tolist(), end[np.append(apart, len(end) - 1)].tolist(), strict=True))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove the repeated strings of each document."""
    for batch in batches:
        rows = []
        for doc_id, text, spans, single in zip(
                batch.doc_id.tolist(), batch.text, batch.spans, batch.single, strict=True):
            text = text.encode()
            runs = [] if spans is None else _removed_runs(len(text), spans, single)
            kept, at = [], 0
            for low, high in runs:
                kept.append(text[at:low])
                at = high
            kept = b"".join([*kept, text[at:]])
            rows.append((doc_id, len(text), len(text) - len(kept), len(runs), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are judged as UTF-8 bytes; null text is empty, and texts under 200 bytes
    stay whole. Matches may overlap and lie in one document, but never cross
    documents, and all copies are removed. An empty table gives an empty result.

    Returns one row per document: ``doc_id, n_bytes, n_removed, n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes, which may begin
    or end within a character).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    intervals = docs.mapInPandas(
        _intervals, "doc_id long, low int, high int, gram long, content long")
    shared = intervals.groupBy("gram").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differs")
    ).where("n > 1").drop("n")
    live = written(intervals.join(shared, "gram").drop("gram"), "shared-intervals")

    # One interval of each content is spread; how often the content occurs counts for its suffixes.
    spans = written(live.where("differs").groupBy("content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "low", "high")).alias("first")
    ).groupBy("first.doc_id").agg(F.collect_list(F.struct("first.low", "first.high", "times")).alias("spans")),
        "interval-contents")
    spread = docs.join(spans, "doc_id").select("doc_id", "text", "spans")

    def single_suffixes(share: int) -> DataFrame:
        suffixes = spread.mapInPandas(
            lambda batches: _suffixes(batches, share), "suffix long, doc_id long, at int, times long")
        once = suffixes.groupBy("suffix").agg(
            F.sum("times").alias("times"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at")).where("times = 1")
        return written(once.groupBy("doc_id").agg(F.collect_list("at").alias("single")), "single-suffixes")

    single = functools.reduce(DataFrame.unionByName, map(single_suffixes, range(SHARES))).groupBy("doc_id").agg(
        F.flatten(F.collect_list("single")).alias("single"))
    ranges = live.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return docs.join(ranges.join(single, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", "text", "spans", "single").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Decode remaining bytes, without the parts of characters that a cut left."""
    return kept.map(lambda b: b.decode("utf-8", "ignore"))


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of the documents table leave of each document."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
