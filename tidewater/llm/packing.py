"""Packing documents into fixed-length token sequences.

Pieces of documents are grouped by length only: the histogram of lengths has
at most ``limit`` entries however large the corpus is, so the packing is
planned on the driver from the histogram. Patterns of two or three lengths
that fill a sequence exactly are enumerated, non-negative least squares fits
how often each is used, the rounded patterns take their pieces, and what is
left is packed longest first with the best-fitting pieces. Spark then gives
every piece its rank among those of equal length, and with it its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written
from tidewater.llm.word_tokens import word_tokenizer
from tidewater.session import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
FIT_STEPS = 300

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
)


def document_pieces(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``limit`` tokens.

    ``part`` and ``nth`` number the pieces of equal length within the task
    that made them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(vocabulary)
        part, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        width = 4 * limit
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id.tolist(), batch.text, strict=True):
                ids = tokenizer.encode(text) + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at:at + width]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(cut, PIECE_SCHEMA)


def _exact_patterns(lengths: np.ndarray, limit: int) -> np.ndarray:
    """Rows of two or three of the lengths, 0 for none, that sum to ``limit``."""
    there = np.zeros(limit + 1, bool)
    there[lengths] = True
    found = []
    for a in lengths:
        rest = limit - a
        b = lengths[(lengths <= a) & (lengths <= rest) & (2 * lengths >= rest)]
        c = rest - b
        fits = (c == 0) | there[c]
        found.append(np.column_stack([np.full(fits.sum(), a), b[fits], c[fits]]))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat count per pattern by non-negative least squares.

    Accelerated projected gradient; the matrix has three entries a column and
    is applied by gathering and counting.
    """
    size = len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, size) for k in range(3))
        total[0] = 0
        return total

    def gradient(x: np.ndarray) -> np.ndarray:
        error = used(x) - counts
        return error[patterns].sum(axis=1)

    # The largest eigenvalue of the normal matrix, by power iteration.
    v = np.ones(len(patterns))
    for _ in range(20):
        error = used(v)
        v = error[patterns].sum(axis=1)
        norm = np.linalg.norm(v)
        v /= norm
    step = 1 / (1.1 * norm)
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(0, ahead - step * gradient(ahead))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


@dataclass
class PackingPlan:
    """Places of pieces: ranks from ``first`` on of a length go to sequences from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int


def plan_packing(histogram: dict[int, int], limit: int) -> PackingPlan:
    """Plan sequences of at most ``limit`` tokens for a histogram of lengths."""
    counts = np.zeros(limit + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    left, taken = counts.copy(), np.zeros(limit + 1, np.int64)
    rows: list[tuple[int, int, int, int]] = []
    n = 0

    def use(pattern: list[int], times: int) -> None:
        nonlocal n
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], n, offset))
            taken[length] += times
            left[length] -= times
            offset += length
        n += times

    if left[limit]:
        use([limit], int(left[limit]))
    patterns = _exact_patterns(np.flatnonzero(left), limit)
    if len(patterns):
        repeats = np.rint(_fit_repeats(patterns, left.astype(float))).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if not repeats[k]:
                break
            pattern = [int(x) for x in patterns[k] if x]
            times = min(int(repeats[k]), *(int(left[x]) // pattern.count(x) for x in pattern))
            if times > 0:
                use(pattern, times)
    longest = limit
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        pattern, room = [longest], limit - longest
        while room:
            fitting = np.flatnonzero(left[1:room + 1])
            while len(fitting) and left[fitting[-1] + 1] <= pattern.count(fitting[-1] + 1):
                fitting = fitting[:-1]
            if not len(fitting):
                break
            pattern.append(int(fitting[-1]) + 1)
            room -= pattern[-1]
        use(pattern, min(int(left[x]) // pattern.count(x) for x in pattern))
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return PackingPlan(*table.T, n)


def pack_documents(
    docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids and a closing id 0; null or empty text is that
    one id. Documents longer than ``limit`` are cut into pieces of ``limit``
    tokens and a last, shorter one; no other document is cut. An empty table
    gives an empty result.

    Returns one row per piece: ``doc_id, piece, start`` (tokens of the document
    before it), ``length, ids_crc32`` (checksum of its little-endian 32-bit
    ids), ``sequence_id`` and ``offset`` (its place there, without gaps).
    """
    pieces = written(document_pieces(docs, vocabulary, limit), "token-pieces")
    made = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # One row per task and length, so no window holds more rows than there are tasks.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(made.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "length-ranks")
    histogram = {r.length: r.n for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(histogram, limit))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = plan.value
        shift = int(p.first.max(initial=0)).bit_length() + 1
        # A rank beyond the last start of its length still sorts before the next length.
        starts = (p.length << shift) + p.first
        for batch in batches:
            rank = (batch.pop("base") + batch.pop("nth")).to_numpy()
            clipped = np.minimum(rank, (1 << shift) - 1)
            at = np.searchsorted(starts, (batch.length.to_numpy() << shift) + clipped, "right") - 1
            yield batch.assign(sequence_id=p.sequence[at] + rank - p.first[at], offset=p.offset[at])

    return pieces.join(bases.drop("n"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "base", "nth",
    ).mapInPandas(place, (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
