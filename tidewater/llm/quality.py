"""Quality filtering by importance resampling.

Two generative models of hashed character n-grams are counted, one over good
example texts and one over all texts. The log ratio of their likelihoods is a
text's importance weight: how much likelier it is as a good text than as any
text of the corpus. Gumbel noise, fixed by the document's id, turns choosing
the k largest sums of weight and noise into sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import small_footprint, written
from tidewater.session import read_table

GRAM_BYTES = 4
BUCKET_BITS = 15
# Good example texts: at most so many labelled documents, chosen by a hash of their id.
MAX_EXAMPLES = 20_000
# The n-grams of a text depend on each other: a longer text counts as this many.
FULL_GRAMS = 200
# Counts added to both sides of each ratio, so that rare n-grams tell little.
SMOOTHING = 4.0
# Weight below which a text is not expected among good ones, in natural log units.
# Gumbel noise hardly ever falls below -3, so texts well above it lose no place to noise.
LEAST_WEIGHT = -40.0
CHUNK_BYTES = 1_000_000
_MULTIPLIER = np.uint32(2654435761)


def _chunks(ids: list, texts: list[bytes]) -> Iterator[tuple[list, list[bytes]]]:
    """Slices of a batch with a bounded number of bytes, one text at least."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield ids[start:k], texts[start:k]
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield ids[start:], texts[start:]


def _gram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts, and where each text's n-grams start.

    A text gets a line break at each end, so that a short one has n-grams too.
    """
    joined = np.frombuffer(b"".join(b"\n\n" + t + b"\n\n" for t in texts), np.uint8)
    sizes = np.array([len(t) + 4 for t in texts])
    grams = joined[:len(joined) - GRAM_BYTES + 1].astype(np.uint32)
    for k in range(1, GRAM_BYTES):
        grams = (grams << np.uint32(8)) | joined[k:len(joined) - GRAM_BYTES + 1 + k]
    buckets = (grams * _MULTIPLIER) >> np.uint32(32 - BUCKET_BITS)
    # No n-gram reaches from one text into the next.
    across = np.cumsum(sizes)[:-1, None] - np.arange(1, GRAM_BYTES)
    buckets = np.delete(buckets, across.ravel())
    return buckets.astype(np.int32), np.concatenate([[0], np.cumsum(sizes - GRAM_BYTES + 1)[:-1]])


def gram_log_ratios(docs: DataFrame, examples: DataFrame) -> np.ndarray:
    """Log likelihood ratio of each n-gram bucket, good texts against all texts.

    ``examples`` holds the ``doc_id`` of good texts, a bounded number.
    """
    marked = docs.join(
        F.broadcast(examples.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = 1 << BUCKET_BITS
        totals = np.zeros((2, n), np.int64)
        for batch in batches:
            for good in (False, True):
                texts = [t.encode() for t in batch.text[batch.good == good]]
                for _, part in _chunks(texts, texts):
                    totals[int(good)] += np.bincount(_gram_buckets(part)[0], minlength=n)
        used = np.flatnonzero(totals.sum(axis=0))
        yield pd.DataFrame({"bucket": used, "other": totals[0, used], "good": totals[1, used]})

    with small_footprint(docs.sparkSession):
        counts = (marked.select(
            F.coalesce("text", F.lit("")).alias("text"), F.coalesce("good", F.lit(False)).alias("good"))
            .mapInPandas(count, "bucket int, other long, good long")
            .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("good").alias("good"))
            .toPandas())
    good, every = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    good[counts.bucket] = counts.good
    every[counts.bucket] = counts.good + counts.other
    expected = every * (good.sum() / max(1.0, every.sum()))
    return np.log((good + SMOOTHING) / (expected + SMOOTHING))


def importance_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in _chunks(batch.doc_id.tolist(), [t.encode() for t in batch.text]):
                buckets, starts = _gram_buckets(texts)
                n = np.diff(np.append(starts, len(buckets)))
                sums = np.add.reduceat(shared.value[buckets], starts)
                yield pd.DataFrame({"doc_id": ids, "log_weight": sums * np.minimum(1, FULL_GRAMS / n)})

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(weigh, "doc_id long, log_weight double")


def _kth_largest(keyed: DataFrame, k: int) -> float:
    """The k-th largest ``sample_key``, by narrowing an interval with histograms."""
    low, high = keyed.agg(F.min("sample_key"), F.max("sample_key")).first()
    bins = 4096
    while True:
        inside = keyed.where(F.col("sample_key").between(low, high))
        width = (high - low) / bins
        if width <= 1e-12 * max(1.0, abs(low), abs(high)):
            return low
        at = F.least(F.lit(bins - 1), F.floor((F.col("sample_key") - low) / width)).alias("at")
        for found in sorted(inside.groupBy(at).agg(
                F.count("*").alias("n"), F.min("sample_key").alias("low"),
                F.max("sample_key").alias("high")).collect(), key=lambda r: -r["at"]):
            if k <= found.n:
                low, high = found.low, found.high
                break
            k -= found.n
        if k == 1:
            return high
        if k == found.n:
            return low


def resample(docs: DataFrame, examples: DataFrame, k: int | None = None) -> DataFrame:
    """Sample ``k`` documents by importance weight, without replacement.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    text counts as empty. ``examples`` holds the ``doc_id`` of good texts; of
    more than 20,000, a repeatable choice is used. Without ``k``, as many
    documents are taken as have a weight that good texts can have. An empty
    table gives an empty result; without examples, all weights are near zero.

    Returns one row per document: ``doc_id, log_weight, sample_key`` (weight
    plus Gumbel noise) and ``sampled``.
    """
    chosen = (examples.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = importance_weights(docs, gram_log_ratios(docs, chosen))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 12) + 0.5) / F.lit(2.0 ** 52)
    keyed = written(
        weights.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(draw))), "sample-keys")
    if k is None:
        k = keyed.where(F.col("log_weight") >= LEAST_WEIGHT).count()
    if not k:
        return keyed.withColumn("sampled", F.lit(False))
    total = keyed.count()
    least = _kth_largest(keyed, k) if k < total else float("-inf")
    return keyed.withColumn("sampled", F.col("sample_key") >= least)


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good."""
    return labels.where("quality = 1").select("doc_id")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table, resampled towards the documents labelled as good."""
    return resample(read_table(spark, tables_dir, "documents"),
                    good_documents(read_table(spark, tables_dir, "labels")))
