"""Fill-in-middle examples: a text cut at two word ends, with the middle moved last.

A text is a row of units: words with the white space before them, and white
space left over at the end. Both cuts fall on ends of units. The ends of a text
are kept as a compressed set: one container for every 65,536 characters, each
a sorted array, a bitmap or a list of runs, whichever is smallest, with the
number of ends before each container. A cut looks up its container by that
number and selects within it, so a text of any length costs a few bytes a word
at most and is read once, container by container.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Shares, in per cent, of texts that get cut, and of these the ones that start with the suffix.
CUT_SHARE = 50
SUFFIX_FIRST_SHARE = 80


class BoundarySet:
    """A set of ascending positions that finds its k-th member without listing them all."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        """``chunks[i]`` holds the ascending members of the i-th range of 65,536 positions, less its start."""
        self._containers = [self._packed(c) for c in chunks]
        self._before = np.cumsum([0, *(size for size, _, _ in self._containers)])

    @staticmethod
    def _packed(members: np.ndarray) -> tuple[int, str, np.ndarray]:
        breaks = np.flatnonzero(np.diff(members) != 1) + 1
        runs = len(breaks) + 1
        if 2 * runs < min(len(members), CONTAINER // 16):
            first = np.concatenate([[0], breaks])
            length = np.diff(np.append(first, len(members)))
            # Lengths less one, so that a full container fits 16 bits.
            return len(members), "runs", np.stack([members[first], length - 1]).astype(np.uint16)
        if len(members) <= CONTAINER // 16:
            return len(members), "array", members.astype(np.uint16)
        bits = np.zeros(CONTAINER, bool)
        bits[members] = True
        return len(members), "bitmap", np.packbits(bits, bitorder="little").view(np.uint64)

    def __len__(self) -> int:
        return int(self._before[-1])

    def select(self, k: int) -> int:
        """The k-th smallest member, from 0."""
        at = int(np.searchsorted(self._before, k, "right")) - 1
        _, kind, data = self._containers[at]
        k -= int(self._before[at])
        if kind == "array":
            local = data[k]
        elif kind == "runs":
            ends = np.cumsum(data[1].astype(np.int64) + 1)
            run = int(np.searchsorted(ends, k, "right"))
            local = data[0, run] + k - (ends[run - 1] if run else 0)
        else:
            ends = np.cumsum(np.bitwise_count(data), dtype=np.int64)
            word = int(np.searchsorted(ends, k, "right"))
            bits = np.flatnonzero(np.unpackbits(data[word:word + 1].view(np.uint8), bitorder="little"))
            local = word * 64 + bits[k - (ends[word - 1] if word else 0)]
        return at * CONTAINER + int(local)


def _end_chunks(text: str) -> Iterable[np.ndarray]:
    """Positions where a unit ends, and 0, in ranges of ``CONTAINER`` characters."""
    after_word = False
    for start in range(0, len(text) + 1, CONTAINER):
        codes = np.frombuffer(text[start:start + CONTAINER].encode("utf-32-le", "surrogatepass"), np.uint32)
        word = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
        ends = np.empty(len(codes) + (len(codes) < CONTAINER), bool)
        ends[:len(codes)] = ~word
        # The end of the text ends its last unit, white space included.
        ends[len(codes):] = True
        ends[0] &= after_word or not len(codes)
        ends[1:] &= word[:len(ends) - 1] | (np.arange(1, len(ends)) == len(codes))
        if start == 0:
            ends[0] = True
        yield np.flatnonzero(ends)
        after_word = bool(word[-1]) if len(word) else after_word


def unit_ends(text: str) -> BoundarySet:
    """0 and the end of every unit of a text, in characters."""
    return BoundarySet(_end_chunks(text))


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of units, and where the units that both draws fall on end, in order."""
    out = np.empty((len(texts), 3), np.int64)
    for row, (text, a, b) in enumerate(zip(texts, one, other, strict=True)):
        ends = unit_ends(text)
        n = len(ends)
        out[row] = n - 1, ends.select(min(a % n, b % n)), ends.select(max(a % n, b % n))
    return pd.DataFrame(out, columns=["n", "first", "second"])


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", part[1]).otherwise(part[2]), F.when(form == "psm", part[2]).otherwise(part[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Rearrange half of the texts: ``doc_id, n, form, prefix, middle, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``; plain texts stay as they are and have neither prefix
    nor middle. All draws come from a hash of the seed and ``doc_id``, so they
    do not depend on partitioning, and repeated rows get equal outputs. Null
    text counts as empty; empty texts and those that already hold a marker
    stay plain. A null ``doc_id`` draws like an empty one. Other columns are
    ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws).select(
        "*", F.pandas_udf(_cuts, "n long, first long, second long")("text", "draw0", "draw1").alias("cut"))
    plain = (F.col("text") == "") | (F.col("draw2") % 100 >= CUT_SHARE)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(marker))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    parts = cut.select(
        "doc_id", "text", F.col("cut.n").alias("n"),
        F.when(plain, "plain").when(F.col("draw3") % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm").alias("form"),
        F.substring("text", F.lit(1), first).alias("prefix"),
        F.substring("text", first + 1, second - first).alias("middle"),
        F.substring("text", second + 1, F.char_length("text")).alias("suffix"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(
                  F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    moved = F.col("form") != "plain"
    return parts.select("doc_id", "n", "form", F.when(moved, F.col("prefix")).alias("prefix"),
                        F.when(moved, F.col("middle")).alias("middle"), output.alias("output"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lengths and digests of the documents table's fill-in-middle examples."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
