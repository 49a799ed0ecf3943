"""Near-duplicate lines by a segment-partition edit join.

Equal lines are grouped first. Two different lines within ``edits`` edits of
each other agree in at least one segment when the shorter is split into
``edits + 1`` segments, and that segment can only have moved a little. So the
segments of every line are indexed by length, number and content, every line
probes the index with the few substrings that can match, and candidates are
compared in full with a bit-parallel edit distance. Short lines may differ in
one edit only, as two could change their meaning. Lines that share a segment
with very many others are linked with each other by ``line_templates`` instead,
as their candidates would grow with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.fingerprints import Fingerprints
from tidewater.llm.line_templates import template_links
from tidewater.llm.tables import written
from tidewater.session import read_table

EDITS = 2
# Lines with fewer characters are near duplicates only within one edit, and the shortest only if equal.
SHORT_CHARS = 20
SHORTEST_CHARS = 3
# Lines that share a third of their text with more lines than this come from a common template.
TEMPLATE_LINES = 100


def edit_limit(length: np.ndarray, edits: int) -> np.ndarray:
    """How many edits may lie between a line of this length and a longer one."""
    return np.where(length >= SHORT_CHARS, edits, np.where(length >= SHORTEST_CHARS, min(edits, 1), 0))


def _segment(length: np.ndarray, number: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment; the last ones take the remainder."""
    size, longer = length // parts, length % parts
    start = number * size + np.maximum(0, number - (parts - longer))
    return start, size + (number >= parts - longer)


def _moves(number: int, longer: int, edits: int) -> range:
    """How far the first matching segment can have moved in a line that is longer by ``longer``.

    Each segment before it holds an edit, and so does each one after it, or an
    earlier segment or a later one would match as well.
    """
    after = edits - number
    return range(max(-number, longer - after), min(number, longer + after) + 1)


def line_keys(ids: np.ndarray, lines: list[str], edits: int, probe: bool) -> Iterator[pd.DataFrame]:
    """Keys of the segments of lines, or of the substrings that look for such segments."""
    text = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    prints = Fingerprints((text ^ (text >> 8) ^ (text >> 16)).astype(np.uint8))
    length = np.array([len(x) for x in lines])
    base = np.cumsum(length) - length
    for limit in range(1, edits + 1):
        for longer in range(limit + 1 if probe else 1):
            # The shorter line of a pair sets its limit and its segments.
            short = length - longer
            line = np.flatnonzero(edit_limit(short, edits) == limit)
            short = short[line]
            for number in range(limit + 1):
                start, size = _segment(short, number, limit + 1)
                for move in _moves(number, longer, limit) if probe else [0]:
                    at = start + move
                    fits = (at >= 0) & (at + size <= short + longer)
                    begin = (base[line] + at)[fits]
                    value = prints.of(begin, begin + size[fits]) ^ (short[fits] * (edits + 1) + number).astype(np.uint64)
                    yield pd.DataFrame({"key": (value * np.uint64(0x9E3779B97F4A7C15)).view(np.int64),
                                        "line_id": ids[line][fits]})


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether two texts are within ``limit`` edits, by Myers' bit-parallel distance.

    Common ends are cut off first, and only the diagonals that ``limit`` edits
    can reach are kept.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high and a[low] == b[low]:
        low += 1
    end = 0
    while end < high - low and a[len(a) - 1 - end] == b[len(b) - 1 - end]:
        end += 1
    a, b = a[low:len(a) - end], b[low:len(b) - end]
    if not a or not b:
        return len(a) + len(b) <= limit
    row = {k: k for k in range(min(limit, len(b)) + 1)}
    if len(a) <= 2 * limit + 1:
        # A short rest: the band covers it whole.
        for i, x in enumerate(a, 1):
            new = {}
            for k in range(max(0, i - limit), min(len(b), i + limit) + 1):
                new[k] = min(row.get(k, limit + 1) + 1, new.get(k - 1, limit + 1) + 1,
                             row.get(k - 1, limit + 1) + (x != b[k - 1]) if k else limit + 1)
            row = new
        return row.get(len(b), limit + 1) <= limit
    where: dict[str, int] = {}
    for k, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << k
    full, top, score = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for k, x in enumerate(b):
        match = where.get(x, 0)
        across = (((match & up) + up) ^ up) | match | down
        plus, minus = down | (~(across | up) & full), up & across
        score += bool(plus & top) - bool(minus & top)
        if score - (len(b) - k - 1) > limit:
            return False
        plus, minus = (plus << 1 | 1) & full, (minus << 1) & full
        up, down = minus | (~(across | plus) & full), plus & across
    return score <= limit


def template_lines(texts: DataFrame) -> DataFrame:
    """Lines that share their beginning, middle or end with more than ``TEMPLATE_LINES`` lines."""
    size = F.char_length("line")
    cuts = [F.floor(size * k / 3).cast("int") for k in range(4)]
    thirds = texts.select("line_id", "line", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("line", cuts[k] + 1, cuts[k + 1] - cuts[k])) for k in range(3)))).alias("third"))
    common = written(thirds.groupBy("third").count().where(F.col("count") > TEMPLATE_LINES).select("third"),
                     "common-thirds")
    if common.isEmpty():
        return texts.limit(0)
    return written(thirds.join(common, "third").select("line_id", "line").distinct(), "template-lines")


def duplicate_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Group the lines of all documents that lie within ``edits`` edits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines
    end at line feeds; lines of white space only and null texts have none.
    The shorter of two lines sets how many edits may lie between them: one under
    20 characters, none under 3. An empty table gives an empty result.

    Returns one row per place of a line: ``doc_id, line_no, content`` (the line's
    digest), ``n_places`` (of equal lines), ``n_chars``, ``group_doc_id`` and
    ``group_line_no`` (first place of any line of its group) and ``kept``, which
    holds for that first place only.
    """
    places = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(
        F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"[^ \t\r\x0B\f]"))
    places = places.withColumn("content", F.sha2("line", 256))
    # Written once, so that the numbers of the lines stay the same.
    lines = written(places.groupBy("content").agg(
        F.min(F.struct("doc_id", "line_no", "line")).alias("first"), F.count("*").alias("n_places")).select(
        F.monotonically_increasing_id().alias("line_id"), "content", "n_places", "first.*",
        F.char_length("first.line").alias("n_chars")), "distinct-lines")
    texts = lines.where(F.col("n_chars") >= SHORTEST_CHARS).select("line_id", "line")

    def keys(texts: DataFrame, probe: bool) -> DataFrame:
        def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield from line_keys(batch.line_id.to_numpy(), batch.line.tolist(), edits, probe)

        return texts.mapInPandas(split, "key long, line_id long")

    def sharing(probes: DataFrame, index: DataFrame) -> DataFrame:
        return keys(probes, True).withColumnRenamed("line_id", "a").join(
            keys(index, False).withColumnRenamed("line_id", "b"), "key").where("a != b").select("a", "b")

    alike = template_lines(texts) if edits <= 2 else texts.limit(0)
    if alike.isEmpty():
        pairs, links = sharing(texts, texts), None
    else:
        # Every pair but those of two template lines, whose links need no pairs.
        others = texts.join(alike.select("line_id"), "line_id", "left_anti")
        candidates, links = template_links(alike, lambda size: int(edit_limit(np.array(size), edits)))
        pairs = sharing(others, texts).union(sharing(alike, others)).union(candidates)
    # Once written, their size tells Spark whether the texts have to be shuffled to them.
    pairs = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                    "line-pairs")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shorter = np.minimum(batch.left.str.len(), batch.right.str.len())
            limits = edit_limit(shorter.to_numpy(), edits).tolist()
            near = [within_edits(x, y, k) for x, y, k in zip(batch.left, batch.right, limits, strict=True)]
            yield batch.loc[near, ["a", "b"]]

    near = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").mapInPandas(
        compare, "a long, b long")
    roots = connected_components(near.union(links) if links else near)
    # The first place of any line of a group names the group.
    member = lines.join(roots, lines.line_id == roots.node, "left").select(
        "content", "n_places", "n_chars", F.coalesce("root", "line_id").alias("root"),
        F.struct("doc_id", "line_no").alias("place"))
    first = member.groupBy("root").agg(F.min("place").alias("first"))
    groups = member.join(first, "root").select("content", "n_places", "n_chars", "first")
    return places.select("doc_id", "line_no", "content").join(groups, "content").select(
        "doc_id", "line_no", "content", "n_places", "n_chars", F.col("first.doc_id").alias("group_doc_id"),
        F.col("first.line_no").alias("group_line_no"),
        (F.struct("doc_id", "line_no") == F.col("first")).alias("kept"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate lines of the documents table."""
    return duplicate_lines(read_table(spark, tables_dir, "documents"))
