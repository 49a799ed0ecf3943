"""Links between lines of large look-alike groups, without comparing all of them.

Lines made from one template share most of their text, yet may differ from each
other by more than a few edits. Their number of pairs grows with the square of
the group, so pairs are not formed here. Each line is followed along a few
sampled lines, the guides, from its start and from its end. Two lines first
differ where at least one of them leaves the guide. That line is written again
with the edit that could have made it leave; the same is done for the last
difference, seen from the end. Two lines lie within two edits exactly if one
text can be written from both with two edits in all. A line leaves its guides
few times, about the logarithm of their number, so it has few such variants.
Lines that share a longer beginning or end than any guide are few, and are
given back as candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import written

# Stands for any one character; lines hold no line feed.
ANY = "\n"
# One line in so many is a guide, up to a number that every task can hold.
LINES_A_GUIDE = 32
MOST_GUIDES = 10_000


def _common(a: str, b: str) -> int:
    """Length of the common beginning of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Guides:
    """Sampled texts, each below the earlier one that it follows the longest."""

    def __init__(self, texts: list[str]):
        self._below: dict[tuple[int, int, str], int] = {}
        self._texts = texts[:1]
        for text in texts[1:]:
            leaves, last = self.follow(text)
            if last is not None:
                self._below[last] = len(self._texts)
                self._texts.append(text)

    def follow(self, text: str) -> tuple[list[tuple[int, str]], tuple[int, int, str] | None]:
        """Places where a text leaves a guide, with the guide's character, and where it leaves the last one."""
        leaves, guide = [], 0
        while True:
            at = _common(text, self._texts[guide])
            if at == len(text) == len(self._texts[guide]):
                return leaves, None
            leaves.append((at, self._texts[guide][at:at + 1]))
            last = guide, at, text[at:at + 1]
            if last not in self._below:
                return leaves, last
            guide = self._below[last]


def _edits(left: str, guide: str) -> Iterator[tuple[int, str, int]]:
    """Edits at a place where a text leaves its guide: characters taken, text put there and cost."""
    if left:
        yield 1, "", 1
        yield 1, ANY, 0
    if guide:
        yield 0, guide, 1
    if left and guide:
        yield 1, guide, 1


def variants(line: str, starts: Guides, ends: Guides, limit: int) -> Iterator[tuple[str, int]]:
    """Texts within ``limit`` edits of a line that lines near it have as well, and their cost.

    An ``ANY`` costs nothing here, as it is one edit for both lines together.
    """
    size = len(line)
    first = [(at, at + taken, put, cost) for at, guide in starts.follow(line)[0]
             for taken, put, cost in _edits(line[at:at + 1], guide)]
    yield line, 0
    for at, after, put, cost in first:
        yield line[:at] + put + line[after:], cost
    if limit < 2:
        return
    for at, guide in starts.follow(line)[0]:
        # Two characters more or fewer in one place, where beginning and end overlap.
        if at + 2 <= size:
            yield line[:at] + line[at + 2:], 2
        if guide and at:
            yield line[:at] + guide + line[at - 1:], 2
    for back, guide in ends.follow(line[::-1])[0]:
        end = size - back
        for taken, put, cost in _edits(line[end - 1:end] if end else "", guide):
            tail = put + line[end:]
            yield line[:end - taken] + tail, cost
            for at, after, other, more in first:
                if after <= end - taken:
                    yield line[:at] + other + line[after:end - taken] + tail, cost + more


def _digest(kind: str, text: str) -> bytes:
    return hashlib.blake2b(f"{kind} {text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _keys(line: str, starts: Guides, ends: Guides, limits: set[int]) -> Iterator[tuple[bytes, int, int]]:
    """Keys that near lines share, with the cost of each and the most that two lines may spend on it.

    A cost of -1 marks the lines that leave their last guide alike.
    """
    for limit in limits:
        least: dict[str, int] = {}
        for text, cost in variants(line, starts, ends, limit):
            least[text] = min(cost, least.get(text, cost))
        for text, cost in least.items():
            room = limit - text.count(ANY)
            if cost <= room:
                yield _digest(str(limit), text), cost, room
    for kind, guides, text in ("start", starts, line), ("end", ends, line[::-1]):
        last = guides.follow(text)[1]
        if last and last[2]:
            yield _digest(kind, text[:last[1] + 1]), -1, 0


def template_links(lines: DataFrame, limit_of: Callable[[int], int]) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs ``a, b`` still to be compared, and links ``a, b`` between near lines.

    ``lines`` holds distinct lines, ``line_id`` and ``line``; ``limit_of`` gives
    the edits, two at most, that may lie between a line of some length and a
    longer one. Together both results connect all lines that near pairs connect.
    """
    number = min(MOST_GUIDES, lines.count() // LINES_A_GUIDE + 1)
    guides = [r.line for r in lines.orderBy(F.xxhash64("line"), "line").limit(number).collect()]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, ends = Guides(guides), Guides([x[::-1] for x in guides])
        for batch in batches:
            for line_id, line in zip(batch.line_id, batch.line, strict=True):
                # A line may be the longer one of a pair with a smaller limit.
                limits = {limit_of(len(line)), limit_of(len(line) - 1)} - {0}
                found = pd.DataFrame(_keys(line, starts, ends, limits), columns=["key", "cost", "room"])
                yield found.assign(line_id=line_id)[["key", "line_id", "cost", "room"]]

    keys = written(lines.repartition("line_id").mapInPandas(
        split, "key binary, line_id long, cost int, room int"), "line-variants")
    last = keys.where("cost < 0").select("key", "line_id")
    candidates = last.toDF("key", "a").join(last.toDF("key", "b"), "key").where("a < b").select("a", "b")
    shared = keys.where("cost >= 0")
    # All lines of a key are linked to the one that spends least on it.
    least = shared.groupBy("key").agg(F.min(F.struct("cost", "line_id")).alias("least"), F.count("*").alias("n")).where(
        "n > 1")
    links = shared.join(least, "key").where("line_id != least.line_id AND cost + least.cost <= room").select(
        F.col("line_id").alias("a"), F.col("least.line_id").alias("b"))
    return candidates, links.distinct()
