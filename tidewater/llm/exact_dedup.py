"""Exact deduplication by sorting content.

Texts are equal when identical after deleting the white space characters
space and U+0009 to U+000D. Sampled splitters range-partition the rows by
content, Spark's external sort places equal texts next to each other, and each
text is compared in full with its neighbour.

The sort key is the beginning of the text, then its digest, then the id. The
id is part of it so that a large group of copies spreads over many partitions.
Only a partition's first and last group can continue in another partition;
those (two rows per partition) are combined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import written
from tidewater.session import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD_CHARS = 32
ROWS_OUT = 50_000

RUN_SCHEMA = (
    "doc_id long, keep_id long, group_size long, text_sha256 string, "
    "keep_points long, leads boolean, at_edge boolean"
)


def _group_rows(members: list[tuple[int, int]], digest: str, edge: bool) -> Iterator[pd.DataFrame]:
    """Rows of one group of equal texts; the longest original text stays."""
    points, keep = max((n, -i) for i, n in members)
    for start in range(0, len(members), ROWS_OUT):
        part = members[start:start + ROWS_OUT]
        yield pd.DataFrame({
            "doc_id": [i for i, _ in part],
            "keep_id": -keep,
            "group_size": len(members),
            "text_sha256": digest,
            "keep_points": points,
            "leads": [start + k == 0 for k in range(len(part))],
            "at_edge": edge,
        })


def _neighbour_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Group neighbouring equal texts of one sorted partition."""
    text, digest, members, first, out, rows = None, "", [], True, [], 0
    for batch in batches:
        for doc_id, points, sha, content in zip(
                batch.doc_id.tolist(), batch.points.tolist(), batch.sha, batch.content, strict=True):
            if content != text:
                if members:
                    for frame in _group_rows(members, digest, first):
                        out.append(frame)
                        rows += len(frame)
                    first = False
                    if rows >= ROWS_OUT or len(out) >= 2_000:
                        yield pd.concat(out)
                        out, rows = [], 0
                text, digest, members = content, sha, []
            members.append((doc_id, points))
    if members:
        out += _group_rows(members, digest, True)
    if out:
        yield pd.concat(out)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents with equal text and choose the one that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    text counts as empty, and all empty texts form one group. Of a group, the
    row with the most code points in its original text stays, then the
    smallest ``doc_id``. An empty table gives an empty result.

    Returns one row per document: ``doc_id, keep_id, group_size, kept,
    text_sha256`` (digest of the text without white space).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).cast("long").alias("points"),
        F.sha2(content, 256).alias("sha"),
        content.alias("content"),
    )
    head = F.substring("content", 1, HEAD_CHARS)
    ordered = (keyed.repartitionByRange(head, "sha", "doc_id")
               .sortWithinPartitions(head, "sha", "doc_id"))
    groups = written(ordered.mapInPandas(_neighbour_groups, RUN_SCHEMA), "equal-texts")

    across = (groups.where("at_edge AND leads").groupBy("text_sha256").agg(
        F.max_by("keep_id", F.struct("keep_points", -F.col("keep_id"))).alias("whole_keep"),
        F.sum("group_size").alias("whole_size")))
    whole = groups.join(F.broadcast(across), "text_sha256", "left")
    keep = F.coalesce("whole_keep", "keep_id")
    return whole.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of the documents table."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
