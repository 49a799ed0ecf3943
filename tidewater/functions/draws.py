"""Repeatable pseudo-random draws keyed by a record's own key.

``F.rand(seed)`` depends on partitioning and row order, so a sample or split
built on it changes when the cluster or the file layout changes. The keyed
draw depends only on a seed and the record key: the first 8 hex digits of
the MD5 digest of ``seed || ':' || key``, read as an unsigned 32-bit integer
and divided by 2^32. It is a pure JVM expression, so it stays inside
whole-stage code generation and can run anywhere in a plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(seed: str, key: Column) -> Column:
    """Draw in [0, 1) from ``seed`` and the text form of ``key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(TWO_POW_32)


def example_key(file_path: Column, line_no: Column) -> Column:
    """Key of a LIBSVM example: ``file_path || ':' || line_no``."""
    return F.concat(file_path, F.lit(":"), line_no.cast("string"))
