"""Operators on device location records restored from periodic backups.

Backups overlap: a fix can appear in two consecutive snapshots, and some
rows are stored twice verbatim. ``dedup_fixes`` reduces the records to one
row per ``fix_id``, from its earliest snapshot, as a single aggregation keyed
by ``fix_id``; keys spread evenly even when one device holds a large share
of all rows, because the device is not part of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import position_problem

# Backup snapshot folders are named by epoch seconds; compare them as numbers.
SNAPSHOT_ORDER = "decimal(38,0)"


def snapshot_number(col: str | Column = "snapshot") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(SNAPSHOT_ORDER)


def dedup_fixes(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``fix_id``: the row from its numerically smallest snapshot.

    ``min_by`` over a struct picks the whole winning row in the same
    aggregation that counts the copies, so the plan is one partial
    aggregation, one shuffle on ``fix_id`` and one final aggregation. Ties in
    the snapshot are broken by the full row for repeatability.
    """
    keep = [c for c in columns if c not in ("fix_id", "copies")]
    order = F.struct(snapshot_number("snapshot").alias("_s"), F.col("snapshot").alias("_raw"),
                     *[F.col(c) for c in keep if c != "snapshot"])
    row = F.struct(*[F.col(c) for c in keep])
    agg = records.groupBy("fix_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(row, order).alias("_row"))
    return agg.select("fix_id", "copies", *[F.col("_row").getField(c).alias(c) for c in keep])


def with_problem(fixes: DataFrame) -> DataFrame:
    """Append ``reason``: why the fix's position is unusable, or null if usable."""
    return fixes.withColumn("reason", position_problem(F.col("latitude"), F.col("longitude")))


def usable(fixes: DataFrame) -> DataFrame:
    """Fixes whose position can be used."""
    return fixes.where(position_problem(F.col("latitude"), F.col("longitude")).isNull())


def normalized_provider(col: str = "provider") -> Column:
    """Trimmed, lower-cased provider; null or empty becomes 'unknown'."""
    p = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(p.isNull() | (p == ""), F.lit("unknown")).otherwise(p)


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(col: str = "ts") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(col: str = "ts") -> Column:
    """Start of the UTC hour containing a timestamp."""
    hours = F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))
