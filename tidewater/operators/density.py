"""Density maps that expose nobody: cells grow until enough devices share them.

The map is divided into square cells at levels 0 to 14, each level halving the
sides of the one before. Fixes are published in the smallest cell that enough
devices share on that day; what a cell holds back goes on to the cell around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.fixes import utc_day
from tidewater.session import run_folder

FINEST_LEVEL = 14
# Up to this level, the finest cells are brought together within regions; then within days.
REGION_LEVEL = 7
LEAST_DEVICES = 5

CELL = ["day", "level", "cell_lat", "cell_lon"]


def _at_level(part: str, level: int) -> Column:
    """A cell's row or column at a coarser level: two cells join into one at each step."""
    return F.expr(f"shiftright({part}, level - {level})")


def _coarser(cells: DataFrame, level: int, least: int) -> DataFrame:
    """Move the cells that hold back their fixes to ``level`` and join them; published ones stay."""
    held = F.col("devices") < least
    moved = cells.select(
        "day", *[F.when(held, _at_level(c, level)).otherwise(F.col(c)).alias(c) for c in ("cell_lat", "cell_lon")],
        F.when(held, F.lit(level)).otherwise(F.col("level")).alias("level"),
        "fixes", "ids", "region_lat", "region_lon")
    return moved.groupBy("day", "region_lat", "region_lon", "level", "cell_lat", "cell_lon").agg(
        F.sum("fixes").alias("fixes"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")).withColumn(
        "devices", F.size("ids").cast("long"))


def private_cells(fixes: DataFrame, least: int = LEAST_DEVICES) -> DataFrame:
    """Count fixes and devices per UTC day in cells that at least ``least`` devices share.

    ``fixes`` needs ``device_id``, ``ts``, ``latitude`` and ``longitude``, with
    usable positions and one row per fix. Cells of level k are 180 / 2^k degrees
    high and wide. Every fix is published once, at the finest level where it can
    be; fixes that lack company even at level 0 are left out. No rows give no cells.

    Returns ``day, level, cell_lat, cell_lon, fixes, devices``.

    The fixes are reduced to one row for each device in each of the finest
    cells, which partial sums do before the shuffle. From there on, a cell holds
    back fewer than ``least`` devices, so the lists of device ids stay short, the
    cells of a region fit one task and so do the regions of a day.
    """
    side = 180.0 / 2 ** FINEST_LEVEL
    path = run_folder(fixes.sparkSession, "devices-in-cells")
    fixes.groupBy(
        utc_day("ts").alias("day"), F.lit(FINEST_LEVEL).alias("level"),
        F.floor((F.col("latitude") + 90) / side).alias("cell_lat"),
        F.floor((F.col("longitude") + 180) / side).alias("cell_lon"), "device_id",
    ).agg(F.count("*").alias("fixes")).write.parquet(path)
    present = fixes.sparkSession.read.parquet(path)

    totals = present.groupBy(CELL).agg(F.sum("fixes").alias("fixes"), F.count("*").alias("devices"))
    alone = present.join(totals.where(F.col("devices") < least).select(CELL), CELL, "left_semi")
    cells = alone.groupBy(CELL).agg(F.sum("fixes").alias("fixes"), F.collect_list("device_id").alias("ids"))
    cells = cells.select(
        "*", F.size("ids").alias("devices"), _at_level("cell_lat", REGION_LEVEL).alias("region_lat"),
        _at_level("cell_lon", REGION_LEVEL).alias("region_lon")).repartition("day", "region_lat", "region_lon")
    for level in range(FINEST_LEVEL - 1, REGION_LEVEL - 1, -1):
        cells = _coarser(cells, level, least)
    cells = cells.withColumns({"region_lat": F.lit(0), "region_lon": F.lit(0)}).repartition("day")
    for level in range(REGION_LEVEL - 1, -1, -1):
        cells = _coarser(cells, level, least)
    columns = [*CELL, "fixes", "devices"]
    return totals.where(F.col("devices") >= least).select(columns).union(
        cells.where(F.col("devices") >= least).select(columns))
