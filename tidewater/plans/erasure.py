"""Erasing devices from stored backups, as a person may demand.

Backups are Avro folders, one for each snapshot. Only snapshots that hold a
record of the devices are rewritten, one after another:

1. The records that stay are written to a working folder beside the snapshots.
2. A note names the snapshot that is to be replaced.
3. The snapshot is replaced by the working folder's records.
4. The note and the working folder are emptied.

A run that stops before step 2 has changed nothing. One that stops later has
all remaining records in the working folder, and the next run starts by
completing the replacement. The working folder never holds erased records, and
it is empty between runs, so nothing survives there either. Run one erasure at
a time on a backup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import avro
from tidewater.sources import locations as loc

WORK_FOLDER = "_erasure"


def _rows(root: str) -> str:
    return f"{root}/{WORK_FOLDER}/rows"


def _note(root: str) -> str:
    return f"{root}/{WORK_FOLDER}/snapshot"


def snapshot_names(spark: SparkSession, root: str) -> list[str]:
    return sorted(name for name in loc.children(spark, root) if not name.startswith(("_", ".")))


def listed(device_ids: list[str]) -> Column:
    """Whether a record belongs to one of the devices; ids compare exactly."""
    return F.coalesce(F.col("device_id").isin(device_ids), F.lit(False))


def erased_rows(spark: SparkSession, root: str, device_ids: list[str]) -> dict[str, int]:
    """Records of the devices in each snapshot that has any.

    One scan over all snapshots that decodes only the device.
    """
    folders = [f"{root}/{name}" for name in snapshot_names(spark, root)]
    if not folders or not device_ids:
        return {}
    folder = F.regexp_extract(F.col("_metadata.file_path"), "([^/]+)/[^/]+$", 1)
    name = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    found = spark.read.schema("device_id string").format(avro.AVRO_FORMAT).load(folders)
    return dict(found.where(listed(device_ids)).groupBy(name).count().collect())


def _replace(spark: SparkSession, root: str, snapshot: str) -> None:
    """Steps 3 and 4; repeating them does no harm."""
    rows = avro.read(spark, _rows(root))
    avro.write(rows, f"{root}/{snapshot}")
    spark.createDataFrame([], "value string").write.mode("overwrite").text(_note(root))
    avro.write(spark.createDataFrame([], "device_id string"), _rows(root))


def complete_stopped_run(spark: SparkSession, root: str) -> str | None:
    """Finish the replacement that a stopped run had begun; returns its snapshot."""
    note = spark.read.text(_note(root)).first() if loc.committed(spark, _note(root)) else None
    if note is None:
        return None
    _replace(spark, root, note.value)
    return note.value


def erase_devices(spark: SparkSession, root: str, device_ids: list[str], report=print) -> dict[str, int]:
    """Erase all records of the devices from every snapshot under ``root``.

    Returns the number of erased records by snapshot. Snapshots without these
    devices keep their files; one that loses all its records stays as an empty,
    readable folder. Erasing again, or erasing an id that no record has,
    changes nothing.
    """
    resumed = complete_stopped_run(spark, root)
    if resumed is not None:
        report(f"{resumed}: completed the replacement of a stopped run")
    counts = erased_rows(spark, root, device_ids)
    for snapshot in sorted(counts):
        avro.write(avro.read(spark, f"{root}/{snapshot}").where(~listed(device_ids)), _rows(root))
        spark.createDataFrame([(snapshot,)], "value string").coalesce(1).write.mode("overwrite").text(_note(root))
        _replace(spark, root, snapshot)
        report(f"{snapshot}: erased {counts[snapshot]} records")
    return counts


def read_backups(spark: SparkSession, root: str) -> DataFrame:
    """The records of all snapshots."""
    return spark.read.format(avro.AVRO_FORMAT).load([f"{root}/{name}" for name in snapshot_names(spark, root)])
