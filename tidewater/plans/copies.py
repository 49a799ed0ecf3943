"""Dataset copies: verification, schema reports and incremental snapshot copies.

These functions take the source and destination as DataFrames or folders,
so they work on any Avro dataset the copy job moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.fixes import snapshot_number
from tidewater.sources import avro
from tidewater.sources import locations as loc
from tidewater.session import run_folder


def widen_small_ints(df: DataFrame) -> DataFrame:
    """Cast byte and short columns to int, as they come back from Avro."""
    cols = [F.col(f.name).cast("int").alias(f.name)
            if isinstance(f.dataType, (T.ByteType, T.ShortType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def _comparable(field: T.StructField):
    """A column value Spark can group and compare: maps become sorted entry arrays."""
    if isinstance(field.dataType, T.MapType):
        return F.array_sort(F.map_entries(F.col(field.name))).alias(field.name)
    return F.col(field.name)


def verify_copy(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Compare two datasets as multisets of rows.

    Rows are counted per distinct value of all columns (nulls equal; maps
    compared by their sorted entries) on
    each side; a full outer join of those counts gives the rows missing
    from the destination and the extra ones, with multiplicity. Both sides
    are aggregated before the join, so repeated rows never multiply.
    """
    src = widen_small_ints(source)
    dst = widen_small_ints(destination).select(*src.columns)
    key = F.struct(*[_comparable(f) for f in src.schema.fields]).alias("row")
    a = src.groupBy(key).agg(F.count(F.lit(1)).alias("a"))
    b = dst.groupBy(key).agg(F.count(F.lit(1)).alias("b"))
    joined = a.join(b, a["row"].eqNullSafe(b["row"]), "full_outer")
    ca, cb = F.coalesce(F.col("a"), F.lit(0)), F.coalesce(F.col("b"), F.lit(0))
    return joined.agg(
        F.coalesce(F.sum(ca), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(cb), F.lit(0)).cast("bigint").alias("destination_rows"),
        F.coalesce(F.sum(F.greatest(ca - cb, F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(cb - ca, F.lit(0))), F.lit(0)).cast("bigint").alias("extra"))


def schema_report(spark: SparkSession, source: DataFrame, copy: DataFrame) -> DataFrame:
    """Columns and Spark type names before and after a copy, flagging changes."""
    after = {f.name: f.dataType.simpleString() for f in copy.schema.fields}
    rows = []
    for i, f in enumerate(source.schema.fields, start=1):
        before = f.dataType.simpleString()
        now = after.get(f.name)
        rows.append((i, f.name, before, now, before != now))
    return spark.createDataFrame(
        rows, "position int, column_name string, source_type string, copy_type string, "
              "changed boolean")


def _snapshot_folders(spark: SparkSession, destination: str) -> dict[str, str]:
    """Committed snapshot folders of a destination, by snapshot name."""
    out = {}
    for name in loc.children(spark, destination):
        if name.startswith(("_", ".")):
            continue
        folder = f"{destination}/{name}"
        if loc.committed(spark, folder):
            out[name] = folder
    return out


def incremental_snapshot_copy(spark: SparkSession, source: DataFrame, destination: str) -> list[str]:
    """Copy every snapshot the destination lacks into its own folder.

    The destination holds one folder per snapshot, named like the backup
    folder. A snapshot counts as present only when its folder's write
    committed, so a copy stopped half way is redone whole on the next run
    (overwrite of that one folder) and never duplicated. Existing snapshots
    are left alone.

    The source is scanned once: the missing snapshots are staged in a run
    folder of their own, partitioned by snapshot, and each destination
    folder is then written from its staged partition alone (partition
    pruning), as its own committed write. Returns the snapshots copied.
    """
    present = set(_snapshot_folders(spark, destination))
    wanted = [r["snapshot"] for r in source.select("snapshot").distinct()
              .orderBy(snapshot_number("snapshot")).collect()]
    missing = [s for s in wanted if s not in present]
    if not missing:
        return missing
    staged = run_folder(spark, "snapshot-staging")
    (source.where(F.col("snapshot").isin(missing))
     .write.partitionBy("snapshot").format(avro.AVRO_FORMAT).save(staged))
    staged_schema = T.StructType(
        [f for f in widen_small_ints(source).schema.fields if f.name != "snapshot"]
        + [T.StructField("snapshot", T.StringType())])
    rows = (spark.read.schema(staged_schema).format(avro.AVRO_FORMAT)
            .option("basePath", staged).load(staged))
    for snap in missing:
        part = rows.where(F.col("snapshot") == snap).select(*source.columns)
        avro.write(part, f"{destination}/{snap}")
    return missing


def read_snapshot_copy(spark: SparkSession, destination: str) -> DataFrame:
    """All committed snapshot folders of an incremental copy, read back."""
    folders = sorted(_snapshot_folders(spark, destination).values())
    if not folders:
        raise ValueError(f"no committed snapshots under {destination}")
    return spark.read.format(avro.AVRO_FORMAT).load(folders)
