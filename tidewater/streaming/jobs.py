"""Structured Streaming jobs over files landing in a folder.

Every job keeps a checkpoint, so a restart resumes exactly after the last
committed micro-batch. Sinks are idempotent per batch id: a replayed batch
rewrites the same output, so restarts neither lose nor repeat rows.

Keyed result tables are versioned folders ``v=<batch id>``: each batch
merges its updates into the latest committed version below its own id and
writes its own version; readers take the greatest committed version, so
they never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.geo import position_problem
from tidewater.operators import fixes as fx
from tidewater.operators.models import predict_with
from tidewater.sources import avro, libsvm
from tidewater.sources import locations as loc


def _run(writer) -> None:
    """Start a query that processes everything available, then wait for it."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _source(spark: SparkSession, folder: str, schema: T.StructType,
            max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _classified(lines: DataFrame) -> DataFrame:
    """Classify landing LIBSVM lines on all cores.

    Parsing a line takes far longer than moving it, and one landed file may be a
    single task, so the lines are dealt out first.
    """
    return libsvm.classify(lines.repartition("file_path", "line_no"))


# ----------------------------------------------------------- keyed tables

def latest_committed(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    best = None
    for name in loc.children(spark, root):
        if not name.startswith(loc.VERSION_PREFIX):
            continue
        tail = name[len(loc.VERSION_PREFIX):]
        if not tail.isdigit():
            continue
        n = int(tail)
        if below is not None and n >= below:
            continue
        if (best is None or n > best) and loc.committed(spark, f"{root}/{name}"):
            best = n
    return best


def merge_keyed(spark: SparkSession, root: str, updates: DataFrame, batch_id: int,
                key: list[str], order: Column) -> None:
    """Upsert ``updates`` into the keyed table at ``root`` as version ``batch_id``.

    For each key the row with the greatest ``order`` wins, so merging is
    idempotent and order-independent; a replayed batch reads the same
    earlier version and rewrites the same result. Keys that the updates named
    are marked and keep their earlier row, see :func:`changed_rows`.
    """
    cols = [c for c in updates.columns if c not in key]
    incoming = updates.select(*key, F.struct(*cols).alias("_row"), order.alias("_order"), F.lit(True).alias("_updated"))
    prev = latest_committed(spark, root, below=batch_id)
    if prev is not None:
        old = spark.read.parquet(loc.version_folder(root, prev)).select(*key, "_row", "_order")
        incoming = old.withColumn("_updated", F.lit(False)).unionByName(incoming)
    before = F.first(F.when(~F.col("_updated"), F.col("_row")), ignorenulls=True)
    merged = incoming.groupBy(*key).agg(
        F.max_by("_row", "_order").alias("_row"), F.max("_order").alias("_order"),
        F.bool_or("_updated").alias("_updated"), F.when(F.bool_or("_updated"), before).alias("_before"))
    merged.write.mode("overwrite").parquet(loc.version_folder(root, batch_id))


def changed_rows(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Rows that a batch's merge took out of a keyed table (``sign`` -1) and put in (1).

    A key whose row stayed the same gives both.
    """
    merged = spark.read.parquet(loc.version_folder(root, batch_id)).where("_updated")
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("row")),
                    F.struct(F.lit(1).alias("sign"), F.col("_row").alias("row")))
    return merged.select(F.inline(sides)).where(F.col("row").isNotNull()).select("sign", "row.*")


def read_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of a keyed table."""
    v = latest_committed(spark, root)
    if v is None:
        raise ValueError(f"no committed version under {root}")
    return spark.read.parquet(loc.version_folder(root, v)).select("*", "_row.*").drop(
        "_row", "_order", "_updated", "_before")


# ------------------------------------------------------------ the jobs

def avro_copy_stream(spark: SparkSession, source: str, schema: T.StructType,
                     destination: str, checkpoint: str, max_files: int | None = None) -> None:
    """Copy arriving files' rows to an Avro folder, each row exactly once.

    The file sink records committed files in its metadata log; Spark readers
    of the destination only see files of committed batches.
    """
    rows = _source(spark, source, schema, max_files)
    _run(rows.writeStream.format(avro.AVRO_FORMAT).option("path", destination)
         .option("checkpointLocation", checkpoint))


def latest_fix_stream(spark: SparkSession, source: str, schema: T.StructType,
                      table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep each device's most recent usable fix in a table keyed by device_id.

    A streaming aggregation keeps the best fix per device in the state
    store; each batch upserts the devices it changed. A fix replaces the
    stored one only with a greater (ts, fix_id), so late arrivals never
    overwrite newer positions.
    """
    rows = _source(spark, source, schema, max_files)
    usable = rows.where(position_problem(F.col("latitude"), F.col("longitude")).isNull())
    best = usable.groupBy("device_id").agg(
        F.max_by(F.struct("fix_id", "ts"), F.struct("ts", "fix_id")).alias("f"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("device_id", "f.fix_id", "f.ts")
        merge_keyed(spark, table, updates, batch_id, ["device_id"],
                    F.struct("ts", "fix_id"))

    _run(best.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint))


def file_profile_stream(spark: SparkSession, source: str, schema: T.StructType,
                        table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Running per-file counts of landed, skipped, valid and invalid lines.

    Each landed row is classified on its own; the running totals live in
    the streaming state and every batch upserts the files it changed.
    """
    rows = _classified(_source(spark, source, schema, max_files))
    totals = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == libsvm.SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == libsvm.VALID).alias("valid"),
        F.count_if(F.col("status") == libsvm.INVALID).alias("invalid"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(spark, table, batch, batch_id, ["file_path"], F.col("lines"))

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint))


def scoring_stream(spark: SparkSession, source: str, schema: T.StructType, model: dict,
                   output: str, quarantine: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Score landing LIBSVM lines with a fixed model; append predictions.

    Lines are judged one by one with the LIBSVM rules; a line with an index
    beyond the model's width is invalid. Each batch writes its predictions
    and quarantined lines to folders named by the batch id, replaced as a
    whole if the batch is replayed.
    """
    width = int(model["num_features"])
    rows = _classified(_source(spark, source, schema, max_files))
    too_wide = F.coalesce(F.array_max("indices") > F.lit(width), F.lit(False))
    rows = rows.withColumn("reason", F.when(F.col("status") == libsvm.VALID,
                                            F.when(too_wide, F.lit("width")))
                           .otherwise(F.col("reason")))
    ok = (F.col("status") == libsvm.VALID) & F.col("reason").isNull()
    features = libsvm.dense_features(F.col("indices"), F.col("vals"), width)
    prediction = predict_with(features, model["intercept"], list(model["coefficients"]))

    place = ["file_path", "line_no", "landed_at"]
    bad = F.col("reason").isNotNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the kept rows, so that every line is parsed once.
        judged = batch.select(*place, "label", F.when(ok, prediction).alias("prediction"),
                              F.when(bad, F.col("line")).alias("line"), "reason", ok.alias("ok")).persist()
        try:
            judged.where("ok").select(*place, "label", "prediction").write.mode("overwrite").parquet(
                f"{output}/batch_id={batch_id}")
            judged.where(bad).select(*place, "line", "reason").write.mode("overwrite").parquet(
                f"{quarantine}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    _run(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of every committed batch folder written by a per-batch sink."""
    parts = [f"{folder}/{n}" for n in loc.children(spark, folder)
             if n.startswith("batch_id=") and loc.committed(spark, f"{folder}/{n}")]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


HOUR_CLOSE_DELAY_US = 2 * fx.MICROS_PER_HOUR


def hourly_counts_stream(spark: SparkSession, source: str, schema: T.StructType,
                         fixes_table: str, counts_table: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Per device and UTC hour: on-time and late fixes, each fix counted once.

    A fix is on time when it reached the backend at most two hours after
    its hour ended; the decision uses ``received_at`` only, never arrival
    order. Each batch keeps, per fix_id, the copy from the smallest
    snapshot in a keyed table. A copy from an earlier snapshot may move a
    fix to another device or hour, so each fix of the batch is taken out of
    the hour where it was counted before and added to its hour now. These
    differences are upserted into the counts, with zero rows for hours left
    empty; fixes of earlier batches are not counted again.
    """
    rows = _source(spark, source, schema, max_files)
    start = F.unix_micros(fx.utc_hour_start("ts"))
    late = F.unix_micros("received_at") > start + F.lit(fx.MICROS_PER_HOUR + HOUR_CLOSE_DELAY_US)

    hour = ["device_id", "window_start"]

    def signed(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sign")).otherwise(0))

    def update(batch: DataFrame, batch_id: int) -> None:
        firsts = fx.dedup_fixes(batch, ["fix_id", "snapshot", "device_id", "ts", "received_at"])
        merge_keyed(spark, fixes_table, firsts.drop("copies"), batch_id, ["fix_id"],
                    F.struct((-fx.snapshot_number("snapshot")).alias("s"),
                             F.col("received_at")))
        counts = (changed_rows(spark, fixes_table, batch_id)
                  .withColumn("window_start", fx.utc_hour_start("ts")).dropna(subset=hour)
                  .groupBy(*hour).agg(signed(~late).alias("fixes"), signed(late).alias("late"),
                                      F.max("received_at").alias("clock")))
        before = latest_committed(spark, counts_table, below=batch_id)
        if before is not None:
            old = spark.read.parquet(loc.version_folder(counts_table, before)).select(*hour, F.col("_row").alias("old"))
            counts = counts.join(old, hour, "left").select(
                *hour, *[(F.col(c) + F.coalesce(f"old.{c}", F.lit(0))).alias(c) for c in ("fixes", "late")],
                F.greatest("clock", "old.clock").alias("clock"))
        merge_keyed(spark, counts_table, counts, batch_id, hour, F.lit(batch_id))

    _run(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))


def closed_hours(spark: SparkSession, counts_table: str, final: bool = False) -> DataFrame:
    """Hour counts whose window has closed (all of them when the input is final)."""
    counts = read_keyed(spark, counts_table).where(F.col("fixes") + F.col("late") > 0)
    if final:
        return counts.select("device_id", "window_start", "fixes", "late")
    clock = counts.agg(F.max("clock")).first()[0]
    close = F.unix_micros("window_start") + F.lit(fx.MICROS_PER_HOUR + HOUR_CLOSE_DELAY_US)
    return (counts.where(close <= F.unix_micros(F.lit(clock)))
            .select("device_id", "window_start", "fixes", "late"))
