"""Streams restarted from their checkpoints end with the batch answer."""

import os
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.sources import avro
from tidewater.streaming import jobs as st

FIX_SCHEMA = ("fix_id long, device_id string, ts timestamp, received_at timestamp, "
              "latitude double, longitude double, snapshot string")


def _fixes(spark):
    t0 = datetime(2026, 3, 1)
    rows = []
    for i in range(60):
        dev = f"d{i % 4}"
        ts = t0 + timedelta(minutes=37 * i)
        rec = ts + (timedelta(hours=5) if i % 9 == 0 else timedelta(seconds=3))
        lat = None if i % 13 == 0 else 10.0 + i / 100
        rows.append((i, dev, ts, rec, lat, 20.0, "100"))
        if i % 5 == 0:   # a copy of the fix in the next backup
            rows.append((i, dev, ts, rec, lat, 20.0, "400"))
    rows.append((1000, "d0", t0 + timedelta(days=9), t0 + timedelta(days=9), 0.0, 0.0, "400"))
    # A copy from an earlier backup that moves fix 3 to another device and hour.
    rows.append((3, "d9", t0 + timedelta(hours=30), t0 + timedelta(hours=30), 1.0, 1.0, "50"))
    return spark.createDataFrame(rows, FIX_SCHEMA)


def _land_in_halves(spark, df, folder, key):
    first = df.where(F.col(key) % 2 == 0)
    second = df.where(F.col(key) % 2 == 1)
    return [lambda: first.coalesce(1).write.mode("append").parquet(folder),
            lambda: second.coalesce(2).write.mode("append").parquet(folder)]


def _run_twice(spark, df, scratch, key, run):
    landing = os.path.join(scratch, "landing")
    for land in _land_in_halves(spark, df, landing, key):
        land()
        run(landing)


def test_latest_fix_stream_equals_batch(spark, scratch):
    df = _fixes(spark)
    table, cp = os.path.join(scratch, "latest"), os.path.join(scratch, "cp")
    _run_twice(spark, df, scratch, "fix_id",
               lambda landing: st.latest_fix_stream(spark, landing, df.schema, table, cp, 1))
    got = {r["device_id"]: (r["fix_id"], r["ts"]) for r in st.read_keyed(spark, table).collect()}
    usable = df.where(F.col("latitude").isNotNull() & ~((F.col("latitude") == 0)
                                                        & (F.col("longitude") == 0)))
    best = usable.groupBy("device_id").agg(F.max_by(F.struct("fix_id", "ts"),
                                                    F.struct("ts", "fix_id")).alias("f"))
    want = {r["device_id"]: (r["f"]["fix_id"], r["f"]["ts"]) for r in best.collect()}
    assert got == want


def test_avro_copy_stream_exactly_once(spark, scratch):
    df = _fixes(spark)
    dest, cp = os.path.join(scratch, "copy"), os.path.join(scratch, "cp")
    _run_twice(spark, df, scratch, "fix_id",
               lambda landing: st.avro_copy_stream(spark, landing, df.schema, dest, cp, 1))
    back = avro.read(spark, dest)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_hourly_counts_stream(spark, scratch):
    df = _fixes(spark)
    fixes_t, counts_t = os.path.join(scratch, "fixes"), os.path.join(scratch, "counts")
    cp = os.path.join(scratch, "cp")
    _run_twice(spark, df, scratch, "fix_id",
               lambda landing: st.hourly_counts_stream(spark, landing, df.schema, fixes_t,
                                                       counts_t, cp, 1))
    got = {(r["device_id"], r["window_start"]): (r["fixes"], r["late"])
           for r in st.closed_hours(spark, counts_t, final=True).collect()}
    order = F.row_number().over(Window.partitionBy("fix_id")
                                .orderBy(F.col("snapshot").cast("long")))
    firsts = df.withColumn("k", order).where("k = 1").collect()
    want = {}
    for r in firsts:
        start = r["ts"].replace(minute=0, second=0, microsecond=0)
        late = r["received_at"] > start + timedelta(hours=3)
        on, lt = want.get((r["device_id"], start), (0, 0))
        want[(r["device_id"], start)] = (on + (not late), lt + late)
    assert got == want


def test_file_profile_stream(spark, scratch):
    rows = [("a", i, line, datetime(2026, 3, 1, i % 3)) for i, line in enumerate(
        ["1 1:2", "# c", "", "x 1:1", "2 2:1 1:1", "3", "  ", "1 0:1"])]
    rows += [("b", 1, "1 1:1", datetime(2026, 3, 2)), ("b", 1, "1 1:1", datetime(2026, 3, 2))]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string, "
                                     "landed_at timestamp")
    table, cp = os.path.join(scratch, "profile"), os.path.join(scratch, "cp")
    _run_twice(spark, df, scratch, "line_no",
               lambda landing: st.file_profile_stream(spark, landing, df.schema, table, cp, 1))
    got = {r["file_path"]: (r["lines"], r["skipped"], r["valid"], r["invalid"])
           for r in st.read_keyed(spark, table).collect()}
    assert got == {"a": (8, 3, 2, 3), "b": (2, 0, 2, 0)}


def test_hourly_counts_follow_an_earlier_copy_arriving_last(spark, scratch):
    t0 = datetime(2026, 3, 1, 10)
    first = spark.createDataFrame(
        [(1, "a", t0, t0, 1.0, 1.0, "200"), (2, "a", t0, t0, 1.0, 1.0, "200")], FIX_SCHEMA)
    # Made-up copy of fix 1 from an earlier backup, placing it on device b.
    moved = spark.createDataFrame([(1, "b", t0, t0, 1.0, 1.0, "100")], FIX_SCHEMA)
    landing = os.path.join(scratch, "landing")
    fixes_t, counts_t = os.path.join(scratch, "fixes"), os.path.join(scratch, "counts")
    cp = os.path.join(scratch, "cp")
    for part in (first, moved):
        part.coalesce(1).write.mode("append").parquet(landing)
        st.hourly_counts_stream(spark, landing, first.schema, fixes_t, counts_t, cp, 1)
    got = {(r["device_id"], r["fixes"], r["late"])
           for r in st.closed_hours(spark, counts_t, final=True).collect()}
    assert got == {("a", 1, 0), ("b", 1, 0)}


def test_lines_of_one_landed_file_are_parsed_by_many_tasks(spark):
    lines = spark.range(2000).coalesce(1).selectExpr("'a' AS file_path", "id AS line_no", "'1 1:2' AS line")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert st._classified(lines).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(setting, before)


def test_scoring_stream_scores_or_quarantines_every_line_once(spark, scratch):
    day = datetime(2026, 3, 1)
    lines = ["2 1:2 3:0.5", "1", "# c", "x 1:1", "1 4:0", "3 2:7", "3 2:7", "1 2:1 1:1"]
    df = spark.createDataFrame([("a", i, x, day) for i, x in enumerate(lines)],
                               "file_path string, line_no long, line string, landed_at timestamp")
    model = {"num_features": 3, "intercept": 0.5, "coefficients": [2.0, 0.0, -1.0]}
    out, bad, cp = (os.path.join(scratch, x) for x in ("out", "bad", "cp"))
    _run_twice(spark, df, scratch, "line_no",
               lambda landing: st.scoring_stream(spark, landing, df.schema, model, out, bad, cp, 1))
    scored = st.read_batches(spark, out, "line_no long, label double, prediction double").collect()
    assert sorted(map(tuple, scored)) == [(0, 2.0, 4.0), (1, 1.0, 0.5), (5, 3.0, 0.5), (6, 3.0, 0.5)]
    wrong = st.read_batches(spark, bad, "line_no long, line string, reason string").collect()
    assert sorted(map(tuple, wrong)) == [
        (3, "x 1:1", "label"), (4, "1 4:0", "width"), (7, "1 2:1 1:1", "order")]


def test_keyed_table_tells_what_a_merge_changed(spark, scratch):
    for batch, rows in enumerate(([(1, "a", 5), (2, "b", 5)], [(1, "c", 9), (3, "d", 1)])):
        st.merge_keyed(spark, scratch, spark.createDataFrame(rows, "k int, v string, n int"), batch, ["k"], F.col("n"))
    changed = st.changed_rows(spark, scratch, 1).select("sign", "v").collect()
    assert sorted(map(tuple, changed)) == [(-1, "a"), (1, "c"), (1, "d")]
