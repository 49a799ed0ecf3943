"""Operators checked against brute force, exact round trips and invariants."""

import math
import os
import subprocess
import sys
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.functions.draws import uniform_draw
from tidewater.operators import fixes as fx
from tidewater.operators import genotypes as gx
from tidewater.operators import splits
from tidewater.plans import copies, examples, jobs, locations
from tidewater.sources import avro, model_store
from tidewater.operators.regression import LinearFit


def test_keyed_draw_matches_md5(spark):
    import hashlib

    keys = [0, 1, 42, 123456789, -7]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["d"] for r in df.select("k", uniform_draw("5043", F.col("k")).alias("d")).collect()}
    for k in keys:
        h = int(hashlib.md5(f"5043:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert got[k] == h


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = splits.keyed_split(df, F.col("k")).collect()
    b = splits.keyed_split(df.repartition(7), F.col("k")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    parts = splits.random_part(df, [0.7, 0.3], 5043).groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 2000


def test_format_number_round_trips():
    for x in [0.1, 1.0, -0.0, 1e-5, 123456789012345678.0, 2.5e-300, 1 / 3, -4.2e21, 5e-324]:
        s = examples.format_number(x)
        assert float(s) == x or (x == 0 and float(s) == 0)
        assert not s.endswith(".0")
    assert examples.format_number(100.0) == "100"
    assert examples.format_number(-0.0) == "0"
    assert examples.format_number(0.12345678901234568) == "0.12345678901234568"
    assert examples.format_number(1e-5) == "0.00001"
    assert examples.format_number(1.5e-20) == "1.5e-20"
    assert examples.format_number(-4.2e21) == "-4.2e+21"
    assert examples.format_number(123456789012345678.0) == "1.2345678901234568e+17"


def _fix_rows():
    t0 = datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    rng = np.random.default_rng(1)
    fid = 0
    for dev in ("d1", "d2"):
        for i in range(40):
            fid += 1
            ts = t0 + timedelta(minutes=int(rng.integers(0, 2 * 24 * 60)))
            lat, lon = float(rng.uniform(-60, 60)), float(rng.uniform(-170, 170))
            rows.append((fid, dev, ts, ts + timedelta(seconds=5), lat, lon, "100"))
            if i % 7 == 0:   # the same fix again in a later backup
                rows.append((fid, dev, ts, ts + timedelta(seconds=5), lat, lon, "400"))
    rows.append((999, "d1", t0, t0, None, 5.0, "100"))      # missing coordinate
    rows.append((998, "d1", t0, t0, 0.0, 0.0, "100"))       # placeholder position
    return rows


def test_daily_distance_matches_brute_force(spark, monkeypatch):
    df = spark.createDataFrame(_fix_rows(), "fix_id long, device_id string, ts timestamp, "
                               "received_at timestamp, latitude double, longitude double, "
                               "snapshot string")
    df = df.withColumn("accuracy_m", F.lit(5.0).cast("float")).withColumn("provider", F.lit("gps"))
    monkeypatch.setattr(locations, "records", lambda spark, d: df)
    got = {(r["device_id"], r["day"]): (r["fixes"], r["distance_m"])
           for r in locations.device_daily_distance(spark, "unused").collect()}
    pdf = pd.DataFrame([r for r in _fix_rows() if r[4] is not None and not (r[4] == 0 and r[5] == 0)],
                       columns=["fix_id", "device_id", "ts", "rec", "lat", "lon", "snap"])
    pdf = pdf.drop_duplicates("fix_id").sort_values(["device_id", "ts", "fix_id"])
    pdf["day"] = pdf["ts"].dt.date
    for (dev, day), g in pdf.groupby(["device_id", "day"]):
        total = 0.0
        pts = list(zip(g["lat"], g["lon"]))
        for (a1, o1), (a2, o2) in zip(pts, pts[1:]):
            p1, p2 = math.radians(a1), math.radians(a2)
            h = (math.sin((p2 - p1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2)
            total += 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))
        fixes, dist = got[(dev, day)]
        assert fixes == len(g)
        assert dist == pytest.approx(total, rel=1e-12, abs=1e-6)


def test_dedup_keeps_earliest_snapshot(spark):
    rows = [(1, "a", "200", 1.0), (1, "a", "100", 2.0), (1, "a", "1000", 3.0), (2, "b", "5", 4.0)]
    df = spark.createDataFrame(rows, "fix_id long, device_id string, snapshot string, latitude double")
    got = {r["fix_id"]: r for r in fx.dedup_fixes(df, ["fix_id", "snapshot", "device_id",
                                                        "latitude"]).collect()}
    assert got[1]["snapshot"] == "100" and got[1]["copies"] == 3 and got[1]["latitude"] == 2.0
    assert got[2]["copies"] == 1


def test_ibs_blocks_match_brute_force(spark):
    rng = np.random.default_rng(5)
    samples = [f"S{i:02d}" for i in range(9)]
    variants = [f"v{j}" for j in range(12)]
    calls = []
    for s in samples:
        for v in variants:
            r = rng.random()
            gt = None if r < 0.1 else ("0/0" if r < 0.4 else ("0|1" if r < 0.75 else "1|1"))
            calls.append((s, v, gt))
    df = spark.createDataFrame(calls, "sample_id string, variant_id string, gt string")
    d = gx.dosages(df)
    index = spark.createDataFrame(list(enumerate(variants)), "idx int, variant_id string")
    vec = gx.dosage_vectors(d, index, len(variants))
    got = {(r["sample_a"], r["sample_b"]): r for r in gx.pairwise_ibs(vec, 9, block_size=2).collect()}
    dos = {(s, v): (None if g is None else (g[0] != "0") + (g[-1] != "0")) for s, v, g in calls}
    expected = 0
    for i, a in enumerate(samples):
        for b in samples[i + 1:]:
            pairs = [(dos[a, v], dos[b, v]) for v in variants
                     if dos[a, v] is not None and dos[b, v] is not None]
            if not pairs:
                continue
            expected += 1
            r = got[(a, b)]
            assert r["shared"] == len(pairs)
            assert r["ibs0"] == sum(abs(x - y) == 2 for x, y in pairs)
            assert r["ibs2"] == sum(x == y for x, y in pairs)
            assert r["ibs0"] + r["ibs1"] + r["ibs2"] == r["shared"]
    assert len(got) == expected


def test_avro_round_trip_and_refused_overlap(spark, scratch, storage_key):
    df = spark.createDataFrame(
        [(1, 2, [1.0, None], {"k": "v"}, ("x", 3), None), (1, 2, [1.0, None], {"k": "v"}, ("x", 3), None)],
        "a long, b short, arr array<double>, m map<string,string>, s struct<p:string,q:int>, "
        "n string")
    src = "file:" + os.path.join(scratch, "src")
    avro.write(df, src)
    back = avro.read(spark, src)
    assert dict(back.dtypes)["b"] == "int"
    assert copies.verify_copy(df, back).first().asDict() == {
        "source_rows": 2, "destination_rows": 2, "missing": 0, "extra": 0}
    settings = avro.CopySettings(src, src + "/inner", "file:" + scratch, "acct")
    with pytest.raises(ValueError):
        avro.copy_dataset(spark, settings)
    assert avro.read(spark, src).count() == 2
    dest = avro.copy_dataset(spark, avro.CopySettings("src", "dst", "file:" + scratch, "acct"))
    assert avro.read(spark, dest).count() == 2
    with pytest.raises(ValueError, match="storage key"):
        avro.copy_dataset(spark, avro.CopySettings("src", "dst", "file:" + scratch, "other"))


def test_storage_key_in_the_configuration_is_refused(spark, storage_key):
    spark.conf.set(avro.STORAGE_ACCOUNT_KEY, "made-up")
    try:
        with pytest.raises(ValueError, match="credential store"):
            avro.require_storage_key(spark, "acct")
    finally:
        spark.conf.unset(avro.STORAGE_ACCOUNT_KEY)
    avro.require_storage_key(spark, "acct")


COPY_WITH_EVENT_LOG = """
import sys
from pyspark.sql import SparkSession
from tidewater.sources import avro
folder = sys.argv[1]
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.dir", "file:" + folder + "/events")
         .config("spark.hadoop.hadoop.security.credential.provider.path", "jceks://file" + folder + "/keys.jceks")
         .config(avro.FROM_PATH, "src").config(avro.TO_PATH, "dst").config(avro.CONTAINER_PATH, "file:" + folder)
         .config(avro.STORAGE_ACCOUNT, "acct").getOrCreate())
avro.write(spark.range(3), "file:" + folder + "/src")
print("copied", avro.read(spark, avro.copy_dataset(spark)).count())
spark.stop()
"""


def test_storage_key_leaves_no_trace_in_logs(spark, scratch, storage_key):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.mkdir(os.path.join(scratch, "events"))
    run = subprocess.run([sys.executable, "-c", COPY_WITH_EVENT_LOG, scratch], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": root}, timeout=300)
    assert "copied 3" in run.stdout, run.stderr
    logs = [os.path.join(d, f) for d, _, names in os.walk(os.path.join(scratch, "events")) for f in names]
    written = "".join(open(f, encoding="utf-8", errors="replace").read() for f in logs)
    assert "spark.copydata.storageaccount" in written
    assert "bWFkZS11cA" not in written + run.stdout + run.stderr


def test_csv_export_round_trips_doubles(spark, scratch):
    vals = [(0.1, 1 / 3), (-2.5e-300, 1e300), (123456789.123456789, -0.0)]
    df = spark.createDataFrame(vals, "label double, prediction double")
    dest = "file:" + os.path.join(scratch, "pred")
    jobs.export_predictions(spark, df, dest)
    jobs.export_predictions(spark, df.limit(1), dest)
    back = jobs.read_predictions(spark, dest).collect()
    assert [tuple(r) for r in back] == [vals[0]]
    jobs.export_predictions(spark, df, dest)
    assert sorted(tuple(r) for r in jobs.read_predictions(spark, dest).collect()) == sorted(vals)


def test_model_save_replaces_and_reloads(spark, scratch):
    path = "file:" + os.path.join(scratch, "model")
    first = LinearFit(intercept=1.0, coefficients=[0.5, 0.0, -2.0])
    model_store.save(spark, first, path)
    second = LinearFit(intercept=-3.25, coefficients=[1e-17, 7.0])
    model_store.save(spark, second, path)
    back = model_store.load(spark, path)
    assert back.intercept == -3.25 and back.coefficients == [1e-17, 7.0]
    assert model_store.read(spark, path).count() == 1


def test_location_queries_on_tables(spark, tables):
    d = tables("0.001")
    dedup = locations.location_dedup(spark, d)
    assert dedup.count() == dedup.select("fix_id").distinct().count()
    counts = locations.count_rows(spark, d).first()
    assert counts["fixes"] == dedup.count()
    per_day = locations.fixes_per_device_day(spark, d).agg(F.sum("fixes")).first()[0]
    assert per_day == counts["fixes"]
    mix = locations.provider_mix(spark, d).collect()
    assert sum(r["fixes"] for r in mix) == counts["fixes"]
    assert abs(sum(r["share"] for r in mix) - 1.0) < 1e-12


def test_leaderboard_matches_direct_scoring(spark, tables):
    from tidewater.operators import models as mo
    from tidewater.plans import models as plans_models
    from tidewater.sources import libsvm as lsv

    d = tables("0.01")
    board = {r["model_path"]: r for r in plans_models.model_leaderboard(spark, d).collect()}
    ex, width = lsv.examples(examples.lines(spark, d))
    _, test = splits.train_test(ex)
    rows = test.select("label", "features").collect()
    current = (mo.current_versions(plans_models.saves(spark, d)).where(mo.problem().isNull())
               .collect())
    assert len(board) == len(current)
    for m in current:
        k = m["num_features"]
        errs = []
        for r in rows:
            f = r["features"]
            if any(v != 0 for v in f[k:]):
                continue
            pred = m["intercept"] + sum(c * x for c, x in zip(m["coefficients"], f))
            errs.append((r["label"] - pred) ** 2)
        got = board[m["model_path"]]
        assert got["n"] == len(errs)
        assert got["rmse"] == pytest.approx(math.sqrt(sum(errs) / len(errs)), rel=1e-9)
    ranks = sorted((r["rmse"], r["rank"]) for r in board.values())
    assert ranks[0][1] == 1


def test_registry_merges_are_idempotent_and_split_free(spark, tables, scratch):
    from tidewater.plans import models as plans_models

    saves = plans_models.saves(spark, tables("0.01"))
    one = os.path.join(scratch, "one")
    plans_models.merge_registry(spark, one, saves)
    split = os.path.join(scratch, "split")
    plans_models.merge_registry(spark, split, saves.where(F.col("model_id") % 2 == 1))
    plans_models.merge_registry(spark, split, saves.where(F.col("model_id") % 2 == 0))
    plans_models.merge_registry(spark, split, saves)
    cols = plans_models.REGISTRY_COLUMNS
    a = sorted(map(tuple, plans_models.read_registry(spark, one).select(*cols).collect()))
    b = sorted(map(tuple, plans_models.read_registry(spark, split).select(*cols).collect()))
    assert a == b
    assert sum(r[-1] for r in a) == saves.count()


def test_erfc_matches_python(spark):
    from tidewater.functions.stats import chi2_upper_tail_1df, erfc

    xs = [i / 97 for i in range(0, 97 * 27)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        e = math.erfc(x)
        if e > 2.3e-308:
            assert abs(g - e) <= 2e-15 * e, x
    p = df.select(chi2_upper_tail_1df(F.col("x") * 10)).collect()
    for x, (v,) in zip(xs[:200], p[:200]):
        assert v == pytest.approx(math.erfc(math.sqrt(x * 10 / 2)), rel=2e-15, abs=1e-300)


def test_incremental_snapshot_copy_converges(spark, scratch):
    rows = [(i, f"d{i % 3}", str(100 + (i % 4) * 10), i % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "fix_id long, device_id string, snapshot string, "
                                     "heading short")
    dest = "file:" + os.path.join(scratch, "by-snapshot")
    copied = copies.incremental_snapshot_copy(spark, df.where(F.col("snapshot") < "120"), dest)
    assert copied == ["100", "110"]
    # Made-up leftovers of a stopped run: a folder for snapshot 120 whose
    # write never committed.
    df.where(F.col("snapshot") == "120").write.format(avro.AVRO_FORMAT).save(
        dest + "/120/_temporary/0")
    assert copies.incremental_snapshot_copy(spark, df, dest) == ["120", "130"]
    assert copies.incremental_snapshot_copy(spark, df, dest) == []
    back = copies.read_snapshot_copy(spark, dest)
    want = copies.widen_small_ints(df)
    assert back.count() == df.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_submit_entry_runs_both_jobs(spark, tables, scratch, storage_key):
    from tidewater.plans import submit

    messages = []
    lines_table = os.path.join(tables("0.001"), "svm_lines.parquet")
    spark.conf.set(jobs.BUCKET_SETTING, "file:" + os.path.join(scratch, "bucket"))
    try:
        assert submit.main(["train", lines_table], report=messages.append) == "train"
    finally:
        spark.conf.unset(jobs.BUCKET_SETTING)
    assert any(m.startswith("numIterations") for m in messages)
    assert any(m.startswith("predictions:") for m in messages)
    src = "file:" + os.path.join(scratch, "src")
    avro.write(spark.range(5), src)
    for key, value in [(avro.FROM_PATH, src), (avro.TO_PATH, "dst"),
                       (avro.CONTAINER_PATH, "file:" + scratch),
                       # A made-up account: the local file system ignores it.
                       (avro.STORAGE_ACCOUNT, "acct")]:
        spark.conf.set(key, value)
    try:
        dest = submit.main(["copy"], report=messages.append)
    finally:
        for key in avro.REQUIRED:
            spark.conf.unset(key)
    assert avro.read(spark, dest).count() == 5
    with pytest.raises(ValueError):
        submit.main(["copy"], report=messages.append)


def test_competition_rank_matches_window(spark):
    from pyspark.sql import Window

    from tidewater.operators.ranking import competition_rank

    rng = np.random.default_rng(11)
    values = [None if i % 17 == 0 else float(rng.integers(0, 40)) for i in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(7)
    want = {r["id"]: r["rank"] for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last()))).collect()}
    ranked = competition_rank(df, "v")
    assert {r["id"]: r["rank"] for r in ranked.collect()} == want
    assert "Window" not in ranked._jdf.queryExecution().toString()


def test_competition_rank_of_values_that_change_when_recomputed(spark):
    from tidewater.operators.ranking import competition_rank

    value = F.when(F.col("id") < 2, F.lit(float("nan"))).when(F.col("id") > 2, F.rand())
    rows = competition_rank(spark.range(50).select("id", value.alias("v")), "v").collect()
    numbers = sorted(r["v"] for r in rows if r["id"] > 2)
    assert len(rows) == 50
    assert all(r["rank"] == (numbers.index(r["v"]) + 1 if r["id"] > 2 else 48 if r["id"] < 2 else 50) for r in rows)


def test_approximate_location_queries_within_tolerance(spark, tables):
    d = tables("0.1")
    est = {r["day"]: r["devices"] for r in
           locations.approx_distinct_devices_per_day(spark, d).collect()}
    exact = {r["day"]: r["n"] for r in locations.records(spark, d).groupBy(
        fx.utc_day("ts").alias("day")).agg(F.countDistinct("device_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    q = {r["provider"]: r for r in locations.accuracy_quantiles_approx(spark, d).collect()}
    f = locations.fixes(spark, d).where(F.col("accuracy_m").isNotNull())
    values = {}
    for r in f.select(fx.normalized_provider("provider").alias("p"), "accuracy_m").collect():
        values.setdefault(r["p"], []).append(r["accuracy_m"])
    for p, vs in values.items():
        vs = np.sort(np.array(vs, dtype="float32"))
        n = len(vs)
        assert q[p]["n"] == n
        for prob, key in ((0.5, "p50"), (0.9, "p90")):
            lo = np.searchsorted(vs, np.float32(q[p][key]), side="left") + 1
            hi = np.searchsorted(vs, np.float32(q[p][key]), side="right")
            assert lo - 0.01 * n - 1 <= prob * n <= hi + 0.01 * n + 1


def test_random_split_covers_examples_with_the_right_share(spark, tables):
    d = tables("0.01")
    parts = examples.random_split(spark, d).collect()
    keys = [(r["file_path"], r["line_no"]) for r in parts]
    assert len(keys) == len(set(keys)) == examples.libsvm_scan(spark, d).count()
    n = len(parts)
    share = sum(r["part"] == 0 for r in parts) / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.7 * 0.3 / n)
