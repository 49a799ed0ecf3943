"""LIBSVM line parsing: skipping, validity reasons and dense features."""

from pyspark.sql import functions as F

from tidewater.sources import libsvm

LINES = [
    # (file, line_no, line, landed, expected status, expected reason)
    ("f", 1, "1 1:2 3:4", 1, "valid", None),
    ("f", 2, "# comment", 1, "skipped", None),
    ("f", 3, "   \t ", 1, "skipped", None),
    ("f", 4, "", 1, "skipped", None),
    ("f", 5, "2", 1, "valid", None),
    ("f", 6, "1 0:2", 1, "invalid", "token"),
    ("f", 7, "1 3:2 1:1", 1, "invalid", "order"),
    ("f", 8, "1 2:1 2:1", 1, "invalid", "order"),
    ("f", 9, "NA 1:1", 1, "invalid", "label"),
    ("f", 10, "nan", 1, "invalid", "label"),
    ("f", 11, "inf 1:2", 1, "invalid", "label"),
    ("f", 12, "? 1:2", 1, "invalid", "label"),
    ("f", 13, "1 2:x", 1, "invalid", "token"),
    ("f", 14, "1 2:", 1, "invalid", "token"),
    ("f", 15, "1 2", 1, "invalid", "token"),
    ("f", 16, "-1.5e2\t1:1e-3  4:0.123456789012345678901234567890\r", 1, "valid", None),
    ("f", 17, "1 2:1e400", 1, "invalid", "token"),
    ("f", 18, "+.5 1:-0 2:5.", 1, "valid", None),
    ("f", 19, "1 2:3 x", 1, "invalid", "token"),
    ("f", 20, "1 1:nan", 1, "invalid", "token"),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(f, n, line, "2026-03-01 00:00:0%d" % t) for f, n, line, t, *_ in rows],
        "file_path string, line_no long, line string, landed_at string",
    ).withColumn("landed_at", F.to_timestamp("landed_at"))


def test_classify_reasons(spark):
    got = {r["line_no"]: (r["status"], r["reason"])
           for r in libsvm.classify(_frame(spark, LINES)).collect()}
    for _, n, _, _, status, reason in LINES:
        assert got[n] == (status, reason), n


def test_examples_dense_and_width(spark):
    df, width = libsvm.examples(_frame(spark, LINES))
    assert width == 4
    rows = {r["line_no"]: r for r in df.collect()}
    assert rows[1]["features"] == [2.0, 0.0, 4.0, 0.0]
    assert rows[5]["features"] == [0.0] * 4
    assert rows[16]["label"] == -150.0
    assert rows[16]["features"][0] == 1e-3
    assert rows[16]["features"][3] == float("0.123456789012345678901234567890")
    assert rows[18]["label"] == 0.5 and rows[18]["features"][1] == 5.0


def test_latest_landing_and_repeated_lines(spark):
    rows = [
        ("a", 1, "1 1:1", 1), ("a", 1, "1 1:1", 1),     # same line listed twice
        ("a", 2, "2 1:1", 1), ("a", 2, "3 1:1", 1),     # differing copies: greatest wins
        ("a", 3, "9 1:9", 0),                            # older landing: ignored
        ("b", 1, "5", 2),
    ]
    df = spark.createDataFrame(
        [(f, n, line, "2026-03-01 00:00:0%d" % t) for f, n, line, t in rows],
        "file_path string, line_no long, line string, landed_at string",
    ).withColumn("landed_at", F.to_timestamp("landed_at"))
    ex, _ = libsvm.examples(df)
    got = sorted((r["file_path"], r["line_no"], r["label"]) for r in ex.collect())
    assert got == [("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 5.0)]
    prof = {r["file_path"]: r for r in libsvm.file_profile(df).collect()}
    assert prof["a"]["lines"] == 2 and prof["a"]["valid"] == 2 and prof["a"]["max_index"] == 1
    assert prof["b"]["max_index"] is None


def test_scan_on_tables(spark, tables):
    from tidewater.plans import examples

    d = tables("0.001")
    scanned = examples.libsvm_scan(spark, d)
    quarantined = examples.libsvm_quarantine(spark, d)
    profile = examples.libsvm_file_profile(spark, d).collect()
    assert sum(r["valid"] for r in profile) == scanned.count()
    assert sum(r["invalid"] for r in profile) == quarantined.count()
    for r in profile:
        assert r["lines"] == r["skipped"] + r["valid"] + r["invalid"]
