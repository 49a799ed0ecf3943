"""Queries over LIBSVM example files stored as a table of raw lines.

Each function takes the session and a folder of tables and returns a
DataFrame. The lines table is ``svm_lines``: one row per line of each landed
copy of an input file.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import splits
from tidewater.session import read_table, run_folder
from tidewater.sources import libsvm

LINES_TABLE = "svm_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def load_examples(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Examples ``(file_path, line_no, label, features)`` and their width."""
    return libsvm.examples(lines(spark, tables_dir))


def libsvm_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw lines into labeled examples with dense feature arrays."""
    df, _ = load_examples(spark, tables_dir)
    return df


def libsvm_quarantine(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Counted lines that are neither skipped nor valid, with the first reason.

    The quarantined lines are written to ``side_table`` (a fresh folder under
    the checkpoint root unless given) and read back from there.
    """
    q = libsvm.quarantine(lines(spark, tables_dir))
    dest = side_table or run_folder(spark, "libsvm-quarantine")
    q.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def libsvm_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: landing, counted/skipped/valid/invalid lines, max index."""
    return libsvm.file_profile(lines(spark, tables_dir))


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every example labeled 'train' or 'test' by its keyed draw (seed 5043)."""
    sparse = libsvm.sparse_examples(lines(spark, tables_dir))
    return splits.example_split(sparse).select("file_path", "line_no", "split")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every example in part 0 or 1 with weights 0.7/0.3 and seed 5043, no key used."""
    sparse = libsvm.sparse_examples(lines(spark, tables_dir))
    return (splits.random_part(sparse, [0.7, 0.3], 5043)
            .select("file_path", "line_no", "part"))


def split_sizes_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: training and test example counts and the training share."""
    s = keyed_split(spark, tables_dir)
    return (s.groupBy("file_path").agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"))
        .withColumn("train_share", F.col("train") / (F.col("train") + F.col("test"))))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` examples by file path then line number.

    A top-k: each partition keeps its first ``n`` and one task merges them.
    """
    df, _ = load_examples(spark, tables_dir)
    return df.orderBy("file_path", "line_no").limit(n)


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature index: n, nonzero count, mean and population std."""
    sparse = libsvm.sparse_examples(lines(spark, tables_dir))
    return _per_feature(spark, sparse).select(
        "feature_index", "n", "nonzero", "mean", "std_pop")


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label (null if either is constant)."""
    sparse = libsvm.sparse_examples(lines(spark, tables_dir))
    return _per_feature(spark, sparse).select("feature_index", "correlation")


def _per_feature(spark: SparkSession, sparse: DataFrame) -> DataFrame:
    """Per-feature moments computed from nonzero entries only.

    Absent indices are zeros, so sums over the nonzero entries (one
    exploded row each) plus the global count and label moments give every
    moment; the work is proportional to the stored entries, not to n * W.
    The feature indices 1..W are generated from the one-row totals, so
    always-zero features still get a row.
    """
    totals = sparse.agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("my"),
        F.var_pop("label").alias("vy"),
        F.coalesce(F.max(F.try_element_at("indices", F.lit(-1))), F.lit(0)).alias("w"))
    entries = sparse.select("label", F.explode(F.arrays_zip("indices", "vals")).alias("e"))
    per = entries.groupBy(F.col("e.indices").alias("feature_index")).agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(F.col("e.vals") != 0).alias("nonzero"),
        F.min("e.vals").alias("lo"), F.max("e.vals").alias("hi"),
        F.avg("e.vals").alias("mx"), F.avg("label").alias("ml"),
        F.var_pop("e.vals").alias("vx"), F.covar_pop("e.vals", "label").alias("cxl"))
    width = F.col("w")
    idx = totals.select(
        "n", "my", "vy",
        F.explode(F.when(width > 0, F.sequence(F.lit(1), width))
                  .otherwise(F.array().cast("array<int>"))).alias("feature_index"))
    df = idx.join(per, "feature_index", "left")
    n = F.col("n").cast("double")
    stored = F.coalesce(F.col("stored"), F.lit(0))
    share = stored / n
    # A feature is constant when every example has the same value, counting
    # absent indices as 0; its variance is then exactly 0 and its mean that
    # value, whatever rounding the sums carry.
    all_stored = stored == F.col("n")
    constant = F.when(all_stored, F.col("lo") == F.col("hi")).otherwise(
        (stored == 0) | ((F.col("lo") == 0) & (F.col("hi") == 0)))
    mean = (F.when(constant & all_stored, F.col("lo"))
            .when(constant, F.lit(0.0))
            .otherwise(F.col("mx") * share))
    # Centred moments of the stored entries, combined with those of the zeros:
    # subtracting squares of sums would lose small spreads around large means.
    var = F.when(constant, F.lit(0.0)).otherwise(
        share * (F.col("vx") + (1 - share) * F.col("mx") * F.col("mx")))
    cov = share * (F.col("cxl") + F.col("mx") * (F.col("ml") - F.col("my")))
    sd = F.sqrt(var)
    return df.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("nonzero"), F.lit(0)).cast("bigint").alias("nonzero"),
        mean.alias("mean"),
        sd.alias("std_pop"),
        F.when((var > 0) & (F.col("vy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / (sd * F.sqrt("vy")))))
        .alias("correlation"),
    )


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label count, mean, population std, min and max per file and overall.

    ``rollup`` computes the per-file rows and the grand total (file_path
    null) in one aggregation with map-side partial aggregation.
    """
    sparse = libsvm.sparse_examples(lines(spark, tables_dir))
    return (sparse.rollup("file_path").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean"),
        F.stddev_pop("label").alias("std_pop"), F.min("label").alias("min_label"),
        F.max("label").alias("max_label"))
        .where(F.col("n") > 0))


def duplicate_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of examples equal in label and every feature value, with 2+ members."""
    df, _ = load_examples(spark, tables_dir)
    norm = df.select(
        "file_path",
        (F.col("label") + F.lit(0.0)).alias("label"),
        F.transform("features", lambda v: v + F.lit(0.0)).alias("features"))
    return (norm.groupBy("label", "features")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("file_path").alias("files"))
            .where(F.col("copies") >= 2))


# Longest plain (exponent-free) number, in digits, that canonical lines write.
PLAIN_DIGITS = 17


def format_number(x: float) -> str:
    """Shortest decimal that reads back to ``x``, without an exponent when the
    plain form needs at most 17 digits (a lone leading ``0`` before the point
    is not counted); otherwise in exponent form like ``1.5e-20``."""
    if x == 0:
        return "0"
    d = Decimal(repr(float(x))).normalize()
    plain = format(d, "f")
    whole, _, frac = plain.lstrip("-").partition(".")
    digits = len(frac) + (0 if whole == "0" else len(whole))
    if digits <= PLAIN_DIGITS:
        return plain
    sign, body, exp = d.as_tuple()
    body = "".join(map(str, body))
    mantissa = body[0] + ("." + body[1:] if len(body) > 1 else "")
    power = exp + len(body) - 1
    return f"{'-' if sign else ''}{mantissa}e{'-' if power < 0 else '+'}{abs(power):02d}"


@F.pandas_udf(T.StringType())
def _canonical_line(label: pd.Series, features: pd.Series) -> pd.Series:
    out = []
    for y, xs in zip(label, features):
        parts = [format_number(y)]
        parts.extend(f"{i}:{format_number(v)}" for i, v in enumerate(xs, start=1) if v != 0)
        out.append(" ".join(parts))
    return pd.Series(out)


def canonical_lines(examples: DataFrame) -> DataFrame:
    """Each example as a normalized LIBSVM line: file_path, line_no, line."""
    return examples.select("file_path", "line_no",
                           _canonical_line("label", "features").alias("line"))


def canonical_libsvm_export(spark: SparkSession, tables_dir: str,
                            destination: str | None = None) -> DataFrame:
    """Rewrite every example as a normalized LIBSVM line, one text file per input file.

    Lines are hash-partitioned by file and sorted by line number inside the
    task, then written with one output folder per input file.
    """
    df, _ = load_examples(spark, tables_dir)
    out = canonical_lines(df)
    dest = destination or run_folder(spark, "canonical-libsvm")
    (out.repartition("file_path").sortWithinPartitions("file_path", "line_no")
     .select(F.col("file_path").alias("source_file"), "line")
     .write.mode("overwrite").partitionBy("source_file").text(dest))
    return out



# SQL stating how raw lines become examples, and queries built on it. The
# number pattern is NUMBER_PATTERN of the parser, written for DuckDB.
EXAMPLES_SQL = r"""
WITH latest AS (
  SELECT file_path, MAX(landed_at) AS landed_at FROM svm_lines GROUP BY file_path),
counted AS (
  SELECT s.file_path, s.line_no, MAX(s.line) AS line, MAX(s.landed_at) AS landed_at
  FROM svm_lines s JOIN latest l ON s.file_path = l.file_path AND s.landed_at = l.landed_at
  GROUP BY s.file_path, s.line_no),
trimmed AS (
  SELECT *, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM counted),
split AS (
  SELECT *, t = '' OR starts_with(t, '#') AS skipped,
         regexp_split_to_array(t, '[ \t]+') AS toks FROM trimmed),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(toks[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(toks[1] AS DOUBLE) END AS label,
    list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
    list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals,
    len(list_filter(toks[2:], lambda x: NOT regexp_full_match(x,
      '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS bad_shape
  FROM split),
judged AS (
  SELECT *, CASE
      WHEN skipped THEN NULL
      WHEN label IS NULL OR NOT isfinite(label) THEN 'label'
      WHEN bad_shape > 0
        OR len(list_filter(idx, lambda i: i IS NULL OR i < 1)) > 0
        OR len(list_filter(vals, lambda v: v IS NULL OR NOT isfinite(v))) > 0 THEN 'token'
      WHEN idx <> list_sort(list_distinct(idx)) THEN 'order'
    END AS reason
  FROM parsed),
valid AS (
  SELECT file_path, line_no, label, idx, vals FROM judged WHERE NOT skipped AND reason IS NULL),
width AS (SELECT coalesce(MAX(idx[-1]), 0) AS w FROM valid),
examples AS (
  SELECT file_path, line_no, label,
         list_transform(range(1, (SELECT w FROM width) + 1),
                        lambda i: coalesce(vals[list_position(idx, i)], 0.0)) AS features,
         ('0x' || substr(md5('5043:' || file_path || ':' || CAST(line_no AS VARCHAR)), 1, 8))
           ::BIGINT / 4294967296.0 AS draw
  FROM valid)
"""

LIBSVM_SCAN_SQL = EXAMPLES_SQL + "SELECT file_path, line_no, label, features FROM examples"

LIBSVM_QUARANTINE_SQL = EXAMPLES_SQL + """
SELECT file_path, line_no, line, reason FROM judged WHERE NOT skipped AND reason IS NOT NULL
"""

LIBSVM_FILE_PROFILE_SQL = EXAMPLES_SQL + """
SELECT file_path, MAX(landed_at) AS landed_at, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE skipped) AS skipped,
       COUNT(*) FILTER (WHERE NOT skipped AND reason IS NULL) AS valid,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
       MAX(CASE WHEN NOT skipped AND reason IS NULL THEN idx[-1] END) AS max_index
FROM judged GROUP BY file_path
"""

KEYED_SPLIT_SQL = EXAMPLES_SQL + """
SELECT file_path, line_no, CASE WHEN draw < 0.7 THEN 'train' ELSE 'test' END AS split
FROM examples
"""

SPLIT_SIZES_PER_FILE_SQL = EXAMPLES_SQL + """
SELECT file_path, COUNT(*) FILTER (WHERE draw < 0.7) AS train,
       COUNT(*) FILTER (WHERE draw >= 0.7) AS test,
       COUNT(*) FILTER (WHERE draw < 0.7) / COUNT(*) AS train_share
FROM examples GROUP BY file_path
"""

LABEL_SUMMARY_SQL = EXAMPLES_SQL + """
SELECT file_path, COUNT(*) AS n, AVG(label) AS mean, STDDEV_POP(label) AS std_pop,
       MIN(label) AS min_label, MAX(label) AS max_label
FROM examples GROUP BY ROLLUP (file_path)
HAVING COUNT(*) > 0
"""

PREVIEW_ROWS_SQL = EXAMPLES_SQL + """
SELECT file_path, line_no, label, features FROM examples ORDER BY file_path, line_no LIMIT 20
"""

FEATURE_MOMENTS_SQL = EXAMPLES_SQL + """
SELECT i AS feature_index, COUNT(*) AS n, COUNT(*) FILTER (WHERE features[i] <> 0) AS nonzero,
       AVG(features[i]) AS mean, STDDEV_POP(features[i]) AS std_pop
FROM examples, (SELECT UNNEST(range(1, (SELECT w FROM width) + 1)) AS i) GROUP BY i
"""

DUPLICATE_EXAMPLES_SQL = EXAMPLES_SQL + """
SELECT label + 0.0 AS label, list_transform(features, lambda v: v + 0.0) AS features,
       COUNT(*) AS copies, COUNT(DISTINCT file_path) AS files
FROM examples GROUP BY ALL HAVING COUNT(*) >= 2
"""

FEATURE_LABEL_CORRELATION_SQL = EXAMPLES_SQL + """
SELECT i AS feature_index,
       CASE WHEN stddev_pop(features[i]) = 0 OR stddev_pop(label) = 0 THEN NULL
            ELSE corr(features[i], label) END AS correlation
FROM examples, (SELECT UNNEST(range(1, (SELECT w FROM width) + 1)) AS i) GROUP BY i
"""
