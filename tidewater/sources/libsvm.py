"""LIBSVM text: raw lines to labeled examples.

A LIBSVM line is ``label index:value index:value ...`` with one-based,
strictly ascending indices. Input arrives as a table of raw lines
(``file_path, line_no, line, landed_at``), one row per line of each landed
copy of a file. Parsing is a set of row-local Spark SQL expressions (split,
regular expressions, higher-order functions), so it runs inside whole-stage
code generation with no Python on the rows.

Rules:

* only the latest landing of each file counts, and each ``(file_path,
  line_no)`` once, keeping its greatest line by code points;
* spaces, tabs and carriage returns are trimmed at both ends; empty lines
  and lines starting with ``#`` are skipped;
* tokens are separated by runs of spaces or tabs; the label and every value
  must be a finite decimal number, every index a decimal integer >= 1, and
  indices strictly ascending. Other lines are invalid, with the first failing
  reason: ``label``, ``token`` or ``order``.

Examples carry dense ``features`` arrays whose width W is the largest index
over all valid lines; a bare label is an all-zero example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, run_folder

# A finite decimal number as LIBSVM files write it: optional sign, digits
# with an optional point (or a point and digits), optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# One feature token: a decimal index, a colon and a number.
TOKEN_PATTERN = r"[0-9]+:" + NUMBER_PATTERN
# The part of a line after the label: tokens separated by spaces or tabs.
FEATURES_PATTERN = r"^(?:" + TOKEN_PATTERN + r"(?:[ \t]+" + TOKEN_PATTERN + r")*)?\z"
# Indices and values pulled out of a well-formed feature part.
INDEX_EXTRACT = r"(?:^|[ \t])([0-9]+):"
VALUE_EXTRACT = r":(" + NUMBER_PATTERN + r")"

SKIPPED, VALID, INVALID = "skipped", "valid", "invalid"

_INF = float("inf")


def latest_lines(lines: DataFrame) -> DataFrame:
    """Keep each file's latest landing, one row per ``(file_path, line_no)``.

    The latest landing time per file is a small aggregate joined back on
    ``(file_path, landed_at)``; adaptive execution broadcasts it when its
    measured size allows and shuffles otherwise. A window over ``file_path``
    would put a whole hot file into one task, so it is not used. The
    per-line reduction then shuffles on ``(file_path, line_no)``, which
    spreads even the largest file evenly.
    """
    latest = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    current = lines.join(latest, ["file_path", "landed_at"], "left_semi")
    return (current.groupBy("file_path", "line_no")
            .agg(F.max("line").alias("line"), F.max("landed_at").alias("landed_at")))


def _finite(x: Column) -> Column:
    return x.isNotNull() & (x < F.lit(_INF)) & (x > F.lit(-_INF))


def _no_nulls(a: Column) -> Column:
    return a.isNotNull() & (F.size(a) == F.size(F.array_compact(a)))


def classify(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Append the parse of each line, judged on that line alone.

    Adds ``status`` (skipped, valid or invalid), ``reason`` (null unless
    invalid), ``label`` double, ``indices`` array<int> (one-based) and
    ``vals`` array<double>; the last three are null unless valid.

    Only native expressions are used (regular expressions over the whole
    feature part, array casts, ``sort_array``, ``array_min``/``array_max``),
    so the parse compiles into the surrounding whole-stage code.
    """
    t = F.btrim(F.col(line_col), F.lit(" \t\r"))
    parts = F.split(t, "[ \t]+", 2)
    df = df.select("*", t.alias("_t"), parts.getItem(0).alias("_l"),
                   F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")).alias("_r"))
    skipped = (F.col("_t") == "") | F.col("_t").startswith("#")
    lab = F.when(F.col("_l").rlike("^" + NUMBER_PATTERN + r"\z"), F.col("_l").try_cast("double"))
    shape_ok = F.col("_r").rlike(FEATURES_PATTERN)
    idx = F.when(shape_ok, F.regexp_extract_all("_r", F.lit(INDEX_EXTRACT), 1)
                 .try_cast("array<int>"))
    vals = F.when(shape_ok, F.regexp_extract_all("_r", F.lit(VALUE_EXTRACT), 1)
                  .try_cast("array<double>"))
    df = df.select("*", lab.alias("_lab"), shape_ok.alias("_shape"),
                   idx.alias("_idx"), vals.alias("_val"))
    i, v = F.col("_idx"), F.col("_val")
    token_ok = (F.col("_shape") & _no_nulls(i) & _no_nulls(v)
                & F.coalesce(F.array_min(i) >= 1, F.lit(True))
                & F.coalesce(F.array_max(v) < F.lit(_INF), F.lit(True))
                & F.coalesce(F.array_min(v) > F.lit(-_INF), F.lit(True)))
    order_ok = i == F.sort_array(F.array_distinct(i))
    reason = (F.when(skipped, F.lit(None).cast("string"))
              .when(~_finite(F.col("_lab")), F.lit("label"))
              .when(~token_ok, F.lit("token"))
              .when(~order_ok, F.lit("order")))
    status = (F.when(skipped, F.lit(SKIPPED))
              .when(reason.isNull(), F.lit(VALID))
              .otherwise(F.lit(INVALID)))
    df = df.select("*", reason.alias("reason"), status.alias("status"))
    ok = F.col("status") == VALID
    return (df.withColumn("label", F.when(ok, F.col("_lab")))
            .withColumn("indices", F.when(ok, i))
            .withColumn("vals", F.when(ok, v))
            .drop("_t", "_l", "_r", "_lab", "_shape", "_idx", "_val"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """The counted lines (latest landing, one per line number), classified."""
    return classify(latest_lines(lines))


def rows_with_status(classified: DataFrame, status: str, columns: list[str]) -> DataFrame:
    """``file_path, line_no`` and ``columns`` of the rows with the given status.

    Each line yields an array of zero or one row that ``inline`` expands.
    A ``where`` on the status would be pushed below the projection and
    evaluate the whole parse a second time inside the filter; the generator
    evaluates it once per line.
    """
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    keep = (F.col("status") == status).cast("int")
    return classified.select("file_path", "line_no", F.inline(F.slice(F.array(row), 1, keep)))


def only_valid(classified: DataFrame) -> DataFrame:
    """The valid rows of a classified frame: file_path, line_no, label, indices, vals."""
    return rows_with_status(classified, VALID, ["label", "indices", "vals"])


def sparse_examples(lines: DataFrame) -> DataFrame:
    """Valid examples in sparse form: file_path, line_no, label, indices, vals."""
    return only_valid(classified_lines(lines))


def max_index(sparse: DataFrame) -> int:
    """The feature width W: the largest index over all examples (0 if none)."""
    row = sparse.agg(F.max(F.try_element_at("indices", F.lit(-1))).alias("w")).first()
    return int(row["w"] or 0)


def dense_features(indices: Column, vals: Column, width: int) -> Column:
    """A dense array<double> of ``width`` with ``vals`` at one-based ``indices``."""
    if width <= 0:
        return F.array().cast("array<double>")
    lookup = F.map_from_arrays(indices, vals)
    return F.array(*[F.coalesce(F.try_element_at(lookup, F.lit(j)), F.lit(0.0))
                     for j in range(1, width + 1)])


def densify(sparse: DataFrame, width: int) -> DataFrame:
    """Replace ``indices``/``vals`` by a dense ``features`` array of ``width``."""
    return (sparse.withColumn("features", dense_features(F.col("indices"), F.col("vals"), width))
            .drop("indices", "vals"))


def examples(lines: DataFrame, width: int | None = None) -> tuple[DataFrame, int]:
    """Parse raw lines into examples ``(file_path, line_no, label, features)``.

    Returns the DataFrame and its feature width. Unless ``width`` is given
    (for example a model's width), the parsed rows are checkpointed and the
    width is found by one aggregate over them.
    """
    sparse = sparse_examples(lines)
    if width is None:
        # The parse (two shuffles) feeds several passes: write it once to the
        # shared checkpoint folder and let the width pass and every later
        # pass read the parsed rows.
        checkpoint_root(sparse.sparkSession)
        sparse = sparse.checkpoint(eager=True)
        width = max_index(sparse)
    return densify(sparse, width), width


def quarantine(lines: DataFrame) -> DataFrame:
    """Counted lines that are neither skipped nor valid, with the first reason."""
    return rows_with_status(classified_lines(lines), INVALID, ["line", "reason"])


def file_profile(lines: DataFrame) -> DataFrame:
    """Per file: latest landing, counted/skipped/valid/invalid lines, max index."""
    c = classified_lines(lines)
    return c.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == VALID).alias("valid"),
        F.count_if(F.col("status") == INVALID).alias("invalid"),
        F.max(F.when(F.col("status") == VALID, F.try_element_at("indices", F.lit(-1)))).alias("max_index"),
    )


def classified_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files in ``folder``, numbered from 1 and classified.

    Returns the columns of :func:`classified_lines` without the landing time;
    ``file_path`` is the file's name. Only a line feed ends a line, and every
    line counts.

    Large files are read in many splits at once, and no split knows how many
    lines come before it. The lines are therefore parsed and written once with
    their place in the split. The splits' line counts, one row for each split,
    then give every split the number of its first line.
    """
    # The name comes as part of a URI, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        name.alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    parsed_dir = run_folder(spark, "libsvm-lines")
    classify(lines).write.parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = parsed.groupBy("file_path", "split_start").agg(
        F.count("*").alias("n"), F.min("place").alias("first")).select(
        "file_path", "split_start", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return parsed.join(splits, ["file_path", "split_start"]).select(
        "file_path", (F.col("place") + F.col("shift")).alias("line_no"),
        *[c for c in parsed.columns if c not in ("file_path", "split_start", "place")])


def read_libsvm_files(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text files with Spark's own reader as ``(label, features)``.

    ``features`` is converted from an ML vector to array<double>. Pass
    ``num_features`` to skip the extra pass that infers the width.
    """
    from pyspark.ml.functions import vector_to_array

    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    df = reader.load(path)
    return df.select("label", vector_to_array("features").alias("features"))
