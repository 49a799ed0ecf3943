"""Queries over the registry of saved models (the ``saved_models`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import models as mo
from tidewater.operators.fixes import utc_day
from tidewater.operators.ranking import competition_rank
from tidewater.operators import regression as reg
from tidewater.operators import splits
from tidewater.plans.examples import EXAMPLES_SQL, lines
from tidewater.session import read_table, run_folder
from tidewater.sources import libsvm, model_store
from tidewater.sources import locations as loc

SAVES_TABLE = "saved_models"
# The training job's model folder, whose current version scores new data.
DEFAULT_MODEL_PATH = "s3a://lr-input-0f3c/output/model"

REGISTRY_COLUMNS = ["model_path", "model_id", "saved_at", "spark_version", "trained_on",
                    "reg_param", "elastic_net_param", "num_features", "versions"]


def saves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SAVES_TABLE)


# ------------------------------------------------------------- registry

def merge_registry(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Upsert a batch of saves into the registry under ``root``; returns the new version.

    A registry version is one dataset with two kinds of rows: ``latest``,
    one per model_path holding its newest save (by saved_at, then
    model_id), and ``id``, one per saved model id seen. Merging takes the
    newer row per path and the distinct union of ids, so merging the same
    saves twice, or in any order or split, gives the same registry, and no
    path's history is ever gathered into one row. Each merge writes a new
    version folder ``v=<n>`` in one write; readers take the greatest
    version whose write committed, so a stopped merge is never visible and
    rerunning it rewrites the same folder.
    """
    cols = [c for c in batch.columns if c != "model_path"]
    latest = batch.groupBy("model_path").agg(
        F.max_by(F.struct(*cols), F.struct("saved_at", "model_id")).alias("latest"))
    rows = (latest.select("model_path", F.lit(None).cast("bigint").alias("model_id"), "latest",
                          F.lit("latest").alias("kind"))
            .unionByName(batch.select("model_path", "model_id",
                                      F.lit(None).cast(latest.schema["latest"].dataType)
                                      .alias("latest"), F.lit("id").alias("kind"))))
    current = loc.latest_version(spark, root)
    if current is not None:
        rows = spark.read.parquet(loc.version_folder(root, current)).unionByName(rows)
    newest = (rows.where(F.col("kind") == "latest").groupBy("model_path")
              .agg(F.max_by("latest", F.struct("latest.saved_at", "latest.model_id"))
                   .alias("latest"))
              .select("model_path", F.lit(None).cast("bigint").alias("model_id"), "latest",
                      F.lit("latest").alias("kind")))
    ids = rows.where(F.col("kind") == "id").select("model_path", "model_id", "latest",
                                                   "kind").distinct()
    target = 0 if current is None else current + 1
    newest.unionByName(ids).write.mode("overwrite").parquet(loc.version_folder(root, target))
    return target


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry's current rows: one per model_path with its version count."""
    current = loc.latest_version(spark, root)
    if current is None:
        raise ValueError(f"no committed registry under {root}")
    r = spark.read.parquet(loc.version_folder(root, current))
    versions = (r.where(F.col("kind") == "id").groupBy("model_path")
                .agg(F.count(F.lit(1)).alias("versions")))
    return (r.where(F.col("kind") == "latest").select("model_path", "latest.*")
            .join(versions, "model_path", "left"))


def latest_model_versions(spark: SparkSession, tables_dir: str,
                          registry: str | None = None) -> DataFrame:
    """Upsert every save into a registry keyed by model_path and read it back."""
    root = registry or run_folder(spark, "model-registry")
    merge_registry(spark, root, saves(spark, tables_dir))
    return read_registry(spark, root).select(*REGISTRY_COLUMNS)


# ------------------------------------------------------------ validation

def invalid_saved_models(spark: SparkSession, tables_dir: str,
                         quarantine: str | None = None) -> DataFrame:
    """Saves that cannot score, with the first failing reason, via a quarantine table."""
    bad = (saves(spark, tables_dir).withColumn("reason", mo.problem())
           .where(F.col("reason").isNotNull()).select("model_id", "model_path", "reason"))
    dest = quarantine or run_folder(spark, "model-quarantine")
    bad.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and every coefficient of each path's current version."""
    return mo.coefficient_terms(mo.current_versions(saves(spark, tables_dir)))


def model_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the weights moved from each saved version to the next."""
    return mo.version_changes(saves(spark, tables_dir))


def model_folder_exchange(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export every usable current model as a Spark ML model folder, and read the folders back.

    Models with missing or impossible parameters can't be held by the layout;
    they are written to ``<root>/set_aside`` instead.
    """
    root = root or run_folder(spark, "model-folders")
    current = mo.current_versions(saves(spark, tables_dir)).where(mo.problem().isNull())
    fits = model_store.fits_format(current)
    current.where(~fits).write.mode("overwrite").parquet(root + "/set_aside")
    model_store.export_folders(current.where(fits), root + "/models")
    folder = model_store.exported_folder(spark, root + "/models")
    return model_store.read_folders(spark, folder + "/*").select(
        "model_path", "intercept", "coefficients", "num_features", "max_iter", "reg_param", "elastic_net_param",
        "tol", "standardization", "fit_intercept")


# --------------------------------------------------------------- scoring

def current_model(spark: SparkSession, tables_dir: str, model_path: str) -> dict:
    """The current version of one model path as a dict; raises if it cannot score."""
    cur = (mo.current_versions(saves(spark, tables_dir).where(F.col("model_path") == model_path))
           .withColumn("reason", mo.problem()).first())
    if cur is None:
        raise ValueError(f"no saved model at {model_path}")
    if cur["reason"] is not None:
        raise ValueError(f"saved model {cur['model_id']} at {model_path} cannot score: "
                         f"{cur['reason']}")
    return cur.asDict()


def model_reload_score(spark: SparkSession, tables_dir: str,
                       model_path: str = DEFAULT_MODEL_PATH) -> DataFrame:
    """Score every example with the current version of a saved model.

    Examples with a nonzero feature beyond the model's width are not scored.
    """
    m = current_model(spark, tables_dir, model_path)
    score = mo.sparse_score(F.col("indices"), F.col("vals"), m["intercept"], list(m["coefficients"]))
    return (libsvm.sparse_examples(lines(spark, tables_dir))
            .select("file_path", "line_no", "label", score.alias("prediction"))
            .where(F.col("prediction").isNotNull()))


def model_drift_by_landing(spark: SparkSession, tables_dir: str,
                           model_path: str = DEFAULT_MODEL_PATH) -> DataFrame:
    """Test error of a saved model's current version for each day on which files landed.

    A rising error shows that newer files no longer look like those the model
    was trained on. Every landed version of a file counts on its own day, and a
    line is a test example in all versions or in none.

    Training lines are dropped before the one shuffle of lines, and the errors
    are summed on both sides of the second, which holds one row for each day.
    """
    m = current_model(spark, tables_dir, model_path)
    _, test = splits.train_test(lines(spark, tables_dir))
    landed = test.groupBy("file_path", "landed_at", "line_no").agg(F.max("line").alias("line"))
    examples = libsvm.rows_with_status(
        libsvm.classify(landed), libsvm.VALID, ["landed_at", "label", "indices", "vals"])
    score = mo.sparse_score(F.col("indices"), F.col("vals"), m["intercept"], list(m["coefficients"]))
    return (examples.select(utc_day("landed_at").alias("landed_on"), (F.col("label") - score).alias("error"))
            .where(F.col("error").isNotNull())
            .groupBy("landed_on").agg(F.count("*").alias("n"),
                                      F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE and rank of every valid current model.

    Test examples are reduced in one pass to moments grouped by their
    largest nonzero index m. A model of width k scores exactly the examples
    with m <= k, so its squared error follows from the pooled moments of
    those groups: the W + 1 pooled summaries (one per width, a size set by
    the feature count) are broadcast and each model's error is a column
    expression over its own row. No model-by-example product is formed,
    and the models never pass through the driver.
    """
    ex, width = libsvm.examples(lines(spark, tables_dir))
    _, test = splits.train_test(ex)
    test = test.withColumn("m", mo.largest_nonzero_index(F.col("features")))
    groups = {int(r["m"]): reg.moments_from_row(r, width)
              for r in reg.moments_frame(test, "features", "label", width, by=["m"]).collect()}
    pooled_rows = []
    for k in range(width + 1):
        parts = [g for m, g in groups.items() if m <= k]
        if not parts:
            pooled_rows.append((k, 0, None, None, None, None, None))
            continue
        p = reg.pool_moments(parts)
        pooled_rows.append((k, int(p.n), float(p.mean_y), float(p.var_y),
                            p.mean_x.tolist(), p.cov_xy.tolist(), p.cov_xx.ravel().tolist()))
    pooled = spark.createDataFrame(
        pooled_rows, "k int, n bigint, my double, vy double, mx array<double>, "
                     "cxy array<double>, cxx array<double>")
    valid = (mo.current_versions(saves(spark, tables_dir)).where(mo.problem().isNull())
             .select("model_path", "model_id", "intercept", "coefficients",
                     F.least(F.col("num_features"), F.lit(width)).alias("k")))
    board = valid.join(F.broadcast(pooled), "k")
    idx = F.sequence(F.lit(0), F.lit(width - 1)) if width > 0 else F.array().cast("array<int>")
    w = F.transform(idx, lambda i: F.coalesce(F.try_element_at("coefficients", i + 1),
                                              F.lit(0.0)))
    board = board.withColumn("w", w)
    bias = F.col("my") - F.col("intercept") - _dot(F.col("w"), F.col("mx"))
    quad = F.aggregate(
        F.transform(idx, lambda i: F.col("w")[i] * _dot(F.slice("cxx", i * width + 1, width),
                                                        F.col("w"))),
        F.lit(0.0), lambda acc, v: acc + v)
    mse = bias * bias + F.col("vy") - 2 * _dot(F.col("w"), F.col("cxy")) + quad
    board = board.select(
        "model_path", "model_id", F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.when(F.col("n") > 0, F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("rmse"))
    return competition_rank(board, "rmse")


# SQL stating which saved models the validation sets aside, and why.
INVALID_SAVED_MODELS_SQL = """
SELECT model_id, model_path, reason FROM (
  SELECT model_id, model_path,
    CASE
      WHEN intercept IS NULL OR NOT isfinite(intercept) THEN 'intercept'
      WHEN coefficients IS NULL
        OR len(list_filter(coefficients, lambda x: x IS NULL OR NOT isfinite(x))) > 0
        THEN 'coefficients'
      WHEN num_features IS NULL OR num_features < 1 OR len(coefficients) <> num_features
        THEN 'width'
    END AS reason
  FROM saved_models)
WHERE reason IS NOT NULL
"""

# The current version of each model path and its number of saves.
CURRENT_VERSIONS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_path ORDER BY saved_at DESC, model_id DESC)
              AS k,
            COUNT(*) OVER (PARTITION BY model_path) AS versions
  FROM saved_models)
"""

LATEST_MODEL_VERSIONS_SQL = CURRENT_VERSIONS_SQL + """
SELECT model_path, model_id, saved_at, spark_version, trained_on, reg_param,
       elastic_net_param, num_features, versions
FROM ranked WHERE k = 1
"""

MODEL_COEFFICIENTS_SQL = CURRENT_VERSIONS_SQL + """
SELECT model_path, model_id, 'intercept' AS term, intercept AS weight FROM ranked WHERE k = 1
UNION ALL
SELECT model_path, model_id, CAST(i AS VARCHAR) AS term, coefficients[i] AS weight
FROM (SELECT *, UNNEST(range(1, len(coefficients) + 1)) AS i FROM ranked
      WHERE k = 1 AND coefficients IS NOT NULL)
"""

MODEL_VERSION_DIFF_SQL = """
SELECT model_path, model_id, prev_model_id, intercept - prev_intercept AS intercept_change,
       sqrt(coalesce(list_sum(list_transform(
         range(1, greatest(coalesce(len(coefficients), 0), coalesce(len(prev), 0)) + 1),
         lambda i: (coalesce(coefficients[i], 0) - coalesce(prev[i], 0)) ** 2)), 0)) AS l2_change
FROM (
  SELECT model_path, model_id, intercept, coefficients,
         LAG(model_id) OVER w AS prev_model_id, LAG(intercept) OVER w AS prev_intercept,
         LAG(coefficients) OVER w AS prev
  FROM saved_models WINDOW w AS (PARTITION BY model_path ORDER BY saved_at, model_id))
WHERE prev_model_id IS NOT NULL
"""

# Scores of the current version of the training job's model folder.
MODEL_RELOAD_SCORE_SQL = EXAMPLES_SQL + """,
model AS (
  SELECT intercept, coefficients, num_features FROM saved_models
  WHERE model_path = 's3a://lr-input-0f3c/output/model'
  ORDER BY saved_at DESC, model_id DESC LIMIT 1)
SELECT file_path, line_no, label,
       intercept + coalesce(list_sum(list_transform(
         range(1, least(len(features), num_features) + 1),
         lambda i: coefficients[i] * features[i])), 0) AS prediction
FROM examples, model
WHERE len(list_filter(features[num_features + 1:], lambda v: v <> 0)) = 0
"""
