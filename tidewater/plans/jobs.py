"""End-to-end jobs: train-and-export, model save and CSV export.

The training job reads raw LIBSVM lines, quarantines invalid ones, previews
the examples, splits them 70/30 by key, fits the elastic-net model, reports
on the fit, saves the model and exports test predictions as CSV. Every
output is written with replace semantics, so rerunning the job after a stop
at any point ends with exactly the outputs of one clean run.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import regression as reg
from tidewater.operators import splits
from tidewater.plans.examples import LINES_TABLE
from tidewater.plans.training import train
from tidewater.session import run_folder
from tidewater.sources import libsvm, model_store
from tidewater.sources import locations as loc

BUCKET_SETTING = "spark.linearregression.bucketName"
BUCKET_ENV = "INPUT_BUCKET"
PREDICTIONS_SCHEMA = "label double, prediction double"


def bucket_root(spark: SparkSession) -> str:
    """The job's bucket, from the job setting, else from the environment.

    A bare name is an S3 bucket; a URI or an absolute path is used as given.
    """
    bucket = spark.conf.get(BUCKET_SETTING, None) or os.environ.get(BUCKET_ENV)
    if not bucket:
        raise ValueError(f"set {BUCKET_SETTING} or the {BUCKET_ENV} environment variable")
    if urlparse(bucket).scheme or bucket.startswith("/"):
        return bucket.rstrip("/")
    return f"s3a://{bucket}"


def export_predictions(spark: SparkSession, predictions: DataFrame, destination: str,
                       input_location: str | None = None) -> None:
    """Write ``label,prediction`` CSV part files with a header, replacing the folder.

    Doubles are written in a form that reads back to the same value. A
    destination that contains or lies inside the input's location is
    refused before writing.
    """
    if input_location is not None:
        loc.refuse_overlap(spark, input_location, destination)
    (predictions.select("label", "prediction")
     .write.mode("overwrite").option("header", True).csv(destination))


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS_SCHEMA).option("header", True).csv(folder)


def train_and_export(spark: SparkSession, classified: DataFrame, root: str,
                     input_location: str | None = None, report=print) -> dict:
    """Train on classified lines, report, save and export under ``root`` (``output/...`` folders).

    Fails, writing nothing, when there are no training examples.
    """
    out = root.rstrip("/") + "/output"
    quarantine_dir, model_dir, predictions_dir = (f"{out}/quarantine", f"{out}/model",
                                                  f"{out}/predictions")
    for target in (model_dir, predictions_dir, quarantine_dir):
        if input_location is not None:
            loc.refuse_overlap(spark, input_location, target)
    sparse = (classified.where(F.col("status") == libsvm.VALID)
              .select("file_path", "line_no", "label", "indices", "vals"))
    width = libsvm.max_index(sparse)
    examples = libsvm.densify(sparse, width)
    train_part, test_part = splits.train_test(examples)
    model = reg.fit(train_part, width)

    (classified.where(F.col("status") == libsvm.INVALID)
     .select("file_path", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(quarantine_dir))
    preview = examples.orderBy("file_path", "line_no").limit(20).collect()
    report(f"preview: {len(preview)} examples")
    for r in preview:
        report(f"  {r['file_path']}:{r['line_no']} label={r['label']} features={r['features']}")
    scored_train = reg.score(train_part, model)
    m = reg.regression_metrics(scored_train).first()
    residuals = (scored_train.orderBy("file_path", "line_no").limit(20)
                 .select((F.col("label") - F.col("prediction")).alias("r")).collect())
    report(f"numIterations: {model.iterations}")
    report(f"objectiveHistory: {model.objective_history}")
    report(f"residuals: {[r['r'] for r in residuals]}")
    report(f"RMSE: {m['rmse']}")
    report(f"r2: {m['r2']}")
    model_store.save(spark, model, model_dir)
    report(f"Coefficients: {model.coefficients} Intercept: {model.intercept}")
    scored_test = reg.score(test_part, model)
    export_predictions(spark, scored_test, predictions_dir, input_location)
    return {"model": model, "model_dir": model_dir, "predictions_dir": predictions_dir,
            "quarantine_dir": quarantine_dir, "rmse": m["rmse"], "r2": m["r2"], "scored_test": scored_test}


def run_training_job(spark: SparkSession, raw_lines: DataFrame, root: str,
                     input_location: str | None = None, report=print) -> dict:
    """:func:`train_and_export` on a table of raw lines.

    The parsed examples are persisted for the job's several passes (width,
    moments, metrics, scoring) and released at the end.
    """
    classified = libsvm.classified_lines(raw_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return train_and_export(spark, classified, root, input_location, report)
    finally:
        classified.unpersist()


def train_from_files(spark: SparkSession, folder: str, root: str | None = None, report=print) -> DataFrame:
    """The training job on a folder of LIBSVM text files (or on one file).

    Outputs go under ``root``, the configured bucket unless given. Returns
    every test example with its prediction: ``file`` (name without folders),
    ``line_no``, ``label, prediction``.
    """
    classified = libsvm.classified_text_files(spark, folder)
    result = train_and_export(spark, classified, root or bucket_root(spark), folder, report)
    return result["scored_test"].select(F.col("file_path").alias("file"), "line_no", "label", "prediction")


def training_job(spark: SparkSession, raw_lines: DataFrame,
                 input_location: str | None = None, report=print) -> DataFrame:
    """The training job as deployed: outputs go to the configured bucket.

    Fails when neither the job setting nor the environment names a bucket.
    Returns the exported predictions, read back from the CSV folder.
    """
    result = run_training_job(spark, raw_lines, bucket_root(spark), input_location, report)
    return read_predictions(spark, result["predictions_dir"])


def model_save(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the fitted model to a folder (replacing it) and read it back."""
    t = train(spark, tables_dir)
    dest = folder or run_folder(spark, "model")
    model_store.save(spark, t.model, dest)
    return model_store.read(spark, dest).select(
        "intercept", "coefficients", "num_features", "reg_param", "elastic_net_param", "max_iter")


def predictions_csv_export(spark: SparkSession, tables_dir: str,
                           destination: str | None = None) -> DataFrame:
    """Export test predictions as CSV with a header, replacing the folder, and read back."""
    t = train(spark, tables_dir)
    dest = destination or run_folder(spark, "predictions")
    export_predictions(spark, reg.score(t.test, t.model), dest,
                       input_location=os.path.join(tables_dir, f"{LINES_TABLE}.parquet"))
    return read_predictions(spark, dest)

