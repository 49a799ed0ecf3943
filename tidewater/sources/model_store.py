"""Saved linear models in Spark ML's own folder layout.

A model folder holds ``metadata/`` (one line of JSON with the parameters) and
``data/`` (one Parquet row with the weights), so that
``LinearRegressionModel.load`` reads the models saved here and models that
other Spark jobs saved load here. Many models are written and read by one
Spark job each, not one job a model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.regression import LinearFit
from tidewater.sources import locations as loc

MODEL_SCHEMA = ("intercept double, coefficients array<double>, num_features int, "
                "max_iter int, reg_param double, elastic_net_param double, tol double, "
                "fit_intercept boolean, standardization boolean")
MODEL_CLASS = "org.apache.spark.ml.regression.LinearRegressionModel"
# Column and type of each parameter, by the name that the metadata gives it.
PARAMS = {
    "maxIter": ("max_iter", "int"),
    "regParam": ("reg_param", "double"),
    "elasticNetParam": ("elastic_net_param", "double"),
    "tol": ("tol", "double"),
    "fitIntercept": ("fit_intercept", "boolean"),
    "standardization": ("standardization", "boolean"),
}
_DATA_SCHEMA = T.StructType([
    T.StructField("intercept", T.DoubleType()), T.StructField("coefficients", VectorUDT()),
    T.StructField("scale", T.DoubleType())])
_RENAMES_AT_ONCE = 16
# Tasks put their own files in place, not the driver one by one. An export is invisible until its end anyway.
_TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def fits_format(models: DataFrame) -> Column:
    """Whether the layout can hold a model: Spark ML refuses parameters that are missing or out of range."""
    def number(name: str) -> Column:
        return F.coalesce((F.col(name) >= 0) & (F.col(name) < float("inf")), F.lit(False))

    return (F.col("fit_intercept").isNotNull() & F.col("standardization").isNotNull() & number("max_iter")
            & number("reg_param") & number("tol") & number("elastic_net_param") & (F.col("elastic_net_param") <= 1))


def _metadata(spark: SparkSession, uid: Column, name: Column) -> Column:
    params = F.struct(*[F.col(column).alias(param) for param, (column, _) in PARAMS.items()])
    return F.to_json(F.struct(
        F.lit(MODEL_CLASS).alias("class"), F.unix_millis(F.current_timestamp()).alias("timestamp"),
        F.lit(spark.version).alias("sparkVersion"), uid.alias("uid"), params.alias("paramMap"),
        # Spark 3 and later refuse metadata without defaults.
        F.struct(F.lit("auto").alias("solver"), F.lit("squaredError").alias("loss")).alias("defaultParamMap"),
        # Not read by Spark ML: where the model belongs.
        name.alias("modelPath")))


def _data() -> list[Column]:
    return [F.col("intercept"), array_to_vector("coefficients").alias("coefficients"), F.lit(1.0).alias("scale")]


def model_frame(spark: SparkSession, model: LinearFit) -> DataFrame:
    row = (float(model.intercept), [float(w) for w in model.coefficients], model.num_features,
           int(model.max_iter), float(model.reg_param), float(model.elastic_net_param),
           float(model.tol), bool(model.fit_intercept), bool(model.standardization))
    return spark.createDataFrame([row], MODEL_SCHEMA)


def save(spark: SparkSession, model: LinearFit, path: str) -> None:
    """Save weights and parameters to ``path``, replacing any earlier model."""
    row = model_frame(spark, model).coalesce(1)
    row.select(*_data()).write.mode("overwrite").parquet(path + "/data")
    row.select(_metadata(spark, F.concat(F.lit("LinearRegression_"), F.substring(F.expr("uuid()"), -12, 12)),
                         F.lit(path))).write.mode("overwrite").text(path + "/metadata")


def read_folders(spark: SparkSession, pattern: str) -> DataFrame:
    """All models whose folders match a path or glob pattern, one row each.

    Columns: ``folder``, ``model_path`` (what the model was saved for; null in
    folders of other jobs) and those of ``MODEL_SCHEMA``. Parameters that the
    metadata leaves out come from its defaults.
    """
    def folder(part: str) -> Column:
        return F.regexp_extract(F.col("_metadata.file_path"), f"^(.*)/{part}/[^/]+$", 1).alias("folder")

    params = "struct<" + ",".join(f"{param}:{kind}" for param, (_, kind) in PARAMS.items()) + ">"
    found = F.from_json("value", f"class string, modelPath string, paramMap {params}, defaultParamMap {params}")
    # Spark lists folders in one task each unless told otherwise, and there may be very many.
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(listing)
    spark.conf.set(listing, str(4 * spark.sparkContext.defaultParallelism))
    try:
        texts = spark.read.text(pattern + "/metadata")
        weights = spark.read.schema(_DATA_SCHEMA).parquet(pattern + "/data")
    finally:
        spark.conf.set(listing, before)
    metadata = texts.select(folder("metadata"), found.alias("m")).where(
        F.col("m.class") == MODEL_CLASS)
    data = weights.select(
        folder("data"), "intercept", vector_to_array("coefficients").alias("coefficients"))
    values = {column: F.coalesce(f"m.paramMap.{param}", f"m.defaultParamMap.{param}").alias(column)
              for param, (column, _) in PARAMS.items()}
    return data.join(metadata, "folder").select(
        "folder", F.col("m.modelPath").alias("model_path"), "intercept", "coefficients",
        F.size("coefficients").alias("num_features"), *values.values())


def read(spark: SparkSession, path: str) -> DataFrame:
    """The model saved at ``path`` as a one-row table with the columns of ``MODEL_SCHEMA``."""
    return read_folders(spark, path).select(*T.StructType.fromDDL(MODEL_SCHEMA).names)


def load(spark: SparkSession, path: str) -> LinearFit:
    rows = read(spark, path).collect()
    if len(rows) != 1:
        raise ValueError(f"{path} does not hold exactly one saved model")
    r = rows[0].asDict()
    r.pop("num_features")
    return LinearFit(**r)


def export_folders(models: DataFrame, root: str) -> str:
    """Write every model to a folder of its own; returns the folder that holds them.

    ``models`` has ``model_path``, unique, and the columns of ``MODEL_SCHEMA``.
    Models that the layout can't hold must be left out before (see
    :func:`fits_format`). A model's folder is named by a hash of its path. Each
    export makes a new version under ``root``; it becomes current as a whole,
    at the end, and replaces the one before for all readers of
    :func:`exported_folder`. A stopped export stays invisible.

    Spark writes all weights and all metadata in two jobs, on all cores: files
    take the time here, not their few bytes. The driver then moves each model's
    two parts into place, which moves no data on file systems with real folders.
    """
    spark = models.sparkSession
    target = loc.version_folder(root, loc.next_version(spark, root))
    # Written once, as both jobs read them; a number of partitions keeps Spark from joining small ones.
    named = models.withColumn("model", F.sha2("model_path", 256)).repartition(
        4 * spark.sparkContext.defaultParallelism, "model").persist()
    uid = F.concat(F.lit("LinearRegression_"), F.substring("model", 1, 12))
    try:
        named.select("model", *_data()).write.options(**_TASKS_COMMIT).partitionBy("model").parquet(
            target + "/_parts/data")
        named.select("model", _metadata(spark, uid, F.col("model_path"))).write.options(**_TASKS_COMMIT).partitionBy(
            "model").text(target + "/_parts/metadata")
    finally:
        named.unpersist()
    move = loc.mover(spark, target)

    def place(name: str) -> None:
        folder = f"{target}/{name.removeprefix('model=')}"
        move([(f"{target}/_parts/{kind}/{name}", f"{folder}/{kind}") for kind in ("data", "metadata")], folder)

    names = [name for name in loc.children(spark, target + "/_parts/data") if name.startswith("model=")]
    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(pool.map(place, names))
    loc.create(spark, target + "/_SUCCESS")
    return target


def exported_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds the model folders of the latest complete export."""
    version = loc.latest_version(spark, root)
    if version is None:
        raise ValueError(f"no complete export under {root}")
    return loc.version_folder(root, version)
