"""Queries around the elastic-net regression on the LIBSVM examples.

The examples come from ``svm_lines``; the training and test parts are the
keyed 70/30 split (seed 5043); the model minimizes the elastic-net objective
with lambda 0.3 and alpha 0.8 on the training part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.draws import example_key, uniform_draw
from tidewater.operators import regression as reg
from tidewater.operators import significance, splits
from tidewater.plans.examples import lines
from tidewater.sources import libsvm

# Penalty strengths compared by the regularization path and cross-validation.
REG_PARAM_GRID = [0.01, 0.03, 0.1, 0.3, 1.0, 3.0]
# Folds of the cross-validation and the seed of their keyed draw.
CV_FOLDS = 3
CV_SEED = "fold"


@dataclass
class Training:
    """The examples, their split and the model fitted on the training part."""

    examples: DataFrame
    width: int
    train: DataFrame
    test: DataFrame
    model: reg.LinearFit


def examples_and_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    ex, width = libsvm.examples(lines(spark, tables_dir))
    train, test = splits.train_test(ex)
    return train, test, width


def train(spark: SparkSession, tables_dir: str) -> Training:
    """Fit the model; raises if there are no training examples."""
    ex, width = libsvm.examples(lines(spark, tables_dir))
    tr, te = splits.train_test(ex)
    model = reg.fit(tr, width)
    return Training(ex, width, tr, te, model)


def elastic_net_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights, in original feature units, as ``(term, weight)``."""
    return reg.terms_frame(spark, train(spark, tables_dir).model)


def training_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimizer iterations the fit took, with the convergence flag."""
    t = train(spark, tables_dir)
    return spark.createDataFrame(
        [(int(t.model.iterations), t.model.iterations < reg.CONVERGED_ITER)],
        "iterations int, converged boolean")


def objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled penalized loss ``J / s_y^2`` before the first step and after each."""
    t = train(spark, tables_dir)
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(t.model.objective_history)],
        "step int, objective double")


def _scored_train(t: Training) -> DataFrame:
    return reg.score(t.train, t.model)


def training_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error on the training part, naming the set."""
    m = reg.regression_metrics(_scored_train(train(spark, tables_dir)))
    return m.select(F.lit("train").alias("set"), "n", "rmse")


def training_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination on the training part (null for a constant label)."""
    m = reg.regression_metrics(_scored_train(train(spark, tables_dir)))
    return m.select(F.lit("train").alias("set"), "n", "r2")


def training_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label - prediction`` for every training example."""
    s = _scored_train(train(spark, tables_dir))
    return s.select("file_path", "line_no",
                    (F.col("label") - F.col("prediction")).alias("residuals"))


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test example with the model's prediction appended."""
    t = train(spark, tables_dir)
    return reg.score(t.test, t.model)


def project_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only label and prediction of the scored test examples, in that order."""
    return score_holdout(spark, tables_dir).select("label", "prediction")


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, RMSE, MAE and R2 of the model on the test part."""
    m = reg.regression_metrics(score_holdout(spark, tables_dir))
    return m.select(F.lit("test").alias("set"), "n", "rmse", "mae", "r2")


def holdout_error_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the single model per input file."""
    s = score_holdout(spark, tables_dir)
    r = F.col("label") - F.col("prediction")
    return s.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"),
                                      F.sqrt(F.avg(r * r)).alias("rmse"))


def top_holdout_residuals(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` test examples with the largest absolute residual."""
    s = score_holdout(spark, tables_dir)
    r = F.col("label") - F.col("prediction")
    return (s.select("file_path", "line_no", "label", "prediction", r.alias("residual"))
            .orderBy(F.abs("residual").desc(), "file_path", "line_no").limit(k))


def residual_quantiles_approx(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Deciles of the test residuals from one ``percentile_approx`` aggregate.

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside
    one percent of n. The sketch merges map-side, so no task sees all rows.
    """
    s = score_holdout(spark, tables_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    r = F.col("label") - F.col("prediction")
    q = s.agg(F.percentile_approx(r, probs, accuracy).alias("q"))
    return q.select(F.posexplode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"),
        F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(probs))).alias("r"))))\
        .select(F.col("col.p").alias("p"), F.col("col.r").alias("residual"))


def per_file_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One elastic-net model per input file, from that file's training rows.

    Moments are aggregated per file in one pass (partial aggregation keeps
    the largest file from landing in one task), then each file's model is
    solved in its own task.
    """
    tr, _, width = examples_and_split(spark, tables_dir)
    mom = reg.moments_frame(tr, "features", "label", width, by=["file_path"])
    return reg.fit_terms(mom, ["file_path"], width, min_rows=2)


def regularization_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights for each penalty strength of the grid.

    The training moments are aggregated once and the models of the grid are
    solved in parallel tasks from them.
    """
    tr, _, width = examples_and_split(spark, tables_dir)
    mom = reg.moments_frame(tr, "features", "label", width)
    grid = F.array(*[F.lit(float(p)) for p in REG_PARAM_GRID])
    jobs = mom.withColumn("reg_param", F.explode(grid))
    return reg.fit_terms(jobs, ["reg_param"], width, reg_param_col="reg_param")


def cross_validated_reg_param(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean three-fold validation RMSE per penalty strength, marking the best.

    Fold moments are aggregated in one pass; the training moments of each
    fold's complement are their pooled combination, computed in the solve
    task. Validation errors come from a second pass that scores every
    example with its fold's models (a small broadcast of weights).
    """
    tr, _, width = examples_and_split(spark, tables_dir)
    fold = F.floor(F.lit(float(CV_FOLDS)) * uniform_draw(
        CV_SEED, example_key(F.col("file_path"), F.col("line_no")))).cast("int")
    tr = tr.withColumn("fold", fold)
    mom = reg.moments_frame(tr, "features", "label", width, by=["fold"]).collect()
    by_fold = {int(r["fold"]): reg.moments_from_row(r, width) for r in mom}
    rows = []
    for lam in REG_PARAM_GRID:
        for k in range(CV_FOLDS):
            rest = [by_fold[j] for j in by_fold if j != k]
            model = reg.solve_elastic_net(reg.pool_moments(rest), lam, reg.ELASTIC_NET_PARAM)
            rows.append((lam, k, float(model.intercept), [float(w) for w in model.coefficients]))
    models = spark.createDataFrame(rows, "reg_param double, fold int, b double, w array<double>")
    scored = tr.join(F.broadcast(models), "fold")
    dot = F.aggregate(F.zip_with("features", "w", lambda x, w: x * w), F.lit(0.0),
                      lambda a, v: a + v)
    r = F.col("label") - (F.col("b") + dot)
    per_fold = scored.groupBy("reg_param", "fold").agg(F.sqrt(F.avg(r * r)).alias("rmse"))
    per_lam = per_fold.groupBy("reg_param").agg(F.avg("rmse").alias("mean_rmse"))
    # One row per candidate: ordering the six rows in one window is cheap.
    best = F.row_number().over(Window.orderBy(
        F.col("mean_rmse").asc_nulls_last(), F.col("reg_param").desc()))
    return per_lam.withColumn("best", best == 1).select("reg_param", "mean_rmse", "best")


def coefficient_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalized weights of the training examples with standard error, t value and p value."""
    tr, _, width = examples_and_split(spark, tables_dir)
    return significance.term_tests(tr, width)


def holdout_calibration(spark: SparkSession, tables_dir: str, buckets: int = 10,
                        accuracy: int = 10000) -> DataFrame:
    """Mean label against mean prediction per decile of predicted value on the test part.

    Decile cut points come from one ``percentile_approx`` aggregate; each
    example is then bucketed by how many cut points lie below its
    prediction, so no global sort or single-partition window is needed.
    A well calibrated model has mean label close to mean prediction in
    every bucket.
    """
    s = score_holdout(spark, tables_dir)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = s.agg(F.percentile_approx("prediction", probs, accuracy).alias("cuts")).first()["cuts"]
    cut_array = F.array(*[F.lit(float(c)) for c in (cuts or [])]).cast("array<double>")
    bucket = F.size(F.filter(cut_array, lambda c: c < F.col("prediction"))) + 1
    return (s.withColumn("bucket", bucket.cast("int"))
            .groupBy("bucket").agg(
                F.count(F.lit(1)).alias("n"),
                F.min("prediction").alias("min_prediction"),
                F.max("prediction").alias("max_prediction"),
                F.avg("prediction").alias("mean_prediction"),
                F.avg("label").alias("mean_label"))
            .withColumn("bias", F.col("mean_label") - F.col("mean_prediction")))
