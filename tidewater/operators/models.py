"""Operators on the registry of saved linear-regression models.

Each row of the saves table is one saved version of a model folder
(``model_path``). The current version of a path is its latest save, ties
broken by the largest ``model_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF))


def current_versions(saves: DataFrame) -> DataFrame:
    """One row per model_path: its latest save, with ``versions`` (saves of the path).

    ``max_by`` over the whole row keeps this a single aggregation with
    map-side partial results, so a path with many saves does not gather its
    rows into one task.
    """
    cols = [c for c in saves.columns if c != "model_path"]
    latest = F.max_by(F.struct(*cols), F.struct("saved_at", "model_id"))
    agg = saves.groupBy("model_path").agg(latest.alias("_r"), F.count(F.lit(1)).alias("versions"))
    return agg.select("model_path", *[F.col("_r").getField(c).alias(c) for c in cols], "versions")


def problem(intercept: str = "intercept", coefficients: str = "coefficients",
            num_features: str = "num_features") -> Column:
    """Why a saved model cannot score, or null: intercept, coefficients or width."""
    coef = F.col(coefficients)
    bad_coef = coef.isNull() | ~F.forall(coef, _finite)
    nf = F.col(num_features)
    bad_width = nf.isNull() | (nf < 1) | (F.size(coef) != nf)
    return (F.when(~_finite(F.col(intercept)), F.lit("intercept"))
            .when(bad_coef, F.lit("coefficients"))
            .when(bad_width, F.lit("width")))


def coefficient_terms(models: DataFrame) -> DataFrame:
    """One row per model and term: 'intercept', then '1'..n for each coefficient."""
    intercept = models.select("model_path", "model_id", F.lit("intercept").alias("term"),
                              F.col("intercept").alias("weight"))
    coefs = models.select("model_path", "model_id",
                          F.posexplode("coefficients").alias("pos", "weight"))
    coefs = coefs.select("model_path", "model_id",
                         (F.col("pos") + 1).cast("string").alias("term"), "weight")
    return intercept.unionByName(coefs)


def version_changes(saves: DataFrame) -> DataFrame:
    """Change of intercept and L2 change of weights from each version to the next."""
    from pyspark.sql import Window

    w = Window.partitionBy("model_path").orderBy("saved_at", "model_id")
    prev = saves.select(
        "model_path", "model_id", "intercept", "coefficients",
        F.lag("model_id").over(w).alias("prev_model_id"),
        F.lag("intercept").over(w).alias("prev_intercept"),
        F.lag("coefficients").over(w).alias("prev_coefficients"))
    a = F.coalesce(F.col("coefficients"), F.array().cast("array<double>"))
    b = F.coalesce(F.col("prev_coefficients"), F.array().cast("array<double>"))
    squares = F.zip_with(a, b, lambda x, y: F.pow(F.coalesce(x, F.lit(0.0))
                                                   - F.coalesce(y, F.lit(0.0)), 2))
    l2 = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
    return (prev.where(F.col("prev_model_id").isNotNull())
            .select("model_path", "model_id", "prev_model_id",
                    (F.col("intercept") - F.col("prev_intercept")).alias("intercept_change"),
                    l2.alias("l2_change")))


def predict_with(features: Column, intercept: float, coefficients: list[float]) -> Column:
    """Prediction of a saved model; features beyond its width are ignored."""
    weights = F.array(*[F.lit(float(c)) for c in coefficients]).cast("array<double>")
    # A weight of zero adds nothing, whatever its feature holds. The features are named, and so computed, once.
    terms = F.zip_with(weights, features, lambda w, x: F.when(w != 0, F.coalesce(w * x, F.lit(0.0))).otherwise(0.0))
    return F.aggregate(terms, F.lit(float(intercept)), lambda total, term: total + term)


def sparse_score(indices: Column, vals: Column, intercept: float, coefficients: list[float]) -> Column:
    """Prediction for one-based ``indices`` in ascending order and their ``vals``.

    Null when a nonzero feature lies beyond the model's width: such an example
    can't be scored.
    """
    weights = F.array(*[F.lit(float(c)) for c in coefficients])
    # A weight of zero adds nothing, and neither does a feature that isn't there.
    terms = F.zip_with(indices, vals, lambda i, v: F.when(v == 0, F.lit(0.0)).otherwise(
        v * F.try_element_at(weights, i)))
    return F.aggregate(terms, F.lit(float(intercept)), lambda total, term: total + term)


def beyond_width(features: Column, width: int) -> Column:
    """True when an example has a nonzero feature past index ``width``."""
    tail = F.slice(features, width + 1, F.greatest(F.size(features) - width, F.lit(0)))
    return F.exists(tail, lambda v: v != 0)


def largest_nonzero_index(features: Column) -> Column:
    """One-based index of the last nonzero feature, 0 for an all-zero example."""
    marks = F.transform(features, lambda v, i: F.when(v != 0, i + 1).otherwise(0))
    return F.coalesce(F.array_max(marks), F.lit(0))
