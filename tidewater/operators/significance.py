"""Which features influence the label: ordinary least squares with t tests.

The rows ``(1, features, label)`` are reduced to one triangle (see
:mod:`tidewater.operators.decomposition`), from which the driver solves the fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.decomposition import triangle_of

TESTS_SCHEMA = "term string, weight double, std_error double, t_value double, p_value double"
# A column is dependent if less than this share of it is left without the columns before.
DEPENDENT = 1e-10
# Residuals below this share of the label's spread are rounding.
EXACT_FIT = 1e-13
SMALLEST_P = 1e-12


def independent_columns(triangle: np.ndarray) -> list[int]:
    """Columns that are no linear combination of earlier ones, in order."""
    kept, basis = [], np.zeros((len(triangle), 0))
    for j, column in enumerate(triangle.T):
        left = column
        for _ in range(2):  # a second pass removes what rounding left of the first
            left = left - basis @ (basis.T @ left)
        size = np.linalg.norm(left)
        if size > DEPENDENT * np.linalg.norm(column):
            kept.append(j)
            basis = np.column_stack([basis, left / size])
    return kept


def term_tests(examples: DataFrame, width: int, features: str = "features", label: str = "label") -> DataFrame:
    """Test every term of the unpenalized fit: ``term, weight, std_error, t_value, p_value``.

    A feature that depends linearly on the intercept and lower-numbered features
    is left out and has nulls. Without spare rows or residuals there are weights
    but no tests. Raises if there are no rows.
    """
    spark = examples.sparkSession
    values = [F.get(features, F.lit(j)) for j in range(width)] + [F.col(label)]
    # Means are taken off first, so that a feature far from zero with a small spread keeps its digits.
    n, *means = examples.agg(F.count("*"), *[F.avg(v) for v in values]).first()
    if not n:
        raise ValueError("cannot fit a model on no rows")
    centred = [v - F.lit(m) for v, m in zip(values, means, strict=True)]
    triangle = triangle_of(examples.select(F.array(F.lit(1.0), *centred).alias("row")), width + 2)
    terms, target = triangle[:, :-1], triangle[:, -1]
    kept = independent_columns(terms)
    q, r = np.linalg.qr(terms[:, kept])
    weights = np.linalg.solve(r, q.T @ target)
    rest = float(np.linalg.norm(target - terms[:, kept] @ weights))
    spare = n - len(kept)
    # The inverse gives the intercept's variance around the means; moving it to zero mixes in the others.
    shift = np.array([1.0] + [-means[j - 1] for j in kept[1:]])
    inverse = np.linalg.inv(r)
    spread = np.linalg.norm(inverse, axis=1)
    spread[0] = np.linalg.norm(shift @ inverse)
    weights[0] = means[-1] + shift @ weights
    tested = spare >= 1 and rest > EXACT_FIT * np.linalg.norm(target)
    rows = {j: (float(w), None, None, None) for j, w in zip(kept, weights, strict=True)}
    if tested:
        student = spark.sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(spare))
        for j, w, s in zip(kept, weights, spread, strict=True):
            error = float(s * rest / np.sqrt(spare))
            p = 2 * student.cumulativeProbability(-abs(float(w / error)))
            rows[j] = float(w), error, float(w / error), p if p >= SMALLEST_P else 0.0
    return spark.createDataFrame(
        [(str(j) if j else "intercept", *rows.get(j, (None,) * 4)) for j in range(width + 1)], TESTS_SCHEMA)
