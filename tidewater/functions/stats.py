"""Statistical column functions that Spark SQL lacks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of W. J. Cody's rational Chebyshev approximations of erf and
# erfc ("Rational Chebyshev approximations for the error function",
# Mathematics of Computation 23, 1969), for the ranges |x| <= 0.46875,
# 0.46875 < x <= 4 and x > 4.
ERF_A = [3.16112374387056560e00, 1.13864154151050156e02, 3.77485237685302021e02,
         3.20937758913846947e03, 1.85777706184603153e-1]
ERF_B = [2.36012909523441209e01, 2.44024637934444173e02, 1.28261652607737228e03,
         2.84423683343917062e03]
ERFC_C = [5.64188496988670089e-1, 8.88314979438837594e00, 6.61191906371416295e01,
          2.98635138197400131e02, 8.81952221241769090e02, 1.71204761263407058e03,
          2.05107837782607147e03, 1.23033935479799725e03, 2.15311535474403846e-8]
ERFC_D = [1.57449261107098347e01, 1.17693950891312499e02, 5.37181101862009858e02,
          1.62138957456669019e03, 3.29079923573345963e03, 4.36261909014324716e03,
          3.43936767414372164e03, 1.23033935480374942e03]
ERFC_P = [3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1,
          1.60837851487422766e-2, 6.58749161529837803e-4, 1.63153871373020978e-2]
ERFC_Q = [2.56852019228982242e00, 1.87295284992346725e00, 5.27905102951428412e-1,
          6.05183413124413191e-2, 2.33520497626869185e-3]
# 1 / sqrt(pi)
INV_SQRT_PI = 5.6418958354775628695e-1


def _lit(v: float) -> Column:
    return F.lit(float(v))


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative column, to about 1e-15.

    A native expression (rational approximations in three ranges), so it
    compiles into the surrounding whole-stage code.
    """
    # 0 <= x <= 0.46875: erfc = 1 - x P(x^2) / Q(x^2)
    y = x * x
    num, den = _lit(ERF_A[4]) * y, y
    for i in range(3):
        num = (num + _lit(ERF_A[i])) * y
        den = (den + _lit(ERF_B[i])) * y
    small = F.lit(1.0) - x * (num + _lit(ERF_A[3])) / (den + _lit(ERF_B[3]))
    # 0.46875 < x <= 4
    num, den = _lit(ERFC_C[8]) * x, x
    for i in range(7):
        num = (num + _lit(ERFC_C[i])) * x
        den = (den + _lit(ERFC_D[i])) * x
    middle = (num + _lit(ERFC_C[7])) / (den + _lit(ERFC_D[7]))
    # x > 4
    z = F.lit(1.0) / (x * x)
    num, den = _lit(ERFC_P[5]) * z, z
    for i in range(4):
        num = (num + _lit(ERFC_P[i])) * z
        den = (den + _lit(ERFC_Q[i])) * z
    large = (_lit(INV_SQRT_PI) - z * (num + _lit(ERFC_P[4])) / (den + _lit(ERFC_Q[4]))) / x
    # exp(-x^2) split as exp(-s^2) exp(-(x - s)(x + s)) with s = trunc(16x)/16
    s = F.floor(x * 16) / 16
    gauss = F.exp(-(s * s)) * F.exp(-((x - s) * (x + s)))
    return (F.when(x <= 0.46875, small)
            .when(x <= 4.0, gauss * middle)
            .when(x < 27.0, gauss * large)
            .otherwise(F.lit(0.0)))


def chi2_upper_tail_1df(statistic: Column) -> Column:
    """P(X >= statistic) for a chi-square variable with one degree of freedom.

    Equals ``erfc(sqrt(statistic / 2))``; null for a null or negative input.
    """
    return F.when(statistic >= 0, erfc(F.sqrt(statistic / 2)))


def chi2_2x2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Pearson chi-square of the table [[a, b], [c, d]] without continuity
    correction; null when a row or column total is zero."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    num = n * F.pow(a * d - b * c, 2)
    den = (a + b) * (c + d) * (a + c) * (b + d)
    return F.when(den > 0, num / den)
