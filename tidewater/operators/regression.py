"""Elastic-net linear regression from distributed sufficient statistics.

The objective is the one Spark ML's ``LinearRegression`` minimizes with
standardization and an intercept::

    J(w, b) = 1/(2n) sum_i (y_i - w.x_i - b)^2
              + lam * alpha * sum_j s_j |w_j|
              + lam * (1 - alpha) / (2 s_y) * sum_j s_j^2 w_j^2

with population standard deviations ``s_j`` of the features and ``s_y`` of
the label. Its minimizer depends on the data only through the means,
variances and covariances of features and label, so many fits at once are two steps:

1. Spark computes those moments in one aggregation: plain sums of products
   with map-side partial aggregation for narrow inputs, or, for wide inputs,
   per-partition NumPy cross products summed by a shuffle. The result has
   O(W^2) numbers whatever the row count.
2. Coordinate descent on the standardized problem (Friedman, Hastie and
   Tibshirani, 2010) runs to convergence on those moments, inside
   ``applyInPandas`` tasks when many models are fitted at once (per file, per
   penalty, per fold).

A single model is fitted by Spark ML itself (see :func:`fit`).

Scoring, residuals and metrics are plain column expressions over the data.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The regression job's parameters: 10 iterations, lambda 0.3, alpha 0.8,
# convergence tolerance 1e-6, with intercept and standardization.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
TOL = 1e-6
# Iteration limit and tolerance that let the optimizer converge.
CONVERGED_ITER = 10_000
CONVERGED_TOL = 1e-15
# Rows of one group whose products are summed together, about.
GROUP_ROWS = 500_000
# Features added to a screened fit at once, and the rounding error its test allows.
SCREEN_STEP = 200
SCREEN_TOL = 1e-12


@dataclass
class Moments:
    """Sufficient statistics of (features, label) over n rows.

    ``lo_x``/``hi_x`` and ``lo_y``/``hi_y`` are the smallest and largest
    values; a column whose range is a single value has variance exactly 0
    (sums of squares alone would leave rounding noise there).
    """

    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float
    lo_x: np.ndarray | None = None
    hi_x: np.ndarray | None = None
    lo_y: float | None = None
    hi_y: float | None = None

    def exact_constants(self) -> "Moments":
        """Zero the variances and covariances of columns that never change."""
        if self.lo_x is not None:
            const = self.lo_x == self.hi_x
            if const.any():
                self.cov_xx = self.cov_xx.copy()
                self.cov_xx[const, :] = 0.0
                self.cov_xx[:, const] = 0.0
                self.cov_xy = np.where(const, 0.0, self.cov_xy)
                self.mean_x = np.where(const, self.lo_x, self.mean_x)
        if self.lo_y is not None and self.lo_y == self.hi_y:
            self.var_y = 0.0
            self.cov_xy = np.zeros_like(self.cov_xy)
            self.mean_y = float(self.lo_y)
        return self


@dataclass
class LinearFit:
    """A fitted linear model and how the optimizer got there."""

    intercept: float
    coefficients: list[float]
    iterations: int = 0
    objective_history: list[float] = field(default_factory=list)
    reg_param: float = REG_PARAM
    elastic_net_param: float = ELASTIC_NET_PARAM
    max_iter: int = MAX_ITER
    tol: float = TOL
    fit_intercept: bool = True
    standardization: bool = True

    @property
    def num_features(self) -> int:
        return len(self.coefficients)

    def params(self) -> dict:
        d = asdict(self)
        d.pop("objective_history")
        return d


# ---------------------------------------------------------------- moments

def _means(features: str, label: str, width: int) -> Column:
    """Finite means of the features and the label, 0 where there is none."""
    means = [F.avg(F.get(features, F.lit(j))) for j in range(width)] + [F.avg(label)]
    return F.array(*[F.when(F.abs(m) < float("inf"), m).otherwise(0.0) for m in means])


def _partial_sums(features: str, label: str, width: int, by: list[str]):
    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]
            for key, g in groups:
                x = np.stack(g[features].to_numpy()).astype("float64").reshape(len(g), width)
                y = g[label].to_numpy(dtype="float64")
                shift = np.asarray(g["shift"].iloc[0], float)
                dx, dy = x - shift[:width], y - shift[width]
                sums = np.concatenate([[len(g), dy.sum(), (dy * dy).sum()], dx.sum(0), dx.T @ dy,
                                       (dx.T @ dx).ravel()])
                lo = np.append(x.min(0), y.min())
                hi = np.append(x.max(0), y.max())
                # Arrow turns NaN into null on the way back, and sums skip
                # nulls, so non-finite inputs are counted explicitly.
                bad = np.array([float((~np.isfinite(x)).sum() + (~np.isfinite(y)).sum())])
                key = key if isinstance(key, tuple) else (key,)
                if key in acc:
                    s0, l0, h0, b0, _ = acc[key]
                    acc[key] = (s0 + sums, np.minimum(l0, lo), np.maximum(h0, hi), b0 + bad, shift)
                else:
                    acc[key] = (sums, lo, hi, bad, shift)
        rows = [[*key, np.concatenate(parts)] for key, parts in acc.items()]
        yield pd.DataFrame(rows, columns=[*by, "stats"])
    return run


def _sum_length(width: int) -> int:
    return 3 + 2 * width + width * width


def moments_frame(df: DataFrame, features: str, label: str, width: int,
                  by: list[str] | None = None) -> DataFrame:
    """One row per group: ``n``, shifted ``sums`` and the ranges ``lo``/``hi``.

    ``sums`` holds n, sum y, sum y^2, sum x_j, sum x_j y and the row-major
    W x W sums x_j x_k; ``lo``/``hi`` hold the minimum and maximum of every
    feature, then of the label; ``bad`` counts null, NaN or infinite inputs. :func:`moments_from_row` turns a row into
    means and covariances.

    Per-partition NumPy cross products are reduced with a shuffle keyed by
    group and position (sums for the sums, min and max for the ranges), so
    no single task or the driver ever holds more than one W x W matrix per
    group. All sums are of differences from ``shift``, the group's own means, so
    that features with a large mean and a small spread keep their precision,
    whatever the other groups hold.

    With groups, rows are first dealt out by group, and groups of more than
    ``GROUP_ROWS`` rows by a hash as well. A group then has few partial sums
    instead of one from every task.
    """
    by = list(by or [])
    k = _sum_length(width)
    schema = T.StructType([df.schema[c] for c in by] + [T.StructField("stats", T.ArrayType(T.DoubleType()))])
    rows = df.select(*by, features, label)
    means = _means(features, label, width)
    if by:
        groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), means.alias("shift")).select(
            *[F.col(c).alias(f"_{c}") for c in by], "rows", "shift")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
        part = F.pmod(F.xxhash64(features, label), F.ceil(F.col("rows") / GROUP_ROWS))
        rows = (rows.join(groups, functools.reduce(operator.and_, same)).withColumn("part", part)
                .repartition(*by, "part").select(*by, features, label, "shift"))
    else:
        rows = rows.withColumn("shift", F.array(*map(F.lit, rows.agg(means).first()[0])))
    partial = rows.mapInPandas(_partial_sums(features, label, width, by), schema)
    # A group's shift is the same in all its partial sums; it ends their list, so that no cell carries it along.
    exploded = partial.select(*by, F.posexplode("stats").alias("pos", "v"))
    reduced = exploded.groupBy(*by, "pos").agg(
        F.when(F.col("pos") < k, F.sum("v"))
        .when(F.col("pos") < k + width + 1, F.min("v"))
        .when(F.col("pos") < k + 2 * width + 2, F.max("v"))
        .when(F.col("pos") == k + 2 * width + 2, F.sum("v"))
        .otherwise(F.max("v")).alias("v"))
    packed = reduced.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("s")).where(F.size("s") > 0)
    s = F.col("s").getField("v")
    return packed.select(
        *by, F.get(s, F.lit(0)).cast("bigint").alias("n"),
        F.slice(s, 1, k).alias("sums"),
        F.slice(s, k + 1, width + 1).alias("lo"),
        F.slice(s, k + width + 2, width + 1).alias("hi"),
        F.get(s, F.lit(k + 2 * width + 2)).alias("bad"),
        F.slice(s, k + 2 * width + 4, width + 1).alias("shift"))


def _vector(value, shape) -> np.ndarray:
    data = [] if value is None else list(value)
    return np.asarray([np.nan if v is None else v for v in data], dtype="float64").reshape(shape)


def moments_from_row(row, width: int) -> Moments:
    """Means and covariances from one row of :func:`moments_frame`.

    Works on a Spark row or a pandas row. Columns whose minimum equals their
    maximum get variance exactly 0.
    """
    n = int(row["n"])
    if row["bad"] is not None and row["bad"] > 0:
        raise ValueError("labels and features must be finite numbers (found null, NaN or "
                         "infinity)")
    sums = _vector(row["sums"], (_sum_length(width),))
    lo = _vector(row["lo"], (width + 1,))
    hi = _vector(row["hi"], (width + 1,))
    sy, syy = sums[1], sums[2]
    sx = sums[3:3 + width]
    sxy = sums[3 + width:3 + 2 * width]
    sxx = sums[3 + 2 * width:].reshape(width, width)
    mean_x, mean_y = sx / n, sy / n
    shift = _vector(row["shift"], (width + 1,))
    m = Moments(n=n, mean_x=mean_x + shift[:width], mean_y=float(mean_y + shift[width]),
                cov_xx=sxx / n - np.outer(mean_x, mean_x),
                cov_xy=sxy / n - mean_x * mean_y,
                var_y=float(syy / n - mean_y * mean_y),
                lo_x=lo[:width], hi_x=hi[:width], lo_y=float(lo[width]), hi_y=float(hi[width]))
    return m.exact_constants()


def moments(df: DataFrame, features: str, label: str, width: int) -> Moments:
    """Moments of the whole DataFrame, collected as one small row."""
    row = moments_frame(df, features, label, width).first()
    if row is None or not row["n"]:
        raise ValueError("cannot fit a model on no rows")
    m = moments_from_row(row, width)
    if not (np.isfinite(m.mean_y) and np.isfinite(m.var_y) and np.isfinite(m.cov_xx).all()
            and np.isfinite(m.cov_xy).all()):
        raise ValueError("labels and features must be finite numbers (found null, NaN or "
                         "infinity)")
    return m


def pool_moments(parts: list[Moments]) -> Moments:
    """Moments of the union of disjoint row sets from each set's moments."""
    n = sum(p.n for p in parts)
    if n == 0:
        raise ValueError("cannot fit a model on no rows")
    mx = sum(p.n * p.mean_x for p in parts) / n
    my = sum(p.n * p.mean_y for p in parts) / n
    cxx = sum(p.n * (p.cov_xx + np.outer(p.mean_x - mx, p.mean_x - mx)) for p in parts) / n
    cxy = sum(p.n * (p.cov_xy + (p.mean_x - mx) * (p.mean_y - my)) for p in parts) / n
    vy = sum(p.n * (p.var_y + (p.mean_y - my) ** 2) for p in parts) / n
    live = [p for p in parts if p.n > 0]
    ranged = all(p.lo_x is not None for p in live)
    pooled = Moments(n, mx, float(my), cxx, cxy, float(vy))
    if ranged and live:
        pooled.lo_x = np.min([p.lo_x for p in live], axis=0)
        pooled.hi_x = np.max([p.hi_x for p in live], axis=0)
        pooled.lo_y = min(p.lo_y for p in live)
        pooled.hi_y = max(p.hi_y for p in live)
    return pooled.exact_constants()


# ----------------------------------------------------------------- solver

def solve_elastic_net(m: Moments, reg_param: float = REG_PARAM,
                      elastic_net_param: float = ELASTIC_NET_PARAM,
                      tol: float = 1e-13, max_sweeps: int = 100000) -> LinearFit:
    """Minimize the elastic-net objective exactly from the moments.

    Coordinate descent on standardized features and label. Each sweep
    updates every coefficient once; it stops when the largest change in a
    standardized coefficient is below ``tol``. The history holds ``J/s_y^2``
    before the first sweep (0.5) and after each sweep.
    """
    if m.n <= 0:
        raise ValueError("cannot fit a model on no rows")
    w_total = m.mean_x.shape[0]
    var_y = max(m.var_y, 0.0)
    s_y = float(np.sqrt(var_y))
    coef = np.zeros(w_total)
    if s_y == 0.0 or not np.isfinite(s_y):
        return LinearFit(intercept=float(m.mean_y), coefficients=coef.tolist(), iterations=0,
                         objective_history=[0.0], reg_param=reg_param,
                         elastic_net_param=elastic_net_param)
    s_x = np.sqrt(np.clip(np.diag(m.cov_xx), 0.0, None)) if w_total else np.zeros(0)
    active = np.flatnonzero(s_x > 0)
    sa = s_x[active]
    corr = m.cov_xx[np.ix_(active, active)] / np.outer(sa, sa)
    c = m.cov_xy[active] / (sa * s_y)
    lam = reg_param / s_y
    l1 = lam * elastic_net_param
    l2 = lam * (1.0 - elastic_net_param)
    beta = np.zeros(active.size)
    grad = c.copy()  # c - R beta, kept up to date

    def objective() -> float:
        loss = 0.5 * (1.0 - 2.0 * beta @ c + beta @ corr @ beta)
        return float(loss + l1 * np.abs(beta).sum() + 0.5 * l2 * (beta @ beta))

    history = [objective()]
    sweeps = 0
    for sweeps in range(1, max_sweeps + 1):
        biggest = 0.0
        for j in range(active.size):
            old = beta[j]
            z = grad[j] + corr[j, j] * old
            new = np.sign(z) * max(abs(z) - l1, 0.0) / (corr[j, j] + l2)
            if new != old:
                delta = new - old
                grad -= corr[:, j] * delta
                beta[j] = new
                biggest = max(biggest, abs(delta))
        history.append(objective())
        if biggest < tol:
            break
    else:
        raise RuntimeError(f"the fit did not converge in {max_sweeps} sweeps")
    coef[active] = beta * s_y / sa
    intercept = float(m.mean_y - coef @ m.mean_x)
    return LinearFit(intercept=intercept, coefficients=coef.tolist(), iterations=sweeps,
                     objective_history=history, reg_param=reg_param,
                     elastic_net_param=elastic_net_param)


def fit_screened(df: DataFrame, width: int, features: str = "features", label: str = "label",
                 reg_param: float = REG_PARAM, elastic_net_param: float = ELASTIC_NET_PARAM) -> LinearFit:
    """Fit one elastic-net model exactly where there are many features and few get a weight.

    Only chosen features enter the moments, none at first. A feature left out
    keeps weight 0 at the minimum if its covariance with the residual stays
    within the penalty. Each round tests that for all features and adds those
    that fail, the worst first, until none does. Memory grows with the square of
    the chosen features, not of all.
    """
    chosen: list[int] = []
    while True:
        # The positions are one constant in the plan, however many there are.
        places = F.from_json(F.lit(str(chosen)), "array<int>")
        rows = df.select(features, label, F.transform(places, lambda j: F.get(features, j)).alias("chosen"))
        model = solve_elastic_net(moments(rows, "chosen", label, len(chosen)), reg_param, elastic_net_param)
        cells = rows.select((F.col(label) - predict(F.col("chosen"), model)).alias("residual"),
                            F.posexplode(features).alias("pos", "x"))
        excess = F.abs(F.covar_pop("x", "residual")) / F.stddev_pop("x") - reg_param * elastic_net_param
        tests = cells.groupBy("pos").agg(F.when(F.stddev_pop("x") > 0, excess).alias("excess"))
        failed = tests.where((F.col("excess") > SCREEN_TOL) & ~F.array_contains(places, F.col("pos")))
        new = [r.pos for r in failed.orderBy(F.desc("excess"), "pos").limit(SCREEN_STEP).collect()]
        if not new:
            break
        chosen += new
    weights = np.zeros(width)
    weights[chosen] = model.coefficients
    model.coefficients = weights.tolist()
    return model


def fit(df: DataFrame, width: int, features: str = "features", label: str = "label",
        reg_param: float = REG_PARAM, elastic_net_param: float = ELASTIC_NET_PARAM,
        method: str = "exact") -> LinearFit:
    """Fit one elastic-net model on a DataFrame of dense feature arrays.

    Spark ML's ``LinearRegression`` does the fit. ``method="exact"`` lets it run
    to convergence, on centred features, so that features far from zero keep
    their precision. ``"spark-ml"`` keeps the job's iteration limit and
    tolerance and so that optimizer's stopping point. Raises if there are no
    rows or if an input is null or not finite.
    """
    if method == "spark-ml":
        return fit_spark_ml(df, features, label, reg_param, elastic_net_param)
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    n, bad, means, low, high = df.agg(
        F.count(F.lit(1)), F.count_if(~finite(F.col(label)) | F.exists(features, lambda x: ~finite(x))),
        _means(features, label, width), F.min(label), F.max(label)).first()
    if not n:
        raise ValueError("cannot fit a model on no rows")
    if bad:
        raise ValueError("labels and features must be finite numbers (found null, NaN or infinity)")
    if not width or low == high:
        return LinearFit(low if low == high else means[-1], [0.0] * width, objective_history=[0.0],
                         reg_param=reg_param, elastic_net_param=elastic_net_param)
    centred = F.zip_with(features, F.array(*map(F.lit, means[:-1])), lambda x, m: x - m)
    model = fit_spark_ml(df.select(centred.alias(features), label), features, label, reg_param, elastic_net_param,
                         max_iter=CONVERGED_ITER, tol=CONVERGED_TOL)
    model.intercept -= float(np.dot(model.coefficients, means[:-1]))
    model.max_iter, model.tol = MAX_ITER, TOL
    return model


def fit_spark_ml(df: DataFrame, features: str = "features", label: str = "label",
                 reg_param: float = REG_PARAM, elastic_net_param: float = ELASTIC_NET_PARAM,
                 max_iter: int = MAX_ITER, tol: float = TOL) -> LinearFit:
    """Spark ML's elastic-net ``LinearRegression`` on an array feature column."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    data = df.select(F.col(label).cast("double").alias("label"),
                     array_to_vector(features).alias("features"))
    model = LinearRegression(maxIter=max_iter, regParam=reg_param,
                             elasticNetParam=elastic_net_param, tol=tol).fit(data)
    summary = model.summary
    return LinearFit(intercept=float(model.intercept),
                     coefficients=[float(w) for w in model.coefficients.toArray()],
                     iterations=int(summary.totalIterations),
                     objective_history=[float(v) for v in summary.objectiveHistory],
                     reg_param=reg_param, elastic_net_param=elastic_net_param,
                     max_iter=max_iter, tol=tol)


TERMS_SCHEMA = "term string, weight double"


def fit_terms(moments_df: DataFrame, group_cols: list[str], width: int,
              reg_param_col: str | None = None, reg_param: float = REG_PARAM,
              elastic_net_param: float = ELASTIC_NET_PARAM, min_rows: int = 1) -> DataFrame:
    """Fit one model per row of a moments frame, in parallel tasks.

    Returns ``group_cols + [term, weight]`` with ``term`` 'intercept' or the
    one-based feature index. Groups with fewer than ``min_rows`` rows give
    no output.
    """
    out_schema = T.StructType([moments_df.schema[c] for c in group_cols]
                              + [T.StructField("term", T.StringType()),
                                 T.StructField("weight", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            if int(r["n"]) < min_rows:
                continue
            lam = float(r[reg_param_col]) if reg_param_col else reg_param
            res = solve_elastic_net(moments_from_row(r, width), lam, elastic_net_param)
            keys = [r[c] for c in group_cols]
            rows.append(keys + ["intercept", res.intercept])
            rows.extend(keys + [str(j + 1), w] for j, w in enumerate(res.coefficients))
        return pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return moments_df.groupBy(*group_cols).applyInPandas(solve, out_schema)


# ---------------------------------------------------------------- scoring

def predict(features: Column, model: LinearFit) -> Column:
    """``intercept + coefficients . features`` as a column expression."""
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients]).cast("array<double>")
    if model.num_features == 0:
        return F.lit(float(model.intercept))
    dot = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0),
                      lambda acc, v: acc + v)
    return F.lit(float(model.intercept)) + dot


def score(df: DataFrame, model: LinearFit, features: str = "features",
          output: str = "prediction") -> DataFrame:
    return df.withColumn(output, predict(F.col(features), model))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """n, rmse, mae, r2 over the scored rows; null metrics when there are none."""
    r = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(r * r), F.var_pop(F.col(label)))).alias("r2"),
    )


def terms_frame(spark, model: LinearFit) -> DataFrame:
    """The model as rows ``(term, weight)``: 'intercept' then '1' .. W."""
    rows = [("intercept", float(model.intercept))]
    rows += [(str(j + 1), float(w)) for j, w in enumerate(model.coefficients)]
    return spark.createDataFrame(rows, TERMS_SCHEMA)
