"""Elastic-net fit: optimality, degenerate inputs, parity with known predictions."""

import os

import numpy as np
import pandas as pd
import pyspark
import pytest
from pyspark.sql import functions as F

from tidewater.operators import regression as reg
from tidewater.sources import libsvm


def _objective(x, y, w, b, lam=0.3, alpha=0.8):
    s = x.std(axis=0)
    sy = y.std()
    r = y - x @ w - b
    return (0.5 * np.mean(r * r) + lam * alpha * np.sum(s * np.abs(w))
            + lam * (1 - alpha) / (2 * sy) * np.sum(s * s * w * w))


def _frame(spark, x, y):
    return spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)],
                                 "label double, features array<double>")


def test_solution_is_the_minimizer(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 5)) * [1, 2, 0.5, 3, 1]
    x[:, 4] = 0.7 * x[:, 0] + 0.1 * rng.normal(size=400)
    y = x @ [1.5, -2.0, 0.0, 0.3, 0.0] + rng.normal(size=400) + 4
    fit = reg.fit(_frame(spark, x, y), 5)
    w, b = np.array(fit.coefficients), fit.intercept
    best = _objective(x, y, w, b)
    # No small move of any single weight or the intercept lowers the objective.
    for j in range(5):
        for step in (1e-5, -1e-5):
            w2 = w.copy()
            w2[j] += step
            assert _objective(x, y, w2, b) >= best - 1e-12
    assert _objective(x, y, w, b + 1e-5) >= best - 1e-12
    assert fit.objective_history[0] == pytest.approx(0.5)
    assert all(a >= b - 1e-15 for a, b in zip(fit.objective_history, fit.objective_history[1:]))


def test_moments_agree_with_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    y = x @ [1, 2, 3, 4] + rng.normal(size=300)
    m = reg.moments_from_row(reg.moments_frame(_frame(spark, x, y), "features", "label", 4).first(), 4)
    expected = np.cov(np.column_stack([x, y]).T, bias=True)
    assert np.allclose(m.cov_xx, expected[:4, :4]) and np.allclose(m.cov_xy, expected[:4, 4])
    assert np.isclose(m.var_y, expected[4, 4]) and np.isclose(m.mean_y, y.mean())


def test_constant_feature_and_constant_label(spark):
    # 0.1 is not exact in binary, so sums of squares alone leave a tiny
    # nonzero variance for these constant columns.
    x = np.column_stack([np.arange(37.0), np.full(37, 0.1)])
    fit = reg.fit(_frame(spark, x, 2 * np.arange(37.0) + 1), 2)
    assert fit.coefficients[1] == 0.0
    const = reg.fit(_frame(spark, x, np.full(37, 0.1)), 2)
    assert const.coefficients == [0.0, 0.0] and const.intercept == 0.1


def test_no_rows_fails(spark):
    empty = spark.createDataFrame([], "label double, features array<double>")
    with pytest.raises(ValueError):
        reg.fit(empty, 3)


@pytest.mark.parametrize("rows", [
    [(1.0, [1.0, 2.0]), (None, [2.0, 1.0])],
    [(1.0, [float("nan"), 2.0]), (2.0, [2.0, 1.0])],
    [(1.0, [float("inf"), 2.0]), (2.0, [2.0, 1.0])],
])
def test_non_finite_input_fails(spark, rows):
    df = spark.createDataFrame(rows, "label double, features array<double>")
    with pytest.raises(ValueError):
        reg.fit(df, 2)


# Zero-based ranks, in label order, of the held-out rows of a known fit of the
# bundled sample file (maxIter 10, regParam 0.3, elasticNetParam 0.8).
HELD_OUT_RANKS = [int(v) for v in """
0 3 6 9 24 38 50 52 53 54 57 58 63 64 69 70 71 73 79 84 87 98 104 105
108 111 117 122 124 128 135 141 143 154 156 159 166 168 171 175 191 192 193 198
201 209 210 211 214 217 228 231 234 236 243 244 245 246 247 253 260 264 267 268
270 277 278 279 283 284 285 286 289 290 294 297 298 301 304 305 311 312 315 319
321 323 327 334 340 344 347 349 351 356 359 360 361 366 369 373 379 380 383 385
390 394 395 399 402 404 405 406 407 409 414 416 427 428 431 432 433 434 437 438
441 446 447 449 450 456 457 458 461 466 470 471 472 473 477 482 487 489 494 496
""".split()]

# That fit's first 20 predictions of the held-out rows, by label.
KNOWN = [-1.533235777251, -3.199063990746, 2.068559275392, 0.596398945622,
             -0.738738718996, -1.985759297598, 0.594205012161, 2.203905559770,
             -2.736222698097, 0.100079732943, -0.902251520137, -1.462182091433,
             -0.312230736400, 0.133881945891, 0.524845773949, 0.154291645626,
             -1.351835351000, 0.403001616829, -1.364529194364, -1.068980736430]


def test_parity_with_known_predictions(spark):
    path = os.path.join(os.path.dirname(pyspark.__file__), "data", "mllib",
                        "sample_linear_regression_data.txt")
    if not os.path.exists(path):
        pytest.skip("sample regression data is not bundled with this PySpark")
    df = libsvm.read_libsvm_files(spark, path)
    rows = sorted(df.collect(), key=lambda r: r["label"])
    held = set(HELD_OUT_RANKS)
    train = [r for i, r in enumerate(rows) if i not in held]
    test = [r for i, r in enumerate(rows) if i in held]
    train_df = spark.createDataFrame(train, df.schema)
    test_df = spark.createDataFrame(test, df.schema)

    def first_predictions(model):
        return [r["prediction"] for r in
                reg.score(test_df, model).orderBy("label").limit(20).collect()]

    # Spark ML's optimizer, stopped after the same iteration limit.
    assert np.allclose(first_predictions(reg.fit(train_df, 10, method="spark-ml")),
                       KNOWN, atol=1e-9, rtol=0)
    # The exact minimizer lies within the optimizer's tolerance of it.
    assert np.allclose(first_predictions(reg.fit(train_df, 10)), KNOWN, atol=1e-5, rtol=0)


def test_training_queries_on_tables(spark, tables):
    from tidewater.plans import training

    d = tables("0.001")
    t = training.train(spark, d)
    n_train, n_test = t.train.count(), t.test.count()
    assert n_train + n_test == t.examples.count()
    res = training.training_residuals(spark, d)
    mean, sd = res.agg(F.avg("residuals"), F.stddev_pop("residuals")).first()
    label_sd = t.train.agg(F.stddev_pop("label")).first()[0]
    assert abs(mean) <= 1e-9 * label_sd
    assert training.holdout_metrics(spark, d).first()["n"] == n_test


def _fista(x, y, lam=0.3, alpha=0.8, iters=20000):
    """Proximal gradient on the raw elastic-net objective, independent of the moments."""
    xc, yc = x - x.mean(0), y - y.mean()
    n = len(y)
    s, sy = x.std(0), y.std()
    l2 = lam * (1 - alpha) / sy * s * s
    step = 1.0 / (np.linalg.eigvalsh(xc.T @ xc / n).max() + l2.max())
    w = np.zeros(x.shape[1])
    z, t = w.copy(), 1.0
    for _ in range(iters):
        g = -xc.T @ (yc - xc @ z) / n + l2 * z
        u = z - step * g
        w_new = np.sign(u) * np.maximum(np.abs(u) - step * lam * alpha * s, 0.0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = w_new + (t - 1) / t_new * (w_new - w)
        w, t = w_new, t_new
    return w, y.mean() - x.mean(0) @ w


def test_fit_matches_independent_solver_on_tables(spark, tables):
    from tidewater.plans import training

    t = training.train(spark, tables("0.01"))
    rows = t.train.select("label", "features").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w, b = _fista(x, y)
    assert np.allclose(t.model.coefficients, w, atol=1e-7)
    assert t.model.intercept == pytest.approx(b, abs=1e-7)
    zeros = [j for j, v in enumerate(w) if v == 0]
    assert all(abs(t.model.coefficients[j]) <= 1e-6 for j in zeros)


def test_holdout_calibration_covers_the_test_part(spark, tables):
    from tidewater.plans import training

    d = tables("0.01")
    cal = training.holdout_calibration(spark, d).collect()
    scored = training.score_holdout(spark, d)
    assert sum(r["n"] for r in cal) == scored.count()
    assert len(cal) == 10
    ordered = sorted(cal, key=lambda r: r["bucket"])
    assert all(a["max_prediction"] <= b["min_prediction"] for a, b in zip(ordered, ordered[1:]))
    total = sum(r["n"] * r["mean_label"] for r in cal) / sum(r["n"] for r in cal)
    assert total == pytest.approx(scored.agg(F.avg("label")).first()[0], rel=1e-12)


def test_training_reports_match_numpy(spark, tables):
    from tidewater.plans import training

    d = tables("0.01")
    t = training.train(spark, d)
    w, b = np.array(t.model.coefficients), t.model.intercept

    def scored(part):
        rows = part.select("file_path", "line_no", "label", "features").collect()
        y = np.array([r["label"] for r in rows])
        p = np.array([r["features"] for r in rows]) @ w + b
        return rows, y, p

    _, y, p = scored(t.train)
    rmse = training.training_rmse(spark, d).first()
    assert rmse["n"] == len(y) and rmse["rmse"] == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    r2 = training.training_r2(spark, d).first()["r2"]
    assert r2 == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))

    rows, y, p = scored(t.test)
    m = training.holdout_metrics(spark, d).first()
    assert m["n"] == len(y)
    assert m["rmse"] == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    assert m["mae"] == pytest.approx(np.mean(np.abs(y - p)))
    by_file = {r["file_path"]: r for r in training.holdout_error_by_file(spark, d).collect()}
    for f in {r["file_path"] for r in rows}:
        mask = np.array([r["file_path"] == f for r in rows])
        assert by_file[f]["n"] == mask.sum()
        assert by_file[f]["rmse"] == pytest.approx(np.sqrt(np.mean((y[mask] - p[mask]) ** 2)))
    top = training.top_holdout_residuals(spark, d).collect()
    worst = np.sort(np.abs(y - p))[::-1][:100]
    assert np.allclose([abs(r["residual"]) for r in top], worst, rtol=1e-9)
    res = np.sort(y - p)
    n = len(res)
    for q in training.residual_quantiles_approx(spark, d).collect():
        rank = np.searchsorted(res, q["residual"], side="right")
        assert abs(rank - q["p"] * n) <= 0.01 * n + 1


def test_grouped_fits_match_independent_solver(spark, tables):
    import hashlib

    from tidewater.plans import training

    d = tables("0.01")
    t = training.train(spark, d)
    rows = t.train.select("file_path", "line_no", "label", "features").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])

    path = {(r["reg_param"], r["term"]): r["weight"]
            for r in training.regularization_path(spark, d).collect()}
    for lam in training.REG_PARAM_GRID:
        w, b = _fista(x, y, lam=lam, iters=30000)
        assert path[(lam, "intercept")] == pytest.approx(b, abs=1e-6)
        assert np.allclose([path[(lam, str(j + 1))] for j in range(len(w))], w, atol=1e-6)

    per_file = {}
    for r in training.per_file_elastic_net(spark, d).collect():
        per_file.setdefault(r["file_path"], {})[r["term"]] = r["weight"]
    files = sorted({r["file_path"] for r in rows})
    for f in files:
        mask = np.array([r["file_path"] == f for r in rows])
        if mask.sum() < 2:
            assert f not in per_file
            continue
        w, b = _fista(x[mask], y[mask], iters=30000)
        assert per_file[f]["intercept"] == pytest.approx(b, abs=1e-6)
        assert np.allclose([per_file[f][str(j + 1)] for j in range(len(w))], w, atol=1e-6)

    def fold(r):
        h = hashlib.md5(f"fold:{r['file_path']}:{r['line_no']}".encode()).hexdigest()[:8]
        return int(3 * int(h, 16) / 2 ** 32)

    folds = np.array([fold(r) for r in rows])
    cv = {r["reg_param"]: r for r in training.cross_validated_reg_param(spark, d).collect()}
    for lam in training.REG_PARAM_GRID:
        errs = []
        for k in range(3):
            w, b = _fista(x[folds != k], y[folds != k], lam=lam, iters=30000)
            res = y[folds == k] - x[folds == k] @ w - b
            errs.append(np.sqrt(np.mean(res ** 2)))
        assert cv[lam]["mean_rmse"] == pytest.approx(np.mean(errs), rel=1e-6)
    assert sum(r["best"] for r in cv.values()) == 1


def test_dosage_regression_matches_independent_solver(spark, tables):
    from tidewater.plans import genotypes

    d = tables("0.1")
    rows, ids = genotypes.labeled_design(spark, d)
    data = rows.collect()
    x = np.array([r["vec"] for r in data])
    y = np.array([r["label"] for r in data])
    got = {r["term"]: r["weight"] for r in genotypes.dosage_elastic_net(spark, d).collect()}
    w, b = _fista(x, y, iters=50000)
    assert got["intercept"] == pytest.approx(b, abs=1e-6)
    assert np.allclose([got[v] for v in ids], w, atol=1e-6)


def test_dosage_regression_takes_thousands_of_variants(spark, tmp_path):
    """The weights meet the conditions of the minimum for every variant; the table is made up."""
    from tidewater.plans import genotypes

    rng = np.random.default_rng(8)
    n, width = 40, 3000
    status = np.arange(n) % 2
    x = rng.integers(0, 3, (n, width)).astype(float)
    # Two equal variants and a third that all follow the status.
    x[:, 7] = x[:, 2999] = status * 2
    x[:, 1500] = np.where(rng.random(n) < 0.1, 1, status * 2)
    gt = np.array(["0/0", "0/1", "1/1"])[x.astype(int)]
    names = [f"v{j:04d}" for j in range(width)]
    pd.DataFrame({"sample_id": np.repeat([f"s{i}" for i in range(n)], width), "variant_id": names * n,
                  "gt": gt.ravel()}).to_parquet(tmp_path / "genotype_calls.parquet")
    pd.DataFrame({"variant_id": names, "alt": "A"}).to_parquet(tmp_path / "variants.parquet")
    pd.DataFrame({"family_id": "f", "individual_id": [f"s{i}" for i in range(n)], "paternal_id": "0",
                  "maternal_id": "0", "phenotype": status + 1}).to_parquet(tmp_path / "pedigree.parquet")

    found = {r.term: r.weight for r in genotypes.dosage_elastic_net(spark, str(tmp_path)).collect()}
    w = np.array([found[v] for v in names])
    residual = status - x @ w - found["intercept"]
    spread = x.std(0)
    slope = (x - x.mean(0)).T @ residual / n - 0.3 * 0.2 / status.std() * spread ** 2 * w
    assert len(found) == width + 1 and abs(residual.mean()) < 1e-9
    assert w[7] > 0 and w[7] == pytest.approx(w[2999], rel=1e-6)
    assert np.allclose(slope[w != 0], (0.3 * 0.8 * spread * np.sign(w))[w != 0], atol=1e-9)
    assert (np.abs(slope) <= 0.3 * 0.8 * spread + 1e-9).all()


@pytest.mark.parametrize("offset", [0.0, 1e6, 1e8])
def test_weights_do_not_depend_on_feature_means(spark, offset):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 2))
    y = 2.5 * x[:, 0] - x[:, 1] + 0.01 * rng.standard_normal(400)
    df = spark.createDataFrame([((r + offset).tolist(), float(v)) for r, v in zip(x, y, strict=True)],
                               "features array<double>, label double")
    m = reg.moments(df, "features", "label", 2)
    assert np.allclose(m.cov_xx, np.cov(x.T, bias=True), rtol=1e-6, atol=1e-7)
    assert np.allclose(m.mean_x, x.mean(0) + offset)


def test_groups_of_different_scale_get_the_weights_they_get_alone(spark):
    """A file whose features lie near 1e8 does not disturb one near 0, nor the other way round."""
    rng = np.random.default_rng(12)
    parts = {}
    for name, mean in (("near", 0.0), ("far", 1e8)):
        x = rng.normal(size=(400, 2)) + mean
        parts[name] = x, 2.7 * (x[:, 0] - mean) - 1.3 * (x[:, 1] - mean) + rng.normal(size=400) * 0.1
    rows = [(name, r.tolist(), float(v)) for name, (x, y) in parts.items() for r, v in zip(x, y)]
    df = spark.createDataFrame(rows, "file_path string, features array<double>, label double").repartition(6)
    together = {(r.file_path, r.term): r.weight for r in reg.fit_terms(
        reg.moments_frame(df, "features", "label", 2, by=["file_path"]), ["file_path"], 2).collect()}
    for name, (x, y) in parts.items():
        x = x - x.mean(axis=0)
        alone = reg.solve_elastic_net(reg.moments(_frame(spark, x, y), "features", "label", 2))
        assert [together[name, t] for t in "12"] == pytest.approx(alone.coefficients, rel=1e-6)


def test_iteration_count_and_history_describe_one_fit(spark, tables):
    from tidewater.plans import training

    count = training.training_iterations(spark, tables("0.001")).first()
    history = training.objective_history(spark, tables("0.001")).collect()
    assert count.converged and count.iterations > 0
    assert [r.step for r in history] == list(range(count.iterations + 1))
    assert history[0].objective == pytest.approx(0.5) and history[-1].objective < 0.5
