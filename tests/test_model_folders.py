"""Model folders that Spark ML and this library both read. All models here are made up."""

import json
import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel

from tidewater.operators import models as mo
from tidewater.operators import regression as reg
from tidewater.plans import models
from tidewater.sources import model_store


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(0.3 * k + k % 3, Vectors.dense([k * 1.0, k % 7 * 0.1])) for k in range(40)]
    return spark.createDataFrame(rows, ["label", "features"])


def _models(spark, rows):
    return spark.createDataFrame(rows, "model_path string, " + model_store.MODEL_SCHEMA)


def test_spark_ml_loads_our_models_and_predicts_the_same(spark, examples, tmp_path):
    fit = reg.LinearFit(0.1 + 0.2, [1 / 3, -2e-17], reg_param=0.07, elastic_net_param=0.9, max_iter=7, tol=1e-9,
                        fit_intercept=False)
    model_store.save(spark, reg.LinearFit(9.0, [9.0]), str(tmp_path / "m"))
    model_store.save(spark, fit, str(tmp_path / "m"))
    loaded = LinearRegressionModel.load(str(tmp_path / "m"))
    assert (loaded.intercept, loaded.coefficients.toArray().tolist()) == (fit.intercept, fit.coefficients)
    assert loaded.getRegParam() == 0.07 and loaded.getMaxIter() == 7 and loaded.getTol() == 1e-9
    assert loaded.getElasticNetParam() == 0.9 and not loaded.getFitIntercept() and loaded.getStandardization()
    for r in loaded.transform(examples).collect():
        assert r.prediction == pytest.approx(fit.intercept + r.features.dot(fit.coefficients), rel=1e-15)
    assert model_store.load(spark, str(tmp_path / "m")) == fit


def test_models_of_other_jobs_load_here(spark, examples, tmp_path):
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(examples)
    model.write().save(str(tmp_path / "m"))
    ours = model_store.load(spark, str(tmp_path / "m"))
    assert (ours.intercept, ours.coefficients) == (model.intercept, model.coefficients.toArray().tolist())
    assert (ours.max_iter, ours.reg_param, ours.elastic_net_param, ours.tol) == (10, 0.3, 0.8, 1e-6)
    assert ours.fit_intercept and ours.standardization


def test_models_of_old_spark_versions_load_here(spark, tmp_path):
    """Spark 2 wrote all parameters into one map, and no scale."""
    params = {"regParam": 0.3, "maxIter": 10, "solver": "auto", "standardization": True, "elasticNetParam": 0.8,
              "fitIntercept": True, "tol": 1e-6}
    os.makedirs(tmp_path / "m/metadata")
    (tmp_path / "m/metadata/part-00000").write_text(json.dumps({
        "class": model_store.MODEL_CLASS, "timestamp": 1, "sparkVersion": "2.1.0", "uid": "linReg_1",
        "paramMap": params}))
    spark.createDataFrame([(1.5, Vectors.sparse(3, {1: 2.5}))], ["intercept", "coefficients"]).write.parquet(
        str(tmp_path / "m/data"))
    model = model_store.load(spark, str(tmp_path / "m"))
    assert (model.intercept, model.coefficients, model.tol) == (1.5, [0.0, 2.5, 0.0], 1e-6)


def test_export_replaces_the_one_before(spark, tmp_path):
    root = str(tmp_path / "out")
    good = (2.5, [1.0, 0.1], 2, 10, 0.3, 0.8, 1e-6, True, False)
    first = _models(spark, [("a", *good), ("A", *good), ("a/ b", *good), ("", *good)])
    model_store.export_folders(first, root)
    # A stopped export: parts without the final mark.
    os.makedirs(tmp_path / "out/v=1/_parts/data/model=x")
    folder = model_store.export_folders(_models(spark, [("a", 7.0, *good[1:])]), root)
    assert model_store.exported_folder(spark, root) == folder
    rows = model_store.read_folders(spark, folder + "/*").collect()
    assert [(r.model_path, r.intercept) for r in rows] == [("a", 7.0)]
    assert LinearRegressionModel.load(rows[0].folder).intercept == 7.0


def test_models_out_of_range_do_not_fit(spark):
    good = dict(max_iter=1, reg_param=0.0, elastic_net_param=1.0, tol=0.0, fit_intercept=True, standardization=True)
    bad = [{k: None} for k in good] + [{"max_iter": -1}, {"reg_param": float("nan")}, {"tol": float("inf")},
                                       {"reg_param": -0.1}, {"elastic_net_param": 1.1}, {"elastic_net_param": -0.1}]
    rows = [("m", 0.0, [1.0], 1, *[(good | b)[c] for c in (
        "max_iter", "reg_param", "elastic_net_param", "tol", "fit_intercept", "standardization")]) for b in [{}, *bad]]
    df = _models(spark, rows)
    assert [r[0] for r in df.select(model_store.fits_format(df)).collect()] == [True] + [False] * len(bad)


def test_exchange_keeps_every_value(spark, tables, tmp_path):
    for sf in ("0.001", "odd"):
        found = models.model_folder_exchange(spark, tables(sf), str(tmp_path / sf))
        current = mo.current_versions(models.saves(spark, tables(sf))).where(mo.problem().isNull())
        expected = current.where(model_store.fits_format(current)).select(*found.columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
        aside = spark.read.parquet(str(tmp_path / sf / "set_aside"))
        assert aside.count() + found.count() == current.count()


def test_export_writes_its_folders_in_many_tasks(spark, tmp_path):
    good = ([1.0, 0.1], 2, 10, 0.3, 0.8, 1e-6, True, False)
    many = _models(spark, [(f"m{k}", float(k), *good) for k in range(30)]).coalesce(1)
    folder = model_store.export_folders(many, str(tmp_path))
    # A file's name starts with the number of the task that wrote it.
    assert len({p.name.split("-")[1] for p in tmp_path.glob("v=0/*/data/part-*")}) > 1
    assert {r.model_path: r.intercept for r in model_store.read_folders(spark, folder + "/*").collect()} == {
        f"m{k}": float(k) for k in range(30)}
