"""Retraining and promoting models. All examples and models here are made up for the tests."""

import datetime as dt

import pytest

from tidewater.operators import regression as reg
from tidewater.plans import promotion
from tidewater.sources import model_store
from tidewater.sources import locations as loc

PATH = "s3a://bucket/model"
SAVES = ("model_id long, model_path string, saved_at timestamp, spark_version string, trained_on string, max_iter int, "
         "reg_param double, elastic_net_param double, standardization boolean, fit_intercept boolean, tol double, "
         "intercept double, coefficients array<double>, num_features int")


def _tables(spark, folder, saves, factor=3, n=150):
    at = dt.datetime(2026, 3, 1)
    rows = [("f", k, f"{factor * (k % 7) + k % 5 + 0.01 * (k % 3)} 1:{k % 7} 2:{k % 5}", at) for k in range(1, n + 1)]
    spark.createDataFrame(rows, "file_path string, line_no long, line string, landed_at timestamp").write.parquet(
        f"{folder}/svm_lines.parquet")
    rows = [(i, PATH, at + dt.timedelta(days=i), None, None, 1, 0.0, 0.0, True, True, 0.0, b, w, len(w))
            for i, b, w in saves]
    spark.createDataFrame(rows, SAVES).write.parquet(f"{folder}/saved_models.parquet")
    return str(folder)


def _run(spark, tables, store, **options):
    return promotion.retrain_and_promote(spark, tables, PATH, store, **options).first()


def test_promotes_a_better_model_once(spark, tmp_path):
    tables, store = _tables(spark, tmp_path / "t", [(1, 0.0, [3.0, 1.0]), (2, 9.0, [0.0, 0.0])]), str(tmp_path / "s")
    first = _run(spark, tables, store)
    assert first.old_model_id == 2 and first.promoted and first.new_rmse < first.old_rmse and first.n > 20
    latest = promotion.latest_promotion(spark, store, PATH)
    model = model_store.load(spark, latest["folder"])
    assert model.coefficients[0] == pytest.approx(3, abs=0.5)
    # A rerun, as after a stop, reports the same and promotes nothing.
    assert _run(spark, tables, store) == first
    assert promotion.latest_promotion(spark, store, PATH) == latest
    # New examples are compared with the promoted model.
    changed = _run(spark, _tables(spark, tmp_path / "t2", [(1, 0.0, [3.0, 1.0])], factor=-5), store)
    assert changed.promoted and changed.old_model_id == latest["model_id"]
    assert promotion.latest_promotion(spark, store, PATH)["number"] == 2


def test_a_better_old_model_stays(spark, tmp_path):
    tables, store = _tables(spark, tmp_path / "t", [(4, 0.01, [3.0, 1.0])]), str(tmp_path / "s")
    row = _run(spark, tables, store)
    assert not row.promoted and row.old_rmse < row.new_rmse and row.old_model_id == 4
    assert promotion.latest_promotion(spark, store, PATH) is None


@pytest.mark.parametrize("saves", [[], [(1, 0.0, [3.0, 1.0]), (2, float("nan"), [3.0, 1.0])]], ids=["none", "broken"])
def test_without_a_usable_old_model_the_new_one_is_promoted(spark, tmp_path, saves):
    row = _run(spark, _tables(spark, tmp_path / "t", saves), str(tmp_path / "s"))
    assert (row.old_model_id, row.old_rmse, row.promoted) == (None, None, True) and row.new_rmse > 0


def test_examples_beyond_the_old_width_are_not_compared(spark, tmp_path):
    row = _run(spark, _tables(spark, tmp_path / "t", [(1, 0.0, [3.0])]), str(tmp_path / "s"))
    whole = _run(spark, _tables(spark, tmp_path / "t2", [(1, 0.0, [3.0, 0.0])]), str(tmp_path / "s2"))
    assert 0 < row.n < whole.n


def test_no_training_examples_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "s")
    with pytest.raises(ValueError, match="no rows"):
        _run(spark, _tables(spark, tmp_path / "t", [], n=0), store)
    assert loc.children(spark, store) == []


def test_only_one_of_two_runs_promotes(spark, tmp_path):
    store, model = str(tmp_path / "s"), reg.LinearFit(1.0, [2.0])
    report = {"model_path": PATH, "old_model_id": None, "n": 1, "old_rmse": None, "new_rmse": 0.5, "promoted": True}
    promotion.promote(spark, store, PATH, model, 0, "ab" * 32, report)
    with pytest.raises(promotion.PromotionConflict):
        promotion.promote(spark, store, PATH, reg.LinearFit(5.0, [5.0]), 0, "cd" * 32, report)
    latest = promotion.latest_promotion(spark, store, PATH)
    assert latest["report"] == report and model_store.load(spark, latest["folder"]).intercept == 1.0
