"""Retraining a model and putting it to use only if it predicts better.

Every model path has a store folder. A promotion first saves the new model in a
folder of its own, then claims the next promotion number by creating a small
file, which only one run can do. Readers follow the newest such file, so they
find a complete model at every moment. The file also records the examples the
run compared on and its result: a rerun on the same examples reports that
result again instead of promoting twice.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import models as mo
from tidewater.operators import regression as reg
from tidewater.operators import splits
from tidewater.plans import models
from tidewater.plans.examples import lines
from tidewater.session import run_folder
from tidewater.sources import libsvm, model_store
from tidewater.sources import locations as loc

REPORT_SCHEMA = ("model_path string, old_model_id bigint, n bigint, old_rmse double, new_rmse double, "
                 "promoted boolean")
_RECORD_SCHEMA = (f"number int, folder string, model_id bigint, saved_at timestamp, run string, "
                  f"report struct<{REPORT_SCHEMA}>")


class PromotionConflict(RuntimeError):
    """Another run promoted a model while this one was comparing."""


def _path_folder(store: str, model_path: str) -> str:
    return f"{store.rstrip('/')}/{hashlib.sha256(model_path.encode()).hexdigest()}"


def latest_promotion(spark: SparkSession, store: str, model_path: str) -> dict | None:
    """The newest promotion of a path: its model folder, id, time and report."""
    claims = _path_folder(store, model_path) + "/promotions"
    numbers = [int(name.removesuffix(".json")) for name in loc.children(spark, claims) if name.endswith(".json")]
    if not numbers:
        return None
    record = spark.read.schema(_RECORD_SCHEMA).json(f"{claims}/{max(numbers)}.json").first()
    return record.asDict(recursive=True)


def promote(spark: SparkSession, store: str, model_path: str, model: reg.LinearFit, after: int, run: str,
            report: dict) -> dict:
    """Make ``model`` current as promotion number ``after + 1``; raises if that number is taken."""
    home = _path_folder(store, model_path)
    number = after + 1
    folder = f"{home}/models/{number}-{uuid.uuid4().hex[:12]}"
    model_store.save(spark, model, folder)
    record = {"number": number, "folder": folder, "model_id": int(run[:15], 16),
              "saved_at": datetime.now(timezone.utc).isoformat(), "run": run, "report": report}
    # Written whole under a name of its own, then renamed: the claim and its content appear together.
    draft = f"{home}/drafts/{uuid.uuid4().hex}.json"
    loc.create(spark, draft, json.dumps(record))
    if not loc.claim(spark, draft, f"{home}/promotions/{number}.json"):
        raise PromotionConflict(f"another run promoted a model for {model_path}; run again to compare with it")
    return record


def examples_digest(examples: DataFrame) -> str:
    """A digest of all examples that depends neither on their order nor on partitioning."""
    part = F.sha2(F.to_json(F.struct("file_path", "line_no", "label", "features")), 256)
    words = [F.sum(F.conv(F.substring(part, 1 + 12 * k, 12), 16, 10).cast("decimal(38,0)")) for k in range(4)]
    sums = examples.agg(F.count("*"), *words).first()
    return hashlib.sha256(repr([str(v) for v in sums]).encode()).hexdigest()


def _compared(test: DataFrame, old: dict | None, new: reg.LinearFit) -> tuple[int, float | None, float | None]:
    """Number of scored examples and the error of both models on them."""
    features, label = F.col("features"), F.col("label")
    old_prediction = F.lit(None).cast("double")
    if old:
        test = test.where(~mo.beyond_width(features, int(old["num_features"])))
        old_prediction = mo.predict_with(features, old["intercept"], list(old["coefficients"]))

    def error(prediction):
        return F.sqrt(F.avg((label - prediction) * (label - prediction)))

    return tuple(test.agg(F.count("*"), error(old_prediction), error(reg.predict(features, new))).first())


def retrain_and_promote(spark: SparkSession, tables_dir: str, model_path: str = models.DEFAULT_MODEL_PATH,
                        store: str | None = None) -> DataFrame:
    """Train on the current example files and promote the model if it beats the one in use.

    The model in use is the newest of the saved versions in the registry table
    and the promotions in ``store``; one that can't score counts as none. Both
    models score the same test examples, those within the old model's width.
    Equal errors keep the old model. Returns one row with the comparison. Fails,
    changing nothing, if there are no training examples.
    """
    store = store or run_folder(spark, "promoted-models")
    examples, width = libsvm.examples(lines(spark, tables_dir))
    train, test = splits.train_test(examples)
    new = reg.fit(train, width)
    run = examples_digest(examples)
    last = latest_promotion(spark, store, model_path)
    if last and last["run"] == run:
        return spark.createDataFrame([last["report"]], REPORT_SCHEMA)

    saved = mo.current_versions(models.saves(spark, tables_dir).where(F.col("model_path") == model_path)).withColumn(
        "reason", mo.problem()).first()
    old = saved.asDict() if saved and saved["reason"] is None else None
    if last and (saved is None or (last["saved_at"], last["model_id"]) > (saved["saved_at"], saved["model_id"])):
        model = model_store.load(spark, last["folder"])
        old = {"model_id": last["model_id"], "intercept": model.intercept, "coefficients": model.coefficients,
               "num_features": model.num_features}
    n, old_rmse, new_rmse = _compared(test, old, new)
    promoted = old is None or (n > 0 and new_rmse < old_rmse)
    report = {"model_path": model_path, "old_model_id": old and old["model_id"], "n": n, "old_rmse": old_rmse,
              "new_rmse": new_rmse, "promoted": promoted}
    if promoted:
        promote(spark, store, model_path, new, last["number"] if last else 0, run, report)
    return spark.createDataFrame([report], REPORT_SCHEMA)
