"""Model error by landing day. The lines and the model are made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions.draws import example_key, uniform_draw
from tidewater.operators.splits import SPLIT_SEED, TRAIN_FRACTION
from tidewater.plans import models

SAVES = ("model_id long, model_path string, saved_at timestamp, intercept double, coefficients array<double>, "
         "num_features int")


def _tables(spark, folder, lines, saves):
    spark.createDataFrame(lines, "file_path string, landed_at timestamp, line_no long, line string").write.parquet(
        f"{folder}/svm_lines.parquet")
    spark.createDataFrame(saves, SAVES).write.parquet(f"{folder}/saved_models.parquet")


def test_each_landing_day_has_its_own_error(spark, scratch):
    first, again = dt.datetime(2026, 3, 1, 23, 59), dt.datetime(2026, 3, 2)
    lines = []
    for n in range(1, 61):
        lines += [("a", first, n, f"{n} 1:{n} 2:0.5")] * 2  # delivered twice
        lines.append(("a", again, n, f"{n + 3} 1:{n} 3:0"))
        # Skipped, invalid and too wide for the model.
        lines.append(("b", again, n, ["# note", "1 x:2", "1 3:4"][n % 3]))
    saves = [(1, "m", first, 9.0, [0.0, 0.0], 2), (2, "m", again, 1.0, [1.0, -4.0], 2)]
    _tables(spark, scratch, lines, saves)
    draws = spark.range(1, 61).select(
        "id", uniform_draw(SPLIT_SEED, example_key(F.lit("a"), F.col("id"))).alias("draw"))
    test = [r.id for r in draws.collect() if r.draw >= TRAIN_FRACTION]
    got = {r.landed_on: (r.n, r.rmse) for r in models.model_drift_by_landing(spark, scratch, "m").collect()}
    # Predicted 1 + n - 2 on the first day and 1 + n on the second.
    assert got == {first.date(): (len(test), 1.0), again.date(): (len(test), 2.0)}
    assert not any(math.isnan(rmse) for _, rmse in got.values())
    with pytest.raises(ValueError, match="no saved model"):
        models.model_drift_by_landing(spark, scratch, "other")
