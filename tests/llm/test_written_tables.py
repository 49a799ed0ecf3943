"""Intermediate tables are written without large batches or leftover files."""

import time

import pandas as pd
from pyspark.sql import functions as F

from tidewater.llm.tables import SETTINGS, written


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch.text.str.len().sum())]})

    before = {name: spark.conf.get(name) for name in SETTINGS}
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("tide water "), 10_000).alias("text"))
    found = [r[0] for r in written(texts.mapInPandas(sizes, "size long"), "sizes").collect()]
    assert sum(found) == 300 * 110_000 and max(found) < 8_000_000
    assert {name: spark.conf.get(name) for name in SETTINGS} == before


def test_shuffle_files_go_with_their_step(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(k).getName() for k in range(files.size()) if "shuffle" in files.apply(k).getName()}

    before = shuffled()
    dealt = written(spark.range(1000).repartition(3, "id"), "dealt")
    end = time.time() + 20
    while shuffled() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert len(dealt.collect()) == 1000
