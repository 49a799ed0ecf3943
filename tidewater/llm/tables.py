"""Written intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_folder

SETTINGS = {
    # Shuffle files go as soon as the step that needed them has ended.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers get long texts in batches of so many bytes, not of 10,000 rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


@contextmanager
def small_footprint(spark: SparkSession) -> Iterator[None]:
    """Run the Spark jobs of a block with bounded batches and without leftover shuffle files."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read files every executor can reach,
    so a lost executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    with small_footprint(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
