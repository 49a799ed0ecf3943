"""Splits and samples that survive repartitioning.

A keyed split compares each record's keyed draw with the split fraction, so
a record's part depends only on the seed and its key: not on partitioning,
file order, cluster size or Spark version. The unkeyed split follows
``randomSplit``'s behaviour (disjoint parts with the given weights) for data
without a key; its membership may change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.draws import example_key, uniform_draw

# The regression job's split: 70% training, 30% test, seed 5043.
TRAIN_FRACTION = 0.7
SPLIT_SEED = "5043"


def keyed_split(df: DataFrame, key: Column, seed: str = SPLIT_SEED,
                fraction: float = TRAIN_FRACTION, output: str = "split") -> DataFrame:
    """Label rows 'train' when their keyed draw is below ``fraction``, else 'test'."""
    draw = uniform_draw(seed, key)
    return df.withColumn(output, F.when(draw < F.lit(fraction), F.lit("train"))
                         .otherwise(F.lit("test")))


def example_split(examples: DataFrame, seed: str = SPLIT_SEED,
                  fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Keyed split of LIBSVM examples on ``file_path || ':' || line_no``."""
    return keyed_split(examples, example_key(F.col("file_path"), F.col("line_no")), seed, fraction)


def train_test(examples: DataFrame, seed: str = SPLIT_SEED,
               fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    """The training and test parts of the keyed example split."""
    key = example_key(F.col("file_path"), F.col("line_no"))
    draw = uniform_draw(seed, key)
    return (examples.where(draw < F.lit(fraction)),
            examples.where(draw >= F.lit(fraction)))


def keyed_sample(df: DataFrame, key: Column, fraction: float, seed: str) -> DataFrame:
    """Rows whose keyed draw is below ``fraction``; all rows of a key go together."""
    return df.where(uniform_draw(seed, key) < F.lit(fraction))


def random_part(df: DataFrame, weights: list[float], seed: int, output: str = "part") -> DataFrame:
    """Assign each row to part i with probability ``weights[i] / sum(weights)``.

    One seeded uniform per row, compared with the cumulative weights, so the
    parts are disjoint and cover the input in a single pass with no sort.
    Like ``randomSplit``, membership depends on partitioning.
    """
    total = float(sum(weights))
    # In a column of its own: each use of the expression would draw anew.
    u = F.col("_draw")
    expr = None
    cumulative = 0.0
    for i, w in enumerate(weights[:-1]):
        cumulative += w / total
        expr = (F.when(u < F.lit(cumulative), F.lit(i)) if expr is None
                else expr.when(u < F.lit(cumulative), F.lit(i)))
    last = F.lit(len(weights) - 1)
    return df.withColumn("_draw", F.rand(seed)).withColumn(
        output, last if expr is None else expr.otherwise(last)).drop("_draw")
