"""Ranking a large table without gathering it into one task.

A window with only an ORDER BY moves every row into a single partition.
Competition rank (ties share the lowest rank) only needs, for each value,
the number of rows with a strictly smaller value: count rows per distinct
value, range-sort the distinct values, take prefix sums inside each sorted
partition and shift them by the totals of the partitions before it (one
small row per partition on the driver), then join the ranks back.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import checkpoint_root


def competition_rank(df: DataFrame, column: str, output: str = "rank") -> DataFrame:
    """Append ``output``: 1 + rows with a smaller ``column`` value, nulls ranked last.

    The rows are checkpointed first, so the values that are ranked and those
    that the ranks are joined to are the same to the last bit.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_count"))
    # The sorted partitions are read twice (totals, then ranks); a reliable
    # checkpoint pins their boundaries so both passes see the same ones.
    ordered = (counts.orderBy(F.col(column).asc_nulls_last())
               .withColumn("_part", F.spark_partition_id())
               .checkpoint(eager=True))
    totals = {int(r["_part"]): int(r["_rows"]) for r in
              ordered.groupBy("_part").agg(F.sum("_count").alias("_rows")).collect()}
    offsets, running = {}, 0
    for part in sorted(totals):
        offsets[part] = running
        running += totals[part]
    schema = T.StructType([counts.schema[column],
                           T.StructField(output, T.IntegerType())])

    def ranks(batches):
        seen: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("_part")[0].as_py()
            count = batch.column("_count").to_numpy()
            smaller = offsets[part] + seen.get(part, 0) + count.cumsum() - count
            seen[part] = seen.get(part, 0) + int(count.sum())
            # The values pass through as they are: NaN and null stay apart.
            yield pa.RecordBatch.from_arrays(
                [batch.column(column), pa.array((smaller + 1).astype("int32"))], names=[column, output])

    ranked = ordered.mapInArrow(ranks, schema)
    return df.join(ranked, df[column].eqNullSafe(ranked[column]), "left").drop(ranked[column])
