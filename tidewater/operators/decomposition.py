"""QR decomposition of a tall matrix whose rows are spread over the cluster.

Each task reduces its rows to a triangle with as many rows as the matrix has
columns; triangles are then stacked and reduced again until one is left. That
triangle has the same singular values, right singular vectors and inner products
of columns as the whole matrix. Unlike a sum of products, it doesn't square the
data, so small singular values and nearly dependent columns keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Columns that a matrix may have: tasks and the driver hold a square of this width (800 MB).
MAX_COLUMNS = 10_000
# Triangles that one task reduces to one.
_FAN_IN = 8
_ROWS_AT_ONCE = 4096


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    triangle = None
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            rows = np.stack(batch.row.iloc[start:start + _ROWS_AT_ONCE].to_numpy()).astype(float)
            triangle = np.linalg.qr(rows if triangle is None else np.vstack([triangle, rows]), mode="r")
    if triangle is not None:
        yield pd.DataFrame({"row": list(triangle)})


def triangle_of(rows: DataFrame, columns: int) -> np.ndarray:
    """The triangular factor of the matrix whose rows are the arrays in column ``row``.

    It has at most ``columns`` rows; for a matrix without rows it has none. The
    arrays must be of equal length and hold finite numbers.
    """
    if columns > MAX_COLUMNS:
        raise ValueError(f"{columns} columns are too many to decompose; at most {MAX_COLUMNS} are supported")
    parts = max(1, rows.select("row").rdd.getNumPartitions())
    reduced = rows.select("row").mapInPandas(_reduce, "row array<double>")
    while parts > 1:
        parts = -(-parts // _FAN_IN)
        reduced = reduced.repartition(parts).mapInPandas(_reduce, "row array<double>")
    return np.array([r.row for r in reduced.collect()], float).reshape(-1, columns)
