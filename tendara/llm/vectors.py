"""Rows of embedding tables that can be calculated with, as fixed-point numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-point entries are held within this many steps of zero, so that sums of products fit 64 bits.
MOST_STEPS = 1 << 26


def complete(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite entries, and the length that most of these vectors have."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.filter(F.size(vector) == (sizes["size"] if sizes else 0))


def fixed_point(vector: str, scale: int) -> Column:
    """Each entry times ``scale`` as a whole number, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)).cast("long"))


def matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """A column of equally long lists as a matrix of one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
