"""Which rows of a vector table an operator can use, and their vectors as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**46  # larger components can't be scaled and rounded exactly


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has finite components of less than LARGEST only, as many as most rows have.

    Null and empty vectors, and those with null components, are left out.
    """
    sound = rows.where(f"size({vector}) > 0 and forall({vector}, x -> x is not null and abs(x) < double({LARGEST}))")
    sizes = sound.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size(vector) == F.lit(sizes["size"] if sizes else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each of the equally long vectors of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
