"""Checks and packing shared by the operators on embedding tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of rows whose vector has only finite components.

    Null vectors, vectors with a null, NaN or infinite component and rows without vec_id are
    left out.
    """
    sound = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    return vectors.where(f"vec_id is not null and {sound}").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; a shorter vector ends in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    rows = np.zeros((len(column), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
