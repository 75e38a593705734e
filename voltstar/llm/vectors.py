"""Embedding columns as matrices, and their usable rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2048
"""Vectors a worker takes at a time."""


def usable_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite numbers that aren't all zero, and those rows as doubles."""
    fits = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fits), size)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return fits[good], values[good]


def scaled_rows(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite numbers, and ``floor(scale * x)`` of those rows.

    Numbers so large that a squared distance would exceed 64 bits raise a ``ValueError``.
    """
    fits = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fits), size)
    good = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[good] * scale)
    limit = (2.0**62 / max(size, 1)) ** 0.5 / 2
    if scaled.size and np.abs(scaled).max() > limit:
        raise ValueError(f"vectors of {size} numbers may hold at most {limit:.0f} after scaling by {scale}")
    return fits[good], scaled.astype(np.int64)


def common_size(vectors: DataFrame, column: str) -> int:
    """The commonest length of the vectors, the smaller one on a tie; 0 without vectors."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
    found = sizes.orderBy(F.desc("n"), "size").head()
    return found["size"] if found else 0


def one_per_id(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector``; of rows with the same id the smallest vector, none without an id."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where("id IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector"))
