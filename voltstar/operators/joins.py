"""Joins to small dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions larger than this are joined without a broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned unmarked and Spark plans a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left_col: str,
    natural_col: str,
    key_col: str,
    out_col: str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to a dimension on exact natural-key text, adding its surrogate key.

    A miss or a null gives a null key; no row is dropped or repeated (natural
    keys are unique in a dimension).  ``known_rows`` skips the size check for
    a dimension whose size is fixed by construction.
    """
    out_col = out_col or key_col
    pairs = dim.select(F.col(natural_col).alias("_nk"), F.col(key_col).alias("_sk"))
    if known_rows is not None and known_rows <= max_rows:
        pairs = F.broadcast(pairs)
    else:
        pairs = broadcast_if_small(pairs, max_rows)
    joined = df.join(pairs, F.col(left_col) == F.col("_nk"), "left")
    return joined.withColumnRenamed("_sk", out_col).drop("_nk")
