"""Surrogate keys and insert-if-absent merges.

Surrogate keys are assigned without a global ``row_number`` (which would put
every row in one task) and without relying on ``monotonically_increasing_id``
alone (whose values depend on partitioning and leave gaps).  The frame is put
into a repeatable order, materialised with ``checkpoint()`` in the session's
shared checkpoint folder so that every later pass sees the same partitions,
and then each row's key is its partition's offset (a running sum over the
per-partition counts, one small row per partition) plus its position in the
partition.  Keys are exactly ``start + 1 .. start + N`` for any partitioning
and for any skew: a partition's size changes its offset, never the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    start_after: int = 0,
    order_by: list[str] | None = None,
    global_order: bool = False,
    materialize: bool = True,
) -> DataFrame:
    """Add ``key_col`` with the distinct values ``start_after + 1 .. start_after + N``.

    ``order_by`` (default: all columns) makes the assignment repeatable for
    the same input: rows are sorted within their partitions, or globally with
    a range-partitioned sort when ``global_order`` is set (keys then follow
    that order).  An empty ``order_by`` skips sorting, for loads whose key
    assignment is free.  ``materialize`` checkpoints the ordered rows first;
    leave it on unless recomputing ``df`` gives the same partitions in the
    same order (a materialised or narrow plan).
    """
    keyed, _ = keys_with_audit(df, key_col, start_after, order_by, global_order, materialize)
    return keyed


def keys_with_audit(
    df: DataFrame,
    key_col: str,
    start_after: int = 0,
    order_by: list[str] | None = None,
    global_order: bool = False,
    materialize: bool = True,
    audit: dict[str, Column] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """``assign_surrogate_keys`` plus aggregate checks computed in the same pass.

    ``audit`` maps names to aggregate expressions (such as counts of nulls);
    they are evaluated per partition together with the row counts, so the
    checks cost no extra pass over the data.  Returns the keyed frame and the
    audit totals.
    """
    data_cols = [c for c in df.columns if c != key_col]
    df = df.select(data_cols)
    order = data_cols if order_by is None else [c for c in order_by if c != key_col]
    if not order:
        ordered = df
    elif global_order:
        ordered = df.orderBy(*order)
    else:
        ordered = df.sortWithinPartitions(*order)
    if materialize:
        ordered = ordered.checkpoint(eager=True)
    positioned = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    audit = audit or {}
    per_partition = positioned.groupBy("_pid").agg(
        F.count("*").alias("_n"), *[expr.alias(f"_audit_{name}") for name, expr in audit.items()]
    )
    # One small row per input partition, kept so that the audit and the
    # offsets read the same counts.
    per_partition = per_partition.checkpoint(eager=True)
    totals = {}
    if audit:
        row = per_partition.agg(*[F.sum(f"_audit_{name}").alias(name) for name in audit]).first()
        totals = {name: int(row[name] or 0) for name in audit}
    offsets = per_partition.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # Bounded by the partition count, not the data.
    offsets = F.broadcast(offsets)
    keyed = positioned.join(offsets, "_pid").withColumn(
        key_col, (F.lit(start_after) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return keyed.select(key_col, *data_cols), totals


def max_key(table: DataFrame | None, key_col: str) -> int:
    """Largest stored key, or 0 for a missing or empty table."""
    if table is None:
        return 0
    value = table.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def first_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per key: the first by ``order_by`` (ties broken by the remaining columns).

    A partial aggregate of ``min`` over a struct, so a key repeated in a large
    share of rows is combined map-side rather than gathered in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    picked = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_first.{c}") for c in df.columns])


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the choice
    is repeatable; rows equal in every column count as one.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    picked = df.groupBy(key).agg(F.max(packed).alias("_last"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_last.{c}") for c in df.columns])


def insert_if_absent(
    stored: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    key_col: str,
    order_by: list[str],
    small_batch_rows: int = 100_000,
    batch_rows: int | None = None,
) -> DataFrame:
    """Rows of ``incoming`` to append to a dimension: only unseen natural keys.

    Stored rows never change.  Within the batch the first row by ``order_by``
    wins; new rows get keys after the stored maximum, in batch order.  The
    result has the stored table's columns and holds only the new rows.

    A batch of at most ``small_batch_rows`` unseen keys (checked, or known
    from ``batch_rows``) is numbered with one ordered window; a larger one with
    the distributed key assignment.
    """
    fresh = first_per_key(incoming, natural_key, order_by)
    summary = stored.agg(F.max(key_col).alias("top")).first()
    unseen = fresh.join(stored.select(natural_key), natural_key, "left_anti")
    start = int(summary["top"] or 0)
    # The batch order may use the incoming key column itself, so it is packed
    # before the key is replaced.
    ordered = unseen.withColumn(
        "_batch_order", F.struct(*[F.col(c) for c in order_by + [natural_key]])
    ).drop(key_col)
    bounded = batch_rows is not None and batch_rows <= small_batch_rows
    if bounded or ordered.limit(small_batch_rows + 1).count() <= small_batch_rows:
        position = F.row_number().over(Window.orderBy("_batch_order"))
        keyed = ordered.withColumn(key_col, (F.lit(start) + position).cast("bigint"))
    else:
        keyed = assign_surrogate_keys(ordered, key_col, start, order_by=["_batch_order"], global_order=True)
    present = set(keyed.columns)
    return keyed.select(
        [
            (F.col(c) if c in present else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
            for c in stored.columns
        ]
    )
