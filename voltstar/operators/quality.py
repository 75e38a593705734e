"""Range rules, column selection and constraint checks.

All checks return DataFrames of violations (never Python lists), so they run
on the executors and can be written, counted or joined like any other table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstar.functions.rounding import missing_if_nan, to_whole
from voltstar.operators.joins import broadcast_if_small


def _as_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return missing_if_nan(F.col(c))
    return F.col(c)


def clip_ranges(df: DataFrame, rules: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clamp each ruled column to its inclusive range; rows and missing values are kept.

    Below the range gives the lower bound, above gives the upper bound; null and
    NaN become null, never a bound.  Rules for absent columns are ignored.
    """
    exprs = {}
    for c, (lo, hi) in rules.items():
        if c not in df.columns:
            continue
        v = _as_missing(df, c)
        exprs[c] = F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v)
    return df.withColumns(exprs) if exprs else df


def anomaly_counts(df: DataFrame, rules: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Out-of-range cells per ruled column, and a 'total' row, in one aggregate.

    Columns: column_name, lo, hi, anomalies.  Missing and NaN cells are not
    anomalies.  Rules for absent columns are ignored.
    """
    present = [(c, lo, hi) for c, (lo, hi) in rules.items() if c in df.columns]
    counts = df.agg(
        *[
            F.count_if((_as_missing(df, c) < F.lit(lo)) | (_as_missing(df, c) > F.lit(hi))).alias(f"a{i}")
            for i, (c, lo, hi) in enumerate(present)
        ]
    )
    total = sum((F.col(f"a{i}") for i in range(len(present))), F.lit(0).cast("bigint"))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(lo)).alias("lo"),
            F.lit(float(hi)).alias("hi"),
            F.col(f"a{i}").cast("bigint").alias("anomalies"),
        )
        for i, (c, lo, hi) in enumerate(present)
    ]
    rows.append(
        F.struct(
            F.lit("total").alias("column_name"),
            F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
            total.cast("bigint").alias("anomalies"),
        )
    )
    return counts.select(F.inline(F.array(*rows)))


def select_fact_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the listed columns that ``df`` has, in list order; ignore the others."""
    present = set(df.columns)
    return df.select([c for c in columns if c in present])


def drop_unkeyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose listed keys are all non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def unkeyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """The complement of ``drop_unkeyed``: rows with at least one null key."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def _conversion(df: DataFrame, name: str, dtype: T.DataType) -> tuple[Column, Column, Column] | None:
    """A column's value, its rounded cast, and the same as null where it doesn't fit; None for types that always fit."""
    src, src_type = F.col(name), df.schema[name].dataType
    from_double = isinstance(src_type, (T.DoubleType, T.FloatType))
    if from_double:
        src = missing_if_nan(src)
    if isinstance(dtype, T.DecimalType):
        return src, src.cast(dtype), src.try_cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)) and (from_double or isinstance(src_type, T.DecimalType)):
        return src, to_whole(src, dtype.simpleString()), src.try_cast("decimal(38,0)").try_cast(dtype)
    return None


def first_overflow(df: DataFrame, target: Mapping[str, T.DataType]) -> Column:
    """Name of the first column whose value doesn't fit its target type, or null."""
    found = [F.lit(None).cast("string")]
    for name, dtype in target.items():
        if name in df.columns and (parts := _conversion(df, name, dtype)):
            found.append(F.when(parts[0].isNotNull() & parts[2].isNull(), F.lit(name)))
    return F.coalesce(*found)


def conform_types(
    df: DataFrame,
    target: Mapping[str, T.DataType],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Give ``df`` the target table's types, in the target's column order.

    Doubles become the nearest decimal at the column's scale, ties away from
    zero on the shortest decimal text; integral targets round the same way.
    A value that does not fit fails the job, whatever the ANSI setting.  Nulls
    stay null.  A target column that ``df`` lacks takes its entry in
    ``defaults`` or null.
    """
    defaults = defaults or {}
    # Under ANSI mode the cast itself fails on overflow; otherwise each value
    # is probed with try_cast and the job is failed explicitly.
    ansi = df.sparkSession.conf.get("spark.sql.ansi.enabled", "false").lower() == "true"
    out = []
    for name, dtype in target.items():
        if name not in df.columns:
            out.append(defaults.get(name, F.lit(None)).cast(dtype).alias(name))
            continue
        parts = _conversion(df, name, dtype)
        if parts is None:
            out.append(F.col(name).cast(dtype).alias(name))
            continue
        src, cast, probe = parts
        if not ansi:
            message = F.concat(F.lit(f"value out of range for {name} {dtype.simpleString()}: "), src.cast("string"))
            cast = F.when(src.isNotNull() & probe.isNull(), F.raise_error(message)).otherwise(cast)
        out.append(cast.alias(name))
    return df.select(out)


def check_row_constraints(
    df: DataFrame,
    row_ref: str,
    not_null: list[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """One row per input row and broken rule: (row_ref, rule, actual_length).

    ``rule`` is the column name.  Lengths count Unicode code points; nulls pass
    length rules; ``actual_length`` is null for a not-null rule.
    """
    checks = []
    for c in not_null:
        checks.append(
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("rule"), F.lit(None).cast("int").alias("actual_length")))
        )
    for c, limit in max_lengths.items():
        if c not in df.columns:
            continue
        n = F.char_length(F.col(c))
        checks.append(F.when(n > F.lit(limit), F.struct(F.lit(c).alias("rule"), n.cast("int").alias("actual_length"))))
    return (
        df.select(F.col(row_ref), F.explode(F.array(*checks)).alias("v"))
        .where(F.col("v").isNotNull())
        .select(row_ref, "v.rule", "v.actual_length")
    )


def length_violation(max_lengths: Mapping[str, int], columns: list[str]) -> Column:
    """Name of the first column whose text exceeds its limit, or null."""
    expr = None
    for c, limit in max_lengths.items():
        if c not in columns:
            continue
        cond = F.char_length(F.col(c)) > F.lit(limit)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr if expr is not None else F.lit(None).cast("string")


def check_unique(batch: DataFrame, key: str, stored: DataFrame | None = None) -> DataFrame:
    """Keys occurring in more than one batch row, or already stored: (key, occurrences).

    ``occurrences`` counts batch rows only.  The count is a partial aggregate,
    so a key repeated in a large share of rows costs no more than any other.
    """
    counts = batch.groupBy(key).agg(F.count("*").alias("occurrences"))
    repeated = counts.where(F.col("occurrences") > 1)
    if stored is None:
        return repeated
    already = counts.join(stored.select(key), key, "left_semi")
    return repeated.unionByName(already).dropDuplicates([key])


def check_foreign_keys(
    df: DataFrame,
    row_ref: str,
    checks: list[tuple[str, DataFrame, str]],
    max_dimension_rows: int = 1_000_000,
) -> DataFrame:
    """Non-null values with no dimension row: (row_ref, column_name, value as text).

    ``checks`` holds (column, dimension, dimension column).  Matching is exact.
    All columns are looked up in one pass over ``df``; each dimension is
    broadcast when its size is within ``max_dimension_rows``.
    """
    found = df.select(row_ref, *[column for column, _, _ in checks])
    misses = []
    for i, (column, dim, dim_col) in enumerate(checks):
        keys = broadcast_if_small(dim.select(F.col(dim_col).alias(f"_k{i}")).distinct(), max_dimension_rows)
        found = found.join(keys, F.col(column) == F.col(f"_k{i}"), "left")
        miss = F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))
        misses.append(F.when(F.col(column).isNotNull() & F.col(f"_k{i}").isNull(), miss))
    return found.select(row_ref, F.inline(F.array_compact(F.array(*misses))))
