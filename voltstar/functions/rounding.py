"""Rounding and missing-value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals: scale, round to an integer, unscale.

    This is the rounding the cleaning rules use (``x * 10^n`` in double
    arithmetic, ``rint``, then ``/ 10^n``).  It is not ``F.round`` (half up on
    the decimal value) nor ``F.bround`` (half even on the decimal value); on
    values such as 0.125, 0.545, 1.015 and 2.675 those give other results.
    """
    c = _col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def missing_if_nan(c: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Cast to ``DECIMAL(precision, scale)``.

    A double is rounded half away from zero on its shortest decimal text, as a
    database does on insert.  Under ANSI mode a value that does not fit raises
    instead of turning into null.
    """
    return _col(c).cast(f"decimal({precision},{scale})")


def to_whole(c: Column | str, type_name: str = "int") -> Column:
    """Round half away from zero to a whole number and cast to an integral type.

    A plain cast truncates, so the value goes through ``DECIMAL(38,0)`` first,
    which rounds the shortest decimal text half away from zero (2.5 gives 3).
    """
    return _col(c).cast("decimal(38,0)").cast(type_name)
