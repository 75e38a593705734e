"""Column expressions: rounding, parsing, code lookups and derived measures.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from voltstar.functions.rounding import missing_if_nan, rnd, to_decimal
from voltstar.functions.codes import lookup
from voltstar.functions.temporal import (
    month_name,
    parse_date,
    parse_timestamp,
    weekday_name,
)

__all__ = [
    "lookup",
    "missing_if_nan",
    "month_name",
    "parse_date",
    "parse_timestamp",
    "rnd",
    "to_decimal",
    "weekday_name",
]
