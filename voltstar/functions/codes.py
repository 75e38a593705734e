"""Constant code-map lookups."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Look ``c`` up in a constant map on exact text; a miss or null gives ``default``.

    The map becomes a literal ``MAP`` that Catalyst folds into the projection,
    so no join or Python code runs per row.
    """
    c = F.col(c) if isinstance(c, str) else c
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.try_element_at(literal_map, c)
    if default is None:
        return found
    return F.coalesce(found, F.lit(default))
