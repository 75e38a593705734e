"""Versions of one energy return line, as filed at different times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a restatement may change.
RESTATED = ["energy_injected_mwh", "energy_billed_mwh", "revenue_ngn_millions"]
VERSION = ["submitted_at", "return_id", *RESTATED]


def energy_line_versions(lines: DataFrame, **picked: Callable[[Column], Column]) -> DataFrame:
    """One row per energy line with the versions asked for, each as a struct of ``VERSION``.

    Lines are versions of one another if they differ only in their id, their
    time of receipt and the restated amounts; missing values agree.  ``picked``
    names an aggregate per version: ``F.min`` takes the first one received,
    ``F.max`` the last, on a tie by ``return_id``.  NaN has to be null already.
    """
    same = [c for c in lines.columns if c not in VERSION]
    return lines.groupBy(*same).agg(*[pick(F.struct(*VERSION)).alias(name) for name, pick in picked.items()])
