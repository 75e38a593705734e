"""Next year's monthly generation per renewable technology and state.

The fact is summed to one value per series and month first, so a series holds
at most the months of the calendar and is forecast in one call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.operators.joins import broadcast_if_small

FIRST_YEAR, LAST_YEAR = int(domain.CALENDAR_START[:4]), int(domain.CALENDAR_END[:4])
SEASON_MEMORY = 0.8
"""Weight of a year's seasonal shape against that of the year after."""
TEST_YEARS = 3


def _smoothed(years: np.ndarray, level_weight: float, trend_weight: float) -> np.ndarray:
    """Exponentially smoothed yearly level and trend, spread by the weighted mean seasonal shape."""
    means = years.mean(axis=1)
    level, trend = means[0], 0.0
    for mean in means[1:]:
        expected = level + trend
        change = expected + level_weight * (mean - expected) - level
        level, trend = level + change, trend + trend_weight * (change - trend)
    used = means > 0
    if not used.any():
        return np.zeros(12)
    weights = SEASON_MEMORY ** np.arange(len(years) - 1, -1, -1.0)[used]
    return (level + trend) * np.average(years[used] / means[used, None], axis=0, weights=weights)


METHODS = [
    lambda years: np.full(12, np.median(years[-1])),  # suits series with many months without returns
    lambda years: _smoothed(years, 0.6, 0.0),
    lambda years: _smoothed(years, 0.8, 0.6),  # suits steady growth
]


def forecast_year(years: np.ndarray) -> np.ndarray:
    """The twelve months after ``years`` (one row each), by the method that did best on the last few.

    Every method forecasts each of the last ``TEST_YEARS`` years from the years
    before it; the one with the smallest mean error is used.
    """
    tests = range(max(1, len(years) - TEST_YEARS), len(years))
    errors = [sum(np.abs(method(years[:n]) - years[n]).mean() for n in tests) for method in METHODS]
    return np.maximum(METHODS[int(np.argmin(errors))](years), 0)


def renewable_outlook(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Monthly forecasts of the last known and the next year, per technology and state (null is a state).

    Months without returns count as 0.  The last known year is forecast from the
    years before it: ``forecast_error`` is the mean absolute error of that, and
    ``last_year_error`` what repeating the year before would have given.
    """
    days = broadcast_if_small(dims["dim_date"].select("date_key", "year", "month"))
    types = broadcast_if_small(dims["dim_renewable_type"].select("type_key", F.col("type_name").alias("renewable_type")))
    sums = fact.groupBy("date_key", "type_key", "state").agg(F.sum("generation_mwh").alias("mwh")).join(days, "date_key").join(types, "type_key")
    months = sums.where(F.col("year").between(FIRST_YEAR, LAST_YEAR)).groupBy("renewable_type", "state", "year", "month").agg(F.coalesce(F.sum("mwh").cast("double"), F.lit(0.0)).alias("mwh"))

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        years = np.zeros((LAST_YEAR - FIRST_YEAR + 1, 12))
        years[series["year"] - FIRST_YEAR, series["month"] - 1] = series["mwh"]
        known, coming = forecast_year(years[:-1]), forecast_year(years)
        return pd.DataFrame({
            "renewable_type": series["renewable_type"].iloc[0],
            "state": series["state"].iloc[0],
            "month": [pd.Timestamp(year, month, 1).date() for year in (LAST_YEAR, LAST_YEAR + 1) for month in range(1, 13)],
            "forecast_mwh": np.concatenate([known, coming]),
            "actual_mwh": np.concatenate([years[-1], np.full(12, np.nan)]),
            "forecast_error": np.abs(known - years[-1]).mean(),
            "last_year_error": np.abs(years[-2] - years[-1]).mean(),
        })

    shape = "renewable_type string, state string, month date, forecast_mwh double, actual_mwh double, forecast_error double, last_year_error double"
    return months.groupBy("renewable_type", "state").applyInPandas(forecast, shape).withColumn("actual_mwh", F.nanvl("actual_mwh", F.lit(None).cast("double")))
