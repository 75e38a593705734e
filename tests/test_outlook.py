"""Forecasts of made-up renewable generation."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from voltstar.plans import load as L
from voltstar.plans.outlook import forecast_year, renewable_outlook

SHAPE = "date_key INT, type_key INT, state STRING, generation_mwh DECIMAL(12,2), installed_capacity_mw DECIMAL(10,2)"


def test_a_steady_season_is_carried_on():
    season = 100 + 50 * np.sin(np.arange(12) / 2)
    assert forecast_year(np.tile(season, (5, 1))) == pytest.approx(season)
    grown = forecast_year(season * 1.1 ** np.arange(5)[:, None])
    assert np.abs(grown / (season * 1.1**5) - 1).max() < 0.05
    assert forecast_year(np.zeros((5, 12))).tolist() == [0] * 12


@pytest.mark.parametrize("growth", [1.0, 1.08])
@pytest.mark.parametrize("reporting", [1.0, 0.3])
def test_forecasts_beat_repeating_the_last_year(growth, reporting):
    pick = np.random.default_rng(7)
    errors = np.zeros(2)
    for _ in range(100):
        season = 100 * (1.5 + np.sin(np.arange(12) / 2 + pick.uniform(0, 6)))
        years = season * growth ** np.arange(6)[:, None] * pick.lognormal(0, 0.2, (6, 12)) * (pick.random((6, 12)) < reporting)
        errors += np.abs(forecast_year(years[:-1]) - years[-1]).mean(), np.abs(years[-2] - years[-1]).mean()
    assert errors[0] < 0.95 * errors[1]


def test_outlook(spark):
    pick = np.random.default_rng(1)
    first = dt.date(2019, 1, 1)
    rows, actual = [], {}
    for kind, (name, state) in enumerate([("Solar_PV", "Kano"), ("Small_Hydro", None)], 1):
        for year in range(2019, 2025):
            for month in range(1, 13):
                if name == "Small_Hydro" and month % 3:
                    continue  # months without returns
                mwh = round(float(1000 * (1 + month % 4) * pick.uniform(0.6, 1.4)), 2)
                day = (dt.date(year, month, 1) - first).days + 1
                rows += [(day, kind, state, Decimal(str(mwh)), Decimal(1)), (day, kind, state, None, Decimal(1))]
                actual[name, year, month] = mwh
    dims = L.Dimensions.standard(spark).tables
    got = renewable_outlook(spark.createDataFrame(rows, SHAPE), dims).collect()
    assert len(got) == 2 * 24 and all(r["forecast_mwh"] >= 0 for r in got)
    for name, state in (("Solar_PV", "Kano"), ("Small_Hydro", None)):
        series = sorted((r for r in got if r["renewable_type"] == name), key=lambda r: r["month"])
        years = {y: [actual.get((name, y, m), 0.0) for m in range(1, 13)] for y in range(2019, 2025)}
        assert {r["state"] for r in series} == {state}
        assert [r["actual_mwh"] for r in series[:12]] == pytest.approx(years[2024])
        assert [r["actual_mwh"] for r in series[12:]] == [None] * 12 and series[12]["month"] == dt.date(2025, 1, 1)
        assert series[0]["last_year_error"] == pytest.approx(np.abs(np.subtract(years[2023], years[2024])).mean())
        assert series[0]["forecast_error"] == pytest.approx(np.mean([abs(r["forecast_mwh"] - r["actual_mwh"]) for r in series[:12]]))
    # The forecast of the last known year doesn't see that year.
    changed = spark.createDataFrame([r if r[0] < 1827 else (*r[:3], Decimal(9), r[4]) for r in rows], SHAPE)
    again = renewable_outlook(changed, dims).where("month < '2025-01-01'").collect()
    assert {(r["renewable_type"], r["month"]): r["forecast_mwh"] for r in again} == {(r["renewable_type"], r["month"]): r["forecast_mwh"] for r in got if r["month"].year == 2024}
    assert renewable_outlook(spark.createDataFrame([], SHAPE), dims).count() == 0
