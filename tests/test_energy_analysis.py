"""Subtotals, loss drivers, drift and outliers of made-up returns."""

import itertools
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.energy_rows import energy_returns, random_lines
from voltstar.plans import energy_analysis as A
from voltstar.plans import load as L
from voltstar.plans import refresh as N

FACT = "date_key INT, disco_key INT, class_key INT, energy_injected_mwh DECIMAL(12,2), energy_billed_mwh DECIMAL(12,2), revenue_ngn_millions DECIMAL(12,2), revenue_collected_ngn_m DECIMAL(12,2)"
# (DisCo key, name, region) and (class key, name) as in the standard dimensions; date keys count days from 2019-01-01.
DISCOS = [(3, "Eko DisCo", "South West"), (6, "Ikeja DisCo", "South West"), (9, "Kano DisCo", "North West")]
CLASSES = [(1, "Residential_LV"), (3, "Industrial_HV"), (None, None)]
DAYS = [(1, 2019, 1), (120, 2019, 2), (366, 2020, 1), (1097, 2022, 1)]


@pytest.fixture(scope="module")
def facts(spark):
    pick = np.random.default_rng(1)
    rows = []
    for day, disco, cls in itertools.product(DAYS, DISCOS, CLASSES):
        for _ in range(int(pick.integers(0, 4))):
            injected, revenue = (Decimal(int(pick.integers(0, 5) * 1000)) for _ in range(2))
            rows.append((day, disco, cls, injected, injected * Decimal("0.5"), revenue, revenue * Decimal(int(pick.integers(2, 9))) / 10))
    rows.append((DAYS[0], DISCOS[0], CLASSES[0], Decimal(7), Decimal(3), None, None))
    return rows, spark.createDataFrame([(d[0], k[0], c[0], *m) for d, k, c, *m in rows], FACT)


def test_cube_equals_plain_sums(spark, facts):
    rows, fact = facts
    want = defaultdict(list)
    for (_, year, quarter), (_, disco, region), (_, cls), *measures in rows:
        places = {"all": (None, None), "region": (region, None), "disco": (region, disco)}
        times = {"all": (None, None), "year": (year, None), "quarter": (year, quarter)}
        for place, c, time in itertools.product(places, ("all", "class"), times):
            want[(place, c, time, *places[place], cls if c == "class" else None, *times[time])].append(measures)
    got = {tuple(r[:8]): tuple(r[8:]) for r in A.energy_cube(fact, L.Dimensions.standard(spark).tables).collect()}
    sums = {k: (len(v), *[float(sum(known)) if (known := [m for m in column if m is not None]) else None for column in zip(*v)]) for k, v in want.items()}
    assert got == sums and len({k[:3] for k in got}) == 18


def test_loss_drivers_add_up_and_match_a_plain_decomposition(spark, facts):
    rows, fact = facts
    cells = defaultdict(lambda: np.zeros(4))
    for (_, year, _), (_, _, region), (_, cls), *measures in rows:
        cells[region, year, cls] += [float(m or 0) for m in measures]
    want = {}
    for region in {k[0] for k in cells}:
        for year in (2020, 2021, 2022, 2023):
            if not all(any(k[:2] == (region, y) for k in cells) for y in (year - 1, year)):
                continue
            state = {}
            for y in (year - 1, year):
                table = {c: cells.get((region, y, c), np.zeros(4)) for _, c in CLASSES}
                total = sum(table.values())
                state[y] = {c: (t[0] / total[0], t[2] / total[2], t[1] / t[0] if t[0] else None, t[3] / t[2] if t[2] else None) for c, t in table.items()}

            def loss(mix, billing, collection):
                def rate(y, c, i):
                    return next((v for v in (state[y][c][i], state[2 * year - 1 - y][c][i]) if v is not None), 0)

                return 100 * (1 - sum(state[mix][c][0] * rate(billing, c, 2) for _, c in CLASSES) * sum(state[mix][c][1] * rate(collection, c, 3) for _, c in CLASSES))

            parts = np.zeros(3)
            for order in itertools.permutations(range(3)):
                at = [year - 1] * 3
                for factor in order:
                    before = loss(*at)
                    at[factor] = year
                    parts[factor] += (loss(*at) - before) / 6
            want[region, year] = (loss(year, year, year), loss(year, year, year) - loss(year - 1, year - 1, year - 1), parts[1], parts[2], parts[0])
    got = {tuple(r[:2]): tuple(r[2:]) for r in A.loss_change_drivers(fact, L.Dimensions.standard(spark).tables).collect()}
    assert want and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9) and sum(got[key][2:]) == pytest.approx(got[key][1], abs=1e-9)


def test_drift_is_near_the_exact_distance(spark):
    pick = np.random.default_rng(2)
    lines = []
    for month, (mean, n) in enumerate([(1, 3000), (1.4, 2500), (1400, 2500)], 1):
        for energy, hours in zip(pick.lognormal(mean=math.log(mean), size=n), pick.integers(0, 4, n)):
            lines.append({"record_date": f"2023-{month:02d}-01", "energy_injected_mwh": float(energy), "hours_of_supply": float(hours), "tariff_rate_ngn_kwh": None if month == 2 else 5.0})
    lines += [{"record_date": None}, {"record_date": "2023-05-01", "energy_injected_mwh": float("nan")}]
    got = {(str(r["month"]), r["measure"]): tuple(r[2:]) for r in A.filing_drift(energy_returns(spark, lines)).collect()}
    assert len(got) == 4 * 9

    def exact(column, month):
        a, b = (np.sort([line[column] for line in lines if line["record_date"] == f"2023-{m:02d}-01"]) for m in (month - 1, month))
        at = np.concatenate([a, b])
        return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()

    for month, column in itertools.product((2, 3), ("energy_injected_mwh", "hours_of_supply")):
        assert got[f"2023-{month:02d}-01", column][2] == pytest.approx(exact(column, month), abs=0.01)
    assert got["2023-02-01", "tariff_rate_ngn_kwh"] == (0, 2500, None) and got["2023-03-01", "tariff_rate_ngn_kwh"][2] is None
    assert got["2023-05-01", "energy_injected_mwh"] == (0, 1, None) and got["2023-05-01", "customer_count"] == (1, 0, None)


def plain_outliers(lines):
    units = defaultdict(list)
    for line in lines:
        e = line["energy_injected_mwh"]
        if line["reporting_unit"] and line["record_date"] and e is not None and e > 0:
            units[line["reporting_unit"]].append(line)
    out = {}
    for members in units.values():
        rest = [math.log(line["energy_injected_mwh"]) for line in members]
        for _ in range(10):
            for group in (lambda x: (x["customer_class"], x["record_date"][:4]), lambda x: x["record_date"][5:7]):
                values = defaultdict(list)
                for line, r in zip(members, rest):
                    values[group(line)].append(r)
                rest = [r - np.median(values[group(line)]) for line, r in zip(members, rest)]
        out |= {line["return_id"]: math.exp(r) for line, r in zip(members, rest) if abs(r) >= math.log(10)}
    return out


@pytest.mark.parametrize("task_rows", [500_000, 40])
def test_outliers_equal_a_plain_polish(spark, task_rows):
    lines = list({line["return_id"]: line for line in random_lines(5, 260)}.values())
    for i, line in enumerate(lines):  # steady growth is no outlier, a wrong unit is one
        if line["energy_injected_mwh"] and line["energy_injected_mwh"] > 0:
            line["energy_injected_mwh"] *= 20 ** (line["year"] - 2021) * (1000 if i % 50 == 7 else 1)
    want = plain_outliers(lines)
    got = A.seasonal_outliers(energy_returns(spark, lines), task_rows=task_rows).collect()
    assert 3 <= len(want) < 30 and {r["return_id"]: r["ratio"] for r in got} == pytest.approx(want)
    assert all(r["expected_mwh"] * r["ratio"] == pytest.approx(r["energy_injected_mwh"]) for r in got)


def test_analyses_of_no_returns(spark):
    none, dims = energy_returns(spark, []), L.Dimensions.standard(spark)
    fact = N.current_consumption(none, dims)
    assert A.energy_cube(fact, dims.tables).count() == A.loss_change_drivers(fact, dims.tables).count() == 0
    assert A.filing_drift(none).count() == A.seasonal_outliers(none).count() == 0
