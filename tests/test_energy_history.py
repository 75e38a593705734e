"""Totals as once known and unit histories, against plain loops over made-up returns."""

import calendar
import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.energy_rows import LINE, energy_returns, random_lines
from voltstar import domain
from voltstar.plans import energy_history as E
from voltstar.plans import refresh as N

MEASURES = ("energy_injected_mwh", "energy_billed_mwh", "revenue_ngn_millions")


def known(value):
    return value is not None and not math.isnan(value)


def month_end(day):
    return dt.date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def test_totals_equal_those_of_every_month_end(spark):
    lines = random_lines(1, 300)
    once = {line["return_id"]: line for line in lines}.values()
    ends, day = [], dt.date(2021, 1, 31)
    while day <= month_end(max(line["submitted_at"] for line in once)):
        ends, day = [*ends, day], month_end(day + dt.timedelta(days=1))
    want = {}
    for end in ends:
        latest = {}
        for line in once:
            if line["submitted_at"].date() <= end:
                same = tuple((c, line.get(c)) for c in LINE if c not in (*MEASURES, "submitted_at"))
                latest[same] = max(latest.get(same, line), line, key=lambda x: (x["submitted_at"], x["return_id"]))
        cells = defaultdict(list)
        for line in latest.values():
            if line["record_date"] and line["disco"] in domain.DISCO_REGION:
                cells[line["disco"], dt.date.fromisoformat(line["record_date"])].append(line)
        for cell, counted in cells.items():
            sums = []
            for m in MEASURES:
                low, high = domain.CONSUMPTION_RULES.get(m, (-math.inf, math.inf))
                values = [min(max(line[m], low), high) for line in counted if known(line[m])]
                sums.append(pytest.approx(sum(values), abs=1e-6) if values else None)
            want[(*cell, end)] = (len(counted), *sums)
    returns = energy_returns(spark, lines)
    got = {tuple(r[:3]): tuple(r[3:]) for r in E.totals_as_known_on(returns).collect()}
    assert got == want
    # The last column is what a refresh keeps.
    kept = N.current_energy_lines(returns).where("record_date IS NOT NULL AND disco IN ('Eko DisCo', 'Kano DisCo', 'Jos DisCo')").count()
    assert sum(v[0] for k, v in got.items() if k[2] == ends[-1]) == kept


def test_totals_of_no_returns(spark):
    assert E.totals_as_known_on(energy_returns(spark, [])).count() == 0


def plain_history(lines, unit, attribute):
    """(month, value, lines, missing) of a unit's months, values carried forward."""
    months = defaultdict(list)
    for line in {line["return_id"]: line for line in lines}.values():
        if line["reporting_unit"] == unit and line["record_date"]:
            months[dt.date.fromisoformat(line["record_date"])].append(line[attribute])
    value, out = None, []
    for month, filed in sorted(months.items()):
        votes = Counter(v for v in filed if v and (attribute == "state" or v in domain.DISCO_REGION))
        value = min(votes, key=lambda v: (-votes[v], v)) if votes else value
        out.append((month, value, len(filed), filed.count(None)))
    return out


def test_unit_history_equals_a_plain_one(spark):
    lines = random_lines(2, 150)
    returns = energy_returns(spark, lines)
    months = E.unit_months(returns)
    want, carried = [], {}
    for unit in ("U1", "U2", "U3"):
        for attribute in ("disco", "state"):
            periods = []
            for month, value, n, missing in plain_history(lines, unit, attribute):
                carried[unit, attribute, month] = value
                if value is not None and (not periods or periods[-1][1] != value):
                    periods.append([month, value, 0, 0])
                if periods:
                    periods[-1][2:] = periods[-1][2] + n, periods[-1][3] + missing
            ends = [p[0] - dt.timedelta(days=1) for p in periods[1:]] + [None]
            want += [(unit, attribute, start, end, value, n, missing) for (start, value, n, missing), end in zip(periods, ends)]
    assert sorted(map(tuple, E.unit_history(months).collect()), key=str) == sorted(want, key=str)

    filled = E.fill_from_history(returns, months)
    assert filled.columns == returns.columns and filled.count() == len(lines)
    before = {line["return_id"]: line for line in lines}
    for r in filled.collect():
        line = before[r["return_id"]]
        for attribute in ("disco", "state"):
            month = dt.date.fromisoformat(line["record_date"]) if line["record_date"] else None
            assert r[attribute] == (line[attribute] or carried.get((line["reporting_unit"], attribute, month)))
