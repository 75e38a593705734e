"""Outage reports through time, against plain loops over made-up outages."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from voltstar.plans import dimensions as D
from voltstar.plans import outage_history as H

SHAPE = (
    "disco_key INT, affected_state STRING, start_datetime TIMESTAMP_NTZ, duration_hours DECIMAL(8,2), "
    "saidi_minutes DECIMAL(12,0), cause_grouped STRING, fault_location STRING, resolved BOOLEAN"
)
HOUR = dt.timedelta(hours=1)


def made_up_outages(seed, n=400, days=90):
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        start = dt.datetime(2023, 12, 1) + dt.timedelta(seconds=pick.randrange(days * 24) * 3600 + pick.choice([0, 0, 7]))
        hours = pick.choice([None, Decimal(0), Decimal("0.5"), Decimal(1), Decimal(3), Decimal("17.25"), Decimal(72), Decimal(100), Decimal(-1)])
        rows.append((
            pick.choice([1, 2]), pick.choice([None, "Kano", "Edo", "Ogun", "ogun"]), start, hours, pick.choice([None, Decimal(60), Decimal(5)]),
            pick.choice(["Technical", "Technical", "System"]), pick.choice([None, "Feeder 1", "Feeder 2"]), pick.choice([None, True, True, False]),
        ))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_episodes_equal_a_plain_merge(spark, seed):
    rows = made_up_outages(seed)
    want = []
    for state in {r[1] for r in rows} - {None}:
        running = None
        for start, hours, minutes in sorted(((r[2], r[3], r[4]) for r in rows if r[1] == state and r[3] is not None and r[3] > 0), key=lambda r: r[0]):
            end = start + min(float(hours), 72) * HOUR
            if running is None or start > running[1] + 3 * HOUR:
                running = [start, end, 0, dt.timedelta(0), None]
                want.append((state, running))
                covered = start
            running[3] += max(end - max(start, covered), dt.timedelta(0))
            covered = max(covered, end)
            running[1], running[2] = max(running[1], end), running[2] + 1
            if minutes is not None:
                running[4] = (running[4] or 0.0) + float(minutes)
    got = sorted(map(tuple, H.outage_episodes(spark.createDataFrame(rows, SHAPE)).collect()))
    assert got == sorted((state, a, b, n, pytest.approx(span / HOUR), m) for state, (a, b, n, span, m) in want)
    assert any((r[2] - r[1]).days > 3 for r in got)


def test_an_episode_takes_an_outage_exactly_three_hours_later(spark):
    start = dt.datetime(2024, 2, 28, 23)
    rows = [(1, "Edo", start + after * HOUR, Decimal(hours), None, "System", None, True) for after, hours in ((0, "2"), (5, "1"), (9.001, "1"))]
    got = H.outage_episodes(spark.createDataFrame(rows, SHAPE)).orderBy("episode_start").collect()
    assert [(r["outages"], r["interrupted_hours"], r["customer_minutes"]) for r in got] == [(2, 3.0, None), (1, 1.0, None)]
    assert got[0]["episode_end"] == dt.datetime(2024, 2, 29, 5)


def test_restoration_curve_of_a_worked_example(spark):
    # Six made-up outages: restored after 1, 2, 2 and 5 hours, followed for 2 and 3 hours.
    known = [(1, True), (2, True), (2, True), (2, None), (3, False), (5, True)]
    rows = [(1, "Edo", dt.datetime(2024, 1, 1), Decimal(h), None, "System", None, r) for h, r in known]
    rows += [(1, "Edo", dt.datetime(2024, 1, 1), h, None, "Other", None, True) for h in (None, Decimal(-1), Decimal(0), Decimal(4))]
    got = H.restoration_curve(spark.createDataFrame(rows, SHAPE)).orderBy("cause_grouped", "hours").collect()
    curve = [Fraction(1, 2), Fraction(0), Fraction(5, 6), Fraction(5, 6) * Fraction(3, 5), Fraction(0)]
    assert [(r["cause_grouped"], int(r["hours"]), r["at_risk"], r["restored"]) for r in got] == [
        ("Other", 0, 2, 1), ("Other", 4, 1, 1), ("System", 1, 6, 1), ("System", 2, 5, 2), ("System", 5, 1, 1)
    ]
    assert [r["share_open"] for r in got] == pytest.approx([float(c) for c in curve])


@pytest.mark.parametrize("seed", [3, 4])
def test_failed_repairs_equal_a_plain_search(spark, seed):
    rows = made_up_outages(seed, n=250, days=900)
    faults = [(i, r) for i, r in enumerate(rows) if r[5] == "Technical" and r[6] and r[3] is not None and r[3] >= 0]
    want = defaultdict(lambda: [0, 0, 0.0])
    for i, r in faults:
        if r[7]:
            end = r[2] + float(r[3]) * HOUR
            waits = [o[2] - end for j, o in faults if j != i and o[0] == r[0] and o[6] == r[6] and dt.timedelta(0) <= o[2] - end <= 720 * HOUR]
            cell = want[f"{'Abuja' if r[0] == 1 else 'Benin'} DisCo", r[2].year]
            cell[0] += 1
            if waits:
                cell[1], cell[2] = cell[1] + 1, cell[2] + min(waits) / dt.timedelta(days=1)
    got = H.failed_repairs(spark.createDataFrame(rows, SHAPE), D.dim_disco(spark)).collect()
    assert sorted(map(tuple, got)) == sorted((*k, n, f, pytest.approx(100 * f / n), pytest.approx(w / f) if f else None) for k, (n, f, w) in want.items())


def test_a_repair_that_took_no_time_is_not_its_own_repeat(spark):
    start = dt.datetime(2023, 12, 31)
    rows = [(1, None, start, Decimal(0), None, "Technical", place, True) for place in ("Feeder 1", "Feeder 2", "Feeder 2")]
    assert [tuple(r) for r in H.failed_repairs(spark.createDataFrame(rows, SHAPE), D.dim_disco(spark)).collect()] == [("Abuja DisCo", 2023, 3, 2, pytest.approx(200 / 3), 0.0)]


def test_reports_of_no_outages(spark):
    none = spark.createDataFrame([], SHAPE)
    assert H.outage_episodes(none).count() == H.restoration_curve(none).count() == H.failed_repairs(none, D.dim_disco(spark)).count() == 0
