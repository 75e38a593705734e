"""Recovery of made-up returns that a refresh dropped for an unknown DisCo."""

import datetime as dt

from tests.energy_rows import energy_returns
from tests.test_plans import new_warehouse
from voltstar.plans import refresh as N
from voltstar.plans.recovery import recover_dropped_returns

LINES = [
    {}, {"customer_class": "Industrial_HV"},
    {"disco": "IKEJA DISCO ", "energy_injected_mwh": None, "state": "Ogun"},  # filled with the median of all lines
    {"disco": None, "state": "Edo"},  # the unit filed for Ikeja in the same month
    {"disco": None, "reporting_unit": "NEW-BU-001"},
    {"disco": "Nowhere Power"},
    {"disco": "Eko Disco", "state": "x" * 41},  # too long for the fact
    {"disco": "Eko Disco", "record_date": "2018-05-01"},  # outside the calendar
    {"disco": "Kano Disco", "submitted_at": dt.datetime(2023, 6, 1)},
    {"disco": "Kano Disco", "energy_injected_mwh": 70.0, "submitted_at": dt.datetime(2023, 7, 1)},  # replaces the line before
]


def fact(wh):
    return {r["consumption_key"]: tuple(r) for r in wh.read("fact_consumption").collect()}


def test_dropped_returns_are_loaded_once(spark):
    wh, returns = new_warehouse(spark), energy_returns(spark, LINES)
    N.refresh_energy_warehouse(wh, returns)
    before = fact(wh)
    assert len(before) == 2
    want = [
        (3, "IKEJA DISCO ", "Ikeja DisCo", "loaded"), (4, None, "Ikeja DisCo", "loaded"), (5, None, None, "unresolved"),
        (6, "Nowhere Power", None, "unresolved"), (7, "Eko Disco", "Eko DisCo", "quarantined"), (10, "Kano Disco", "Kano DisCo", "loaded"),
    ]
    assert sorted(map(tuple, recover_dropped_returns(wh, returns).collect())) == want
    after = fact(wh)
    assert {k: after[k] for k in before} == before and sorted(after) == [1, 2, 3, 4, 5]
    rows = {(r["disco_key"], r["state"]): float(r["energy_injected_mwh"]) for r in wh.read("fact_consumption").where("consumption_key > 2").collect()}
    assert rows == {(6, "Ogun"): 100.0, (6, "Edo"): 100.0, (9, "Lagos (North)"): 70.0}
    broken = spark.read.parquet(wh.path("consumption_quarantine")).select("return_id", "broken_column")

    assert sorted(map(tuple, recover_dropped_returns(wh, returns).collect())) == want
    assert fact(wh) == after and [tuple(r) for r in broken.collect()] == [(7, "state")]

    # A refresh starts anew, and the same lines can be recovered again.
    N.refresh_energy_warehouse(wh, returns)
    recover_dropped_returns(wh, returns).collect()
    assert sorted(fact(wh)) == [1, 2, 3, 4, 5]


def test_a_stopped_recovery_is_finished_by_the_next(spark, monkeypatch):
    wh, returns = new_warehouse(spark), energy_returns(spark, LINES)
    N.refresh_energy_warehouse(wh, returns)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(wh, "append", stop)
        try:
            recover_dropped_returns(wh, returns)
        except KeyboardInterrupt:
            pass
    assert len(fact(wh)) == 2
    recover_dropped_returns(wh, returns).collect()
    assert sorted(fact(wh)) == [1, 2, 3, 4, 5]
