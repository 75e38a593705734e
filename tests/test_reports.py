"""Reports and checks over a few made-up fact rows and returns, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.energy_rows import energy_returns
from voltstar import schemas
from voltstar.operators.quality import check_foreign_keys
from voltstar.plans import compliance as P
from voltstar.plans import load as L
from voltstar.plans import reports as R
from voltstar.plans.transform import transform_consumption, transform_outages, transform_renewable

# Keys of the standard dimensions: days count from 2019-01-01.
JAN_2019, FEB_2019, JAN_2020, JAN_2022 = 1, 32, 366, 1097
EKO, IKEJA, KANO = 3, 6, 9
BAND_A, BAND_E = 1, 5


@pytest.fixture(scope="module")
def dims(spark):
    return L.Dimensions.standard(spark).tables


def rows(spark, ddl, lines):
    """Fact rows from dicts; what a dict leaves out is null."""
    types = schemas.column_types(ddl)
    made = [tuple(Decimal(str(line[c])) if c in line and line[c] is not None and t.typeName() == "decimal" else line.get(c) for c, t in types.items()) for line in lines]
    return spark.createDataFrame(made, schemas.struct(ddl))


def result(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def consumption(spark):
    def line(date, disco, injected, billed, revenue, collected, loss, hours, band, customers):
        return {
            "date_key": date, "disco_key": disco, "energy_injected_mwh": injected, "energy_billed_mwh": billed, "revenue_ngn_millions": revenue,
            "revenue_collected_ngn_m": collected, "loss_rate_pct": loss, "atc_c_loss_pct": loss, "hours_of_supply": hours, "band_key": band, "customer_count": customers,
        }

    return rows(spark, schemas.FACT_CONSUMPTION, [
        line(JAN_2019, EKO, 100, 50, 10, 5, 40, 20, BAND_A, 100), line(JAN_2019, EKO, 100, 70, 10, 10, 20, 17, BAND_A, 200),
        line(FEB_2019, IKEJA, 200, 120, 20, 15, None, None, BAND_A, 60), line(JAN_2020, EKO, 50, 40, 4, 3, 10, 3, BAND_E, 500),
        line(JAN_2022, EKO, 10, 10, None, None, None, None, None, None), line(JAN_2022, KANO, 0, 0, 0, 0, 50, 24, None, 0),
    ])


def test_heatmap(consumption, dims):
    got = result(R.disco_year_heatmap(consumption, dims["dim_date"], dims["dim_disco"]), ["disco_name"])
    assert got == [("Eko DisCo", 30.0, 10.0, None, None, None, None), ("Ikeja DisCo", *[None] * 6), ("Kano DisCo", None, None, None, 50.0, None, None)]


def test_loss_trend(consumption, dims):
    got = result(R.atc_loss_trend(consumption, dims["dim_date"], dims["dim_disco"]), ["region", "year"])
    first, second = 100 * (1 - 240 / 400 * 30 / 40), 100 * (1 - 40 / 50 * 3 / 4)
    assert got == [
        ("North West", 2022, 50.0, None, None), ("South West", 2019, 30.0, pytest.approx(first), None),
        ("South West", 2020, 10.0, pytest.approx(second), pytest.approx(second - first)), ("South West", 2022, None, None, None),
    ]


def test_collection_by_band(consumption, dims):
    got = result(R.collection_by_band(consumption, dims["dim_tariff_band"]), ["gross_revenue_ngn_m"])
    assert [r[1:] for r in got] == [(0.0, 0.0, None), (4.0, 3.0, 75.0), (40.0, 30.0, 75.0)] and got[0][0] is None


def test_band_compliance(consumption, dims):
    got = {r[0]: r[2:] for r in result(R.band_compliance(consumption.where(f"band_key = {BAND_A}"), dims["dim_disco"], dims["dim_tariff_band"]), ["disco_name"])}
    assert got == {"Eko DisCo": (2, 0.5, 1.5), "Ikeja DisCo": (1, None, None)}


def test_reliability_indices(spark, consumption, dims):
    outages = rows(spark, schemas.FACT_OUTAGES, [
        {"date_key": d, "disco_key": k, "saidi_minutes": m, "customers_affected": c}
        for d, k, m, c in [(JAN_2019, EKO, 600, 30), (FEB_2019, EKO, None, 15), (JAN_2022, KANO, 60, 6), (JAN_2020, IKEJA, 60, 6)]
    ])
    got = result(R.reliability_indices(spark, outages, consumption, dims), ["disco_name"])
    assert got == [
        ("Eko DisCo", 2019, 600.0, 45, 300.0, 2.0, 0.15), ("Ikeja DisCo", 2020, 60.0, 6, None, None, None), ("Kano DisCo", 2022, 60.0, 6, 0.0, None, None),
    ]


def test_renewable_reports(spark, dims):
    fact = rows(spark, schemas.FACT_RENEWABLE, [
        {"date_key": d, "type_key": t, "state": s, "generation_mwh": g, "capacity_factor_pct": f, "project_count": n}
        for d, t, s, g, f, n in [(JAN_2019, 1, "Kano", 30, 20, 1), (JAN_2019, 1, "Kano", 30, 40, 2), (JAN_2019, 1, None, 20, None, None), (FEB_2019, 3, "Kano", 20, 50, 4), (JAN_2020, 3, "Kano", 0, 50, 4)]
    ])
    mix = result(R.renewable_mix(fact, dims["dim_date"], dims["dim_renewable_type"]), ["year", "renewable_type"])
    assert mix == [(2019, "Solar_PV", 80.0, 80.0), (2019, "Wind", 20.0, 20.0), (2020, "Wind", 0.0, None)]
    summary = R.renewable_summary(spark, fact, dims).where("year = 2019 AND month_name = 'January'")
    assert result(summary, ["state"]) == [
        (2019, "January", "Solar_PV", None, None, 20.0, None, None, None, None), (2019, "January", "Solar_PV", "Kano", None, 60.0, 30.0, None, 3, None),
    ]


RETURNS = [{}, {}, {"disco": "IKEJA DISCO", "customer_class": "residential_lv"}, {"disco": None, "record_date": None}, {"record_date": "2025-01-01"}]


def test_foreign_keys_and_row_counts(spark, dims):
    raw = energy_returns(spark, RETURNS)
    checks = [("record_date", dims["dim_date"], "full_date"), ("disco", dims["dim_disco"], "disco_name"), ("customer_class", dims["dim_customer_class"], "class_name")]
    got = result(check_foreign_keys(transform_consumption(raw), "return_id", checks), ["return_id", "column_name"])
    assert got == [(3, "customer_class", "residential_lv"), (3, "disco", "IKEJA DISCO"), (5, "record_date", "2025-01-01")]

    none = {"outages": spark.createDataFrame([], schemas.struct(schemas.OUTAGE_LOG)), "renewable": spark.createDataFrame([], schemas.struct(schemas.RENEWABLE_OUTPUT))}
    clean = {"consumption": transform_consumption(raw), "outages": transform_outages(none["outages"]), "renewable": transform_renewable(none["renewable"])}
    counts = L.stage_row_counts({"consumption": raw, **none}, clean, L.Dimensions.standard(spark)).collect()
    assert {tuple(r) for r in counts} == {("consumption", "read", 5), ("consumption", "cleaned", 5), ("consumption", "keyed", 2)} | {(f, s, 0) for f in none for s in ("read", "cleaned", "keyed")}


def test_filing_gaps(spark):
    months = {"A": (1, 2, 5, 6, 12), "B": (3,)}
    lines = [{"reporting_unit": u, "record_date": f"2023-{m:02d}-01"} for u, ms in months.items() for m in ms]
    lines += [{"reporting_unit": "A", "record_date": "2023-03-01", "customer_class": "Industrial_HV"}, {"reporting_unit": "A", "record_date": "2023-04-01", "customer_class": "unknown"}]
    assert result(P.filing_gaps(energy_returns(spark, lines)), ["gap_start"]) == [
        ("A", "Residential_LV", dt.date(2023, 3, 1), dt.date(2023, 4, 1), 2), ("A", "Residential_LV", dt.date(2023, 7, 1), dt.date(2023, 11, 1), 5),
    ]


def test_late_filings(spark):
    returns = energy_returns(spark, [
        {"return_id": 1, "submitted_at": dt.datetime(2023, 6, 10, 23)}, {"return_id": 1, "submitted_at": dt.datetime(2023, 6, 30)},  # counts when it first came in
        {"return_id": 2, "submitted_at": dt.datetime(2023, 6, 11)}, {"return_id": 3}, {"return_id": 4, "disco": "Nowhere"},
    ])
    due = spark.createDataFrame([(1, "2023-06-10"), (2, "2023-06-01"), (2, "2023-06-10"), (3, None), (4, "2023-06-30"), (9, "2023-06-30")], "return_id BIGINT, due_date STRING")
    log, none = spark.createDataFrame([], schemas.struct(schemas.OUTAGE_LOG)), spark.createDataFrame([], "outage_id STRING, due_date STRING")
    got = result(P.late_filing_rate(returns, due, log, none), ["disco_name"])
    assert got == [("energy", None, dt.date(2023, 5, 1), 1, 0, 0.0, 0), ("energy", "Ikeja DisCo", dt.date(2023, 5, 1), 2, 1, 50.0, 1)]


def test_exceptional_days_and_peaks(spark, dims):
    usual = [{"date_key": d, "disco_key": EKO, "saidi_minutes": 100 + d % 3} for d in range(1, 60)]
    outages = rows(spark, schemas.FACT_OUTAGES, [*usual, {"date_key": 60, "disco_key": EKO, "saidi_minutes": 90_000}, {"date_key": 1, "disco_key": KANO, "saidi_minutes": 5}])
    days = P.major_event_days(outages, dims["dim_date"], dims["dim_disco"]).collect()
    assert [(r["disco_name"], r["event_date"], r["customer_minutes"], r["outages"]) for r in days] == [("Eko DisCo", dt.date(2019, 3, 1), 90_000.0, 1)]

    start = dt.datetime(2023, 1, 31, 22)
    spans = [(0, 4, 100), (1, 1, 50), (2, 1, 60), (3, 80, 10)]  # the second ends as the third begins
    outages = rows(spark, schemas.FACT_OUTAGES, [{"disco_key": EKO, "start_datetime": start + dt.timedelta(hours=h), "duration_hours": n, "customers_affected": c} for h, n, c in spans])
    got = result(P.peak_interruption(outages, dims["dim_disco"]), ["month"])
    assert got == [("Eko DisCo", dt.date(2023, 1, 1), 150, start + dt.timedelta(hours=1), 2), ("Eko DisCo", dt.date(2023, 2, 1), 160, start + dt.timedelta(hours=2), 2)]
