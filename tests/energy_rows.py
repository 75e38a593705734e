"""Made-up energy returns for the tests."""

import datetime as dt
import random

from voltstar import schemas

COLUMNS = schemas.column_names(schemas.ENERGY_RETURNS)
LINE = {
    "record_date": "2023-05-01", "year": 2023, "month": 5, "month_name": "May", "disco": "Ikeja DisCo", "state": "Lagos (North)",
    "customer_class": "Residential_LV", "voltage_level": "LV", "energy_injected_mwh": 100.0, "energy_billed_mwh": 60.0, "system_loss_mwh": 40.0,
    "loss_rate_pct": 40.0, "tariff_rate_ngn_kwh": 50.0, "revenue_ngn_millions": 3.0, "customer_count": 10, "collection_efficiency_pct": 80.0,
    "hours_of_supply": 12.0, "reporting_unit": "IKJ-BU-001", "submitted_at": dt.datetime(2023, 6, 3),
}


def energy_returns(spark, lines):
    """One row for each dict, filled up from ``LINE``; ids count from 1 unless given."""
    rows = [tuple({"return_id": i, **LINE, **line}[c] for c in COLUMNS) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, schemas.struct(schemas.ENERGY_RETURNS))


def random_lines(seed, n, months=30):
    """Lines with gaps, odd texts, late filings, restated amounts and re-sent copies."""
    pick, lines = random.Random(seed), []
    for i in range(1, n + 1):
        month = pick.randrange(months)
        date = dt.date(2021 + month // 12, month % 12 + 1, 1)
        line = {
            "return_id": i, "record_date": pick.choice([None, *[str(date)] * 20]), "year": date.year, "month": date.month,
            "disco": pick.choice([None, "Nowhere", "Eko DisCo", "Eko DisCo", "Kano DisCo", "Jos DisCo"]), "state": pick.choice([None, "Kano", "Benue", "Plateau"]),
            "customer_class": pick.choice([None, "Residential_LV", "Industrial_HV"]), "reporting_unit": pick.choice([None, "U1", "U1", "U2", "U3"]),
            "energy_injected_mwh": pick.choice([None, float("nan"), -5.0, 0.0, 4e5, *(pick.uniform(10, 90) for _ in range(9))]),
            "energy_billed_mwh": pick.choice([None, pick.uniform(5, 50)]), "revenue_ngn_millions": pick.choice([None, pick.uniform(1, 9)]),
            "submitted_at": dt.datetime.combine(date, dt.time(9)) + dt.timedelta(days=pick.choice([3, 29, 31, 200])),
        }
        lines.append(line)
        if pick.random() < 0.2:  # restated later, sometimes at the same moment
            lines.append(line | {"return_id": 10_000 + i, "energy_injected_mwh": pick.uniform(10, 90), "submitted_at": line["submitted_at"] + dt.timedelta(days=pick.choice([0, 5, 40, 300]))})
        if pick.random() < 0.1:
            lines.append(dict(line))
    return lines
