"""Column functions on small hand-built rows, edge values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltstar.functions import measures as M
from voltstar.functions.rounding import rnd, to_decimal, to_whole
from voltstar.functions.temporal import parse_date, parse_timestamp


def one_col(spark, values, ddl="x DOUBLE"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_rnd_is_half_even_on_the_scaled_double(spark):
    df = one_col(spark, [0.125, 0.545, 1.015, 2.675, None, float("nan")])
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got[:5] == [0.12, 0.55, 1.01, 2.68, None]


def test_revenue_collected_and_energy_per_customer(spark):
    df = spark.createDataFrame([(0.25, 50.0, 100.0, 3), (1.0, None, 100.0, 0), (None, 10.0, None, None)],
                               "rev DOUBLE, eff DOUBLE, billed DOUBLE, n BIGINT")
    got = df.select(M.revenue_collected("rev", "eff"), M.energy_per_customer("billed", "n")).collect()
    assert [tuple(r) for r in got] == [(0.12, 33333.33), (None, None), (None, None)]


def test_band_bins_are_closed_on_the_right(spark):
    hours = [0.0, 0.1, 4.0, 4.1, 8.0, 12.0, 16.0, 16.1, 24.0, 24.1, -1.0, None, float("nan")]
    got = [r[0] for r in one_col(spark, hours).select(M.band_from_hours("x")).collect()]
    assert got == [None, "Band E", "Band E", "Band D", "Band D", "Band C", "Band B", "Band A", "Band A",
                   None, None, None, None]


def test_unknown_codes(spark):
    df = spark.createDataFrame([("Ikeja DisCo",), ("Ikeja Disco",), ("IKEJA DISCO",), ("Ikeja DisCo ",), (None,)], "c STRING")
    regions = [r[0] for r in df.select(M.disco_region("c")).collect()]
    assert regions == ["South West", None, None, None, None]
    causes = spark.createDataFrame([("Vandalism",), ("vandalism",), (" Vandalism",), (None,)], "c STRING")
    assert [r[0] for r in causes.select(M.cause_group("c")).collect()] == ["Non-Technical", "Other", "Other", "Other"]
    tech = spark.createDataFrame([("Wind",), ("wind",), ("Solar_PV ",), (None,)], "c STRING")
    assert [r[0] for r in tech.select(M.lcoe_estimate("c")).collect()] == [65.0, None, None, None]


def test_outage_parts_duration_and_impact(spark):
    df = spark.createDataFrame([("2024-02-29 23:30:00", "2024-03-01 02:00:00", 3.0, 100)],
                               "s STRING, e STRING, d DOUBLE, n BIGINT")
    df = df.select(parse_timestamp("s").alias("s"), parse_timestamp("e").alias("e"), "d", "n")
    parts = M.outage_time_parts("s")
    row = df.select(*[v.alias(k) for k, v in parts.items()], M.duration_hours_between("s", "e").alias("calc"),
                    M.customer_minutes("d", "n").alias("saidi")).first()
    assert (row.year, row.month, row.hour_of_day, row.day_of_week) == (2024, 2, 23, "Thursday")
    assert row.calc == 2.5
    assert row.saidi == 18000.0


def test_negative_and_missing_durations(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00", "2024-01-01 09:00:00"), ("2024-01-01 10:00:00", None)], "s STRING, e STRING")
    got = [r[0] for r in df.select(M.duration_hours_between(parse_timestamp("s"), parse_timestamp("e"))).collect()]
    assert got == [-1.0, None]


def test_malformed_timestamp_fails_the_job(spark):
    df = spark.createDataFrame([("2024-02-30 10:00:00",)], "s STRING")
    with pytest.raises(Exception):
        df.select(parse_timestamp("s")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("2024-13-01",)], "s STRING").select(parse_date("s")).collect()


def test_timestamps_have_no_daylight_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s STRING").select(parse_timestamp("s").alias("s"))
        row = df.select(F.hour("s"), M.outage_time_parts("s")["day_of_week"]).first()
        assert tuple(row) == (2, "Sunday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_grid_share_severity_and_end_time(spark):
    assert one_col(spark, [32000.0]).select(M.grid_share("x")).first()[0] == 1.0
    sev = [r[0] for r in one_col(spark, [8.0, 8.1, 24.0, 24.1, None]).select(M.severity_of("x")).collect()]
    assert sev == ["Medium", "High", "High", "Critical", None]
    df = spark.createDataFrame([("2024-12-31 23:00:00", 80.0), ("2024-01-01 00:00:00", 2.7)], "s STRING, d DOUBLE")
    df = df.select(parse_timestamp("s").alias("s"), M.capped_duration("d").alias("d"))
    got = [tuple(r) for r in df.select("d", M.end_from_duration("s", "d")).collect()]
    assert got == [(72.0, dt.datetime(2025, 1, 3, 23, 0)), (2.7, dt.datetime(2024, 1, 1, 2, 42))]


def test_energy_balance_and_yield(spark):
    df = spark.createDataFrame([(1000.0, 40.0, 10.0, 20.0, 2021)], "inj DOUBLE, loss DOUBLE, cap DOUBLE, f DOUBLE, y BIGINT")
    billed, lost = M.energy_balance("inj", "loss")
    cap, gen = M.renewable_yield("cap", "f", "y")
    row = df.select(billed, lost, cap, gen, M.co2_avoided(F.lit(100.0))).first()
    assert tuple(row) == (600.0, 400.0, 11.6, 1693.6, 43.0)


def test_decimal_and_whole_number_typing(spark):
    df = spark.createDataFrame([(2.345, 2.5), (-2.5, 0.5)], "a DOUBLE, b DOUBLE")
    got = [tuple(r) for r in df.select(to_decimal("a", 6, 2).cast("string"), to_whole("b")).collect()]
    assert got == [("2.35", 3), ("-2.50", 1)]
