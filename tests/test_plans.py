"""Composed jobs: dimensions, loads, rejects, views and their plans."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from voltstar import schemas
from voltstar.plans import dimensions as D
from voltstar.plans import jobs
from voltstar.plans import load as L
from voltstar.plans import reports as R
from voltstar.plans import transform as T
from voltstar.session import fresh_dir
from voltstar.sources.feeds import read_energy_returns, read_outage_log
from voltstar.sources.warehouse import Warehouse


def new_warehouse(spark):
    wh = Warehouse(spark, fresh_dir(spark, "test-warehouse"))
    L.create_warehouse(spark, wh)
    L.load_dimensions(spark, wh)
    return wh


def test_dim_date(spark):
    d = D.dim_date(spark)
    assert d.count() == 2192
    first = d.where("date_key = 1").first()
    assert (first.full_date, first.day_of_week, first.quarter_label, first.is_weekend) == (dt.date(2019, 1, 1), "Tuesday", "Q1 2019", False)
    assert d.where(F.col("full_date") == F.lit("2020-02-29").cast("date")).count() == 1
    assert d.where("is_weekend").select("day_of_week").distinct().count() == 2


def test_dimension_merge_keeps_stored_rows(spark):
    wh = new_warehouse(spark)
    changed = D.dim_disco(spark).withColumn("region", F.lit("Elsewhere"))
    L.merge_dimension(spark, wh, "dim_disco", changed)
    stored = {r.disco_name: (r.disco_key, r.region) for r in wh.read("dim_disco").collect()}
    assert stored["Abuja DisCo"] == (1, "North Central") and len(stored) == 11
    L.load_dimensions(spark, wh)
    assert wh.row_counts(["dim_disco", "dim_date"]) == {"dim_disco": 11, "dim_date": 2192}


def test_consumption_load_keys_and_drops(spark):
    rows = [
        # Made-up returns for the test: a known DisCo with an unknown class and 0 hours,
        # an unknown DisCo, and a month outside the calendar.
        (1, "2023-05-01", 2023, 5, "May", "Ikeja DisCo", "Lagos", "Mystery_Class", "LV", 100.0, 60.0, 40.0, 40.0, 50.0, 3.0, 10, 80.0, 0.0, "U1", dt.datetime(2023, 6, 1)),
        (2, "2023-05-01", 2023, 5, "May", "Nowhere DisCo", "Lagos", "Residential_LV", "LV", 100.0, 60.0, 40.0, 40.0, 50.0, 3.0, 10, 80.0, 12.0, "U1", dt.datetime(2023, 6, 1)),
        (3, "2025-01-01", 2025, 1, "January", "Ikeja DisCo", "Lagos", "Residential_LV", "LV", 100.0, 60.0, 40.0, 40.0, 50.0, 3.0, 10, 80.0, 12.0, "U1", dt.datetime(2025, 2, 1)),
    ]
    raw = spark.createDataFrame(rows, schemas.struct(schemas.ENERGY_RETURNS))
    clean = T.transform_consumption(raw)
    dims = L.Dimensions.standard(spark)
    fact = L.consumption_fact_rows(clean, dims).collect()
    assert len(fact) == 1 and fact[0].class_key is None and fact[0].band_key is None
    rejects = {r.row_ref: (r.no_date_key, r.no_entity_key) for r in L.load_rejects(clean, T.transform_outages(spark.createDataFrame([], schemas.struct(schemas.OUTAGE_LOG))), T.transform_renewable(spark.createDataFrame([], schemas.struct(schemas.RENEWABLE_OUTPUT))), dims).collect()}
    assert rejects == {"2": (False, True), "3": (True, False)}


def test_loaded_plus_rejected_equals_input(spark, sf001):
    dims = L.Dimensions.standard(spark)
    clean = T.transform_consumption(read_energy_returns(spark, sf001))
    loaded = L.consumption_fact_rows(clean, dims).count()
    rejected = L.load_rejects(clean, T.transform_outages(read_outage_log(spark, sf001)).limit(0), T.transform_renewable(spark.createDataFrame([], schemas.struct(schemas.RENEWABLE_OUTPUT))), dims).count()
    assert loaded + rejected == clean.count() == read_energy_returns(spark, sf001).count()


def test_outage_load_with_repeated_ids_writes_nothing(spark, sf001):
    wh = new_warehouse(spark)
    clean = T.transform_outages(read_outage_log(spark, sf001))
    with pytest.raises(L.LoadRejected):
        L.load_fact_outages(wh, clean)
    assert wh.row_count("fact_outages") == 0


def test_outage_load_of_latest_reports_succeeds_and_rejects_a_second_load(spark, sf001):
    wh = new_warehouse(spark)
    latest = L.dedupe_outage_reports(read_outage_log(spark, sf001))
    ok = T.transform_outages(latest).where(F.char_length("outage_id") <= 20).where(
        F.coalesce(F.char_length("fault_location"), F.lit(0)) <= 120
    )
    L.load_fact_outages(wh, ok)
    n = wh.row_count("fact_outages")
    keys = wh.read("fact_outages").agg(F.min("outage_key"), F.max("outage_key"), F.countDistinct("outage_key")).first()
    assert tuple(keys) == (1, n, n)
    with pytest.raises(L.LoadRejected):
        L.load_fact_outages(wh, ok)
    assert wh.row_count("fact_outages") == n


def test_view_totals_equal_fact_totals(spark, sf001):
    fact = jobs._consumption_fact(spark, sf001)
    view = R.disco_performance_monthly(spark, fact, L.Dimensions.standard(spark).tables)
    a = fact.agg(F.sum("energy_injected_mwh").cast("double"), F.sum("customer_count")).first()
    b = view.agg(F.sum("total_energy_injected_mwh"), F.sum("total_customers")).first()
    assert a[0] == pytest.approx(b[0]) and a[1] == b[1]


def test_unweighted_average_loss(spark):
    dims = L.Dimensions.standard(spark).tables
    fact = spark.createDataFrame(
        [(1, 1, 1.0, 10.0), (1, 1, 1000.0, 50.0)], "date_key INT, disco_key INT, energy_injected_mwh DOUBLE, loss_rate_pct DOUBLE"
    ).select(
        "date_key", "disco_key",
        *[F.col(c).cast("decimal(12,2)").alias(c) for c in ("energy_injected_mwh",)],
        F.col("loss_rate_pct").cast("decimal(6,2)").alias("loss_rate_pct"),
        *[F.lit(None).cast("decimal(12,2)").alias(c) for c in ("energy_billed_mwh", "revenue_ngn_millions", "revenue_collected_ngn_m", "collection_efficiency_pct", "hours_of_supply")],
        F.lit(None).cast("int").alias("customer_count"),
    )
    row = R.disco_performance_monthly(spark, fact, dims).first()
    assert row.avg_loss_rate_pct == 30.0 and row.total_customers is None


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_energy_returns(spark, sf001)
    a = T.transform_consumption(raw)
    b = T.transform_consumption(raw.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_plan_broadcasts_dimensions_and_runs_no_python(spark, sf001):
    plan = _plan(jobs.vw_disco_performance_monthly(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.revenue_collected(spark, sf001))
    assert "ReadSchema: struct<return_id:bigint,revenue_ngn_millions:double,collection_efficiency_pct:double>" in plan


def _return_line(return_id, unit, disco, injected, submitted, cls="Residential_LV", date="2023-01-01"):
    return (return_id, date, 2023, 1, "January", disco, "Lagos", cls, "LV", injected, injected / 2, None, None, None,
            injected / 10, 5, None, None, unit, submitted)


def test_restatement_impact_picks_first_and_last_filing(spark):
    t1, t2 = dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    rows = [
        # Made-up filings for the test.
        _return_line(1, "U1", "Ikeja DisCo", 100.0, t1),
        _return_line(1, "U1", "Ikeja DisCo", 100.0, t1),  # re-sent copy
        _return_line(2, "U1", "Ikeja DisCo", 120.0, t2),  # restatement
        _return_line(3, "U2", "Ikeja DisCo", 50.0, t1, cls="Commercial_LV"),
        _return_line(5, "U3", "Ikeja DisCo", 9.0, t1),  # same time: greater id is current
        _return_line(4, "U3", "Ikeja DisCo", 7.0, t1),
        _return_line(6, "U4", "Eko DisCo", 30.0, t1),  # lines that differ in more than the amounts both count
        _return_line(7, "U4", "Ikeja DisCo", 35.0, t2),
        _return_line(8, None, "Ikeja DisCo", 1000.0, t2),
        _return_line(9, "U4", "Ikeja DisCo", 5000.0, t2, date=None),  # no month: left out
    ]
    raw = spark.createDataFrame(rows, schemas.struct(schemas.ENERGY_RETURNS))
    got = {r.disco: r for r in R.restatement_impact(raw).collect()}
    assert set(got) == {"Ikeja DisCo", "Eko DisCo"}
    ikeja, eko = got["Ikeja DisCo"], got["Eko DisCo"]
    assert ikeja.restated_lines == 2 and eko.restated_lines == 0
    assert ikeja.original_energy_injected_mwh == 100.0 + 50.0 + 7.0 + 35.0 + 1000.0
    assert ikeja.current_energy_injected_mwh == 120.0 + 50.0 + 9.0 + 35.0 + 1000.0
    assert ikeja.change_energy_injected_mwh == ikeja.current_energy_injected_mwh - ikeja.original_energy_injected_mwh
    assert eko.original_energy_injected_mwh == eko.current_energy_injected_mwh == 30.0 and eko.change_energy_injected_mwh == 0.0


def test_cause_mix_adds_up_to_reliability_totals(spark, sf001):
    dims = L.Dimensions.standard(spark)
    rows = L.refresh_outage_rows(read_outage_log(spark, sf001), dims)
    fact = rows.where(F.col("broken_rule").isNull()).drop("broken_rule")
    mix = R.outage_cause_mix(fact, dims.tables["dim_date"], dims.tables["dim_disco"])
    per_year = mix.groupBy("disco_name", "year").agg(
        F.sum("outages").alias("n"), F.sum("total_customer_minutes").alias("m"), F.sum("share_customer_minutes_pct").alias("s")
    )
    assert per_year.where(F.abs(F.col("s") - 100) > 1e-6).count() == 0
    assert per_year.agg(F.sum("n")).first()[0] == fact.count()
    expected = fact.agg(F.sum("saidi_minutes").cast("double")).first()[0]
    assert abs(per_year.agg(F.sum("m")).first()[0] - expected) < 1e-6
