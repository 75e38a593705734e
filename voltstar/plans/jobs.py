"""Runnable jobs over a folder of raw feed tables.

Each function takes a Spark session and the folder holding the Parquet tables
``energy_returns``, ``outage_log`` and ``renewable_output`` and returns the
job's result as a DataFrame.  Jobs that write (CSV outputs, the warehouse)
write under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.functions import measures as M
from voltstar.functions.rounding import missing_if_nan
from voltstar.functions.temporal import parse_date, parse_timestamp
from voltstar.operators.impute import approx_medians, numeric_columns
from voltstar.operators.impute import impute_median as fill_by_median
from voltstar.operators.keys import assign_surrogate_keys
from voltstar.operators.names import resolve_names as find_names
from voltstar.operators.quality import (
    anomaly_counts as count_anomalies,
    check_foreign_keys as find_unmatched,
    check_row_constraints as find_rule_breaks,
    check_unique as find_repeated,
    clip_ranges as clamp,
    conform_types as conform,
    drop_unkeyed as keep_keyed,
    length_violation,
    select_fact_columns as keep_listed,
)
from voltstar.plans import compliance as P
from voltstar.plans import dimensions as D
from voltstar.plans import energy_analysis as A
from voltstar.plans import energy_history as E
from voltstar.plans import load as L
from voltstar.plans import outage_history as O
from voltstar.plans import refresh as N
from voltstar.plans import reports as R
from voltstar.plans import transform as T
from voltstar.plans.outlook import renewable_outlook as forecast_renewables
from voltstar.plans.recovery import recover_dropped_returns as load_dropped_returns
from voltstar.session import fresh_dir, stored
from voltstar.sources.feeds import read_energy_returns, read_outage_log, read_renewable_output, read_table
from voltstar.sources.warehouse import Warehouse

# --- helpers --------------------------------------------------------------


def _energy(spark, data_dir):
    return read_energy_returns(spark, data_dir)


def _outages(spark, data_dir):
    return read_outage_log(spark, data_dir)


def _renewable(spark, data_dir):
    return read_renewable_output(spark, data_dir)


def _clean(spark, data_dir) -> dict[str, DataFrame]:
    return {
        "consumption": T.transform_consumption(_energy(spark, data_dir)),
        "outages": T.transform_outages(_outages(spark, data_dir)),
        "renewable": T.transform_renewable(_renewable(spark, data_dir)),
    }


def _dims(spark) -> L.Dimensions:
    return L.Dimensions.standard(spark)


def _consumption_fact(spark, data_dir, dims=None, impute=None) -> DataFrame:
    dims = dims or _dims(spark)
    return L.consumption_fact_rows(T.transform_consumption(_energy(spark, data_dir), impute=impute), dims)


def _outage_fact(spark, data_dir, dims=None) -> DataFrame:
    dims = dims or _dims(spark)
    rows = L.refresh_outage_rows(_outages(spark, data_dir), dims)
    return rows.where(F.col("broken_rule").isNull()).drop("broken_rule")


def _renewable_fact(spark, data_dir, dims=None) -> DataFrame:
    dims = dims or _dims(spark)
    return L.renewable_fact_rows(T.transform_renewable(_renewable(spark, data_dir)), dims)


def _as_filed(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: missing_if_nan(F.col(c)) for c in cols})


# --- energy-return measures -----------------------------------------------


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter of each return's date and its label from the filed year."""
    df = _energy(spark, data_dir).withColumn("_d", parse_date("record_date"))
    return df.select(
        "return_id",
        M.quarter_of("_d").alias("quarter"),
        M.quarter_label(M.quarter_of("_d"), "year").alias("quarter_label"),
    )


def atc_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ATC&C loss of each return: its clipped loss rate."""
    clipped = clamp(_energy(spark, data_dir), domain.CONSUMPTION_RULES)
    return clipped.select("return_id", "loss_rate_pct", F.col("loss_rate_pct").alias("atc_c_loss_pct"))


def revenue_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue collected per return, from values as filed."""
    df = _as_filed(_energy(spark, data_dir), "revenue_ngn_millions", "collection_efficiency_pct")
    return df.select("return_id", M.revenue_collected("revenue_ngn_millions", "collection_efficiency_pct").alias("revenue_collected_ngn_m"))


def energy_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed kWh per customer of each return, from values as filed."""
    df = _as_filed(_energy(spark, data_dir), "energy_billed_mwh")
    return df.select("return_id", M.energy_per_customer("energy_billed_mwh", "customer_count").alias("energy_per_customer_kwh"))


def tariff_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each return from its hours of supply, right-closed bins."""
    df = _energy(spark, data_dir)
    return df.select("return_id", "hours_of_supply", M.band_from_hours("hours_of_supply").alias("tariff_band"))


def disco_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each return's DisCo, on exact text."""
    return _energy(spark, data_dir).select("return_id", "disco", M.disco_region("disco").alias("region"))


def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed energy and system loss recomputed from injected energy and loss rate."""
    df = _as_filed(_energy(spark, data_dir), "energy_injected_mwh", "loss_rate_pct")
    billed, loss = M.energy_balance("energy_injected_mwh", "loss_rate_pct")
    return df.select("return_id", billed.alias("energy_billed_calc"), loss.alias("system_loss_calc"))


def billed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue recomputed from billed energy and tariff."""
    df = _as_filed(_energy(spark, data_dir), "energy_billed_mwh", "tariff_rate_ngn_kwh")
    return df.select("return_id", M.billed_revenue("energy_billed_mwh", "tariff_rate_ngn_kwh").alias("revenue_calc"))


def voltage_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voltage level implied by each return's class, beside the filed one."""
    df = _energy(spark, data_dir)
    return df.select("return_id", "customer_class", "voltage_level", M.voltage_of_class("customer_class").alias("voltage_calc"))


def clip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six ruled measures of each return, clamped to their valid ranges."""
    clipped = clamp(_energy(spark, data_dir), domain.CONSUMPTION_RULES)
    return clipped.select("return_id", *domain.CONSUMPTION_RULES)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range cells per ruled column of the returns, and in total."""
    return count_anomalies(_energy(spark, data_dir), domain.CONSUMPTION_RULES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy returns with every numeric gap filled by its column's exact median."""
    return fill_by_median(_energy(spark, data_dir), skip=("return_id",))


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-median fill value of each numeric column of the returns, from a quantile sketch."""
    df = _energy(spark, data_dir)
    cols = numeric_columns(df)
    fills = approx_medians(df, cols)
    rows = [(c, float(v)) for c, v in fills.items() if v is not None]
    return spark.createDataFrame(rows, "column_name STRING, fill_value DOUBLE")


def select_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed columns the returns have, in list order; absent names ignored."""
    return keep_listed(_energy(spark, data_dir), ["return_id", "disco", "energy_injected_mwh", "band_key", "state"])


# --- outage measures ------------------------------------------------------


def _timed_outages(spark, data_dir):
    return _outages(spark, data_dir).withColumns(
        {"start_datetime": parse_timestamp("start_datetime"), "end_datetime": parse_timestamp("end_datetime")}
    )


def parse_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed start and end timestamps of each report, and the start's date."""
    df = _timed_outages(spark, data_dir)
    return df.select("outage_id", "start_datetime", "end_datetime", F.to_date("start_datetime").alias("start_date"))


def outage_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, hour and weekday of each outage's start."""
    df = _timed_outages(spark, data_dir)
    parts = M.outage_time_parts("start_datetime")
    return df.select("outage_id", *[v.alias(k) for k, v in parts.items()])


def outage_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outage's duration recomputed from its start and end times."""
    df = _timed_outages(spark, data_dir)
    return df.select("outage_id", "duration_hours", M.duration_hours_between("start_datetime", "end_datetime").alias("duration_hours_calc"))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-minutes and event count of each outage, from its reported duration."""
    df = _outages(spark, data_dir)
    return df.select(
        "outage_id",
        M.customer_minutes(missing_if_nan("duration_hours"), "customers_affected").alias("saidi_minutes"),
        F.lit(1).cast("int").alias("saifi_events"),
    )


def cause_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause group of each outage, on exact cause text."""
    return _outages(spark, data_dir).select("outage_id", "cause_category", M.cause_group("cause_category").alias("cause_grouped"))


def outage_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration capped at 72 hours and the end time derived from the start."""
    df = _timed_outages(spark, data_dir).withColumn("_d", M.capped_duration(missing_if_nan("duration_hours")))
    return df.select("outage_id", F.col("_d").alias("duration_capped"), M.end_from_duration("start_datetime", "_d").alias("end_calc"))


def outage_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity class of each outage from its reported duration."""
    df = _outages(spark, data_dir)
    return df.select("outage_id", "duration_hours", "severity", M.severity_of("duration_hours").alias("severity_calc"))


def dedupe_outage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest report of each incident."""
    return L.dedupe_outage_reports(_outages(spark, data_dir))


# --- renewable measures ---------------------------------------------------


def grid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each renewable return's share of average monthly grid supply."""
    df = _as_filed(_renewable(spark, data_dir), "generation_mwh")
    return df.select("entry_id", M.grid_share("generation_mwh").alias("grid_share_pct"))


def lcoe_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levelised cost estimate of each renewable return's technology."""
    df = _renewable(spark, data_dir)
    return df.select("entry_id", "renewable_type", M.lcoe_estimate("renewable_type").alias("lcoe_estimate_usd_mwh"))


def renewable_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grown capacity and monthly generation of each renewable return."""
    df = _as_filed(_renewable(spark, data_dir), "installed_capacity_mw", "capacity_factor_pct")
    cap, gen = M.renewable_yield("installed_capacity_mw", "capacity_factor_pct", "year")
    return df.select("entry_id", cap.alias("capacity_calc"), gen.alias("generation_calc"))


def co2_avoided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions avoided by each renewable return at the grid factor."""
    df = _as_filed(_renewable(spark, data_dir), "generation_mwh")
    return df.select("entry_id", M.co2_avoided("generation_mwh").alias("co2_calc"))


# --- transforms -----------------------------------------------------------


def transform_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and enriched energy returns."""
    return T.transform_consumption(_energy(spark, data_dir))


def transform_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched outage reports."""
    return T.transform_outages(_outages(spark, data_dir))


def transform_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched renewable output returns."""
    return T.transform_renewable(_renewable(spark, data_dir))


# --- keys, typing and checks (in memory) ----------------------------------


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys of each cleaned return; a miss gives null, no row dropped."""
    clean = T.transform_consumption(_energy(spark, data_dir), impute=["hours_of_supply"])
    keyed = L.consumption_keys(clean, _dims(spark))
    return keyed.select("return_id", "date_key", "disco_key", "class_key", "band_key")


def drop_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed returns that have both a date and a DisCo key."""
    clean = T.transform_consumption(_energy(spark, data_dir), impute=["hours_of_supply"])
    keyed = L.consumption_keys(clean, _dims(spark))
    return keep_keyed(keyed, L.REQUIRED_KEYS["consumption"]).select("return_id", "date_key", "disco_key", "class_key", "band_key")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned consumption measures with their warehouse types."""
    clean = T.transform_consumption(_energy(spark, data_dir))
    types = L._fact_types(L.schemas.FACT_CONSUMPTION, [])
    measures = ["return_id"] + L.CONSUMPTION_FACT_COLUMNS[4:]
    target = {c: (types[c] if c in types else clean.schema[c].dataType) for c in measures}
    return conform(clean, target)


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and length violations of enriched outage rows."""
    clean = T.transform_outages(_outages(spark, data_dir))
    return find_rule_breaks(clean, "outage_id", domain.OUTAGE_NOT_NULL, domain.OUTAGE_LENGTH_LIMITS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage ids occurring in more than one report of the log."""
    return find_repeated(_outages(spark, data_dir), "outage_id")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned return values with no dimension row."""
    clean = T.transform_consumption(_energy(spark, data_dir), impute=["hours_of_supply"])
    dims = _dims(spark).tables
    checks = [
        ("record_date", dims["dim_date"], "full_date"),
        ("disco", dims["dim_disco"], "disco_name"),
        ("customer_class", dims["dim_customer_class"], "class_name"),
        ("tariff_band", dims["dim_tariff_band"], "band_name"),
    ]
    return find_unmatched(clean, "return_id", checks)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed read, cleaned and keyed for loading."""
    raw = {"consumption": _energy(spark, data_dir), "outages": _outages(spark, data_dir), "renewable": _renewable(spark, data_dir)}
    clean = {
        "consumption": T.transform_consumption(raw["consumption"], impute=[]),
        "outages": T.transform_outages(raw["outages"]),
        "renewable": T.transform_renewable(raw["renewable"]),
    }
    return L.stage_row_counts(raw, clean, _dims(spark))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows the fact loads drop for a missing date or entity key, stored as a table."""
    consumption = T.transform_consumption(_energy(spark, data_dir), impute=[])  # neither key depends on a filled value
    outages, renewable = T.transform_outages(_outages(spark, data_dir)), T.transform_renewable(_renewable(spark, data_dir))
    path = f"{fresh_dir(spark, 'warehouse')}/load_rejects"
    L.load_rejects(consumption, outages, renewable, _dims(spark)).write.parquet(path)
    return spark.read.parquet(path)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys 1..N for the latest report of each incident, repeatable for the same input."""
    latest = L.dedupe_outage_reports(_outages(spark, data_dir))
    keyed = assign_surrogate_keys(latest, "outage_key", 0, order_by=["outage_id"], global_order=True)
    return keyed.select("outage_id", "outage_key")


# --- views and reports over in-memory facts -------------------------------


def vw_disco_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly DisCo performance over the consumption fact."""
    return R.disco_performance_monthly(spark, _consumption_fact(spark, data_dir), _dims(spark).tables)


def disco_performance_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw returns to the monthly DisCo performance view, end to end."""
    view = vw_disco_performance_monthly(spark, data_dir)
    return view.withColumn("year", F.col("year").cast("int"))


def vw_outage_saidi_saifi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly outage index per DisCo over the latest report of each incident."""
    return R.outage_saidi_saifi(spark, _outage_fact(spark, data_dir), _dims(spark).tables)


def vw_renewable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable summary per technology, state and month."""
    return R.renewable_summary(spark, _renewable_fact(spark, data_dir), _dims(spark).tables)


def disco_year_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """DisCo by year matrix of mean loss rate."""
    dims = _dims(spark).tables
    return R.disco_year_heatmap(_consumption_fact(spark, data_dir, impute=["loss_rate_pct"]), dims["dim_date"], dims["dim_disco"])


def atc_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year: stored and combined ATC&C loss, and its change."""
    dims = _dims(spark).tables
    used = ["loss_rate_pct", "energy_injected_mwh", "energy_billed_mwh", "revenue_ngn_millions", "collection_efficiency_pct"]
    return R.atc_loss_trend(_consumption_fact(spark, data_dir, impute=used), dims["dim_date"], dims["dim_disco"])


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAIDI and SAIFI per DisCo and year."""
    dims = _dims(spark)
    return R.reliability_indices(spark, _outage_fact(spark, data_dir, dims), _consumption_fact(spark, data_dir, dims, impute=["customer_count"]), dims.tables)


def renewable_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each technology's share of its year's renewable generation."""
    dims = _dims(spark).tables
    return R.renewable_mix(_renewable_fact(spark, data_dir), dims["dim_date"], dims["dim_renewable_type"])


def collection_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection rate per tariff band."""
    dims = _dims(spark).tables
    used = ["hours_of_supply", "revenue_ngn_millions", "collection_efficiency_pct"]
    return R.collection_by_band(_consumption_fact(spark, data_dir, impute=used), dims["dim_tariff_band"])


def band_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply-hours compliance per DisCo and band."""
    dims = _dims(spark).tables
    return R.band_compliance(_consumption_fact(spark, data_dir, impute=["hours_of_supply"]), dims["dim_disco"], dims["dim_tariff_band"])


# --- jobs that write ------------------------------------------------------


def run_transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three feeds and write each as headed CSV; rows read and written per feed."""
    out = fresh_dir(spark, "transform-stage")
    return T.run_transform_stage(spark, _raw(spark, data_dir), out)


def _raw(spark, data_dir) -> dict[str, DataFrame]:
    return {"consumption": _energy(spark, data_dir), "outages": _outages(spark, data_dir), "renewable": _renewable(spark, data_dir)}


def _cleaned_outputs(spark, data_dir) -> dict[str, DataFrame]:
    out = fresh_dir(spark, "transform-stage")
    T.run_transform_stage(spark, _raw(spark, data_dir), out).collect()
    return T.read_cleaned(spark, out)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create whatever a loaded warehouse lacks and replace its views; its objects and column counts."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    L.run_load(spark, wh, _clean(spark, data_dir))
    return L.create_warehouse(spark, wh)


def run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform stage, then the load stage into a fresh warehouse; rows and status per table."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    return L.run_load(spark, wh, _cleaned_outputs(spark, data_dir))


def _warehouse_with(spark, data_dir, consumption=False, renewable=False) -> Warehouse:
    """A fresh warehouse with its dimensions and the facts asked for."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    L.create_warehouse(spark, wh)
    L.load_dimensions(spark, wh)
    if consumption:
        L.load_fact_consumption(wh, T.transform_consumption(_energy(spark, data_dir)))
    if renewable:
        L.load_fact_renewable(wh, T.transform_renewable(_renewable(spark, data_dir)))
    return wh


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (key, name) pairs of the DisCo dimension of a loaded warehouse."""
    return _warehouse_with(spark, data_dir, renewable=True).table_scan("dim_disco", ["disco_key", "disco_name"])


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension as loaded with the energy returns."""
    return _warehouse_with(spark, data_dir, consumption=True).read("dim_date")


def dim_disco(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DisCo dimension as loaded with the energy returns."""
    return _warehouse_with(spark, data_dir, consumption=True).read("dim_disco")


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded class, band and technology members as loaded with the feeds."""
    wh = _warehouse_with(spark, data_dir, consumption=True, renewable=True)
    stored = {t: wh.read(t) for t in ("dim_customer_class", "dim_tariff_band", "dim_renewable_type")}
    return D.seed_members_from(stored)


def load_fact_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned returns loaded into the consumption fact of a fresh warehouse."""
    return _warehouse_with(spark, data_dir, consumption=True).read("fact_consumption")


def load_fact_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outage log loaded as it is and then, rejected or not, the latest valid report of each incident.

    The log as it comes repeats incidents and has over-long texts, so its load is
    rejected as a whole and leaves the fact as it was.
    """
    wh = _warehouse_with(spark, data_dir)
    log = _outages(spark, data_dir)
    latest = L.dedupe_outage_reports(log).withColumn("cause_grouped", M.cause_group("cause_category"))
    valid = latest.where(length_violation(domain.OUTAGE_LENGTH_LIMITS, latest.columns).isNull()).drop("cause_grouped")
    for rows in (log, valid):
        try:
            L.load_fact_outages(wh, T.transform_outages(rows))
        except L.LoadRejected:
            continue
    return wh.read("fact_outages")


def load_fact_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched renewable returns loaded into the renewable fact of a fresh warehouse."""
    return _warehouse_with(spark, data_dir, renewable=True).read("fact_renewable")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded consumption fact rows joined to their calendar and DisCo rows."""
    fact = load_fact_consumption(spark, data_dir)
    dims = _dims(spark).tables
    return R.star_join(fact, dims["dim_date"], dims["dim_disco"])


def refresh_outage_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report per incident, enriched, keyed, quarantined and written as the outage fact."""
    wh = _warehouse_with(spark, data_dir)
    return L.refresh_outage_warehouse(wh, _outages(spark, data_dir))


# --- added reports ----------------------------------------------------------


def outage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest incident reports kept out of the outage fact by a length limit, with the rule broken."""
    rows = L.refresh_outage_rows(_outages(spark, data_dir), _dims(spark))
    return rows.where(F.col("broken_rule").isNotNull()).select(
        "outage_id", "broken_rule", F.char_length(F.col("outage_id")).alias("outage_id_length"),
        F.char_length(F.col("fault_location")).alias("fault_location_length"), "date_key", "disco_key",
    )


def outage_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and customer-minutes per cause group, DisCo and year, from the latest report per incident.

    Uses the same rows as the outage fact (latest report per ``outage_id``,
    keyed, over-long rows quarantined), so the groups add up to the
    reliability totals of ``reliability_indices``.
    """
    dims = _dims(spark)
    return R.outage_cause_mix(_outage_fact(spark, data_dir, dims), dims.tables["dim_date"], dims.tables["dim_disco"])


def current_energy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy returns that count: re-sent copies removed, restated lines replaced by their latest version."""
    return N.current_energy_lines(_energy(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in monthly DisCo totals when restated energy returns replace the originals."""
    return R.restatement_impact(_energy(spark, data_dir))


def late_filing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returns and outage reports received after their due date, per DisCo and month."""
    due = [read_table(spark, data_dir, t) for t in ("return_deadlines", "outage_deadlines")]
    return P.late_filing_rate(_energy(spark, data_dir), due[0], _outages(spark, data_dir), due[1])


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing between a reporting unit's returns for a customer class."""
    return P.filing_gaps(_energy(spark, data_dir))


def major_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of exceptional outages per DisCo."""
    dims = _dims(spark)
    return P.major_event_days(_outage_fact(spark, data_dir, dims), dims.tables["dim_date"], dims.tables["dim_disco"])


def peak_interruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most customers without supply at one moment, per DisCo and month."""
    dims = _dims(spark)
    return P.peak_interruption(_outage_fact(spark, data_dir, dims), dims.tables["dim_disco"])


def refresh_energy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current line of each energy return, cleaned, keyed, quarantined and written as the consumption fact."""
    return N.refresh_energy_warehouse(_warehouse_with(spark, data_dir), _energy(spark, data_dir))


def refresh_renewable_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each renewable return once, enriched, keyed, quarantined and written as the renewable fact."""
    return N.refresh_renewable_warehouse(_warehouse_with(spark, data_dir), _renewable(spark, data_dir))


def renewable_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable generation against injected energy per state and month, over both refreshed facts."""
    wh = _warehouse_with(spark, data_dir)
    consumption = N.refresh_energy_warehouse(wh, _energy(spark, data_dir))
    return N.renewable_integration(consumption, N.refresh_renewable_warehouse(wh, _renewable(spark, data_dir)), wh.read("dim_date"))


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen a refreshed warehouse's calendar to 2018-2025 and load what lay outside; rows per fact and year."""
    wh = _warehouse_with(spark, data_dir)
    feeds = _energy(spark, data_dir), _outages(spark, data_dir), _renewable(spark, data_dir)
    N.refresh_energy_warehouse(wh, feeds[0])
    L.refresh_outage_warehouse(wh, feeds[1])
    N.refresh_renewable_warehouse(wh, feeds[2])
    return N.extend_calendar(wh, *feeds, ("2018-01-01", "2025-12-31"))


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DisCo, state or technology meant by each filed text that isn't exactly in its list."""
    energy, outages, renewable = _energy(spark, data_dir), _outages(spark, data_dir), _renewable(spark, data_dir)
    filed = [
        ("disco", energy, "disco"), ("disco", outages, "disco"), ("state", energy, "state"), ("state", outages, "affected_state"),
        ("state", renewable, "state"), ("technology", renewable, "renewable_type"),
    ]
    texts = None
    for kind, table, column in filed:
        part = table.select(F.lit(kind).alias("kind"), F.col(column).alias("filed_text"))
        texts = part if texts is None else texts.union(part)
    dims = _dims(spark).tables
    names = dims["dim_disco"].select(F.lit("disco").alias("kind"), F.col("disco_name").alias("name"))
    names = names.union(dims["dim_disco"].select(F.lit("state"), F.explode(F.split("states_covered", ", "))))
    return find_names(texts, names.union(dims["dim_renewable_type"].select(F.lit("technology"), "type_name")))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A state's outages that overlap or follow within three hours, as one row per episode."""
    return O.outage_episodes(_outage_fact(spark, data_dir))


def restoration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of outages still open after any number of hours, per cause group."""
    return O.restoration_curve(_outage_fact(spark, data_dir))


def failed_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a technical fault returns at the same place within 30 days of its repair, per DisCo and year."""
    dims = _dims(spark)
    return O.failed_repairs(_outage_fact(spark, data_dir, dims), dims.tables["dim_disco"])


def totals_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each DisCo's monthly energy and revenue as known at the end of every later month."""
    return E.totals_as_known_on(_energy(spark, data_dir))


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each reporting unit belonged to which DisCo and state; the filled returns are written beside it."""
    returns = _energy(spark, data_dir)
    months = stored(E.unit_months(returns), "unit-months")
    E.fill_from_history(returns, months).write.parquet(f"{fresh_dir(spark, 'warehouse')}/filled_returns")
    return E.unit_history(months)


def loss_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's yearly change in combined loss, split into billing, collection and customer mix."""
    dims = _dims(spark)
    return A.loss_change_drivers(N.current_consumption(_energy(spark, data_dir), dims), dims.tables)


def energy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and revenue by place, customer class and time, with every subtotal."""
    dims = _dims(spark)
    return A.energy_cube(N.current_consumption(_energy(spark, data_dir), dims), dims.tables)


def seasonal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy returns ten times above or below their own unit's level and seasonal pattern."""
    return A.seasonal_outliers(N.current_energy_lines(_energy(spark, data_dir)))


def filing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's filed values moved from the month before, per measure."""
    return A.filing_drift(_energy(spark, data_dir))


def renewable_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's monthly generation per technology and state, with last year's forecast error."""
    dims = _dims(spark)
    return forecast_renewables(N.current_renewable(_renewable(spark, data_dir), dims), dims.tables)


def recover_dropped_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refreshed consumption fact extended by the returns it lacked for an unknown DisCo text."""
    wh = _warehouse_with(spark, data_dir)
    N.refresh_energy_warehouse(wh, _energy(spark, data_dir))
    return load_dropped_returns(wh, _energy(spark, data_dir))
