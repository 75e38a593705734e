"""Schemas of the raw feeds, the cleaned feeds and the warehouse tables.

Schemas are written as DDL strings so that they double as the column lists of
``CREATE TABLE`` statements.  ``struct(ddl)`` turns one into a ``StructType``.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Raw feeds, as the regulator receives them.
ENERGY_RETURNS = (
    "return_id BIGINT, record_date STRING, year BIGINT, month BIGINT, month_name STRING, "
    "disco STRING, state STRING, customer_class STRING, voltage_level STRING, "
    "energy_injected_mwh DOUBLE, energy_billed_mwh DOUBLE, system_loss_mwh DOUBLE, "
    "loss_rate_pct DOUBLE, tariff_rate_ngn_kwh DOUBLE, revenue_ngn_millions DOUBLE, "
    "customer_count BIGINT, collection_efficiency_pct DOUBLE, hours_of_supply DOUBLE, "
    "reporting_unit STRING, submitted_at TIMESTAMP_NTZ"
)

OUTAGE_LOG = (
    "outage_id STRING, disco STRING, affected_state STRING, start_datetime STRING, "
    "end_datetime STRING, duration_hours DOUBLE, cause_category STRING, severity STRING, "
    "customers_affected BIGINT, mwh_lost DOUBLE, response_time_hrs DOUBLE, "
    "fault_location STRING, resolved BOOLEAN, logged_at TIMESTAMP_NTZ"
)

RENEWABLE_OUTPUT = (
    "entry_id BIGINT, record_date STRING, year BIGINT, month BIGINT, state STRING, "
    "renewable_type STRING, installed_capacity_mw DOUBLE, generation_mwh DOUBLE, "
    "capacity_factor_pct DOUBLE, co2_avoided_tonnes DOUBLE, project_count BIGINT, "
    "investment_usd_millions DOUBLE, site_code STRING, submitted_at TIMESTAMP_NTZ"
)

# Cleaned feeds, as the transform stage writes them.
CONSUMPTION_CLEAN = (
    "return_id BIGINT, record_date DATE, year DOUBLE, month DOUBLE, month_name STRING, "
    "disco STRING, state STRING, customer_class STRING, voltage_level STRING, "
    "energy_injected_mwh DOUBLE, energy_billed_mwh DOUBLE, system_loss_mwh DOUBLE, "
    "loss_rate_pct DOUBLE, tariff_rate_ngn_kwh DOUBLE, revenue_ngn_millions DOUBLE, "
    "customer_count DOUBLE, collection_efficiency_pct DOUBLE, hours_of_supply DOUBLE, "
    "reporting_unit STRING, submitted_at TIMESTAMP_NTZ, quarter DOUBLE, quarter_label STRING, "
    "atc_c_loss_pct DOUBLE, revenue_collected_ngn_m DOUBLE, energy_per_customer_kwh DOUBLE, "
    "tariff_band STRING, region STRING"
)

OUTAGES_CLEAN = (
    "outage_id STRING, disco STRING, affected_state STRING, start_datetime TIMESTAMP_NTZ, "
    "end_datetime TIMESTAMP_NTZ, duration_hours DOUBLE, cause_category STRING, severity STRING, "
    "customers_affected BIGINT, mwh_lost DOUBLE, response_time_hrs DOUBLE, "
    "fault_location STRING, resolved BOOLEAN, logged_at TIMESTAMP_NTZ, year INT, month INT, "
    "hour_of_day INT, day_of_week STRING, duration_hours_calc DOUBLE, saidi_minutes DOUBLE, "
    "saifi_events INT, cause_grouped STRING"
)

RENEWABLE_CLEAN = (
    "entry_id BIGINT, record_date DATE, year BIGINT, month BIGINT, state STRING, "
    "renewable_type STRING, installed_capacity_mw DOUBLE, generation_mwh DOUBLE, "
    "capacity_factor_pct DOUBLE, co2_avoided_tonnes DOUBLE, project_count BIGINT, "
    "investment_usd_millions DOUBLE, site_code STRING, submitted_at TIMESTAMP_NTZ, "
    "quarter INT, grid_share_pct DOUBLE, lcoe_estimate_usd_mwh DOUBLE"
)

# Warehouse dimensions.
DIM_DATE = (
    "date_key INT, full_date DATE, year SMALLINT, quarter SMALLINT, quarter_label STRING, "
    "month SMALLINT, month_name STRING, day_of_month SMALLINT, day_of_week STRING, "
    "is_weekend BOOLEAN, fiscal_year SMALLINT"
)
DIM_DISCO = (
    "disco_key INT, disco_name STRING, region STRING, headquarters STRING, "
    "states_covered STRING, privatised_year SMALLINT, license_number STRING, is_active BOOLEAN"
)
DIM_CUSTOMER_CLASS = (
    "class_key INT, class_name STRING, voltage_level STRING, description STRING, "
    "typical_load_kw DECIMAL(10,2)"
)
DIM_TARIFF_BAND = (
    "band_key INT, band_name STRING, min_hours DECIMAL(4,1), max_hours DECIMAL(4,1), "
    "description STRING"
)
DIM_RENEWABLE_TYPE = (
    "type_key INT, type_name STRING, category STRING, emission_factor_kg_co2_kwh DECIMAL(6,4)"
)

# Warehouse facts.
FACT_CONSUMPTION = (
    "consumption_key BIGINT, date_key INT, disco_key INT, class_key INT, band_key INT, "
    "energy_injected_mwh DECIMAL(12,2), energy_billed_mwh DECIMAL(12,2), "
    "system_loss_mwh DECIMAL(12,2), loss_rate_pct DECIMAL(6,2), atc_c_loss_pct DECIMAL(6,2), "
    "hours_of_supply DECIMAL(4,1), collection_efficiency_pct DECIMAL(6,2), "
    "tariff_rate_ngn_kwh DECIMAL(8,2), revenue_ngn_millions DECIMAL(12,2), "
    "revenue_collected_ngn_m DECIMAL(12,2), customer_count INT, "
    "energy_per_customer_kwh DECIMAL(10,2), state STRING, region STRING, "
    "created_at TIMESTAMP_NTZ"
)
FACT_OUTAGES = (
    "outage_key BIGINT, outage_id STRING, date_key INT, disco_key INT, "
    "start_datetime TIMESTAMP_NTZ, end_datetime TIMESTAMP_NTZ, duration_hours DECIMAL(8,2), "
    "response_time_hrs DECIMAL(6,2), customers_affected INT, mwh_lost DECIMAL(10,2), "
    "saidi_minutes DECIMAL(12,0), saifi_events INT, cause_category STRING, "
    "cause_grouped STRING, severity STRING, affected_state STRING, fault_location STRING, "
    "resolved BOOLEAN, created_at TIMESTAMP_NTZ"
)
FACT_RENEWABLE = (
    "renewable_key BIGINT, date_key INT, type_key INT, state STRING, "
    "installed_capacity_mw DECIMAL(10,2), generation_mwh DECIMAL(12,2), "
    "capacity_factor_pct DECIMAL(6,2), grid_share_pct DECIMAL(8,4), "
    "co2_avoided_tonnes DECIMAL(12,2), project_count INT, "
    "investment_usd_millions DECIMAL(12,2), lcoe_estimate_usd_mwh DECIMAL(8,2), "
    "created_at TIMESTAMP_NTZ"
)

# Warehouse tables in creation order.
WAREHOUSE_TABLES: dict[str, str] = {
    "dim_date": DIM_DATE,
    "dim_disco": DIM_DISCO,
    "dim_customer_class": DIM_CUSTOMER_CLASS,
    "dim_tariff_band": DIM_TARIFF_BAND,
    "dim_renewable_type": DIM_RENEWABLE_TYPE,
    "fact_consumption": FACT_CONSUMPTION,
    "fact_outages": FACT_OUTAGES,
    "fact_renewable": FACT_RENEWABLE,
}


_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
_DECIMAL = re.compile(r"DECIMAL\((\d+),(\d+)\)")


def _columns(ddl: str) -> list[tuple[str, str]]:
    # Column lists here hold only simple types, so splitting on ", " between
    # columns is safe: DECIMAL(p,s) carries no blank after its comma.
    return [tuple(part.split(" ", 1)) for part in ddl.split(", ")]


def _data_type(text: str) -> T.DataType:
    match = _DECIMAL.fullmatch(text)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    return _SIMPLE_TYPES[text]


def struct(ddl: str) -> T.StructType:
    """Build the ``StructType`` of a column list; needs no Spark session."""
    return T.StructType([T.StructField(name, _data_type(typ)) for name, typ in _columns(ddl)])


def column_names(ddl: str) -> list[str]:
    """Column names of a column list, in order."""
    return [name for name, _ in _columns(ddl)]


def column_types(ddl: str) -> dict[str, T.DataType]:
    """Column name -> Spark data type of a column list."""
    return {name: _data_type(typ) for name, typ in _columns(ddl)}
