"""Refreshes that replace a whole fact from the raw feed and never fail on a bad row.

Copies and superseded lines go first, then the usual cleaning and key lookups.
Rows that the fact can't hold are written to a quarantine table with the column
at fault; all others become the fact's new contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar import domain, schemas
from voltstar.operators.joins import broadcast_if_small
from voltstar.operators.keys import latest_per_key
from voltstar.operators.quality import conform_types, drop_unkeyed, first_overflow, length_violation
from voltstar.operators.versions import VERSION, energy_line_versions
from voltstar.plans import load as L
from voltstar.plans.outage_store import OutageStore
from voltstar.plans.transform import nan_to_null, transform_consumption, transform_renewable
from voltstar.session import fresh_dir, stored
from voltstar.sources.warehouse import Warehouse


def current_energy_lines(returns: DataFrame) -> DataFrame:
    """Energy returns without re-sent copies and without lines that a later version replaces.

    ``energy_line_versions`` says which lines are versions of one another.
    """
    lines = latest_per_key(nan_to_null(returns), "return_id", "submitted_at")
    latest = energy_line_versions(lines, latest=F.max)
    return latest.select(*[F.col(f"latest.{c}") if c in VERSION else F.col(c) for c in lines.columns])


def _checked(keyed: DataFrame, id_column: str, feed: str, columns: list[str], types: dict, not_null: list[str]) -> DataFrame:
    """Keyed fact columns, still untyped, with the row's id and ``broken_column`` (null if none)."""
    kept = drop_unkeyed(keyed, L.REQUIRED_KEYS[feed]).select(id_column, *columns)
    missing: list[Column] = [F.when(F.col(c).isNull(), F.lit(c)) for c in not_null]
    return kept.withColumn("broken_column", F.coalesce(length_violation(domain.PLACE_LENGTH_LIMITS, columns), first_overflow(kept, types), *missing))


def checked_consumption(returns: DataFrame, dims: L.Dimensions) -> DataFrame:
    """Rows bound for the consumption fact, one per current line, with the column at fault.

    The current lines are stored first: the medians take several passes over them.
    """
    return checked_lines(transform_consumption(stored(current_energy_lines(returns), "current-returns")), dims)


def checked_lines(clean: DataFrame, dims: L.Dimensions) -> DataFrame:
    """Cleaned current lines bound for the consumption fact, with the column at fault."""
    keyed = L.consumption_keys(clean, dims)
    return _checked(keyed, "return_id", "consumption", L.CONSUMPTION_FACT_COLUMNS, _types(schemas.FACT_CONSUMPTION, "consumption_key"), L.CONSUMPTION_NOT_NULL)


def checked_renewable(output: DataFrame, dims: L.Dimensions) -> DataFrame:
    """Rows bound for the renewable fact, one per return, with the column at fault."""
    keyed = L.renewable_keys(transform_renewable(latest_per_key(output, "entry_id", "submitted_at")), dims)
    return _checked(keyed, "entry_id", "renewable", L.RENEWABLE_FACT_COLUMNS, _types(schemas.FACT_RENEWABLE, "renewable_key"), [])


def current_consumption(returns: DataFrame, dims: L.Dimensions) -> DataFrame:
    """The rows that ``refresh_energy_warehouse`` would write, without keys, for reports of their own."""
    return conform_types(checked_consumption(returns, dims).where("broken_column IS NULL"), _types(schemas.FACT_CONSUMPTION, "consumption_key"))


def current_renewable(output: DataFrame, dims: L.Dimensions) -> DataFrame:
    """The rows that ``refresh_renewable_warehouse`` would write, without keys."""
    return conform_types(checked_renewable(output, dims).where("broken_column IS NULL"), _types(schemas.FACT_RENEWABLE, "renewable_key"))


def _types(ddl: str, key: str) -> dict:
    return {c: t for c, t in schemas.column_types(ddl).items() if c not in (key, "created_at")}


def quarantine_path(warehouse: Warehouse, table: str) -> str:
    """Where the rows are kept that a fact can't hold, with the column at fault."""
    name = "outage" if table == "fact_outages" else table.removeprefix("fact_")
    return warehouse.path(f"{name}_quarantine")


def _write(warehouse: Warehouse, table: str, key: str, checked: DataFrame, types: dict, mode: str = "overwrite") -> DataFrame:
    rows = checked.checkpoint(eager=True)
    rows.where("broken_column IS NOT NULL").write.mode(mode).parquet(quarantine_path(warehouse, table))
    good = conform_types(rows.where("broken_column IS NULL"), types).withColumn("created_at", F.localtimestamp())
    L.append_fact_rows(warehouse, table, key, good, mode=mode)
    return warehouse.read(table)


def refresh_energy_warehouse(warehouse: Warehouse, returns: DataFrame) -> DataFrame:
    """Replace ``fact_consumption`` by the current line of each return; the fact as written."""
    checked = checked_consumption(returns, L.Dimensions.stored(warehouse))
    return _write(warehouse, "fact_consumption", "consumption_key", checked, _types(schemas.FACT_CONSUMPTION, "consumption_key"))


def refresh_renewable_warehouse(warehouse: Warehouse, output: DataFrame) -> DataFrame:
    """Replace ``fact_renewable`` by one row per return; the fact as written."""
    checked = checked_renewable(output, L.Dimensions.stored(warehouse))
    return _write(warehouse, "fact_renewable", "renewable_key", checked, _types(schemas.FACT_RENEWABLE, "renewable_key"))


def renewable_integration(consumption: DataFrame, renewable: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Renewable generation as a share of injected energy, per month and state (exact text).

    Both facts are summed side by side, so a month and state found in one only
    keeps its row, and rows without a state form one group.
    """
    injected, generated = F.col("energy_injected_mwh"), F.col("generation_mwh")
    rows = consumption.select("date_key", "state", injected, F.lit(None).cast(renewable.schema["generation_mwh"].dataType).alias("generation_mwh"))
    rows = rows.union(renewable.select("date_key", "state", F.lit(None).cast(consumption.schema["energy_injected_mwh"].dataType), generated))
    months = dim_date.select("date_key", F.trunc("full_date", "month").alias("month"))
    sums = rows.join(months, "date_key").groupBy("month", "state").agg(F.sum(injected).cast("double").alias("energy_injected_mwh"), F.sum(generated).cast("double").alias("renewable_generation_mwh"))
    divisor = F.when(injected != 0, injected)
    return sums.withColumn("renewable_share_pct", 100.0 * F.col("renewable_generation_mwh") / divisor)


def _rows_per_year(warehouse: Warehouse) -> DataFrame:
    """Fact rows per table and year of their date."""
    dates = warehouse.read("dim_date").select("date_key", "year")
    facts = None
    for table in L.FACT_ORDER:
        rows = warehouse.read(table).groupBy("date_key").agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), "date_key", "n")
        facts = rows if facts is None else facts.union(rows)
    return facts.join(dates, "date_key").groupBy("table_name", "year").agg(F.sum("n").alias("n"))


def _on_unloaded_days(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """The rows dated on days of which the fact and its quarantine hold nothing."""
    quarantine = warehouse.spark.read.parquet(quarantine_path(warehouse, table))
    held = warehouse.read(table).select("date_key").union(quarantine.select("date_key")).distinct()
    days = warehouse.read("dim_date").select("date_key").join(held, "date_key", "left_anti")
    return rows.join(broadcast_if_small(days.checkpoint(eager=True)), "date_key", "left_semi").select(rows.columns)


def extend_calendar(warehouse: Warehouse, returns: DataFrame, log: DataFrame, output: DataFrame, calendar: tuple[str, str]) -> DataFrame:
    """Widen a refreshed warehouse's calendar and load the rows that had no date in it.

    Only missing days are added, after the stored keys.  Each fact then takes the
    rows of those days for which it holds none, neither loaded nor quarantined;
    what is stored doesn't change.  A run that stopped after widening the
    calendar is therefore finished by the next, and one after that adds nothing.
    Returns ``rows_before`` and ``rows_added`` per fact table and year of ``calendar``.
    """
    spark = warehouse.spark
    before = _rows_per_year(warehouse).withColumnRenamed("n", "rows_before").checkpoint(eager=True)
    L.load_dimensions(spark, warehouse, ("dim_date",), calendar)
    dims = L.Dimensions.stored(warehouse)
    energy = _on_unloaded_days(warehouse, "fact_consumption", checked_consumption(returns, dims))
    _write(warehouse, "fact_consumption", "consumption_key", energy, _types(schemas.FACT_CONSUMPTION, "consumption_key"), "append")
    renewable = _on_unloaded_days(warehouse, "fact_renewable", checked_renewable(output, dims))
    _write(warehouse, "fact_renewable", "renewable_key", renewable, _types(schemas.FACT_RENEWABLE, "renewable_key"), "append")
    outages = _on_unloaded_days(warehouse, "fact_outages", L.current_outage_rows(log, dims))
    OutageStore(warehouse).merge(outages, fresh_dir(spark, "extended-outages"))
    years = range(int(calendar[0][:4]), int(calendar[1][:4]) + 1)
    grid = spark.createDataFrame([(t, y) for t in L.FACT_ORDER for y in years], "table_name STRING, year SMALLINT")
    counted = grid.join(before, ["table_name", "year"], "left").join(_rows_per_year(warehouse), ["table_name", "year"], "left").na.fill(0)
    return counted.select("table_name", "year", "rows_before", (F.col("n") - F.col("rows_before")).alias("rows_added"))
