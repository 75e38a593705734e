"""Readers and writers: raw feeds, headed CSV and the Parquet warehouse."""
from voltstar.sources.feeds import (
    FEEDS,
    read_energy_returns,
    read_outage_log,
    read_renewable_output,
    read_table,
    table_path,
)
from voltstar.sources.warehouse import VIEWS, Warehouse, view_over

__all__ = [
    "FEEDS",
    "VIEWS",
    "Warehouse",
    "read_energy_returns",
    "read_outage_log",
    "read_renewable_output",
    "read_table",
    "table_path",
    "view_over",
]
