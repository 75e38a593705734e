"""Readers of the three raw regulator feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltstar import schemas

# Feed name -> (table name, raw schema).
FEEDS = {
    "consumption": ("energy_returns", schemas.ENERGY_RETURNS),
    "outages": ("outage_log", schemas.OUTAGE_LOG),
    "renewable": ("renewable_output", schemas.RENEWABLE_OUTPUT),
}


def table_path(root: str, table: str) -> str:
    """Location of a Parquet table named ``table`` under ``root``."""
    return os.path.join(root, f"{table}.parquet")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the Parquet table ``table`` under ``root``."""
    return spark.read.parquet(table_path(root, table))


def read_energy_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy and billing returns, one row per filed line."""
    return read_table(spark, root, "energy_returns")


def read_outage_log(spark: SparkSession, root: str) -> DataFrame:
    """Outage incident reports, one row per report."""
    return read_table(spark, root, "outage_log")


def read_renewable_output(spark: SparkSession, root: str) -> DataFrame:
    """Monthly renewable output returns, one row per site return."""
    return read_table(spark, root, "renewable_output")
