"""A star-schema warehouse kept as Parquet tables under one root folder.

Each table is a Parquet folder ``<root>/<table>`` with a fixed schema; no
metastore is needed, so the same warehouse can be read from any session or
cluster that sees the folder.  The three analytical views are session views
whose SQL reads the table folders directly, so every query sees the files as
they are at that moment.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar import schemas
from voltstar.operators.joins import broadcast_if_small

@dataclass(frozen=True)
class StarView:
    """A fact summed up by columns of its dimensions.

    ``by`` maps each dimension's key to the columns that group it, given as
    {name in the view: column}.  ``measures`` maps names to (how, fact column).
    """

    fact: str
    by: dict[tuple[str, str], dict[str, str]]
    measures: dict[str, tuple[str, str]]
    fact_groups: tuple[str, ...] = ()

    @property
    def tables(self) -> list[str]:
        return [self.fact, *(table for table, _ in self.by)]

    def sql(self, refs: dict[str, str]) -> str:
        """The view as a query; ``refs`` says how to name each table in it."""
        groups = {name: f"{table}.{column}" for (table, _), columns in self.by.items() for name, column in columns.items()}
        groups |= {c: f"{self.fact}.{c}" for c in self.fact_groups}
        columns = [f"{source} AS {name}" for name, source in groups.items()]
        columns += [f"{AGGREGATES[how].format(c=f'{self.fact}.{column}')} AS {name}" for name, (how, column) in self.measures.items()]
        joins = [f"JOIN {refs[table]} AS {table} USING ({key})" for table, key in self.by]
        return f"SELECT {', '.join(columns)} FROM {refs[self.fact]} AS {self.fact} {' '.join(joins)} GROUP BY {', '.join(groups.values())}"


# Sums are of decimals, so they don't depend on the order of rows; a mean is
# the sum over the count of non-null values.
AGGREGATES = {
    "rows": "count(*)",
    "sum": "CAST(sum({c}) AS DOUBLE)",
    "whole": "CAST(sum({c}) AS BIGINT)",
    "mean": "try_divide(CAST(sum({c}) AS DOUBLE), count({c}))",
}

_MONTH = {"year": "year", "month_name": "month_name"}
_DISCO = {"disco_name": "disco_name", "region": "region"}

VIEWS: dict[str, StarView] = {
    "vw_disco_performance_monthly": StarView(
        "fact_consumption",
        {("dim_date", "date_key"): {"full_date": "full_date", **_MONTH, "quarter_label": "quarter_label"}, ("dim_disco", "disco_key"): _DISCO},
        {
            "total_energy_injected_mwh": ("sum", "energy_injected_mwh"),
            "total_energy_billed_mwh": ("sum", "energy_billed_mwh"),
            "avg_loss_rate_pct": ("mean", "loss_rate_pct"),
            "gross_revenue_ngn_m": ("sum", "revenue_ngn_millions"),
            "collected_revenue_ngn_m": ("sum", "revenue_collected_ngn_m"),
            "avg_collection_efficiency": ("mean", "collection_efficiency_pct"),
            "total_customers": ("whole", "customer_count"),
            "avg_hours_of_supply": ("mean", "hours_of_supply"),
        },
    ),
    "vw_outage_saidi_saifi": StarView(
        "fact_outages",
        {("dim_date", "date_key"): _MONTH, ("dim_disco", "disco_key"): _DISCO},
        {
            "total_outages": ("rows", "outage_key"),
            "total_saidi_minutes": ("sum", "saidi_minutes"),
            "total_saifi_events": ("whole", "saifi_events"),
            "avg_duration_hours": ("mean", "duration_hours"),
            "total_customers_affected": ("whole", "customers_affected"),
            "total_mwh_lost": ("sum", "mwh_lost"),
            "avg_response_time_hrs": ("mean", "response_time_hrs"),
        },
    ),
    "vw_renewable_summary": StarView(
        "fact_renewable",
        {("dim_date", "date_key"): _MONTH, ("dim_renewable_type", "type_key"): {"renewable_type": "type_name"}},
        {
            "total_capacity_mw": ("sum", "installed_capacity_mw"),
            "total_generation_mwh": ("sum", "generation_mwh"),
            "avg_capacity_factor_pct": ("mean", "capacity_factor_pct"),
            "total_co2_avoided": ("sum", "co2_avoided_tonnes"),
            "total_projects": ("whole", "project_count"),
            "total_investment_usd_m": ("sum", "investment_usd_millions"),
        },
        fact_groups=("state",),
    ),
}


def view_over(spark: SparkSession, view: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate a view over the given DataFrames instead of stored tables."""
    star = VIEWS[view]
    frames = {t: tables[t] if t == star.fact else broadcast_if_small(tables[t]) for t in star.tables}
    return spark.sql(star.sql({t: f"{{{t}}}" for t in frames}), **frames)


class Warehouse:
    """The eight warehouse tables under ``root``, and the three views over them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        try:
            self.read(table)
            return True
        except AnalysisException:
            return False

    def read(self, table: str) -> DataFrame:
        """The stored rows of ``table``, with its declared schema.

        Tables kept in partition folders (such as a streamed fact) show only
        their declared columns.
        """
        schema = schemas.struct(schemas.WAREHOUSE_TABLES[table])
        return self.spark.read.schema(schema).parquet(self.path(table)).select(schema.fieldNames())

    def table_scan(self, table: str, columns: list[str]) -> DataFrame:
        """Only the listed columns of ``table`` (the scan reads no others)."""
        return self.read(table).select(*columns)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        # Match by column name, in the table's order, with the table's types.
        types = schemas.column_types(schemas.WAREHOUSE_TABLES[table])
        missing = [c for c in types if c not in df.columns]
        if missing:
            raise ValueError(f"{table}: rows lack columns {missing}")
        return df.select([F.col(c).cast(t).alias(c) for c, t in types.items()])

    def create_table(self, table: str) -> bool:
        """Create ``table`` empty if it is missing; True when it was created."""
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], schemas.struct(schemas.WAREHOUSE_TABLES[table]))
        empty.write.mode("errorifexists").parquet(self.path(table))
        return True

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows by column name; stored rows are kept unchanged."""
        self._conform(table, df).write.mode("append").parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the contents of ``table`` with ``df``."""
        self._conform(table, df).write.mode("overwrite").parquet(self.path(table))

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def row_counts(self, tables: list[str]) -> dict[str, int]:
        """Row counts of existing tables, in one job (Parquet footers answer most of it)."""
        counted = None
        for t in tables:
            if not self.exists(t):
                continue
            part = self.read(t).agg(F.count("*").alias("n")).select(F.lit(t).alias("t"), "n")
            counted = part if counted is None else counted.unionByName(part)
        found = {r["t"]: r["n"] for r in counted.collect()} if counted is not None else {}
        return {t: found.get(t, 0) for t in tables}

    def view_sql(self, view: str) -> str:
        return VIEWS[view].sql({t: f"parquet.`{self.path(t)}`" for t in schemas.WAREHOUSE_TABLES})

    def register_views(self) -> dict[str, int]:
        """Create or replace the three analytical views in this session; their column counts."""
        counts = {}
        for view in VIEWS:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {self.view_sql(view)}")
            counts[view] = len(self.spark.table(view).columns)
        return counts

    def view(self, view: str) -> DataFrame:
        return self.spark.sql(self.view_sql(view))
