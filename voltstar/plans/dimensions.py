"""The five warehouse dimensions, built from the reference values in ``domain``.

All are small and bounded by construction (a calendar range, a roster, seed
lists), so their sizes are known without reading them, which lets the fact
loads broadcast them safely.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar import domain, schemas
from voltstar.functions.measures import quarter_label
from voltstar.functions.temporal import month_name, weekday_name


def calendar_days(start: str = domain.CALENDAR_START, end: str = domain.CALENDAR_END) -> int:
    """Number of days from ``start`` to ``end``, both included."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def dim_date(spark: SparkSession, start: str = domain.CALENDAR_START, end: str = domain.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    date_key is 1 for the first day and rises by 1 per day, so it is a pure
    function of the date (``date_key = days since start + 1``).
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        (F.datediff(d, F.to_date(F.lit(start))) + 1).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        quarter_label(F.quarter(d), F.year(d)).alias("quarter_label"),
        F.month(d).cast("smallint").alias("month"),
        month_name(F.month(d)).alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        weekday_name(d).alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.year(d).cast("smallint").alias("fiscal_year"),
    )


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float, Decimal)):
        return repr(value) if not isinstance(value, Decimal) else str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small table of constant rows, as a SQL ``VALUES`` relation.

    Unlike ``createDataFrame`` over Python objects, it is planned in the JVM
    as a local relation: no Python worker reads it and Spark knows its size,
    so joins broadcast it.
    """
    types = schemas.column_types(ddl)
    names = list(types)
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    cols = ", ".join(f"CAST(c{i} AS {t.simpleString()}) AS {n}" for i, (n, t) in enumerate(types.items()))
    aliases = ", ".join(f"c{i}" for i in range(len(names)))
    return spark.sql(f"SELECT {cols} FROM VALUES {values} AS t({aliases})")


def dim_disco(spark: SparkSession) -> DataFrame:
    """The eleven DisCos, keys 1..11 in roster order; all active, no licence number."""
    rows = [
        (i, name, region, hq, states, domain.PRIVATISED_YEAR, None, True)
        for i, (name, region, hq, states) in enumerate(domain.DISCOS, start=1)
    ]
    return literal_table(spark, rows, schemas.DIM_DISCO)


def dim_customer_class(spark: SparkSession) -> DataFrame:
    """The four customer classes with voltage level and typical load."""
    rows = [
        (i, name, volt, desc, Decimal(str(load)))
        for i, (name, volt, desc, load) in enumerate(domain.CUSTOMER_CLASSES, start=1)
    ]
    return literal_table(spark, rows, schemas.DIM_CUSTOMER_CLASS)


def dim_tariff_band(spark: SparkSession) -> DataFrame:
    """The five tariff bands with committed minimum and maximum daily hours."""
    rows = [
        (i, name, Decimal(str(lo)), Decimal(str(hi)), desc)
        for i, (name, lo, hi, desc) in enumerate(domain.TARIFF_BANDS, start=1)
    ]
    return literal_table(spark, rows, schemas.DIM_TARIFF_BAND)


def dim_renewable_type(spark: SparkSession) -> DataFrame:
    """The four renewable technologies with category and emission factor."""
    rows = [
        (i, name, category, Decimal(str(factor)))
        for i, (name, category, factor) in enumerate(domain.RENEWABLE_TYPES, start=1)
    ]
    return literal_table(spark, rows, schemas.DIM_RENEWABLE_TYPE)


SEED_MEMBERS = (
    "dimension STRING, key_value INT, name STRING, voltage_level STRING, "
    "typical_load_kw DECIMAL(10,2), min_hours DECIMAL(4,1), max_hours DECIMAL(4,1), "
    "category STRING, emission_factor_kg_co2_kwh DECIMAL(6,4), description STRING"
)


def seed_members_from(tables: dict[str, DataFrame]) -> DataFrame:
    """Class, band and technology dimension rows stacked as (dimension, key_value, name, ...)."""
    classes = tables["dim_customer_class"].select(
        F.lit("customer_class").alias("dimension"),
        F.col("class_key").alias("key_value"),
        F.col("class_name").alias("name"),
        "voltage_level",
        "typical_load_kw",
        F.lit(None).alias("min_hours"),
        F.lit(None).alias("max_hours"),
        F.lit(None).alias("category"),
        F.lit(None).alias("emission_factor_kg_co2_kwh"),
        "description",
    )
    bands = tables["dim_tariff_band"].select(
        F.lit("tariff_band").alias("dimension"),
        F.col("band_key").alias("key_value"),
        F.col("band_name").alias("name"),
        F.lit(None).alias("voltage_level"),
        F.lit(None).alias("typical_load_kw"),
        "min_hours",
        "max_hours",
        F.lit(None).alias("category"),
        F.lit(None).alias("emission_factor_kg_co2_kwh"),
        "description",
    )
    types = tables["dim_renewable_type"].select(
        F.lit("renewable_type").alias("dimension"),
        F.col("type_key").alias("key_value"),
        F.col("type_name").alias("name"),
        F.lit(None).alias("voltage_level"),
        F.lit(None).alias("typical_load_kw"),
        F.lit(None).alias("min_hours"),
        F.lit(None).alias("max_hours"),
        "category",
        "emission_factor_kg_co2_kwh",
        F.lit(None).alias("description"),
    )
    target = schemas.column_types(SEED_MEMBERS)
    union = classes.unionByName(bands, allowMissingColumns=False).unionByName(types)
    return union.select([F.col(c).cast(t).alias(c) for c, t in target.items()])


# Dimension builders by table name, and their sizes (fixed by construction).
DIMENSIONS = {
    "dim_date": dim_date,
    "dim_disco": dim_disco,
    "dim_customer_class": dim_customer_class,
    "dim_tariff_band": dim_tariff_band,
    "dim_renewable_type": dim_renewable_type,
}


def dimension_rows(table: str, start: str = domain.CALENDAR_START, end: str = domain.CALENDAR_END) -> int:
    """Row count of a standard dimension, known without reading it."""
    sizes = {
        "dim_date": calendar_days(start, end),
        "dim_disco": len(domain.DISCOS),
        "dim_customer_class": len(domain.CUSTOMER_CLASSES),
        "dim_tariff_band": len(domain.TARIFF_BANDS),
        "dim_renewable_type": len(domain.RENEWABLE_TYPES),
    }
    return sizes[table]


def standard_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """All five dimensions, built in memory."""
    return {name: build(spark) for name, build in DIMENSIONS.items()}
