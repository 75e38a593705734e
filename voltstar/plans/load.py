"""The load stage: dimensions, then the three facts, into a Parquet warehouse.

Every fact load is: key lookups against the (small) dimensions, fact column
selection, a filter on the required keys, typing to the warehouse's decimals,
constraint gates, surrogate keys, and one write.  Surrogate keys need two
passes (row counts per partition, then the write), and Spark may cut the same
input into other partitions for the second one, for instance when executors
join or leave.  The typed rows are therefore sorted by date and stored once
with ``checkpoint()`` in the shared checkpoint folder, and both passes read
that copy.

A sort over the cluster also reads its input twice, first to find the ranges.
The loads store their typed rows before it, so that no row is cleaned, looked
up and typed twice.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar import domain, schemas
from voltstar.operators.joins import lookup_key
from voltstar.operators.keys import insert_if_absent, keys_with_audit, latest_per_key, max_key
from voltstar.operators.quality import (
    check_unique,
    conform_types,
    drop_unkeyed,
    length_violation,
    select_fact_columns,
    unkeyed,
)
from voltstar.plans import dimensions as D
from voltstar.plans.outage_store import OutageStore
from voltstar.plans.transform import transform_outages
from voltstar.session import stored
from voltstar.sources.warehouse import Warehouse


class LoadRejected(RuntimeError):
    """A fact load found constraint violations and wrote nothing."""


def _loaded_columns(ddl: str) -> list[str]:
    """A fact's columns without its surrogate key, which comes first, and the time of creation."""
    return [c for c in schemas.column_names(ddl)[1:] if c != "created_at"]


CONSUMPTION_FACT_COLUMNS = _loaded_columns(schemas.FACT_CONSUMPTION)
OUTAGE_FACT_COLUMNS = _loaded_columns(schemas.FACT_OUTAGES)
RENEWABLE_FACT_COLUMNS = _loaded_columns(schemas.FACT_RENEWABLE)

# NOT NULL measures of the consumption fact.
CONSUMPTION_NOT_NULL = ["energy_injected_mwh", "energy_billed_mwh", "system_loss_mwh"]


def fact_defaults() -> dict:
    """Defaults of columns a load omits (a column that is present keeps its nulls)."""
    return {
        "created_at": F.localtimestamp(),
        "saifi_events": F.lit(1),
        "resolved": F.lit(False),
    }

# Order of each fact's rows: a file holds a short range of dates, so a filter on
# dates (and, within a date, on the entity) skips most files and row groups.  The
# columns after the entity differ between its rows, so that the sort can spread one
# date and entity over several tasks: monthly returns all bear the first of a month.
FACT_ORDER = {
    "fact_consumption": ["date_key", "disco_key", "state", "class_key", "energy_injected_mwh", "revenue_ngn_millions"],
    "fact_outages": ["date_key", "disco_key", "start_datetime", "outage_id"],
    "fact_renewable": ["date_key", "type_key", "state", "generation_mwh", "installed_capacity_mw"],
}

# Keys whose absence drops a row from each fact.
REQUIRED_KEYS = {
    "consumption": ["date_key", "disco_key"],
    "outages": ["date_key", "disco_key"],
    "renewable": ["date_key", "type_key"],
}


@dataclass
class Dimensions:
    """The dimension tables a load looks keys up in, with their row counts if known."""

    tables: dict[str, DataFrame]
    sizes: dict[str, int] | None = None

    @classmethod
    def standard(cls, spark: SparkSession) -> "Dimensions":
        """The standard dimensions, built in memory (sizes fixed by construction)."""
        return cls(D.standard_dimensions(spark), {t: D.dimension_rows(t) for t in D.DIMENSIONS})

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Dimensions":
        """The dimensions as stored in ``warehouse``, with their row counts (one small job)."""
        tables = {t: warehouse.read(t) for t in D.DIMENSIONS}
        counted = None
        for t, df in tables.items():
            part = df.agg(F.count("*").alias("n")).select(F.lit(t).alias("t"), "n")
            counted = part if counted is None else counted.unionByName(part)
        sizes = {r["t"]: r["n"] for r in counted.collect()}
        return cls(tables, sizes)

    def key(self, df: DataFrame, table: str, left: str, natural: str, key: str) -> DataFrame:
        known = self.sizes.get(table) if self.sizes else None
        return lookup_key(df, self.tables[table], left, natural, key, known_rows=known)


def _fact_types(ddl: str, drop: list[str]) -> dict:
    return {c: t for c, t in schemas.column_types(ddl).items() if c not in drop}


# --- keys -----------------------------------------------------------------


def consumption_keys(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned energy returns with date, DisCo, class and band keys; a miss gives null."""
    df = dims.key(clean, "dim_date", "record_date", "full_date", "date_key")
    df = dims.key(df, "dim_disco", "disco", "disco_name", "disco_key")
    df = dims.key(df, "dim_customer_class", "customer_class", "class_name", "class_key")
    return dims.key(df, "dim_tariff_band", "tariff_band", "band_name", "band_key")


def outage_keys(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned outages with the key of the start's calendar date and the DisCo key."""
    df = clean.withColumn("_start_date", F.to_date("start_datetime"))
    df = dims.key(df, "dim_date", "_start_date", "full_date", "date_key").drop("_start_date")
    return dims.key(df, "dim_disco", "disco", "disco_name", "disco_key")


def renewable_keys(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Cleaned renewable returns with date and technology keys."""
    df = dims.key(clean, "dim_date", "record_date", "full_date", "date_key")
    return dims.key(df, "dim_renewable_type", "renewable_type", "type_name", "type_key")


# --- typed fact rows (no surrogate key yet) -------------------------------


def consumption_fact_rows(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Typed consumption fact rows: keyed, fact columns, required keys present."""
    rows = drop_unkeyed(select_fact_columns(consumption_keys(clean, dims), CONSUMPTION_FACT_COLUMNS), REQUIRED_KEYS["consumption"])
    return conform_types(rows, _fact_types(schemas.FACT_CONSUMPTION, ["consumption_key"]), fact_defaults())


def outage_fact_rows(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Typed outage fact rows: keyed, fact columns, required keys present."""
    rows = drop_unkeyed(select_fact_columns(outage_keys(clean, dims), OUTAGE_FACT_COLUMNS), REQUIRED_KEYS["outages"])
    return conform_types(rows, _fact_types(schemas.FACT_OUTAGES, ["outage_key"]), fact_defaults())


def renewable_fact_rows(clean: DataFrame, dims: Dimensions) -> DataFrame:
    """Typed renewable fact rows: keyed, fact columns, required keys present."""
    rows = drop_unkeyed(select_fact_columns(renewable_keys(clean, dims), RENEWABLE_FACT_COLUMNS), REQUIRED_KEYS["renewable"])
    return conform_types(rows, _fact_types(schemas.FACT_RENEWABLE, ["renewable_key"]), fact_defaults())


# --- fact loads -----------------------------------------------------------


def append_fact_rows(
    warehouse: Warehouse,
    table: str,
    key_col: str,
    rows: DataFrame,
    mode: str = "append",
    not_null: list[str] = (),
    rule_breaks=None,
) -> None:
    """Write typed fact rows with fresh surrogate keys.

    ``append`` matches columns by name and keeps stored rows, with keys after
    the stored maximum; ``overwrite`` replaces the table, keys from 1.
    Rows are written in the order of ``FACT_ORDER``.

    The pass that counts rows per partition also counts nulls in ``not_null``
    and evaluates every typed column, so an overflowing value or a null
    required measure fails the load before anything is written.
    """
    start = max_key(warehouse.read(table), key_col) if mode == "append" and warehouse.exists(table) else 0
    audit = {f"null_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    # A hash reads every column, so typing errors surface in the audit pass.
    audit["typed"] = F.count_if(F.xxhash64(*[F.col(c) for c in rows.columns]) == F.lit(0))
    if rule_breaks is not None:
        audit["rule_breaks"] = F.count_if(rule_breaks)
    keyed, totals = keys_with_audit(rows, key_col, start, order_by=FACT_ORDER[table], global_order=True, audit=audit)
    nulls = {k[5:]: v for k, v in totals.items() if k.startswith("null_") and v}
    if nulls:
        raise LoadRejected(f"{table}: null NOT NULL measures {nulls}; nothing written")
    if totals.get("rule_breaks"):
        raise LoadRejected(f"{table}: {totals['rule_breaks']} rows break a NOT NULL or length rule; nothing written")
    if mode == "append":
        warehouse.append(table, keyed)
    else:
        warehouse.overwrite(table, keyed)


def load_fact_consumption(warehouse: Warehouse, clean: DataFrame, dims: Dimensions | None = None, mode: str = "append") -> None:
    """Load cleaned energy returns into ``fact_consumption``.

    Rows without a date or DisCo key are dropped; null class or band keys load.
    On an overflowing value, an over-long state or region or a null NOT NULL
    measure nothing is written and the load fails.
    """
    dims = dims or Dimensions.stored(warehouse)
    rows = stored(consumption_fact_rows(clean, dims), "consumption-rows")
    breaks = length_violation(domain.PLACE_LENGTH_LIMITS, rows.columns).isNotNull()
    append_fact_rows(warehouse, "fact_consumption", "consumption_key", rows, mode, not_null=CONSUMPTION_NOT_NULL, rule_breaks=breaks)


def load_fact_outages(warehouse: Warehouse, clean: DataFrame, dims: Dimensions | None = None, mode: str = "append") -> None:
    """Load cleaned outages into ``fact_outages``; the whole load is rejected on any violation.

    Violations: a NOT NULL or length rule, an outage_id repeated among the
    kept rows, or (when appending) one already stored.  A fact that a refresh
    or a stream keeps current takes new reports only there.
    """
    if mode == "append" and OutageStore(warehouse).current() is not None:
        raise LoadRejected("fact_outages is kept by incident; add reports by a refresh or a stream")
    dims = dims or Dimensions.stored(warehouse)
    rows = outage_fact_rows(clean, dims)
    loaded = warehouse.read("fact_outages") if mode == "append" and warehouse.exists("fact_outages") else None
    n_repeated = check_unique(rows, "outage_id", loaded).count()
    if n_repeated:
        raise LoadRejected(f"fact_outages: {n_repeated} repeated or already stored outage ids; nothing written")
    rows = stored(rows, "outage-rows")
    breaks = length_violation(domain.OUTAGE_LENGTH_LIMITS, rows.columns).isNotNull()
    for c in domain.OUTAGE_NOT_NULL:
        breaks = breaks | F.col(c).isNull()
    append_fact_rows(warehouse, "fact_outages", "outage_key", rows, mode, rule_breaks=breaks)


def load_fact_renewable(warehouse: Warehouse, clean: DataFrame, dims: Dimensions | None = None, mode: str = "append") -> None:
    """Load cleaned renewable returns into ``fact_renewable``.

    Rows without a date or technology key are dropped.  On an overflowing
    value or an over-long state nothing is written and the load fails.
    """
    dims = dims or Dimensions.stored(warehouse)
    rows = stored(renewable_fact_rows(clean, dims), "renewable-rows")
    breaks = length_violation(domain.PLACE_LENGTH_LIMITS, rows.columns).isNotNull()
    append_fact_rows(warehouse, "fact_renewable", "renewable_key", rows, mode, rule_breaks=breaks)


# --- outage refresh: latest report per incident, with a quarantine --------


def dedupe_outage_reports(log: DataFrame) -> DataFrame:
    """One current report per outage_id: the one logged last."""
    return latest_per_key(log, "outage_id", "logged_at")


def current_outage_rows(log: DataFrame, dims: Dimensions) -> DataFrame:
    """The latest report of each incident as a typed fact row without its key.

    Adds ``logged_at``, ``broken_rule`` (the first length limit that the row
    exceeds, or null) and ``status``: ``loaded``, ``quarantined`` for a broken
    rule, or ``unkeyed`` without a date or DisCo key, which leaves only the id.
    """
    keyed = outage_keys(transform_outages(dedupe_outage_reports(log)), dims)
    complete = F.lit(True)
    for key in REQUIRED_KEYS["outages"]:
        complete = complete & F.col(key).isNotNull()
    kept = keyed.select("outage_id", "logged_at", complete.alias("complete"), *[F.when(complete, F.col(c)).alias(c) for c in OUTAGE_FACT_COLUMNS if c != "outage_id"])
    types = _fact_types(schemas.FACT_OUTAGES, ["outage_key", "created_at"])
    rows = conform_types(kept, types | {c: kept.schema[c].dataType for c in ("logged_at", "complete")})
    broken = F.when(F.col("complete"), length_violation(domain.OUTAGE_LENGTH_LIMITS, OUTAGE_FACT_COLUMNS))
    status = F.when(~F.col("complete"), "unkeyed").when(F.col("broken_rule").isNotNull(), "quarantined").otherwise("loaded")
    return rows.withColumn("broken_rule", broken).withColumn("status", status).drop("complete")


def refresh_outage_rows(log: DataFrame, dims: Dimensions) -> DataFrame:
    """Outage fact rows (with ``broken_rule``) from a raw log: latest report per incident."""
    rows = current_outage_rows(log, dims).where("status <> 'unkeyed'")
    return rows.drop("logged_at", "status").withColumn("created_at", F.localtimestamp())


def refresh_outage_warehouse(warehouse: Warehouse, log: DataFrame, dims: Dimensions | None = None) -> DataFrame:
    """Replace ``fact_outages`` with the latest report of each incident.

    Rows breaking a length limit go to ``outage_quarantine`` with the rule
    instead.  Returns the fact as written.
    """
    OutageStore(warehouse).replace(current_outage_rows(log, dims or Dimensions.stored(warehouse)))
    return warehouse.read("fact_outages")


# --- rejects and row counts -----------------------------------------------


def load_rejects(
    consumption: DataFrame, outages: DataFrame, renewable: DataFrame, dims: Dimensions
) -> DataFrame:
    """Cleaned rows the three fact loads drop for a missing date or entity key.

    Columns: feed, row_ref, no_date_key, no_entity_key.
    """
    parts = [
        ("consumption", consumption_keys(consumption, dims), "return_id", "disco_key"),
        ("outages", outage_keys(outages, dims), "outage_id", "disco_key"),
        ("renewable", renewable_keys(renewable, dims), "entry_id", "type_key"),
    ]
    frames = []
    for feed, keyed, ref, entity in parts:
        frames.append(
            unkeyed(keyed, ["date_key", entity]).select(
                F.lit(feed).alias("feed"),
                F.col(ref).cast("string").alias("row_ref"),
                F.col("date_key").isNull().alias("no_date_key"),
                F.col(entity).isNull().alias("no_entity_key"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def stage_row_counts(
    raw: dict[str, DataFrame], clean: dict[str, DataFrame], dims: Dimensions
) -> DataFrame:
    """Rows per feed read, cleaned and keyed for loading: (feed, stage, row_count)."""
    keyers = {"consumption": consumption_keys, "outages": outage_keys, "renewable": renewable_keys}
    frames = []
    for feed in ("consumption", "outages", "renewable"):
        entity = REQUIRED_KEYS[feed][1]
        read = raw[feed].agg(F.count("*").alias("n")).select(F.lit(feed).alias("feed"), F.lit("read").alias("stage"), "n")
        keyed = keyers[feed](clean[feed], dims).agg(
            F.count("*").alias("cleaned"),
            F.count_if(F.col("date_key").isNotNull() & F.col(entity).isNotNull()).alias("keyed"),
        )
        later = keyed.select(
            F.lit(feed).alias("feed"),
            F.inline(
                F.array(
                    F.struct(F.lit("cleaned").alias("stage"), F.col("cleaned").alias("n")),
                    F.struct(F.lit("keyed").alias("stage"), F.col("keyed").alias("n")),
                )
            ),
        )
        frames += [read, later]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select("feed", "stage", F.col("n").cast("bigint").alias("row_count"))


# --- warehouse creation and whole-stage runs ------------------------------


def create_warehouse(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Create missing tables, seed the class, band and technology dimensions if absent,
    and replace the three views.  Returns (object_name, kind, column_count).
    """
    # The tables are independent, so their small jobs run side by side.
    _run_together([lambda t=t: warehouse.create_table(t) for t in schemas.WAREHOUSE_TABLES])
    _run_together(
        [
            lambda t=t: merge_dimension(spark, warehouse, t, D.DIMENSIONS[t](spark), incoming_rows=D.dimension_rows(t))
            for t in SEEDED
        ]
    )
    views = warehouse.register_views()
    objects = [(t, "table", len(schemas.column_names(ddl))) for t, ddl in schemas.WAREHOUSE_TABLES.items()]
    objects += [(v, "view", n) for v, n in views.items()]
    return spark.createDataFrame(objects, "object_name STRING, kind STRING, column_count INT")


_NATURAL_KEYS = {
    "dim_date": ("full_date", "date_key"),
    "dim_disco": ("disco_name", "disco_key"),
    "dim_customer_class": ("class_name", "class_key"),
    "dim_tariff_band": ("band_name", "band_key"),
    "dim_renewable_type": ("type_name", "type_key"),
}


def merge_dimension(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    incoming: DataFrame,
    order_by: list[str] | None = None,
    incoming_rows: int | None = None,
) -> None:
    """Insert the rows of ``incoming`` whose natural key is not stored.

    New rows get keys after the stored maximum in ``order_by`` order (default:
    the incoming key column, so a fresh warehouse gets the standard keys).
    Stored rows never change, and a rerun adds nothing.
    """
    natural, key = _NATURAL_KEYS[table]
    stored = warehouse.read(table)
    fresh = insert_if_absent(stored, incoming, natural, key, order_by=order_by or [key], batch_rows=incoming_rows)
    warehouse.append(table, fresh)


SEEDED = ("dim_customer_class", "dim_tariff_band", "dim_renewable_type")


def _run_together(steps: list) -> None:
    """Run independent steps, each submitting its own Spark jobs, from parallel threads."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


STANDARD_CALENDAR = (domain.CALENDAR_START, domain.CALENDAR_END)


def load_dimensions(
    spark: SparkSession,
    warehouse: Warehouse,
    tables: tuple[str, ...] = ("dim_disco", "dim_date"),
    calendar: tuple[str, str] = STANDARD_CALENDAR,
) -> None:
    """Insert the standard rows of the listed dimensions that are not yet stored.

    ``calendar`` is the first and last day of the calendar dimension.  A wider
    range than the stored one adds its days after the stored keys.

    The seeded dimensions (classes, bands, technologies) are loaded by
    ``create_warehouse``.
    """
    _run_together(
        [
            lambda t=t: merge_dimension(
                spark, warehouse, t, D.dim_date(spark, *calendar) if t == "dim_date" else D.DIMENSIONS[t](spark), incoming_rows=D.dimension_rows(t, *calendar)
            )
            for t in tables
        ]
    )


def run_load(
    spark: SparkSession,
    warehouse: Warehouse,
    clean: dict[str, DataFrame],
    mode: str = "append",
    calendar: tuple[str, str] = STANDARD_CALENDAR,
) -> DataFrame:
    """Create the warehouse, load the dimensions, then the three facts.

    Rows dated outside ``calendar`` (first and last day) get no date key and
    are dropped.

    No transaction spans tables: a failing fact load leaves the earlier tables
    loaded and writes nothing to its own table.  With ``mode='overwrite'`` the
    facts replace earlier contents (a failed one is left empty), so a rerun on
    a warehouse loaded or stopped midway ends as one clean run would.  Returns
    (table_name, row_count, status).
    """
    create_warehouse(spark, warehouse)
    load_dimensions(spark, warehouse, calendar=calendar)
    dims = Dimensions.stored(warehouse)
    status = {t: "loaded" for t in D.DIMENSIONS}
    loads = [
        ("fact_consumption", load_fact_consumption, clean["consumption"]),
        ("fact_outages", load_fact_outages, clean["outages"]),
        ("fact_renewable", load_fact_renewable, clean["renewable"]),
    ]

    def load_one(table, load, rows) -> None:
        try:
            load(warehouse, rows, dims, mode=mode)
            status[table] = "loaded"
        except Exception as err:  # any failure of one fact leaves the others to load
            if not _is_load_failure(err):
                raise
            status[table] = "failed"
            if mode == "overwrite":
                warehouse.overwrite(table, spark.createDataFrame([], schemas.struct(schemas.WAREHOUSE_TABLES[table])))

    # The facts share only the (stored, read-only) dimensions, so their loads
    # run side by side and their small jobs overlap.
    _run_together([lambda spec=spec: load_one(*spec) for spec in loads])
    held = warehouse.row_counts(list(schemas.WAREHOUSE_TABLES))
    counts = [(t, held[t] if status[t] == "loaded" else 0, status[t]) for t in schemas.WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT, status STRING")


def reload_warehouse(spark: SparkSession, warehouse: Warehouse, clean: dict[str, DataFrame]) -> DataFrame:
    """Re-run the load stage on a warehouse loaded before or stopped midway.

    Dimensions insert only unseen natural keys, so stored keys never change;
    facts replace their contents.  The warehouse ends as one clean run into an
    empty target would leave it, and a second reload changes nothing.
    """
    return run_load(spark, warehouse, clean, mode="overwrite")


def _is_load_failure(err: Exception) -> bool:
    # Constraint gates raise LoadRejected; a value that doesn't fit its column
    # surfaces as a Spark error, whose text names its condition in brackets.
    return isinstance(err, LoadRejected) or bool(re.search(r"\[(NUMERIC_VALUE_OUT_OF_RANGE|USER_RAISED_EXCEPTION|CAST_OVERFLOW)\b", str(err)))
