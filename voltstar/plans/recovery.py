"""Loads the energy returns that a refresh dropped because their DisCo wasn't known.

A filed text is taken for the only name within a few edits of it, a missing one
for the DisCo that the reporting unit belonged to at the time.  Recovered rows
are first saved with their keys under ``recovered_returns`` and then appended to
the fact, so a run that stopped in between is finished by the next one and no
row is ever loaded twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from voltstar import schemas
from voltstar.functions.temporal import parse_date
from voltstar.operators.keys import assign_surrogate_keys, max_key
from voltstar.operators.names import resolve_names
from voltstar.operators.quality import conform_types
from voltstar.plans import load as L
from voltstar.plans import refresh as N
from voltstar.plans.energy_history import unit_months, with_unit_values
from voltstar.plans.transform import transform_consumption
from voltstar.session import stored
from voltstar.sources.warehouse import Warehouse


def _named_lines(warehouse: Warehouse, returns: DataFrame, dims: L.Dimensions) -> DataFrame:
    """The current lines with ``filed_disco`` as filed, whether the refresh ``dropped`` them for
    it, and ``disco_name``, the company meant; ``disco`` holds that name where it is known."""
    current = stored(N.current_energy_lines(returns), "current-returns")
    names = warehouse.read("dim_disco").select(F.lit("disco").alias("kind"), F.col("disco_name").alias("name"))
    found = resolve_names(current.select(F.lit("disco").alias("kind"), F.col("disco").alias("filed_text")), names)
    meant = stored(found.where("candidates = 1").select(F.col("filed_text").alias("_text"), "candidate"), "meant-names")
    lines = with_unit_values(current, stored(unit_months(returns), "unit-months")).join(meant, F.col("disco") == F.col("_text"), "left")
    keyed = dims.key(lines.withColumn("_date", parse_date("record_date")), "dim_date", "_date", "full_date", "date_key")
    keyed = dims.key(keyed, "dim_disco", "disco", "disco_name", "disco_key")
    dropped = F.col("date_key").isNotNull() & F.col("disco_key").isNull()
    named = keyed.withColumns({"dropped": dropped, "filed_disco": F.col("disco")}).withColumn("disco_name", F.when(F.col("dropped"), F.coalesce("candidate", F.when(F.col("disco").isNull(), F.col("unit_disco")))))
    return stored(named.withColumn("disco", F.coalesce("disco_name", "disco")).select(*returns.columns, "filed_disco", "dropped", "disco_name"), "named-returns")


def _saved(warehouse: Warehouse, path: str) -> DataFrame | None:
    try:
        return warehouse.spark.read.parquet(path)
    except AnalysisException:
        return None


def recover_dropped_returns(warehouse: Warehouse, returns: DataFrame) -> DataFrame:
    """Append the dropped lines whose DisCo can be told to ``fact_consumption``.

    They are cleaned, keyed and checked like all others, with the medians of all
    current lines; rows the fact can't hold go to ``consumption_quarantine``.
    Returns (return_id, disco, disco_name, status) for every line taken up:
    ``loaded``, ``quarantined``, or ``unresolved`` without a DisCo.
    """
    dims = L.Dimensions.stored(warehouse)
    lines = _named_lines(warehouse, returns, dims)
    recovered = transform_consumption(lines).where("dropped AND disco_name IS NOT NULL")
    checked = stored(N.checked_lines(recovered, dims), "recovered-lines")

    fact, path = warehouse.read("fact_consumption"), warehouse.path("recovered_returns")
    # A refresh starts the fact anew, and with it what counts as recovered.
    now = warehouse.spark.range(1).select(F.localtimestamp()).head()[0]
    began = fact.agg(F.min("created_at")).head()[0] or now
    types = schemas.column_types(schemas.FACT_CONSUMPTION)
    good = checked.where("broken_column IS NULL")
    saved = _saved(warehouse, path)
    done = None if saved is None else saved.where(F.col("fact_began") == F.lit(began))
    if done is not None:
        good = good.join(done.select("return_id"), "return_id", "left_anti")
    rows = conform_types(good, {"return_id": LongType()} | {c: t for c, t in types.items() if c != "consumption_key"}, {"created_at": F.lit(now)})
    top = max(max_key(fact, "consumption_key"), max_key(done, "consumption_key"))
    keyed = assign_surrogate_keys(rows, "consumption_key", top, order_by=L.FACT_ORDER["fact_consumption"], global_order=True)
    keyed.withColumn("fact_began", F.lit(began)).write.mode("append").parquet(path)

    done = warehouse.spark.read.parquet(path).where(F.col("fact_began") == F.lit(began))
    missing = stored(done.join(fact.select("consumption_key"), "consumption_key", "left_anti"), "unloaded-returns")
    if not missing.isEmpty():
        warehouse.append("fact_consumption", missing)
    broken, kept = checked.where("broken_column IS NOT NULL"), N.quarantine_path(warehouse, "fact_consumption")
    if (quarantine := _saved(warehouse, kept)) is not None:
        broken = stored(broken.join(quarantine.select("return_id"), "return_id", "left_anti"), "newly-quarantined")
    broken.write.mode("append").parquet(kept)

    outcome = checked.select("return_id", F.when(F.col("broken_column").isNull(), "loaded").otherwise("quarantined").alias("outcome"))
    taken = lines.where("dropped").select("return_id", F.col("filed_disco").alias("disco"), "disco_name")
    return taken.join(outcome, "return_id", "left").select("return_id", "disco", "disco_name", F.coalesce("outcome", F.lit("unresolved")).alias("status"))
