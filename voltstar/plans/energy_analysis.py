"""Analyses of the energy returns: subtotals, loss drivers, drift and outliers.

All but the outliers reduce the returns with partial aggregates to a result
bounded by the calendar and the dimensions, and do the rest on that.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstar.functions.rounding import missing_if_nan
from voltstar.functions.temporal import parse_date
from voltstar.operators.joins import broadcast_if_small
from voltstar.operators.keys import assign_surrogate_keys, latest_per_key
from voltstar.session import stored

CUBE_MEASURES = ["energy_injected_mwh", "energy_billed_mwh", "revenue_ngn_millions", "revenue_collected_ngn_m"]


def _class_totals(fact: DataFrame, dims: dict[str, DataFrame], dates: list[str]) -> DataFrame:
    """The fact's rows and sums per region, DisCo, customer class and the given calendar columns."""
    keys = ["date_key", "disco_key", "class_key"]
    sums = fact.groupBy(*keys).agg(F.count("*").alias("lines"), *[F.sum(c).alias(c) for c in CUBE_MEASURES])
    days = broadcast_if_small(dims["dim_date"].select("date_key", *dates))
    discos = broadcast_if_small(dims["dim_disco"].select("disco_key", "disco_name", "region"))
    classes = broadcast_if_small(dims["dim_customer_class"].select("class_key", F.col("class_name").alias("customer_class")))
    named = sums.join(days, "date_key").join(discos, "disco_key").join(classes, "class_key", "left")
    return named.groupBy("region", "disco_name", "customer_class", *dates).agg(F.sum("lines").alias("lines"), *[F.sum(c).alias(c) for c in CUBE_MEASURES])


def energy_cube(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Energy and revenue by place, customer class and time, with every subtotal.

    The levels say what a row covers; a null ``customer_class`` at class level
    stands for lines without a known class.  Fact rows are summed once, and the
    18 grouping sets are built from those sums.
    """
    levels = {
        "place_level": {"all": [], "region": ["region"], "disco": ["region", "disco_name"]},
        "class_level": {"all": [], "class": ["customer_class"]},
        "time_level": {"all": [], "year": ["year"], "quarter": ["year", "quarter"]},
    }
    sets = [list(itertools.chain(*chosen)) for chosen in itertools.product(*[names.values() for names in levels.values()])]
    columns = ["region", "disco_name", "customer_class", "year", "quarter"]

    def level(names: dict[str, list[str]]) -> Column:
        found = F.lit("all")
        for name, filled in names.items():
            if filled:
                found = F.when(F.grouping(filled[-1]) == 0, name).otherwise(found)
        return found

    totals = _class_totals(fact, dims, ["year", "quarter"]).groupingSets(sets, *columns)
    cube = totals.agg(*[level(names).alias(c) for c, names in levels.items()], F.sum("lines").alias("lines"), *[F.sum(c).cast("double").alias(c) for c in CUBE_MEASURES])
    return cube.select(*levels, *columns, "lines", *CUBE_MEASURES)


def loss_change_drivers(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each region's yearly change in combined loss, split into billing, collection and customer mix.

    The combined loss is ``100 * (1 - B * C)``: B averages the classes' billing
    rates by their share of injected energy, C their collection rates by their
    share of revenue.  Billing rates, collection rates and shares are moved from
    last year's to this year's values one after the other; each part is the mean
    of its effects over all orders, so the parts add up to the change.
    """
    classes = _class_totals(fact, dims, ["year"]).groupBy("region", "year", "customer_class").agg(*[F.sum(c).cast("double").alias(c) for c in CUBE_MEASURES])
    injected, billed, revenue, collected = (F.col(c) for c in CUBE_MEASURES)
    year = Window.partitionBy("region", "year")

    def ratio(part: Column, whole: Column) -> Column:
        return F.try_divide(part, F.when(whole != 0, whole))

    rated = classes.select(
        "region", "year", "customer_class",
        *[F.coalesce(ratio(c, F.sum(c).over(year)), F.lit(0.0)).alias(name) for c, name in ((injected, "energy_share"), (revenue, "revenue_share"))],
        ratio(billed, injected).alias("billing"), ratio(collected, revenue).alias("collection"),
    )
    # Each class beside itself a year earlier; a class may be missing in one of them.
    measures = ["energy_share", "revenue_share", "billing", "collection"]
    line = F.struct(*measures)
    turns = F.array(F.struct(F.col("year").cast("int").alias("of"), F.lit(1).alias("now")), F.struct((F.col("year") + 1).cast("int").alias("of"), F.lit(0).alias("now")))
    both = rated.select("region", "customer_class", line.alias("line"), F.inline(turns)).groupBy("region", "of", "customer_class").agg(
        *[F.max(F.when(F.col("now") == now, F.col("line"))).alias(name) for now, name in ((0, "last"), (1, "this"))]
    )

    def share(of: str, name: str) -> Column:
        return F.coalesce(F.col(f"{of}.{name}"), F.lit(0.0))

    def rate(of: str, name: str) -> Column:
        return F.coalesce(F.col(f"{of}.{name}"), F.col(f"{'last' if of == 'this' else 'this'}.{name}"), F.lit(0.0))

    when = ("last", "this")
    averages = [F.sum(share(mix, f"{kind}_share") * rate(rates, name)).alias(f"{name}_{mix}_{rates}") for kind, name in (("energy", "billing"), ("revenue", "collection")) for mix in when for rates in when]
    years = both.groupBy("region", "of").agg(*averages, F.count("last").alias("n_last"), F.count("this").alias("n_this")).where("n_last > 0 AND n_this > 0")

    def loss(moved: set[str]) -> Column:
        mix, billing, collection = ("this" if f in moved else "last" for f in ("mix", "billing", "collection"))
        return 100 * (1 - F.col(f"billing_{mix}_{billing}") * F.col(f"collection_{mix}_{collection}"))

    orders = list(itertools.permutations(["billing", "collection", "mix"]))

    def part(factor: str) -> Column:
        effects = [loss(set(order[: order.index(factor) + 1])) - loss(set(order[: order.index(factor)])) for order in orders]
        return sum(effects[1:], effects[0]) / len(orders)

    everything = set(orders[0])
    return years.select(
        "region", F.col("of").cast("smallint").alias("year"), loss(everything).alias("loss_pct"), (loss(everything) - loss(set())).alias("change_pct_points"),
        part("billing").alias("technical_part"), part("collection").alias("collection_part"), part("mix").alias("mix_part"),
    )


DRIFT_MEASURES = [
    "energy_injected_mwh", "energy_billed_mwh", "system_loss_mwh", "loss_rate_pct", "tariff_rate_ngn_kwh",
    "revenue_ngn_millions", "customer_count", "collection_efficiency_pct", "hours_of_supply",
]


def filing_drift(returns: DataFrame, steps: int = 500) -> DataFrame:
    """How far each month's filed values moved from the month before, per measure.

    ``distance`` is the greatest difference between the two months' shares of
    values up to any point.  Every month and measure is summed up in ``steps``
    quantiles from Spark's mergeable sketch, so no column is gathered, and the
    distance is right to within ``1 / steps`` and the sketch's 0.0002.
    """
    lines = latest_per_key(returns.select("return_id", "record_date", "submitted_at", *DRIFT_MEASURES), "return_id", "submitted_at")
    values = lines.select(F.trunc(parse_date("record_date"), "month").alias("month"), *[missing_if_nan(F.col(c).cast("double")).alias(c) for c in DRIFT_MEASURES]).where("month IS NOT NULL")
    shares = [(i + 1) / steps for i in range(steps)]
    months = values.groupBy("month").agg(F.count("*").alias("lines"), *[F.struct(F.lit(c).alias("measure"), F.count(c).alias("value_count"), F.percentile_approx(c, shares, 10_000).alias("marks")).alias(c) for c in DRIFT_MEASURES])
    measures = months.select("month", "lines", F.inline(F.array(*DRIFT_MEASURES)))
    by_month = Window.partitionBy("measure").orderBy("month")
    previous = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("marks").over(by_month))

    @F.pandas_udf("double")
    def distance(now: pd.Series, before: pd.Series) -> pd.Series:
        def greatest(a: np.ndarray | None, b: np.ndarray | None) -> float | None:
            if a is None or b is None or not len(a) or not len(b):
                return None
            at = np.concatenate([a, b])
            return float(np.abs(np.searchsorted(a, at, "right") - np.searchsorted(b, at, "right")).max()) / steps

        return pd.Series([greatest(a, b) for a, b in zip(now, before)], dtype="float64")

    compared = measures.withColumn("before", previous)
    known = F.col("marks").isNotNull() & F.col("before").isNotNull()
    return compared.select("month", "measure", "value_count", (F.col("lines") - F.col("value_count")).alias("missing_count"), F.when(known, distance("marks", "before")).alias("distance"))


# --- seasonal outliers ----------------------------------------------------

POLISH_ROUNDS = 10


def _group_medians(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The median of each value's group (numbered from 0)."""
    order = np.lexsort([values, groups])
    sizes = np.bincount(groups)
    starts = np.cumsum(sizes) - sizes
    ranked = values[order]
    return ((ranked[starts + (sizes - 1) // 2] + ranked[starts + sizes // 2]) / 2)[groups]


def _polish_in_a_task(key: tuple, unit: pa.Table) -> pa.Table:
    classes = unit["customer_class"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    years = np.unique(classes * 100_000 + unit["year"].to_numpy(), return_inverse=True)[1]
    months = np.unique(unit["month"].to_numpy(), return_inverse=True)[1]
    residual = unit["residual"].to_numpy().copy()
    for _ in range(POLISH_ROUNDS):
        for groups in (years, months):
            residual -= _group_medians(residual, groups)
    return unit.set_column(unit.schema.get_field_index("residual"), "residual", pa.array(residual))


def _polish_by_sorting(lines: DataFrame) -> DataFrame:
    """The same for units too large for a task: every median comes from one sort over the cluster."""
    for turn in range(2 * POLISH_ROUNDS):
        groups = ["reporting_unit", "customer_class", "year"] if turn % 2 == 0 else ["reporting_unit", "month"]
        ranked = stored(assign_surrogate_keys(lines, "place", order_by=[*groups, "residual"], global_order=True), "polish")
        ends = ranked.groupBy(*groups).agg(F.min("place").alias("low"), F.max("place").alias("high"))
        middles = ends.withColumn("place", F.explode(F.array(F.floor((F.col("low") + F.col("high")) / 2), F.ceil((F.col("low") + F.col("high")) / 2))))
        medians = ranked.select("place", "residual").join(middles, "place").groupBy(*groups).agg(F.avg("residual").alias("median"))
        medians = broadcast_if_small(stored(medians.select(*[F.col(g).alias(f"of_{g}") for g in groups], "median"), "medians"))
        same = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups]
        lines = ranked.join(medians, same).withColumn("residual", F.col("residual") - F.col("median")).select(lines.columns)
    return lines


def seasonal_outliers(current: DataFrame, factor: float = 10.0, task_rows: int = 500_000) -> DataFrame:
    """Energy returns that lie ``factor`` times above or below their unit's own pattern.

    Takes the current lines.  Within each reporting unit the logarithm of the
    injected energy loses, ten times over, the median of its class and year and
    then that of its calendar month; what remains tells how far the line is off.
    Steady growth goes with the yearly medians and isn't reported.  Lines without
    a unit, a date or a positive energy are left out.

    A unit of up to ``task_rows`` lines is worked on in one task.  The lines of
    larger ones are spread over the cluster, with the same result.
    """
    date = parse_date("record_date")
    energy = missing_if_nan("energy_injected_mwh")
    lines = current.where(F.col("reporting_unit").isNotNull() & F.col("record_date").isNotNull() & (energy > 0)).select(
        "return_id", "reporting_unit", "customer_class", date.alias("record_date"), "energy_injected_mwh",
        F.year(date).alias("year"), F.month(date).alias("month"), F.log("energy_injected_mwh").alias("residual"),
    )
    lines = stored(lines, "unit-lines")
    large = broadcast_if_small(stored(lines.groupBy("reporting_unit").agg(F.count("*").alias("n")).where(F.col("n") > task_rows).select("reporting_unit"), "large-units"))
    polished = lines.join(large, "reporting_unit", "left_anti").groupBy("reporting_unit").applyInArrow(_polish_in_a_task, lines.schema)
    if not large.isEmpty():
        polished = polished.unionByName(_polish_by_sorting(lines.join(large, "reporting_unit", "left_semi")))
    ratio = F.exp("residual")
    return polished.where(F.abs("residual") >= math.log(factor)).select(
        "return_id", "reporting_unit", "customer_class", "record_date", "energy_injected_mwh", (F.col("energy_injected_mwh") / ratio).alias("expected_mwh"), ratio.alias("ratio")
    )
