"""What the energy returns say over time: totals as once known, and each unit's DisCo and state.

Both reduce the returns to one row per month of a group first, so the windows
that follow are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.functions.temporal import parse_date
from voltstar.operators.keys import latest_per_key
from voltstar.operators.quality import clip_ranges
from voltstar.operators.versions import RESTATED, VERSION, energy_line_versions
from voltstar.plans.transform import nan_to_null
from voltstar.session import stored


def totals_as_known_on(returns: DataFrame) -> DataFrame:
    """Each DisCo's monthly energy and revenue as known at the end of every later month.

    A line counts from the month in which it came in until the month in which a
    newer version of it did, so it adds its values once and takes them back once.
    The changes are summed per DisCo, month and month-end; a running sum over the
    month-ends gives the totals, and none is added up from scratch.
    """
    lines = latest_per_key(nan_to_null(returns), "return_id", "submitted_at")
    last_day = F.last_day(F.to_date("submitted_at"))
    end = lines.agg(F.max(last_day)).head()[0]
    known = lines.where(F.col("record_date").isNotNull() & F.col("disco").isin(*domain.DISCO_REGION)).withColumn("known_on", last_day)
    # Of versions that came in within one month only the last ever shows.
    versions = energy_line_versions(known, line=F.max)
    same = [c for c in known.columns if c not in [*VERSION, "known_on"]]
    replaced = F.lead("known_on").over(Window.partitionBy(*same).orderBy("known_on"))
    values = clip_ranges(versions.select("disco", F.trunc(parse_date("record_date"), "month").alias("month"), "known_on", replaced.alias("replaced_on"), *[F.col(f"line.{c}").alias(c) for c in RESTATED]), domain.CONSUMPTION_RULES)

    def change(day: str, sign: int) -> Column:
        parts = [F.struct((sign * F.col(c)).alias("value"), F.when(F.col(c).isNotNull(), sign).otherwise(0).alias("n")).alias(c) for c in RESTATED]
        return F.struct(F.col(day).alias("known_on"), F.lit(sign).alias("lines"), *parts)

    changes = values.select("disco", "month", F.inline(F.array(change("known_on", 1), change("replaced_on", -1)))).where("known_on IS NOT NULL")
    sums = changes.groupBy("disco", "month", "known_on").agg(F.sum("lines").alias("lines"), *[F.struct(F.sum(f"{c}.value").alias("value"), F.sum(f"{c}.n").alias("n")).alias(c) for c in RESTATED])
    cell = Window.partitionBy("disco", "month").orderBy("known_on")

    def total(column: str) -> Column:
        return F.when(F.sum(f"{column}.n").over(cell) > 0, F.sum(F.coalesce(f"{column}.value", F.lit(0.0))).over(cell))

    # A total holds until the next change; the last one to the end of the newest month.
    until = F.coalesce(F.add_months(F.trunc(F.lead("known_on").over(cell), "month"), -1), F.trunc(F.lit(end).cast("date"), "month"))
    totals = sums.select("disco", "month", F.sum("lines").over(cell).alias("lines"), *[total(c).alias(c) for c in RESTATED], F.sequence(F.trunc("known_on", "month"), until, F.expr("INTERVAL 1 MONTH")).alias("months"))
    return totals.select(F.col("disco").alias("disco_name"), "month", F.explode("months").alias("known_on"), "lines", *RESTATED).withColumn("known_on", F.last_day("known_on"))


ATTRIBUTES = ("disco", "state")


def unit_months(returns: DataFrame) -> DataFrame:
    """The DisCo and state of each reporting unit in every month with returns.

    One row per unit, ``attribute`` and month: ``value``, the most frequent usable
    one of the month (the first in code-point order on a tie) or else that of the
    month before; ``lines`` and ``filled``, the month's lines and those of them
    without the attribute.  Before the first usable value it is null.
    """
    lines = latest_per_key(returns.select("return_id", "submitted_at", "reporting_unit", "record_date", *ATTRIBUTES), "return_id", "submitted_at")
    dated = lines.where(F.col("reporting_unit").isNotNull() & F.col("record_date").isNotNull()).withColumn("month", F.trunc(parse_date("record_date"), "month"))
    filed = dated.select("reporting_unit", "month", F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("filed")) for a in ATTRIBUTES])))
    texts = filed.groupBy("reporting_unit", "attribute", "month", "filed").agg(F.count("*").alias("n"))
    usable = F.col("filed").isNotNull() & ((F.col("attribute") != "disco") | F.col("filed").isin(*domain.DISCO_REGION))
    months = texts.groupBy("reporting_unit", "attribute", "month").agg(
        F.min(F.when(usable, F.struct((-F.col("n")).alias("rank"), "filed"))).alias("top"), F.sum("n").alias("lines"), F.sum(F.when(F.col("filed").isNull(), F.col("n")).otherwise(0)).alias("filled")
    )
    so_far = Window.partitionBy("reporting_unit", "attribute").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("reporting_unit", "attribute", "month", F.last("top.filed", ignorenulls=True).over(so_far).alias("value"), "lines", "filled")


def unit_history(months: DataFrame) -> DataFrame:
    """When each unit belonged to which DisCo and state: runs of ``unit_months`` with one value.

    Periods of a unit neither overlap nor leave days between them; the last one is open.
    """
    by_month = Window.partitionBy("reporting_unit", "attribute").orderBy("month")
    known = months.where("value IS NOT NULL").withColumn("starts", F.coalesce(F.col("value") != F.lag("value").over(by_month), F.lit(True)))
    runs = known.withColumn("run", F.sum(F.col("starts").cast("int")).over(by_month)).groupBy("reporting_unit", "attribute", "run", "value")
    periods = runs.agg(F.min("month").alias("valid_from"), F.sum("lines").alias("lines"), F.sum("filled").alias("filled"))
    following = F.lead("valid_from").over(Window.partitionBy("reporting_unit", "attribute").orderBy("valid_from"))
    return periods.select("reporting_unit", "attribute", "valid_from", F.date_sub(following, 1).alias("valid_to"), "value", "lines", "filled")


def with_unit_values(lines: DataFrame, months: DataFrame) -> DataFrame:
    """``lines`` with ``unit_disco`` and ``unit_state``, what their unit belonged to in their month.

    ``months`` is a stored ``unit_months`` of the same returns, so a unit with
    very many lines can be split in the join.
    """
    found = months.groupBy("reporting_unit", "month").agg(*[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(f"unit_{a}") for a in ATTRIBUTES])
    found = stored(found.withColumnsRenamed({"reporting_unit": "_unit", "month": "_month"}), "unit-values")
    month = F.trunc(parse_date("record_date"), "month")
    return lines.join(found, (F.col("reporting_unit") == F.col("_unit")) & (month == F.col("_month")), "left").drop("_unit", "_month")


def fill_from_history(returns: DataFrame, months: DataFrame) -> DataFrame:
    """Energy returns whose missing DisCo and state take the value valid for their unit on their date."""
    filled = with_unit_values(returns, months)
    return filled.withColumns({a: F.coalesce(a, f"unit_{a}") for a in ATTRIBUTES}).select(returns.columns)
