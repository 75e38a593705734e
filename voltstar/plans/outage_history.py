"""Reports that follow outages through time: episodes, restoration and repeated faults.

An outage lasts its reported duration from its start.  Times are whole seconds,
and outages of one place that begin in the same second are combined before any
window runs, so the rows of a window are bounded by the calendar: the seconds of
a day or of a month, or the days of the log, never the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.functions.temporal import wall_seconds, wall_time
from voltstar.operators.joins import broadcast_if_small

HOUR = 3600


def _end(hours: Column) -> Column:
    return wall_seconds("start_datetime") + F.round(hours * HOUR).cast("bigint")


def outage_episodes(outage_fact: DataFrame, gap_hours: int = 3) -> DataFrame:
    """Outages of one state that overlap or follow within ``gap_hours``, as one row per episode.

    ``interrupted_hours`` counts overlaps once.  Outages without a state or a
    positive duration are left out; a duration counts up to 72 hours.  The log
    is cut by day: within a day a running maximum gives the latest end so far
    and the start of the running episode, and the maxima of earlier days are
    carried into it, so an episode may span any number of days.
    """
    timed = outage_fact.where("affected_state IS NOT NULL AND duration_hours > 0").select(
        "affected_state", wall_seconds("start_datetime").alias("start"), _end(F.least("duration_hours", F.lit(domain.MAX_OUTAGE_HOURS))).alias("end"), "saidi_minutes"
    )
    moments = timed.groupBy("affected_state", "start").agg(F.max("end").alias("end"), F.count("*").alias("outages"), F.sum("saidi_minutes").alias("customer_minutes"))
    moments = moments.withColumn("day", F.floor(F.col("start") / (24 * HOUR)))

    in_day, earlier_days = Window.partitionBy("affected_state", "day").orderBy("start"), Window.partitionBy("affected_state").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before, so_far = in_day.rowsBetween(Window.unboundedPreceding, -1), in_day.rowsBetween(Window.unboundedPreceding, 0)

    def carried(rows: DataFrame, column: str) -> DataFrame:
        """``column``'s maximum over all earlier days of the state, per day."""
        days = rows.groupBy("affected_state", "day").agg(F.max(column).alias("top"))
        return days.select("affected_state", "day", F.max("top").over(earlier_days).alias(f"earlier_{column}"))

    reached = moments.join(carried(moments, "end"), ["affected_state", "day"]).withColumn("reached", F.greatest(F.max("end").over(before), "earlier_end"))
    opens = F.col("reached").isNull() | (F.col("start") > F.col("reached") + gap_hours * HOUR)
    flagged = reached.withColumn("opening", F.when(opens, F.col("start")))
    placed = flagged.join(carried(flagged, "opening"), ["affected_state", "day"]).withColumn("episode", F.greatest(F.max("opening").over(so_far), "earlier_opening"))
    # The part of each outage that no earlier one covers.
    new_seconds = F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))
    episodes = placed.groupBy("affected_state", "episode").agg(
        F.max("end").alias("end"), F.sum("outages").alias("outages"), F.sum(new_seconds).alias("seconds"), F.sum("customer_minutes").cast("double").alias("customer_minutes")
    )
    return episodes.select(
        "affected_state", wall_time("episode").alias("episode_start"), wall_time("end").alias("episode_end"), "outages", (F.col("seconds") / HOUR).alias("interrupted_hours"), "customer_minutes"
    )


def restoration_curve(outage_fact: DataFrame) -> DataFrame:
    """Share of outages still open after any number of hours, per cause group.

    A product-limit estimate: outages not known to be resolved count as open for
    as long as they were followed.  Outages are counted per group and duration
    first, so the windows run over the different durations only.
    """
    lasted = outage_fact.where("duration_hours >= 0").groupBy("cause_grouped", F.col("duration_hours").alias("hours"))
    counts = lasted.agg(F.count("*").alias("outages"), F.count_if("resolved").alias("restored"))
    longest_first = Window.partitionBy("cause_grouped").orderBy(F.desc("hours"))
    at_risk = counts.withColumn("at_risk", F.sum("outages").over(longest_first)).where("restored > 0")
    still_open = F.product(1 - F.col("restored") / F.col("at_risk")).over(Window.partitionBy("cause_grouped").orderBy("hours"))
    return at_risk.select("cause_grouped", "hours", "at_risk", "restored", still_open.alias("share_open"))


def failed_repairs(outage_fact: DataFrame, dim_disco: DataFrame, within_hours: int = 720) -> DataFrame:
    """How often a technical fault returns at a place within ``within_hours`` of its repair, per DisCo and year.

    Time is cut into spans of ``within_hours``.  A repair looks for the next
    start in its own span and the one after, so starts are put into their span
    and the one before, and no place has to be searched as a whole.
    """
    window_seconds = within_hours * HOUR
    faults = outage_fact.where("cause_grouped = 'Technical' AND fault_location IS NOT NULL AND duration_hours >= 0").select(
        "disco_key", "fault_location", wall_seconds("start_datetime").alias("start"), _end(F.col("duration_hours")).alias("end"), F.year("start_datetime").cast("smallint").alias("year"), "resolved"
    )
    span = F.floor(F.col("at") / window_seconds)
    place = ["disco_key", "fault_location"]
    starts = faults.groupBy(*place, F.col("start").alias("at")).agg(F.count("*").alias("starts")).withColumn("span", F.explode(F.array(span, span - 1)))
    # A repair that took no time mustn't count its own start.
    repairs = faults.where("resolved").groupBy(*place, F.col("end").alias("at"), "year", (F.col("start") == F.col("end")).alias("instant")).agg(F.count("*").alias("repairs")).withColumn("span", span)
    latest_first = Window.partitionBy(*place, "span").orderBy(F.desc("at"))
    start = F.when(F.col("starts").isNotNull(), F.col("at"))
    events = starts.unionByName(repairs, allowMissingColumns=True).select(
        "disco_key", "at", "year", "repairs", "instant",
        F.min(start).over(latest_first.rangeBetween(Window.unboundedPreceding, 0)).alias("next"),
        F.min(start).over(latest_first.rangeBetween(Window.unboundedPreceding, -1)).alias("later"),
        F.sum("starts").over(latest_first.rangeBetween(0, 0)).alias("here"),
    )
    repeat = F.when(F.col("instant") & (F.col("here") < 2), F.col("later")).otherwise(F.col("next"))
    repaired = events.where("repairs IS NOT NULL").withColumn("wait", repeat - F.col("at"))
    failed = F.when(F.col("wait") <= window_seconds, F.col("repairs"))
    totals = repaired.groupBy("disco_key", "year").agg(F.sum("repairs").alias("repairs"), F.coalesce(F.sum(failed), F.lit(0)).alias("failed_repairs"), F.sum(failed * F.col("wait")).alias("waited"))
    named = totals.join(broadcast_if_small(dim_disco.select("disco_key", "disco_name")), "disco_key")
    return named.select(
        "disco_name", "year", "repairs", "failed_repairs", (100.0 * F.col("failed_repairs") / F.col("repairs")).alias("failed_pct"),
        F.try_divide(F.col("waited") / (24 * HOUR), F.col("failed_repairs")).alias("mean_days_to_repeat"),
    )
