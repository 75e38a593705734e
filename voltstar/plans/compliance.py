"""Reports on how complete, punctual and severe what the DisCos file is.

Every report reduces its feed with partial aggregates first; windows run over
groups whose size is bounded by the calendar (months of a unit, moments of a
day), never over a DisCo's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.functions.temporal import parse_date, parse_timestamp
from voltstar.operators.joins import broadcast_if_small


def _late_filings(rows: DataFrame, deadlines: DataFrame, feed: str, key: str, day, received: str) -> DataFrame:
    known = F.when(F.col("disco").isin(*domain.DISCO_REGION), F.col("disco"))
    filings = rows.groupBy(key, known.alias("disco_name"), F.trunc(day, "month").alias("month")).agg(F.min(received).alias("received"))
    due = deadlines.groupBy(key).agg(F.max(parse_date("due_date")).alias("due"))
    late = F.to_date("received") > F.col("due")
    grouped = filings.join(due, key, "left").groupBy("disco_name", "month").agg(
        F.count("due").alias("filings"), F.count_if(late).alias("late_filings"), F.count_if(F.col("due").isNull()).alias("no_due_date")
    )
    share = F.try_divide(100.0 * F.col("late_filings"), F.col("filings"))
    return grouped.select(F.lit(feed).alias("feed"), "disco_name", "month", "filings", "late_filings", share.alias("late_pct"), "no_due_date")


def late_filing_rate(returns: DataFrame, return_deadlines: DataFrame, log: DataFrame, outage_deadlines: DataFrame) -> DataFrame:
    """Share of energy returns and outage reports received after their due date, per DisCo and month.

    A filing counts once, on the day it first came in, against the latest due
    date set for it.  Names that aren't exactly a DisCo's form a null group.
    """
    energy = _late_filings(returns, return_deadlines, "energy", "return_id", parse_date("record_date"), "submitted_at")
    outages = _late_filings(log, outage_deadlines, "outages", "outage_id", F.to_date(parse_timestamp("start_datetime")), "logged_at")
    return energy.unionByName(outages)


def filing_gaps(returns: DataFrame) -> DataFrame:
    """Runs of months for which a unit filed nothing for a class that it reports before and after."""
    known = returns.where(F.col("customer_class").isin(*domain.CLASS_VOLTAGE))
    months = known.select("reporting_unit", "customer_class", F.trunc(parse_date("record_date"), "month").alias("month")).dropna().distinct()
    following = F.lead("month").over(Window.partitionBy("reporting_unit", "customer_class").orderBy("month"))
    missing = F.months_between("following", "month").cast("int") - 1
    gaps = months.withColumn("following", following).withColumn("months_missing", missing).where("months_missing > 0")
    return gaps.select("reporting_unit", "customer_class", F.add_months("month", 1).alias("gap_start"), F.add_months("following", -1).alias("gap_end"), "months_missing")


def major_event_days(outage_fact: DataFrame, dim_date: DataFrame, dim_disco: DataFrame) -> DataFrame:
    """Days on which a DisCo's customer-minutes lost lie 2.5 log deviations above its usual day."""
    dates = broadcast_if_small(dim_date.select("date_key", F.col("full_date").alias("event_date")))
    discos = broadcast_if_small(dim_disco.select("disco_key", "disco_name"))
    per_key = outage_fact.groupBy("date_key", "disco_key").agg(F.sum("saidi_minutes").cast("double").alias("customer_minutes"), F.count("*").alias("outages"))
    days = per_key.join(dates, "date_key").join(discos, "disco_key")
    disco = Window.partitionBy("disco_name")
    log = F.when(F.col("customer_minutes") > 0, F.log("customer_minutes"))
    threshold = F.when(F.count(log).over(disco) > 1, F.exp(F.avg(log).over(disco) + 2.5 * F.stddev_samp(log).over(disco)))
    year = F.sum("customer_minutes").over(Window.partitionBy("disco_name", F.year("event_date")))
    rated = days.withColumn("threshold_minutes", threshold).withColumn("year_share_pct", 100.0 * F.col("customer_minutes") / F.when(year != 0, year))
    return rated.where("customer_minutes > threshold_minutes").select("disco_name", "event_date", "customer_minutes", "threshold_minutes", "outages", "year_share_pct")


def peak_interruption(outage_fact: DataFrame, dim_disco: DataFrame) -> DataFrame:
    """Greatest number of customers without supply at one moment, and when, per DisCo and month.

    An outage lasts its reported duration, 72 hours at most, and is cut at
    midnight.  Days are then independent, and changes at the same second are
    added up before the running total, so a day has at most 86,400 rows.
    """
    discos = broadcast_if_small(dim_disco.select("disco_key", "disco_name"))
    spans = outage_fact.where("duration_hours > 0 AND customers_affected IS NOT NULL").select(
        "disco_key", F.col("customers_affected").cast("bigint").alias("customers"), F.col("start_datetime").alias("begin"),
        F.expr("start_datetime + make_dt_interval(0, 0, 0, CAST(least(duration_hours, 72) * 3600 AS DECIMAL(18, 6)))").alias("end"),
    )
    last = F.to_date(F.expr("end - INTERVAL '0.000001' SECOND"))
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("begin"), last)))
    midnight, following = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    starts = F.struct(F.greatest("begin", midnight).alias("at"), F.col("customers").alias("change"), F.lit(1).alias("step"))
    ends = F.when(F.col("end") < following, F.struct(F.col("end").alias("at"), (-F.col("customers")).alias("change"), F.lit(-1).alias("step")))
    moments = days.select("disco_key", "day", F.inline(F.array_compact(F.array(starts, ends)))).groupBy("disco_key", "day", "at").agg(F.sum("change").alias("change"), F.sum("step").alias("step"))
    so_far = Window.partitionBy("disco_key", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select("disco_key", F.trunc("day", "month").alias("month"), "at", F.sum("change").over(so_far).alias("customers"), F.sum("step").over(so_far).alias("outages"))
    # The greatest total, and of equal ones the earliest.
    peak = F.min(F.struct((-F.col("customers")).alias("below"), "at", "outages")).alias("peak")
    in_calendar = running.where(F.col("month").between(F.lit(domain.CALENDAR_START).cast("date"), F.lit(domain.CALENDAR_END).cast("date")))
    months = in_calendar.groupBy("disco_key", "month").agg(peak).join(discos, "disco_key")
    return months.select("disco_name", "month", (-F.col("peak.below")).alias("peak_customers"), F.col("peak.at").alias("peak_at"), F.col("peak.outages").alias("open_outages"))
