"""Derived measures of the three feeds, as column expressions.

Cleaning measures (quarter labels, loss, revenue, per-customer energy, bands,
regions, outage time parts, durations, impact, cause groups, grid share, cost
estimates) and the accounting rules the feeds are filed under (energy balance,
billed revenue, voltage level, outage end time and severity, renewable yield,
avoided emissions).  All arithmetic is double; ``rnd`` gives the half-even
rounding the rules call for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.functions.codes import lookup
from voltstar.functions.rounding import rnd
from voltstar.functions.temporal import weekday_name


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- energy returns -------------------------------------------------------


def quarter_of(date: Column | str) -> Column:
    """Quarter 1..4 of a date; null without a date."""
    return F.quarter(_col(date))


def quarter_label(quarter: Column | str, year: Column | str) -> Column:
    """'Q<quarter> <year>', such as 'Q3 2021'; null if either part is missing.

    ``year`` is rendered as a whole number even when it is held as a double.
    """
    q = _col(quarter).cast("bigint").cast("string")
    y = _col(year).cast("bigint").cast("string")
    return F.concat(F.lit("Q"), q, F.lit(" "), y)


def revenue_collected(revenue: Column | str, efficiency_pct: Column | str) -> Column:
    """Collected revenue: revenue * collection efficiency / 100, half-even at 2 places."""
    return rnd(_col(revenue) * _col(efficiency_pct) / F.lit(100.0), 2)


def energy_per_customer(billed_mwh: Column | str, customers: Column | str) -> Column:
    """Billed kWh per customer, half-even at 2 places; null for 0 or missing customers."""
    per = F.try_divide(_col(billed_mwh) * F.lit(1000.0), _col(customers).cast("double"))
    return rnd(per, 2)


def band_from_hours(
    hours: Column | str,
    edges: list[float] = domain.BAND_EDGES,
    labels: list[str] = domain.BAND_LABELS,
) -> Column:
    """Label hours of supply with right-closed bins ``(edges[i], edges[i+1]]``.

    Values at or below the first edge, above the last, null or NaN give null.
    """
    h = _col(hours)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (h > F.lit(lo)) & (h <= F.lit(hi)) & ~F.isnan(h)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def disco_region(disco: Column | str) -> Column:
    """Region of a DisCo name, on exact text; unknown or null gives null."""
    return lookup(disco, domain.DISCO_REGION)


def energy_balance(injected: Column | str, loss_rate_pct: Column | str) -> tuple[Column, Column]:
    """Billed energy and system loss from injected energy and a loss percentage.

    Both are computed from unrounded values, then rounded half-even at 2 places.
    """
    inj = _col(injected)
    billed = inj * (F.lit(1.0) - _col(loss_rate_pct) / F.lit(100.0))
    return rnd(billed, 2), rnd(inj - billed, 2)


def billed_revenue(billed_mwh: Column | str, tariff_ngn_kwh: Column | str) -> Column:
    """Billed revenue in million naira: MWh * 1000 * NGN/kWh / 1e6, half-even at 2 places."""
    return rnd(_col(billed_mwh) * F.lit(1000.0) * _col(tariff_ngn_kwh) / F.lit(1_000_000.0), 2)


def voltage_of_class(customer_class: Column | str) -> Column:
    """Voltage level implied by a customer class, on exact text."""
    return lookup(customer_class, domain.CLASS_VOLTAGE)


# --- outages --------------------------------------------------------------


def outage_time_parts(start: Column | str) -> dict[str, Column]:
    """Year, month, hour and full weekday name of a wall-clock start time."""
    s = _col(start)
    return {
        "year": F.year(s),
        "month": F.month(s),
        "hour_of_day": F.hour(s),
        "day_of_week": weekday_name(s),
    }


def duration_hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours, half-even at 2 places; negative allowed, null if a time is missing."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return rnd(micros.cast("double") / F.lit(3_600_000_000.0), 2)


def customer_minutes(duration_hours: Column | str, customers: Column | str) -> Column:
    """Customer-minutes lost: hours * 60 * customers, half-even to a whole number."""
    return rnd(_col(duration_hours) * F.lit(60.0) * _col(customers).cast("double"), 0)


def cause_group(cause: Column | str) -> Column:
    """Group of an outage cause on exact text; anything else, null included, is 'Other'."""
    return lookup(cause, domain.CAUSE_GROUPS, default=domain.OTHER_CAUSE_GROUP)


def capped_duration(duration_hours: Column | str, cap: float = domain.MAX_OUTAGE_HOURS) -> Column:
    """Duration capped at ``cap`` hours; null stays null."""
    d = _col(duration_hours)
    return F.when(d > F.lit(cap), F.lit(cap)).otherwise(d)


def end_from_duration(start: Column | str, duration_hours: Column | str) -> Column:
    """Start plus a duration in hours, truncated to whole seconds.

    The offset is rounded to microseconds, then whole seconds are added to the
    (whole-second) start, so no zone or daylight shift can apply.
    """
    micros = F.rint(_col(duration_hours) * F.lit(3_600_000_000.0)).cast("bigint")
    seconds = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("SECOND", seconds, _col(start))


def severity_of(duration_hours: Column | str) -> Column:
    """'Critical' over 24 hours, 'High' over 8, otherwise 'Medium'; null without a duration."""
    d = _col(duration_hours)
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string"))
        .when(d > F.lit(24.0), F.lit("Critical"))
        .when(d > F.lit(8.0), F.lit("High"))
        .otherwise(F.lit("Medium"))
    )


# --- renewables -----------------------------------------------------------


def grid_share(generation_mwh: Column | str, grid_mwh: float = domain.AVG_GRID_MWH_MONTHLY) -> Column:
    """Generation as a percentage of the average monthly grid supply, half-even at 4 places."""
    return rnd(_col(generation_mwh) / F.lit(grid_mwh) * F.lit(100.0), 4)


def lcoe_estimate(renewable_type: Column | str) -> Column:
    """Levelised cost estimate (USD/MWh) of a technology, on exact text."""
    return lookup(renewable_type, domain.LCOE_USD_MWH)


def renewable_yield(
    capacity_mw: Column | str,
    capacity_factor_pct: Column | str,
    year: Column | str,
    base_year: int = domain.RENEWABLE_BASE_YEAR,
    growth: float = domain.RENEWABLE_GROWTH_PER_YEAR,
    hours: float = domain.HOURS_PER_MONTH,
) -> tuple[Column, Column]:
    """Grown capacity and monthly generation, both half-even at 2 places.

    g = 1 + growth * (year - base_year); capacity * g and
    capacity * (factor_pct / 100) * hours * g, from unrounded values.
    """
    cap = _col(capacity_mw)
    g = F.lit(1.0) + F.lit(growth) * (_col(year).cast("double") - F.lit(float(base_year)))
    factor = _col(capacity_factor_pct) / F.lit(100.0)
    return rnd(cap * g, 2), rnd(cap * factor * F.lit(hours) * g, 2)


def co2_avoided(generation_mwh: Column | str, factor_t_per_mwh: float = domain.GRID_CO2_T_PER_MWH) -> Column:
    """Emissions avoided, tonnes: generation * factor, half-even at 2 places."""
    return rnd(_col(generation_mwh) * F.lit(factor_t_per_mwh), 2)
