"""Analytical reports over the warehouse facts, and over filed returns for restatements.

The three views are evaluated from their definitions (``VIEWS``) over any fact and
dimension DataFrames, stored or in memory.  The other reports are DataFrame
plans of the same shape: broadcast joins to bounded dimensions, one partial
aggregate (map-side combine, so a hot DisCo or month costs no extra), and,
where a report compares groups, a window over the small aggregated result
rather than over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar import domain
from voltstar.operators.joins import broadcast_if_small
from voltstar.operators.versions import RESTATED, energy_line_versions
from voltstar.plans.transform import nan_to_null
from voltstar.sources.warehouse import view_over


def _mean(c: str) -> F.Column:
    # Sum over the count of non-null values, as double; null when there are none.
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def disco_performance_monthly(spark: SparkSession, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Energy, revenue, collection, customers and supply hours per DisCo and reporting date."""
    return view_over(spark, "vw_disco_performance_monthly", {"fact_consumption": fact, **dims})


def outage_saidi_saifi(spark: SparkSession, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Outage counts, customer-minutes, events and impact per DisCo and start month."""
    return view_over(spark, "vw_outage_saidi_saifi", {"fact_outages": fact, **dims})


def renewable_summary(spark: SparkSession, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Capacity, generation, emissions, projects and investment per technology, state and month."""
    return view_over(spark, "vw_renewable_summary", {"fact_renewable": fact, **dims})


def star_join(fact: DataFrame, dim_date: DataFrame, dim_disco: DataFrame) -> DataFrame:
    """Consumption fact rows joined to their calendar and DisCo rows on surrogate keys."""
    dates = broadcast_if_small(dim_date.select("date_key", "full_date", "year", "month_name", "quarter_label"))
    discos = broadcast_if_small(dim_disco.select("disco_key", "disco_name", F.col("region").alias("_dim_region")))
    joined = fact.join(dates, "date_key").join(discos, "disco_key")
    return joined.select(
        "consumption_key",
        "full_date",
        "year",
        "month_name",
        "quarter_label",
        "disco_name",
        F.col("_dim_region").alias("region"),
        "energy_injected_mwh",
    )


def _consumption_with_dims(fact: DataFrame, dim_date: DataFrame, dim_disco: DataFrame) -> DataFrame:
    dates = broadcast_if_small(dim_date.select("date_key", "year"))
    discos = broadcast_if_small(dim_disco.select("disco_key", "disco_name", F.col("region").alias("_dim_region")))
    return fact.drop("region").join(dates, "date_key").join(discos, "disco_key").withColumnRenamed("_dim_region", "region")


def disco_year_heatmap(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_disco: DataFrame,
    metric: str = "loss_rate_pct",
    years: list[int] = (2019, 2020, 2021, 2022, 2023, 2024),
) -> DataFrame:
    """DisCo by year matrix of the mean of ``metric``, one column ``y<year>`` per year.

    The year list is fixed up front, so the pivot needs no extra job to find
    its values; the aggregate is computed once per (DisCo, year) and pivoted.
    """
    rows = _consumption_with_dims(fact, dim_date, dim_disco)
    per_cell = rows.groupBy("disco_name", "year").agg(_mean(metric).alias("v"))
    pivoted = per_cell.groupBy("disco_name").pivot("year", list(years)).agg(F.first("v"))
    return pivoted.select("disco_name", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def atc_loss_trend(fact: DataFrame, dim_date: DataFrame, dim_disco: DataFrame) -> DataFrame:
    """Per region and year: mean stored loss, the combined ATC&C loss and its yearly change.

    true_atc_c_loss_pct = 100 * (1 - (sum billed / sum injected) * (sum collected / sum gross)).
    """
    rows = _consumption_with_dims(fact, dim_date, dim_disco)
    agg = rows.groupBy("region", "year").agg(
        _mean("atc_c_loss_pct").alias("avg_atc_c_loss_pct"),
        F.sum("energy_billed_mwh").cast("double").alias("billed"),
        F.sum("energy_injected_mwh").cast("double").alias("injected"),
        F.sum("revenue_collected_ngn_m").cast("double").alias("collected"),
        F.sum("revenue_ngn_millions").cast("double").alias("gross"),
    )
    true_loss = F.lit(100.0) * (
        F.lit(1.0) - F.try_divide(F.col("billed"), F.col("injected")) * F.try_divide(F.col("collected"), F.col("gross"))
    )
    with_loss = agg.select("region", "year", "avg_atc_c_loss_pct", true_loss.alias("true_atc_c_loss_pct"))
    # The window runs over the aggregated (region, year) rows only.
    earlier = Window.partitionBy("region").orderBy("year")
    consecutive = F.lag("year").over(earlier) == F.col("year") - 1
    with_loss = with_loss.withColumn("_prev", F.when(consecutive, F.lag("true_atc_c_loss_pct").over(earlier)))
    return with_loss.select(
        "region",
        "year",
        "avg_atc_c_loss_pct",
        "true_atc_c_loss_pct",
        (F.col("true_atc_c_loss_pct") - F.col("_prev")).alias("change_pct_points"),
    )


def reliability_indices(
    spark: SparkSession,
    outage_fact: DataFrame,
    consumption_fact: DataFrame,
    dims: dict[str, DataFrame],
) -> DataFrame:
    """Per DisCo and year: SAIDI and SAIFI, totals divided by the customers served.

    Customers served is the mean of the monthly view's ``total_customers`` over
    the DisCo's months of that year.  Each fact is aggregated before the join.
    """
    dates = broadcast_if_small(dims["dim_date"].select("date_key", "year"))
    discos = broadcast_if_small(dims["dim_disco"].select("disco_key", "disco_name"))
    outages = (
        outage_fact.join(dates, "date_key")
        .join(discos, "disco_key")
        .groupBy("disco_name", "year")
        .agg(
            F.sum("saidi_minutes").cast("double").alias("total_customer_minutes"),
            F.sum("customers_affected").cast("bigint").alias("total_customers_affected"),
        )
    )
    served = (
        disco_performance_monthly(spark, consumption_fact, dims)
        .groupBy("disco_name", "year")
        .agg(_mean("total_customers").alias("customers_served"))
    )
    joined = outages.join(served, ["disco_name", "year"], "left")
    divisor = F.when(F.col("customers_served") != 0, F.col("customers_served"))
    return joined.select(
        "disco_name",
        "year",
        "total_customer_minutes",
        "total_customers_affected",
        "customers_served",
        F.try_divide(F.col("total_customer_minutes"), divisor).alias("saidi"),
        F.try_divide(F.col("total_customers_affected").cast("double"), divisor).alias("saifi"),
    )


def outage_cause_mix(outage_fact: DataFrame, dim_date: DataFrame, dim_disco: DataFrame) -> DataFrame:
    """Per DisCo, year and cause group: incidents, customer-minutes and their share.

    ``share_customer_minutes_pct`` is the group's part of the DisCo's
    customer-minutes that year (null when the year's total is zero or
    missing).  Fact rows are aggregated first; the share window runs over the
    aggregated rows only, at most a few per DisCo and year.
    """
    dates = broadcast_if_small(dim_date.select("date_key", "year"))
    discos = broadcast_if_small(dim_disco.select("disco_key", "disco_name"))
    groups = (
        outage_fact.join(dates, "date_key")
        .join(discos, "disco_key")
        .groupBy("disco_name", "year", F.col("cause_grouped").alias("cause_group"))
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.sum("saidi_minutes").cast("double").alias("total_customer_minutes"),
            F.sum("customers_affected").cast("bigint").alias("total_customers_affected"),
            _mean("duration_hours").alias("avg_duration_hours"),
        )
    )
    year_total = F.sum("total_customer_minutes").over(Window.partitionBy("disco_name", "year"))
    divisor = F.when(year_total != 0, year_total)
    return groups.select(
        "*", (F.try_divide(F.col("total_customer_minutes"), divisor) * 100).alias("share_customer_minutes_pct")
    )


def renewable_mix(fact: DataFrame, dim_date: DataFrame, dim_renewable_type: DataFrame) -> DataFrame:
    """Each technology's generation and share of its year's total renewable generation."""
    dates = broadcast_if_small(dim_date.select("date_key", "year"))
    types = broadcast_if_small(dim_renewable_type.select("type_key", F.col("type_name").alias("renewable_type")))
    per_type = (
        fact.join(dates, "date_key")
        .join(types, "type_key")
        .groupBy("year", "renewable_type")
        .agg(F.sum("generation_mwh").cast("double").alias("generation_mwh"))
    )
    # The window partitions the few aggregated (year, technology) rows by year.
    total = F.sum("generation_mwh").over(Window.partitionBy("year"))
    share = F.lit(100.0) * F.try_divide(F.col("generation_mwh"), F.when(total != 0, total))
    return per_type.select("year", "renewable_type", "generation_mwh", share.alias("share_pct"))


def collection_by_band(fact: DataFrame, dim_tariff_band: DataFrame) -> DataFrame:
    """Collected over billed revenue per tariff band, with a null-band group."""
    bands = broadcast_if_small(dim_tariff_band.select("band_key", "band_name"))
    agg = (
        fact.join(bands, "band_key", "left")
        .groupBy("band_name")
        .agg(
            F.sum("revenue_ngn_millions").cast("double").alias("gross_revenue_ngn_m"),
            F.sum("revenue_collected_ngn_m").cast("double").alias("collected_revenue_ngn_m"),
        )
    )
    gross = F.when(F.col("gross_revenue_ngn_m") != 0, F.col("gross_revenue_ngn_m"))
    return agg.select(
        "band_name",
        "gross_revenue_ngn_m",
        "collected_revenue_ngn_m",
        (F.lit(100.0) * F.try_divide(F.col("collected_revenue_ngn_m"), gross)).alias("collection_rate_pct"),
    )


def band_compliance(fact: DataFrame, dim_disco: DataFrame, dim_tariff_band: DataFrame) -> DataFrame:
    """Per DisCo and band: share of rows whose hours reach the band's minimum, and mean shortfall."""
    discos = broadcast_if_small(dim_disco.select("disco_key", "disco_name"))
    bands = broadcast_if_small(dim_tariff_band.select("band_key", "band_name", "min_hours"))
    rows = fact.join(discos, "disco_key").join(bands, "band_key")
    hours, minimum = F.col("hours_of_supply"), F.col("min_hours")
    shortfall = F.when(hours.isNull(), F.lit(None)).when(hours >= minimum, F.lit(0)).otherwise(minimum - hours)
    agg = rows.groupBy("disco_name", "band_name").agg(
        F.count("*").alias("row_count"),
        F.count(hours).alias("_with_hours"),
        F.count_if(hours >= minimum).alias("_compliant"),
        F.sum(shortfall).cast("double").alias("_shortfall"),
    )
    with_hours = F.when(F.col("_with_hours") > 0, F.col("_with_hours"))
    return agg.select(
        "disco_name",
        "band_name",
        F.col("row_count").cast("bigint"),
        F.try_divide(F.col("_compliant").cast("double"), with_hours).alias("compliant_share"),
        F.try_divide(F.col("_shortfall"), with_hours).alias("avg_shortfall_hours"),
    )


def restatement_impact(returns: DataFrame) -> DataFrame:
    """Change in monthly DisCo totals when restated energy returns replace the originals.

    Lines are versions of one another as in ``current_energy_lines``: the
    earliest is the original, the latest the current one, and every other line
    of that unit, month and class counts by itself.  The amounts of both are
    summed per DisCo and month; ``change_*`` is current minus original (null
    when either total is null) and ``restated_lines`` counts the lines with more
    than one version.  Names that aren't exactly a DisCo's are reported together
    under a null ``disco``; lines without a date are left out.

    One aggregate picks both versions (re-sent copies repeat every column, so
    they change neither), and one more sums them side by side; no join.
    """
    versions = energy_line_versions(nan_to_null(returns).where("record_date IS NOT NULL"), original=F.min, current=F.max)
    known = F.when(F.col("disco").isin(*domain.DISCO_REGION), F.col("disco"))
    sums = [F.sum(f"{version}.{m}").alias(f"{version}_{m}") for m in RESTATED for version in ("original", "current")]
    restated = F.count_if(F.col("original.return_id") != F.col("current.return_id"))
    totals = versions.groupBy(known.alias("disco"), "record_date").agg(restated.alias("restated_lines"), *sums)
    changes = []
    for m in RESTATED:
        original, current = F.col(f"original_{m}"), F.col(f"current_{m}")
        changes += [original, current, (current - original).alias(f"change_{m}")]
    return totals.select("disco", "record_date", "restated_lines", *changes)
