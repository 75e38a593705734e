"""The transform stage: clean and enrich each raw feed.

Each transform keeps one row per input row.  Energy returns need one global
statistic (the per-column medians, found with a distributed selection that
never gathers a column in one task); everything else is a narrow projection
that runs in a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstar import domain, schemas
from voltstar.functions import measures as M
from voltstar.functions.rounding import missing_if_nan
from voltstar.functions.temporal import parse_date, parse_timestamp
from voltstar.operators.impute import exact_medians, approx_medians, fill_missing, numeric_columns
from voltstar.operators.quality import clip_ranges
from voltstar.sources.csv import csv_scan, csv_sink


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every NaN in a floating column becomes null."""
    exprs = {
        f.name: missing_if_nan(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(exprs) if exprs else df


def transform_consumption(
    df: DataFrame,
    rules: Mapping[str, tuple[float, float]] = domain.CONSUMPTION_RULES,
    identifiers: tuple[str, ...] = ("return_id",),
    exact_median: bool = True,
    impute: list[str] | None = None,
) -> DataFrame:
    """Clean and enrich energy returns; input columns plus seven.

    ``impute`` names the columns to fill, for jobs that use only a few: each
    median costs work on the whole input.  All are filled by default.

    In order: parse ``record_date``; add ``quarter`` and ``quarter_label`` (from
    the year as filed); fill every numeric column's gaps with its exact median
    over the whole input (``identifiers`` are left alone, other numeric columns
    become double); clamp the ruled measures; derive ``atc_c_loss_pct``,
    ``revenue_collected_ngn_m``, ``energy_per_customer_kwh``, ``tariff_band`` and
    ``region``.
    """
    dated = nan_to_null(df).withColumn("record_date", parse_date("record_date"))
    labelled = dated.withColumns(
        {
            "quarter": M.quarter_of("record_date"),
            "quarter_label": M.quarter_label(M.quarter_of("record_date"), "year"),
        }
    )
    to_fill = [c for c in numeric_columns(labelled, skip=identifiers) if impute is None or c in impute]
    medians = exact_medians(labelled, to_fill) if exact_median else approx_medians(labelled, to_fill)
    filled = fill_missing(labelled, medians)
    clipped = clip_ranges(filled, rules)
    return clipped.withColumns(
        {
            "atc_c_loss_pct": F.col("loss_rate_pct"),
            "revenue_collected_ngn_m": M.revenue_collected("revenue_ngn_millions", "collection_efficiency_pct"),
            "energy_per_customer_kwh": M.energy_per_customer("energy_billed_mwh", "customer_count"),
            "tariff_band": M.band_from_hours("hours_of_supply"),
            "region": M.disco_region("disco"),
        }
    )


def transform_outages(df: DataFrame) -> DataFrame:
    """Enrich outage reports; input columns plus eight, no imputing or clipping.

    Parses start and end as wall-clock timestamps; adds year, month, hour and
    weekday of the start, the recomputed duration, customer-minutes (from the
    reported duration), a constant event count and the cause group.
    """
    timed = df.withColumns(
        {
            "start_datetime": parse_timestamp("start_datetime"),
            "end_datetime": parse_timestamp("end_datetime"),
        }
    )
    parts = M.outage_time_parts("start_datetime")
    return timed.withColumns(
        {
            **parts,
            "duration_hours_calc": M.duration_hours_between("start_datetime", "end_datetime"),
            "saidi_minutes": M.customer_minutes(missing_if_nan("duration_hours"), "customers_affected"),
            "saifi_events": F.lit(1).cast("int"),
            "cause_grouped": M.cause_group("cause_category"),
        }
    )


def transform_renewable(df: DataFrame) -> DataFrame:
    """Enrich renewable returns; input columns plus three, no imputing or clipping.

    Parses ``record_date``; adds its quarter, the share of average monthly grid
    supply and the technology's levelised cost estimate.
    """
    dated = nan_to_null(df).withColumn("record_date", parse_date("record_date"))
    return dated.withColumns(
        {
            "quarter": M.quarter_of("record_date"),
            "grid_share_pct": M.grid_share("generation_mwh"),
            "lcoe_estimate_usd_mwh": M.lcoe_estimate("renewable_type"),
        }
    )


CLEANED_SCHEMAS = {
    "consumption": schemas.CONSUMPTION_CLEAN,
    "outages": schemas.OUTAGES_CLEAN,
    "renewable": schemas.RENEWABLE_CLEAN,
}

TRANSFORMS = {
    "consumption": transform_consumption,
    "outages": transform_outages,
    "renewable": transform_renewable,
}


def cleaned_path(out_dir: str, feed: str) -> str:
    """Location of a feed's cleaned output under ``out_dir``."""
    return os.path.join(out_dir, f"{feed}_clean")


def read_cleaned(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The three cleaned outputs under ``out_dir``, read back with the cleaned schemas."""
    return {feed: csv_scan(spark, cleaned_path(out_dir, feed), schemas.struct(ddl)) for feed, ddl in CLEANED_SCHEMAS.items()}


def run_transform_stage(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean the three feeds and write each as headed CSV under ``out_dir``, replacing earlier output.

    Returns (feed, rows_read, rows_written), the written count read back from
    the files.  The feeds are independent, so each is cleaned, written and
    counted from its own thread and their Spark jobs overlap.
    """
    ddl = CLEANED_SCHEMAS

    def one(feed: str) -> tuple[str, int, int]:
        path = cleaned_path(out_dir, feed)
        csv_sink(TRANSFORMS[feed](raw[feed]), path)
        return feed, raw[feed].count(), csv_scan(spark, path, schemas.struct(ddl[feed])).count()

    with ThreadPoolExecutor(max_workers=len(TRANSFORMS)) as pool:
        counts = list(pool.map(one, TRANSFORMS))
    return spark.createDataFrame(counts, "feed STRING, rows_read BIGINT, rows_written BIGINT")
