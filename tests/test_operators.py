"""Generic operators on small hand-built rows."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from voltstar import domain, schemas
from voltstar.operators import (
    anomaly_counts,
    approx_medians,
    assign_surrogate_keys,
    check_row_constraints,
    check_unique,
    clip_ranges,
    conform_types,
    exact_medians,
    impute_median,
    latest_per_key,
)


def test_median_fills_gaps(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x DOUBLE")
    assert sorted(r.x for r in impute_median(df).collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_all_missing_column_stays_missing(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x DOUBLE, y BIGINT")
    assert [r.x for r in impute_median(df).collect()] == [None, None]


def test_impute_then_clip(spark):
    df = spark.createDataFrame([(30.0,), (40.0,), (None,)], "hours_of_supply DOUBLE")
    filled = impute_median(df)
    assert sorted(r[0] for r in filled.collect()) == [30.0, 35.0, 40.0]
    rules = {"hours_of_supply": (0.0, 24.0)}
    assert [r[0] for r in clip_ranges(filled, rules).collect()] == [24.0, 24.0, 24.0]
    assert anomaly_counts(filled, rules).where("column_name = 'total'").first().anomalies == 3


def test_clip_and_count_anomalies(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (24.0,), (25.0,), (None,), (float("nan"),)], "hours_of_supply DOUBLE")
    rules = {"hours_of_supply": (0.0, 24.0), "absent_column": (0.0, 1.0)}
    assert [r[0] for r in clip_ranges(df, rules).collect()] == [0.0, 0.0, 24.0, 24.0, None, None]
    counts = {r.column_name: r.anomalies for r in anomaly_counts(df, rules).collect()}
    assert counts == {"hours_of_supply": 2, "total": 2}
    assert [r[0] for r in clip_ranges(clip_ranges(df, rules), rules).collect()] == [0.0, 0.0, 24.0, 24.0, None, None]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 5.0, 5.0, 1e12, -1e12])),
        min_size=0,
        max_size=400,
    )
)
def test_exact_median_equals_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE").repartition(3)
    present = [v for v in values if v is not None]
    expected = float(np.median(present)) if present else None
    # A tiny collect limit forces several histogram rounds.
    got = exact_medians(df, ["x"], buckets=4, collect_limit=5)["x"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_exact_median_with_a_hot_value(spark):
    # One value holds a third of the rows; the rest are spread.
    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(F.col("id").cast("double")).alias("x"))
    values = np.array([7.0 if i % 3 == 0 else float(i) for i in range(30_000)])
    assert exact_medians(df, ["x"], collect_limit=100)["x"] == float(np.median(values))


def test_approx_median_within_rank_bound(spark):
    df = spark.range(10_001).select((F.col("id") * 7 % 10_001).cast("double").alias("x"))
    fill = approx_medians(df, ["x"])["x"]
    below = df.where(F.col("x") < fill).count()
    above = df.where(F.col("x") > fill).count()
    assert below <= 0.51 * 10_001 and above <= 0.51 * 10_001


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_are_1_to_n_for_any_partitioning(spark, parts):
    df = spark.range(1000).select((F.col("id") % 37).alias("v")).repartition(parts)
    keyed = assign_surrogate_keys(df, "k", start_after=100)
    keys = sorted(r.k for r in keyed.collect())
    assert keys == list(range(101, 1101))


def test_surrogate_keys_repeat_for_the_same_input(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("outage_id")).repartition(4, "outage_id")
    a = {r.outage_id: r.k for r in assign_surrogate_keys(df, "k", order_by=["outage_id"]).collect()}
    b = {r.outage_id: r.k for r in assign_surrogate_keys(df, "k", order_by=["outage_id"]).collect()}
    assert a == b


def test_latest_per_key_keeps_the_last_report(spark):
    rows = [("A", 1, "old"), ("A", 3, "new"), ("A", 2, "mid"), ("B", 1, "only"), ("B", 1, "only")]
    df = spark.createDataFrame(rows, "id STRING, t INT, v STRING")
    got = {r.id: r.v for r in latest_per_key(df, "id", "t").collect()}
    assert got == {"A": "new", "B": "only"}


def test_row_constraints_and_unique_ids(spark):
    rows = [("X" * 21, "ok"), (None, "ok"), ("B", "é" * 41), ("C", "fine"), ("C", "fine")]
    df = spark.createDataFrame(rows, "outage_id STRING, affected_state STRING").withColumn("start_datetime", F.lit(1))
    broken = {(r.rule, r.actual_length) for r in check_row_constraints(df, "outage_id", ["outage_id"], {"outage_id": 20, "affected_state": 40}).collect()}
    assert broken == {("outage_id", 21), ("outage_id", None), ("affected_state", 41)}
    repeated = {r.outage_id: r.occurrences for r in check_unique(df, "outage_id").collect()}
    assert repeated == {"C": 2}
    stored = spark.createDataFrame([("B",)], "outage_id STRING")
    assert {r.outage_id for r in check_unique(df, "outage_id", stored).collect()} == {"B", "C"}


def test_conform_types_rounds_and_fails_on_overflow(spark):
    df = spark.createDataFrame([(2.345, 2.5)], "energy_per_customer_kwh DOUBLE, customer_count DOUBLE")
    types = schemas.column_types("energy_per_customer_kwh DECIMAL(10,2), customer_count INT")
    row = conform_types(df, types).first()
    assert (str(row[0]), row[1]) == ("2.35", 3)
    big = spark.createDataFrame([(150_000_000.0, 1.0)], "energy_per_customer_kwh DOUBLE, customer_count DOUBLE")
    with pytest.raises(Exception):
        conform_types(big, types).collect()


def test_rules_cover_six_measures():
    assert len(domain.CONSUMPTION_RULES) == 6
