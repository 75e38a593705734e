"""Fact loads and warehouse jobs, with expected values worked out from the feeds."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.energy_rows import energy_returns
from voltstar import domain
from voltstar.operators.keys import assign_surrogate_keys
from voltstar.plans import jobs
from voltstar.plans import load as L
from voltstar.plans import refresh as N
from voltstar.plans.transform import transform_consumption, transform_outages, transform_renewable
from voltstar.session import fresh_dir
from voltstar.sources.feeds import read_energy_returns, read_outage_log, read_renewable_output
from voltstar.sources.warehouse import Warehouse


def _warehouse(spark, **options):
    wh = Warehouse(spark, fresh_dir(spark, "load-warehouse"))
    L.create_warehouse(spark, wh)
    L.load_dimensions(spark, wh, **options)
    return wh


def _loadable(spark, folder, last="2024-12-31"):
    returns = read_energy_returns(spark, folder)
    return returns.where(F.col("disco").isin(*domain.DISCO_REGION) & F.col("record_date").between("2019-01-01", last))


@pytest.fixture
def parallelism(spark):
    """Sets how many partitions Spark aims at when it reads files, as a cluster's core count does."""
    yield lambda n: (spark.conf.set("spark.sql.leafNodeDefaultParallelism", n), spark.conf.set("spark.sql.files.openCostInBytes", 1))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_keys_stay_whole_when_the_cluster_changes_during_a_load(spark, parallelism):
    path = fresh_dir(spark, "many-rows")
    spark.range(200_000).withColumn("x", F.rand(1)).repartition(4).write.parquet(path)
    for before, after in ((4, 32), (32, 4)):
        parallelism(before)
        keyed = assign_surrogate_keys(spark.read.parquet(path), "key", 0, order_by=[])
        parallelism(after)
        assert tuple(keyed.agg(F.count("*"), F.countDistinct("key"), F.min("key"), F.max("key")).first()) == (200_000, 200_000, 1, 200_000)


def test_surrogate_keys_do_not_depend_on_partitions(spark, sf001):
    found = []
    for partitions, coalesce in ((8, True), (5, False)):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        found.append({r["outage_id"]: r["outage_key"] for r in jobs.surrogate_keys(spark, sf001).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert found[0] == found[1] and sorted(found[0].values()) == list(range(1, len(found[0]) + 1))


def test_load_fact_consumption_keeps_every_keyed_return(spark, sf001):
    fact = jobs.load_fact_consumption(spark, sf001)
    n = _loadable(spark, sf001).count()
    assert tuple(fact.agg(F.count("*"), F.countDistinct("consumption_key"), F.max("consumption_key")).first()) == (n, n, n)


def test_star_join_has_a_row_per_fact_row(spark, sf001):
    joined = jobs.star_join(spark, sf001)
    per_disco = {r["disco_name"]: r["n"] for r in joined.groupBy("disco_name").agg(F.count("*").alias("n")).collect()}
    assert per_disco == {r["disco"]: r["n"] for r in _loadable(spark, sf001).groupBy("disco").agg(F.count("*").alias("n")).collect()}
    assert joined.where(F.year("full_date") != F.col("year")).isEmpty()


def test_run_transform_stage_writes_every_row(spark, sf001):
    counts = {r["feed"]: (r["rows_read"], r["rows_written"]) for r in jobs.run_transform_stage(spark, sf001).collect()}
    assert set(counts) == {"consumption", "outages", "renewable"} and all(a == b > 0 for a, b in counts.values())
    assert counts["consumption"][0] == read_energy_returns(spark, sf001).count()


def test_seed_dimensions(spark, sf001):
    rows = jobs.seed_dimensions(spark, sf001).collect()
    got = {(r["dimension"], r["key_value"]): r for r in rows}
    assert len(rows) == len(got) == 13
    assert got["customer_class", 3]["name"] == "Industrial_HV" and got["customer_class", 3]["typical_load_kw"] == 500
    assert (got["tariff_band", 2]["min_hours"], got["tariff_band", 2]["max_hours"]) == (16, 20)
    assert float(got["renewable_type", 4]["emission_factor_kg_co2_kwh"]) == 0.23


def test_create_warehouse_lists_its_objects(spark, sf001):
    got = {r["object_name"]: (r["kind"], r["column_count"]) for r in jobs.create_warehouse(spark, sf001).collect()}
    assert got == {
        "dim_date": ("table", 11), "dim_disco": ("table", 8), "dim_customer_class": ("table", 5), "dim_tariff_band": ("table", 5),
        "dim_renewable_type": ("table", 4), "fact_consumption": ("table", 20), "fact_outages": ("table", 19), "fact_renewable": ("table", 13),
        "vw_disco_performance_monthly": ("view", 14), "vw_outage_saidi_saifi": ("view", 11), "vw_renewable_summary": ("view", 10),
    }


def test_a_wider_calendar_loads_later_returns(spark, sf001):
    wh = _warehouse(spark, calendar=("2019-01-01", "2025-12-31"))
    L.load_fact_consumption(wh, transform_consumption(read_energy_returns(spark, sf001)))
    fact = wh.read("fact_consumption")
    assert fact.count() == _loadable(spark, sf001, last="2025-12-31").count() > _loadable(spark, sf001).count()
    later = fact.join(wh.read("dim_date"), "date_key").where(F.col("full_date") > dt.date(2024, 12, 31))
    assert not later.isEmpty()


def test_fact_files_are_sorted_by_date(spark, sf001):
    fact = jobs.load_fact_consumption(spark, sf001)
    ordered = fact.select("date_key", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    before = F.lag("date_key").over(Window.partitionBy("file").orderBy("at"))
    assert ordered.withColumn("before", before).where("before > date_key").isEmpty()


def test_restated_totals_hold_no_nan(spark, odd):
    report = jobs.restatement_impact(spark, odd)
    numbers = [c for c, t in report.dtypes if t == "double"]
    assert report.where(F.greatest(*[F.isnan(c).cast("int") for c in numbers]) == 1).isEmpty()
    assert {r["disco"] for r in report.select("disco").distinct().collect()} <= {None, *domain.DISCO_REGION}


def _current_lines(spark, folder):
    """The current energy lines, worked out with pandas."""
    lines = read_energy_returns(spark, folder).toPandas().sort_values(["submitted_at", "return_id"]).drop_duplicates("return_id", keep="last")
    same = [c for c in lines.columns if c not in ("return_id", "submitted_at", "energy_injected_mwh", "energy_billed_mwh", "revenue_ngn_millions")]
    return lines.drop_duplicates(same, keep="last")


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_refresh_energy_keeps_the_current_lines(spark, request, name):
    folder = request.getfixturevalue(name)
    fact = jobs.refresh_energy_warehouse(spark, folder)
    lines = _current_lines(spark, folder)
    kept = lines[lines.disco.isin(domain.DISCO_REGION) & (lines.record_date >= "2019-01-01") & (lines.record_date <= "2024-12-31")]
    assert tuple(fact.agg(F.count("*"), F.countDistinct("consumption_key"), F.max("consumption_key")).first()) == (len(kept),) * 3


def test_refresh_quarantines_what_the_fact_cannot_hold(spark, sf001):
    known = _loadable(spark, sf001).where("state IS NOT NULL").dropDuplicates(["reporting_unit"]).limit(3).toPandas()
    known.loc[0, "state"], known.loc[1, "revenue_ngn_millions"] = "x" * 41, 1e12
    returns = spark.createDataFrame(known, read_energy_returns(spark, sf001).schema)
    wh = _warehouse(spark)
    assert N.refresh_energy_warehouse(wh, returns).count() == 1
    held = {r["return_id"]: r["broken_column"] for r in spark.read.parquet(wh.path("consumption_quarantine")).collect()}
    assert held == {known.return_id[0]: "state", known.return_id[1]: "revenue_ngn_millions"}


def test_renewable_integration_adds_up(spark, sf001):
    got = jobs.renewable_integration(spark, sf001)
    energy, renewable = got.agg(F.sum("energy_injected_mwh"), F.sum("renewable_generation_mwh")).first()
    assert energy == pytest.approx(float(jobs.refresh_energy_warehouse(spark, sf001).agg(F.sum("energy_injected_mwh")).first()[0]))
    assert renewable == pytest.approx(float(jobs.refresh_renewable_warehouse(spark, sf001).agg(F.sum("generation_mwh")).first()[0]))
    assert got.groupBy("month", "state").count().where("count > 1").isEmpty()


def test_extending_the_calendar_equals_a_load_with_the_wider_one(spark, sf001, monkeypatch):
    feeds = read_energy_returns(spark, sf001), read_outage_log(spark, sf001), read_renewable_output(spark, sf001)
    wide = ("2018-01-01", "2025-12-31")
    stepped, whole = _warehouse(spark), _warehouse(spark, calendar=wide)
    for wh in (stepped, whole):
        N.refresh_energy_warehouse(wh, feeds[0])
        L.refresh_outage_warehouse(wh, feeds[1])
        N.refresh_renewable_warehouse(wh, feeds[2])
    held = {table: {r[0]: r for r in stepped.read(table).collect()} for table in L.FACT_ORDER}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):  # the calendar is wider, nothing is loaded yet
        patched.setattr(N, "_write", stop)
        N.extend_calendar(stepped, *feeds, wide)
    added = {(r["table_name"], r["year"]): r["rows_added"] for r in N.extend_calendar(stepped, *feeds, wide).collect()}
    assert len(added) == 24 and all((n > 0) <= (year in (2018, 2025)) for (_, year), n in added.items()) and sum(added.values()) > 0
    assert stepped.read("dim_date").where("date_key = 2193").first()["full_date"] == dt.date(2018, 1, 1)
    for table in L.FACT_ORDER:
        now = {r[0]: r for r in stepped.read(table).collect()}
        assert {key: now[key] for key in held[table]} == held[table]  # keys and times of creation included
        a, b = (wh.read(table).join(wh.read("dim_date").select("date_key", "full_date"), "date_key").drop("date_key", "created_at", f"{table[5:].rstrip('s')}_key") for wh in (stepped, whole))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert N.extend_calendar(stepped, *feeds, wide).where("rows_added <> 0").isEmpty()


def test_a_hot_date_and_disco_is_spread_over_tasks(spark):
    # Made-up returns of one DisCo, all dated on the same day, as monthly returns are.
    wh = _warehouse(spark)
    lines = [{"energy_injected_mwh": float(i)} for i in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would go to one task
    try:
        L.load_fact_consumption(wh, transform_consumption(energy_returns(spark, lines)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = wh.read("fact_consumption").groupBy(F.input_file_name()).count().collect()
    assert len(per_file) >= 4 and max(r["count"] for r in per_file) < 2000


@pytest.mark.parametrize("feed", ["consumption", "outages", "renewable"])
def test_a_load_computes_each_row_once(spark, sf001, feed):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        computed.add(1)
        return text

    wh = _warehouse(spark)
    if feed == "consumption":
        L.load_fact_consumption(wh, transform_consumption(_loadable(spark, sf001)).withColumn("state", seen("state")))
    elif feed == "renewable":
        L.load_fact_renewable(wh, transform_renewable(read_renewable_output(spark, sf001)).withColumn("state", seen("state")))
    else:
        log = L.dedupe_outage_reports(read_outage_log(spark, sf001)).where("length(outage_id) <= 20 AND length(fault_location) <= 120")
        L.load_fact_outages(wh, transform_outages(log).withColumn("severity", seen("severity")))
    loaded = wh.read(f"fact_{feed}").count()
    assert 0 < loaded <= computed.value < 1.5 * loaded  # some rows are dropped for a missing key
