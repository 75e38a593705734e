"""Incremental outage load: any split into batches, late reports, restarts and batch refreshes between."""

import datetime as dt
import os

from pyspark.sql import functions as F

from voltstar import schemas
from voltstar.plans import jobs
from voltstar.plans import load as L
from voltstar.plans.outage_store import OutageStore
from voltstar.session import fresh_dir
from voltstar.sources.feeds import read_outage_log
from voltstar.sources.warehouse import Warehouse
from voltstar.streaming import outages as S


def _fresh_warehouse(spark):
    wh = Warehouse(spark, fresh_dir(spark, "stream-warehouse"))
    L.create_warehouse(spark, wh)
    L.load_dimensions(spark, wh)
    return wh


def _report(outage_id, day, disco="Eko DisCo", location="Feeder 1", month=5):
    """A made-up incident report, logged on the given day of June 2023."""
    values = {
        "outage_id": outage_id, "disco": disco, "affected_state": "Lagos", "start_datetime": f"2023-{month:02}-01 10:00:00",
        "end_datetime": f"2023-{month:02}-01 12:00:00", "duration_hours": 2.0, "cause_category": "Transformer Fault", "severity": "High",
        "customers_affected": 100 + day, "mwh_lost": 1.5, "response_time_hrs": 1.0, "fault_location": location, "resolved": True,
        "logged_at": dt.datetime(2023, 6, day),
    }
    return tuple(values[c] for c in schemas.column_names(schemas.OUTAGE_LOG))


def _log(spark, reports):
    return spark.createDataFrame(reports, schemas.struct(schemas.OUTAGE_LOG))


def _stream(spark, wh, reports, name, **options):
    """Stream these reports from a new source with a new checkpoint."""
    source = os.path.join(wh.root, f"_source_{name}")
    _log(spark, reports).coalesce(1).write.parquet(source)
    S.run_outage_stream(spark, source, wh, os.path.join(wh.root, f"_checkpoint_{name}"), **options)


def _content(wh):
    fact = {(r["outage_id"], r["customers_affected"]) for r in wh.read("fact_outages").collect()}
    held = {r["outage_id"] for r in wh.spark.read.parquet(wh.path("outage_quarantine")).collect()}
    return fact, held


def test_split_stream_with_restart_equals_batch_refresh(spark, sf001):
    source = fresh_dir(spark, "outage-batches")
    log = read_outage_log(spark, sf001).withColumn("part", F.pmod(F.xxhash64("outage_id", "logged_at"), F.lit(3)))
    for part in range(3):
        log.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{source}/batch-{part}")
    wh = _fresh_warehouse(spark)
    S.run_outage_stream(spark, f"{source}/batch-0", wh, os.path.join(wh.root, "_checkpoint_first"), rows_per_bucket=1000)
    for _ in range(2):  # the second run finds nothing new
        S.run_outage_stream(spark, f"{source}/*", wh, os.path.join(wh.root, "_checkpoint"), files_per_batch=1, rows_per_bucket=1000)
    streamed = wh.read("fact_outages")
    batch = jobs.refresh_outage_warehouse(spark, sf001)
    drop = ("outage_key", "created_at")
    assert streamed.drop(*drop).exceptAll(batch.drop(*drop)).isEmpty() and batch.drop(*drop).exceptAll(streamed.drop(*drop)).isEmpty()
    n, distinct = streamed.agg(F.count("*"), F.countDistinct("outage_key")).first()
    assert n == distinct
    monthly = S.monthly_index(wh)
    view = jobs.vw_outage_saidi_saifi(spark, sf001).withColumn("year", F.col("year").cast("int"))
    assert monthly.exceptAll(view).isEmpty() and view.exceptAll(monthly).isEmpty()


def test_incidents_move_between_fact_and_quarantine(spark):
    wh = _fresh_warehouse(spark)
    _stream(spark, wh, [_report("A", 1), _report("B", 1, location="x" * 200), _report("C", 1)], "one")
    assert _content(wh) == ({("A", 101), ("C", 101)}, {"B"})
    _stream(spark, wh, [_report("A", 2, disco="Unknown"), _report("B", 2), _report("C", 2, location="x" * 200)], "two")
    assert _content(wh) == ({("B", 102)}, {"C"})
    _stream(spark, wh, [_report("A", 1), _report("B", 1), _report("D", 1)], "three")  # only D is new
    assert _content(wh) == ({("B", 102), ("D", 101)}, {"C"})


def test_stream_after_a_batch_refresh(spark):
    wh = _fresh_warehouse(spark)
    L.refresh_outage_warehouse(wh, _log(spark, [_report("A", 3), _report("B", 3)]))
    _stream(spark, wh, [_report("A", 2), _report("B", 4), _report("C", 1)], "one")
    assert _content(wh)[0] == {("A", 103), ("B", 104), ("C", 101)}
    L.refresh_outage_warehouse(wh, _log(spark, [_report("C", 5)]))
    assert _content(wh)[0] == {("C", 105)}


def test_a_half_written_batch_is_written_again(spark):
    wh = _fresh_warehouse(spark)
    store = OutageStore(wh)
    reports = L.current_outage_rows(_log(spark, [_report("A", 1), _report("B", 1)]), L.Dimensions.stored(wh))
    staged = os.path.join(wh.root, "_staged")
    store.merge(reports.where("outage_id = 'A'"), staged)
    os.remove(os.path.join(staged.removeprefix("file:"), "_SUCCESS"))  # as if the write had stopped before its end
    store.merge(reports, staged)
    assert {i for i, _ in _content(wh)[0]} == {"A", "B"}


def test_buckets_grow_with_the_number_of_incidents(spark):
    wh = _fresh_warehouse(spark)
    for day, n in ((1, 5), (2, 40)):
        _stream(spark, wh, [_report(f"{day}-{i}", day) for i in range(n)], day, rows_per_bucket=5)
    assert len(_content(wh)[0]) == 45
    assert [r[0] for r in OutageStore(wh).current().select("n_buckets").distinct().collect()] == [9]


def _files(wh, table):
    """The data files of an outage table by the month of their bucket."""
    found = {}
    for folder, _, names in os.walk(wh.path(table).removeprefix("file:")):
        if "bucket=" in folder:
            month = folder.rsplit("bucket=")[1].split("_")[0]
            found.setdefault(month, set()).update(n for n in names if n.endswith(".parquet"))
    return found


def test_a_small_batch_rewrites_only_the_months_it_concerns(spark):
    wh = _fresh_warehouse(spark)
    L.refresh_outage_warehouse(wh, _log(spark, [_report(f"{m}-{i}", 1, month=m) for m in (1, 2, 3, 4) for i in range(3)]))
    before = {t: _files(wh, t) for t in ("fact_outages", "outage_current")}
    keys = {r["outage_id"]: (r["outage_key"], r["created_at"]) for r in wh.read("fact_outages").collect()}
    # One new incident, and one whose start is corrected from February to March.
    _stream(spark, wh, [_report("new", 2, month=3), _report("2-0", 2, month=3)], "one")
    for table, files in before.items():
        after = _files(wh, table)
        assert {m for m in after if after[m] != files[m]} == {"2023-02", "2023-03"}
    rows = {r["outage_id"]: r for r in wh.read("fact_outages").collect()}
    assert len(rows) == wh.read("fact_outages").count() == 13 and rows["2-0"]["start_datetime"].month == 3
    assert all(rows[i]["outage_key"] == key for i, (key, _) in keys.items())
    assert all(rows[i]["created_at"] == made for i, (_, made) in keys.items() if i != "2-0")


def test_a_bucket_is_emptied_and_copies_of_committed_batches_go(spark):
    wh = _fresh_warehouse(spark)
    _stream(spark, wh, [_report("A", 1, month=1), _report("B", 1, month=2)], "one")
    _stream(spark, wh, [_report("A", 2, month=2)], "two")
    assert _content(wh)[0] == {("A", 102), ("B", 101)} and OutageStore(wh).current().count() == 2
    copies = os.path.join(wh.root, "_outage_stream").removeprefix("file:")
    assert [names for folder, _, names in os.walk(copies) if names] == []


def test_only_a_busy_month_gets_more_buckets(spark):
    wh = _fresh_warehouse(spark)
    _stream(spark, wh, [_report("quiet", 1, month=1), _report("busy", 1, month=2)], "one", rows_per_bucket=5)
    _stream(spark, wh, [_report(f"busy-{i}", 2, month=2) for i in range(40)], "two", rows_per_bucket=5)
    sizes = OutageStore(wh).current().groupBy(F.substring_index("bucket", "_", 1)).agg(F.max("n_buckets"), F.count("*")).collect()
    assert sorted(map(tuple, sizes)) == [("2023-01", 1, 1), ("2023-02", 9, 41)]
