"""The current report of every incident, and the two outage tables that follow from it.

``outage_current`` holds the latest report of each incident, typed and keyed,
with its status: ``loaded`` into the fact, ``quarantined`` for a length limit,
or ``unkeyed`` for a missing date or DisCo.  ``fact_outages`` and
``outage_quarantine`` hold the reports of one status.  All three are cut into
buckets by the month in which an outage started, and a busy month further by a
hash of ``outage_id``.  Reports mostly concern recent outages, so a batch
rewrites few buckets, and a filter on dates reads few.  An incident whose start
is corrected moves from one bucket to another.  Batch refreshes and streams
write the same tables, in any order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar import schemas
from voltstar.operators.keys import assign_surrogate_keys
from voltstar.sources.warehouse import Warehouse

ROWS_PER_BUCKET = 250_000
_FACT_COLUMNS = schemas.column_names(schemas.FACT_OUTAGES)


def _start_month() -> Column:
    return F.coalesce(F.date_format("start_datetime", "yyyy-MM"), F.lit("undated"))


def _month_of(bucket: str) -> Column:
    return F.substring_index(bucket, "_", 1)


class OutageStore:
    """Outage tables of a warehouse, written from typed reports (``current_outage_rows``).

    A month's number of buckets follows its number of incidents; once its buckets
    hold four times ``rows_per_bucket`` on average the month's rows move to new ones.
    """

    def __init__(self, warehouse: Warehouse, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.warehouse, self.spark, self.rows_per_bucket = warehouse, warehouse.spark, rows_per_bucket
        self.path = warehouse.path("outage_current")

    def _exists(self, path: str) -> bool:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place)

    def finished(self, path: str) -> bool:
        """Whether a write to this folder was committed."""
        return self._exists(f"{path}/_SUCCESS")

    def current(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if self.finished(self.path) else None

    def replace(self, reports: DataFrame) -> None:
        """Make these reports, one per incident, the whole content."""
        reports = self._new(reports)
        self._apply(self._bucketed(self._with_keys(reports, 0), self._months(reports)), whole=True)

    def _new(self, reports: DataFrame) -> DataFrame:
        """Reports as they enter the store: without a key, created now."""
        return reports.withColumns({"outage_key": F.lit(None).cast("bigint"), "created_at": F.localtimestamp()}).checkpoint(eager=True)

    def merge(self, reports: DataFrame, staged: str) -> bool:
        """Take in reports, one per incident; one logged later than the stored one replaces it.

        The merged buckets are first saved under ``staged``.  If that save was
        finished by an earlier attempt it is used as it is, so a repeated merge
        changes nothing more.  Returns whether this call saved them.
        """
        saves = not self.finished(staged)
        if saves:
            merged, whole = self._merged(reports)
            merged.withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(staged)
        rows = self.spark.read.parquet(staged)
        first = rows.head()
        if first:
            self._apply(rows.drop("whole"), first["whole"])
        return saves

    def _months(self, incoming: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """The number of buckets of every month with incoming rows, and the number it had before."""
        rows = incoming.select(_start_month().alias("month"), F.lit(None).cast("int").alias("n_buckets"), F.lit(True).alias("incoming"))
        if stored is not None:
            rows = rows.union(stored.select(_month_of("bucket"), "n_buckets", F.lit(False)))
        sizes = rows.groupBy("month").agg(F.count("*").alias("n"), F.max("n_buckets").alias("had"), F.max("incoming").alias("incoming")).where("incoming")
        fitting = F.ceil(F.col("n") / self.rows_per_bucket).cast("int")
        outgrown = F.col("had").isNull() | (F.col("n") > 4 * self.rows_per_bucket * F.col("had"))
        return sizes.select("month", F.when(outgrown, fitting).otherwise(F.col("had")).alias("n_buckets"), "had")

    def _bucketed(self, rows: DataFrame, months: DataFrame) -> DataFrame:
        """Rows with their bucket. Those of months that aren't listed stay where they are."""
        stays = [c for c in ("n_buckets", "bucket") if c in rows.columns]
        listed = F.broadcast(months.select(F.col("month").alias("_month"), F.col("n_buckets").alias("_n")))  # twelve rows a year
        placed = rows.join(listed, _start_month() == F.col("_month"), "left")
        bucket = F.concat_ws("_", "_month", F.pmod(F.xxhash64("outage_id"), F.col("_n")).cast("string"))
        new = {"n_buckets": F.col("_n"), "bucket": F.when(F.col("_n").isNotNull(), bucket)}
        return placed.withColumns({c: F.coalesce(e, F.col(c)) if c in stays else e for c, e in new.items()}).drop("_month", "_n")

    def _merged(self, reports: DataFrame) -> tuple[DataFrame, bool]:
        """The new content of every touched bucket, and whether that is all of them.

        Each touched bucket also has a row without an id, so that one left empty is known.
        """
        incoming = self._new(reports)
        stored = self.current()
        if stored is None or stored.isEmpty():
            return self._bucketed(self._with_keys(incoming, 0), self._months(incoming)), True
        months = self._months(incoming, stored).checkpoint(eager=True)
        top = stored.agg(F.max("outage_key")).head()[0] or 0
        # Buckets that reports belong to, those that hold earlier reports of the same incidents, and outgrown months.
        touched = self._bucketed(incoming, months).select("bucket")
        touched = touched.union(stored.select("outage_id", "bucket").join(incoming.select("outage_id"), "outage_id", "left_semi").select("bucket"))
        outgrown = F.broadcast(months.where("n_buckets > had").select("month"))
        touched = touched.union(stored.select("bucket").distinct().join(outgrown, _month_of("bucket") == F.col("month"), "left_semi"))
        names = [r["bucket"] for r in touched.distinct().collect()]  # folder names; as literals they keep other folders from being read
        stored = stored.where(F.col("bucket").isin(names))

        place = {"n_buckets": F.lit(None).cast("int"), "bucket": F.lit(None).cast("string")}
        both = incoming.withColumns(place | {"known": F.lit(False)}).unionByName(stored.withColumn("known", F.lit(True)))
        row = F.struct(*[c for c in both.columns if c not in ("outage_key", "known")])
        latest = both.groupBy(F.col("outage_id").alias("_id")).agg(
            # On a tie the stored report stays, unless only the new one has its keys.
            F.max_by(row, F.struct("logged_at", F.col("status") != "unkeyed", "known")).alias("row"),
            F.max("outage_key").alias("outage_key"),
        )
        rows = self._bucketed(self._with_keys(latest.select("row.*", "outage_key").checkpoint(eager=True), top), months)
        marks = self.spark.createDataFrame([(n,) for n in names], "bucket string")
        return rows.unionByName(marks, allowMissingColumns=True), False

    def _with_keys(self, rows: DataFrame, top: int) -> DataFrame:
        """An incident keeps its key for good; those loaded for the first time get new ones."""
        new = (F.col("status") == "loaded") & F.col("outage_key").isNull()
        keyed = assign_surrogate_keys(rows.where(new), "outage_key", top, order_by=["outage_id"], materialize=False)
        return rows.where(~new).unionByName(keyed)

    def _apply(self, rows: DataFrame, whole: bool) -> None:
        # Sorted within a bucket, so that a filter on dates skips most of its pages.
        rows = rows.repartition("bucket").sortWithinPartitions("bucket", "date_key", "disco_key")
        rows = rows.checkpoint(eager=True) if whole else rows
        held = {"loaded": F.col("status") == "loaded", "quarantined": F.col("status") == "quarantined", "current": F.col("outage_id").isNotNull()}
        counts = rows.groupBy("bucket").agg(*[F.count_if(c).alias(name) for name, c in held.items()]).collect()
        targets = [
            (rows.where(held["loaded"]).select(*_FACT_COLUMNS, "bucket"), self.warehouse.path("fact_outages"), "loaded"),
            (rows.where(held["quarantined"]), self.warehouse.path("outage_quarantine"), "quarantined"),
            (rows.where(held["current"]), self.path, "current"),
        ]

        def write(rows: DataFrame, path: str, name: str) -> None:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy("bucket").parquet(path)
            # A bucket without rows isn't touched by the write above, so it is emptied by itself.
            emptied = [f"{path}/bucket={r['bucket']}" for r in counts if not r[name]]
            for bucket in emptied[:1] if whole else filter(self._exists, emptied):
                self.spark.createDataFrame([], rows.drop("bucket").schema).write.mode("overwrite").parquet(bucket)

        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            for done in [pool.submit(write, *t) for t in targets[:2]]:
                done.result()
        write(*targets[2])
