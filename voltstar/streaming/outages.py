"""Incremental outage loading with Structured Streaming.

The outage log is read as a file stream, and each micro-batch is merged into
the warehouse's outage tables by ``outage_id``: a report replaces the stored
one only when it was logged later, so late reports are never dropped and the
order of arrival makes no difference.  State lives in tables, not in the
streaming state store (see ``voltstar.plans.outage_store``), and the monthly
index is a view over the fact, current after every batch.

A batch is saved under the stream's own id before any table changes.  A batch
that runs again after a stop or a lost executor finds that copy and writes the
same rows once more.  Copies go once their batch is committed.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar import schemas
from voltstar.plans import load as L
from voltstar.plans.outage_store import ROWS_PER_BUCKET, OutageStore
from voltstar.session import fresh_dir
from voltstar.sources.feeds import table_path
from voltstar.sources.warehouse import Warehouse


def stream_path(table_path: str) -> str:
    """A path a file stream source accepts for a Parquet table.

    A table folder is used as is; a table held in a single file is matched by a
    glob, since the stream source needs a folder to watch.
    """
    if os.path.isfile(table_path):
        head, tail = os.path.split(table_path)
        return os.path.join(head, tail[:-1] + f"[{tail[-1]}]")
    return table_path


def read_outage_stream(spark: SparkSession, table_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The outage log as a streaming DataFrame."""
    reader = spark.readStream.schema(schemas.struct(schemas.OUTAGE_LOG))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(table_path))


def monthly_index(warehouse: Warehouse) -> DataFrame:
    """The current monthly outage index per DisCo (one row per year, month and DisCo)."""
    return warehouse.view("vw_outage_saidi_saifi").withColumn("year", F.col("year").cast("int"))


def run_outage_stream(
    spark: SparkSession,
    source_path: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Process every report available under ``source_path`` and stop.

    Restarting with the same ``checkpoint_path`` resumes after the last
    committed batch; a new one reads the source from its start, which changes
    nothing that is already stored.
    """
    store = OutageStore(warehouse, rows_per_bucket)
    copies: list[str] = []

    def remove_copies() -> None:
        while copies:
            copy = spark._jvm.org.apache.hadoop.fs.Path(copies.pop())
            copy.getFileSystem(spark._jsc.hadoopConfiguration()).delete(copy, True)

    def merge(batch: DataFrame, epoch: int) -> None:
        remove_copies()  # the batch before is committed once the next one starts
        # Spark names each stream in its checkpoint, and counts batches anew in every one.
        stream = json.loads(spark.read.text(os.path.join(checkpoint_path, "metadata")).head()[0])["id"]
        reports = L.current_outage_rows(batch, L.Dimensions.stored(warehouse))
        copy = os.path.join(warehouse.root, "_outage_stream", stream, f"epoch={epoch}")
        if store.merge(reports, copy):  # only those saved by this run are its to remove
            copies.append(copy)

    query = (
        read_outage_stream(spark, source_path, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    remove_copies()


def _stream_into_fresh_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = Warehouse(spark, fresh_dir(spark, "outage-stream"))
    L.create_warehouse(spark, wh)
    L.load_dimensions(spark, wh)
    run_outage_stream(spark, table_path(data_dir, "outage_log"), wh, os.path.join(wh.root, "_checkpoint"))
    return wh


def incremental_outage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the outage log into a fresh warehouse's outage fact; the fact afterwards."""
    return _stream_into_fresh_warehouse(spark, data_dir).read("fact_outages")


def outage_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the outage log and keep the monthly outage index; the index afterwards."""
    return monthly_index(_stream_into_fresh_warehouse(spark, data_dir))
