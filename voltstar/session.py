"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "voltstar", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC session zone, ANSI, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode, a fresh folder is
    made under the system temporary directory and set as the checkpoint folder.
    On a cluster an unset setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="voltstar-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written once to a fresh Parquet table under the shared folder.

    For rows that several jobs read: none recomputes them, also not after the
    loss of an executor, and Spark knows their size.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
