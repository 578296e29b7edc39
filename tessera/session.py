"""Session helpers: table loading, the shared work folder and run folders."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (a shared file system); without it the
    call fails rather than fall back to a machine-local folder. Only a local
    session (``local[...]`` master) without a setting gets a fresh folder, which
    is registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tessera-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written as Parquet to the new folder ``path`` and read from there.

    What the query shuffled is removed as soon as it ends, and not only when the driver happens
    to collect its garbage, so that a job of many steps needs no more disk than its largest one.
    """
    spark, cleanup = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(rows.schema).parquet(path)


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path for Python file IO; other paths unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Run time as ``yyyy-MM-dd_HH-mm-ss`` in UTC (24-hour clock, month before day)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc)
    return now.strftime("%Y-%m-%d_%H-%M-%S")
