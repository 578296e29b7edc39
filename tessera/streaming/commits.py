"""Exactly-once output for ``foreachBatch``: one marked folder per batch.

A batch is written to a fresh folder ``<target>/<batch id>-<random>``, and an empty marker file is
added last. Readers take marked folders only, so a batch that broke off halfway is never seen, on
object stores either, where renaming a folder is no single step. After a restart Spark replays the
last batch with the same input; if it is marked already, nothing is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its own object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, target: str) -> dict[int, str]:
    """Folder of every committed batch of ``target`` by its id."""
    fs, p = file_system(spark, target)
    if not fs.exists(p):
        return {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    folders = {int(n.split("-")[0]): f"{target.rstrip('/')}/{n}" for n in names if n[:1].isdigit()
               and fs.exists(file_system(spark, f"{target.rstrip('/')}/{n}/{MARKER}")[1])}
    return dict(sorted(folders.items()))


def commit_batch(df: DataFrame, target: str, batch_id: int) -> str | None:
    """Write ``df`` as batch ``batch_id`` of ``target`` and return its folder; None if it was committed before."""
    spark = df.sparkSession
    if batch_id in committed(spark, target):
        return None
    folder = f"{target.rstrip('/')}/{batch_id:012d}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    fs, marker = file_system(spark, f"{folder}/{MARKER}")
    fs.create(marker).close()
    return folder


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows of all committed batches of ``target`` (empty if none yet)."""
    folders = committed(spark, target).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class KeyedTable:
    """A table with one row per key that every batch is merged into.

    Each committed folder of ``target`` holds the whole table after its batch, and readers take the
    newest. ``merge`` makes one row of all that share a key; rows of a batch look like stored ones.
    A merge reads and writes the whole table once, so batches should be large. The version before the
    newest stays for those who still read it; older ones are deleted if this object wrote them.
    """

    def __init__(self, target: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.target, self.schema, self.merge = target, schema, merge
        self._written: list[str] = []

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after the last committed batch (empty before the first)."""
        folders = list(committed(spark, self.target).values())
        return spark.read.schema(self.schema).parquet(folders[-1]) if folders else spark.createDataFrame([], self.schema)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch in; one that was committed before changes nothing."""
        spark = rows.sparkSession
        folder = commit_batch(self.merge(self.read(spark).unionByName(rows)), self.target, batch_id)
        if folder:
            self._written.append(folder)
        while len(self._written) > 2:
            fs, old = file_system(spark, self._written.pop(0))
            fs.delete(old, True)
