"""Relational tables over JDBC, read in parallel key ranges.

Credentials always come from the caller. The key range is found with one
small ``min``/``max`` query pushed to the database, then ``numPartitions``
tasks each read one range of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, user: str, password: str,
                          num_partitions: int = 8, driver: str | None = None, fetch_size: int = 10000) -> DataFrame:
    """Every row of ``table`` once, split into ``num_partitions`` ranges of ``column``."""
    props = {"user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        props["driver"] = driver
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    d = {k.lower(): v for k, v in bounds.asDict().items()} if bounds is not None else {}
    lo, hi = d.get("lo"), d.get("hi")
    if lo is None or hi is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def snapshot_table(spark: SparkSession, url: str, table: str, columns: list[str], user: str, password: str,
                   column: str, num_partitions: int = 8) -> DataFrame:
    """Read the named columns once and keep them for repeated lookups in this run."""
    from pyspark import StorageLevel

    df = read_jdbc_partitioned(spark, url, table, column, user, password, num_partitions).select(*columns)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
