"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smallest_by_hash(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """The rows whose ``key`` is among the ``most`` first by hash, in all or for each value of ``by``.

    The same table gives the same sample however it is partitioned. Only keys are ranked, and
    no task gets many more than ``most`` of them for each value. Rows without a key or without
    a value of ``by`` are left out.
    """
    keys = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.xxhash64(key).alias("_order"), *([F.col(by).alias("_by")] if by else [])
    )
    if by is None:
        chosen = keys.distinct().orderBy("_order", "_key").limit(most)
    else:
        # Counts of 65,536 ranges of hashes tell which of them hold the first keys; only those are ranked.
        keys = keys.withColumn("_range", F.shiftright("_order", 48))
        counts = keys.groupBy("_by", "_range").agg(F.count("*").alias("_n"))
        before = F.sum("_n").over(Window.partitionBy("_by").orderBy("_range")) - F.col("_n")
        needed = counts.withColumn("_before", before).where(F.col("_before") < most).select("_by", "_range")
        rank = F.row_number().over(Window.partitionBy("_by").orderBy("_order", "_key"))
        chosen = keys.join(needed, ["_by", "_range"], "left_semi").withColumn("_rank", rank).where(F.col("_rank") <= most)
    # The sample's size bounds the chosen keys, so they are sent to the rows and not the rows to them.
    return rows.join(F.broadcast(chosen.select("_key")), F.col(key) == F.col("_key"), "left_semi")
