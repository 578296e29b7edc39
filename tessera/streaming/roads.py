"""Road link records as a stream: locally keyed segments appended exactly once,
with rejected records in a side table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.roads import POLYLINE, link_segments
from tessera.streaming.commits import commit_batch, read_batches

SEGMENT_SCHEMA = ("record_no long, seq int, link_id string, vtx_1 double, vty_1 double, vtx_2 double, "
                  "vty_2 double, mesh1 long, mesh2 long, part_break boolean")
REJECT_SCHEMA = "record_no long, shape_type int, reason string"


def rejects(links: DataFrame) -> DataFrame:
    """Records that give no segments because they hold no polyline."""
    reason = F.when(F.col("coords").isNull(), F.lit("null_geometry")).otherwise(F.lit("not_a_line"))
    bad = F.col("coords").isNull() | (F.col("shape_type") != POLYLINE)
    return links.where(bad).select("record_no", "shape_type", reason.alias("reason"))


def start_link_segments(stream: DataFrame, segments_target: str, rejects_target: str, checkpoint: str):
    """Segment every arriving record; both outputs are committed per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            commit_batch(link_segments(batch), segments_target, batch_id)
            commit_batch(rejects(batch), rejects_target, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def segments_table(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, SEGMENT_SCHEMA)


def rejects_table(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, REJECT_SCHEMA)


def reject_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rejected records counted per reason."""
    return rejects_table(spark, target).groupBy("reason").agg(F.count("*").alias("records"))
