"""Dump lines as a stream: parsed segment rows appended exactly once, unparsable
segment statements quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.dump import parse_segments, quarantine
from tessera.streaming.commits import commit_batch, read_batches

PARSED_SCHEMA = ("file string, line_no long, segment_id long, link_id string, vtx_1 double, vty_1 double, "
                 "vtx_2 double, vty_2 double, mesh1 long, mesh2 long")
QUARANTINE_SCHEMA = "file string, line_no long, line string"


def start_dump_ingest(stream: DataFrame, segments_target: str, quarantine_target: str, checkpoint: str):
    """Parse every arriving line; segments and quarantined lines are committed per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            commit_batch(parse_segments(batch), segments_target, batch_id)
            commit_batch(quarantine(batch), quarantine_target, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def ingested_table(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, PARSED_SCHEMA)


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, QUARANTINE_SCHEMA)
