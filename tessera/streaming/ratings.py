"""Rating streams: running per-movie totals, latest rating per user and movie, and
per-day counts closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.commits import KeyedTable
from tessera.streaming.sources import parquet_stream


def rating_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Ratings Parquet files under ``source`` as a stream (new files become new batches)."""
    return parquet_stream(spark, source, files_per_batch)


def _upserted(changes: DataFrame, table: KeyedTable, checkpoint: str, mode: str = "append"):
    """Start a query that merges every batch of ``changes`` into ``table``, up to the rows present now."""
    return (changes.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(table.upsert).trigger(availableNow=True).start())


def _totals(target: str) -> KeyedTable:
    # A movie's count only grows, so its newest totals are the greatest.
    return KeyedTable(target, "movie_id long, t struct<ratings:long,rating_sum:long>",
                      lambda rows: rows.groupBy("movie_id").agg(F.max("t").alias("t")))


def start_running_counts(stream: DataFrame, target: str, checkpoint: str):
    """Per-movie count and sum kept in the state store; after each batch the updated totals
    replace the old ones in ``target``."""
    totals = stream.groupBy("movie_id").agg(F.struct(
        F.count("*").alias("ratings"), F.sum(F.col("rating").cast("long")).alias("rating_sum")
    ).alias("t"))
    return _upserted(totals, _totals(target), checkpoint, "update")


def running_counts_table(spark: SparkSession, target: str) -> DataFrame:
    """The current totals of every movie."""
    return _totals(target).read(spark).select(
        "movie_id", "t.ratings", "t.rating_sum", (F.col("t.rating_sum") / F.col("t.ratings")).alias("mean_rating"))


def _latest(target: str) -> KeyedTable:
    return KeyedTable(target, "user_id long, movie_id long, best struct<ts:long,rating:int>, ratings long",
                      lambda rows: rows.groupBy("user_id", "movie_id").agg(
                          F.max("best").alias("best"), F.sum("ratings").alias("ratings")))


def start_latest_upsert(stream: DataFrame, target: str, checkpoint: str):
    """Merge ratings into a table of the latest (ts, rating) and the row count per (user, movie).

    A maximum and a sum don't depend on batch boundaries or arrival order, so neither does the table."""
    rows = stream.select("user_id", "movie_id", F.struct("ts", "rating").alias("best"),
                         F.lit(1).cast("long").alias("ratings"))
    return _upserted(rows, _latest(target), checkpoint)


def latest_table(spark: SparkSession, target: str) -> DataFrame:
    """One row per (user, movie): greatest ts (then higher rating) and all rows received."""
    return _latest(target).read(spark).select("user_id", "movie_id", "best.rating", "best.ts", "ratings")


def _activity(target: str) -> KeyedTable:
    return KeyedTable(target, "user_id long, movie_id long, n long, rating_sum long, first_ts long, last_ts long",
                      lambda rows: rows.groupBy("user_id", "movie_id").agg(
                          F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"),
                          F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def start_user_activity(stream: DataFrame, target: str, checkpoint: str):
    """Merge ratings into a table of counts, sums and time range per (user, movie), which is exact
    under any batching and arrival order."""
    rows = stream.select("user_id", "movie_id", F.lit(1).cast("long").alias("n"), F.col("rating").cast("long").alias("rating_sum"),
                         F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
    return _upserted(rows, _activity(target), checkpoint)


def user_activity_table(spark: SparkSession, target: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last timestamp."""
    return _activity(target).read(spark).groupBy("user_id").agg(
        F.sum("n").alias("ratings"), F.count("*").alias("movies"), (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def start_daily_counts(stream: DataFrame, target: str, checkpoint: str, delay: str = "1 day"):
    """Ratings per UTC day of event time. A day is emitted once the watermark
    (latest event time minus ``delay``) passes its end; rows older than the
    watermark are dropped. The file sink writes each closed day exactly once."""
    events = stream.select(F.timestamp_seconds("ts").alias("event_time"))
    daily = (events.withWatermark("event_time", delay)
             .groupBy(F.window("event_time", "1 day").alias("w"))
             .agg(F.count("*").alias("ratings"))
             .select(F.to_date(F.col("w.start")).alias("day"), "ratings"))
    return (daily.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
            .option("path", target).trigger(availableNow=True).start())
