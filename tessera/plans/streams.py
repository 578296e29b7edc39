"""Streaming jobs run to completion over a table folder: each call starts the
stream with an ``availableNow`` trigger (everything present, in batches), waits
for it and returns the resulting table. Rerunning with the same ``work`` folder
resumes from its checkpoint and processes only new files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_dir
from tessera.streaming import dumps as dump_streams
from tessera.streaming import ratings as rating_streams
from tessera.streaming import roads as road_streams
from tessera.streaming.sources import parquet_stream


def _source(base: str, table: str) -> str:
    return os.path.join(base, f"{table}.parquet")


def rating_counts_from(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the running-totals stream over ``source`` and return the totals table."""
    q = rating_streams.start_running_counts(rating_streams.rating_stream(spark, source, files_per_batch),
                                            f"{work}/totals", f"{work}/checkpoint")
    q.awaitTermination()
    return rating_streams.running_counts_table(spark, f"{work}/totals")


def rating_stream_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Running rating counts and sums per movie from the ratings stream."""
    return rating_counts_from(spark, _source(base, "ratings"), work or run_dir(spark, "rating_stream_counts"))


def rating_latest_from(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the latest-rating upsert stream over ``source`` and return the merged table."""
    q = rating_streams.start_latest_upsert(rating_streams.rating_stream(spark, source, files_per_batch),
                                           f"{work}/latest", f"{work}/checkpoint")
    q.awaitTermination()
    return rating_streams.latest_table(spark, f"{work}/latest")


def rating_stream_latest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each user's latest rating of each movie, upserted from the ratings stream."""
    return rating_latest_from(spark, _source(base, "ratings"), work or run_dir(spark, "rating_stream_latest"))


def user_activity_from(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the user-activity stream over ``source`` and return the merged activity table."""
    q = rating_streams.start_user_activity(rating_streams.rating_stream(spark, source, files_per_batch),
                                           f"{work}/activity", f"{work}/checkpoint")
    q.awaitTermination()
    return rating_streams.user_activity_table(spark, f"{work}/activity")


def rating_stream_user_activity(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each user's rating activity kept up to date from the ratings stream."""
    return user_activity_from(spark, _source(base, "ratings"), work or run_dir(spark, "rating_stream_user_activity"))


def rating_daily_from(spark: SparkSession, source: str, work: str, files_per_batch: int | None = 1,
                      delay: str = "1 day") -> DataFrame:
    """Run the per-day count stream over ``source``; returns the days closed so far."""
    q = rating_streams.start_daily_counts(rating_streams.rating_stream(spark, source, files_per_batch),
                                          f"{work}/daily", f"{work}/checkpoint", delay)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/daily")


def link_segments_from(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the link segmentation stream over ``source``; returns the appended segments."""
    q = road_streams.start_link_segments(parquet_stream(spark, source, files_per_batch), f"{work}/segments", f"{work}/rejects",
                                         f"{work}/checkpoint")
    q.awaitTermination()
    return road_streams.segments_table(spark, f"{work}/segments")


def link_stream_segments(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Locally keyed segments of the road link stream (rejects go to a side table)."""
    return link_segments_from(spark, _source(base, "road_links"), work or run_dir(spark, "link_stream_segments"))


def dump_ingest_from(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the dump ingestion stream over ``source``; returns the appended segment rows."""
    q = dump_streams.start_dump_ingest(parquet_stream(spark, source, files_per_batch), f"{work}/segments", f"{work}/quarantine",
                                       f"{work}/checkpoint")
    q.awaitTermination()
    return dump_streams.ingested_table(spark, f"{work}/segments")


def dump_stream_ingest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Typed segment rows ingested from the dump line stream."""
    return dump_ingest_from(spark, _source(base, "segment_dump"), work or run_dir(spark, "dump_stream_ingest"))


# DuckDB reference: final running totals per movie.
RATING_STREAM_COUNTS_SQL = """
SELECT movie_id, count(*) AS ratings, CAST(sum(rating) AS BIGINT) AS rating_sum, avg(rating) AS mean_rating
FROM ratings GROUP BY movie_id
"""

# DuckDB reference: latest rating per user and movie (higher rating on equal ts).
RATING_STREAM_LATEST_SQL = """
SELECT user_id, movie_id, arg_max(rating, ts * 10 + rating) AS rating, max(ts) AS ts, count(*) AS ratings
FROM ratings GROUP BY user_id, movie_id
"""

# DuckDB reference: per-user activity after all rows have arrived.
RATING_STREAM_USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""
