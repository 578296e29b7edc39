"""Streaming jobs: results equal the batch definitions, across batches and restarts."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tessera.plans import dumps, roads, streams
from tessera.streaming.commits import KeyedTable, commit_batch, committed, read_batches
from tests.conftest import assert_same


def _split_copy(spark, src, folder, n, key):
    spark.read.parquet(src).repartitionByRange(n, key).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def _stage(folder, files, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for f in files[:upto]:
        if not os.path.exists(os.path.join(dest, f)):
            shutil.copy(os.path.join(folder, f), os.path.join(dest, f))


def test_rating_counts_survive_restart(spark, odd, tmp_path):
    files = _split_copy(spark, f"{odd}/ratings.parquet", str(tmp_path / "all"), 6, "ts")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _stage(str(tmp_path / "all"), files, src, 3)
    first = streams.rating_counts_from(spark, src, work, files_per_batch=1)
    assert first.count() > 0
    _stage(str(tmp_path / "all"), files, src, len(files))
    streams.rating_counts_from(spark, src, work, files_per_batch=2)
    again = streams.rating_counts_from(spark, src, work, files_per_batch=2)  # nothing new: unchanged
    assert_same(again, odd, streams.RATING_STREAM_COUNTS_SQL)


def test_rating_latest_independent_of_batching(spark, odd, tmp_path):
    files = _split_copy(spark, f"{odd}/ratings.parquet", str(tmp_path / "all"), 5, "user_id")
    src = str(tmp_path / "src")
    _stage(str(tmp_path / "all"), files[::-1], src, 2)
    streams.rating_latest_from(spark, src, str(tmp_path / "w"), files_per_batch=1)
    _stage(str(tmp_path / "all"), files, src, len(files))
    got = streams.rating_latest_from(spark, src, str(tmp_path / "w"), files_per_batch=1)
    assert_same(got, odd, streams.RATING_STREAM_LATEST_SQL)


def test_link_and_dump_streams_restart(spark, odd, tmp_path):
    files = _split_copy(spark, f"{odd}/road_links.parquet", str(tmp_path / "l"), 4, "record_no")
    src = str(tmp_path / "ls")
    _stage(str(tmp_path / "l"), files, src, 1)
    streams.link_segments_from(spark, src, str(tmp_path / "lw"))
    _stage(str(tmp_path / "l"), files, src, len(files))
    got = streams.link_segments_from(spark, src, str(tmp_path / "lw"), files_per_batch=1)
    assert_same(got, odd, roads.LINK_SEGMENTS_SQL)
    from tessera.streaming.roads import reject_counts, rejects_table
    rej = rejects_table(spark, str(tmp_path / "lw" / "rejects"))
    links = spark.read.parquet(f"{odd}/road_links.parquet")
    assert rej.count() == links.where("coords IS NULL OR shape_type <> 3").count()
    counts = {r.reason: r.records for r in reject_counts(spark, str(tmp_path / "lw" / "rejects")).collect()}
    assert sum(counts.values()) == rej.count()

    dfiles = _split_copy(spark, f"{odd}/segment_dump.parquet", str(tmp_path / "d"), 3, "line_no")
    dsrc = str(tmp_path / "ds")
    _stage(str(tmp_path / "d"), dfiles, dsrc, 2)
    streams.dump_ingest_from(spark, dsrc, str(tmp_path / "dw"))
    _stage(str(tmp_path / "d"), dfiles, dsrc, len(dfiles))
    got = streams.dump_ingest_from(spark, dsrc, str(tmp_path / "dw"))
    assert_same(got, odd, dumps.DUMP_TO_SEGMENT_CSV_SQL)


def test_commit_batch_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    target = str(tmp_path / "t")
    assert read_batches(spark, target, "a long, b long").count() == 0
    assert commit_batch(df, target, 0)
    assert commit_batch(df, target, 0) is None
    assert read_batches(spark, target, "a long, b long").count() == 1


def test_half_written_batch_is_ignored(spark, tmp_path):
    """A batch that broke off before its marker is not read, and its replay is merged in once."""
    table = KeyedTable(str(tmp_path / "t"), "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    table.upsert(spark.createDataFrame([(1, 1), (1, 1), (2, 1)], table.schema), 0)
    spark.createDataFrame([(1, 99)], table.schema).write.parquet(f"{table.target}/{1:012d}-broken")
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 2), (2, 1)]
    for batch in (1, 1, 2, 3):
        table.upsert(spark.createDataFrame([(1, 1), (None, 1)], table.schema), batch)
    stored = spark.read.parquet(committed(spark, table.target)[3])
    assert sorted(map(tuple, stored.collect()), key=str) == [(1, 5), (2, 1), (None, 3)]
    assert list(committed(spark, table.target)) == [2, 3]


def test_daily_window_drops_late_rows(spark, tmp_path):
    day = 86400
    # Two rows on day 0; days 3 and 6 move the watermark past day 0, which is then
    # emitted; a row for day 0 arriving after that is dropped. (Spark filters late
    # rows with the previous batch's watermark, so only rows behind a closed day
    # are certain to be dropped.)
    batches = [[(1, 1, 5, 10), (1, 2, 4, 20)], [(2, 1, 3, 3 * day)], [(2, 2, 3, 6 * day)], [(3, 1, 1, 30)],
               [(4, 2, 2, 9 * day)]]
    src = tmp_path / "src"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long").coalesce(1).write.parquet(
            str(src / f"b{i}"))
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for i in range(len(batches)):
        part = [f for f in os.listdir(src / f"b{i}") if f.startswith("part-")][0]
        shutil.copy(src / f"b{i}" / part, os.path.join(flat, f"{i:03d}.parquet"))
        os.utime(os.path.join(flat, f"{i:03d}.parquet"), (1000 + i, 1000 + i))
    out = streams.rating_daily_from(spark, flat, str(tmp_path / "w"), files_per_batch=1)
    got = {str(r.day): r.ratings for r in out.collect()}
    assert got.get("1970-01-01") == 2


def test_user_activity_stream_restart(spark, odd, tmp_path):
    files = _split_copy(spark, f"{odd}/ratings.parquet", str(tmp_path / "all"), 4, "movie_id")
    src, work = str(tmp_path / "src"), str(tmp_path / "w")
    _stage(str(tmp_path / "all"), files, src, 1)
    streams.user_activity_from(spark, src, work)
    _stage(str(tmp_path / "all"), files, src, len(files))
    got = streams.user_activity_from(spark, src, work, files_per_batch=1)
    assert_same(got, odd, streams.RATING_STREAM_USER_ACTIVITY_SQL)
