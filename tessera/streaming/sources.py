"""Parquet tables as file streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tessera.streaming.commits import file_system

#: Files that a batch takes at most, so that a stream with a long backlog doesn't start with one huge batch.
FILES_PER_BATCH = 1000


def parquet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``; new files become new batches.

    ``path`` is a folder of Parquet files or a single table file; a single file is
    streamed from its folder with a file-name filter, since a file stream watches
    folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    fs, location = file_system(spark, path)
    if fs.getFileStatus(location).isFile():
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
