"""Plain text files as ordered lines: ``file, line_no, line``.

Spark's text reader splits on LF, CRLF and bare CR. Line numbers within a file
survive block splitting: rows are bucketed by ``(file, block start)`` from the
hidden ``_metadata`` column, ordered inside a block by the scan-time
``monotonically_increasing_id()`` (reading order within a task), and numbered
with bucketed running offsets. No file is read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.indexing import running_offsets


def read_text_lines(spark: SparkSession, path: str, name: str = "file_name") -> DataFrame:
    """One row per line of every file under ``path`` with its 0-based line number.

    ``file`` is the file name (``_metadata.file_name``) or, with ``name="file_path"``,
    the full path.
    """
    raw = spark.read.text(path).select(
        F.col(f"_metadata.{name}").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = running_offsets(
        raw,
        buckets=[("_f", F.col("file")), ("_b", F.col("_block"))],
        order=["_seq"],
        out="line_no",
        partition_by=["_f"],
    )
    return numbered.select("file", "line_no", "line")
