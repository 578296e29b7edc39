"""Gap-free numbering of ordered rows without funnelling data through one task.

Spark has no distributed ``zipWithIndex`` for DataFrames, and a window with an
ORDER BY but no PARTITION BY moves every row into a single task.

* :func:`stored_in_order` sorts the rows into files once and numbers them by where they stand.
* :func:`running_offsets` is for sums over rows that already fall into many small buckets in
  that order: each bucket is totalled, a running sum over the totals gives each its offset, and
  a window inside the bucket does the rest. The order key must be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir


def running_offsets(
    df: DataFrame,
    buckets: Sequence[tuple[str, Column]],
    order: Sequence[str],
    weight: Column | None = None,
    out: str = "offset",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    Rows are ordered by the bucket columns, then by ``order`` within a bucket.
    The bucket expressions must not decrease along that order. With the default
    weight of 1 the result is the 0-based row position. Bucket columns named in
    ``partition_by`` restart the count (for example per file).
    """
    w = weight if weight is not None else F.lit(1)
    bucket_names = [name for name, _ in buckets]
    d = df.select("*", *[expr.alias(name) for name, expr in buckets]).withColumn("_w", w.cast("long"))

    totals = d.groupBy(*bucket_names).agg(F.sum("_w").alias("_bucket_total"))
    # One row per bucket: a global window over this small table is cheap.
    ordered = [b for b in bucket_names if b not in partition_by]
    before = Window.partitionBy(*partition_by).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *bucket_names,
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_bucket_offset"),
    )

    inside = Window.partitionBy(*bucket_names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inner_offset", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    # Bucket columns may be NULL by design (a bucket kind that does not apply), so
    # the join is null-safe.
    offsets = offsets.select(*[F.col(b).alias(f"_o{b}") for b in bucket_names], "_bucket_offset")
    cond = [d[b].eqNullSafe(offsets[f"_o{b}"]) for b in bucket_names]
    joined = d.join(offsets, on=cond, how="inner")
    return joined.withColumn(out, (F.col("_bucket_offset") + F.col("_inner_offset")).cast("long")).drop(
        "_w", "_inner_offset", "_bucket_offset", *bucket_names, *[f"_o{b}" for b in bucket_names]
    )


def add_row_index(
    df: DataFrame,
    order: Sequence[str],
    buckets: Sequence[tuple[str, Column]],
    out: str = "row_index",
) -> DataFrame:
    """Gap-free 0-based index in ``order``; ``buckets`` must follow that order."""
    return running_offsets(df, buckets, order, None, out)


def stored_in_order(df: DataFrame, order: Sequence[Column | str], out: str = "position", first: int = 0,
                    then: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` with the position of every row in ``order`` as ``out``, counted from ``first``.

    The rows are sorted into files once; a position is then the number of rows in earlier files
    plus the row's place in its own. No key decides where rows go, so neither common values nor
    common prefixes pile up, and nothing is shuffled a second time. Equal rows stand in any order.
    The files stay in the session's shared folder, as the result reads them.

    ``then`` may turn the sorted rows into others before they are numbered. It must keep them in
    place, as projections, filters and ``explode`` do.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "ordered")
    # The last key deals rows that are equal in all others to several tasks.
    df = df.orderBy(*order, F.monotonically_increasing_id())
    df = df if then is None else then(df)
    df.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{folder}/rows").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place")
    )
    part, piece = (F.regexp_extract("_file", p, 1).cast("int") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    before = Window.orderBy(part, piece).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    sizes = sizes.select(F.col("_file").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per file. Once it is stored, Spark knows its size and broadcasts it if it is small.
    sizes.write.parquet(f"{folder}/files")
    sizes = spark.read.schema(sizes.schema).parquet(f"{folder}/files")
    found = rows.join(sizes, F.col("_file") == F.col("_of"))
    return found.select(*[found[c] for c in df.columns], (F.col("_before") + F.col("_place") + first).alias(out))
