"""Positions of rows in an order, against plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.indexing import stored_in_order
from tessera.operators.relational import total_order


def test_positions_in_order(spark):
    rows = [(k % 7, f"same prefix {k}") for k in range(500)] + [(None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = stored_in_order(df, [F.col("a").desc_nulls_last(), "b"]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(len(rows)))
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    assert [(r["a"], r["b"]) for r in got] == want
    assert stored_in_order(df.where("false"), ["a"]).count() == 0


def test_repeated_rows_are_dealt_out(spark):
    df = spark.range(50_000, numPartitions=4).select(F.lit("one value").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = stored_in_order(df, ["v"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.select("position").distinct().count() == 50_000
    assert len(got.inputFiles()) > 4


def test_common_prefixes_and_copies_are_spread(spark):
    """Neither ids that begin alike nor copies of one row end up in a single task."""
    ids = spark.range(100_000).selectExpr("concat('order-', lpad(id, 9, '0')) AS order_id", "'x' AS other")
    copies = spark.range(200_000).selectExpr("'17' AS order_id", "'x' AS other")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = total_order(ids.union(copies), "order_id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for f in got.inputFiles() if "/rows/" in f]
    sizes = [r["count"] for r in spark.read.parquet(*files).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 300_000 and max(sizes) < 75_000
    ends = got.groupBy("other").agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(ends)[1:] == (1, 300_000, 300_000)


def test_rows_made_after_sorting_are_numbered_in_place(spark):
    df = spark.createDataFrame([(k, k % 4) for k in range(60)], "a int, n int").repartition(7)
    got = stored_in_order(df, ["a"], "no", 1, lambda d: d.select("a", F.posexplode(F.array_repeat("a", F.col("n")))))
    want = [(k, i) for k in range(60) for i in range(k % 4)]
    assert [(r["a"], r["pos"]) for r in got.orderBy("no").collect()] == want
    assert [r["no"] for r in got.orderBy("no").collect()] == list(range(1, len(want) + 1))
