"""Speed limits along links, and how long it takes to drive them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import to_whole_or_null
from tessera.operators.lookup import join_attributes, link_number
from tessera.operators.roads import explode_pairs, line_records

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6371008.8


def great_circle_metres(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Length of the shortest way between two points in degrees on a sphere (haversine formula)."""
    half = F.pow(F.sin(F.radians(y2 - y1) / 2), 2)
    half += F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * F.pow(F.sin(F.radians(x2 - x1) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def limit_changes(links: DataFrame, limits: DataFrame) -> DataFrame:
    """Where the limit differs from the last known one before it on the same record.

    ``limits`` have ``record_no``, ``seq`` and ``speedlimit``. A row without a limit changes
    nothing, and neither does one that belongs to no segment. Only the changes are looked up in
    ``links``, so vertices are not spread into rows.
    """
    before = F.lag("speedlimit").over(Window.partitionBy("record_no").orderBy("seq", "speedlimit"))
    known = limits.where("speedlimit is not null and seq >= 0").select("record_no", "seq", "speedlimit", before.alias("limit_before"))
    changes = known.where("speedlimit != limit_before").withColumnRenamed("record_no", "_record")
    # Rows past the last segment come after all others, so they can be left out this late.
    found = line_records(links).join(changes, (F.col("record_no") == F.col("_record")) & (F.col("seq") < F.size("coords") - 1))
    vertex = F.get("coords", F.col("seq").cast("int"))
    return found.select(
        "record_no", F.col("seq").cast("int").alias("vertex_no"), "link_id", vertex["x"].alias("x"), vertex["y"].alias("y"),
        "limit_before", F.col("speedlimit").alias("limit_after"),
    )


def travel_times(links: DataFrame, limits: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``record_no``, ``link_id``, ``length_m`` and ``seconds`` of every record with a segment.

    A segment is driven at its own limit or, without one, at that of its link in ``snapshot``.
    Limits below 1 km/h count as missing, and a single segment without any makes ``seconds``
    NULL. Gaps between parts are not driven. Of several limits of a segment the lowest holds.
    """
    # Both tables are dealt out by record once; all that follows up to the sums stays in place.
    own = limits.where("speedlimit >= 1").repartition("record_no").groupBy("record_no", "seq").agg(F.min("speedlimit").alias("limit"))
    own = own.groupBy(F.col("record_no").alias("_record")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("seq").cast("int"), "limit"))).alias("limits"))
    records = line_records(links).select("record_no", "link_id", "coords", "parts")
    pairs = explode_pairs(records.join(own, F.col("record_no") == F.col("_record"), "left"), ["record_no", "link_id", "parts", "limits"])
    pairs = pairs.where(~F.coalesce(F.array_contains("parts", F.col("seq") + 1), F.lit(False)))
    metres = great_circle_metres(F.col("p1.x"), F.col("p1.y"), F.col("p2.x"), F.col("p2.y"))
    pairs = pairs.select("record_no", "link_id", metres.alias("metres"), F.try_element_at("limits", F.col("seq")).alias("limit"))
    sums = pairs.groupBy("record_no").agg(
        F.first("link_id").alias("link_id"), F.sum("metres").alias("length_m"),
        F.coalesce(F.sum(F.col("metres") * 3.6 / F.col("limit")), F.lit(0.0)).alias("own_seconds"),
        F.coalesce(F.sum(F.when(F.col("limit").isNull(), F.col("metres"))), F.lit(0.0)).alias("rest_m"),
        F.count_if(F.col("limit").isNull()).alias("rest"),
    )
    of_link = to_whole_or_null("speedlimit").try_cast("int")
    attributes = snapshot.select("mapid", F.when(of_link >= 1, of_link).alias("link_limit"))
    rows = join_attributes(sums.withColumn("mapid", link_number()), attributes, ["record_no"])
    rest = F.when(F.col("rest") > 0, F.col("rest_m") * 3.6 / F.col("link_limit")).otherwise(0.0)
    return rows.select("record_no", "link_id", "length_m", (F.col("own_seconds") + rest).alias("seconds"))
