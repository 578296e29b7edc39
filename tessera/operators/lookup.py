"""Road attribute lookup: one row per link number, and segment enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import WHOLE_PATTERN, to_whole_or_null
from tessera.functions.text import java_trim

ON_MISSING = ("error", "drop", "keep")


def attribute_snapshot(mapdata: DataFrame) -> DataFrame:
    """One row per ``mapid``; for repeated ids the smallest ``(speedlimit, roadname)``.

    Comparison is binary text, speed limit first, NULL below any text; a
    ``min`` over a struct is combined map-side before the shuffle.
    """
    best = F.min(F.struct("speedlimit", "roadname")).alias("_v")
    return mapdata.groupBy("mapid").agg(best).select("mapid", "_v.speedlimit", "_v.roadname")


def persist_snapshot(snapshot: DataFrame) -> DataFrame:
    """Keep the snapshot for repeated lookups within one run (memory, spilling to disk)."""
    return snapshot.persist(StorageLevel.MEMORY_AND_DISK)


def duplicate_keys(mapdata: DataFrame) -> DataFrame:
    """Ids with two or more rows: their row count, distinct value pairs and the kept pair."""
    return (
        mapdata.groupBy("mapid")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct("speedlimit", "roadname")).alias("variants"),
            F.min(F.struct("speedlimit", "roadname")).alias("_v"),
        )
        .where(F.col("rows") >= 2)
        .select("mapid", "rows", "variants", "_v.speedlimit", "_v.roadname")
    )


def link_number(c: str = "link_id") -> F.Column:
    """A link id text as a whole number after trimming; otherwise NULL."""
    return to_whole_or_null(c)


def join_attributes(rows: DataFrame, attrs: DataFrame, spread: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` joined to ``attrs`` on ``mapid``, reading ``rows`` once.

    Rows without a link number match nothing. Their join key is a hash of the ``spread``
    columns, so they don't pile up in one task.
    """
    key = F.coalesce("mapid", F.xxhash64(*spread))
    found = attrs.withColumnRenamed("mapid", "_mapid")
    return rows.join(found, (key == F.col("_mapid")) & F.col("mapid").isNotNull(), how).drop("_mapid")


def enrich(segments: DataFrame, snapshot: DataFrame, on_missing: str = "error") -> DataFrame:
    """Attach speed limit and road name to each segment's first endpoint.

    Rows whose link id is not a number are handled like misses. ``segments`` may come from
    dumps or from a segment CSV; ``file`` and ``line_no`` are passed on where they exist.
    ``on_missing``: ``error`` fails the job on the first miss, ``drop`` removes
    misses, ``keep`` keeps them with NULL attributes.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, not {on_missing!r}")
    place = [c for c in ("file", "line_no") if c in segments.columns]
    seg = segments.select(
        *place, "segment_id", link_number().alias("mapid"),
        F.col("vtx_1").alias("vtx_x"), F.col("vty_1").alias("vtx_y"), F.col("mesh1").alias("mesh"),
    )
    attrs = snapshot.select("mapid", "speedlimit", "roadname", F.lit(True).alias("_hit"))
    how = "inner" if on_missing == "drop" else "left"
    keyed = join_attributes(seg, attrs, [*place, "segment_id", "vtx_x", "vtx_y"], how)
    out_cols = [*place, "segment_id", "mapid", "vtx_x", "vtx_y", "mesh", "speedlimit", "roadname"]
    if on_missing == "error":
        # The check sits in a filter so the optimizer cannot prune it away.
        fail = F.raise_error(
            F.concat(F.lit("no road attributes for segment "), F.concat_ws(" of ", F.col("segment_id").cast("string"), *place[:1]))
        )
        keyed = keyed.where(F.when(F.col("_hit").isNull(), fail).otherwise(F.col("_hit")))
    return keyed.select(*out_cols)


def unmatched_links(segments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct segment link ids with no attribute row, with their segment counts.

    Segments are read once and counted by link id before the lookup, so each id meets the table once.
    """
    counts = segments.groupBy("link_id").agg(F.count("*").alias("segments")).withColumn("mapid", link_number())
    found = join_attributes(counts, snapshot.select("mapid", F.lit(True).alias("_hit")), ["link_id"])
    numeric = java_trim("link_id").rlike(WHOLE_PATTERN)
    return found.where(F.col("_hit").isNull()).select("link_id", "segments", numeric.alias("numeric"))


def speed_profile(enriched: DataFrame) -> DataFrame:
    """Per start mesh id: segments, rows with a usable whole-number limit, its range and mean, roads."""
    limit = to_whole_or_null("speedlimit").try_cast("int")
    return (
        enriched.select("mesh", limit.alias("limit"), "roadname")
        .groupBy("mesh")
        .agg(
            F.count("*").alias("segments"),
            F.count("limit").alias("with_limit"),
            F.min("limit").alias("min_limit"),
            F.max("limit").alias("max_limit"),
            F.avg("limit").alias("mean_limit"),
            F.count_distinct("roadname").alias("roads"),
        )
    )


def speed_coverage(segments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per start mesh id: total planar segment length, the part with a usable
    whole-number speed limit, and its share (NULL when the total is 0)."""
    from tessera.functions.geo import planar_length

    seg = segments.select(
        link_number().alias("mapid"), F.col("mesh1").alias("mesh"), "segment_id", "vtx_1", "vty_1",
        planar_length("vtx_1", "vty_1", "vtx_2", "vty_2").alias("length"),
    )
    limits = snapshot.select("mapid", to_whole_or_null("speedlimit").alias("_limit"))
    rows = join_attributes(seg, limits, ["segment_id", "vtx_1", "vty_1"])
    out = rows.groupBy("mesh").agg(
        F.sum("length").alias("length"),
        F.coalesce(F.sum(F.when(F.col("_limit").isNotNull(), F.col("length"))), F.lit(0.0)).alias("limited_length"),
    )
    return out.withColumn("limited_share", F.try_divide(F.col("limited_length"), F.col("length")))
