"""Jobs on the road network as a whole: where roads meet, what lies beside them, how fast they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import to_double_or_null
from tessera.functions.text import java_trim
from tessera.operators import driving, roads, spatial
from tessera.operators.lookup import attribute_snapshot
from tessera.plans.dumps import MAPDATA_SNAPSHOT_SQL
from tessera.plans.roads import LINK_SEGMENTS_SQL
from tessera.session import read_table
from tessera.sources.charset import decode_column, split_fields, strip_line_end

# DuckDB reference: every pair of segments is tested.
LINK_CROSSINGS_SQL = f"""
WITH s AS (
  SELECT record_no, seq, CAST(round(vtx_1 * 1e6) AS BIGINT) AS x1, CAST(round(vty_1 * 1e6) AS BIGINT) AS y1,
         CAST(round(vtx_2 * 1e6) AS BIGINT) AS x2, CAST(round(vty_2 * 1e6) AS BIGINT) AS y2
  FROM ({LINK_SEGMENTS_SQL}) WHERE NOT part_break
), p AS (
  SELECT a.record_no AS record_a, a.seq AS seq_a, b.record_no AS record_b, b.seq AS seq_b,
         a.x1, a.y1, a.x2 - a.x1 AS ux, a.y2 - a.y1 AS uy, b.x2 - b.x1 AS vx, b.y2 - b.y1 AS vy,
         b.x1 - a.x1 AS px, b.y1 - a.y1 AS py, b.x2 - a.x1 AS qx, b.y2 - a.y1 AS qy
  FROM s a JOIN s b ON a.record_no < b.record_no
   AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
   AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
)
SELECT record_a, seq_a, record_b, seq_b,
       (x1 + ux * ((px * vy - py * vx) / (ux * vy - uy * vx))) / 1e6 AS x,
       (y1 + uy * ((px * vy - py * vx) / (ux * vy - uy * vx))) / 1e6 AS y
FROM p
WHERE sign(ux * py - uy * px) * sign(ux * qy - uy * qx) < 0
  AND sign(vy * px - vx * py) * sign(vx * (uy - py) - vy * (ux - px)) < 0
"""

# DuckDB reference: the last known limit before each segment.
SPEED_LIMIT_CHANGES_SQL = """
WITH k AS (
  SELECT DISTINCT l.record_no, CAST(s.seq AS INTEGER) AS vertex_no, l.link_id, l.coords[s.seq + 1].x AS x,
         l.coords[s.seq + 1].y AS y, s.speedlimit AS limit_after
  FROM road_links l JOIN segment_limits s USING (record_no)
  WHERE l.shape_type = 3 AND s.speedlimit IS NOT NULL AND s.seq BETWEEN 0 AND len(l.coords) - 2
)
SELECT record_no, vertex_no, link_id, x, y, limit_before, limit_after
FROM (SELECT *, lag(limit_after) OVER (PARTITION BY record_no ORDER BY vertex_no) AS limit_before FROM k)
WHERE limit_before <> limit_after
"""

# DuckDB reference: length and driving time by segment, then summed.
LINK_TRAVEL_TIMES_SQL = f"""
WITH s AS (
  SELECT record_no, seq, pow(sin(radians(vty_2 - vty_1) / 2), 2)
         + cos(radians(vty_1)) * cos(radians(vty_2)) * pow(sin(radians(vtx_2 - vtx_1) / 2), 2) AS h
  FROM ({LINK_SEGMENTS_SQL}) WHERE NOT part_break
), m AS (
  SELECT mapid, TRY_CAST(regexp_extract(speedlimit, '^[\\x00-\\x20]*([+-]?[0-9]+)[\\x00-\\x20]*$', 1) AS INTEGER) AS link_limit
  FROM ({MAPDATA_SNAPSHOT_SQL})
), o AS (SELECT record_no, seq, min(speedlimit) AS own FROM segment_limits WHERE speedlimit >= 1 GROUP BY ALL), r AS (
  SELECT s.record_no, 2 * 6371008.8 * asin(sqrt(h)) AS metres,
         coalesce(own, CASE WHEN link_limit >= 1 THEN link_limit END) AS speed
  FROM s JOIN road_links l USING (record_no)
  LEFT JOIN o USING (record_no, seq)
  LEFT JOIN m ON m.mapid = TRY_CAST(regexp_extract(l.link_id, '^[\\x00-\\x20]*([+-]?[0-9]+)[\\x00-\\x20]*$', 1) AS BIGINT)
)
SELECT record_no, any_value(l.link_id) AS link_id, sum(metres) AS length_m,
       CASE WHEN count(speed) = count(*) THEN sum(metres * 3.6 / speed) END AS seconds
FROM r JOIN road_links l USING (record_no) GROUP BY record_no
"""


def _road_segments(spark: SparkSession, base: str) -> DataFrame:
    """All segments that are road: gaps between the parts of a record are not."""
    return roads.link_segments(read_table(spark, base, "road_links")).where("not part_break")


def places(spark: SparkSession, lines: DataFrame, charset: str = "EUC-KR") -> DataFrame:
    """``line_no``, ``name``, ``x`` and ``y`` of listed places; both coordinates are NULL unless both are numbers."""
    fields = split_fields(strip_line_end(F.col("_text")))
    rows = decode_column(spark, lines, "raw", charset, "_text").select("line_no", fields.alias("f"))
    x, y = (to_double_or_null(F.get("f", F.lit(k))) for k in (3, 4))
    rows = rows.select("line_no", java_trim(F.get("f", F.lit(1))).alias("name"), x.alias("x"), y.alias("y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return rows.select("line_no", "name", *[F.when(both, F.col(c)).alias(c) for c in ("x", "y")])


def place_nearest_road(spark: SparkSession, base: str) -> DataFrame:
    """The road nearest to every listed place, with the nearest point on it.

    ``link_id`` is the record's id as stored, NULL included.
    """
    listed = places(spark, read_table(spark, base, "place_lines"))
    links = read_table(spark, base, "road_links").withColumn("stored_id", F.col("link_id"))
    segments = roads.link_segments(links, "stored_id").where("not part_break")
    found = spatial.nearest_roads(listed, segments.drop("link_id").withColumnRenamed("stored_id", "link_id"))
    return listed.join(found, ["x", "y"], "left").select(
        "line_no", "name", "x", "y", "record_no", "link_id", "road_x", "road_y", "distance_m")


def link_crossings(spark: SparkSession, base: str) -> DataFrame:
    """Where links cross without a common vertex: bridges and tunnels, or junctions that are missing."""
    return spatial.crossings(_road_segments(spark, base))


def speed_limit_changes(spark: SparkSession, base: str) -> DataFrame:
    """The vertices along each link at which the posted speed limit changes."""
    return driving.limit_changes(read_table(spark, base, "road_links"), read_table(spark, base, "segment_limits"))


def link_travel_times(spark: SparkSession, base: str) -> DataFrame:
    """Length and free-flow driving time of every link, as weights for routing."""
    links, limits, mapdata = (read_table(spark, base, t) for t in ("road_links", "segment_limits", "mapdata"))
    return driving.travel_times(links, limits, attribute_snapshot(mapdata))
