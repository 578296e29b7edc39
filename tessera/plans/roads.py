"""Road-network jobs over the ``road_links`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.geo import planar_length
from tessera.operators import roads
from tessera.session import read_table, run_dir, run_stamp
from tessera.sources.sinks import write_csv, write_text_lines

SEGMENT_SCHEMA = StructType(
    [
        StructField("segment_id", LongType()),
        StructField("link_id", StringType()),
        StructField("vtx_1", DoubleType()),
        StructField("vty_1", DoubleType()),
        StructField("vtx_2", DoubleType()),
        StructField("vty_2", DoubleType()),
        StructField("mesh1", LongType()),
        StructField("mesh2", LongType()),
    ]
)

# DuckDB reference for the numbered segment table.
SEGMENT_INDEX_SQL = """
WITH l AS (
  SELECT record_no, coalesce(link_id, '') AS link_id, coords
  FROM road_links WHERE shape_type = 3 AND coords IS NOT NULL
), p AS (
  SELECT record_no, link_id, coords, unnest(range(1, len(coords))) AS i FROM l
)
SELECT CAST(row_number() OVER (ORDER BY record_no, i) AS BIGINT) AS segment_id,
       link_id,
       coords[i].x AS vtx_1, coords[i].y AS vty_1,
       coords[i + 1].x AS vtx_2, coords[i + 1].y AS vty_2,
       CAST(trunc((floor(coords[i].y * 100) / 100 - 33.0) * 5300
                + (floor(coords[i].x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh1,
       CAST(trunc((floor(coords[i + 1].y * 100) / 100 - 33.0) * 5300
                + (floor(coords[i + 1].x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh2
FROM p
"""

# DuckDB reference for the text export: header as line 0, then one line per segment.
SEGMENT_TEXT_EXPORT_SQL = f"""
SELECT CAST(0 AS BIGINT) AS line_no, 'segment_id,link_id,vtx_1,vty_1,vtx_2,vty_2,mesh1,mesh2' AS text
UNION ALL
SELECT segment_id, printf('%d,%s,%.6f,%.6f,%.6f,%.6f,%d,%d', segment_id, link_id, vtx_1, vty_1, vtx_2, vty_2,
                          mesh1, mesh2)
FROM ({SEGMENT_INDEX_SQL})
"""

# DuckDB reference for locally keyed segments.
LINK_SEGMENTS_SQL = """
WITH l AS (
  SELECT record_no, link_id, coords, parts
  FROM road_links WHERE shape_type = 3 AND coords IS NOT NULL
), p AS (
  SELECT *, unnest(range(1, len(coords))) AS i FROM l
)
SELECT record_no, CAST(i - 1 AS INTEGER) AS seq, coalesce(link_id, '') AS link_id,
       coords[i].x AS vtx_1, coords[i].y AS vty_1,
       coords[i + 1].x AS vtx_2, coords[i + 1].y AS vty_2,
       CAST(trunc((floor(coords[i].y * 100) / 100 - 33.0) * 5300
                + (floor(coords[i].x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh1,
       CAST(trunc((floor(coords[i + 1].y * 100) / 100 - 33.0) * 5300
                + (floor(coords[i + 1].x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh2,
       coalesce(list_contains(parts, CAST(i AS INTEGER)), false) AS part_break
FROM p
"""

# DuckDB reference for per-vertex grid ids.
VERTEX_MESH_SQL = """
WITH l AS (
  SELECT record_no, link_id, coords FROM road_links
  WHERE shape_type = 3 AND coords IS NOT NULL
), v AS (
  SELECT record_no, link_id, unnest(coords) AS p, unnest(range(len(coords))) AS vertex_no FROM l
)
SELECT record_no, CAST(vertex_no AS INTEGER) AS vertex_no, link_id, p.x AS x, p.y AS y,
       CAST(trunc((floor(p.y * 100) / 100 - 33.0) * 5300
                + (floor(p.x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh
FROM v
"""

_SEGMENTS_WITH_RECORD = """
WITH l AS (
  SELECT record_no, coords FROM road_links WHERE shape_type = 3 AND coords IS NOT NULL
), p AS (SELECT record_no, coords, unnest(range(1, len(coords))) AS i FROM l),
s AS (
  SELECT record_no,
         coords[i].x AS vtx_1, coords[i].y AS vty_1, coords[i + 1].x AS vtx_2, coords[i + 1].y AS vty_2,
         CAST(trunc((floor(coords[i].y * 100) / 100 - 33.0) * 5300
                  + (floor(coords[i].x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh1,
         CAST(trunc((floor(coords[i + 1].y * 100) / 100 - 33.0) * 5300
                  + (floor(coords[i + 1].x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh2
  FROM p
)
"""

# DuckDB reference for per-mesh segment counts.
MESH_SEGMENT_COUNTS_SQL = (
    _SEGMENTS_WITH_RECORD
    + """
SELECT mesh1 AS mesh, count(*) AS segments, count(DISTINCT record_no) AS links,
       CAST(sum(CASE WHEN vtx_1 = vtx_2 AND vty_1 = vty_2 THEN 1 ELSE 0 END) AS BIGINT) AS zero_length
FROM s GROUP BY mesh1
"""
)

# DuckDB reference for mesh coverage by segment ends.
MESH_LINK_COVERAGE_SQL = (
    _SEGMENTS_WITH_RECORD
    + """
SELECT mesh, count(*) AS segment_ends, count(DISTINCT record_no) AS links
FROM (SELECT record_no, mesh1 AS mesh FROM s UNION ALL SELECT record_no, mesh2 FROM s)
GROUP BY mesh
"""
)

# DuckDB reference for per-link lengths.
SEGMENT_LINK_LENGTHS_SQL = """
WITH l AS (
  SELECT record_no, coalesce(link_id, '') AS link_id, coords FROM road_links
  WHERE shape_type = 3 AND coords IS NOT NULL AND len(coords) > 1
), p AS (SELECT *, unnest(range(1, len(coords))) AS i FROM l)
SELECT record_no, link_id, count(*) AS segments,
       sum(sqrt(pow(coords[i + 1].x - coords[i].x, 2) + pow(coords[i + 1].y - coords[i].y, 2))) AS length,
       CAST(sum(CASE WHEN coords[i].x = coords[i + 1].x AND coords[i].y = coords[i + 1].y THEN 1 ELSE 0 END)
            AS BIGINT) AS zero_length
FROM p GROUP BY record_no, link_id
"""

# DuckDB reference for the segments that bridge parts.
LINK_PART_GAPS_SQL = """
WITH l AS (
  SELECT record_no, coalesce(link_id, '') AS link_id, coords, parts FROM road_links
  WHERE shape_type = 3 AND coords IS NOT NULL
), p AS (SELECT *, unnest(range(1, len(coords))) AS i FROM l)
SELECT record_no, CAST(i - 1 AS INTEGER) AS seq, link_id,
       sqrt(pow(coords[i + 1].x - coords[i].x, 2) + pow(coords[i + 1].y - coords[i].y, 2)) AS gap_length
FROM p WHERE coalesce(list_contains(parts, CAST(i AS INTEGER)), false)
"""

# DuckDB reference for segments crossing grid cells.
MESH_NEIGHBOUR_FLOWS_SQL = """
WITH l AS (
  SELECT coords FROM road_links WHERE shape_type = 3 AND coords IS NOT NULL
), p AS (SELECT coords, unnest(range(1, len(coords))) AS i FROM l),
c AS (
  SELECT CAST(floor(coords[i].y * 100) - 3300 AS BIGINT) AS row_from,
         CAST(floor(coords[i].x * 100) - 12580 AS BIGINT) AS col_from,
         CAST(floor(coords[i + 1].y * 100) - 3300 AS BIGINT) AS row_to,
         CAST(floor(coords[i + 1].x * 100) - 12580 AS BIGINT) AS col_to
  FROM p
)
SELECT row_from, col_from, row_to, col_to, count(*) AS segments,
       abs(row_to - row_from) <= 1 AND abs(col_to - col_from) <= 1 AS adjacent
FROM c WHERE row_from <> row_to OR col_from <> col_to
GROUP BY ALL
"""

# DuckDB reference for turning angles at interior vertices.
LINK_TURN_ANGLES_SQL = """
WITH l AS (
  SELECT record_no, coalesce(link_id, '') AS link_id, coords FROM road_links
  WHERE shape_type = 3 AND coords IS NOT NULL AND len(coords) > 2
), p AS (SELECT *, unnest(range(2, len(coords))) AS i FROM l),
d AS (
  SELECT record_no, link_id, i,
         coords[i].x - coords[i - 1].x AS ux, coords[i].y - coords[i - 1].y AS uy,
         coords[i + 1].x - coords[i].x AS wx, coords[i + 1].y - coords[i].y AS wy
  FROM p
)
SELECT record_no, CAST(i - 1 AS INTEGER) AS vertex_no, link_id,
       CASE WHEN (ux = 0 AND uy = 0) OR (wx = 0 AND wy = 0) THEN NULL
            ELSE degrees(atan2(ux * wy - uy * wx, ux * wx + uy * wy)) END AS turn_deg
FROM d
"""

# DuckDB reference for end headings of links.
LINK_DIRECTION_PROFILE_SQL = """
WITH l AS (
  SELECT record_no, coalesce(link_id, '') AS link_id, coords, len(coords) AS n FROM road_links
  WHERE shape_type = 3 AND coords IS NOT NULL AND len(coords) > 1
)
SELECT record_no, link_id,
       coords[1].x AS start_x, coords[1].y AS start_y,
       CASE WHEN coords[2].x <> coords[1].x OR coords[2].y <> coords[1].y
            THEN degrees(atan2(coords[2].y - coords[1].y, coords[2].x - coords[1].x)) END AS start_heading,
       coords[n].x AS end_x, coords[n].y AS end_y,
       CASE WHEN coords[n].x <> coords[n - 1].x OR coords[n].y <> coords[n - 1].y
            THEN degrees(atan2(coords[n].y - coords[n - 1].y, coords[n].x - coords[n - 1].x)) END AS end_heading
FROM l
"""

# DuckDB reference for link end point degrees.
LINK_NODE_DEGREE_SQL = """
WITH l AS (
  SELECT coords FROM road_links WHERE shape_type = 3 AND coords IS NOT NULL AND len(coords) > 1
), e AS (
  SELECT round(coords[1].x, 6) AS x, round(coords[1].y, 6) AS y, 1 AS s, 0 AS e FROM l
  UNION ALL
  SELECT round(coords[len(coords)].x, 6), round(coords[len(coords)].y, 6), 0, 1 FROM l
)
SELECT x, y, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends,
       CAST(trunc((floor(y * 100) / 100 - 33.0) * 5300 + (floor(x * 100) / 100 - 125.8) * 100) AS BIGINT) AS mesh
FROM e GROUP BY x, y
"""

# DuckDB reference for dangling link ends per mesh id.
DANGLING_LINK_ENDS_SQL = f"""
SELECT mesh, count(*) AS dangling_ends, CAST(sum(starts) AS BIGINT) AS dangling_starts,
       CAST(sum(ends) AS BIGINT) AS dangling_finishes
FROM ({LINK_NODE_DEGREE_SQL}) WHERE starts + ends = 1 GROUP BY mesh
"""

# DuckDB reference for near-reversals at interior vertices.
LINK_TURN_SPIKES_SQL = f"""
SELECT record_no, vertex_no, link_id, turn_deg FROM ({LINK_TURN_ANGLES_SQL})
WHERE abs(turn_deg) >= 170
"""

# DuckDB reference for segments crossing mesh ids.
CROSS_MESH_SEGMENTS_SQL = (
    _SEGMENTS_WITH_RECORD
    + """
SELECT mesh1 AS mesh_from, mesh2 AS mesh_to, count(*) AS segments
FROM s WHERE mesh1 <> mesh2 GROUP BY mesh1, mesh2
"""
)

# DuckDB reference for the shape audit.
LINK_SHAPE_AUDIT_SQL = """
WITH r AS (
  SELECT record_no, 'null_geometry' AS reason, link_id, shape_type FROM road_links
   WHERE coords IS NULL OR shape_type = 0
  UNION ALL
  SELECT record_no, 'not_a_line', link_id, shape_type FROM road_links
   WHERE coords IS NOT NULL AND shape_type <> 3
  UNION ALL
  SELECT record_no, 'too_few_vertices', link_id, shape_type FROM road_links
   WHERE shape_type = 3 AND coords IS NOT NULL AND len(coords) < 2
  UNION ALL
  SELECT record_no, 'missing_link_id', link_id, shape_type FROM road_links WHERE link_id IS NULL
  UNION ALL
  SELECT record_no, 'padded_link_id', link_id, shape_type FROM road_links
   WHERE link_id <> regexp_replace(link_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
  UNION ALL
  SELECT record_no, 'repeated_link_id', link_id, shape_type FROM road_links
   WHERE link_id IN (SELECT link_id FROM road_links WHERE link_id IS NOT NULL
                     GROUP BY link_id HAVING count(*) > 1)
)
SELECT * FROM r
"""

# DuckDB reference for the global-view query.
LINK_VIEW_QUERY_SQL = """
SELECT record_no, link_id, shape_type, CAST(len(coords) AS INTEGER) AS n_vertices
FROM road_links WHERE coords IS NOT NULL
"""

QUANTILE_PROBS = (0.5, 0.9, 0.99)


def _links(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "road_links")


def segment_index_table(spark: SparkSession, base: str) -> DataFrame:
    """The numbered segment table."""
    return roads.segment_index(_links(spark, base))


def segment_index(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Build the segment table, write it as CSV under its header and return it.

    The result reads the stored segments and not the CSV, so that every link id comes back as it
    was, line breaks and ``\\N`` included.
    """
    output = output or run_dir(spark, "segment_index")
    seg = segment_index_table(spark, base).select(*roads.SEGMENT_COLUMNS)
    write_csv(seg, output)
    return seg


def link_segments(spark: SparkSession, base: str) -> DataFrame:
    """Segments keyed by record and position; no shuffle at all."""
    return roads.link_segments(_links(spark, base))


def vertex_mesh(spark: SparkSession, base: str) -> DataFrame:
    """Every polyline vertex with its grid id."""
    return roads.vertex_mesh(_links(spark, base))


def segment_text_export(spark: SparkSession, base: str, parent: str | None = None, stamp: str | None = None) -> DataFrame:
    """Render segments with six decimals under a header into a new run-stamped folder.

    The folder is ``<parent>/segments_<yyyy-MM-dd_HH-mm-ss>`` (UTC); if it
    exists the write fails. Returns ``line_no, text`` with the header as line 0.
    """
    parent = parent or run_dir(spark, "segment_text_export")
    folder = os.path.join(parent, f"segments_{run_stamp() if stamp is None else stamp}")
    seg = segment_index_table(spark, base)
    header = spark.range(1).select(F.lit(0).cast("long").alias("line_no"), F.lit(roads.SEGMENT_HEADER).alias("text"))
    # Lines are stored as rows too: a link id may hold a line break, and then text can't be told apart again.
    stored = run_dir(spark, "segment_lines")
    header.unionByName(roads.format_segments(seg)).write.parquet(stored)
    lines = spark.read.parquet(stored)
    write_text_lines(lines, folder, order="line_no")
    return lines


def link_view_query(spark: SparkSession, base: str, view: str = "road_links") -> DataFrame:
    """Register the links as a global view and query the records that have a polyline."""
    _links(spark, base).createOrReplaceGlobalTempView(view)
    return spark.sql(
        f"SELECT record_no, link_id, shape_type, size(coords) AS n_vertices "
        f"FROM global_temp.{view} WHERE coords IS NOT NULL"
    )


def mesh_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Segments, contributing records and zero-length segments per start mesh id."""
    return roads.mesh_segment_counts(roads.link_segments(_links(spark, base)))


def segment_link_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Segments, total planar length and zero-length segments of every link record."""
    return roads.link_lengths(roads.link_segments(_links(spark, base)))


def link_part_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The segments that bridge two parts of a multi-part link, with their planar length.

    Flattening multi-part lines joins the last vertex of one part to the first of
    the next; these rows let a user find (and drop) such bridges.
    """
    seg = roads.link_segments(_links(spark, base)).where("part_break")
    return seg.select("record_no", "seq", "link_id",
                      planar_length("vtx_1", "vty_1", "vtx_2", "vty_2").alias("gap_length"))


def mesh_neighbour_flows(spark: SparkSession, base: str) -> DataFrame:
    """Segments crossing between grid cells, per ordered pair of true cell rows and
    columns, flagged when the cells touch."""
    return roads.cell_flows(roads.link_segments(_links(spark, base)))


def link_turn_angles(spark: SparkSession, base: str) -> DataFrame:
    """Signed turning angle at every interior vertex of every polyline, to spot
    digitising noise (spikes close to +-180 degrees) and zero-length segments."""
    return roads.turn_angles(_links(spark, base))


def link_direction_profile(spark: SparkSession, base: str) -> DataFrame:
    """Start and end point and heading of every link, for matching links that
    continue each other."""
    return roads.end_headings(_links(spark, base))


def link_node_degree(spark: SparkSession, base: str) -> DataFrame:
    """How many links start and end at each link end point (a road node)."""
    return roads.node_degrees(_links(spark, base))


def dangling_link_ends(spark: SparkSession, base: str) -> DataFrame:
    """Link end points that no other link starts or ends at, counted per mesh id:
    a completeness check of the network (dead ends and digitising gaps)."""
    nodes = roads.node_degrees(_links(spark, base))
    return nodes.where((F.col("starts") + F.col("ends")) == 1).groupBy("mesh").agg(
        F.count("*").alias("dangling_ends"), F.sum("starts").alias("dangling_starts"),
        F.sum("ends").alias("dangling_finishes"))


def link_turn_spikes(spark: SparkSession, base: str, min_turn: float = 170.0) -> DataFrame:
    """Interior vertices where a link almost reverses (|turn| >= ``min_turn`` degrees):
    a digitising-error report."""
    return roads.turn_angles(_links(spark, base)).where(F.abs("turn_deg") >= min_turn)


def mesh_link_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Segment ends and distinct links per mesh id, counting both ends of every segment."""
    return roads.mesh_link_coverage(roads.link_segments(_links(spark, base)))


def segment_index_from_shapefiles(spark: SparkSession, folder: str, records_per_partition: int = 20000,
                                  output: str | None = None) -> DataFrame:
    """The segment table read straight from a folder of polyline shapefile sets.

    Records are numbered by file name, then record number within the file; the
    link id comes from the ``LINK_ID`` attribute ('' when absent). Written as
    CSV under its header, like :func:`segment_index`.
    """
    from tessera.sources.shapefile import read_shapefiles, road_link_records

    output = output or run_dir(spark, "segment_index_from_shapefiles")
    shapes = road_link_records(read_shapefiles(spark, folder, records_per_partition))
    seg = roads.segment_index(shapes, file_col="file").select(*roads.SEGMENT_COLUMNS)
    write_csv(seg, output)
    return seg


def cross_mesh_segments(spark: SparkSession, base: str) -> DataFrame:
    """Segments whose ends lie in different mesh ids, by ordered pair."""
    return roads.cross_mesh_segments(roads.link_segments(_links(spark, base)))


def link_shape_audit(spark: SparkSession, base: str) -> DataFrame:
    """Dropped or suspicious link records with the reason."""
    return roads.link_shape_audit(_links(spark, base))


def approx_segment_length_quantiles(spark: SparkSession, base: str, rel_error: float = 0.001) -> DataFrame:
    """Approximate length quantiles (Greenwald-Khanna sketch) with the exact count.

    ``percentile_approx`` merges per-partition sketches; no segment is sorted
    globally or collected.
    """
    lengths = roads.segment_lengths(roads.link_segments(_links(spark, base)))
    accuracy = int(round(1.0 / rel_error))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    agg = lengths.agg(
        F.percentile_approx("length", probs, accuracy).alias("q"),
        F.count("*").alias("segments"),
    )
    return agg.select(
        F.posexplode("q").alias("i", "length_at"), "segments"
    ).select(
        F.element_at(probs, F.col("i") + 1).alias("p"), "length_at", "segments"
    )
