"""Jobs over SQL dumps of the segment table (``segment_dump``) and the road
attribute table (``mapdata``)."""

from __future__ import annotations

import re
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.text import java_trim
from tessera.operators import dump, lookup
from tessera.plans.roads import SEGMENT_SCHEMA
from tessera.session import read_table, run_dir
from tessera.sources.sinks import read_csv_back, write_csv, write_text_lines


def _q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


_TRIM = _q(r"^[\x00-\x20]+|[\x00-\x20]+$")
# DuckDB's patterns never backtrack and know no possessive quantifiers.
_PLAIN = re.sub(r"(?<=[*+?])\+", "", dump.TUPLE_PATTERN)
_TUPLE = _q(_PLAIN)
_VALUES = _q(rf"\s*{_PLAIN}(?:\s*,\s*{_PLAIN})*\s*")

# DuckDB reference: trimmed lines.
TRIM_LINES_SQL = f"SELECT file, line_no, regexp_replace(line, {_TRIM}, '', 'g') AS line FROM segment_dump"

# DuckDB reference: trimmed lines longer than one character.
DROP_SHORT_LINES_SQL = f"SELECT * FROM ({TRIM_LINES_SQL}) WHERE length(line) > 1"

# DuckDB reference: lines after the 38-line preamble.
SKIP_PREAMBLE_SQL = "SELECT file, line_no, line FROM segment_dump WHERE line_no >= 38"

# DuckDB reference: bare value lists.
DUMP_TO_VALUE_LIST_SQL = f"""
SELECT file, line_no,
       regexp_replace(substr(line, {len(dump.VERTEX_PREFIX) + 1}), {_q(r';([\x00-\x20]*)$')}, ',\\1') AS text
FROM segment_dump WHERE starts_with(line, {_q(dump.VERTEX_PREFIX)})
"""

_PARSED_CTE = f"""
WITH t AS (SELECT file, line_no, regexp_replace(line, {_TRIM}, '', 'g') AS t FROM segment_dump),
v AS (
  SELECT file, line_no, regexp_extract(t, {_q('^INSERT INTO `vertexdata` VALUES(.*);$')}, 1) AS body FROM t
  WHERE starts_with(t, {_q(dump.VERTEX_PREFIX)}) AND ends_with(t, ';')
),
tu AS (
  SELECT file, line_no, unnest(regexp_extract_all(body, {_TUPLE}, 0)) AS tp FROM v
  WHERE regexp_full_match(body, {_VALUES})
),
seg AS (
  SELECT file, line_no,
    CAST(regexp_extract(tp, {_TUPLE}, 1) AS BIGINT) AS segment_id,
    regexp_replace(replace(regexp_extract(tp, {_TUPLE}, 2), '''''', ''''), {_q(r'\\(.)')}, '\\1', 'g') AS link_id,
    CAST(regexp_extract(tp, {_TUPLE}, 3) AS DOUBLE) AS vtx_1,
    CAST(regexp_extract(tp, {_TUPLE}, 4) AS DOUBLE) AS vty_1,
    CAST(regexp_extract(tp, {_TUPLE}, 5) AS DOUBLE) AS vtx_2,
    CAST(regexp_extract(tp, {_TUPLE}, 6) AS DOUBLE) AS vty_2,
    CAST(regexp_extract(tp, {_TUPLE}, 7) AS BIGINT) AS mesh1,
    CAST(regexp_extract(tp, {_TUPLE}, 8) AS BIGINT) AS mesh2
  FROM tu
)
"""

# DuckDB reference: parsed segment rows.
DUMP_TO_SEGMENT_CSV_SQL = _PARSED_CTE + "SELECT * FROM seg"

_PARSED_NUMBERED_CTE = _PARSED_CTE.replace(
    "SELECT file, line_no, unnest(regexp_extract_all(body, " + _TUPLE + ", 0)) AS tp FROM v",
    "SELECT file, line_no, unnest(regexp_extract_all(body, " + _TUPLE + ", 0)) AS tp, "
    "unnest(range(len(regexp_extract_all(body, " + _TUPLE + ", 0)))) AS tuple_no FROM v",
).replace("  SELECT file, line_no,\n    CAST(regexp_extract(tp", "  SELECT file, line_no, tuple_no,\n    CAST(regexp_extract(tp")

# DuckDB reference: upsert of each pair's second dump into its first.
SEGMENT_DUMP_MERGE_SQL = _PARSED_NUMBERED_CTE + """,
s AS (
  SELECT regexp_replace(file, '_[ab]\\.sql$', '') AS pair, regexp_extract(file, '_([ab])\\.sql$', 1) AS side, *,
         row_number() OVER (PARTITION BY file, segment_id ORDER BY line_no DESC, tuple_no DESC) AS rn
  FROM seg WHERE regexp_matches(file, '_[ab]\\.sql$')
),
a AS (SELECT * FROM s WHERE side = 'a' AND rn = 1),
b AS (SELECT * FROM s WHERE side = 'b' AND rn = 1)
SELECT coalesce(b.pair, a.pair) AS pair, coalesce(b.segment_id, a.segment_id) AS segment_id,
       CASE WHEN b.pair IS NOT NULL THEN b.link_id ELSE a.link_id END AS link_id,
       CASE WHEN b.pair IS NOT NULL THEN b.vtx_1 ELSE a.vtx_1 END AS vtx_1,
       CASE WHEN b.pair IS NOT NULL THEN b.vty_1 ELSE a.vty_1 END AS vty_1,
       CASE WHEN b.pair IS NOT NULL THEN b.vtx_2 ELSE a.vtx_2 END AS vtx_2,
       CASE WHEN b.pair IS NOT NULL THEN b.vty_2 ELSE a.vty_2 END AS vty_2,
       CASE WHEN b.pair IS NOT NULL THEN b.mesh1 ELSE a.mesh1 END AS mesh1,
       CASE WHEN b.pair IS NOT NULL THEN b.mesh2 ELSE a.mesh2 END AS mesh2,
       CASE WHEN b.pair IS NOT NULL THEN 'b' ELSE 'a' END AS source
FROM a FULL OUTER JOIN b ON a.pair = b.pair AND a.segment_id = b.segment_id
"""

# DuckDB reference: multiset of common trimmed lines per pair.
DUMP_FILE_COMPARE_SQL = f"""
WITH t AS (
  SELECT regexp_replace(file, '_[ab]\\.sql$', '') AS pair, regexp_extract(file, '_([ab])\\.sql$', 1) AS side,
         regexp_replace(line, {_TRIM}, '', 'g') AS line
  FROM segment_dump WHERE regexp_matches(file, '_[ab]\\.sql$')
), c AS (SELECT pair, side, line, count(*) AS n FROM t GROUP BY ALL)
SELECT a.pair, a.line, least(a.n, b.n) AS copies
FROM c a JOIN c b ON a.pair = b.pair AND a.line = b.line AND a.side = 'a' AND b.side = 'b'
"""

# DuckDB reference: multiset difference of trimmed lines per pair.
DUMP_PAIR_DIFFERENCE_SQL = f"""
WITH t AS (
  SELECT regexp_replace(file, '_[ab]\\.sql$', '') AS pair, regexp_extract(file, '_([ab])\\.sql$', 1) AS side,
         regexp_replace(line, {_TRIM}, '', 'g') AS line
  FROM segment_dump WHERE regexp_matches(file, '_[ab]\\.sql$')
), c AS (
  SELECT pair, line, count(*) FILTER (WHERE side = 'a') AS m, count(*) FILTER (WHERE side = 'b') AS k
  FROM t GROUP BY pair, line
)
SELECT pair, 'a' AS side, line, m - k AS copies FROM c WHERE m > k
UNION ALL
SELECT pair, 'b', line, k - m FROM c WHERE k > m
"""

# DuckDB reference: global line index.
DUMP_LINE_INDEX_SQL = """
SELECT file, line_no, CAST(row_number() OVER (ORDER BY file, line_no) - 1 AS BIGINT) AS row_index
FROM segment_dump
"""

# DuckDB reference: lines paired by position.
PAIR_DUMP_LINES_SQL = """
WITH t AS (
  SELECT regexp_replace(file, '_[ab]\\.sql$', '') AS pair, regexp_extract(file, '_([ab])\\.sql$', 1) AS side,
         line_no, line
  FROM segment_dump WHERE regexp_matches(file, '_[ab]\\.sql$')
)
SELECT a.pair, a.line_no, a.line AS line_a, b.line AS line_b
FROM t a JOIN t b ON a.pair = b.pair AND a.line_no = b.line_no AND a.side = 'a' AND b.side = 'b'
"""

# DuckDB reference: one row per mapid with the smallest value pair.
MAPDATA_SNAPSHOT_SQL = """
SELECT mapid, speedlimit, roadname FROM (
  SELECT *, row_number() OVER (PARTITION BY mapid ORDER BY speedlimit NULLS FIRST, roadname NULLS FIRST) AS rn
  FROM mapdata
) WHERE rn = 1
"""

# DuckDB reference: repeated mapids.
DUPLICATE_MAPDATA_KEYS_SQL = f"""
WITH s AS ({MAPDATA_SNAPSHOT_SQL}),
g AS (
  SELECT mapid, count(*) AS rows,
         count(DISTINCT coalesce(speedlimit, chr(1)) || chr(0) || coalesce(roadname, chr(1))
                        || CASE WHEN speedlimit IS NULL THEN 'n' ELSE 'v' END
                        || CASE WHEN roadname IS NULL THEN 'n' ELSE 'v' END) AS variants
  FROM mapdata GROUP BY mapid HAVING count(*) >= 2
)
SELECT g.mapid, g.rows, g.variants, s.speedlimit, s.roadname FROM g JOIN s USING (mapid)
"""

_ENRICH_CTE = (
    _PARSED_CTE
    + f""",
snap AS ({MAPDATA_SNAPSHOT_SQL}),
k AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(link_id, {_TRIM}, '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(link_id, {_TRIM}, '', 'g') AS BIGINT) END AS mapid
  FROM seg
),
e AS (
  SELECT k.file, k.line_no, k.segment_id, k.mapid, k.vtx_1 AS vtx_x, k.vty_1 AS vtx_y, k.mesh1 AS mesh,
         snap.speedlimit, snap.roadname, snap.mapid IS NOT NULL AS hit, k.link_id
  FROM k LEFT JOIN snap ON k.mapid = snap.mapid
)
"""
)

# DuckDB reference: enrichment keeping misses.
SEGMENT_SPEED_ENRICHMENT_SQL = _ENRICH_CTE + (
    "SELECT file, line_no, segment_id, mapid, vtx_x, vtx_y, mesh, speedlimit, roadname FROM e"
)

# DuckDB reference: link ids without attributes.
UNMATCHED_SEGMENT_LINKS_SQL = _ENRICH_CTE + f"""
SELECT link_id, count(*) AS segments,
       regexp_full_match(regexp_replace(link_id, {_TRIM}, '', 'g'), '[+-]?[0-9]+') AS numeric
FROM e WHERE NOT hit GROUP BY link_id
"""

# DuckDB reference: speed limits per mesh.
MESH_SPEED_PROFILE_SQL = _ENRICH_CTE + f""",
l AS (
  SELECT mesh, roadname,
         CASE WHEN regexp_full_match(regexp_replace(speedlimit, {_TRIM}, '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(speedlimit, {_TRIM}, '', 'g') AS INTEGER) END AS lim
  FROM e
)
SELECT mesh, count(*) AS segments, count(lim) AS with_limit, min(lim) AS min_limit, max(lim) AS max_limit,
       avg(lim) AS mean_limit, count(DISTINCT roadname) AS roads
FROM l GROUP BY mesh
"""

# DuckDB reference: length share with a usable speed limit per mesh.
SEGMENT_SPEED_COVERAGE_SQL = _ENRICH_CTE + f""",
c AS (
  SELECT k.mesh1 AS mesh,
         sqrt(pow(k.vtx_2 - k.vtx_1, 2) + pow(k.vty_2 - k.vty_1, 2)) AS length,
         regexp_full_match(regexp_replace(snap.speedlimit, {_TRIM}, '', 'g'), '[+-]?[0-9]+') AS usable
  FROM k LEFT JOIN snap ON k.mapid = snap.mapid
)
SELECT mesh, sum(length) AS length,
       coalesce(sum(CASE WHEN usable THEN length END), 0.0) AS limited_length,
       CASE WHEN sum(length) <> 0 THEN coalesce(sum(CASE WHEN usable THEN length END), 0.0) / sum(length) END
         AS limited_share
FROM c GROUP BY mesh
"""

# DuckDB reference: road names that disagree between link records and the attribute table.
ROAD_NAME_CONFLICTS_SQL = f"""
WITH snap AS ({MAPDATA_SNAPSHOT_SQL}),
l AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(link_id, {_TRIM}, '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(link_id, {_TRIM}, '', 'g') AS BIGINT) END AS mapid,
         road_name
  FROM road_links WHERE road_name IS NOT NULL
),
n AS (SELECT mapid, road_name, count(*) AS records FROM l WHERE mapid IS NOT NULL GROUP BY mapid, road_name)
SELECT n.mapid, n.road_name AS link_road_name, snap.roadname AS table_road_name, n.records
FROM n JOIN snap ON n.mapid = snap.mapid
WHERE snap.roadname IS NOT NULL AND snap.roadname <> n.road_name
"""

SEGMENT_CSV_SCHEMA = StructType(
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


def _dump(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "segment_dump")


def trim_lines(spark: SparkSession, base: str) -> DataFrame:
    """Dump lines trimmed of control and blank characters; empty lines stay."""
    return dump.trim_lines(_dump(spark, base))


def drop_short_lines(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed dump lines with at least two characters."""
    return dump.drop_short_lines(_dump(spark, base))


def skip_preamble(spark: SparkSession, base: str, n: int = 38) -> DataFrame:
    """Dump lines after each file's first ``n`` lines."""
    return dump.skip_preamble(_dump(spark, base), n)


def dump_to_value_list(spark: SparkSession, base: str) -> DataFrame:
    """Segment INSERT statements as bare value-list lines ending in a comma."""
    return dump.value_list(_dump(spark, base))


def dump_to_segment_csv(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Parse dumps into the typed segment table and write it as CSV under its header.

    The parsed rows (with their ``file`` and ``line_no``) are stored once as
    Parquet in ``<output>/table``; the CSV export in ``<output>/segments`` is
    written from that table, and statements of the segment table that do not
    parse go to ``<output>/quarantine`` instead of being truncated. Returns the
    stored table.
    """
    output = output or run_dir(spark, "dump_to_segment_csv")
    lines = _dump(spark, base)
    dump.parse_segments(lines).write.mode("errorifexists").parquet(f"{output}/table")
    stored = spark.read.parquet(f"{output}/table")
    write_csv(stored.select(*[f.name for f in SEGMENT_CSV_SCHEMA.fields]), f"{output}/segments")
    dump.quarantine(lines).write.mode("errorifexists").parquet(f"{output}/quarantine")
    return stored


def read_segment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a segment CSV folder; only the header line of each part file is skipped."""
    return read_csv_back(spark, path, SEGMENT_CSV_SCHEMA)


def dump_file_compare(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Common trimmed lines of each dump pair, stored in ``<output>/table``; each copy
    is also written as a text line ``LINE -> LINE`` in ``<output>/text``."""
    output = output or run_dir(spark, "dump_file_compare")
    dump.common_lines(_dump(spark, base)).write.mode("errorifexists").parquet(f"{output}/table")
    common = spark.read.parquet(f"{output}/table")
    write_text_lines(dump.common_line_text(common), f"{output}/text")
    return common


def dump_pair_difference(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed lines that one dump of a pair holds more often than the other, with the surplus."""
    return dump.line_differences(_dump(spark, base))


def dump_line_index(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free 0-based index of every dump line in file, then line order."""
    return dump.line_index(_dump(spark, base))


def pair_dump_lines_by_position(spark: SparkSession, base: str) -> DataFrame:
    """The n-th line of each first dump beside the n-th line of its second dump."""
    return dump.pair_by_position(_dump(spark, base))


def segment_dump_merge(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Upsert each later dump's segments into the earlier dump's, stored as a table.

    The base table (the ``_a`` segments) is written first; the merge reads the
    stored table, applies the ``_b`` rows and writes the next version. Merging
    the result again with the same rows gives the same table.
    """
    output = output or run_dir(spark, "segment_dump_merge")
    segments = dump.parse_segments(_dump(spark, base), keep_tuple_no=True)
    # Both sides come from one parse: keep the reduced rows for the two uses.
    latest = dump.latest_per_segment(segments).persist(StorageLevel.MEMORY_AND_DISK)
    stored = latest.where("side = 'a'").drop("side").withColumn("source", F.lit("a"))
    stored.write.mode("errorifexists").parquet(f"{output}/v0")
    target = spark.read.parquet(f"{output}/v0")
    updates = latest.where("side = 'b'").drop("side")
    merged = dump.upsert(target, updates, ["pair", "segment_id"], dump.SEGMENT_VALUE_COLUMNS, "b")
    merged.write.mode("errorifexists").parquet(f"{output}/v1")
    latest.unpersist()
    return spark.read.parquet(f"{output}/v1")


def _mapdata(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mapdata")


def mapdata_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One row per mapid, kept in memory (spilling to disk) for repeated lookups."""
    return lookup.persist_snapshot(lookup.attribute_snapshot(_mapdata(spark, base)))


def duplicate_mapdata_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated mapids with their row and variant counts and the kept values."""
    return lookup.duplicate_keys(_mapdata(spark, base))


def segment_speed_enrichment(
    spark: SparkSession, base: str, on_missing: str = "keep", output: str | None = None
) -> DataFrame:
    """Speed limit and road name for each dumped segment's first endpoint.

    The attribute snapshot is built once per run and persisted. The enriched rows
    are stored in ``<output>/table`` and exported as CSV (header ``mapid, vtx_x,
    vtx_y, mesh, speedlimit, roadname``) in ``<output>/csv``. Returns the stored table.
    """
    output = output or run_dir(spark, "segment_speed_enrichment")
    snap = mapdata_snapshot(spark, base)
    enriched = lookup.enrich(dump.parse_segments(_dump(spark, base)), snap, on_missing)
    enriched.write.mode("errorifexists").parquet(f"{output}/table")
    snap.unpersist()
    stored = spark.read.parquet(f"{output}/table")
    write_csv(stored.select("mapid", "vtx_x", "vtx_y", "mesh", "speedlimit", "roadname"), f"{output}/csv")
    return stored


def segment_csv_enrichment(spark: SparkSession, path: str, mapdata: DataFrame, on_missing: str = "keep",
                           output: str | None = None) -> DataFrame:
    """Speed limit and road name for the segments of CSV files, each with its header line.

    ``path`` names a file or a folder of part files with the columns of the segment table. Stores
    the enriched rows in ``<output>/table``, exports them as CSV (header ``mapid, vtx_x, vtx_y,
    mesh, speedlimit, roadname``) in ``<output>/csv`` and returns the stored table. Link ids that
    are no whole numbers have no match; see :func:`tessera.operators.lookup.enrich`.
    """
    output = output or run_dir(spark, "segment_csv_enrichment")
    segments = read_csv_back(spark, path, SEGMENT_SCHEMA)
    lookup.enrich(segments, lookup.attribute_snapshot(mapdata), on_missing).write.mode("errorifexists").parquet(f"{output}/table")
    stored = spark.read.parquet(f"{output}/table")
    write_csv(stored.select("mapid", "vtx_x", "vtx_y", "mesh", "speedlimit", "roadname"), f"{output}/csv")
    return stored


def text_file_compare(spark: SparkSession, first: str, second: str, output: str | None = None) -> DataFrame:
    """How often each trimmed line stands in two texts, whatever the order of lines.

    ``first`` and ``second`` name text files or folders of part files. Every copy that both have is
    written to ``output`` as a line ``LINE -> LINE``. Two files without lines give no rows.
    """
    output = output or run_dir(spark, "text_file_compare")

    def lines(path: str, *counts: int) -> DataFrame:
        return spark.read.text(path).select(java_trim("value").alias("line"), *[F.lit(n).alias(f"n{k}") for k, n in enumerate(counts, 1)])

    counts = lines(first, 1, 0).unionByName(lines(second, 0, 1)).groupBy("line").agg(
        F.sum("n1").alias("copies_1"), F.sum("n2").alias("copies_2"))
    counts.withColumn("common", F.least("copies_1", "copies_2")).write.parquet(f"{output}/counts")
    stored = spark.read.parquet(f"{output}/counts")
    both = stored.where("common > 0").select("line", F.col("common").alias("copies"))
    dump.common_line_text(both).write.mode("errorifexists").text(f"{output}/common")
    return stored


def unmatched_segment_links(spark: SparkSession, base: str) -> DataFrame:
    """Dumped link ids that find no attribute row."""
    snap = lookup.attribute_snapshot(_mapdata(spark, base))
    return lookup.unmatched_links(dump.parse_segments(_dump(spark, base)), snap)


def segment_speed_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of dumped segment length per start mesh id that has a usable speed limit."""
    snap = lookup.attribute_snapshot(_mapdata(spark, base))
    return lookup.speed_coverage(dump.parse_segments(_dump(spark, base)), snap)


def road_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Link numbers whose road name on the link records differs from the attribute
    table's (the value the lookup keeps), with how many records carry that name.

    Link records are first reduced to distinct (number, name) pairs, so a link id
    repeated on many records meets the table once.
    """
    links = read_table(spark, base, "road_links").where(F.col("road_name").isNotNull())
    names = links.select(lookup.link_number().alias("mapid"), "road_name").where(F.col("mapid").isNotNull()).groupBy(
        "mapid", "road_name").agg(F.count("*").alias("records"))
    snap = lookup.attribute_snapshot(_mapdata(spark, base)).where(F.col("roadname").isNotNull())
    j = names.join(snap.select("mapid", F.col("roadname").alias("table_road_name")), "mapid")
    return j.where(F.col("table_road_name") != F.col("road_name")).select(
        "mapid", F.col("road_name").alias("link_road_name"), "table_road_name", "records")


def mesh_speed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Posted speed limits of dumped segments per start mesh id."""
    snap = lookup.attribute_snapshot(_mapdata(spark, base))
    return lookup.speed_profile(lookup.enrich(dump.parse_segments(_dump(spark, base)), snap, "keep"))
