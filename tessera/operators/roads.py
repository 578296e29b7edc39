"""Road-network preparation: polylines to numbered two-point segments with grid ids.

A road link record carries its vertices as ``coords: array<struct<x, y>>`` and
the start offsets of its parts as ``parts: array<int>``. Multi-part lines are
flattened, so one segment bridges the gap between two parts; ``part_break``
marks it so a caller can drop such segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import grid_cell, mesh_id, planar_length
from tessera.functions.text import java_trim
from tessera.operators.indexing import stored_in_order

POLYLINE = 3
NULL_SHAPE = 0

SEGMENT_COLUMNS = ["segment_id", "link_id", "vtx_1", "vty_1", "vtx_2", "vty_2", "mesh1", "mesh2"]
SEGMENT_HEADER = ",".join(SEGMENT_COLUMNS)


def line_records(links: DataFrame) -> DataFrame:
    """Records that hold a polyline: shape type 3 with non-null coordinates."""
    return links.where((F.col("shape_type") == POLYLINE) & F.col("coords").isNotNull())


def link_id_text(c: str = "link_id") -> F.Column:
    """The stored link id text, or '' when the attribute is absent."""
    return F.coalesce(F.col(c), F.lit(""))


def explode_pairs(links: DataFrame, keep: list[str]) -> DataFrame:
    """One row per consecutive vertex pair: ``seq`` 0..n-2, with ``p1``/``p2`` structs.

    Uses ``arrays_zip`` of two shifted slices and ``posexplode``: no Python,
    everything stays inside whole-stage code generation.
    """
    n = F.size("coords")
    firsts = F.slice("coords", 1, n - 1)
    seconds = F.slice("coords", 2, n - 1)
    pairs = links.where(n > 1).select(
        *keep,
        F.posexplode(F.arrays_zip(firsts.alias("p1"), seconds.alias("p2"))).alias("seq", "pair"),
    )
    return pairs.select(*keep, "seq", F.col("pair.p1").alias("p1"), F.col("pair.p2").alias("p2"))


def link_segments(links: DataFrame, *keep: str) -> DataFrame:
    """Segments keyed locally by ``(record_no, seq)``: no global numbering, no shuffle.

    Further columns of ``links`` named in ``keep`` come last.
    """
    recs = line_records(links).select("record_no", "link_id", "coords", "parts", *keep)
    pairs = explode_pairs(recs, ["record_no", "link_id", "parts", *keep])
    return pairs.select(
        "record_no",
        F.col("seq").cast("int").alias("seq"),
        link_id_text().alias("link_id"),
        F.col("p1.x").alias("vtx_1"),
        F.col("p1.y").alias("vty_1"),
        F.col("p2.x").alias("vtx_2"),
        F.col("p2.y").alias("vty_2"),
        mesh_id("p1.x", "p1.y").alias("mesh1"),
        mesh_id("p2.x", "p2.y").alias("mesh2"),
        F.coalesce(F.array_contains(F.col("parts"), F.col("seq") + 1), F.lit(False)).alias("part_break"),
        *keep,
    )


def segment_index(links: DataFrame, file_col: str | None = None) -> DataFrame:
    """The numbered segment table: ``segment_id`` from 1 without gaps.

    Ids follow ``record_no`` (or, with ``file_col``, the file and then its record number) and
    then vertex position. Only the records are sorted; each task cuts its own into segments and
    stores them, and a segment's place in the stored files is its number.
    """
    order = ([file_col] if file_col else []) + ["record_no"]

    def segments(recs: DataFrame) -> DataFrame:
        return explode_pairs(recs, ["record_no", "link_id"]).select(
            link_id_text().alias("link_id"),
            F.col("p1.x").alias("vtx_1"),
            F.col("p1.y").alias("vty_1"),
            F.col("p2.x").alias("vtx_2"),
            F.col("p2.y").alias("vty_2"),
            mesh_id("p1.x", "p1.y").alias("mesh1"),
            mesh_id("p2.x", "p2.y").alias("mesh2"),
            "record_no",
        )

    return stored_in_order(line_records(links).select(*order, "link_id", "coords"), order, "segment_id", 1, segments)


def turn_angles(links: DataFrame) -> DataFrame:
    """Signed turn at every interior vertex, in degrees (left turns positive).

    ``atan2(cross, dot)`` of the incoming and outgoing segment directions; NULL
    when either segment has zero length. Parts are flattened like the segments.
    """
    recs = line_records(links).where(F.size("coords") > 2).select("record_no", "link_id", "coords")
    n = F.size("coords")
    trip = F.arrays_zip(F.slice("coords", 1, n - 2).alias("a"), F.slice("coords", 2, n - 2).alias("b"),
                        F.slice("coords", 3, n - 2).alias("c"))
    v = recs.select("record_no", "link_id", F.posexplode(trip).alias("i", "t"))
    ux, uy = F.col("t.b.x") - F.col("t.a.x"), F.col("t.b.y") - F.col("t.a.y")
    wx, wy = F.col("t.c.x") - F.col("t.b.x"), F.col("t.c.y") - F.col("t.b.y")
    degenerate = ((ux == 0) & (uy == 0)) | ((wx == 0) & (wy == 0))
    angle = F.degrees(F.atan2(ux * wy - uy * wx, ux * wx + uy * wy))
    return v.select("record_no", (F.col("i") + 1).cast("int").alias("vertex_no"), link_id_text().alias("link_id"),
                    F.when(~degenerate, angle).alias("turn_deg"))


def end_headings(links: DataFrame) -> DataFrame:
    """Heading (degrees counter-clockwise from east) of each link's first and last
    segment, with the end points; NULL heading for a zero-length end segment."""
    recs = line_records(links).where(F.size("coords") > 1)
    n = F.size("coords")

    def heading(p: F.Column, q: F.Column) -> F.Column:
        dx, dy = q["x"] - p["x"], q["y"] - p["y"]
        return F.when((dx != 0) | (dy != 0), F.degrees(F.atan2(dy, dx)))

    first_a, first_b = F.element_at("coords", 1), F.element_at("coords", 2)
    last_a, last_b = F.element_at("coords", n - 1), F.element_at("coords", n)
    return recs.select(
        "record_no", link_id_text().alias("link_id"),
        first_a["x"].alias("start_x"), first_a["y"].alias("start_y"), heading(first_a, first_b).alias("start_heading"),
        last_b["x"].alias("end_x"), last_b["y"].alias("end_y"), heading(last_a, last_b).alias("end_heading"),
    )


def node_degrees(links: DataFrame, digits: int = 6) -> DataFrame:
    """Per link end point (rounded to ``digits`` decimals): links starting there,
    links ending there, and its grid mesh id. An aggregate only; no link pairs are
    formed."""
    recs = line_records(links).where(F.size("coords") > 1)
    first, last = F.element_at("coords", 1), F.element_at("coords", -1)
    ends = recs.select(
        F.explode(F.array(
            F.struct(F.round(first["x"], digits).alias("x"), F.round(first["y"], digits).alias("y"),
                     F.lit(1).alias("s"), F.lit(0).alias("e")),
            F.struct(F.round(last["x"], digits).alias("x"), F.round(last["y"], digits).alias("y"),
                     F.lit(0).alias("s"), F.lit(1).alias("e")),
        )).alias("p")
    )
    nodes = ends.groupBy(F.col("p.x").alias("x"), F.col("p.y").alias("y")).agg(
        F.sum("p.s").cast("long").alias("starts"), F.sum("p.e").cast("long").alias("ends"))
    return nodes.withColumn("mesh", mesh_id("x", "y"))


def vertex_mesh(links: DataFrame) -> DataFrame:
    """Every vertex of every polyline with its 0-based position and grid id."""
    recs = line_records(links).select("record_no", "link_id", F.posexplode("coords").alias("vertex_no", "p"))
    return recs.select(
        "record_no",
        F.col("vertex_no").cast("int").alias("vertex_no"),
        "link_id",
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
        mesh_id("p.x", "p.y").alias("mesh"),
    )


def format_segments(segments: DataFrame) -> DataFrame:
    """Render segments as text: six decimals for coordinates, integers as is."""
    text = F.format_string(
        "%d,%s,%3.6f,%3.6f,%3.6f,%3.6f,%d,%d",
        *[F.col(c) for c in SEGMENT_COLUMNS],
    )
    return segments.select(F.col("segment_id").cast("long").alias("line_no"), text.alias("text"))


def mesh_segment_counts(segments: DataFrame) -> DataFrame:
    """Per start mesh id: segments, distinct contributing records, zero-length segments."""
    zero = (F.col("vtx_1") == F.col("vtx_2")) & (F.col("vty_1") == F.col("vty_2"))
    return segments.groupBy(F.col("mesh1").alias("mesh")).agg(
        F.count("*").alias("segments"),
        F.count_distinct("record_no").alias("links"),
        F.sum(zero.cast("long")).alias("zero_length"),
    )


def mesh_link_coverage(segments: DataFrame) -> DataFrame:
    """Per mesh id: segment ends falling in it and distinct records touching it."""
    ends = segments.select("record_no", F.explode(F.array("mesh1", "mesh2")).alias("mesh"))
    return ends.groupBy("mesh").agg(F.count("*").alias("segment_ends"), F.count_distinct("record_no").alias("links"))


def cell_flows(segments: DataFrame) -> DataFrame:
    """Segments whose ends lie in different grid cells, counted per ordered cell pair,
    with whether the two cells touch (including diagonally)."""
    c1, c2 = grid_cell("vtx_1", "vty_1"), grid_cell("vtx_2", "vty_2")
    ends = segments.select(c1.alias("a"), c2.alias("b")).where(F.col("a") != F.col("b"))
    flows = ends.groupBy(
        F.col("a.row").alias("row_from"), F.col("a.col").alias("col_from"),
        F.col("b.row").alias("row_to"), F.col("b.col").alias("col_to"),
    ).agg(F.count("*").alias("segments"))
    adjacent = (F.abs(F.col("row_to") - F.col("row_from")) <= 1) & (F.abs(F.col("col_to") - F.col("col_from")) <= 1)
    return flows.withColumn("adjacent", adjacent)


def cross_mesh_segments(segments: DataFrame) -> DataFrame:
    """Segments whose ends fall in different mesh ids, counted per ordered pair."""
    return (
        segments.where(F.col("mesh1") != F.col("mesh2"))
        .groupBy(F.col("mesh1").alias("mesh_from"), F.col("mesh2").alias("mesh_to"))
        .agg(F.count("*").alias("segments"))
    )


def link_lengths(segments: DataFrame) -> DataFrame:
    """Per link record: segments, total planar length in degrees and zero-length segments."""
    zero = (F.col("vtx_1") == F.col("vtx_2")) & (F.col("vty_1") == F.col("vty_2"))
    return segments.groupBy("record_no", "link_id").agg(
        F.count("*").alias("segments"),
        F.sum(planar_length("vtx_1", "vty_1", "vtx_2", "vty_2")).alias("length"),
        F.sum(zero.cast("long")).alias("zero_length"),
    )


def segment_lengths(segments: DataFrame) -> DataFrame:
    """Planar segment length in degrees."""
    return segments.select(planar_length("vtx_1", "vty_1", "vtx_2", "vty_2").alias("length"))


def link_shape_audit(links: DataFrame) -> DataFrame:
    """Records the segment job drops or whose id looks wrong, one row per reason.

    The repeated-id check counts records per id text; partial aggregation
    combines a hot id inside each map task, so only one row per id and task is
    shuffled. The semi join back may be skewed on a hot id, which adaptive
    execution splits.
    """
    base = links.select("record_no", "link_id", "shape_type", "coords")
    n = F.size("coords")
    reasons = F.array(
        F.when(F.col("coords").isNull() | (F.col("shape_type") == NULL_SHAPE), F.lit("null_geometry")),
        F.when(F.col("coords").isNotNull() & (F.col("shape_type") != POLYLINE), F.lit("not_a_line")),
        F.when((F.col("shape_type") == POLYLINE) & F.col("coords").isNotNull() & (n < 2), F.lit("too_few_vertices")),
        F.when(F.col("link_id").isNull(), F.lit("missing_link_id")),
        F.when(F.col("link_id") != java_trim("link_id"), F.lit("padded_link_id")),
    )
    direct = base.select(
        "record_no", "link_id", "shape_type", F.explode(F.array_compact(reasons)).alias("reason")
    )
    repeated_ids = (
        base.where(F.col("link_id").isNotNull())
        .groupBy("link_id")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select("link_id")
    )
    repeated = (
        base.join(repeated_ids, on="link_id", how="left_semi")
        .select("record_no", "link_id", "shape_type", F.lit("repeated_link_id").alias("reason"))
    )
    return direct.unionByName(repeated).select("record_no", "reason", "link_id", "shape_type")
