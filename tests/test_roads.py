"""Road segment jobs against DuckDB references, plus properties and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from tessera.functions.geo import mesh_id
from tessera.operators import roads as ops
from tessera.plans import roads
from tests.conftest import assert_same

LINK_SCHEMA = StructType([
    StructField("record_no", LongType(), False),
    StructField("source_file", StringType()),
    StructField("shape_type", IntegerType()),
    StructField("link_id", StringType()),
    StructField("coords", ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())]))),
    StructField("parts", ArrayType(IntegerType())),
])


def _links(spark):
    def p(x, y):
        return (x, y)

    rows = [
        (0, "a.shp", 3, "11", [p(126.0, 34.0), p(126.1, 34.1), p(126.2, 34.2)], [0]),
        (1, "a.shp", 0, "12", None, None),  # null shape
        (2, "a.shp", 3, None, [p(126.3, 34.3)], [0]),  # one vertex, no id
        (3, "a.shp", 3, " 14 ", [p(1.0, 1.0), p(1.0, 1.0)], [0]),  # repeated vertex, padded id
        (4, "a.shp", 5, "15", [p(127.0, 35.0), p(127.1, 35.1)], [0]),  # polygon
        (5, "a.shp", 3, "11", [p(125.7, 32.9), p(125.9, 33.1), p(126.0, 33.2), p(126.1, 33.3)], [0, 2]),
        (6, "a.shp", 3, "17", [], [0]),  # no vertex
    ]
    return spark.createDataFrame(rows, LINK_SCHEMA)


def test_mesh_edge_values(spark):
    cases = [(125.805, 33.005, 0), (125.815, 33.005, 1), (125.825, 33.005, 1),
             (125.805, 33.015, 52), (126.335, 33.005, 53), (126.975, 37.565, 24285)]
    df = spark.createDataFrame([(x, y) for x, y, _ in cases], "x double, y double")
    got = [r[0] for r in df.select(mesh_id("x", "y")).collect()]
    assert got == [m for _, _, m in cases]


def test_segment_index_edge_cases(spark):
    seg = ops.segment_index(_links(spark)).orderBy("segment_id").collect()
    assert [r.segment_id for r in seg] == list(range(1, 7))
    assert [r.link_id for r in seg] == ["11", "11", " 14 ", "11", "11", "11"]
    # The two-part line bridges its parts: record 5 keeps all three pairs.
    assert [r.record_no for r in seg] == [0, 0, 3, 5, 5, 5]
    assert seg[2].vtx_1 == seg[2].vtx_2 == 1.0
    assert seg[3].mesh1 < 0  # south-west of the grid origin


def test_link_segments_part_break(spark):
    seg = ops.link_segments(_links(spark)).where("record_no = 5").orderBy("seq").collect()
    assert [r.part_break for r in seg] == [False, True, False]


def test_segment_index_numbering_independent_of_partitioning(spark, sf001):
    links = spark.read.parquet(f"{sf001}/road_links.parquet")
    a = ops.segment_index(links).select("segment_id", "record_no", "vtx_1", "vty_1")
    b = ops.segment_index(links.repartition(7, "link_id")).select("segment_id", "record_no", "vtx_1", "vty_1")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    stats = a.agg(F.min("segment_id"), F.max("segment_id"), F.count_distinct("segment_id")).first()
    assert tuple(stats) == (1, n, n)


def test_segment_index_matches_reference(spark, sf001):
    assert_same(roads.segment_index(spark, sf001), sf001, roads.SEGMENT_INDEX_SQL)


def test_segment_index_odd(spark, odd):
    assert_same(roads.segment_index(spark, odd), odd, roads.SEGMENT_INDEX_SQL)


def test_link_segments_matches_reference(spark, odd):
    assert_same(roads.link_segments(spark, odd), odd, roads.LINK_SEGMENTS_SQL)


def test_vertex_mesh_matches_reference(spark, odd):
    assert_same(roads.vertex_mesh(spark, odd), odd, roads.VERTEX_MESH_SQL)


def test_mesh_counts_match_reference(spark, odd):
    assert_same(roads.mesh_segment_counts(spark, odd), odd, roads.MESH_SEGMENT_COUNTS_SQL)
    assert_same(roads.cross_mesh_segments(spark, odd), odd, roads.CROSS_MESH_SEGMENTS_SQL)


def test_mesh_link_coverage(spark, odd):
    assert_same(roads.mesh_link_coverage(spark, odd), odd, roads.MESH_LINK_COVERAGE_SQL)


def test_link_shape_audit_matches_reference(spark, odd):
    assert_same(roads.link_shape_audit(spark, odd), odd, roads.LINK_SHAPE_AUDIT_SQL)


def test_link_view_query(spark, odd):
    assert_same(roads.link_view_query(spark, odd), odd, roads.LINK_VIEW_QUERY_SQL)
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM global_temp.road_links WHERE coords IS NOT NULL").first()[0] == \
        roads.link_view_query(spark, odd).count()


def test_segment_text_export(spark, odd, tmp_path):
    out = roads.segment_text_export(spark, odd, parent=str(tmp_path), stamp="2024-01-02_03-04-05")
    rows = {r.line_no: r.text for r in out.collect()}
    assert rows[0] == ",".join(ops.SEGMENT_COLUMNS)
    seg = roads.segment_index_table(spark, odd)
    assert len(rows) == seg.count() + 1
    first = seg.where("segment_id = 1").first()
    assert rows[1].split(",")[2] == f"{first.vtx_1:.6f}"
    written = spark.read.text(str(tmp_path / "segments_2024-01-02_03-04-05")).collect()
    assert written[0].value == rows[0]
    assert [int(r.value.split(",")[0]) for r in written[1:]] == list(range(1, len(rows)))
    import pytest
    with pytest.raises(Exception):
        roads.segment_text_export(spark, odd, parent=str(tmp_path), stamp="2024-01-02_03-04-05")


def test_length_quantiles(spark, odd):
    q = roads.approx_segment_length_quantiles(spark, odd).orderBy("p").collect()
    assert [r.p for r in q] == [0.5, 0.9, 0.99]
    lengths = sorted(r.length for r in ops.segment_lengths(ops.link_segments(spark.read.parquet(f"{odd}/road_links.parquet"))).collect())
    n = len(lengths)
    for r in q:
        assert r.segments == n
        lo = lengths[max(0, int(r.p * n - 0.01 * n) - 1)]
        hi = lengths[min(n - 1, int(r.p * n + 0.01 * n))]
        assert lo <= r.length_at <= hi


def test_segment_text_export_matches_reference(spark, odd, tmp_path):
    out = roads.segment_text_export(spark, odd, parent=str(tmp_path))
    assert_same(out, odd, roads.SEGMENT_TEXT_EXPORT_SQL)


def test_segment_link_lengths(spark, odd):
    assert_same(roads.segment_link_lengths(spark, odd), odd, roads.SEGMENT_LINK_LENGTHS_SQL)


def test_link_part_gaps(spark, odd):
    assert_same(roads.link_part_gaps(spark, odd), odd, roads.LINK_PART_GAPS_SQL)


def test_mesh_neighbour_flows(spark, odd):
    assert_same(roads.mesh_neighbour_flows(spark, odd), odd, roads.MESH_NEIGHBOUR_FLOWS_SQL)


def test_grid_cell_edges(spark):
    from tessera.functions.geo import grid_cell

    df = spark.createDataFrame([(125.805, 33.005), (125.795, 32.995), (126.975, 37.565)], "x double, y double")
    got = [tuple(r[0]) for r in df.select(grid_cell("x", "y")).collect()]
    assert got == [(0, 0), (-1, -1), (456, 117)]


def test_link_turn_angles(spark, odd):
    assert_same(roads.link_turn_angles(spark, odd), odd, roads.LINK_TURN_ANGLES_SQL)


def test_turn_angle_edges(spark):
    rows = [(0, "a.shp", 3, "1", [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (1.0, 1.0), (0.0, 1.0)], [0])]
    got = [r.turn_deg for r in ops.turn_angles(spark.createDataFrame(rows, LINK_SCHEMA)).orderBy("vertex_no").collect()]
    assert got[0] == pytest.approx(90.0) and got[1] is None and got[2] is None


def test_link_direction_profile(spark, odd):
    assert_same(roads.link_direction_profile(spark, odd), odd, roads.LINK_DIRECTION_PROFILE_SQL)


def test_link_node_degree(spark, odd):
    assert_same(roads.link_node_degree(spark, odd), odd, roads.LINK_NODE_DEGREE_SQL)


def test_dangling_link_ends(spark, odd):
    assert_same(roads.dangling_link_ends(spark, odd), odd, roads.DANGLING_LINK_ENDS_SQL)


def test_link_turn_spikes(spark, odd):
    assert_same(roads.link_turn_spikes(spark, odd), odd, roads.LINK_TURN_SPIKES_SQL)
