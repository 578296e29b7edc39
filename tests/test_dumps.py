"""Dump parsing, comparison, indexing, merging and lookup enrichment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import dump, lookup
from tessera.plans import dumps
from tests.conftest import assert_same

P = dump.VERTEX_PREFIX


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_parse_edge_cases(spark):
    # Made-up dump lines for the test, including deliberately malformed statements.
    rows = [
        ("x_a.sql", 0, "-- preamble"),
        ("x_a.sql", 1, f"{P} (1,'10',126.1,34.1,126.2,34.2,5,6);"),
        ("x_a.sql", 2, f"\t{P} (2,'a,b;c',1,2,3,4,7,8),(3,'it\\'s',1.5,2.5,3.5,4.5,-1,9); "),
        ("x_a.sql", 3, f"{P} (4,'o''k',1,2,3,4,7,8);"),
        ("x_a.sql", 4, "INSERT INTO `meshinfo` VALUES (27367,'cell');"),
        ("x_a.sql", 5, f"{P} (5,'short',1,2,3);"),
        ("x_a.sql", 6, "UNLOCK TABLES;"),
    ]
    got = dumps_rows = dump.parse_segments(_lines(spark, rows)).orderBy("segment_id").collect()
    assert [r.segment_id for r in got] == [1, 2, 3, 4]
    assert [r.link_id for r in got] == ["10", "a,b;c", "it's", "o'k"]
    assert got[2].mesh1 == -1 and got[2].vtx_1 == 1.5 and got[1].line_no == got[2].line_no == 2
    q = dump.quarantine(_lines(spark, rows)).collect()
    assert [r.line_no for r in q] == [5]
    assert dumps_rows[0].vty_2 == 34.2


def test_value_list(spark):
    rows = [("f_a.sql", 0, f"{P} (1,'a;b',1,2,3,4,5,6);"), ("f_a.sql", 1, f" {P} (2,'x',1,2,3,4,5,6);")]
    got = dump.value_list(_lines(spark, rows)).collect()
    assert [r.text for r in got] == [" (1,'a;b',1,2,3,4,5,6),"]


def test_trim_and_short_lines(spark):
    rows = [("f", 0, "\t a \r"), ("f", 1, "  "), ("f", 2, " x "), ("f", 3, " b "), ("f", 4, "\x00ok\x1f")]
    t = {r.line_no: r.line for r in dump.trim_lines(_lines(spark, rows)).collect()}
    assert t == {0: "a", 1: "", 2: "x", 3: " b ", 4: "ok"}
    s = [r.line_no for r in dump.drop_short_lines(_lines(spark, rows)).collect()]
    assert sorted(s) == [3, 4]


def test_common_lines_multiset(spark):
    rows = [("p_a.sql", i, v) for i, v in enumerate(["L", "L", "L", "Aa", " M "])] + \
           [("p_b.sql", i, v) for i, v in enumerate(["L", "L", "BB", "M"])] + [("q_a.sql", 0, "L")]
    got = {(r.pair, r.line): r.copies for r in dump.common_lines(_lines(spark, rows)).collect()}
    assert got == {("p", "L"): 2, ("p", "M"): 1}
    text = sorted(r.value for r in dump.common_line_text(dump.common_lines(_lines(spark, rows))).collect())
    assert text == ["L -> L", "L -> L", "M -> M"]
    chunked = sorted(r.value for r in dump.common_line_text(dump.common_lines(_lines(spark, rows)), chunk=1).collect())
    assert chunked == text


def test_line_differences(spark):
    rows = [("p_a.sql", i, v) for i, v in enumerate(["L", "L", "L", "Aa", " M "])] + \
           [("p_b.sql", i, v) for i, v in enumerate(["L", "BB", "M", "M"])]
    got = {(r.side, r.line): r.copies for r in dump.line_differences(_lines(spark, rows)).collect()}
    assert got == {("a", "L"): 2, ("a", "Aa"): 1, ("b", "BB"): 1, ("b", "M"): 1}


def test_line_index_independent_of_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/segment_dump.parquet")
    a = dump.line_index(lines)
    b = dump.line_index(lines.repartition(5))
    assert a.exceptAll(b).count() == 0
    n = lines.count()
    assert tuple(a.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index")).first()) == (0, n - 1, n)


def test_merge_is_idempotent(spark, sf001, tmp_path):
    merged = dumps.segment_dump_merge(spark, sf001, output=str(tmp_path / "m"))
    segs = dump.parse_segments(spark.read.parquet(f"{sf001}/segment_dump.parquet"), keep_tuple_no=True)
    later = dump.latest_per_segment(segs).where("side = 'b'").drop("side")
    again = dump.upsert(merged, later, ["pair", "segment_id"], dump.SEGMENT_VALUE_COLUMNS, "b")
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    assert merged.groupBy("pair", "segment_id").count().where("count > 1").count() == 0


def test_merge_rules(spark):
    # Made-up dump lines for the test.
    rows = [
        ("t_a.sql", 1, f"{P} (1,'a',1,1,1,1,1,1);"),
        ("t_a.sql", 2, f"{P} (2,'a',1,1,1,1,1,1);"),
        ("t_a.sql", 3, f"{P} (2,'late',1,1,1,1,1,1);"),
        ("t_b.sql", 1, f"{P} (2,'b',2,2,2,2,2,2);"),
        ("t_b.sql", 2, f"{P} (3,'new',3,3,3,3,3,3);"),
    ]
    segs = dump.parse_segments(_lines(spark, rows), keep_tuple_no=True)
    got = {r.segment_id: (r.link_id, r.source) for r in dump.merge_pairs(segs).collect()}
    assert got == {1: ("a", "a"), 2: ("b", "b"), 3: ("new", "b")}


def test_enrich_on_missing(spark):
    # Made-up segments and road attributes for the test.
    seg = spark.createDataFrame(
        [("f", 1, 1, " 7 ", 1.0, 2.0, 3.0, 4.0, 5, 6), ("f", 2, 2, "8", 1.0, 2.0, 3.0, 4.0, 5, 6),
         ("f", 3, 3, "x9", 1.0, 2.0, 3.0, 4.0, 5, 6)],
        "file string, line_no long, segment_id long, link_id string, vtx_1 double, vty_1 double, "
        "vtx_2 double, vty_2 double, mesh1 long, mesh2 long",
    )
    md = spark.createDataFrame([(7, "50", None), (7, "40", "b"), (7, None, "z")], "mapid long, speedlimit string, roadname string")
    snap = lookup.attribute_snapshot(md)
    assert [tuple(r) for r in snap.collect()] == [(7, None, "z")]
    keep = {r.segment_id: (r.mapid, r.speedlimit, r.roadname) for r in lookup.enrich(seg, snap, "keep").collect()}
    assert keep == {1: (7, None, "z"), 2: (8, None, None), 3: (None, None, None)}
    assert [r.segment_id for r in lookup.enrich(seg, snap, "drop").collect()] == [1]
    with pytest.raises(Exception, match="no road attributes"):
        lookup.enrich(seg, snap, "error").collect()
    un = {r.link_id: (r.segments, r.numeric) for r in lookup.unmatched_links(seg, snap).collect()}
    assert un == {"8": (1, True), "x9": (1, False)}


def test_segment_csv_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "d")
    parsed = dumps.dump_to_segment_csv(spark, odd, output=out)
    back = dumps.read_segment_csv(spark, f"{out}/segments")
    assert back.exceptAll(parsed.drop("file", "line_no")).count() == 0
    assert back.count() == parsed.count()
    header = spark.read.text(f"{out}/segments").where(F.col("value").startswith("segment_id")).first().value
    assert header == "segment_id,link_id,vtx_1,vty_1,vtx_2,vty_2,mesh1,mesh2"


@pytest.mark.parametrize("name", [
    "trim_lines", "drop_short_lines", "skip_preamble", "dump_to_value_list", "dump_to_segment_csv",
    "dump_file_compare", "dump_line_index", "pair_dump_lines_by_position", "mapdata_snapshot",
    "duplicate_mapdata_keys", "segment_speed_enrichment", "unmatched_segment_links", "mesh_speed_profile",
    "segment_dump_merge", "dump_pair_difference", "segment_speed_coverage", "road_name_conflicts",
])
def test_matches_reference(spark, odd, name):
    sql = getattr(dumps, {
        "pair_dump_lines_by_position": "PAIR_DUMP_LINES_SQL",
    }.get(name, name.upper() + "_SQL"))
    assert_same(getattr(dumps, name)(spark, odd), odd, sql)


def _insert(*tuples: str) -> str:
    return "INSERT INTO `vertexdata` VALUES" + ",".join(tuples) + ";"


def test_long_statements(spark):
    """Statements made up for the test: many tuples, a long id, escapes, and ones that do not parse."""
    good = "(1,'7',126.5,37.5,126.6,37.6,1,2)"
    lines = [
        _insert(*[good] * 20000),
        _insert(good.replace("7'", "7" * 100000 + "'")),
        _insert(good.replace("7'", r"\'" * 5000 + "'")),
        _insert(good.replace("7'", "7\r8'")),
        _insert(good, "(1,'7',126.5)", good),
        _insert(good, "x"),
        _insert(good.replace("(1,", "(12345678901234567890,")),
    ]
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file string, line_no long, line string")
    parsed = {r["line_no"]: (r["n"], r["size"]) for r in dump.parse_segments(rows).groupBy("line_no").agg(
        F.count("*").alias("n"), F.max(F.length("link_id")).alias("size")).collect()}
    assert parsed == {0: (20000, 1), 1: (1, 100000), 2: (1, 5000), 3: (1, 3)}
    assert {r["line_no"] for r in dump.quarantine(rows).collect()} == {4, 5, 6}


def test_enrich_reads_a_segment_csv(spark, tmp_path):
    (tmp_path / "part.csv").write_text("segment_id,link_id,vtx_1,vty_1,mesh1\n1,10,1.0,2.0,7\n2,none,1.0,2.0,7\n")
    seg = spark.read.csv(str(tmp_path), header=True, schema="segment_id long, link_id string, vtx_1 double, vty_1 double, mesh1 long")
    snap = spark.createDataFrame([(10, "50", "a")], "mapid long, speedlimit string, roadname string")
    got = lookup.enrich(seg, snap, "keep")
    assert "file" not in got.columns
    assert {(r["segment_id"], r["speedlimit"]) for r in got.collect()} == {(1, "50"), (2, None)}


@pytest.mark.parametrize("job", [dumps.segment_speed_coverage, dumps.unmatched_segment_links])
def test_lookups_scan_segments_once(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("line#") and plan.count("Join LeftOuter") == 1 and "Union" not in plan


def test_unmatched_links_count_every_row(spark):
    # Made-up link ids for the test: missing, empty, padded, repeated and too large for a number.
    ids = [None, None, "", "", "x", "x", " 7", "7", "+7", "8", "8 ", "8 ", "9" * 30]
    segments = spark.createDataFrame([(i,) for i in ids], "link_id string")
    snap = lookup.attribute_snapshot(spark.createDataFrame([(7, None, None), (7, "50", "a"), (None, "1", "b")],
                                                           "mapid long, speedlimit string, roadname string"))
    got = {r["link_id"]: (r["segments"], r["numeric"]) for r in lookup.unmatched_links(segments, snap).collect()}
    assert got == {None: (2, None), "": (2, False), "x": (2, False), "8": (1, True), "8 ": (2, True), "9" * 30: (1, True)}
    assert lookup.unmatched_links(segments.where("false"), snap).count() == 0


def test_statements_are_checked_in_one_pass(spark):
    """A statement isn't cut up once for each of its checks."""
    # Made-up statements for the test: numbers at the limits of 64 bits, blanks in odd places, and text that is no tuple.
    good = "(1,'7',126.5,37.5,126.6,37.6,1,2)"
    lines = {
        _insert(good.replace("(1,", "(9223372036854775807,")): 1,
        _insert(good.replace("(1,", "(9223372036854775808,")): None,
        _insert(good.replace("(1,", "(-0000000000000000000000012,")): 1,
        _insert(good.replace("'7'", "'" + "7" * 40 + "'")): 1,
        _insert(f" \n{good} ", f"\t{good}\r").replace(";", " ; \x00\n"): 2,
        _insert(good) + ";": None, _insert(good)[:-1]: None, _insert(good).replace(";", "\x00;"): None,
        _insert(good + good): None, _insert(good, ""): None, _insert("x" + good): None, _insert("x"): None, _insert(): None,
    }
    rows = spark.createDataFrame([("f", k, line) for k, line in enumerate([*lines, None, ""])], "file string, line_no long, line string")
    parsed = dump.parse_segments(rows)
    found = {r["line_no"]: r["count"] for r in parsed.groupBy("line_no").count().collect()}
    assert found == {k: n for k, n in enumerate(lines.values()) if n}
    assert {r["line_no"] for r in dump.quarantine(rows).collect()} == {k for k, n in enumerate(lines.values()) if not n}
    plan = parsed.select("link_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(line" not in plan
