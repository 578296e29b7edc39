"""Jobs over text and CSV files. All lines and segments are made up for the test."""

from __future__ import annotations

from tessera.plans import dumps, roads


def test_compare_texts_whatever_their_order(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"a\r\n b \rc c\n\n\na\nA")
    (tmp_path / "two").mkdir()
    (tmp_path / "two" / "part-1").write_text("c  c\n\tb\n")
    (tmp_path / "two" / "part-2").write_text("a\nb\nb\n\n")
    paths = [str(tmp_path / name) for name in ("one.txt", "two")]
    got = {tuple(r) for r in dumps.text_file_compare(spark, *paths, output=str(tmp_path / "out")).collect()}
    assert got == {("a", 2, 1, 1), ("b", 1, 3, 1), ("c c", 1, 0, 0), ("c  c", 0, 1, 0), ("", 2, 1, 1), ("A", 1, 0, 0)}
    written = sorted(r["value"] for r in spark.read.text(str(tmp_path / "out" / "common")).collect())
    assert written == [" -> ", "a -> a", "b -> b"]
    assert {(r[0], r[2], r[1], r[3]) for r in dumps.text_file_compare(spark, *paths[::-1]).collect()} == got


def test_enrich_csv_files(spark, tmp_path):
    header = roads.roads.SEGMENT_HEADER
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(f"{header}\n1, 7 ,1.5,2,3,4,5,6\n2,\"\",1,2,3,4,5,6\n")
    (tmp_path / "in" / "2.csv").write_text(f"{header}\n3,8,1,2,3,4,-5,6\n4,\"x,7\",1,2,3,4,5,6\n")
    mapdata = spark.createDataFrame([(7, "50", ""), (7, "60", "b"), (9, None, None)], "mapid long, speedlimit string, roadname string")
    got = dumps.segment_csv_enrichment(spark, str(tmp_path / "in"), mapdata, output=str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == {
        (1, 7, 1.5, 2.0, 5, "50", ""), (2, None, 1.0, 2.0, 5, None, None), (3, 8, 1.0, 2.0, -5, None, None), (4, None, 1.0, 2.0, 5, None, None)}
    written = spark.read.text(str(tmp_path / "out" / "csv"))
    assert written.where("value = 'mapid,vtx_x,vtx_y,mesh,speedlimit,roadname'").count() >= 1


def test_exports_keep_link_ids_as_they_are(spark, tmp_path):
    ids = ["a\nb", "\\N", " 7 ", 'say "x"', None]
    line = [(126.0, 37.0), (126.5, 37.5)]
    spark.createDataFrame([(k, "f", 3, i, line, [0]) for k, i in enumerate(ids)],
                          "record_no long, source_file string, shape_type int, link_id string, coords array<struct<x:double,y:double>>, parts array<int>"
                          ).write.parquet(str(tmp_path / "road_links.parquet"))
    lines = {r["line_no"]: r["text"] for r in roads.segment_text_export(spark, str(tmp_path)).collect()}
    assert lines[0] == roads.roads.SEGMENT_HEADER
    assert [lines[k].split(",126.0")[0] for k in range(1, 6)] == [f"{k},{i or ''}" for k, i in enumerate(ids, 1)]
