"""Polyline shapefile sets that the test packs itself, read by path and by URI."""

from __future__ import annotations

import struct

from tessera.sources.shapefile import read_shapefiles


def _write_set(base: str, lines: list[list[tuple[float, float]] | None], names: list[str]) -> None:
    """One shapefile set with a polyline, or a null shape for None, per record and a NAME attribute."""
    records = [
        struct.pack("<i", 0) if line is None else struct.pack("<i4d3i", 3, 0, 0, 0, 0, 1, len(line), 0)
        + b"".join(struct.pack("<2d", *p) for p in line) for line in lines
    ]
    body, index = b"", b""
    for number, record in enumerate(records, 1):
        index += struct.pack(">2i", 50 + len(body) // 2, len(record) // 2)
        body += struct.pack(">2i", number, len(record) // 2) + record
    field = struct.pack("<11sc4xBB14x", b"NAME", b"C", 8, 0)
    head = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(lines), 32 + len(field) + 1, 9)
    rows = b"".join(b" " + n.encode().ljust(8) for n in names)
    for ext, data in ((".shp", bytes(100) + body), (".shx", bytes(100) + index), (".dbf", head + field + b"\r" + rows)):
        with open(base + ext, "wb") as fh:
            fh.write(data)


def test_sets_by_path_and_uri(spark, tmp_path):
    folder = tmp_path / "road shapes"
    folder.mkdir()
    _write_set(str(folder / "b"), [[(1.0, 2.0), (3.0, 4.0)], None, [(5.0, 6.0)]], ["one", "", "three"])
    _write_set(str(folder / "a"), [[(7.0, 8.0)] * 3], ["x"])
    (folder / "b.txt").write_text("not a shapefile")
    want = [
        ("a.shp", 0, [(7.0, 8.0)] * 3, "x"), ("b.shp", 0, [(1.0, 2.0), (3.0, 4.0)], "one"),
        ("b.shp", 1, None, ""), ("b.shp", 2, [(5.0, 6.0)], "three"),
    ]
    for path in (str(folder), f"file:{folder}", f"file://{folder}/"):
        rows = read_shapefiles(spark, path, records_per_partition=2).orderBy("file", "record_no").collect()
        got = [(r["file"], r["record_no"], r["coords"] and [tuple(p) for p in r["coords"]], r["attrs"]["NAME"]) for r in rows]
        assert got == want
    assert read_shapefiles(spark, str(folder / "a.shp")).count() == 1


def test_set_without_attributes(spark, tmp_path):
    _write_set(str(tmp_path / "a"), [[(7.0, 8.0)]], ["x"])
    (tmp_path / "a.dbf").rename(tmp_path / "a.old")
    assert [r["attrs"] for r in read_shapefiles(spark, str(tmp_path)).collect()] == [{}]
