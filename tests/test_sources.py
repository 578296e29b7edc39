"""Readers: LIBSVM lines, EUC-KR fields, text lines across blocks, typed and '::' CSV."""

from __future__ import annotations

import os

import pytest

from tessera.plans import scans
from tessera.sources.csv import read_csv_typed, read_double_colon
from tessera.sources.text import read_text_lines
from tests.conftest import assert_same


def test_scan_libsvm_matches_reference(spark, odd):
    assert_same(scans.scan_libsvm(spark, odd), odd, scans.SCAN_LIBSVM_SQL)


def test_libsvm_edges(spark):
    df = spark.createDataFrame([(0, "1 3:0.5 10:2  "), (1, "0"), (2, "   ")], "line_no long, line string")
    got = {r.line_no: r for r in scans.parse_libsvm(df, 200).collect()}
    assert set(got) == {0, 1}
    assert got[0].indices == [2, 9] and got[0].vals == [0.5, 2.0] and got[0].label == 1.0
    assert got[1].indices == [] and got[1].num_features == 200


def _java_split(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _strip_end(t: str) -> str:
    for end in ("\r\n", "\r", "\n"):
        if t.endswith(end):
            return t[: -len(end)]
    return t


def test_place_fields_match_python_decode(spark, odd):
    got = sorted(tuple(r) for r in scans.place_field_explode(spark, odd).collect())
    want = []
    for r in spark.read.parquet(f"{odd}/place_lines.parquet").collect():
        for i, f in enumerate(_java_split(_strip_end(bytes(r.raw).decode("euc-kr")))):
            want.append((r.line_no, i, f))
    assert got == sorted(want)


def test_place_field_edges(spark):
    # Made-up place lines for the test.
    rows = [(0, "a,b,,".encode("euc-kr")), (1, ",,,".encode("euc-kr")), (2, "\t서울 ,,x\r\n".encode("euc-kr"))]
    df = spark.createDataFrame(rows, "line_no long, raw binary")
    got = sorted(tuple(r) for r in scans.place_fields(spark, df).collect())
    assert got == [(0, 0, "a"), (0, 1, "b"), (2, 0, "\t서울 "), (2, 1, ""), (2, 2, "x")]


def test_text_lines_across_blocks(spark, tmp_path):
    # The last line is not empty: a final empty line cannot be told from a trailing line end.
    lines_a = [f"line {i}" if i % 7 else "" for i in range(1, 401)]
    lines_b = ["x", "", "y"]
    parts, prev = [], None
    for i, line in enumerate(lines_a):
        if i:
            end = ("\n", "\r\n", "\r")[i % 3]
            # A bare CR, an empty line and then LF would read back as one CRLF.
            if prev == "\r" and lines_a[i - 1] == "" and end == "\n":
                end = "\r"
            parts.append(end)
            prev = end
        parts.append(line)
    text_a = "".join(parts)
    (tmp_path / "a.sql").write_bytes(text_a.encode())
    (tmp_path / "b.sql").write_bytes("x\r\ry".encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = sorted((r.line_no, r.line) for r in got if r.file == "a.sql")
    assert [n for n, _ in a] == list(range(len(a)))
    assert [(r.line_no, r.line) for r in sorted((r for r in got if r.file == "b.sql"), key=lambda r: r.line_no)] == \
        list(enumerate(lines_b))
    assert len(a) == len(lines_a)


def test_typed_csv_fails_on_bad_values(spark, tmp_path):
    # Made-up CSV files for the test, two of them deliberately broken.
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

    schema = StructType([StructField("a", DoubleType()), StructField("b", IntegerType())])
    good = tmp_path / "good"
    good.mkdir()
    (good / "p.csv").write_text("1.5,2\n3,4\n")
    assert [tuple(r) for r in read_csv_typed(spark, str(good), schema).collect()] == [(1.5, 2), (3.0, 4)]
    for name, text in [("empty", "1.5,\n"), ("abc", "abc,1\n")]:
        d = tmp_path / name
        d.mkdir()
        (d / "p.csv").write_text(text)
        with pytest.raises(Exception):
            read_csv_typed(spark, str(d), schema).collect()


def test_double_colon_keeps_commas_and_quotes(spark, tmp_path):
    # A made-up movie file for the test.
    d = tmp_path / "m"
    d.mkdir()
    (d / "movies.dat").write_text('1::Toy, "Story" (1995)::Animation|Comedy\n2::Café - Noir (2001)::Drama\n')
    got = [tuple(r) for r in read_double_colon(spark, str(d), scans.MOVIE_TEXT_SCHEMA).orderBy("movie_id").collect()]
    assert got == [(1, 'Toy, "Story" (1995)', "Animation|Comedy"), (2, "Café - Noir (2001)", "Drama")]
    assert os.path.exists(d)


def test_dense_features_from_sparse(spark):
    from tessera.sources.libsvm import dense_features

    e = spark.createDataFrame(
        [(0, 1.0, 5, [], []), (1, 0.0, 5, [0, 4], [1.0, 2.0]), (2, 1.0, 4, [1, 2], [3.0, -1.0])],
        "line_no long, label double, num_features int, indices array<int>, vals array<double>",
    )
    got = {r.line_no: r.features for r in dense_features(e).collect()}
    assert got == {0: [0.0] * 5, 1: [1.0, 0.0, 0.0, 0.0, 2.0], 2: [0.0, 3.0, -1.0, 0.0]}


def test_read_csv_charset(spark, tmp_path):
    from tessera.sources.charset import read_csv_charset

    d = tmp_path / "kr"
    d.mkdir()
    # Made-up place rows for the test, encoded in EUC-KR.
    (d / "places.csv").write_bytes("0,서울역,중구\n1,부산항,동구\n".encode("euc-kr"))
    got = [tuple(r) for r in read_csv_charset(spark, str(d), "EUC-KR").orderBy("_c0").collect()]
    assert got == [("0", "서울역", "중구"), ("1", "부산항", "동구")]


def test_counting_finds_missing_values(spark, tmp_path):
    from tessera.sources.csv import read_csv_typed
    from pyspark.sql.types import LongType, StructField, StructType

    (tmp_path / "t.csv").write_text("1,2\n3,\n")
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    with pytest.raises(Exception, match="missing value in column b"):
        read_csv_typed(spark, str(tmp_path), schema).count()
