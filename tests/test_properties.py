"""Property tests: segment numbering laws on generated polylines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from tessera.operators import roads

SCHEMA = StructType([
    StructField("record_no", LongType(), False),
    StructField("shape_type", IntegerType()),
    StructField("link_id", StringType()),
    StructField("coords", ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())]))),
    StructField("parts", ArrayType(IntegerType())),
])

vertex = st.tuples(st.integers(125_000_000, 131_000_000), st.integers(32_500_000, 38_600_000)).map(
    lambda p: (p[0] / 1e6, p[1] / 1e6))
record = st.tuples(
    st.sampled_from([0, 3, 3, 3, 5]),
    st.one_of(st.none(), st.text(alphabet="0123456789 ", max_size=6)),
    st.one_of(st.none(), st.lists(vertex, max_size=7)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=st.lists(record, max_size=25), gap=st.integers(1, 5))
def test_segment_numbering_laws(spark, recs, gap):
    rows = [(i * gap, t, lid, [list(v) for v in c] if c is not None else None, [0] if c is not None else None)
            for i, (t, lid, c) in enumerate(recs)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(roads.segment_index(df).collect(), key=lambda r: r.segment_id)
    lines = [(r[0], r[3]) for r in rows if r[1] == 3 and r[3] is not None]
    assert len(got) == sum(max(len(c) - 1, 0) for _, c in lines)
    assert [r.segment_id for r in got] == list(range(1, len(got) + 1))
    for a, b in zip(got, got[1:]):
        if a.record_no == b.record_no:
            assert (a.vtx_2, a.vty_2) == (b.vtx_1, b.vty_1)
        else:
            assert a.record_no < b.record_no
    assert all(r.link_id is not None for r in got)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 500), st.integers(0, 9)),
                  max_size=60, unique_by=lambda t: (t[0], t[1])),
    size=st.integers(1, 64),
    parts=st.integers(1, 6),
    restart=st.booleans(),
)
def test_running_offsets_match_brute_force(spark, keys, size, parts, restart):
    from pyspark.sql import functions as F

    from tessera.operators.indexing import running_offsets

    df = spark.createDataFrame(keys, "f string, k long, w long").repartition(parts)
    got = running_offsets(
        df, [("_f", F.col("f")), ("_b", F.floor(F.col("k") / size))], ["k"], weight=F.col("w"), out="off",
        partition_by=["_f"] if restart else (),
    ).collect()
    ordered = sorted(keys)
    want, acc, prev_f = {}, 0, None
    for f, k, w in ordered:
        if restart and f != prev_f:
            acc = 0
        want[(f, k)] = acc
        acc += w
        prev_f = f
    assert {(r.f, r.k): r.off for r in got} == want


def _java_split(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _java_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


odd_text = st.text(alphabet=st.sampled_from([",", "a", " ", "\t", "\x00", "\x1f", "가", "　", "\r", "\n"]),
                   max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(odd_text, min_size=1, max_size=20))
def test_split_and_trim_match_jvm_semantics(spark, texts):
    from pyspark.sql import functions as F

    from tessera.functions.text import java_trim
    from tessera.sources.charset import split_fields

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.s, r.tr) for r in df.select("i", split_fields(F.col("t")).alias("s"),
                                                java_trim("t").alias("tr")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == _java_split(t), (t, got[i][0])
        assert got[i][1] == _java_trim(t), (t, got[i][1])


segment = st.tuples(
    st.integers(1, 10**9),
    st.text(alphabet=st.sampled_from(list("0123456789,;' ab")), max_size=10),
    *[st.integers(-10**9, 10**9).map(lambda v: v / 1e6) for _ in range(4)],
    st.integers(-10**5, 10**5), st.integers(-10**5, 10**5),
)


def _sql_quote(text: str, doubled: bool) -> str:
    """Quote as SQL text: quotes doubled, or backslash-escaped (with backslashes escaped)."""
    if doubled:
        return "'" + text.replace("'", "''") + "'"
    return "'" + text.replace(chr(92), chr(92) * 2).replace("'", chr(92) + "'") + "'"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(segs=st.lists(segment, min_size=1, max_size=12), per_line=st.integers(1, 3), doubled=st.booleans())
def test_dump_parse_round_trip(spark, segs, per_line, doubled):
    from tessera.operators.dump import VERTEX_PREFIX, parse_segments

    def tup(s):
        sid, lid, x1, y1, x2, y2, m1, m2 = s
        return f"({sid},{_sql_quote(lid, doubled)},{x1!r},{y1!r},{x2!r},{y2!r},{m1},{m2})"

    lines = [f"{VERTEX_PREFIX} " + ",".join(tup(s) for s in segs[i:i + per_line]) + ";"
             for i in range(0, len(segs), per_line)]
    df = spark.createDataFrame([("f_a.sql", i, ln) for i, ln in enumerate(lines)], "file string, line_no long, line string")
    got = sorted(tuple(r)[2:] for r in parse_segments(df).collect())
    assert got == sorted(segs)
