"""Jobs on the road network, against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import driving, spatial
from tessera.plans import network
from tests.conftest import assert_same, shuffle_files

SEGMENTS = "record_no long, seq int, link_id string, vtx_1 double, vty_1 double, vtx_2 double, vty_2 double"


@pytest.mark.parametrize("job, digits", [("link_crossings", 6), ("speed_limit_changes", 6), ("link_travel_times", 4)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_equal_sql(spark, request, folder, job, digits):
    base = request.getfixturevalue(folder)
    assert_same(getattr(network, job)(spark, base), base, getattr(network, f"{job.upper()}_SQL"), digits)


def _nearest(x, y, segments):
    """Distance, record and point of the nearest segment, from all of them."""
    c, best = math.cos(math.radians(y)), (math.inf,)
    for record, _, _, x1, y1, x2, y2 in segments:
        dx, dy = (x2 - x1) * c, y2 - y1
        size = dx * dx + dy * dy
        t = min(1, max(0, ((x - x1) * c * dx + (y - y1) * dy) / size)) if size else 0
        px, py = (x1, y1) if t == 0 else (x2, y2) if t == 1 else (x1 + (x2 - x1) * t, y1 + (y2 - y1) * t)
        best = min(best, (111195 * math.hypot((px - x) * c, py - y), record, px, py))
    return best


def test_nearest_road_equals_brute_force(spark):
    rng = random.Random(4)
    segments = []
    for k in range(1500):
        x, y = rng.choice([(127, 36), (127.5, 36.2), (10, 50)])
        x, y = x + rng.gauss(0, 0.05), y + rng.gauss(0, 0.05)
        reach = 0 if k % 50 == 0 else 20 if k % 300 == 7 else 0.003
        segments.append((k, 0, None, x, y, x + rng.uniform(-reach, reach), y + rng.uniform(-reach, reach)))
    segments += [(2000, 0, "tie", *segments[3][3:]), (2001, 0, "nowhere", math.nan, 1.0, 2.0, 3.0), (2002, 0, None, None, 1.0, 2.0, 3.0)]
    points = [(127 + rng.gauss(0, 0.2), 36 + rng.gauss(0, 0.2)) for _ in range(150)]
    points += [(-170.0, -80.0), (10.0, 89.9), (1e6, 12.0), (0.0, 0.0), segments[3][3:5], segments[3][3:5]]
    asked = spark.createDataFrame([*points, (None, 1.0), (math.nan, 1.0)], "x double, y double")
    df = spark.createDataFrame(segments, SEGMENTS)
    got = {(r["x"], r["y"]): r for r in spatial.nearest_roads(asked, df).collect()}
    assert set(got) == set(points)
    for (x, y), row in got.items():
        distance, record, _, _ = _nearest(x, y, segments[:-2])
        assert row["distance_m"] == pytest.approx(distance, rel=1e-9, abs=1e-6), (x, y)
        assert row["record_no"] == record, (x, y)
    assert got[segments[3][3:5]]["record_no"] == 3
    assert spatial.nearest_roads(asked, df.where("false")).count() == 0


def test_only_open_cells_are_shuffled(spark, monkeypatch):
    """The bounds of a group's cells aren't sent along with every point."""
    # Shuffle files stay as long as the frame that made them.
    monkeypatch.setattr(spatial, "stored", lambda rows, path: rows.persist(), raising=False)
    x, y = F.rand(1) / 2 + 127, F.rand(2) / 2 + 36
    segments = spark.range(40000).select(F.col("id").alias("record_no"), F.lit(None).cast("string").alias("link_id"), x.alias("vtx_1"), y.alias("vty_1"))
    segments = segments.withColumns({"vtx_2": F.col("vtx_1") + 0.001, "vty_2": F.col("vty_1") + 0.001})
    points = spark.range(5000).select((F.rand(3) / 2 + 127).alias("x"), (F.rand(4) / 2 + 36).alias("y"))
    before = shuffle_files(spark)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)
    try:
        found = spatial.nearest_roads(points, segments)
        assert len(found.collect()) == 5000
    finally:
        spark.conf.unset(threshold)
    made = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert made < 40e6, made


def test_places_far_and_near(spark, odd):
    rows = network.place_nearest_road(spark, odd).collect()
    segments = [tuple(r[c] for c in SEGMENTS.replace(",", "").split()[::2]) for r in network._road_segments(spark, odd).collect()]
    assert len(rows) == spark.read.parquet(f"{odd}/place_lines.parquet").count()
    for row in rows:
        if row["x"] is None:
            assert row["y"] is None and row["record_no"] is None and row["distance_m"] is None
        else:
            distance, record, _, _ = _nearest(row["x"], row["y"], segments)
            assert (row["record_no"], row["distance_m"]) == (record, pytest.approx(distance, rel=1e-9, abs=1e-6))


def test_long_segments_cross_once(spark):
    lines = [(1, 0, None, -170.0, -10.0, 170.0, 10.0), (2, 0, None, 0.0, -80.0, 0.5, 80.0), (2, 1, None, 0.5, 80.0, 100.0, -80.0),
             (3, 0, None, 0.5, 80.0, 9.0, 80.0), (4, 0, None, 5.0, 5.0, 5.0, 5.0), (5, 0, None, -170.0, -10.0, 170.0, 10.0)]
    got = [tuple(r)[:4] for r in spatial.crossings(spark.createDataFrame(lines, SEGMENTS)).collect()]
    assert sorted(got) == [(1, 0, 2, 0), (1, 0, 2, 1), (2, 0, 5, 0), (2, 1, 5, 0)]


def test_limits_with_gaps(spark):
    """``50, none, 50`` is no change; ``50, none, 60`` is one."""
    line = [(k / 10, 1.0) for k in range(5)]
    links = spark.createDataFrame([(n, 3, "7", line, [0]) for n in (1, 2, 3)],
                                  "record_no long, shape_type int, link_id string, coords array<struct<x:double,y:double>>, parts array<int>")
    rows = [(1, 0, 50), (1, 1, None), (1, 2, 50), (2, 0, 50), (2, 3, 60), (2, 3, 60), (2, 4, 90), (3, -1, 10), (3, 0, 50), (9, 0, 1), (9, 1, 2)]
    limits = spark.createDataFrame(rows, "record_no long, seq long, speedlimit int")
    assert [tuple(r) for r in driving.limit_changes(links, limits).collect()] == [(2, 3, "7", 0.3, 1.0, 50, 60)]
    # Segment limits, the link's limit and neither of them.
    own = spark.createDataFrame([(1, k, 36) for k in range(4)] + [(2, 0, 36), (2, 1, 0)], limits.schema)
    times = {}
    for text in ("72", "0"):
        snapshot = spark.createDataFrame([(7, text, "road")], "mapid long, speedlimit string, roadname string")
        times[text] = {r["record_no"]: (r["length_m"], r["seconds"]) for r in driving.travel_times(links, own, snapshot).collect()}
    metres = times["72"][1][0]
    assert metres == pytest.approx(0.4 * math.pi / 180 * 6371008.8 * math.cos(math.radians(1)), rel=1e-6)
    assert [times["72"][n][1] for n in (1, 2, 3)] == pytest.approx([metres / 10, metres / 40 + metres * 3 / 80, metres / 20])
    assert times["0"][1][1] == pytest.approx(metres / 10) and times["0"][2][1] is times["0"][3][1] is None
