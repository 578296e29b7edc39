"""Spatial joins of road segments: crossings and the nearest road.

Segments are cut into pieces of about one grid cell, so that a long one is dealt out like many
short ones and rows that may belong together meet by equal cell numbers. Vertices more than
``LIMIT`` degrees from the origin, or without a number, can't be places on the ground: a segment
with one takes no part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir, stored

#: Degrees. Products of differences in micro-degrees stay exact in 64 bits up to here.
LIMIT = 1000
#: Width of a grid cell in degrees.
CELL = 1 / 256
#: Cells on each side of a group of cells, and groups with which a search may begin.
GROUP, START = 4, 64
METRES_PER_DEGREE = 111195.0

ENDS = ["vtx_1", "vty_1", "vtx_2", "vty_2"]


def segment_pieces(segments: DataFrame, *keep: str) -> DataFrame:
    """One row per piece: the columns ``keep`` and the bounds ``left``, ``low``, ``right``, ``high`` of the piece."""
    x1, y1, x2, y2 = map(F.col, ENDS)
    count = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(x2 - x1), F.abs(y2 - y1)) / CELL)).cast("int")
    part = F.explode(F.sequence(F.lit(0), count - 1))
    rows = segments.where(" and ".join(f"abs({c}) <= {LIMIT}" for c in ENDS)).select(*{*keep, *ENDS}, count.alias("_count"), part.alias("_part"))
    at = [F.col("_part") / F.col("_count"), (F.col("_part") + 1) / F.col("_count")]
    xs, ys = [x1 + (x2 - x1) * t for t in at], [y1 + (y2 - y1) * t for t in at]
    # Sums of doubles are rounded, so bounds need a little room.
    room = F.lit(1e-9)
    return rows.select(
        *keep, (F.least(*xs) - room).alias("left"), (F.least(*ys) - room).alias("low"),
        (F.greatest(*xs) + room).alias("right"), (F.greatest(*ys) + room).alias("high"),
    )


def _cell(c: Column | str) -> Column:
    return F.floor((F.col(c) if isinstance(c, str) else c) / CELL)


def _side(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """On which side of the line from a to b the point p lies: 1, -1, or 0 for on it."""
    return F.signum((bx - ax) * (py - ay) - (by - ay) * (px - ax))


def crossings(segments: DataFrame) -> DataFrame:
    """Pairs of segments of different records whose insides cross, with the point ``x``, ``y``.

    Vertices are rounded to whole micro-degrees first, and the test on them is exact. Touching
    and overlapping segments don't cross.
    """
    micro = [F.round(F.col(c) * 1e6).cast("long") for c in ENDS]
    rounded = segments.where(" and ".join(f"abs({c}) <= {LIMIT}" for c in ENDS)).select(
        "record_no", "seq", *[m.alias(f"m{k}") for k, m in enumerate(micro)], *[(m / 1e6).alias(c) for m, c in zip(micro, ENDS, strict=True)])
    pieces = segment_pieces(rounded, "record_no", "seq", "m0", "m1", "m2", "m3")
    across, up = (F.explode(F.sequence(_cell(a), _cell(b))) for a, b in (("left", "right"), ("low", "high")))
    cells = pieces.withColumn("cx", across).withColumn("cy", up)
    a, b = (cells.select("cx", "cy", *[F.col(c).alias(f"{side}_{c}") for c in cells.columns[:-2]]) for side in "ab")

    def of(side: str) -> list[Column]:
        return [F.col(f"{side}_m{k}") for k in range(4)]

    def apart(one: str, other: str) -> Column:
        """The ends of ``other`` lie strictly on opposite sides of ``one``."""
        first, second = of(other)[:2], of(other)[2:]
        return _side(*of(one), *first) * _side(*of(one), *second) < 0

    near = (F.col("a_left") <= F.col("b_right")) & (F.col("b_left") <= F.col("a_right"))
    near &= (F.col("a_low") <= F.col("b_high")) & (F.col("b_low") <= F.col("a_high"))
    pairs = a.join(b, ["cx", "cy"]).where((F.col("a_record_no") < F.col("b_record_no")) & near & apart("a", "b") & apart("b", "a"))
    # Two segments may share several cells.
    pairs = pairs.dropDuplicates(["a_record_no", "a_seq", "b_record_no", "b_seq"])
    ax, ay, bx, by = of("a")
    cx, cy, dx, dy = of("b")
    along = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / ((bx - ax) * (dy - cy) - (by - ay) * (dx - cx))
    return pairs.select(
        F.col("a_record_no").alias("record_a"), F.col("a_seq").alias("seq_a"), F.col("b_record_no").alias("record_b"), F.col("b_seq").alias("seq_b"),
        ((ax + (bx - ax) * along) / 1e6).alias("x"), ((ay + (by - ay) * along) / 1e6).alias("y"),
    )


def _groups(pieces: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Bounds of occupied cells, of groups of cells, of groups of groups and so on.

    Each table has a row for each group with its members. Also returns the outermost groups, ``START`` at most,
    as the ``members`` of a single row.
    """
    spark = pieces.sparkSession
    bounds = [F.min("left").alias("left"), F.min("low").alias("low"), F.max("right").alias("right"), F.max("high").alias("high")]
    members = F.collect_list(F.struct("cx", "cy", "left", "low", "right", "high")).alias("members")
    pieces.groupBy("cx", "cy").agg(*bounds).write.parquet(f"{folder}/0")
    cells, tables = spark.read.parquet(f"{folder}/0"), []
    while cells.count() > START:
        wider = [F.floor(F.col(c) / GROUP).alias(f"g{c}") for c in ("cx", "cy")]
        path = f"{folder}/{len(tables) + 1}"
        cells.groupBy(*wider).agg(*bounds, members).write.parquet(path)
        tables.append(spark.read.parquet(path))
        cells = tables[-1].select(F.col("gcx").alias("cx"), F.col("gcy").alias("cy"), "left", "low", "right", "high")
    return tables, cells.agg(members)


def nearest_roads(points: DataFrame, segments: DataFrame) -> DataFrame:
    """The nearest record to each distinct ``x``, ``y`` of ``points``, however far: ``record_no``, ``link_id``,
    ``road_x``, ``road_y`` and ``distance_m``.

    Distances are measured on a plane around the point, in which a degree of longitude shrinks
    with the latitude. Of equally near records the smallest ``record_no`` is taken. The search
    goes from large groups of cells to single cells. It follows only those whose nearest corner
    is no farther than all of another one, so its work depends on what lies near the closest
    road, not on how far away that is. Only cells that stay open are shuffled, and of the segments
    in them only the nearest are sorted. Points without a number are left out, and without any
    segment there is no result.
    """
    folder = run_dir(segments.sparkSession, "road-cells")
    pieces = segment_pieces(segments, "record_no", "link_id", *ENDS).select("*", _cell("left").alias("cx"), _cell("low").alias("cy"))
    tables, outermost = _groups(pieces, f"{folder}/groups")
    narrow = F.cos(F.radians("y"))
    # Sums of doubles are rounded, so limits need a little room.
    room = 1 + 1e-9

    def squared(dx: Column, dy: Column) -> Column:
        return F.pow(dx * narrow, 2) + F.pow(dy, 2)

    def least(c: Column) -> Column:
        return squared(*(F.greatest(c[a] - F.col(v), F.col(v) - c[b], F.lit(0.0)) for v, a, b in (("x", "left", "right"), ("y", "low", "high"))))

    def most(c: Column) -> Column:
        return squared(*(F.greatest(F.abs(c[a] - F.col(v)), F.abs(c[b] - F.col(v))) for v, a, b in (("x", "left", "right"), ("y", "low", "high"))))

    def open_cells(groups: DataFrame) -> DataFrame:
        """Only those ``members`` of a point's groups that may hold the nearest road."""

        def within(bound: Column) -> Column:
            near = F.transform("members", lambda c: F.struct(c["cx"], c["cy"], least(c).alias("least")))
            return F.struct(bound.alias("bound"), F.filter(near, lambda c: c["least"] <= bound).alias("cells"))

        # As the argument of a function, the bound is computed once for a row and not for each of its cells.
        bound = F.array(F.least("bound", F.array_min(F.transform("members", most)) * room))
        inside = groups.select("x", "y", F.explode(F.transform(bound, within)).alias("in"))
        # Each group has dropped most of its members by now, before they are brought together by point.
        both = inside.groupBy("x", "y").agg(F.min("in.bound").alias("bound"), F.flatten(F.collect_list("in.cells")).alias("cells"))
        left = F.explode(F.filter("cells", lambda c: c["least"] <= F.col("bound"))).alias("cell")
        return both.select("x", "y", "bound", left).select("x", "y", "bound", "cell.*")

    points = points.where("x is not null and y is not null and not isnan(x) and not isnan(y)").select("x", "y").distinct()
    found = open_cells(points.withColumn("bound", F.lit(math.inf)).crossJoin(F.broadcast(outermost)))
    for groups in reversed(tables):
        groups = groups.select(F.col("gcx").alias("cx"), F.col("gcy").alias("cy"), "members")
        found = open_cells(found.join(groups, ["cx", "cy"]))
    found = stored(found.select("x", "y", "cx", "cy", "least"), f"{folder}/open")

    x1, y1, x2, y2 = map(F.col, ENDS)
    along = F.try_divide(
        (F.col("x") - x1) * (x2 - x1) * narrow * narrow + (F.col("y") - y1) * (y2 - y1), squared(x2 - x1, y2 - y1))

    def at(a: Column, b: Column) -> Column:
        # Ends are taken as they are, so that records with a common vertex are equally far.
        return F.when(F.coalesce(along, F.lit(0.0)) <= 0, a).when(along >= 1, b).otherwise(a + (b - a) * along)

    def measured(cells: DataFrame, *keep: str) -> DataFrame:
        """The nearest point on every segment in the ``cells`` of a point, and how far it is."""
        pairs = cells.join(pieces.select("cx", "cy", "record_no", "link_id", *ENDS), ["cx", "cy"])
        pairs = pairs.select("x", "y", *keep, "record_no", "link_id", at(x1, x2).alias("road_x"), at(y1, y2).alias("road_y"))
        distance = METRES_PER_DEGREE * F.sqrt(squared(F.col("road_x") - F.col("x"), F.col("road_y") - F.col("y")))
        return pairs.withColumn("distance_m", distance)

    # The least distance alone needs no sorting. Only segments that are as near as that are compared by record.
    nearest = measured(found).groupBy("x", "y").agg((F.min("distance_m") * room).alias("nearest"))
    closest = found.join(nearest, ["x", "y"]).where(F.col("least") <= F.pow(F.col("nearest") / METRES_PER_DEGREE, 2) * room)
    best = F.min(F.struct("distance_m", "record_no", "link_id", "road_x", "road_y")).alias("best")
    found = measured(closest, "nearest").where("distance_m <= nearest").groupBy("x", "y").agg(best)
    return found.select("x", "y", "best.record_no", "best.link_id", "best.road_x", "best.road_y", "best.distance_m")
