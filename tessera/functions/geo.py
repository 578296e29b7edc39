"""Grid ("mesh") ids and planar geometry on raw longitude/latitude degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid constants: origin 125.8 E, 33.0 N; 0.01 degree cells; row stride 5300
# (that is 53 per 0.01 degree of latitude) and column stride 100.
MESH_ORIGIN_X = 125.8
MESH_ORIGIN_Y = 33.0
MESH_ROW_STRIDE = 5300.0
MESH_COL_STRIDE = 100.0


def mesh_id(x: Column | str, y: Column | str) -> Column:
    """Grid id of a point: trunc((floor(y*100)/100 - 33)*5300 + (floor(x*100)/100 - 125.8)*100).

    Evaluated in doubles and truncated toward zero, exactly as the stored ids were
    produced. Because of double rounding the id is not ``53*row + col`` for every
    cell, ids repeat across distant cells (stride 53) and points south-west of the
    origin give zero or negative ids. Treat the id as a label, never as proof
    that two points are close.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    nx = F.floor(x * F.lit(100.0)) / F.lit(100.0)
    ny = F.floor(y * F.lit(100.0)) / F.lit(100.0)
    v = (ny - F.lit(MESH_ORIGIN_Y)) * F.lit(MESH_ROW_STRIDE) + (nx - F.lit(MESH_ORIGIN_X)) * F.lit(MESH_COL_STRIDE)
    return v.cast("long")


def planar_length(x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str) -> Column:
    """Euclidean length in degrees, without projection."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (x1, y1, x2, y2)]
    return F.sqrt(F.pow(cols[2] - cols[0], 2) + F.pow(cols[3] - cols[1], 2))


def grid_cell(x: Column | str, y: Column | str) -> Column:
    """The true 0.01 degree cell of a point as ``struct(row, col)`` counted from the
    grid origin (negative south or west of it). Unlike the mesh id it is unique per cell."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    row = F.floor(y * F.lit(100.0)) - F.lit(int(MESH_ORIGIN_Y * 100))
    col = F.floor(x * F.lit(100.0)) - F.lit(int(round(MESH_ORIGIN_X * 100)))
    return F.struct(row.cast("long").alias("row"), col.cast("long").alias("col"))
