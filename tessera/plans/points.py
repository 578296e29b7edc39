"""Jobs over two-dimensional points (``points``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features
from tessera.operators.models import nearest_centre
from tessera.session import read_table

# Example centres used when a caller supplies none.
DEFAULT_CENTRES = ((20.0, 20.0), (50.0, 50.0), (80.0, 30.0), (30.0, 80.0))

# DuckDB reference: seeded permutation (seed 42).
SHUFFLE_POINTS_SQL = """
SELECT point_id, CAST(row_number() OVER (ORDER BY h, point_id) - 1 AS BIGINT) AS position, x, y
FROM (SELECT *, ('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 15))::BIGINT AS h FROM points)
"""


def _centres_sql(centres: Sequence[tuple[float, float]]) -> str:
    d = [f"(pow(x - {float(cx)!r}, 2) + pow(y - {float(cy)!r}, 2))" for cx, cy in centres]
    least = f"least({', '.join(d)})"
    case = " ".join(f"WHEN {di} = m THEN {i}" for i, di in enumerate(d))
    return f"""
SELECT point_id, CAST(CASE {case} END AS INTEGER) AS cluster, sqrt(m) AS distance
FROM (SELECT *, {least} AS m FROM points)
"""


# DuckDB reference: nearest of the default centres.
ASSIGN_CLUSTERS_SQL = _centres_sql(DEFAULT_CENTRES)


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "points")


def shuffle_points(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A seeded random order of the points with each point's new position."""
    return features.shuffle_positions(_points(spark, base), "point_id", seed).select("point_id", "position", "x", "y")


def assign_clusters(spark: SparkSession, base: str,
                    centres: Sequence[tuple[float, float]] = DEFAULT_CENTRES) -> DataFrame:
    """Each point's nearest given centre (ties to the lower index) and its distance."""
    pts = _points(spark, base)
    return pts.select("point_id", nearest_centre(F.col("x"), F.col("y"), centres).alias("_n")).select(
        "point_id", F.col("_n.cluster").cast("int").alias("cluster"), F.sqrt("_n.d2").alias("distance")
    )
