"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tessera.functions.geo import mesh_id, planar_length
from tessera.functions.numeric import to_double_or_zero, to_double_or_null, to_whole_or_null
from tessera.functions.text import JAVA_TRIM_PATTERN, java_trim

__all__ = [
    "JAVA_TRIM_PATTERN",
    "java_trim",
    "mesh_id",
    "planar_length",
    "to_double_or_zero",
    "to_double_or_null",
    "to_whole_or_null",
]
