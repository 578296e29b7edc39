"""String helpers that reproduce JVM string semantics with Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JVM String.trim() strips every character whose code point is at most U+0020
# from both ends; Spark's trim() strips only spaces. \z anchors at the very end.
JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020; inner text is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, JAVA_TRIM_PATTERN, "")
