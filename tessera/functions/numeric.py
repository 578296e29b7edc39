"""Lenient number parsing for text columns (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import java_trim

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double_or_null(c: Column | str) -> Column:
    """Decimal text (trimmed) as a double; anything else, such as ``5d`` or ``inf``, gives NULL."""
    t = java_trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_double_or_zero(c: Column | str) -> Column:
    """Decimal text (trimmed) as a double; empty, NULL or non-numeric text gives 0.0."""
    t = java_trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(F.lit(0.0))


def to_whole_or_null(c: Column | str) -> Column:
    """Trimmed text of digits (with optional sign) as a long; anything else gives NULL."""
    t = java_trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("long"))
