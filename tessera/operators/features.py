"""Feature preparation and reproducible splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import to_double_or_zero
from tessera.operators.indexing import stored_in_order


def coerce_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Text columns as doubles; empty, NULL or non-numeric text becomes 0.0."""
    return df.select(*keep, *[to_double_or_zero(c).alias(c) for c in cols])


def indicator(c: str, value: str) -> Column:
    """1 on an exact, case-sensitive match, else 0 (NULL gives 0)."""
    return F.when(F.col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def feature_array(cols: Sequence[Column | str], bias: bool = False, strict: bool = False) -> Column:
    """The feature values as ``array<double>``, optionally with a final 1.0 bias.

    With ``strict`` a NULL value fails the job instead of producing a row.
    """
    vals = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols]
    if strict:
        vals = [F.coalesce(v, F.raise_error(F.lit("NULL feature value"))) for v in vals]
    if bias:
        vals.append(F.lit(1.0))
    return F.array(*vals)


def threshold_split(c: str, threshold: float) -> Column:
    """'train' when the value is at most ``threshold``, 'test' above it, NULL for NULL."""
    return F.when(F.col(c) <= threshold, F.lit("train")).when(F.col(c) > threshold, F.lit("test"))


def hash_unit(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) determined by the seed and the key only.

    It is the first 32 bits of ``md5('<seed>:<key>')``, so it is the same on
    every run and under any partitioning, and another seed gives another value.
    """
    key = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / F.lit(4294967296.0)


def hash_split(key: Column | str, seed: int = 11, weights: Sequence[float] = (0.6, 0.4),
               names: Sequence[str] = ("train", "test")) -> Column:
    """A reproducible weighted split by key: disjoint, complete and partition-independent."""
    total = float(sum(weights))
    u = hash_unit(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < b, F.lit(name)) if expr is None else expr.when(u < b, F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def time_bucket_split(ts: str = "ts") -> Column:
    """Split by the tens digit of epoch seconds: 0-5 train, 6-7 validation, 8-9 test."""
    b = F.pmod(F.floor(F.col(ts) / F.lit(10)), F.lit(10))
    return F.when(b < 6, F.lit("train")).when(b < 8, F.lit("validation")).otherwise(F.lit("test"))


def shuffle_key(key: str, seed: int) -> Column:
    """A 60-bit non-negative pseudo-random key from ``md5('<seed>:<key>')``."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 15), 16, 10).cast("long")


def shuffle_positions(df: DataFrame, key: str, seed: int) -> DataFrame:
    """A seeded random permutation: ``position`` 0..N-1 by (hash, key), the same under any partitioning."""
    return stored_in_order(df, [shuffle_key(key, seed), key])
