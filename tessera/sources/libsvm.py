"""Sparse labelled examples in LIBSVM text: ``label index:value ...`` with 1-based indices.

Lines are parsed with built-in functions: ``split`` into tokens, then
``transform`` over the ``index:value`` tokens. For files on disk Spark's own
``libsvm`` data source reads the same format (:func:`read_libsvm_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import java_trim


def parse_libsvm(lines: DataFrame, num_features: int, line: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """``label``, 0-based ascending ``indices``, ``vals`` and ``num_features`` per non-blank line."""
    tokens = F.split(java_trim(line), r"\s+")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    out = lines.where(java_trim(line) != "").select(
        *keep,
        tokens.getItem(0).cast("double").alias("label"),
        F.lit(num_features).cast("int").alias("num_features"),
        F.transform(pairs, lambda p: F.split(p, ":").getItem(0).cast("int") - 1).alias("indices"),
        F.transform(pairs, lambda p: F.split(p, ":").getItem(1).cast("double")).alias("vals"),
    )
    return out


def dense_features(parsed: DataFrame, out: str = "features") -> DataFrame:
    """A dense ``array<double>`` of length ``num_features`` from ``indices``/``vals``.

    Linear in the vector length: for each stored index the zeros since the
    previous index and then its value are emitted, and the tail is padded.
    Indices must be ascending, 0-based and below ``num_features``.
    """
    idx, vals, n = F.col("indices"), F.col("vals"), F.col("num_features")
    prev = F.slice(F.concat(F.array(F.lit(-1)), idx), 1, F.size(idx))
    pieces = F.transform(
        F.arrays_zip(idx.alias("i"), prev.alias("p"), vals.alias("v")),
        lambda s: F.concat(F.array_repeat(F.lit(0.0), s["i"] - s["p"] - 1), F.array(s["v"])),
    )
    last = F.coalesce(F.try_element_at(idx, F.lit(-1)), F.lit(-1))
    dense = F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), n - last - 1))
    return parsed.withColumn(out, dense)


def read_libsvm_files(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM files with Spark's built-in source; ``numFeatures`` saves a sizing pass."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
