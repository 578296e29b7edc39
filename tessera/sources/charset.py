"""Text in legacy charsets (such as EUC-KR) decoded to Unicode with ``decode``.

Spark 4 accepts only Unicode and Latin charsets unless
``spark.sql.legacy.javaCharsets`` is on. For ``decode`` the charset is resolved
when the plan is analysed, so the setting is switched on only while the
DataFrame is built; the CSV reader checks it when the job runs, so
:func:`read_csv_charset` leaves it on.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


@contextmanager
def java_charsets(spark: SparkSession):
    """Allow every JVM charset while building a plan."""
    before = spark.conf.get(LEGACY_CHARSETS, "false")
    spark.conf.set(LEGACY_CHARSETS, "true")
    try:
        yield
    finally:
        spark.conf.set(LEGACY_CHARSETS, before)


def decode_column(spark: SparkSession, df: DataFrame, col: str, charset: str, out: str) -> DataFrame:
    """Add ``out``: the binary column ``col`` decoded from ``charset``."""
    with java_charsets(spark):
        decoded = df.withColumn(out, F.decode(F.col(col), charset))
        decoded.schema  # analyse now, while the charset is allowed
    return decoded


def strip_line_end(c: Column) -> Column:
    """Remove one final CRLF, CR or LF."""
    return F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")


def split_fields(c: Column, sep: str = ",") -> Column:
    """Split like a JVM ``String.split``: trailing empty fields are dropped, inner ones stay.

    An empty text gives one empty field; text made only of separators gives none.
    """
    trailing = F.regexp_replace(c, f"(?:{_re(sep)})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(trailing, _re(sep), -1))
    )


def _re(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def read_csv_charset(spark: SparkSession, path: str, charset: str, **options: str) -> DataFrame:
    """CSV files in a legacy charset.

    The CSV reader checks its charset when the job runs, so this switches
    ``spark.sql.legacy.javaCharsets`` on for the rest of the session.
    """
    spark.conf.set(LEGACY_CHARSETS, "true")
    return spark.read.options(encoding=charset, **options).csv(path)
