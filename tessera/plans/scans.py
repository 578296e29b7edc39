"""Reading jobs: LIBSVM lines, EUC-KR place lines, and the typed schemas of the
file readers (car CSV, ``::`` ratings and movies)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tessera.session import read_table
from tessera.sources.charset import decode_column, split_fields, strip_line_end
from tessera.sources.libsvm import parse_libsvm

SVM_NUM_FEATURES = 200

# Headerless car file: field order and types by position.
CAR_CSV_SCHEMA = StructType([
    StructField("mpg", DoubleType()), StructField("displacement", DoubleType()), StructField("hp", IntegerType()),
    StructField("torque", IntegerType()), StructField("cratio", DoubleType()), StructField("raratio", DoubleType()),
    StructField("carb_barrels", IntegerType()), StructField("no_of_speed", IntegerType()),
    StructField("length", DoubleType()), StructField("width", DoubleType()), StructField("weight", DoubleType()),
    StructField("automatic", IntegerType()),
])

# user_id::movie_id::rating::ts, with ts in raw epoch seconds.
RATING_TEXT_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("movie_id", LongType()),
    StructField("rating", DoubleType()), StructField("ts", LongType()),
])

# movie_id::title::genres.
MOVIE_TEXT_SCHEMA = StructType([
    StructField("movie_id", LongType()), StructField("title", StringType()), StructField("genres", StringType()),
])

# DuckDB reference: parsed LIBSVM lines.
SCAN_LIBSVM_SQL = f"""
WITH t AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '\\s+') AS tok
  FROM svm_examples WHERE regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
)
SELECT line_no, CAST(tok[1] AS DOUBLE) AS label, {SVM_NUM_FEATURES} AS num_features,
       list_transform(tok[2:], lambda p: CAST(split_part(p, ':', 1) AS INTEGER) - 1) AS indices,
       list_transform(tok[2:], lambda p: CAST(split_part(p, ':', 2) AS DOUBLE)) AS vals
FROM t
"""


def scan_libsvm(spark: SparkSession, base: str, num_features: int = SVM_NUM_FEATURES) -> DataFrame:
    """Label, 0-based feature indices and values of every LIBSVM line."""
    parsed = parse_libsvm(read_table(spark, base, "svm_examples"), num_features)
    return parsed.select("line_no", "label", "num_features", "indices", "vals")


def place_fields(spark: SparkSession, lines: DataFrame, charset: str = "EUC-KR") -> DataFrame:
    """Decode place lines from ``charset`` and emit one row per comma-separated field."""
    decoded = decode_column(spark, lines, "raw", charset, "_text")
    text = strip_line_end(F.col("_text"))
    return decoded.select("line_no", F.posexplode(split_fields(text)).alias("field_no", "field")).select(
        "line_no", F.col("field_no").cast("int").alias("field_no"), "field"
    )


def place_field_explode(spark: SparkSession, base: str) -> DataFrame:
    """EUC-KR place lines as Unicode fields, one row per field."""
    return place_fields(spark, read_table(spark, base, "place_lines"))
