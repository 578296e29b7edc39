"""CSV variants: header with text columns, typed headerless files, ``::`` files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_header(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """CSV with a header line; every column is text (no type inference).

    Blanks around values are kept. By default an empty field reads as NULL; with
    ``null_value`` (for example ``"\\N"``) only that text is NULL, so a quoted
    empty value stays ''.
    """
    reader = (spark.read.option("header", "true").option("inferSchema", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def every_value_present(columns: Sequence[str], fault: str = "empty or missing value") -> Column:
    """A filter condition that holds for every row and fails the job at a NULL in ``columns``."""
    present = F.lit(True)
    for name in columns:
        missing = F.raise_error(F.lit(f"{fault} in column {name}")).cast("boolean")
        present = present & F.when(F.col(name).isNotNull(), True).otherwise(missing)
    return present


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless CSV typed by position; any malformed, missing or empty value fails the job.

    ``FAILFAST`` rejects text that does not parse and lines with the wrong
    number of fields; the reader would still turn an empty field into NULL,
    so every column is guarded with ``raise_error``. The guard is a filter, which
    Spark keeps even if a job uses none of the columns.
    """
    df = spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
    return df.where(every_value_present(df.columns))


def read_double_colon(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Lines split on ``::`` with no quoting: commas and quotes are ordinary characters."""
    return (
        spark.read.schema(schema)
        .option("sep", "::")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
