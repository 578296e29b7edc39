"""Writers. Existing output is never overwritten: a path that exists is an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV; every part file starts with the header line.

    Blanks at the ends of values are written as they are (Spark trims them by default).
    """
    (
        df.write.mode("errorifexists")
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a known schema.

    Only each part file's header line is skipped. Doubles round-trip exactly
    because Spark writes the shortest text that parses back to the same value.
    Empty text is written quoted (``""``) and read back as ``''``, while a NULL
    is written as an empty field and read back as NULL.
    """
    return (
        spark.read.option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )


def write_text_lines(lines: DataFrame, path: str, order: str | None = None) -> None:
    """Write the single string column of ``lines`` as text, one row per line.

    With ``order`` the rows are range-partitioned and sorted first, so the
    part files, read in name order, hold the lines in that order.
    """
    if order is not None:
        lines = lines.orderBy(order)
        text_col = [c for c in lines.columns if c != order]
        lines = lines.select(*text_col)
    lines.write.mode("errorifexists").text(path)
