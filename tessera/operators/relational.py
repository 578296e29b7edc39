"""Relational jobs over text tables: projections, filters, SQL views, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import to_double_or_null, to_whole_or_null
from tessera.operators.indexing import stored_in_order


def text_sort_key(df: DataFrame, id_col: str, others: Sequence[str]) -> list[Column]:
    """Order: id as a whole number ascending, non-numeric ids last by their text,
    then the other columns as text with NULLs first."""
    num = to_whole_or_null(id_col)
    return [num.isNull().asc(), num.asc(), F.col(id_col).asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in others]]


def preview(df: DataFrame, id_col: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1.

    ``orderBy(...).limit(n)`` runs as a distributed top-n: each task keeps its
    best ``n`` rows and only those meet in the final step.
    """
    others = [c for c in df.columns if c != id_col]
    key = text_sort_key(df, id_col, others)
    top = df.orderBy(*key).limit(n)
    w = Window.orderBy(*text_sort_key(top, id_col, others))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def total_order(df: DataFrame, id_col: str) -> DataFrame:
    """Every row with its 1-based position in the :func:`preview` order; equal rows take consecutive ones."""
    ordered = stored_in_order(df, text_sort_key(df, id_col, [c for c in df.columns if c != id_col]), first=1)
    return ordered.select("position", *df.columns)


def numeric_text_filter(df: DataFrame, col: str, op: str, value: float) -> DataFrame:
    """Rows whose text column, read as a number after trimming, compares with ``value``.

    Non-numeric and NULL text never qualifies and never fails (ANSI stays on).
    """
    v = to_double_or_null(col)
    cond = {"<": v < value, "<=": v <= value, "=": v == value, ">": v > value, ">=": v >= value}[op]
    return df.where(cond)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as a session view and run a parameterised SQL query over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=args or {})
