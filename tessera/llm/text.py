"""Column expressions that cut and fold text the way every operator of this package does."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: U+0020 and U+0009 to U+000D. No other character separates words.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` is much faster than ``translate`` and does the same to pure ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def strip_blanks(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.btrim(text, F.lit(BLANKS))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL and for blank text."""
    inner = strip_blanks(text)
    return F.when(inner != "", F.split(inner, BLANK_RUN, -1)).otherwise(F.array().cast("array<string>"))


def packed(docs: DataFrame) -> DataFrame:
    """The text beside the whole row as struct ``doc``, so that no column can clash with a helper's."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"].alias("text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Rows of a ``doc`` struct unpacked, with their text replaced and ``n_chars`` set to match."""
    fields = docs.schema["doc"].dataType.names
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return docs.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in fields])


def settled(value: Column) -> Column:
    """``value``, computed before any filter on it.

    Spark moves filters below projections and copies the expressions there, into loops over
    arrays too. It doesn't do so where one of them may not be deterministic.
    """
    return F.when(F.spark_partition_id() >= 0, value)
