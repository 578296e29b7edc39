"""Quality rules: a table of thresholds compiled into one projection over measures of a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import packed, settled, strip_blanks, words
from tessera.session import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "are", "be", "this", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "auf", "ist", "nicht", "ein", "eine", "dem", "im",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "est", "pas", "sur", "par",
    "el", "los", "las", "y", "en", "de", "que", "se", "del", "por", "con", "no", "una", "su", "para", "lo",
)


@dataclass(frozen=True)
class Rule:
    """A measure, or its ratio to another, must lie from ``least`` to ``most``."""

    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value = F.col(self.measure) if self.per is None else F.try_divide(self.measure, self.per)
        bounds = [value >= self.least] if self.least is not None else []
        bounds += [value <= self.most] if self.most is not None else []
        # A ratio to zero says nothing against a text.
        return F.coalesce(_all(bounds), F.lit(True))


def _all(conditions: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


#: Texts that fail one of these are rejected whatever the other rules say.
BASE_RULES = (Rule("n_words", least=50), Rule("n_repeat_words", per="n_words", most=0.5))
#: Prose has words of usual length, few symbols, some function words and few repeated lines.
PROSE_RULES = (
    Rule("word_chars", per="n_words", least=2, most=15),
    Rule("n_symbols", per="n_words", most=0.25),
    Rule("n_stop_words", per="n_words", least=0.05),
    Rule("n_dup_lines", per="n_lines", most=0.5),
)


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in a window of three that occurs again in the same text.

    Equal windows meet when (hash, position) pairs are sorted; the positions so found, sorted
    again, cover three words each, or fewer where the next one begins earlier.
    """
    # The last two words begin no window.
    rows = rows.withColumn("windows", F.when(F.size("words") >= 3, F.slice(F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    ), 1, F.size("words") - 2)).otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    same = lambda e, k: F.coalesce(F.get("ordered", k)["h"] == e["h"], F.lit(False))
    rows = rows.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"]
    )))
    covered = F.transform("starts", lambda s, k: F.least(F.coalesce(F.get("starts", k + 1) - s, F.lit(3)), F.lit(3)))
    return rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))


def measured(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` beside the measures of its whole text.

    Stop words are given in lower case and also count with a capital.
    Repeated rows are measured each by itself. A NULL text has no words, lines or symbols.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = packed(docs).select(
        "doc",
        words(text).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: strip_blanks(line) != "").alias("lines"),
        # The symbols are ASCII, so bytes count them.
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    return _repeat_words(rows).select(
        "doc",
        settled(F.size("words").cast("long")).alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size(F.filter("words", lambda w: w.isin(*stop_words, *[s.capitalize() for s in stop_words]))).cast("long").alias("n_stop_words"),
    )


def judged(
    docs: DataFrame,
    base_rules: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """:func:`measured` with ``base_failed`` and ``kept``: whether every rule holds."""
    rows = measured(docs, stop_words).withColumn("base_failed", ~_all([r.holds() for r in base_rules]))
    return rows.withColumn("kept", ~F.col("base_failed") & _all([r.holds() for r in rules]))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return judged(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words",
    )
