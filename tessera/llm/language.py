"""Language identification by rank-order profiles of character n-grams.

A language is known by its most frequent n-grams in order. A text has the language whose
order differs least from its own: each n-gram counts by how many places it is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.sampling import smallest_by_hash
from tessera.llm.text import packed
from tessera.session import read_table

UNKNOWN = "und"
#: N-grams in a profile, and the rank difference of one that a profile lacks.
PROFILE_SIZE = 300
#: Characters counted at a time, so that a very long text needs little memory.
PIECE = 1 << 20
#: Three code points of 21 bits fit in one 64-bit number.
BITS = 21


def letters(text: Column) -> Column:
    """Lower-cased words of letters with one blank before, between and after them; '' without any letter."""
    inner = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))
    return F.when(inner.rlike(r"\p{L}"), F.concat(F.lit(" "), inner, F.lit(" "))).otherwise("")


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters of the whole text, as numbers, and how often each occurs."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(points), PIECE):
        for n in range(1, 4):
            piece = points[at:at + PIECE + n - 1]
            grams = piece[:len(piece) - n + 1]
            for k in range(1, n):
                grams = (grams << BITS) | piece[k:len(piece) - n + 1 + k]
            found, times = np.unique(grams, return_counts=True)
            codes.append(found)
            counts.append(times)
    return _merged(codes, counts)


def ranked(text: str) -> np.ndarray:
    """The most frequent n-grams of ``text``, most frequent first; equal counts in order of their numbers."""
    codes, counts = gram_counts(text)
    return codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]


def _language_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["letters"]:
            parts = [gram_counts(t) for t in texts]
            codes, counts = _merged([p[0] for p in parts], [p[1] for p in parts])
            yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})


def profiles(labelled: DataFrame, docs_per_language: int = 1000) -> dict[str, np.ndarray]:
    """The ranked n-grams of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``docs_per_language`` documents of a language are read, chosen by hash of their id.
    Only ``PROFILE_SIZE`` n-grams for each language come to the driver.
    """
    usable = labelled.where("lang is not null").select("doc_id", "text", "lang")
    sample = smallest_by_hash(usable, "doc_id", docs_per_language, by="lang")
    counted = sample.select("lang", letters(F.col("text")).alias("letters")).where("letters != ''")
    totals = counted.mapInPandas(_language_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).collect()
    found: dict[str, np.ndarray] = {}
    for lang in sorted({r["lang"] for r in top}):
        found[lang] = np.array([r["gram"] for r in sorted((r for r in top if r["lang"] == lang), key=lambda r: r["place"])])
    return found


def _nearest(known: Mapping[str, np.ndarray]):
    names = list(known)
    orders = [np.argsort(grams) for grams in known.values()]
    tables = [(grams[order], order) for grams, order in zip(known.values(), orders, strict=True)]

    def judge(text: str) -> tuple[str, float]:
        if not text or not names:
            return UNKNOWN, 0.0
        grams = ranked(text)
        places = np.arange(len(grams))
        distances = []
        for codes, ranks in tables:
            at = np.minimum(np.searchsorted(codes, grams), len(codes) - 1)
            apart = np.where(codes[at] == grams, np.abs(ranks[at] - places), PROFILE_SIZE)
            distances.append(apart.sum())
        best = int(np.argmin(distances))
        return names[best], 1.0 - float(distances[best]) / (PROFILE_SIZE * len(grams))

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=["lang_pred", "score"])

    return nearest


def languages(docs: DataFrame, known: Mapping[str, np.ndarray]) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with ``lang_pred`` and ``score`` (1 if no n-gram is out of place).

    A NULL text, or one without any letter, is ``und`` with score 0; so is every text if no
    language is known. Equal distances go to the language that comes first by name.
    """
    judged = packed(docs).select("doc", letters(F.col("text")).alias("letters"))
    return judged.select("doc", _nearest(known)("letters").alias("found")).select("doc", "found.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from the four fifths of them that are not held out."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = profiles(docs.where(~held_out))
    found = languages(docs.select("doc_id", "text"), known).select("doc.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
