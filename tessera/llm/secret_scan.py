"""Secrets in texts: known forms by pattern, and random-looking tokens by character statistics.

Two Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A token counts as a secret if the first model explains it much better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import smallest_by_hash
from tessera.llm.spans import joined, tagged, with_spans
from tessera.llm.text import packed, words
from tessera.session import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms. A shorter run of the same characters holds no match, so the lengths are in the patterns.
BASE_PATTERNS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"[0-9a-f]{24,}+"}
NEEDS = {"assign": "[:=]", "access": "AKIA"}
#: Runs long enough for their characters to tell whether they are random.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Words, and numbers with their separators, as they stand in any text.
ORDINARY = r"^(?:[A-Za-z_]{6,}|\(?\+?[0-9][0-9/+_=-]+[0-9])[).,;:]?$"
#: ASCII characters that tokens are made of.
ALPHABET = 128


def _transitions(strings: pd.Series) -> np.ndarray:
    """Counts of each pair of neighbouring characters, as a flat table."""
    counts = np.zeros(ALPHABET * ALPHABET)
    for s in strings:
        codes = np.frombuffer(s.encode("ascii", "ignore"), np.uint8).astype(np.int64)
        np.add.at(counts, codes[:-1] * ALPHABET + codes[1:], 1)
    return counts


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, group in batch.groupby("random"):
            counts = _transitions(group["token"])
            pairs = np.flatnonzero(counts)
            yield pd.DataFrame({"random": label, "pair": pairs, "n": counts[pairs]})


def log_ratios(samples: DataFrame, prior: float = 50.0) -> np.ndarray:
    """Log-likelihood ratio of each character pair from rows of ``token`` and boolean ``random``.

    ``prior`` observations of each character's successors are spread evenly over the characters
    that tokens use, so an unseen pair speaks neither for nor against. With no samples at all
    every ratio is 0.
    """
    counted = samples.where("token is not null and random is not null").mapInPandas(
        _counted, "random boolean, pair int, n double"
    )
    # At most one row for each label and pair of characters comes to the driver.
    totals = counted.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()
    tables = {label: np.zeros(ALPHABET * ALPHABET) for label in (True, False)}
    for r in totals:
        tables[r["random"]][r["pair"]] = r["n"]
    log_p = {}
    for label, table in tables.items():
        table = table.reshape(ALPHABET, ALPHABET) + prior / 66
        log_p[label] = np.log(table / table.sum(axis=1, keepdims=True))
    return (log_p[True] - log_p[False]).ravel()


def _ratio(ratios: np.ndarray):
    @F.pandas_udf("array<double>")
    def score(tokens: pd.Series) -> pd.Series:
        def one(token: str) -> float:
            codes = np.frombuffer(token.encode("ascii"), np.uint8).astype(np.int64)
            return float(ratios[codes[:-1] * ALPHABET + codes[1:]].sum())

        return tokens.map(lambda each: [one(t) for t in each])

    # As a non-deterministic function it stays where it is: Spark can't move a later filter before it.
    return score.asNondeterministic()


def _base(rows: DataFrame) -> DataFrame:
    value = lambda s: F.regexp_extract(s["hit"], ASSIGNED, 1)
    return rows.withColumn("assign", F.filter("assign", lambda s: F.char_length(value(s)) >= 6))


def labelled_tokens(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Labelled samples from ``sample_docs`` documents at most: values of known forms, and ordinary words and numbers."""
    sample = smallest_by_hash(docs.select("doc_id", "text"), "doc_id", sample_docs)
    found = _base(with_spans(sample.select("text", F.col("text").alias("whole")), BASE_PATTERNS, needs=NEEDS))
    secret = F.concat(
        F.transform("assign", lambda s: F.regexp_extract(s["hit"], ASSIGNED, 1)),
        F.transform(F.concat("access", "hex"), lambda s: s["hit"]),
    )
    ordinary = F.filter(words(F.col("whole")), lambda w: w.rlike(ORDINARY))
    return found.select(F.explode(F.concat(
        F.transform(secret, lambda t: F.struct(t.alias("token"), F.lit(True).alias("random"))),
        F.transform(ordinary, lambda t: F.struct(t.alias("token"), F.lit(False).alias("random"))),
    )).alias("s")).select("s.*")


def secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = 12.0) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with its spans of each known form and ``random`` ones.

    A token outside the known forms is added if its log-likelihood ratio is ``least_ratio`` or
    more. Without ``samples`` (rows of ``token`` and ``random``) the models learn from
    :func:`labelled_tokens`. A NULL or empty text has no spans; repeated rows are scanned each
    by itself.
    """
    ratios = log_ratios(labelled_tokens(docs) if samples is None else samples)
    rows = _base(with_spans(packed(docs), {**BASE_PATTERNS, "token": TOKEN}, needs=NEEDS))
    rows = rows.withColumn("base", F.concat(*[tagged(k, i, F.col(k)) for i, k in enumerate(BASE_PATTERNS)]))
    rows = rows.withColumn("token", F.filter("token", lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])
    )))
    scored = F.arrays_zip(F.col("token").alias("span"), _ratio(ratios)(F.transform("token", lambda s: s["hit"])).alias("ratio"))
    likely = F.filter(scored, lambda t: t["ratio"] >= least_ratio)
    return rows.withColumn("random", F.transform(likely, lambda t: t["span"]))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = secrets(docs)
    more: Column = tagged("random", len(BASE_PATTERNS), F.col("random"))
    return found.select(
        "doc.doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE_PATTERNS],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", more)).alias("spans"),
    )
