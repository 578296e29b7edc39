"""Drawing documents whose words are distributed like those of a target collection.

Every word falls into one of ``BUCKETS``. A bucket gains by how much more frequent it is in the
target than in the corpus, and a document weighs the gains of all its words. Adding Gumbel noise
to the weights turns the highest sums into a random draw without replacement in which heavier
documents are more likely.

The sums are bit-sliced: a document's bucket counts are held as planes of ``BUCKETS`` bits, and
so are the gains. Two planes share as many bits as their AND has ones, so whole numbers of any
size are multiplied and added exactly by counting bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import word_pieces
from tessera.operators.indexing import stored_in_order
from tessera.session import read_table, run_dir

BUCKETS = 10_000


def bucket_counts(text: str | None) -> np.ndarray:
    """How many words of the whole text fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for piece in word_pieces(text):
        words = piece.split()
        counts += np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, minlength=BUCKETS)
    return counts


def planes(numbers: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bits of all numbers, one row of packed bits for each power of two."""
    bits = (numbers >> np.arange(count)[:, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def weigher(gains: np.ndarray) -> Callable[[np.ndarray], int]:
    """A function from bucket counts to the sum of ``gains``, each taken as often as counted."""
    width = int(np.abs(gains).max(initial=0)).bit_length() + 1
    gain_planes = planes(gains, width)
    # In two's complement the highest plane holds the sign.
    places = [1 << k for k in range(width - 1)] + [-(1 << (width - 1))]

    def weight(counts: np.ndarray) -> int:
        count_planes = planes(counts, int(counts.max()).bit_length())
        shared = np.bitwise_count(count_planes[:, None] & gain_planes).sum(axis=2, dtype=np.int64)
        return sum(place * (int(n) << k) for k, row in enumerate(shared) for place, n in zip(places, row, strict=True) if n)

    return weight


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += bucket_counts(text)
    found = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": found, "n": total[found]})


def corpus_counts(docs: DataFrame) -> np.ndarray:
    """Words of all texts in each bucket."""
    sums = docs.select("text").mapInPandas(_totals, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # a row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of smoothed frequencies in the target and the corpus, in whole thousandths."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ])


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight`` of every row."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = weigher(gains)
        for batch in batches:
            # One text's counts at a time: those of a whole batch are far larger than its texts.
            found = [(int(counts.sum()), weight(counts)) for counts in map(bucket_counts, batch["text"])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_features": [n for n, _ in found], "weight": [w for _, w in found],
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        rows, "doc_id long, n_features long, weight long"
    )


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded
    down: those with the highest scores, ties going to the smaller ``doc_id``. ``rank`` counts
    them from 1 and is NULL for all others. The noise depends on ``seed`` and ``doc_id`` only, so
    a draw can be repeated. A NULL or empty text has no words and weighs 0. Repeated rows are
    rows of their own, and a missing ``doc_id`` gets the noise of an empty one. Other columns
    play no part.
    """
    gains = bucket_gains(corpus_counts(docs), corpus_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    folder = run_dir(docs.sparkSession, "weights")
    weighed(docs, gains).withColumn("score", score).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    enough = F.col("n_features") >= least_words
    drawn = rows.where(enough).count() * percent // 100
    ordered = stored_in_order(rows, [enough.desc(), F.col("score").desc(), "doc_id"])
    return ordered.select(*rows.columns, F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of the benchmark."""
    return resampled(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
