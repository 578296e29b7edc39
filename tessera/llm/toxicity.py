"""Toxicity of texts, from the parts of their words.

A text is the average of the embeddings of its subwords, and a linear softmax tells from this
average whether it is toxic. Embeddings and softmax are trained together. As a word is known by
its parts, one that never occurred before, a misspelt or inflected insult for instance, counts
like those that share parts with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytewords import word_pieces
from tessera.llm.sampling import smallest_by_hash
from tessera.session import read_table

#: Bytes in a subword. A word has one blank before and after it, which count too.
WIDTHS = range(3, 7)
#: Subwords share 2**BITS embeddings of ``SIZE`` numbers.
BITS, SIZE = 18, 2
#: Passes over the sample, texts in a step and length of the first step.
PASSES, BATCH, RATE = 8, 64, 4.0

_BASE, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """The embedding number of every subword of the whole text, in arrays of limited size."""
    for piece in word_pieces(text):
        data = np.frombuffer(b" " + b" ".join(piece.split()) + b" ", np.uint8)
        inner, codes = data != 32, data.astype(np.uint32)
        sums, whole = codes, np.ones(len(data), bool)
        for width in range(2, WIDTHS.stop):
            sums = sums[:-1] * _BASE + codes[width - 1:]
            # Blanks may stand at the ends of a subword only.
            whole = whole[:-1] & inner[width - 2:-1] if width > 2 else whole[:-1]
            if width in WIDTHS:
                mixed = sums[whole]
                yield (((mixed ^ (mixed >> np.uint32(15))) * _SPREAD) >> np.uint32(32 - BITS)).astype(np.int32)


def _shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    found = [x for x in subwords(text) if len(x)]
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    numbers, counts = np.unique(np.concatenate(found), return_counts=True)
    return numbers, (counts / counts.sum()).astype(np.float32)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """What each subword adds to the log odds of label 1, and what they are without any.

    ``texts`` have the numbers of their subwords and the share of each. Before training, common
    subwords are scaled down, and those found in few texts get no embedding: they could only
    be learnt by heart.
    """
    rng = np.random.default_rng(seed)
    mean, spread = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for numbers, shares in texts:
        mean[numbers] += shares / len(texts)
        spread[numbers] += 1
    scale = np.where(spread >= max(3, len(texts) // 200), 1 / np.sqrt(np.maximum(mean, 1e-12)), 0).astype(np.float32)
    scale /= np.sqrt(np.mean([np.square(shares * scale[numbers]).sum() for numbers, shares in texts])) or 1
    embeddings = rng.normal(0, 0.1, (1 << BITS, SIZE)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (SIZE, 2)), np.log(np.bincount(labels, minlength=2) / len(labels))
    filled = np.array([k for k, (numbers, _) in enumerate(texts) if len(numbers)])
    for done in range(PASSES):
        rate = RATE * (1 - done / PASSES)
        order = rng.permutation(filled)
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            numbers = np.concatenate([texts[k][0] for k in batch])
            shares = np.concatenate([texts[k][1] for k in batch]) * scale[numbers]
            sizes = np.array([len(texts[k][0]) for k in batch])
            average = np.add.reduceat(embeddings[numbers] * shares[:, None], np.cumsum(sizes) - sizes)
            odds = np.exp(average @ output + bias - (average @ output + bias).max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            steps = np.repeat(error @ output.T, sizes, axis=0) * shares[:, None]
            for k in range(SIZE):
                embeddings[:, k] -= rate * np.bincount(numbers, steps[:, k], 1 << BITS).astype(np.float32)
            output -= rate * average.T @ error
            bias -= rate * error.sum(axis=0)
    return ((embeddings @ (output[:, 1] - output[:, 0])) * scale).astype(np.float32), float(bias[1] - bias[0])


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_shares(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                            "numbers": [n for n, _ in found], "shares": [s for _, s in found]})


def _fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = [*batches]
    rows = pd.concat(held).sort_values("doc_id") if held else pd.DataFrame()
    if len(rows) and rows["label"].nunique() > 1:
        effects, start = fit([*zip(rows["numbers"], rows["shares"], strict=True)], rows["label"].to_numpy(np.int64))
        yield pd.DataFrame({"effects": [effects.tobytes()], "start": [start], "n": [int(rows["label"].sum())], "of": [len(rows)]})


def trained(docs: DataFrame, labels: DataFrame, most: int = 6000) -> tuple[np.ndarray, float]:
    """:func:`fit` on ``most`` labelled documents at most with each label, chosen by hash of their ids.

    ``labels`` have ``doc_id`` and ``toxic``; of repeated ones the highest counts. The odds are
    those of all labels, however few of either were chosen. Unless both labels occur, no subword
    matters and the odds are those of the labels alone; without any labels nothing is toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label"))
    row = known.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    odds = float(np.log((row["toxic"] + 0.01) / (row["n"] - row["toxic"] + 1)))
    # The sample is small whatever the corpus, so it can be sent to where the texts are.
    chosen = F.broadcast(smallest_by_hash(known, "doc_id", most, by="label"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    examples = texts.mapInPandas(_examples, "doc_id long, label int, numbers array<int>, shares array<float>")
    found = examples.repartition(1).mapInPandas(_fitted, "effects binary, start double, n long, of long").first()
    if found is None:
        return np.zeros(1 << BITS, np.float32), odds
    return np.frombuffer(found["effects"], np.float32), found["start"] + odds - float(np.log(found["n"] / (found["of"] - found["n"])))


def scored(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic, of every row.

    A text without words, NULL included, gets the share of toxic ones among all labels.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        effects, start = model
        for batch in batches:
            scores = []
            for text in batch["text"]:
                total, count = 0.0, 0
                for numbers in subwords(text):
                    total += float(effects[numbers].sum(dtype=np.float64))
                    count += len(numbers)
                scores.append(1 / (1 + np.exp(-np.clip(start + total / max(count, 1), -500, 500))))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(rows, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out to measure the model."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = scored(docs, trained(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
