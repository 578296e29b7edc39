"""Removal of long strings that occur earlier in the corpus, wherever they begin.

Every string of ``WIDTH`` bytes has an anchor: the gram with the smallest hash in it. Equal
strings have it in the same place, so neighbouring strings with one anchor form a run that can
only repeat strings of runs with the same anchor and surroundings. Equal runs are settled as a
whole; only where such runs differ are their single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import DOWN, UP, mix
from tessera.session import read_table, run_dir, stored

#: Bytes of a string that may stand only once, and of the grams whose hashes compete in it.
WIDTH, GRAM = 100, 8
#: Strings in a run at most. All of a run have ``WIDTH - RUN + 1`` bytes in common.
RUN = 47
#: Start positions handled at a time; they fit in the bits that a gram's hash leaves free.
PIECE, PLACE_BITS = 1 << 19, 20

ROWS = "doc_id long, run long, common long, content long, gone boolean"

_BYTES = np.random.default_rng(11).integers(0, 1 << 63, (2, 256), np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes:
    """Hashes of the strings of a piece of text, of any width, from one running sum."""

    def __init__(self, data: np.ndarray, which: int = 0):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[which][data] * UP.first(len(data)), out=self.sums[1:])

    def every(self, width: int) -> np.ndarray:
        return mix((self.sums[width:] - self.sums[:-width]) * DOWN.first(len(self.sums) - width))

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        return mix((self.sums[starts + width] - self.sums[starts]) * DOWN.first(len(self.sums))[starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size, part = 1, values
    while size * 2 <= width:
        part = np.minimum(part[:-size], part[size:])
        size *= 2
    return np.minimum(part[:len(values) - width + 1], part[width - size:width - size + len(values) - width + 1])


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _settled(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark rows as ``gone`` whose ``common`` and ``content`` an earlier row of the frame has.

    They need no comparison any more, so each gets a key of its own instead of meeting all its
    copies in one task.
    """
    rows = rows.sort_values(["doc_id", "run"], ignore_index=True)
    gone = rows.duplicated(["common", "content"]).to_numpy()
    own = mix(rows["doc_id"].to_numpy().view(np.uint64) * _FACTOR + rows["run"].to_numpy().view(np.uint64)).view(np.int64)
    return rows.assign(gone=gone, common=np.where(gone, own, rows["common"]))


def _together(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Columns of many small parts as :func:`_settled` frames of some hundred thousand rows."""
    held: list[dict[str, np.ndarray]] = []
    rows = 0
    for part in parts:
        held.append(part)
        rows += len(part["doc_id"])
        if rows > 300_000:
            yield _settled(pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in part}))
            held, rows = [], 0
    if held:
        yield _settled(pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]}))


def _document_runs(doc: int, data: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    bits = np.uint64(PLACE_BITS)
    for at in range(0, len(data) - WIDTH + 1, PIECE):
        hashes = _Hashes(data[at:at + PIECE + WIDTH - 1])
        grams = hashes.every(GRAM)
        # With its place in the low bits, the first of equal grams is the smallest.
        placed = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_least(placed, WIDTH - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        part = (anchors - np.arange(len(anchors))) // RUN
        edge = (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1])
        starts = np.flatnonzero(np.concatenate([[True], edge]))
        sizes = np.diff(np.append(starts, len(anchors)))
        part = part[starts]
        common = hashes.at(anchors[starts] - part * RUN, WIDTH - RUN + 1)
        # The strings of a run overlap, so the first and the last tell it from others.
        first, last = hashes.at(starts, WIDTH), hashes.at(starts + sizes - 1, WIDTH)
        yield {
            "doc_id": np.full(len(starts), doc), "run": (starts + at) * WIDTH + sizes,
            "common": mix(common + part.astype(np.uint64)).view(np.int64),
            "content": mix(first * _FACTOR + last + sizes.astype(np.uint64)).view(np.int64),
        }


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _together(
        part for batch in batches for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
        for part in _document_runs(doc, _bytes(text))
    )


def _run_strings(doc: int, data: np.ndarray, runs: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    starts, sizes = np.divmod(np.sort(runs), WIDTH)
    for at in range(0, len(data), PIECE):
        inside = slice(*np.searchsorted(starts, [at, at + PIECE]))
        size = sizes[inside]
        if len(size):
            places = np.repeat(starts[inside] - at - np.cumsum(size) + size, size) + np.arange(size.sum())
            piece = data[at:at + PIECE + RUN + WIDTH]
            common, content = (_Hashes(piece, which).at(places, WIDTH).view(np.int64) for which in (0, 1))
            yield {"doc_id": np.full(len(places), doc), "run": (places + at) * WIDTH + 1, "common": common, "content": content}


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _together(
        part for batch in batches for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True)
        for part in _run_strings(doc, _bytes(text), runs)
    )


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            data = _bytes(text)
            starts, sizes = np.divmod(np.array([] if runs is None else runs, np.int64), WIDTH)
            begun, ended = (np.bincount(x, minlength=len(data) + 1) for x in (starts, starts + sizes + WIDTH - 1))
            gone = np.cumsum(begun - ended)[:-1] > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append((doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _judged(rows: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``run`` and ``gone`` of the rows that repeat an earlier one, and of those that may in part.

    The latter are the first ones of their ``content`` where others share only ``common``. Most
    rows have nothing in common with any other and are left out. All are shuffled once.
    """
    alike = Window.partitionBy("common")
    first = F.min(F.struct("doc_id", "run")).over(Window.partitionBy("common", "content"))
    several = F.min("content").over(alike) != F.max("content").over(alike)
    # Dealt out by ``common``, the rows suit both windows.
    rows = rows.repartition("common").select("doc_id", "run", "gone", first.alias("first"), several.alias("several"))
    gone = F.col("gone") | (F.col("doc_id") != F.col("first.doc_id")) | (F.col("run") != F.col("first.run"))
    return stored(rows.select("doc_id", "run", gone.alias("gone"), "several").where("gone or several").drop("several"), path)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte goes if a string of ``WIDTH`` bytes covers it that also begins earlier: in a document
    with a smaller ``doc_id``, or earlier in the same one. Strings are judged on the whole
    input. A NULL text is empty. Each ``doc_id`` must stand for one text; rows without one are
    left out.

    Tables of runs hold start and size as one number, ``start * WIDTH + size``.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    listed = F.collect_list("run").alias("runs")

    runs = _judged(docs.mapInPandas(_runs, ROWS), f"{folder}/runs")
    unsure = runs.where("not gone").groupBy("doc_id").agg(listed)
    strings = _judged(unsure.join(docs, "doc_id").mapInPandas(_strings, ROWS), f"{folder}/strings")
    gone = runs.unionByName(strings).where("gone").groupBy("doc_id").agg(listed)
    return docs.join(gone, "doc_id", "left").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return without_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
