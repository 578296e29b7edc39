"""Documents that contain items of a benchmark, found by MinHash containment search.

Items are short and documents long, so whole-text similarity says nothing. Instead each item
keeps its smallest shingle hashes, as many as its size class needs for any text that contains
the wanted share of it to hold at least one. Documents that do are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import shingle_hashes
from tessera.session import read_table, run_dir

#: Positions in the filter that documents are read through: 2 MB, however many items there are. A power of two.
FILTER_BITS = 1 << 24
#: Matches that a task collects before it hands them on. A table for each document would take longer than its search.
MATCHES = 1 << 16


def sketch_size(n: int, containment: float) -> int:
    """Hashes that an item of ``n`` shingles keeps.

    A text that lacks fewer than this many of them can't lack all. The number is that of the
    largest item of the size class, which ends at a power of two.
    """
    largest = 1 << (n - 1).bit_length()
    return min(n, int((1 - containment) * largest + 1e-9) + 1)


def _item_shingles(containment: float):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, number, text in zip(batch["item_id"], batch["item"], batch["text"], strict=True):
                found = shingle_hashes(text)
                if len(found):
                    yield pd.DataFrame({
                        "item_id": item, "item": number, "size": len(found), "shingle": found.view(np.int64),
                        "sketched": np.arange(len(found)) < sketch_size(len(found), containment),
                    })

    return cut


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """One bit for each position that a shingle falls on, packed in bytes."""
    at = F.pmod("shingle", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count positions from 1
    parts = shingles.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    ).collect()
    size = 4096
    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts:
        packed[(r["part"] - 1) * size:r["part"] * size] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return packed


def _matches(docs: list[int], hits: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": np.repeat(docs, [len(h) for h in hits]), "shingle": np.concatenate(hits)})


def _shingles_in(bits: np.ndarray):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, hits, rows = [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_hashes(text).view(np.int64)
                at = found & (FILTER_BITS - 1)
                hit = found[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0]
                if len(hit):
                    docs.append(doc)
                    hits.append(hit)
                    rows += len(hit)
                if rows >= MATCHES:
                    yield _matches(docs, hits)
                    docs, hits, rows = [], [], 0
            if rows:
                yield _matches(docs, hits)

    return search


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.75) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item that a document contains.

    An item is contained if the document has at least that share of its distinct five-word
    shingles. An item with fewer words matches documents that consist of the same words only.
    Items and documents without words, and documents without an id, match nothing. Repeated
    rows count once; items with one id but different texts are searched one by one, and the
    largest share found counts.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "contamination")
    texts = items.where("item_id is not null").select("item_id", F.xxhash64("item_id", "text").alias("item"), "text").distinct()
    texts.mapInPandas(
        _item_shingles(containment), "item_id long, item long, size long, shingle long, sketched boolean"
    ).write.parquet(f"{folder}/items")
    wanted = spark.read.parquet(f"{folder}/items")
    # What passes the filter is the documents' share in the items and few others.
    docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        _shingles_in(_filter_of(wanted)), "doc_id long, shingle long"
    ).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    candidates = matches.join(wanted.where("sketched"), "shingle").select("doc_id", "item").distinct()
    shared = candidates.join(wanted, "item").join(matches.distinct(), ["doc_id", "shingle"])
    counted = shared.groupBy("doc_id", "item_id", "item").agg((F.count("*") / F.max("size")).alias("containment"))
    return counted.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    docs = read_table(spark, base, "documents")
    return contained_items(docs, read_table(spark, base, "benchmark"))
