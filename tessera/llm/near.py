"""Near-duplicate documents: all pairs of high shingle similarity, as connected groups.

A text's signature has one b-bit MinHash value for each of 60 hash functions. It is cut into 12
chunks of 5 values. By the pigeonhole principle two signatures that differ in fewer than 24
places have a chunk with at most one error, so a key for each chunk and each place of that error
finds every such pair. Pairs so found are confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import mix, shingle_hashes
from tessera.session import read_table, run_dir

CHUNKS, CHUNK = 12, 5
#: Bits of a MinHash value; the four values of a key fill 64.
BITS = 16
#: 64-bit words of the map on which each shingle of a set marks one place.
MAP = 32

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The b-bit MinHash values of a set of shingle hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, at:at + 2048]).min(axis=1), out=least)
    return mix(least) >> np.uint64(64 - BITS)


def signature_keys(values: np.ndarray) -> np.ndarray:
    """One key for each chunk and each of its places that may differ."""
    chunks = values.reshape(CHUNKS, CHUNK)
    keys = np.zeros((CHUNKS, CHUNK), np.uint64)
    for place in range(CHUNK):
        for value in np.delete(chunks, place, axis=1).T:
            keys[:, place] = (keys[:, place] << np.uint64(BITS)) | value
    return mix(keys.ravel() ^ mix(np.arange(1, keys.size + 1, dtype=np.uint64))).view(np.int64)


def _profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingle_hashes(text)
            if len(found):
                # Two sums over the set tell sets apart, whatever the order or number of the words.
                sums = [int(x.sum().view(np.int64)) for x in (mix(found), mix(found ^ np.uint64(0x5DEECE66D)))]
                rows.append((doc, len(found), *sums, signature_keys(signature(found))))
            else:
                rows.append((doc, 0, 0, 0, []))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set1", "set2", "keys"])


def _marks(shingles: np.ndarray) -> np.ndarray:
    places = np.zeros(MAP * 64, bool)
    places[shingles % np.uint64(MAP * 64)] = True
    return np.packbits(places).view(np.int64)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingle_hashes(t) for t in batch["text"]]
        yield pd.DataFrame({
            "id": batch["doc_id"], "shingles": [f.view(np.int64) for f in found], "marks": [_marks(f) for f in found],
        })


class _Store:
    """Tables written to a new shared folder, so that later steps start from them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.written = spark, run_dir(spark, "near-duplicates"), 0

    def __call__(self, rows: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def components(links: DataFrame, store: _Store) -> DataFrame:
    """``id`` and ``label``, the smallest id reachable over ``links`` (``a``, ``b``), of every linked id.

    Each round hangs the neighbours of every id on the smallest of them, first the larger ones,
    then the smaller ones, until each id hangs on the smallest of its group. The number of
    rounds grows with the logarithm of a group's size.
    """
    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        near = both.join(least, "a")
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
            near.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
        )
        return moved.where("a != b").distinct()

    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()
            )
        before = state
        edges = store(hung(hung(edges, True), False))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(first, "a").join(second, "b").where(
        100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    ).select("a", "b")


def _common(ids: DataFrame, sets: DataFrame) -> DataFrame:
    """``ids`` with ``common``: how many of their shingles any other of them has."""
    each = sets.join(ids, "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    once = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    alone = once.groupBy("id").agg(F.count("*").alias("alone"))
    return ids.join(alone, "id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("alone", F.lit(0)))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of its group.

    Documents are linked if the common part of their shingle sets is at least ``percent``
    hundredths of the union; groups are what links connect. Texts with equal sets count as one.
    Those without words link to nothing. Rows without an id are left out; of rows with equal ids
    each is compared.

    A large group is not compared pair by pair. Documents that share a key are compared with the
    most central of them first; only those that this leaves in different groups are compared
    with each other, and of them only those whose shingles occur elsewhere often enough and
    whose maps of shingles don't already differ in too many places.
    """
    store = _Store(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    profiles = store(docs.mapInPandas(
        _profiled, "doc_id long, n_shingles long, set1 long, set2 long, keys array<long>"
    ))
    same = ["n_shingles", "set1", "set2"]
    classes = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    member = profiles.drop("keys").join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")
    )
    keyed = profiles.join(classes.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    keyed = keyed.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    met = store(keyed.join(met, "key"))

    ids = met.select("id").distinct()
    sets = store(docs.join(ids, docs["doc_id"] == ids["id"], "left_semi").mapInPandas(_sets, "id long, shingles array<long>, marks array<long>"))
    sets = sets.dropDuplicates(["id"])
    central = met.groupBy("id").agg(F.sum("met").alias("central"))
    hubs = met.join(central, "id").groupBy("key").agg(
        F.max_by("id", F.struct("central", -F.col("id"))).alias("hub")
    )
    starred = met.join(hubs, "key").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = store(_confirmed(starred, sets, percent))
    grouped = components(links, store)

    labelled = store(met.join(grouped, "id", "left").select("key", "id", "n_shingles", F.coalesce("label", "id").alias("label")))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    rest = labelled.join(mixed.select("key"), "key")
    common = _common(rest.select("id", "n_shingles").distinct(), sets)
    likely = common.where(100 * F.col("common") >= percent * F.col("n_shingles")).select("id", "common")
    rest = rest.join(likely.join(sets.select("id", "marks"), "id"), "id")
    columns = ("id", "n_shingles", "label", "common", "marks")
    sides = [rest.select("key", *[F.col(c).alias(f"{c}_{s}") for c in columns]) for s in "ab"]
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    # What two documents share is at most what each shares with any other.
    most = F.least("common_a", "common_b")
    # Each place marked for one of them only stands for a shingle, or more, that the other lacks.
    differ = F.aggregate(
        F.zip_with("marks_a", "marks_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x
    )
    apart = sides[0].join(sides[1], "key").where(
        (F.col("label_a") < F.col("label_b"))
        & (100 * most >= percent * (total - most))
        & ((100 + percent) * differ <= (100 - percent) * total)
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    more = store(_confirmed(apart, sets, percent))
    grouped = components(links.unionByName(more), store)
    return member.join(grouped, member["first"] == grouped["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "first").alias("component_id")
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
