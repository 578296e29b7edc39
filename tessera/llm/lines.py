"""Removal of lines that many documents share.

The index of line hashes is a set of sorted runs on levels. Each batch of documents becomes one
sorted run: its lines are merged with the runs already there, and those that no run holds are
new and belong to that batch. When a level is full its runs are merged into one on the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import ascii_lower, packed, strip_blanks, with_text
from tessera.session import read_table, run_dir

#: Two 64-bit hashes name a line, so that no two of a corpus are taken for one.
KEY = ["h1", "h2"]


def line_keys(text: Column) -> Column:
    """The key of each line: blanks stripped at both ends, A-Z lower-cased."""
    return F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1), strip_blanks)


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class LineRuns:
    """Sorted runs of line hashes, each with the number of documents and the document that keeps the line.

    Runs are tables bucketed and sorted by hash, so a new batch merges with them without
    shuffling them again. They lie in a new folder below the session's shared one.
    """

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = run_dir(spark, "line-runs")
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"{self.folder.rsplit('/', 1)[1].replace('-', '_')}_{self.written}"
        self.written += 1
        (run.repartition(self.buckets, *KEY).write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{self.written}").saveAsTable(name))
        return self.spark.table(name)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        # A line has one keeper in all runs together: only its first batch owned it.
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(
            F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")
        )

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (``h1``, ``h2``, ``doc_id``); batches come in falling order of ``doc_id``."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        for run in (r for level in self.levels for r in level):
            known = run.where("keeper is not null").select(*KEY, F.lit(True).alias("known"))
            batch = batch.join(known, KEY, "left").select(
                *KEY, "docs", F.when(F.col("known").isNull(), F.col("keeper")).alias("keeper")
            )
        self.levels[0].append(self._write(batch))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(self.levels[level])))
            self.levels[level] = []
            level += 1

    def shared(self, least: int) -> DataFrame:
        """Lines found in ``least`` documents or more, with the document that keeps them."""
        return self._merged([r for level in self.levels for r in level]).where(F.col("docs") >= least)


def _batches(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that cut documents into ranges of ``doc_id``, largest first; NULL comes last."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    id_, edges = F.col("doc_id"), [None, *cuts, None]
    ranges = []
    for above, low in zip(edges, edges[1:]):
        inside = F.lit(True) if above is None else id_ < above
        ranges.append(inside & (id_ >= low) if low is not None else (inside | id_.isNull()))
    return ranges


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` as struct ``doc`` beside ``text`` without shared lines, ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` code points that at least ``min_docs`` documents hold stays
    only in the one with the largest ``doc_id``. Rows with the same ``doc_id`` are one document;
    those without one are a single document, smaller than all others. A NULL or empty text is
    one empty line.
    """
    spark = docs.sparkSession
    version = F.xxhash64(F.col("text")).alias("version")
    placed = docs.select("doc_id", version, F.posexplode(line_keys(F.col("text"))).alias("line", "key"))
    placed = placed.where(F.char_length("key") >= min_chars).select("doc_id", "version", "line", *_hashed(F.col("key")))
    # Hashes are a small part of the text; written once, they spare reading it for every batch.
    folder = run_dir(spark, "line-hashes")
    placed.write.parquet(folder)
    placed = spark.read.parquet(folder)

    runs = LineRuns(spark)
    for inside in _batches(placed, batches):
        runs.add(placed.where(inside).select(*KEY, "doc_id").distinct())
    shared = runs.shared(min_docs).select(*KEY, "keeper")
    surplus = placed.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = surplus.groupBy(F.col("doc_id").alias("id"), "version").agg(F.collect_set("line").alias("dropped"))

    rows = packed(docs).select("*", version)
    same = rows["doc.doc_id"].eqNullSafe(dropped["id"]) & (rows["version"] == dropped["version"])
    rows = rows.join(dropped, same, "left").select(
        "doc",
        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return rows.select(
        "doc",
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's lines, those dropped as shared, and a digest of the text that stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return without_shared_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` with shared lines removed from their texts."""
    return with_text(without_shared_lines(docs), F.col("text"))
