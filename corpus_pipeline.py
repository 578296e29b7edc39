"""Preparation of a text corpus: documents go through the stages in order.

Each stage is written as Parquet below the session's shared folder and read again by the next
one, so a failure costs one stage and no plan grows over several.

A ``doc_id`` may be missing or occur more than once, so the first stage numbers the rows in a last
column of its own. Later stages tell rows apart by that number, and the last one drops it. Columns
that a stage adds get an underscore at the end where the documents have one of that name. A NULL
text counts as an empty one, and without any documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contained_items
from tessera.llm.lines import cleaned
from tessera.llm.mixing import label_domains, mixed, whole_copies
from tessera.llm.near import near_duplicates
from tessera.llm.quality import judged
from tessera.session import read_table, run_dir


def _free(name: str, docs: DataFrame) -> str:
    """``name``, with as many underscores as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with the number of their row, which is the last column, as ``doc_id``."""
    return docs.select(F.col(docs.columns[-1]).alias("doc_id"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects, and number the others."""
    return judged(docs).where("kept").select("doc.*", F.monotonically_increasing_id().alias(_free("row", docs)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share from all but one of them."""
    return cleaned(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id comes last."""
    row = docs.columns[-1]
    groups = near_duplicates(_by_row(docs)).select(F.col("doc_id").alias("_row"), "component_id")
    ids = docs.select(F.col(row).alias("_row"), "doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = ids.join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias(row))
    return docs.join(first, row, "left_semi").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = contained_items(_by_row(docs), read_table(spark, sf_dir, "benchmark"))
    row = docs.columns[-1]
    leaked = found.select(F.col("doc_id").alias(row)).distinct()
    return docs.join(leaked, row, "left_anti").select(*docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that enter the mixture, with their rate and the number of copies to use."""
    row, kept = docs.columns[-1], docs.drop(docs.columns[-1])
    # The operator reads these three columns only, so that no other can clash with its own.
    texts = docs.select(F.col(row).alias("_row"), "doc_id", "text")
    rates = mixed(texts, label_domains(read_table(spark, sf_dir, "labels")), key="_row").select("_row", "rate")
    rows = docs.select(F.col(row).alias("_row"), F.struct(*kept.columns).alias("doc")).join(rates, "_row")
    # Row numbers depend on how the input was split; ids and texts don't.
    used = rows.withColumn("copies", whole_copies("doc.doc_id", "doc.text")).where("copies > 0")
    return used.select("doc.*", F.col("rate").alias(_free("rate", kept)), F.col("copies").alias(_free("copies", kept)))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
