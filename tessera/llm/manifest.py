"""A manifest of a dataset from which anyone can check single documents.

Every document is hashed to a leaf. The leaves of a language, in order of ``doc_id``, are the
bottom of a tree in which ``FANOUT`` neighbours make a node; the tops of these trees are in turn
the leaves of one last tree. Its root stands for the whole dataset. A document's proof holds the
neighbours on its way to the root: with them its hash leads to that root, and no other does.

Proofs are made for blocks of neighbouring leaves. What the proofs of a block have in common is
looked up once: the nodes beside the block's way to the top. All others follow from its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tessera.llm.text import ascii_lower
from tessera.operators.indexing import stored_in_order
from tessera.session import read_table, run_dir

#: Nodes that make one of the next level.
FANOUT = 8
#: Neighbouring leaves whose proofs are made together: a whole subtree.
BLOCK = FANOUT**4

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row. Each value stands behind its length in bytes, so that no two rows look alike; NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _up(n: int) -> int:
    return -(-n // FANOUT)


def missing_nodes(start: int, stop: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and index of the nodes that prove leaves ``start`` to ``stop`` of ``size`` and don't follow from these leaves."""
    level = 0
    while size > 1:
        low, high = start // FANOUT * FANOUT, min(_up(stop) * FANOUT, size)
        yield from ((level, i) for i in (*range(low, start), *range(stop, high)))
        start, stop, size, level = low // FANOUT, _up(high), _up(size), level + 1


def block_proofs(leaves: Sequence[str], start: int, size: int, others: dict[tuple[int, int], str]) -> list[tuple[list[str], list[str]]]:
    """For each leaf of a block, the neighbours to its left and to its right on every level, joined.

    ``others`` has the hashes of :func:`missing_nodes`.
    """
    levels, nodes, first, count = [], list(leaves), start, size
    while count > 1:
        low, high = first // FANOUT * FANOUT, min(_up(first + len(nodes)) * FANOUT, count)
        row = [*(others[len(levels), i] for i in range(low, first)), *nodes,
               *(others[len(levels), i] for i in range(first + len(nodes), high))]
        runs = [row[k:k + FANOUT] for k in range(0, len(row), FANOUT)]
        levels.append((low, [("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))]))
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        first, count = low // FANOUT, _up(count)
    proofs = []
    for leaf in range(start, start + len(leaves)):
        steps = [sides[leaf // FANOUT**k - low] for k, (low, sides) in enumerate(levels)]
        proofs.append(([left for left, _ in steps], [right for _, right in steps]))
    return proofs


def _tree_nodes(leaves: DataFrame) -> DataFrame:
    """``tree``, ``level``, ``index``, ``hash`` and ``size`` (of the level) of all nodes from the leaves to the tops.

    ``leaves`` have ``tree``, ``index``, ``hash`` and ``size``. Every level is written before the
    next one, which has an eighth of its nodes.
    """
    spark, folder = leaves.sparkSession, run_dir(leaves.sparkSession, "manifest-nodes")
    nodes, level = leaves.select("tree", "index", "hash", F.col("size").cast("long").alias("size")), 0
    schema = nodes.schema
    most = nodes.agg(F.max("size")).first()[0] or 1
    nodes.write.parquet(f"{folder}/level=0")
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "hash")))
        nodes = spark.read.schema(schema).parquet(f"{folder}/level={level}").where("size > 1")
        nodes = nodes.groupBy("tree", F.floor(F.col("index") / FANOUT).alias("index"), F.ceil(F.col("size") / FANOUT).alias("size"))
        nodes = nodes.agg(F.sha2(F.array_join(F.transform(run, lambda n: n["hash"]), ""), 256).alias("hash"))
        most, level = _up(most), level + 1
        nodes.select("tree", "index", "hash", "size").write.parquet(f"{folder}/level={level}")
    return spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}, level int").parquet(folder)


def _wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(tree, block, level, index) for tree, block, start, stop, size in batch.itertuples(index=False)
                for level, index in missing_nodes(start, stop, size)]
        yield pd.DataFrame(rows, columns=["tree", "block", "level", "index"])


def with_proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``index``, ``hash``, ``size`` and any others) with their neighbours ``left`` and ``right``."""
    blocks = leaves.withColumn("block", F.floor(F.col("index") / BLOCK))
    ranges = blocks.groupBy("tree", "block").agg(
        F.min("index").alias("start"), (F.max("index") + 1).alias("stop"), F.max("size").alias("size"))
    wanted = ranges.select("tree", "block", "start", "stop", "size").mapInPandas(_wanted, "tree long, block long, level int, index long")
    found = wanted.join(nodes.select("tree", "level", "index", "hash"), ["tree", "level", "index"])

    def proven(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("index")
        known = dict(zip(zip(others["level"], others["index"], strict=True), others["hash"], strict=True))
        proofs = block_proofs(list(rows["hash"]), int(rows["index"].iloc[0]), int(rows["size"].iloc[0]), known)
        return rows.drop(columns="block").assign(left=[x for x, _ in proofs], right=[x for _, x in proofs])

    schema = StructType([*leaves.schema.fields, *(StructField(side, ArrayType(StringType())) for side in ("left", "right"))])
    return blocks.groupBy("tree", "block").cogroup(found.groupBy("tree", "block")).applyInPandas(proven, schema)


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root to which ``leaf`` leads with its neighbours."""
    return F.aggregate(F.arrays_zip(left.alias("left"), right.alias("right")), leaf,
                       lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def proven_leaves(leaves: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf``, ``claimed``, ``subroot``, ``root``, ``left`` and ``right`` of every row.

    ``leaves`` have ``doc_id``, ``lang``, ``leaf`` and ``claimed``, the hash of a copy that is to
    be checked. Rows without a language make a tree of their own, which comes first. Rows with one
    ``doc_id`` are ordered by their leaf; a missing ``doc_id`` comes first. Without any rows there
    is no root and no result.
    """
    spark, folder = leaves.sparkSession, run_dir(leaves.sparkSession, "manifest")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # Hashes are stored before they are sorted, as sorting reads its input twice.
    rows = stored_in_order(stored(leaves.select("doc_id", "lang", "leaf", "claimed"), "leaves"), ["lang", "doc_id", "leaf"])
    langs = rows.groupBy("lang").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    number = F.row_number().over(Window.orderBy("lang")).cast("long") - 1
    trees = stored(langs.select(F.col("lang").alias("of"), "first", "size", number.alias("tree")), "trees")
    rows = rows.join(trees, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("first")).alias("index"), F.col("leaf").alias("hash"), "size", "doc_id", "lang", "claimed")
    rows = stored(rows, "numbered")
    nodes = _tree_nodes(rows)
    # Level and size tell the top of a tree from the leaf or node that is its only child.
    tops = nodes.where("size = 1").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), "hash")
    tops = stored(tops.withColumn("size", F.lit(trees.count())), "tops")
    last = _tree_nodes(tops)
    root = last.where("size = 1").select(F.col("hash").alias("root"), F.col("tree").alias("_all"))
    tops = with_proofs(tops, last).join(root, F.col("tree") == F.col("_all")).select(
        F.col("index").alias("_tree"), F.col("hash").alias("subroot"), "root", F.col("left").alias("_left"), F.col("right").alias("_right"))
    found = with_proofs(rows, nodes).join(stored(tops, "subroots"), F.col("tree") == F.col("_tree"))
    return found.select("doc_id", "lang", F.col("hash").alias("leaf"), "claimed", "subroot", "root",
                        F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"))


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in the manifest, checked against a copy in which a third of the texts are lower-cased."""
    docs = read_table(spark, base, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    copy = [ascii_lower(F.col(f)) if f == "text" else F.col(f) for f in FIELDS]
    leaf = leaf_hash(*map(F.col, FIELDS))
    rows = proven_leaves(docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, leaf_hash(*copy)).otherwise(leaf).alias("claimed")))
    beside = F.transform(F.arrays_zip("left", "right"), lambda side: F.concat(side["left"], side["right"]))
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                       folded(F.col("claimed"), F.col("left"), F.col("right")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
