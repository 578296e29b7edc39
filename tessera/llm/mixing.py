"""Mixing documents so that their domains reach target shares of the tokens.

A document belongs to every domain to some degree: a classifier trained on labelled documents
gives the degrees. Each document then gets a rate, the expected number of times it is used, so
that the expected tokens of the domains come as near to their targets as possible.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import smallest_by_hash
from tessera.session import read_table, run_dir

#: Shares of the tokens that each domain should have.
TARGETS = {"clean": 0.95, "junk": 0.04, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from quality and toxicity labels; rows without a label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "junk")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")


def memberships(docs: DataFrame, domains: DataFrame, names: list[str], most_labelled: int = 5000, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens`` and ``degrees``: how far each document belongs to each of ``names``.

    A multinomial logistic regression on the words of the whole text learns from
    ``most_labelled`` documents at most, chosen by hash of their id. Where the labelled
    documents have a single domain, all belong to it.
    """
    tf = HashingTF(numFeatures=1 << 14, binary=True, inputCol="words", outputCol="features")
    tokens = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D.,;:!?]+", -1), lambda w: w != "")
    known = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    # At most ``most_labelled`` ids are sent to where the texts are.
    labelled = F.broadcast(smallest_by_hash(domains.dropDuplicates(["doc_id"]), "doc_id", most_labelled))
    labelled = docs.select("doc_id", "text").join(labelled, "doc_id").where(known >= 0)
    train = tf.transform(labelled.select(tokens.alias("words"), known.cast("double").alias("label")))
    # Every partition makes a full gradient in each step of the fit, so a few are enough.
    train = train.select("features", "label").repartition(4).persist()
    present = sorted(int(r["label"]) for r in train.select("label").distinct().collect())
    rows = docs.select(key, tokens.alias("words")).withColumn("n_tokens", F.size("words").cast("long"))
    if len(present) > 1:
        model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=30).fit(train)
        rows = model.transform(tf.transform(rows)).withColumn("p", vector_to_array("probability"))
        degrees = F.array(*[F.get("p", F.lit(k)) if k in present else F.lit(0.0) for k in range(len(names))])
    else:
        degrees = F.array(*[F.lit(float(present[:1] == [k])) for k in range(len(names))])
    train.unpersist()
    return rows.select(key, "n_tokens", degrees.alias("degrees"))


def fit_rates(members: DataFrame, targets: Mapping[str, float], steps: int = 20, close: float = 1e-3) -> Column:
    """The rate of each row of ``members`` as an expression over ``degrees``.

    Projected gradient steps on the squared distance between expected and wanted tokens, from a
    rate of 1 for all. A step adds to each rate in proportion to the document's degrees, scaled
    by what documents above 0 can still move, then cuts it at 0. Only sums for the domains and
    their pairs come to the driver. Domains to which no document belongs are left out of the
    targets.
    """
    k = len(targets)
    tokens, degree = F.col("n_tokens"), [F.get("degrees", F.lit(i)) for i in range(k)]
    rate, want = F.lit(1.0), None
    for _ in range(steps):
        rows = members.select("n_tokens", "degrees", rate.alias("rate"))
        free = tokens * (F.col("rate") > 0).cast("int")
        sums = rows.agg(
            *[F.sum(tokens * d * F.col("rate")) for d in degree],
            *[F.sum(free * a * b) for a in degree for b in degree],
        ).first()
        sums = np.array([x or 0.0 for x in sums])
        have, gram = sums[:k], sums[k:].reshape(k, k)
        if want is None:
            want = np.array(list(targets.values())) * (have > 0)
            want = want / (want.sum() or 1.0) * have.sum()
        if np.abs(want - have).sum() <= close * want.sum():
            break
        change = np.linalg.pinv(gram, rcond=1e-9) @ (want - have)
        rate = F.greatest(F.lit(0.0), rate + sum((F.lit(float(c)) * d for c, d in zip(change, degree, strict=True)), F.lit(0.0)))
    return rate


def whole_copies(*names: str) -> Column:
    """``rate`` rounded up or down by a hash of the columns ``names``: right on average and the same in every run."""
    chance = F.pmod(F.xxhash64(*names), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(F.col("rate") + chance).cast("long")


def mixed(docs: DataFrame, domains: DataFrame, targets: Mapping[str, float] = TARGETS, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``degrees`` (in the order of ``targets``), ``rate`` and ``copies`` of every document.

    ``key`` names the column that tells documents apart; ``domains`` always go by ``doc_id``.
    ``copies`` are :func:`whole_copies` by ``key``. A NULL or empty text has no tokens and still
    gets a rate.
    """
    folder = run_dir(docs.sparkSession, "domain-degrees")
    memberships(docs, domains, list(targets), key=key).write.parquet(folder)
    members = docs.sparkSession.read.parquet(folder)
    return members.withColumn("rate", fit_rates(members, targets)).withColumn("copies", whole_copies(key))


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The rate at which each document enters the mixture of clean, junk and toxic text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return mixed(docs, label_domains(read_table(spark, base, "labels")))
