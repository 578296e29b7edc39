"""Model training and scoring with ``pyspark.ml``.

Fits are distributed Spark ML estimators; evaluation uses the exact metrics of
:mod:`tessera.operators.metrics`. Column expressions assign points to given
centres, so scoring with supplied parameters needs no model object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import add_row_index

#: Ratings in a block of ALS, which takes up to about 60 bytes for each while it is built, and the least number of blocks.
BLOCK_RATINGS, LEAST_BLOCKS = 20_000_000, 10


def nearest_centre(x: Column, y: Column, centres: Sequence[tuple[float, float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre by squared Euclidean distance.

    ``array_min`` over ``(d2, index)`` structs breaks ties toward the lower index.
    """
    cands = [
        F.struct((F.pow(x.cast("double") - F.lit(float(cx)), 2) + F.pow(y.cast("double") - F.lit(float(cy)), 2)).alias("d2"),
                 F.lit(i).alias("cluster"))
        for i, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*cands))


def with_vector(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    """Add a dense ML vector column built from an ``array<double>`` column."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def fit_least_squares(train: DataFrame, label: str = "label", features: str = "fv") -> list[float]:
    """Exact least-squares weights without an intercept of their own or regularisation (normal equations).

    Spark ML gives a constant feature no weight. The first constant other than 0 is therefore
    fitted as an intercept and the rest of them get 0, which predicts the same.
    """
    limits = train.agg(Summarizer.metrics("min", "max").summary(F.col(features)).alias("s")).select("s.*").first()
    varying = [i for i, (low, high) in enumerate(zip(limits["min"], limits["max"])) if low != high]
    constant = [i for i, low in enumerate(limits["min"]) if i not in varying and low != 0]
    used = varying or list(range(len(limits["min"])))
    rows = VectorSlicer(inputCol=features, outputCol="_used", indices=used).transform(train)
    model = LinearRegression(featuresCol="_used", labelCol=label, fitIntercept=bool(constant), regParam=0.0,
                             elasticNetParam=0.0, solver="normal", standardization=False).fit(rows)
    weights = [0.0] * len(limits["min"])
    for i, weight in zip(used, model.coefficients):
        weights[i] = float(weight)
    if constant:
        weights[constant[0]] = model.intercept / float(limits["min"][constant[0]])
    return weights


def linear_prediction(weights: Sequence[float], features: str = "features") -> Column:
    """The weighted sum of an ``array<double>`` column."""
    return sum((F.get(features, F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))


def fit_logistic(train: DataFrame, label: str = "label", features: str = "features", reg: float = 0.1,
                 max_iter: int = 20, tol: float = 1e-4) -> tuple[list[float], list[float]]:
    """Weights and loss history of a binomial logistic regression on an ``array<double>`` column.

    The loss is the mean log loss plus ``reg/2 * |w|^2`` over all weights, that of a constant feature
    included; there is no intercept. Spark ML gives a constant feature no weight. A constant c and
    the feature x of the smallest spread are therefore turned by 45 degrees into (x + c)/sqrt(2) and
    (x - c)/sqrt(2), which both vary, and their weights are turned back. That changes neither the
    predictions nor the norm of the weights. Further constants, and all if no feature varies, get 0.
    """
    rows = with_vector(train.select(label, features), features, "fv")
    s = rows.agg(Summarizer.metrics("min", "max", "std").summary(F.col("fv")).alias("s")).select("s.*").first()
    varying = [i for i, (low, high) in enumerate(zip(s["min"], s["max"])) if low != high]
    constant = [i for i, low in enumerate(s["min"]) if i not in varying and low != 0]
    values, turned = [F.get(features, F.lit(i)) for i in range(len(s["min"]))], None
    if varying and constant:
        turned = x, c = min(varying, key=lambda i: s["std"][i]), constant[0]
        values[x], values[c] = (values[x] + values[c]) / 2**0.5, (values[x] - values[c]) / 2**0.5
    lr = LogisticRegression(featuresCol="fv", labelCol=label, family="binomial", maxIter=max_iter, tol=tol,
                            regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=False)
    model = lr.fit(rows.select(label, array_to_vector(F.array(*values)).alias("fv")))
    weights = [float(w) for w in model.coefficients]
    if turned:
        weights[x], weights[c] = (weights[x] + weights[c]) / 2**0.5, (weights[x] - weights[c]) / 2**0.5
    return weights, [float(v) for v in model.summary.objectiveHistory]


def fit_linear_svm(train: DataFrame, label: str = "label", features: str = "fv", reg: float = 0.01,
                   max_iter: int = 100):
    """Linear SVM: mean hinge loss plus ``reg/2 * |w|^2``, no intercept."""
    svm = LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, fitIntercept=False,
                    standardization=False)
    return svm.fit(train)


def fit_tree(train: DataFrame, label: str = "label", features: str = "fv", depth: int = 5, bins: int = 32,
             seed: int = 11):
    """Two-class decision tree with Gini impurity; all features continuous."""
    dt = DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="gini", maxDepth=depth, maxBins=bins,
                                seed=seed)
    return dt.fit(train)


def fit_kmeans(train: DataFrame, k: int, features: str = "fv", max_iter: int = 20, seed: int = 11):
    """k-means with squared Euclidean distance."""
    return KMeans(featuresCol=features, k=k, maxIter=max_iter, seed=seed, distanceMeasure="euclidean").fit(train)


def with_dense_ids(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: the values of the 64-bit ``key`` numbered from 0, as ALS takes 32-bit ids only.

    Rows without a key are left out.
    """
    known = rows.where(F.col(key).isNotNull()).select(key).distinct()
    ids = add_row_index(known, [key], [("_part", F.pmod(F.xxhash64(key), F.lit(1024)))], out)
    return rows.join(ids.withColumn(out, F.col(out).cast("int")), key)


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 11,
            checkpoint_interval: int = 5, user: str = "user_id", item: str = "movie_id", blocks: int | None = None):
    """Explicit-feedback ALS; unseen users or items get no prediction (rows dropped).

    Checkpoints every ``checkpoint_interval`` iterations cut the lineage; the
    session's checkpoint folder must be set. Ratings are spread over ``blocks`` tasks. Every
    iteration sends the factors of a user to each block with one of their ratings, so there are
    no more blocks than memory asks for: one for ``BLOCK_RATINGS`` ratings, and ``LEAST_BLOCKS`` at least.
    """
    blocks = blocks or max(LEAST_BLOCKS, -(-train.count() // BLOCK_RATINGS))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol=user, itemCol=item, ratingCol="rating",
              numUserBlocks=blocks, numItemBlocks=blocks,
              implicitPrefs=False, coldStartStrategy="drop", seed=seed, checkpointInterval=checkpoint_interval)
    return als.fit(train)


def margin_of(raw: str = "rawPrediction") -> Column:
    """The positive-class raw margin from a classifier's raw prediction vector."""
    return vector_to_array(F.col(raw)).getItem(1)
