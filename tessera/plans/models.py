"""Model jobs: fit, score held-out rows and report exact metrics."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessera.operators import features, metrics, models
from tessera.operators.features import hash_split, time_bucket_split
from tessera.plans.cars import CAR_COLUMNS, CAR_FEATURES
from tessera.plans.passengers import examples as passenger_examples
from tessera.operators.recommend import best_unrated
from tessera.session import read_table, run_dir, shared_dir, stored
from tessera.sources.libsvm import dense_features, parse_libsvm

SVM_FEATURES = 200
CLUSTER_KS = (2, 4)


def car_mileage_regression(spark: SparkSession, base: str, threshold: float = 4000.0) -> DataFrame:
    """Least squares for mpg on light cars (no intercept), squared error on heavy cars."""
    cars = read_table(spark, base, "cars")
    ex = models.with_vector(cars.select(
        F.col("mpg").cast("double").alias("label"),
        features.feature_array(CAR_FEATURES).alias("features"),
        features.threshold_split("weight", threshold).alias("split"),
    ))
    train = ex.where("split = 'train'")
    test = ex.where("split = 'test'")
    w = models.fit_least_squares(train)
    err = metrics.regression_error(test.select("label", models.linear_prediction(w).alias("prediction")))
    counts = ex.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                    F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    row = err.first()
    c = counts.first()
    schema = "weights array<double>, train_rows long, test_rows long, test_mse double, test_rmse double"
    return spark.createDataFrame([(w, c.train_rows, c.test_rows, row.mse, row.rmse)], schema)


def _car_logistic(spark: SparkSession, base: str, seed: int = 11):
    """Fit the logistic model for automatic transmission; returns weights, loss history, splits."""
    cars = read_table(spark, base, "cars")
    label = F.when(F.col("automatic").isin(0, 1), F.col("automatic").cast("double")).otherwise(
        F.raise_error(F.lit("automatic must be 0 or 1")))
    cols = [c for c in CAR_COLUMNS if c != "automatic"]
    ex = cars.select(
        "car_id", label.alias("label"), features.feature_array(cols, bias=True).alias("features"),
        hash_split("car_id", seed).alias("split"),
    )
    train, test = ex.where("split = 'train'"), ex.where("split = 'test'")
    train = train.persist()
    weights, history = models.fit_logistic(train)
    return weights, history, train, test


def car_logistic_model(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic model for automatic transmission; weights and exact test ROC area.

    The last weight belongs to the constant bias feature and is also reported
    as the intercept.
    """
    w, _, train, test = _car_logistic(spark, base)
    m = F.lit(0.0)
    for i, wi in enumerate(w):
        m = m + F.lit(wi) * F.col("features").getItem(i)
    scored = test.select("label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("score"))
    auc = metrics.area_under_roc(scored, "score", "label").first()
    n_train, n_test = train.count(), test.count()
    train.unpersist()
    schema = "weights array<double>, intercept double, train_rows long, test_rows long, test_auc double"
    return spark.createDataFrame([(w, w[-1], n_train, n_test, auc.auc)], schema)


def _svm_examples(spark: SparkSession, base: str, seed: int = 11) -> DataFrame:
    parsed = parse_libsvm(read_table(spark, base, "svm_examples"), SVM_FEATURES)
    dense = models.with_vector(dense_features(parsed), out="dense")
    # The assembler stores a vector of mostly zeros as a sparse one.
    sparse = VectorAssembler(inputCols=["dense"], outputCol="fv").transform(dense)
    return sparse.drop("dense").withColumn("split", hash_split("line_no", seed))


def svm_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Linear SVM on the sparse examples; exact ROC area of raw test margins."""
    # Parsing and densifying the text is the costly part, and the optimiser passes
    # over the training rows once per iteration: materialise the examples once.
    ex = _svm_examples(spark, base).select("label", "fv", "split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = ex.where("split = 'train'"), ex.where("split = 'test'")
        n_train = train.count()
        model = models.fit_linear_svm(train)
        scored = model.transform(test).select("label", models.margin_of().alias("score"))
        auc = metrics.area_under_roc(scored, "score", "label").first()
        n_test = auc.positives + auc.negatives
    finally:
        ex.unpersist()
    return spark.createDataFrame([(n_train, n_test, auc.auc)], "train_rows long, test_rows long, test_auc double")


def _passenger_tree(spark: SparkSession, base: str, seed: int = 11):
    ex = models.with_vector(passenger_examples(read_table(spark, base, "passengers"))).withColumn(
        "split", hash_split("row_no", seed))
    train, test = ex.where("split = 'train'"), ex.where("split = 'test'")
    cached = train.select("label", "fv").persist()
    try:
        model = models.fit_tree(cached)
    finally:
        cached.unpersist()
    return model, train, test


def passenger_survival_tree(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Depth-five Gini tree for survival: depth, nodes, held-out squared error and accuracy.

    The tree's rules are written as text to ``output`` (a new run folder by default).
    """
    output = output or run_dir(spark, "passenger_survival_tree")
    model, train, test = _passenger_tree(spark, base)
    spark.createDataFrame([(model.toDebugString,)], "value string").write.mode("errorifexists").text(output)
    pred = model.transform(test).select("label", "prediction")
    err = metrics.regression_error(pred).first()
    acc = metrics.accuracy(pred).first()
    schema = "depth int, nodes int, train_rows long, test_rows long, test_mse double, test_accuracy double"
    return spark.createDataFrame([(model.depth, model.numNodes, train.count(), acc.rows, err.mse, acc.accuracy)], schema)


def _points_halves(spark: SparkSession, base: str, seed: int = 11):
    pts = read_table(spark, base, "points")
    ex = models.with_vector(pts.select("point_id", "x", "y", features.feature_array(["x", "y"]).alias("features"),
                                       hash_split("point_id", seed, (0.5, 0.5), ("fit", "label")).alias("half")))
    return ex.where("half = 'fit'"), ex.where("half = 'label'")


def point_clustering(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """k-means for k = 2 and 4 on one half of the points; the other half labelled.

    Each k's labelled points are written to ``<output>/k=<k>`` and its centres to
    ``<output>/centres``. Centres are a k-row list, so they are attached as literals.
    """
    output = output or run_dir(spark, "point_clustering")
    fit, lab = _points_halves(spark, base)
    parts, centre_rows = [], []
    fit = fit.select("fv").persist()
    for k in CLUSTER_KS:
        model = models.fit_kmeans(fit, k)
        centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        centre_rows += [(k, i, cx, cy) for i, (cx, cy) in enumerate(centres)]
        near = models.nearest_centre(F.col("x"), F.col("y"), centres)
        cx = F.array(*[F.lit(c[0]) for c in centres])
        cy = F.array(*[F.lit(c[1]) for c in centres])
        labelled = lab.select("point_id", near.alias("_n")).select(
            F.lit(k).cast("int").alias("k"), "point_id", F.col("_n.cluster").cast("int").alias("cluster"),
            F.element_at(cx, F.col("_n.cluster") + 1).alias("centre_x"),
            F.element_at(cy, F.col("_n.cluster") + 1).alias("centre_y"),
        )
        labelled.write.mode("errorifexists").parquet(f"{output}/k={k}")
        parts.append(spark.read.parquet(f"{output}/k={k}").select(F.lit(k).cast("int").alias("k"), "point_id",
                                                                 "cluster", "centre_x", "centre_y"))
    fit.unpersist()
    spark.createDataFrame(centre_rows, "k int, cluster int, centre_x double, centre_y double").write.mode(
        "errorifexists").parquet(f"{output}/centres")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_als_ids(ratings: DataFrame) -> DataFrame:
    """``ratings`` with ``user`` and ``movie``, the 32-bit ids that ALS takes.

    They are the 64-bit ids themselves if all of these fit. Otherwise users and movies are numbered, and the
    result is stored, as every rating has to be joined with its numbers.
    """
    ids = {"user_id": "user", "movie_id": "movie"}
    limits = ratings.agg(*[f(c) for c in ids for f in (F.min, F.max)]).first()
    if all(v is None or -(1 << 31) <= v < 1 << 31 for v in limits):
        return ratings.dropna(subset=list(ids)).withColumns({out: F.col(c).cast("int") for c, out in ids.items()})
    for c, out in ids.items():
        ratings = models.with_dense_ids(ratings, c, out)
    return stored(ratings, run_dir(ratings.sparkSession, "numbered-ratings"))


def movie_rating_als(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """ALS on the train bucket; squared error on validation rows it can score.

    The ratings profile is computed first and written next to the result;
    iterations checkpoint into the session's checkpoint folder.
    """
    from tessera.plans.ratings import rating_profile

    shared_dir(spark)
    output = output or run_dir(spark, "movie_rating_als")
    rating_profile(spark, base).write.mode("errorifexists").parquet(f"{output}/profile")
    r = read_table(spark, base, "ratings").select(
        "user_id", "movie_id", F.col("rating").cast("float").alias("rating"), time_bucket_split("ts").alias("split"))
    rated = _with_als_ids(r)
    train, valid = rated.where("split = 'train'"), rated.where("split = 'validation'")
    model = models.fit_als(train, user="user", item="movie")
    pred = model.transform(valid).select(F.col("rating").cast("double").alias("label"),
                                         F.col("prediction").cast("double").alias("prediction"))
    err = metrics.regression_error(pred).first()
    counts = r.agg(*[F.count(F.when(F.col("split") == s, 1)).alias(s) for s in ("train", "validation", "test")]).first()
    schema = ("train_rows long, validation_rows long, test_rows long, scored_rows long, "
              "validation_mse double, validation_rmse double")
    return spark.createDataFrame(
        [(counts.train, counts.validation, counts.test, err.rows, err.mse, err.rmse)], schema)


def movie_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` movies that each user hasn't rated and would probably rate highest.

    The model is that of :func:`movie_rating_als`, fitted on all ratings. Users who have rated
    nearly everything get fewer movies. A movie missing in the catalogue has no title.
    """
    shared_dir(spark)
    ratings = read_table(spark, base, "ratings").select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    rated = _with_als_ids(ratings)
    model = models.fit_als(rated, user="user", item="movie")
    best = best_unrated(model.userFactors, model.itemFactors, rated.select("user", F.col("movie").alias("item")), k)
    movies = rated.select(F.col("movie").alias("item"), "movie_id").distinct()
    movies = movies.join(read_table(spark, base, "movies").select("movie_id", "title"), "movie_id", "left")
    users = rated.select("user", "user_id").distinct()
    return best.join(movies, "item").join(users, "user").select("user_id", "rank", "movie_id", "title", "score")


REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("item", StringType()), StructField("idx", IntegerType()),
    StructField("value", DoubleType()), StructField("text", StringType()),
])


def model_report(spark: SparkSession, base: str) -> DataFrame:
    """Fitted models as one long table: weights, intercept, loss per step, tree depth
    and rules, cluster centres. Each row is ``model, item, idx, value, text``."""
    rows = []
    cars = read_table(spark, base, "cars")
    ex = models.with_vector(cars.where(F.col("weight") <= 4000).select(
        F.col("mpg").cast("double").alias("label"), features.feature_array(CAR_FEATURES).alias("features")))
    lin = models.fit_least_squares(ex)
    rows += [("linear_regression", "weight", i, v, CAR_FEATURES[i]) for i, v in enumerate(lin)]
    rows.append(("linear_regression", "intercept", 0, 0.0, None))

    lw, history, ltrain, _ = _car_logistic(spark, base)
    ltrain.unpersist()
    rows += [("logistic_regression", "weight", i, float(v), None) for i, v in enumerate(lw)]
    rows.append(("logistic_regression", "intercept", 0, float(lw[-1]), "bias feature weight"))
    rows += [("logistic_regression", "loss", i, float(v), None) for i, v in enumerate(history)]

    svm_ex = _svm_examples(spark, base).where("split = 'train'").select("label", "fv").persist()
    svm = models.fit_linear_svm(svm_ex)
    svm_ex.unpersist()
    rows += [("linear_svm", "loss", i, float(v), None) for i, v in enumerate(svm.summary().objectiveHistory)]

    tree, _, _ = _passenger_tree(spark, base)
    rows.append(("decision_tree", "depth", 0, float(tree.depth), None))
    rows.append(("decision_tree", "nodes", 0, float(tree.numNodes), None))
    rows.append(("decision_tree", "rules", 0, None, tree.toDebugString))

    fit, _ = _points_halves(spark, base)
    fit = fit.select("fv").persist()
    for k in CLUSTER_KS:
        km = models.fit_kmeans(fit, k)
        for i, c in enumerate(km.clusterCenters()):
            rows.append((f"kmeans_k{k}", "centre", i, None, json.dumps([float(c[0]), float(c[1])])))
    fit.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)
