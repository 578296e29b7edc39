"""Model fits: planted signals, objective optimality and the stated quality floors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as ops
from tessera.plans import models


def test_least_squares_recovers_planted_weights(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3))
    y = x @ np.array([2.0, -1.0, 0.5])
    df = spark.createDataFrame([(float(v), [float(a) for a in row]) for v, row in zip(y, x)], "label double, features array<double>")
    assert np.allclose(ops.fit_least_squares(ops.with_vector(df)), [2.0, -1.0, 0.5], atol=1e-8)


def test_least_squares_weighs_a_constant_feature(spark):
    df = spark.createDataFrame([(3.0 * x + 8, [float(x), 2.0, 0.0]) for x in range(20)], "label double, features array<double>")
    assert np.allclose(ops.fit_least_squares(ops.with_vector(df)), [3.0, 4.0, 0.0], atol=1e-8)
    alone = df.selectExpr("8.0D AS label", "slice(features, 2, 1) AS features")
    assert np.allclose(ops.fit_least_squares(ops.with_vector(alone)), [4.0], atol=1e-8)


def test_logistic_fit_is_stationary(spark):
    rng = np.random.default_rng(2)
    x = np.c_[rng.normal(size=(400, 2)), np.ones(400)]
    p = 1 / (1 + np.exp(-(x @ np.array([1.5, -2.0, 0.7]))))
    y = (rng.random(400) < p).astype(float)
    df = spark.createDataFrame([(float(v), [float(a) for a in row]) for v, row in zip(y, x)], "label double, features array<double>")
    w, hist = ops.fit_logistic(df, reg=0.1, max_iter=100, tol=1e-14)
    w = np.array(w)
    pr = 1 / (1 + np.exp(-(x @ w)))
    grad = x.T @ (pr - y) / len(y) + 0.1 * w
    assert np.abs(grad).max() < 1e-6
    assert w[2] != 0.0  # the constant bias feature carries a weight
    assert all(a >= b - 1e-12 for a, b in zip(hist, hist[1:]))


def test_car_models(spark, sf001):
    reg = models.car_mileage_regression(spark, sf001).first()
    assert len(reg.weights) == 11 and reg.train_rows + reg.test_rows == 300
    assert reg.test_rmse == pytest.approx(reg.test_mse ** 0.5)
    log = models.car_logistic_model(spark, sf001).first()
    assert len(log.weights) == 12 and log.intercept == log.weights[-1]
    assert log.test_auc > 0.65


def test_svm_and_tree(spark, sf001):
    svm = models.svm_classifier(spark, sf001).first()
    assert svm.train_rows + svm.test_rows == spark.read.parquet(f"{sf001}/svm_examples.parquet").count()
    assert svm.test_auc > 0.8
    tree = models.passenger_survival_tree(spark, sf001).first()
    assert tree.depth <= 5 and tree.test_mse == pytest.approx(1 - tree.test_accuracy)
    assert tree.test_accuracy >= 0.7


def test_point_clustering_laws(spark, sf001):
    out = models.point_clustering(spark, sf001)
    rows = out.collect()
    n_label = len({r.point_id for r in rows})
    for k in (2, 4):
        ks = [r for r in rows if r.k == k]
        assert len(ks) == n_label
        centres = {(r.cluster, r.centre_x, r.centre_y) for r in ks}
        assert len({c[0] for c in centres}) <= k
    pts = {r.point_id: (r.x, r.y) for r in spark.read.parquet(f"{sf001}/points.parquet").collect()}
    for k in (2, 4):
        ks = [r for r in rows if r.k == k]
        cs = sorted({(r.cluster, r.centre_x, r.centre_y) for r in ks})
        for r in ks[:200]:
            x, y = pts[r.point_id]
            d = [((x - cx) ** 2 + (y - cy) ** 2, i) for i, cx, cy in cs]
            assert min(d)[1] == r.cluster


def test_als_beats_mean_baseline(spark, sf001):
    r = models.movie_rating_als(spark, sf001).first()
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    b = (F.floor(F.col("ts") / 10) % 10)
    train = ratings.where(b < 6)
    valid = ratings.where((b >= 6) & (b < 8))
    mean = train.agg(F.avg("rating")).first()[0]
    seen = valid.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi")
    assert seen.count() == r.scored_rows
    base_rmse = seen.agg(F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2)))).first()[0]
    assert r.train_rows >= 10000 and r.validation_rmse < base_rmse


def test_als_blocks_follow_the_ratings(spark, sf0001, monkeypatch):
    """More shuffle partitions don't mean more copies of the factors."""
    made, als = [], ops.ALS
    monkeypatch.setattr(ops, "ALS", lambda **given: made.append(given["numItemBlocks"]) or als(**given))
    models.movie_rating_als(spark, sf0001)
    ratings = spark.createDataFrame([(u, i, 1.0) for u in range(12) for i in range(3)], "user_id int, movie_id int, rating float")
    monkeypatch.setattr(ops, "BLOCK_RATINGS", 3)
    ops.fit_als(ratings, max_iter=1)
    assert made == [10, 12]


def test_ids_beyond_32_bits_are_numbered(spark):
    rows = [(1 << 40, 5, 1.0), (7, 5, 2.0), (7, -3, 3.0)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating float")
    assert {(r["user"], r["movie"]) for r in models._with_als_ids(ratings.where("user_id = 7")).collect()} == {(7, 5), (7, -3)}
    got = models._with_als_ids(ratings).collect()
    assert {(r["user_id"], r["movie_id"], r["rating"]) for r in got} == set(rows)
    assert {r["user"] for r in got} == {r["movie"] for r in got} == {0, 1}


def test_model_report(spark, sf001):
    rep = models.model_report(spark, sf001)
    items = {(r.model, r.item) for r in rep.collect()}
    assert ("decision_tree", "rules") in items and ("kmeans_k4", "centre") in items
    assert ("logistic_regression", "loss") in items and ("linear_regression", "weight") in items


def test_kmeans_recovers_planted_centres(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[10.0, 10.0], [80.0, 20.0], [40.0, 90.0]])
    pts = np.vstack([c + rng.normal(scale=1.5, size=(150, 2)) for c in centres])
    df = spark.createDataFrame([([float(a), float(b)],) for a, b in pts], "features array<double>")
    model = ops.fit_kmeans(ops.with_vector(df), 3)
    found = sorted(tuple(round(v) for v in c) for c in model.clusterCenters())
    want = sorted(tuple(round(v) for v in c) for c in centres)
    assert all(abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1 for a, b in zip(found, want))


def test_svm_separates_planted_classes(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 5))
    y = (x @ np.array([2.0, -1.0, 0.0, 0.5, 0.0]) > 0).astype(float)
    df = spark.createDataFrame([(float(v), [float(a) for a in row]) for v, row in zip(y, x)], "label double, features array<double>")
    model = ops.fit_linear_svm(ops.with_vector(df).persist())
    w = model.coefficients.toArray()
    assert w[0] > 0 and w[1] < 0 and abs(w[2]) < abs(w[0]) / 4
    from tessera.operators import metrics
    scored = model.transform(ops.with_vector(df)).select("label", ops.margin_of().alias("score"))
    assert metrics.area_under_roc(scored).first().auc > 0.95


def test_dense_ids_of_large_keys(spark):
    rows = spark.createDataFrame([(k,) for k in (1 << 40, 5, 5, -(1 << 50), None)], "k long")
    got = {(r["k"], r["id"]) for r in ops.with_dense_ids(rows, "k", "id").collect()}
    assert {k for k, _ in got} == {1 << 40, 5, -(1 << 50)} and {i for _, i in got} == {0, 1, 2}
