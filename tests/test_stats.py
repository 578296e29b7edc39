"""Ratings, cars, passengers and points: statistics, features, splits and metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import features, metrics, stats
from tessera.plans import cars, passengers, points, ratings
from tests.conftest import assert_same

WITH_SQL = [
    (ratings, "rating_profile"), (ratings, "rating_split"), (ratings, "rating_split_counts"),
    (ratings, "movie_top_rated"), (ratings, "genre_rating_counts"), (ratings, "user_activity"),
    (ratings, "rating_histogram"), (cars, "car_profile"), (cars, "car_correlations"),
    (cars, "car_examples_with_bias"), (cars, "car_weight_split"), (cars, "score_linear"),
    (cars, "car_prediction_error"), (passengers, "coerce_passenger_numbers"),
    (passengers, "encode_sex_indicator"), (passengers, "passenger_examples"),
    (passengers, "passenger_random_split"), (passengers, "passenger_baseline_accuracy"),
    (passengers, "fare_survival_auc"), (passengers, "passenger_survival_rates"),
    (points, "shuffle_points"), (points, "assign_clusters"),
]


@pytest.mark.parametrize("module,name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_matches_reference(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))


def test_time_bucket_split(spark):
    df = spark.createDataFrame([(59,), (60,), (79,), (80,), (5,), (100,)], "ts long")
    got = [r[0] for r in df.select(features.time_bucket_split("ts")).collect()]
    assert got == ["train", "validation", "validation", "test", "train", "train"]


def test_threshold_split_equal_trains(spark):
    df = spark.createDataFrame([(4000.0,), (4000.5,), (None,)], "weight double")
    assert [r[0] for r in df.select(features.threshold_split("weight", 4000)).collect()] == ["train", "test", None]


def test_coerce_numeric_rules(spark):
    df = spark.createDataFrame([("0.9167",), (" 7.25 ",), ("",), (None,), ("unknown",), ("n/a",), ("1e2",)], "v string")
    assert [r[0] for r in features.coerce_numeric(df, ["v"]).collect()] == [0.9167, 7.25, 0.0, 0.0, 0.0, 0.0, 100.0]


def test_hash_split_properties(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = df.select("k", features.hash_split("k", 11).alias("s"))
    b = df.repartition(13).select("k", features.hash_split("k", 11).alias("s"))
    assert a.exceptAll(b).count() == 0
    n_train = a.where("s = 'train'").count()
    assert abs(n_train - 12000) <= 4 * math.sqrt(0.24 * 20000)
    c = df.select("k", features.hash_split("k", 12).alias("s"))
    assert a.exceptAll(c).count() > 0


def test_correlation_constant_and_ties(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 2.0), (2.0, 5.0, 3.0), (4.0, 5.0, 9.0)], "a double, c double, b double")
    got = {(r.x, r.method): r.corr for r in stats.correlations(df, [("a", "c"), ("a", "b")]).collect()}
    assert got[("a", "pearson")] is None or got[("a", "spearman")] is not None
    const = {r.method: r.corr for r in stats.correlations(df, [("a", "c")]).collect()}
    assert const == {"pearson": None, "spearman": None}
    # Spearman with ties: ranks a = [1, 2.5, 2.5, 4], b = [1.5, 1.5, 3, 4].
    sp = [r.corr for r in stats.correlations(df, [("a", "b")]).collect() if r.method == "spearman"][0]
    ra, rb = [1, 2.5, 2.5, 4], [1.5, 1.5, 3, 4]
    ma, mb = sum(ra) / 4, sum(rb) / 4
    cov = sum((x - ma) * (y - mb) for x, y in zip(ra, rb))
    want = cov / math.sqrt(sum((x - ma) ** 2 for x in ra) * sum((y - mb) ** 2 for y in rb))
    assert sp == pytest.approx(want)


def test_single_row_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert {r.corr for r in stats.correlations(df, [("a", "b")]).collect()} == {None}


def test_auc_ties_and_bad_labels(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 1), (0.5, 0), (0.9, 1)], "score double, label int")
    r = metrics.area_under_roc(df).first()
    # Pairs (pos, neg): (0.5,0.1)=1, (0.5,0.5)=0.5, (0.9,0.1)=1, (0.9,0.5)=1.
    assert r.auc == pytest.approx(3.5 / 4) and (r.positives, r.negatives) == (2, 2)
    one_class = spark.createDataFrame([(0.1, 1)], "score double, label int")
    assert metrics.area_under_roc(one_class).first().auc is None
    bad = spark.createDataFrame([(0.1, 2)], "score double, label int")
    with pytest.raises(Exception, match="label must be 0 or 1"):
        metrics.area_under_roc(bad).collect()


def test_regression_error_empty(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    r = metrics.regression_error(df).first()
    assert (r.rows, r.mse, r.rmse) == (0, None, None)


def test_car_examples_fail_on_null(spark, tmp_path):
    row = {c: 1 for c in cars.CAR_COLUMNS}
    schema = "car_id long, " + ", ".join(f"{c} double" for c in cars.CAR_COLUMNS)
    vals = [(1, *[None if c == "hp" else 1.0 for c in cars.CAR_COLUMNS])]
    path = str(tmp_path / "cars.parquet")
    spark.createDataFrame(vals, schema).write.parquet(path)
    with pytest.raises(Exception, match="NULL feature value"):
        cars.car_examples_with_bias(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="NULL feature value"):
        cars.car_examples_with_bias(spark, str(tmp_path)).count()
    assert row


def test_shuffle_positions_permutation(spark, odd):
    a = points.shuffle_points(spark, odd, seed=3)
    n = a.count()
    assert tuple(a.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()) == (0, n - 1, n)
    b = features.shuffle_positions(spark.read.parquet(f"{odd}/points.parquet").repartition(9), "point_id", 3)
    assert a.exceptAll(b.select("point_id", "position", "x", "y")).count() == 0
    c = points.shuffle_points(spark, odd, seed=4)
    assert a.exceptAll(c).count() > 0


def test_audience_estimate_bounds(spark, sf001):
    est = ratings.approx_movie_audience(spark, sf001)
    exact = spark.read.parquet(f"{sf001}/ratings.parquet").groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("u"), F.count("*").alias("n"))
    j = est.join(exact, "movie_id").collect()
    assert len(j) == exact.count()
    for r in j:
        assert r.ratings == r.n
        if r.u < 20:
            assert r.users_est == r.u
        else:
            assert abs(r.users_est - r.u) <= 0.05 * r.u


def test_user_activity_quantiles_bounds(spark, sf001):
    q = ratings.approx_user_activity_quantiles(spark, sf001).orderBy("p").collect()
    counts = sorted(r.c for r in spark.read.parquet(f"{sf001}/ratings.parquet").groupBy("user_id").agg(
        F.count("*").alias("c")).collect())
    u = len(counts)
    for r in q:
        assert r.users == u
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.ratings_at]
        assert ranks and any(abs(k - r.p * u) <= 0.01 * u + 1 for k in range(ranks[0], ranks[-1] + 1))


def test_sample_ratings_bounds_and_repeatable(spark, sf001):
    n = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    a = ratings.sample_ratings(spark, sf001, fraction=0.1, seed=5)
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n)
    b = ratings.sample_ratings(spark, sf001, fraction=0.1, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ranks_without_finite_values(spark):
    none = spark.createDataFrame([], "a double, b double")
    assert stats.spearman(none, "a", "b").first()["corr"] is None
    flat = spark.createDataFrame([(1.0, float(i)) for i in range(50)], "a double, b double")
    assert stats.spearman(flat, "a", "b").first()["corr"] is None
    assert metrics.area_under_roc(spark.createDataFrame([], "score double, label int")).first()["auc"] is None
    endless = spark.createDataFrame([(float("inf"), 1), (float("-inf"), 0), (0.5, 0)], "score double, label int")
    assert metrics.area_under_roc(endless).first()["auc"] == 1.0


def test_sample_does_not_depend_on_split_size(spark, sf001):
    first = {tuple(r) for r in ratings.sample_ratings(spark, sf001).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert {tuple(r) for r in ratings.sample_ratings(spark, sf001).collect()} == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
