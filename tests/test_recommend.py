"""The best unrated movies, against the product of all factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import recommend
from tessera.plans.models import movie_recommendations
from tests.conftest import shuffle_files


def test_blocks_equal_the_whole_product(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS", 7)
    monkeypatch.setattr(recommend, "ITEMS", 5)
    rng = np.random.default_rng(2)
    users, items = rng.integers(-3, 4, (30, 2)), rng.integers(-3, 4, (23, 2))
    rated = [(u, i) for u in range(30) for i in range(23) if rng.random() < 0.3 or u == 4 and i > 2 or u == 5]
    frames = [spark.createDataFrame([(k, [float(v) for v in row]) for k, row in enumerate(rows)], "id int, features array<float>")
              for rows in (users, items)]
    got = recommend.best_unrated(*frames, spark.createDataFrame(rated * 2, "user int, item int"), 6).collect()
    have, scores, want = set(rated), users @ items.T, set()
    for u in range(30):
        able = sorted((-scores[u, i], i) for i in range(23) if (u, i) not in have)
        want |= {(u, i, float(-s), n) for n, (s, i) in enumerate(able[:6], 1)}
    assert {(r["user"], r["item"], r["score"], r["rank"]) for r in got} == want and len(got) == len(want)


def test_factors_are_copied_to_few_blocks(spark):
    factors = F.array(*[F.rand(k).cast("float") for k in range(10)]).alias("features")
    users, items = (spark.range(n).select((F.col("id") * 50).cast("int").alias("id"), factors) for n in (6000, 20000))
    before = shuffle_files(spark)
    found = recommend.best_unrated(users, items, spark.createDataFrame([(0, 50)], "user int, item int"), 10)
    assert len(found.collect()) == 60000
    made = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert made < 5e6, made


def test_recommended_movies(spark, sf0001):
    """Nobody gets a movie they have rated, and recommended movies are rated higher than the others."""
    got = movie_recommendations(spark, sf0001, k=5).persist()
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    assert got.join(ratings, ["user_id", "movie_id"]).count() == 0
    users, movies = (ratings.select(c).distinct() for c in ("user_id", "movie_id"))
    per_user = got.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"), F.min("rank").alias("first"))
    assert per_user.count() <= users.count() and per_user.where("n != top or first != 1 or n > 5").count() == 0
    mean = ratings.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    rest = users.join(movies).join(ratings, ["user_id", "movie_id"], "left_anti").join(got, ["user_id", "movie_id"], "left_anti")
    averages = [df.join(mean, "movie_id").agg(F.avg("mean")).first()[0] for df in (got, rest)]
    assert averages[0] > averages[1]
