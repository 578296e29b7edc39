"""Jobs over explicit movie ratings (``ratings``) and the catalogue (``movies``).

Ratings are heavily skewed (one movie may hold a large share of rows, users
differ widely in activity); every grouping below is a partial/final aggregate,
and per-movie totals are computed before anything is joined to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.features import time_bucket_split
from tessera.operators.stats import approx_quantiles
from tessera.session import read_table

SPLITS = ("train", "validation", "test")
QUANTILE_PROBS = (0.5, 0.9, 0.99)

# DuckDB reference: rating profile.
RATING_PROFILE_SQL = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS rated_movies,
       (SELECT count(*) FROM movies) AS movies
FROM ratings
"""

_SPLIT_CASE = """CASE WHEN (ts // 10) % 10 < 6 THEN 'train' WHEN (ts // 10) % 10 < 8 THEN 'validation'
                      ELSE 'test' END"""

# DuckDB reference: split label per row.
RATING_SPLIT_SQL = f"SELECT user_id, movie_id, rating, ts, {_SPLIT_CASE} AS split FROM ratings"

# DuckDB reference: rows per split, empty splits included.
RATING_SPLIT_COUNTS_SQL = f"""
SELECT s.split, count(r.split) AS rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN (SELECT {_SPLIT_CASE} AS split FROM ratings) r USING (split)
GROUP BY s.split
"""

# DuckDB reference: ten most rated movies.
MOVIE_TOP_RATED_SQL = """
WITH m AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
r AS (SELECT *, row_number() OVER (ORDER BY ratings DESC, movie_id) AS rank FROM m)
SELECT CAST(rank AS INTEGER) AS rank, r.movie_id, mv.title, ratings, mean_rating
FROM r LEFT JOIN movies mv USING (movie_id) WHERE rank <= 10
"""

# DuckDB reference: ratings per genre.
GENRE_RATING_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, count(*) AS ratings, avg(rating) AS mean_rating
FROM ratings JOIN g USING (movie_id) GROUP BY genre
"""

# DuckDB reference: per-user activity.
USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

# DuckDB reference: rows per star value.
RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS rows FROM ratings GROUP BY rating"


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies")


def rating_profile(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, distinct users, distinct rated movies and catalogue size, in one row."""
    _ratings(spark, base).createOrReplaceTempView("_profile_ratings")
    _movies(spark, base).createOrReplaceTempView("_profile_movies")
    return spark.sql(
        "SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS rated_movies, "
        "(SELECT count(*) FROM _profile_movies) AS movies FROM _profile_ratings"
    )


def rating_split(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with its train/validation/test label from the timestamp's tens digit."""
    return _ratings(spark, base).select("user_id", "movie_id", "rating", "ts", time_bucket_split("ts").alias("split"))


def rating_split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split in one pass; a split without rows still appears with 0."""
    s = time_bucket_split("ts")
    sums = _ratings(spark, base).agg(*[F.count(F.when(s == name, 1)).alias(name) for name in SPLITS])
    stack = "stack(3, " + ", ".join(f"'{n}', `{n}`" for n in SPLITS) + ") AS (split, rows)"
    return sums.selectExpr(stack)


def movie_top_rated(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies (ties by smaller id) with mean rating and title.

    The top-k runs distributed over per-movie totals; only ``k`` rows meet the
    catalogue.
    """
    per_movie = _ratings(spark, base).groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    top = per_movie.orderBy(F.col("ratings").desc(), F.col("movie_id").asc()).limit(k)
    titled = top.join(_movies(spark, base).select("movie_id", "title"), "movie_id", "left")
    w = Window.orderBy(F.col("ratings").desc(), F.col("movie_id").asc())
    return titled.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "title", "ratings", "mean_rating")


def genre_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ratings and mean rating per genre; each rating counts once per distinct genre of its movie."""
    per_movie = _ratings(spark, base).groupBy("movie_id").agg(
        F.count("*").alias("_n"), F.sum("rating").alias("_s")
    )
    genres = _movies(spark, base).select(
        "movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")
    )
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(F.sum("_n").alias("ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))
    )


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last timestamp.

    Two-level aggregation: (user, movie) first, then user, which keeps the
    distinct count exact without expanding rows.
    """
    per_pair = _ratings(spark, base).groupBy("user_id", "movie_id").agg(
        F.count("*").alias("_n"), F.sum("rating").alias("_s"), F.min("ts").alias("_f"), F.max("ts").alias("_l")
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("_n").alias("ratings"),
        F.count("*").alias("movies"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
        F.min("_f").alias("first_ts"),
        F.max("_l").alias("last_ts"),
    )


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rows per star value."""
    return _ratings(spark, base).groupBy("rating").agg(F.count("*").alias("rows"))


def approx_movie_audience(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per movie from mergeable HLL sketches, with exact row counts.

    Sketches have a fixed size, so a movie with a huge audience costs the same
    shuffle as a small one; small audiences are counted exactly by the sketch.
    """
    return _ratings(spark, base).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_est"),
        F.count("*").alias("ratings"),
    )


def approx_user_activity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of ratings per user, with the exact number of users."""
    per_user = _ratings(spark, base).groupBy("user_id").agg(F.count("*").alias("c"))
    return approx_quantiles(per_user, "c", QUANTILE_PROBS, out="ratings_at", count_name="users").select(
        "p", F.col("ratings_at").cast("long").alias("ratings_at"), "users"
    )


def sample_ratings(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample: each row kept independently with probability ``fraction``.

    A hash of ``seed`` and the row's place in its file decides, so the same input files give
    the same sample however the reader cuts them.
    """
    rows = _ratings(spark, base)
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40))
    return rows.where(chance < int(fraction * (1 << 40)))
