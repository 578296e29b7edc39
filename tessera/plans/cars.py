"""Jobs over numeric car data (``cars``): profiles, correlations, examples, scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features, metrics, stats
from tessera.session import read_table
from tessera.sources.csv import every_value_present

# Columns in the order of the headerless car file.
CAR_COLUMNS = ["mpg", "displacement", "hp", "torque", "cratio", "raratio", "carb_barrels", "no_of_speed",
               "length", "width", "weight", "automatic"]
# Features for mileage models: every column but the label, in file order.
CAR_FEATURES = CAR_COLUMNS[1:]
CORRELATION_PAIRS = (("hp", "weight"), ("raratio", "width"))

# Fixed example weights for the features above (and intercept) used when a
# caller supplies none: mileage falls with size and power.
DEFAULT_WEIGHTS = (-0.02, -0.01, -0.005, 0.5, 1.0, 0.1, 0.2, 0.01, 0.05, -0.003, -0.5)
DEFAULT_INTERCEPT = 0.0


def _cars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cars")


def _margin(weights: Sequence[float], intercept: float) -> F.Column:
    if len(weights) != len(CAR_FEATURES):
        raise ValueError(f"expected {len(CAR_FEATURES)} weights, got {len(weights)}")
    m = F.lit(float(intercept))
    for w, c in zip(weights, CAR_FEATURES):
        m = m + F.lit(float(w)) * F.col(c).cast("double")
    return m


def _margin_sql(weights: Sequence[float], intercept: float) -> str:
    return " + ".join([repr(float(intercept))] + [f"{float(w)!r} * CAST({c} AS DOUBLE)" for w, c in zip(weights, CAR_FEATURES)])


# DuckDB reference: column profile.
CAR_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, max({c})::DOUBLE AS max_value, min({c})::DOUBLE AS min_value, avg({c}) AS mean_value FROM cars"
    for c in CAR_COLUMNS
)

# DuckDB reference: Pearson correlations (Spearman rows are checked in tests).
CAR_PEARSON_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, 'pearson' AS method, corr({x}, {y}) AS corr FROM cars" for x, y in CORRELATION_PAIRS
)

# DuckDB reference: Pearson and Spearman (mean ranks for ties).
CAR_CORRELATIONS_SQL = CAR_PEARSON_SQL + " UNION ALL " + " UNION ALL ".join(
    f"""SELECT '{x}', '{y}', 'spearman', corr(rx, ry) FROM (
          SELECT rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2e0 AS rx,
                 rank() OVER (ORDER BY {y}) + (count(*) OVER (PARTITION BY {y}) - 1) / 2e0 AS ry
          FROM cars WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""
    for x, y in CORRELATION_PAIRS
)

# DuckDB reference: labelled examples with bias.
CAR_EXAMPLES_WITH_BIAS_SQL = (
    "SELECT car_id, mpg AS label, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in CAR_FEATURES) + ", 1.0] AS features FROM cars"
)

# DuckDB reference: weight threshold split.
CAR_WEIGHT_SPLIT_SQL = """
SELECT car_id, CASE WHEN weight <= 4000 THEN 'train' WHEN weight > 4000 THEN 'test' END AS split FROM cars
"""

# DuckDB reference: error of the default linear model.
CAR_PREDICTION_ERROR_SQL = f"""
SELECT count(*) AS rows, avg(pow(mpg - ({_margin_sql(DEFAULT_WEIGHTS, DEFAULT_INTERCEPT)}), 2)) AS mse,
       sqrt(avg(pow(mpg - ({_margin_sql(DEFAULT_WEIGHTS, DEFAULT_INTERCEPT)}), 2))) AS rmse
FROM cars
"""

# DuckDB reference: margin and probability of the default linear model.
SCORE_LINEAR_SQL = f"""
SELECT car_id, m AS margin, 1 / (1 + exp(-m)) AS probability
FROM (SELECT car_id, {_margin_sql(DEFAULT_WEIGHTS, DEFAULT_INTERCEPT)} AS m FROM cars)
"""


def car_profile(spark: SparkSession, base: str) -> DataFrame:
    """Maximum, minimum and mean of every numeric car column."""
    return stats.profile_columns(_cars(spark, base), CAR_COLUMNS)


def car_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson and Spearman correlation of hp-weight and raratio-width."""
    return stats.correlations(_cars(spark, base), CORRELATION_PAIRS)


def car_examples_with_bias(spark: SparkSession, base: str) -> DataFrame:
    """mpg as label and the eleven features plus a constant 1.0; a NULL fails the job."""
    cars = _cars(spark, base).where(every_value_present(["mpg", *CAR_FEATURES], "NULL feature value"))
    return cars.select(
        "car_id",
        F.col("mpg").cast("double").alias("label"),
        features.feature_array(CAR_FEATURES, bias=True, strict=True).alias("features"),
    )


def car_weight_split(spark: SparkSession, base: str, threshold: float = 4000.0) -> DataFrame:
    """'train' for weight at most ``threshold``, 'test' above."""
    return _cars(spark, base).select("car_id", features.threshold_split("weight", threshold).alias("split"))


def score_linear(spark: SparkSession, base: str, weights: Sequence[float] = DEFAULT_WEIGHTS,
                 intercept: float = DEFAULT_INTERCEPT) -> DataFrame:
    """Margin ``w.x + b`` and its logistic probability for every car."""
    m = _margin(weights, intercept)
    return _cars(spark, base).select("car_id", m.alias("margin")).select(
        "car_id", "margin", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability")
    )


def car_prediction_error(spark: SparkSession, base: str, weights: Sequence[float] = DEFAULT_WEIGHTS,
                         intercept: float = DEFAULT_INTERCEPT) -> DataFrame:
    """Mean squared and root mean squared error of mpg against a given linear model."""
    scored = _cars(spark, base).select(F.col("mpg").alias("label"), _margin(weights, intercept).alias("prediction"))
    return metrics.regression_error(scored)
