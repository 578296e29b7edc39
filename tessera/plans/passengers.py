"""Jobs over the passenger list (``passengers``), every field stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features, metrics
from tessera.session import read_table

NUMERIC_FIELDS = ["pclass", "survived", "age", "sibsp", "parch", "fare"]
EXAMPLE_FEATURES = ["pclass", "male", "age", "sibsp", "parch", "fare"]

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num_sql(c: str) -> str:
    t = f"regexp_replace({c}, {_TRIM}, '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN CAST({t} AS DOUBLE) ELSE 0.0 END"


_MALE_SQL = "CASE WHEN sex = 'male' THEN 1 ELSE 0 END"

# DuckDB reference: coerced numbers.
COERCE_PASSENGER_NUMBERS_SQL = "SELECT row_no, " + ", ".join(f"{_num_sql(c)} AS {c}" for c in NUMERIC_FIELDS) + " FROM passengers"

# DuckDB reference: sex indicator.
ENCODE_SEX_INDICATOR_SQL = f"SELECT row_no, CAST({_MALE_SQL} AS INTEGER) AS male FROM passengers"

# DuckDB reference: labelled examples.
PASSENGER_EXAMPLES_SQL = (
    f"SELECT row_no, {_num_sql('survived')} AS label, [{_num_sql('pclass')}, CAST({_MALE_SQL} AS DOUBLE), "
    f"{_num_sql('age')}, {_num_sql('sibsp')}, {_num_sql('parch')}, {_num_sql('fare')}] AS features FROM passengers"
)

# DuckDB reference: seeded 60/40 split by row number.
PASSENGER_RANDOM_SPLIT_SQL = """
SELECT row_no, CASE WHEN ('0x' || substr(md5('11:' || CAST(row_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0 < 0.6
                    THEN 'train' ELSE 'test' END AS split
FROM passengers
"""

# DuckDB reference: accuracy of predicting survival from sex.
PASSENGER_BASELINE_ACCURACY_SQL = f"""
SELECT count(*) AS rows, CAST(sum(CASE WHEN p = l THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN p = l THEN 1 ELSE 0 END) / count(*) AS accuracy,
       100 * sum(CASE WHEN p = l THEN 1 ELSE 0 END) / count(*) AS accuracy_pct
FROM (SELECT CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END AS p, {_num_sql('survived')} AS l FROM passengers)
"""

# DuckDB reference: ROC area of fare for survival, from mean ranks.
FARE_SURVIVAL_AUC_SQL = f"""
WITH s AS (SELECT {_num_sql('fare')} AS score, {_num_sql('survived')} AS label FROM passengers),
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2e0 AS rk FROM s),
t AS (SELECT sum(label) AS p, count(*) - sum(label) AS n, sum(rk * label) AS rs FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2) / (p * n) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives FROM t
"""

# DuckDB reference: survival rate per class and sex indicator.
PASSENGER_SURVIVAL_RATES_SQL = f"""
SELECT {_num_sql('pclass')} AS pclass, CAST({_MALE_SQL} AS INTEGER) AS male, count(*) AS passengers,
       avg({_num_sql('survived')}) AS survival_rate
FROM passengers GROUP BY ALL
"""


def _passengers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def coerce_passenger_numbers(spark: SparkSession, base: str) -> DataFrame:
    """The dirty numeric text fields as doubles; failures become 0.0."""
    return features.coerce_numeric(_passengers(spark, base), NUMERIC_FIELDS, keep=["row_no"])


def encode_sex_indicator(spark: SparkSession, base: str) -> DataFrame:
    """1 when sex is exactly 'male', else 0."""
    return _passengers(spark, base).select("row_no", features.indicator("sex", "male").alias("male"))


def examples(passengers: DataFrame) -> DataFrame:
    """Label (survived) and the feature array [pclass, male, age, sibsp, parch, fare]."""
    nums = features.coerce_numeric(passengers, NUMERIC_FIELDS, keep=["row_no", "sex"])
    nums = nums.withColumn("male", features.indicator("sex", "male").cast("double"))
    return nums.select("row_no", F.col("survived").alias("label"), features.feature_array(EXAMPLE_FEATURES).alias("features"))


def passenger_examples(spark: SparkSession, base: str) -> DataFrame:
    """Labelled survival examples with six features."""
    return examples(_passengers(spark, base))


def passenger_random_split(spark: SparkSession, base: str, seed: int = 11,
                           weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """Reproducible 60/40 train/test split by row number and seed."""
    return _passengers(spark, base).select("row_no", features.hash_split("row_no", seed, weights).alias("split"))


def passenger_baseline_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of predicting survival exactly when sex is 'female'."""
    p = _passengers(spark, base)
    scored = features.coerce_numeric(p, ["survived"], keep=["sex"]).select(
        F.col("survived").alias("label"),
        F.when(F.col("sex") == "female", F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
    return metrics.accuracy(scored)


def fare_survival_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC area of fare as a score for survival."""
    nums = features.coerce_numeric(_passengers(spark, base), ["fare", "survived"])
    return metrics.area_under_roc(nums, score="fare", label="survived")


def passenger_survival_rates(spark: SparkSession, base: str) -> DataFrame:
    """Passengers and survival rate per class and sex indicator."""
    p = _passengers(spark, base)
    nums = features.coerce_numeric(p, ["pclass", "survived"], keep=["sex"])
    return nums.groupBy("pclass", features.indicator("sex", "male").alias("male")).agg(
        F.count("*").alias("passengers"), F.avg("survived").alias("survival_rate")
    )
