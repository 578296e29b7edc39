"""Model evaluation over any scored table: squared error, accuracy, ROC area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.stats import average_ranks


def regression_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, mean squared error and its root (NULL errors on no rows)."""
    se = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.agg(F.count("*").alias("rows"), F.avg(se).alias("mse")).select(
        "rows", "mse", F.sqrt("mse").alias("rmse")
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, exact matches and their share, also as a percentage."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    return scored.agg(F.count("*").alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")).select(
        "rows", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"),
    ).withColumn("accuracy_pct", F.col("accuracy") * 100)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact, unbinned ROC area: P(random positive scores above a random negative),
    ties counting one half, from mean ranks of the distinct scores.

    A label other than 0 or 1 fails the job. NULL area when a class is empty.
    """
    checked = scored.select(
        F.col(score).cast("double").alias("_s"),
        F.when(F.col(label).isin(0, 1), F.col(label).cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("label must be 0 or 1, got "), F.col(label).cast("string"))))
        .alias("_y"),
    )
    per_score = checked.groupBy("_s").agg(F.count("*").alias("n"), F.sum("_y").alias("_p"))
    ranked = average_ranks(per_score, "_s", "n")
    s = ranked.agg(
        F.sum("n").alias("_n"), F.sum("_p").alias("positives"), F.sum(F.col("_p") * F.col("avg_rank")).alias("_rs")
    )
    pos = F.col("positives").cast("double")
    neg = (F.col("_n") - F.col("positives")).cast("double")
    auc = F.when((pos > 0) & (neg > 0), (F.col("_rs") - pos * (pos + 1) / 2) / (pos * neg))
    return s.select(auc.alias("auc"), F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                    F.coalesce(F.col("_n") - F.col("positives"), F.lit(0)).cast("long").alias("negatives"))
