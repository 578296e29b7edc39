"""Column statistics, correlations and tie-aware ranks without a global sort.

Average ranks are computed on the table of distinct values with their counts:
the values are cut into order-preserving buckets at approximate quantiles
(a ``Bucketizer`` binary search, JVM-side), bucketed running offsets give the
number of rows below each value, and tied rows share the mean of their ranks.
No step moves all rows into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import running_offsets

RANK_BUCKETS = 1024


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: maximum, minimum and mean as doubles (NULLs ignored).

    A single aggregate computes all columns; ``inline`` turns the one wide row
    into one row per column.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.max(v).alias(f"{c}__max"), F.min(v).alias(f"{c}__min"), F.avg(v).alias(f"{c}__avg")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__max").alias("max_value"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__avg").alias("mean_value"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def pearson(x: Column, y: Column) -> Column:
    """Sample covariance over the product of sample standard deviations; NULL when
    either side is constant or fewer than two rows remain (never an error)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _split_points(counts: DataFrame, values: Sequence[str], buckets: int) -> dict[str, list[float]]:
    """Bucketizer splits for each value column: approximate quantiles of its values,
    one small aggregate for all columns (at most ``buckets`` numbers each)."""
    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(*[
        F.percentile_approx(F.col(v).cast("double"), probs, 10 * buckets).alias(v) for v in values
    ]).first()
    out = {}
    for v in values:
        inner = sorted({q for q in row[v] or [] if math.isfinite(q)})
        # A Bucketizer needs a split between the infinite ones, also for no finite value.
        out[v] = [float("-inf"), *(inner or [0.0]), float("inf")]
    return out


def average_ranks(counts: DataFrame, value: str, count: str = "n", buckets: int = RANK_BUCKETS,
                  splits: list[float] | None = None) -> DataFrame:
    """Add ``below`` (rows with a smaller value) and ``avg_rank`` to a table of
    distinct non-null values with their row counts.

    The bucket boundaries are a bounded list (at most ``buckets`` numbers) read
    from an approximate-quantile aggregate unless given.
    """
    splits = splits or _split_points(counts, [value], buckets)[value]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_bkt", handleInvalid="keep").transform(
        counts.withColumn("_v", F.col(value).cast("double"))
    )
    ranked = running_offsets(bucketed, [("_rank_bucket", F.col("_bkt"))], [value], weight=F.col(count), out="below")
    return ranked.drop("_v", "_bkt").withColumn("avg_rank", F.col("below") + (F.col(count) + F.lit(1)) / F.lit(2.0))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rank correlation of ``x`` and ``y`` over rows where both are non-null.

    Rows are first reduced to distinct ``(x, y)`` pairs with counts, each side
    is ranked on its distinct values, and the weighted Pearson formula runs on
    the pair table, so a heavily repeated value never piles up in one task.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).alias("_x"), F.col(y).alias("_y"))
    pairs = rows.groupBy("_x", "_y").agg(F.count("*").alias("_c"))
    splits = _split_points(pairs, ["_x", "_y"], RANK_BUCKETS)
    rx = average_ranks(pairs.groupBy("_x").agg(F.sum("_c").alias("n")), "_x", splits=splits["_x"]).select(
        "_x", F.col("avg_rank").alias("_rx"))
    ry = average_ranks(pairs.groupBy("_y").agg(F.sum("_c").alias("n")), "_y", splits=splits["_y"]).select(
        "_y", F.col("avg_rank").alias("_ry"))
    p = pairs.join(rx, "_x").join(ry, "_y")
    c = F.col("_c").cast("double")
    s = p.agg(
        F.sum(c).alias("n"), F.sum(c * F.col("_rx")).alias("sx"), F.sum(c * F.col("_ry")).alias("sy"),
        F.sum(c * F.col("_rx") * F.col("_rx")).alias("sxx"), F.sum(c * F.col("_ry") * F.col("_ry")).alias("syy"),
        F.sum(c * F.col("_rx") * F.col("_ry")).alias("sxy"),
        ((F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))).alias("vary"),
    )
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # A constant column has no correlation; its variance may differ from 0 by rounding.
    corr = F.when(F.col("vary"), F.try_divide(cov, F.sqrt(vx * vy)))
    return s.select(corr.alias("corr"))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson and Spearman correlation for each ``(x, y)`` pair.

    All Pearson values come from one aggregate (each pair over its rows where
    both values are present); each Spearman value from the rank pipeline.
    """
    def both(x: str, y: str) -> Column:
        return F.col(x).isNotNull() & F.col(y).isNotNull()

    p_aggs = [
        pearson(F.when(both(x, y), F.col(x).cast("double")), F.when(both(x, y), F.col(y).cast("double"))).alias(f"p{i}")
        for i, (x, y) in enumerate(pairs)
    ]
    wide = df.agg(*p_aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit("pearson").alias("method"), F.col(f"p{i}").alias("corr"))
        for i, (x, y) in enumerate(pairs)
    ])
    out = wide.select(F.inline(rows))
    for x, y in pairs:
        s = spearman(df, x, y).select(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit("spearman").alias("method"), "corr")
        out = out.unionByName(s)
    return out


def approx_quantiles(values: DataFrame, col: str, probs: Sequence[float], rel_error: float = 0.001,
                     out: str = "value_at", count_name: str = "n") -> DataFrame:
    """``percentile_approx`` at ``probs`` with the exact row count, one row per p."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = values.agg(F.percentile_approx(col, arr, int(round(1 / rel_error))).alias("_q"), F.count("*").alias(count_name))
    return agg.select(F.posexplode("_q").alias("_i", out), count_name).select(
        F.element_at(arr, F.col("_i") + 1).alias("p"), out, count_name
    )
