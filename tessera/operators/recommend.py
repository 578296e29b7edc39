"""The best items for every user from the factors of a fitted model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Users and items that meet in one task, and how many of their scores it holds at a time.
USERS, ITEMS, SCORES = 1 << 14, 1 << 18, 1 << 22


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest finite scores, ties going to the earlier place."""
    # The k-th highest of the maxima of short runs is no higher than the k-th highest score.
    tops = np.maximum.reduceat(scores, np.arange(0, len(scores), 64))
    least = np.partition(tops, -k)[-k] if len(tops) > k else -np.inf
    able = np.flatnonzero((scores >= least) & np.isfinite(scores))
    return able[np.argsort(-scores[able], kind="stable")][:k]


def best_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """``user``, ``item``, ``score`` and ``rank`` of the ``k`` items with the highest scores that each user hasn't rated.

    ``users`` and ``items`` have ``id`` and ``features``; ``rated`` has ``user`` and ``item``. Scores
    are products of factors, made for a block of users and a block of items at a time. Only the best
    of each block leave it, so the scores of all pairs are never stored. Factors are copied to every
    block on the other side, so blocks are as large as the factors in them allow; their scores are
    made for a few users after another. Ties go to the smaller item id.
    """
    blocks = [-(-df.count() // n) or 1 for df, n in ((users, USERS), (items, ITEMS))]

    def block(c: str, side: int) -> Column:
        return F.pmod(F.hash(c), F.lit(blocks[side]))

    def every(side: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks[side] - 1)))

    known = rated.groupBy(F.col("user").alias("id"), block("item", 1).alias("items")).agg(F.collect_set("item").alias("rated"))
    asked = users.select("id", "features", block("id", 0).alias("users"), every(1).alias("items")).join(known, ["id", "items"], "left")
    offered = items.select("id", "features", block("id", 1).alias("items"), every(0).alias("users"))

    def product(people: pd.DataFrame, things: pd.DataFrame) -> pd.DataFrame:
        if people.empty or things.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        things = things.sort_values("id")
        ids, factors = things["id"].to_numpy(), np.stack(things["features"]).astype(float).T
        found, step = [], max(1, SCORES // len(ids))
        for start in range(0, len(people), step):
            some = people.iloc[start:start + step]
            for user, row, have in zip(some["id"], np.stack(some["features"]).astype(float) @ factors, some["rated"], strict=True):
                if have is not None:
                    place = np.minimum(np.searchsorted(ids, have), len(ids) - 1)
                    row[place[ids[place] == have]] = -np.inf
                best = _best(row, k)
                found.append((np.full(len(best), user), ids[best], row[best]))
        return pd.DataFrame({c: np.concatenate(v) for c, v in zip(("user", "item", "score"), zip(*found, strict=True), strict=True)})

    best = asked.groupBy("users", "items").cogroup(offered.groupBy("users", "items")).applyInPandas(product, "user int, item int, score double")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.col("score").desc(), "item"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)
