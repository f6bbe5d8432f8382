"""Factor tables: the model form shared by training, scoring and serving.

A model is two tables, ``id, features`` for users and for items.  Trained
ALS models and fixed factor tables (used to test everything downstream of
training) have the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def fixed_factors(ids: DataFrame, id_col: str, coefficients: list[tuple[int, int, int, int]]
                  ) -> DataFrame:
    """Deterministic integer factors: component j is ``(a*id + b) % m - c``.

    ``coefficients`` holds one (a, b, m, c) per component; ``%`` is the
    non-negative remainder.  Scores of such factors are exact small
    integers, which makes rankings checkable by plain SQL.
    """
    x = F.col(id_col)
    comps = [(F.pmod(F.lit(a) * x + F.lit(b), F.lit(m)) - F.lit(c)).cast("double")
             for a, b, m, c in coefficients]
    return ids.select(F.col(id_col).alias("id"), F.array(*comps).alias("features"))


# Stand-in model used to check scoring and ranking without training:
# user u -> ((3u+1)%7-3, (5u+2)%11-5, (7u+3)%13-6),
# item i -> ((11i+1)%17-8, (13i+2)%19-9, (17i+3)%23-11).
STANDIN_USER_COEFFICIENTS = [(3, 1, 7, 3), (5, 2, 11, 5), (7, 3, 13, 6)]
STANDIN_ITEM_COEFFICIENTS = [(11, 1, 17, 8), (13, 2, 19, 9), (17, 3, 23, 11)]


def standin_model(train: DataFrame, user_col: str = "user_id", item_col: str = "artist_id"
                  ) -> tuple[DataFrame, DataFrame]:
    """Stand-in factors for the distinct users and items of the train rows."""
    users = train.select(user_col).distinct()
    items = train.select(item_col).distinct()
    return (fixed_factors(users, user_col, STANDIN_USER_COEFFICIENTS),
            fixed_factors(items, item_col, STANDIN_ITEM_COEFFICIENTS))


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                user_col: str = "user_id", item_col: str = "artist_id") -> DataFrame:
    """``user, item, score`` for pairs where both sides have a factor.

    Two equi-joins and one array dot product per pair; pairs missing a
    factor drop out of the inner joins.
    """
    u = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    i = item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    return (pairs.join(u, user_col).join(i, item_col)
            .select(user_col, item_col, dot(F.col("_uf"), F.col("_if")).alias("score")))
