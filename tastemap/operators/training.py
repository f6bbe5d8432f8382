"""Implicit-feedback ALS training (Hu, Koren and Volinsky, 2008)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT32_MAX = 2_147_483_647
INT32_MIN = -2_147_483_648


@dataclass(frozen=True)
class AlsParams:
    """Parameters of one implicit ALS fit.

    The defaults are the classic implicit-feedback settings of the
    recommender: 5 sweeps, light regularisation and a small confidence
    weight.  The block counts are fixed numbers, not derived from the
    cluster, because they change the factors under a fixed seed.
    """
    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    alpha: float = 0.01
    seed: int = 345
    num_user_blocks: int = 10
    num_item_blocks: int = 10
    checkpoint_interval: int = 10

    def as_dict(self) -> dict:
        return asdict(self)


def check_int32_ids(df: DataFrame, *cols: str) -> None:
    """Fail clearly when an id cannot be an ALS (32-bit) id."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    for c in cols:
        lo, hi = row[f"min_{c}"], row[f"max_{c}"]
        if lo is not None and (lo < INT32_MIN or hi > INT32_MAX):
            raise ValueError(
                f"column {c} holds ids outside the 32-bit range [{INT32_MIN}, {INT32_MAX}] "
                f"(min {lo}, max {hi}); ALS factor ids must fit in 32 bits")


def fit_implicit_als(train: DataFrame, params: AlsParams = AlsParams(),
                     user_col: str = "user_id", item_col: str = "artist_id",
                     count_col: str = "play_count", check_ids: bool = True) -> ALSModel:
    """Fit implicit ALS on every train row, copies not merged.

    A positive count has preference 1 and confidence ``1 + alpha * count``.  A
    count of zero says no more than no row at all, but its ids get factors too.
    """
    if check_ids:
        check_int32_ids(train, user_col, item_col)
    ratings = train.select(F.col(user_col).cast("int").alias("user"),
                           F.col(item_col).cast("int").alias("item"),
                           F.col(count_col).cast("float").alias("rating")).persist()
    als = ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param,
              alpha=params.alpha, seed=params.seed, implicitPrefs=True, nonnegative=False,
              numUserBlocks=params.num_user_blocks, numItemBlocks=params.num_item_blocks,
              checkpointInterval=params.checkpoint_interval, coldStartStrategy="drop",
              userCol="user", itemCol="item", ratingCol="rating")
    try:
        model = als.fit(ratings)
    finally:
        ratings.unpersist()
    return model


def factor_tables(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """``(user_factors, item_factors)`` as ``id BIGINT, features ARRAY<FLOAT>``."""
    users = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    return users, items


def factors_long(model: ALSModel) -> DataFrame:
    """Both factor tables in one: ``side ('user'/'item'), id, features``."""
    users, items = factor_tables(model)
    return (users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(items.select(F.lit("item").alias("side"), "id", "features")))
