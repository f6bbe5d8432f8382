"""One-pass approximate aggregates with stated error bounds, from Spark's built-in sketches.

Every sketch is partially aggregated: a task sends one small summary per group,
however many rows the group has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_listeners(df: DataFrame, group_col: str, value_col: str, k: int = 4096) -> DataFrame:
    """``group_col, estimate`` of distinct ``value_col`` per group, from Theta sketches.

    Groups with fewer than ``k`` distinct values are counted exactly; above, the
    relative standard error is about 1/sqrt(k).
    """
    sketch = F.theta_sketch_agg(F.col(value_col).cast("long"), math.ceil(math.log2(k)))
    return df.groupBy(group_col).agg(F.theta_sketch_estimate(sketch).alias("estimate"))


def heavy_hitters(df: DataFrame, key_col: str, epsilon: float = 0.001) -> DataFrame:
    """``key_col, n_approx, n_at_most``: bounds of the frequent keys' counts, ``epsilon`` * N apart at most.

    A frequent-items sketch of m entries never counts a key too low, and at most
    2.625 / m * N too high.  ``n_at_most`` is its count; with that much taken off,
    ``n_approx`` never exceeds the true count.  Every key in the sketch has a row.
    Keys that are left out have at most ``epsilon`` * N rows.
    """
    entries = math.ceil(7 / epsilon)
    summary = df.where(F.col(key_col).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key_col), F.lit(entries), F.lit(entries)).alias("top"),
        F.count("*").alias("n"))
    excess = F.floor(F.col("n") * (2.625 / entries))
    return (summary.select("n", F.explode("top").alias("top"))
            .select(F.col("top.item").alias(key_col),
                    F.greatest(F.col("top.count") - excess, F.lit(1)).alias("n_approx"),
                    F.col("top.count").alias("n_at_most")))


def most_frequent(df: DataFrame, key_col: str, k: int, epsilon: float = 0.001) -> DataFrame:
    """``key_col, n_approx`` of the ``k`` most frequent keys, counted at most ``epsilon`` * N too high.

    The sketch lists only keys that stand out from its error.  Where fewer than
    ``k`` do, as in a large catalog of evenly frequent keys, all keys are counted
    exactly in a second pass, so the list is always full if there are ``k`` keys.
    """
    ranking = F.desc("n_approx"), F.asc(key_col)
    top = (heavy_hitters(df, key_col, epsilon).select(key_col, F.col("n_at_most").alias("n_approx"))
           .orderBy(*ranking).limit(k))
    found = top.collect()
    if len(found) == k:
        return df.sparkSession.createDataFrame(found, top.schema)
    return (df.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.count("*").alias("n_approx"))
            .orderBy(*ranking).limit(k))


def user_quantiles(df: DataFrame, group_col: str, value_col: str,
                   quantiles=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate per-group quantiles (rank error about n/accuracy)."""
    qs = F.percentile_approx(value_col, list(quantiles), accuracy)
    return df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("_q"))
