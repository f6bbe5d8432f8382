"""Reproducible train / validation / test splits and per-split profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.hashing import split_bucket, split_label

TRAIN, VALIDATION, TEST = "train", "validation", "test"
SPLIT_NAMES = (TRAIN, VALIDATION, TEST)


def assign_splits(plays: DataFrame, seed: int = 13, weights: Sequence[int] = (40, 40, 20),
                  id_col: str = "artist_id") -> DataFrame:
    """Add ``split`` from a seeded MD5 bucket of user, item and count.

    Narrow (no shuffle), deterministic under any partitioning or retry, and
    identical rows always share a split.
    """
    bucket = split_bucket(seed, F.col("user_id"), F.col(id_col), F.col("play_count"))
    return plays.withColumn("split", split_label(bucket, weights, SPLIT_NAMES))


def split_counts(splits: DataFrame) -> DataFrame:
    """``split, n_rows`` for all three splits, zero when empty."""
    counts = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    names = splits.sparkSession.createDataFrame([(s,) for s in SPLIT_NAMES], "split string")
    return names.join(counts, "split", "left").select(
        "split", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"))


def split_preview(splits: DataFrame, n: int = 3, id_col: str = "artist_id") -> DataFrame:
    """The first n rows of each split by (user, item, count), with ``position``.

    The rank filter uses a literal bound, so Spark plans a per-task group
    limit before the shuffle and each split's window sees only n rows per
    task.
    """
    w = Window.partitionBy("split").orderBy(
        "user_id", id_col, "play_count", F.asc_nulls_last("reported_at"),
        F.asc_nulls_last("received_at"))
    return (splits.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n))


def user_item_lists(splits: DataFrame, id_col: str = "artist_id") -> DataFrame:
    """Per (user, split): every row's item in ascending order, repeats kept.

    Rows are first counted per (user, split, item) with partial aggregation,
    so the grouping buffer holds one entry per distinct item; the repeated
    list is expanded from the counts afterwards.
    """
    counted = splits.groupBy("user_id", "split", id_col).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy("user_id", "split").agg(
        F.sort_array(F.collect_list(F.struct(F.col(id_col).alias("i"), F.col("_n").alias("n"))))
        .alias("_items"),
        F.sum("_n").alias("n_items"))
    items = F.flatten(F.transform("_items", lambda s: F.array_repeat(s["i"], s["n"].cast("int"))))
    return grouped.select("user_id", "split", items.alias("items"), "n_items")


def heldout_cutoffs(splits: DataFrame, heldout: str = VALIDATION,
                    id_col: str = "artist_id") -> DataFrame:
    """Users with rows in the held-out split: ``user_id, x, n_distinct, has_train``.

    ``x`` counts held-out rows (copies too), ``n_distinct`` distinct items
    among them.
    """
    per_pair = (splits.where(F.col("split").isin(heldout, TRAIN))
                .groupBy("user_id", id_col)
                .agg(F.sum(F.when(F.col("split") == heldout, 1).otherwise(0)).alias("_h"),
                     F.max(F.col("split") == TRAIN).alias("_t")))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("_h").cast("bigint").alias("x"),
        F.count(F.when(F.col("_h") > 0, True)).alias("n_distinct"),
        F.max("_t").alias("has_train"))
    return per_user.where(F.col("x") > 0)


def _cold_keys(splits: DataFrame, key: str, n_keys: str, n_rows: str) -> DataFrame:
    """Per held-out split: the keys that training never saw, and their rows."""
    per_key = splits.groupBy(key).agg(
        F.max(F.col("split") == TRAIN).alias("_known"),
        *[F.count_if(F.col("split") == name).alias(name) for name in (VALIDATION, TEST)])
    return (per_key.where(~F.col("_known"))
            .select(F.stack(F.lit(2), F.lit(VALIDATION), F.col(VALIDATION), F.lit(TEST), F.col(TEST))
                    .alias("split", "_n"))
            .where("_n > 0").groupBy("split").agg(F.count("*").alias(n_keys), F.sum("_n").alias(n_rows)))


def cold_start(splits: DataFrame, id_col: str = "artist_id") -> DataFrame:
    """For validation and test: users and items the train split never saw.

    Rows are counted per user and per item before anything is shuffled, so a
    hot item sends one row per task.
    """
    names = splits.sparkSession.createDataFrame([(VALIDATION,), (TEST,)], "split string")
    out = (names.join(_cold_keys(splits, "user_id", "cold_users", "rows_cold_user"), "split", "left")
           .join(_cold_keys(splits, id_col, "cold_artists", "rows_cold_artist"), "split", "left"))
    return out.select("split",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("cold_users", "cold_artists", "rows_cold_user",
                                  "rows_cold_artist")])
