"""Implicit ALS: the normal-equation law and learning on planted clusters."""

import numpy as np
from pyspark.sql import functions as F

from tastemap.functions.hashing import split_bucket, split_label
from tastemap.operators import evaluation
from tastemap.operators.training import AlsParams, check_int32_ids, factor_tables, fit_implicit_als


def planted(spark):
    # 200 made-up listeners and artists in eight taste groups.
    df = spark.sql("""
        SELECT u.id AS user_id, i.id AS artist_id, 1 + (u.id * 7 + i.id * 3) % 50 AS play_count
        FROM range(200) AS u JOIN range(200) AS i ON u.id % 8 = i.id % 8""")
    bucket = split_bucket(13, F.col("user_id"), F.col("artist_id"), F.col("play_count"))
    return df.withColumn("split", split_label(bucket))


def test_same_seed_same_factors(spark):
    train = planted(spark).where("split = 'train'")
    p = AlsParams(rank=3, num_user_blocks=2, num_item_blocks=2)
    a = factor_tables(fit_implicit_als(train, p))[1].orderBy("id").collect()
    b = factor_tables(fit_implicit_als(train, p))[1].orderBy("id").collect()
    assert [r.features for r in a] == [r.features for r in b]


def test_planted_clusters_are_learned(spark):
    splits = planted(spark).persist()
    universe = splits.select("artist_id").distinct()
    scores = {}
    for rank in (2, 10):
        model = fit_implicit_als(splits.where("split = 'train'"),
                                 AlsParams(rank=rank, num_user_blocks=4, num_item_blocks=4))
        users, items = factor_tables(model)
        scores[rank] = evaluation.evaluate(splits, universe, users, items).first().mean_overlap
    assert scores[10] > 0.55
    assert scores[10] > scores[2]


def test_wide_ids_rejected(spark):
    df = spark.createDataFrame([(1, 3_000_000_000, 1)], "user_id bigint, artist_id bigint, play_count bigint")
    try:
        check_int32_ids(df, "user_id", "artist_id")
    except ValueError as exc:
        assert "32-bit" in str(exc)
    else:
        raise AssertionError("expected a ValueError")
