"""Approximate aggregates stay within their stated error bounds."""

import math
import os

import numpy as np
import pandas as pd

from tastemap.operators import sketches


def test_distinct_counts_exact_below_k_and_close_above(spark):
    # Made-up groups: sizes around and far above k.
    rows = [(g, u) for g, size in enumerate([1, 5, 99, 100, 257, 3000, 20000]) for u in range(size)]
    rows += rows[:500]  # repeated rows do not change distinct counts
    df = spark.createDataFrame(rows, "g bigint, u bigint")
    got = {r.g: r.estimate for r in sketches.distinct_listeners(df, "g", "u", k=256).collect()}
    sizes = [1, 5, 99, 100, 257, 3000, 20000]
    for g, size in enumerate(sizes):
        if size < 256:
            assert got[g] == size
        else:
            assert abs(got[g] - size) <= 0.25 * size


def test_heavy_hitter_bounds(spark):
    rng = np.random.default_rng(1)
    keys = np.concatenate([np.full(3000, 7), rng.zipf(1.3, 20000) % 5000]).astype(np.int64)
    rng.shuffle(keys)
    df = spark.createDataFrame(pd.DataFrame({"k": keys})).repartition(5)
    eps = 0.01
    est = {r.k: r.n_approx for r in sketches.heavy_hitters(df, "k", eps).collect()}
    true = pd.Series(keys).value_counts()
    n = len(keys)
    for key, count in true.items():
        assert count - eps * n <= est.get(key, 0) <= count


def test_most_frequent_list_is_full_however_even_the_keys(spark):
    # Made-up keys: 150 that stand out a little from 20,000 rare ones, then only rare ones.
    rare = np.arange(1000, 21000)
    for keys in (np.concatenate([np.repeat(np.arange(150), 150), rare]), np.repeat(rare, 2)):
        df = spark.createDataFrame(pd.DataFrame({"k": np.random.default_rng(2).permutation(keys)})).repartition(5)
        true = pd.Series(keys).value_counts()
        got = sketches.most_frequent(df, "k", 100, epsilon=0.01).toPandas()
        assert got["k"].nunique() == len(got) == 100
        excess = got["n_approx"] - true[got["k"]].to_numpy()
        assert excess.between(0, 0.01 * len(keys)).all()
        assert true[got["k"]].min() == true.iloc[99]


def test_sampled_estimate_within_four_standard_errors(spark, data_root):
    from tastemap.plans import scoring

    data_dir = os.path.join(data_root, "sf0.001")
    est = scoring.sampled_overlap_estimate(spark, data_dir, fraction=0.5).first()
    exact = scoring.evaluate_model(spark, data_dir).first().mean_overlap
    assert est.n_sampled > 0
    assert abs(est.mean_overlap_est - exact) <= 4 * est.std_error + 1e-9
