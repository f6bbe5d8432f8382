"""The blocked top-k kernel against a brute-force ranking."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tastemap.operators.ranking import TargetIndex, top_k_dot, top_k_exact


def brute_force(q_ids, q_vecs, q_k, q_excl, t_ids, t_vecs):
    rows = []
    for qi, qv, k, ex in zip(q_ids, q_vecs, q_k, q_excl):
        cands = [(float(np.dot(qv, tv)), int(t)) for t, tv in zip(t_ids, t_vecs)
                 if int(t) not in set(ex or [])]
        cands.sort(key=lambda c: (-c[0], c[1]))
        for pos, (s, t) in enumerate(cands[:k], start=1):
            rows.append((int(qi), pos, t, s))
    return sorted(rows)


def test_kernel_matches_brute_force_with_ties():
    rng = np.random.default_rng(3)
    q_ids = np.arange(40, dtype=np.int64) * 7
    t_ids = np.sort(rng.choice(10_000, 300, replace=False)).astype(np.int64)
    q_vecs = rng.integers(-2, 3, (40, 3)).astype(float)  # small integers: many ties
    t_vecs = rng.integers(-2, 3, (300, 3)).astype(float)
    q_k = rng.integers(0, 320, 40)
    q_excl = [list(rng.choice(t_ids, rng.integers(0, 50), replace=False)) + [123456789]
              for _ in range(40)]
    got = top_k_exact(q_ids, q_vecs, q_k, q_excl, t_ids, t_vecs, cells_per_batch=1000)
    rows = sorted(zip(got.qid.tolist(), got.position.tolist(), got.tid.tolist(), got.score.tolist()))
    assert rows == brute_force(q_ids, q_vecs, q_k, q_excl, t_ids, t_vecs)


def test_distributed_top_k_independent_of_blocking(spark):
    rng = np.random.default_rng(5)
    users = pd.DataFrame({"user_id": np.arange(60, dtype=np.int64),
                          "features": list(rng.integers(-3, 4, (60, 2)).astype(float)),
                          "k": rng.integers(1, 30, 60).astype(np.int32)})
    users["excl"] = [list(rng.choice(200, 10, replace=False).astype(np.int64)) for _ in range(60)]
    items = pd.DataFrame({"id": np.arange(200, dtype=np.int64),
                          "features": list(rng.integers(-3, 4, (200, 2)).astype(float))})
    q = spark.createDataFrame(users, "user_id bigint, features array<double>, k int, excl array<bigint>")
    t = spark.createDataFrame(items, "id bigint, features array<double>")
    one = top_k_dot(q, t, query_id="user_id", target_id="item_id", exclude_col="excl",
                    query_blocks=1, max_shared_values=0)
    many = top_k_dot(q, t, query_id="user_id", target_id="item_id", exclude_col="excl",
                     query_blocks=3, target_chunk_rows=37, max_shared_values=0)
    shared = top_k_dot(q, t, query_id="user_id", target_id="item_id", exclude_col="excl")
    a = sorted(tuple(r) for r in one.collect())
    assert sorted(tuple(r) for r in many.collect()) == sorted(tuple(r) for r in shared.collect()) == a
    expect = brute_force(users.user_id, users.features, users.k, users.excl, items.id, items.features)
    assert sorted((u, p, i, s) for u, p, i, s in a) == expect
    assert one.where(F.col("position") > 29).count() == 0


def test_kernel_exact_on_float_factors_with_near_ties():
    rng = np.random.default_rng(11)
    q_ids = np.arange(30, dtype=np.int64)
    t_ids = np.arange(2000, dtype=np.int64) * 3
    q_vecs = rng.normal(size=(30, 10))
    base = rng.normal(size=(200, 10))
    # Targets in near-identical groups: scores differ by about 1e-9.
    t_vecs = np.repeat(base, 10, axis=0) + rng.normal(scale=1e-10, size=(2000, 10))
    q_k = rng.integers(1, 2100, 30)
    q_excl = [list(rng.choice(t_ids, 30, replace=False)) for _ in range(30)]
    got = top_k_exact(q_ids, q_vecs, q_k, q_excl, t_ids, t_vecs, cells_per_batch=5000)
    got = got.sort_values(["qid", "position"])
    expect = pd.DataFrame(brute_force(q_ids, q_vecs, q_k, q_excl, t_ids, t_vecs), columns=["qid", "position", "tid", "score"])
    assert got[["qid", "position"]].to_numpy().tolist() == expect[["qid", "position"]].to_numpy().tolist()
    # Where two scores agree to within rounding, the processor's way of adding decides the order.
    rounding = 1e-13
    np.testing.assert_allclose(got.score, expect.score, rtol=0, atol=rounding)
    np.testing.assert_allclose((q_vecs[got.qid] * t_vecs[got.tid // 3]).sum(axis=1), got.score, rtol=0, atol=rounding)
    assert not got.duplicated(["qid", "tid"]).any()
    assert not any(tid in q_excl[qid] for qid, tid in zip(got.qid, got.tid))


def test_tasks_follow_the_work_not_the_shuffle_partitions(spark):
    q = spark.createDataFrame([(1, [1.0, 2.0], 3)], "user_id bigint, features array<double>, k int")
    t = spark.range(500).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        for limit in (0, 10_000):
            top = top_k_dot(q, t, query_id="user_id", target_id="item_id", max_shared_values=limit)
            assert top.rdd.getNumPartitions() == 1
            assert [row.item_id for row in top.orderBy("position").collect()] == [499, 498, 497]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_finding_the_best_looks_at_few_vectors():
    rng = np.random.default_rng(17)
    vecs = rng.normal(size=(60_000, 4)) * rng.pareto(1.5, 60_000)[:, None]
    vecs[::7] = vecs[0]  # equal vectors are scored once
    index = TargetIndex(np.arange(60_000), vecs)
    queries = rng.normal(size=(50, 4))
    queries[3] = 0
    row, _ = index.candidates(queries, np.full(50, 20))
    assert len(row) < 50 * 100
    got = top_k_exact(np.arange(50), queries, np.full(50, 20), None, np.arange(60_000), vecs)
    best = np.lexsort((np.broadcast_to(np.arange(60_000), (50, 60_000)), -np.einsum("ij,kj->ik", queries, vecs)))[:, :20]
    assert got.sort_values(["qid", "position"]).tid.tolist() == best.ravel().tolist()


def test_long_targets_settle_most_queries(spark):
    """Targets beyond the shared ones change no result and are looked at where they must be."""
    rng = np.random.default_rng(23)
    vecs = rng.integers(-9, 10, (400, 2)) * np.where(np.arange(400) % 10, 1, 20)[:, None]
    queries = [(i, [float(x) for x in rng.integers(-2, 3, 2)], int(k)) for i, k in enumerate(rng.integers(0, 60, 50))]
    q = spark.createDataFrame(queries, "user_id bigint, features array<double>, k int")
    t = spark.createDataFrame([(i, [float(x) for x in vec]) for i, vec in enumerate(vecs)], "id bigint, features array<double>")
    rows = {limit: sorted(map(tuple, top_k_dot(q, t, query_id="user_id", target_id="item_id",
                                               max_shared_values=limit, target_chunk_rows=100).collect()))
            for limit in (80, 400, 10_000)}
    assert rows[80] == rows[400] == rows[10_000] and len(rows[80]) > 500


def test_listeners_with_zero_factors_are_ranked_alone(spark):
    """A zero vector likes all targets alike, also where no other query shares its batch."""
    t_ids, t_vecs = np.arange(300) * 2, np.random.default_rng(29).normal(size=(300, 2))
    got = top_k_exact(np.array([4, 5]), np.zeros((2, 2)), np.array([3, 2]), [[0], []], t_ids, t_vecs)
    assert list(zip(got.qid, got.position, got.tid, got.score)) == [(4, 1, 2, 0), (4, 2, 4, 0), (4, 3, 6, 0), (5, 1, 0, 0), (5, 2, 2, 0)]
    q = spark.createDataFrame([(1, [0.0, 0.0], 3), (2, [1.0, 0.0], 1)], "user_id bigint, features array<double>, k int")
    t = spark.range(500).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"))
    top = top_k_dot(q, t, query_id="user_id", target_id="item_id", max_shared_values=100, target_chunk_rows=100)
    assert sorted((r.user_id, r.position, r.item_id) for r in top.collect()) == [(1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 1, 499)]
