"""Serving, similar artists and model refresh on small made-up factor tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastemap.operators.ranking import top_k_dot


def test_similar_items_symmetric_and_exclude_self(spark):
    rng = np.random.default_rng(8)
    vecs = rng.normal(size=(60, 4))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)],
                                  "id bigint, features array<double>")
    queries = items.select(F.col("id").alias("artist_id"), "features", F.lit(59).alias("k"),
                           F.array("id").alias("self"))
    top = top_k_dot(queries, items, query_id="artist_id", target_id="similar_id",
                    exclude_col="self").collect()
    sims = {(r.artist_id, r.similar_id): r.score for r in top}
    assert all(a != b for a, b in sims)
    assert len(sims) == 60 * 59
    assert all(sims[(a, b)] == sims[(b, a)] for a, b in sims)


class _Model:
    def __init__(self, users, items):
        self.user_factors, self.item_factors = users, items


def test_request_edge_cases(spark, small_dir):
    from tastemap.plans.modeling import answer_requests

    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(50, [3.0, 0.0]), (7, [2.0, 2.0]), (9, [0.0, 1.0])],
                                  "id bigint, features array<float>")
    # Made-up requests: a copy, a default n, n = 0, no user, an unknown user, a large n.
    reqs = spark.createDataFrame(
        [(100, 1, None, 2), (100, 1, None, 2), (101, 2, None, None), (102, 1, None, 0),
         (103, None, None, 3), (104, 99, None, 3), (105, 2, None, 500)],
        "request_id bigint, user_id bigint, requested_at timestamp, n_items int")
    answers, unanswered = answer_requests(spark, small_dir, reqs, _Model(users, items))
    got = sorted((r.request_id, r.position, r.artist_id) for r in answers.collect())
    assert got == [(100, 1, 50), (100, 2, 7),
                   (101, 1, 7), (101, 2, 9), (101, 3, 50),
                   (105, 1, 7), (105, 2, 9), (105, 3, 50)]
    reasons = {r.request_id: r.reason for r in unanswered.collect()}
    assert reasons == {102: "nonpositive_n", 103: "null_user", 104: "no_factor"}
    named = {r.artist_id: r.name_source for r in answers.collect()}
    assert named[50] == "direct"
