"""A hand-checked case: alias correction, user totals, evaluation and naming.

Users, artists and names are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tastemap.operators import activity, catalog, evaluation
from tastemap.operators.aliases import canonicalize

ROWS = [  # user, artist, plays, split
    (1, 10, 5, "train"), (1, 11, 2, "train"), (1, 20, 4, "validation"), (1, 30, 3, "validation"),
    (2, 11, 9, "train"), (2, 20, 1, "train"), (2, 10, 2, "validation"), (2, 40, 1, "validation"),
    (2, 40, 2, "validation"), (3, 30, 7, "train"), (3, 21, 8, "validation"), (3, 50, 1, "test"),
    (4, 10, 6, "validation"),
]


@pytest.fixture
def case(spark):
    splits = spark.createDataFrame(ROWS, "user_id bigint, artist_id bigint, play_count bigint, split string")
    aliases = spark.createDataFrame([(11, 10), (21, 20), (30, 30), (12, 11)],
                                    "alias_id bigint, canonical_id bigint")
    names = spark.createDataFrame([(10, "Alpha"), (20, "Beta"), (30, "Gamma"), (40, "Delta")],
                                  "artist_id bigint, name string")
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [1.0])], "id bigint, features array<double>")
    items = spark.createDataFrame([(10, [9.0]), (11, [8.0]), (20, [7.0]), (30, [6.0])],
                                  "id bigint, features array<double>")
    return splits, aliases, names, users, items


def test_top_users_truncate_mean(case):
    splits, aliases, *_ = case
    stats = activity.user_stats(canonicalize(splits, aliases))
    report = activity.top_listener_report(stats, 3).collect()
    assert [(r.user_id, r.total_plays, r.mean_plays_int) for r in report] == \
        [(3, 16, 5), (2, 15, 3), (1, 14, 3)]
    assert report[2].line == "User 1 has a total play count of 14 and a mean play count of 3"


def test_canonicalize_keeps_rows(case):
    splits, aliases, *_ = case
    fixed = canonicalize(splits, aliases, keep_raw="raw_artist_id")
    assert fixed.count() == len(ROWS)
    universe = sorted(r.artist_id for r in fixed.select("artist_id").distinct().collect())
    assert universe == [10, 20, 30, 40, 50]


def test_evaluation(case):
    splits, aliases, _, users, items = case
    universe = canonicalize(splits, aliases).select("artist_id").distinct()
    top = evaluation.top_x_per_user(splits, universe, users, items, "validation")
    got = {(r.user_id, r.position): r.artist_id for r in top.collect()}
    assert got == {(1, 1): 20, (1, 2): 30, (2, 1): 10, (2, 2): 30, (3, 1): 10}
    per_user = evaluation.user_overlap(top, splits, "validation")
    overlap = {r.user_id: (r.x, r.n_predicted, r.n_hits, r.overlap) for r in per_user.collect()}
    assert overlap == {1: (2, 2, 2, 1.0), 2: (3, 2, 1, 0.5), 3: (1, 1, 0, 0.0)}
    summary = evaluation.summarize(per_user, splits, "validation").first()
    assert (summary.mean_overlap, summary.n_users, summary.n_skipped) == (0.5, 3, 1)


def test_names_direct_alias_missing(case, spark):
    _, aliases, names, *_ = case
    ids = spark.createDataFrame([(10,), (11,), (20,), (50,), (12,)], "artist_id bigint")
    got = {r.artist_id: (r.name, r.name_source)
           for r in catalog.resolve_names(ids, names, aliases).collect()}
    assert got == {10: ("Alpha", "direct"), 11: ("Alpha", "alias"), 20: ("Beta", "direct"),
                   50: (None, "missing"), 12: (None, "missing")}


def test_empty_heldout_gives_null_mean(case, spark):
    splits, aliases, _, users, items = case
    universe = splits.select("artist_id").distinct()
    none = splits.where(F.col("split") == "train")
    summary = evaluation.evaluate(none, universe, users, items, "validation").first()
    assert summary.mean_overlap is None and summary.n_users == 0 and summary.n_skipped == 0
