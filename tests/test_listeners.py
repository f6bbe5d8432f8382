"""Runaway play counts and listener churn."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tastemap.plans import charts, listeners

CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)
PLAYS = "user_id long, artist_id long, play_count long, reported_at timestamp, received_at timestamp"


def test_runaway_and_clean_plays_are_all_plays(spark):
    counts = {1: [1, 2, 3, 201, 200], 2: [5000], 3: [0, -4], 4: [7, 7, 700, 701, 701, 7], 5: [2**62, 1, 1]}
    rows = [(user, 9, n, None, CUTOFF) for user, values in counts.items() for n in values]
    runaway, clean = listeners.separate_runaway_plays(spark.createDataFrame(rows, PLAYS), 100)
    found = sorted((r["user_id"], r["play_count"], r["usual_count"]) for r in runaway.collect())
    assert found == [(4, 701, 7), (4, 701, 7), (5, 2**62, 1)]
    kept = [(r["user_id"], r["play_count"]) for r in clean.collect()]
    assert sorted(kept + [r[:2] for r in found]) == sorted((r[0], r[2]) for r in rows)


def test_scaled_counts_have_the_same_runaway_plays(spark):
    rows = [(1, i, n, None, CUTOFF) for i, n in enumerate([1, 1, 2, 50, 101, 102, 5000])]
    found = [{r["artist_id"] for r in listeners.separate_runaway_plays(
        spark.createDataFrame([(u, a, n * scale, *t) for u, a, n, *t in rows], PLAYS), 50)[0].collect()}
        for scale in (1, 2, 37)]
    assert found == [{6}] * 3


def test_a_week_without_an_artist_breaks_its_previous_position(spark):
    def week(n, artist, users):
        time = datetime(2025, 1, 6, tzinfo=timezone.utc) + timedelta(weeks=n)
        return [(u, artist, 1, time, time) for u in range(users)]

    rows = week(0, 1, 3) + week(0, 2, 2) + week(1, 2, 2) + week(2, 1, 1) + week(2, 2, 2) + week(2, 3, 1)
    chart = charts.weekly_positions(spark.createDataFrame(rows, PLAYS), 2).orderBy("week_start", "position")
    assert [tuple(r)[1:] for r in chart.collect()] == [
        (1, 1, 3, 3, None, 1, 1), (2, 2, 2, 2, None, 2, 1), (1, 2, 2, 2, 2, 1, 2),
        (1, 2, 2, 2, 1, 1, 3), (2, 1, 1, 1, None, 1, 2)]


@pytest.fixture(scope="module")
def listening(spark, tmp_path_factory):
    """Made-up plays of 1,500 listeners with steady rates, some of whom will be silent by chance."""
    rng = np.random.default_rng(5)
    rows = []
    for user, rate in enumerate(rng.lognormal(-3.5, 1, 1500)):
        for day in rng.uniform(0, 600, rng.poisson(rate * 600)):
            time = CUTOFF + timedelta(days=float(day) - 500)
            rows.append((user, 1, 1, time, time + timedelta(hours=float(rng.exponential(12)))))
    folder = str(tmp_path_factory.mktemp("listening"))
    spark.createDataFrame(rows, PLAYS).write.parquet(folder + "/play_counts.parquet")
    return folder, rows


def test_churn_probabilities_rank_and_fit_what_happened(spark, listening):
    rows = listeners.listener_churn(spark, listening[0]).toPandas()
    churned = rows["churned"].to_numpy()

    def ranked_right(score):
        differences = score[churned][:, None] - score[~churned][None, :]
        return (differences > 0).mean() + (differences == 0).mean() / 2

    assert ranked_right(rows["churn_probability"].to_numpy()) >= ranked_right(-rows["n_plays"].to_numpy()) - 0.02
    assert abs(rows["churn_probability"].mean() - churned.mean()) < 0.05


def test_unknown_plays_change_no_probability(spark, listening, tmp_path):
    folder, rows = listening
    known = [r for r in rows if r[3] < CUTOFF and r[4] < CUTOFF]
    late = [(r[0], 1, 1, r[3], CUTOFF) for r in known[::3]]
    spark.createDataFrame(known + late, PLAYS).write.parquet(str(tmp_path / "play_counts.parquet"))
    before = {r["user_id"]: r["churn_probability"] for r in listeners.listener_churn(spark, folder).collect()}
    after = {r["user_id"]: r["churn_probability"] for r in listeners.listener_churn(spark, str(tmp_path)).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[user] - after[user]) < 1e-6 for user in before)


def test_nobody_to_learn_from(spark, tmp_path):
    time = CUTOFF - timedelta(days=3)
    spark.createDataFrame([(1, 1, 1, time, time)], PLAYS).write.parquet(str(tmp_path / "play_counts.parquet"))
    assert [tuple(r) for r in listeners.listener_churn(spark, str(tmp_path)).collect()] == [(1, 1, 3, 0.5, True)]
