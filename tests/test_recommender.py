"""The modelling jobs on a small folder of text files, against values computed here in Python.

All plays, names and aliases are made up for the tests.
"""

import hashlib
import os
import tempfile
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tastemap.operators.training import AlsParams
from tastemap.plans import ingest, modeling, models

PARAMS = AlsParams(max_iter=2, num_user_blocks=2, num_item_blocks=3)
ALIASES = {900: 1, 901: 2}
PLAYS = [(user, artist, 1 + (user * artist) % 7)
         for user in range(1, 25) for artist in [*range(1, 41), 900, 901]
         if (user + artist) % 2 == 0 and (user * 7 + artist * 3) % 5 < 3]


@pytest.fixture(scope="module")
def planted(spark):
    folder = tempfile.mkdtemp(prefix="planted-")
    texts = {"plays": [f"{u} {a} {n}" for u, a, n in PLAYS] + ["not a play"],
             "artists": [f"{a}\tArtist {a}" for a in range(1, 41)],
             "aliases": [f"{a}\t{b}" for a, b in ALIASES.items()]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name + ".txt"), "w") as file:
            file.write("\n".join(lines) + "\n")
    data = os.path.join(folder, "data")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")  # several blocks a file
    ingest.load_text_files(spark, *(os.path.join(folder, name + ".txt") for name in texts), data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    return data, texts


def split_of(play):
    bucket = int(hashlib.md5(("13:%d:%d:%d" % play).encode()).hexdigest()[:8], 16) % 100
    return "train" if bucket < 40 else "validation" if bucket < 80 else "test"


def factors(table):
    return {row["id"]: np.array(row["features"], float) for row in table.collect()}


def ranked(vector, items, candidates):
    return sorted(candidates, key=lambda item: (-(vector @ items[item]), item))


def overlap(fitted, heldout):
    """Mean overlap, scored and skipped listeners of a model."""
    users, items = factors(fitted.user_factors), factors(fitted.item_factors)
    universe = {ALIASES.get(artist, artist) for _, artist, _ in PLAYS} & set(items)
    by_user = defaultdict(lambda: defaultdict(list))
    for play in PLAYS:
        by_user[play[0]][split_of(play)].append(play[1])
    shares, skipped = [], 0
    for user, played in by_user.items():
        held = played[heldout]
        found = ranked(users[user], items, universe - set(played["train"]))[:len(held)] if user in users else []
        if found:
            shares.append(len(set(found) & set(held)) / len(found))
        elif held:
            skipped += 1
    return pytest.approx(np.mean(shares)), len(shares), skipped


def test_text_files_keep_lines_in_order(spark, planted):
    data, texts = planted
    lines = spark.read.parquet(os.path.join(data, "play_count_lines.parquet")).collect()
    assert sorted((r.line_no, r.line) for r in lines) == list(enumerate(texts["plays"], start=1))
    plays = spark.read.parquet(os.path.join(data, "play_counts.parquet")).select("user_id", "artist_id", "play_count")
    assert sorted(map(tuple, plays.collect())) == sorted(PLAYS)


def test_grid_search_flags_the_best_setting(spark, planted):
    found = modeling.als_grid_search(spark, planted[0], (2, 3), (0.1,), (1.0,), params=PARAMS).collect()
    for row in found:
        fitted = models.train_split_model(spark, planted[0], replace(PARAMS, rank=row.rank, reg_param=0.1, alpha=1.0))
        assert (row.mean_overlap, row.n_users, row.n_skipped) == overlap(fitted, "validation")
    assert [r.rank for r in found if r.best] == [min(found, key=lambda r: (-r.mean_overlap, r.rank)).rank]


def test_new_artists_for_every_listener(spark, planted):
    found = defaultdict(list)
    for row in modeling.recommend_all_users(spark, planted[0], params=PARAMS).orderBy("position").collect():
        found[row.user_id].append(row.artist_id)
    fitted = models.all_plays_model(spark, planted[0], replace(PARAMS, rank=10))
    users, items = factors(fitted.user_factors), factors(fitted.item_factors)
    played = defaultdict(set)
    for user, artist, _ in PLAYS:
        played[user].add(ALIASES.get(artist, artist))
    assert found == {user: ranked(vector, items, set(items) - played[user])[:10] for user, vector in users.items()}
