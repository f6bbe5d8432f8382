"""Catalog and alias operators against brute-force Python versions.

Names and ids in the small cases are made up for the tests.
"""

import itertools
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tastemap.functions.names import normalize_name_py
from tastemap.operators.activity import global_rank
from tastemap.operators.aliases import cycle_members, resolve_chains
from tastemap.operators.catalog import display_names, lookup_by_name, name_conflicts, suggest_aliases
from tastemap.sources import tables


def walk(mapping, start):
    seen, cur, hops = [start], start, 0
    while cur in mapping and mapping[cur] != cur:
        cur = mapping[cur]
        hops += 1
        if cur in seen:
            cycle = seen[seen.index(cur):]
            return min(cycle), None, True
        seen.append(cur)
    return cur, hops, False


def test_alias_chains_and_cycles(spark):
    mapping = {1: 2, 2: 3, 3: 4, 5: 5, 6: 7, 7: 6, 8: 6, 9: 10, 10: 11, 11: 9, 12: 9, 20: 21}
    aliases = spark.createDataFrame(list(mapping.items()), "alias_id bigint, canonical_id bigint")
    got = {r.alias_id: (r.final_id, r.hops, r.in_cycle) for r in resolve_chains(aliases).collect()}
    assert got == {a: walk(mapping, a) for a in mapping}
    members = sorted(r.alias_id for r in cycle_members(aliases).collect())
    assert members == [6, 7, 9, 10, 11]


def test_normalisation():
    # Full-width letters, a non-breaking space, case folding and spacing are ignored.
    assert normalize_name_py("  The  ＦＯＸＥＳ ") == "the foxes"
    assert normalize_name_py("Straße") == "strasse"
    assert normalize_name_py("Café") != normalize_name_py("Cafe")
    assert normalize_name_py('"Quoted"') == '"quoted"'


def test_conflicts_and_lookup_match_python(spark, small_dir):
    names = display_names(tables.artist_lines(spark, small_dir))
    pdf = names.toPandas()
    pdf["norm"] = pdf["name"].map(normalize_name_py)
    want = {}
    for norm, group in pdf[pdf.norm != ""].groupby("norm"):
        if len(group) >= 2:
            want[norm] = sorted(group.artist_id.tolist())
    got = {r.norm_name: list(r.artist_ids) for r in name_conflicts(names).collect()}
    assert got == want
    some = next(iter(want)) if want else pdf.norm.iloc[0]
    aliases = spark.createDataFrame([], "alias_id bigint, canonical_id bigint")
    hits = sorted(r.artist_id for r in lookup_by_name(names, aliases, "  " + some.upper() + " ").collect())
    assert hits == sorted(pdf[pdf.norm == some].artist_id.tolist())
    assert lookup_by_name(names, aliases, "   ").count() == 0


def test_global_rank_is_a_total_order(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"artist_id": np.arange(500), "plays": rng.integers(0, 20, 500)})
    df = spark.createDataFrame(pdf).repartition(7)
    ranked = global_rank(df, [F.desc("plays"), F.asc("artist_id")], "rank", n_partitions=5)
    got = ranked.toPandas().sort_values("rank")
    want = pdf.sort_values(["plays", "artist_id"], ascending=[False, True])
    assert got["rank"].tolist() == list(range(1, 501))
    assert got["artist_id"].tolist() == want["artist_id"].tolist()


def within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_alias_suggestions_match_comparing_all_names(spark):
    random = np.random.default_rng(8)
    names = ["".join(random.choice(list("abé"), random.integers(3, 8))) for _ in range(150)]
    rows = [(i, name.upper(), int(random.integers(0, 20)), name) for i, name in enumerate(names)]
    expected = {}
    for artist, _, plays, name in rows:
        above = [row for row in rows if (-row[2], row[0]) < (-plays, artist)]
        near = [row for row in above if row[3] == name] or [
            row for row in above if min(len(row[3]), len(name)) >= 5 and within_one_edit(row[3], name)]
        if near:
            best = min(near, key=lambda row: (-row[2], row[0]))
            expected[artist] = (name.upper(), plays, *best[:3], best[3] == name)
    found = suggest_aliases(spark.createDataFrame(rows, "artist_id long, name string, plays long, norm_name string"))
    assert expected and {row[0]: tuple(row[1:]) for row in found.collect()} == expected
