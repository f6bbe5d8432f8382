import re

import numpy as np
import pytest
import xxhash

from tastemap.llm.components import connected_components
from tastemap.llm.simhash import keep_one_per_group, link_fingerprints, linked_within, near_duplicates
from tastemap.llm.vector_duplicates import near_duplicate_vectors


def smallest_reachable(n, links):
    roots = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(roots[a], roots[b])
            changed |= roots[a] != low or roots[b] != low
            roots[a] = roots[b] = low
    return roots


def fingerprint_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(70, 99)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 61)} | {i: 70 for i in [*range(70, 99), 100]}


def test_pivot_table_loses_no_link():
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (400, 3)).astype(np.uint64)
    prints = random.choice(base, 400) ^ np.bitwise_xor.reduce(flips, axis=1)
    keys = np.sort(random.integers(0, 5, 400))
    links = [(i, j) for i in range(400) for j in range(i) if keys[i] == keys[j]
             and (prints[i] ^ prints[j]).item().bit_count() <= 4]
    assert links and linked_within(keys, prints, 4).tolist() == smallest_reachable(400, links)


def test_large_keys_lose_no_link_when_cut_into_blocks(spark):
    random = np.random.default_rng(6)
    prints = sorted({int(base) ^ 1 << int(bit) for base in random.integers(0, 1 << 62, 5) for bit in random.integers(0, 60, 12)})
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    whole = sorted(link_fingerprints(table, 4).collect())
    assert whole and sorted(link_fingerprints(table, 4, block_rows=3).collect()) == whole


def test_near_duplicates_match_comparing_all_pairs(documents):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(30):
        text = list(random.choice(words, 150))
        for _ in range(4):
            rows.append((len(rows), " ".join(text)))
            text[random.integers(150)] = "Changed"
    prints = [fingerprint_by_definition(text) for _, text in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = near_duplicates(documents(rows), shingle_words=4, max_bits=4).orderBy("doc_id").collect()
    assert [row["fingerprint"] for row in found] == [f"{x:016x}" for x in prints]
    assert links and [row["component_id"] for row in found] == smallest_reachable(len(rows), links)


def test_odd_documents_keep_one_of_each_group(odd_documents, documents):
    kept = keep_one_per_group(odd_documents, shingle_words=4, max_bits=4)
    assert kept.columns == odd_documents.columns
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 1, 2, 5, 7, 7]
    assert keep_one_per_group(documents([])).count() == 0


def test_vectors_match_comparing_all_pairs(spark):
    random = np.random.default_rng(5)
    vectors = []
    for _ in range(60):
        center = random.normal(size=32)
        vectors += [(center + random.normal(size=32) * 0.1).tolist() for _ in range(random.integers(1, 6))]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], []]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table).orderBy("vec_id").toPandas()
    assert near_duplicate_vectors(table, block_rows=2).orderBy("vec_id").toPandas().equals(found)
    links = found["n_links"].to_numpy()
    assert (links[len(vectors):] == 0).all() and found["kept"][len(vectors):].all()
    expected = near.sum(axis=1)
    assert (links[:len(vectors)] <= expected).all() and links.sum() >= 0.98 * expected.sum()
    assert (found["kept"] == (found["vec_id"] == found["component_id"])).all()
    assert near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [0.7, 0.9])
def test_vectors_with_a_common_direction_keep_their_links(spark, shared):
    # Made-up pairs, most of them just above the threshold, whose mean cosine with all others is ``shared``.
    random = np.random.default_rng(7)

    def units(rows):
        return rows / np.linalg.norm(rows, axis=-1, keepdims=True)

    common = units(random.normal(size=64))
    first = units(shared ** 0.5 * common + (1 - shared) ** 0.5 * units(random.normal(size=(1500, 64))))
    vectors = np.concatenate([first, units(first + 0.31 * units(random.normal(size=first.shape)))])
    near = vectors @ vectors.T >= 0.95
    np.fill_diagonal(near, False)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    links = near_duplicate_vectors(table, block_rows=1000).agg({"n_links": "sum"}).first()[0]
    assert near.sum() > 1000 and 0.99 * near.sum() <= links <= near.sum()
