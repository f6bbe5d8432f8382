import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tastemap.llm.order_minhash import fingerprint_documents, likeness


def spark_hash(*values):
    """Spark's xxhash64 of strings and whole numbers, as a signed number."""
    seed = 42
    for value in values:
        content = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(content, seed)
    return seed - (seed >> 63 << 64)


def fingerprint_by_definition(text, slots=64):
    """Each slot's two minima, chosen by going through all runs of two words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    if not words:
        return "0" * 4 * slots
    place = (1 << 28) - 1
    seen, entries = Counter(), []
    for i in range(len(words)):
        run = spark_hash(*(spark_hash(word) for word in reversed(words[max(0, i - 1):i + 1]))) & ~place
        entries.append((spark_hash(run, seen[run]) & ~place if seen[run] else run, i))
        seen[run] += 1
    digits = []
    for slot in range(slots):
        start = (slot - slots // 2) * (1 << 64) // slots
        nearest = sorted(entries, key=lambda entry: (entry[0] - start) % (1 << 64))
        minima = [nearest[0], nearest[1 % len(nearest)]]
        ordered = sorted(minima, key=lambda entry: entry[1])
        digits.append(f"{spark_hash(*(entry[0] for entry in ordered)) & 0xFFFF:04x}")
    return "".join(digits)


def test_fingerprints_match_their_definition(documents, odd_documents):
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice(["a", "b", "cé", "D."], n)) for n in (1, 2, 3, 40, 300)]
    rows = odd_documents.where("text is null or length(text) < 1000").unionByName(
        documents([(100 + i, text) for i, text in enumerate(texts)]))
    found = sorted((row["doc_id"] or 0, row["n_chars"], row["fingerprint"]) for row in fingerprint_documents(rows).collect())
    assert found == sorted((row["doc_id"] or 0, len(row["text"] or ""), fingerprint_by_definition(row["text"]))
                           for row in rows.collect())
    assert fingerprint_documents(odd_documents).count() == odd_documents.count()
    assert fingerprint_documents(odd_documents.limit(0)).count() == 0


def test_likeness_falls_with_edits_and_with_changed_order(documents):
    words = [f"w{i}" for i in range(2000)]
    changed = [*words]
    changed[::100] = ["x"] * 20
    turned = words[1000:] + words[:1000]
    other = [f"v{i}" for i in range(2000)]
    rows = documents([(i, " ".join(text)) for i, text in enumerate([words, changed, turned, words[:1000] + other[:1000], other])])
    prints = fingerprint_documents(rows)
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    near = [row[0] for row in prints.join(first).orderBy("doc_id").select(likeness(F.col("first"), F.col("fingerprint"))).collect()]
    assert near[0] == 1 and near[4] == 0
    # One changed word in a hundred changes two runs: 98 in 102 are common, and a slot needs two common ones.
    assert near[1] == pytest.approx((98 / 102) ** 2, abs=0.14)
    assert near[2] == pytest.approx(0.5, abs=0.2)  # all runs of words are kept, but half of the pairs change order
    assert 0 < near[3] < 0.35
