"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.components import connected_components, local_roots
from tastemap.llm.storage import stored

BITS = 64
PIVOTS = 16
BLOCK_ROWS = 32_768


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half of the shingle hashes have it.  ASCII letters
    are lower-cased; a text shorter than a shingle is one shingle, a text without
    words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - width + 1)
    # Every eighth bit is counted at once, in the eight bytes of a word; a byte holds up to 255.
    each_byte = np.uint64(0x0101010101010101)
    groups = np.arange(0, len(hashes), 255)
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & each_byte, groups)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def linked_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Roots of rows (sorted by key) that link, directly or not, within their key.

    The pivot table holds every fingerprint's distance to fixed reference
    fingerprints.  Two fingerprints within ``max_bits`` of each other can't be
    further apart than that in any column, so pairs with a larger difference are
    discarded and only the survivors are compared.
    """
    references = np.random.default_rng(11).integers(0, 1 << 63, PIVOTS, dtype=np.uint64) * np.uint64(2)
    table = [np.bitwise_count(prints ^ pivot).astype(np.int8) for pivot in references]
    group_ends = np.searchsorted(keys, keys, side="right")

    def links(roots):
        rows, distance = np.arange(len(keys)), 1
        while len(rows := rows[rows + distance < group_ends[rows]]):
            left = rows[roots[rows] != roots[rows + distance]]
            for column in table:
                left = left[np.abs(column[left] - column[left + distance]) <= max_bits]
            left = left[np.bitwise_count(prints[left] ^ prints[left + distance]) <= max_bits]
            if len(left):
                yield left, left + distance
            distance += 1

    return local_roots(len(keys), links)


def link_fingerprints(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Components of distinct fingerprints (column ``fingerprint``) linked within ``max_bits``.

    The bits are cut into ``max_bits + 2`` blocks.  Fingerprints that differ in at
    most ``max_bits`` bits agree in at least two blocks, so each pair that links
    meets under one of the keys made of two blocks; each key is a group, compared
    by its pivot table.  A group sends out one link per member, never its pairs.
    A key of more than ``block_rows`` fingerprints is cut into blocks and each two
    blocks are a group of their own, so no task holds a whole large key.
    Returns ``node`` and ``component`` for fingerprints that link.
    """
    bounds = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(low, (1 << high - low) - 1, high - low) for low, high in itertools.pairwise(bounds)]
    keys = [
        F.xxhash64(F.lit(number), *(F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask))
                                    for low, mask, _ in pair))
        for number, pair in enumerate(itertools.combinations(blocks, 2))]

    def links(batches):
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))])
                held = rows if held is None else np.concatenate([held, rows], axis=1)
                if not held.shape[1]:
                    continue
                ready = int(np.searchsorted(held[0], held[0, -1]))  # the last key may go on
            elif held is None:
                return
            else:
                ready = held.shape[1]
            if ready:
                found, held = held[:, :ready], held[:, ready:]
                roots = linked_within(found[0], found[1].view(np.uint64), max_bits)
                nodes = np.flatnonzero(roots != np.arange(ready))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[1][nodes]), pa.array(found[1][roots[nodes]])], ["a", "b"])

    entries = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = (entries.groupBy("key").count().where(F.col("count") > block_rows)
             .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    met = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return connected_components(
        entries.join(large, "key", "left")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
        .withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("key", F.when(F.col("blocks").isNull(), F.col("key")).otherwise(met))
        .repartition("key").sortWithinPartitions("key").select("key", "fingerprint")
        .mapInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns per row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest document id reachable over links.  Texts that
    are null or have no words share fingerprint zero.  A row without an id gets
    its group's smallest id, null if no row of the group has one.  Rows that
    repeat an id are each returned.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def fingerprints(batches):
        for batch in batches:
            found = np.array([fingerprint(value, shingle_words) for value in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    prints = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
        .mapInArrow(fingerprints, f"doc_id {id_type}, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = link_fingerprints(distinct, max_bits)
    classes = (distinct.join(components, distinct["fingerprint"] == components["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(classes.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, with the smallest id of each group of near duplicates.

    Rows that repeat an id are one document and stay or go together.  Rows
    without an id stay if no row of their group has one.
    """
    groups = near_duplicates(docs, doc_id=doc_id, text=text, shingle_words=shingle_words, max_bits=max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs[doc_id].eqNullSafe(first["_first"]), "left_semi")
