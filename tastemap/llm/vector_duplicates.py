"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.components import connected_components, local_roots
from tastemap.llm.storage import stored

SAMPLE_VECTORS = 10_000
KEY_BITS = 16
MOST_KEY_BITS = 30
LEAST_KEY_BITS = 8
TABLES = 20
MOST_TABLES = 64
FOUND = 0.999
ROWS_AT_ONCE = 512
BLOCK_ROWS = 8_192


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation under which the signs of the sample's coordinates lose little.

    Principal directions are rotated at random, then signs and rotation are
    fitted to each other in turn.  Coordinates of near-equal variance keep each
    bit balanced.
    """
    _, directions = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))
    projected = sample @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(steps):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ codes)
        rotation = left @ right
    return directions @ rotation


def hamming_keys(vectors: np.ndarray, center: np.ndarray, rotation: np.ndarray, width: int) -> np.ndarray:
    """The substrings of ``width`` bits of each vector's binary code, one for each table."""
    bits = (vectors - center) @ rotation >= 0
    weights = 1 << np.arange(width)
    return np.stack([bits[:, start:start + width] @ weights for start in range(0, bits.shape[1] - width + 1, width)],
                    axis=1).astype(np.uint32)


def trial_links(sample: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors that tables are tried on: made ones, and the sample's own.

    A made pair is a vector and the point on the arc to the next vector where their
    cosine is just ``threshold``.  Of the sample's links, each vector gives its weakest.
    """
    following = np.roll(sample, -1, axis=0)
    aside = following - (sample * following).sum(axis=1, keepdims=True) * sample
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    apart = length[:, 0] > 1e-6
    made = threshold * sample[apart] + max(0.0, 1 - threshold ** 2) ** 0.5 * aside[apart] / length[apart]
    left, right = [], []
    for start in range(0, len(sample), ROWS_AT_ONCE):
        cosines = sample[start:start + ROWS_AT_ONCE] @ sample.T
        cosines[cosines < threshold] = np.inf
        rows = np.arange(len(cosines))
        cosines[rows, start + rows] = np.inf
        weakest = cosines.argmin(axis=1)
        linked = np.isfinite(cosines[rows, weakest])
        left.append(start + rows[linked])
        right.append(weakest[linked])
    pairs = [(sample[apart], made), (sample[np.concatenate(left)], sample[np.concatenate(right)])]
    return [pair for pair in pairs if len(pair[0])]


def learn_tables(sample: np.ndarray, center: np.ndarray, threshold: float, vectors: int = 0
                 ) -> tuple[list[np.ndarray], int, int]:
    """Rotations, key width and number of tables that find nearly all trial links.

    Keys are wide enough for about four times as many buckets as there are ``vectors``
    in all, so that buckets don't fill up as the table grows.
    The closer all vectors lie to a common direction, the less a link stands out
    from other pairs: then more tables are taken, and shorter keys where those
    don't do.  Where no keys do, the width is 0: all vectors share one bucket.
    """
    trials = trial_links(sample, threshold)
    widest = min(max(KEY_BITS, 2 * math.ceil(math.log2(max(vectors, 1)) / 2) + 2), MOST_KEY_BITS, sample.shape[1])
    rotations: list[np.ndarray] = []
    equal: list[list[np.ndarray]] = []
    for width in range(widest, LEAST_KEY_BITS - 1, -2) if trials else ():
        missed = [np.ones(len(left), bool) for left, _ in trials]
        for table in range(MOST_TABLES):
            number, part = divmod(table, sample.shape[1] // width)
            if number == len(rotations):
                rotations.append(learn_rotation(sample - center, number))
                equal.append([((left - center) @ rotations[-1] >= 0) == ((right - center) @ rotations[-1] >= 0)
                              for left, right in trials])
            for misses, bits in zip(missed, equal[number]):
                misses &= ~bits[:, part * width:(part + 1) * width].all(axis=1)
            if table + 1 >= TABLES and all(misses.mean() <= 1 - FOUND for misses in missed):
                return rotations[:number + 1], width, table + 1
    return [], 0, 1


def links_in_bucket(vectors: np.ndarray, keys: np.ndarray, copies: np.ndarray, blocks: np.ndarray, between: bool,
                    table: int, threshold: float):
    """Links of one bucket: counts per row of links new in this table, and roots.

    A pair that also shares a key of an earlier table was counted there.  Where
    two blocks of a large bucket meet, only pairs ``between`` them count: those within
    a block are counted where the block meets itself.
    """
    counts = np.zeros(len(vectors), np.int64)

    def links(_):
        for start in range(0, len(vectors), ROWS_AT_ONCE):
            near = vectors[start:start + ROWS_AT_ONCE] @ vectors.T >= threshold
            left, right = np.nonzero(near)
            left += start
            left, right = left[left != right], right[left != right]
            new = blocks[left] != blocks[right] if between else np.ones(len(left), bool)
            for earlier in range(table):
                new &= keys[left, earlier] != keys[right, earlier]
            np.add.at(counts, left[new], copies[right[new]])
            yield left, right

    return local_roots(len(vectors), links), counts


def near_duplicate_vectors(table: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding",
                           threshold: float = 0.95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether that is its own).  Vectors that are null, zero, or hold null or
    non-finite components link with nothing, nor do vectors of different length.

    Rotations are fitted on at most 10,000 distinct vectors.  Every distinct
    vector is then entered in 20 or more tables under substrings of its codes;
    vectors that share a bucket are compared by their original components.  The
    tables are as many, and their keys as short, as it takes to find 99.9 % of the
    sample's links and of pairs just at the threshold (see :func:`learn_tables`).
    Identical vectors are entered once, with their number.  A bucket of more than
    ``block_rows`` vectors is cut into blocks, and each pair of blocks is a group of
    its own, so no task holds a whole large bucket and no link is lost.
    """
    id_type = table.schema[vec_id].dataType.simpleString()
    vectors = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Adding zero turns -0.0 into 0.0, so equal vectors have equal bytes.
    vectors = stored(vectors.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))))
                     .withColumn("copy_of", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)),
                     "vectors")
    distinct = stored(
        vectors.where("vector is not null").groupBy("copy_of")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.xxhash64("copy_of")), "distinct-vectors")

    sizes = distinct.agg(F.max(F.size("vector")), F.count("*")).first()
    if not sizes[1]:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    dimensions = sizes[0]

    def matrix(column) -> np.ndarray:
        """Unit vectors, shorter ones filled up with zeros."""
        rows = np.zeros((len(column), dimensions))
        for i, values in enumerate(column):
            rows[i, :len(values)] = values
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    sample = matrix([row[0] for row in distinct.orderBy("node").limit(SAMPLE_VECTORS).select("vector").collect()])
    center = sample.mean(axis=0)
    rotations, width, tables = learn_tables(sample, center, threshold, sizes[1])

    def enter(batches):
        for batch in batches:
            values = batch.column("vector")
            rows = matrix(values.to_pylist())
            keys = (np.concatenate([hamming_keys(rows, center, rotation, width) for rotation in rotations],
                                   axis=1)[:, :tables] if width else np.zeros((len(rows), tables), np.uint32))
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            codes = pa.array([row.tobytes() for row in keys], pa.binary())
            lengths = np.array([len(x) for x in values], np.int64)
            buckets = (lengths[:, None] << 40) + (np.arange(keys.shape[1]) << 32) + keys
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(buckets), pa.list_(pa.int64())), batch.column("node"), batch.column("copies"), codes, packed],
                ["buckets", "node", "copies", "codes", "vector"])

    def compare(batches):
        held: list[pa.RecordBatch] = []
        group = None

        def found():
            rows = pa.Table.from_batches(held).combine_chunks()
            if len(rows) < 2:
                return
            units = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(rows), -1)
            codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint32).reshape(len(rows), -1)
            number = rows["bucket"][0].as_py() >> 32 & 0xFF
            roots, counts = links_in_bucket(units, codes, rows["copies"].to_numpy(), rows["block"].to_numpy(),
                                            rows["low"][0] != rows["high"][0], number, threshold)
            linked = np.flatnonzero((counts > 0) | (roots != np.arange(len(roots))))
            if len(linked):
                nodes = rows["node"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(nodes[roots[linked]]), pa.array(counts[linked])],
                    ["a", "b", "links"])

        for batch in batches:
            groups = np.stack([batch.column(name).to_numpy() for name in ("bucket", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero(np.diff(groups, axis=0).any(axis=1)) + 1).tolist(), len(groups)]
            for start, end in itertools.pairwise(cuts):
                if start == end:
                    continue
                if held and group != tuple(groups[start]):
                    yield from found()
                    held = []
                group = tuple(groups[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield from found()

    entered = stored(
        distinct.select("node", "copies", "vector")
        .mapInArrow(enter, "buckets array<long>, node long, copies long, codes binary, vector binary"), "vector-codes")
    large = (entered.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
             .where(F.col("count") > block_rows)
             .select("bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    links = stored(
        entered.select(F.explode("buckets").alias("bucket"), "node", "copies", "codes", "vector")
        .join(F.broadcast(large), "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod("node", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "node", "copies", "codes", "vector")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "node")
        .mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(links)
    classes = (distinct.select("copy_of", "node", "first_id", "copies").join(counts, "node", "left")
               .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select(
        "copy_of", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (vectors.select("vec_id", F.when(F.col("vector").isNotNull(), F.col("copy_of")).alias("copy_of"))
            .join(classes, "copy_of", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast(id_type).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
