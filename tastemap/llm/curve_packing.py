"""Packing documents into training sequences along a space-filling curve.

Documents with similar words get nearby points in a few dimensions; the Hilbert
curve visits nearby points one after the other, so a sequence holds related
documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.llm.tokens import END_ID, share_tokenizer, text_encoder

DIMENSIONS = 4
CURVE_BITS = 12
HASHED_IDS = 4096
TOKENS_PER_TASK = 4_000_000
MAX_TASKS = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of grid coordinates (0 to 2**bits - 1) along the Hilbert curve."""
    axes = [column.astype(np.uint64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for i, axis in enumerate(axes):
            upper = axis >> np.uint64(bit) & np.uint64(1) == 1
            exchanged = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ exchanged
            axes[0] = axes[0] ^ np.where(upper, low, exchanged) if i else np.where(upper, axis ^ low, axis)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> np.uint64(bit) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | ((axis ^ turned) >> np.uint64(bit) & np.uint64(1))
    return keys


def project(documents: list[np.ndarray]) -> np.ndarray:
    """Grid cells of documents: damped, normalised counts of hashed ids, randomly projected."""
    directions = np.random.default_rng(7).choice([-1.0, 1.0], size=(HASHED_IDS, DIMENSIONS))
    points = np.zeros((len(documents), DIMENSIONS))
    for i, ids in enumerate(documents):
        counts = np.log1p(np.bincount(ids % HASHED_IDS, minlength=HASHED_IDS))
        points[i] = counts @ directions / max(math.sqrt(counts @ counts), 1e-9)
    top = (1 << CURVE_BITS) - 1
    return np.rint((np.tanh(points / 2) + 1) / 2 * top).astype(np.int64)


def pack_along_curve(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     sequence_length: int = 2048, end_id: int = END_ID,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Encode documents, order them along the curve and cut the stream into full sequences.

    Each text's ids are followed by ``end_id``; null texts count as empty.  One
    row per piece of a document: ``doc_id``, ``start`` (its document's ids before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place
    in the sequence) and ``ids`` (packed unsigned 32-bit little-endian).  Every
    sequence is full except the corpus's last one.

    Copies of a text share a curve cell; the key's low bits, a hash of the
    document id, spread them over tasks.  Rows that repeat an id are packed each.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    id_type = docs.schema[doc_id].dataType.simpleString()

    def encode(batches):
        encoder = text_encoder(tokenizer.value)
        # Two bytes hold any id of a smaller vocabulary, which halves what is moved.
        stored_ids = "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            ids = [np.append(np.frombuffer(encoder.encode(value), "<u4"), np.uint32(end_id))
                   for value in batch.column(1).to_pylist()]
            key = hilbert_keys(project(ids), CURVE_BITS).astype(np.int64) << 15 | np.asarray(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(key), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([stored_ids] * len(ids)), pa.array([x.astype(stored_ids).tobytes() for x in ids], pa.binary())],
                ["doc_id", "curve_key", "n_tokens", "id_type", "ids"])

    encoded = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                    F.pmod(F.xxhash64(doc_id), F.lit(1 << 15)).alias("spread"))
        .mapInArrow(encode, f"doc_id {id_type}, curve_key long, n_tokens long, id_type string, ids binary"),
        "curve-encoded")

    # Ranges of the curve with about equal numbers of documents, one per task.  A task
    # streams its range, so beyond MAX_TASKS ranges grow without needing more memory.
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    tasks = min(math.ceil(total / TOKENS_PER_TASK), MAX_TASKS)
    cuts = encoded.approxQuantile("curve_key", [i / tasks for i in range(1, tasks)], 0.1 / tasks) if tasks > 1 else []
    cuts = sorted(set(cuts))
    if cuts:
        ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="curve_key", outputCol="range")
        encoded = ranges.transform(encoded).withColumn("range", F.col("range").cast("int"))
    else:
        encoded = encoded.withColumn("range", F.lit(0))
    before, position = {}, 0
    for row in encoded.groupBy("range").agg(F.sum("n_tokens").alias("n")).orderBy("range").collect():
        before[row["range"]], position = position, position + row["n"]

    def cut(batches):
        at = None
        for batch in batches:
            rows, starts, lengths, ids = [], [], [], []
            sequences, offsets = [], []
            counts = batch.column("n_tokens").to_pylist()
            if at is None and counts:
                at = before[batch.column("range")[0].as_py()]
            for i, (kind, packed) in enumerate(zip(batch.column("id_type").to_pylist(), batch.column("ids").to_pylist())):
                document, start = np.frombuffer(packed, kind).astype("<u4"), 0
                while start < len(document):
                    length = min(len(document) - start, sequence_length - at % sequence_length)
                    rows.append(i)
                    starts.append(start)
                    lengths.append(length)
                    sequences.append(at // sequence_length)
                    offsets.append(at % sequence_length)
                    ids.append(document[start:start + length].tobytes())
                    start, at = start + length, at + length
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(taken), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 batch.column("n_tokens").take(taken), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (encoded.repartitionById(len(cuts) + 1, "range")
            .sortWithinPartitions("curve_key", "doc_id", "ids")
            .mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, "
                             "sequence_id long, offset long, ids binary"))
