"""Token files: encoded documents in id order, packed with Simple-8b.

A token table is a folder of Parquet files.  Each row is a block of whole
documents: ``shard`` and ``block`` give its place, ``first_id`` is the number
of ids before it in its shard, ``doc_ids`` and ``lengths`` say which documents
it holds, and ``words`` with ``escapes`` hold their ids.  Any block can be found
by its offset and decoded alone, with array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.simple8b import pack, unpack
from tastemap.llm.tokens import END_ID, share_tokenizer, text_encoder

BLOCK_IDS = 1 << 16


def write_token_files(docs: DataFrame, path: str, *, doc_id: str = "doc_id", text: str = "text",
                      tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending document order.

    Null texts count as empty.  Null ids come first; rows that repeat an id are
    kept, ordered by text.  Blocks close at 65,536 ids, later only for a longer
    document, which stays whole.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    id_type = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    schema = (f"shard int, block int, first_id long, doc_ids array<{id_type}>, lengths array<long>, "
              "words binary, escapes binary")

    def encode(batches):
        encoder, shard = text_encoder(tokenizer.value), TaskContext.get().partitionId()
        block = first_id = size = 0
        ids, texts = [], []

        def row():
            values = np.frombuffer(b"".join(texts), "<u4")
            words, escapes = pack(values)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first_id": first_id, "doc_ids": ids,
                "lengths": [len(x) // 4 for x in texts],
                "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes()}],
                schema=arrow)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())),
                ("words", pa.binary()), ("escapes", pa.binary())])
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(key)
                texts.append(encoder.encode(value) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    block, first_id, size, ids, texts = block + 1, first_id + size, 0, [], []
        if ids:
            yield row()

    (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.col("text").cast("binary"))
     .mapInArrow(encode, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table into one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (packed unsigned 32-bit little-endian).
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written shard; their sizes turn shard offsets into corpus offsets.
    sizes = (blocks.withColumn("n", F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x))
             .groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect())
    before, total = {}, 0
    for row in sizes:
        before[row["shard"]], total = total, total + row["n"]

    def decode(batches):
        for batch in batches:
            doc_ids = batch.schema.get_field_index("doc_ids")
            for i, (shard, first_id, lengths, words, escapes) in enumerate(zip(
                    *(batch.column(name).to_pylist()
                      for name in ("shard", "first_id", "lengths", "words", "escapes")))):
                ends = np.cumsum(lengths)
                starts = ends - lengths
                ids = unpack(np.frombuffer(words, "<u8"), np.frombuffer(escapes, "<u8"), int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(doc_ids)[i].values, pa.array(starts + before[shard] + first_id),
                     pa.array(lengths, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.select("shard", "first_id", "doc_ids", "lengths", "words", "escapes")
            .mapInArrow(decode, f"doc_id {id_type}, start long, n_tokens long, ids binary"))
