"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.tokens import share_tokenizer, text_encoder


def length_histogram(docs: DataFrame, text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Aggregate documents by encoded length, each length with its end token.

    One row per length that occurs: ``n_tokens``; ``documents`` of that length;
    ``documents_up_to`` and ``tokens_up_to`` it; ``documents_longer``; and
    ``truncated_tokens``, what the whole corpus holds when every document is cut
    to that length.  ``share_up_to`` is the share of documents up to it, so the
    first row with a share of at least q holds the q-quantile.

    A null text counts as empty (one end token); an empty table gives no rows.
    The suffix sums run in one task over the distinct lengths, of which there
    can be no more than the square root of twice the corpus's tokens.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)

    def lengths(batches):
        encoder = text_encoder(tokenizer.value)
        for batch in batches:
            counts = [len(encoder.encode(value)) // 4 + 1 for value in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    histogram = (docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
                 .mapInArrow(lengths, "n_tokens long")
                 .groupBy("n_tokens").agg(F.count("*").alias("documents")))
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    return (histogram
            .withColumn("documents_up_to", F.sum("documents").over(up_to))
            .withColumn("tokens_up_to", F.sum(F.col("documents") * F.col("n_tokens")).over(up_to))
            .withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("truncated_tokens",
                        F.col("tokens_up_to") + F.col("documents_longer") * F.col("n_tokens"))
            .withColumn("share_up_to", F.col("documents_up_to")
                        / (F.col("documents_up_to") + F.col("documents_longer"))))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens."""
    return histogram.agg(F.sum(F.col("documents") * F.least("n_tokens", F.lit(limit)))).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents stays within."""
    return histogram.where(F.col("share_up_to") >= share).agg(F.min("n_tokens")).first()[0]
