"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of the ``size`` keys with the smallest hashes: the same ones in every run.

    Of rows that repeat a key, one with the first text in order is taken, so the sample
    never exceeds its size.  Only hashes are sorted; texts of other keys never move.
    """
    hashed = F.xxhash64(F.lit("sample"), F.col(key))
    last = (rows.select(hashed.alias("hash")).distinct().orderBy("hash").limit(size)
            .agg(F.max("hash")).first()[0])
    chosen = rows.where(hashed <= F.lit(last).cast("long")).select(
        hashed.alias("hash"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct("*").alias("row"))
    return chosen.groupBy("hash").agg(F.min_by("row", "text").alias("row")).select("row.*")
