"""Replay-safe micro-batch sinks.

Each micro-batch writes into a fresh attempt folder under ``batch_id=<id>``
and then records (batch id, attempt) in a ledger.  Readers take one
recorded attempt per batch id, so a batch replayed after a restart adds a
new attempt that replaces the old one in every read, and nothing is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.plans import ledger


def _committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    chosen: dict[int, str] = {}
    for key in ledger.committed_keys(spark, os.path.join(path, "_ledger")):
        batch, attempt = key.split(":", 1)
        batch_id = int(batch)
        if batch_id not in chosen or attempt < chosen[batch_id]:
            chosen[batch_id] = attempt
    return chosen


class BatchLog:
    """Rows per micro-batch; reads return every committed batch once."""

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = ledger.new_attempt(os.path.join(self.path, f"batch_id={batch_id}"))
        df.write.parquet(target)
        ledger.record_keys(df.sparkSession, os.path.join(self.path, "_ledger"),
                           [f"{batch_id}:{target}"])

    def exists(self, spark: SparkSession) -> bool:
        return bool(_committed_attempts(spark, self.path))

    def read_with_batch(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        chosen = _committed_attempts(spark, self.path)
        paths = [p for b, p in sorted(chosen.items()) if before is None or b < before]
        if not paths:
            return None
        return (spark.read.option("basePath", self.path).parquet(*paths).drop("attempt"))

    def read(self, spark: SparkSession) -> DataFrame:
        df = self.read_with_batch(spark)
        if df is None:
            raise ValueError(f"no committed batches under {self.path}")
        return df.drop("batch_id")


class UpsertLog(BatchLog):
    """A keyed table kept as a log of micro-batch updates; reads give the
    latest row per key."""

    def __init__(self, path: str, keys: list[str]):
        super().__init__(path)
        self.keys = keys

    def read(self, spark: SparkSession) -> DataFrame:
        log = self.read_with_batch(spark)
        if log is None:
            raise ValueError(f"no committed batches under {self.path}")
        w = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return (log.withColumn("_latest", F.row_number().over(w)).where("_latest = 1")
                .drop("_latest", "batch_id"))
