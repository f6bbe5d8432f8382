"""Typed readers for the Parquet tables of a data folder.

Each table is one Parquet file or folder named after it under ``data_dir``.
Readers select only the declared columns so Catalyst prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAY_COUNTS = "play_counts"
PLAY_COUNT_LINES = "play_count_lines"
ARTIST_LINES = "artist_lines"
ALIAS_LINES = "alias_lines"
REC_REQUESTS = "rec_requests"

COLUMNS = {
    PLAY_COUNTS: ["user_id", "artist_id", "play_count", "reported_at", "received_at"],
    PLAY_COUNT_LINES: ["file_name", "line_no", "line"],
    ARTIST_LINES: ["file_name", "line_no", "line"],
    ALIAS_LINES: ["file_name", "line_no", "line"],
    REC_REQUESTS: ["request_id", "user_id", "requested_at", "n_items"],
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed play row, dirty ones included."""
    return read_table(spark, data_dir, PLAY_COUNTS)


def plays(raw: DataFrame) -> DataFrame:
    """Rows usable as plays: artist and count present. Copies stay."""
    return raw.where(F.col("artist_id").isNotNull() & F.col("play_count").isNotNull())


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays(play_counts(spark, data_dir))


def alias_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ALIAS_LINES)


def artist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARTIST_LINES)


def play_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAY_COUNT_LINES)


def rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REC_REQUESTS)
