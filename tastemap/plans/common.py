"""Shared inputs of the jobs: clean plays, the alias map, splits, universe."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.aliases import alias_map, canonicalize
from tastemap.operators.catalog import display_names
from tastemap.operators.splits import assign_splits
from tastemap.session import work_root
from tastemap.sources import tables
from tastemap.sources.files import listed_files

SPLIT_SEED = 13
SPLIT_WEIGHTS = (40, 40, 20)


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows with artist and count present; copies kept."""
    return tables.read_plays(spark, data_dir)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_map(tables.alias_lines(spark, data_dir))


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    return display_names(tables.artist_lines(spark, data_dir))


def corrected_plays(spark: SparkSession, data_dir: str, keep_raw: str | None = None
                    ) -> DataFrame:
    """Plays with artist ids alias-corrected one hop."""
    return canonicalize(plays(spark, data_dir), aliases(spark, data_dir), keep_raw=keep_raw)


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays (uncorrected ids) with their seeded 40/40/20 split."""
    return assign_splits(plays(spark, data_dir), SPLIT_SEED, SPLIT_WEIGHTS)


def data_key(spark: SparkSession, data_dir: str, used: tuple[str, ...] = (tables.PLAY_COUNTS,), **parts) -> str:
    """A short key for results derived from a data folder with given parameters.

    It changes whenever a file of a table in ``used`` is added, removed or rewritten.
    """
    files = [listed_files(spark, tables.table_path(data_dir, name)) for name in used]
    text = json.dumps({"data": files, **parts}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def stored_splits_path(spark: SparkSession, data_dir: str, files: int | None = None) -> str:
    """The committed split table of a data folder, written on first use.

    Computing the split hashes every play row; writing it once lets later
    jobs scan it without recomputing, and cuts their lineage.
    """
    from tastemap.plans import ledger

    def build(path: str) -> None:
        n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = splits(spark, data_dir)
        # Large inputs already arrive in many splits; only a few-split input
        # is spread out so later scans of the table run in parallel.
        if table.rdd.getNumPartitions() < n // 2:
            table = table.repartition(n)
        table.write.parquet(path)

    key = data_key(spark, data_dir, seed=SPLIT_SEED, weights=list(SPLIT_WEIGHTS))
    return ledger.build_once(spark, os.path.join(work_root(spark), "splits", key), build)


def stored_splits(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """The split table, written once per state of the data folder and reused by every job."""
    return spark.read.parquet(stored_splits_path(spark, data_dir, files))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alias-corrected artist ids of all plays: ``artist_id``."""
    return (corrected_plays(spark, data_dir).groupBy("artist_id")
            .agg(F.lit(1).alias("_one")).select("artist_id"))


# SQL building blocks of the result-checking queries (DuckDB dialect).  Each is a
# list of CTEs over the raw tables; queries append their own.
ALIAS_MAP_CTES = """
alias_parsed AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS parts
  FROM alias_lines),
alias_fields AS (
  SELECT file_name, line_no, trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS c, len(parts) AS n
  FROM alias_parsed),
alias_valid AS (
  SELECT file_name, line_no, TRY_CAST(a AS BIGINT) AS alias_id, TRY_CAST(c AS BIGINT) AS canonical_id
  FROM alias_fields
  WHERE n >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(c, '[+-]?[0-9]+')
    AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(c AS BIGINT) IS NOT NULL),
alias_map AS (
  SELECT alias_id, canonical_id FROM (
    SELECT alias_id, canonical_id,
           row_number() OVER (PARTITION BY alias_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM alias_valid) WHERE rn = 1)"""

NAMES_CTES = """
artist_parsed AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS parts
  FROM artist_lines),
artist_valid AS (
  SELECT file_name, line_no, TRY_CAST(trim(parts[1], ' ') AS BIGINT) AS artist_id, parts[2] AS name
  FROM artist_parsed
  WHERE len(parts) >= 2 AND regexp_full_match(trim(parts[1], ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(parts[1], ' ') AS BIGINT) IS NOT NULL),
names AS (
  SELECT artist_id, name FROM (
    SELECT artist_id, name,
           row_number() OVER (PARTITION BY artist_id ORDER BY file_name, line_no) AS rn
    FROM artist_valid) WHERE rn = 1)"""

PLAYS_CTES = """
plays AS (
  SELECT * FROM play_counts WHERE artist_id IS NOT NULL AND play_count IS NOT NULL)"""

CORRECTED_CTES = PLAYS_CTES + "," + ALIAS_MAP_CTES + """,
corrected AS (
  SELECT p.user_id, p.artist_id AS raw_artist_id, coalesce(m.canonical_id, p.artist_id) AS artist_id,
         p.play_count, p.reported_at, p.received_at
  FROM plays p LEFT JOIN alias_map m ON p.artist_id = m.alias_id)"""

SPLITS_CTES = PLAYS_CTES + """,
splits AS (
  SELECT *, CASE WHEN b < 40 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, CAST(('0x' || substr(md5(concat_ws(':', 13, user_id, artist_id, play_count)), 1, 8))
                        AS BIGINT) % 100 AS b
        FROM plays) hashed)"""
